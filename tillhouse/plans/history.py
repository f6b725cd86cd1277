"""Maintain a gold SCD Type 2 table of each customer's country and segment."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillhouse.operators.cleaning import filter_dated_sales, filter_valid_sales
from tillhouse.operators.customers import filter_identified_customers
from tillhouse.operators.history import label_versions
from tillhouse.operators.messages import parse_messages
from tillhouse.operators.offsets import new_records, offset_words
from tillhouse.plans.merge import Journal, Staging
from tillhouse.schemas import BIGINT, INT, RECORD_ID, STRING, TIMESTAMP, schema_of
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table

logger = logging.getLogger(__name__)

CUSTOMER_ATTRIBUTES = schema_of(client_id=BIGINT, pays=STRING, segment=STRING)
LABEL_OBSERVATION = schema_of(
    CUSTOMER_ATTRIBUTES, event_time=TIMESTAMP, partition=INT, offset=BIGINT, bucket=INT
)
VERSION = schema_of(
    client_id=BIGINT,
    version=BIGINT,
    pays=STRING,
    segment=STRING,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    sales_count=BIGINT,
    bucket=INT,
)


@dataclass(frozen=True)
class CustomerHistory:
    """A `label_versions` table initialized from a bronze snapshot and updated incrementally.

    A late-arriving sale can split any version, so the columns needed to rebuild versions are
    stored for every sale. A merge recomputes only customers with new sales and rewrites only their
    buckets. `buckets` must not change after the table is created.
    """

    lake: Lakehouse
    buckets: int = 16

    @property
    def versions(self) -> Table:
        return self.lake.table("gold/customer_history", VERSION, partition_by="bucket")

    def exists(self) -> bool:
        """Return whether `create` has completed."""
        return self._first_records.is_committed()

    def create(self, bronze: DataFrame) -> None:
        """Write the initial history from bronze rows, ignoring duplicate records."""
        if self.exists():
            raise ValueError(f"{self.versions.path} has already been created")
        observations = self._sightings.clustered(self._sighted(bronze).distinct())
        versions = self._bucketed(label_versions(self._sightings.store(observations)))
        self.versions.overwrite(self.versions.clustered(versions))
        self._first_records.overwrite(
            offset_words(bronze).sortWithinPartitions(*RECORD_ID)
        )

    def merge(self, messages: DataFrame) -> int:
        """Merge sales from unprocessed messages and return the number added."""
        staging = Staging(self.lake.spark, self._path("new_sightings"))
        if staging.holds(self._journal.next_number()):
            pending_batch = staging.read()
            self._apply(
                pending_batch, new_records(pending_batch, self._sightings.read())
            )

        def get_new_observations() -> DataFrame:
            merged_offsets = self._sightings.read().select(*RECORD_ID)
            processed_offsets = self._first_records.read().unionByName(
                merged_offsets, allowMissingColumns=True
            )
            return self._sighted(
                parse_messages(new_records(messages, processed_offsets))
            )

        observations = staging.keep(self._journal.next_number(), get_new_observations)
        added_count = self._apply(observations, observations)
        logger.info("merged %s new sales into %s", added_count, self.versions.name)
        return added_count

    def _apply(self, observations: DataFrame, rows_to_append: DataFrame) -> int:
        batch_id = self._journal.next_number()
        added_count = self._sightings.append(self._sightings.clustered(rows_to_append))

        def rebuild_buckets() -> DataFrame:
            buckets = self.versions.folders_of(observations)
            changed_ids = observations.select("client_id").distinct()
            affected_observations = self._sightings.read_folders(buckets).join(
                changed_ids, "client_id", "left_semi"
            )
            unchanged_versions = self.versions.read_folders(buckets).join(
                changed_ids, "client_id", "left_anti"
            )
            rows = unchanged_versions.unionByName(
                self._bucketed(label_versions(affected_observations))
            )
            return self.versions.clustered(rows)

        staging = Staging(self.lake.spark, self._path("new_versions"))
        self.versions.overwrite_partitions(staging.keep(batch_id, rebuild_buckets))
        self._journal.finish(batch_id)
        return added_count

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod(F.hash("client_id"), lit(self.buckets)))

    def _sighted(self, events: DataFrame) -> DataFrame:
        sales = filter_dated_sales(
            filter_identified_customers(filter_valid_sales(events))
        )
        return self._bucketed(sales).select(*LABEL_OBSERVATION.names)

    def _path(self, name: str) -> str:
        return self.lake.path(f"customer_history/{name}")

    @property
    def _journal(self) -> Journal:
        return Journal(self.lake.spark, self._path("finished"))

    @property
    def _sightings(self) -> Table:
        return Table(
            self.lake.spark, self._path("sightings"), LABEL_OBSERVATION, "bucket"
        )

    @property
    def _first_records(self) -> Table:
        return Table(self.lake.spark, self._path("first_records"))
