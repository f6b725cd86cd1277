"""Update the monthly summary incrementally by merging new messages instead of rebuilding it."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import summaries
from tillhouse.operators.cleaning import build_silver
from tillhouse.operators.messages import parse_messages
from tillhouse.operators.offsets import new_records, offset_block, offset_words
from tillhouse.operators.summaries import MONTHLY_KEYS
from tillhouse.plans.merge import AppendOnlySet, Journal, Staging, TotalsMerge
from tillhouse.schemas import BIGINT, DOUBLE, INT, RECORD_ID, STRING, schema_of
from tillhouse.sources.lakehouse import Lakehouse
from tillhouse.sources.tables import Table

logger = logging.getLogger(__name__)

GROUP = schema_of(categorie=STRING, pays=STRING, mois=INT)
SUMMARY = schema_of(
    GROUP,
    nombre_ventes=BIGINT,
    chiffre_affaires=DOUBLE,
    panier_moyen=DOUBLE,
    clients_uniques=BIGINT,
)
BUYERS = schema_of(GROUP, client_id=BIGINT)
OFFSET_WORDS = schema_of(partition=INT, offset=BIGINT, bits=BIGINT, offset_block=BIGINT)


@dataclass(frozen=True)
class KnownBuyers:
    """Customer IDs per monthly summary group, stored because distinct counts are not additive."""

    spark: SparkSession = field(repr=False)
    folder: str

    @property
    def table(self) -> Table:
        return Table(self.spark, f"{self.folder}/buyers", BUYERS, partition_by="mois")

    def create(self, silver: DataFrame) -> None:
        self.table.overwrite(self.table.clustered(summaries.group_buyers(silver)))

    def absorb(self, silver: DataFrame, batch_id: int) -> DataFrame:
        """Record the new buyers in a persisted batch of sales and return its summary increment."""

        def get_new_buyers() -> DataFrame:
            known_buyers = self.table.read_folders(self.table.folders_of(silver))
            return summaries.new_buyers(silver, known_buyers)

        buyers = Staging(self.spark, f"{self.folder}/new_buyers").keep(
            batch_id, get_new_buyers
        )
        compaction_path = f"{self.folder}/folded_buyers"
        AppendOnlySet(self.table, compaction_path, summaries.group_buyers).apply(
            buyers, batch_id
        )
        return summaries.monthly_increment(silver, buyers)


def _offset_words_with_block(records: DataFrame) -> DataFrame:
    return offset_words(records).select("*", offset_block())


@dataclass(frozen=True)
class IncrementalSummary:
    """A monthly summary initialized from a bronze snapshot and updated incrementally.

    It does not depend on the clean sales table: its state is just the known buyers and processed
    offsets. Each merge stages its sales first, so an interrupted merge can resume from staging.
    """

    lake: Lakehouse

    @property
    def summary(self) -> Table:
        return self.lake.table(
            "incremental/ventes_aggreges", SUMMARY, partition_by="mois"
        )

    def exists(self) -> bool:
        """Return whether `create` has completed."""
        return self._records.is_committed()

    def create(self, bronze: DataFrame) -> None:
        """Write the initial summary, buyers per group and processed offsets from bronze rows."""
        if self.exists():
            raise ValueError(f"{self.summary.path} has already been created")
        sales = build_silver(bronze)
        self._buyers.create(sales)
        self.summary.overwrite(self.summary.clustered(summaries.monthly_summary(sales)))
        self._records.overwrite(
            self._records.clustered(_offset_words_with_block(bronze))
        )

    def merge(self, messages: DataFrame) -> int:
        """Merge sales from unprocessed messages and return the number added."""
        staging = Staging(self.lake.spark, self._path("new_sales"))
        if staging.holds(self._journal.next_number()):
            self._apply(staging.read())

        def get_new_sales() -> DataFrame:
            sales = build_silver(
                parse_messages(new_records(messages, self._records.read()))
            )
            return sales.select(*MONTHLY_KEYS, "client_id", "montant", *RECORD_ID)

        sales = staging.keep(self._journal.next_number(), get_new_sales)
        self._apply(sales)
        added_count = sales.count()
        logger.info("merged %s new sales into %s", added_count, self.summary.name)
        return added_count

    def _apply(self, sales: DataFrame) -> None:
        batch_id = self._journal.next_number()
        merge = TotalsMerge(
            self.summary, self._path("staging"), summaries.add_up_monthly
        )
        merge.apply(self._buyers.absorb(sales, batch_id), batch_id)
        AppendOnlySet(
            self._records, self._path("folded_records"), _offset_words_with_block
        ).apply(_offset_words_with_block(sales), batch_id)
        self._journal.finish(batch_id)

    def _path(self, name: str) -> str:
        return self.lake.path(f"incremental/{name}")

    @property
    def _journal(self) -> Journal:
        return Journal(self.lake.spark, self._path("finished"))

    @property
    def _buyers(self) -> KnownBuyers:
        return KnownBuyers(self.lake.spark, self.lake.path("incremental"))

    @property
    def _records(self) -> Table:
        return Table(
            self.lake.spark, self._path("records"), OFFSET_WORDS, "offset_block"
        )
