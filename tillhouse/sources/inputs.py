"""Access to a shop's five input tables, stored in one directory as `<name>.parquet`."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.cleaning import build_silver, clean_sales, filter_dated_sales
from tillhouse.schemas import BRONZE, CUSTOMER, ORDER, PRODUCT
from tillhouse.session import configure_session
from tillhouse.sources.message_log import FolderLog
from tillhouse.sources.tables import Table


@dataclass(frozen=True)
class Inputs:
    """The input tables and the bronze-derived views used by most queries."""

    spark: SparkSession = field(repr=False)
    folder: str

    def __post_init__(self) -> None:
        configure_session(self.spark)

    def _path(self, name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"

    def _table(self, name: str, schema: StructType) -> Table:
        return Table(self.spark, self._path(name), schema)

    @property
    def log(self) -> FolderLog:
        return FolderLog(self.spark, self._path("ventes_messages"))

    @property
    def bronze(self) -> Table:
        return self._table("ventes_stream", BRONZE)

    @property
    def orders(self) -> Table:
        return self._table("commandes", ORDER)

    @property
    def customers(self) -> Table:
        return self._table("clientele", CUSTOMER)

    @property
    def products(self) -> Table:
        return self._table("produits", PRODUCT)

    def sales(self) -> DataFrame:
        """Return valid sales from bronze, with amounts rounded to cents."""
        return clean_sales(self.bronze.read())

    def dated_sales(self) -> DataFrame:
        """Return sales with a parseable timestamp, adding `event_time` and `event_date`."""
        return filter_dated_sales(self.sales())

    def silver(self) -> DataFrame:
        """Return sales with the calendar columns of the clean silver table."""
        return build_silver(self.bronze.read())
