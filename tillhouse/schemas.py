"""Schemas for messages and lakehouse tables. See the README for a glossary of column names."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema_of(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Extend a schema with nullable columns. Redefined columns change type but keep position."""
    column_types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The unique key of a log record. Sale IDs are not unique: they reset on every producer run.
RECORD_ID = ["partition", "offset"]

CUSTOMER = schema_of(id=BIGINT, nom=STRING, pays=STRING, segment=STRING)

PRODUCT = schema_of(id=BIGINT, nom=STRING, categorie=STRING, prix=DOUBLE)

ORDER = schema_of(
    commande_id=BIGINT,
    vente_id=BIGINT,
    client_id=BIGINT,
    produit_id=BIGINT,
    timestamp=TIMESTAMP,
    quantite=INT,
)

SALE_EVENT = schema_of(
    vente_id=BIGINT,
    client_id=BIGINT,
    produit_id=BIGINT,
    timestamp=STRING,
    quantite=INT,
    montant=DOUBLE,
    client_nom=STRING,
    produit_nom=STRING,
    categorie=STRING,
    pays=STRING,
    segment=STRING,
)

MESSAGE = schema_of(
    value=BINARY,
    timestamp=TIMESTAMP,
    partition=INT,
    offset=BIGINT,
    headers=ArrayType(schema_of(key=STRING, value=BINARY)),
)

PARSED_MESSAGE = schema_of(
    SALE_EVENT, kafka_timestamp=TIMESTAMP, partition=INT, offset=BIGINT
)

BRONZE = schema_of(PARSED_MESSAGE, date_ingestion=TIMESTAMP, jour=DATE)

SILVER = schema_of(
    BRONZE,
    jour=INT,
    annee=INT,
    mois=INT,
    jour_semaine=STRING,
    heure=INT,
    processed_at=TIMESTAMP,
)

DATED_SILVER = schema_of(SILVER, event_date=DATE)

STRICT_SILVER = schema_of(BRONZE, timestamp=TIMESTAMP)

QUARANTINE = schema_of(
    partition=INT, offset=BIGINT, kafka_timestamp=TIMESTAMP, reason=STRING, value=BINARY
)
