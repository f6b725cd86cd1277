"""DuckDB building blocks for the statements that stand beside the queries."""

from tillhouse.schemas import SALE_EVENT

EVENT_COLUMNS = ", ".join(f'"{name}"' for name in SALE_EVENT.names)

IS_SALE = "(vente_id IS NOT NULL AND isfinite(montant) AND montant > 0)"

# The decimal number that the amount prints as, in whole cents.
CENTS = (
    "TRY_CAST(round(TRY_CAST(montant::VARCHAR AS DECIMAL(38, 18)), 2) * 100 AS BIGINT)"
)

EVENT_TIME = r"""
    CASE WHEN regexp_full_match(
        "timestamp",
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?'
    ) THEN TRY_CAST(regexp_replace("timestamp", '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
        - coalesce(
            try((ltrim(regexp_extract("timestamp", '[+-]\d\d:\d\d$'), '+') || ':00')::INTERVAL),
            INTERVAL 0 SECOND
        )
    END"""


def utc(column: str) -> str:
    """A stored instant as a UTC wall time, whatever the zone of the connection."""
    return f"timezone('UTC', {column})"


def sales_of(events: str) -> str:
    """The sales among some events, with `cents`, `event_time` and `event_date`."""
    return f"""
        SELECT *, {CENTS} AS cents, {EVENT_TIME} AS event_time, event_time::DATE AS event_date
        FROM {events} WHERE {IS_SALE}"""


def rounded_mean(hundredths: str, count: str) -> str:
    """A total in hundredths over a count, to two places with halves away from zero."""
    magnitude = f"(2 * abs({hundredths}) + {count}) // nullif(2 * {count}, 0)"
    return f"sign({hundredths}) * ({magnitude}) / 100"


def _json_field(name: str, data_type: str) -> str:
    text = f"(doc ->> '$.{name}')"
    json_type = f"json_type(doc, '$.{name}')"
    is_integer = f"{json_type} IN ('BIGINT', 'UBIGINT')"
    is_number = (
        f"{is_integer} OR {json_type} = 'DOUBLE' OR {text} IN ('NaN', 'Infinity')"
    )
    accepted = {"string": "true", "double": is_number}.get(data_type, is_integer)
    return f'CASE WHEN {accepted} THEN TRY_CAST({text} AS {data_type}) END AS "{name}"'


_JSON_FIELDS = ", ".join(
    _json_field(f.name, f.dataType.simpleString()) for f in SALE_EVENT
)

# Each of these defines common table expressions, to follow a `WITH`.
SALES = f"sales AS ({sales_of('ventes_stream')})"

DATED_SALES = f"{SALES}, dated AS (SELECT * FROM sales WHERE event_time IS NOT NULL)"

PARSED = f"""
    decoded AS MATERIALIZED (SELECT *, try(decode(value)) AS text FROM ventes_messages),
    objects AS MATERIALIZED (
        SELECT value, {utc('"timestamp"')} AS kafka_timestamp, "partition", "offset",
            CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS doc
        FROM decoded
    ),
    parsed AS MATERIALIZED (SELECT {_JSON_FIELDS}, * FROM objects)"""

LOG_SALES = f"{PARSED}, sales AS ({sales_of('parsed')})"

NEW_RECORDS = f"""{PARSED},
    unseen AS (
        SELECT DISTINCT * FROM parsed ANTI JOIN ventes_stream USING ("partition", "offset")
    )"""

PRICED = f"""
    priced AS (
        SELECT commande_id, vente_id, client_id, produit_id, {utc('o."timestamp"')} AS "timestamp",
            quantite,
            round(quantite * TRY_CAST(prix::VARCHAR AS DECIMAL(27, 15)), 2)::DOUBLE AS montant,
            c.nom AS client_nom, p.nom AS produit_nom, categorie, pays, segment
        FROM commandes o JOIN clientele c ON c.id = client_id JOIN produits p ON p.id = produit_id
    ),
    published AS (
        SELECT * EXCLUDE (commande_id) REPLACE (
            replace(strftime("timestamp", '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS "timestamp"
        )
        FROM priced
    )"""

SESSIONS = """
    pauses AS (
        SELECT *, event_time > lag(event_time) OVER in_order + INTERVAL 30 MINUTES AS paused
        FROM sales WHERE client_id IS NOT NULL AND event_time IS NOT NULL
        WINDOW in_order AS (PARTITION BY client_id ORDER BY event_time)
    ),
    numbered AS (
        SELECT *, count(*) FILTER (paused) OVER (PARTITION BY client_id ORDER BY event_time) AS n
        FROM pauses
    ),
    sessions AS (
        SELECT client_id, min(event_time) AS session_start, max(event_time) AS session_end,
            count(*) AS sales_count, sum(cents) / 100 AS revenue
        FROM numbered GROUP BY client_id, n
    )"""

# Each of these is a select list over `sales`.
MONTHLY_MEASURES = f"""
    month(event_time)::INT AS mois, count(*) AS nombre_ventes, sum(cents) / 100 AS chiffre_affaires,
    {rounded_mean('sum(cents)', 'count(*)')} AS panier_moyen,
    count(DISTINCT client_id) AS clients_uniques"""

PRODUCT_MEASURES = f"""
    produit_nom, categorie, count(*) AS ventes_count, sum(cents) / 100 AS revenue_total,
    {rounded_mean('100 * sum(quantite)', 'count(quantite)')} AS quantite_moyenne"""

SILVER_COLUMNS = f"""
    * EXCLUDE (cents, event_time, event_date) REPLACE (
        cents / 100 AS montant, day(event_time)::INT AS jour,
        {utc('kafka_timestamp')} AS kafka_timestamp, {utc('date_ingestion')} AS date_ingestion
    ),
    year(event_time)::INT AS annee, month(event_time)::INT AS mois,
    dayname(event_time) AS jour_semaine, hour(event_time)::INT AS heure"""

# The bronze table with its instants as UTC wall times.
BRONZE_ROWS = f"""(
    SELECT * REPLACE (
        {utc('kafka_timestamp')} AS kafka_timestamp, {utc('date_ingestion')} AS date_ingestion
    ) FROM ventes_stream
)"""
