"""Event validation rules, written as simple comparisons to allow predicate pushdown."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, when


def has_positive_amount() -> Column:
    """Check that the unrounded amount is finite and positive."""
    return (col("montant") > 0) & (col("montant") < math.inf)


def is_sale() -> Column:
    """Check that an event has a sale ID and a positive amount."""
    return col("vente_id").isNotNull() & has_positive_amount()


def strict_rules() -> dict[str, Column]:
    """Return the predicates a row must satisfy under strict cleaning, keyed by failure reason."""
    return {
        "bad_montant": (col("montant") >= 0) & (col("montant") < math.inf),
        "null_client_id": col("client_id").isNotNull(),
        "bad_quantite": col("quantite") > 0,
    }


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule that evaluates to false or null, or null if all pass."""
    return coalesce(
        *[when(~rule.eqNullSafe(True), reason) for reason, rule in rules.items()]
    )


def null_safe_isin(col_name: str, values: Sequence) -> Column:
    """Like `isin`, except that None among the values matches a null."""
    matches = col(col_name).isin([value for value in values if value is not None])
    return matches | isnull(col_name) if None in values else matches


def add_float_tolerance(threshold: float) -> float:
    """Add a relative tolerance so rounding error cannot push an equal value over the threshold."""
    return threshold * (1 + 1e-12)
