"""Predict product categories from product names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    min_by,
    nullif,
    split,
    struct,
    transform,
    when,
)

from tillhouse.operators.ranking import descending_order, top_n_per_group

WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}'-]+"

# Votes are summed as integers, so that ties do not depend on summation order.
VOTE_SCALE = 1_000_000


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict every product's category from its name and the labels of all other products.

    Each word in a name votes for its most frequent label, weighted by how specific the word is to
    that label. The product's own label is subtracted from the counts, making this an exact
    leave-one-out prediction: a mismatch with `categorie` suggests a mislabelled product.
    """
    # Add an empty token to every name. Its vote for the most frequent label is the fallback.
    name = lower(coalesce("nom", lit("")))
    word = explode(array_union(split(name, WORD_SEPARATOR), lit([""])))
    words = products.select(
        "id", nullif("categorie", lit("")).alias("own_label"), word.alias("word")
    )
    counts = (
        words.filter(isnotnull("own_label"))
        .groupBy("word", col("own_label").alias("label"))
        .agg(count("*").alias("uses"))
        .withColumn("all_uses", F.sum("uses").over(Window.partitionBy("word")))
    )
    # Removing one occurrence can only promote the second-ranked label, so keep the top two per word.
    top_labels = (
        top_n_per_group(counts, ["word"], descending_order("uses", "label"), 2)
        .groupBy("word", "all_uses")
        .agg(collect_list(struct("label", "uses")).alias("leaders"))
    )

    def leave_one_out(candidate):
        own_count = candidate.label.eqNullSafe(col("own_label")).cast("int")
        return struct(
            (own_count - candidate.uses).alias("minus_uses"),
            candidate.label.alias("label"),
        )

    other_count = col("all_uses") - isnotnull("own_label").cast("int")
    label_purity = -col("best.minus_uses") / (other_count + 1)
    predictions = (
        words.join(top_labels, "word")
        .withColumn("best", array_min(transform("leaders", leave_one_out)))
        .filter(col("best.minus_uses") < 0)
        .groupBy("id", col("best.label").alias("label"))
        .agg(F.sum(ceil(F.pow(label_purity, 3) * VOTE_SCALE)).alias("votes"))
        .groupBy("id")
        .agg(min_by("label", struct(-col("votes"), "label")).alias("prediction"))
    )
    return products.join(predictions, "id", "left").select(
        col("id").alias("produit_id"),
        "categorie",
        when(isnotnull("nom"), col("prediction")).alias("predicted_categorie"),
    )
