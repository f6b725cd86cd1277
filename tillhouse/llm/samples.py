"""Size-limited sampling of labelled texts for training classifiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct, xxhash64

from tillhouse.llm.columns import broadcast_if_small, sanitize_utf8_text, uniform
from tillhouse.session import materialize


def text_key() -> Column:
    """Build a compact key (hash and byte length) for `text`, so sampling avoids shuffling texts."""
    text = coalesce("text", lit(""))
    key = struct(xxhash64(text).alias("digest"), octet_length(text).alias("size"))
    return key.alias("text_key")


def sample_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_rows` untruncated texts with their `label`, at most `max_bytes` in total.

    `labels` maps `text_key` to `label`. Null labels are dropped, and texts are deduplicated per
    label. Ordering by `turn` interleaves the labels, so a rare label is exhausted before a common
    one fills the sample. The selection depends only on the texts and labels.
    """
    size = col("text_key.size")
    candidates = labels.filter(col("label").isNotNull() & (size <= max_bytes))
    candidates = materialize(
        candidates.select("text_key", "label").distinct(), "labelled"
    )
    label_counts = materialize(candidates.groupBy("label").count(), "label-counts")
    sort_key = (uniform("text_key", "label") * col("count")).alias("turn")
    ranked = candidates.join(label_counts, "label").select(
        "text_key", "label", sort_key
    )
    ranked = ranked.orderBy("turn").limit(max_rows)
    selected = ranked.withColumn("bytes", F.sum(size).over(Window.orderBy("turn")))
    selected = selected.filter(col("bytes") <= max_bytes)

    texts = docs.select(text_key(), sanitize_utf8_text())
    sample = texts.join(broadcast_if_small(selected, max_rows), "text_key")
    return materialize(sample.select("turn", "label", "text").distinct(), "sample")
