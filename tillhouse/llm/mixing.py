"""Mix sources by target weight into shards that are each representative of the full mixture.

For each epoch, a source's documents are reordered by a hash key and split into blocks. A source's
target size determines its block quota. A splitting tree distributes the quotas across shards, and
each shard takes a contiguous range of every source's permuted blocks and shuffles its rows.
Planning uses only document sizes, so the texts are shuffled once.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    try_divide,
    when,
    xxhash64,
)

from tillhouse.llm.columns import (
    broadcast_if_small,
    hash_bits,
    integer_divide,
    row_to_struct,
)
from tillhouse.llm.splitting_tree import split_quotas
from tillhouse.session import materialize

MIN_SHARDS = 64
SHARD_WORDS = 2**26
BLOCKS_PER_SHARD = 256

_KEY_BITS = 40
_DIGIT_BITS = 10
# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
_BLOCK_STRIDE = 2_654_435_761


class Mixture(NamedTuple):
    """A mixed dataset and the tables used to plan it.

    `documents` has one row per sampled occurrence of a document, with the input columns plus
    `epoch` and `shard`, shuffled within each shard. `sizes` has every input row's `doc_id`,
    `source` and `size`. `targets` has every `source` with its `source_size` and `target`.
    """

    documents: DataFrame
    sizes: DataFrame
    targets: DataFrame


def count_words() -> Column:
    """Count the words in `text`, delimited by ASCII whitespace. Null text counts as 0."""
    word_count = regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))
    return coalesce(word_count, lit(0)).cast("long")


def assign_cyclic_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Assign `weights` round-robin to the sources, ordered by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    weight = get(
        lit([float(weight) for weight in weights]), source_index % len(weights)
    )
    return docs.select("source").distinct().withColumn("weight", weight)


def join_by_source(df: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join `df` to a table with one row per `source`, using null-safe equality."""
    lookup = sources.withColumnRenamed("source", "same_source")
    join_condition = col("source").eqNullSafe(col("same_source"))
    return df.join(lookup, join_condition, how).drop("same_source")


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget by weight, redistributing whatever exceeds a source's capacity.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each prefix of
    saturated sources implies a level of words per weight for the rest; the true level is the maximum.
    """
    source_sizes = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    is_valid_weight = (col("weight") > 0) & (col("weight") < math.inf)
    weight = when(is_valid_weight, col("weight")).otherwise(0.0)
    capacity = when(is_valid_weight, col("source_size") * float(max_epochs)).otherwise(
        0.0
    )

    asc_window = Window.orderBy(try_divide(capacity, weight), "source")
    desc_window = Window.orderBy(try_divide(capacity, weight).desc(), desc("source"))
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining = budget * F.sum("source_size").over(full_window) - (
        F.sum(capacity).over(asc_window) - capacity
    )
    levels = join_by_source(source_sizes, weights, "left").withColumn(
        "level", try_divide(remaining, F.sum(weight).over(desc_window))
    )
    return levels.select(
        "source",
        (row_number().over(asc_window) - 1).alias("source_number"),
        "source_size",
        least(capacity, weight * F.max("level").over(full_window)).alias("target"),
    )


def _shuffle_key(epoch_col: str) -> Column:
    return hash_bits(_KEY_BITS, "identity", epoch_col)


def _find_last_epoch_cutoffs(
    sizes: DataFrame, epoch_targets: DataFrame, num_sources: int
) -> DataFrame:
    """Find the shuffle key below which each source's partial epoch has the `remaining` words.

    Uses radix selection on aggregated sizes, so no single task processes a whole source.
    """
    keyed_sizes = join_by_source(
        sizes, broadcast_if_small(epoch_targets, num_sources)
    ).select("source_number", _shuffle_key("epochs").alias("key"), "size")
    remaining = col("remaining")
    words = col("words")
    preceding_words = (
        F.sum(words).over(Window.partitionBy("source_number").orderBy("prefix")) - words
    )
    prefixes = epoch_targets.filter(remaining > 0).select(
        "source_number", lit(0).alias("prefix"), remaining
    )
    for shift in range(_KEY_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        candidates = keyed_sizes.withColumn(
            "prefix", shiftright("key", shift + _DIGIT_BITS)
        ).join(broadcast_if_small(prefixes, num_sources), ["source_number", "prefix"])
        next_prefix = shiftright("key", shift).alias("prefix")
        histogram = candidates.groupBy("source_number", next_prefix, remaining).agg(
            F.sum("size").alias("words")
        )
        prefixes = histogram.withColumn("remaining", remaining - preceding_words)
        prefixes = prefixes.filter((remaining >= 0) & (remaining < words))
    cutoff = col("prefix") + (2 * remaining >= words).cast("long")
    return prefixes.select("source_number", cutoff.alias("cut"))


def _compute_quotas(
    sizes: DataFrame, targets: DataFrame, num_sources: int, block_words: float
) -> DataFrame:
    """Compute each source's full `epochs`, partial-epoch cutoff (`cut`) and block `quota`."""
    target = F.round("target").cast("long")
    size = greatest("source_size", lit(1))
    epoch_targets = targets.withColumns(
        {"epochs": integer_divide(target, size), "remaining": target % size}
    )
    last_epoch_blocks = ceil(col("cut") / col("block_keys"))
    return (
        epoch_targets.join(
            _find_last_epoch_cutoffs(sizes, epoch_targets, num_sources),
            "source_number",
            "left",
        )
        .fillna(0, "cut")
        .withColumn("epoch_blocks", ceil(size / block_words))
        .withColumn("block_keys", ceil(2**_KEY_BITS / col("epoch_blocks")))
        .withColumn("quota", col("epochs") * col("epoch_blocks") + last_epoch_blocks)
    )


def _sample_and_shard(
    rows: DataFrame, quotas: DataFrame, num_sources: int, shards: int, seed: int
) -> DataFrame:
    """Emit each row once per epoch that samples it, with the shard its block is assigned to."""
    first_rank, num_blocks, rank, epoch = map(col, ("first", "blocks", "rank", "epoch"))
    stripe_blocks = ceil(col("quota") / shards)
    active_quotas = broadcast_if_small(quotas.filter(col("quota") > 0), num_sources)

    # Explode each shard's rank range into the stripes it overlaps, to allow an equi-join.
    stripes = sequence(
        *(
            integer_divide(bound, stripe_blocks)
            for bound in (first_rank, first_rank + num_blocks - 1)
        )
    )
    shard_ranges = split_quotas(quotas, shards, seed).join(
        active_quotas, "source_number"
    )
    shard_ranges = shard_ranges.select(
        "source_number",
        explode(stripes).alias("stripe"),
        first_rank,
        num_blocks,
        "shard",
    )
    shard_ranges = broadcast_if_small(
        materialize(shard_ranges, "mix-stretches"), 2 * num_sources * shards
    )

    block = epoch * col("epoch_blocks") + integer_divide(
        _shuffle_key("epoch"), "block_keys"
    )
    offset = hash_bits(32, lit(seed), "source_number")
    return (
        join_by_source(rows, active_quotas)
        .withColumn("epoch", explode(sequence(lit(0).cast("long"), "epochs")))
        .filter((epoch < col("epochs")) | (_shuffle_key("epoch") < col("cut")))
        .withColumn("rank", (block * _BLOCK_STRIDE + offset) % col("quota"))
        .withColumn("stripe", integer_divide(rank, stripe_blocks))
        .join(shard_ranges, ["source_number", "stripe"])
        .filter((rank >= first_rank) & (rank < first_rank + num_blocks))
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 4.0,
    shards: int | None = None,
    seed: int = 0,
) -> Mixture:
    """Sample `budget` times the corpus word count, from each `source` by its `weight` in `weights`.

    Each target is capped at `max_epochs` times the source size, and the excess goes to the other
    sources. Documents are never split, so a source can miss its target by up to half a document,
    and none repeats until all others in its source are sampled. The result depends on the seed but
    not on partitioning. By default a shard holds at most `SHARD_WORDS`. A single task sorts the
    per-source totals, one small row each, which scales to millions of sources.

    Null is treated as a regular source. Sources with no words or no finite positive weight are
    excluded. Null and empty texts have size 0. Rows with the same id and text, null or not, are
    counted individually and sampled together. Empty input gives an empty mixture.
    """
    if budget < 0 or max_epochs < 0 or (shards is not None and shards < 1):
        raise ValueError("budget and max_epochs cannot be negative, nor shards below 1")
    doc_hash = xxhash64(lit(seed), "doc_id", "text").alias("identity")
    sizes = docs.select("doc_id", "source", count_words().alias("size"), doc_hash)
    sizes = materialize(sizes, "mix-sizes")
    targets = materialize(
        _compute_targets(sizes, weights, budget, max_epochs), "mix-targets"
    )

    num_sources, total_words = targets.agg(
        count("*"), coalesce(F.sum("target"), lit(0.0))
    ).first()
    shards = shards or max(MIN_SHARDS, math.ceil(total_words / SHARD_WORDS))
    block_words = max(round(total_words) / (shards * BLOCKS_PER_SHARD), 1.0)
    quotas = materialize(
        _compute_quotas(sizes, targets, num_sources, block_words), "mix-quotas"
    )

    rows = docs.select(
        row_to_struct(docs, "epoch", "shard").alias("row"), "source", doc_hash
    )
    mixed_docs = (
        _sample_and_shard(rows, quotas, num_sources, shards, seed)
        .repartition("shard")
        .sortWithinPartitions("shard", xxhash64("epoch", "identity"))
        .select("row.*", "epoch", "shard")
    )
    return Mixture(mixed_docs, sizes.drop("identity"), targets.drop("source_number"))
