"""Allocate block quotas to shards with the distribution of a uniform shuffle, using only counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tillhouse.llm.columns import let, integer_divide, uniform

GROUP_SOURCES = 128

_LEVELS_PER_STAGE = 8


def sample_hypergeometric(
    population: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of successes in `draws` draws from `population` without replacement.

    Uses the Gumbel-max trick on unnormalised log probabilities, computed by recurrence.
    Outcomes beyond Hoeffding's bound for a tail probability of 1e-13 are skipped.
    """
    mean = draws.cast("double") * successes / greatest(population, lit(1))
    max_deviation = 4 * sqrt(least(successes, draws))
    failures = population - successes
    lower_bound = greatest(lit(0), draws - failures, floor(mean - max_deviation))
    upper_bound = least(successes, draws, ceil(mean + max_deviation))

    def make_state(log_weight: Column, best: Column) -> Column:
        return struct(log_weight.alias("log_weight"), best.alias("best"))

    def make_candidate(score: Column, outcome: Column) -> Column:
        return struct(score.alias("score"), outcome.alias("outcome"))

    def update_state(state: Column, k: Column) -> Column:
        score = state["log_weight"] - log(-log(uniform(seed, k)))
        pmf_ratio = (successes - k) / (k + 1) * (draws - k) / (failures - draws + k + 1)
        log_weight = state["log_weight"] + coalesce(log(pmf_ratio), lit(0.0))
        return make_state(log_weight, greatest(state["best"], make_candidate(score, k)))

    initial_state = make_state(
        lit(0.0), make_candidate(lit(float("-inf")), lower_bound)
    )
    return aggregate(sequence(lower_bound, upper_bound), initial_state, update_state)[
        "best"
    ]["outcome"]


def _array_sum(counts: Column) -> Column:
    return aggregate(counts, lit(0).cast("long"), lambda acc, x: acc + x)


def sample_multivariate_hypergeometric(
    counts: Column, draws: Column, seed: Column
) -> Column:
    """Sample the number of draws per category in `counts`, each conditioned on the earlier ones."""

    def make_state(population: Column, remaining: Column, drawn: Column) -> Column:
        return struct(
            population.alias("population"),
            remaining.alias("left"),
            drawn.alias("drawn"),
        )

    def sample_category(state: Column, count: Column) -> Column:
        category_seed = xxhash64(seed, F.size(state["drawn"]))
        return let(
            sample_hypergeometric(
                state["population"], count, state["left"], category_seed
            ),
            lambda k: make_state(
                state["population"] - count,
                state["left"] - k,
                concat(state["drawn"], array(k)),
            ),
        )

    initial_state = make_state(_array_sum(counts), draws, array().cast("array<bigint>"))
    return aggregate(counts, initial_state, sample_category)["drawn"]


def _balanced_shard_capacities(blocks: Column, shards: int) -> Column:
    """Return each `shard` with its capacity (`room`). Capacities differ by at most one block."""

    def shard_capacity(total: Column, shard: Column) -> Column:
        size = integer_divide(total * (shard + 1), lit(shards)) - integer_divide(
            total * shard, lit(shards)
        )
        return struct(shard.alias("shard"), size.alias("room"))

    shard_ids = sequence(lit(0), lit(shards - 1))
    return let(
        blocks,
        lambda total: transform(shard_ids, lambda shard: shard_capacity(total, shard)),
    )


def _split_to_leaves(roots: DataFrame, shards: int, seed: int) -> DataFrame:
    """Bisect each group's shard range (`rooms`) and source `counts` down to one shard per node."""
    capacities, offsets, counts, drawn = map(
        col, ("rooms", "firsts", "counts", "drawn")
    )
    mid = shiftright(F.size(capacities), 1)
    left = F.slice(capacities, 1, mid)
    right = F.slice(capacities, mid + 1, F.size(capacities))
    node_seed = xxhash64(lit(seed), "group", capacities[0]["shard"], F.size(capacities))
    left_counts = sample_multivariate_hypergeometric(
        counts, _array_sum(left["room"]), node_seed
    )

    def make_node(*values: Column) -> Column:
        names = ("rooms", "firsts", "counts")
        return struct(*(value.alias(name) for value, name in zip(values, names)))

    children = array(
        make_node(left, offsets, drawn),
        make_node(
            right,
            zip_with(offsets, drawn, lambda offset, left_count: offset + left_count),
            zip_with(counts, drawn, lambda count, left_count: count - left_count),
        ),
    )
    nodes = roots.withColumn("firsts", transform(counts, lambda count: count * 0))
    for level in range(1, (shards - 1).bit_length() + 1):
        nodes = nodes.withColumn("drawn", left_counts).select("group", inline(children))
        nodes = nodes.filter(F.size(capacities) > 0)
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("group", capacities[0]["shard"])
    return nodes.select("group", capacities[0]["shard"].alias("shard"), offsets, counts)


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Distribute each `source_number`'s `quota` of blocks across the shards.

    Each tree node holds a range of shards and a block count per source. The left child samples
    its share of the blocks and the right child gets the remainder, so quotas are met exactly and
    shard sizes differ by at most one block. Each output row assigns a `shard` a range of a source's
    blocks, starting at rank `first` with length `blocks`. These ranges are disjoint. Source numbers
    must be contiguous from 0.

    A row holds at most `GROUP_SOURCES` counts. With more sources, blocks are first allocated per
    group, treating each group as a single source, and each group's tree then fills its allocated
    capacity. This yields the same distribution and lets the groups run in parallel.
    """
    group = integer_divide("source_number", lit(GROUP_SOURCES)).alias("group")
    ordered_quotas = sort_array(collect_list(struct("source_number", "quota")))["quota"]
    groups = quotas.groupBy(group).agg(
        ordered_quotas.alias("counts"), F.sum("quota").alias("quota")
    )
    if quotas.count() <= GROUP_SOURCES:
        roots = groups.withColumn(
            "rooms", _balanced_shard_capacities(col("quota"), shards)
        )
    else:
        allocations = split_quotas(
            groups.withColumnRenamed("group", "source_number"), shards, seed + 1
        )
        capacities = sort_array(
            collect_list(struct("shard", col("blocks").alias("room")))
        )
        allocations = allocations.groupBy(col("source_number").alias("group")).agg(
            capacities.alias("rooms")
        )
        # The roots are small but compute-heavy, and AQE would coalesce them into a single task.
        num_partitions = quotas.sparkSession.sparkContext.defaultParallelism
        roots = groups.join(allocations, "group").repartition(num_partitions, "group")

    leaves = _split_to_leaves(roots, shards, seed)
    leaves = leaves.select("*", posexplode("counts").alias("place", "blocks"))
    return leaves.filter(col("blocks") > 0).select(
        "shard",
        (col("group") * GROUP_SOURCES + col("place")).alias("source_number"),
        get("firsts", "place").alias("first"),
        "blocks",
    )
