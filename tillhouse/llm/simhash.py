"""Near-duplicate detection using connected components of SimHash fingerprints.

Fingerprints are deduplicated before comparison, so a group of exact duplicates costs no more to
compare than a single document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count_if, struct, xxhash64
from xxhash import xxh64_intdigest

from tillhouse.llm.columns import row_to_struct
from tillhouse.llm.pigeonhole import BITS, to_bit_matrix, find_hamming_links
from tillhouse.llm.sieve import split_by_bloom_filter
from tillhouse.operators.graph import connected_components
from tillhouse.session import materialize

HASH_SEED = 42

# The largest batch that cannot overflow a uint16 counter.
_SHINGLES_PER_BATCH = 2**16 - 1


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)):
        bit_counts += to_bit_matrix(batch).sum(axis=0, dtype=np.uint16)
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes()


def simhash_fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash: a long with the bits set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Every occurrence of a shingle
    counts. A text with too few words forms one shingle; null text or text with no words returns 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        packed = b"".join(
            _compute_simhash(text.as_py() or b"", shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(packed, "<i8"))

    return simhash(text.cast("binary"))


def find_simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and near-duplicate group (`component_id`).

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id`
    is the lowest id in the connected component. Null and empty texts have fingerprint 0, which is
    linked like any other. Texts are never truncated. Duplicate rows each get a result.
    `component_id` is null only if every id in the group is null. Empty input returns no rows.
    """
    fingerprints = docs.select(
        "doc_id", simhash_fingerprint(col("text"), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("lowest"))
    distinct = materialize(distinct, "distinct-fingerprints")

    components = connected_components(find_hamming_links(distinct, max_distance))
    assigned = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    assigned = assigned.withColumn("component", coalesce("component", "fingerprint"))
    assigned = materialize(assigned, "fingerprint-groups")
    # Materialized inputs let adaptive execution split skewed partitions in the next two joins.
    component_ids = assigned.groupBy("component").agg(
        F.min("lowest").alias("component_id")
    )
    labelled = assigned.join(materialize(component_ids, "group-names"), "component")
    return fingerprints.join(labelled, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one unchanged row per `find_simhash_groups` group: the one with the lowest id.

    Here null ids sort first, and rows with the same id are distinguished by their text hash. Only
    candidates for removal are shuffled.
    """
    version = struct("doc_id", xxhash64("text").alias("digest")).alias("doc_id")
    groups = find_simhash_groups(
        docs.select(version, "text"), shingle_words, max_distance
    )
    canonical_count = count_if(col("doc_id") == col("component_id")).alias("leaders")
    versions = materialize(
        groups.groupBy("doc_id").agg(canonical_count), "group-leaders"
    )
    is_unique_canonical = col("leaders") == 1

    rows = docs.select(version, row_to_struct(docs).alias("row"))
    rows, retained = split_by_bloom_filter(
        rows, versions.filter(~is_unique_canonical), "doc_id"
    )
    result = retained.union(
        rows.join(versions.filter(is_unique_canonical), "doc_id", "left_semi")
    )
    duplicates = versions.filter(col("leaders") > 1)
    if not duplicates.isEmpty():
        result = result.union(
            rows.join(duplicates, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        )
    return result.select("row.*")
