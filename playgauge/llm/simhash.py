"""Near-duplicate detection with SimHash (Charikar, 2002) and Golay-code LSH keys.

The search is exact: any two fingerprints within the Hamming distance threshold end up in the same
group. It runs on distinct fingerprints, so exact duplicates add no search cost.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    bit_count,
    col,
    collect_list,
    concat_ws,
    explode,
    isnull,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from playgauge.llm.components import with_component_ids
from playgauge.llm.golay import flips, compute_lsh_keys
from playgauge.llm.tasks import map_texts, ship_package, iter_text_chunks
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.scratch import ScratchDir, materialize

MAX_DISTANCE = 4
# An LSH key with more fingerprints than this is a hot key and skips the pairwise self-join.
CROWD_SIZE = 32

_SEED = 42


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Return a text's SimHash as a signed long: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text shorter than one shingle
    is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    votes = np.zeros(64, np.int64)
    words = []
    has_shingle = False
    for chunk in iter_text_chunks(text):
        words += chunk.encode().lower().split()
        if len(words) >= shingle_words:
            votes += _compute_bit_votes(words, shingle_words)
            words = words[len(words) - shingle_words + 1 :]
            has_shingle = True
    if not has_shingle:
        votes = _compute_bit_votes(words, len(words))
    return np.packbits(votes > 0).view("<i8").item()


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Groups are the connected components formed by linking fingerprints at most ``max_distance`` bits
    apart. Null and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. Rows with a null id are also linked but never supply the ``component_id``, so it is
    null for a group made up only of such rows.
    """
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"shingles need a word, and the distance must be from 0 to {MAX_DISTANCE}"
        )
    spark = docs_df.sparkSession
    fingerprint_col = map_texts(
        spark, partial(fingerprint, shingle_words=shingle_words), "long"
    )
    fingerprints_df = materialize(
        docs_df.select("doc_id", fingerprint_col.alias("node")), "fingerprints"
    )
    with ScratchDir(spark, "simhash") as scratch:
        nodes_df = scratch.save(
            fingerprints_df.groupBy("node").agg(F.min("doc_id").alias("first_id"))
        )
        edges_df = link_similar_fingerprints(nodes_df, max_distance, scratch)
        components_df = materialize(
            with_component_ids(nodes_df, edges_df, scratch), "groups"
        )
    joined_df = skew_safe_join(fingerprints_df, components_df, ["node"])
    return joined_df.select("doc_id", col("node").alias("fingerprint"), "component_id")


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per group, keeping the smallest id (nulls last).

    Ties on id are broken by the hash of the text, then by the hash of the whole row.
    """
    composite_id = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("digest")
    )
    composite_id_df = docs_df.select(composite_id.alias("doc_id"), "text")
    groups_df = find_near_duplicate_groups(composite_id_df, shingle_words, max_distance)

    # A scalar key on both sides lets the aggregation and the join share one shuffle of the texts.
    def build_join_key(id_struct: Column) -> Column:
        return concat_ws(":", id_struct.digest, id_struct.doc_id).alias("key")

    canonical_keys_df = groups_df.select(build_join_key(col("component_id"))).distinct()
    keyed_df = docs_df.select(build_join_key(composite_id), struct("*").alias("row"))
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return (
        keyed_df.groupBy("key")
        .agg(min_hash_row)
        .join(canonical_keys_df, "key")
        .select("row.*")
    )


def link_similar_fingerprints(
    nodes_df: DataFrame, max_distance: int, scratch: ScratchDir
) -> DataFrame:
    """Return enough ``(a, b)`` edges within ``max_distance`` to connect every such pair of nodes."""
    ship_package(nodes_df.sparkSession)

    def compute_keys(fingerprints: pa.Array) -> pa.Array:
        keys = compute_lsh_keys(fingerprints.to_numpy(), max_distance)
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * keys.shape[1], keys.ravel()
        )

    lsh_key = explode(
        array_distinct(arrow_udf(compute_keys, "array<long>")("node"))
    ).alias("key")
    keyed_df = scratch.save(nodes_df.select("node", lsh_key))
    bucket_sizes_df = keyed_df.groupBy("key").count().filter(col("count") > 1)
    candidates_df = scratch.save(skew_safe_join(keyed_df, bucket_sizes_df, ["key"]))

    small_buckets_df = candidates_df.filter(col("count") <= CROWD_SIZE)
    left_df, right_df = (
        small_buckets_df.select("key", col("node").alias(side)) for side in "ab"
    )
    is_match = (col("a") < col("b")) & (_hamming_distance("a", "b") <= max_distance)
    hot_nodes_df = (
        candidates_df.filter(col("count") > CROWD_SIZE).select("node").distinct()
    )
    pairs_df = left_df.join(right_df, "key").filter(is_match).select("a", "b")
    return pairs_df.union(_link_hot_keys(hot_nodes_df, max_distance))


def _link_hot_keys(hot_nodes_df: DataFrame, max_distance: int) -> DataFrame:
    """Connect the fingerprints of hot keys with work linear in their number.

    Two close fingerprints share a midpoint in Hamming space. Each fingerprint probes every point
    within half the distance, and those probing the same point link to the one nearest to it. A
    point gets no more probes than the size of its Hamming ball (65 for a ``max_distance`` of 2),
    however large the near-duplicate group is.
    """
    masks = np.array(flips(64, math.ceil(max_distance / 2)), np.uint64).view(np.int64)
    probes_df = hot_nodes_df.select("node", explode(lit(masks)).alias("mask"))
    probe = struct(bit_count("mask").alias("steps"), "node")
    return (
        probes_df.groupBy(col("node").bitwiseXOR(col("mask")))
        .agg(sort_array(collect_list(probe))["node"].alias("visitors"))
        .filter(size("visitors") > 1)
        .select(
            col("visitors")[0].alias("a"), explode(F.slice("visitors", 2, len(masks)))
        )
        .toDF("a", "b")
        .filter(_hamming_distance("a", "b") <= max_distance)
    )


def _compute_bit_votes(words: list[bytes], shingle_words: int) -> np.ndarray:
    """Return, per bit, the number of shingle hashes with it set minus the number with it unset."""
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    return 2 * np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(
        0, np.int32
    ) - len(hashes)


def _hamming_distance(a: str, b: str) -> Column:
    return bit_count(col(a).bitwiseXOR(col(b)))
