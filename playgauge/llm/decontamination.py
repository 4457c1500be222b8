"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per
shard, and binary-searches it for every suffix of every benchmark item. This yields the longest
exact matches and their positions. Words are compared as text rather than by hash, and the corpus is
not shuffled. A word outside the benchmark vocabulary cannot be part of a match, so it acts as a
suffix terminator.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    greatest,
    lit,
    sha2,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from playgauge.llm.suffix_array import MatchLevel, SuffixArray
from playgauge.llm.tasks import (
    to_binary_array,
    sizes_to_offsets,
    concat_ranges,
    ship_package,
    batch_by_bytes,
    utf8_view,
    sanitize_text,
)
from playgauge.plans.joins import skew_safe_join
from playgauge.plans.scratch import materialize

_SEARCH_RESULT_TYPE = """struct<
    n_words bigint,
    spans array<struct<start bigint, end bigint>>,
    matches array<struct<item_id string, length bigint, start bigint, item_start bigint>>
>"""
_SHARD_BYTES = 4 << 20
_OCCURRENCE_BATCH_SIZE = 500_000
_ITEM_OVERHEAD_BYTES = 32

# Translation table that lowercases ASCII letters and maps delimiters (non-alphanumeric ASCII) to 0.
_WORD_BYTE_TABLE = bytes(
    ord(chr(byte).lower()) if chr(byte) in string.ascii_letters + string.digits else 0
    for byte in range(128)
) + bytes(range(128, 256))

BenchmarkItem = tuple[str | None, str]


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Annotate each row with the overlap between its ``text`` and benchmark items ``(item_id, text)``.

    A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A window is
    ``window`` consecutive words of an item, or the entire item if it is shorter. Adds:

    - ``n_words``, the word count, and ``n_hit``, the number of words covered by a matching window;
    - ``matches``: for each item with a matching window, its ``item_id`` as a string and its longest
      match (the earliest on ties) as ``length``, ``start`` and ``item_start``, measured in words.

    Documents and items with null text or no words never match. Duplicate documents are preserved,
    duplicate items count once, and items with a null ID can still match.

    The benchmark is broadcast in blocks of about ``block_bytes``. Each additional block requires
    another pass over the corpus, and the hits from all blocks are joined on the text digest.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs_df.sparkSession
    df = docs_df.select(struct("*").alias("row"), sanitize_text().alias("text"))
    digest = unhex(sha2("text", 256)).alias("digest")

    blocks = _iter_benchmark_blocks(benchmark_df, block_bytes)
    prior_hit_dfs = []
    block = next(blocks)
    for next_block in blocks:
        results_df = df.select(
            digest, _search_benchmark_block(spark, block, window).alias("found")
        )
        prior_hit_dfs.append(
            materialize(results_df.filter(F.size("found.spans") > 0), "hits")
        )
        block = next_block
    df = df.select(
        "row",
        digest,
        array(_search_benchmark_block(spark, block, window)).alias("found"),
    )
    if prior_hit_dfs:
        hits_by_digest = reduce(DataFrame.union, prior_hit_dfs).groupBy("digest")
        df = skew_safe_join(
            df,
            hits_by_digest.agg(collect_set("found").alias("earlier")),
            ["digest"],
            "left",
        )
        df = df.withColumn("found", concat("found", coalesce("earlier", array())))

    annotated_row = (
        col("row")
        .withField("n_words", col("found")[0].n_words)
        .withField("n_hit", _count_covered_words(flatten("found.spans")))
        .withField("matches", sort_array(array_distinct(flatten("found.matches"))))
    )
    return df.select(annotated_row.alias("row")).select("row.*")


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, window: int = 10
) -> DataFrame:
    """Drop rows that contain a window of any benchmark item, leaving the other rows unchanged."""
    df = docs_df.select(struct("*").alias("original"), "text")
    return (
        find_contamination(df, benchmark_df, window)
        .filter("n_hit = 0")
        .select("original.*")
    )


class EncodedTexts(NamedTuple):
    """Texts encoded as a flat array of word IDs. Text ``i`` starts at ``bounds[i]`` and ends with 0."""

    symbols: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array | None = None) -> EncodedTexts:
        """Encode words as 1-based vocabulary IDs, mapping out-of-vocabulary words to 0.

        By default, the vocabulary is built from ``texts``.
        """
        content, text_bounds = utf8_view(texts)
        normalized = np.frombuffer(
            content.tobytes().translate(_WORD_BYTE_TABLE), np.uint8
        )
        delimited = np.insert(normalized, text_bounds, 0)
        in_word = delimited != 0
        starts, ends = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T
        words = to_binary_array(delimited[in_word], sizes_to_offsets(ends - starts))
        vocabulary = words.unique() if vocabulary is None else vocabulary
        word_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy() + 1
        separator_counts = np.arange(len(text_bounds))
        word_bounds = np.searchsorted(starts, text_bounds + separator_counts)
        return cls(
            np.insert(word_ids, word_bounds[1:], 0),
            word_bounds + separator_counts,
            vocabulary,
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds) - 1

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index of each position and its word offset within that text."""
        text_indices = np.searchsorted(self.bounds, positions, "right") - 1
        return text_indices, positions - self.bounds[text_indices]


def search_shard(
    texts: pa.Array, items: EncodedTexts, item_ids: Sequence[str | None], window: int
) -> list[tuple[int, list, list]]:
    """Return each text's word count, matched word spans and longest match per item."""
    shard = EncodedTexts.of(texts, items.vocabulary)
    suffix_array = SuffixArray(shard.symbols)
    min_lengths = np.repeat(np.clip(items.counts, 1, window), items.counts + 1)
    window_ends = np.zeros(len(shard.symbols), np.int64)
    longest_matches = {}
    for level in suffix_array.search(items.symbols):
        windows = level.select(min_lengths[level.starts] == level.length)
        low, first_indices = np.unique(windows.low, return_index=True)
        positions = suffix_array.order[
            concat_ranges(low, windows.high[first_indices] - low)
        ]
        window_ends[positions] = positions + level.length
        candidates = level.select(min_lengths[level.starts] <= level.length)
        for text_idx, item_idx, *starts in _find_terminal_matches(
            candidates, suffix_array, shard, items
        ):
            match = (-level.length, *starts)
            longest_matches[text_idx, item_idx] = min(
                match, longest_matches.get((text_idx, item_idx), match)
            )

    results = [(count, [], []) for count in shard.counts.tolist()]
    is_hit = np.maximum.accumulate(window_ends) > np.arange(len(window_ends))
    starts, ends = np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    for text_idx, start, size in np.column_stack(
        [*shard.locate(starts), ends - starts]
    ).tolist():
        results[text_idx][1].append((start, start + size))
    for (text_idx, item_idx), (
        negated_length,
        start,
        item_start,
    ) in longest_matches.items():
        results[text_idx][2].append(
            (item_ids[item_idx], -negated_length, start, item_start)
        )
    return results


def _find_terminal_matches(
    level: MatchLevel,
    suffix_array: SuffixArray,
    shard: EncodedTexts,
    items: EncodedTexts,
) -> Iterator[list[int]]:
    """Yield ``[text_idx, item_idx, start, item_start]`` for the earliest matches of exactly ``level.length``."""
    if not len(level.starts):
        return
    # Deduplicate first, since a repetitive item has many suffixes with identical occurrences.
    dedup_keys = [
        items.locate(level.starts)[0],
        level.low,
        level.next_low,
        level.next_high,
    ]
    level = level.select(
        np.unique(np.column_stack(dedup_keys), axis=0, return_index=True)[1]
    )
    lows = np.concatenate([level.low, level.next_high])
    sizes = np.concatenate([level.next_low - level.low, level.high - level.next_high])
    suffixes = np.tile(level.starts, 2)
    batch_ids = np.cumsum(sizes) // _OCCURRENCE_BATCH_SIZE
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        text_idx, start = shard.locate(
            suffix_array.order[concat_ranges(lows[in_batch], sizes[in_batch])]
        )
        item_idx, item_start = items.locate(
            np.repeat(suffixes[in_batch], sizes[in_batch])
        )
        order = np.lexsort([item_start, start])
        earliest = order[
            np.unique(
                (text_idx * len(items.bounds) + item_idx)[order], return_index=True
            )[1]
        ]
        yield from np.column_stack([text_idx, item_idx, start, item_start])[
            earliest
        ].tolist()


def _iter_benchmark_blocks(
    benchmark_df: DataFrame, block_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield at least one block of items. Only a single-item block can exceed ``block_bytes``."""
    items_df = benchmark_df.select(col("item_id").cast("string"), sanitize_text())
    block, used_bytes = [], 0
    for item_id, text in items_df.toLocalIterator():
        item_bytes = len(text.encode()) + _ITEM_OVERHEAD_BYTES
        if block and used_bytes + item_bytes > block_bytes:
            yield block
            block, used_bytes = [], 0
        block.append((item_id, text))
        used_bytes += item_bytes
    yield block


def _search_benchmark_block(
    spark: SparkSession, block: list[BenchmarkItem], window: int
) -> Column:
    ship_package(spark)
    broadcast_block = spark.sparkContext.broadcast(block)
    spark_type = DataType.fromDDL(_SEARCH_RESULT_TYPE)
    arrow_type = to_arrow_type(spark_type)

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids = [item_id for item_id, _ in broadcast_block.value]
        items = EncodedTexts.of(
            pa.array([text for _, text in broadcast_block.value], pa.string())
        )
        for texts in batches:
            shards = batch_by_bytes(texts, _SHARD_BYTES)
            results = [
                row
                for shard in shards
                for row in search_shard(shard, items, item_ids, window)
            ]
            yield pa.array(results, arrow_type)

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return arrow_udf(search, spark_type).asNondeterministic()("text")


def _count_covered_words(spans: Column) -> Column:
    """Count the words in the union of the given spans."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc.end, span.end)
        word_count = acc.words + end - greatest(acc.end, span.start)
        return struct(word_count.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    initial = struct(zero.alias("words"), zero.alias("end"))
    return aggregate(sort_array(spans), initial, merge_span).words
