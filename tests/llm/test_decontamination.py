"""Test suffix arrays and benchmark contamination detection against brute-force search."""

import hashlib
import random
import re
from collections import defaultdict
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playgauge.llm import decontamination, queries
from playgauge.llm.suffix_array import SuffixArray
from playgauge.plans.joins import create_local_table
from tests.llm.support import (
    generate_prose,
    read_rows,
    texts_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

TEXTS = st.lists(
    st.sampled_from(["a ", "a ", "A,", "b\n", "b", "é ", "É_", "\0"]), max_size=25
)


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_matches(text, items, window):
    """Return the positions of matched words and the longest match for each benchmark item."""
    words = split_words(text)
    matched_positions = set()
    matches = []
    for item_id, item_text in items:
        item_words = split_words(item_text)
        candidates = [
            (-length, start, item_start)
            for start in range(len(words))
            for item_start in range(len(item_words))
            if (length := len(commonprefix([words[start:], item_words[item_start:]])))
            >= min(window, len(item_words))
        ]
        matched_positions.update(
            pos
            for length, start, _ in candidates
            for pos in range(start, start - length)
        )
        if candidates:
            length, *starts = min(candidates)
            matches.append((str(item_id), -length, *starts))
    return matched_positions, sorted(matches)


def benchmark_table(spark, items):
    return create_local_table(spark, items, "item_id bigint, text string")


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 2, 900]), max_size=200))
def test_suffixes_are_sorted_up_to_next_separator(symbols):
    text = [*symbols, 0]
    order = SuffixArray(np.array(text)).order.tolist()
    assert sorted(order) == [pos for pos, symbol in enumerate(text) if symbol]
    suffixes = [text[pos : text.index(0, pos)] for pos in order]
    assert suffixes == sorted(suffixes)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(TEXTS.map("".join), min_size=1),
    st.lists(TEXTS.map("".join)),
    st.integers(1, 4),
)
def test_search_shard_matches_brute_force(texts, items, window):
    encoded = decontamination.EncodedTexts.of(pa.array(items, pa.string()))
    item_ids = [str(i) for i in range(len(items))]
    results = decontamination.search_shard(pa.array(texts), encoded, item_ids, window)
    for text, (n_words, spans, matches) in zip(texts, results, strict=True):
        assert n_words == len(split_words(text))
        matched_positions = {pos for span in spans for pos in range(*span)}
        assert (matched_positions, sorted(matches)) == brute_force_matches(
            text, enumerate(items), window
        )


def test_benchmark_overlap_matches_ngram_reference(spark, corpus):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in read_rows(corpus, "benchmark", "item_id", "text"):
        words = split_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))

    def compute_overlap(doc_id, text):
        words = split_words(text)
        matched_positions = set()
        matched_items = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_items.update(map(str, item_ids - {None}))
        digest = hashlib.sha256(",".join(sorted(matched_items)).encode()).hexdigest()
        return (
            doc_id,
            len(words),
            len(matched_positions),
            len(matched_items),
            digest,
            bool(matched_positions),
        )

    expected = [
        compute_overlap(*row)
        for row in read_rows(corpus, "documents", "doc_id", "text")
    ]
    assert not expected or any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, corpus).drop("longest_match"), expected
    )


@pytest.mark.parametrize("block_bytes", [200, 10**6])
def test_matches_are_independent_of_benchmark_block_size(spark, configure, block_bytes):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 2})
    rng = random.Random(0)
    texts = [(doc_id, " ".join(rng.choices("abc", k=25))) for doc_id in range(30)] * 2
    items = [
        (item_id, " ".join(rng.choices("abc", k=item_id + 3))) for item_id in range(12)
    ]
    rows = decontamination.find_contamination(
        texts_table(spark, texts), benchmark_table(spark, items), 5, block_bytes
    ).collect()
    assert_same_rows((row[:2] for row in rows), texts)
    for row in rows:
        matched_positions, matches = brute_force_matches(row.text, items, 5)
        assert (row.n_hit, list(map(tuple, row.matches))) == (
            len(matched_positions),
            matches,
        )


def test_search_shard_handles_single_repeated_word():
    items = decontamination.EncodedTexts.of(pa.array(["la " * 200]))
    results = decontamination.search_shard(
        pa.array(["x " + "la " * 20_000]), items, ["song"], 10
    )
    assert results == [(20_001, [(1, 20_001)], [("song", 200, 1, 0)])]


def test_drops_documents_with_ten_word_overlap_and_preserves_others(spark):
    item_words = generate_prose(0, 40).split()
    excerpts = [item_words[:9], item_words[9:18], [], item_words[5:15], item_words]
    texts = [
        (seed, " ".join([generate_prose(seed), "x", *excerpt]))
        for seed, excerpt in enumerate(excerpts, 1)
    ]
    docs_df = with_conflicting_columns(texts_table(spark, [(None, None), *texts]))
    clean_df = decontamination.drop_contaminated(
        docs_df, benchmark_table(spark, [(1, " ".join(item_words))])
    )
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df, docs_df.collect()[:4])
