"""Test corpora with edge cases, and reference implementations of the operators."""

from __future__ import annotations

import os
import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache
from itertools import combinations
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from playgauge.plans.joins import create_local_table

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    },
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}
# Names that collide with the operators' internal or output columns, or that need quoting.
CONFLICTING_COLUMN_NAMES = (
    """row number node key count blob rules found findings digest origin position
    weight curve_index Shard slot statistics quality score n_words n_hit matches identity names
    mention kind new_text piece length ids sequence_id offset vector width _digest _range a.b
    c`d""".split()
)

_SYLLABLES = "ba co de fi gu la me no pi ro su ta ve wo zé".split()
_STOP_WORDS = "the of and a to in is it".split()


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate synthetic sentences. Texts from different seeds have no passages in common."""
    rng, sentences = random.Random(seed), []

    def random_word() -> str:
        if rng.random() < 0.35:
            return rng.choice(_STOP_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))

    while num_words > 0:
        sentence_length = min(num_words, rng.randint(6, 14))
        sentence = " ".join(random_word() for _ in range(sentence_length)).capitalize()
        sentences.append(sentence + rng.choice([". ", ". ", ".\n"]))
        num_words -= sentence_length
    return "".join(sentences).rstrip()


def generate_low_quality_text(seed: int) -> str:
    """Generate prose with one of four kinds of corruption, selected by the seed."""
    words = generate_prose(seed).split()
    corrupted_variants = [
        [f"{word.upper()}!!" for word in words],
        [f"{word}###" for word in words],
        [f"{word} |" for word in words],
        words[:2] * 60,
    ]
    return " ".join(corrupted_variants[seed % len(corrupted_variants)])


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return null, blank, short, non-ASCII and long texts, with duplicate rows, ids and texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "Zwei Wörter"),
        (6, "日本語の文 😀 a\0b \N{NO-BREAK SPACE} İ ſ <|endoftext|> it's"),
        (7, generate_prose(7, 40_000)),
        (8, generate_prose(8)),
        (8, generate_prose(8)),
        (9, generate_prose(8)),
        (10, generate_prose(10)),
        (10, generate_prose(11)),
        (None, generate_prose(12)),
        (None, None),
        (-(2**62), generate_prose(13)),
    ]


def texts_table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_table(spark, list(rows), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def documents(rows: Iterable[tuple]) -> list[tuple]:
    """Build rows for the documents table from (id, text) pairs, leaving some metadata null."""
    return [
        (
            (doc_id, text, ["en", "de", None][i % 3], [None, "web"][i % 2], len(text))
            if text
            else (doc_id, text, None, None, None)
        )
        for i, (doc_id, text) in enumerate(rows)
    ]


def write_corpus(
    data_dir: Path, tables: Mapping[str, Sequence[tuple]], clashes: bool = False
) -> str:
    """Write every corpus table as Parquet. Tables missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        for extra_column in CONFLICTING_COLUMN_NAMES if clashes else ():
            if extra_column not in columns:
                table = table.append_column(
                    extra_column, pa.repeat("extra", len(table))
                )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


@cache
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(
    text: str | None, eos_id: int, name: str = "byte_bpe_50k.json"
) -> list[int]:
    encoding = _tokenizer(vocabulary_path(name)).encode(
        text or "", add_special_tokens=False
    )
    return [*encoding.ids, eos_id]


def id_bytes(token_ids: Iterable[int]) -> bytes:
    return b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)


def brute_force_components(
    ids: Sequence[int | None], are_linked: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each node's degree and the smallest non-null id in its connected component."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for a, b in combinations(range(len(ids)), 2):
        if are_linked(a, b):
            degrees[a] += 1
            degrees[b] += 1
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for node in merged:
                    components[node] = merged
    min_ids = (
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    )
    return list(zip(degrees, min_ids))
