"""Tests that word-by-word encoding exactly matches the tokenizer library's whole-text output."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playgauge.llm import tokens
from tests.llm.support import (
    reference_token_ids,
    edge_case_texts,
    generate_prose,
    vocabulary_path,
)

WHITE_SPACE = " \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [*WHITE_SPACE, *"ab1.'é日😀<|", "  ", "'s", "'re", "the", "<|endoftext|>"]


def new_encoder(name="byte_bpe_50k.json"):
    return tokens.Encoder(Path(vocabulary_path(name)).read_text(encoding="utf-8"))


def encode(encoder, texts):
    return [
        ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:], 2)
    ]


@pytest.fixture(scope="module")
def encoder():
    return new_encoder()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text())
)
def test_encoding_matches_reference_for_arbitrary_text(encoder, texts):
    assert encode(encoder, texts) == [reference_token_ids(text, 2) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoding_matches_reference_with_small_slices_and_cache(monkeypatch, name):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 1500)
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    texts = [text or "" for _, text in edge_case_texts()] + [
        generate_prose(seed) for seed in range(20)
    ]
    assert encode(new_encoder(name), texts) == [
        reference_token_ids(text, 2, name) for text in texts
    ]


def test_missing_tokenizer_dir_raises_descriptive_error(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        tokens.broadcast_vocabulary(spark)
