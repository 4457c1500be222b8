"""Test the corpus pipeline end to end on a corpus with known edge cases."""

import pytest

import corpus_pipeline
from playgauge.llm.settings import read_table
from tests.llm.support import id_bytes, reference_token_ids
from tests.support import assert_same_rows, file_states, group_values_by_key


@pytest.fixture(scope="module")
def output(spark, odd_corpus, tmp_path_factory):
    """Return each stage's output from a run that fails in its third stage and is resumed."""

    def failing_stage(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id != 8 OR doc_id IS NULL) IS NULL")

    output_dir = tmp_path_factory.mktemp("pipeline")
    stages = corpus_pipeline.STAGES
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
        )
        with pytest.raises(Exception, match="is not true"):
            corpus_pipeline.run(spark, odd_corpus, str(output_dir))
    files_before_resume = file_states(output_dir / "near_duplicates")
    corpus_pipeline.run(spark, odd_corpus, str(output_dir))
    assert file_states(output_dir / "near_duplicates") == files_before_resume
    return {name: spark.read.parquet(str(output_dir / name)) for name, _ in stages}


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_stages_before_packing_preserve_schema(spark, odd_corpus, output):
    *cleaned_dfs, _ = output.values()
    input_dtypes = read_table(spark, odd_corpus, "documents").dtypes
    assert [df.dtypes for df in cleaned_dfs] == [input_dtypes] * 4


def test_removes_low_quality_and_blank_texts_and_keeps_prose(output):
    retained_ids = ids(output["quality"])
    assert retained_ids >= {7, 8, 9, 10, None, 22, 23, 24, *range(100, 160)}
    assert retained_ids.isdisjoint({1, 2, 3, *range(200, 240)})


def test_removes_exact_and_near_duplicates(output):
    assert ids(output["quality"]) - ids(output["near_duplicates"]) == {9, 24}
    assert output["near_duplicates"].filter("doc_id = 8").count() == 1


def test_removes_contaminated_documents(output):
    input_ids = ids(output["near_duplicates"])
    assert 20 in input_ids and ids(output["decontamination"]) == input_ids - {5, 20}


def test_pii_stage_changes_only_documents_with_pii(output):
    before, after = (
        set(output[name].collect()) for name in ("decontamination", "personal_data")
    )
    (old_row,), (new_row,) = before - after, after - before
    assert old_row.doc_id == new_row.doc_id == 22 and "jo.doe" not in new_row.text


def test_packed_tokens_match_cleaned_texts(output):
    texts = (
        output["personal_data"]
        .filter("doc_id != 10")
        .select("doc_id", "text")
        .collect()
    )
    chunks_df = (
        output["packing"]
        .filter("doc_id != 10")
        .orderBy("piece")
        .select("doc_id", "ids")
    )
    assert_same_rows(
        [
            (doc_id, b"".join(chunks))
            for (doc_id,), chunks in group_values_by_key(chunks_df.collect()).items()
        ],
        [(doc_id, id_bytes(reference_token_ids(text, 0))) for doc_id, text in texts],
    )


def test_empty_corpus_yields_empty_output_with_same_schema(spark, empty_corpus, output):
    packed_df = corpus_pipeline.run(spark, empty_corpus)
    assert packed_df.dtypes == output["packing"].dtypes and packed_df.isEmpty()
