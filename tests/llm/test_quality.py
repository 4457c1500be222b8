"""Test the quality classifier against reference formulas and held-out labels."""

import zlib

import numpy as np
import pytest

from playgauge.llm import quality, queries, tasks
from playgauge.plans.joins import create_local_table
from tests.llm.support import (
    documents,
    generate_low_quality_text,
    edge_case_texts,
    generate_prose,
    read_rows,
    texts_table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, executed_plans

EXAMPLES = [
    (
        doc_id,
        (
            generate_low_quality_text(doc_id)
            if doc_id % 3 == 0
            else generate_prose(doc_id)
        ),
    )
    for doc_id in range(90)
]
LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in EXAMPLES]


def held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def labels_table(spark, rows):
    return create_local_table(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    features_df = quality.extract_document_features(texts_table(spark, EXAMPLES))
    noisy_labels_df = labels_table(
        spark, [*LABELS, *LABELS[:9], (1, None), (None, 0), (2, 5)]
    )
    return quality.fit_quality_model(
        features_df, noisy_labels_df, pooling=0.2, ridge=0.3
    )


def test_scores_every_row(spark, corpus):
    rows = queries.quality_scores(spark, corpus).collect()
    assert_same_rows(
        (row[:1] for row in rows), read_rows(corpus, "documents", "doc_id")
    )
    for row in rows:
        assert 0 <= row.score <= 1
        assert (row.held_out, row.predicted) == (held_out(row.doc_id), row.score >= 0.3)


def test_held_out_accuracy_in_both_classes(spark, large_data):
    labels = dict(read_rows(large_data, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, large_data).filter("held_out").collect()
    for label in (0, 1):
        is_correct = [
            row.predicted == label for row in rows if labels.get(row.doc_id) == label
        ]
        assert len(is_correct) > 50 and np.mean(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def compute_scores(labels):
        tables = {"documents": documents(EXAMPLES), "labels": labels}
        return queries.quality_scores(
            spark, write_corpus(tmp_path_factory.mktemp("fit"), tables)
        )

    flipped_labels = [(doc_id, label ^ held_out(doc_id)) for doc_id, label in LABELS]
    assert flipped_labels != LABELS
    assert_same_rows(compute_scores(flipped_labels), compute_scores(LABELS))


def test_log_densities_match_explicit_covariance_inverse(model):
    features = np.array([quality.text_statistics(text) for _, text in EXAMPLES])
    features_by_class = [
        features[[label == class_label for _, label in LABELS]]
        for class_label in (0, 1)
    ]
    pooled_covariance = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in features_by_class
    ) / len(features)
    shrinkage_target = np.diag(np.maximum(features.var(0), 0.05))
    for samples, density in zip(features_by_class, (model.bad, model.good)):
        covariance = (
            0.7 * (0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled_covariance)
            + 0.3 * shrinkage_target
        )
        centred = features - samples.mean(0)
        squared_distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        expected = -(squared_distances + np.linalg.slogdet(covariance).logabsdet) / 2
        assert density.log_density(features) == pytest.approx(expected)


def test_statistics_are_independent_of_text_chunk_size(monkeypatch):
    expected = [quality.text_statistics(text) for _, text in EXAMPLES]
    monkeypatch.setattr(tasks, "_STRETCH_CHARS", 50)
    assert [quality.text_statistics(text) for _, text in EXAMPLES] == expected


def test_end_of_long_text_affects_score(model):
    clean_prefix = generate_prose(1, 300)
    texts = [
        clean_prefix,
        " ".join(
            [
                clean_prefix,
                *(generate_low_quality_text(4 * seed + 1) for seed in range(30)),
            ]
        ),
    ]
    clean_score, corrupted_score = model.probabilities(
        np.array(list(map(quality.text_statistics, texts)))
    )
    assert clean_score > 0.9 and corrupted_score < 0.1


def test_training_evaluates_feature_udf_once(spark, model):
    with executed_plans(spark) as plans:
        docs_df = texts_table(spark, [*EXAMPLES, (1000, generate_low_quality_text(0))])
        trained_model = quality.train_quality_model(
            docs_df, labels_table(spark, LABELS)
        )
    assert "".join(plans).count("ArrowEvalPython") == 1
    assert trained_model.bad.mean == pytest.approx(model.bad.mean)


def test_filter_leaves_retained_rows_unchanged(spark, model):
    rows = [
        (1, generate_prose(500)),
        (1, generate_prose(500)),
        (None, generate_prose(501)),
        (2, generate_low_quality_text(500)),
        (3, None),
    ]
    docs_df = with_conflicting_columns(texts_table(spark, rows))
    assert_same_rows(quality.filter_by_quality(docs_df, model), docs_df.collect()[:3])


@pytest.mark.parametrize(("labels", "prior"), [([], 1 / 2), ([(4, 1), (5, 1)], 3 / 4)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, prior):
    scored_df = quality.score_documents(
        texts_table(spark, edge_case_texts()), labels_table(spark, labels)
    )
    expected = [
        (doc_id, prior if (text or "").strip() else 0.0)
        for doc_id, text in edge_case_texts()
    ]
    assert_same_rows(scored_df, expected)
