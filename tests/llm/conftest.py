import math

import pytest

from tests.llm.support import (
    documents,
    generate_low_quality_text,
    edge_case_texts,
    generate_prose,
    write_corpus,
)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Create a data directory with edge-case rows and conflicting extra columns in every table."""
    benchmark_text = generate_prose(900, 30)
    # The credentials and email address are fake test values.
    injected_docs = [
        (20, f"{generate_prose(20)} {benchmark_text.lower()} {generate_prose(21)}"),
        (21, f'{generate_prose(22)} 😀 token = "{"0a" * 20}" and AKIA{"X7" * 8}'),
        (22, f"{generate_prose(23)} jo.doe@mail.example.com {generate_prose(24)}"),
        (23, generate_prose(25, 3000)),
        (24, generate_prose(25, 3000) + " Postscript."),
    ]
    high_quality_docs = [
        (doc_id, generate_prose(doc_id, 20 + doc_id % 7 * 90))
        for doc_id in range(100, 160)
    ]
    low_quality_docs = [
        (doc_id, generate_low_quality_text(doc_id)) for doc_id in range(200, 240)
    ]
    labels = [(doc_id, 1) for doc_id, _ in high_quality_docs] + [
        (doc_id, 0) for doc_id, _ in low_quality_docs
    ]
    tables = {
        "documents": documents(
            [*edge_case_texts(), *injected_docs, *high_quality_docs, *low_quality_docs]
        ),
        "labels": [*labels, labels[0], (101, None), (None, 1), (102, 7), (999, 0)],
        "benchmark": [
            (10, benchmark_text),
            (9, benchmark_text),
            (9, benchmark_text),
            (2, None),
            (3, "?!"),
            (None, "zwei"),
        ],
        "pages": [(1, None, None), (None, "u", "<p>Text"), (2, "u", ""), (2, "u", "")],
        "embeddings": [
            *[(1, [1, 2], 0)] * 2,
            (2, [1, 2.01], 0),
            (None, [1, 2], 0),
            (3, [1, 2], None),
            (4, None, 0),
            (5, [1, math.nan], 0),
            (6, [2, -1], 0),
        ],
    }
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), tables, clashes=True)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["medium_data", "odd_corpus", "empty_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)
