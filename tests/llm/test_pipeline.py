"""End-to-end pipeline tests on a small corpus with a test case for each stage."""

from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tests.llm.corpus import plain_ids, generate_text, with_conflicting_columns
from tests.support import create_df

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(25, 100)

# The email address is synthetic.
TEXTS = [
    (1, generate_text(900, 1)),
    (1, generate_text(900, 1)),
    (2, generate_text(900, 1) + " more"),
    (3, None),
    (4, ""),
    (5, "spam " * 200),
    (6, f"{generate_text(80, 6)} {QUESTION} {generate_text(80, 7)}"),
    (7, f"{generate_text(50, 8)} ida@mail.example.com {generate_text(9, 9)}"),
    (8, generate_text(20_000, 10)),
    (None, generate_text(40, 11)),
]


def write_corpus(spark, output_dir, rows) -> str:
    docs = create_df(spark, CORPUS_SCHEMA, [(*row, None, None, None) for row in rows])
    with_conflicting_columns(docs, "kept", "fingerprint").write.parquet(
        f"{output_dir}/documents.parquet"
    )
    benchmark = create_df(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark.write.parquet(f"{output_dir}/benchmark.parquet")
    return str(output_dir)


@pytest.fixture
def stage_inputs(monkeypatch) -> list:
    """Capture the input columns and rows of each stage."""
    captured_inputs = []

    def spy_on(stage):
        def wrapper(spark, docs, location):
            captured_inputs.append((docs.columns, docs.collect()))
            return stage(spark, docs, location)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    return captured_inputs


def test_pipeline_applies_every_stage(spark, tmp_path, stage_inputs):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, TEXTS))
    assert [
        sorted(row.doc_id or 0 for row in rows) for _, rows in stage_inputs[1:]
    ] == [
        [0, 1, 1, 2, 6, 7, 8],
        [0, 1, 6, 7, 8],
        [0, 1, 7, 8],
        [0, 1, 7, 8],
    ]
    assert all(columns == stage_inputs[0][0] for columns, _ in stage_inputs)
    assert all(row.n_chars == len(row.text) for row in stage_inputs[-1][1])

    tokens_by_doc = defaultdict(list)
    for piece in pieces.orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text.replace("ida@mail.example.com", "[EMAIL]")), 0]
        for doc_id, text in TEXTS
        if doc_id in (1, 7, 8, None)
    }


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
