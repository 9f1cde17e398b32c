from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from retailmart.llm.quality_classifier import SHARPNESS, QualityModel
from retailmart.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import values

LABELS_SCHEMA = "doc_id long, label int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [prose(n, 30 + n) for n in range(150)] + [
        junk(n, 30 + n) for n in range(100)
    ]
    labels = [(n, int(n < 150)) for n in range(250)] + [
        (0, 1),
        (1, None),
        (2, 7),
        (999, 0),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*texts, None]), "label", "bag"
    )
    return QualityModel.fit(
        docs, create_local_frame(spark, LABELS_SCHEMA, labels), max_examples=200
    )


def test_classifies_unseen_prose_and_junk(spark, model):
    texts = [
        make_text(1000 + n, 40 + 9 * n)
        for make_text in (prose, junk)
        for n in range(20)
    ]

    rows = collect_sorted(model.predict(make_documents(spark, texts)))

    assert len(model.labels) == 200
    assert [row.predicted for row in rows] == [1] * 20 + [0] * 20


def test_score_is_weighted_vote_of_nearest_neighbours(spark, model):
    texts = [f"{prose(n, 60)} {junk(n, 8 + 4 * n)}" for n in range(20)]
    large_k_model = replace(model, neighbours=60)

    scores = [
        row.score
        for row in collect_sorted(large_k_model.predict(make_documents(spark, texts)))
    ]

    for score, vector in zip(scores, model.embed(pa.array(texts)), strict=True):
        nearest = sorted(zip(model.examples @ vector, model.labels), reverse=True)[:60]
        weights, labels = zip(
            *((cosine**SHARPNESS, label) for cosine, label in nearest)
        )
        assert score == pytest.approx(np.average(labels, weights=weights), abs=1e-8)
    assert any(0.05 < score < 0.95 for score in scores)


def test_detects_junk_with_two_training_examples_per_type(spark):
    train_df = make_documents(spark, [*map(junk, range(8)), *map(prose, range(60))])
    labels = create_local_frame(
        spark, LABELS_SCHEMA, [(n, int(n >= 8)) for n in range(68)]
    )
    test_df = make_documents(spark, [*map(junk, range(100, 108)), prose(100)])

    scored_df = QualityModel.fit(train_df, labels).predict(test_df, threshold=0.3)

    assert values(scored_df.filter("predicted = 1"), "doc_id") == [8]


def test_all_tied_neighbours_contribute_to_score(spark):
    docs = make_documents(spark, [prose(0)] * 4)
    labels = create_local_frame(spark, LABELS_SCHEMA, [(0, 1), (1, 0), (2, 0), (3, 0)])

    scored_df = QualityModel.fit(docs, labels, neighbours=1).predict(
        docs, threshold=0.25
    )

    assert values(scored_df, "score", "predicted") == [(0.25, 1)] * 4


def test_scores_edge_cases_and_detects_trailing_junk_in_long_text(spark, model):
    long_text = f"{prose(1, 2000)} {junk(0, 100_000)}"
    docs = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, long_text]), "score", "predicted"
    )

    rows = collect_sorted(model.predict(docs))

    assert [row.score for row in rows[:3]] == [pytest.approx(model.labels.mean())] * 3
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[-1].predicted == 0


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_model = QualityModel.fit(
        make_documents(spark, []), create_local_frame(spark, LABELS_SCHEMA, [])
    )

    assert values(
        empty_model.predict(make_documents(spark, [junk(0), None])), "score"
    ) == [1, 1]
    assert model.predict(make_documents(spark, [])).collect() == []
