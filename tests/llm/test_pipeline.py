from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

import corpus_pipeline
from retailmart.llm.corpus import DOCUMENT_COLUMNS
from retailmart.operators.frames import create_local_frame
from retailmart.storage.scratch import materialize, new_scratch_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import values

PASSAGE = prose("passage", 60)
CLEAN = {n: prose(n, 150) for n in range(60)}
# Short enough to pass the quality rules, which are more lenient on short texts.
SHORT_JUNK = {100 + n: junk(4 * n + 2, 30) for n in range(30)}
LONG_JUNK = {200 + n: junk(n, 400) for n in range(8)}
DUPLICATE_DOCS = {
    300: CLEAN[0],
    301: CLEAN[0].replace(" ", "\n"),
    302: CLEAN[1].lower(),
}
SHARED_PASSAGE_DOCS = {
    400: f"{prose(400, 200)} {PASSAGE}",
    401: f"{PASSAGE} {prose(401, 200)}",
    402: PASSAGE,
}
EDGE_CASE_DOCS = dict(enumerate(EDGE_CASE_TEXTS, start=500))
TEXTS = (
    CLEAN
    | SHORT_JUNK
    | LONG_JUNK
    | DUPLICATE_DOCS
    | SHARED_PASSAGE_DOCS
    | EDGE_CASE_DOCS
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_documents(spark, TEXTS.values(), TEXTS).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(n, int(n in CLEAN)) for n in (*CLEAN, *SHORT_JUNK, *LONG_JUNK)]
    create_local_frame(spark, "doc_id long, quality int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_expected_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    retained_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert tuple(docs.columns) == DOCUMENT_COLUMNS
        retained_ids[name] = set(values(docs, "doc_id"))

    assert retained_ids["quality_rules"] & set(SHORT_JUNK)
    assert retained_ids["quality_rules"] - set(SHORT_JUNK) == {
        *CLEAN,
        *DUPLICATE_DOCS,
        *SHARED_PASSAGE_DOCS,
    }
    assert retained_ids["quality_classifier"] == {
        *CLEAN,
        *DUPLICATE_DOCS,
        *SHARED_PASSAGE_DOCS,
    }
    assert retained_ids["simhash_near_dedup"] == {*CLEAN, *SHARED_PASSAGE_DOCS}
    expected_texts = CLEAN | {400: f"{prose(400, 200)} ", 401: prose(401, 200)}
    assert values(docs, "doc_id", "text", "n_chars") == [
        (n, t, len(t)) for n, t in expected_texts.items()
    ]


def test_run_packs_retained_documents_and_cleans_up_intermediate_output(
    spark, folder, tokenizer
):
    scratch_dir = Path(urlparse(new_scratch_path(spark, "any")).path).parent
    existing_markers = set(scratch_dir.rglob("_SUCCESS"))

    chunks_df = corpus_pipeline.run(spark, folder)

    token_counts = dict(values(chunks_df.groupBy("doc_id").sum("length")))
    assert set(token_counts) == {*CLEAN, 400, 401}
    assert token_counts[401] == len(tokenizer.encode(prose(401, 200))) + 1
    assert len(set(scratch_dir.rglob("_SUCCESS")) - existing_markers) == 1

    token_ids = {doc_id: [] for doc_id in token_counts}
    for chunk in chunks_df.orderBy("start").collect():
        token_ids[chunk.doc_id] += np.frombuffer(chunk.tokens, "<u4").tolist()
    expected_texts = CLEAN | {400: f"{prose(400, 200)} ", 401: prose(401, 200)}
    assert token_ids == {
        n: [*tokenizer.encode(text).ids, 1] for n, text in expected_texts.items()
    }


@pytest.mark.parametrize(
    "name, stage", corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_and_empty_input(spark, folder, name, stage):
    texts = [*EDGE_CASE_TEXTS, prose(1), prose(1), prose(2), prose(3, 20_000)]
    docs = make_documents(spark, texts, ids=[*EDGE_CASE_DOCS, 1, 1, None, 3])

    result = stage(
        spark,
        with_conflicting_columns(docs, "kept", "score", "n_words", "fingerprint"),
        folder,
    )

    assert {None, 3} <= set(values(result, "doc_id"))
    assert name == "packing" or tuple(result.columns) == DOCUMENT_COLUMNS
    assert stage(spark, make_documents(spark, []), folder).collect() == []
