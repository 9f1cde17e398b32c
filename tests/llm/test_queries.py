"""Validate corpus queries on the realistic sample against SQL, held-out labels and the tokenizer."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from retailmart.llm import queries
from tests.support.compare import assert_matches_result


@pytest.fixture(scope="module")
def docs(sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.fixture(scope="module")
def quality(sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pydict()
    return dict(zip(labels["doc_id"], labels["quality"]))


@pytest.fixture
def sql(sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    return connection.execute


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_language_detection_accuracy_on_held_out_documents(spark, sample_dir, docs):
    rows = queries.languages(spark, sample_dir).collect()

    assert {row.doc_id: row.held_out for row in rows} == {
        n: assign_fold(n, 4) == 2 for n in docs
    }
    held_out_rows = [row for row in rows if row.held_out]
    assert (
        np.mean([row.lang_pred == docs[row.doc_id]["lang"] for row in held_out_rows])
        > 0.98
    )


def test_quality_classifier_accuracy_on_held_out_documents(
    spark, sample_dir, docs, quality
):
    rows = queries.quality_scores(spark, sample_dir).collect()

    assert {row.doc_id: row.held_out for row in rows} == {
        n: assign_fold(n, 5) == 0 for n in docs
    }
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in quality]
    assert (
        np.mean([row.predicted == quality[row.doc_id] for row in held_out_rows]) > 0.97
    )


def test_rules_match_sql_and_retain_high_quality_documents(
    spark, sample_dir, sql, quality
):
    result_df = spark.createDataFrame(
        queries.quality_rule_results(spark, sample_dir).toArrow()
    )

    assert_matches_result(
        result_df.select(result_df.columns[:7]), sql(queries.BASE_RULES_SQL)
    )
    passed_rows = [
        row
        for row in result_df.collect()
        if not row.base_failed and row.doc_id in quality
    ]
    assert all(row.kept for row in passed_rows if quality[row.doc_id])
    assert np.mean([row.kept for row in passed_rows if not quality[row.doc_id]]) < 0.2


def test_repeated_passages_match_sql(spark, sample_dir, sql):
    result_df = queries.repeated_passages(spark, sample_dir)

    assert_matches_result(result_df, sql(queries.REPEATED_PASSAGES_SQL))


def test_token_digests_match_tokenizer(spark, sample_dir, docs, tokenizer):
    rows = sorted(queries.token_round_trip(spark, sample_dir).collect())

    texts = [docs[row.doc_id]["text"] for row in rows]
    assert [row.doc_id for row in rows] == sorted(docs)
    for row, text, encoding in zip(rows, texts, tokenizer.encode_batch(texts)):
        assert row[1:] == (
            len(encoding),
            sha256(",".join(map(str, encoding.ids))),
            sha256(text),
        )


def test_packing_has_valid_checksums_and_high_utilization(
    spark, sample_dir, docs, tokenizer
):
    chunks = queries.packed_pieces(spark, sample_dir).collect()

    encodings = tokenizer.encode_batch([doc["text"] for doc in docs.values()])
    token_ids = {
        n: np.array([*encoding.ids, 1], "<u4") for n, encoding in zip(docs, encodings)
    }
    for doc_id, start, length, checksum, doc_tokens, _, _ in chunks:
        assert checksum == zlib.crc32(token_ids[doc_id][start : start + length])
        assert doc_tokens == len(token_ids[doc_id])
    total_tokens = sum(chunk.length for chunk in chunks)
    assert total_tokens == sum(map(len, token_ids.values()))
    assert total_tokens > 0.99 * 2048 * len({chunk.sequence_id for chunk in chunks})


def test_main_texts_exclude_footers(spark, sample_dir):
    rows = queries.main_texts(spark, sample_dir).collect()

    assert len(rows) == pq.read_metadata(f"{sample_dir}/pages.parquet").num_rows
    assert all(row.n_chars == len(row.text) > 0 and "©" not in row.text for row in rows)
