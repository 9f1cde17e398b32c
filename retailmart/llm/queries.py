"""Queries that run each operator on a full corpus table and return compact, verifiable results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length, lower, lpad, sha2, size

from retailmart.llm import bpe, corpus, quality_rules, simhash
from retailmart.llm.columns import clean_text, split_on_whitespace
from retailmart.llm.embedding_dedup import find_near_duplicate_vectors
from retailmart.llm.html_extraction import MainTextModel
from retailmart.llm.language_id import LanguageModel
from retailmart.llm.substring_dedup import remove_repeated_passages

# Reference DuckDB SQL over a view of the table; tests compare the Spark results against it.
_WORDS_SQL = r"""
texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
"""

REPEATED_PASSAGES_SQL = f"""
WITH {_WORDS_SQL},
windows AS (
    SELECT *, if(count(*) OVER ahead = 35, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
counted AS (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id"""

BASE_RULES_SQL = rf"""
WITH {_WORDS_SQL},
windows AS (
    SELECT *, if(count(*) OVER ahead = 8, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
counted AS (SELECT *, count(passage) OVER (PARTITION BY doc_id, passage) > 1 AS twice FROM windows),
judged AS (
    SELECT *, bool_or(twice) OVER (PARTITION BY doc_id ORDER BY place ROWS 7 PRECEDING) AS covered
    FROM counted),
repeats AS (SELECT doc_id, count(*) FILTER (covered) AS covered FROM judged GROUP BY doc_id),
lined AS (SELECT *, regexp_extract_all(text, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines FROM texts)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)"""


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, excluding ``held_out`` documents from training."""
    held_out = corpus.is_language_holdout()
    model = LanguageModel.fit(
        corpus.read(spark, corpus_dir, "documents").filter(~held_out)
    )
    predictions = model.predict(
        corpus.read_repartitioned(spark, corpus_dir, "documents")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality, excluding ``held_out`` labels from training."""
    docs = corpus.read_repartitioned(spark, corpus_dir, "documents")
    scored = corpus.train_quality_model(spark, corpus_dir).predict(
        docs, corpus.QUALITY_THRESHOLD
    )
    held_out = corpus.is_quality_holdout().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, ads and comments."""
    model = MainTextModel.fit(corpus.read(spark, corpus_dir, "pages"))
    pages = model.extract(corpus.read_repartitioned(spark, corpus_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Find each vector's near duplicates (cosine similarity >= 0.95) and connected component."""
    return find_near_duplicate_vectors(corpus.read(spark, corpus_dir, "embeddings"))


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the words removed as repeated 35-grams per document, and hash the remaining text."""
    deduped = remove_repeated_passages(
        corpus.read_repartitioned(spark, corpus_dir, "documents")["doc_id", "text"]
    )
    remaining_text = array_join(split_on_whitespace(clean_text("text")), " ")
    return deduped.select(
        "doc_id", "n_words", "n_removed", _sha256(remaining_text).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return corpus.pack_documents(
        corpus.read(spark, corpus_dir, "documents"), tokenizer_dir
    ).drop("tokens")


def quality_rule_results(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's counts, distances to the best-matching language and ``kept`` flag."""
    docs = corpus.read_repartitioned(spark, corpus_dir, "documents")
    references = quality_rules.fit_references(docs)
    results = quality_rules.apply_rules(
        docs.select("doc_id", "text", "lang"), references
    )
    return results.drop("text", "lang")


def token_round_trip(
    spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    docs = corpus.read_repartitioned(spark, corpus_dir, "documents")
    return bpe.round_trip(docs, corpus.load_vocabulary(tokenizer_dir)).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(array_join(col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(col("decoded")).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group (Hamming distance <= 3)."""
    groups = simhash.find_near_duplicate_groups(
        corpus.read_repartitioned(spark, corpus_dir, "documents")
    )
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def _sha256(text: Column) -> Column:
    return sha2(text.cast("binary"), 256)
