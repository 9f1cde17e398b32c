"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes the session, the remaining documents and the corpus directory. All but the last
return only the columns of ``documents``, dropping any extra input columns. See each stage's
operator for how it handles nulls, duplicate rows and empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from retailmart.llm import corpus, quality_rules, simhash
from retailmart.llm.corpus import DOCUMENT_COLUMNS
from retailmart.llm.substring_dedup import remove_repeated_passages
from retailmart.storage.scratch import materialize_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_by_rules(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or match no reference language."""
    flagged_df = quality_rules.apply_rules(docs, quality_rules.fit_references(docs))
    return flagged_df.filter("kept").select(*DOCUMENT_COLUMNS)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that the classifier rejects.

    The classifier is trained on the unfiltered corpus because few low-quality examples remain at
    this stage.
    """
    scored_df = corpus.train_quality_model(spark, corpus_dir).predict(
        docs, corpus.QUALITY_THRESHOLD
    )
    return scored_df.filter("predicted = 1").select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Remove repeated passages, drop documents that lose every word, and recompute ``n_chars``."""
    deduped_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return retained_df.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack the documents into sequences and return each chunk with its position and tokens."""
    return corpus.pack_documents(docs)


def run_stages(
    spark: SparkSession, corpus_dir: str, stages: Sequence[Stage]
) -> DataFrame:
    """Run the stages in order on the corpus documents, materializing each result as Parquet.

    A stage's input and scratch data are deleted as soon as its output is written.
    """
    if not stages:
        return corpus.read_repartitioned(spark, corpus_dir, "documents")
    *upstream, last_stage = stages
    return materialize_with_cleanup(
        spark,
        lambda: last_stage(spark, run_stages(spark, corpus_dir, upstream), corpus_dir),
    )
