"""Readers for a corpus folder of Parquet tables, and shared settings for the corpus jobs."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from retailmart.llm.bpe import Vocabulary
from retailmart.llm.packing import pack, explode_pieces
from retailmart.llm.quality_classifier import QualityModel
from retailmart.session import apply_defaults
from retailmart.storage.files import FileSystem

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 2048
# Below 0.5, because dropping a good document costs more than keeping a low-quality one.
QUALITY_THRESHOLD = 0.3

# Target partition size for tables too small to give every core an input split.
PARTITION_BYTES = 2 << 20


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet``."""
    return apply_defaults(spark).read.parquet(_path(folder, table))


def read_repartitioned(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Like :func:`read`, but repartition small tables (often one row group) for expensive per-row work."""
    df = read(spark, folder, table)
    n_partitions = (
        FileSystem(spark, folder).size(_path(folder, table)) // PARTITION_BYTES + 1
    )
    if 1 < n_partitions <= spark.sparkContext.defaultParallelism:
        return df.repartition(n_partitions, df[0])
    return df


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` env variable."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.load(os.path.join(folder, TOKENIZER_FILE))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into training sequences and return one row per piece, with its tokens."""
    return explode_pieces(
        pack(docs, load_vocabulary(tokenizer_dir), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    )


def is_language_holdout() -> Column:
    """Flag the 25% of documents whose language label is held out from training."""
    return _assign_fold(4) == 2


def is_quality_holdout() -> Column:
    """Flag the 20% of documents whose quality label is held out from training."""
    return _assign_fold(5) == 0


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on ``documents`` and ``labels``, excluding the holdout set."""
    labels = read(spark, folder, "labels").filter(~is_quality_holdout())
    labels = labels.select("doc_id", col("quality").alias("label"))
    return QualityModel.fit(read_repartitioned(spark, folder, "documents"), labels)


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"
