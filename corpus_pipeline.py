"""Corpus pipeline that filters, deduplicates and packs raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailmart.llm import stages

STAGES = [
    ("quality_rules", stages.filter_by_rules),
    ("quality_classifier", stages.filter_by_classifier),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("substring_dedup", stages.cut_repeated_passages),
    ("packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents.parquet`` in ``sf_dir`` and return the packed chunks."""
    return stages.run_stages(spark, sf_dir, [stage for _, stage in STAGES])
