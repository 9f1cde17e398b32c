import pytest
from pyspark.sql.functions import col, when, xxhash64

from retailmart.operators.joins import lookup_join, semi_join
from tests.support.compare import values

SMALL_SKEW_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of_hot_lookup(spark, configure, capsys):
    """Return a function that runs a skewed lookup join and returns its executed plan.

    The lookup table comes directly from an aggregation, and a third of the input rows share one join key.
    """
    configure(SMALL_SKEW_THRESHOLDS)

    def get_executed_plan(how):
        join_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 10_000)
        skewed_df = spark.range(0, 30_000, numPartitions=8).select(
            join_key.alias("id"), xxhash64("id")
        )
        lookup_df = (
            spark.range(20_000).groupBy((col("id") % 10_000).alias("id")).count()
        )
        joined_df = lookup_join(skewed_df, lookup_df, "id", how)
        assert len(joined_df.collect()) == 30_000
        joined_df.explain()
        return capsys.readouterr().out

    return get_executed_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skewed_partition_is_split(plan_of_hot_lookup, how):
    assert "skew=true" in plan_of_hot_lookup(how)


def test_skew_is_detected_with_thousands_of_partitions(plan_of_hot_lookup, configure):
    configure({"spark.sql.shuffle.partitions": "2500"})
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    configure({"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k"})

    assert "skew=true" in plan_of_hot_lookup("inner")


def test_semi_join_does_not_duplicate_rows(spark):
    right_df = spark.range(10).select((col("id") % 2).alias("id"))

    assert values(semi_join(spark.range(5), right_df, "id"), "id") == [0, 1]
