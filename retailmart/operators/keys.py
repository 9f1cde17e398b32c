"""Dense surrogate key generation without sorting or shuffling the rows."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from retailmart.operators.frames import create_local_frame

# A file's path and offset take about 200 bytes, so this limit keeps the broadcast under 100 MB.
MAX_BROADCAST_FILES = 500_000


def with_dense_key(df: DataFrame, key_col: str, after: int = 0) -> DataFrame:
    """Prepend a column ``key_col`` with sequential keys ``after + 1``, ``after + 2``, and so on.

    ``df`` must be an unfiltered scan of Parquet files. Each key is the row's index in its file,
    offset by the row count of the preceding files, so task retries produce the same keys. One
    count per file is collected to the driver, which is no larger than the file listing.
    """
    indexed_df = df.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    row_counts = dict(sorted(indexed_df.groupBy("_file").count().collect()))
    first_keys = list(
        zip(row_counts, accumulate(row_counts.values(), initial=after + 1))
    )
    offsets_df = create_local_frame(
        df.sparkSession, "_file string, _first bigint", first_keys
    )
    if len(row_counts) <= MAX_BROADCAST_FILES:
        offsets_df = broadcast(offsets_df)
    key = col("_first") + col("_index")
    return indexed_df.join(offsets_df, "_file").select(key.alias(key_col), *df.columns)
