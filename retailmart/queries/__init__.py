"""Entry points for every job and report, taking a session and a directory of Parquet extracts.

The directory contains ``stg_<table>.parquet`` for each staged table and, for incremental jobs,
``next_<table>.parquet`` with the next batch. Functions that write tables take the warehouse root
as ``output_dir`` and fall back to scratch storage when it is omitted.
"""
