"""Structured Streaming jobs that update tables incrementally as rows and files arrive.

Rows may arrive years late and must still be processed, so no stream uses a watermark. Keys are
deduplicated in Spark's state store, with the same aggregations as the batch pipeline. Each
micro-batch writes only its changes. A stream must be the sole writer of its tables from the start.
"""
