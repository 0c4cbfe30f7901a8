"""stratus: a Spark-native pipeline for weather observations.

Landed API responses are flattened into readings and published as JSON messages; the loader
validates messages, quarantines bad ones and appends the rest to a Parquet warehouse table;
analytics views, monitoring reports and CSV exports run over that table, in batch or kept
current by Structured Streaming.
"""
