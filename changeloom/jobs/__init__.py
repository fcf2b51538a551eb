"""Runnable jobs. Each reads its logs, transforms them, writes its outputs and returns the result.

Most take ``(spark, data_dir)``, where ``data_dir`` contains ``<log name>.parquet``. Jobs that write
output also take a ``destination`` directory and return the data read back from it. The default is a
new directory under ``spark.checkpoint.dir``. Streaming jobs also take a ``StreamConfig``.

Jobs that collect child rows into lists take a ``page_size``. When it is set, they emit one row per
page of children instead of one per parent, which keeps row size bounded; see ``operators.lists``.

Unless a job documents otherwise, records without a key are ignored, redelivered records are
deduplicated, and a key is *live* if its latest record is not a tombstone, DELETE or COMMIT.
"""
