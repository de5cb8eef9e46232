"""Batch jobs. Each takes a Spark session and a data directory and returns its result.

Jobs that write tables also take ``out_dir``. Rerunning with the same ``out_dir`` overwrites
the recomputed data and preserves the rest. If omitted, it defaults to a new directory under
``spark.checkpoint.dir``.
"""
