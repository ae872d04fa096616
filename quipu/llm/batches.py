"""How many rows Spark hands to Python at once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs started inside pass at most ``rows`` rows to Python at a time, so
    that a task holds few whole texts; the session's setting returns after."""
    before = spark.conf.get(KEY)
    spark.conf.set(KEY, str(min(int(before), rows) if int(before) > 0 else rows))
    try:
        yield
    finally:
        spark.conf.set(KEY, before)
