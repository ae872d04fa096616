"""Publishing to the reporting store and keeping it trimmed.

The reporting store is addressed as a Parquet folder per table.  Exports
decrypt every binary column (the store holds readable text), full exports
overwrite, windowed exports replace exactly one inclusive date window (and
optionally one slice), and retention deletes rows older than the first day of
the year two years back.  Every write reports the rows it wrote, counted by an
observation on the written plan rather than by a second scan.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Mapping, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quipu.functions.crypto import decrypt_binary_columns
from quipu.operators.tables import ensure_table, read_back, replace_where

AUDIT_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("rows_written", LongType()),
    StructField("seconds", DoubleType()),
])


def observed_write(df: DataFrame, path: str, mode: str = "overwrite",
                   partition_by: Sequence[str] = ()) -> tuple[int, float]:
    """Write ``df`` and return (rows written, elapsed seconds).  The row
    count is an observed metric of the write job itself."""
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    t0 = time.perf_counter()
    writer = counted.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    elapsed = time.perf_counter() - t0
    return int(obs.get["rows"]), elapsed


def write_with_audit(spark: SparkSession, tables: Mapping[str, DataFrame],
                     sink_root: str) -> DataFrame:
    """Write each table in full under ``sink_root`` and return one audit row
    per table (name, rows written, seconds)."""
    rows = []
    for name, df in tables.items():
        n, secs = observed_write(df, f"{sink_root}/{name}")
        rows.append((name, n, float(secs)))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def export_full(df: DataFrame, sink: str, key: str | bytes | None = None) -> tuple[int, float]:
    """Replace the sink with ``df``, every binary column decrypted to text."""
    out = decrypt_binary_columns(df, key) if key is not None else df
    return observed_write(out, sink)


def window_predicate(date_col: str, start: dt.date | str | None, end: dt.date | str | None,
                     slice_col: str | None = None, slice_value: str | None = None,
                     month_col: str | None = None) -> F.Column:
    """Inclusive date window, optionally restricted to one slice.  A missing
    bound is an error: a window export must never become a full overwrite.
    With ``month_col``, which holds the first day of the date's month and
    partitions the table, only the window's months are read."""
    if start in (None, "") or end in (None, ""):
        raise ValueError("a window export needs both a start and an end date")
    pred = F.col(date_col).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if month_col is not None:
        months = [F.trunc(F.lit(day).cast("date"), "month") for day in (start, end)]
        pred = pred & F.col(month_col).between(*months)
    if slice_col is not None:
        pred = pred & (F.col(slice_col) == F.lit(slice_value))
    return pred


def export_window(source: DataFrame, sink: str, date_col: str,
                  start: dt.date | str | None, end: dt.date | str | None,
                  slice_col: str | None = None, slice_value: str | None = None,
                  partition_by: Sequence[str] = (), key: str | bytes | None = None,
                  month_col: str | None = None) -> int:
    """Delete the window from the sink and append the source's rows in it.

    Returns the number of rows appended.  Re-running with the same source
    leaves the same sink.  With ``month_col`` the sink is also partitioned by
    the month of the date, so an export rewrites the window's months only.
    """
    pred = window_predicate(date_col, start, end, slice_col, slice_value, month_col)
    spark = source.sparkSession
    out = decrypt_binary_columns(source, key) if key is not None else source
    if month_col is not None:
        out, partition_by = out.withColumn(month_col, F.trunc(date_col, "month")), [*partition_by, month_col]
    new = out.where(pred)
    ensure_table(new, sink, partition_by)
    return replace_where(spark, sink, new, pred, partition_by, schema=new.schema)


def retention_cutoff(today: dt.date | None = None, months: int = 24,
                     zone: str = "America/Guayaquil") -> dt.date:
    """First day of the year ``months`` months before ``today`` (default: the
    current date in ``zone``)."""
    today = today or dt.datetime.now(ZoneInfo(zone)).date()
    y, m = today.year, today.month - months
    while m <= 0:
        y, m = y - 1, m + 12
    return dt.date(y, 1, 1)


def apply_retention(spark: SparkSession, path: str, date_col: str, schema: StructType,
                    today: dt.date | None = None, months: int = 24,
                    partition_by: Sequence[str] = (), month_col: str | None = None) -> dt.date:
    """Delete rows dated before the retention cutoff, in place.  Rows with a
    null date are kept.  Returns the cutoff.  With ``month_col`` (see
    :func:`export_window`) only months before the cutoff are read."""
    cutoff = retention_cutoff(today, months)
    empty = spark.createDataFrame([], schema)
    old = F.col(date_col) < F.lit(cutoff)
    if month_col is not None:
        old, partition_by = old & (F.col(month_col) < F.lit(cutoff)), [*partition_by, month_col]
    replace_where(spark, path, empty, old, partition_by, schema)
    return cutoff


def purge_window(spark: SparkSession, path: str, date_col: str, start: dt.date, end: dt.date,
                 schema: StructType, partition_by: Sequence[str] = (), month_col: str | None = None) -> None:
    """Delete an explicit inclusive date range, in place; null dates stay."""
    pred = window_predicate(date_col, start, end, month_col=month_col)
    partition_by = partition_by if month_col is None else [*partition_by, month_col]
    replace_where(spark, path, spark.createDataFrame([], schema), pred, partition_by, schema)


def read_sink(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    return read_back(spark, path, schema)
