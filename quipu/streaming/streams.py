"""The three streaming loads: daily approved card totals, the keyed
invoice-line table and the stock position per product and plant."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quipu.functions.numeric import signed_by_flag
from quipu.operators.tables import ensure_table, overwrite_table, read_back, replace_where
from quipu.session import new_location
from quipu.sources.schemas import RAW_SCHEMAS


def extract_path(base: str, name: str) -> str:
    """File-stream path of one extract.  File sources watch a folder or a
    glob; the pattern matches exactly the extract's file (or folder)."""
    return os.path.join(base, f"{name}.parque[t]")


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int = 100) -> DataFrame:
    """Stream an extract with its declared schema."""
    return (spark.readStream.schema(RAW_SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(path))


def collect_rows(rows: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Append everything available to the table at ``path``, then stop; return
    the whole table.

    The file sink lists each micro-batch's files once in its log, so a stop and
    restart neither loses nor repeats a batch.  The stream itself keeps no
    state: replays are removed when the table is read, however late they come.
    """
    query = (rows.writeStream.format("parquet").option("path", path)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_back(rows.sparkSession, path, rows.schema)


def run_to_end(df: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Process everything available, then stop (``availableNow``); the next
    run resumes from ``checkpoint``."""
    q = (df.writeStream.foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


# --------------------------------------------------------------------------
# Daily approved card totals


def approved_totals(payments: DataFrame) -> DataFrame:
    """Daily approved count and amount per currency.

    Attempts with the same gateway id count once, as they first arrived;
    attempts without an id count once for each different row.  The day is the
    payment's creation date however late it arrives.
    """
    unnamed = F.when(F.col("txn_id").isNull(), F.xxhash64(*payments.columns))
    first = F.min(F.struct("ingested_at", "created", "currency_code", "transaction_status", "subtotal_iva", "iva_value"))
    once = payments.groupBy("txn_id", unnamed.alias("unnamed")).agg(first.alias("p")).select("p.*")
    approved = F.upper(F.trim(F.col("transaction_status"))) == F.lit("APPROVAL")
    return once.groupBy(F.to_date("created").alias("fecha"), "currency_code").agg(
        F.count(F.when(approved, F.lit(1))).alias("approved_count"),
        F.coalesce(F.sum(F.when(approved, F.col("subtotal_iva") + F.col("iva_value"))), F.lit(0))
        .cast(DecimalType(38, 2)).alias("approved_total"))


def stream_payment_totals(spark: SparkSession, source: str, target: str, checkpoint: str,
                          files_per_trigger: int = 100) -> DataFrame:
    """Collect new attempts from ``source`` in ``target``/attempts and write the
    totals of all attempts so far to ``target``/totals; return the totals."""
    attempts = read_stream(spark, source, "gateway_payments", files_per_trigger).select(
        "txn_id", "ingested_at", "created", "currency_code", "transaction_status", "subtotal_iva", "iva_value")
    totals = approved_totals(collect_rows(attempts, f"{target}/attempts", checkpoint))
    overwrite_table(totals, f"{target}/totals")
    return read_back(spark, f"{target}/totals", totals.schema)


def payments_stream_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Daily approved totals per currency from the gateway extract, streamed."""
    root = new_location(spark, "payment_totals")
    return stream_payment_totals(spark, extract_path(base, "gateway_payments"),
                                 f"{root}/table", f"{root}/checkpoint")


PAYMENTS_STREAM_DAILY_TOTALS_SQL = """
WITH p AS (
  SELECT DISTINCT txn_id, ingested_at, created, currency_code, transaction_status, subtotal_iva, iva_value
  FROM gateway_payments
  QUALIFY txn_id IS NULL OR row_number() OVER (PARTITION BY txn_id ORDER BY ingested_at, created) = 1)
SELECT CAST(created AS DATE) AS fecha, currency_code,
  count(*) FILTER (WHERE upper(trim(transaction_status)) = 'APPROVAL') AS approved_count,
  CAST(coalesce(sum(subtotal_iva + iva_value) FILTER (WHERE upper(trim(transaction_status)) = 'APPROVAL'), 0) AS DECIMAL(38,2)) AS approved_total
FROM p GROUP BY ALL
"""

# --------------------------------------------------------------------------
# Keyed invoice-line table

LINE_KEYS = ["mandt", "vbeln", "posnr"]
LINE_VALUES = ["matnr", "netwr", "extracted_at"]


def latest_per_line(df: DataFrame) -> DataFrame:
    """One row per line key: the values of the latest extract (the arriving
    row wins a tie)."""
    agg = df.groupBy(*LINE_KEYS).agg(
        F.max(F.struct("extracted_at", "matnr", "netwr")).alias("__v"))
    return agg.select(*LINE_KEYS, "__v.matnr", "__v.netwr", "__v.extracted_at")


def upsert_lines(batch: DataFrame, target: str, buckets: int) -> None:
    """Merge one micro-batch into the line table.

    The table is partitioned by a hash bucket of the invoice number; a batch
    rewrites only the buckets its lines fall into.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("mandt", "vbeln"), F.lit(buckets)).cast("int")
    incoming = latest_per_line(batch).withColumn("bucket", bucket)
    ensure_table(incoming, target, ["bucket"])
    touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
    if not touched:
        return
    current = read_back(spark, target, incoming.schema)
    in_touched = F.col("bucket").isin(touched)
    merged = latest_per_line(current.where(in_touched).unionByName(incoming).drop("bucket")) \
        .withColumn("bucket", bucket)
    replace_where(spark, target, merged, in_touched, ["bucket"], incoming.schema)


def stream_line_table(spark: SparkSession, source: str, target: str, checkpoint: str,
                      buckets: int = 16) -> DataFrame:
    lines = read_stream(spark, source, "billing_items")
    run_to_end(lines, checkpoint, lambda b, _: upsert_lines(b, target, buckets))
    return read_back(spark, target).select(*LINE_KEYS, *LINE_VALUES)


def stream_upsert_invoice_lines(spark: SparkSession, base: str) -> DataFrame:
    """Keyed line table kept current from the streamed line extract."""
    root = new_location(spark, "line_upserts")
    return stream_line_table(spark, extract_path(base, "billing_items"),
                             f"{root}/table", f"{root}/checkpoint")


STREAM_UPSERT_INVOICE_LINES_SQL = """
SELECT DISTINCT mandt, vbeln, posnr, matnr, netwr, extracted_at FROM billing_items
"""

# --------------------------------------------------------------------------
# Stock position per product and plant


def stock_position(moves: DataFrame) -> DataFrame:
    """Stock quantity and movement count per product and plant; exact replays
    count once."""
    return moves.distinct().groupBy("matnr", "werks").agg(
        F.sum(signed_by_flag("menge", "shkzg")).cast(DecimalType(38, 3)).alias("qty"),
        F.count(F.lit(1)).alias("movements"))


def stream_stock(spark: SparkSession, source: str, target: str, checkpoint: str,
                 client: str = "300", files_per_trigger: int = 100) -> DataFrame:
    """Collect a client's new movements from ``source`` in ``target``/movements
    and write the stock after all movements so far to ``target``/position;
    return the position."""
    moves = read_stream(spark, source, "goods_moves", files_per_trigger).where(
        (F.col("mandt") == client) & (F.col("matnr") != F.lit("")))
    position = stock_position(collect_rows(moves, f"{target}/movements", checkpoint))
    overwrite_table(position, f"{target}/position")
    return read_back(spark, f"{target}/position", position.schema)


def stream_stock_position(spark: SparkSession, base: str) -> DataFrame:
    """Current stock per product and plant from the streamed movements."""
    root = new_location(spark, "stock_position")
    return stream_stock(spark, extract_path(base, "goods_moves"), f"{root}/table",
                        f"{root}/checkpoint")


STREAM_STOCK_POSITION_SQL = """
WITH m AS (SELECT DISTINCT * FROM goods_moves WHERE mandt = '300' AND matnr <> '')
SELECT matnr, werks, CAST(sum(CASE WHEN shkzg = 'H' THEN -menge ELSE menge END) AS DECIMAL(38,3)) AS qty,
  count(*) AS movements
FROM m GROUP BY ALL
"""
