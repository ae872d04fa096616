"""The clean invoice-line table: validated, typed, de-duplicated, with a
quarantine for lines that fail validation, and the trailing-window reload
that catches late-arriving extracts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.functions.dates import decode_date
from quipu.functions.text import empty_to_null
from quipu.operators.tables import ensure_table, overwrite_table, read_back, replace_where
from quipu.session import new_location
from quipu.sources.raw import LIVE_CLIENT, distinct_lines, read_raw

LINE_COLUMNS = ["vbeln", "posnr", "matnr", "werks", "lgort", "fecha", "quantity", "net", "gross",
                "gross_discounted", "tax", "aubel", "aupos"]
# The line table is partitioned by billing month so a window reload rewrites
# only the months it touches.
LINE_PARTITIONS = ["mes"]


def validate_lines(items: DataFrame, headers: DataFrame) -> DataFrame:
    """Distinct live lines with their header date and a rejection reason
    (null for valid lines)."""
    lines = distinct_lines(items.where(F.col("mandt") == LIVE_CLIENT))
    h = headers.where(F.col("mandt") == LIVE_CLIENT).select(
        "mandt", "vbeln", F.col("fkdat"), F.lit(True).alias("__has_header"))
    x = lines.join(h, ["mandt", "vbeln"], "left")
    missing = (F.col("fkimg").isNull() | F.col("netwr").isNull() | F.col("kzwi1").isNull()
               | F.col("mwsbp").isNull())
    reason = (F.when(F.col("__has_header").isNull(), F.lit("no invoice header"))
              .when(F.col("fkdat") == F.lit("00000000"), F.lit("zero billing date"))
              .when(missing, F.lit("missing amount")))
    return x.withColumn("reason", reason)


def clean_lines(validated: DataFrame) -> DataFrame:
    """Typed line-table columns of the valid lines."""
    ok = validated.where(F.col("reason").isNull())
    return ok.select(
        "vbeln", "posnr", "matnr", "werks",
        empty_to_null("lgort", blank_too=True).alias("lgort"),
        decode_date("fkdat").alias("fecha"),
        F.col("fkimg").alias("quantity"), F.col("netwr").alias("net"),
        F.col("kzwi1").alias("gross"), F.col("kzwi2").alias("gross_discounted"),
        F.col("mwsbp").alias("tax"),
        empty_to_null("aubel").alias("aubel"), empty_to_null("aupos").alias("aupos"),
    ).withColumn("mes", F.trunc("fecha", "month"))


def load_invoice_lines(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Write the clean line table and its quarantine; return the clean table."""
    target = target or new_location(spark, "invoice_lines")
    validated = validate_lines(read_raw(spark, base, "billing_items"),
                               read_raw(spark, base, "billing_docs"))
    validated = validated.persist()
    overwrite_table(validated.where(F.col("reason").isNotNull()), f"{target}/quarantine")
    clean = clean_lines(validated)
    overwrite_table(clean, f"{target}/lines", LINE_PARTITIONS)
    validated.unpersist()
    return read_back(spark, f"{target}/lines", clean.schema).select(*LINE_COLUMNS)


LOAD_INVOICE_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
x AS (SELECT l.*, h.fkdat FROM l JOIN billing_docs h ON h.vbeln = l.vbeln AND h.mandt = l.mandt
      WHERE h.fkdat <> '00000000' AND l.fkimg IS NOT NULL AND l.netwr IS NOT NULL AND l.kzwi1 IS NOT NULL AND l.mwsbp IS NOT NULL)
SELECT vbeln, posnr, matnr, werks, CASE WHEN trim(lgort) = '' THEN NULL ELSE lgort END AS lgort,
  try_strptime(fkdat, '%Y%m%d')::DATE AS fecha, fkimg AS quantity, netwr AS net, kzwi1 AS gross,
  kzwi2 AS gross_discounted, mwsbp AS tax, nullif(aubel, '') AS aubel, nullif(aupos, '') AS aupos
FROM x
"""


def reload_window(spark: SparkSession, items: DataFrame, headers: DataFrame, target: str,
                  today: dt.date, days_back: int, start: dt.date | None = None,
                  end: dt.date | None = None) -> int:
    """Rebuild the lines dated inside the window from the latest extract.

    The window is ``[today - days_back, today]`` unless both ``start`` and
    ``end`` are given.  Only the months the window touches are rewritten,
    and re-running gives the same table.  Returns the rows written.
    """
    if start is None or end is None:
        start, end = today - dt.timedelta(days=days_back), today
    clean = clean_lines(validate_lines(items, headers))
    pred = F.col("fecha").between(F.lit(start), F.lit(end))
    ensure_table(clean, target, LINE_PARTITIONS)
    return replace_where(spark, target, clean.where(pred), pred, LINE_PARTITIONS, clean.schema)
