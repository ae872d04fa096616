"""Checks of the raw extracts before the sales facts are built."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.functions.dates import decode_date, decode_inverted_date
from quipu.operators.tables import overwrite_table, read_back
from quipu.session import materialize, new_location
from quipu.sources.raw import live_headers, live_lines, read_raw, scope_to_client


def check_source_integrity(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Per check, the rows looked at and those that would lose values in the
    sales facts for want of a matching row.

    The keys of the failing rows (check_name, vbeln, posnr) are written to
    ``target``, so that they can be mended; posnr is null for invoices.
    """
    target = target or new_location(spark, "integrity")
    # Each check reads the lines again, so they are de-duplicated once.
    lines = materialize(live_lines(spark, base).select("vbeln", "posnr", "matnr", "aubel"))
    headers = live_headers(spark, base).select("vbeln", "land1", "fkart", "waerk", "fkdat", decode_date("fkdat").alias("fecha"))
    orders = scope_to_client(read_raw(spark, base, "sales_orders")).select(F.col("vbeln").alias("aubel"))
    rules = read_raw(spark, base, "sign_rules").select(F.col("country").alias("land1"), "fkart")
    rates = scope_to_client(read_raw(spark, base, "fx_rates")).where(
        "kurst = 'M' AND fcurr = 'USD' AND tcurr = 'PEN' AND ukurs > 0").select(decode_inverted_date("gdatu").alias("fecha"))
    ordered = F.coalesce(F.col("aubel") != "", F.lit(False))
    in_dollars = F.coalesce((F.col("land1") == "PE") & (F.col("waerk") == "USD") & F.col("fecha").isNotNull(), F.lit(False))
    every = F.lit(True)
    checks: dict[str, tuple[DataFrame, Column, DataFrame, list[str]]] = {
        "line_header": (lines, every, headers.select("vbeln"), ["vbeln"]),
        "line_product": (lines, every, read_raw(spark, base, "materials").select("matnr"), ["matnr"]),
        "line_order": (lines, ordered, orders, ["aubel"]),
        "header_lines": (headers, every, lines.select("vbeln"), ["vbeln"]),
        "header_date": (headers, every, headers.where("fecha IS NOT NULL").select("vbeln"), ["vbeln"]),
        "header_rule": (headers, every, rules, ["land1", "fkart"]),
        "header_rate": (headers, in_dollars, rates, ["fecha"]),
    }
    broken = None
    for name, (rows, looked_at, partners, keys) in checks.items():
        posnr = F.col("posnr") if rows is lines else F.lit(None).cast("string")
        failing = rows.where(looked_at).join(partners, keys, "left_anti").select(
            F.lit(name).alias("check_name"), "vbeln", posnr.alias("posnr"))
        broken = failing if broken is None else broken.unionByName(failing)
    overwrite_table(broken, target)

    def checked(rows: DataFrame) -> DataFrame:
        counts = [F.struct(F.lit(name).alias("check_name"), F.count_if(looked_at).alias("checked"))
                  for name, (of, looked_at, _, _) in checks.items() if of is rows]
        return rows.agg(F.array(*counts).alias("c")).select(F.inline("c"))

    failed = read_back(spark, target, broken.schema).groupBy("check_name").agg(F.count("*").alias("broken"))
    return checked(lines).union(checked(headers)).join(failed, "check_name", "left").select(
        "check_name", "checked", F.coalesce("broken", F.lit(0)).alias("broken"))


CHECK_SOURCE_INTEGRITY_SQL = """
WITH l AS (SELECT DISTINCT vbeln, posnr, matnr, aubel FROM billing_items WHERE mandt = '300'),
h AS (SELECT *, try_strptime(fkdat, '%Y%m%d')::DATE AS fecha FROM billing_docs WHERE mandt = '300')
SELECT 'line_header' AS check_name, count(*) AS checked, count(*) FILTER (vbeln NOT IN (SELECT vbeln FROM h)) AS broken FROM l
UNION ALL SELECT 'line_product', count(*), count(*) FILTER (matnr NOT IN (SELECT matnr FROM materials)) FROM l
UNION ALL SELECT 'line_order', count(*), count(*) FILTER (aubel NOT IN (SELECT vbeln FROM sales_orders WHERE mandt = '300'))
  FROM l WHERE aubel <> ''
UNION ALL SELECT 'header_lines', count(*), count(*) FILTER (vbeln NOT IN (SELECT vbeln FROM l)) FROM h
UNION ALL SELECT 'header_date', count(*), count(*) FILTER (fecha IS NULL) FROM h
UNION ALL SELECT 'header_rule', count(*), count(*) FILTER (NOT EXISTS (
  SELECT 1 FROM sign_rules s WHERE s.country = h.land1 AND s.fkart = h.fkart)) FROM h
UNION ALL SELECT 'header_rate', count(*), count(*) FILTER (NOT EXISTS (
  SELECT 1 FROM fx_rates f WHERE f.mandt = '300' AND kurst = 'M' AND fcurr = 'USD' AND tcurr = 'PEN' AND ukurs > 0
    AND CAST(99999999 - CAST(gdatu AS INTEGER) AS VARCHAR) = h.fkdat)) FROM h WHERE land1 = 'PE' AND waerk = 'USD' AND fecha IS NOT NULL
"""
