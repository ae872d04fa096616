"""Table maintenance jobs over the raw extracts: conditional updates,
matched-only merges, deletes, schema conformance, table creation,
clustering and audited loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField, StructType

from quipu.operators.export import write_with_audit
from quipu.operators.tables import (
    cluster_table,
    conform,
    delete_where,
    ensure_table,
    merge_update,
    read_back,
    update_where,
)
from quipu.plans.dimensions import best_prices
from quipu.session import new_location
from quipu.sources.raw import distinct_lines, read_raw
from quipu.sources.schemas import RAW_SCHEMAS


def swap_zero_quantity_values(spark: SparkSession, base: str) -> DataFrame:
    """On web-plant lines with zero quantity, swap net and gross value (both
    assignments read the old row)."""
    items = read_raw(spark, base, "billing_items")
    cond = (F.col("werks") == F.lit("MWEC")) & (F.col("fkimg") == F.lit(0))
    out = update_where(items, cond, {"netwr": F.col("kzwi1"), "kzwi1": F.col("netwr")})
    return out.select("vbeln", "posnr", "werks", "fkimg", "netwr", "kzwi1")


SWAP_ZERO_QUANTITY_VALUES_SQL = """
SELECT vbeln, posnr, werks, fkimg,
  CASE WHEN coalesce(werks = 'MWEC' AND fkimg = 0, false) THEN kzwi1 ELSE netwr END AS netwr,
  CASE WHEN coalesce(werks = 'MWEC' AND fkimg = 0, false) THEN netwr ELSE kzwi1 END AS kzwi1
FROM billing_items
"""


def merge_update_prices(spark: SparkSession, base: str) -> DataFrame:
    """Line price from the moving-average price of its product and plant
    (matched-only merge; a key with several prices fails the job)."""
    target = distinct_lines(read_raw(spark, base, "billing_items")) \
        .select("vbeln", "posnr", "matnr", "werks", "fkimg") \
        .withColumn("precio", F.lit(None).cast(DecimalType(29, 5)))
    source = best_prices(read_raw(spark, base, "material_prices"))
    merged = merge_update(target, source, [("matnr", "matnr"), ("werks", "bwkey")],
                          {"precio": (F.col("fkimg") * F.col("verpr")).cast(DecimalType(29, 5))})
    return merged.select("vbeln", "posnr", "matnr", "werks", "precio")


MERGE_UPDATE_PRICES_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items),
p AS (SELECT matnr, bwkey, coalesce(max(CASE WHEN verpr <> 0 THEN verpr END), 0) AS verpr FROM material_prices GROUP BY ALL)
SELECT l.vbeln, l.posnr, l.matnr, l.werks, CAST(l.fkimg * p.verpr AS DECIMAL(29,5)) AS precio
FROM l LEFT JOIN p ON p.matnr = l.matnr AND p.bwkey = l.werks
"""


def delete_unassigned_lines(spark: SparkSession, base: str) -> DataFrame:
    """Remove lines with an empty storage location or order reference; a
    null test keeps the row."""
    items = read_raw(spark, base, "billing_items")
    out = delete_where(items, (F.col("lgort") == F.lit("")) | (F.col("aubel") == F.lit("")))
    return out.select("vbeln", "posnr", "lgort", "aubel")


DELETE_UNASSIGNED_LINES_SQL = """
SELECT vbeln, posnr, lgort, aubel FROM billing_items WHERE NOT coalesce(lgort = '' OR aubel = '', false)
"""

MOVEMENT_EXPORT_SCHEMA = StructType([
    StructField("budat", StringType()), StructField("werks", StringType()),
    StructField("matnr", StringType()), StructField("menge", DoubleType()),
    StructField("dmbtr", DoubleType()),
])


def conform_movements(spark: SparkSession, base: str) -> DataFrame:
    """A narrow, reordered movement frame aligned to the export schema."""
    narrow = read_raw(spark, base, "goods_moves").select("matnr", "menge", "budat")
    return conform(narrow, MOVEMENT_EXPORT_SCHEMA)


CONFORM_MOVEMENTS_SQL = """
SELECT budat, CAST(NULL AS VARCHAR) AS werks, matnr, CAST(menge AS DOUBLE) AS menge, CAST(NULL AS DOUBLE) AS dmbtr FROM goods_moves
"""


def ensure_header_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Create the header table partitioned by country if it is absent (a
    second call leaves it untouched) and read it back."""
    target = target or new_location(spark, "billing_docs")
    docs = read_raw(spark, base, "billing_docs")
    ensure_table(docs, target, ["land1"])
    ensure_table(docs, target, ["land1"])
    return read_back(spark, target, RAW_SCHEMAS["billing_docs"]).select("vbeln", "land1")


def cluster_rates(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Rewrite the rate table clustered on target currency and date."""
    target = target or new_location(spark, "fx_rates")
    cluster_table(read_raw(spark, base, "fx_rates"), target, ["tcurr", "gdatu"])
    return read_back(spark, target, RAW_SCHEMAS["fx_rates"])


CLUSTER_RATES_SQL = "SELECT mandt, kurst, fcurr, tcurr, gdatu, ukurs FROM fx_rates"


def load_audit(spark: SparkSession, base: str, sink_root: str | None = None) -> DataFrame:
    """Write four raw tables in full and report rows and seconds per table."""
    sink_root = sink_root or new_location(spark, "audited")
    names = ["billing_docs", "billing_items", "goods_moves", "gateway_payments"]
    return write_with_audit(spark, {n: read_raw(spark, base, n) for n in names}, sink_root)
