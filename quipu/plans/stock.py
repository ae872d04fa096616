"""Stock queries: the signed movement ledger, daily positions, monthly unit
costs, calendars and the quantity history across movements and sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quipu.functions.dates import decode_date
from quipu.functions.numeric import signed_by_flag, truncate_to
from quipu.functions.text import empty_to_null
from quipu.operators.relational import calendar_spine as spine_of
from quipu.operators.relational import drop_members, stack, stack_distinct, top_one
from quipu.operators.tables import ensure_table, read_back, replace_where
from quipu.session import new_location
from quipu.sources.raw import LIVE_CLIENT, live_lines, read_raw, scope_to_client

LEDGER_COLUMNS = ["fecha", "almCodigo", "mcuCod", "pvrCod", "numeroDocumento",
                  "codClaseMovimiento", "anioDocumento", "posicionDocumento", "proImitm",
                  "codPais", "codMoneda", "costo", "cantidad", "costoUnitario", "costoSalk3",
                  "etlSourceDatabase"]


def unit_cost(value: str = "dmbtr", qty: str = "menge") -> F.Column:
    """Value per unit cut toward zero at three decimals; 0 for zero quantity."""
    q = F.col(qty)
    return F.when(q == 0, F.lit(0)).otherwise(truncate_to(F.try_divide(F.col(value), q), 3))


def stock_ledger(moves: DataFrame, country: str = "EC") -> DataFrame:
    """Signed goods-movement ledger rows (one per movement line)."""
    def signed(c: str) -> F.Column:
        return signed_by_flag(c, "shkzg").cast("double")

    return moves.select(
        decode_date("budat").alias("fecha"),
        empty_to_null("lgort").alias("almCodigo"),
        F.col("werks").alias("mcuCod"),
        empty_to_null("lifnr").alias("pvrCod"),
        empty_to_null("mblnr").alias("numeroDocumento"),
        F.col("bwart").alias("codClaseMovimiento"),
        F.col("mjahr").alias("anioDocumento"),
        F.col("zeile").alias("posicionDocumento"),
        empty_to_null("matnr").alias("proImitm"),
        F.lit(country).alias("codPais"),
        F.col("waers").alias("codMoneda"),
        signed("dmbtr").alias("costo"),
        signed("menge").alias("cantidad"),
        unit_cost().cast("double").alias("costoUnitario"),
        signed("salk3").alias("costoSalk3"),
        F.lit(country).alias("etlSourceDatabase"),
    )


def build_stock_ledger(spark: SparkSession, base: str, target: str | None = None,
                       country: str = "EC") -> DataFrame:
    """Build the ledger and replace its slice in the table partitioned by
    date and slice; returns the slice read back."""
    target = target or new_location(spark, "stock_transaccional")
    moves = scope_to_client(read_raw(spark, base, "goods_moves"))
    ledger = stock_ledger(moves, country)
    parts = ["fecha", "etlSourceDatabase"]
    ensure_table(ledger, target, parts)
    replace_where(spark, target, ledger, F.col("etlSourceDatabase") == F.lit(country), parts)
    return read_back(spark, target, ledger.schema) \
        .where(F.col("etlSourceDatabase") == country).select(*LEDGER_COLUMNS)


BUILD_STOCK_LEDGER_SQL = """
SELECT try_strptime(budat, '%Y%m%d')::DATE AS fecha, nullif(lgort, '') AS almCodigo, werks AS mcuCod,
  nullif(lifnr, '') AS pvrCod, nullif(mblnr, '') AS numeroDocumento, bwart AS codClaseMovimiento,
  mjahr AS anioDocumento, zeile AS posicionDocumento, nullif(matnr, '') AS proImitm, 'EC' AS codPais,
  waers AS codMoneda,
  CAST(CASE WHEN shkzg = 'H' THEN -dmbtr ELSE dmbtr END AS DOUBLE) AS costo,
  CAST(CASE WHEN shkzg = 'H' THEN -menge ELSE menge END AS DOUBLE) AS cantidad,
  CAST(CASE WHEN menge = 0 THEN 0 ELSE sign(dmbtr) * sign(menge)
       * ((abs(CAST(dmbtr * 100 AS HUGEINT)) * 10000) // abs(CAST(menge * 1000 AS HUGEINT))) / 1000 END AS DOUBLE) AS costoUnitario,
  CAST(CASE WHEN shkzg = 'H' THEN -salk3 ELSE salk3 END AS DOUBLE) AS costoSalk3,
  'EC' AS etlSourceDatabase
FROM goods_moves WHERE mandt = '300'
"""


def truncate_decimals(spark: SparkSession, base: str) -> DataFrame:
    """Signed unit value of each movement cut toward zero to three decimals."""
    m = read_raw(spark, base, "goods_moves")
    signed = signed_by_flag("dmbtr", "shkzg")
    unit = F.when(F.col("menge") == 0, F.lit(0)).otherwise(
        truncate_to(F.try_divide(signed, F.col("menge")), 3))
    return m.select("mblnr", "zeile", unit.cast(DecimalType(20, 3)).alias("unit"))


TRUNCATE_DECIMALS_SQL = """
SELECT mblnr, zeile,
  CAST(CASE WHEN menge = 0 THEN 0
       ELSE (CASE WHEN shkzg = 'H' THEN -1 ELSE 1 END) * sign(dmbtr) * sign(menge)
            * ((abs(CAST(dmbtr * 100 AS HUGEINT)) * 10000) // abs(CAST(menge * 1000 AS HUGEINT))) / 1000 END AS DECIMAL(20,3)) AS unit
FROM goods_moves
"""


def calendar_spine(spark: SparkSession, base: str) -> DataFrame:
    """Every day of the months spanned by the goods movements."""
    m = read_raw(spark, base, "goods_moves").select(decode_date("budat").alias("d"))
    days = spine_of(m, "d")
    return days.select("fecha", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"),
                       F.dayofmonth("fecha").alias("dia"))


CALENDAR_SPINE_SQL = """
WITH b AS (SELECT min(try_strptime(budat, '%Y%m%d')::DATE) AS lo, max(try_strptime(budat, '%Y%m%d')::DATE) AS hi FROM goods_moves),
d AS (SELECT unnest(generate_series(date_trunc('month', lo)::DATE, last_day(hi), INTERVAL 1 DAY))::DATE AS fecha FROM b)
SELECT fecha, CAST(year(fecha) AS INTEGER) AS anio, CAST(month(fecha) AS INTEGER) AS mes, CAST(day(fecha) AS INTEGER) AS dia FROM d
"""


def daily_position(moves: DataFrame) -> DataFrame:
    """Per product, plant, location and posting day: the day's movement and
    the running position at the end of the day.

    The day's sums are a partial aggregate, so a product holding a third of
    all movements reaches the window as at most one row per day; the running
    sum then works on bounded groups.
    """
    qty = signed_by_flag("menge", "shkzg")
    value = signed_by_flag("dmbtr", "shkzg")
    lgort = F.when(F.col("lgort") == F.lit(""), F.lit("ND")).otherwise(F.col("lgort"))
    day = moves.groupBy("matnr", "werks", lgort.alias("lgort"),
                        decode_date("budat").alias("fecha")).agg(
        F.sum(qty).cast(DecimalType(38, 3)).alias("qty_day"),
        F.sum(value).cast(DecimalType(38, 2)).alias("value_day"))
    w = Window.partitionBy("matnr", "werks", "lgort").orderBy("fecha") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return day.withColumns({
        "qty_end": F.sum("qty_day").over(w).cast(DecimalType(38, 3)),
        "value_end": F.sum("value_day").over(w).cast(DecimalType(38, 2)),
    })


def live_moves(spark: SparkSession, base: str) -> DataFrame:
    """Live-client movements with exact replays removed and a product code."""
    m = scope_to_client(read_raw(spark, base, "goods_moves")).distinct()
    return m.where(F.col("matnr") != F.lit(""))


def daily_stock_position(spark: SparkSession, base: str) -> DataFrame:
    """Running stock quantity and value at the end of each day with movements."""
    return daily_position(live_moves(spark, base)).select(
        "matnr", "werks", "lgort", "fecha", "qty_day", "value_day", "qty_end", "value_end")


DAILY_STOCK_POSITION_SQL = """
WITH m AS (SELECT DISTINCT * FROM goods_moves WHERE mandt = '300' AND matnr <> ''),
d AS (SELECT matnr, werks, CASE WHEN lgort = '' THEN 'ND' ELSE lgort END AS lgort, try_strptime(budat, '%Y%m%d')::DATE AS fecha,
        CAST(sum(CASE WHEN shkzg = 'H' THEN -menge ELSE menge END) AS DECIMAL(38,3)) AS qty_day,
        CAST(sum(CASE WHEN shkzg = 'H' THEN -dmbtr ELSE dmbtr END) AS DECIMAL(38,2)) AS value_day
      FROM m GROUP BY ALL)
SELECT matnr, werks, lgort, fecha, qty_day, value_day,
  CAST(sum(qty_day) OVER (PARTITION BY matnr, werks, lgort ORDER BY fecha ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,3)) AS qty_end,
  CAST(sum(value_day) OVER (PARTITION BY matnr, werks, lgort ORDER BY fecha ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS value_end
FROM d
"""


def monthly_unit_cost(position: DataFrame, plant: str = "WC03", location: str = "PR01") -> DataFrame:
    """Per product and month, the unit cost on the latest day of the month
    whose position is non-zero in quantity and cost."""
    p = position.where((F.col("werks") == plant) & (F.col("lgort") == location))
    # Narrow the running sums before dividing so the quotient keeps nine
    # decimals (wide decimal operands would leave only six).
    cost = F.try_divide(F.col("value_end").cast(DecimalType(28, 2)),
                        F.col("qty_end").cast(DecimalType(28, 3)))
    p = p.where((F.col("qty_end") != 0) & (F.col("value_end") != 0)) \
        .withColumn("cost", F.round(cost, 7).cast(DecimalType(28, 7))) \
        .withColumn("mes", F.trunc("fecha", "month"))
    best = top_one(p, ["matnr", "mes"], [F.col("fecha").desc()])
    return best.select("matnr", "mes", "fecha", "cost")


def stock_unit_cost_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Monthly stock unit cost per product at the web warehouse."""
    return monthly_unit_cost(daily_position(live_moves(spark, base)))


def _exact_div7(num: str, den: str) -> str:
    n = f"(CAST(({num}) * 100 AS HUGEINT) * 100000000)"
    d = f"CAST(({den}) * 1000 AS HUGEINT)"
    return f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))"


STOCK_UNIT_COST_MONTHLY_SQL = f"""
WITH p AS ({DAILY_STOCK_POSITION_SQL}),
c AS (SELECT matnr, date_trunc('month', fecha)::DATE AS mes, fecha,
        {_exact_div7('value_end', 'qty_end')} AS cost_e7
      FROM p WHERE werks = 'WC03' AND lgort = 'PR01' AND qty_end <> 0 AND value_end <> 0),
k AS (SELECT * FROM c)
SELECT matnr, mes, max(fecha) AS fecha, CAST(arg_max(cost_e7, fecha) AS DECIMAL(38,0)) / 10000000 AS cost
FROM k GROUP BY matnr, mes
"""


def stack_movements_and_sales(spark: SparkSession, base: str) -> DataFrame:
    """One quantity history per product and plant from movements and sales."""
    moves = scope_to_client(read_raw(spark, base, "goods_moves")).select(
        F.lit("move").alias("source"), F.col("mblnr").alias("doc"), "matnr",
        F.col("werks").alias("plant"), decode_date("budat").alias("fecha"),
        signed_by_flag("menge", "shkzg").cast(DecimalType(14, 3)).alias("qty"))
    heads = read_raw(spark, base, "billing_docs").where(F.col("mandt") == LIVE_CLIENT) \
        .select("mandt", "vbeln", decode_date("fkdat").alias("fecha"))
    sales = live_lines(spark, base).join(heads, ["mandt", "vbeln"], "left").select(
        F.lit("sale").alias("source"), F.col("vbeln").alias("doc"), "matnr",
        F.col("werks").alias("plant"), "fecha",
        (-F.col("fkimg")).cast(DecimalType(14, 3)).alias("qty"))
    out = stack(moves, sales)
    return out.withColumn("matnr", empty_to_null("matnr")).select(
        "source", "doc", "matnr", "plant", "fecha", "qty")


STACK_MOVEMENTS_AND_SALES_SQL = """
SELECT 'move' AS source, mblnr AS doc, nullif(matnr, '') AS matnr, werks AS plant,
  try_strptime(budat, '%Y%m%d')::DATE AS fecha, CAST(CASE WHEN shkzg = 'H' THEN -menge ELSE menge END AS DECIMAL(14,3)) AS qty
FROM goods_moves WHERE mandt = '300'
UNION ALL
SELECT 'sale', l.vbeln, nullif(l.matnr, ''), l.werks, try_strptime(h.fkdat, '%Y%m%d')::DATE, CAST(-l.fkimg AS DECIMAL(14,3))
FROM (SELECT DISTINCT * FROM billing_items WHERE mandt = '300') l
LEFT JOIN billing_docs h ON h.vbeln = l.vbeln AND h.mandt = l.mandt
"""


def add_unknown_location_members(spark: SparkSession, base: str) -> DataFrame:
    """Storage locations seen per plant plus one unknown ('ND') member per plant."""
    pairs = stack(read_raw(spark, base, "goods_moves").select("werks", "lgort"),
                  read_raw(spark, base, "billing_items").select("werks", "lgort"))
    known = pairs.where(F.col("lgort").isNotNull() & (F.trim(F.col("lgort")) != F.lit(""))) \
        .withColumn("almNombre", F.lit(None).cast("string"))
    unknown = pairs.select("werks").distinct().select(
        "werks", F.lit("ND").alias("lgort"), F.lit("NO DEFINIDO").alias("almNombre"))
    return stack_distinct(known, unknown)


ADD_UNKNOWN_LOCATION_MEMBERS_SQL = """
WITH p AS (SELECT werks, lgort FROM goods_moves UNION ALL SELECT werks, lgort FROM billing_items)
SELECT DISTINCT werks, lgort, CAST(NULL AS VARCHAR) AS almNombre FROM p WHERE lgort IS NOT NULL AND trim(lgort) <> ''
UNION
SELECT DISTINCT werks, 'ND', 'NO DEFINIDO' FROM p
"""


def unsold_materials_null_aware(spark: SparkSession, base: str) -> DataFrame:
    """Products never sold (anti join) and never moved (``NOT IN`` semantics)."""
    mats = read_raw(spark, base, "materials").select("matnr")
    sold = read_raw(spark, base, "billing_items").select("matnr")
    moved = read_raw(spark, base, "goods_moves").select(empty_to_null("matnr").alias("m"))
    anti = drop_members(mats, sold, "matnr").withColumn("form", F.lit("anti"))
    not_in = drop_members(mats, moved, "matnr", "m", null_aware=True) \
        .withColumn("form", F.lit("not_in"))
    return stack(anti, not_in).select("matnr", "form")


UNSOLD_MATERIALS_NULL_AWARE_SQL = """
SELECT matnr, 'anti' AS form FROM materials m WHERE NOT EXISTS (SELECT 1 FROM billing_items i WHERE i.matnr = m.matnr)
UNION ALL
SELECT matnr, 'not_in' FROM materials WHERE matnr NOT IN (SELECT nullif(matnr, '') FROM goods_moves)
"""


def stock_aging(spark: SparkSession, base: str, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Stock on hand per product and plant by how long it has been there, if
    the oldest goods leave first.

    What is left then came with the latest receipts.  Movements are summed by
    day before receipts are followed back, so a busy product has one row a day.
    """
    quantity = signed_by_flag("menge", "shkzg")
    days = live_moves(spark, base).withColumn("fecha", decode_date("budat")).where(F.col("fecha") <= as_of).groupBy(
        "matnr", "werks", "fecha").agg(F.sum(quantity).alias("net"), F.sum(F.when(quantity > 0, quantity).otherwise(0)).alias("received"))
    product = Window.partitionBy("matnr", "werks")
    later = F.sum("received").over(product.orderBy(F.desc("fecha"))) - F.col("received")
    left = days.select("matnr", "werks", "fecha", "received", F.sum("net").over(product).alias("on_hand"), later.alias("later")).where(
        (F.col("on_hand") > F.col("later")) & (F.col("received") > 0)).withColumn("part", F.least("received", F.col("on_hand") - F.col("later")))
    age = F.datediff(F.lit(as_of), "fecha")
    bands = {"d0_90": age <= 90, "d91_180": age.between(91, 180), "d181_365": age.between(181, 365), "d366_plus": age > 365}
    return left.groupBy("matnr", "werks").agg(
        F.max("on_hand").cast(DecimalType(38, 3)).alias("on_hand"),
        *[F.sum(F.when(band, F.col("part")).otherwise(0)).cast(DecimalType(38, 3)).alias(name) for name, band in bands.items()],
        F.min("fecha").alias("oldest"))


STOCK_AGING_SQL = """
WITH m AS (SELECT matnr, werks, try_strptime(budat, '%Y%m%d')::DATE AS fecha, CASE WHEN shkzg = 'H' THEN -menge ELSE menge END AS q
           FROM (SELECT DISTINCT * FROM goods_moves WHERE mandt = '300' AND matnr <> '')),
h AS (SELECT matnr, werks, sum(q) AS on_hand FROM m WHERE fecha <= DATE '2024-12-31' GROUP BY ALL HAVING sum(q) > 0),
r AS (SELECT matnr, werks, date_diff('day', fecha, DATE '2024-12-31') AS age, fecha, q, on_hand,
        sum(q) OVER (PARTITION BY matnr, werks ORDER BY fecha DESC ROWS UNBOUNDED PRECEDING) - q AS later
      FROM m JOIN h USING (matnr, werks) WHERE q > 0 AND fecha <= DATE '2024-12-31'),
p AS (SELECT *, least(q, on_hand - later) AS part FROM r WHERE later < on_hand)
SELECT matnr, werks, any_value(on_hand) AS on_hand, coalesce(sum(part) FILTER (age <= 90), 0) AS d0_90,
  coalesce(sum(part) FILTER (age BETWEEN 91 AND 180), 0) AS d91_180, coalesce(sum(part) FILTER (age BETWEEN 181 AND 365), 0) AS d181_365,
  coalesce(sum(part) FILTER (age > 365), 0) AS d366_plus, min(fecha) AS oldest
FROM p GROUP BY matnr, werks
"""
