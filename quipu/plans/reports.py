"""Monthly and daily sales reports over the invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quipu.functions.dates import decode_date
from quipu.plans.common import lines_with_headers
from quipu.plans.dimensions import monthly_floor_area
from quipu.rules.config import ALL_RETURN_TYPES, WALK_IN_CUSTOMER, WEB_CHANNEL
from quipu.sources.raw import LIVE_CLIENT, live_lines, read_raw

MONEY = DecimalType(38, 2)


def _active_headers(spark: SparkSession, base: str) -> DataFrame:
    return read_raw(spark, base, "billing_docs").where(
        (F.col("mandt") == LIVE_CLIENT) & (F.col("fksto") != F.lit("X"))
        & (F.col("fkdat") != F.lit("00000000")))


def returns_share_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Share of gross invoiced value that is returned, per country and month."""
    lines = lines_with_headers(spark, base, ["land1", "fkart", "fkdat", "fksto"])
    lines = lines.where(F.col("fksto") != F.lit("X"))
    gross = F.abs(F.col("kzwi1"))
    is_ret = F.col("fkart").isin(list(ALL_RETURN_TYPES))
    agg = lines.groupBy("land1", F.trunc(decode_date("fkdat"), "month").alias("mes")).agg(
        F.coalesce(F.sum(F.when(~is_ret, gross)), F.lit(0)).cast(MONEY).alias("sold"),
        F.coalesce(F.sum(F.when(is_ret, gross)), F.lit(0)).cast(MONEY).alias("returned"))
    total = F.col("sold") + F.col("returned")
    return agg.withColumn("share", F.when(total == 0, F.lit(None))
                          .otherwise(F.col("returned").cast("double") / total.cast("double")))


RETURNS_SHARE_MONTHLY_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
x AS (SELECT h.land1, date_trunc('month', try_strptime(h.fkdat, '%Y%m%d'))::DATE AS mes, abs(l.kzwi1) AS g,
        h.fkart IN ('ZTNE','ZTNC','ZTNCE','ZTNS','ZANB','ZNCE','ZANF','ZNCB') AS r
      FROM l JOIN billing_docs h ON h.vbeln = l.vbeln AND h.mandt = l.mandt
      WHERE h.fkdat <> '00000000' AND h.fksto <> 'X'),
a AS (SELECT land1, mes, CAST(coalesce(sum(g) FILTER (WHERE NOT r), 0) AS DECIMAL(38,2)) AS sold,
        CAST(coalesce(sum(g) FILTER (WHERE r), 0) AS DECIMAL(38,2)) AS returned FROM x GROUP BY ALL)
SELECT land1, mes, sold, returned,
  CASE WHEN sold + returned = 0 THEN NULL ELSE CAST(returned AS DOUBLE) / CAST(sold + returned AS DOUBLE) END AS share
FROM a
"""


def web_vs_store_sales(spark: SparkSession, base: str) -> DataFrame:
    """Daily net sales split between the web channel and stores."""
    lines = lines_with_headers(spark, base, ["land1", "vtweg", "fkdat"])
    channel = F.when(F.col("vtweg") == F.lit(WEB_CHANNEL), F.lit("web")).otherwise(F.lit("store"))
    return lines.groupBy(decode_date("fkdat").alias("fecha"), "land1", channel.alias("channel")) \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("netwr").cast(MONEY).alias("net"))


WEB_VS_STORE_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300')
SELECT try_strptime(h.fkdat, '%Y%m%d')::DATE AS fecha, h.land1,
  CASE WHEN h.vtweg = '50' THEN 'web' ELSE 'store' END AS channel, count(*) AS lines,
  CAST(sum(l.netwr) AS DECIMAL(38,2)) AS net
FROM l JOIN billing_docs h ON h.vbeln = l.vbeln AND h.mandt = l.mandt
WHERE h.fkdat <> '00000000' GROUP BY ALL
"""


def top_products_yearly(spark: SparkSession, base: str, top: int = 10) -> DataFrame:
    """The products with the highest quantity sold per country and year.

    Quantities are aggregated first (partial aggregation), so the ranking
    window sees one row per product, country and year.
    """
    lines = lines_with_headers(spark, base, ["land1", "fkart", "fkdat"])
    lines = lines.where(~F.col("fkart").isin(list(ALL_RETURN_TYPES)))
    qty = lines.groupBy("land1", F.year(decode_date("fkdat")).alias("anio"), "matnr").agg(
        F.sum(F.abs(F.col("fkimg"))).cast(DecimalType(38, 3)).alias("qty"))
    w = Window.partitionBy("land1", "anio").orderBy(F.col("qty").desc(), F.col("matnr").asc())
    ranked = qty.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    brands = read_raw(spark, base, "materials").select("matnr", "brand")
    return ranked.join(brands, "matnr", "left").select(
        "land1", "anio", "rank", "matnr", "brand", "qty")


TOP_PRODUCTS_YEARLY_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
q AS (SELECT h.land1, CAST(year(try_strptime(h.fkdat, '%Y%m%d')) AS INTEGER) AS anio, l.matnr,
        CAST(sum(abs(l.fkimg)) AS DECIMAL(38,3)) AS qty
      FROM l JOIN billing_docs h ON h.vbeln = l.vbeln AND h.mandt = l.mandt
      WHERE h.fkdat <> '00000000' AND h.fkart NOT IN ('ZTNE','ZTNC','ZTNCE','ZTNS','ZANB','ZNCE','ZANF','ZNCB')
      GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY land1, anio ORDER BY qty DESC, matnr ASC) AS INTEGER) AS rank FROM q)
SELECT r.land1, r.anio, r.rank, r.matnr, m.brand, r.qty FROM r LEFT JOIN materials m ON m.matnr = r.matnr
WHERE r.rank <= 10
"""


def customer_purchase_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Invoices and net spend per named customer and year.

    Lines are summed per invoice before meeting the headers, so the join is
    invoice-to-invoice and a customer with very many invoices is spread by
    the aggregate's partial step.
    """
    heads = _active_headers(spark, base).where(F.col("kunag") != F.lit(WALK_IN_CUSTOMER))
    per_invoice = live_lines(spark, base).groupBy("mandt", "vbeln").agg(F.sum("netwr").alias("__net"))
    x = heads.select("mandt", "vbeln", "land1", "kunag", "fkdat") \
        .join(per_invoice, ["mandt", "vbeln"], "left")
    return x.groupBy("land1", "kunag", F.year(decode_date("fkdat")).alias("anio")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.coalesce(F.sum("__net"), F.lit(0)).cast(MONEY).alias("net"))


CUSTOMER_PURCHASE_FREQUENCY_SQL = """
WITH h AS (SELECT * FROM billing_docs WHERE mandt = '300' AND fksto <> 'X' AND fkdat <> '00000000' AND kunag <> '9999999999'),
l AS (SELECT vbeln, sum(netwr) AS net FROM (SELECT DISTINCT * FROM billing_items WHERE mandt = '300') GROUP BY vbeln)
SELECT h.land1, h.kunag, CAST(year(try_strptime(h.fkdat, '%Y%m%d')) AS INTEGER) AS anio,
  count(DISTINCT h.vbeln) AS invoices, CAST(coalesce(sum(l.net), 0) AS DECIMAL(38,2)) AS net
FROM h LEFT JOIN l ON l.vbeln = h.vbeln GROUP BY ALL
"""


def orders_without_invoice(spark: SparkSession, base: str) -> DataFrame:
    """Live orders that no invoice line references, by country and status."""
    orders = read_raw(spark, base, "sales_orders").where(F.col("mandt") == LIVE_CLIENT)
    refs = read_raw(spark, base, "billing_items").select(F.col("aubel").alias("vbeln")) \
        .where(F.col("vbeln").isNotNull())
    return orders.join(refs, "vbeln", "left_anti").groupBy("land1", "zzestado") \
        .agg(F.count(F.lit(1)).alias("n_orders"))


ORDERS_WITHOUT_INVOICE_SQL = """
SELECT land1, zzestado, count(*) AS n_orders FROM sales_orders o
WHERE mandt = '300' AND NOT EXISTS (SELECT 1 FROM billing_items i WHERE i.aubel = o.vbeln)
GROUP BY ALL
"""


def approx_distinct_customers_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct buying customers per country and month
    (HyperLogLog++, 1% relative standard error: fixed memory per group)."""
    heads = _active_headers(spark, base)
    return heads.groupBy("land1", F.trunc(decode_date("fkdat"), "month").alias("mes")).agg(
        F.approx_count_distinct("kunag", 0.01).alias("customers"))


def approx_top_products_share(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    """Products holding at least ``threshold`` of all invoice lines.

    Counts per product are a partial aggregate; the grand total is the sum of
    those counts, a single row joined to them.
    """
    counts = read_raw(spark, base, "billing_items").groupBy("matnr").agg(
        F.count(F.lit(1)).alias("__n"))
    total = counts.agg(F.sum("__n").alias("__total"))
    x = counts.join(F.broadcast(total), how="inner")
    x = x.withColumn("share", F.col("__n") / F.col("__total"))
    return x.where(F.col("share") >= threshold).select("matnr", "share")


APPROX_TOP_PRODUCTS_SHARE_SQL = """
WITH c AS (SELECT matnr, count(*) AS n FROM billing_items GROUP BY matnr)
SELECT matnr, CAST(n AS DOUBLE) / (SELECT sum(n) FROM c) AS share FROM c
WHERE CAST(n AS DOUBLE) / (SELECT sum(n) FROM c) >= 0.01
"""


def sales_per_square_meter(spark: SparkSession, base: str) -> DataFrame:
    """Monthly net sales per store divided by its average daily floor area.

    Each store-month carries one area value repeated on every day, so its
    daily average is that monthly value; the daily expansion is skipped.
    """
    lines = lines_with_headers(spark, base, ["fkdat"])
    net = lines.groupBy("werks", F.trunc(decode_date("fkdat"), "month").alias("mes")) \
        .agg(F.sum("netwr").cast(MONEY).alias("net"))
    area = monthly_floor_area(read_raw(spark, base, "store_area")).select(
        F.col("cod_centro").alias("werks"), F.col("mes_inicio").alias("mes"),
        F.coalesce(F.col("metros"), F.lit(0)).cast("double").alias("area"))
    x = net.join(area, ["werks", "mes"])
    return x.withColumn("net_per_m2", F.when(F.col("area") == 0, F.lit(None))
                        .otherwise(F.col("net").cast("double") / F.col("area")))


SALES_PER_SQUARE_METER_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
n AS (SELECT l.werks, date_trunc('month', try_strptime(h.fkdat, '%Y%m%d'))::DATE AS mes, CAST(sum(l.netwr) AS DECIMAL(38,2)) AS net
      FROM l JOIN billing_docs h ON h.vbeln = l.vbeln AND h.mandt = l.mandt WHERE h.fkdat <> '00000000' GROUP BY ALL),
a AS (SELECT DISTINCT ON (cod_centro, anio, mes, source) * FROM store_area),
m AS (SELECT * FROM a WHERE source = 'country'
      UNION ALL
      SELECT * FROM a g WHERE source <> 'country' AND NOT EXISTS (
        SELECT 1 FROM a c WHERE c.source = 'country' AND c.cod_centro = g.cod_centro AND c.anio = g.anio AND c.mes = g.mes)),
d AS (SELECT cod_centro AS werks, make_date(anio, mes, 1) AS mes, avg(CAST(coalesce(metros, 0) AS DOUBLE)) AS area FROM m GROUP BY ALL)
SELECT n.werks, n.mes, n.net, d.area, CASE WHEN d.area = 0 THEN NULL ELSE CAST(n.net AS DOUBLE) / d.area END AS net_per_m2
FROM n JOIN d ON d.werks = n.werks AND d.mes = n.mes
"""


# --------------------------------------------------------------------------
# Extract latency and brand margin

# (table, business date column, arrival time column) of each growing extract.
ARRIVALS = [
    ("sales_orders", "erdat", "extracted_at"),
    ("billing_docs", "fkdat", "extracted_at"),
    ("goods_moves", "budat", "extracted_at"),
    ("gateway_payments", "created", "ingested_at"),
]


def late_arrivals_monthly(spark: SparkSession, base: str, late_after_days: int = 7) -> DataFrame:
    """Per extract and business month: rows, rows that arrived more than
    ``late_after_days`` after their business date, and the longest delay.
    It tells how many trailing days a reload must cover to catch late rows.
    """
    frames = []
    for name, date_col, arrival in ARRIVALS:
        t = read_raw(spark, base, name)
        day = F.to_date(date_col) if name == "gateway_payments" else decode_date(date_col)
        frames.append(t.select(F.lit(name).alias("table_name"), day.alias("__day"),
                               F.datediff(F.to_date(arrival), day).alias("__delay")))
    x = frames[0]
    for f in frames[1:]:
        x = x.unionByName(f)
    x = x.where(F.col("__day").isNotNull())
    return x.groupBy("table_name", F.trunc("__day", "month").alias("mes")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("__delay") > late_after_days, F.lit(1))).alias("late_rows"),
        F.max("__delay").alias("max_delay_days"))


LATE_ARRIVALS_MONTHLY_SQL = """
WITH x AS (
  SELECT 'sales_orders' AS table_name, try_strptime(erdat, '%Y%m%d')::DATE AS d, CAST(extracted_at AS DATE) AS a FROM sales_orders
  UNION ALL SELECT 'billing_docs', try_strptime(fkdat, '%Y%m%d')::DATE, CAST(extracted_at AS DATE) FROM billing_docs
  UNION ALL SELECT 'goods_moves', try_strptime(budat, '%Y%m%d')::DATE, CAST(extracted_at AS DATE) FROM goods_moves
  UNION ALL SELECT 'gateway_payments', CAST(created AS DATE), CAST(ingested_at AS DATE) FROM gateway_payments)
SELECT table_name, date_trunc('month', d)::DATE AS mes, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('day', d, a) > 7) AS late_rows, CAST(max(date_diff('day', d, a)) AS INTEGER) AS max_delay_days
FROM x WHERE d IS NOT NULL GROUP BY ALL
"""


def margin_by_brand_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Signed net sales, cost and margin per country, brand and billing month
    (brand null for products missing from the master)."""
    from quipu.plans.invoice_lines import signed_net_and_cost

    lines = signed_net_and_cost(spark, base)
    items = read_raw(spark, base, "billing_items").where(F.col("mandt") == LIVE_CLIENT) \
        .select("vbeln", "posnr", "matnr").dropDuplicates(["vbeln", "posnr"])
    brands = read_raw(spark, base, "materials").select("matnr", "brand")
    x = lines.join(items, ["vbeln", "posnr"]).join(brands, "matnr", "left")
    agg = x.groupBy("land1", "brand", "mes").agg(
        F.sum("net").cast(MONEY).alias("net"), F.sum("cost").cast(MONEY).alias("cost"))
    return agg.withColumn("margin", (F.col("net") - F.col("cost")).cast(MONEY))


MARGIN_BY_BRAND_MONTHLY_SQL = """
WITH l AS (SELECT DISTINCT * FROM billing_items WHERE mandt = '300'),
h AS (SELECT * FROM billing_docs WHERE mandt = '300' AND fkdat <> '00000000'),
c AS (SELECT knumv, kposn, sum(CASE WHEN kschl = 'VPRS' THEN kwert END) AS vprs,
        sum(CASE WHEN kschl = 'VPRS' THEN kwert_k END) AS vprs_k
      FROM pricing_conds WHERE mandt = '300' GROUP BY knumv, kposn),
r AS (SELECT DISTINCT country, fkart, ind_value, doc_kind FROM sign_rules),
x AS (
  SELECT h.land1, h.fkart, l.matnr, date_trunc('month', try_strptime(h.fkdat, '%Y%m%d'))::DATE AS mes,
         l.netwr, coalesce(c.vprs, 0) AS cost, CASE h.land1 WHEN 'PE' THEN c.vprs_k ELSE c.vprs END AS probe, r.ind_value, r.doc_kind, r.country IS NOT NULL AS has_rule
  FROM l JOIN h ON l.vbeln = h.vbeln AND l.mandt = h.mandt
  LEFT JOIN c ON c.knumv = h.knumv AND c.kposn = l.posnr
  LEFT JOIN r ON r.country = h.land1 AND r.fkart = h.fkart),
s AS (
  SELECT mes, land1, matnr,
    coalesce(CASE
      WHEN land1 = 'EC' AND fkart = 'ZTKF' THEN netwr
      WHEN land1 = 'EC' THEN CASE WHEN ind_value = 0 THEN 0 WHEN ind_value < 0 THEN -abs(netwr) ELSE abs(netwr) END
      WHEN land1 IN ('PE', 'BO') AND NOT has_rule THEN netwr
      WHEN land1 IN ('PE', 'BO') THEN CASE WHEN netwr < 0 AND ind_value < 0 AND coalesce(doc_kind, '') <> 'N' THEN netwr ELSE netwr * ind_value END
    END, 0) AS net,
    coalesce(CASE
      WHEN land1 = 'EC' THEN CASE WHEN ind_value = 0 THEN 0 WHEN ind_value < 0 THEN -abs(cost) ELSE abs(cost) END
      WHEN land1 IN ('PE', 'BO') AND NOT has_rule THEN cost
      WHEN land1 IN ('PE', 'BO') THEN CASE WHEN probe < 0 AND ind_value < 0 AND coalesce(doc_kind, '') <> 'N' THEN cost ELSE cost * ind_value END
    END, 0) AS cost
  FROM x)
SELECT s.land1, m.brand, s.mes, CAST(sum(net) AS DECIMAL(38,2)) AS net, CAST(sum(cost) AS DECIMAL(38,2)) AS cost,
  CAST(sum(net) - sum(cost) AS DECIMAL(38,2)) AS margin
FROM s LEFT JOIN materials m ON m.matnr = s.matnr GROUP BY s.land1, m.brand, s.mes
"""


def stock_cover_days(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Days of stock cover per product and plant: the current stock quantity
    (all live movements) divided by the average daily quantity sold over the
    last ``days`` days up to the latest billing date, returns excluded.
    Products with stock but no recent sales get a null cover.

    Both sides are aggregated to (product, plant) before they meet; the
    latest billing date is a single-row aggregate.
    """
    from quipu.functions.numeric import signed_by_flag
    from quipu.plans.stock import live_moves

    stock = live_moves(spark, base).groupBy("matnr", "werks").agg(
        F.sum(signed_by_flag("menge", "shkzg")).cast(DecimalType(38, 3)).alias("qty"))
    lines = lines_with_headers(spark, base, ["fkart", "fkdat"]) \
        .where(~F.col("fkart").isin(list(ALL_RETURN_TYPES))).withColumn("fecha", decode_date("fkdat"))
    last = lines.agg(F.max("fecha").alias("__last"))
    recent = lines.join(F.broadcast(last), how="inner").where(
        (F.col("fecha") > F.date_sub(F.col("__last"), days)) & (F.col("fecha") <= F.col("__last")))
    sold = recent.groupBy("matnr", "werks").agg(
        (F.sum(F.abs(F.col("fkimg"))).cast("double") / F.lit(days)).alias("daily_sales"))
    x = stock.join(sold, ["matnr", "werks"], "left")
    return x.withColumn("cover_days", F.when(F.col("daily_sales") > 0,
                                             F.col("qty").cast("double") / F.col("daily_sales")))


STOCK_COVER_DAYS_SQL = """
WITH m AS (SELECT DISTINCT * FROM goods_moves WHERE mandt = '300' AND matnr <> ''),
s AS (SELECT matnr, werks, CAST(sum(CASE WHEN shkzg = 'H' THEN -menge ELSE menge END) AS DECIMAL(38,3)) AS qty FROM m GROUP BY ALL),
l AS (SELECT l.matnr, l.werks, l.fkimg, try_strptime(h.fkdat, '%Y%m%d')::DATE AS fecha
      FROM (SELECT DISTINCT * FROM billing_items WHERE mandt = '300') l
      JOIN billing_docs h ON h.vbeln = l.vbeln AND h.mandt = l.mandt
      WHERE h.fkdat <> '00000000' AND h.fkart NOT IN ('ZTNE','ZTNC','ZTNCE','ZTNS','ZANB','ZNCE','ZANF','ZNCB')),
t AS (SELECT max(fecha) AS last FROM l),
r AS (SELECT matnr, werks, CAST(sum(abs(fkimg)) AS DOUBLE) / 30 AS daily_sales FROM l, t
      WHERE fecha > last - INTERVAL 30 DAY AND fecha <= last GROUP BY ALL)
SELECT s.matnr, s.werks, s.qty, r.daily_sales,
  CASE WHEN r.daily_sales > 0 THEN CAST(s.qty AS DOUBLE) / r.daily_sales END AS cover_days
FROM s LEFT JOIN r ON r.matnr = s.matnr AND r.werks = s.werks
"""
