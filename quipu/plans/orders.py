"""Jobs on sales orders: the order fact, the backlog and kept delivery promises."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quipu.functions.dates import decode_date
from quipu.operators.relational import keep_members
from quipu.operators.tables import overwrite_table, read_back
from quipu.plans.common import DateRange, live_order_lines
from quipu.rules.config import ALL_RETURN_TYPES
from quipu.rules.fulfilment import NO_DATE, delivery_terms, fulfilment_milestones
from quipu.session import new_location
from quipu.sources.raw import distinct_lines, live_headers, live_lines, read_raw, scope_to_client

QUANTITY = DecimalType(38, 3)
AMOUNT = DecimalType(16, 2)


def live_orders(spark: SparkSession, base: str) -> DataFrame:
    """Order headers of the live client with their date."""
    return scope_to_client(read_raw(spark, base, "sales_orders")).withColumn("fecha", decode_date("erdat"))


def order_fact(spark: SparkSession, base: str, window: DateRange | None = None) -> DataFrame:
    """One row per order line with ordered quantity, value, tax, cost and
    margin, whether invoiced, rejected or neither.  With a window, an inclusive
    range of order dates, only its lines are de-duplicated."""
    orders = live_orders(spark, base).select("vbeln", "fecha", "land1", "vtweg", "zzestado")
    if window is None:
        lines = live_order_lines(spark, base)
    else:
        orders = orders.where(F.col("fecha").between(*window))
        items = scope_to_client(read_raw(spark, base, "order_items"))
        lines = distinct_lines(keep_members(items, orders.select("vbeln"), ["vbeln"]))
    return lines.join(orders, "vbeln").select(
        F.col("vbeln").alias("numeroDocumento"), F.col("posnr").alias("posicionDocumento"), "fecha",
        F.col("land1").alias("codPais"), F.col("vtweg").alias("canalTransaccion"),
        F.col("zzestado").alias("codEstadoDocumento"), F.col("werks").alias("mcuCod"), F.col("matnr").alias("codProducto"),
        F.col("abgru").alias("pedMotivoRechazo"), F.col("kwmeng").alias("cantidadFactura"),
        F.col("netwr").alias("valorFacturaNeto"), F.col("mwsbp").alias("importeImpuesto"),
        (F.col("netwr") + F.col("mwsbp")).cast(AMOUNT).alias("valorFactura"), F.col("wavwr").alias("costoFactura"),
        (F.col("netwr") - F.col("wavwr")).cast(AMOUNT).alias("margen"))


def build_order_fact(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The order fact, written and read back."""
    target = target or new_location(spark, "ro_venta_pedido")
    fact = order_fact(spark, base)
    overwrite_table(fact, target)
    return read_back(spark, target, fact.schema)


BUILD_ORDER_FACT_SQL = """
SELECT i.vbeln AS numeroDocumento, i.posnr AS posicionDocumento, try_strptime(o.erdat, '%Y%m%d')::DATE AS fecha,
  o.land1 AS codPais, o.vtweg AS canalTransaccion, o.zzestado AS codEstadoDocumento, i.werks AS mcuCod, i.matnr AS codProducto,
  i.abgru AS pedMotivoRechazo, i.kwmeng AS cantidadFactura, i.netwr AS valorFacturaNeto, i.mwsbp AS importeImpuesto,
  i.netwr + i.mwsbp AS valorFactura, i.wavwr AS costoFactura, i.netwr - i.wavwr AS margen
FROM (SELECT DISTINCT * FROM order_items WHERE mandt = '300') i JOIN sales_orders o ON o.vbeln = i.vbeln AND o.mandt = '300'
"""


def order_backlog(spark: SparkSession, base: str) -> DataFrame:
    """Order lines not yet fully invoiced, with open quantity and value.

    Rejected lines are left out; cancelled invoices and returns don't count as
    invoiced.  Invoiced quantities are summed per order line before they meet
    the orders.
    """
    counted = live_headers(spark, base).where(
        (F.coalesce("fksto", F.lit("")) != "X") & ~F.coalesce(F.col("fkart").isin(list(ALL_RETURN_TYPES)), F.lit(False)))
    invoiced = (live_lines(spark, base).join(counted.select("mandt", "vbeln"), ["mandt", "vbeln"])
                .where(F.col("aubel") != "").groupBy(F.col("aubel").alias("vbeln"), F.col("aupos").alias("posnr"))
                .agg(F.sum("fkimg").alias("invoiced")))
    lines = live_order_lines(spark, base).where(F.coalesce("abgru", F.lit("")) == "") \
        .join(live_orders(spark, base).select("vbeln", "land1", "fecha"), "vbeln").join(invoiced, ["vbeln", "posnr"], "left") \
        .withColumn("invoiced", F.coalesce("invoiced", F.lit(0)).cast(QUANTITY))
    open_qty = F.col("kwmeng") - F.col("invoiced")
    value = F.try_divide(F.col("netwr").cast("double") * open_qty.cast("double"), F.col("kwmeng").cast("double"))
    return lines.where(open_qty > 0).select(
        "vbeln", "posnr", "land1", "fecha", "werks", "matnr", F.col("kwmeng").alias("ordered"), "invoiced",
        open_qty.cast(QUANTITY).alias("open_qty"), value.alias("open_value"))


ORDER_BACKLOG_SQL = f"""
WITH b AS (SELECT i.aubel, i.aupos, sum(i.fkimg) AS invoiced FROM (SELECT DISTINCT * FROM billing_items WHERE mandt = '300') i
           JOIN billing_docs h ON h.vbeln = i.vbeln AND h.mandt = '300'
           WHERE coalesce(h.fksto, '') <> 'X' AND h.fkart NOT IN {ALL_RETURN_TYPES} GROUP BY ALL),
x AS (SELECT i.*, o.land1, try_strptime(o.erdat, '%Y%m%d')::DATE AS fecha, CAST(coalesce(b.invoiced, 0) AS DECIMAL(38, 3)) AS invoiced
      FROM (SELECT DISTINCT * FROM order_items WHERE mandt = '300' AND coalesce(abgru, '') = '') i
      JOIN sales_orders o ON o.vbeln = i.vbeln AND o.mandt = '300' LEFT JOIN b ON b.aubel = i.vbeln AND b.aupos = i.posnr)
SELECT vbeln, posnr, land1, fecha, werks, matnr, kwmeng AS ordered, invoiced, kwmeng - invoiced AS open_qty,
  CASE WHEN kwmeng <> 0 THEN CAST(netwr AS DOUBLE) * CAST(kwmeng - invoiced AS DOUBLE) / CAST(kwmeng AS DOUBLE) END AS open_value
FROM x WHERE kwmeng > invoiced
"""


def delivery_promise_monthly(spark: SparkSession, base: str) -> DataFrame:
    """Share of delivered web orders that arrived within the promised days,
    per delivery zone and order month.

    An order counts once every line of it has arrived; it arrived with its last
    line.  Orders without a zone or a promise are left out.
    """
    terms = delivery_terms()
    promises = read_raw(spark, base, "web_orders").dropDuplicates(["code"]).select(
        F.col("code").alias("bstnk"), terms["ENVIO_ZONA"].alias("zona"), terms["envioDiasMaximo"].alias("promised")) \
        .where(F.col("zona").isNotNull() & F.col("promised").isNotNull())
    delivered = fulfilment_milestones()["pedFechaEntrega"]
    arrived = live_order_lines(spark, base).select("vbeln", F.when(delivered != F.lit(NO_DATE), delivered).alias("__day")) \
        .groupBy("vbeln").agg(F.max("__day").alias("arrived"), F.count("*").alias("__lines"), F.count("__day").alias("__there")) \
        .where("__lines = __there")
    orders = live_orders(spark, base).where(F.col("fecha").isNotNull()).select("vbeln", "bstnk", "fecha")
    days = F.date_diff("arrived", "fecha")
    return (orders.join(promises, "bstnk").join(arrived, "vbeln")
            .groupBy("zona", F.trunc("fecha", "month").alias("mes"))
            .agg(F.count("*").alias("orders"), F.count(F.when(days <= F.col("promised"), 1)).alias("on_time"), F.avg(days).alias("avg_days"))
            .select("zona", "mes", "orders", "on_time", (F.col("on_time") / F.col("orders")).alias("share"), "avg_days"))


DELIVERY_PROMISE_MONTHLY_SQL = """
WITH p AS (SELECT DISTINCT code, coalesce(city_tariff.zone, district_tariff.zone) AS zona,
             coalesce(city_tariff.max_days, district_tariff.max_days) AS promised FROM web_orders),
l AS (SELECT DISTINCT vbeln, posnr, transport FROM order_items WHERE mandt = '300'),
d AS (SELECT vbeln, posnr, (SELECT max(CASE e.erdat WHEN '00000000' THEN DATE '1900-01-01' ELSE try_strptime(e.erdat, '%Y%m%d')::DATE END)
        FROM (SELECT unnest(transport) AS e) WHERE e.kind = 'DELIVERY') AS day FROM l),
a AS (SELECT vbeln, max(day) AS arrived FROM d GROUP BY vbeln HAVING count(*) = count(*) FILTER (day IS NOT NULL AND day <> DATE '1900-01-01')),
x AS (SELECT p.zona, try_strptime(o.erdat, '%Y%m%d')::DATE AS fecha, p.promised, a.arrived
      FROM sales_orders o JOIN p ON p.code = o.bstnk JOIN a ON a.vbeln = o.vbeln WHERE o.mandt = '300')
SELECT zona, date_trunc('month', fecha)::DATE AS mes, count(*) AS orders, count(*) FILTER (arrived - fecha <= promised) AS on_time,
  count(*) FILTER (arrived - fecha <= promised) / count(*) AS share, avg(arrived - fecha) AS avg_days
FROM x WHERE zona IS NOT NULL AND promised IS NOT NULL AND fecha IS NOT NULL GROUP BY ALL
"""
