"""Publishing the warehouse tables to the reporting store.

Dimensions are copied in full, facts by a trailing date window, the stock
ledger for its last day only; the sales and order facts then get the retention
rule.  Facts are partitioned by month in the store, so an export reads and
rewrites the months of its window only.
Every export reports its rows and seconds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from quipu.functions.dates import decode_date
from quipu.operators.export import apply_retention, export_full, export_window
from quipu.plans import dimensions, documents, orders, payments, sales_fact, stock
from quipu.plans.common import DateRange
from quipu.rules.costs import daily_web_costs
from quipu.session import new_location
from quipu.sources.raw import LIVE_CLIENT, read_raw

PUBLISH_AUDIT = StructType([
    StructField("table_name", StringType()), StructField("mode", StringType()),
    StructField("rows_written", LongType()), StructField("seconds", DoubleType()),
])

Builder = Callable[[SparkSession, str, DateRange], DataFrame]
# Month column by which the sinks of facts are partitioned.
MONTH = "mes"


def _always(build: Callable[[SparkSession, str], DataFrame]) -> Builder:
    """A table that is built whole, whatever the window."""
    return lambda spark, base, window: build(spark, base)


def _documents(spark: SparkSession, base: str, window: DateRange) -> DataFrame:
    """Documents of the window, dated by creation (orders) or billing (invoices)."""
    lines = documents.document_lines(spark, base, start=window[0], end=window[1])
    return lines.withColumn("fecha", F.coalesce("fechaFacturacion", "fechaCreacion"))


def _collections(spark: SparkSession, base: str, window: DateRange) -> DataFrame:
    """Card collections of the window; a card's bank is still the one known from all attempts."""
    methods = payments.payment_methods_of(payments.distinct_payments(spark, base))
    return payments.collections(payments.distinct_payments(spark, base, window), methods=methods)


# (published name, export mode, date column, builder)
MANIFEST: list[tuple[str, str, str | None, Builder]] = [
    ("cat_pais", "full", None, _always(dimensions.countries)),
    ("cat_geografica", "full", None, _always(dimensions.geography)),
    ("cat_cambio_moneda", "full", None, _always(lambda s, b: dimensions.exchange_rates(read_raw(s, b, "fx_rates")))),
    ("cat_m2", "full", None, _always(lambda s, b: dimensions.floor_area_daily(read_raw(s, b, "store_area")))),
    ("cat_almacen", "full", None, _always(dimensions.storage_locations)),
    ("cat_medios_pago", "full", None, _always(payments.payment_methods)),
    ("cat_hyb_documento", "full", None, _always(documents.build_web_orders)),
    ("ro_costos_web", "full", None, _always(lambda s, b: daily_web_costs(read_raw(s, b, "web_costs")))),
    ("cat_documento_vta_ped", "window", "fecha", _documents),
    ("ro_ventas_ec", "window", "fecha", lambda s, b, w: sales_fact.sales_fact_ec(s, b, window=w)),
    ("ro_ventas_pe", "window", "fecha", lambda s, b, w: sales_fact.sales_fact_pe(s, b, window=w)),
    ("ro_venta_pedido", "window", "fecha", orders.order_fact),
    ("ro_recaudaciones", "window", "idTiempo", _collections),
    ("stock_transaccional", "last_day", "fecha",
     _always(lambda s, b: stock.stock_ledger(read_raw(s, b, "goods_moves").where(F.col("mandt") == LIVE_CLIENT)))),
]
RETAINED = ("ro_ventas_ec", "ro_ventas_pe", "ro_venta_pedido")


def latest_business_day(spark: SparkSession, base: str) -> dt.date:
    """The latest valid billing date in the extracts (one aggregate row)."""
    row = read_raw(spark, base, "billing_docs").where(F.col("fkdat") != "00000000") \
        .agg(F.max(decode_date("fkdat"))).collect()[0]
    return row[0]


def publish_tables(spark: SparkSession, base: str, sink_root: str | None = None,
                   today: dt.date | None = None, days_back: int = 90,
                   key: str | bytes | None = None) -> DataFrame:
    """Export every table of the manifest and apply retention; one audit row
    per export.  ``today`` defaults to the latest business day of the
    extracts, the window to the ``days_back`` days before it."""
    sink_root = sink_root or new_location(spark, "reporting")
    today = today or latest_business_day(spark, base)
    start = today - dt.timedelta(days=days_back)
    audit = []
    for name, mode, date_col, build in MANIFEST:
        first = today if mode == "last_day" else start
        t0 = dt.datetime.now()
        df = build(spark, base, (first, today))
        sink = f"{sink_root}/{name}"
        if mode == "full":
            rows, _ = export_full(df, sink, key)
        else:
            rows = export_window(df, sink, date_col, first, today, key=key, month_col=MONTH)
        secs = (dt.datetime.now() - t0).total_seconds()
        audit.append((name, mode, int(rows), float(secs)))
    for name in RETAINED:
        sink = f"{sink_root}/{name}"
        schema = spark.read.parquet(sink).schema
        apply_retention(spark, sink, "fecha", schema, today=today, month_col=MONTH)
    return spark.createDataFrame(audit, PUBLISH_AUDIT)
