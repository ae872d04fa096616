"""Dimensions, document catalog, web orders and publishing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quipu.plans import customers, orders, payments
from quipu.plans import dimensions as dim
from quipu.plans import documents as doc
from quipu.plans import publish as pub
from tests.compare import assert_same, duck


def test_countries(spark, base):
    assert_same(dim.build_countries(spark, base), duck(base), dim.BUILD_COUNTRIES_SQL)


def test_storage_locations_have_unknown_member_per_plant(spark, base):
    d = dim.build_storage_locations(spark, base)
    plants = d.select("mcuCod").distinct().count()
    assert d.where(F.col("almCodigo") == "ND").count() == plants
    assert d.groupBy("mcuCod", "almCodigo").count().where("count > 1").count() == 0


def test_document_catalog_counts(spark, base):
    cat = doc.build_documents(spark, base)
    assert cat.columns == doc.DOCUMENT_COLUMNS
    con = duck(base)
    invoices = con.sql("""
        SELECT count(*) FROM (SELECT DISTINCT vbeln, posnr FROM billing_items WHERE mandt = '300') l
        JOIN billing_docs h ON h.vbeln = l.vbeln AND h.mandt = '300' AND h.land1 = 'EC'""").fetchall()[0][0]
    orders = con.sql("""
        SELECT count(*) FROM (SELECT DISTINCT vbeln, posnr FROM order_items WHERE mandt = '300') p
        JOIN sales_orders o ON o.vbeln = p.vbeln AND o.mandt = '300' AND o.land1 = 'EC'""").fetchall()[0][0]
    assert cat.where(F.col("fuenteDocumento") == "VENTA").count() == invoices
    assert cat.where(F.col("fuenteDocumento") == "PEDIDO").count() == orders
    filled = cat.agg(*[F.count(c).alias(c) for c in ("descEstadoDocumento1", "descClaseDocumento", "descFormaPago",
                                                     "descFormaPago1", "pedFechaEntrega", "pedGuia")]).first()
    assert all(filled), filled


def test_web_orders_one_row_per_code(spark, base):
    w = doc.build_web_orders(spark, base)
    assert w.columns == doc.WEB_ORDER_COLUMNS
    n = duck(base).sql("SELECT count(*) FROM (SELECT DISTINCT * FROM web_orders)").fetchall()[0][0]
    assert w.count() == n
    filled = w.agg(*[F.count(c).alias(c) for c in ("envioPais", "envioNombre", "ENVIO_ZONA", "codigoCentroRetiro")]).first()
    assert all(filled), filled


def test_publish_reports_every_table(spark, base):
    audit = {r.table_name: r for r in pub.publish_tables(spark, base).collect()}
    assert set(audit) == {name for name, *_ in pub.MANIFEST}
    assert audit["cat_pais"].rows_written == 3
    assert all(r.rows_written >= 0 for r in audit.values())


def test_windowed_exports_build_only_their_window(spark, base):
    window = (dt.date(2023, 3, 1), dt.date(2023, 4, 30))
    builders = {name: (day, build) for name, _, day, build in pub.MANIFEST}
    for name, whole in (("ro_venta_pedido", orders.order_fact(spark, base)),
                        ("ro_recaudaciones", payments.collections(payments.distinct_payments(spark, base)))):
        day, build = builders[name]
        part, whole = build(spark, base, window), whole.where(F.col(day).between(*window))
        assert part.exceptAll(whole).count() == whole.exceptAll(part).count() == 0
        assert part.count() == build(spark, base, window).where(F.col(day).between(*window)).count() > 0


@pytest.mark.parametrize(("query", "sql"), [
    (orders.build_order_fact, orders.BUILD_ORDER_FACT_SQL), (orders.order_backlog, orders.ORDER_BACKLOG_SQL),
    (orders.delivery_promise_monthly, orders.DELIVERY_PROMISE_MONTHLY_SQL),
    (customers.customer_retention_cohorts, customers.CUSTOMER_RETENTION_COHORTS_SQL),
    (customers.products_bought_together, customers.PRODUCTS_BOUGHT_TOGETHER_SQL)], ids=lambda x: getattr(x, "__name__", ""))
def test_orders_and_customers_match_sql(spark, base, query, sql):
    assert_same(query(spark, base), duck(base), sql)
