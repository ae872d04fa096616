"""Dimension and report queries against their DuckDB statements."""

import pytest

from quipu.plans import dimensions as dim
from quipu.plans import reports as rep
from tests.compare import assert_same, duck

CASES = [
    (dim.build_exchange_rates, dim.BUILD_EXCHANGE_RATES_SQL),
    (dim.build_floor_area_daily, dim.BUILD_FLOOR_AREA_DAILY_SQL),
    (dim.best_price_per_material, dim.BEST_PRICE_PER_MATERIAL_SQL),
    (rep.returns_share_monthly, rep.RETURNS_SHARE_MONTHLY_SQL),
    (rep.web_vs_store_sales, rep.WEB_VS_STORE_SALES_SQL),
    (rep.top_products_yearly, rep.TOP_PRODUCTS_YEARLY_SQL),
    (rep.customer_purchase_frequency, rep.CUSTOMER_PURCHASE_FREQUENCY_SQL),
    (rep.orders_without_invoice, rep.ORDERS_WITHOUT_INVOICE_SQL),
    (rep.approx_top_products_share, rep.APPROX_TOP_PRODUCTS_SHARE_SQL),
    (rep.sales_per_square_meter, rep.SALES_PER_SQUARE_METER_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, query, sql):
    assert_same(query(spark, base), duck(base), sql)


@pytest.mark.parametrize("query,sql", [
    (rep.late_arrivals_monthly, rep.LATE_ARRIVALS_MONTHLY_SQL),
    (rep.margin_by_brand_monthly, rep.MARGIN_BY_BRAND_MONTHLY_SQL),
], ids=["late_arrivals", "brand_margin"])
def test_added_reports(spark, base, query, sql):
    assert_same(query(spark, base), duck(base), sql)


def test_stock_cover_days(spark, base):
    assert_same(rep.stock_cover_days(spark, base), duck(base), rep.STOCK_COVER_DAYS_SQL)
