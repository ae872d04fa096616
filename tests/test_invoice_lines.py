"""Invoice-line queries against their DuckDB statements."""

import pytest

from quipu.plans import invoice_lines as q
from tests.compare import assert_same, duck

CASES = [
    (q.sign_lines_ec, q.SIGN_LINES_EC_SQL),
    (q.sign_lines_pe_bo, q.SIGN_LINES_PE_BO_SQL),
    (q.net_sales_margin_monthly, q.NET_SALES_MARGIN_MONTHLY_SQL),
    (q.price_condition_totals, q.PRICE_CONDITION_TOTALS_SQL),
    (q.unit_price_ec, q.UNIT_PRICE_EC_SQL),
    (q.split_wholesale, q.SPLIT_WHOLESALE_SQL),
    (q.reassign_location, q.REASSIGN_LOCATION_SQL),
    (q.dual_date_returns, q.DUAL_DATE_RETURNS_SQL),
    (q.restate_usd_to_pen, q.RESTATE_USD_TO_PEN_SQL),
    (q.enrich_lines_with_products, q.ENRICH_LINES_WITH_PRODUCTS_SQL),
    (q.link_invoice_to_order, q.LINK_INVOICE_TO_ORDER_SQL),
    (q.lines_of_live_companies, q.LINES_OF_LIVE_COMPANIES_SQL),
    (q.legal_number_parts, q.LEGAL_NUMBER_PARTS_SQL),
    (q.decode_sap_dates, q.DECODE_SAP_DATES_SQL),
    (q.scope_to_client_lines, q.SCOPE_TO_CLIENT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, query, sql):
    assert_same(query(spark, base), duck(base), sql)
