"""Payment and stock queries against their DuckDB statements."""

import pytest

from quipu.plans import payments as pay
from quipu.plans import stock as st
from tests.compare import assert_same, duck

CASES = [
    (pay.build_collections, pay.BUILD_COLLECTIONS_SQL),
    (pay.clean_payment_text, pay.CLEAN_PAYMENT_TEXT_SQL),
    (pay.shift_payment_clock, pay.SHIFT_PAYMENT_CLOCK_SQL),
    (pay.latest_attempt_per_ticket, pay.LATEST_ATTEMPT_PER_TICKET_SQL),
    (pay.payment_methods, pay.PAYMENT_METHODS_SQL),
    (pay.payment_approval_rate, pay.PAYMENT_APPROVAL_RATE_SQL),
    (pay.web_payment_reconciliation, pay.WEB_PAYMENT_RECONCILIATION_SQL),
    (st.build_stock_ledger, st.BUILD_STOCK_LEDGER_SQL),
    (st.truncate_decimals, st.TRUNCATE_DECIMALS_SQL),
    (st.calendar_spine, st.CALENDAR_SPINE_SQL),
    (st.daily_stock_position, st.DAILY_STOCK_POSITION_SQL),
    (st.stock_unit_cost_monthly, st.STOCK_UNIT_COST_MONTHLY_SQL),
    (st.stack_movements_and_sales, st.STACK_MOVEMENTS_AND_SALES_SQL),
    (st.add_unknown_location_members, st.ADD_UNKNOWN_LOCATION_MEMBERS_SQL),
    (st.unsold_materials_null_aware, st.UNSOLD_MATERIALS_NULL_AWARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, query, sql):
    assert_same(query(spark, base), duck(base), sql)
