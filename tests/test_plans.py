"""Plan checks: filters and column pruning reach the Parquet scans, no
Python evaluation, no cartesian or nested-loop joins."""

import contextlib
import io

import pytest

from quipu.plans import invoice_lines, payments, reports, stock


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


QUERIES = [invoice_lines.net_sales_margin_monthly, invoice_lines.sign_lines_pe_bo,
           payments.web_payment_reconciliation, stock.daily_stock_position,
           reports.customer_purchase_frequency]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, base, query):
    text = plan_text(query(spark, base))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                      "ArrowEvalPython"):
        assert forbidden not in text, forbidden


def test_client_filter_and_pruning_reach_the_scan(spark, base):
    text = plan_text(invoice_lines.net_sales_margin_monthly(spark, base))
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "billing_items" in block]
    assert scans
    for block in scans:
        assert "PushedFilters: [IsNotNull(mandt), EqualTo(mandt,300)" in block
        schema = block.split("ReadSchema:")[1]
        # Only the columns the query needs are read.
        assert "kzwi2" not in schema and "extracted_at" not in schema
    headers = [b for b in text.split("\n\n") if "Scan parquet" in b and "billing_docs" in b]
    assert any("Not(EqualTo(fkdat,00000000))" in b for b in headers)
