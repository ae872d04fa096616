"""Streaming loads: final tables equal the batch result, including after a
stop and restart on a source that grows between runs."""

import os
import tempfile

import duckdb
import pytest

from quipu.streaming import streams as s
from tests.compare import assert_same, duck


@pytest.mark.parametrize("query,sql", [
    (s.payments_stream_daily_totals, s.PAYMENTS_STREAM_DAILY_TOTALS_SQL),
    (s.stream_upsert_invoice_lines, s.STREAM_UPSERT_INVOICE_LINES_SQL),
    (s.stream_stock_position, s.STREAM_STOCK_POSITION_SQL),
], ids=["payments", "lines", "stock"])
def test_stream_matches_batch(spark, base, query, sql):
    assert_same(query(spark, base), duck(base), sql)


@pytest.mark.parametrize("name,arrival,run,sql", [
    ("gateway_payments", "ingested_at", s.stream_payment_totals, s.PAYMENTS_STREAM_DAILY_TOTALS_SQL),
    ("billing_items", "extracted_at", s.stream_line_table, s.STREAM_UPSERT_INVOICE_LINES_SQL),
    ("goods_moves", "extracted_at", s.stream_stock, s.STREAM_STOCK_POSITION_SQL),
], ids=["payments", "lines", "stock"])
def test_restart_resumes(spark, name, arrival, run, sql):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    src = os.path.join(base, f"{name}.parquet")
    work = tempfile.mkdtemp(prefix="stream-")
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    con = duckdb.connect()
    cut = con.sql(f"SELECT quantile_disc({arrival}, 0.5) FROM '{src}'").fetchall()[0][0]
    # The extract arrives in two files; the second also replays 50 rows of the first.
    con.execute(f"COPY (SELECT * FROM '{src}' WHERE {arrival} < TIMESTAMP '{cut}') TO '{inbox}/part1.parquet'")
    run(spark, inbox, f"{work}/table", f"{work}/ckpt")
    con.execute(f"COPY (SELECT * FROM '{src}' WHERE {arrival} >= TIMESTAMP '{cut}' UNION ALL "
                f"(SELECT * FROM '{src}' WHERE {arrival} < TIMESTAMP '{cut}' LIMIT 50)) TO '{inbox}/part2.parquet'")
    got = run(spark, inbox, f"{work}/table", f"{work}/ckpt")
    assert_same(got, duck(base), sql)


@pytest.mark.parametrize("name,arrival,later,run,sql", [
    ("gateway_payments", "ingested_at", "2 HOURS", s.stream_payment_totals, s.PAYMENTS_STREAM_DAILY_TOTALS_SQL),
    ("goods_moves", "extracted_at", "0 HOURS", s.stream_stock, s.STREAM_STOCK_POSITION_SQL),
], ids=["payments", "stock"])
def test_late_and_replayed_rows(spark, base, tmp_path, name, arrival, later, run, sql):
    """Ten files in no order of time, two a batch, then a replay of a third of
    the rows, give the totals of the table."""
    src, inbox = os.path.join(base, f"{name}.parquet"), tmp_path / "inbox"
    inbox.mkdir()
    con = duckdb.connect()
    for part in range(10):
        con.execute(f"COPY (SELECT * FROM '{src}' WHERE hash({arrival}) % 10 = {part}) TO '{inbox}/part{part}.parquet'")
    con.execute(f"COPY (SELECT * REPLACE ({arrival} + INTERVAL {later} AS {arrival}) FROM '{src}' "
                f"WHERE hash({arrival}) % 3 = 0) TO '{inbox}/replay.parquet'")
    got = run(spark, str(inbox), str(tmp_path / "table"), str(tmp_path / "checkpoint"), files_per_trigger=2)
    assert_same(got, duck(base), sql)
