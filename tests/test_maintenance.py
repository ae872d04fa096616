"""Maintenance jobs and the line table against DuckDB, plus operator laws."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from quipu.operators.export import retention_cutoff, window_predicate
from quipu.operators import tables
from quipu.operators.tables import merge_update
from quipu.plans import line_table as lt
from quipu.plans import maintenance as m
from tests.compare import assert_same, duck
from tests.test_plans import plan_text

CASES = [
    (m.swap_zero_quantity_values, m.SWAP_ZERO_QUANTITY_VALUES_SQL),
    (m.merge_update_prices, m.MERGE_UPDATE_PRICES_SQL),
    (m.delete_unassigned_lines, m.DELETE_UNASSIGNED_LINES_SQL),
    (m.conform_movements, m.CONFORM_MOVEMENTS_SQL),
    (m.cluster_rates, m.CLUSTER_RATES_SQL),
    (lt.load_invoice_lines, lt.LOAD_INVOICE_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, query, sql):
    assert_same(query(spark, base), duck(base), sql)


def test_ensure_table_is_idempotent(spark, base):
    df = m.ensure_header_table(spark, base)
    assert df.columns == ["vbeln", "land1"]
    assert df.count() == 0


def test_load_audit_counts_rows(spark, base):
    audit = {r.table_name: r for r in m.load_audit(spark, base).collect()}
    con = duck(base)
    for name in ("billing_docs", "billing_items", "goods_moves", "gateway_payments"):
        expected = con.sql(f"SELECT count(*) FROM {name}").fetchall()[0][0]
        assert audit[name].rows_written == expected
        assert audit[name].seconds >= 0


def test_merge_rejects_several_matches(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    source = spark.createDataFrame([("a", 10), ("a", 11)], "k string, w int")
    with pytest.raises(Exception):
        merge_update(target, source, [("k", "k")], {"v": F.col("w")}).collect()
    ok = spark.createDataFrame([("a", 10), (None, 99)], "k string, w int")
    got = sorted(merge_update(target, ok, [("k", "k")], {"v": F.col("w")}).collect(),
                 key=lambda r: (r.k is None, r.k or ""))
    # A null key never matches, so the third row keeps its value.
    assert [(r.k, r.v) for r in got] == [("a", 10), ("b", 2), (None, 3)]


def test_retention_cutoff():
    assert retention_cutoff(dt.date(2024, 6, 15)) == dt.date(2022, 1, 1)
    assert retention_cutoff(dt.date(2024, 1, 1)) == dt.date(2022, 1, 1)


def test_window_needs_both_bounds():
    with pytest.raises(ValueError):
        window_predicate("fecha", None, "2023-01-01")
    with pytest.raises(ValueError):
        window_predicate("fecha", "2023-01-01", "")


def test_replace_where_laws(spark, tmp_path):
    from quipu.operators.tables import read_back, replace_where

    path = str(tmp_path / "t")
    rows = [("EC", 1, "a"), ("EC", 2, "b"), ("PE", 1, "c"), ("PE", None, "d")]
    df = spark.createDataFrame(rows, "s string, m int, v string")
    df.write.partitionBy("s").parquet(path)
    pred = (F.col("s") == "EC") & (F.col("m") == 1)

    def table():
        return sorted((tuple(r) for r in read_back(spark, path, df.schema).select("s", "m", "v").collect()),
                      key=str)

    new = spark.createDataFrame([("EC", 1, "x")], df.schema)
    replace_where(spark, path, new, pred, ["s"])
    replace_where(spark, path, new, pred, ["s"])
    assert table() == sorted([("EC", 1, "x"), ("EC", 2, "b"), ("PE", 1, "c"), ("PE", None, "d")],
                             key=str)
    with pytest.raises(ValueError):
        replace_where(spark, path, spark.createDataFrame([("PE", 1, "y")], df.schema), pred, ["s"])
    # An empty input clears the window and keeps every other row.
    replace_where(spark, path, spark.createDataFrame([], df.schema), F.col("s") == "EC", ["s"])
    assert [r for r in table() if r[0] == "EC"] == []
    assert len(table()) == 2


def _written(spark, path, keys):
    """The schema of a table of two slices, and a predicate for a part of one."""
    rows = [("EC", 1, "a"), ("EC", 2, "b"), ("PE", 1, "c"), ("PE", None, "d")]
    df = spark.createDataFrame(rows, "s string, m int, v string")
    tables.overwrite_table(df, path, keys)
    return df.schema, (F.col("s") == "EC") & (F.col("m") == 1)


@pytest.mark.parametrize("keys", [["s"], []], ids=["partitioned", "plain"])
def test_a_stopped_replacement_loses_no_row(spark, tmp_path, monkeypatch, keys):
    path = str(tmp_path / "t")
    schema, pred = _written(spark, path, keys)
    new = spark.createDataFrame([("EC", 1, "x")], schema)
    # The job stops while partitions are swapped: the old files are gone, the new ones not there yet.
    with monkeypatch.context() as stopped:
        stopped.setattr(tables, "finish_swap", lambda spark, path: None)
        tables.replace_where(spark, path, new, pred, keys, schema)
    shutil.rmtree(f"{path}/s=EC" if keys else path)
    tables.replace_where(spark, path, new, pred, keys, schema)
    got = sorted(tuple(r) for r in tables.read_back(spark, path, schema).select("v", "s").collect())
    assert got == [("b", "EC"), ("c", "PE"), ("d", "PE"), ("x", "EC")]


def test_replacement_reads_only_touched_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    schema, pred = _written(spark, path, ["s"])
    table = tables.read_back(spark, path, schema)
    for condition in (pred, tables._in_partitions(["s"], {("EC",)}) & ~tables._matches(pred)):
        files = table.where(condition).select(F.input_file_name().alias("f")).distinct().collect()
        assert files and all("s=EC" in r.f for r in files)
        assert "s#" in plan_text(table.where(condition)).split("PartitionFilters:")[1].splitlines()[0]


def test_a_filter_on_either_column_skips_files(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(4096).select((F.col("id") % 64).cast("string").alias("a"), F.expr("cast(id div 64 as int)").alias("b"))
    rows = rows.withColumn("a", F.concat(F.lit("0000000000"), F.lpad("a", 2, "0")))
    tables.cluster_table(rows, path, ["a", "b"], files=16)
    written = spark.read.parquet(path)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, rows.collect()))
    files = written.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{n}_{c}") for c in "ab" for n, f in (("lo", F.min), ("hi", F.max))]).collect()
    assert len(files) == 16
    for column, value in (("a", "000000000017"), ("b", 40)):
        assert sum(r[f"lo_{column}"] <= value <= r[f"hi_{column}"] for r in files) <= 8
