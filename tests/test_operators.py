"""Operators and column functions on small hand-built rows, odd ones included."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quipu.functions.crypto import decrypt, decrypt_binary_columns, encrypt_columns
from quipu.functions.dates import clock_time, decode_date, decode_inverted_date, decode_time, shift_clock
from quipu.functions.text import clean_upper, composite_key, empty_to_null, nullify
from quipu.operators import relational as rel
from quipu.operators.tables import conform, delete_where, update_where
from quipu.plans.dimensions import floor_area_daily

D = Decimal


def test_date_codecs(spark):
    df = spark.createDataFrame([("00000000", "79769898", "143005"), ("20230105", None, None),
                                ("2023-01-0", "x", "1")], "d string, g string, t string")
    rows = df.select(decode_date("d", zero_as=dt.date(1900, 1, 1)).alias("d"),
                     decode_inverted_date("g").alias("g"), decode_time("t").alias("t")).collect()
    assert rows[0].d == dt.date(1900, 1, 1) and rows[0].g == dt.date(2023, 1, 1)
    assert rows[0].t == "14:30:05"
    assert rows[1].d == dt.date(2023, 1, 5) and rows[1].g is None and rows[1].t is None
    assert rows[2].d is None and rows[2].g is None


def test_clock_shift_keeps_the_day(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 10, 12, 0),), (dt.datetime(2024, 1, 10, 2, 0),)],
                               "ts timestamp_ntz")
    got = df.select(F.to_date(shift_clock("ts")).alias("d"), clock_time(shift_clock("ts")).alias("h")).collect()
    assert [(r.d, r.h) for r in got] == [(dt.date(2024, 1, 10), "07:00:00"),
                                         (dt.date(2024, 1, 10), "21:00:00")]


def test_text_cleaning(spark):
    df = spark.createDataFrame([(" visa ",), ("NULL",), ("  ",), ("NO DEFINIDO",), (None,), ("Ñandú",)], "v string")
    got = df.select(clean_upper("v").alias("c"), nullify("v").alias("n"),
                    empty_to_null("v", blank_too=True).alias("e")).collect()
    assert [r.c for r in got] == ["VISA", None, None, None, None, "ÑANDÚ"]
    assert [r.n for r in got] == [" visa ", None, None, None, None, "Ñandú"]
    assert got[2].e is None and got[0].e == " visa "
    keys = df.select(composite_key(F.lit("a"), "v", null_as="").alias("k"),
                     composite_key(F.lit("a"), "v").alias("p")).collect()
    assert keys[4].k == "a" and keys[4].p is None


def test_encryption_is_deterministic_and_reversible(spark):
    key = "0123456789abcdef"  # made up for this test
    df = spark.createDataFrame([("1", "9999999999"), ("2", "9999999999"), ("3", None), ("4", "ñ")],
                               "id string, c string")
    enc = encrypt_columns(df, ["c"], key)
    vals = [r.c for r in enc.orderBy("id").collect()]
    assert vals[0] == vals[1] and vals[2] is None
    back = decrypt_binary_columns(enc, key).orderBy("id").collect()
    assert [r.c for r in back] == ["9999999999", "9999999999", None, "ñ"]
    assert enc.select(decrypt("c", key)).count() == 4
    with pytest.raises(ValueError):
        encrypt_columns(df, ["c"], "short")


def test_memberships(spark):
    left = spark.createDataFrame([("a",), ("b",), (None,), ("a",)], "k string")
    right = spark.createDataFrame([("a",), ("a",)], "k string")
    assert sorted(r.k for r in rel.keep_members(left, right, ["k"]).collect()) == ["a", "a"]
    plain = rel.drop_members(left, right, "k").collect()
    assert sorted(str(r.k) for r in plain) == ["None", "b"]
    assert sorted(r.k for r in rel.drop_members(left, right, "k", null_aware=True).collect()) == ["b"]
    with_null = right.unionByName(spark.createDataFrame([(None,)], "k string"))
    assert rel.drop_members(left, with_null, "k", null_aware=True).count() == 0


def test_top_one_and_max_by_key(spark):
    df = spark.createDataFrame([("x", 1, "a"), ("x", 3, "b"), ("x", 3, "c"), ("y", None, "d")],
                               "g string, v int, s string")
    top = {r.g: r.s for r in rel.top_one(df, ["g"], [F.col("v").desc_nulls_last(), F.col("s")]).collect()}
    assert top == {"x": "b", "y": "d"}
    mx = {r.g: (r.v, r.s) for r in rel.max_by_key(df, ["g"], ["v", "s"]).collect()}
    assert mx == {"x": (3, "c"), "y": (None, "d")}


def test_overlay_and_unknown_members(spark):
    base = spark.createDataFrame([("s1", 1, 10), ("s1", 2, 20), ("s2", 1, 5)], "s string, m int, a int")
    over = spark.createDataFrame([("s1", 1, None)], "s string, m int, a int")
    got = sorted((r.s, r.m, r.a) for r in rel.overlay(base, over, ["s", "m"]).collect())
    assert got == [("s1", 1, None), ("s1", 2, 20), ("s2", 1, 5)]
    dim = spark.createDataFrame([("p1", "A1"), ("p1", "A1"), ("p2", "B1"), (None, "C1")], "p string, l string")
    out = rel.add_unknown_members(dim, "p", "l")
    assert sorted((r.p or "", r.l) for r in out.collect()) == [
        ("", "C1"), ("p1", "A1"), ("p1", "ND"), ("p2", "B1"), ("p2", "ND")]


def test_floor_area_gaps(spark):
    rows = [("S1", 2024, 1, D("100"), None, D("5"), "general"),
            ("S1", 2024, 3, D("120"), D("60"), D("6"), "general"),
            ("S1", 2024, 3, None, None, None, "country")]
    area = spark.createDataFrame(rows, "cod_centro string, anio int, mes int, metros decimal(15,2), "
                                       "metros_ex decimal(15,2), metros_bo decimal(15,2), source string")
    daily = floor_area_daily(area)
    assert daily.count() == 91
    assert daily.where(F.col("mcuCod").isNull()).count() == 29
    march = daily.where(F.month("fechaM2") == 3).select("metros").distinct().collect()
    assert [r.metros for r in march] == [0.0]
    assert rel.monthly_to_daily(area.withColumn("m0", F.make_date("anio", "mes", F.lit(1))), "m0", "d") \
        .where(F.col("source") == "general").count() == 62


def test_calendar_spine_bounds(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 10),), (dt.date(2024, 3, 3),), (None,)], "d date")
    days = rel.calendar_spine(df, "d").collect()
    assert days[0].fecha == dt.date(2024, 2, 1) and days[-1].fecha == dt.date(2024, 3, 31)
    assert len(days) == 60


def test_row_level_updates(spark):
    df = spark.createDataFrame([("MWEC", 0, 1, 2), ("MWEC", 1, 1, 2), (None, 0, 1, 2)],
                               "w string, q int, a int, b int")
    out = update_where(df, (F.col("w") == "MWEC") & (F.col("q") == 0), {"a": F.col("b"), "b": F.col("a")})
    assert [(r.a, r.b) for r in out.collect()] == [(2, 1), (1, 2), (1, 2)]
    kept = delete_where(df, F.col("w") == "MWEC")
    assert kept.count() == 1
    assert conform(df.select("b", "w"), df.schema).columns == df.columns
    assert rel.first_present is not None
    assert df.select(rel.recode([(F.col("q") == 0, "zero")], "other").alias("r")) \
        .collect()[1].r == "other"
    assert df.select(rel.first_present("w", F.lit("x")).alias("f")).collect()[2].f == "x"


def test_small_operators(spark):
    from quipu.functions.crypto import encrypt, on_plaintext
    from quipu.functions.text import clean_text

    df = spark.createDataFrame([("9999999999", "x", "provincia de Pichincha "), ("1", "y", None)],
                               "kunag string, v string, p string")
    s = rel.suppress(df, F.col("kunag") == "9999999999", ["v"]).collect()
    assert s[0].v is None and s[1].v == "y"
    st = rel.stamp(df, "EC", "SAP", dt.datetime(2024, 1, 1)).collect()[0]
    assert (st.etlSourceDatabase, st.etlSourceSystem) == ("EC", "SAP")
    assert df.select(clean_text("p", ["PROVINCIA DE "]).alias("c")).collect()[0].c == "PICHINCHA"
    key = "0123456789abcdef"  # made up for this test
    enc = df.select(encrypt("v", key).alias("e"))
    again = enc.select(on_plaintext("e", key, F.upper, reencrypt=False).alias("u")).collect()
    assert [r.u for r in again] == ["X", "Y"]

    country = spark.createDataFrame([("EC", 1), ("PE", 2)], "c string, n int")
    prov = spark.createDataFrame([("EC", "P1"), ("XX", "P9")], "c string, prov string")
    city = spark.createDataFrame([("P1", "C1"), ("P9", "C9")], "prov string, city string")
    h = rel.join_hierarchy([(country, []), (prov, ["c"]), (city, ["prov"])]).collect()
    assert [(r.c, r.prov, r.city) for r in h] == [("EC", "P1", "C1")]

    left = spark.createDataFrame([("a", 5), ("b", 1)], "k string, x int")
    right = spark.createDataFrame([("a", 3), ("b", 3)], "k2 string, y int")
    r = rel.join_residual(left, right, [("k", "k2")], left["x"] > right["y"]).collect()
    assert sorted((row.k, row.y) for row in r) == [("a", 3), ("b", None)]

    one = rel.attach_constant(left, country, F.col("c") == "EC").collect()
    assert [row.n for row in one] == [1, 1]


def test_enrich_keeps_the_fact_rows(spark):
    fact = spark.createDataFrame([("m1", 1), ("m2", 2), (None, 3)], "matnr string, q int")
    dim = spark.createDataFrame([("m1", "A")], "matnr string, brand string")
    out = rel.enrich(fact, [(dim, ["matnr"])])
    assert out.count() == 3
    assert sorted(str(r.brand) for r in out.collect()) == ["A", "None", "None"]


def test_command_line_runner(tmp_path):
    import os

    from quipu.__main__ import main

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = str(tmp_path / "out")
    main(["plans.reports.web_vs_store_sales", base, "--out", out, "--master", "local[2]"])
    assert os.path.isdir(out)
