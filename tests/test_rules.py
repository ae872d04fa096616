"""Retail rules on lists inside a row and on code texts.  All names, ids and
amounts are made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest

from quipu.operators.relational import attach_texts, key_or_own
from quipu.plans import dimensions
from quipu.plans.invoice_lines import signed_net_and_cost
from quipu.sources.schemas import RAW_SCHEMAS


def _rows(spark, table, *rows):
    """Rows of a raw table from dictionaries; absent columns are null."""
    schema = RAW_SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(name) for name in schema.names) for r in rows], schema)


def test_texts_of_codes(spark):
    texts = _rows(spark, "code_texts", *[dict(zip(("domain", "land1", "code", "spras", "text"), r)) for r in [
        ("ZTERM", "", "01", "S", "Contado"), ("ZTERM", "PE", "01", "S", "Al contado"), ("ZTERM", "BO", "01", "S", None),
        ("ZTERM", "", "02", "E", "Credit"), ("ZLSCH", "", "02", "S", "Tarjeta")]])
    docs = spark.createDataFrame([("EC", "01"), ("PE", "01"), ("BO", "01"), ("EC", "02"), (None, "01"), ("EC", None)], "land1 string, zterm string")
    got = [(r.land1, r.zterm, r.desc) for r in attach_texts(docs, texts, {"desc": ("ZTERM", "zterm")}).collect()]
    assert sorted(got, key=str) == sorted([("EC", "01", "Contado"), ("PE", "01", "Al contado"), ("BO", "01", None),
                                           ("EC", "02", None), (None, "01", "Contado"), ("EC", None, None)], key=str)


def test_geography_drops_cities_of_unknown_provinces(spark, tmp_path):
    _rows(spark, "code_texts", *[dict(zip(("mandt", "spras", "domain", "land1", "code", "text", "parent"), ("300", "S", *r))) for r in [
        ("COUNTRY", "EC", "EC", "Ecuador"), ("PROVINCE", "EC", "01", "Azuay’A"), ("CITY", "EC", "7", "Cuenca", "01"),
        ("CITY", "EC", "8", "Nowhere", "99"), ("PROVINCE", "PE", "99", "Lima")]]).write.parquet(f"{tmp_path}/code_texts.parquet")
    assert [tuple(r) for r in dimensions.geography(spark, str(tmp_path)).collect()] == [
        ("EC", "Ecuador", "01", "AZUAY", "7", "Cuenca", "EC")]


def test_rows_without_a_key_get_their_own(spark):
    rows = spark.createDataFrame([("O1", "A"), ("", "A"), (None, "B"), ("", "C")], "aubel string, vbeln string")
    keys = [r[0] for r in rows.select(key_or_own("aubel", "vbeln")).collect()]
    assert keys[0] == "O1" and len(set(keys)) == 4


def test_cost_that_is_negative_already_stays(spark, tmp_path):
    """One return with cost 5 and base -5 per country: Peru looks at the base, Bolivia at the cost."""
    heads = [{"vbeln": c, "mandt": "300", "land1": c, "fkart": "ZTNE", "fkdat": "20240105", "knumv": c} for c in ("PE", "BO")]
    items = [{"vbeln": c, "posnr": "10", "mandt": "300", "netwr": D("-8")} for c in ("PE", "BO")]
    conds = [{"knumv": c, "kposn": "10", "mandt": "300", "kschl": "VPRS", "kwert": D("5"), "kwert_k": D("-5")} for c in ("PE", "BO")]
    rules = [{"country": c, "fkart": "ZTNE", "ind_value": -1, "ind_qty": -1, "doc_kind": "S"} for c in ("PE", "BO")]
    for table, rows in (("billing_docs", heads), ("billing_items", items), ("pricing_conds", conds), ("sign_rules", rules)):
        _rows(spark, table, *rows).write.parquet(f"{tmp_path}/{table}.parquet")
    got = {r.land1: (r.net, r.cost) for r in signed_net_and_cost(spark, str(tmp_path)).collect()}
    assert got == {"PE": (D("-8"), D("5")), "BO": (D("-8"), D("-5"))}
