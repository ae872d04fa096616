"""Outages, aged stock, demand forecasts, source checks and buyers behind web orders."""

import random

import pytest

from quipu.plans import customers, forecast, integrity, payments, stock
from tests.compare import assert_same, data_dir, duck

CASES = [
    (payments.payment_outages, payments.PAYMENT_OUTAGES_SQL),
    (stock.stock_aging, stock.STOCK_AGING_SQL),
    (forecast.forecast_weekly_demand, forecast.FORECAST_WEEKLY_DEMAND_SQL),
    (integrity.check_source_integrity, integrity.CHECK_SOURCE_INTEGRITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, base, query, sql):
    assert_same(query(spark, base), duck(base), sql)


def test_forecast_beats_no_demand_and_a_repeat_of_the_last_week(spark):
    sold = forecast.weekly_demand(spark, data_dir("sf0.01")).where("semana = '2024-11-25'").selectExpr("land1", "matnr", "quantity AS last")
    rows = forecast.forecast_weekly_demand(spark, data_dir("sf0.01")).join(sold, ["land1", "matnr"], "left")
    errors = rows.selectExpr("sum(pow(forecast - actual, 2))", "sum(pow(actual, 2))", "sum(pow(coalesce(last, 0) - actual, 2))").first()
    assert errors[0] < min(errors[1], errors[2])


def test_buyers_are_linked_through_chains_of_any_length(spark):
    # Made-up orders: random shared values, and one long chain of phones and emails.
    rng = random.Random(5)
    rows = [(f"r{k:03}", (rng.choice([None, "", " ", f"D{rng.randrange(60)}"]), None, None),
             (None, None, rng.choice([None, f" M{rng.randrange(60)}@x\t", f"m{rng.randrange(60)}@X"]))) for k in range(120)]
    rows += [(f"c{k:02}", (None, f"p{k // 2}", None), (None, None, f"e{(k + 1) // 2}")) for k in range(40)]
    fields = "struct<doc_number: string, phone: string, email: string>"
    orders = spark.createDataFrame(rows, f"code string, customer {fields}, address {fields}")

    group = {row[0]: row[0] for row in rows}
    values = {code: {(i, v.strip().lower()) for part in parts for i, v in enumerate(part) if v and v.strip()} for code, *parts in rows}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if values[a] & values[b] and group[b] < group[a]:
                    group[a], changed = group[b], True
    sizes = list(group.values())
    found = {r.code: (r.customer_id, r.orders) for r in customers.same_customers(orders).collect()}
    assert found == {code: (root, sizes.count(root)) for code, root in group.items()}
    assert found["c39"] == ("c00", 40)
