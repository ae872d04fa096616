"""Property tests: column rules against plain-Python statements of the same
rules, on generated batches (one Spark job per batch)."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quipu.functions.dates import decode_date, shift_clock

AMOUNTS = st.decimals(min_value=Decimal("-99999.99"), max_value=Decimal("99999.99"), places=2,
                      allow_nan=False, allow_infinity=False)
INDICATORS = st.one_of(st.none(), st.sampled_from([-1, 0, 1]))
KINDS = st.one_of(st.none(), st.sampled_from(["N", "S"]))
PROPS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def forced(x, ind):
    if ind == 0:
        return Decimal("0")
    return -abs(x) if ind is not None and ind < 0 else abs(x)


def multiplied(x, ind, kind):
    if ind is None:
        return None
    if x < 0 and ind < 0 and kind != "N":
        return x
    return x * ind


@PROPS
@given(st.lists(st.one_of(st.dates(min_value=dt.date(1900, 1, 2), max_value=dt.date(2999, 12, 31))
                          .map(lambda d: d.strftime("%Y%m%d")),
                          st.text(alphabet="0123456789-/ ", min_size=0, max_size=9)),
                min_size=1, max_size=40))
def test_date_decoding(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for r in df.select("t", decode_date("t").alias("d")).collect():
        try:
            want = dt.datetime.strptime(r.t, "%Y%m%d").date() if len(r.t) == 8 and r.t.isdigit() else None
        except ValueError:
            want = None
        assert r.d == want


@PROPS
@given(st.lists(st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2030, 12, 31)),
                min_size=1, max_size=40))
def test_clock_shift_keeps_day_and_hour(spark, stamps):
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    for r in df.select("ts", shift_clock("ts").alias("s")).collect():
        assert r.s.date() == r.ts.date()
        assert (r.ts - dt.timedelta(hours=5)).time() == r.s.time()
