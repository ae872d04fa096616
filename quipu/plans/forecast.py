"""Demand forecast for replenishment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from quipu.functions.dates import decode_date
from quipu.plans.customers import purchases
from quipu.rules.config import ALL_RETURN_TYPES
from quipu.session import materialize
from quipu.sources.raw import live_lines

HORIZON_WEEKS = 4
PRODUCT = ["land1", "matnr"]


def weekly_demand(spark: SparkSession, base: str) -> DataFrame:
    """Quantity billed per country, product and week (its Monday), without
    cancelled invoices and returns."""
    day = decode_date("fkdat")
    invoices = purchases(spark, base).select("vbeln", "land1", F.date_sub(day, F.weekday(day)).alias("semana")).where("semana IS NOT NULL")
    return live_lines(spark, base).select("vbeln", "matnr", "fkimg").join(invoices, "vbeln").groupBy(*PRODUCT, "semana").agg(
        F.sum("fkimg").cast(DecimalType(38, 3)).alias("quantity"))


def forecast_weekly_demand(spark: SparkSession, base: str, start: dt.date = dt.date(2024, 12, 2),
                           history_weeks: int = 52, prior_weeks: int = 4) -> DataFrame:
    """Expected and actual quantity per country and product in each of the four
    weeks from ``start``, a Monday.

    The forecast is the product's weekly mean over the last ``history_weeks``,
    drawn towards the mean of all products of its country as if that had been
    seen for ``prior_weeks``: most products sell in few weeks, so their own
    mean says little.  Products without any demand before ``start`` are left out.
    """
    if start.weekday() != 0:
        raise ValueError(f"{start} is no Monday")
    demand = materialize(weekly_demand(spark, base))
    recent = F.col("semana") >= start - dt.timedelta(weeks=history_weeks)
    products = demand.where(F.col("semana") < start).groupBy(*PRODUCT).agg(
        F.sum(F.when(recent, F.col("quantity")).otherwise(0)).cast("double").alias("sold"), F.min("semana").alias("since"))
    # A country with a shorter history is averaged over the weeks it has.
    countries = products.groupBy("land1").agg(
        F.avg("sold").alias("usual"), F.least(F.lit(history_weeks), F.datediff(F.lit(start), F.min("since")) / 7).alias("weeks"))
    expected = (F.col("sold") + F.col("usual") / F.col("weeks") * prior_weeks) / (F.col("weeks") + prior_weeks)
    weeks = F.explode(F.array(*[F.lit(start + dt.timedelta(weeks=k)) for k in range(HORIZON_WEEKS)]))
    rows = products.join(countries, "land1").select(*PRODUCT, weeks.alias("semana"), F.greatest(expected, F.lit(0.0)).alias("forecast"))
    return rows.join(demand, [*PRODUCT, "semana"], "left").select(
        *PRODUCT, "semana", "forecast", F.coalesce("quantity", F.lit(0)).cast(DecimalType(38, 3)).alias("actual"))


FORECAST_WEEKLY_DEMAND_SQL = f"""
WITH d AS (SELECT h.land1, l.matnr, date_trunc('week', try_strptime(h.fkdat, '%Y%m%d'))::DATE AS semana, l.fkimg
           FROM (SELECT DISTINCT ON (vbeln, posnr) * FROM billing_items WHERE mandt = '300') l JOIN billing_docs h ON h.vbeln = l.vbeln
           WHERE h.mandt = '300' AND coalesce(h.fksto, '') <> 'X' AND h.fkart NOT IN {ALL_RETURN_TYPES}
             AND try_strptime(h.fkdat, '%Y%m%d') IS NOT NULL),
p AS (SELECT land1, matnr, coalesce(sum(fkimg) FILTER (semana >= DATE '2023-12-04'), 0)::DOUBLE AS sold, min(semana) AS since
      FROM d WHERE semana < DATE '2024-12-02' GROUP BY ALL),
c AS (SELECT land1, avg(sold) AS usual, least(52, date_diff('day', min(since), DATE '2024-12-02') / 7) AS weeks FROM p GROUP BY land1)
SELECT p.land1, p.matnr, (DATE '2024-12-02' + 7 * k::INTEGER)::DATE AS semana,
  greatest(0, (sold + 4 * usual / weeks) / (weeks + 4)) AS forecast,
  coalesce((SELECT sum(fkimg) FROM d WHERE d.land1 = p.land1 AND d.matnr = p.matnr AND d.semana = DATE '2024-12-02' + 7 * k::INTEGER), 0) AS actual
FROM p JOIN c ON c.land1 = p.land1 CROSS JOIN range(4) AS r(k)
"""
