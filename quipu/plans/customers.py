"""Buying behaviour: customers that return and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.functions.dates import decode_date
from quipu.operators.components import component_roots
from quipu.rules.config import ALL_RETURN_TYPES, WALK_IN_CUSTOMER
from quipu.session import materialize
from quipu.sources.raw import live_headers, read_raw, scope_to_client


def purchases(spark: SparkSession, base: str) -> DataFrame:
    """Live invoices that are neither cancelled nor a return."""
    return live_headers(spark, base).where(
        (F.coalesce("fksto", F.lit("")) != "X") & ~F.coalesce(F.col("fkart").isin(list(ALL_RETURN_TYPES)), F.lit(False)))


def customer_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Per country and month of first purchase, the customers that buy again in
    each later month.  The walk-in account is no customer.

    Purchases are reduced to one row per customer and month first, so the
    busiest customer has as many rows as there are months.
    """
    months = purchases(spark, base).where(F.col("kunag") != WALK_IN_CUSTOMER).select(
        "land1", "kunag", F.trunc(decode_date("fkdat"), "month").alias("mes")).where("mes is not null").distinct()
    cohort = F.min("mes").over(Window.partitionBy("land1", "kunag"))
    since = (F.year("mes") - F.year("cohort")) * 12 + F.month("mes") - F.month("cohort")
    active = months.withColumn("cohort", cohort).groupBy("land1", "cohort", since.cast("int").alias("months_since")) \
        .agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("land1", "cohort"))
    return active.withColumn("cohort_size", size).withColumn("retention", F.col("active") / F.col("cohort_size"))


CUSTOMER_RETENTION_COHORTS_SQL = f"""
WITH p AS (SELECT DISTINCT land1, kunag, date_trunc('month', try_strptime(fkdat, '%Y%m%d'))::DATE AS mes FROM billing_docs
           WHERE mandt = '300' AND coalesce(fksto, '') <> 'X' AND fkart NOT IN {ALL_RETURN_TYPES} AND kunag <> '9999999999'
             AND try_strptime(fkdat, '%Y%m%d') IS NOT NULL),
c AS (SELECT land1, kunag, min(mes) AS cohort FROM p GROUP BY ALL),
n AS (SELECT land1, cohort, count(*) AS cohort_size FROM c GROUP BY ALL)
SELECT p.land1, c.cohort, CAST(date_diff('month', c.cohort, p.mes) AS INTEGER) AS months_since, count(*) AS active,
  any_value(n.cohort_size) AS cohort_size, count(*) / any_value(n.cohort_size) AS retention
FROM p JOIN c ON c.land1 = p.land1 AND c.kunag = p.kunag JOIN n ON n.land1 = p.land1 AND n.cohort = c.cohort
GROUP BY p.land1, c.cohort, months_since
"""


def products_bought_together(spark: SparkSession, base: str, min_baskets: int = 3) -> DataFrame:
    """Pairs of products that share at least ``min_baskets`` invoices, more
    than chance suggests (lift above 1), with the confidence both ways.

    A pair cannot be found more often than its rarer product, so products with
    fewer baskets leave before any pair is formed.  The rest meet per invoice
    in a join, which Spark splits where one invoice is very large, and pairs
    are counted before they are shuffled; nothing is cut off.
    """
    items = scope_to_client(read_raw(spark, base, "billing_items")).select("vbeln", "matnr")
    baskets = materialize(items.where(F.col("matnr").isNotNull()).distinct().join(purchases(spark, base).select("vbeln"), "vbeln"))
    total = baskets.select("vbeln").distinct().count()
    counts = baskets.groupBy("matnr").count().where(F.col("count") >= min_baskets)
    common = baskets.join(counts.select("matnr"), "matnr", "left_semi")
    pairs = (common.withColumnRenamed("matnr", "matnr_a").join(common.withColumnRenamed("matnr", "matnr_b"), "vbeln")
             .where(F.col("matnr_a") < F.col("matnr_b")).groupBy("matnr_a", "matnr_b").agg(F.count("*").alias("baskets"))
             .where(F.col("baskets") >= min_baskets))
    for side in ("a", "b"):
        pairs = pairs.join(counts.select(F.col("matnr").alias(f"matnr_{side}"), F.col("count").alias(side)), f"matnr_{side}")
    return pairs.where(F.col("baskets") * total > F.col("a") * F.col("b")).select(
        "matnr_a", "matnr_b", "baskets", (F.col("baskets") / F.col("a")).alias("confidence_ab"),
        (F.col("baskets") / F.col("b")).alias("confidence_ba"),
        (F.col("baskets") * total / (F.col("a") * F.col("b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH i AS (SELECT DISTINCT vbeln, matnr FROM billing_items WHERE mandt = '300' AND vbeln IN (
             SELECT vbeln FROM billing_docs WHERE mandt = '300' AND coalesce(fksto, '') <> 'X' AND fkart NOT IN {ALL_RETURN_TYPES})),
n AS (SELECT count(DISTINCT vbeln) AS n FROM i),
c AS (SELECT matnr, count(*) AS c FROM i GROUP BY matnr),
p AS (SELECT a.matnr AS matnr_a, b.matnr AS matnr_b, count(*) AS baskets FROM i a JOIN i b ON a.vbeln = b.vbeln AND a.matnr < b.matnr
      GROUP BY ALL HAVING count(*) >= 3)
SELECT matnr_a, matnr_b, baskets, baskets / x.c AS confidence_ab, baskets / y.c AS confidence_ba, baskets * n / (x.c * y.c) AS lift
FROM p JOIN c x ON x.matnr = matnr_a JOIN c y ON y.matnr = matnr_b CROSS JOIN n WHERE baskets * n > x.c * y.c
"""


#: White space that may surround a phone number, email or document number.
_BLANK = " \t\r\n\f\v\u00a0"


def same_customers(orders: DataFrame) -> DataFrame:
    """Orders (code, customer_id, orders) of one buyer: those that share a
    document number, phone or email, directly or through other orders.

    Every order is linked to the least one with the same value, not to all of
    them, so a value that very many orders share adds one link each.
    """
    values = [F.struct(F.lit(kind).alias("kind"), F.lower(F.trim(F.col(f"{owner}.{kind}"), F.lit(_BLANK))).alias("value"))
              for kind in ("doc_number", "phone", "email") for owner in ("customer", "address")]
    known = materialize(orders.select("code", F.explode(F.array_distinct(F.array(*values))).alias("v"))
                        .select("code", "v.*").where("value != ''"))
    least = known.groupBy("kind", "value").agg(F.min("code").alias("least"), F.count("*").alias("n")).where("n > 1")
    links = known.join(least, ["kind", "value"]).select(F.col("code").alias("a"), F.col("least").alias("b"))
    roots = component_roots(links).withColumnsRenamed({"node": "code", "root": "customer_id"})
    found = materialize(orders.select("code").join(roots, "code", "left")
                        .select("code", F.coalesce("customer_id", "code").alias("customer_id")))
    sizes = found.groupBy("customer_id").agg(F.count("*").alias("orders"))
    return found.join(sizes, "customer_id").select("code", "customer_id", "orders")


def unify_web_customers(spark: SparkSession, base: str) -> DataFrame:
    """The buyer behind every web order, to count people instead of accounts."""
    return same_customers(read_raw(spark, base, "web_orders"))
