"""Shared inputs of the invoice-line queries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.operators.relational import keep_members, same_within
from quipu.rules.conditions import line_condition_totals
from quipu.sources.raw import LIVE_CLIENT, distinct_lines, live_headers, live_lines, read_raw, scope_to_client


DateRange = tuple[dt.date, dt.date]


def billed_within(headers: DataFrame, window: DateRange | None) -> DataFrame:
    """Invoice headers billed in an inclusive date range, all without one.
    Compares the raw string, which sorts like the date and is pushed to the scan."""
    if window is None:
        return headers
    return headers.where(F.col("fkdat").between(*[f"{day:%Y%m%d}" for day in window]))


def lines_with_headers(spark: SparkSession, base: str, header_cols: Sequence[str],
                       valid_date: bool = True, how: str = "inner", client: str = LIVE_CLIENT,
                       window: DateRange | None = None) -> DataFrame:
    """Distinct live-client lines joined to their header columns.

    ``valid_date`` drops headers dated with the zero sentinel, ``window``
    those billed outside an inclusive date range; both compare the raw string,
    which sorts like the date and is pushed to the scan.  With a window the
    lines are matched with its headers before anything else, so only they are
    shuffled and de-duplicated.  The join key (mandt, vbeln) is the
    partitioning the line de-duplication already produced.
    """
    headers = live_headers(spark, base, client)
    if valid_date:
        headers = headers.where(F.col("fkdat") != F.lit("00000000"))
    headers = billed_within(headers, window)
    cols = ["mandt", "vbeln"] + [c for c in header_cols if c not in ("mandt", "vbeln")]
    if window is None:
        lines = live_lines(spark, base, client)
    else:
        items = scope_to_client(read_raw(spark, base, "billing_items"), client)
        lines = distinct_lines(keep_members(items, headers.select("mandt", "vbeln"), ["mandt", "vbeln"]))
    return lines.join(headers.select(*cols), ["mandt", "vbeln"], how)


def with_line_costs(spark: SparkSession, base: str, lines: DataFrame,
                    client: str = LIVE_CLIENT, window: DateRange | None = None) -> DataFrame:
    """Attach ``costo_vprs``, ``base_vprs`` and ``descuento`` from the price conditions.

    They are joined by invoice, as the lines are partitioned, so only the totals move;
    for lines of a window, only those of its invoices.
    """
    conds = scope_to_client(read_raw(spark, base, "pricing_conds"), client)
    totals = line_condition_totals(conds, billed_within(live_headers(spark, base, client), window)).withColumnsRenamed(
        {"mandt": "__client", "vbeln": "__invoice", "posnr": "__line"})
    same = (F.col("mandt") == F.col("__client")) & (F.col("vbeln") == F.col("__invoice")) & same_within("posnr", "__line")
    return lines.join(totals, same, "left").drop("__client", "__invoice", "__line")


def live_texts(spark: SparkSession, base: str, client: str = LIVE_CLIENT) -> DataFrame:
    """Texts of codes, of the live client."""
    return scope_to_client(read_raw(spark, base, "code_texts"), client)


def live_order_lines(spark: SparkSession, base: str, client: str = LIVE_CLIENT) -> DataFrame:
    """Distinct order lines of the live client."""
    return distinct_lines(scope_to_client(read_raw(spark, base, "order_items"), client))


def staff(spark: SparkSession, base: str) -> DataFrame:
    """(pernr, seller): personnel numbers and tax ids of the sales staff."""
    return live_texts(spark, base).where(F.col("domain") == "STAFF").groupBy(F.col("code").alias("pernr")) \
        .agg(F.min("text").alias("seller"))
