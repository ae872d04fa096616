"""Readers for the raw extracts.

Every reader takes the folder that holds the extracts as an argument and
reads with the declared schema, so a changed upstream type fails loudly
instead of silently widening.  Filters applied to what these functions return
are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.sources.schemas import RAW_KEYS, RAW_SCHEMAS

LIVE_CLIENT = "300"


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw extract with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(base, name))


def read_table(spark: SparkSession, base: str, name: str, **equals: object) -> DataFrame:
    """Read a raw extract restricted by column equalities (slice, client, language)."""
    df = read_raw(spark, base, name)
    for column, value in equals.items():
        df = df.where(F.col(column) == F.lit(value))
    return df


def scope_to_client(df: DataFrame, client: str = LIVE_CLIENT, column: str = "mandt") -> DataFrame:
    """Keep the rows of one ERP client.  The equality is pushed to the scan."""
    return df.where(F.col(column) == F.lit(client))


def distinct_lines(items: DataFrame, keys: tuple[str, ...] = RAW_KEYS["billing_items"]) -> DataFrame:
    """Drop replayed invoice lines.

    Rows equal in (mandt, vbeln, posnr) are copies of one line, so the
    de-duplication keys on those three columns.  The shuffle is hash
    partitioned on (mandt, vbeln) only: that satisfies the de-duplication and
    is reused by the usual next step, the join to the invoice header, so the
    largest table is exchanged once.
    """
    return items.repartition("mandt", "vbeln").dropDuplicates(list(keys))


def live_lines(spark: SparkSession, base: str, client: str = LIVE_CLIENT) -> DataFrame:
    """Distinct invoice lines of the live client."""
    return distinct_lines(scope_to_client(read_raw(spark, base, "billing_items"), client))


def live_headers(spark: SparkSession, base: str, client: str = LIVE_CLIENT) -> DataFrame:
    """Invoice headers of the live client (``vbeln`` is unique)."""
    return scope_to_client(read_raw(spark, base, "billing_docs"), client)


def not_zero_date(column: str) -> Column:
    """Excludes the ERP zero-date sentinel; compares the raw string so the
    predicate reaches the Parquet scan."""
    return F.col(column) != F.lit("00000000")
