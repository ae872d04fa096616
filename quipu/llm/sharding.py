"""Shards of nearly equal size on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) on a ring.  A text's hash names a
point, and its document goes to the next shard clockwise that still has room.
Equal texts therefore meet in one shard as far as its bound allows, and a
change in the number of shards moves few documents.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.session import materialize

SHARDS = 16
#: Points of each shard on the ring.
VIRTUAL_NODES = 128
#: Equal arcs of the ring whose loads are summed before anything is placed.
ARCS = 1 << 14
#: Share by which a shard may exceed the mean load.
SLACK = 0.001


def ring(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> tuple[list[int], list[list[int]]]:
    """Points of the ring in order (0 to 2**32), and the shards met clockwise from each."""
    points = sorted((int.from_bytes(hashlib.blake2b(f"{s}/{v}".encode(), digest_size=4).digest()), s)
                    for s in range(shards) for v in range(virtual_nodes))
    following: list[list[int]] = [[]] * len(points)
    order = list(range(shards))
    for k in range(2 * len(points) - 1, -1, -1):
        shard = points[k % len(points)][1]
        order = [shard, *(s for s in order if s != shard)]
        following[k % len(points)] = order
    return [p for p, _ in points], following


def place(parts: pd.DataFrame, shards: int, arcs: int = ARCS, slack: float = SLACK) -> pd.DataFrame:
    """Give every part of an arc (columns arc, part, load, rows) its shard and
    the number of rows before it there.

    The largest parts go first.  A part that no shard can take within the
    bound goes to the emptiest one.
    """
    points, following = ring(shards)
    loads, rows = [0] * shards, [0] * shards
    bound = parts["load"].sum() / shards * (1 + slack)
    placed = []
    for p in parts.sort_values(["load", "arc", "part"], ascending=[False, True, True]).itertuples(index=False):
        clockwise = following[bisect_left(points, (p.arc << 32) // arcs) % len(points)]
        shard = next((s for s in clockwise if loads[s] + p.load <= bound), None)
        if shard is None:
            shard = min(clockwise, key=loads.__getitem__)
        placed.append((p.arc, p.part, shard, rows[shard]))
        loads[shard] += p.load
        rows[shard] += p.rows
    return pd.DataFrame(placed, columns=["arc", "part", "shard", "before"])


def assign_shards(docs: DataFrame, shards: int = SHARDS, arcs: int = ARCS) -> DataFrame:
    """One row per document: doc_id, size (bytes of the text plus one),
    text_crc32, shard and slot, its gapless place in the shard.

    Null texts count as empty; repeated rows each take a slot; other columns
    are not read; an empty table gives an empty result.

    Loads are summed by arc in Spark.  An arc heavier than the mean, such as
    that of a text with many copies, is split by document into parts of about
    the mean, so there are at most ``2 * arcs`` parts however the data are
    skewed.  Only those sums reach the driver and only their places are
    broadcast.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("hash")).withColumn("arc", F.pmod("hash", F.lit(arcs)).cast("int")))
    by_arc = rows.groupBy("arc").agg(F.sum("size").alias("load"))
    mean = (by_arc.agg(F.sum("load")).first()[0] or 0) / arcs
    splits = by_arc.select("arc", F.greatest(F.ceil(F.col("load") / F.lit(mean or 1.0)), F.lit(1)).alias("splits"))
    rows = rows.join(F.broadcast(splits), "arc").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), F.col("splits")).cast("int"))
    parts = rows.groupBy("arc", "part").agg(F.sum("size").alias("load"), F.count("*").alias("rows")).toPandas()
    places = docs.sparkSession.createDataFrame(place(parts, shards, arcs), "arc int, part int, shard int, before long")
    within = Window.partitionBy("arc", "part").orderBy("doc_id", "hash")
    return (rows.withColumn("rank", F.row_number().over(within))
            .join(F.broadcast(places), ["arc", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("rank") - 1).alias("slot")))


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes over all documents."""
    placed = assign_shards(spark.read.parquet(f"{base}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
