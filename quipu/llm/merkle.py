"""A manifest of a dataset: Merkle trees from which any row can be checked.

Rows become leaves, the leaves of each source a tree of runs of three, and the
roots of all sources one more such tree.  Trees are stored in blocks: aligned
subtrees of up to 729 leaves, each one row of a table, whose digests lie in van
Emde Boas order.  That order splits a subtree at half its height, stores the
upper half and then every lower half the same way, so a path from a leaf to the
root stays within few stretches of memory whatever the size of a cache line.
The roots of blocks are the leaves of the next blocks.

An inner node is the SHA-256 of its children's digests, written as hex text and
joined; a run at the end of a level may hold one or two children.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from quipu.llm.batches import small_batches
from quipu.session import materialize

RUN = 3
#: Levels of runs within a block.
HEIGHT = 6
BLOCK = RUN ** HEIGHT
#: Blocks that Python gets at once; one holds up to 35 kB of digests.
BATCH_BLOCKS = 128
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Siblings to the left and right at every level, from the leaf upwards.
PATH = "array<struct<before: string, after: string>>"


def digest_of(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 over the columns: ``-`` for null, else bytes in UTF-8, ``:`` and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(
        F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


# --------------------------------------------------------------------------
# Blocks


def size(levels: int) -> int:
    """Nodes of a full subtree with so many levels."""
    return (RUN ** levels - 1) // (RUN - 1)


@cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of each level of a full subtree are stored, root first."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    upper = levels // 2
    roots = size(upper) + np.arange(RUN ** upper) * size(levels - upper)
    return addresses(upper) + tuple((roots[:, None] + place).ravel() for place in addresses(levels - upper))


def height(total: int) -> int:
    """Levels above the leaves in a block of a tree (or level of blocks) with ``total`` leaves."""
    return next((h for h in range(HEIGHT) if RUN ** h >= total), HEIGHT)


def store(leaves: list[bytes], total: int) -> bytes:
    """The digests of a block in van Emde Boas order; places without a node hold zeros."""
    places = addresses(height(total) + 1)
    nodes = np.zeros((size(len(places)), 32), np.uint8)
    for level in reversed(places):
        nodes[level[:len(leaves)]] = np.frombuffer(b"".join(leaves), np.uint8).reshape(-1, 32)
        leaves = [sha256("".join(d.hex() for d in leaves[k:k + RUN]).encode()).digest() for k in range(0, len(leaves), RUN)]
    return nodes.tobytes()


def siblings(nodes: bytes, leaves: int, total: int, leaf: int) -> list[tuple[str, str]]:
    """Hex digests left and right of the path from a leaf to the block's root, level by level."""
    path = []
    for level in reversed(addresses(height(total) + 1)[1:]):
        first = leaf - leaf % RUN
        run = [nodes[32 * p:32 * p + 32].hex() for p in level[first:min(first + RUN, leaves)].tolist()]
        path.append(("".join(run[:leaf - first]), "".join(run[leaf - first + 1:])))
        leaf, leaves = leaf // RUN, -(-leaves // RUN)
    return path


def fold(leaf: str, path: list[tuple[str, str]]) -> str:
    """The root that a leaf and its siblings give."""
    for before, after in path:
        leaf = digest_of(before + leaf + after)
    return leaf


# --------------------------------------------------------------------------
# Trees


def number_leaves(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, the number of a leaf in its tree, and ``total``, the tree's leaves.

    Needs tree, key and digest; leaves ascend by key, nulls first, then by
    digest.  A large tree is spread over many tasks: rows are sorted by range,
    and only their counts per range are added up.
    """
    order = ["tree", "key", "digest"]
    rows = materialize(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                       .withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("tree", "_range").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows")).select(
        "tree", "_range", F.sum("_rows").over(tree).alias("total"),
        (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (rows.join(ranges, ["tree", "_range"]).withColumn("place", F.col("_row") + F.col("_shift"))
            .drop("_range", "_row", "_shift"))


@F.arrow_udf(BinaryType())
def _stored(leaves: pa.Array, total: pa.Array) -> pa.Array:
    return pa.array([store(x, n) for x, n in zip(leaves.to_pylist(), total.to_pylist())], pa.binary())


def grow(leaves: DataFrame) -> list[DataFrame]:
    """The blocks of all trees, lowest level first, each level a written table
    with tree, block (its number in the level), total (leaves of the tree's
    level) and nodes.  Needs tree, place, total and digest."""
    levels, most = [], leaves.agg(F.max("total")).first()[0] or 0
    while not levels or most > 1:
        blocks = (leaves.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
                  .agg(F.max("total").alias("total"), F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("_leaves"))
                  .select("tree", "block", "total", _stored(F.col("_leaves.digest"), F.col("total")).alias("nodes")))
        with small_batches(leaves.sparkSession, BATCH_BLOCKS):
            levels.append(materialize(blocks))
        most = -(-most // BLOCK)
        leaves = levels[-1].where(F.col("total") > BLOCK).select(
            "tree", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), _root().alias("digest"))
    return levels


def _root() -> Column:
    return F.substring("nodes", 1, 32)


def roots(levels: list[DataFrame]) -> DataFrame:
    """The root of every tree: tree, digest."""
    tops = [b.where(F.col("total") <= BLOCK).select("tree", _root().alias("digest")) for b in levels]
    for more in tops[1:]:
        tops[0] = tops[0].union(more)
    return tops[0]


def _leaves_in(block: int, total: int) -> int:
    return min(BLOCK, total - block * BLOCK)


def _branches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From blocks with the path above their root to the path above each of their leaves."""
    schema = pa.schema([("tree", pa.string()), ("block", pa.int64()),
                        ("path", pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))])
    for batch in batches:
        for b in batch.to_pylist():
            count = _leaves_in(b["block"], b["total"])
            yield pa.RecordBatch.from_pylist([
                {"tree": b["tree"], "block": b["block"] * BLOCK + k,
                 "path": [{"before": x, "after": y} for x, y in siblings(b["nodes"], count, b["total"], k)] + b["path"]}
                for k in range(count)], schema)


def with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest blocks with ``path``, the siblings from their root upwards.
    ``above`` holds the path over the root of each tree: tree, path."""
    lower = None
    for blocks in reversed(levels):
        found = blocks.where(F.col("total") <= BLOCK).join(above, "tree")
        if lower is not None:
            found = found.unionByName(blocks.where(F.col("total") > BLOCK).join(lower, ["tree", "block"]))
        if blocks is not levels[0]:
            lower = branches(found)
    return found


def branches(blocks: DataFrame) -> DataFrame:
    """Tree, number and path of everything that stands on the given blocks."""
    with small_batches(blocks.sparkSession, BATCH_BLOCKS):
        return materialize(blocks.select("tree", "block", "total", "nodes", "path")
                           .mapInArrow(_branches, f"tree string, block long, path {PATH}"))


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("tree", pa.string()), ("key", pa.int64()), ("leaf", pa.string()),
                        ("proof_sha256", pa.string()), ("folded_root", pa.string())])
    for batch in batches:
        for b in batch.to_pylist():
            count = _leaves_in(b["block"], b["total"])
            above = [(s["before"], s["after"]) for s in b["path"]]
            bottom = addresses(height(b["total"]) + 1)[-1].tolist()
            found = []
            for row in b["rows"]:
                k = row["place"] % BLOCK
                path = siblings(b["nodes"], count, b["total"], k) + above
                found.append({"tree": b["tree"], "key": row["key"], "leaf": b["nodes"][32 * bottom[k]:32 * bottom[k] + 32].hex(),
                              "proof_sha256": digest_of("".join(x + y for x, y in path)),
                              "folded_root": fold(row["claim"].hex(), path)})
            yield pa.RecordBatch.from_pylist(found, schema)


def check_rows(rows: DataFrame, source: str = "source") -> DataFrame:
    """Builds the manifest of all rows and checks each row's claimed digest against it.

    Needs the column ``source``, ``key`` (a whole number by which leaves
    ascend), ``digest`` (binary, the leaf) and ``claim`` (binary, the digest
    to check, such as that of a copy of the row).  Returns key, leaf, subroot
    (the root of its source), root, proof_sha256 (over all siblings up to the
    root), folded_root (from claim and siblings) and verified.

    Rows without a source form a tree of their own, the first; rows of equal
    key ascend by digest, so repeated rows give the same root in any order.
    Other columns are not read, and an empty table gives an empty result.
    """
    # Nulls sort before every name, and equality joins keep them.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    leaves = number_leaves(rows.select(tree.alias("tree"), "key", "digest", "claim"))
    levels = grow(leaves)
    subroots = roots(levels)
    sources = number_leaves(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest"))
    top = grow(sources)
    root = roots(top).select(F.lower(F.hex("digest"))).first()
    nothing_above = top[0].select("tree").distinct().withColumn("path", F.array().cast(PATH))
    above = (branches(with_paths(top, nothing_above)).select(F.col("block").alias("place"), "path")
             .join(sources.select("place", F.col("key").alias("tree")), "place").drop("place"))
    claims = leaves.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.collect_list(F.struct("place", "key", "claim")).alias("rows"))
    with small_batches(rows.sparkSession, BATCH_BLOCKS):
        found = materialize(with_paths(levels, above).join(claims, ["tree", "block"]).mapInArrow(
            _checked, "tree string, key long, leaf string, proof_sha256 string, folded_root string"))
    root = F.lit(root[0] if root else None).cast("string")
    return found.join(subroots, "tree").select(
        "key", "leaf", F.lower(F.hex("digest")).alias("subroot"), root.alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == root).alias("verified"))


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which every
    second document (by the checksum of its id) has lost its line breaks."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    damaged = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    fields = {name: F.col(name) for name in FIELDS}
    copy = fields | {"text": F.when(damaged, F.translate("text", "\n", "")).otherwise(F.col("text"))}
    rows = docs.select("source", F.col("doc_id").cast("long").alias("key"),
                       F.unhex(row_digest(list(fields.values()))).alias("digest"),
                       F.unhex(row_digest(list(copy.values()))).alias("claim"))
    return check_rows(rows).withColumnRenamed("key", "doc_id")
