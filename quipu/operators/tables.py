"""Table maintenance over Parquet folders.

Parquet has no transaction log, so every in-place change is built from
plain writes:

* a partition is replaced by overwriting its folder (static partition
  overwrite); an empty input leaves an empty partition;
* a predicate-scoped replacement stages the new contents of the touched
  partitions, notes the swap in a one-row journal beside the table, then
  overwrites exactly those partitions, including the ones that end up empty.
  If it is stopped midway, the next change of the table first finishes the
  noted swap from its staged copy, so no kept row is lost.  One job may change
  a table at a time.

Row-level helpers (:func:`update_where`, :func:`merge_update`,
:func:`delete_where`, :func:`conform`) are pure DataFrame transforms so they
fold into the plan of the job that uses them.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from quipu.session import new_location


def _partition_dir(path: str, spec: Mapping[str, object]) -> str:
    parts = [f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in spec.items()]
    return os.path.join(path, *parts)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Align a narrower or reordered frame to ``schema``: columns by name,
    values cast, absent columns as typed nulls, target order."""
    have = set(df.columns)
    return df.select([
        (F.col(f.name).cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields
    ])


def ensure_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Create an empty table with ``df``'s schema at ``path`` unless one
    exists; an existing table keeps its schema and rows (write mode
    ``ignore``).  Readers pass the declared schema, so an empty partitioned
    table reads back as zero rows with every column."""
    writer = df.limit(0).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a whole table (staging or ledger rebuild).  A swap that was
    stopped midway is dropped, as its rows are replaced too."""
    if _pending_swap(df.sparkSession, path):
        _note_swap(df.sparkSession, path, None)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partition(df: DataFrame, path: str, spec: Mapping[str, object]) -> None:
    """Replace one partition (``spec`` gives its column values) with ``df``.

    Other partitions are untouched; an empty ``df`` leaves the partition
    empty.  Rows whose partition columns disagree with ``spec`` fail the job
    before anything is written into the partition.  ``df`` must not read the
    partition it replaces (Spark refuses to overwrite a path it reads);
    :func:`replace_where` stages its input and has no such limit.
    """
    finish_swap(df.sparkSession, path)
    check = None
    for column, value in spec.items():
        cond = F.col(column) == F.lit(value)
        check = cond if check is None else check & cond
    guarded = df.withColumn(
        "__guard", F.when(F.coalesce(check, F.lit(False)), F.lit(True))
        .otherwise(F.raise_error(F.lit(f"row outside partition {dict(spec)}"))))
    out = guarded.where(F.col("__guard")).drop("__guard", *spec.keys())
    out.write.mode("overwrite").parquet(_partition_dir(path, spec))


def _matches(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


# Rows one write task should receive; bounds task size whatever the data.
ROWS_PER_WRITE_TASK = 2_000_000


def spread_for_write(df: DataFrame, keys: Sequence[str], rows: int, partitions: int) -> DataFrame:
    """Distribute rows for a partitioned write of known size.

    Rows are hashed on the partition columns plus a salt, so each partition
    folder is written by ``ceil(tasks / partitions)`` tasks: a large
    partition value is split across tasks, while small data with many
    partition values still gets one file per folder and all the session's
    shuffle parallelism.
    """
    shuffle = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(shuffle, -(-rows // ROWS_PER_WRITE_TASK))
    salts = max(1, -(-tasks // max(partitions, 1)))
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(salts))
    return df.repartition(tasks, *[F.col(k) for k in keys], salt)


# --------------------------------------------------------------------------
# Swaps of partitions

SWAP = "stage string, keys array<string>, emptied array<string>, rows long, partitions long"


def _journal(path: str) -> str:
    return f"{path.rstrip('/')}.swap"


def _pending_swap(spark: SparkSession, path: str) -> Row | None:
    """The swap noted for a table and not finished yet."""
    try:
        return spark.read.schema(SWAP).parquet(_journal(path)).first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _note_swap(spark: SparkSession, path: str, swap: tuple | None) -> None:
    """Write the journal: one row before a swap, none after it."""
    spark.createDataFrame([swap] if swap else [], SWAP).coalesce(1).write.mode("overwrite").parquet(_journal(path))


def finish_swap(spark: SparkSession, path: str) -> None:
    """Carry out the noted swap of a table, if there is one.  Doing so again
    after a stop gives the same table, because only the staged copy is read."""
    swap = _pending_swap(spark, path)
    if swap is None:
        return
    content = spark.read.parquet(swap.stage)
    if not swap["keys"]:
        content.write.mode("overwrite").parquet(path)
    else:
        (spread_for_write(content, swap["keys"], swap.rows, swap.partitions).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(*swap["keys"]).parquet(path))
        for folder in swap.emptied:
            content.limit(0).drop(*swap["keys"]).coalesce(1).write.mode("overwrite").parquet(os.path.join(path, folder))
    _note_swap(spark, path, None)


def _in_partitions(keys: Sequence[str], specs: set[tuple]) -> Column:
    """Rows whose partition values appear in ``specs``, or at least each of
    them in some of its entries.  Plain comparisons with literals, so that
    the scan lists only the folders named."""
    cond = F.lit(True)
    for i, key in enumerate(keys):
        values = {spec[i] for spec in specs}
        found = F.col(key).isin([v for v in values if v is not None])
        cond = cond & (found | F.col(key).isNull() if None in values else found)
    return cond


def replace_where(spark: SparkSession, path: str, new: DataFrame, predicate: Column,
                  partition_by: Sequence[str], schema: StructType | None = None) -> int:
    """Replace the rows of the table at ``path`` that match ``predicate`` by
    ``new``.

    ``new`` is computed once and staged in the shared work folder; that
    copy is validated (a row outside the predicate fails the job before the
    target changes) and is what gets written, so ``new`` may itself read
    the target.  Only partitions that hold matching rows or receive new rows
    are read and rewritten; a touched partition left without rows is written
    empty.  Rows where the predicate is null are kept (they do not match).
    Returns the number of new rows written.
    """
    finish_swap(spark, path)
    target = read_back(spark, path, schema or new.schema)
    keys = list(partition_by)
    # The staged copy is unpartitioned: its files follow the shape of the
    # computation, not the number of target partitions.
    stage = new_location(spark, "stage-new")
    new.select(target.columns).write.parquet(stage)
    new_rows = read_back(spark, stage, target.schema)
    # One pass over the staged copy gives the row count, the rows outside the
    # predicate and the partitions it fills.
    stats = new_rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count(F.when(~_matches(predicate), F.lit(1))).alias("__outside")).collect()
    if any(r["__outside"] for r in stats):
        raise ValueError("new rows fall outside the replacement predicate")
    written = sum(r["__rows"] for r in stats)

    if not keys:
        rewrite_table(spark, path, target.where(~_matches(predicate)).unionByName(new_rows))
        return written

    filled = {tuple(r[k] for k in keys) for r in stats}
    # The bare predicate, so that its tests of partition columns prune folders.
    touched = filled | {tuple(r) for r in target.where(predicate).select(keys).distinct().collect()}
    if not touched:
        return 0
    specs = spark.createDataFrame(list(touched), StructType([target.schema[k] for k in keys]))
    kept = target.where(_in_partitions(keys, touched) & ~_matches(predicate)).alias("t").join(
        specs.alias("p"), reduce(and_, [F.col(f"t.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys]), "left_semi")
    # Rows that stay in a touched partition are staged with the new ones.
    kept.write.mode("append").parquet(stage)
    counts = {tuple(r[k] for k in keys): r["count"] for r in read_back(spark, stage, target.schema).groupBy(*keys).count().collect()}
    emptied = [_partition_dir("", dict(zip(keys, spec))) for spec in sorted(touched - set(counts), key=str)]
    _note_swap(spark, path, (stage, keys, emptied, sum(counts.values()), len(counts)))
    finish_swap(spark, path)
    return written


def rewrite_table(spark: SparkSession, path: str, content: DataFrame) -> None:
    """Replace an unpartitioned table with ``content`` that may read it:
    stage the content first, then overwrite the table from the stage."""
    stage = new_location(spark, "stage")
    content.write.parquet(stage)
    _note_swap(spark, path, (stage, [], [], 0, 0))
    finish_swap(spark, path)


def append_rows(df: DataFrame, path: str, schema: StructType,
                partition_by: Sequence[str] = ()) -> None:
    """Append ``df`` by column name; columns it lacks are typed nulls."""
    finish_swap(df.sparkSession, path)
    writer = conform(df, schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Conditional update: where ``cond`` is true set the assigned columns.

    All assignments read the row's old values (one projection), so swaps
    work; a false or null condition leaves the row unchanged.
    """
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def merge_update(target: DataFrame, source: DataFrame, on: Sequence[tuple[str, str]],
                 assignments: Mapping[str, Column]) -> DataFrame:
    """Matched-only merge: update target columns from a keyed source.

    ``on`` pairs target and source key columns; equality never matches a
    null key.  A target row matched by several source rows fails the job.
    ``assignments`` may reference source columns by their names and target
    columns as ``F.col(name)``; unmatched rows keep their values.  No rows
    are inserted or deleted.

    The source is reduced to one row per key before the join (the count
    travels with it), so the join never fans out.
    """
    src_keys = [s for _, s in on]
    values = [c for c in source.columns if c not in src_keys]
    reduced = source
    for k in src_keys:
        reduced = reduced.where(F.col(k).isNotNull())
    renamed = {k: f"__src_{i}" for i, k in enumerate(src_keys)}
    reduced = reduced.groupBy(*src_keys).agg(
        F.count(F.lit(1)).alias("__matches"), *[F.first(c).alias(c) for c in values])
    reduced = reduced.withColumnsRenamed(renamed)
    cond = None
    for t, s in on:
        c = F.col(t) == F.col(renamed[s])
        cond = c if cond is None else cond & c
    joined = target.join(reduced, cond, "left")
    n = F.col("__matches")
    updates = {
        c: F.when(n > 1, F.raise_error(F.lit("merge source has several rows for one target row")))
        .when(n == 1, v).otherwise(F.col(c))
        for c, v in assignments.items()
    }
    out_cols = target.columns + [c for c in assignments if c not in target.columns]
    return joined.withColumns(updates).select(out_cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is true are removed; false or null keep the row."""
    return df.where(~_matches(predicate))


# Buckets, as a power of two, into which each clustering column is cut.
CLUSTER_BITS = 6
ROWS_PER_CLUSTERED_FILE = 1_000_000


def _as_number(df: DataFrame, column: str) -> Column:
    """A number that ascends with the column.  For text it is made of the six
    bytes after the prefix that all its values share."""
    if not isinstance(df.schema[column].dataType, StringType):
        return F.col(column).cast("timestamp").cast("double") if isinstance(df.schema[column].dataType, DateType) \
            else F.col(column).cast("double")
    low, high = df.agg(F.min(column), F.max(column)).first()
    shared = len(os.path.commonprefix([(low or "").encode(), (high or "").encode()]))
    digits = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), shared + 1, 6)), 12, "0")
    return F.conv(digits, 16, 10).cast("double")


def interleaved(df: DataFrame, cols: Sequence[str], bits: int = CLUSTER_BITS) -> Column:
    """A sort key in which close rows are close in every one of ``cols``.

    Each column is cut into equally filled buckets, and the bits of the bucket
    numbers take turns, so a narrow range of the key is narrow in each column.
    """
    numbers = {c: _as_number(df, c) for c in cols}
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    bounds = df.agg(*[F.percentile_approx(n, steps).alias(f"b{i}") for i, n in enumerate(numbers.values())]).first()
    key = F.lit(0).cast("long")
    for i, number in enumerate(numbers.values()):
        limits = sorted(set(bounds[i] or []))
        bucket = F.size(F.filter(F.lit(limits) if limits else F.array().cast("array<double>"), lambda b: b < number)).cast("long")
        bucket = F.when(number.isNull(), F.lit(0)).otherwise(bucket)
        for bit in range(bits):
            key = key.bitwiseOR(F.shiftleft(F.shiftright(bucket, bit).bitwiseAND(F.lit(1)), bit * len(cols) + i))
    return key


def cluster_table(df: DataFrame, path: str, cols: Sequence[str], files: int | None = None) -> None:
    """Rewrite a small dimension so that each file covers a narrow range of
    every column in ``cols`` and Parquet statistics let a filter on any one of
    them skip files.  Contents are unchanged; ``files`` defaults to one per
    million rows, four at least."""
    files = files or max(4, -(-df.count() // ROWS_PER_CLUSTERED_FILE))
    key = interleaved(df, cols) if len(cols) > 1 else F.col(cols[0])
    (df.withColumn("__key", key).repartitionByRange(files, "__key").sortWithinPartitions("__key", *cols).drop("__key")
     .write.mode("overwrite").parquet(path))
