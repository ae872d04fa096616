"""Relational building blocks: lookups, memberships, top-one-per-group,
stacking, overlays, calendars."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType


def enrich(fact: DataFrame, lookups: Sequence[tuple[DataFrame, Sequence[str] | Column]]) -> DataFrame:
    """Chain of left joins from a fact to its lookups.

    Each lookup is ``(dimension, keys)``.  Lookups should be unique on their
    keys (use :func:`top_one` or an aggregate first), so the fact's row count
    is preserved.  Join strategy is left to Catalyst and AQE: small
    dimensions are broadcast from their measured size, large ones are
    shuffled.
    """
    out = fact
    for dim, keys in lookups:
        out = out.join(dim, on=keys if isinstance(keys, Column) else list(keys), how="left")
    return out


def key_or_own(key: str, *row_id: str) -> Column:
    """A join key for rows of which many name no partner.

    Null and empty keys match nothing, yet as equal values they would all be
    shuffled to one task.  Each such row gets a key of its own instead, made
    of its ``row_id`` behind a character that no document number holds.
    """
    own = F.concat(F.lit("\u0001"), *[F.coalesce(F.col(c), F.lit("")) for c in row_id])
    return F.when(F.col(key) != F.lit(""), F.col(key)).otherwise(own)


def same_within(left: str, right: str) -> Column:
    """Equality of two columns as a residual join condition.

    Beside an equality that finds few rows per key, such as the lines of one
    document, it picks the row without becoming a join key itself.  So a table
    that is partitioned by the document already is not shuffled again.
    """
    return (F.col(left) >= F.col(right)) & (F.col(left) <= F.col(right))


def keep_members(df: DataFrame, other: DataFrame, keys: Sequence[str] | Column) -> DataFrame:
    """Rows of ``df`` with a match in ``other`` (semi join: never repeats a row)."""
    return df.join(other, on=keys if isinstance(keys, Column) else list(keys), how="left_semi")


def drop_members(df: DataFrame, other: DataFrame, key: str, other_key: str | None = None,
                 null_aware: bool = False) -> DataFrame:
    """Rows of ``df`` without a match in ``other``.

    The plain form is an anti join.  The null-aware form has ``NOT IN``
    semantics: when ``other``'s key holds a null, nothing is kept; a null key
    on the left is never kept either.
    """
    other_key = other_key or key
    if not null_aware:
        right = other.select(F.col(other_key).alias("__k")).where(F.col("__k").isNotNull())
        return df.join(right, F.col(key) == F.col("__k"), "left_anti")
    right = other.select(F.col(other_key).alias("__k"))
    # NOT IN semantics without a nested-loop scan of the right side: an
    # equality anti join on non-null keys, then a keyless anti join against
    # at most one marker row that exists only when the right side has a null.
    kept = df.where(F.col(key).isNotNull()).join(
        right.where(F.col("__k").isNotNull()), F.col(key) == F.col("__k"), "left_anti")
    null_marker = right.where(F.col("__k").isNull()).select(F.lit(1).alias("__null")).limit(1)
    return kept.join(F.broadcast(null_marker), how="left_anti")


def top_one(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row per group in ``order``.

    Written as ``row_number() == 1``; Spark plans a window group limit that
    already keeps one row per group before the shuffle, so a very large
    group does not travel whole to one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def max_by_key(df: DataFrame, keys: Sequence[str], cols: Iterable[str]) -> DataFrame:
    """Collapse join fan-out: one row per key with an independent MAX per column."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def stack(*frames: DataFrame) -> DataFrame:
    """``UNION ALL`` by name; columns missing from a frame are typed nulls."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def stack_distinct(*frames: DataFrame) -> DataFrame:
    """``UNION`` by name with whole-row de-duplication."""
    return stack(*frames).distinct()


def overlay(base: DataFrame, override: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Override rows replace the base rows that share their key."""
    kept = base.join(override.select(*keys).distinct(), on=list(keys), how="left_anti")
    return stack(kept, override)


def add_unknown_members(dim: DataFrame, parent: str, member: str, unknown: str = "ND",
                        defaults: dict[str, Column] | None = None) -> DataFrame:
    """Add one ``unknown`` member per parent value, de-duplicated."""
    extra = dim.select(parent).where(F.col(parent).isNotNull()).distinct() \
        .withColumn(member, F.lit(unknown))
    for name, value in (defaults or {}).items():
        extra = extra.withColumn(name, value)
    return stack_distinct(dim, extra)


def calendar_spine(df: DataFrame, date_col: str, out: str = "fecha") -> DataFrame:
    """Every day from the first day of the earliest month of ``date_col`` to the
    last day of the latest month.  The bounds are one global aggregate (a
    single row), the days are generated from it."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.trunc("lo", "month"), F.last_day("hi"),
                             F.expr("INTERVAL 1 DAY"))).alias(out))


def monthly_to_daily(df: DataFrame, month_col: str, out: str) -> DataFrame:
    """Repeat each monthly row on every day of its month (no carry-forward).

    ``month_col`` is any date inside the month.  The expansion is a per-row
    generator, so it needs no shuffle.
    """
    first = F.trunc(F.col(month_col), "month")
    return df.withColumn(out, F.explode(F.sequence(first, F.last_day(first),
                                                   F.expr("INTERVAL 1 DAY"))))


def typed_null(dtype: DataType | str) -> Column:
    return F.lit(None).cast(dtype)


def first_present(*cols: Column | str) -> Column:
    """Fallback chain: the first non-null value."""
    return F.coalesce(*[F.col(c) if isinstance(c, str) else c for c in cols])


def recode(rules: Sequence[tuple[Column, Column | object]], default: Column | object) -> Column:
    """Ordered first-match decision table."""
    expr = None
    for cond, value in rules:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    default = default if isinstance(default, Column) else F.lit(default)
    return default if expr is None else expr.otherwise(default)


def stitch_history(current: DataFrame, legacy: DataFrame, key_maps: Sequence[tuple[DataFrame, str]],
                   date_col: str, cutover: object) -> DataFrame:
    """Append legacy history, mapped from surrogate to natural keys, before
    a cutover date.

    Each key map is ``(map_frame, surrogate_column)``: the map has the
    surrogate column plus the natural columns it stands for, one row per
    surrogate.  Legacy rows on or after the cutover are dropped (the current
    table holds them); current rows are kept as they are.
    """
    mapped = legacy.where(F.col(date_col) < F.lit(cutover))
    for key_map, surrogate in key_maps:
        mapped = mapped.join(key_map, surrogate, "left").drop(surrogate)
    return stack(current, mapped.select([c for c in current.columns if c in mapped.columns]))


def suppress(df: DataFrame, cond: Column, cols: Iterable[str]) -> DataFrame:
    """Null the chosen columns where ``cond`` holds (one-time accounts,
    listed orders); a null condition keeps the values."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c))
                           for c in cols})


def stamp(df: DataFrame, slice_value: str, system: str, loaded_at: object) -> DataFrame:
    """Add the three lineage columns: source slice, source system and load
    time (one value per run, passed in by the caller)."""
    return df.withColumns({"etlSourceDatabase": F.lit(slice_value),
                           "etlSourceSystem": F.lit(system),
                           "etlTimestamp": F.lit(loaded_at).cast("timestamp_ntz")})


def join_hierarchy(levels: Sequence[tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Inner join chain from the top level down; members without a parent
    are dropped.  Each entry is ``(level, keys shared with the levels
    above)``; the first entry's keys are ignored."""
    out = levels[0][0]
    for level, keys in levels[1:]:
        out = out.join(level, list(keys), "inner")
    return out


def join_residual(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
                  residual: Column, how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` (left, right column pairs) plus a condition that
    reads both sides.  The equality keys keep it a hash or sort-merge join;
    the residual is evaluated on matching pairs only."""
    cond = residual
    for lk, rk in keys:
        cond = (left[lk] == right[rk]) & cond
    return left.join(right, cond, how)


def attach_constant(df: DataFrame, dim: DataFrame, predicate: Column) -> DataFrame:
    """Attach the single dimension row selected by ``predicate`` to every
    row (a keyless left join).  At most one row is kept, so the broadcast
    side has a proven size."""
    one = dim.where(predicate).limit(1)
    return df.join(F.broadcast(one), how="left")


def attach_texts(df: DataFrame, texts: DataFrame, codes: Mapping[str, tuple[str, str]],
                 country: str = "land1", language: str = "S") -> DataFrame:
    """Add the text of each code in one language.

    ``codes`` maps a new column to (domain, code column); ``texts`` has one
    row per domain, country, code and language.  A country's own text beats
    the one for all countries (country ``''``), even if it is null.  A code
    without a text in the language gets null: neither another language nor
    another domain or country fills it.  Each lookup holds one row per code,
    so rows never multiply.
    """
    place = F.coalesce(F.col(country), F.lit(""))
    for column, (domain, code) in codes.items():
        lookup = (texts.where((F.col("domain") == domain) & (F.col("spras") == language))
                  .dropDuplicates(["land1", "code"]).groupBy(F.col("code").alias("__code"))
                  .agg(F.map_from_entries(F.collect_list(F.struct("land1", "text"))).alias("__texts")))
        own = F.map_contains_key("__texts", place)
        df = df.join(lookup, F.col(code) == F.col("__code"), "left").withColumn(
            column, F.when(own, F.col("__texts")[place]).otherwise(F.col("__texts")[""])) \
            .drop("__code", "__texts")
    return df
