"""Product codes for embeddings, computed in whole numbers.

A vector becomes integers, ``floor(1024 * x)``, and is cut into equal parts.
Every part position has a codebook of up to 256 entries, and a vector's code
names the nearest entry of each part, so it takes one byte per part.  As nothing
is ever rounded by a processor, every machine finds the same codes.

The nearest entry is found in the Walsh-Hadamard transform, which keeps squared
distances up to a constant factor but gathers most of them in its first
coefficients, those with the fewest sign changes.  Differences are added up in
that order, and an entry is left as soon as its sum exceeds the distance of the
best entry so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.session import materialize

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Coefficients that are added up between two looks at the entries left.
STEP = 4
#: Vectors compared with a codebook at once; bounds memory.
CHUNK = 2048


# --------------------------------------------------------------------------
# Nearest entries


@cache
def walsh(size: int) -> np.ndarray:
    """The Walsh-Hadamard matrix of a power of two, rows by their number of sign changes."""
    rows = np.ones((1, 1), np.int64)
    while len(rows) < size:
        rows = np.block([[rows, rows], [rows, -rows]])
    return rows[np.argsort((np.diff(rows) != 0).sum(1), kind="stable")]


def transform(parts: np.ndarray) -> np.ndarray:
    """Coefficients of zero-padded parts (one per row) in sequency order."""
    matrix = walsh(1 << max(parts.shape[1] - 1, 0).bit_length())
    return parts @ matrix[:, :parts.shape[1]].T


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part, the first of equally near ones, and its
    squared distance."""
    _refuse_overflow(parts, entries)
    best, error = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    book = transform(entries)
    for k in range(0, len(parts), CHUNK):
        best[k:k + CHUNK], error[k:k + CHUNK] = _nearest(transform(parts[k:k + CHUNK]), book)
    return best, error // book.shape[1]


def _nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(points))
    sums = _added(points[:, None, :STEP], book[None, :, :STEP])
    # The entry that leads after the first coefficients bounds the distance.
    lead = sums.argmin(1)
    bound = _added(points, book[lead])
    point, entry = np.nonzero(sums <= bound[:, None])
    sums = sums[point, entry]
    for k in range(STEP, book.shape[1], STEP):
        sums = sums + _added(points[point, k:k + STEP], book[entry, k:k + STEP])
        left = sums <= bound[point]
        point, entry, sums = point[left], entry[left], sums[left]
    # The leader is always left; of equal sums the lowest entry comes first.
    order = np.lexsort((entry, sums, point))
    first = order[np.searchsorted(point[order], rows)]
    return entry[first], sums[first]


def _added(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


def _refuse_overflow(*parts: np.ndarray) -> None:
    """Raises an error if squared sums of such numbers would not fit 64 bits."""
    largest = max((max(int(p.max()), -int(p.min())) for p in parts if p.size), default=0)
    padded = 1 << max(parts[0].shape[1] - 1, 0).bit_length()
    if padded * padded * parts[0].shape[1] * (2 * largest) ** 2 >= 1 << 63:
        raise OverflowError(f"components up to {largest / SCALE} are too large for exact 64-bit distances")


# --------------------------------------------------------------------------
# Codebooks


def integers(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of ``floor(1024 * x)``."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    numbers = np.floor(values * SCALE)
    if len(numbers) and np.abs(numbers).max() >= 1 << 53:
        raise OverflowError("components of 2**43 or more cannot be coded")
    return numbers.astype(np.int64).reshape(len(column), len(numbers) // max(len(column), 1))


def _tally(batches: Iterator[pa.RecordBatch], books: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Count and sum of the parts nearest to every entry, one row per entry met in the task."""
    counts = [np.zeros(len(b), np.int64) for b in books]
    sums = [np.zeros_like(b) for b in books]
    for batch in batches:
        for p, parts in enumerate(np.split(integers(batch.column(0)), len(books), 1)):
            best, _ = nearest(parts, books[p])
            counts[p] += np.bincount(best, minlength=len(books[p]))
            np.add.at(sums[p], best, parts)
    yield pa.RecordBatch.from_pylist(
        [{"part": p, "entry": e, "count": int(counts[p][e]), "sums": sums[p][e].tolist()}
         for p in range(len(books)) for e in np.flatnonzero(counts[p]).tolist()],
        pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("count", pa.int64()), ("sums", pa.list_(pa.int64()))]))


def usable(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has components, all of them finite numbers."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where((F.size(column) > 0) & finite)


def train(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One codebook per part from the columns id and vector, all usable.

    A book starts as the parts of the vectors with the smallest ids.  Each
    round replaces an entry by the mean, rounded down, of the parts nearest to
    it; an entry that no part is nearest to stays.  Every round reads all
    vectors; tasks send one sum per entry, so only ``parts * entries`` sums
    reach the driver.
    """
    first = vectors.orderBy("id", F.col("vector").cast("string")).limit(entries).select("vector").toArrow().column(0)
    start = integers(first.combine_chunks())
    if not start.size:
        return [np.zeros((0, 0), np.int64)] * parts
    if start.shape[1] % parts:
        raise ValueError(f"vectors of length {start.shape[1]} cannot be cut into {parts} equal parts")
    books = [np.ascontiguousarray(b) for b in np.split(start, parts, 1)]
    width = books[0].shape[1]
    for _ in range(rounds):
        tallies = vectors.select("vector").mapInArrow(
            partial(_tally, books=books), "part int, entry int, count long, sums array<long>")
        totals = tallies.groupBy("part", "entry").agg(
            F.sum("count"), F.array(*[F.sum(F.col("sums")[k]) for k in range(width)])).collect()
        books = [b.copy() for b in books]
        for part, entry, count, sums in totals:
            books[part][entry] = np.array(sums, np.int64) // count
    return books


def checksum(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return sha256(",".join(str(x) for b in books for x in b.ravel().tolist()).encode()).hexdigest()


def encode(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Adds ``code``, two hex digits per part, and ``error``, the squared
    distance between the vector's integers and the entries that it names."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    @F.arrow_udf("struct<code: string, error: long>")
    def coded(column: pa.Array) -> pa.Array:
        codes, errors = [], np.zeros(len(column), np.int64)
        for parts, book in zip(np.split(integers(column), len(shared.value), 1), shared.value):
            best, error = nearest(parts, book)
            codes.append(best.astype(np.uint8))
            errors += error
        names = [row.tobytes().hex() for row in np.stack(codes, 1)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(errors)], ["code", "error"])

    return vectors.withColumn("_coded", coded("vector")).select("*", "_coded.code", "_coded.error").drop("_coded")


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all usable embeddings, from four codebooks of 256 entries
    trained on all of them, with each label's total error.

    Vectors must have one length, a multiple of four.  Labels that are null
    count as one label; repeated rows count as often as they occur.
    """
    vectors = usable(spark.read.parquet(f"{base}/embeddings.parquet")).select(
        F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    books = train(vectors)
    coded = materialize(encode(vectors, books).drop("vector"))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(checksum(books)).alias("codebooks_sha256"))
