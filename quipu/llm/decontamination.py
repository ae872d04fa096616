"""Benchmark decontamination by word windows.

The windows of all benchmark items form a hash set that is broadcast in
blocks of a fixed size.  Tasks scan the token windows of their documents
against it, compare each hit word by word, and mark the covered words.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm import arrays
from quipu.session import materialize

WINDOW = 10
#: Benchmark text in one broadcast block, in characters; a larger benchmark takes more scans.
BLOCK_CHARS = 16 << 20

HITS = "struct<n_words: long, spans: array<struct<first: int, last: int>>, items: array<string>>"


class WindowSet:
    """All windows of a block of benchmark items, by their number of words."""

    def __init__(self, ids: list[str], texts: list[str | None], size: int = WINDOW) -> None:
        column = pa.array(texts, pa.large_string())
        _, data, bounds = next(arrays.text_chunks(column, 1 << 62), (0, np.zeros(0, np.uint8), np.zeros(1, np.int64)))
        self.ids = ids
        self.data, self.start, self.end, words, hashes = _words(data, bounds)
        counts, item = np.diff(words), arrays.owner(words)
        self.by_length = {}
        # An item shorter than a window forms one window of its own length.
        for length in map(int, np.unique(np.minimum(counts[counts > 0], size))):
            at = np.flatnonzero(arrays.window_starts(words, length))
            at = at[(counts[item[at]] == length) | (length == size)]
            keys = arrays.windows(hashes, length)[at]
            order = np.argsort(keys, kind="stable")
            self.by_length[length] = arrays.HashIndex(keys), keys[order], at[order], item[at[order]]


def _words(data: np.ndarray, bounds: np.ndarray):
    """Lower-cased bytes, word starts, ends and bounds by text, and word hashes."""
    data = arrays.LOWER[data]
    start, end, words = arrays.runs(arrays.ALNUM[data], bounds)
    return data, start, end, words, arrays.span_hashes(arrays.prefix_sums(data), start, end)


def _joined(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(start, end))


def scan_texts(column: pa.Array, found: WindowSet) -> list[dict]:
    """Per text: its number of words, the spans of words that lie in benchmark
    windows (first word, word after the last) and the ids of the items hit."""
    out = []
    for _, data, bounds in arrays.text_chunks(column):
        data, start, end, words, hashes = _words(data, bounds)
        text = arrays.owner(words)
        inside = np.zeros(len(start), bool)
        items: dict[int, set[str]] = {}
        for length, (index, keys, at, item) in found.by_length.items():
            hashed = arrays.windows(hashes, length)
            hit = index.find(hashed)[0]
            hit = hit[arrays.window_starts(words, length)[hit]]
            sure = []
            for word in hit:
                own = _joined(data, start[word:word + length], end[word:word + length])
                same = slice(np.searchsorted(keys, hashed[word]), np.searchsorted(keys, hashed[word], "right"))
                named = {found.ids[i] for w, i in zip(at[same], item[same]) if own == _joined(
                    found.data, found.start[w:w + length], found.end[w:w + length])}
                if named:
                    items.setdefault(int(text[word]), set()).update(named)
                    sure.append(word)
            inside |= arrays.covered(np.array(sure, np.int64), length, len(start))
        first, last, spans = arrays.runs(inside, words)
        for k, n in enumerate(np.diff(words).tolist()):
            own = slice(spans[k], spans[k + 1])
            out.append({"n_words": n, "items": sorted(items.get(k, ())), "spans": [
                {"first": a, "last": b} for a, b in zip((first[own] - words[k]).tolist(), (last[own] - words[k]).tolist())]})
    return out


def _scan(spark: SparkSession, items: list, text: Column) -> Column:
    found = spark.sparkContext.broadcast(WindowSet([str(i) for i, _ in items], [t for _, t in items]))

    @F.arrow_udf(HITS)
    def scan(column: pa.Array) -> pa.Array:
        kind = pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())),
                          ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())])))])
        hits = pa.array(scan_texts(column, found.value), kind)
        return pa.StructArray.from_arrays([hits.field(n) for n in ("n_words", "spans", "items")],
                                          ["n_words", "spans", "items"])

    return scan.asNondeterministic()(text)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, output: str = "hits", text_column: str = "text",
                   block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Adds ``output`` to every document: its number of words, the spans of
    words inside benchmark windows and the ids of those items.

    Words are runs of ASCII letters (case ignored), digits and non-ASCII
    characters; a window is ten of them, or a whole shorter item.  Null and
    empty texts have no words and no hits; null or empty items match nothing;
    repeated rows are marked alike.  ``output`` replaces a column of its name.

    A benchmark over ``block_chars`` is scanned for in blocks: each pass
    broadcasts one block and its result is written before the next, so
    neither the driver nor a task ever holds more than one.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k) if blocks > 1 else items
        found = _scan(spark, [tuple(r) for r in block.collect()], F.col(text_column))
        if k == 0:
            docs = docs.withColumn(output, found)
            continue
        docs = materialize(docs).withColumn("_block_hits", found)
        docs = docs.withColumn(output, F.struct(
            F.col(f"{output}.n_words").alias("n_words"),
            _united(F.concat(f"{output}.spans", "_block_hits.spans")).alias("spans"),
            F.array_union(f"{output}.items", "_block_hits.items").alias("items"))).drop("_block_hits")
    return docs


def _united(spans: Column) -> Column:
    """Joins overlapping and touching spans."""
    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        touches = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] >= span["first"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))) \
            .otherwise(F.concat(done, F.array(span)))

    empty = F.array().cast("array<struct<first: int, last: int>>")
    return F.aggregate(F.array_sort(spans), empty, add)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents without a single benchmark window, their columns unchanged."""
    marked = benchmark_hits(docs.select(F.struct("*").alias("doc"), F.col(text_column).alias("text")), benchmark)
    return marked.where(F.size("hits.items") == 0).select("doc.*")


def document_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Words, hit words and hit items of every document against the benchmark."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    hits = benchmark_hits(docs, spark.read.parquet(f"{base}/benchmark.parquet"))
    n_hit = F.aggregate("hits.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return hits.select(
        "doc_id", "hits.n_words", n_hit.alias("n_hit"), F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("hits.items"), ","), 256).alias("items_sha256"),
        (F.size("hits.items") > 0).alias("contaminated"))
