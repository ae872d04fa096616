"""Labelled samples for the classifiers, and the rows held out from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Marks the quarter of documents that no model learns from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, max_chars: int) -> list[tuple[str, object]]:
    """Up to ``rows`` texts of each label value, with that value, in a fixed order.

    The texts are those with the smallest hashes of their id among all that
    are not held out and have at most ``max_chars`` characters, so the sample
    spreads over the whole table and the driver gets at most
    ``rows * max_chars`` characters per label value.  Ids without a label, and
    ids with contradicting labels, are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_other"))
             .where("label = _other"))
    values = [r[0] for r in known.select("label").distinct().orderBy("label").collect()]
    texts = docs.where(F.length("text").between(1, max_chars)).select("doc_id", "text")
    sample = []
    for value in values:
        # Half as many ids again, as some have no document or too long a text.
        ids = known.where(F.col("label") == F.lit(value)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows * 3 // 2)
        found = texts.join(F.broadcast(ids.select("doc_id")), "doc_id").select("doc_id", "text").collect()
        found.sort(key=lambda r: (hash((r[0], 7)), r[0], r[1]))
        sample += [(r[1], value) for r in found[:rows]]
    return sample
