"""Removal of passages that repeat across documents, by windows of lines.

Lines of over 50 words are cut into sentences.  Every three consecutive pieces
are hashed, or fewer if these have over 50 words; a text too short for that is
one window.  A window seen before, anywhere in the corpus, is a repeat; the
pieces it covers are removed from the later document, and overlapping windows
merge into whole passages.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.session import materialize

WINDOW = 3
#: More words than this are compared without further lines.
WORDS = 50
#: White space that plays no part at either end of a line or sentence.
_BLANK = " \t\r\f\v\u00a0"
#: Where a sentence ends; the space stays with it.
_SENTENCE_END = r"(?<=[.!?…] )|(?<=[。！？])"


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _words(text: Column) -> Column:
    """Words of a trimmed text, by the spaces between them."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit(""))) + 1


def _pieces(line: Column) -> Column:
    return F.when(_words(line) > WORDS, F.filter(F.split(line, _SENTENCE_END, -1), lambda piece: piece != "")).otherwise(F.array(line))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value built once a row.  A column of its own would
    not ensure that: a filter on the result moves below it and takes its expression along."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _number(line: Column, piece: Column) -> Column:
    """One number for a piece of a line, in the order of the text."""
    return F.shiftleft(line.cast("long"), 32) + piece


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document (doc_id and the hash of its text): the numbers of the
    pieces in windows that stand earlier in the corpus.

    Documents are ordered by id, then by the hash of their text.
    """
    def hashed_by(trim: Callable[[Column], Column]) -> Column:
        numbered = F.flatten(F.transform(_lines(F.col("text")), lambda line, i: F.transform(
            _pieces(line), lambda piece, k: F.struct(_number(i, k).alias("number"), trim(piece).alias("text")))))
        return F.transform(F.filter(numbered, lambda p: p["text"] != ""), lambda p: F.struct(
            p["number"].alias("number"), F.xxhash64(p["text"]).alias("hash"), _words(p["text"]).alias("words")))

    # Trimming more than spaces takes longer, so only texts that hold such characters pay for it.
    blank = reduce(or_, [F.col("text").contains(c) for c in _BLANK.strip(" ")])
    hashed = F.when(blank, hashed_by(lambda piece: F.trim(piece, F.lit(_BLANK)))).otherwise(hashed_by(F.trim))
    pieces = docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("text_hash"), hashed.alias("p"))

    def run(i: Column) -> Column:
        words, size = F.get("p", i)["words"], F.when(F.get("p", i)["words"] > WORDS, 1)
        for k in range(1, window):
            words = words + F.get("p", i + k)["words"]
            size = size.when(words > WORDS, k + 1)
        size = size.when(i + window <= F.size("p"), window).when(i == 0, F.size("p"))
        return F.slice("p", i + 1, size)

    runs = pieces.where(F.size("p") > 0).select("doc_id", "text_hash", F.explode(
        F.transform(F.sequence(F.lit(0), F.size("p") - 1), run)).alias("run")).where("run is not null")
    windows = materialize(runs.select("doc_id", "text_hash", F.col("run.number").alias("numbers"), F.xxhash64("run.hash").alias("window")))
    where = F.struct("doc_id", "text_hash", F.get("numbers", F.lit(0)).alias("place"))
    # Stored, so that the join sees its size and can split a window with many copies.
    first = materialize(windows.groupBy("window").agg(F.min(where).alias("first"), F.count("*").alias("n"))
                        .where("n > 1").select("window", "first"))
    return (windows.join(first, "window").where(where > F.col("first"))
            .groupBy("doc_id", "text_hash").agg(F.array_distinct(F.flatten(F.collect_set("numbers"))).alias("numbers")))


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents with repeated passages cut from their text, and
    ``lines_removed``, the number of lines that lost text.

    A passage stays where it first stands.  Blank lines and the white space
    around lines play no part in the comparison; a text of fewer than
    ``window`` lines and at most 50 words is compared as a whole.  Empty and
    null texts stay as they are.  Rows that agree in id and text count as one
    document and are all treated alike.  A text may lose all its lines and is
    then empty.  Other columns pass unchanged.
    """
    repeated = repeated_windows(docs.select("doc_id", "text"), window).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("numbers").alias("covered"))
    rows = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_own_id"), F.xxhash64("text").alias("_own_hash"))
    joined = rows.join(repeated, F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_hash") == F.col("_hash")), "left")

    def line_of(number: Column) -> Column:
        return F.shiftright(number, 32).cast("int")

    def joined_text(pieces: Column, left: Column) -> Column:
        return F.array_join(F.transform(left, lambda number, i: F.concat(
            F.when((i > 0) & (line_of(number) != line_of(F.get(left, i - 1))), "\n").otherwise(""),
            F.get(F.get(pieces, line_of(number)), number.bitwiseAND(F.lit(0xFFFFFFFF)).cast("int")))), "")

    def rest(pieces: Column) -> Column:
        numbers = F.flatten(F.transform(pieces, lambda line, i: F.transform(line, lambda _, k: _number(i, k))))
        return _with(F.array_except(numbers, F.col("covered")), lambda left: joined_text(pieces, left))

    cut = F.col("covered").isNotNull()
    text = _with(F.transform(_lines(F.col("doc.text")), _pieces), rest)
    columns = [c for c in docs.columns if c != "lines_removed"]
    return joined.select(
        *[F.when(cut, text).otherwise(F.col("doc.text")).alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns],
        F.coalesce(F.size(F.array_distinct(F.transform("covered", line_of))), F.lit(0)).alias("lines_removed"))


def deduplicated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the passages that repeat earlier ones."""
    return drop_repeated_lines(spark.read.parquet(f"{base}/documents.parquet"))
