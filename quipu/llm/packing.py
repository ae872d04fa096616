"""Best-fit packing of tokenised documents into sequences of fixed length.

Only lengths matter for packing, and there are no more lengths than tokens in
a sequence.  The plan is therefore made on a histogram: it says which lengths
share a sequence and how often, costs the same for any number of documents,
and each document finds its place by its length and its rank among those of
that length.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quipu.llm import arrays
from quipu.llm.batches import small_batches
from quipu.session import materialize

SEQUENCE = 2048
#: A text that holds this marker has its single id there, the one after all ranks.
MARKER = "<|endoftext|>"
END_OF_TEXT = 0
#: Different words whose token ids a task remembers.
REMEMBERED = 800_000
CHUNK_BYTES = 1 << 20
#: Documents that are handed to Python at once.
BATCH_ROWS = 1000
#: Rows of one length that are ranked together.
RANKED_ROWS = 200_000


#: How this family of byte-level vocabularies splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordTokenizer:
    """Byte-level BPE that encodes each different word once.

    The split never joins what stands before white space with it, so a text's
    ids are those of its words, each with the white space before it.
    """

    def __init__(self, ranks: bytes) -> None:
        import tiktoken

        rows = [line.split() for line in ranks.splitlines() if line]
        tokens = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.encoding = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=tokens,
                                          special_tokens={MARKER: max(tokens.values()) + 1})
        self.bytes = np.zeros(max(tokens.values()) + 1, np.int64)
        self.bytes[list(tokens.values())] = [len(t) for t in tokens]
        self.forget()

    def forget(self) -> None:
        self.known, self.ids = arrays.Numbering(), np.zeros(0, np.uint32)
        self.first, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[bytes]) -> None:
        """Encodes new words in one text and cuts its ids where words end."""
        # The first word of a text may lack the white space that parts it from
        # the one before, and the last may be white space alone.
        joined = [k for k, w in enumerate(words) if w[0] <= 32 < w[-1] and MARKER.encode() not in w
                  and (w[-1] < 128 or not w.decode()[-1].isspace())]
        alone = sorted(set(range(len(words))) - set(joined))
        ids = np.array(self.encoding.encode_ordinary(b"".join(words[k] for k in joined).decode()), np.uint32)
        ends = np.searchsorted(np.cumsum(self.bytes[ids]), np.cumsum([len(words[k]) for k in joined])) + 1
        size = np.zeros(len(words), np.int64)
        size[joined] = np.diff(ends, prepend=0) if joined else 0
        others = [self.encoding.encode(words[k].decode(), allowed_special="all") for k in alone]
        size[alone] = [len(o) for o in others]
        order = np.array(joined + alone, np.int64)
        first = np.empty(len(words), np.int64)
        first[order] = len(self.ids) + np.cumsum(size[order]) - size[order]
        self.ids = np.concatenate([self.ids, ids, *(np.array(o, np.uint32) for o in others)])
        self.first, self.size = np.append(self.first, first), np.append(self.size, size)

    def encode(self, column: pa.Array) -> Iterator[list[np.ndarray]]:
        """Ids of every text, followed by the end of text, a run of texts at a
        time; null counts as empty."""
        for _, data, bounds in arrays.text_chunks(column, CHUNK_BYTES):
            start = self._word_starts(data, bounds)
            end = np.append(start[1:], len(data))
            hashes, at, word = np.unique(arrays.span_hashes(arrays.prefix_sums(data), start, end),
                                         return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self.forget()
            number, new = self.known.number(hashes)
            self._learn([data[a:b].tobytes() for a, b in zip(start[at[new]].tolist(), end[at[new]].tolist())])
            word = number[word]
            count = self.size[word]
            after = np.concatenate([[0], np.cumsum(count)])
            ids = self.ids[np.repeat(self.first[word] - after[:-1], count) + np.arange(after[-1])]
            cuts = after[np.searchsorted(start, bounds)]
            yield [np.append(ids[a:b], np.uint32(END_OF_TEXT)) for a, b in zip(cuts[:-1], cuts[1:])]

    @staticmethod
    def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        space = ~arrays.PRINTED[data]
        begins = np.zeros(len(data), bool)
        begins[1:] = space[1:] & (data[:-1] > 32)
        # After characters that may be white space themselves, a word goes on.
        wide = np.isin(data, [0xE1, 0xE2, 0xE3])
        begins[2:] &= data[:-2] != 0xC2
        begins[3:] &= ~wide[:-3]
        begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        return np.flatnonzero(begins)


@functools.lru_cache(maxsize=1)
def _tokenizer(ranks: bytes) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs."""
    return WordTokenizer(ranks)


def tokenize(docs: DataFrame, tokenizer_file: str, length: int = SEQUENCE) -> DataFrame:
    """Pieces of at most ``length`` tokens: the columns of ``docs`` but text,
    and piece, start (tokens before it), length and ids (little-endian
    unsigned 32-bit).

    ``tokenizer_file`` holds a byte-level vocabulary as ranks.  Each document ends with the end-of-text id.  Only longer ones are cut, and
    then the first piece is the one that may be shorter.  A null text is
    packed as an empty one, and repeated rows are packed as often as they stand.
    """
    with open(tokenizer_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<binary>")
    def pieces(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        def cut(ids: np.ndarray) -> list[bytes]:
            cuts = [0, *range((len(ids) - 1) % length + 1, len(ids) + 1, length)]
            return [ids[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]

        kind, tokenizer = pa.list_(pa.binary()), _tokenizer(ranks.value)
        for column in columns:
            yield pa.concat_arrays([pa.array([], kind), *(pa.array(map(cut, texts), kind) for texts in tokenizer.encode(column))])
        # The worker lives on, maybe for tasks that need the memory.
        tokenizer.forget()

    rest = [F.col(c) for c in docs.columns if c not in ("text", "piece", "start", "length", "ids")]
    encoded = docs.select(*rest, pieces(F.col("text")).alias("_pieces"))
    # Every text has a piece.  The plain posexplode would first look for texts
    # without any, and tokenise all of them once more to do so.
    cut = encoded.select(*rest, (F.octet_length(F.col("_pieces")[0])).alias("_first"),
                         F.posexplode_outer("_pieces").alias("piece", "ids"))
    size = (F.octet_length("ids") / 4).cast("long")
    start = F.when(F.col("piece") == 0, 0).otherwise(F.col("_first") / 4 + (F.col("piece") - 1) * length).cast("long")
    return cut.select(*rest, "piece", start.alias("start"), size.alias("length"), "ids")


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE) -> np.ndarray:
    """Rows (length, first rank, sequence, offset), sorted: from that rank on,
    pieces of the length fill consecutive sequences at the offset.

    Pieces over a third of the capacity come first: the longest is matched
    with the longest other one that fits.  What is left of the sequence takes
    the longest smaller pieces that fit.  A filling is repeated as often as
    its lengths last, so each step uses up a length.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used, sequence, plan = np.zeros(capacity + 1, np.int64), 0, []
    while left.any():
        filling: dict[int, int] = {}
        order, room, limit = [], capacity, capacity
        while room:
            free = left[:min(room, limit) + 1] > 0
            for length, n in filling.items():
                if length < len(free):
                    free[length] = left[length] > n
            fits = np.flatnonzero(free)
            if not len(fits):
                break
            length = int(fits[-1])
            filling[length] = filling.get(length, 0) + 1
            order.append((length, capacity - room))
            room -= length
        times = min(int(left[length]) // n for length, n in filling.items())
        for length, offset in order:
            plan.append((length, int(used[length]), sequence, offset))
            used[length] += times
            left[length] -= times
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, keys: tuple[str, ...] = ("doc_id", "piece"), capacity: int = SEQUENCE) -> DataFrame:
    """Adds sequence_id and offset to pieces with a ``length`` of 1 to
    ``capacity``; the pieces of a sequence follow each other without a gap.

    ``keys`` order pieces of one length.  ``pieces`` is read twice and should
    be a stored table.  A length that many pieces share is ranked in several
    groups, whose sizes are added up before them.
    """
    spark = pieces.sparkSession
    groups = max(16, pieces.count() // RANKED_ROWS)
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int"))
    sizes = pieces.groupBy("length", "_group").agg(F.count("*").alias("_rows"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_rows")).collect()}
    earlier = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "_group", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(*keys)
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_group"])
    plan = spark.sparkContext.broadcast(plan_sequences(counts, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        rows, length, rank = plan.value, length.to_numpy(), rank.to_numpy()
        # Lengths and ranks are compared as one number.
        wide = np.int64(max(int(rows[:, 1].max(initial=0)), int(rank.max(initial=0))) + 1)
        row = rows[np.searchsorted(rows[:, 0] * wide + rows[:, 1], length * wide + rank, "right") - 1]
        return pa.StructArray.from_arrays([pa.array(row[:, 2] + rank - row[:, 1]), pa.array(row[:, 3])],
                                          ["sequence_id", "offset"])

    placed = ranked.withColumn("_place", place(F.col("length").cast("long"), (F.col("_before") + F.col("_rank")).cast("long")))
    return placed.select(*[c for c in pieces.columns if c != "_group"], "_place.*")


def store_pieces(pieces: DataFrame) -> DataFrame:
    """Writes tokenised pieces to the shared work folder and reads them back.
    Token ids take more room than texts, so they pass Python in smaller batches."""
    with small_batches(pieces.sparkSession, BATCH_ROWS):
        return materialize(pieces)


def packed_documents(spark: SparkSession, base: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where each piece of every document stands, with a checksum of its ids.

    ``tokenizer_file`` defaults to the byte-level vocabulary in TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    pieces = tokenize(docs, tokenizer_file).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(store_pieces(pieces), ("doc_id", "piece", "ids_crc32"))
