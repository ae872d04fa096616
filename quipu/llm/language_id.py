"""Language identification by segmentation-marginalised unigrams.

Each language has probabilities over the pieces of one public vocabulary.  A
word's probability is the sum over all its segmentations into pieces, found by
the forward algorithm, so no single segmentation has to be right.
"""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm import arrays
from quipu.llm.labels import held_out, labelled_sample

#: The training sample: texts per language, and characters a text may have.
SAMPLE_ROWS = 300
SAMPLE_CHARS = 20_000
ROUNDS = 3
#: Bytes of the longest pieces used, and of the stretches that longer words are scored in.
MAX_PIECE = 8
MAX_WORD = 64
CHUNK_BYTES = 2 << 20
#: Different words whose likelihoods a task remembers.
REMEMBERED = 1_000_000

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True


def read_vocabulary(model_file: str) -> list[bytes]:
    """Lower-case pieces of a sentencepiece model, a space marking a word's
    start, and every single byte, so that each text has a segmentation."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {model.id_to_piece(i).lower().replace("▁", " ").encode() for i in range(model.get_piece_size())
              if not model.is_byte(i) and not model.is_control(i) and not model.is_unknown(i)}
    return sorted({p for p in pieces if 1 < len(p) <= MAX_PIECE} | {bytes([b]) for b in range(256)})


class Lattice:
    """All pieces in a set of words, ready for the forward algorithm."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, index: arrays.HashIndex) -> None:
        sizes = end - start + 1
        self.order = np.argsort(-sizes, kind="stable")
        sizes = sizes[self.order]
        self.base = np.cumsum(sizes) - sizes
        place = np.arange(int(sizes.sum())) - np.repeat(self.base, sizes)
        letters = data[np.maximum(np.repeat(start[self.order], sizes) + place - 1, 0)]
        letters[self.base] = 32
        sums, room = arrays.prefix_sums(letters), np.repeat(sizes, sizes) - place
        self.sizes, self.pieces = sizes, []
        for length in range(1, MAX_PIECE + 1):
            at = np.flatnonzero(room >= length)
            found, piece = index.find(arrays.span_hashes(sums, at, at + length))
            row = np.full(len(letters), -1, np.int32)
            row[at[found]] = piece
            self.pieces.append(row)
        # States stand between letters, so each word has one more than letters.
        self.state = self.base + np.arange(len(sizes))

    def forward(self, chances: np.ndarray) -> np.ndarray:
        """Probability of every state, by language; ``chances`` ends with a row of zeros."""
        alpha = np.zeros((int(self.sizes.sum()) + len(self.sizes), chances.shape[1]))
        alpha[self.state] = 1
        for j in range(1, int(self.sizes.max(initial=0)) + 1):
            n = int(np.searchsorted(-self.sizes, -j, "right"))
            for length in range(1, min(j, MAX_PIECE) + 1):
                piece = self.pieces[length - 1][self.base[:n] + j - length]
                on = np.flatnonzero(piece >= 0)
                alpha[self.state[on] + j] += alpha[self.state[on] + j - length] * chances[piece[on]]
        return alpha

    def expected(self, chances: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in all segmentations of ``counts`` words."""
        alpha, uses = self.forward(chances), np.zeros_like(chances)
        beta = np.zeros_like(alpha)
        last = self.state + self.sizes
        beta[last] = counts[self.order] / np.maximum(alpha[last], 1e-300)
        for j in range(int(self.sizes.max(initial=0)), 0, -1):
            n = int(np.searchsorted(-self.sizes, -j, "right"))
            for length in range(1, min(j, MAX_PIECE) + 1):
                piece = self.pieces[length - 1][self.base[:n] + j - length]
                on = np.flatnonzero(piece >= 0)
                back = beta[self.state[on] + j] * chances[piece[on]]
                beta[self.state[on] + j - length] += back
                np.add.at(uses, piece[on], back * alpha[self.state[on] + j - length])
        return uses

    def log_likelihoods(self, chances: np.ndarray) -> np.ndarray:
        out = np.empty((len(self.sizes), chances.shape[1]))
        out[self.order] = np.log(np.maximum(self.forward(chances)[self.state + self.sizes], 1e-300))
        return out


def _stretches(data: np.ndarray, bounds: np.ndarray):
    """Words of a chunk, those over ``MAX_WORD`` bytes in several stretches."""
    start, end, words = arrays.runs(_LETTER[data], bounds)
    parts = -(-(end - start) // MAX_WORD)
    if parts.max(initial=1) > 1:
        place = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
        start, end = np.repeat(start, parts) + place * MAX_WORD, np.repeat(end, parts)
        end = np.minimum(end, start + MAX_WORD)
        words = np.searchsorted(start, bounds)
    return start, end, words


class LanguageModel:
    """Piece probabilities of every language."""

    def __init__(self, vocabulary: list[bytes], languages: list[str]) -> None:
        data = np.frombuffer(b"".join(vocabulary), np.uint8)
        ends = np.cumsum([len(p) for p in vocabulary])
        self.index = arrays.HashIndex(arrays.span_hashes(arrays.prefix_sums(data), np.append(0, ends[:-1]), ends))
        self.languages = languages
        self.chances = np.full((len(vocabulary) + 1, len(languages)), 1 / len(vocabulary))
        self.chances[-1] = 0
        self.forget()

    def forget(self) -> None:
        """Drops the words whose likelihoods are remembered."""
        self.known, self.likely = arrays.Numbering(), np.zeros((0, len(self.languages)))

    def fit(self, sample: list[tuple[str, str]]) -> LanguageModel:
        """Expectation maximisation over (text, language) pairs; a piece that a
        language never uses keeps a small probability."""
        seen: dict[bytes, Counter] = {}
        for text, language in sample:
            data = np.frombuffer(text.lower().encode(), np.uint8)
            start, end, _ = _stretches(data, np.array([0, len(data)]))
            for a, b in zip(start.tolist(), end.tolist()):
                seen.setdefault(data[a:b].tobytes(), Counter())[language] += 1
        words = sorted(seen)
        ends = np.cumsum([len(w) for w in words]).astype(np.int64)
        lattice = Lattice(np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1])[:len(words)], ends, self.index)
        counts = np.array([[seen[w][lang] for lang in self.languages] for w in words], float)
        for _ in range(ROUNDS if words else 0):
            uses = lattice.expected(self.chances, counts)[:-1] + 0.05
            self.chances[:-1] = uses / uses.sum(0)
        return self

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each lower-case text, as its number, and its probability."""
        best, chance = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, data, bounds in arrays.text_chunks(column, CHUNK_BYTES):
            start, end, words = _stretches(data, bounds)
            hashes, first, word = np.unique(arrays.span_hashes(arrays.prefix_sums(data), start, end),
                                            return_index=True, return_inverse=True)
            if len(self.known) > REMEMBERED:
                self.forget()
            number, new = self.known.number(hashes)
            first = first[new]
            self.likely = np.concatenate([self.likely, Lattice(data, start[first], end[first], self.index)
                                          .log_likelihoods(self.chances)])
            likely = self.likely[number[word]]
            total = np.stack([arrays.sums_by_text(v, words) for v in likely.T], 1)
            # Words of one text are not independent, so evidence grows with their root.
            total /= np.sqrt(np.maximum(np.diff(words), 1))[:, None]
            odds = np.exp(total - total.max(1, keepdims=True))
            best.append(odds.argmax(1))
            chance.append(odds.max(1) / odds.sum(1))
        return np.concatenate(best), np.concatenate(chance)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Adds lang_pred and score, the probability of that language.

    ``und`` with score 0 stands for null texts, texts without a letter, and
    any text if the model knows no language.  Each row is judged on its own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language: string, score: double>")
    def guess(column: pa.Array) -> pa.Array:
        best, score = shared.value.predict(column)
        names = pa.array(shared.value.languages, pa.string()).take(pa.array(best))
        return pa.StructArray.from_arrays([names, pa.array(score)], ["language", "score"])

    text = F.col(text_column)
    known = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    if not model.languages:
        return docs.withColumn("lang_pred", F.lit("und")).withColumn("score", F.lit(0.0))
    guessed = docs.withColumn("_guess", guess(F.lower(text)))
    return (guessed.withColumn("lang_pred", F.when(known, F.col("_guess.language")).otherwise("und"))
            .withColumn("score", F.when(known, F.col("_guess.score")).otherwise(0.0)).drop("_guess"))


def document_languages(spark: SparkSession, base: str, vocabulary_file: str | None = None) -> DataFrame:
    """The language of every document.

    ``vocabulary_file`` defaults to the sentencepiece model in TOKENIZER_DIR.
    """
    vocabulary_file = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    sample = labelled_sample(docs, docs.select("doc_id", "lang"), "lang", SAMPLE_ROWS, SAMPLE_CHARS)
    model = LanguageModel(read_vocabulary(vocabulary_file), sorted({lang for _, lang in sample})).fit(sample)
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
