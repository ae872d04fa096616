"""Toxic language by a fuzzy lexicon and the context of its hits.

A lexicon of words and word stems is learned from labelled texts.  Its trie is
intersected with Levenshtein automata into one deterministic automaton, so
misspelled terms are found in a single pass over the letters of a word.  Every
hit is weighed by its context window: terms between quotation marks are
reported speech rather than abuse, and terms in company weigh more.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm import arrays
from quipu.llm.batches import small_batches
from quipu.llm.labels import held_out, labelled_sample
from quipu.session import materialize

#: The training sample: texts per label value, and characters a text may have.
SAMPLE_ROWS = 3000
SAMPLE_CHARS = 20_000

MIN_TERM, MAX_TERM = 3, 14
#: Letters a word needs before one or two misspelled letters are accepted.
ONE_EDIT, TWO_EDITS = 5, 9
#: Characters and words around a hit that make up its context.
CONTEXT_CHARS, CONTEXT_WORDS = 60, 12

_WORD = re.compile(r"[^\W_]+")
_QUOTES = "\"“”„«»‹›‘’"


def learn_lexicon(sample: list[tuple[str, int]], min_texts: int = 6, min_odds: float = 2.7) -> dict[str, float]:
    """Terms of toxic texts with their log-odds; a stem ends in ``*``.

    A term must stand in ``min_texts`` toxic texts and after as many different
    words, so that copies of one text count once.  A stem grows by the letters
    that nearly all its words share.
    """
    counts, texts = (Counter(), Counter()), Counter(label for _, label in sample)
    for text, label in sample:
        words = set(_WORD.findall(text.lower()))
        heads = {w[:k] for w in words for k in range(MIN_TERM, min(len(w), MAX_TERM) + 1)}
        counts[label].update(heads)
        counts[label].update(w + "$" for w in words if len(w) >= MIN_TERM)

    def odds(term: str) -> float:
        return math.log((counts[1][term] + 0.5) / (texts[1] + 1)) - math.log((counts[0][term] + 0.5) / (texts[0] + 1))

    good = {t for t, n in counts[1].items() if n >= min_texts and odds(t) >= min_odds}
    children = defaultdict(list)
    for term in good:
        children[term[:-1]].append(term)
    chosen = {}
    for root in (t for t in good if t[:-1] not in good):
        term = root
        while more := [t for t in children[term] if counts[1][t] >= 0.9 * counts[1][term]]:
            term = more[0]
        chosen[term[:-1] if term.endswith("$") else term + "*"] = odds(term)

    before = defaultdict(set)
    for text, label in sample:
        last = ""
        for word in _WORD.findall(text.lower()) if label else ():
            for term in {word, *(word[:k] + "*" for k in range(MIN_TERM, len(word) + 1))} & chosen.keys():
                before[term].add(last)
            last = word
    return {t: w for t, w in sorted(chosen.items()) if len(before[t]) >= min_texts}


class FuzzyLexicon:
    """The lexicon as a deterministic automaton over classes of characters.

    ``step[state, class]`` is the next state (0: no term can match any more),
    ``term[state]`` the term matched by a word that ends there (-1: none) and
    ``edits[state]`` its misspelled letters.
    """

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.weights = np.array([*lexicon.values(), 0.0])
        letters = sorted({c for term in lexicon for c in term if c != "*"})
        self.classes = np.zeros(1 << 16, np.int32)
        for k, c in enumerate(letters):
            if ord(c) < 1 << 16:
                self.classes[ord(c)] = k + 1
        nodes: list[dict[str, int]] = [{}]
        ends: dict[int, tuple[int, int]] = {}
        stems: dict[int, int] = {}
        allowed = [0]
        for number, term in enumerate(lexicon):
            word, node = term.rstrip("*"), 0
            edits = 0 if term.endswith("*") else (len(word) >= ONE_EDIT) + (len(word) >= TWO_EDITS)
            for c in word:
                if c not in nodes[node]:
                    nodes[node][c] = len(nodes)
                    nodes.append({})
                    allowed.append(0)
                node = nodes[node][c]
                allowed[node] = max(allowed[node], edits)
            if term.endswith("*"):
                stems[node] = number
            else:
                ends[node] = number, edits

        def closed(places: dict[int, int]) -> frozenset:
            """Places in the trie with their fewest edits, letters left out included."""
            todo = list(places.items())
            while todo:
                node, edits = todo.pop()
                for child in nodes[node].values():
                    # The first letter must be right.
                    if node and edits < allowed[child] and edits + 1 < places.get(child, 9):
                        places[child] = edits + 1
                        todo.append((child, edits + 1))
            return frozenset(places.items())

        def after(state: frozenset, letter: str) -> frozenset:
            places: dict[int, int] = {}
            for node, edits in state:
                moves = [(nodes[node][letter], edits)] if letter in nodes[node] else []
                if node:
                    moves += [(child, edits + 1) for child in nodes[node].values()] + [(node, edits + 1)]
                for place, cost in moves:
                    if cost <= (allowed[place] if cost else 0) and cost < places.get(place, 9):
                        places[place] = cost
            return closed(places)

        start = closed({0: 0})
        numbers: dict = {frozenset(): 0, start: 1}
        order, step, self.term, self.edits = [frozenset(), start], [], [], []
        for state in order:
            if isinstance(state, int):  # a stem that matched, whatever follows
                step.append([numbers[state]] * (len(letters) + 1))
                self.term.append(state)
                self.edits.append(0)
                continue
            row = []
            for letter in ["", *letters]:
                new = after(state, letter)
                new = next((stems[n] for n, e in new if e == 0 and n in stems), new)
                if new not in numbers:
                    numbers[new] = len(order)
                    order.append(new)
                row.append(numbers[new])
            step.append(row)
            hits = [(e, ends[n][0]) for n, e in state if n in ends and e <= ends[n][1]]
            self.term.append(min(hits, default=(0, -1))[1])
            self.edits.append(min(hits, default=(0, -1))[0])
        self.step, self.term, self.edits = np.array(step, np.int32), np.array(self.term), np.array(self.edits)

    def match(self, letters: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Numbers of the words that match, their terms and their edits."""
        word, state, found = np.arange(len(start)), np.ones(len(start), np.int32), []
        at, last = start.copy(), end
        while len(word):
            state = self.step[state, letters[at]]
            at = at + 1
            over = (at == last) & (state > 0)
            found.append(np.stack([word[over], state[over]]))
            on = (at < last) & (state > 0)
            word, state, at, last = word[on], state[on], at[on], last[on]
        word, state = np.concatenate([*found, np.zeros((2, 0), np.int64)], axis=1).astype(np.int64)
        hit = self.term[state] >= 0
        order = np.argsort(word[hit], kind="stable")
        return word[hit][order], self.term[state[hit]][order], self.edits[state[hit]][order]


def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower case, membership of a word and quotation marks by code point."""
    chars = [chr(i) for i in range(1 << 16)]
    lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else i for i, c in enumerate(chars)], np.int32)
    return lower, np.array([c.isalnum() for c in chars]), np.isin(np.arange(1 << 16), [ord(c) for c in _QUOTES])


_cache: list = []


def context_features(column: pa.Array, lexicon: FuzzyLexicon) -> np.ndarray:
    """Per text: evidence from plain, misspelled and quoted hits, the strongest
    hit with its company, and the share of words hit."""
    if not _cache:
        _cache.extend(_tables())
    lower, worded, quotes = _cache
    out = [np.zeros((0, 5))]
    for _, data, bounds in arrays.text_chunks(column):
        chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        chars = np.minimum(chars, (1 << 16) - 1)
        heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        bounds = heads[bounds]
        start, end, words = arrays.runs(worded[chars], bounds)
        word, term, edits = lexicon.match(lexicon.classes[lower[chars]], start, end)
        text = np.searchsorted(words, word, "right") - 1
        marks = np.concatenate([[0], np.cumsum(quotes[chars])])
        left = marks[start[word]] - marks[np.maximum(start[word] - CONTEXT_CHARS, bounds[text])]
        right = marks[np.minimum(end[word] + CONTEXT_CHARS, bounds[text + 1])] - marks[end[word]]
        quoted = (left > 0) & (right > 0)
        weight = lexicon.weights[term] / (1 + edits)
        total = np.concatenate([[0.0], np.cumsum(np.where(quoted, 0, weight))])
        near = total[np.searchsorted(word, np.minimum(word + CONTEXT_WORDS, words[text + 1] - 1), "right")] \
            - total[np.searchsorted(word, np.maximum(word - CONTEXT_WORDS, words[text]))]
        n = len(bounds) - 1
        features = np.zeros((n, 5))
        for k, chosen in enumerate((~quoted & (edits == 0), ~quoted & (edits > 0), quoted)):
            features[:, k] = np.log1p(np.bincount(text[chosen], weight[chosen], n))
        np.maximum.at(features[:, 3], text[~quoted], np.log1p(near[~quoted]))
        features[:, 4] = np.sqrt(np.bincount(text[~quoted], minlength=n) / np.maximum(np.diff(words), 1))
        out.append(features)
    return np.concatenate(out)


def fit_logistic(features: np.ndarray, label: np.ndarray, weight: np.ndarray, penalty: float = 0.5) -> np.ndarray:
    """Coefficients of a penalised logistic regression by Newton's method; the last is the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    beta, ridge = np.zeros(x.shape[1]), np.diag([penalty] * features.shape[1] + [1e-3])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (label - p)) - ridge @ beta
        beta = beta + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return beta


class ToxicityModel:
    """A lexicon automaton and the weights of its context features."""

    def __init__(self, lexicon: dict[str, float], beta: np.ndarray) -> None:
        self.lexicon, self.beta = FuzzyLexicon(lexicon), beta

    def score(self, column: pa.Array) -> np.ndarray:
        found = context_features(column, self.lexicon)
        return 1 / (1 + np.exp(-np.clip(found @ self.beta[:-1] + self.beta[-1], -30, 30)))


def fit(sample: list[tuple[str, int]], prior: float = 0.1) -> ToxicityModel:
    """Learns the lexicon from two thirds of (text, 0 or 1) pairs and the
    context weights from the rest; ``prior`` is the share of toxic texts.

    Without texts of both labels every score is the prior.
    """
    learn, tune = [s for k, s in enumerate(sample) if k % 3], sample[::3]
    lexicon = learn_lexicon(learn) if {y for _, y in learn} == {0, 1} else {}
    label = np.array([y for _, y in tune], float)
    if not lexicon or len(set(label)) < 2:
        return ToxicityModel(lexicon, np.array([1.0, 1, 0, 0, 0, math.log(prior / (1 - prior))]))
    features = context_features(pa.array([t for t, _ in tune], pa.large_string()), FuzzyLexicon(lexicon))
    weight = np.where(label == 1, prior / label.mean(), (1 - prior) / (1 - label.mean()))
    return ToxicityModel(lexicon, fit_logistic(features, label, weight))


def chance_of(model: ToxicityModel, text: Column, spark: SparkSession) -> Column:
    """The probability that a text is toxic."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(column))

    return score.asNondeterministic()(text)


def score_texts(docs: DataFrame, model: ToxicityModel, output: str = "score", text_column: str = "text") -> DataFrame:
    """Adds the probability that a text is toxic as ``output``.

    Null and empty texts have no hits and get the lowest score; each row is
    scored on its own, whole text included.
    """
    return docs.withColumn(output, chance_of(model, F.col(text_column), docs.sparkSession))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents scored below ``threshold``, their columns unchanged.

    They are written out at once, so that tasks hold few whole texts at a time.
    """
    with small_batches(docs.sparkSession):
        return materialize(docs.where(chance_of(model, F.col("text"), docs.sparkSession) < threshold))


def fit_on_tables(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the ``toxic`` labels, learned from the sample described in ``labels``."""
    prior = labels.where(~held_out(F.col("doc_id"))).agg(F.avg("toxic")).first()[0]
    return fit(labelled_sample(docs, labels, "toxic", SAMPLE_ROWS, SAMPLE_CHARS), min(max(prior or 0.1, 0.01), 0.99))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Probability that each document is toxic."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = fit_on_tables(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
