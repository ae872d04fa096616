"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores what was
measured and one bit per failed rule, so a policy (a named, versioned choice
of rules) or an ablation reads only bits and never the texts again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm import arrays

#: Rules in the order of their bits; SQL conditions over the measurements.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "words_too_short": "word_chars < 2 * n_words",
    "words_too_long": "word_chars > 25 * n_words",
}

#: Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": tuple(RULES),
}

REPEAT_WINDOW = 8
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def measure_texts(column: pa.Array) -> dict[str, np.ndarray]:
    """The measurements of each text of a string column."""
    parts: dict[str, list[np.ndarray]] = {name: [] for name in MEASURES}
    for _, data, bounds in arrays.text_chunks(column):
        printed = arrays.PRINTED[data]
        start, end, words = arrays.runs(printed, bounds)
        sums = arrays.prefix_sums(data)
        parts["n_words"].append(np.diff(words))
        parts["word_chars"].append(arrays.sums_by_text(printed & ((data & 0xC0) != 0x80), bounds))
        parts["n_symbols"].append(arrays.sums_by_text(_SYMBOL[data], bounds))

        # Lines with a word, hashed together with the text they belong to.
        first, last, lines = arrays.runs(data != 10, bounds)
        marked = np.concatenate([[0], np.cumsum(printed)])
        worded = marked[last] > marked[first]
        text = arrays.owner(lines)[worded]
        line = arrays.span_hashes(sums, first[worded], last[worded]) ^ arrays.mix(text.astype(np.uint64))
        parts["n_lines"].append(np.bincount(text, minlength=len(bounds) - 1))
        once = np.unique(line, return_index=True)[1]
        again = np.ones(len(line), bool)
        again[once] = False
        parts["n_dup_lines"].append(np.bincount(text[again], minlength=len(bounds) - 1))

        # Windows of words that occur twice or more in their text.
        at = np.flatnonzero(arrays.window_starts(words, REPEAT_WINDOW))
        keys = arrays.windows(arrays.span_hashes(sums, start, end), REPEAT_WINDOW)[at]
        keys ^= arrays.mix(arrays.owner(words)[at].astype(np.uint64))
        ordered = np.sort(keys)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        repeated = arrays.covered(at[arrays.HashIndex(twice).find(keys)[0]], REPEAT_WINDOW, len(start))
        parts["n_repeat_words"].append(arrays.sums_by_text(repeated, words))
    return {k: np.concatenate(v).astype(np.int64) if v else np.zeros(0, np.int64) for k, v in parts.items()}


def rule_ledger(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failed``, a long
    whose bit k is set when rule k of ``RULES`` fails.

    A null text counts as empty and fails only ``too_few_words``; repeated
    rows and null ids each keep their row; other columns are not read.
    """
    @F.arrow_udf("struct<" + ", ".join(f"{m}: long" for m in MEASURES) + ">")
    def measured(column: pa.Array) -> pa.Array:
        found = measure_texts(column)
        return pa.StructArray.from_arrays([pa.array(v) for v in found.values()], list(found))

    ledger = docs.select(F.col(id_column), measured.asNondeterministic()(F.col(text_column)).alias("m"))
    ledger = ledger.select(id_column, "m.*")
    bits = " | ".join(f"if({rule}, {1 << k}L, 0L)" for k, rule in enumerate(RULES.values()))
    return ledger.withColumn("failed", F.expr(bits))


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of a set of rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def apply_policy(ledger: DataFrame, policy: str) -> DataFrame:
    """Adds ``kept``: no rule of the policy failed."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(policy_mask(POLICIES[policy])) == 0)


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents it fails, and documents that only it
    fails, which leaving it out would bring back.

    The ledger is first counted per combination of bits, so the rules are
    compared on at most ``2 ** len(RULES)`` rows.
    """
    mask = policy_mask(POLICIES[policy])
    counts = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,))).cast("long").alias("bit"))
                                for r in POLICIES[policy]]))
    return (counts.select("bits", "n", rules.alias("r"))
            .groupBy(F.lit(policy).alias("policy"), F.col("r.rule").alias("rule"))
            .agg(F.sum(F.expr("if(bits & r.bit != 0, n, 0L)")).alias("n_failed"),
                 F.sum(F.expr("if(bits = r.bit, n, 0L)")).alias("n_only_this")))


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Every document's measurements, failure bits and the newest policy's verdict."""
    ledger = rule_ledger(spark.read.parquet(f"{base}/documents.parquet"))
    failed = F.col("failed").bitwiseAND(policy_mask(POLICIES["base"])) != 0
    return apply_policy(ledger, "v1").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), "kept", "failed")
