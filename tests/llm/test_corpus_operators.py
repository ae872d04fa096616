"""Corpus operators against brute force on small rows made up for the tests."""

import base64
import os
import random
import re
import time
from collections import defaultdict

import pyarrow as pa
import pytest
import tokenizers
from pyspark.sql import functions as F

from quipu.llm import (
    arrays,
    batches,
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    packing,
    pii,
    quality_classifier,
    quality_rules,
    sharding,
    toxicity,
)
from quipu.session import materialize
from tests.test_plans import plan_text

SCHEMA = "doc_id long, text string, failed string, hits string"


def _prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Plain, equal, nearly equal, empty and null texts, with clashing columns."""
    texts = [_prose(k) for k in range(12)]
    texts += [texts[0], texts[1] + " tail", texts[2].upper(), "", None, "one", "één wörd <b> & $", "a\n\nb\na\na b", " \n "]
    rows = [(k, t, "x", None) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], None, None)], SCHEMA)


def _grouped_by_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").lower().split()) for r in docs.collect()]
    sets = [(i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()) for i, w in rows]
    group = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x & y and 100 * len(x & y) >= 75 * len(x | y):
                group = [group[b] if g == group[a] else g for g in group]
    least = defaultdict(lambda: 1 << 40)
    for g, (i, _) in zip(group, sets):
        least[g] = min(least[g], i if i is not None else 1 << 40)
    return {(i, len(x), least[g] if x else i) for g, (i, x) in zip(group, sets)}


def test_near_duplicates_match_brute_force(spark, docs):
    assert {tuple(r) for r in jaccard_join.near_duplicate_groups(docs).collect()} == _grouped_by_brute_force(docs)


def test_copies_that_carry_passages_of_other_sites_are_found(spark):
    texts = []
    for k in range(0, 40, 10):
        sites = [(_prose(100 + k + i, 220), _prose(105 + k + i, 18)) for i in range(2)]
        core = _prose(109 + k, 130)
        for site, passage in sites:
            texts += [f"{site} {passage}", site, f"{core} {passage}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = _grouped_by_brute_force(docs)
    assert len({group for _, _, group in expected}) == 12
    assert {tuple(r) for r in jaccard_join.near_duplicate_groups(docs).collect()} == expected


def test_near_copies_are_connected_by_few_links(spark):
    # Each text changes its own words of one passage: some pairs are similar, others just not.
    words, other = _prose(1, 200).split(), _prose(2, 200).split()
    texts = [" ".join(other[i] if i % 40 == k % 40 and i // 40 < 2 + k % 4 else w for i, w in enumerate(words)) for k in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    nodes = materialize(jaccard_join._sets(docs))
    roots = spark.createDataFrame([], "node long, root long")
    possible = materialize(jaccard_join._possible_links(jaccard_join._shared_signatures(docs), roots, nodes, 75))
    buckets = 16
    assert 39 <= possible.count() <= 39 * buckets
    links = jaccard_join._missing_links(possible, roots, nodes, docs, 75)
    groups = {group for _, _, group in _grouped_by_brute_force(docs)}
    assert links.count() == 40 - len(groups)
    assert {tuple(r) for r in jaccard_join.near_duplicate_groups(docs).collect()} == _grouped_by_brute_force(docs)


def test_many_near_copies_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "PART_NODES", 7)
    monkeypatch.setattr(jaccard_join, "STAR_ROUNDS", 0)
    words = _prose(3, 120).split()
    texts = [" ".join([*words[k:k + 80], *_prose(4 + k, 4).split()]) for k in range(0, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {tuple(r) for r in jaccard_join.near_duplicate_groups(docs).collect()} == _grouped_by_brute_force(docs)


def test_large_sets_are_told_apart_by_a_lower_bound(spark):
    words = _prose(1, 3000).split()
    texts = [words, words[:2800] + _prose(2, 200).split(), words[:1500] + _prose(3, 1500).split(), words[600:] + _prose(4, 900).split()]
    data = pa.array([" ".join(t) for t in texts] + ["short"])
    (_, raw, bounds), = arrays.text_chunks(data)
    sets, own = jaccard_join.shingle_sets(raw, bounds)
    wide = jaccard_join.wide_sketches(sets, own)
    parts = [set(sets[i:j].tolist()) for i, j in zip(own[:-1], own[1:])]
    assert not wide[4].is_valid
    for a in range(4):
        for b in range(4):
            least = jaccard_join.fewest_differences(wide[a].values.to_numpy(), wide[b].values.to_numpy())
            assert len(parts[a] ^ parts[b]) / 3 <= least <= len(parts[a] ^ parts[b])
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(data.to_pylist())], "doc_id long, text string")
    assert [r.component_id for r in jaccard_join.near_duplicate_groups(rows).orderBy("doc_id").collect()] == [0, 0, 2, 3, 4]


def test_repeated_passages_stay_once(spark):
    passage = "first line\nsecond line\nthird line\nfourth line"
    docs = spark.createDataFrame(
        [(1, f"own\n{passage}"), (2, f"{passage}\nother"), (3, "first line\nsecond line"), (4, None), (5, "")], "doc_id long, text string")
    found = {r.doc_id: (r.text, r.lines_removed) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: (f"own\n{passage}", 0), 2: ("other", 4), 3: ("first line\nsecond line", 0), 4: (None, 0), 5: ("", 0)}


def test_long_passages_in_few_lines_and_short_copies_stay_once(spark):
    long, half, other = _prose(20, 60), _prose(21, 30), _prose(22, 30)
    sentences = " ".join(f"{_prose(23 + k, 15)}." for k in range(4))
    texts = [f"{long}\nown", f"new\n\n{long}", f"{half}\n{other}", f"{half}\n{other}\nend", "a short text", "a short text",
             f"Before it. {sentences} After it.", f"top\nAhead. {sentences} Behind.\nlast"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r.text, r.lines_removed) for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert found == [(texts[0], 0), ("new\n", 1), (texts[2], 0), ("end", 2), (texts[4], 0), ("", 1),
                     (texts[6], 0), ("top\nAhead. Behind.\nlast", 1)]


def test_benchmark_windows_in_one_or_more_blocks(spark, docs):
    text = _prose(5)
    items = spark.createDataFrame([(1, text[20:300]), (2, "ONE"), (3, None), (4, "")], "item_id long, text string")
    one = sorted(decontamination.benchmark_hits(docs, items).select("doc_id", "hits").collect(), key=str)
    many = sorted(decontamination.benchmark_hits(docs, items, block_chars=100).select("doc_id", "hits").collect(), key=str)
    assert one == many
    assert {r.doc_id for r in one if r.hits["items"]} == {5, 17}
    assert {r.doc_id for r in docs.join(decontamination.drop_contaminated(docs, items), "doc_id", "left_anti").collect()} >= {5, 17}


def test_rules_and_ablations(spark, docs):
    ledger = quality_rules.rule_ledger(docs).cache()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in ledger.where("doc_id is not null").collect():
        assert r.n_words == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id]))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in texts[r.doc_id])
    kept = quality_rules.apply_policy(ledger, "base").where("kept").count()
    failed = {r.rule: r.n_failed for r in quality_rules.ablations(ledger, "base").collect()}
    assert kept == ledger.count() - failed["too_few_words"]


def test_shards_are_even_and_gapless(spark, docs):
    rows = sharding.assign_shards(docs, shards=3).collect()
    assert len(rows) == docs.count()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_texts_are_tokenised_once(spark, tmp_path):
    (tmp_path / "ranks").write_bytes(b"\n".join(base64.b64encode(bytes([k])) + b" %d" % k for k in range(256)))
    docs = spark.createDataFrame([(1, "one two"), (2, None)], "doc_id long, text string")
    pieces = packing.tokenize(docs, str(tmp_path / "ranks"))
    assert plan_text(pieces).count("\nArguments: [pieces(") == 1
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in pieces.collect()) == [(1, 0, 0, 8), (2, 0, 0, 1)]


def test_sequences_are_gapless_and_keep_all_ids(spark, docs, tmp_path):
    ranks = tmp_path / "bytes.tiktoken"
    ranks.write_bytes(b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)))
    pieces = packing.store_pieces(packing.tokenize(docs.select("doc_id", "text"), str(ranks), 64))
    rows = packing.pack(pieces, capacity=64).collect()
    assert sum(r.length for r in rows) == sum(len((r.text or "").encode()) + 1 for r in docs.collect())
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 64


def test_surrogates_keep_kind_and_coreference(spark):
    # Persons, addresses and secrets made up for the test.
    docs = spark.createDataFrame(
        [(1, "Mrs Anna Bell wrote to a.bell@mail.example.com from 10.1.2.3. Bell called +1 (555) 555-0101."),
         (2, "a.bell@mail.example.com password=abcdef123"), (3, None), (4, "nothing here")], "doc_id long, text string")
    found = {r.doc_id: r.text for r in pii.replace_entities(docs, "key").collect()}
    for private in ("Anna", "Bell", "a.bell", "10.1.2.3", "555-0101", "abcdef123"):
        assert not any(private in (t or "") for t in found.values())
    name = found[1].split()[2]
    assert found[1].count(name) == 2
    assert re.search(r"\S+@\S+\.com", found[1])[0] == found[2].split()[0]
    assert found[3] is None and found[4] == "nothing here"


def test_misspelled_terms_and_quotation():
    # Invented insults stand in for toxic words.
    toxic = [(f"{_prose(k, 30)} grumblefoot {_prose(k + 500, 5)}", 1) for k in range(60)]
    model = toxicity.fit(toxic + [(_prose(k + 1000, 30), 0) for k in range(60)])
    plain, typo, clean, empty = model.score(pa.array(["you grumblefoot there", "you grumblefot there", _prose(9999), None]))
    assert plain > 0.5 and typo > clean and abs(empty - clean) < 0.1
    found = toxicity.context_features(pa.array(['he said "grumblefoot" once']), model.lexicon)
    assert found[0, 2] > 0 and found[0, 0] == 0


def test_toxic_texts_are_scored_in_small_batches(spark, monkeypatch):
    """Invented insults stand in for toxic words."""
    rows, write = [], toxicity.materialize
    monkeypatch.setattr(toxicity, "materialize", lambda df: rows.append(int(spark.conf.get(batches.KEY))) or write(df))
    model = toxicity.fit([(f"{_prose(k, 30)} grumblefoot", 1) for k in range(60)] + [(_prose(k + 1000, 30), 0) for k in range(60)])
    docs = spark.createDataFrame([(1, _prose(9999)), (2, "you grumblefoot there"), (3, None)], "doc_id long, text string")
    assert {r.doc_id for r in toxicity.drop_toxic(docs, model).collect()} == {1, 3}
    assert rows == [1000]


def test_quality_and_language_on_held_out_texts():
    sample = [(_prose(k), 1) for k in range(60)] + [(_prose(k).replace(" ", "### "), 0) for k in range(60, 120)]
    good, bad = quality_classifier.fit(sample).score(pa.array([_prose(999), _prose(998).replace(" ", "### ")]))
    assert good > 0.7 > bad
    vocabulary = sorted({bytes([b]) for b in range(256)} | {b"th", b" the", b"sch", b"ein"})
    model = language_id.LanguageModel(vocabulary, ["de", "en"])
    model.fit([("the that then this", "en"), ("schein einschrein schon", "de")] * 5)
    assert model.predict(pa.array(["then the", "ein schein", ""]))[0][:2].tolist() == [1, 0]


def test_masked_secrets_end(spark):
    # Masked passwords made up for the test; those with one digit use up all of their shape.
    texts = ["password: ********", *[f"password: *******{k}" for k in range(10)], "password: ١٢٣٤٥٦٧٨"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in pii.replace_entities(docs, "key").orderBy("doc_id").collect()]
    assert found[0] == texts[0]
    assert len(set(found)) == len(texts) and not set(found[1:]) & set(texts)


def test_secrets_and_phone_numbers_in_other_spellings(spark):
    # Secrets and phone numbers made up for the test.
    private = [('TOKEN = "', "9f8e7d6c5b"), ("DB_PASSWORD=", "hunter2hunter2"), ("auth_token=", "abcdef123456"),
               ("Api_Key: ", "k3k3k3k3k3"), ('{"clientSecret": "', "s5s5s5s5s5"), ("call ", "212-555-0101"),
               ("call ", "212.555.0102"), ("call ", "1-212-555-0103"), ("Tel. ", "030 1234567"), ("tél. ", "01 23 45 67 89")]
    plain = ["on 01-02-2023 12:30", "from 2023-01-02 to 2023-02-03", "version 1.2.3", "1,200 and 3,400", "a token of thanks"]
    docs = spark.createDataFrame(list(enumerate([a + b for a, b in private] + plain)), "doc_id long, text string")
    found = [r.text for r in pii.replace_entities(docs, "key").orderBy("doc_id").collect()]
    for (before, value), text in zip(private, found):
        assert text.startswith(before) and len(text) == len(before + value) and value not in text
    assert found[len(private):] == plain


def test_only_entities_change(spark):
    # Codes, names and titles made up for the test.
    private = ["0012 3456 7890 1234 5678 9012 3456", "id 4845 1681 1440 7329, 1234567 1234567 1234567", "10.0.0.1 10.0.0.2.3 a@b.example.com@c.example.com",
               "Mr Anna Bell and Ms Anna Bell, token=Mr Abcdefgh1", "Mr Αλέξης met Господин Иван", "1234567812345678123456781234567812345678"]
    plain = ["2001 2002 2003 2004", "in 1999-2000-2001-2002 and 1 2 3", "Room 1234 5678", "Αλέξης and Иван"]
    docs = spark.createDataFrame([*enumerate(private + plain), (99, None)], "doc_id long, text string")
    found = [r.text for r in pii.replace_entities(docs, "key").orderBy("doc_id").collect()]
    assert found[len(private):] == [*plain, None]
    any_entity = re.compile(r"[\w@.]+")
    for before, after in zip(private, found):
        assert any_entity.sub("", before) == any_entity.sub("", after)
        assert len(re.findall(r"\d", before)) == 0 or len(after) >= len(before) * 0.8
    assert re.fullmatch(r"Mr [\u0370-\u03ff]+ met Господин [\u0400-\u04ff]+", found[4])
    assert "Αλέξης" not in found[4] and "Иван" not in found[4]


def test_copies_of_one_private_text_get_equal_texts(spark):
    docs = spark.range(3000).withColumn("text", F.when(F.col("id") % 3 > 0, "write to a.bell@example.com")).withColumnRenamed("id", "doc_id")
    found = pii.replace_entities(docs, "key")
    assert found.count() == 3000
    texts = {r.text: r["count"] for r in found.groupBy("text").count().collect()}
    assert sorted(texts.values()) == [1000, 2000] and None in texts and "write to a.bell@example.com" not in texts


def test_copies_with_other_line_ends_are_found(spark):
    lines = [_prose(40 + k, 12) for k in range(4)]
    texts = ["\n".join(lines), "own\r\n" + "\r\n".join(lines), "mine\n" + "\n".join(f"\t{line} " for line in lines) + "\nend"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()]
    assert found == [texts[0], "own\r", "mine\nend"]


def test_a_long_repeated_text_takes_time_in_proportion(spark):
    text = "\n".join(_prose(k, 6) for k in range(40_000))
    docs = spark.createDataFrame([(1, text), (2, f"{text}\nnew")], "doc_id long, text string")
    started = time.monotonic()
    assert [r.text for r in line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()] == [text, "new"]
    assert time.monotonic() - started < 60


def test_filtering_the_rest_of_a_long_text_takes_time_in_proportion(spark):
    text, own = ("\n".join(_prose(k, 6) for k in range(*ends)) for ends in ((0, 10_000), (10_000, 30_000)))
    docs = spark.createDataFrame([(1, text), (2, f"{text}\n{own}"), (3, text)], "doc_id long, text string")
    started = time.monotonic()
    found = line_dedup.drop_repeated_lines(docs).where("trim(text) != ''").orderBy("doc_id").collect()
    assert [r.text for r in found] == [text, own]
    assert time.monotonic() - started < 60


def test_token_ids_are_those_of_the_vocabulary():
    folder = os.environ["TOKENIZER_DIR"]
    reference = tokenizers.Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as file:
        own = packing.WordTokenizer(file.read())
    rng = random.Random(4)
    parts = [*"ab1'!é中 \t\n\r\xa0\u2006\u2028\u3000\x00", "<|endoftext|>", "'s", " the", " Été"]
    texts = ["", "x<|endoftext|>y"] + ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(5000)]
    found = [ids.tolist() for run in own.encode(pa.array(texts)) for ids in run]
    assert found == [reference.encode(text, add_special_tokens=False).ids + [packing.END_OF_TEXT] for text in texts]
