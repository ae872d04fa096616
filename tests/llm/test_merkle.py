"""The manifest against trees built by hand from rows made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quipu.llm import merkle


def _hash(text):
    return sha256(text.encode()).hexdigest()


def _tree(nodes):
    """The root, and for each leaf the digests left and right of its path."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, range(len(paths))):
            first = place[k] - place[k] % 3
            run = nodes[first:first + 3]
            path.append(("".join(run[:place[k] - first]), "".join(run[place[k] - first + 1:])))
            place[k] //= 3
        nodes = [_hash("".join(nodes[k:k + 3])) for k in range(0, len(nodes), 3)]
    return nodes[0], paths


def _expected(rows):
    """rows: (source, key, digest, claim), all digests as hex text."""
    sources = {}
    for row in rows:
        sources.setdefault(row[0], []).append(row[1:])
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    order = {s: sorted(sources[s], key=lambda r: (r[0] is not None, r[0] or 0, r[1])) for s in names}
    trees = [_tree([leaf for _, leaf, _ in order[s]]) for s in names]
    root, above = _tree([subroot for subroot, _ in trees])
    for name, (subroot, paths), upper in zip(names, trees, above):
        for (key, leaf, claim), path in zip(order[name], paths):
            folded = claim
            for before, after in path + upper:
                folded = _hash(before + folded + after)
            yield key, leaf, subroot, root, _hash("".join(x + y for x, y in path + upper)), folded, folded == root


def _rows():
    sizes = {None: 4, "": 1, "ä": 2, "b": merkle.BLOCK, "B": merkle.BLOCK + 1, "c": 2 * merkle.BLOCK + 5}
    rows = [(s, k, _hash(f"{s}{k}"), _hash(f"{s}{k}" + "!" * (k % 5 == 0))) for s, n in sizes.items() for k in range(n)]
    return rows + [(None, None, _hash("no key"), _hash("no key")), rows[0]]


def test_matches_trees_built_by_hand(spark):
    rows = _rows()
    table = spark.createDataFrame(rows, "source string, key long, digest string, claim string").withColumns(
        {"digest": F.unhex("digest"), "claim": F.unhex("claim"), "tree": F.lit(1), "place": F.lit("x")})
    found = [tuple(r) for r in merkle.check_rows(table).collect()]
    assert sorted(found, key=str) == sorted(_expected(rows), key=str)
    assert merkle.check_rows(table.limit(0)).collect() == []


@pytest.mark.parametrize("levels", range(1, 8))
def test_addresses_use_every_place_once(levels):
    places = merkle.addresses(levels)
    assert [len(p) for p in places] == [3 ** k for k in range(levels)]
    assert sorted(p for level in places for p in level.tolist()) == list(range(merkle.size(levels)))


def test_lower_halves_are_stored_whole():
    """Four levels split into two and two: each lower subtree fills four places in a row."""
    places = merkle.addresses(4)
    for k, root in enumerate(places[2].tolist()):
        assert places[3][3 * k:3 * k + 3].tolist() == [root + 1, root + 2, root + 3]


def test_row_digest_tells_nulls_from_texts(spark):
    row = spark.createDataFrame([(7, None, "é-", "")], "a long, b string, c string, d string")
    assert row.select(merkle.row_digest([F.col(c) for c in "abcd"])).first()[0] == _hash("1:7-3:é-0:")
