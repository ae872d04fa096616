"""Vector codes against plain distances, on vectors made up for the tests."""

from hashlib import sha256

import numpy as np
import pytest

from quipu.llm import vector_codes


def _plain(parts, book):
    distances = ((parts[:, None].astype(object) - book[None].astype(object)) ** 2).sum(2)
    best = [min(range(len(book)), key=lambda e: (row[e], e)) for row in distances]
    return best, [int(row[e]) for row, e in zip(distances, best)]


@pytest.mark.parametrize(("width", "spread"), [(1, 5), (3, 2), (5, 10_000), (16, 600), (16, 1)])
def test_nearest_entry_with_ties(width, spread):
    rng = np.random.default_rng(width)
    parts, book = rng.integers(-spread, spread + 1, (300, width)), rng.integers(-spread, spread + 1, (40, width))
    best, error = vector_codes.nearest(parts, book)
    assert (best.tolist(), error.tolist()) == _plain(parts, book)


def test_too_large_numbers_are_refused():
    with pytest.raises(OverflowError):
        vector_codes.nearest(np.full((1, 16), 1 << 40), np.zeros((1, 16), np.int64))


def test_rows_follow_their_sign_changes():
    changes = (np.diff(vector_codes.walsh(16)) != 0).sum(1)
    assert changes.tolist() == list(range(16))


def _codes(vectors, entries, rounds):
    """Codes, errors and checksum by plain arithmetic; vectors in order of their ids."""
    numbers = np.floor(np.array(vectors, np.float32).astype(float) * 1024).astype(int)
    cut = np.split(numbers, 4, 1)
    books = [p[:entries].copy() for p in cut]
    for _ in range(rounds):
        for parts, book in zip(cut, books):
            best = np.array(_plain(parts, book)[0])
            for e in set(best.tolist()):
                book[e] = [int(s) // int((best == e).sum()) for s in parts[best == e].sum(0)]
    found = [_plain(p, b) for p, b in zip(cut, books)]
    text = ",".join(str(x) for b in books for x in b.ravel().tolist())
    return ["".join(f"{f[0][k]:02x}" for f in found) for k in range(len(vectors))], \
        [sum(f[1][k] for f in found) for k in range(len(vectors))], sha256(text.encode()).hexdigest()


def test_embedding_codes(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = rng.normal(0, 0.2, (400, 12)).astype(np.float32).tolist()
    vectors[7] = vectors[3]
    labels = [None if k % 4 == 0 else k % 3 for k in range(400)]
    rows = [(k, v, label, "x") for k, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1, "x"), (901, [], 1, "x"), (902, [float("nan")] * 12, 1, "x"),
           (903, [None] + [0.0] * 11, 1, "x"), (904, [float("-inf")] * 12, None, "x")]
    spark.createDataFrame(rows[::-1] + odd, "vec_id long, embedding array<float>, label int, error string").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    codes, errors, checksum = _codes(vectors, 256, 4)
    by_label = {label: sum(e for e, other in zip(errors, labels) if other == label) for label in set(labels)}
    found = {tuple(r) for r in vector_codes.embedding_codes(spark, str(tmp_path)).collect()}
    assert found == {(k, codes[k], errors[k], by_label[labels[k]], checksum) for k in range(400)}


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes.embedding_codes(spark, str(tmp_path)).collect() == []
