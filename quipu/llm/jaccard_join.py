"""Near-duplicate documents by an exact Jaccard join over parity sketches.

A document's five-word shingles are hashed into the blocks of a sketch, where
hashes of one block are combined by XOR.  A shingle that only one of two
documents has changes one block at most, so the number of different blocks is
a lower bound of the symmetric difference.  Similar documents therefore agree
on some block, which finds the pairs; further parity sketches, a short one for
all sets and one of their own length for large ones, turn away most false
pairs, and the rest are compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quipu.llm import arrays
from quipu.llm.batches import small_batches
from quipu.operators.components import component_roots
from quipu.session import materialize

SHINGLE = 5
#: Bits of the short sketch, as 64-bit words.
SKETCH_WORDS = 16
#: Sets below this size use every shingle as a block of its own.
SMALL_SET = 256
#: Texts, and characters of a text, in the sample that tells frequent shingles.
SAMPLE_ROWS = 2000
SAMPLE_CHARS = 20_000
#: Rows up to which the ids of compared texts are broadcast.
BROADCAST_ROWS = 500_000
#: Rows up to which the sketches of nodes left to compare are broadcast.
BROADCAST_SKETCHES = 200_000
#: Signatures that a task gathers before it sends them.
SENT_SIGNATURES = 1 << 19
#: Rows, or pairs of texts, that are handed to Python at once.
BATCH_ROWS = 200
#: Shingles, and nodes, that a task compares with each other or as many others.
PART_SHINGLES, PART_NODES = 500_000, 2000
#: Comparisons with centres before the rest is compared in pairs.
STAR_ROUNDS = 2

_ONE = np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different shingles of each text, text after text, and the
    bounds of its set.  A shorter text has one shingle of all its words."""
    data = arrays.LOWER[data]
    start, end, words = arrays.runs(arrays.PRINTED[data], bounds)
    hashes, counts = arrays.span_hashes(arrays.prefix_sums(data), start, end), np.diff(words)
    at = np.flatnonzero(arrays.window_starts(words, SHINGLE))
    text, found = [arrays.owner(words)[at]], [arrays.windows(hashes, SHINGLE)[at]]
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        text.append(short)
        found.append(arrays.windows(hashes, size)[words[short]] if len(short) else np.zeros(0, np.uint64))
    text, found = np.concatenate(text), np.concatenate(found)
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found[1:] != found[:-1])
    return found[new], np.searchsorted(text[new], np.arange(len(bounds)))


def set_hashes(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(arrays.mix(sets), dtype=np.uint64)])
    return arrays.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def parity_sketches(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Bit k of a sketch is the parity of the shingles hashed to it."""
    bits = SKETCH_WORDS * 64
    place = arrays.owner(bounds) * bits + (sets % np.uint64(bits)).astype(np.int64)
    parity = np.bincount(place, minlength=(len(bounds) - 1) * bits).astype(np.uint8) & 1
    return np.packbits(parity).view(np.int64).reshape(-1, SKETCH_WORDS)


def differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Differing bits of each word; of signed words numpy would count the
    bits of the absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64))


def wide_sketches(sets: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Parity sketches with at least one bit for each shingle, null for sets
    that the short sketch can tell apart."""
    sizes = np.diff(bounds)
    large = sizes > SKETCH_WORDS * 64
    bits = np.where(large, 1 << np.frexp(np.maximum(sizes, 1) - 1)[1].astype(np.int64), 0)
    first, own = np.append(0, np.cumsum(bits)), arrays.owner(bounds)
    used = large[own]
    own = own[used]
    place = first[own] + (sets[used] % bits[own].astype(np.uint64)).astype(np.int64)
    parity = np.bincount(place, minlength=first[-1]).astype(np.uint8) & 1
    return pa.ListArray.from_arrays(pa.array((first // 64).astype(np.int32)), pa.array(np.packbits(parity).view(np.int64)),
                                    mask=pa.array(~large))


def fewest_differences(a: np.ndarray, b: np.ndarray) -> int:
    """A lower bound of the symmetric difference of two sets by their wide
    sketches: the longer one is folded to the length of the other."""
    size = min(len(a), len(b))
    a, b = (np.bitwise_xor.reduce(x.reshape(-1, size), axis=0) for x in (a, b))
    return int(differing_bits(a, b).sum())


def block_signatures(sets: np.ndarray, bounds: np.ndarray, frequent: arrays.HashIndex) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of sketch blocks, and the text of each, such that any two
    similar texts share one.

    Sizes fall into bands by powers of two; a set large enough to be the
    smaller of a pair in the next band has signatures there too.  Of two sets
    with a similarity of 3/4, a set of ``n`` shingles has at most ``(n + m) / 7``
    different blocks, where ``m`` is the largest possible size of the other.
    So one more than that suffice, if both take them in the same order:
    blocks of frequent shingles come last.
    """
    sizes = np.diff(bounds)
    band = np.frexp(np.maximum(sizes, 1))[1].astype(np.int64) - 1
    upper = np.flatnonzero(4 * sizes >= 3 << (band + 1))
    text = np.concatenate([np.flatnonzero(sizes), upper[sizes[upper] > 0]])
    band = np.concatenate([band[sizes > 0], band[upper[sizes[upper] > 0]] + 1])
    count = sizes[text]
    own = np.repeat(np.arange(len(text)), count)
    place = np.repeat(bounds[text] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
    shingle, rare = sets[place], np.ones(len(sets), bool)
    rare[frequent.find(sets)[0]] = False
    blocks = np.where(1 << band < SMALL_SET, 1 << 32, (4 << band) // 5).astype(np.uint64)[own]
    block = ((shingle >> np.uint64(32)) * blocks) >> np.uint64(32)
    order = np.lexsort((block, own))
    own, block, value, rare = own[order], block[order], arrays.mix(shingle + _ONE)[order], rare[place][order]
    first = np.ones(len(own), bool)
    first[1:] = (own[1:] != own[:-1]) | (block[1:] != block[:-1])
    first = np.flatnonzero(first)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    own, common = own[first], ~np.logical_or.reduceat(rare, first)
    signature = arrays.mix(np.bitwise_xor.reduceat(value, first) + arrays.mix(block[first] * np.uint64(64) + band[own].astype(np.uint64)))
    order = np.lexsort((signature, common, own))
    own, signature = own[order], signature[order]
    rank = np.arange(len(own)) - np.searchsorted(own, own)
    other = np.minimum(4 * count // 3, (2 << band) - 1)
    keep = rank <= ((count + other) // 7)[own]
    return signature[keep], text[own[keep]]


def _sets(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, and for texts with words: node (hash of the set),
    sketch, wide (sketch) and row_hash (of id and text)."""
    @F.arrow_udf("struct<n: long, node: long, sketch: array<long>, wide: array<long>>")
    def sketched(column: pa.Array) -> pa.Array:
        parts, wide = [], [pa.array([], pa.list_(pa.int64()))]
        for _, data, bounds in arrays.text_chunks(column):
            sets, own = shingle_sets(data, bounds)
            parts.append((np.diff(own), set_hashes(sets, own), parity_sketches(sets, own)))
            wide.append(wide_sketches(sets, own))
        n, node, sketch = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.int64),) * 3
        rows = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1, dtype=np.int32) * SKETCH_WORDS), pa.array(sketch.ravel()))
        return pa.StructArray.from_arrays([pa.array(n), pa.array(node), rows, pa.concat_arrays(wide)], ["n", "node", "sketch", "wide"])

    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_hash"), sketched(F.col("text")).alias("s"))
    some = F.col("s.n") > 0
    return rows.select("doc_id", F.col("s.n").alias("n_shingles"), F.when(some, F.col("s.node")).alias("node"),
                       F.when(some, F.col("s.sketch")).alias("sketch"), F.col("s.wide").alias("wide"), "row_hash")


def _frequent_shingles(docs: DataFrame, rows: int) -> np.ndarray:
    """Shingles that stand in several texts of a small sample; they only set
    the order of signatures and never the result.  Tasks count them, so the
    driver holds neither the texts nor the rare ones."""
    share = F.pmod(F.xxhash64("doc_id", "text"), F.lit(max(1, rows // SAMPLE_ROWS))) == 0
    sample = docs.where(share & (F.length("text") <= SAMPLE_CHARS)).select("text").limit(2 * SAMPLE_ROWS)

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, bounds in arrays.text_chunks(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_sets(data, bounds)[0].view(np.int64))], ["shingle"])

    found = sample.mapInArrow(shingles, "shingle long").groupBy("shingle").count().where("count >= 3").toArrow()
    return found.column("shingle").to_numpy().view(np.uint64)


def _shared_signatures(docs: DataFrame) -> DataFrame:
    """Rows (signature, node) of the signatures that different sets share.

    Tasks send signatures as packed arrays, a bucket of their range at a time,
    with the bits that its bucket doesn't tell.  The number of buckets grows
    with the table, and a group holds a few bytes for each signature in it.
    Copies of one set count once.
    """
    rows = docs.count()
    buckets = max(64, rows // 1000)
    frequent = docs.sparkSession.sparkContext.broadcast(arrays.HashIndex(_frequent_shingles(docs, rows)))

    def packed_cells(found: list[np.ndarray]) -> pa.RecordBatch:
        signature, node = np.concatenate(found, axis=1)
        order = np.argsort(signature)
        signature, node = signature[order], node[order]
        bucket = ((signature >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        used, first = np.unique(bucket, return_index=True)
        cuts = list(zip(first, np.append(first[1:], len(bucket))))
        rest = signature.astype(np.uint32)
        return pa.RecordBatch.from_arrays(
            [pa.array(used.astype(np.int64)), pa.array([rest[a:b].tobytes() for a, b in cuts], pa.binary()),
             pa.array([node[a:b].tobytes() for a, b in cuts], pa.binary())], ["bucket", "signatures", "nodes"])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for _, data, bounds in arrays.text_chunks(batch.column(0)):
                sets, own = shingle_sets(data, bounds)
                signature, text = block_signatures(sets, own, frequent.value)
                found.append(np.stack([signature, set_hashes(sets, own).view(np.uint64)[text]]))
                held += len(signature)
                if held >= SENT_SIGNATURES:
                    yield packed_cells(found)
                    found, held = [], 0
        if held:
            yield packed_cells(found)

    def collide(group: pa.Table) -> pa.Table:
        signature = np.frombuffer(b"".join(group.column("signatures").to_pylist()), np.uint32).astype(np.int64)
        signature += group.column("bucket")[0].as_py() << 32
        node = np.frombuffer(b"".join(group.column("nodes").to_pylist()), np.int64)
        order = np.lexsort((node, signature))
        signature, node = signature[order], node[order]
        new = np.ones(len(node), bool)
        new[1:] = (signature[1:] != signature[:-1]) | (node[1:] != node[:-1])
        signature, node = signature[new], node[new]
        same = signature[1:] == signature[:-1]
        shared = np.append(same, False) | np.append(False, same)
        return pa.table({"signature": signature[shared], "node": node[shared]})

    packed = docs.select("text").mapInArrow(emit, "bucket long, signatures binary, nodes binary")
    return packed.groupBy("bucket").applyInArrow(collide, "signature long, node long")


def _set_list(column: pa.Array) -> list[np.ndarray]:
    """The shingle set of each text."""
    out = []
    for _, data, bounds in arrays.text_chunks(column):
        found, cuts = shingle_sets(data, bounds)
        out += [found[i:j] for i, j in zip(cuts[:-1], cuts[1:])]
    return out


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both > 0 and 100 * both >= percent * (len(x) + len(y) - both)


def _bound(percent: int, n_a, n_b):
    """(100 + percent) times the largest symmetric difference of similar sets."""
    return (100 - percent) * (n_a + n_b)


def _stars(shared: DataFrame, roots: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs (a, b) of each node with one centre: of the nodes that share a
    signature with it, one of another component, preferring those with most
    links, then those whose signatures are shared most."""
    weight = (shared.join(shared.groupBy("signature").agg(F.count("*").alias("size")), "signature")
              .groupBy("node").agg(F.sum("size").alias("weight")))
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("degree"))
    rank = F.struct(F.coalesce("degree", F.lit(0)).alias("degree"), "weight", "node", "root")
    ranked = shared.join(weight.join(degree, "node", "left").join(roots, "node", "left")
                         .withColumn("root", F.coalesce("root", "node")).select("node", "root", rank.alias("rank")), "node")
    centre = ranked.groupBy("signature").agg(F.max("rank").alias("centre"))
    return (ranked.join(centre, "signature").where("root != centre.root")
            .groupBy("node").agg(F.max("centre")["node"].alias("b")).select(F.col("node").alias("a"), "b"))


class _Outlines:
    """Sizes and sketches of the sets in a group of rows."""

    def __init__(self, group: pa.Table, percent: int) -> None:
        self.percent, self.sizes = percent, group.column("n_shingles").to_numpy()
        self.sketches = group.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, SKETCH_WORDS)
        wide = group.column("wide").combine_chunks()
        self.words, self.bounds = wide.values.to_numpy(), wide.offsets.to_numpy()

    def _apart(self, a: int, b: int) -> int:
        x, y = (self.words[self.bounds[k]:self.bounds[k + 1]] for k in (a, b))
        return fewest_differences(x, y) if len(x) and len(y) else 0

    def near(self, a: int, b: np.ndarray) -> np.ndarray:
        """Those of the rows ``b`` that may be similar to row ``a``."""
        size, sizes = self.sizes[a], self.sizes[b]
        b = b[100 * np.minimum(size, sizes) >= self.percent * np.maximum(size, sizes)]
        if len(b):
            apart = differing_bits(self.sketches[b], self.sketches[a]).sum(1, dtype=np.int64)
            b = b[(100 + self.percent) * apart <= _bound(self.percent, size, self.sizes[b])]
        if len(b) and self.bounds[a] < self.bounds[a + 1]:
            b = b[[(100 + self.percent) * self._apart(a, k) <= _bound(self.percent, size, self.sizes[k]) for k in b]]
        return b


def _possible_links(shared: DataFrame, roots: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) over which any two nodes can be reached from each other that
    share a signature, lie in different components and may be similar by their
    sketches.  A bucket of signatures gives fewer pairs than it has nodes."""
    placed = materialize(shared.join(roots, "node", "left").select("signature", "node", F.coalesce("root", "node").alias("root")))
    open_ = placed.groupBy("signature").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    left = placed.join(open_.where("low < high").select("signature"), "signature")
    left = materialize(left)
    buckets = max(16, left.count() // 20_000)
    used = materialize(nodes.join(left.select("node").distinct(), "node").select("node", "n_shingles", "sketch", "wide"))
    # A node has many signatures: its sketch joins them after the shuffle if it can.
    left = left.withColumn("bucket", F.pmod("signature", F.lit(buckets))).repartition("bucket")
    left = left.join(F.broadcast(used) if used.count() <= BROADCAST_SKETCHES else used, "node")

    def connect(group: pa.Table) -> pa.Table:
        signature, node, root = (group.column(c).to_numpy() for c in ("signature", "node", "root"))
        outlines = _Outlines(group, percent)
        order = np.argsort(signature, kind="stable")
        cuts = np.append(np.unique(signature[order], return_index=True)[1], len(order))
        # Nodes that the pairs found so far connect have the same label.
        label, pairs = np.unique(node, return_inverse=True)[1], []
        for first, last in zip(cuts[:-1], cuts[1:]):
            own = order[first:last]
            roots_here, sizes = np.unique(root[own], return_counts=True)
            # Each pair has a node outside the largest component.
            for a in own[root[own] != roots_here[sizes.argmax()]]:
                b = outlines.near(a, own[(root[own] != root[a]) & (label[own] != label[a])])
                if len(b):
                    joined, one = np.unique(label[b], return_index=True)
                    pairs += [(node[a], node[k]) for k in b[one]]
                    label[np.isin(label, joined)] = label[a]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return left.groupBy("bucket").applyInArrow(connect, "a long, b long")


def _missing_links(possible: DataFrame, roots: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of similar nodes that connect all components with similar
    nodes among those that the possible links connect.

    Nodes that possible links connect are compared in one task, or, if they are
    many, a part of them with another part at a time.  Only pairs that connect
    something new leave the task.
    """
    bunches = materialize(component_roots(possible).withColumnRenamed("root", "bunch"))
    members = nodes.join(bunches, "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    parts = members.groupBy("bunch").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / PART_SHINGLES, F.count("*") / PART_NODES)).cast("int").alias("parts"))
    placed = members.join(parts, "bunch").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    cells = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "bunch", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
        "node", "root", "part", "n_shingles", "sketch", "wide")

    def link(group: pa.Table) -> pa.Table:
        node, label, part = (group.column(c).to_numpy().copy() for c in ("node", "root", "part"))
        outlines, sets, pairs = _Outlines(group, percent), _set_list(group.column("text").combine_chunks()), []
        two = part.min() < part.max()
        for a in range(len(node)):
            b = np.arange(a + 1, len(node))
            b = b[(label[b] != label[a]) & ((part[b] != part[a]) | (not two))]
            for k in outlines.near(a, b):
                if label[k] != label[a] and _alike(sets[a], sets[k], percent):
                    pairs.append((node[a], node[k]))
                    label[label == label[k]] = label[a]
        a, b = np.array(pairs, np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    cells = cells.join(_texts(bunches, nodes, docs), "node")
    return materialize(cells.groupBy("bunch", "low", "high").applyInArrow(link, "a long, b long"))


def _likely(pairs: DataFrame, nodes: DataFrame, tested: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b), a < b, not tested yet, whose sizes and sketches allow
    for their similarity."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().join(tested, ["a", "b"], "left_anti")
    info = nodes.select("node", "n_shingles", "sketch", "wide")
    known = pairs.join(info.toDF("a", "n_a", "sketch_a", "wide_a"), "a").join(info.toDF("b", "n_b", "sketch_b", "wide_b"), "b")
    apart = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, v: s + v)

    @F.arrow_udf("long")
    def wide_apart(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([fewest_differences(x.values.to_numpy(), y.values.to_numpy()) if x.is_valid and y.is_valid else 0
                         for x, y in zip(a, b)], pa.int64())

    most = _bound(percent, F.col("n_a"), F.col("n_b"))
    return materialize(known.where((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")) & (
        (100 + percent) * apart <= most) & ((100 + percent) * wide_apart("wide_a", "wide_b") <= most)).select("a", "b"))


def _texts(used: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """(node, text) of the nodes in ``used``, one text for each."""
    wanted = materialize(nodes.join(used.select("node"), "node").select("node", "row_hash"))
    texts = docs.select("text", F.xxhash64("doc_id", "text").alias("row_hash"))
    texts = texts.join(F.broadcast(wanted) if wanted.count() <= BROADCAST_ROWS else wanted, "row_hash")
    return materialize(texts.select("node", "text").dropDuplicates(["node"]))


def _verified(likely: DataFrame, nodes: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets are similar enough."""
    texts = _texts(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), nodes, docs)

    @F.arrow_udf("boolean")
    def similar(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array([_alike(x, y, percent) for x, y in zip(_set_list(a), _set_list(b))], pa.bool_())

    both = likely.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return materialize(both.where(similar(F.col("text_a"), F.col("text_b"))).select("a", "b"))


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that can be
    reached over pairs of documents with a Jaccard similarity of at least
    ``percent`` (75 or more) in a hundred.

    Letters A-Z are compared in lower case.  Documents without words, null
    texts included, link with nothing.  Equal sets count as one node however
    many documents have them; repeated rows each keep their row; other columns
    are not read.

    Nodes that share a signature are first compared with a centre among them,
    in rounds, as the links found show better centres.  Nodes that are in
    different components after that, and may be similar by their sketches, are
    compared within tasks, which pass on only the links that connect something
    new: the rows between steps grow with the texts, not with their pairs.
    """
    if percent < 75:
        raise ValueError("signatures are laid out for a similarity of 75 % or more")
    with small_batches(docs.sparkSession, BATCH_ROWS):
        return _grouped(docs.select("doc_id", "text"), percent)


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    sets = materialize(_sets(docs))
    shared = materialize(_shared_signatures(docs))
    some = F.struct("row_hash", "sketch", "wide", "n_shingles")
    nodes = materialize(sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least_id"), F.min(some).alias("s"))
                        .select("node", "least_id", "s.*"))
    links = docs.sparkSession.createDataFrame([], "a long, b long")
    roots = docs.sparkSession.createDataFrame([], "node long, root long")
    tested = links
    for _ in range(STAR_ROUNDS):
        likely = _likely(_stars(shared, roots, links), nodes, tested, percent)
        found = _verified(likely, nodes, docs, percent)
        if found.isEmpty():
            break
        tested, links = tested.union(likely), links.union(found)
        roots = materialize(component_roots(links))
    found = _missing_links(_possible_links(shared, roots, nodes, percent), roots, nodes, docs, percent)
    if not found.isEmpty():
        roots = materialize(component_roots(links.union(found)))

    rooted = nodes.select("node", "least_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    ids = rooted.join(least, "root").select("node", "component_id")
    return sets.join(ids, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, percent: int = 75) -> DataFrame:
    """The documents with the smallest id of their near-duplicate group, their
    columns unchanged.

    Rows that share an id stay or go together.  Documents without words or
    without an id belong to no group and stay.
    """
    groups = near_duplicate_groups(docs, percent).where("component_id != doc_id and n_shingles > 0").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(spark.read.parquet(f"{base}/documents.parquet"))
