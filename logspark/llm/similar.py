"""Near duplicates: documents whose sets of five-word shingles overlap by three quarters.

1. *Candidates.*  The 64-bit hashes of a set's shingles fall into 256 ranges.
   Four ranges make a key: the smallest shingle of each.  Two sets of which
   three quarters overlap agree in a range with that chance at least, and hence
   have none of 64 keys in common with a chance of 3 in 10^11 at most;
   unrelated ones hardly ever share a key.  Shingles that very many
   documents have, such as a common passage, are left out unless they make up
   a quarter of a document.  Documents tied by common keys form clusters.
   In very large ones only documents are tied that have a common key and
   short sketches that agree as those of near duplicates do.
2. *Count-vector R-tree.*  A cluster's sets become points: their shingles are
   hashed into groups, and the coordinates are the groups' counts.  Two sets
   overlap by no more than the sum of the smaller coordinates, and a set and a
   box of sets by no more than the same sum with the box's upper corner.  A
   search goes down only into boxes that can hold a link.
3. *Verification.*  Pairs that remain are compared set by set, unless other
   links connect them already.  So a group of near copies costs about one
   comparison per member, not one per pair.
"""

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import checkpoint_dir, settle
from logspark.llm.graph import connected
from logspark.llm.tokens import batches_by_size
from logspark.operators.joins import broadcast_if_small
from logspark.plans.staging import Stage

SHINGLE_WORDS = 5
MIN_PERCENT = 75
#: Groups into which a set's shingles are hashed: the dimensions of the R-tree.
GROUPS = 256
#: Children of a box.
FANOUT = 16
#: A shingle is frequent when one document in so many has it; hence there are at most so many times the mean set size.
FREQUENT_ONE_IN = 1000
#: Shingles that a block of sets holds; larger clusters are compared block by block.
BLOCK_SHINGLES = 500_000
#: Ranges of hash values, and how many of them make a key.
RANGES, RANGES_PER_KEY = 256, 4
#: Sets of up to so many shingles have a key for each of them as well.
SMALL_SET = 22
#: Bytes of a sketch: for each range of hash values one, taken from the smallest shingle in it.
SKETCH = 128
#: Sets with a common key whose sketches are compared with one another; more are taken for one cluster.
MOST_COMPARED = 20_000
#: Characters of text that are hashed at a time; the arrays of so many stay in a core's cache.
CHUNK_CHARS = 1 << 16

_MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(5)
_BYTES = _random.integers(0, 2**64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C13  # 3 modulo 8, so that swapped letters change a sum in all but its lowest bit
_FACTORS = _random.integers(0, 2**64, SHINGLE_WORDS, np.uint64) | np.uint64(1)
_IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(29))


_known_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of the base modulo 2^64, and of its inverse."""
    if count not in _known_powers:
        _known_powers.clear()
        powers = [np.multiply.accumulate(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)))
                  for base in (_BASE, pow(_BASE, -1, 2**64))]
        _known_powers[count] = powers[0], powers[1]
    return _known_powers[count]


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word of the bytes ``data``: where it starts, and a hash of it.

    The hash is the sum of the word's byte values times powers of a base, taken
    from running sums over ``data``.
    """
    inside = np.zeros(len(data) + 2, bool)
    np.take(_IN_WORD, data, out=inside[1:-1])
    borders = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = borders[::2], borders[1::2]
    powers, inverse = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[: len(data)], out=sums[1:])
    return starts, _mixed(_mixed((sums[ends] - sums[starts]) * inverse[starts]))


def shingle_sets(texts: list[str]) -> list[np.ndarray]:
    """Per text the sorted 64-bit hashes of its distinct shingles; A-Z count as a-z.

    A text of fewer than five words has one, the whole sequence; one without words has none.
    """
    encoded = [t.encode("utf-8", "replace").lower() for t in texts]
    starts, words = _word_hashes(np.frombuffer(b" ".join(encoded), np.uint8))
    ends = np.searchsorted(starts, np.cumsum([len(e) + 1 for e in encoded]))
    sums = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), np.uint64)
    for k in range(SHINGLE_WORDS):
        sums += words[k : k + len(sums)] * _FACTORS[k]
    shingles = _mixed(sums)
    found, start = [], 0
    for end in ends.tolist():
        if end - start >= SHINGLE_WORDS or end == start:
            own = np.sort(shingles[start : max(start, end - SHINGLE_WORDS + 1)])
            found.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
        else:
            short = words[start:end] * _FACTORS[: end - start]
            found.append(_mixed(short.sum(keepdims=True) + np.uint64(end - start)))
        start = end
    return found


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for texts in batches_by_size([t or "" for t in batch.column("text").to_pylist()], CHUNK_CHARS):
        yield from shingle_sets(texts)


def _signature(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63


def _signed(shingles: np.ndarray) -> np.ndarray:
    return shingles.view(np.int64)


def with_signatures(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, node)``: equal sets have the same ``node``, a 64-bit hash; null for an empty set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _signature(s) if len(s) else None) for s in _sets(batch)]
            sizes, nodes = zip(*found) if found else ((), ())
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes, pa.int64()),
                                   "node": pa.array(nodes, pa.int64())})

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, node bigint")


def frequent_shingles(docs: DataFrame, n_docs: int) -> np.ndarray:
    """Shingles that at least one document in ``FREQUENT_ONE_IN`` has.

    Batches leave out what is rare in them, half as frequent or less; so counts may be low by half,
    and half the limit is asked for.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = {s.tobytes(): s for s in _sets(batch) if len(s)}
            if distinct:
                shingles, counts = np.unique(np.concatenate(list(distinct.values())), return_counts=True)
                often = counts > max(1, batch.num_rows // (2 * FREQUENT_ONE_IN))
                yield pa.record_batch({"shingle": _signed(shingles[often]), "n": counts[often]})

    least = max(32, n_docs // (2 * FREQUENT_ONE_IN))
    counts = docs.select("text").mapInArrow(run, "shingle bigint, n bigint")
    rows = counts.groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("shingle").toArrow()
    return np.sort(rows.column("shingle").to_numpy().view(np.uint64))


def _keys(owner: np.ndarray, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of sorted sets that follow one another, and the owner of each.

    A key is a hash of the smallest shingles in a few ranges of values.
    """
    if not len(shingles):
        return owner, shingles
    ranges = owner * RANGES + (shingles >> np.uint64(64 - (RANGES - 1).bit_length())).astype(np.int64)
    first = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
    groups = ranges[first] // RANGES_PER_KEY
    begin = np.flatnonzero(np.append(True, groups[1:] != groups[:-1]))
    return owner[first[begin]], _mixed(np.add.reduceat(_mixed(shingles[first]), begin))


def cluster_keys(sets: list[np.ndarray], frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which near duplicates share at least one, with the number of the set that each belongs to.

    ``frequent`` shingles are left out; a set that consists of them by a
    quarter or more has the keys of the whole set besides.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    owner, shingles = np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.zeros(0, np.uint64)])
    common = np.zeros(len(shingles), bool)
    if len(frequent):
        # Most shingles already differ from all frequent ones in their first 20 bits.
        known = np.zeros(1 << 20, bool)
        known[frequent >> np.uint64(44)] = True
        maybe = np.flatnonzero(known[shingles >> np.uint64(44)])
        near = np.minimum(np.searchsorted(frequent, shingles[maybe]), len(frequent) - 1)
        common[maybe] = frequent[near] == shingles[maybe]
    mostly = 4 * np.bincount(owner, common, len(sets)) >= np.maximum(sizes, 1)
    small, mostly = (sizes <= SMALL_SET)[owner], mostly[owner]
    parts = [(owner[small], shingles[small]), _keys(owner[~common], shingles[~common]),
             _keys(owner[mostly], shingles[mostly])]
    return np.concatenate([o for o, _ in parts]), np.concatenate([k for _, k in parts])


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of bytes for each sorted set: one for the smallest shingle in each range of values, 0 where a range is empty."""
    owner, shingles = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate([*sets, np.zeros(0, np.uint64)])
    ranges = owner * SKETCH + (shingles >> np.uint64(64 - (SKETCH - 1).bit_length())).astype(np.int64)
    first = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1])[: len(ranges)])
    found = np.zeros(len(sets) * SKETCH, np.uint8)
    found[ranges[first]] = _mixed(shingles[first]) % np.uint64(255) + np.uint64(1)
    return found.reshape(len(sets), SKETCH)


def _least_agreement(ranges: int) -> int:
    """In how many of so many filled ranges near duplicates agree, but for a chance of 1 in 10^11."""
    share, chance, least = MIN_PERCENT / 100, 0.0, 0
    while (chance := chance + comb(ranges, least) * share**least * (1 - share) ** (ranges - least)) < 1e-11:
        least += 1
    return least


_LEAST = np.array([_least_agreement(n) for n in range(SKETCH + 1)])


def alike(many: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Which of ``many`` sketches may belong to near duplicates of the set that ``one`` belongs to."""
    agree = np.count_nonzero((many == one) & (many != 0), axis=1)
    return agree >= _LEAST[np.count_nonzero(many | one, axis=1)]


def alike_groups(rows: np.ndarray) -> np.ndarray:
    """For each sketch the number of the first one that it is connected with by sketches that are alike."""
    group, left = np.arange(len(rows)), np.arange(len(rows))
    while len(left):
        first, left = left[0], left[1:]
        reached = [first]
        while reached and len(left):
            near = alike(rows[left], rows[reached.pop()])
            group[left[near]] = first
            reached.extend(left[near])
            left = left[~near]
    return group


def _tied_by_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties ``(a, b)`` between nodes of the same key, from rows ``(key, node, sketch)`` in the order of their keys."""

    def ties(keys: np.ndarray, nodes: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        sizes = np.diff(np.append(starts, len(keys)))
        first = np.repeat(starts, sizes)
        tied = np.where(alike(rows, rows[first]), first, -1)
        # Whoever is not like the first of its key may still be like others.
        for start, size in zip(starts.tolist(), sizes.tolist()):
            if size > 2 and (tied[start : start + size] < 0).any():
                tied[start : start + size] = start + alike_groups(rows[start : start + size])
        a = np.flatnonzero((tied >= 0) & (tied != np.arange(len(tied))))
        return pa.record_batch({"a": nodes[a], "b": nodes[tied[a]]})

    keys, nodes, rows = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SKETCH), np.uint8)
    for batch in batches:
        if batch.num_rows:
            keys = np.append(keys, batch.column("key").to_numpy())
            nodes = np.append(nodes, batch.column("node").to_numpy())
            more = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint8)
            rows = np.concatenate([rows, more.reshape(-1, SKETCH)])
            # The last key may go on in the next batch.
            end = len(keys) - int(np.argmax(keys[::-1] != keys[-1])) if keys[0] != keys[-1] else 0
            yield ties(keys[:end], nodes[:end], rows[:end])
            keys, nodes, rows = keys[end:], nodes[end:], rows[end:]
    yield ties(keys, nodes, rows)


def tied_by_sketches(nodes: DataFrame) -> DataFrame:
    """``(a, b)``: ties between ``nodes`` ``(node, keys, sketch)`` that have a key in common and sketches that are alike."""
    keyed = nodes.select(F.explode("keys").alias("key"), "node")
    # Of keys with the same nodes one is enough.
    shared = settle(keyed.groupBy("key").agg(
        F.count("*").alias("n"), F.min("node").alias("least"), F.max("node").alias("most"),
        F.bit_xor(F.xxhash64("node")).alias("all")).where("least < most").groupBy("n", "least", "most", "all").agg(
        F.min("key").alias("key")).select("key", "n", "least"))
    compared = nodes.select(F.explode("keys").alias("key"), "node", "sketch").join(
        shared.where(F.col("n") <= MOST_COMPARED).select("key"), "key")
    close = compared.repartition("key").sortWithinPartitions("key").mapInArrow(_tied_by_sketch, "a bigint, b bigint")
    return close.unionByName(keyed.join(shared.where(F.col("n") > MOST_COMPARED), "key").select(
        F.col("node").alias("a"), F.col("least").alias("b")))


def clusters(docs: DataFrame, frequent: np.ndarray, sizes: DataFrame, largest: int = BLOCK_SHINGLES) -> DataFrame:
    """``(node, root)`` of all nodes that may have links; these are between equal roots.

    Nodes that share a key form a cluster.  Single keys that unrelated
    documents happen to share make chains, which grow faster than the table.
    So in clusters of more than ``largest`` shingles, by the ``sizes`` ``(node,
    n_shingles)``, the sketches of nodes with a common key must be alike too.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = {_signature(s): s for s in _sets(batch) if len(s)}
            sets = list(distinct.values())
            owner, keys = cluster_keys(sets, frequent)
            order = np.argsort(owner, kind="stable")
            ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(sets)))).astype(np.int32)
            yield pa.record_batch({
                "node": pa.array(distinct, pa.int64()),
                "keys": pa.ListArray.from_arrays(pa.array(ends), pa.array(_signed(keys[order]))),
                "sketch": pa.array([row.tobytes() for row in sketches(sets)], pa.binary())})

    with Stage(docs.sparkSession, "keys") as stage, Stage(docs.sparkSession, "large") as part:
        nodes = stage.put(docs.select("text").mapInArrow(run, "node bigint, keys array<bigint>, sketch binary"))
        rows = nodes.select(F.explode("keys").alias("key"), "node")
        shared = rows.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("top")).where("a < top").select("key", "a")
        tied = settle(connected(rows.join(settle(shared), "key").select("a", F.col("node").alias("b"))))
        large = settle(tied.join(sizes.groupBy("node").agg(F.first("n_shingles").alias("n")), "node").groupBy("root").agg(
            F.sum("n").alias("n")).where(F.col("n") > largest).select("root"))
        if large.isEmpty():
            return tied
        own = settle(tied.join(F.broadcast(large), "root", "left_semi").select("node"))
        close = tied_by_sketches(part.put(
            nodes.join(broadcast_if_small(own, 1_000_000), "node", "left_semi").dropDuplicates(["node"])))
        return settle(tied.join(F.broadcast(large), "root", "left_anti").unionByName(connected(close)))


class CountTree:
    """An R-tree over the count vectors of sets, packed bottom up from sets in the order of their sizes."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.order = np.argsort(self.sizes, kind="stable")
        counts = np.array([np.bincount((sets[i] & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS)
                           for i in self.order], np.uint16 if self.sizes.max() < 1 << 16 else np.int64)
        self.place = np.argsort(self.order)
        self.levels = [(counts, self.sizes[self.order], self.sizes[self.order])]
        while len(self.levels[-1][1]) > FANOUT:
            corners, least, most = self.levels[-1]
            starts = np.arange(0, len(least), FANOUT)
            self.levels.append((np.maximum.reduceat(corners, starts), np.minimum.reduceat(least, starts),
                                np.maximum.reduceat(most, starts)))
        # Eight groups counted as one bound the overlap too, and rule out most at an eighth of the cost.
        self.coarse = [c.reshape(len(c), -1, 8).sum(2, dtype=c.dtype) for c, _, _ in self.levels]

    def search(self, x: int, group: np.ndarray) -> np.ndarray:
        """The sets outside the group of set ``x`` that may overlap enough with it."""
        size, at = self.sizes[x], np.arange(len(self.levels[-1][1]))
        for level in range(len(self.levels) - 1, -1, -1):
            corners, least, most = self.levels[level]
            nearest = np.clip(size, least[at], most[at])
            at = at[enough(np.minimum(size, nearest), size, nearest)]  # if one set held the other
            if not level:
                at = at[group[self.order[at]] != group[x]]
            for vectors, points in ((self.coarse[level], self.coarse[0]), (corners, self.levels[0][0])):
                overlap = np.minimum(vectors[at], points[self.place[x]]).sum(1, dtype=np.int64)
                at = at[enough(overlap, size, least[at])]
            if level:
                below = (at[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                at = below[below < len(self.levels[level - 1][1])]
        return self.order[at]


def enough(overlap, size_a, size_b):
    """Whether sets of these sizes with this overlap are near duplicates."""
    return 100 * overlap >= MIN_PERCENT * (size_a + size_b - overlap)


def overlap_of(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements two sorted sets share."""
    if len(a) > len(b):
        a, b = b, a
    return int(np.count_nonzero(b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a))


def linked_groups(sets: list[np.ndarray]) -> np.ndarray:
    """For each set a number that it shares with those, and only those, which it is connected with by near duplicates."""
    tree = CountTree(sets)
    group = np.arange(len(sets))
    for x in tree.order:
        others = tree.search(x, group)
        while len(others := others[group[others] != group[x]]):
            y, others = others[0], others[1:]
            if enough(overlap_of(sets[x], sets[y]), len(sets[x]), len(sets[y])):
                group[group == group[y]] = group[x]
    return group


def _block_links(block: pa.Table) -> pa.Table:
    roots, nodes = block.column("root").to_numpy(), block.column("node").to_numpy()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in block.column("shingles")]
    first = nodes.copy()
    order = np.argsort(roots, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(roots[order])) + 1):
        _, group = np.unique(linked_groups([sets[i] for i in members]), return_inverse=True)
        least = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, nodes[members])
        first[members] = least[group]
    return pa.table({"a": nodes, "b": first}).filter(pa.array(nodes != first))


def verified_links(docs: DataFrame, members: DataFrame, clustered: DataFrame, broadcast_rows: int) -> DataFrame:
    """``(a, b)``: ties between nodes that connect all near duplicates, and nothing else."""
    # One document stands for each node.
    chosen = members.join(clustered, "node").groupBy("node", "root").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    sizes = chosen.groupBy("root").agg(F.sum("n").alias("total"))
    chosen = settle(chosen.join(sizes, "root").withColumn(
        "parts", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")))
    bins = int((chosen.agg(F.sum("n")).first()[0] or 0) // BLOCK_SHINGLES) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = pa.array([s.tobytes() for s in _sets(batch)], pa.binary())
            yield batch.drop_columns(["text"]).append_column("shingles", shingles)

    sets = docs.join(broadcast_if_small(chosen, broadcast_rows), "doc_id").select(
        "text", "node", "root", "parts").mapInArrow(run, "node bigint, root bigint, parts int, shingles binary")
    # Small clusters share a block.  A large one is dealt into parts, and each two parts meet in one block.
    part = F.pmod(F.xxhash64("node"), "parts")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = sets.withColumn("part", part).withColumn("other", other).select(
        "node", "root", "shingles",
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("root"), F.lit(bins))).otherwise(F.col("root")).alias("block"),
        F.when(F.col("parts") == 1, -1).otherwise(F.least("part", "other")).alias("i"),
        F.greatest("part", "other").alias("j"))
    return blocks.groupBy("block", "i", "j").applyInArrow(_block_links, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    broadcast_rows: int = 200_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached by links, the
    document's own included.  Two documents link when their sets of shingles
    overlap by at least 75 % of their union.  A null or blank text has no
    shingles and no links.  ``docs`` must give the same rows when read again;
    repeated rows come back repeated, and other columns are not used.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    members = settle(with_signatures(docs))
    filled = members.where("node IS NOT NULL")
    clustered = clusters(docs, frequent_shingles(docs, members.count()), filled.select("node", "n_shingles"))
    links = settle(verified_links(docs, filled, clustered, broadcast_rows))
    roots = settle(connected(links))
    placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    # Saved before the join, so that Spark can split the rows of a very large group.
    groups = settle(placed.where("root IS NOT NULL").groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return placed.join(groups, "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
