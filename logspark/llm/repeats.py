"""Long byte strings that occur more than once, anywhere in a corpus, found and removed.

Sorting every suffix of every text would be the plain way.  This one sorts a
hundredth of them and misses nothing.  Every string of 200 bytes has an
*anchor*: the place of its 64-byte piece with the smallest hash, the first of equal ones.  It
depends on the string alone, so equal strings have equal pieces at their
anchors.  Neighbouring strings mostly share an anchor.

1. Anchors whose piece occurs once in the corpus are dropped.
2. Anchors with the same bytes around them, all those of their strings, form a
   *context*.  A common passage has few contexts however often it occurs.
3. Contexts that occur twice repeat.  One that occurs once can share a string only
   with contexts that agree with it in 68 bytes before the piece or in 68 after it.
   Where there are none, no bytes have to be compared.
4. For each context left, the bytes after the anchor and, backwards, those before it
   are sorted: by multikey quicksort, eight bytes at a time, to a shallow
   depth, and groups that agree further by blind tries, which look at the bytes
   where strings part and nowhere else.
5. Sorted strings have known common prefixes.  A string of 200 bytes occurs
   twice when its context does, or when two contexts agree far enough in both
   directions.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspark.llm.common import settle
from logspark.operators.joins import broadcast_if_small
from logspark.plans.staging import Stage

LENGTH, PIECE = 200, 64
#: Half of what a string has besides its piece: so many bytes lie before the piece, or after it.
SIDE = (LENGTH - PIECE) // 2
#: Bytes up to which suffixes are sorted by multikey quicksort.
SHALLOW = 72
#: Strings that a text is cut into at a time, by their starts; shorter texts are taken together.
#: Finding their anchors takes about 10 MB.
CUT = 1 << 16
#: Texts whose contexts are cut out at a time.
STEP_TEXTS = 200
#: Contexts that one task sorts.
BLOCK_CONTEXTS = 40_000
#: Contexts whose places, or findings, travel to all executors; about 100 bytes each.
BROADCAST_CONTEXTS = 300_000
#: 64-bit words of the filters that go before large joins.  They have this size for any corpus.
FILTER_WORDS = 1 << 20

_random = np.random.default_rng(11)
_BYTES = _random.integers(0, 2**64, 256, np.uint64)
_ODD = np.uint64(0xD6E8FEB86659FD93)
_PLACE = np.uint64((1 << 20) - 1)


def _halves(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    return values[: max(0, len(values) - width)], values[width:]


def anchors(data: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of all 200-byte strings in ``data`` (under 2^20 bytes) that lie within one ``owner``.

    ``key`` is the hash of the piece at ``at``; the strings starting from ``first`` to ``last`` have that anchor.
    ``left`` and ``right`` are hashes of the piece with 68 bytes before and after it, or 0 where the strings have fewer.
    """
    hashes, width = _BYTES[data], 1
    while width < PIECE:
        a, b = _halves(hashes, width)
        hashes = (a * _ODD) ^ (b + (a >> np.uint64(29)))
        hashes = hashes * _ODD ^ (hashes >> np.uint64(32))
        width *= 2
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    wanted, width = LENGTH - PIECE + 1, 1
    while 2 * width <= wanted:
        least = np.minimum(*_halves(least, width))
        width *= 2
    least = np.minimum(*_halves(least, wanted - width))
    at = (least & _PLACE).astype(np.int64)
    inside = owner[: len(at)] == owner[len(owner) - len(at) :]
    first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (inside[1:] != inside[:-1])) & inside) if len(at) else at
    ends = np.flatnonzero(np.append((at[1:] != at[:-1]) | (inside[1:] != inside[:-1]), True) & inside) if len(at) else at
    at, last = at[first], len(hashes) - 1

    def side(one: np.ndarray, two: np.ndarray, odd: int, enough: np.ndarray) -> np.ndarray:
        # Two overlapping pieces cover the bytes; places outside the data belong to anchors without enough of them.
        mixed = (hashes[np.clip(one, 0, last)] * _ODD + hashes[np.clip(two, 0, last)] + np.uint64(odd)) * _ODD
        return np.where(enough, (mixed ^ (mixed >> np.uint64(31)) ^ hashes[at]) | np.uint64(1), np.uint64(0))

    return {"key": hashes[at], "at": at, "first": first, "last": ends,
            "left": side(at - SIDE, at - PIECE, 1, at - first >= SIDE),
            "right": side(at + PIECE, at + SIDE, 2, ends + LENGTH - at - PIECE >= SIDE)}


def _pieces(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts' bytes in parts: the bytes, the text each belongs to, and its place in that text."""
    parts, size = [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(1, len(text) - LENGTH + 1), CUT):
            part = text[start : start + CUT + LENGTH - 1]
            if size + len(part) > 2 * CUT:
                yield _joined(parts)
                parts, size = [], 0
            parts.append((i, start, part))
            size += len(part)
    if parts:
        yield _joined(parts)


def _joined(parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = [len(p) for _, _, p in parts]
    begins = np.cumsum(sizes) - sizes
    place = np.arange(sum(sizes)) + np.repeat([s for _, s, _ in parts] - begins, sizes)
    return np.frombuffer(b"".join(p for _, _, p in parts), np.uint8), np.repeat([i for i, _, _ in parts], sizes), place


def text_anchors(texts: Iterable[bytes]) -> Iterator[dict[str, np.ndarray]]:
    """The anchors of texts: as ``anchors``, with places counted in each text, ``text``: which one, and ``context``.

    ``context`` is a hash of all bytes of the anchor's strings and of the anchor's place in them.
    """
    for data, owner, place in _pieces(texts):
        # A text cut in two has its parts in one owner only if no other stands between: part borders are set apart.
        border = np.cumsum(np.append(0, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1] + 1)))
        found = anchors(data, border)
        raw = data.tobytes()
        context = np.array([xxhash.xxh3_64_intdigest(raw[first : last + LENGTH], at - first) for at, first, last in zip(
            *(found[k].tolist() for k in ("at", "first", "last")))], np.uint64)
        yield {"text": owner[found["at"]], "context": context.view(np.int64)} | {
            k: found[k].view(np.int64) for k in ("key", "left", "right")} | {
            k: place[found[k]] for k in ("at", "first", "last")}


def common_length(a: bytes, b: bytes, start: int = 0) -> int:
    """The length of the longest common prefix, known to be ``start`` at least."""
    low, high = start, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def blind_trie_order(strings: list[bytes], known: int) -> tuple[list[int], list[int]]:
    """Sort distinct strings that share their first ``known`` bytes.

    Returns their order and the common prefix of each with the one before it.
    An inner node is ``[depth, {byte: child}, any string below]``; a string's end counts as byte -1.
    """
    byte = lambda s, d: s[d] if d < len(s) else -1
    root: list | int = 0
    for i in range(1, len(strings)):
        s, node = strings[i], root
        while isinstance(node, list):  # blindly: only branching bytes are compared
            node = node[1].get(byte(s, node[0]), node[2])
        near = strings[node]
        depth = common_length(s, near, known)
        above, node = None, root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][byte(s, node[0])]
        if isinstance(node, list) and node[0] == depth:
            node[1][byte(s, depth)] = i
            continue
        branch = [depth, {byte(near, depth): node, byte(s, depth): i}, i]
        if above is None:
            root = branch
        else:
            above[1][byte(s, above[0])] = branch
    order, common, stack = [], [], [(root, known)]
    while stack:
        node, shared = stack.pop()
        if isinstance(node, int):
            order.append(node)
            common.append(shared)
        else:
            children = [node[1][b] for b in sorted(node[1])]
            stack += [(c, node[0]) for c in reversed(children[1:])] + [(children[0], shared)]
    return order, common


def sorted_suffixes(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of the strings, and the common prefix of each with the one before it in that order."""
    count = len(strings)
    sizes = np.array([len(s) for s in strings])
    words = np.frombuffer(b"".join(s[:SHALLOW].ljust(SHALLOW, b"\0") for s in strings), ">u8").reshape(count, -1).astype(
        np.uint64)
    order, border = np.arange(count), np.zeros(count, bool)
    border[0] = True
    common = np.zeros(count, np.int64)
    for k in range(words.shape[1]):
        group = np.cumsum(border)
        tied = np.flatnonzero(~border | np.append(~border[1:], False))
        if not len(tied):
            break
        order[tied] = order[tied][np.lexsort((words[order[tied], k], group[tied]))]
        own = words[order, k]
        differ = own[1:] ^ own[:-1]
        new = np.append(False, differ != 0) & ~border
        leading = np.append(0, np.sum([differ < np.uint64(1 << (8 * b)) for b in range(1, 8)], axis=0))
        common[new] = 8 * k + leading[new]
        border |= new
    starts = np.flatnonzero(border)
    for start, end in zip(starts, np.append(starts[1:], count)):
        if end - start > 1:
            same: dict[bytes, list[int]] = {}
            for i in order[start:end].tolist():
                same.setdefault(strings[i], []).append(i)
            distinct = list(same)
            known = min(SHALLOW, min(map(len, distinct)))
            ranks, shared = blind_trie_order(distinct, known)
            place = start
            for rank, depth in zip(ranks, shared):
                for k, i in enumerate(same[distinct[rank]]):
                    if place > start:
                        common[place] = len(distinct[rank]) if k else depth
                    order[place] = i
                    place += 1
    common[1:] = np.minimum(common[1:], np.minimum(sizes[order[1:]], sizes[order[:-1]]))
    return order, common


def repeated_offsets(before: list[bytes], after: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For anchors with the bytes before (backwards) and after them: the least and greatest number of bytes before the
    anchor with which a string of 200 bytes starts that another anchor has as well; -1 without any."""
    forward, right = sorted_suffixes(after)
    backward, left = sorted_suffixes(before)
    most = np.array([len(b) for b in before])
    fewest = LENGTH - np.array([len(a) for a in after])
    low, high = np.full(len(after), -1), np.full(len(after), -1)
    ends, begins = np.zeros(len(after), np.int64), np.zeros(len(after), np.int64)
    for offset in range(max(0, fewest.min()), most.max() + 1):
        ends[forward] = np.cumsum(right < LENGTH - offset)
        begins[backward] = np.cumsum(left < offset)
        here = np.flatnonzero((fewest <= offset) & (offset <= most))
        pairs = ends[here] * (len(after) + 1) + begins[here]
        order = np.argsort(pairs, kind="stable")
        equal = np.diff(pairs[order]) == 0
        twice = here[order[np.append(equal, False) | np.append(False, equal)]]
        low[twice[low[twice] < 0]] = offset
        high[twice] = offset
    return low, high


def _found_in_block(block: pa.Table) -> pa.Table:
    data = block.column("bytes").to_pylist()
    split = block.column("split").to_numpy()
    low, high = repeated_offsets([b[:s][::-1] for b, s in zip(data, split)], [b[s:] for b, s in zip(data, split)])
    again = block.column("n").to_numpy() > 1
    low = np.where(again, split - np.array([len(b) for b in data]) + LENGTH, low)
    high = np.where(again, split, high)
    return block.select(["key", "context"]).append_column("low", pa.array(low)).append_column(
        "high", pa.array(high)).filter(pa.array(low >= 0))


def _likely(rows: DataFrame, wanted: DataFrame, name: str) -> DataFrame:
    """The rows whose hash ``name`` is in ``wanted``, and a few others.

    The wanted hashes set bits in a filter of fixed size, so ``rows`` need not be shuffled to be told apart.
    """
    word, bit = F.shiftrightunsigned(name, 6).bitwiseAND(F.lit(FILTER_WORDS - 1)), F.col(name).bitwiseAND(F.lit(63)).cast("int")
    mark = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = settle(wanted.groupBy(word.alias("word")).agg(F.bit_or(mark).alias("marks")))
    return rows.withColumn("word", word).join(F.broadcast(marks), "word").where(
        F.col("marks").bitwiseAND(mark) != 0).drop("word", "marks")


def _with_company(contexts: DataFrame) -> DataFrame:
    """``contexts`` with ``company``: whether others have the same bytes before or after the piece.

    Contexts that occur twice repeat anyway, so they matter only to one that occurs once.
    """
    side = F.explode(F.array("left", "right")).alias("side")
    met = settle(contexts.select("n", side).where("side <> 0").groupBy("side").agg(
        F.count("*").alias("contexts"), F.min("n").alias("fewest")).where("contexts > 1 AND fewest = 1").select("side"))
    met = broadcast_if_small(met, BROADCAST_CONTEXTS)
    for name in ("left", "right"):
        contexts = contexts.join(met.select(F.col("side").alias(name), F.lit(True).alias(f"{name}_met")), name, "left")
    return contexts.select("key", "context", "n", "place", F.coalesce("left_met", "right_met", F.lit(False)).alias("company"))


def _encoded(batch: pa.RecordBatch) -> Iterator[bytes]:
    """The batch's texts in UTF-8, one after another."""
    return (t.as_py() for t in batch.column("text").cast(pa.binary()))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``(text_key, spans)`` for rows ``(text_key, text)``: the maximal runs of bytes in strings that occur again."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("text_key").to_numpy()
            for found in text_anchors(_encoded(batch)):
                yield pa.record_batch({"text_key": keys[found["text"]]} | {
                    k: found[k] for k in ("key", "context", "left", "right", "at", "first", "last")})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, STEP_TEXTS):
                step = batch.slice(start, STEP_TEXTS)
                yield pa.RecordBatch.from_pylist(
                    [p | {"split": p["at"] - p["first"], "bytes": data[p["first"] : p["last"] + LENGTH]}
                     for data, places in zip(_encoded(step), step.column("places")) for p in places.as_py()],
                    pa.schema([("key", pa.int64()), ("context", pa.int64()), ("n", pa.int64()), ("split", pa.int64()),
                               ("bytes", pa.binary())]))

    with Stage(texts.sparkSession, "anchors") as stage:
        every = stage.put(texts.mapInArrow(
            find, "text_key bigint, key bigint, context bigint, left bigint, right bigint, at bigint, first bigint, last bigint"))
        shared = settle(_likely(every, every.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))
    # One place stands for each context.  Its offsets are under 256, so they travel in one number with it.
    spot = F.col("at") * 65536 + (F.col("at") - F.col("first")) * 256 + F.col("at") - F.col("last")
    before, after = F.expr("place.spot div 256 % 256"), F.expr("place.spot % 256")
    at = F.expr("place.spot div 65536")
    contexts = settle(_with_company(settle(shared.groupBy("key", "context").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", spot.alias("spot"))).alias("place"),
        F.min("left").alias("left"), F.min("right").alias("right")))).where("company OR n > 1"))
    alone = contexts.where("NOT company").select("key", "context", after.alias("low"), before.alias("high"))
    unclear = contexts.where("company")
    count = unclear.count()
    places = unclear.select("place.text_key", F.struct("key", "context", "n", at.alias("at"), (at - before).alias("first"), (at - after).alias(
        "last")).alias("place")).groupBy("text_key").agg(F.collect_list("place").alias("places"))
    if count <= BROADCAST_CONTEXTS:
        places = F.broadcast(places)
    else:
        texts = _likely(texts, unclear.select("place.text_key"), "text_key")
    compared = texts.join(places, "text_key").select("text", "places").mapInArrow(
        cut, "key bigint, context bigint, n bigint, split bigint, bytes binary").groupBy(
        F.pmod("key", F.lit(count // BLOCK_CONTEXTS + 1)).alias("block")).applyInArrow(
        _found_in_block, "key bigint, context bigint, low bigint, high bigint")
    found = broadcast_if_small(settle(compared.unionByName(alone)), BROADCAST_CONTEXTS)
    # A span travels as one number as well, with others of its text: texts are shorter than 2^31 bytes, and spans than 512.
    packed = (F.col("at") - F.col("high")) * 512 + F.col("high") - F.col("low") + LENGTH
    spans = shared.select("text_key", "key", "context", "at").join(found, ["key", "context"]).groupBy("text_key").agg(
        F.collect_list(packed).alias("spans")).select("text_key", F.explode("spans").alias("span"))
    start = F.shiftright("span", 9)
    return _merged(spans.select("text_key", start.alias("start"), (start + F.col("span").bitwiseAND(F.lit(511))).alias("end")))


def _merged(spans: DataFrame) -> DataFrame:
    """``(text_key, spans)`` for rows ``(text_key, start, end)``: those that overlap or touch are joined."""
    order = Window.partitionBy("text_key").orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") > F.col("before"), 1).otherwise(0)
    runs = spans.withColumn("before", before).withColumn(
        "run", F.sum(apart).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return runs.groupBy("text_key", "run").agg(F.min("start").alias("start"), F.max("end").alias("end")).groupBy(
        "text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _without(data: Column, spans: Column) -> Column:
    """The bytes outside of sorted spans.  They are joined as hexadecimal digits, as Spark joins arrays of text only."""
    zero, size = F.lit(0).cast("long"), F.octet_length(data).cast("long")
    starts, ends = F.concat(F.array(zero), spans.end), F.concat(spans.start, F.array(size))
    # As a lambda's argument the bytes are read once, not for each span.
    rest = F.transform(F.array(data), lambda d: F.unhex(F.array_join(F.zip_with(starts, ends, lambda a, b: F.hex(
        F.substring(d, (a + 1).cast("int"), (b - a).cast("int")))), "")))
    return F.when(F.size(spans) == 0, data).otherwise(rest[0])


def remove_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", broadcast_rows: int = 100_000) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``spans`` and ``kept``.

    ``spans`` are the maximal runs ``(start, end)`` of UTF-8 bytes that lie in a
    string of 200 bytes which also starts somewhere else, in the same text or
    another; ``kept`` has the other bytes.  All are judged on the input texts.
    Null counts as empty; a text of under 200 bytes keeps everything.  Repeated
    rows are copies of each other.  Other columns of ``docs`` are not used.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("text_key"))
    long = rows.where(F.octet_length("text") >= LENGTH)
    copied = settle(long.groupBy("text_key").agg(F.count("*").alias("n"), F.min("doc_id").alias("one")).where("n > 1"))
    # Of equal texts one looks for its strings elsewhere; all are removed as a whole.
    few = broadcast_if_small(copied, broadcast_rows)
    single = long.join(few, "text_key", "left").where("n IS NULL OR doc_id <=> one").select("text_key", "text")
    spans = settle(repeated_spans(single))
    size = F.octet_length("text").cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), size.alias("end")))
    marked = rows.join(broadcast_if_small(spans, broadcast_rows), "text_key", "left").join(few, "text_key", "left")
    marked = marked.select("doc_id", "text", size.alias("n_bytes"), F.when(F.col("n") > 1, whole).otherwise(
        F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>"))).alias("spans"))
    return marked.select("doc_id", "n_bytes", "spans", _without(F.col("text").cast("binary"), F.col("spans")).alias("kept"))
