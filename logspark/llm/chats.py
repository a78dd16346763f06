"""Repair of conversations whose turns are missing, repeated, blank, cut off or in the wrong role.

A repaired conversation is empty, or holds user and assistant turns in
alternation, user first and assistant last, after at most one system turn.
The cheapest edits that lead there are found as a lightest derivation: an item
states that some turns were repaired and which role stood last, an edit derives
further items from it, and an agenda settles the items in the order of their
cost and edits (Knuth's generalisation of Dijkstra's search).

Turns are sorted over the whole table and cut into stretches of bounded size.
Nearly all conversations are one stretch.  For a longer one, each stretch is
solved for every role that may stand before it, in parallel; then the same
search runs over stretches instead of turns.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import checkpoint_dir

#: What a stretch may hold.
STRETCH_TURNS, STRETCH_CHARS = 500, 4_000_000
REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
#: The role that stood last: none, or the initial of system, user or assistant.
BEFORE = "-sua"
#: The roles that may follow, and those a conversation may end with.
NEXT = {"-": "su", "s": "u", "u": "a", "a": "u"}
END = "-a"
#: Initials of roles of which one may directly follow the other.
LEGAL = ("su", "ua", "au")
ROLES = {"s": "system", "u": "user", "a": "assistant"}
_SPACE = " \t\n\v\f\r"
_REMEMBERED = 100_000
_TABLE = "array<struct<start:string,stop:string,cost:bigint,audit:string>>"


def lightest(start: tuple, derive: Callable[[tuple], Iterable[tuple[tuple, int, str]]]) -> dict[tuple, tuple[int, str]]:
    """The cheapest cost of every item that ``start`` leads to, with the edits taken, of equally cheap ones the ASCII-least.

    Adding an edit never makes a derivation lighter, nor changes which of two
    derivations of an item is: where both cost the same, neither list of edits
    starts with the other, as that would leave insertions, which have a price.
    So an item is final when it leaves the agenda.
    """
    final: dict[tuple, tuple[int, str]] = {}
    agenda = [(0, "", start)]
    while agenda:
        cost, audit, item = heappop(agenda)
        if item in final:
            continue
        final[item] = cost, audit
        for other, price, edits in derive(item):
            if other not in final:
                heappush(agenda, (cost + price, audit + edits, other))
    return final


def _edits(turns: str) -> Callable[[tuple], Iterator[tuple[tuple, int, str]]]:
    """The edits that may follow in a stretch; its items are ``(turns done, role before)``.

    ``turns`` has a letter per turn: its role's initial, ``x`` for another role,
    in upper case if the text is cut off; ``b`` and ``d`` for turns that have to go.
    """
    def derive(item: tuple) -> Iterator[tuple[tuple, int, str]]:
        done, before = item
        for role in NEXT[before]:
            if role != "s":
                yield (done, role), INSERT, "I"
        if done == len(turns):
            return
        turn = turns[done]
        yield (done + 1, before), DELETE, "D"
        if turn not in "bd":
            price = CUT_OFF * turn.isupper()
            for role in NEXT[before]:
                if role == turn.lower():
                    yield (done + 1, role), price, "K"
                elif role != "s":
                    yield (done + 1, role), price + REROLE, "R"
    return derive


def _solved(turns: str, starts: str) -> list[dict]:
    """The lightest edits of a stretch from each role that may stand before it to each that may stand last."""
    return [{"start": start, "stop": stop, "cost": cost, "audit": audit}
            for start in starts for (done, stop), (cost, audit) in lightest((0, start), _edits(turns)).items()
            if done == len(turns)]


def _chain(tables: list[list[dict]]) -> list[tuple[str, int, str]]:
    """For each stretch of a conversation the role before it, the cost and the edits of the lightest repair of the whole."""
    def derive(item: tuple) -> Iterator[tuple[tuple, int, str]]:
        done, before = item
        if done < len(tables):
            yield from (((done + 1, e["stop"]), e["cost"], e["audit"]) for e in tables[done] if e["start"] == before)

    final = lightest((0, "-"), derive)
    role = min((role for role in END if (len(tables), role) in final), key=lambda role: final[len(tables), role])
    found = []
    for k in range(len(tables), 0, -1):
        # The step whose edits end the lightest derivation.
        cost, audit = final[k, role]
        step = next(e for e in tables[k - 1] if e["stop"] == role and (k - 1, e["start"]) in final and (
            final[k - 1, e["start"]][0] + e["cost"], final[k - 1, e["start"]][1] + e["audit"]) == (cost, audit))
        found.append((step["start"], step["cost"], step["audit"]))
        role = step["start"]
    return found[::-1]


class _Stretch:
    """Turns of one conversation, in order."""

    def __init__(self, conv_id):
        self.conv_id, self.size, self.rows = conv_id, 0, []

    def row(self, split: bool) -> dict:
        seen: set[bytes] = set()
        letters = []
        for turn, role, text, ending, digest in self.rows:
            letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
            letters.append("b" if not ending else "d" if digest in seen else letter if ending in ".!?" else letter.upper())
            seen.add(digest)
        roles, numbers = [r[1] for r in self.rows], [r[0] for r in self.rows if r[0] is not None]
        return {"conv_id": self.conv_id, "split": split, "turns": "".join(letters), "roles": roles,
                "texts": [r[2] for r in self.rows], "digests": [r[4] for r in self.rows] if split else None,
                "illegal": sum(a[:1] + b[:1] not in LEGAL for a, b in zip(roles, roles[1:])),
                "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None),
                "n_turns": len(set(numbers))}


def _stretches(schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gather sorted turns; ``split`` marks stretches whose conversation may go on in another one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, split, ready, size = None, True, [], 0
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "ending", "digest")]
            for conv_id, *turn in zip(*columns):
                if now is None:
                    now = _Stretch(conv_id)
                elif now.conv_id != conv_id:
                    ready.append(now.row(split))
                    size += now.size
                    now, split = _Stretch(conv_id), False
                elif len(now.rows) >= STRETCH_TURNS or now.size >= STRETCH_CHARS:
                    split = True
                    ready.append(now.row(split))
                    size += now.size
                    now = _Stretch(conv_id)
                if size >= STRETCH_CHARS or len(ready) >= STRETCH_TURNS:
                    yield pa.RecordBatch.from_pylist(ready, schema)
                    ready, size = [], 0
                now.rows.append(turn)
                now.size += len(turn[2])
        if now is not None:
            ready.append(now.row(True))
        yield pa.RecordBatch.from_pylist(ready, schema)
    return run


def _repair_whole(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    known: dict[str, dict] = {}
    for batch in batches:
        found = []
        for turns in batch.to_pylist():
            if turns not in known:
                if len(known) >= _REMEMBERED:
                    known.clear()
                [(_, cost, audit)] = _chain([_solved(turns, "-")])
                known[turns] = {"start": "-", "cost": cost, "audit": audit}
            found.append(known[turns])
        yield pa.array(found, pa.struct([("start", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))


def _solve_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark turns seen in earlier stretches, and solve each stretch from every role."""
    kind = pa.list_(pa.struct([("start", pa.string()), ("stop", pa.string()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        marked = []
        for turns, new in zip(batch.column("turns").to_pylist(), batch.column("new").to_pylist()):
            new = set(new or ())
            marked.append("".join(t if t == "b" or k in new else "d" for k, t in enumerate(turns)))
        batch = batch.select(["conv_id", "part"])
        yield batch.append_column("turns", pa.array(marked, pa.string())).append_column(
            "solved", pa.array([_solved(t, BEFORE) for t in marked], kind))


def _link_stretches(group: pa.Table) -> pa.Table:
    group = group.sort_by("part")
    starts, costs, audits = zip(*_chain(group.column("solved").to_pylist()))
    return group.select(["part", "turns"]).append_column("start", pa.array(starts)).append_column(
        "cost", pa.array(costs, pa.int64())).append_column("audit", pa.array(audits))


def _results(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """For each turn that is left, its place among the given ones, null if inserted, and its new role, null if kept."""
    for turns, starts, audits in batches:
        found = []
        for letters, before, audit in zip(turns.to_pylist(), starts.to_pylist(), audits.to_pylist()):
            left, at = [], 0
            for edit in audit:
                if edit != "D":
                    # Only a kept turn can be a system turn.
                    before = letters[at].lower() if edit == "K" else NEXT[before][-1]
                    left.append({"at": None if edit == "I" else at, "role": None if edit == "K" else ROLES[before]})
                at += edit != "I"
            found.append(left)
        yield pa.array(found, pa.list_(pa.struct([("at", pa.int32()), ("role", pa.string())])))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired stretches of all conversations of a table ``conv_id``, ``turn``, ``role``, ``text``.

    Turns stand in the order of ``turn``, null first; equal ones in that of
    role and of a digest of the text.  Null roles and texts count as empty.
    Rows with a null ``conv_id`` make one conversation.  Other columns are not
    used; an empty table gives an empty one.

    Blank turns, and turns whose role and text the conversation had before, are
    deleted.  Deleting costs 4, inserting an empty turn or changing a role to
    user or assistant 3, and leaving a text that does not end in ``.``, ``!`` or
    ``?`` another 3.

    Returns ``conv_id``, ``part`` (stretches of a conversation in ascending
    order), ``split`` (false if the conversation is this stretch alone),
    ``turns`` (a letter per given turn: ``b`` blank, ``d`` repeated, upper case
    cut off), ``roles`` as given, ``illegal``, ``first_turn``, ``last_turn``,
    ``n_turns``, ``cost``, ``audit`` (edits in order: Delete, Insert, Keep,
    Rerole) and ``messages``, the repaired turns as ``(role, text)``.
    """
    spark = turns.sparkSession
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"),
        F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1)).alias("ending"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"),
        # Deals equal rows of a conversation to several tasks.
        F.monotonically_increasing_id().alias("salt"))
    order = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role"), F.asc("digest"), F.asc("salt")]
    kind = turns.schema["conv_id"].dataType
    packed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("salt")
    schema = (f"conv_id {kind.simpleString()}, split boolean, turns string, roles array<string>, texts array<string>, "
              "digests array<binary>, illegal bigint, first_turn bigint, last_turn bigint, n_turns bigint")
    arrow = spark.createDataFrame([], schema).toArrow().schema
    path = f"{checkpoint_dir(spark).rstrip('/')}/chats-{uuid.uuid4().hex}"
    packed.mapInArrow(_stretches(arrow), schema).withColumn("part", F.monotonically_increasing_id()).write.parquet(path)
    saved = spark.read.schema(f"{schema}, part bigint").parquet(path)

    repair = F.arrow_udf(_repair_whole, "start string, cost bigint, audit string")
    results = F.arrow_udf(_results, "array<struct<at:int,role:string>>")
    whole = saved.where("NOT split").drop("digests").withColumn("found", repair("turns")).select(
        "*", "found.*").drop("found")
    split = saved.where("split")
    first = split.select("conv_id", "part", F.posexplode("digests").alias("at", "digest")).groupBy(
        "conv_id", "digest").agg(F.min(F.struct("part", "at")).alias("first"))
    new = first.groupBy("first.part").agg(F.collect_list("first.at").alias("new"))
    solved = split.select("conv_id", "part", "turns").join(new, "part", "left").mapInArrow(
        _solve_stretches, f"conv_id {kind.simpleString()}, part bigint, turns string, solved {_TABLE}")
    linked = solved.groupBy("conv_id").applyInArrow(
        _link_stretches, "part bigint, turns string, start string, cost bigint, audit string")
    split = split.drop("turns", "digests").join(linked, "part")
    edited = whole.unionByName(split).withColumn("left", results("turns", "start", "audit"))
    message = lambda m: F.struct(F.coalesce(m.role, F.get("roles", m.at)).alias("role"),
                                 F.coalesce(F.get("texts", m.at), F.lit("")).alias("text"))
    return edited.withColumn("messages", F.transform("left", message)).drop("left", "texts", "start")
