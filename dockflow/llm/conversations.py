"""Cheapest repair of damaged conversations.

A sound conversation is an optional system turn, then pairs of a user's and an
assistant's turn. Four edits lead there: Keep a turn, Rerole it to user or
assistant, Delete it, or Insert an empty one. Blank turns and repeated ones must
go; a truncated one may stay at a price.

The repair is the lightest derivation of a weighted hypergraph, found by Knuth's
agenda. An item says that the first turns up to some place are repaired and leave
the conversation in some state; a deduction adds one edit. Items are popped by
(cost, audit), the audit being the initials of the edits so far. Both only grow
along a derivation, so an item is final when it is popped, and the first goal item
to be popped is the repair: the cheapest, and of equally cheap ones that with the
least audit.

Conversations of any length are repaired on many tasks. The turns are put in order
across the cluster and cut into segments. The agenda first derives the best way
through each segment from every state to every state, then the best way through the
segments of a conversation. Only those derivations, a few characters for each turn,
meet in one task; texts are joined with the edits afterwards.

Defined results: a null role or text reads as one blank; turns are in the order of
``turn`` (nulls first), then role and text; a null ``conv_id`` is a conversation of
its own. A role counts by its first character, so one that is neither system, user
nor assistant can't be kept. An empty table has no repairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.tables import stored

#: The states after a turn, by the first character of its role. 0 is the start.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
#: States in which a conversation may end: without turns, or after an assistant's.
SOUND_ENDS = (0, 3)
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
ROLES = {"u": "user", "a": "assistant"}
#: Neighbouring roles that follow each other.
FOLLOWING = ("su", "ua", "au")
#: Turns of a segment, at most.
SEGMENT_TURNS = 256
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: An edge of the hypergraph: cost, edits' initials, segments or turns passed, next state.
Move = tuple[int, str, int, int]


def lightest(length: int, starts: tuple, moves: Callable[[int, int], list[Move]], done: Callable[[dict], bool]) -> dict:
    """Costs and audits of the lightest derivations over ``length`` places, by first and
    last state, until ``done`` says that those found are enough or all are found."""
    agenda = [(0, "", 0, state, state) for state in starts]
    heapify(agenda)
    final, found = set(), {}
    while agenda and not done(found):
        cost, audit, at, state, start = heappop(agenda)
        if (at, state, start) in final:
            continue
        final.add((at, state, start))
        if at == length:
            found[start, state] = cost, audit
        for more, edits, step, to in moves(at, state):
            if (at + step, to, start) not in final:
                heappush(agenda, (cost + more, audit + edits, at + step, to, start))
    return found


def turn_moves(marks: str) -> Callable[[int, int], list[Move]]:
    """The edits that each state allows at each turn. A turn has two marks: its role's
    first character and its fault (b blank, d duplicate, t truncated or a blank)."""

    def moves(at: int, state: int) -> list[Move]:
        out = [(INSERT, "I", 0, NEXT[state][role]) for role in ROLES if role in NEXT[state]]
        if at * 2 == len(marks):
            return out
        role, fault = marks[2 * at:2 * at + 2]
        out.append((DELETE, "D", 1, state))
        if fault not in "bd":
            price = KEEP_TRUNCATED if fault == "t" else 0
            out += [(REROLE + price, "R", 1, NEXT[state][to]) for to in ROLES if to in NEXT[state]]
            if role in NEXT[state]:
                out.append((price, "K", 1, NEXT[state][role]))
        return out

    return moves


def ways_through(marks: str) -> list[dict]:
    """The lightest derivation through a segment from every state to every state."""
    found = lightest(len(marks) // 2, tuple(NEXT), turn_moves(marks), lambda _: False)
    return [{"start": start, "to": to, "cost": cost, "audit": audit} for (start, to), (cost, audit) in found.items()]


def cheapest_repair(segments: list[dict]) -> tuple[int, str]:
    """Cost and audit of a conversation's cheapest repair, from the ``marks`` of its
    segments and, where they are known already, the ``ways`` through them."""
    enough = lambda found: any((0, state) in found for state in SOUND_ENDS)
    if len(segments) == 1:
        marks = segments[0]["marks"]
        found = lightest(len(marks) // 2, (0,), turn_moves(marks), enough)
    else:
        ways = [x["ways"] or ways_through(x["marks"]) for x in segments]
        edges = [{state: [(w["cost"], w["audit"], 1, w["to"]) for w in part if w["start"] == state] for state in NEXT}
                 for part in ways]
        found = lightest(len(edges), (0,), lambda at, state: edges[at][state] if at < len(edges) else [], enough)
    return next(way for (_, state), way in found.items() if state in SOUND_ENDS)


def describe(segments: list[dict]) -> dict:
    """What is wrong with a conversation, and its cheapest repair."""
    marks = "".join(x["marks"] for x in segments)
    roles, faults = marks[::2], marks[1::2]
    cost, audit = cheapest_repair(segments)
    spans = [x for x in segments if x["low"] is not None]
    turns = sum(x["turns"] for x in spans) - sum(a["high"] == b["low"] for a, b in zip(spans, spans[1:]))
    return {"gaps": spans[-1]["high"] - spans[0]["low"] + 1 - turns if spans else 0,
            "blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
            "illegal": sum(a + b not in FOLLOWING for a, b in zip(roles, roles[1:])), "cost": cost, "audit": audit}


def edited_turns(audit: str, places: Iterator[tuple[int, str]]) -> Iterator[tuple[int, str | None]]:
    """The turns that an audit leaves: the place of each in the table of turns, or a
    negative number if it is inserted, and its new role, if it has one. ``places`` has
    the conversation's turns in order, with the first character of their roles."""
    state = 0
    for number, edit in enumerate(audit):
        place, role = next(places) if edit != "I" else (-1 - number, "")
        if edit == "D":
            continue
        new = None if edit == "K" else next(to for to in ROLES if to in NEXT[state])
        state = NEXT[state][new or role]
        yield place, ROLES.get(new)


FOUND = {"gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(), "truncated": pa.int64(),
         "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string()}
WAYS = "array<struct<start:int,to:int,cost:bigint,audit:string>>"


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns in order, each with its ``place``, which grows along the whole table."""
    blank = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    keys = ["conv_id", "turn", "role", "text"]
    return stored(turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), blank("role"), blank("text"))
                  .repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("place", F.monotonically_increasing_id()), "turns")


def _segments(turns: DataFrame) -> DataFrame:
    """Marks of up to ``SEGMENT_TURNS`` neighbouring turns of a conversation in one row.
    Segments at the edge of a run of turns, which a longer conversation may continue,
    get their ways here, each in a task of its own choice."""
    first = (turns.groupBy("conv_id", "role", F.md5("text").alias("digest")).agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("new")))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    light = turns.select("conv_id", "turn", "place", F.rpad(F.substring("role", 1, 1), 1, " ").alias("role"),
                         last.alias("end"))
    fault = (F.when(F.col("end") == "", "b").when(F.col("new").isNull(), "d")
             .when(F.col("end").isin(".", "!", "?"), " ").otherwise("t"))
    marked = light.join(first, "place", "left").select("conv_id", "turn", "place", F.concat("role", fault).alias("mark"))
    run = F.floor(F.col("place") / SEGMENT_TURNS)
    rows = (marked.groupBy("conv_id", run.alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("place", "mark"))).alias("marks"), F.min("place").alias("first"),
                 F.max("place").alias("last"), F.min("turn").alias("low"), F.max("turn").alias("high"),
                 F.size(F.collect_set("turn")).alias("turns"))
            .withColumn("marks", F.array_join("marks.mark", "")))

    @F.arrow_udf(WAYS)
    def across(marks: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct({"start": pa.int32(), "to": pa.int32(), "cost": pa.int64(), "audit": pa.string()}))
        return pa.array([None if m is None else ways_through(m) for m in marks.to_pylist()], kind)

    edge = (F.col("first") % SEGMENT_TURNS == 0) | (F.col("last") % SEGMENT_TURNS == SEGMENT_TURNS - 1)
    return rows.withColumn("ways", across(F.when(edge, F.col("marks"))))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    The first table describes each conversation: ``conv_id``, ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours,
    and the ``cost`` and ``audit`` of its repair. The second has the repaired turns:
    ``conv_id``, ``position``, ``role`` and ``text``."""
    ordered = _ordered(turns)
    columns = ["first", "marks", "ways", "low", "high", "turns"]
    whole = _segments(ordered).groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(*columns))).alias("segments"))

    @F.arrow_udf("struct<gaps:bigint,blank:bigint,duplicate:bigint,truncated:bigint,illegal:bigint,cost:bigint,audit:string>")
    def described(segments: pa.Array) -> pa.Array:
        return pa.array([describe(x) for x in segments.to_pylist()], pa.struct(FOUND))

    runs = F.transform("segments", lambda x: F.struct(x["first"].alias("first"), x["marks"].alias("marks")))
    found = stored(whole.select("conv_id", described("segments").alias("found"), runs.alias("runs"))
                   .select("conv_id", "found.*", "runs"), "repairs")

    @F.arrow_udf("array<struct<place:bigint,role:string>>")
    def edited(audits: pa.Array, runs: pa.Array) -> pa.Array:
        out = []
        for audit, parts in zip(audits.to_pylist(), runs.to_pylist()):
            places = ((x["first"] + k, x["marks"][2 * k]) for x in parts for k in range(len(x["marks"]) // 2))
            out.append([{"place": place, "role": role} for place, role in edited_turns(audit, places)])
        return pa.array(out, pa.list_(pa.struct({"place": pa.int64(), "role": pa.string()})))

    kept = found.select("conv_id", F.posexplode(edited("audit", "runs")).alias("position", "edit"))
    texts = ordered.select("place", F.col("role").alias("own"), "text")
    repaired = (kept.select("conv_id", "position", "edit.*").join(texts, "place", "left")
                .select("conv_id", "position", F.coalesce("role", "own").alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")))
    return found.drop("runs"), repaired


def digests(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``sha256`` of each conversation's ``role:text`` lines in the order
    of ``position``. The lines stream through, so no conversation is held whole."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest, kind = None, None, None
        for batch in batches:
            kind, done = batch["conv_id"].type, []
            for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conversation != now:
                    if digest is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = conversation, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], kind), pa.array([x[1] for x in done], pa.string())],
                                             ["conv_id", "sha256"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], kind), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    lines = (turns.repartition("conv_id").sortWithinPartitions("conv_id", "position")
             .select("conv_id", F.concat("role", F.lit(":"), "text").alias("line")))
    return lines.mapInArrow(hashed, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string")
