"""Repair of conversations whose turns are blank, repeated, cut off or in the wrong order.

A sound conversation may start with a system turn; then user and assistant take turns, the
assistant last. The cheapest edits that lead there are found by divide and conquer. What has been
kept so far matters only through its last role, so four costs describe each point: the costs of the
first half, worked out forwards, and of the second, worked out backwards, meet in the middle; the
cheapest crossing fixes the state there, and each half is solved in the same way. This needs space
for the turns alone, not for a table of choices.

Long conversations are cut into pieces. The costs from each state to each state describe a piece as
they do a turn, so the same search first fixes the states between pieces, and the pieces are then
solved side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlkit.llm.tables import save

#: Turns of a piece at most.
PIECE = 1 << 16
#: What edits cost. A cut-off turn that stays costs CUT more.
KEEP, REROLE, DELETE, INSERT, CUT = 0, 1, 2, 5, 5
#: White space around a turn's words.
SPACE = " \t\n\x0b\x0c\r"

# States are the last kept role: nothing yet, system, user, assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: State -> edits and cost that complete the conversation from there.
ENDINGS = {NOTHING: ("", 0), SYSTEM: ("II", 2 * INSERT), USER: ("I", INSERT), ASSISTANT: ("", 0)}

#: From each state to each state that can be reached: cost, and an order among equally cheap edits.
Step = tuple[dict[int, tuple], ...]


def _speaker(state: int) -> int:
    """Who speaks next, a system turn aside."""
    return ASSISTANT if state == USER else USER


def _turn_step(role: str, fault: str) -> Step:
    """The step over one turn. ``role`` is s, u, a or x for any other; ``fault`` is b (blank),
    d (duplicate), t (cut off) or - for none. Ordered by the edits' letters."""
    out: tuple[dict[int, tuple], ...] = ({}, {}, {}, {})
    for start in range(4):
        state = start
        for inserts in range(3):
            cost, letters = INSERT * inserts, "I" * inserts
            ways = [(state, cost + DELETE, letters + "D")]
            if fault not in "bd":
                cost += CUT * (fault == "t")
                ways.append((_speaker(state), cost + REROLE, letters + "R"))
                if role == "s" and state == NOTHING:
                    ways.append((SYSTEM, cost + KEEP, letters + "K"))
                if role == "ua"[_speaker(state) == ASSISTANT]:
                    ways.append((_speaker(state), cost + KEEP, letters + "K"))
            for end, *way in ways:
                out[start][end] = min(out[start].get(end, tuple(way)), tuple(way))
            state = _speaker(state)
    return out


TURN_STEPS = {(role, fault): _turn_step(role, fault) for role in "suax" for fault in "bdt-"}


def forwards(steps: list[Step], start: int) -> dict[int, tuple[int, int]]:
    """For each state after ``steps`` its least cost, and its rank by the letters of its edits.

    No letters so far are the beginning of others, as each ends with its turn's edit, so ranks
    can be carried along in place of the letters."""
    at = {start: (0, 0)}
    for step in steps:
        ways: dict[int, tuple] = {}
        for state, (cost, rank) in at.items():
            for end, (more, order) in step[state].items():
                way = (cost + more, rank, order)
                if end not in ways or way < ways[end]:
                    ways[end] = way
        ranked = sorted(ways, key=lambda end: ways[end][1:])
        at = {end: (ways[end][0], rank) for rank, end in enumerate(ranked)}
    return at


def backwards(steps: list[Step], end: int) -> dict[int, int]:
    """For each state before ``steps`` the least cost from there to ``end``."""
    at = {end: 0}
    for step in reversed(steps):
        ways = {s: [more + at[e] for e, (more, _) in step[s].items() if e in at] for s in range(4)}
        at = {s: min(costs) for s, costs in ways.items() if costs}
    return at


def states(steps: list[Step], start: int, end: int) -> list[int]:
    """The state after each step of the cheapest way from ``start`` to ``end``; of equally cheap
    ways, the one whose letters come first."""
    if len(steps) <= 1:
        return [end] * len(steps)
    half = len(steps) // 2
    before, after = forwards(steps[:half], start), backwards(steps[half:], end)
    middle = min((before[s][0] + after[s], before[s][1], s) for s in before if s in after)[2]
    return states(steps[:half], start, middle) + states(steps[half:], middle, end)


def _steps(roles: str, faults: str) -> list[Step]:
    return [TURN_STEPS[turn] for turn in zip(roles, faults, strict=True)]


def piece_step(roles: str, faults: str) -> list[int]:
    """The step over a whole piece, as 4 x 4 costs (-1: out of reach) and 4 x 4 ranks."""
    ends = [forwards(_steps(roles, faults), start) for start in range(4)]
    return [at.get(s, (-1, -1))[part] for part in range(2) for at in ends for s in range(4)]


def cross_pieces(pieces: list[list[int]]) -> tuple[int, list[int]]:
    """Least cost of a conversation, and the state after each of its pieces."""
    steps = [tuple({e: (p[4 * s + e], p[16 + 4 * s + e]) for e in range(4) if p[4 * s + e] >= 0} for s in range(4)) for p in pieces]
    last = forwards(steps, NOTHING)
    cost, _, end = min((cost + ENDINGS[s][1], rank, s) for s, (cost, rank) in last.items())
    return cost, states(steps, NOTHING, end)


def piece_edits(roles: str, faults: str, start: int, end: int, last: bool) -> list[dict]:
    """Edits of a piece in order: place of the turn, letter of the edit, and new role."""
    out = []
    steps, at = _steps(roles, faults), start
    path = states(steps, start, end)
    letters = [step[a][b][1] for step, a, b in zip(steps, [start, *path], path, strict=False)]
    for place, edits in enumerate([*letters, ENDINGS[end][0] if last else ""]):
        for letter in edits:
            spoken = _speaker(at)
            role = "assistant" if spoken == ASSISTANT else "user"
            if letter == "D":
                out.append({"place": place, "edit": "D", "role": None})
            elif letter == "K":
                out.append({"place": place, "edit": "K", "role": None})
                at = SYSTEM if roles[place] == "s" else spoken
            else:
                out.append({"place": place if letter == "R" else None, "edit": letter, "role": role})
                at = spoken
    return out


# Short conversations mostly look like others, so a batch works out each kind of piece once.


@F.pandas_udf(T.ArrayType(T.LongType()))
def _describe(roles: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series(list(map(lru_cache(piece_step), roles, faults)))


@F.pandas_udf(T.StructType().add("cost", T.LongType()).add("ends", T.ArrayType(T.IntegerType())))
def _cross(pieces: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([cross_pieces([p.tolist() for p in c]) for c in pieces], columns=["cost", "ends"])


@F.pandas_udf(T.ArrayType(T.StructType().add("place", T.IntegerType()).add("edit", T.StringType()).add("role", T.StringType())))
def _edit(roles: pd.Series, faults: pd.Series, start: pd.Series, end: pd.Series, last: pd.Series) -> pd.Series:
    return pd.Series(list(map(lru_cache(piece_edits), roles, faults, start, end, last)))


def _examined(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, row, at, role, fault) of numbered turns, ``at`` rising along each conversation.

    The first of equal turns is found by a grouped minimum and places come from one sort of all
    turns, so that a conversation may be of any length."""
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    looked = turns.select(
        "conv_id", "turn", "row", F.when(initial.isin("s", "u", "a"), initial).otherwise("x").alias("initial"),
        F.coalesce(end == "", F.lit(True)).alias("blank"), (~end.isin(".", "!", "?")).alias("cut"),
        F.sha2(F.to_json(F.struct("role", "text")), 256).alias("content"),
    )
    first = looked.groupBy("conv_id", "content").agg(F.min(F.struct("turn", "row"))["row"].alias("row")).select("row", F.lit(True).alias("first"))
    fault = F.when(F.col("blank"), "b").when(F.col("first").isNull(), "d").when(F.col("cut"), "t").otherwise("-")
    judged = looked.join(first, "row", "left").select("conv_id", "turn", "row", F.col("initial").alias("role"), fault.alias("fault"))
    ordered = judged.repartitionByRange("conv_id", "turn", "row").sortWithinPartitions("conv_id", "turn", "row")
    return save(ordered.withColumn("at", F.monotonically_increasing_id()), "conversation-turns")


class Repair:
    """The repair of ``turns`` (conv_id, turn, role, text, ...).

    Turns go by number, those without one first; equal numbers stay in the order in which they are
    read. A turn without words is blank, one whose role and text came before is a duplicate; both
    are deleted. A turn that doesn't end in ``.``, ``!`` or ``?`` is cut off. Roles count by their
    first letter, s, u or a; any other, or none, has to change. Of equally cheap repairs, the one
    whose edits (D delete, I insert, K keep, R change the role) come first is taken. Rows without
    conv_id are left out; other columns play no part."""

    def __init__(self, turns: DataFrame):
        self.turns = save(
            turns.where("conv_id IS NOT NULL").select("conv_id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id()),
            "conversations",
        )
        self.examined = _examined(self.turns)
        listed = F.array_sort(F.collect_list(F.struct("at", "row", "role", "fault")))
        joined = {c: F.array_join(F.col("turns")[c], "") for c in ("role", "fault")}
        pieces = self.examined.groupBy("conv_id", F.expr(f"at DIV {PIECE}").alias("piece")).agg(listed.alias("turns"))
        pieces = save(
            pieces.select("conv_id", "piece", F.col("turns")["row"].alias("rows"), joined["role"].alias("roles"), joined["fault"].alias("faults"))
            .withColumn("step", _describe("roles", "faults")), "conversation-pieces",
        )
        order = F.array_sort(F.collect_list(F.struct("piece", "step")))
        self.crossed = save(
            pieces.groupBy("conv_id").agg(order.alias("steps")).select("conv_id", F.col("steps")["piece"].alias("pieces"), _cross(F.col("steps")["step"]).alias("way"))
            .select("conv_id", "pieces", "way.*"), "conversation-crossings",
        )
        start = F.when(F.col("n") == 0, NOTHING).otherwise(F.try_element_at("ends", F.col("n")))
        ways = self.crossed.select("*", F.posexplode("pieces").alias("n", "piece")).select(
            "conv_id", "piece", start.alias("start"), F.element_at("ends", F.col("n") + 1).alias("end"), (F.col("n") + 1 == F.size("pieces")).alias("last")
        )
        #: (conv_id, piece, rows, roles, edits), each edit with the place of its turn in ``rows``.
        self.pieces = save(
            pieces.join(ways, ["conv_id", "piece"]).select("conv_id", "piece", "rows", "roles", _edit("roles", "faults", "start", "end", "last").alias("edits")),
            "conversation-edits",
        )

    def edits(self) -> DataFrame:
        """One row per edit, in the order of ``place`` within its conversation: conv_id, place,
        edit, turn, old_role, role and text. Without the rows of edit D this is the repaired table;
        inserted turns have no turn number and an empty text."""
        each = self.pieces.select("conv_id", "piece", "rows", F.posexplode("edits").alias("n", "edit")).select(
            "conv_id", (F.col("piece") * (4 * PIECE) + F.col("n")).alias("place"), "edit.edit",
            F.col("edit.role").alias("new_role"), F.get("rows", F.col("edit.place")).alias("row"),
        )
        old = self.turns.select("row", "turn", F.col("role").alias("old_role"), "text")
        return each.join(old, "row", "left").select(
            "conv_id", "place", "edit", "turn", "old_role", F.coalesce("new_role", "old_role").alias("role"),
            F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
        )

    def report(self) -> DataFrame:
        """One row per conversation: conv_id; gaps, the turn numbers missing between its first and
        last; its blank, duplicate and truncated turns, each turn by its first fault; illegal, the
        neighbours that may not follow each other; cost and audit, the letters of the cheapest
        edits; and repaired_sha256 over the repaired ``role:text`` lines."""
        counts = self.examined.groupBy("conv_id").agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
            *[F.count_if(F.col("fault") == f).alias(name) for name, f in (("blank", "b"), ("duplicate", "d"), ("truncated", "t"))],
        )
        # Neighbours within pieces, then those on either side of a border.
        within = F.length("roles") - 1 - F.regexp_count("roles", F.lit("(?=su|ua|au)"))
        part = F.struct("piece", F.left("roles", F.lit(1)).alias("first"), F.right("roles", F.lit(1)).alias("last"), F.array_join(F.col("edits")["edit"], "").alias("letters"))
        parts = self.pieces.groupBy("conv_id").agg(F.sum(within).alias("within"), F.array_sort(F.collect_list(part)).alias("parts"))
        borders = F.zip_with("parts", F.slice("parts", F.lit(2), F.size("parts")), lambda a, b: F.concat(a["last"], b["first"]))
        wrong = F.size(F.filter(borders, lambda pair: ~pair.isin("su", "ua", "au")))
        audits = parts.select("conv_id", (F.col("within") + wrong).alias("illegal"), F.array_join(F.col("parts")["letters"], "").alias("audit"))
        return (
            counts.join(audits, "conv_id").join(self.crossed.select("conv_id", "cost"), "conv_id").join(self._digests(), "conv_id", "left")
            .select(
                "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit",
                F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
            )
        )

    def _digests(self) -> DataFrame:
        """conv_id and the hash of its repaired lines, read in order as a stream."""

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            at, digest = None, None
            for batch in batches:
                ids, out = batch.column("conv_id"), []
                for conversation, line in zip(ids.to_pylist(), batch.column("line").to_pylist(), strict=True):
                    if digest is None or conversation != at:
                        out += [] if digest is None else [(at, digest.hexdigest())]
                        at, digest = conversation, hashlib.sha256(line.encode())
                    else:
                        digest.update(b"\n" + line.encode())
                yield _hashes(out, ids.type)
            if digest is not None:
                yield _hashes([(at, digest.hexdigest())], ids.type)

        lines = self.edits().where("edit != 'D'").select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
        ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
        schema = T.StructType([self.turns.schema["conv_id"], T.StructField("repaired_sha256", T.StringType())])
        return ordered.mapInArrow(run, schema)


def _hashes(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])
