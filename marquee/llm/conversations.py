"""Finds what is broken in conversations and repairs their structure at the lowest cost.

A repaired conversation is empty, or it has an optional system turn followed by pairs of a
user and an assistant turn.  Turns may be kept, given another role or deleted, and empty
turns may be inserted, each at a cost.  Where a conversation stands (its *state*) after each
turn makes a lattice of nodes, edits are its arcs, and the cheapest repair is a shortest path.

An auction finds it.  Every node has a price, at first too low.  A path grows from the start
along arcs that the prices pay for; where it is stuck, the node's price goes up and the path
steps back.  Once the path arrives, every arc of every shortest path is *tight*: the price
falls by exactly its cost.  Among these the repair with the least letters is traced.

Rows are numbered in one distributed sort and cut into segments of bounded length, so that a
conversation of any length is solved in many tasks: what a segment costs between any two
states is folded over the conversation's few segments, which gives each segment the states
and prices at its ends.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType, IntegerType

from marquee.operators.numbering import index_rows
from marquee.session import new_work_dir

SEGMENT = 4096
_WINDOW = 32
_WHITE = " \t\n\x0b\x0c\r"
_KEEP, _ROLE, _DELETE, _INSERT, _TRUNCATED = 0, 3, 4, 3, 3
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_STATES = 4
_AFTER = {"s": 1, "u": 2, "a": 3}
_WANTED = ("u", "u", "a", "u")
_ROLES = {"u": "user", "a": "assistant"}
#: More than the price of two states can differ, so that a detour over another exit is never taken for a real cost.
_FAR = 16


def _row_arcs(code: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn as (letter, cost, next state), by letter.

    ``code`` is the initial of the turn's role, in capitals if the text is truncated, ``x`` for a
    turn that has to go and ``.`` for the end of the conversation.
    """
    if code == ".":
        return [("", 0, state)] if state in (0, 3) else []
    arcs, extra = [("D", _DELETE, state)], _TRUNCATED if code.isupper() else 0
    if code != "x":
        initial = code.lower()
        if initial == _WANTED[state] or initial == "s" and state == 0:
            arcs.append(("K", _KEEP + extra, _AFTER[initial]))
        arcs.append(("R", _ROLE + extra, _AFTER[_WANTED[state]]))
    return arcs


_ARCS = {code: [_row_arcs(code, state) for state in range(_STATES)] for code in "suaoSUAOx."}


class Lattice:
    """The edits of consecutive turns; node ``4 * i + s`` is state ``s`` before turn ``i``."""

    def __init__(self, codes: str, exits: list[int]):
        self.end = _STATES * len(codes)
        self.prices = [0] * self.end + list(exits)
        self.arcs = []
        for i, code in enumerate(codes):
            for state, arcs in enumerate(_ARCS[code]):
                here = _STATES * i
                moves = [(letter, cost, here + _STATES + after) for letter, cost, after in arcs]
                self.arcs.append(sorted([*moves, ("I", _INSERT, here + _AFTER[_WANTED[state]])]))
        for stop in range(self.end, 0, -_STATES * _WINDOW):
            start = max(0, stop - _STATES * _WINDOW)
            self.prices[start:stop] = [min(self.prices[stop:stop + _STATES])] * (stop - start)
            for node in range(start, start + _STATES):
                self._bid(node, stop)

    def _bid(self, start: int, stop: int) -> None:
        """Raise prices until a path from ``start`` arrives at ``stop`` or behind; its price is then the distance."""
        prices, path = self.prices, [start]
        while path[-1] < stop:
            node = path[-1]
            price, following = min((cost + prices[to], to) for _, cost, to in self.arcs[node])
            if prices[node] == price:
                path.append(following)
            else:
                prices[node] = price
                if len(path) > 1:
                    path.pop()

    def trace(self, state: int) -> list[tuple[str, int]]:
        """The cheapest edits from a state on, least letters first, each with the node it leads to."""
        path, dead = [("", state)], set()
        while path[-1][1] < self.end:
            node = path[-1][1]
            step = next(((letter, to) for letter, cost, to in self.arcs[node]
                         if to not in dead and self.prices[node] == cost + self.prices[to]), None)
            if step:
                path.append(step)
            else:
                dead.add(node)
                path.pop()
        return path[1:]


def transfer_costs(codes: str) -> list[int]:
    """The cost from each state before the turns to each state after them, 16 numbers."""
    columns = [Lattice(codes, [0 if state == end else _FAR for state in range(_STATES)]).prices for end in range(_STATES)]
    return [columns[end][start] for start in range(_STATES) for end in range(_STATES)]


def turn_edits(codes: str, exits: list[int], entry: int) -> dict:
    """What to do with every turn, and the cost."""
    lattice = Lattice(codes, exits)
    turns, inserted, end = [], [], entry
    for letter, node in lattice.trace(entry):
        role = next((name for initial, name in _ROLES.items() if _AFTER[initial] == node % _STATES), None)
        if letter == "I":
            inserted.append(role)
        else:
            turns.append({"inserted": inserted, "edit": letter, "role": role if letter == "R" else None})
            inserted = []
        end = node
    return {"cost": lattice.prices[entry] - lattice.prices[end], "turns": turns}


_EDITS = pa.struct([("cost", pa.int64()), ("turns", pa.list_(pa.struct([("inserted", pa.list_(pa.string())), ("edit", pa.string()), ("role", pa.string())])))])


@F.arrow_udf(from_arrow_type(_EDITS))
def _edits(codes: pa.Array, exits: pa.Array, entry: pa.Array) -> pa.Array:
    return pa.array([turn_edits(*row) for row in zip(codes.to_pylist(), exits.to_pylist(), entry.to_pylist())], _EDITS)


@F.arrow_udf(ArrayType(IntegerType()))
def _transfer(codes: pa.Array) -> pa.Array:
    return pa.array([transfer_costs(part) for part in codes.to_pylist()], pa.list_(pa.int32()))


@F.arrow_udf(ArrayType(IntegerType()))
def _leads_to(codes: pa.Array, exits: pa.Array) -> pa.Array:
    """The state in which the cheapest edits leave the turns, for each state before them."""
    found = [Lattice(*row) for row in zip(codes.to_pylist(), exits.to_pylist())]
    return pa.array([[lattice.trace(state)[-1][1] % _STATES for state in range(_STATES)] for lattice in found], pa.list_(pa.int32()))


def _fold_prices(parts: list) -> list[tuple[int, list[int]]]:
    """From each segment's transfer costs, last first, the prices of the states at its end."""
    out, exits = [], [0] * _STATES
    for part in reversed(parts):
        out.append((part.segment, exits))
        exits = [min(part.costs[_STATES * start + end] + exits[end] for end in range(_STATES)) for start in range(_STATES)]
        exits = [price - min(exits) for price in exits]
    return out


def _fold_states(parts: list) -> list[tuple[int, int]]:
    """The state in which the cheapest edits enter each segment."""
    out, state = [], 0
    for part in parts:
        out.append((part.segment, state))
        state = part.after[state]
    return out


def _per_conversation(parts: DataFrame, value: str, fold, kind: str) -> DataFrame:
    """Fold the small values of each conversation's segments in order; one row per segment again."""
    folded = parts.groupBy("conv").agg(F.sort_array(F.collect_list(F.struct("segment", value))).alias("parts"))
    result = F.udf(fold, f"array<struct<segment: long, {kind}>>", useArrow=False)(F.col("parts"))
    return folded.select("conv", F.inline(result))


def _together(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two tables of segments; a segment's number and its conversation, which may be null, tell it."""
    right = right.withColumnsRenamed({"conv": "_conv", "segment": "_segment"})
    same = (left["segment"] == right["_segment"]) & left["conv"].eqNullSafe(right["_conv"])
    return left.join(right, same).drop("_conv", "_segment")


def find_faults(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """Number all turns by conversation, turn, role and text, and name each turn's first fault."""
    rows = turns.select(F.col(f"`{id_column}`").alias("conv"), F.col(f"`{turn_column}`").alias("turn"),
                        F.coalesce(F.col(f"`{role_column}`"), F.lit("")).alias("role"),
                        F.coalesce(F.col(f"`{text_column}`"), F.lit("")).alias("text"),
                        # Copies of a turn are told apart, or the sort could not share them out.
                        F.monotonically_increasing_id().alias("copy"))
    order = [F.col(name).asc_nulls_first() for name in rows.columns]
    last = F.right(F.rtrim("text", F.lit(_WHITE)), F.lit(1))
    rows = index_rows(rows, order).withColumn("last", last)
    firsts = (rows.where("last <> ''").groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("position").alias("position"))
              .select("position", F.lit(True).alias("new")))
    fault = (F.when(F.col("last") == "", "blank").when(F.col("new").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    return (rows.join(firsts, "position", "left").withColumn("fault", fault)
            .withColumn("initial", F.when(initial.isin("s", "u", "a"), initial).otherwise("o"))
            .select("conv", "turn", "role", "text", "position", "fault", "initial"))


def _solve(faults: DataFrame, spans: DataFrame, size: int) -> DataFrame:
    """Every segment's edits and costs."""
    code = (F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial"))
            .otherwise(F.col("initial")))
    ordered = F.sort_array(F.collect_list(F.struct("position", code.alias("code"), "initial")))
    codes = faults.groupBy("conv", F.expr(f"position div {size}").alias("segment")).agg(ordered.alias("turns"))
    ends = spans.select(F.col("conv").alias("_conv"), F.expr(f"low div {size}").alias("head"), F.expr(f"high div {size}").alias("tail"))
    parts = (codes.join(ends, F.col("conv").eqNullSafe(F.col("_conv")))
             .select("conv", "segment", F.array_join("turns.initial", "").alias("initials"), (F.col("head") < F.col("tail")).alias("long"),
                     F.concat(F.array_join("turns.code", ""), F.when(F.col("segment") == F.col("tail"), ".").otherwise("")).alias("codes")))
    folder = new_work_dir(faults.sparkSession, "conversation-segments")
    parts.write.parquet(folder)
    parts = faults.sparkSession.read.parquet(folder)
    long = parts.where("long")
    costs = long.select("conv", "segment", _transfer("codes").alias("costs"))
    priced = _together(long, _per_conversation(costs, "costs", _fold_prices, "exits: array<int>"))
    led = priced.select("conv", "segment", _leads_to("codes", "exits").alias("after"))
    entered = _together(priced, _per_conversation(led, "after", _fold_states, "entry: int"))
    short = parts.where("not long").withColumn("exits", F.array(*[F.lit(0)] * _STATES)).withColumn("entry", F.lit(0))
    return (short.unionByName(entered).withColumn("edits", _edits("codes", "exits", "entry"))
            .select("conv", "segment", "initials", "edits.*"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text", segment: int = SEGMENT) -> DataFrame:
    """Return one row per conversation: its faults, the cheapest repair and the repaired turns.

    ``gaps`` counts turn numbers missing between the smallest and the largest; ``blank``,
    ``duplicate`` (role and text seen earlier) and ``truncated`` (no final mark) count turns by
    their first fault, and ``illegal`` neighbours whose roles may not follow each other.
    ``audit`` has a letter for each edit in order: K keep, R another role, D delete, I insert.
    ``repaired`` holds the turns after the repair.  Blank and repeated turns are always deleted.

    Turns are taken by number, those without one first; equal numbers by role and text.  A null
    text is blank, and a null or unknown role has to be replaced.  Turns with a null id form one
    conversation.  ``conversations`` may list ids that shall have a row although no turn is left.
    """
    faults = find_faults(turns, id_column, turn_column, role_column, text_column)
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    report = faults.groupBy("conv").agg(
        F.min("position").alias("low"), F.max("position").alias("high"), F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")))
    folder = new_work_dir(turns.sparkSession, "conversation-report")
    report.write.parquet(folder)
    report = turns.sparkSession.read.parquet(folder)
    solved = _solve(faults, report, segment)
    texts = (faults.groupBy("conv", F.expr(f"position div {segment}").alias("segment"))
             .agg(F.sort_array(F.collect_list(F.struct("position", "role", "text"))).alias("given")))
    new_turns = F.expr("""flatten(transform(arrays_zip(turns, given), row -> concat(
        transform(row.turns.inserted, role -> struct(role, '' as text)),
        if(row.turns.edit in ('K', 'R'), array(struct(coalesce(row.turns.role, row.given.role) as role, row.given.text as text)), array()))))""")
    audit = F.expr("array_join(transform(turns, turn -> concat(repeat('I', size(turn.inserted)), turn.edit)), '')")
    parts = _together(solved, texts).select("conv", F.struct("segment", "initials", audit.alias("audit"), new_turns.alias("repaired")).alias("part"), "cost")
    whole = (parts.groupBy("conv").agg(F.sum("cost").alias("cost"), F.sort_array(F.collect_list("part")).alias("parts"))
             .select(F.col("conv").alias("_conv"), "cost", F.array_join("parts.audit", "").alias("audit"),
                     F.flatten("parts.repaired").alias("repaired"), F.array_join("parts.initials", "").alias("initials")))
    allowed = F.regexp_count("initials", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    found = (report.join(whole, F.col("conv").eqNullSafe(F.col("_conv")))
             .select(F.col("conv").alias("_id"), "gaps", "blank", "duplicate", "truncated",
                     (F.length("initials") - 1 - allowed).cast("long").alias("illegal"), "cost", "audit", "repaired"))
    if conversations is None:
        return found.withColumnRenamed("_id", id_column)
    ids = conversations.select(F.col(f"`{id_column}`")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return (ids.join(found, ids[id_column].eqNullSafe(found["_id"]), "left")
            .select(ids[id_column], *(F.coalesce(name, F.lit(0)).alias(name) for name in counts), F.coalesce("audit", F.lit("")).alias("audit"),
                    F.coalesce("repaired", F.expr("cast(array() as array<struct<role: string, text: string>>)")).alias("repaired")))
