"""Repair of conversation structure by cheapest edits.

A sound conversation is empty, or alternates between user and assistant from a
user turn to an assistant turn, after at most one system turn.  Turns are
written as one symbol each, for role and fault.  Runs of equal symbols advance
through binary powers of the symbol's min-plus transition; the choices are
unrolled afterwards.  Long conversations are cut into segments: each gets its
own transition, these are chained, and all segments unroll side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, lru_cache
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from basinframe.llm.storage import stored

# Symbols by fault; the place in each says the role: system, user, assistant or another.
SOUND, TRUNCATED, BLANK, DUPLICATE = "suao", "SUAO", "0123", "4567"
SPACE = r"\x20\x09-\x0D"
# Progress of a repaired conversation: nothing yet, after system, after user, after assistant.
STATES = range(4)
NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ENDS = (0, 3)
DELETE, INSERT, REROLE, CUT_OFF = 4, 3, 3, 3
NEVER = 1 << 40
# A segment holds up to 2**13 turns.
SEGMENT_BITS = 13

Costs = tuple[int, ...]


def _wanted(state: int) -> str:
    """The role, user or assistant, that can follow."""
    return "a" if state == 2 else "u"


@cache
def _choices(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """What can become of a turn: edit and resulting role, cost, next state; in order of preference."""
    found = [("D-", DELETE, state)]
    if symbol in SOUND + TRUNCATED:
        role, more = symbol.lower(), CUT_OFF if symbol in TRUNCATED else 0
        if (state, role) in NEXT:
            found.append(("K" + role, more, NEXT[state, role]))
        found.append(("R" + _wanted(state), REROLE + more, NEXT[state, _wanted(state)]))
    return found


def _relaxed(rows: list[list[int]]) -> tuple[Costs, ...]:
    """Allow inserted turns first; two reach every state."""
    for _ in range(2):
        rows = [[min(a, INSERT + b) for a, b in zip(rows[s], rows[NEXT[s, _wanted(s)]])] for s in STATES]
    return tuple(map(tuple, rows))


def _product(a: tuple[Costs, ...], b: tuple[Costs, ...]) -> tuple[Costs, ...]:
    return tuple(tuple(min(x + b[k][to] for k, x in enumerate(row)) for to in range(len(b[0]))) for row in a)


@cache
def _power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Cheapest costs from state to state over 2**k turns of one symbol."""
    if k:
        return _product(_power(symbol, k - 1), _power(symbol, k - 1))
    rows = [[NEVER] * len(STATES) for _ in STATES]
    for state in STATES:
        for _, cost, to in _choices(symbol, state):
            rows[state][to] = min(rows[state][to], cost)
    return _relaxed(rows)


def _applied(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    return tuple(min(x + y for x, y in zip(row, after)) for row in matrix)


def _advanced(symbol: str, turns: int, after: Costs) -> Costs:
    """Cost to go before a run, by state, from the cost to go after it."""
    for k in range(turns.bit_length()):
        if turns >> k & 1:
            after = _applied(_power(symbol, k), after)
    return after


# Cost to go where no turn is left.
LAST = tuple(r[0] for r in _relaxed([[0 if s in ENDS else NEVER] for s in STATES]))


def _runs(symbols: str) -> list[tuple[str, int]]:
    return [(symbol, len(list(some))) for symbol, some in groupby(symbols)]


@lru_cache(1 << 16)
def _transition(symbols: str) -> list[int]:
    """Cheapest costs from state to state over a whole segment, row by row."""
    columns = []
    for to in STATES:
        costs: Costs = tuple(0 if s == to else NEVER for s in STATES)
        for symbol, turns in reversed(_runs(symbols)):
            costs = _advanced(symbol, turns, costs)
        columns.append(costs)
    return [columns[to][s] for s in STATES for to in STATES]


@lru_cache(1 << 16)
def _unrolled(symbols: str, after: Costs, state: int, last: bool) -> tuple[str, int]:
    """Cheapest edits from ``state``, the least in ASCII of equals, as pairs of edit and role; and the state reached."""
    runs, edges = _runs(symbols), [after]
    for symbol, turns in reversed(runs):
        edges.append(_advanced(symbol, turns, edges[-1]))
    edits = []
    for (symbol, turns), end in zip(runs, edges[-2::-1]):
        to_go = [end]
        for _ in range(turns):
            to_go.append(_applied(_power(symbol, 0), to_go[-1]))
        for left in range(turns, 0, -1):
            while True:
                role = _wanted(state)
                inserted = ("I" + role, INSERT + to_go[left][NEXT[state, role]], NEXT[state, role])
                kept = [(edit, cost + to_go[left - 1][to], to) for edit, cost, to in _choices(symbol, state)]
                edit, _, state = next(c for c in sorted([*kept, inserted]) if c[1] == to_go[left][state])
                edits.append(edit)
                if edit[0] != "I":
                    break
    while last and state not in ENDS:
        edits.append("I" + _wanted(state))
        state = NEXT[state, _wanted(state)]
    return "".join(edits), state


@F.pandas_udf(ArrayType(LongType()))
def _transitions(symbols: pd.Series) -> pd.Series:
    return symbols.map(_transition)


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def _costs_to_go(transitions: pd.Series) -> pd.Series:
    """Costs to go before the first segment, then after each one, of every conversation."""
    def chained(parts) -> list[Costs]:
        costs = [LAST]
        for flat in reversed(parts):
            costs.append(_applied(tuple(tuple(map(int, flat[s * 4:s * 4 + 4])) for s in STATES), costs[-1]))
        return costs[::-1]
    return transitions.map(chained)


@F.pandas_udf(ArrayType(StructType([StructField("edits", StringType()), StructField("state", IntegerType())])))
def _all_edits(symbols: pd.Series, after: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
    """Edits of a segment from every state that it can start in."""
    return pd.Series([[dict(zip(("edits", "state"), _unrolled(s, tuple(map(int, a)), state, bool(end)))) for state in (STATES[:1] if start else STATES)]
                      for s, a, start, end in zip(symbols, after, first, last)])


@F.pandas_udf(ArrayType(IntegerType()))
def _states_before(reached: pd.Series) -> pd.Series:
    """The state in which each segment of a conversation starts."""
    def chained(parts) -> list[int]:
        states = [0]
        for to in parts[:-1]:
            states.append(int(to[states[-1]]))
        return states
    return reached.map(chained)


class Repair(NamedTuple):
    """``conversations``: id, ``blank``, ``duplicate``, ``truncated``, ``illegal``, ``cost`` and ``audit``.

    ``turns``: id, ``place`` and ``part``, which order the turns, role and text.
    """
    conversations: DataFrame
    turns: DataFrame


def _symbol(role: Column, fault: Column) -> Column:
    at = F.when(role.startswith("s"), 1).when(role.startswith("u"), 2).when(role.startswith("a"), 3).otherwise(4)
    return F.substr(fault, at, F.lit(1))


def repaired(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """Repair every conversation by the cheapest edits.

    Turns are taken by number, those without one first, equal numbers by role and text.
    Roles count by their first letter.  A turn's first fault counts: blank,
    duplicate (role and text stand earlier in the conversation), truncated (no
    ``.``, ``!`` or ``?`` at the end).  ``illegal`` counts neighbours that cannot follow
    each other.  Keeping a turn is free, giving it the role of user or
    assistant costs 3, deleting it 4, inserting an empty one 3; blank and
    duplicate turns must go, truncated ones that stay cost 3 more.  ``audit``
    has the first letters of keep, rerole, delete and insert in order; of equally cheap
    ones the least in ASCII.

    Null roles and texts count as empty, turns with a null id as one
    conversation.  An empty table gives empty results.
    """
    order = ["id", F.asc_nulls_first("turn"), "role"]
    placed = turns.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                          F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    # Consecutive places are consecutive turns, and a segment's places lie in one partition.
    placed = stored(placed.repartitionByRange(*order, F.left("text", F.lit(32))).sortWithinPartitions(*order, "text")
                    .select("id", "role", "text", F.monotonically_increasing_id().alias("place")), "turns")
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    slim = placed.select("id", "place", "role", blank.alias("blank"), (~F.col("text").rlike(rf"[.!?][{SPACE}]*+\z")).alias("cut"),
                         F.xxhash64("role", "text").alias("h"), F.xxhash64("text", "role", F.lit(1)).alias("g"))
    first = slim.where(~F.col("blank")).groupBy("id", "h", "g").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), BLANK).when(F.col("new").isNull(), DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(SOUND)
    symbols = slim.join(first, "place", "left").select("id", "place", _symbol(F.col("role"), fault).alias("symbol"))
    segments = (symbols.groupBy("id", F.shiftright("place", SEGMENT_BITS).alias("segment"))
                .agg(F.min("place").alias("start"), F.array_sort(F.collect_list(F.struct("place", "symbol"))).alias("all"))
                .select("id", "start", F.array_join(F.transform("all", lambda s: s["symbol"]), "").alias("symbols")))
    segments = stored(segments.withColumn("transition", _transitions("symbols")), "segments")

    roles = F.translate("symbols", TRUNCATED + BLANK + DUPLICATE, SOUND * 3)
    legal = ["su", "ua", "au"]
    inside = F.size(F.filter(F.sequence(F.lit(1), F.length("symbols")), lambda i: (i < F.length("symbols")) & ~F.substr(roles, i, F.lit(2)).isin(legal)))

    def count(some: str) -> Column:
        return F.sum(F.length(F.regexp_replace("symbols", f"[^{some}]", ""))).alias("n")

    chained = segments.groupBy("id").agg(
        count(BLANK).alias("blank"), count(DUPLICATE).alias("duplicate"), count(TRUNCATED).alias("truncated"), F.sum(inside).alias("inside"),
        F.array_sort(F.collect_list(F.struct("start", F.left(roles, F.lit(1)).alias("first"), F.right(roles, F.lit(1)).alias("last"), "transition"))).alias("parts"))
    edges = F.size(F.filter(F.transform("parts", lambda p, i: (i > 0) & ~F.concat(F.get(F.col("parts.last"), i - 1), p["first"]).isin(legal)), lambda x: x))
    chained = stored(chained.select("id", "blank", "duplicate", "truncated", (F.col("inside") + edges).alias("illegal"), F.col("parts.start").alias("starts"),
                                    _costs_to_go(F.col("parts.transition")).alias("costs")), "chains")
    after = chained.select(F.posexplode("starts").alias("i", "start"), "costs").select(
        "start", F.get("costs", F.col("i") + 1).alias("after"), (F.col("i") == 0).alias("first"), (F.col("i") == F.size("costs") - 2).alias("last"))
    edits = stored(segments.drop("transition").join(after, "start").withColumn("edits", _all_edits("symbols", "after", "first", "last"))
                   .select("id", "start", "edits"), "edits")
    began = (edits.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", F.col("edits.state").alias("reached")))).alias("parts"))
             .select(F.explode(F.arrays_zip(F.col("parts.start").alias("start"), _states_before(F.col("parts.reached")).alias("state"))).alias("p"))
             .select("p.start", "p.state"))
    chosen = stored(edits.join(began, "start").select("id", "start", F.get("edits", F.col("state"))["edits"].alias("edits")), "chosen")
    audits = chosen.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", F.regexp_replace("edits", "(.).", "$1").alias("edits")))).alias("parts"))
    report = (chained.alias("c").join(audits.alias("a"), F.col("c.id").eqNullSafe(F.col("a.id")))
              .select(F.col("c.id").alias(id_col), "blank", "duplicate", "truncated", "illegal", F.get(F.get("costs", F.lit(0)), F.lit(0)).alias("cost"),
                      F.array_join(F.col("parts.edits"), "").alias("audit")))
    # Each turn takes the inserts before it; the last one also those after it.
    by_turn = chosen.select("start", F.posexplode(F.regexp_extract_all("edits", F.lit("(?:I.)*[DKR].(?:(?:I.)+$)?"), F.lit(0))).alias("i", "edits")).select(
        (F.col("start") + F.col("i")).alias("place"), "edits")
    names = F.create_map(F.lit("u"), F.lit("user"), F.lit("a"), F.lit("assistant"))
    kept = (placed.join(by_turn.where("edits <> 'D-'"), "place")
            .select("id", "place", "role", "text", F.posexplode(F.regexp_extract_all("edits", F.lit("[IKR].|D."), F.lit(0))).alias("part", "edit"))
            .where("edit <> 'D-'")
            .select(F.col("id").alias(id_col), "place", "part", F.when(F.col("edit").startswith("K"), F.col("role")).otherwise(
                F.try_element_at(names, F.right("edit", F.lit(1)))).alias(role_col),
                F.when(F.col("edit").startswith("I"), "").otherwise(F.col("text")).alias(text_col)))
    return Repair(report, kept)


def digests(turns: DataFrame, id_col: str = "conv_id", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """SHA-256 of each conversation's turns, written ``role:text`` and joined by newlines: id and ``digest``.

    Turns stream through the hash in order, so no conversation is held in memory.
    """
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for key, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if digest is None or key != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = key, sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], batch.column(0).type), pa.array([d for _, d in done], pa.string())], names=[id_col, "digest"])
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], batch.column(0).type), pa.array([digest.hexdigest()])], names=[id_col, "digest"])

    kind = turns.schema[id_col].dataType.simpleString()
    return (turns.repartition(id_col).sortWithinPartitions(id_col, "place", "part").select(id_col, role_col, text_col)
            .mapInArrow(hashed, f"`{id_col}` {kind}, digest string"))
