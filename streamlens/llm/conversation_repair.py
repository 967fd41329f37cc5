"""Repairing the structure of conversations at the least cost.

A good conversation is empty, or one system turn at most and then user and assistant in
turn, ending with the assistant.  Turns can be kept, given another role or deleted, and
empty ones inserted.  The edits' initials in order are the audit of a repair; of the
cheapest repairs the one with the alphabetically first audit counts.

1.  Places between turns, each with the kind of turn that came last, are nodes; edits are
    arcs.  A pass from the end gives every node the cost still to come, and thereby the
    arcs of the cheapest repairs.
2.  Those arcs are ranked by their audits of one letter, then of 2, 4, 8 and more: an
    arc's rank with that of the arc so many steps on ranks audits of twice the length.
    Ranks pick the first arc, and the doubled pointers reach all steps of its path at once.

Turns are dealt out in order, so a conversation of any length is handled piece by piece.
A piece is summed up by its cost from each kind of turn to each; from these follow the
cost after and the state before every piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from streamlens.llm.stored import stored

GIVE_ROLE, DELETE, INSERT, TRUNCATED_STAYS = 1, 2, 5, 5
FAR = 1 << 40
#: What came last: nothing, the system, the user or the assistant; and what a new role or an inserted turn makes of it.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
TURN = np.array([USER, USER, ASSISTANT, USER])
ROLES = [None, None, "user", "assistant"]
#: A repair may end after nothing or after the assistant.
AT_END = (0, FAR, FAR, 0)
#: Faults of a turn; the first that holds counts.
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
BLANKS = r"\x20\x09-\x0D"
#: Initials of the edits in alphabetical order, as arcs are.
LETTERS = np.array(list("DIKR"))


def keep_costs() -> np.ndarray:
    """The cost of keeping a turn, by 4 * its fault + what its role makes of the state, and by the state before it."""
    costs = np.full((16, 4), FAR)
    for fault, extra in ((SOUND, 0), (TRUNCATED, TRUNCATED_STAYS)):
        costs[4 * fault + SYSTEM, NOTHING] = costs[4 * fault + ASSISTANT, USER] = extra
        costs[4 * fault + USER, [NOTHING, SYSTEM, ASSISTANT]] = extra
    return costs


KEEP = keep_costs()
NEW_ROLE = np.repeat([GIVE_ROLE, FAR, FAR, GIVE_ROLE + TRUNCATED_STAYS], 4)


class Paths(NamedTuple):
    """The chosen repair of each piece, one edit after another."""

    starts: np.ndarray  # where each piece's edits start, and their total
    letters: np.ndarray
    turns: np.ndarray  # the turn that an edit stands at, counted over all pieces
    after: np.ndarray  # the state after it
    costs: np.ndarray  # of each piece, from its start to the conversation's end
    ends: np.ndarray  # the state after each piece


def costs_to_go(turns: np.ndarray, starts: np.ndarray, at_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least cost from each place and state to the end, and the same if no turn is inserted at once.

    turns: the turns of all pieces as in :func:`keep_costs`.  Piece i has the places
    starts[i] + i to starts[i + 1] + i; at_end: what follows its last, by state.
    """
    pieces = len(starts) - 1
    direct, cost = np.zeros((2, len(turns) + pieces, 4), np.int64)
    lengths = np.diff(starts)
    by_length = np.argsort(-lengths, kind="stable")
    for back in range(int(lengths.max(initial=-1)) + 1):
        own = by_length[: np.searchsorted(-lengths[by_length], -back, side="right")]
        place = starts[own + 1] + own - back
        if back:
            turn, then = turns[starts[own + 1] - back], cost[place + 1]
            direct[place] = np.minimum(np.minimum(DELETE + then, KEEP[turn] + then[np.arange(len(own)), turn % 4][:, None]), NEW_ROLE[turn][:, None] + then[:, TURN])
        else:
            direct[place] = at_end[own]
        once = np.minimum(direct[place], INSERT + direct[place][:, TURN])
        cost[place] = np.minimum(direct[place], INSERT + once[:, TURN])
    return direct, cost


def best_paths(turns: np.ndarray, starts: np.ndarray, at_end: np.ndarray, before: np.ndarray) -> Paths:
    """The cheapest repair of each piece with the alphabetically first audit; ``before``: the state before each piece."""
    pieces = len(starts) - 1
    direct, cost = costs_to_go(turns, starts, at_end)
    last = starts[1:] + np.arange(pieces)
    inner = np.delete(np.arange(len(cost)), last)  # the place before each turn
    then, state = cost[inner + 1], np.arange(4)
    total = np.full((len(cost), 4, 4), FAR)  # place, state, edit
    total[inner, :, 0] = DELETE + then
    total[:, :, 1] = INSERT + cost[:, TURN]
    total[inner, :, 2] = KEEP[turns] + then[np.arange(len(turns)), turns % 4][:, None]
    total[inner, :, 3] = NEW_ROLE[turns][:, None] + then[:, TURN]
    best = total == cost[:, :, None]
    ended = np.zeros(len(cost), bool)
    ended[last] = True
    best[ended] &= (direct[ended] > cost[ended])[:, :, None]  # a piece ends as soon as it can
    place, at, edit = np.nonzero(best)
    role = np.zeros(len(cost), np.int64)
    role[inner] = turns % 4
    after = np.choose(edit, [at, TURN[at], role[place], TURN[at]])
    target = 4 * (place + (edit != 1)) + after
    # Arcs are in the order of their nodes, then of their letters; the arc past the last one ends all paths.
    end = len(place)
    first = np.full(4 * len(cost), end)
    node, begins = np.unique(4 * place + at, return_index=True)
    first[node] = begins  # edits at one node differ in their first letter, so one letter ranks them
    step = np.append(first[target], end)
    rank, length = np.append(edit + 1, 0), np.append(np.ones(end, np.int64), 0)
    pointers = [step]
    while (rank[step] > 0).any():
        rank = np.unique(rank * (end + 5) + rank[step], return_inverse=True)[1]  # the ended path ranks first, as 0
        length = length + length[step]
        step = step[step]
        pointers.append(step)
    ranked = np.lexsort((rank[:-1], 4 * place + at))
    first[node] = ranked[begins]
    start = first[4 * (starts[:-1] + np.arange(pieces)) + before]
    out = np.concatenate([[0], np.cumsum(length[start])])
    on = np.arange(out[-1]) - np.repeat(out[:-1], length[start])
    arc = np.repeat(start, length[start])
    for k, pointer in enumerate(pointers):
        arc = np.where(on >> k & 1, pointer[arc], arc)
    ends = np.array(before, np.int64)
    some = np.flatnonzero(length[start])
    ends[some] = after[arc[out[1:][some] - 1]]
    piece = np.searchsorted(last, place[arc])
    return Paths(out, edit[arc], place[arc] - piece, after[arc], cost[starts[:-1] + np.arange(pieces), before], ends)


def marked(conversations: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) with their fault; ``copy`` numbers equal turns of a conversation."""
    named = conversations.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    equal = Window.partitionBy("conv_id", F.xxhash64("role", "text"), F.xxhash64("text", "role")).orderBy("turn")
    fault = (F.when(~F.col("text").rlike(f"[^{BLANKS}]"), BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.col("text").rlike(rf"[.!?][{BLANKS}]*\z"), TRUNCATED).otherwise(SOUND))
    return named.withColumn("copy", F.row_number().over(equal)).withColumn("fault", fault)


def in_pieces(turns: DataFrame) -> DataFrame:
    """One row for each stretch of a conversation's turns that came in one batch, in the order of ``place``."""

    def gathered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = TaskContext.get().partitionId() << 32
        for frame in frames:
            if not len(frame):
                continue
            own, turn = frame["conv_id"].to_numpy(object), frame["turn"].to_numpy(object)
            new = np.append(True, own[1:] != own[:-1])
            starts = np.flatnonzero(new)
            kind = frame["role"].str[:1].map({"s": SYSTEM, "u": USER, "a": ASSISTANT}).fillna(NOTHING).to_numpy(np.int64)
            symbols = (4 * frame["fault"].to_numpy() + kind).astype(np.uint8)
            illegal = np.append(False, (kind[:-1] == NOTHING) | (kind[1:] != TURN[kind[:-1]])) & ~new
            numbered = frame["turn"].notna().to_numpy()
            distinct = numbered & (new | np.append(True, turn[1:] != turn[:-1]))
            spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(own)], strict=True))
            yield pd.DataFrame({
                "conv_id": own[starts], "place": place + np.arange(len(starts)), "symbols": [symbols[a:b].tobytes() for a, b in spans],
                "roles": [frame["role"].iloc[a:b].tolist() for a, b in spans], "texts": [frame["text"].iloc[a:b].tolist() for a, b in spans],
                "low": [next(iter(turn[a:b][numbered[a:b]]), None) for a, b in spans], "high": [turn[b - 1] for _, b in spans],
                "n_turns": np.add.reduceat(distinct, starts, dtype=np.int64), "illegal": np.add.reduceat(illegal, starts, dtype=np.int64)})
            place += len(starts)

    order = ["conv_id", "turn", "role", "text", "copy"]
    spread = turns.repartitionByRange("conv_id", "turn", "role", F.xxhash64("text"), "copy").sortWithinPartitions(*order)
    return spread.select(*(F.col(c).cast("string").alias(c) for c in order[:4]), "fault").mapInPandas(
        gathered, "conv_id string, place long, symbols binary, roles array<string>, texts array<string>, low string, high string, n_turns long, illegal long")


def joined(symbols: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The turns of some pieces, and where each piece's start."""
    return np.frombuffer(b"".join(symbols), np.uint8).astype(np.int64), np.concatenate([[0], np.cumsum(symbols.map(len))]).astype(np.int64)


def bounds(pieces: DataFrame) -> DataFrame:
    """For conversations in several pieces, what lies around each: place, at_end (costs by state) and before (a state).

    A conversation has a row here for each batch of its turns.
    """

    def transfers(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            turns, starts = joined(frame["symbols"])
            own = starts[:-1] + np.arange(len(frame))
            costs = [costs_to_go(turns, starts, np.tile(np.where(np.arange(4) == s, 0, FAR), (len(frame), 1)))[1][own] for s in range(4)]
            yield frame[["conv_id", "place"]].assign(costs=list(np.stack(costs, axis=2).reshape(-1, 16)))

    def costs_after(frame: pd.DataFrame) -> pd.DataFrame:
        frame, then, out = frame.sort_values("place", ascending=False), np.array(AT_END), []
        for costs in frame["costs"]:
            out.append(then)
            then = np.minimum((np.asarray(costs).reshape(4, 4) + then).min(axis=1), FAR)
        return frame[["conv_id", "place"]].assign(at_end=out)

    def end_states(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            turns, starts = joined(frame["symbols"])
            at_end = np.stack(frame["at_end"].to_list()) if len(frame) else np.zeros((0, 4), np.int64)
            ends = [best_paths(turns, starts, at_end, np.full(len(frame), s)).ends for s in range(4)]
            yield frame[["conv_id", "place", "at_end"]].assign(ends=list(np.stack(ends, axis=1)))

    def states_before(frame: pd.DataFrame) -> pd.DataFrame:
        frame, state, out = frame.sort_values("place"), NOTHING, []
        for ends in frame["ends"]:
            out.append(state)
            state = int(ends[state])
        return frame[["place", "at_end"]].assign(before=out)

    several = pieces.groupBy("conv_id").agg(F.count("*").alias("n"), F.min("place").alias("low"), F.max("place").alias("high")).where("n > 1")
    cut = pieces.select("conv_id", "place", "symbols").join(several.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id"))).select("conv_id", "place", "symbols")
    after = cut.mapInPandas(transfers, "conv_id string, place long, costs array<long>").groupBy("conv_id").applyInPandas(costs_after, "conv_id string, place long, at_end array<long>")
    ends = cut.join(after.drop("conv_id"), "place").mapInPandas(end_states, "conv_id string, place long, at_end array<long>, ends array<long>")
    return ends.groupBy("conv_id").applyInPandas(states_before, "place long, at_end array<long>, before int")


def repair(conversations: DataFrame) -> DataFrame:
    """Turns (conv_id, turn, role, text) as repaired conversations, in one or more pieces each.

    Turns go by ``turn``, nulls first, ties by role and text.  A null role or text counts
    as one blank.  Blank turns and repeated ones (role and text seen earlier) must go;
    a truncated turn, without a mark at its end, may stay at a cost.

    Per piece: conv_id; place, its order; whole, whether it is all of the conversation;
    the turns' smallest and largest number (low, high), how many differ (n_turns), and
    how many neighbours don't follow each other (illegal); symbols; cost, from here to
    the end; audit; and the repaired roles and texts.
    """
    pieces = stored(in_pieces(marked(conversations)), "conversation-pieces")
    around = stored(bounds(pieces), "conversation-bounds")

    def repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            turns, starts = joined(frame["symbols"])
            at_end = np.array([AT_END if x is None else x for x in frame["at_end"]], np.int64)
            found = best_paths(turns, starts, at_end, frame["before"].fillna(NOTHING).to_numpy(np.int64))
            every_role, every_text = (np.array([x for own in frame[c] for x in own], dtype=object) for c in ("roles", "texts"))
            letters = LETTERS[found.letters]
            roles, texts = [], []
            for a, b in zip(found.starts[:-1], found.starts[1:], strict=True):
                stay = [(x, t, s) for x, t, s in zip(letters[a:b].tolist(), found.turns[a:b].tolist(), found.after[a:b].tolist(), strict=True) if x != "D"]
                roles.append([every_role[t] if x == "K" else ROLES[s] for x, t, s in stay])
                texts.append(["" if x == "I" else every_text[t] for x, t, s in stay])
            yield frame.drop(columns=["at_end", "before"]).assign(
                whole=frame["before"].isna(), cost=found.costs, roles=roles, texts=texts,
                audit=["".join(letters[a:b]) for a, b in zip(found.starts[:-1], found.starts[1:], strict=True)])

    schema = StructType([*pieces.schema.fields, *StructType.fromDDL("whole boolean, cost long, audit string").fields])
    done = pieces.join(around, "place", "left").select(*pieces.columns, "at_end", "before").mapInPandas(repaired, schema)
    return done.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))


def report(conversations: DataFrame) -> DataFrame:
    """Per conversation its faults, the cost and audit of its repair, and a digest of the repaired turns.

    conv_id; gaps, turn numbers missing between the smallest and the largest; blank,
    duplicate and truncated turns; illegal, neighbours that can't follow each other;
    cost; audit; repaired_sha256, of ``role:text`` lines.  Turns of a conversation in
    several pieces are digested one piece after another, never held together.
    """
    lines = F.array_join(F.zip_with("roles", "texts", lambda r, t: F.concat(r, F.lit(":"), t)), "\n")
    pieces = repair(conversations).withColumn("lines", lines)
    pieces = pieces.withColumn("digest", F.when(F.col("whole"), F.sha2(F.col("lines").cast("binary"), 256)))
    pieces = pieces.withColumns({"lines": F.when(~F.col("whole"), F.col("lines")), "some": F.size("roles") > 0})

    def told(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict | None = None
        for frame in frames:
            out = []
            for p in frame.itertuples():
                if held is None or held["conv_id"] != p.conv_id:
                    if held is not None:
                        out.append(finished(held))
                    held = {"conv_id": p.conv_id, "cost": p.cost, "sums": np.zeros(5, np.int64), "low": None, "high": None, "last": None, "audit": [], "digest": p.digest, "hash": hashlib.sha256(), "any": False}
                add(held, p)
            if out:
                yield pd.DataFrame(out, columns=names)
        if held is not None:
            yield pd.DataFrame([finished(held)], columns=names)

    def add(held: dict, p) -> None:
        faults = np.bincount(np.frombuffer(p.symbols, np.uint8) >> 2, minlength=4)
        first, last = p.symbols[0] & 3, p.symbols[-1] & 3
        crossing = held["last"] is not None and (held["last"] == NOTHING or first != TURN[held["last"]])
        again = p.low is not None and held["high"] == p.low
        held["sums"] += [faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], p.illegal + crossing, p.n_turns - again]
        if p.low is not None:
            held["low"], held["high"] = held["low"] or p.low, p.high
        held["last"] = last
        held["audit"].append(p.audit)
        if p.lines is not None and p.some:
            held["hash"].update((("\n" if held["any"] else "") + p.lines).encode())
            held["any"] = True

    def finished(held: dict) -> tuple:
        blank, duplicate, truncated, illegal, n_turns = held["sums"].tolist()
        gaps = 0 if held["low"] is None else int(held["high"]) - int(held["low"]) + 1 - n_turns
        return held["conv_id"], gaps, blank, duplicate, truncated, illegal, held["cost"], "".join(held["audit"]), held["digest"] or held["hash"].hexdigest()

    new = StructType.fromDDL("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    names = ["conv_id", *new.names]
    slim = pieces.withColumn("conv_id", F.col("conv_id").cast("string")).drop("roles", "texts", "whole")
    done = slim.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(told, StructType([StructField("conv_id", slim.schema["conv_id"].dataType), *new.fields]))
    return done.withColumn("conv_id", F.col("conv_id").cast(conversations.schema["conv_id"].dataType))
