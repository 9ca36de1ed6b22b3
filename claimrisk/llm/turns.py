"""Repair of conversations whose turns are missing, repeated, cut off or by the wrong speaker.

A sound conversation is an optional system turn, then pairs of user and assistant. Its turns are aligned with each
string of roles of that form that can still be the cheapest, as in the edit distance of Wagner and Fischer. Only cells
that the best cost so far allows are filled (Ukkonen's bands). Of equally cheap repairs, the one whose edits come first
in the alphabet counts.

Long conversations are cut into blocks of turns. A block is aligned for every role that may come before and after it,
and the blocks are then chained. So a conversation of any length is spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimrisk.llm.storage import saved
from claimrisk.llm.words import as_list

BLOCK = 24
SPACES = " \t\n\v\f\r"
#: What is wrong with a turn; blank and repeated turns have to go.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
DELETE, INSERT, REROLE, KEPT_TRUNCATED = 3, 2, 2, 1
#: The role before a block: none yet, system, user or assistant; other roles have no place.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}


def _next(state: int) -> int:
    return ASSISTANT if state == USER else USER


# A turn's code is a letter that stands for its role (0 for others than the three) and its fault.
def _read(codes: str) -> list[tuple[int, int]]:
    return [divmod(ord(c) - 97, 4)[::-1] for c in codes]


def _aligned(turns: list[tuple[int, int]], target: tuple[int, ...], closed: bool, bound: float) -> tuple[float, str] | None:
    """The cheapest edits of ``turns`` into ``target`` and their cost, unless that is above ``bound``.

    Without ``closed`` more turns follow, and what is inserted after the last turn belongs to them.
    """
    n, m, none = len(turns), len(target), float("inf")

    def least(left: int, right: int) -> int:
        return DELETE * (left - right) if left > right else INSERT * (right - left)

    costs = [[none] * (m + 1) for _ in range(n + 1)]
    costs[n][m] = 0
    if closed:
        for j in range(m - 1, -1, -1):
            costs[n][j] = costs[n][j + 1] + INSERT if target[j] != SYSTEM else none
    for i in range(n - 1, -1, -1):
        role, fault = turns[i]
        here, below = costs[i], costs[i + 1]
        for j in range(m, -1, -1):
            if least(i, j) + least(n - i, m - j) > bound:
                continue
            best = below[j] + DELETE
            if j < m:
                want = target[j]
                if want != SYSTEM:
                    best = min(best, here[j + 1] + INSERT)
                if fault < BLANK and (role == want or want != SYSTEM):
                    best = min(best, below[j + 1] + (0 if role == want else REROLE) + (fault == TRUNCATED) * KEPT_TRUNCATED)
            here[j] = best
    if costs[0][0] > min(bound, 1e15):
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:  # of the edits that keep the cost, D comes before I, K and R
        now = costs[i][j]
        if i < n and costs[i + 1][j] + DELETE == now:
            edits.append("D")
            i += 1
        elif j < m and target[j] != SYSTEM and costs[i][j + 1] + INSERT == now:
            edits.append("I")
            j += 1
        else:
            edits.append("K" if turns[i][0] == target[j] else "R")
            i, j = i + 1, j + 1
    return costs[0][0], "".join(edits)


@lru_cache(maxsize=100_000)
def align(codes: str, start: int = START, closed: bool = True) -> dict[int, tuple[float, str]]:
    """The cheapest edits of a block after the role ``start``, by the role that it then ends with.

    Every length of the target is tried that can match the best cost so far. A closed block must end a sound conversation.
    """
    turns = _read(codes)
    lost = sum(fault >= BLANK for _, fault in turns)
    rest = len(turns) - lost

    def least(length: int) -> int:
        return DELETE * lost + (DELETE * (rest - length) if rest > length else INSERT * (length - rest))

    best: dict[int, tuple[float, str]] = {}
    for length in sorted(range(2 * len(turns) + 2), key=least):
        for opening in ((), (SYSTEM,)) if start == START and length else ((),):
            target = list(opening)
            while len(target) < length:
                target.append(_next(target[-1] if target else start))
            end = target[-1] if target else start
            bound = best[end][0] if end in best else float("inf")
            if (closed and end not in (START, ASSISTANT)) or least(length) > bound:
                continue
            found = _aligned(turns, tuple(target), closed, bound)
            if found is not None and (end not in best or found < best[end]):
                best[end] = found
    return best


def chain(blocks: list[str]) -> list[tuple[int, int]]:
    """The roles before and after each block of a conversation in its cheapest repair."""
    options = [[align(codes, s, k == len(blocks) - 1) for s in range(4)] for k, codes in enumerate(blocks)]
    none = float("inf")
    to_go = [[0.0] * 4]
    for own in reversed(options):
        to_go.append([min((cost + to_go[-1][end] for end, (cost, _) in ways.items()), default=none) for ways in own])
    to_go.reverse()
    state, out = START, []
    for k, own in enumerate(options):
        # no block's edits begin with all of another way's, so comparing them block by block is enough
        _, end = min((edits, end) for end, (cost, edits) in own[state].items() if cost + to_go[k + 1][end] == to_go[k][state])
        out.append((state, end))
        state = end
    return out


# ------------------------------------------------------------------ Spark steps


def _coded(rows: DataFrame) -> DataFrame:
    """(conv, turn, role, text, code): each turn with its role and first fault as a letter."""
    again = Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn"))
    bare = F.rtrim("text", F.lit(SPACES))
    fault = (F.when(bare == "", BLANK).when(F.row_number().over(again) > 1, DUPLICATE)
             .when(~F.substring(bare, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(SOUND))
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(0)
    return rows.select("conv", "turn", "role", "text", F.char(97 + role + 4 * fault).alias("code"))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns as one row per block, with the codes as one string.

    ``whole`` says that a block is a conversation. The first and last one of a task may go on in another.
    """
    rest, number, joined = None, 0, True  # whether the next conversation may have begun before

    def cut(table: pa.Table, last: bool) -> tuple[pa.RecordBatch | None, pa.Table]:
        nonlocal number, joined
        conv = table["conv"].combine_chunks()
        codes = conv.dictionary_encode().indices.to_numpy(zero_copy_only=False)
        heads = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else np.zeros(0, int)
        sizes = np.diff(np.append(heads, len(codes)))
        done = len(heads) if last else max(0, len(heads) - 1)
        # whole blocks of the unfinished conversation can go already, but not its end
        ready = 0 if last or not len(heads) else (sizes[-1] - 1) // BLOCK * BLOCK
        starts, whole = [], []
        for k in range(done):
            edge = (joined and k == 0) or (last and k == len(heads) - 1) or sizes[k] > BLOCK
            for at in range(heads[k], heads[k] + sizes[k], BLOCK):
                starts.append(at)
                whole.append(not edge)
        stop = len(codes) if last else heads[-1] + ready if len(heads) else 0
        for at in range(stop - ready, stop, BLOCK):
            starts.append(at)
            whole.append(False)
        if not starts:
            return None, table
        joined = ready > 0
        offsets = pa.array(np.append(starts, stop).astype(np.int32))
        columns = {c: table[c].combine_chunks().slice(0, stop) for c in ("turn", "role", "text", "code")}
        letters = "".join(as_list(columns["code"]))
        out = pa.RecordBatch.from_arrays(
            [conv.take(pa.array(starts)), pa.array(np.arange(number, number + len(starts))), pa.array(whole),
             pa.array([letters[a:b] for a, b in zip(starts, [*starts[1:], stop])]),
             *[pa.ListArray.from_arrays(offsets, columns[c]) for c in ("turn", "role", "text")]],
            names=["conv", "block", "whole", "codes", "turn", "role", "text"])
        number += len(starts)
        return out, table.slice(stop)

    for batch in batches:
        table = pa.Table.from_batches([batch])
        out, rest = cut(table if rest is None else pa.concat_tables([rest, table]), last=False)
        if out is not None:
            yield out
    if rest is not None and rest.num_rows:
        yield cut(rest, last=True)[0]


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For the sorted blocks of cut conversations: their place, roles before and after, and the turn before."""
    names = ["part", "block", "piece", "start", "end", "closed", "before", "before_turn"]

    def finished(rows: list[tuple]) -> pa.RecordBatch:
        ways = chain([r[3] for r in rows])
        codes, turns = [None, *[r[3][-1] for r in rows[:-1]]], [None, *[r[4] for r in rows[:-1]]]
        out = [(r[1], r[2], k, *ways[k], k == len(rows) - 1, codes[k], turns[k]) for k, r in enumerate(rows)]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

    rows: list[tuple] = []
    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if rows and row[0] != rows[-1][0]:
                yield finished(rows)
                rows = []
            rows.append(row)
    if rows:
        yield finished(rows)


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_COUNTS = ("low", "high", "n_turns", "blank", "duplicate", "truncated", "illegal", "cost")


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the cheapest edits to blocks, and count what was wrong with them."""
    for batch in batches:
        out = []
        for codes, turn, role, text, start, end, closed, before, before_turn in zip(
                *[batch.column(c).to_pylist() for c in ("codes", "turn", "role", "text", "start", "end", "closed",
                                                        "before", "before_turn")]):
            ways = align(codes, start, closed)
            cost, edits = min(ways.values()) if end is None else ways[end]
            state, at, turns = start, 0, []
            for edit in edits:
                if edit in "KR":
                    kept = edit == "K"
                    state = _read(codes[at])[0][0] if kept else _next(state)
                    turns.append({"role": role[at] if kept else ROLE_NAMES[state], "text": text[at]})
                elif edit == "I":
                    state = _next(state)
                    turns.append({"role": ROLE_NAMES[state], "text": ""})
                at += edit != "I"
            read = _read((before or "") + codes)
            pairs = sum((a, b) not in ((SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER))
                        for (a, _), (b, _) in zip(read, read[1:]))
            faults = [f for _, f in read[1 if before else 0:]]
            known = {t for t in turn if t is not None}
            out.append((min(known, default=None), max(known, default=None), len(known - {before_turn}),
                        faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), pairs, int(cost), edits, turns))
        columns = list(zip(*out)) if out else [[] for _ in range(10)]
        types = [pa.int64()] * 8 + [pa.string(), _TURNS]
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), batch.column("piece"), batch.column("closed"), *[pa.array(list(c), t) for c, t in zip(columns, types)]],
            names=["conv", "piece", "closed", *_COUNTS, "audit", "turns"])


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """The repaired turns of every conversation, with what was wrong and the edits.

    Turns come in the order of their number, nulls first, then by role and text. A turn's first fault counts: blank,
    duplicate (same role and text earlier in the conversation) or truncated (doesn't end with ``.``, ``!`` or ``?``). Keeping
    costs 0, changing the role 2, deleting 3 and inserting an empty turn 2. Blank and duplicate turns are deleted, and a
    truncated one that stays costs 1. Rows without an id are left out.

    Returns one row per conversation, or several pieces for a long one: (id, piece, closed, low, high, n_turns, blank,
    duplicate, truncated, illegal, cost, audit, turns). Counts and costs of pieces add up, and ``closed`` marks the last piece.
    ``low``, ``high`` and ``n_turns`` describe the turn numbers, ``illegal`` counts neighbours that can't follow each other,
    and ``audit`` has the first letter of each edit. Null roles and texts read as empty. Other columns are ignored.
    """
    own = rows.select(F.col(id_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
                      *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((role_col, "role"), (text_col, "text"))]).where("conv is not null")
    order = ["conv", "turn", "role", "text", "code"]
    id_type = own.schema["conv"].dataType.simpleString()
    blocks = saved(
        _coded(own).repartitionByRange(*order[:4]).sortWithinPartitions(*order).mapInArrow(
            _blocks, f"conv {id_type}, block long, whole boolean, codes string, turn array<long>, role array<string>, text array<string>")
        .withColumn("part", F.spark_partition_id()), "blocks")
    cut = blocks.where("not whole")
    chained = (cut.select("conv", "part", "block", "codes", F.element_at("turn", -1).alias("last"))
               .repartition("conv").sortWithinPartitions("conv", "part", "block").mapInArrow(
        _chained, "part int, block long, piece long, start int, end int, closed boolean, before string, before_turn long"))
    columns = ["conv", "codes", "turn", "role", "text", "piece", "start", "end", "closed", "before", "before_turn"]
    whole = blocks.where("whole").selectExpr(
        "*", "0L AS piece", f"{START} AS start", "CAST(NULL AS int) AS end", "true AS closed", "CAST(NULL AS string) AS before",
        "CAST(NULL AS long) AS before_turn")
    ready = whole.select(*columns).union(cut.join(chained, ["part", "block"]).select(*columns))
    return ready.mapInArrow(_repaired, f"conv {id_type}, piece long, closed boolean, " + ", ".join(f"{c} long" for c in _COUNTS)
                            + ", audit string, turns array<struct<role: string, text: string>>").withColumnRenamed("conv", id_col)


def _joined_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted pieces of conversations as one row each; texts are only hashed, so none is held whole."""
    now, low, high, sums, audit, digest, any_turn = None, None, None, [], [], None, False
    for batch in batches:
        for row in batch.to_pylist():
            if row["piece"] == 0:
                now, low, high, sums, audit, digest, any_turn = row["id"], None, None, [0] * 6, [], hashlib.sha256(), False
            low, high = (f([x for x in pair if x is not None], default=None)
                         for f, pair in ((min, (low, row["low"])), (max, (high, row["high"]))))
            sums = [a + row[c] for a, c in zip(sums, _COUNTS[2:])]
            audit.append(row["audit"])
            for turn in row["turns"]:
                digest.update((("\n" if any_turn else "") + f"{turn['role']}:{turn['text']}").encode())
                any_turn = True
            if row["closed"]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([now], batch.schema.field("id").type), pa.array([low], pa.int64()), pa.array([high], pa.int64()),
                     *[pa.array([x], pa.int64()) for x in sums], pa.array(["".join(audit)]), pa.array([digest.hexdigest()])],
                    names=["id", *_COUNTS, "audit", "repaired_sha256"])


def repair_report(repaired: DataFrame, ids: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per distinct id of ``ids``, also for conversations without any turn.

    Adds up the pieces of ``repair_conversations``. ``gaps`` counts the missing turn numbers, and ``repaired_sha256`` is the
    digest of the repaired turns as ``role:text`` lines.
    """
    repaired = saved(repaired, "repaired")
    single = F.col("closed") & (F.col("piece") == 0)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    columns = [F.col(id_col).alias("id"), *_COUNTS, "audit"]
    id_type = repaired.schema[id_col].dataType.simpleString()
    joined = repaired.where(~single).withColumnRenamed(id_col, "id").repartition("id").sortWithinPartitions("id", "piece").mapInArrow(
        _joined_pieces, f"id {id_type}, " + ", ".join(f"{c} long" for c in _COUNTS) + ", audit string, repaired_sha256 string")
    every = repaired.where(single).select(*columns, F.sha2(lines, 256).alias("repaired_sha256")).union(joined)
    zero = F.lit(0).cast(T.LongType())
    return ids.select(F.col(id_col).alias("id")).distinct().join(every, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce(F.expr("high - low + 1 - n_turns"), zero).alias("gaps"),
        *[F.coalesce(c, zero).alias(c) for c in _COUNTS[3:]], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
