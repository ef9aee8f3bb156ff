"""Repair of dialogues that lost, repeated or cut turns, by the cheapest edits that make speakers alternate."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
LEGAL = {"su", "ua", "au"}
# Where a dialogue may stand: at its start, after a system turn, after a user turn, after an assistant turn. It may
# end at its start or after an assistant turn. From each place, where a turn of each kind leads:
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
PLACES = len(NEXT)
ROLES = {"u": "user", "a": "assistant"}
RELABEL, DELETE, INSERT, CUT = 2, 3, 2, 1

RESULT = "conv long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role and text): blank, duplicate of an earlier turn, truncated, or none."""
    seen, found = set(), []
    for turn in turns:
        end = turn[1].rstrip(BLANKS)[-1:]
        found.append("blank" if not end else "duplicate" if turn in seen else "truncated" if end not in ".!?" else "")
        seen.add(turn)
    return found


def cheapest(turns: list[tuple[str, str]], found: list[str]) -> tuple[int, list[tuple[int, str, int]]]:
    """The least cost of a repair, and every edit that lies on a cheapest way to the end: node, initial, next node.

    Node ``PLACES * i + p`` stands before turn i in place p.
    """
    n = len(turns)
    costs = [0, 2 * INSERT, INSERT, 0]  # after a user turn an answer is missing, after a system turn both
    arcs = [(PLACES * n + p, "I", PLACES * n + p + 1) for p in (1, 2)]
    for i in range(n - 1, -1, -1):
        here, after, kind = PLACES * i, PLACES * (i + 1), turns[i][0][:1]
        cut, must_go = CUT * (found[i] == "truncated"), found[i] in ("blank", "duplicate")
        ways = []
        for p, moves in enumerate(NEXT):
            ways.append([(costs[p] + DELETE, "D", after + p)])
            if not must_go:
                ways[p] += [(costs[q] + cut, "K", after + q) for k, q in moves.items() if k == kind]
                ways[p] += [(costs[q] + cut + RELABEL, "R", after + q) for k, q in moves.items() if k in ROLES]
        costs = [min(way)[0] for way in ways]
        for _ in range(2):  # two insertions in a row reach any place
            costs = [min(costs[p], *[costs[q] + INSERT for k, q in moves.items() if k in ROLES]) for p, moves in enumerate(NEXT)]
        for p, moves in enumerate(NEXT):
            ways[p] += [(costs[q] + INSERT, "I", here + q) for k, q in moves.items() if k in ROLES]
            arcs += [(here + p, edit, node) for cost, edit, node in ways[p] if cost == costs[p]]
    return costs[0], arcs


def first_arcs(nodes: int, source: np.ndarray, target: np.ndarray, *order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node its least arc (-1: none) and where that leads; without arcs a node leads to itself."""
    by = np.lexsort((*order[::-1], source))
    found, first = np.unique(source[by], return_index=True)
    arc, follow = np.full(nodes, -1), np.arange(nodes)
    arc[found] = by[first]
    follow[found] = target[by[first]]
    return arc, follow


def doubled(follow: np.ndarray) -> list[np.ndarray]:
    """Pointers 1, 2, 4, ... edits on, until all paths have ended."""
    jumps = [follow]
    while not np.array_equal(jumps[-1], further := jumps[-1][jumps[-1]]):
        jumps.append(further)
    return jumps


def least_edits(nodes: int, source: np.ndarray, edit: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each node the first edit of its least audit, and the doubled pointers along these audits.

    Nodes are ranked by their next 1, 2, 4, ... edits: the rank by twice as many is that of a node's own rank and
    of the rank of the node that its pointer reaches. An edit leads from a node to one node only, so the first
    pointers follow the least edits. The full ranks then choose each node's arc.
    """
    arc, follow = first_arcs(nodes, source, target, edit)
    rank = np.where(arc < 0, 0, edit[arc]).astype(np.int64) if len(edit) else np.zeros(nodes, np.int64)
    for jump in doubled(follow):
        rank = np.unique(rank * (rank.max() + 1) + rank[jump], return_inverse=True)[1]
    arc, follow = first_arcs(nodes, source, target, edit, rank[target])
    return arc, doubled(follow)


def repaired(turns: list[tuple[str, str]], edits: str) -> list[str]:
    """The turns that remain, as ``role:text``."""
    place, i, out = 0, 0, []
    for edit in edits:
        role, text = turns[i] if edit != "I" else ("", "")
        i += edit != "I"
        if edit == "D":
            continue
        if edit != "K":
            role = next(ROLES[k] for k in NEXT[place] if k in ROLES)
        place = NEXT[place][role[0]]
        out.append(f"{role}:{text}")
    return out


def repair_turns(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Find the faults of every dialogue and the cheapest edits that mend it.

    Returns one row for each conversation: gaps (missing turn numbers between the first and the last), blank,
    duplicate and truncated (turns by their first fault), illegal (neighbours whose roles may not follow each
    other), cost, audit (the edits' initials: Keep, Relabel, Delete, Insert; the least in byte order among equally
    cheap ones) and repaired_sha256 of the mended dialogue, one ``role:text`` for each line.

    Mended dialogues are empty, or an optional system turn and then user and assistant turns in pairs. Blank turns
    and duplicates are always deleted. Turns go by their number, null first, then by role and text; null roles and
    texts are one space, and an empty role fits nowhere. Rows marked by an optional column ``dropped`` don't count,
    but a conversation of such rows only is still returned, as empty. Null conversation ids are one conversation. A dialogue's
    turns meet in one task, as its text is hashed in order. Other columns are not read.
    """
    space = F.lit(" ")
    row = F.struct(F.col(turn).cast("long").alias("turn"), F.coalesce(F.col(role), space).alias("role"), F.coalesce(F.col(text), space).alias("text"))
    if "dropped" in turns.columns:
        row = F.when(~F.col("dropped"), row)
    dialogues = turns.groupBy(F.col(conversation).cast("long").alias("conv")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    return dialogues.mapInArrow(_repair, RESULT).withColumnRenamed("conv", conversation)


def _repair(batches):
    for batch in batches:
        dialogues = [[(t["turn"], t["role"], t["text"]) for t in d] for d in batch["turns"].to_pylist()]
        spoken = [[turn[1:] for turn in d] for d in dialogues]
        found = [faults(turns) for turns in spoken]
        costs, arcs, starts = [], [], [0]
        for turns, fault in zip(spoken, found, strict=True):
            cost, ways = cheapest(turns, fault)
            costs.append(cost)
            arcs += [(starts[-1] + a, ord(edit), starts[-1] + b) for a, edit, b in ways]
            starts.append(starts[-1] + PLACES * (len(turns) + 1))
        source, edit, target = np.array(arcs, np.int64).reshape(-1, 3).T
        arc, jumps = least_edits(starts[-1], source, edit, target)
        rows = []
        for i, (turns, fault) in enumerate(zip(spoken, found, strict=True)):
            path = np.array(starts[i : i + 1])
            for jump in jumps:
                if arc[path[-1]] < 0:
                    break
                path = np.concatenate([path, jump[path]])
            audit = bytes(edit[arc[path[arc[path] >= 0]]].astype(np.uint8)).decode()
            numbers = {t[0] for t in dialogues[i]} - {None}
            pairs = zip(turns, turns[1:])
            rows.append(
                {
                    "conv": batch["conv"][i].as_py(),
                    "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                    **{name: fault.count(name) for name in ("blank", "duplicate", "truncated")},
                    "illegal": sum(a[0][:1] + b[0][:1] not in LEGAL for a, b in pairs),
                    "cost": costs[i],
                    "audit": audit,
                    "repaired_sha256": sha256("\n".join(repaired(turns, audit)).encode()).hexdigest(),
                }
            )
        schema = pa.schema([(n, pa.string() if n in ("audit", "repaired_sha256") else pa.int64()) for n in (c.split()[0] for c in RESULT.split(", "))])
        yield pa.RecordBatch.from_pylist(rows, schema=schema)
