"""Repair and rendering of chat transcripts.

A legal chat is an optional system turn, then user and assistant in alternation, ending with the
assistant. Dynamic programming over this small automaton finds the cheapest way to make a
transcript legal: turns are merged with the one before, given another role, or preceded by empty
turns. Each row is rendered on its own; a conversation's rows in order make up its prompt.

Long conversations are split. A part's effect is a table of the least cost between any two
states, so parts are summed up apart, joined by their tables, and then repaired apart.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sales_mart.operators.ranking import with_global_position
from sales_mart.session import checkpointed

ROLES = ("system", "user", "assistant")
START = 3  # states 0 to 2: the last turn had that role
NEXT = {START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
MERGE, INSERT, RELABEL = 1.0, 2.0, 3.0
ROWS_AT_ONCE = 8192
_MARKER = re.compile(r"<\|(im_start|im_end)\|>")


def _openings(state: int) -> dict[int, tuple[int, ...]]:
    """Per role that a new turn can have after ``state``: the empty turns to insert before it."""
    found: dict[int, tuple[int, ...]] = {}
    paths = [(state, ())]
    for at, inserted in paths:  # grows while it runs, shortest paths first
        for role in NEXT[at]:
            if role not in found:
                found[role] = inserted
                paths.append((role, (*inserted, role)))
    return found


def _moves(role: int | None) -> list[tuple[int, int, float, bool, tuple[int, ...]]]:
    """All ways to take in a turn: state before and after, cost, merged or not, inserted turns.
    A turn without a known role takes any at the price of a merge."""
    moves = []
    for state in (*range(len(ROLES)), START):
        for new in range(len(ROLES)):
            label = 0.0 if new == role else MERGE if role is None else RELABEL
            if state == new:
                moves.append((state, new, label + MERGE, True, ()))
            if new in (opened := _openings(state)):
                moves.append((state, new, label + INSERT * len(opened[new]), False, opened[new]))
    return moves


_MOVES = {role: _moves(ROLES.index(role) if role in ROLES else None) for role in (*ROLES, None)}
END_COST = np.array([2 * INSERT, INSERT, 0.0, 0.0])  # empty turns up to the assistant's; no turns: nothing


def _known(role: str | None) -> str | None:
    role = (role or "").strip().lower()
    return role if role in ROLES else None


def cost_table(roles: list[str | None]) -> np.ndarray:
    """Least cost from each state before the turns to each state after them."""
    table = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        after = np.full((4, 4), np.inf)
        for state, new, cost, _, _ in _MOVES[_known(role)]:
            np.minimum(after[:, new], table[:, state] + cost, out=after[:, new])
        table = after
    return table


def repair(roles: list[str | None], enter: int = START, leave: int | None = None) -> list[tuple[str, bool, tuple[str, ...], float]]:
    """The cheapest repair: per turn its role, whether it joins the turn before, the empty turns
    inserted before it, and its cost. ``leave`` is the state to end in; None is a legal end.
    Of equal costs the first in the order of roles wins."""
    costs, steps = np.full(4, np.inf), []
    costs[enter] = 0
    for role in roles:
        after, step = np.full(4, np.inf), [None] * 4
        for move in _MOVES[_known(role)]:
            if costs[move[0]] + move[2] < after[move[1]]:
                after[move[1]], step[move[1]] = costs[move[0]] + move[2], move
        costs = after
        steps.append(step)
    state = int(np.argmin(costs + END_COST)) if leave is None else leave
    out = []
    for step in reversed(steps):
        before, new, cost, merged, inserted = step[state]
        out.append((ROLES[new], merged, tuple(ROLES[i] for i in inserted), cost))
        state = before
    return out[::-1]


def _plain(text: str | None) -> str:
    """A turn's text with the markers of turns spelled apart, so that it can neither close its turn
    nor open another."""
    return _MARKER.sub(r"<| \1 |>", text or "")


def _render(role: str, merged: bool, inserted: tuple[str, ...], text: str, first: bool, last: bool) -> str:
    """One turn's share of the prompt. A turn is closed by the one that opens after it."""
    if merged:
        shown = "\n" + text
    else:
        shown = ("" if first else "<|im_end|>\n") + "".join(f"<|im_start|>{r}\n<|im_end|>\n" for r in inserted) + f"<|im_start|>{role}\n{text}"
    if last:
        missing = {"system": ("user", "assistant"), "user": ("assistant",), "assistant": ()}[role]
        shown += "<|im_end|>\n" + "".join(f"<|im_start|>{r}\n<|im_end|>\n" for r in missing)
    return shown


def _cost_tables(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("position")
    found = [(conv, own["block"].iloc[0], cost_table(own["role"].tolist()).ravel().tolist())
             for conv, own in rows.groupby("conv", dropna=False, sort=False)]
    return pd.DataFrame(found, columns=["conv", "block", "costs"])


def _choose_states(parts: pd.DataFrame) -> pd.DataFrame:
    """For one long conversation: the states between its parts on the cheapest way through."""
    parts = parts.sort_values("block")
    costs, backs = np.where(np.arange(4) == START, 0.0, np.inf), []
    for table in parts["costs"]:
        ways = costs[:, None] + np.array(table).reshape(4, 4)
        backs.append(ways.argmin(axis=0))
        costs = ways.min(axis=0)
    states = [int(np.argmin(costs + END_COST))]
    for back in reversed(backs):
        states.append(int(back[states[-1]]))
    states = states[::-1]
    return parts[["conv", "block"]].assign(enter=states[:-1], leave=states[1:], ends=parts["block"] == parts["block"].max())


def _repair_block(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("position")
    out = []
    for _, own in rows.groupby("conv", dropna=False, sort=False):
        enter, leave, ends = own["enter"].iloc[0], own["leave"].iloc[0], own["ends"].iloc[0]
        fixed = repair(own["role"].tolist(), int(enter), None if leave < 0 else int(leave))
        for i, ((role, merged, inserted, cost), text) in enumerate(zip(fixed, own["text"])):
            shown = _render(role, merged, inserted, _plain(text), i == 0 and enter == START, bool(ends) and i == len(fixed) - 1)
            out.append((role, merged, len(inserted), cost, shown))
    found = pd.DataFrame(out, columns=["new_role", "merged", "inserted_before", "cost", "rendered"], index=rows.index)
    return pd.concat([rows[["conv", "turn", "position", "role"]], found], axis=1)


def repair_chats(turns: DataFrame, rows_at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Make every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) legal at the
    least cost and render it.

    Returns one row per turn: ``conv_id``, ``turn``, ``position`` (order over all rows), ``role``,
    ``new_role``, ``merged`` (joins the turn before), ``inserted_before`` (empty turns), ``cost``
    and ``rendered``. A conversation's ``rendered`` in order of ``position`` is its prompt.

    Markers of turns inside a text, ``<|im_start|>`` and ``<|im_end|>``, are rendered with spaces
    inside, as ``<| im_start |>``.

    Turns are ordered by ``turn`` (null first), then role and text; repeated rows are turns of
    their own. Unknown and null roles take the cheapest role, null texts are empty, and rows
    without a ``conv_id`` form one conversation. No task holds more than ``rows_at_once`` turns,
    however long a conversation is.
    """
    types = {c: turns.schema[c].dataType for c in ("conv_id", "turn")}
    ordered = with_global_position(turns.select("conv_id", "turn", "role", "text"), [F.col(c) for c in ("conv_id", "turn", "role", "text")])
    # Ids travel as text: pandas would turn whole numbers with nulls into floating point.
    rows = ordered.select(F.col("conv_id").cast("string").alias("conv"), F.col("turn").cast("string").alias("turn"), "role", "text",
                          "position", F.floor(F.col("position") / rows_at_once).alias("block"))
    extent = rows.groupBy("conv").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high")
    # At most one conversation crosses each border between blocks.
    long_ones = rows.join(extent, rows["conv"].eqNullSafe(extent["conv"]), "left_semi").select("conv", "block", "position", "role")
    tables = long_ones.groupBy("block").applyInPandas(_cost_tables, "conv string, block long, costs array<double>")
    states = checkpointed(tables.groupBy("conv").applyInPandas(_choose_states, "conv string, block long, enter int, leave int, ends boolean"))
    states = states.withColumnsRenamed({"conv": "long_conv", "block": "long_block"})
    joined = (rows.join(states, rows["conv"].eqNullSafe(states["long_conv"]) & (rows["block"] == states["long_block"]), "left")
              .select("conv", "turn", "role", "text", "position", "block", F.coalesce("enter", F.lit(START)).alias("enter"),
                      F.coalesce("leave", F.lit(-1)).alias("leave"), F.coalesce("ends", F.lit(True)).alias("ends")))
    fixed = joined.groupBy("block").applyInPandas(
        _repair_block, "conv string, turn string, position long, role string, new_role string, merged boolean, "
                       "inserted_before int, cost double, rendered string")
    return fixed.select(F.col("conv").cast(types["conv_id"]).alias("conv_id"), F.col("turn").cast(types["turn"]).alias("turn"),
                        "position", "role", "new_role", "merged", "inserted_before", "cost", "rendered")
