"""Chat transcripts repaired to a legal order of roles and rendered for training.

A conversation is legal if an optional system turn is followed by user and
assistant turns in alternation, the user first.  Dynamic programming over these
rules finds the cheapest repair of each conversation: turns are kept, merged
with the one before, given another role, or preceded by an empty turn.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm import tables

ROLES = ("system", "user", "assistant")
ALIASES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant",
           "model": "assistant", "ai": "assistant"}
START = "start"
# Roles that may follow each role.
NEXT = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}

MERGE_COST = 1.0
INSERT_COST = 2.5
RELABEL_COST = 3.0
NAME_COST = 0.5     # giving a role to a turn that has none, or an unknown one


@dataclass(frozen=True)
class Repair:
    """A legal conversation: (role, text) turns, the cost of getting there and the changes."""

    turns: list[tuple[str, str]]
    cost: float
    merged: int
    relabelled: int
    inserted: int


def _steps(last: str, role: str) -> list[tuple[float, str | None, bool]]:
    """Ways to write a turn of ``role`` after ``last``: cost, inserted role, merged or not."""
    steps = []
    if role in NEXT[last]:
        steps.append((0.0, None, False))
    if role == last:
        steps.append((MERGE_COST, None, True))
    steps += [(INSERT_COST, between, False) for between in NEXT[last]
              if between != "system" and role in NEXT[between]]
    return steps


def repair(turns: list[tuple[str | None, str | None]]) -> Repair:
    """The cheapest legal form of a conversation given as (role, text) turns.

    Role names match in any case and common aliases are known.  Null texts are
    empty.  Among equally cheap repairs the one that changes roles last wins.
    """
    given = [ALIASES.get(name, name) for name in ((role or "").strip().lower() for role, _ in turns)]
    best: dict[str, float] = {START: 0.0}
    choices: list[dict[str, tuple]] = []
    for role in given:
        reached: dict[str, tuple] = {}
        for last, cost in best.items():
            for written in ROLES:
                change = 0.0 if written == role else RELABEL_COST if role in ROLES else NAME_COST
                for step, between, merged in _steps(last, written):
                    option = (cost + change + step, last, between, merged)
                    if written not in reached or option[0] < reached[written][0]:
                        reached[written] = option
        choices.append(reached)
        best = {written: option[0] for written, option in reached.items()}
    state = min(best, key=best.get)
    cost, path = best[state], []
    for reached in reversed(choices):
        _, last, between, merged = reached[state]
        path.append((state, between, merged))
        state = last
    out: list[tuple[str, list[str]]] = []
    for (written, between, merged), (_, text) in zip(reversed(path), turns):
        if between:
            out.append((between, []))
        if merged:
            out[-1][1].append(text or "")
        else:
            out.append((written, [text or ""]))
    return Repair([(role, "\n\n".join(filter(None, texts))) for role, texts in out], cost,
                  sum(merged for _, _, merged in path),
                  sum(written != role for (written, _, _), role in zip(reversed(path), given)),
                  sum(between is not None for _, between, _ in path))


def render(turns: list[tuple[str, str]]) -> str:
    """One training text; marks inside the turns' texts are broken up so that they stay text."""
    return "".join(f"<|{role}|>\n{text.replace('<|', '< |')}\n<|end|>\n" for role, text in turns)


_REPAIRED = (T.StructType().add("n_turns", "long").add("cost", "double").add("n_merged", "long")
             .add("n_relabelled", "long").add("n_inserted", "long").add("roles", "string")
             .add("rendered", "string"))


@F.arrow_udf(_REPAIRED)
def _format(conversations: pa.Array) -> pa.Array:
    rows = []
    for turns in conversations.to_pylist():
        fixed = repair([(turn["role"], turn["text"]) for turn in turns])
        rows.append({"n_turns": len(fixed.turns), "cost": fixed.cost, "n_merged": fixed.merged,
                     "n_relabelled": fixed.relabelled, "n_inserted": fixed.inserted,
                     "roles": ",".join(role for role, _ in fixed.turns), "rendered": render(fixed.turns)})
    return pa.array(rows, pa.struct([
        ("n_turns", pa.int64()), ("cost", pa.float64()), ("n_merged", pa.int64()),
        ("n_relabelled", pa.int64()), ("n_inserted", pa.int64()), ("roles", pa.string()),
        ("rendered", pa.string())]))


def format_chats(turns: DataFrame) -> DataFrame:
    """One repaired and rendered conversation per ``conv_id`` of ``turns(conv_id, turn, role, text)``.

    Turns are ordered by number, those without one first, and equal numbers by
    role and text.  Rows that repeat a turn exactly count once.  Every row without
    a ``conv_id`` is a conversation of its own.
    """
    lone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    whole = turns.withColumn("lone", lone).groupBy("conv_id", "lone").agg(
        F.sort_array(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"))
    return whole.select("conv_id", _format("turns").alias("chat")).select("conv_id", "chat.*")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as one training text with legal roles."""
    return format_chats(tables.read(spark, data_dir, "conversations", "conv_id", "turn", "role", "text"))
