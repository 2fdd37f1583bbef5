"""Builders for synthetic conversations and pure-Python reference versions of the operators."""

import hashlib
import random
import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_TEXTS, tokenize_words

Turn = tuple[int | None, int | None, str | None, str | None]

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "position block count serial kinds fault digest size rank page node odd.`name".split()
ROLES = ["user", "assistant"] * 5 + ["system", "tool", "agent", "User", "", None]
VALID_ROLE_PATTERN = re.compile(r"(s?(ua)+)?")


def make_turns_table(rows: Iterable[Turn]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def conversations(spark: SparkSession, rows: Iterable[Turn]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns that collide with internal names."""
    turns_df = spark.createDataFrame(make_turns_table(rows))
    return turns_df.repartition(3).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_ids_df(spark: SparkSession, ids: Iterable[int]) -> DataFrame:
    return conversations(spark, [(conv_id, None, None, None) for conv_id in ids])


def generate_messy_conversation(
    rng: random.Random, conv_id: int | None, length: int
) -> list[Turn]:
    """Generate turns with numbering gaps, ties, nulls, duplicates and every fault type."""
    rows, turn = [], rng.randrange(-2, 3)
    for _ in range(length):
        turn += rng.choice([1] * 8 + [0, 3])
        random_text = f"line {rng.randrange(20 * length)}" + rng.choice(
            [*"..!?", ". \n", "", ".)"]
        )
        text = rng.choice(
            [random_text] * 12 + ["Thanks.", rng.choice(EDGE_CASE_TEXTS[:11])]
        )
        row = (conv_id, rng.choice([turn] * 15 + [None]), rng.choice(ROLES), text)
        rows += [row] * rng.choice([1] * 15 + [2])
    return rows


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def group_by_conversation(
    rows: Iterable[Turn], text_order=str
) -> dict[int | None, list[tuple]]:
    """Return the sorted `(turn, role, text)` tuples for each conversation id."""
    grouped = defaultdict(list)
    for conv_id, turn, role, text in rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    for turns in grouped.values():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], text_order(t[2])))
    return grouped


def detect_faults(turns: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in turns:
        words = tokenize_words(text)
        if not words:
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append(None if words[-1][-1] in ".!?" else "truncated")
        seen.add((role, text))
    return faults


def reference_min_cost_repair(
    turns: list[tuple],
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the cost, edit script and repaired turns, using dynamic programming over suffixes."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {"": (0, "", []), "a": (0, "", [])}

    def prepend_step(step: tuple, suffix: tuple) -> tuple:
        return tuple(head + tail for head, tail in zip(step, suffix))

    def apply_insertions(repairs: dict) -> dict:
        for _ in range(3):
            for state in transitions:
                for role in ("user", "assistant"):
                    if role[0] in transitions[state] and role[0] in repairs:
                        candidate = prepend_step(
                            (5, "I", [(role, "")]), repairs[role[0]]
                        )
                        repairs[state] = min(repairs.get(state, candidate), candidate)
        return repairs

    best = apply_insertions(best)
    for (_, role, text), fault in reversed(list(zip(turns, detect_faults(turns)))):
        penalty = 5 * (fault == "truncated")
        choices = [("K", 0, role), ("R", 1, "user"), ("R", 1, "assistant")]
        candidates = {
            state: [prepend_step((2, "D", []), best[state])] for state in transitions
        }
        for state in transitions if fault in (None, "truncated") else ():
            for edit, cost, new_role in choices:
                if new_role and new_role[0] in transitions[state]:
                    candidates[state].append(
                        prepend_step(
                            (cost + penalty, edit, [(new_role, text)]),
                            best[new_role[0]],
                        )
                    )
        best = apply_insertions(
            {state: min(options) for state, options in candidates.items()}
        )
    return best[""]


def reference_repair_report(conv_id: int | None, turns: list[tuple]) -> tuple:
    turn_numbers = {turn for turn, _, _ in turns if turn is not None}
    role_pairs = (prev[1][:1] + curr[1][:1] for prev, curr in pairwise(turns))
    cost, edit_script, repaired = reference_min_cost_repair(turns)
    return (
        conv_id,
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(detect_faults(turns).count, ("blank", "duplicate", "truncated")),
        sum(pair not in ("su", "ua", "au") for pair in role_pairs),
        cost,
        edit_script,
        sha256("\n".join(f"{role}:{text}" for role, text in repaired)),
    )


def reference_trie_report(
    paths: dict[int | None, list[tuple[str, str]]],
) -> list[tuple]:
    """Return one row per distinct prefix of the `(role, text)` sequences, using a dict-based trie."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id in sorted(paths, key=lambda conv_id: (conv_id is None, conv_id)):
        path = tuple(paths[conv_id])
        for depth in range(len(path) + 1):
            ids_by_prefix[path[:depth]].append(conv_id)
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    rows, leaf_counts, bytes_saved = [], {}, {}
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, child_nodes = ids_by_prefix[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        bytes_saved[node] = sum(bytes_saved[child] for child in child_nodes)
        bytes_saved[node] += (
            (len(conv_ids) - 1) * len(node[-1][1].encode()) if node else 0
        )
        terminal_ids = [
            str(cid)
            for cid in conv_ids
            if cid is not None and len(paths[cid]) == len(node)
        ]
        parent_id = ids_by_prefix[node[:-1]][0] if node else None
        counts = len(conv_ids), len(child_nodes), leaf_counts[node], bytes_saved[node]
        rows.append(
            (conv_ids[0], len(node), parent_id, *counts, sha256(",".join(terminal_ids)))
        )
    return rows
