"""Tests for running the main job on merged and point-in-time tables and rebuilding past encounters."""

import pytest

from tests.made_up import at, episodes, make_df, collect_sorted, update, visit
from tests.test_cli import run
from visitweave.plans.as_of import encounters_as_of
from visitweave.plans.history import save_episode_history
from visitweave.plans.reconcile import run_reconciled
from visitweave.plans.refresh import run_merge


def test_classifies_each_change_kind(spark, lookups, tmp_path):
    base_visits = [
        visit(1, 0),
        visit(1, 100),
        visit(2, 0),
        visit(3, 0),
        visit(4, 0),
        visit(5, 0),
    ]
    updates = [
        update(1, "upsert", 106, visit(5, 0, text_dx="before the chosen time")),
        update(11, "delete", 101),
        update(12, "upsert", 200, visit(2, 3)),
        update(13, "upsert", 104, visit(3, 0, text_dx="added later")),
        update(14, "upsert", 105, visit(4, 0, " A", text_dx="NA")),
        update(15, "upsert", 201, visit(6, 0)),
    ]
    input_dfs = episodes(spark, base_visits), make_df(spark, "episode_updates", updates)
    history = save_episode_history(*input_dfs, f"{tmp_path}/history")
    changes_df = encounters_as_of(
        history, updates[0]["received_at"], lookups, f"{tmp_path}/then"
    )
    assert collect_sorted(
        changes_df, "ppn", "enctr_start_date", "id_then", "id_now", "change_kind"
    ) == [
        (1, at(0), "111", None, "removed"),
        (1, at(100), "112", "111", "renumbered"),
        (2, at(0), "211", "221", "regrouped"),
        (3, at(0), "311", "311", "corrected"),
        (4, at(0), "411", "411", "unchanged"),
        (5, at(0), "511", "511", "unchanged"),
        (6, at(0), None, "611", "added"),
    ]
