"""Tests for matched controls, pseudonymised releases and point-in-time episode history."""

import hmac
import random
from collections import Counter
from statistics import median

import pytest
from pyspark.sql.functions import lit
from tests.made_up import (
    START,
    at,
    episodes,
    make_df,
    assign_row_ids,
    collect_sorted,
    update,
    visit,
    write_tables,
)
from visitweave import Visits
from visitweave.plans.history import episodes_as_of, save_episode_history
from visitweave.plans.release import hmac_sha256, release_episodes
from visitweave.queries import sql
from visitweave.reports.controls import matched_controls
from visitweave.schema import PLACEHOLDER_PPN
from visitweave.sources.tables import read_table

# Dummy secret, for tests only.
SECRET = b"correct horse battery staple"

STRATA_SQL = """-- uses: grouped_episodes
    SELECT ppn, enctr,
        CASE WHEN age_recode BETWEEN 0 AND 119 THEN age_recode // 10 * 10 END AS band,
        area_identifier_chr, date_trunc('month', arrival_dtg)::DATE AS month,
        ppn <> 9999999999
            AND ppn NOT IN (SELECT ppn FROM study_cohort WHERE ppn IS NOT NULL) AS free
    FROM grouped_episodes WHERE enctr_episode = 1 ORDER BY enctr
"""


def test_controls_are_assigned_round_robin_independent_of_ppn_and_row_order(
    spark, lookups
):
    rows = [
        visit(ppn, 5, age_recode=ppn % 2 * 50, area_identifier="N")
        for ppn in range(3000)
    ]
    rows += [
        visit(ppn, 5, age_recode=90, area_identifier="N") for ppn in range(5000, 5030)
    ]
    cohort = [
        ("falls", ppn, START.date()) for ppn in [*range(1000, 1600), *range(5000, 5023)]
    ]

    def collect_controls(rows, cohort):
        visits = Visits(episodes(spark, rows), lookups)
        return collect_sorted(
            matched_controls(visits, make_df(spark, "study_cohort", cohort))
        )

    result = collect_controls(rows, cohort)
    assert result == collect_controls(rows[::-1], cohort[::-1] * 2)
    control_counts = Counter(row[7] for row in result)
    assert sorted(control_counts[ppn] for ppn in range(5023, 5030)) == [
        3,
        3,
        3,
        3,
        3,
        4,
        4,
    ]
    large_strata_controls = [ppn for ppn in control_counts if ppn < 3000]
    median_ppn = median([*range(1000), *range(1600, 3000)])
    assert (
        len(large_strata_controls) == 600
        and 0.42 < sum(ppn > median_ppn for ppn in large_strata_controls) / 600 < 0.58
    )


@pytest.mark.parametrize("secret", [SECRET, SECRET * 5])
def test_hmac_sha256_matches_standard_library(spark, secret):
    digest = spark.range(1).select(hmac_sha256(secret, lit("é"))).first()[0]
    assert digest == hmac.new(secret, "é".encode(), "sha256").hexdigest()


def test_patient_pseudonym_and_date_shift_depend_only_on_secret(
    spark, lookups, tmp_path
):
    def collect_release(secret, *rows):
        visits = Visits(episodes(spark, rows), lookups)
        output_dir = tmp_path / f"{secret.hex()}-{len(rows)}"
        released_df, _ = release_episodes(
            visits, secret, f"{output_dir}/rows", f"{output_dir}/key"
        )
        assert not {"source_row", "ppn", "arrival_dtg", "age_recode", "shift"} & set(
            released_df.columns
        )
        return set(collect_sorted(released_df, "pseudonym", "shifted_arrival"))

    baseline = collect_release(SECRET, visit(1, 0))
    assert baseline < collect_release(
        SECRET, visit(PLACEHOLDER_PPN, 0), visit(1, -99), visit(1, 0)
    )
    assert baseline.isdisjoint(collect_release(SECRET[::-1], visit(1, 0)))
    with pytest.raises(ValueError, match="at least 16 bytes"):
        collect_release(b"short", visit(1, 0))
    with pytest.raises(ValueError, match="holds"):
        release_episodes(
            Visits(episodes(spark, [])), SECRET, str(tmp_path), f"{tmp_path}/key"
        )


def test_episodes_as_of_returns_point_in_time_snapshot(spark, tmp_path):
    def make_update(hours, *update_args):
        return update(*update_args) | {"received_at": at(hours)}

    updates = [
        make_update(20, 1, "upsert", 101, visit(11, 0)),
        make_update(10, 2, "upsert", 101, visit(12, 0)),
        make_update(30, 3, "delete", 101, visit(13, 0)),
        make_update(30, 4, "upsert", 500, visit(14, 0)),
    ]
    base_df = episodes(spark, [visit(1, 0), visit(2, 0, project_recnum=None)])
    history_df = save_episode_history(
        base_df, make_df(spark, "episode_updates", updates), str(tmp_path)
    )
    snapshots = {
        hours: collect_sorted(episodes_as_of(history_df, at(hours)), "ppn")
        for hours in (19, 20, 30)
    }
    assert snapshots == {19: [(1,), (2,)], 20: [(2,), (12,)], 30: [(2,), (14,)]}
