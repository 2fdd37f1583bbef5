"""Check bootstrap intervals, hazards, change points and care pathways against reference results."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from math import log

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.duck import run_sql
from tests.made_up import COMPLETED, TRANSFERRED, at, episodes, collect_sorted, visit
from visitweave import Visits
from visitweave.models import link_suggestions
from visitweave.models.bootstrap import bootstrap_overcount_intervals
from visitweave.models.change_points import (
    detect_coding_change_points,
    find_segment_starts,
)
from visitweave.models.hazards import fit_cox
from visitweave.operators.timelines import EPOCH_SECOND_COLUMN
from visitweave.queries import research, sql
from visitweave.reports.code_repairs import suggest_code_repairs
from visitweave.reports.courses import diagnosis_sequences, injury_events
from visitweave.schema import DIAGNOSIS, PLACEHOLDER_PPN
from visitweave.sources.tables import read_visits


def fetch_sql_rows(statement, data_dir):
    return [
        tuple(row.values())
        for row in run_sql(sql.complete(statement), data_dir).to_pylist()
    ]


def test_bootstrap_intervals_match_patient_level_resampling(spark, any_dir):
    per_patient_sql = """-- uses: grouped_episodes
        SELECT area_identifier_chr, year(arrival_dtg), count(*), sum(max_episodes)::BIGINT
        FROM grouped_episodes WHERE enctr_episode = 1 AND ppn <> 9999999999 GROUP BY 1, 2, ppn
        ORDER BY ALL
    """
    groups = defaultdict(list)
    for area, year, *counts in fetch_sql_rows(per_patient_sql, any_dir):
        groups[area, year].append(counts)
    result_df = research.overcount_intervals(spark, any_dir)
    rng = np.random.default_rng(1)
    actual = collect_sorted(result_df)
    for area, year, *totals, overcount, lower, upper in actual:
        sample = np.array(groups.pop((area, year)))
        assert (
            totals == [len(sample), *sample.sum(axis=0)]
            and overcount == totals[2] / totals[1]
        )
        replicates = sample[rng.integers(len(sample), size=(3000, len(sample)))].sum(
            axis=1
        )
        bounds = np.quantile(
            replicates[:, 1] / replicates[:, 0], [0.005, 0.06, 0.94, 0.995]
        )
        assert 1 <= bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]
    assert not groups
    visits = read_visits(spark, any_dir)
    assert (
        collect_sorted(
            bootstrap_overcount_intervals(
                Visits(visits.raw.repartition(3), visits.lookups)
            )
        )
        == actual
    )


def test_hazard_ratios_solve_cox_score_equations(spark, any_dir):
    follow_up_sql = """-- uses: grouped_episodes
        SELECT
            date_diff('second', enctr_disch_date, least(next_start, '2025-01-01')) // 86400,
            next_start < '2025-01-01',
            age_recode BETWEEN 0 AND 17,
            age_recode BETWEEN 65 AND 119,
            triage_category IN ('1', '2'),
            mode_of_separation_chr LIKE 'Admitted%',
            mode_of_separation_chr = 'Departed: Did not wait',
            ed_diagnosis_code_updated[1] IN ('S', 'T'),
            max_episodes > 1,
            ln(enctr)
        FROM (
            SELECT *, lead(enctr_start_date) OVER (PARTITION BY ppn ORDER BY enctr) AS next_start
            FROM grouped_episodes WHERE enctr_episode = max_episodes AND ppn <> 9999999999
        )
        WHERE enctr_disch_date < '2025-01-01'
    """
    observations = np.nan_to_num(
        np.array(fetch_sql_rows(follow_up_sql, any_dir), float)
    )
    days = observations[:, 0]
    returned = observations[:, 1] == 1
    covariates = observations[:, 2:]
    result = research.return_hazards(spark, any_dir).collect()
    assert {(row.encounters, row.returned) for row in result} == {
        (len(observations), returned.sum())
    }

    weights = np.exp(covariates @ np.log([row.hazard_ratio for row in result]))
    score = covariates[returned].sum(axis=0)
    information = 0
    for day, n_events in Counter(days[returned]).items():
        at_risk = days >= day
        score -= n_events * np.average(
            covariates[at_risk], axis=0, weights=weights[at_risk]
        )
        information += n_events * np.cov(
            covariates[at_risk].T, aweights=weights[at_risk], bias=True
        )
    assert np.abs(score).max() < 1e-6
    std_errors = np.sqrt(np.diag(np.linalg.inv(information)))
    assert [row.std_error for row in result] == pytest.approx(std_errors, rel=1e-7)


@pytest.mark.parametrize("second_term", ["1", "1 - a", "int(day < 5)"])
def test_singular_or_divergent_cox_fit_returns_no_estimates(spark, second_term):
    survival_df = spark.range(40).selectExpr(
        "id DIV 2 AS day", "id % 7 > 0 AS event", "id % 3 % 2 AS a"
    )
    fit = fit_cox(
        survival_df.selectExpr("*", f"{second_term} AS b"), ["a", "b"], "day", "event"
    )
    assert fit == (40, 34, None, None)


def deviance(trials, successes):
    return -2 * sum(
        count * log(count / trials)
        for count in (successes, trials - successes)
        if count
    )


def reference_segmentation_cost(daily_counts, min_length, penalty):
    """Return the minimum segmentation cost, using dynamic programming without pruning."""
    cum_trials, cum_successes = (
        [0, *np.cumsum(counts).tolist()] for counts in zip(*daily_counts)
    )
    min_costs = {0: -penalty}
    for end in range(min(min_length, len(daily_counts)), len(daily_counts) + 1):
        min_costs[end] = penalty + min(
            cost
            + deviance(
                cum_trials[end] - cum_trials[start],
                cum_successes[end] - cum_successes[start],
            )
            for start, cost in min_costs.items()
            if end - start >= min_length or start == 0
        )
    return min_costs[len(daily_counts)]


@given(st.integers(), st.integers(1, 120), st.integers(1, 12), st.floats(0, 8))
@settings(database=None, deadline=None, max_examples=300)
def test_pruning_preserves_optimal_segmentation(seed, n_days, min_length, penalty):
    rng = random.Random(seed)
    daily_counts = []
    probability = 0.5
    for _ in range(n_days):
        probability = (
            rng.choice([0, 0.1, 0.5, 1]) if rng.random() < 0.15 else probability
        )
        trials = rng.choice([1, 2, 30])
        daily_counts.append((trials, rng.binomialvariate(trials, probability)))
    starts = find_segment_starts(*np.array(daily_counts).T, min_length, penalty)
    segments = [daily_counts[start:end] for start, end in pairwise([*starts, n_days])]
    assert len(segments) == 1 or min(map(len, segments)) >= min_length
    cost = (
        sum(deviance(*np.sum(segment, axis=0)) + penalty for segment in segments)
        - penalty
    )
    assert cost == pytest.approx(
        reference_segmentation_cost(daily_counts, min_length, penalty), abs=1e-6
    )


def test_segments_cover_every_facility_at_minimum_cost(spark, any_dir):
    daily_counts_sql = """-- uses: valid_episodes
        SELECT facility, arrival_dtg::DATE, count(*), count(*) FILTER (is_transfer) AS transfers
        FROM valid_episodes WHERE facility IS NOT NULL GROUP BY ALL ORDER BY ALL
    """
    counts_by_facility = defaultdict(dict)
    segments_by_facility = defaultdict(list)
    for facility, day, *counts in fetch_sql_rows(daily_counts_sql, any_dir):
        counts_by_facility[facility][day] = counts
    for facility, *segment in collect_sorted(
        research.coding_change_points(spark, any_dir)
    ):
        segments_by_facility[facility].append(segment)
    assert segments_by_facility.keys() == counts_by_facility.keys()
    for facility, daily_counts in counts_by_facility.items():
        covered_days, penalty = [], 2 * log(len(daily_counts))
        for (
            _,
            first_date,
            last_date,
            n_dates,
            trials,
            successes,
            share,
        ) in segments_by_facility[facility]:
            segment_days = [
                day for day in daily_counts if first_date <= day <= last_date
            ]
            assert [n_dates, trials, successes] == [
                len(segment_days),
                *np.sum([daily_counts[d] for d in segment_days], axis=0),
            ]
            assert share == successes / trials
            covered_days += segment_days
        cost = (
            sum(
                deviance(*segment[4:6]) + penalty
                for segment in segments_by_facility[facility]
            )
            - penalty
        )
        assert covered_days == list(daily_counts)
        assert cost == pytest.approx(
            reference_segmentation_cost(daily_counts.values(), 28, penalty), abs=1e-6
        )


def test_coding_change_point_is_detected_on_correct_date(spark, lookups):
    rows = [
        visit(day, 24 * day, "A", TRANSFERRED if day >= 40 else COMPLETED)
        for day in range(90)
    ]
    segments_df = detect_coding_change_points(Visits(episodes(spark, rows), lookups))
    assert collect_sorted(
        segments_df, "segment_no", "first_date", "transfer_share"
    ) == [
        (1, at(0).date(), 0),
        (2, at(24 * 40).date(), 1),
    ]


def diagnosed(spark, lookups, diagnoses):
    rows = (visit(ppn, hours, **{DIAGNOSIS: code}) for ppn, hours, code in diagnoses)
    return Visits(episodes(spark, rows), lookups)


def test_injury_events_link_transitively_through_shared_encounters(
    spark, lookups, either_route
):
    diagnoses = [(1, 0, "S41.1"), (1, 50, "T02"), (1, 100, "S99"), (1, 150, "J10")]
    diagnoses += [
        (1, 700, "S41.9"),
        (1, 701, "T02.0"),
        (1, 701 + 732, "T02"),
        (1, 1433 + 733, "T02"),
    ]
    diagnoses += [(PLACEHOLDER_PPN, 0, "S41"), (PLACEHOLDER_PPN, 50, "S41")]
    assert collect_sorted(injury_events(diagnosed(spark, lookups, diagnoses))) == [
        (1, 1, 1, 1, 4, at(0), at(1445)),
        (1, 2, 1, 2, 4, at(0), at(1445)),
        (1, 3, 2, 1, 1, at(100), at(112)),
        (1, 5, 1, 3, 4, at(0), at(1445)),
        (1, 6, 1, 4, 4, at(0), at(1445)),
        (1, 7, 3, 1, 1, at(2166), at(2178)),
        (PLACEHOLDER_PPN, 1, 1, 1, 1, at(0), at(12)),
        (PLACEHOLDER_PPN, 2, 2, 1, 1, at(50), at(62)),
    ]


def test_diagnosis_sequences_match_brute_force_enumeration(spark, lookups):
    rng = random.Random(3)
    histories = [rng.choices("ABC", k=rng.randrange(1, 8)) for _ in range(60)]
    histories += [list("ABCABCAABBCC")] * 8
    diagnoses = [
        (ppn, 99 * i, code)
        for ppn, history in enumerate(histories)
        for i, code in enumerate(history)
    ]
    support_counts = Counter(
        pattern
        for history in histories
        for size in range(13)
        for pattern in set(combinations(history, size))
    )
    expected = [
        (
            " > ".join(pattern),
            len(pattern),
            count,
            count / 68,
            count / support_counts[pattern[:-1]],
        )
        for pattern, count in support_counts.items()
        if len(pattern) > 1 and 9 * count >= 68
    ]
    sequences_df = diagnosis_sequences(
        diagnosed(spark, lookups, diagnoses), min_patients=2, one_in=9
    )
    assert collect_sorted(sequences_df) == sorted(expected)


def test_code_repairs_rank_by_edit_distance_and_frequency(spark, lookups):
    codes = ["c", "A22", "XA22", "zz9" * 900, "Q", "B", "B"]
    visits = Visits(
        episodes(spark, [visit(1, 0, code, "011.0") for code in codes]), lookups
    )
    suggestions_df = suggest_code_repairs(visits, max_edits=2)
    assert collect_sorted(
        suggestions_df, "code", "episodes", "suggested_code", "edits", "candidates"
    ) == [
        ("011.0", 7, "11", 0, 1),
        ("A22", 1, "A2", 1, 1),
        ("Q", 1, "B", 1, 4),
        ("XA22", 1, "A2", 2, 1),
        ("c", 1, "C", 0, 1),
        ("zz9" * 900, 1, None, None, 0),
    ]


def test_best_arrival_matches_brute_force_with_many_candidates(spark):
    rng, window_seconds = random.Random(4), 1000

    def generate_values():
        return [
            rng.choice([None, *range(cardinality)]) for cardinality in (30, 50, 4, 3)
        ]

    def compare_fields(left_values, right_values):
        return [
            left is not None and left == right
            for left, right in zip(left_values, right_values)
        ]

    transfers = [
        (
            n,
            rng.randrange(4000),
            -9.0,
            [float(rng.randrange(5)) for _ in range(4)],
            *generate_values(),
        )
        for n in range(150)
    ]
    arrivals = [
        (n, n, rng.randrange(3500), rng.randrange(24) / 4, *generate_values())
        for n in range(3000)
    ]
    expected = []
    for source_row, start, base_odds, weights, *transfer_values in transfers:
        candidates = [
            (
                -base_odds
                - rating
                - np.dot(weights, compare_fields(transfer_values, arrival_values)),
                arrival_second,
                n,
            )
            for n, _, arrival_second, rating, *arrival_values in arrivals
            if start <= arrival_second < start + window_seconds
        ]
        expected += [
            (source_row, n, n, -negated_score)
            for negated_score, _, n in sorted(candidates)[:1]
        ]

    comparison_columns = link_suggestions.COMPARISON_COLUMNS
    transfer_columns = [
        "source_row",
        "period_start",
        "base_odds",
        "weights",
        *comparison_columns,
    ]
    best_arrivals_df = link_suggestions.select_best_arrivals(
        spark.createDataFrame(transfers, transfer_columns),
        spark.createDataFrame(
            arrivals,
            ["source_row", "ppn", EPOCH_SECOND_COLUMN, "rating", *comparison_columns],
        ),
        window_seconds,
    )
    assert collect_sorted(best_arrivals_df) == expected
