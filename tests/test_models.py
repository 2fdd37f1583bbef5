"""Tests that models are accurate on held-out data and free of data leakage."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.duck import run_sql
from tests.made_up import TRANSFERRED, episodes, collect_sorted, visit
from visitweave import Visits
from visitweave.models import (
    diagnosis_text,
    forecast,
    linkage,
    mixture,
    risks,
    segments,
)
from visitweave.operators.prepare import parse_arrival
from visitweave.queries import predictions, sql
from visitweave.schema import DIAGNOSIS, PLACEHOLDER_PPN

CUTOFF_DATE = date(2024, 1, 1)

OUTCOME_QUERIES = {
    "predict_transfer": """
        SELECT source_row, ppn, is_transfer FROM grouped_episodes WHERE arrival_dtg >= '2024-01-01'
    """,
    "predict_admission": """
        SELECT ppn, enctr, bool_or(starts_with(mode_of_separation_chr, 'Admitted')) IS TRUE
        FROM grouped_episodes WHERE enctr_start_date >= '2024-01-01' GROUP BY ppn, enctr
    """,
    "predict_return": """
        SELECT ppn, enctr, (lead(arrival_dtg) OVER (PARTITION BY ppn ORDER BY enctr)
            <= enctr_disch_date + INTERVAL 720 HOURS) IS TRUE
        FROM grouped_episodes WHERE enctr_episode = 1
        QUALIFY enctr_disch_date >= '2024-01-01' AND enctr_disch_date < '2024-12-01'
    """,
}


def compute_auc(outcomes, scores):
    num_positives = outcomes.sum()
    return (scores.rank()[outcomes].sum() / num_positives - (num_positives + 1) / 2) / (
        ~outcomes
    ).sum()


@pytest.mark.parametrize(
    ("name", "least_area"),
    [("predict_transfer", 0.65), ("predict_admission", 0.70), ("predict_return", 0.65)],
)
def test_risk_model_auc_and_calibration_on_held_out_year(
    spark, data_dir, name, least_area
):
    result = getattr(predictions, name)(spark, data_dir).toArrow().to_pandas()
    expected = run_sql(
        sql.complete("-- uses: grouped_episodes" + OUTCOME_QUERIES[name]), data_dir
    )
    assert sorted(result.iloc[:, :3].itertuples(index=False, name=None)) == sorted(
        tuple(row.values()) for row in expected.to_pylist()
    )
    outcomes = result.iloc[:, 2]
    assert result.probability.between(0, 1).all()
    assert compute_auc(outcomes, result.probability) >= least_area
    assert result.probability.mean() == pytest.approx(outcomes.mean(), abs=0.05)


def test_transfer_risk_ignores_outcome_and_later_visits(spark, lookups, tmp_path):
    train_rows = [
        visit(
            10 + n,
            -100,
            "A",
            TRANSFERRED if n % 2 else "10",
            triage_category=str(2 - n % 2),
        )
        for n in range(40)
    ]
    test_rows = [
        visit(
            1, 5, "A", TRANSFERRED, triage_category="1", ed_diagnosis_code_updated="S1"
        ),
        visit(2, 5, "A", "10", triage_category="1"),
        visit(3, 5, "A", "10", triage_category="2"),
        visit(1, 6, None, None, triage_category="never seen", age_recode=999),
    ]
    model_path = str(tmp_path / "model")
    scored_df = risks.predict_transfer(
        Visits(episodes(spark, test_rows + train_rows), lookups),
        CUTOFF_DATE,
        model_path,
    )
    p_transferred, p_not_transferred, p_less_urgent, p_unseen = (
        row[1] for row in collect_sorted(scored_df, "source_row", "probability")
    )
    assert p_transferred == p_not_transferred > p_less_urgent
    assert 0 < p_unseen < 1
    assert PipelineModel.load(model_path).stages


def test_admission_risk_ignores_data_after_first_arrival(spark, lookups):
    def make_urgent_visit(ppn, hours, admitted):
        codes = {"triage_category": "1", DIAGNOSIS: "S1" if admitted else "J1"}
        return visit(ppn, hours, "A", "3" if admitted else "10", **codes)

    train_rows = [make_urgent_visit(10 + n, -100, True) for n in range(20)]
    train_rows += [visit(50 + n, -100, triage_category="2") for n in range(20)]
    test_rows = [
        make_urgent_visit(1, 5, True),
        make_urgent_visit(2, 5, False),
        make_urgent_visit(3, 5, False),
        make_urgent_visit(3, 9, True),
    ]
    test_rows += [make_urgent_visit(1, 500, True), visit(4, 5, triage_category="2")]
    scored_df = risks.predict_admission(
        Visits(episodes(spark, test_rows + train_rows), lookups), CUTOFF_DATE
    )
    first_encounters = collect_sorted(
        scored_df.where("enctr = 1"), "ppn", "was_admitted", "probability"
    )
    assert [row[1] for row in first_encounters] == [True, False, True, False]
    assert (
        first_encounters[0][2]
        == first_encounters[1][2]
        == first_encounters[2][2]
        > first_encounters[3][2]
    )


def test_return_risk_ignores_later_visits_in_scoring_and_training(spark, lookups):
    def score_first_encounters(rows):
        visits = Visits(episodes(spark, rows), lookups)
        scored_df = risks.predict_return(visits, CUTOFF_DATE, date(2025, 1, 1))
        return collect_sorted(
            scored_df.where("enctr = 1"), "ppn", "came_back", "probability"
        )

    train_rows = [
        visit(10 + n, -2000 + 100 * k) for n in range(20) for k in range(1 + n % 2)
    ]
    base_rows = [
        *train_rows,
        *(visit(50 + n, -100) for n in range(20)),
        visit(1, 5),
        visit(2, 5),
    ]
    later_rows = [visit(1, 100), *(visit(50 + n, 100) for n in range(20))]
    (_, _, probability), _ = score_first_encounters(base_rows)
    probability = pytest.approx(probability)
    assert score_first_encounters(base_rows + later_rows) == [
        (1, True, probability),
        (2, False, probability),
    ]


@pytest.mark.parametrize("name", ["predict_admission", "predict_return"])
def test_edge_case_rows_get_valid_probabilities(spark, odd_dir, hot_keys, name):
    scores = [
        row.probability for row in getattr(predictions, name)(spark, odd_dir).collect()
    ]
    assert scores and all(0 < score < 1 for score in scores)


def test_diagnosis_classifier_handles_long_notes_casing_and_typos(spark, lookups):
    training_examples = {"broken wrist": "S62", "wheezy cough": "J45"}
    notes = [
        "BROKEN WRIST",
        "brokn wrist",
        "zzz " * 5000 + "wheezy",
        "wheezy cough",
        "?",
        "→",
    ]
    rows = [visit(None, hour, text_dx=note) for hour, note in enumerate(notes)]
    rows += [
        visit(ppn, -5, text_dx=note, ed_diagnosis_code_updated=code)
        for ppn, (note, code) in enumerate(training_examples.items())
    ]
    result = diagnosis_text.classify_diagnosis_text(
        Visits(episodes(spark, rows), lookups), CUTOFF_DATE
    )
    predicted_groups = [row[2] for row in collect_sorted(result)]
    assert predicted_groups[:4] == ["S", "S", "J", "J"]
    assert len(predicted_groups) == len(notes) and set(predicted_groups) == {"S", "J"}


def test_segments_are_compact_and_converged(spark, data_dir):
    result = (
        predictions.patient_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values("ppn")
    )
    features_sql = """-- uses: grouped_episodes
        SELECT
            ln(max(enctr)),
            count(*) FILTER (is_transfer) / count(*),
            count(*) FILTER (starts_with(mode_of_separation_chr, 'Admitted')) / count(*),
            count(*) FILTER (triage_category IN ('1', '2')) / count(*)
        FROM grouped_episodes GROUP BY ppn ORDER BY ppn
    """
    features = result[list(segments.FEATURES)]
    assert np.allclose(
        features, run_sql(sql.complete(features_sql), data_dir).to_pandas()
    )

    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(result.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(result)), result.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6]
    assert assigned_distances.sum() <= 0.45 * scaled.size
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95


def test_six_patient_profiles_form_six_segments(spark, lookups):
    profiles = [
        ("10", None, 1),
        ("11", None, 1),
        ("3", "NA", 1),
        (None, "1", 1),
        ("12", " 2", 1),
    ]
    profiles.append(("10", "03", 20))
    rows = [
        visit(
            100 * profile_id + patient_index,
            48 * n,
            "A",
            separation,
            triage_category=triage,
        )
        for profile_id, (separation, triage, num_encounters) in enumerate(profiles)
        for patient_index in range(3 + profile_id)
        for n in range(num_encounters)
    ]
    rows += [visit(None, 0), visit(999, None), rows[0]]
    result = segments.cluster_patients(Visits(episodes(spark, rows), lookups))
    pairs = {
        (ppn // 100, segment)
        for ppn, segment in collect_sorted(result, "ppn", "segment")
    }
    assert len(pairs) == len({segment for _, segment in pairs}) == 6


def test_identical_patients_share_one_segment(spark, lookups):
    visits = Visits(episodes(spark, [visit(1, 0), visit(2, 0)]), lookups)
    assert collect_sorted(segments.cluster_patients(visits), "segment") == [(1,), (1,)]


@pytest.mark.parametrize(("gaps", "components"), [(99, 0), (100, 3)])
def test_mixture_fits_constant_gaps_once_minimum_sample_size_is_met(
    spark, lookups, gaps, components
):
    visits = Visits(
        episodes(spark, [visit(1, hour) for hour in range(gaps + 1)]), lookups
    )
    fitted = collect_sorted(
        mixture.fit_gap_mixture(visits), "mean_log_hours", "sd_log_hours"
    )
    assert fitted == [(0, 0.1)] * components


def test_forecast_learns_weekly_seasonality(spark, lookups):
    train_start = date(2024, 1, 1)
    train_end = date(2025, 12, 28)
    rows = [
        visit(10 * day + n, 24 * day, area_identifier="N")
        for day in range((train_end - train_start).days + 1)
        for n in range(6 if day % 7 == 0 else 2)
    ]
    rows += [
        visit(None, 0, area_identifier="N"),
        visit(-1, 0),
        visit(-2, -5, area_identifier="S"),
    ]
    visits = Visits(episodes(spark, rows), lookups)
    result = forecast.forecast_area_encounters(
        visits, train_start, train_end, date(2025, 12, 30)
    )
    assert collect_sorted(result) == [
        ("North", date(2025, 12, 29), 0, pytest.approx(6, rel=0.05)),
        ("North", date(2025, 12, 30), 0, pytest.approx(2, rel=0.05)),
    ]


def seen(ppn, hours, age, facility="A", separation="10", diagnosis="S1", area="N"):
    fields = {"age_recode": age, "area_identifier": area, DIAGNOSIS: diagnosis}
    return visit(ppn, hours, facility, separation, **fields)


def test_linkage_compares_all_candidates_strictly_within_24_hours(spark, lookups):
    unidentified = [seen(None, 110, age) for age in (30, 40, 50, 60)]
    identified = [seen(1, 110 - 15, 30), seen(2, 110 - 37, 30)]
    identified += [seen(3, 110 + gap, 40) for gap in (-11, -1, 10)]
    identified += [
        seen(4, 110 - 24, 50),
        seen(5, 110 + 24, 50),
        seen(6, 110 + 23.75, 50),
    ]
    identified += [seen(7, 97, 60), seen(8, 100, 60), seen(7, 119, 60)]
    visits = Visits(episodes(spark, unidentified + identified), lookups)
    result = linkage.link_unidentified_episodes(visits)
    assert collect_sorted(
        result, "source_row", "status", "linked_ppn", "gap_hours"
    ) == [
        (1, "linked", 1, -15),
        (2, "linked", 3, -1),
        (3, "linked", 6, 23.75),
        (4, "ambiguous", None, None),
    ]


def test_common_profiles_are_grouped_by_location_with_lower_confidence(spark, lookups):
    pair_starts = [
        (age, 72 * n)
        for age, num_pairs in [(30, 40), (40, 100)]
        for n in range(num_pairs)
    ]
    rows = [
        seen(None, start + hour, age) for age, start in pair_starts for hour in (0, 1)
    ]
    rows.append(seen(None, 2, 30, "B", area="S"))
    result = linkage.link_unidentified_episodes(Visits(episodes(spark, rows), lookups))
    *grouped_rows, other_area_row = collect_sorted(
        result, "source_row", "status", "group_row", "group_confidence"
    )
    assert [row[1:3] for row in grouped_rows] == [
        ("grouped", n // 2 * 2 + 1) for n in range(280)
    ]
    assert 0 < grouped_rows[-1][3] < grouped_rows[0][3] < 1
    assert other_area_row[1:] == ("no_candidate", None, None)


def test_link_suggestions_find_alternate_ids_of_transferred_patients(spark, data_dir):
    large_data_dir = str(Path(data_dir).with_name("sf0.1"))
    ground_truth_sql = """-- uses: unmatched_transfers, valid_episodes, resolve_patient_links
        SELECT sent.source_row, list(came.source_row) FILTER (came.ppn IS NOT NULL) AS arrivals
        FROM (FROM unmatched_transfers LEFT JOIN resolve_patient_links USING (ppn)) AS sent
        LEFT JOIN (FROM valid_episodes JOIN resolve_patient_links USING (ppn)) AS came
            ON came.person_ppn = sent.person_ppn AND came.ppn NOT IN (sent.ppn, 9999999999)
            AND date_diff('second', sent.arrival_dtg, came.arrival_dtg) BETWEEN 1 AND 86399
        WHERE reason IN ('no_later_visit', 'too_late') AND sent.ppn <> 9999999999
            AND sent.arrival_dtg >= '2024-01-01'
        GROUP BY sent.source_row
    """
    ground_truth = run_sql(sql.complete(ground_truth_sql), large_data_dir).to_pylist()
    ground_truth = {row["source_row"]: row["arrivals"] or [] for row in ground_truth}
    result = (
        predictions.suggest_patient_links(spark, large_data_dir).toArrow().to_pandas()
    )
    known_link_flags = sorted(zip(result.source_row, result.has_known_link))
    assert known_link_flags == sorted(
        (row, bool(arrivals)) for row, arrivals in ground_truth.items()
    )

    is_correct = np.array(
        [
            row.suggested_row in ground_truth[row.source_row]
            for row in result.itertuples()
        ]
    )
    assert is_correct.sum() >= 0.85 * result.has_known_link.sum() >= 85
    assert compute_auc(is_correct, result.confidence.fillna(0)) >= 0.9


def test_linkage_requires_evidence_valid_order_and_unique_patient(spark, lookups):
    unidentified = [
        seen(None, 110, 30),
        seen(PLACEHOLDER_PPN, 110, 40),
        seen(PLACEHOLDER_PPN, 110, 50, "B", diagnosis=None),
        seen(None, 90, 50, "B", diagnosis=None),
        seen(None, 124, 30),
        seen(None, 110, 999),
        seen(None, None, 30) | {"project_recnum": 7},
    ]
    identified = [seen(1, 0, 30), seen(1, 100, 30), seen(2, 100, 40), seen(3, 120, 40)]
    identified += [seen(4, 100, 50, separation=TRANSFERRED), seen(5, 100, 999)]
    raw_df = episodes(spark, unidentified + identified + unidentified)
    result = linkage.link_unidentified_episodes(Visits(raw_df, lookups))
    columns = (
        "source_row",
        "status",
        "linked_ppn",
        "linked_enctr",
        "evidence",
        "gap_hours",
    )
    nulls = (None,) * 4
    assert collect_sorted(result, *columns) == [
        (1, "linked", 1, 2, "diagnosis_facility", -10),
        (2, "ambiguous", *nulls),
        (3, "linked", 4, 1, "area_transfer", -10),
        (4, "no_candidate", *nulls),
        (5, "grouped", *nulls),
        (6, "no_candidate", *nulls),
        (7, "no_arrival", *nulls),
    ]
