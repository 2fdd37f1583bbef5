"""Tests for the intermediate steps of the as-coded rule, using hand-computed expected values."""

from tests.made_up import TRANSFERRED, episodes, collect_sorted, visit
from visitweave import Visits
from visitweave.operators.link_steps import with_merged_chains
from visitweave.operators.overlaps import overlap_list, with_overlap_ranges
from visitweave.schema import FACILITY, SEPARATION

TIMELINE = [
    visit(1, 0, "A", TRANSFERRED),
    *(visit(1, hour, "B") for hour in (100, 118, 119, 120)),
]


def test_overlap_lists_contain_recency_ranks(spark, lookups, either_route):
    ranges = with_overlap_ranges(Visits(episodes(spark, TIMELINE), lookups).timelines())
    assert collect_sorted(
        ranges.select("item_no", overlap_list(), "lag_dist", "anchor_row")
    ) == [
        (1, [1, 2, 3], 0, 5),
        (2, [1, 2, 3], 1, 5),
        (3, [1, 2, 3], 2, 5),
        (4, [4], 0, 2),
        (5, [5], 0, 1),
    ]


def test_three_overlapping_arrivals_cancel_link_into_their_chain(
    spark, lookups, either_route
):
    timelines = Visits(episodes(spark, TIMELINE), lookups).timelines(
        SEPARATION, FACILITY
    )
    step_columns = (
        "transfer_link",
        "same_as_next",
        "provisional_enctr",
        "merged_enctr",
    )
    assert collect_sorted(
        with_merged_chains(timelines).select("source_row", *step_columns)
    ) == [
        (1, False, False, 1, 1),
        (2, True, True, 2, 2),
        (3, False, False, 2, 3),
        (4, False, True, 3, 3),
        (5, False, False, 3, 3),
    ]
