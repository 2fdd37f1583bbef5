"""Tests for patient identity resolution and the hospital network, using in-memory references."""

import random

import numpy as np
import pytest
from tests.made_up import episodes, make_df, collect_sorted, visit
from visitweave import Lookups, Visits
from visitweave.operators.identity import resolve_patient_links
from visitweave.queries import sql
from visitweave.queries.transfers import transfer_hub_rank
from visitweave.reports.network import page_rank, referral_hierarchy
from visitweave.storage import create_local_df


def reference_linked_patients(links):
    components = {}
    for left, right in links:
        if left is not None and right is not None:
            merged = components.get(left, {left}) | components.get(right, {right})
            components |= dict.fromkeys(merged, merged)
    return sorted(
        (ppn, min(members), len(members)) for ppn, members in components.items()
    )


def reference_pagerank(edges, damping):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weighted_degrees = list(zip(nodes, weights.sum(axis=0), weights.sum(axis=1)))
    weights[weights.sum(axis=1) == 0] = 1
    coefficients = (
        np.eye(len(nodes)) - damping * (weights / weights.sum(axis=1, keepdims=True)).T
    )
    return weighted_degrees, np.linalg.solve(
        coefficients, np.full(len(nodes), (1 - damping) / len(nodes))
    )


@pytest.mark.parametrize("links_at_once", [50, 1_000_000])
def test_chains_hubs_and_cycles_resolve_to_one_id_per_component(
    spark, hot_keys, links_at_once
):
    rng = random.Random(2)
    links = [(n, n + 1) for n in range(1000, 1400)]
    links += [(5000, 5001 + n) for n in range(300)]
    links += [(rng.randrange(400), rng.randrange(400)) for _ in range(150)]
    links += [
        (900, 900),
        (901, None),
        (None, None),
        (-(2**63), 2**63 - 1),
        (1400, 1000),
    ]
    links += [pair[::-1] for pair in links[::7]]
    rng.shuffle(links)
    links_df = make_df(spark, "patient_links", [(*pair, None) for pair in links])
    assert collect_sorted(
        resolve_patient_links(links_df, links_at_once)
    ) == reference_linked_patients(links)


def test_pagerank_converges_across_blocks_with_closed_cycle_and_dangling_node(spark):
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 1), ("d", "b", 2)]
    edges += [("x", "y", 1), ("y", "x", 5)]
    sources, targets, weights = zip(*edges)
    schema = "facility string, destination string, patients bigint"
    edges_df = create_local_df(
        spark, schema, facility=sources, destination=targets, patients=weights
    )
    result = collect_sorted(page_rank(edges_df, tolerance=1e-7, edges_per_block=4))
    assert [row[3] for row in result] == pytest.approx(
        reference_pagerank(edges, 0.85)[1], abs=1e-6
    )


def test_deep_referral_hierarchy_resolves_to_root(spark):
    depth = 11
    facilities_df = make_df(
        spark, "facility_list", [(n, f"F{n}", f"Site {n:02}") for n in range(depth + 1)]
    )
    chain_visits = [visit(0, n, f"F{n}") for n in range(depth + 1)]
    other_visits = [
        visit(100 * n + k, 0, f"F{n}") for n in range(depth + 1) for k in range(n)
    ]
    lookups = Lookups(make_df(spark, "code_dictionary", []), facilities_df)
    hierarchy_df = referral_hierarchy(
        Visits(episodes(spark, chain_visits + other_visits), lookups)
    )
    result = collect_sorted(
        hierarchy_df, "episodes", "root_facility", "tier", "catchment_facilities"
    )
    assert result == [
        (n + 1, f"Site {depth}", depth - n, n + 1) for n in range(depth + 1)
    ]
