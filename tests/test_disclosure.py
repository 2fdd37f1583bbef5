"""Published counts are correct, and suppressed counts cannot be derived from them."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.duck import run_sql
from visitweave.queries import sql
from visitweave.queries.activity import safe_release_counts
from visitweave.reports.disclosure import count_with_suppression
from visitweave.storage import create_local_df


def expand_with_marginals(cell):
    return product(*((member, None) for member in cell))


def has_alternative_solution(cell, counts, suppressed):
    """Return whether another non-negative table differs in `cell` and only in suppressed cells."""
    for opposite in suppressed:
        if all(member != other for member, other in zip(cell, opposite)):
            edges = [
                [(a, 1), (b, 1 if None in (a, b) else -1)]
                for a, b in zip(cell, opposite)
            ]
            hypercube = {
                tuple(member for member, _ in corner): np.prod(
                    [sign for _, sign in corner]
                )
                for corner in product(*edges)
            }
            if suppressed.issuperset(hypercube) and any(
                all(
                    counts[corner] + direction * sign >= 0
                    for corner, sign in hypercube.items()
                )
                for direction in (1, -1)
            ):
                return True
    return False


@pytest.mark.parametrize("size", [1, 40, 600, 6000])
def test_suppressed_counts_cannot_be_derived_from_published_counts(spark, size):
    rng = random.Random(size)
    dimensions = ["abcdef", "uvwxy", "klmn"]
    rows = [
        tuple(
            rng.choices(members, [2**n for n in range(len(members))])[0]
            for members in dimensions
        )
        for _ in range(size)
    ]
    counts = Counter(cell for row in rows for cell in expand_with_marginals(row))
    site, month, age = zip(*rows)
    schema = "site string, month string, age string"
    df = create_local_df(spark, schema, site=site, month=month, age=age)
    released = {
        tuple(row[:3]): row[3]
        for row in count_with_suppression(df, df.columns).collect()
    }
    suppressed = {cell for cell, count in released.items() if count is None}

    assert set(counts) <= set(released)
    assert all(
        count == counts[cell] >= 5
        for cell, count in released.items()
        if cell not in suppressed
    )
    assert all(
        has_alternative_solution(cell, counts, suppressed) for cell in suppressed
    )

    # No suppressed cell is a linear combination of the known cells, including implicit zeros.
    inner_cells = list(product(*dimensions))
    all_cells = list(product(*([*members, None] for members in dimensions)))
    agg_matrix = np.array(
        [
            [cell in expand_with_marginals(inner) for inner in inner_cells]
            for cell in all_cells
        ],
        float,
    )
    is_suppressed = np.array([cell in suppressed for cell in all_cells])
    known_matrix = agg_matrix[~is_suppressed]
    suppressed_matrix = agg_matrix[is_suppressed]
    residuals = (
        suppressed_matrix
        - suppressed_matrix @ np.linalg.pinv(known_matrix) @ known_matrix
    )
    assert (np.abs(residuals).max(axis=1) > 1e-6).all()


def test_release_preserves_totals_and_suppresses_small_counts(spark, any_dir):
    released = safe_release_counts(spark, any_dir).collect()
    cells_sql = """-- uses: grouped_episodes
        SELECT
            coalesce(facility, 'Unknown'),
            strftime(arrival_dtg, '%Y-%m'),
            CASE WHEN age_recode IS NULL OR age_recode NOT BETWEEN 0 AND 119 THEN 'Unknown'
                WHEN age_recode < 15 THEN '0-14' WHEN age_recode < 25 THEN '15-24'
                WHEN age_recode < 45 THEN '25-44' WHEN age_recode < 65 THEN '45-64' ELSE '65+' END
        FROM grouped_episodes WHERE enctr_episode = 1
    """
    encounters = run_sql(sql.complete(cells_sql), any_dir).to_pylist()
    counts = Counter(
        cell for row in encounters for cell in expand_with_marginals(row.values())
    )
    published = {row[:3]: row.encounters for row in released if not row.suppressed}
    assert published.items() <= counts.items()
    assert set(counts) <= {row[:3] for row in released}
    assert published[None, None, None] == len(encounters)
    assert all(row.suppressed == (row.encounters is None) for row in released)
    assert min(row.encounters for row in released if not row.suppressed) == 5
