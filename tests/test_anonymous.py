"""Releases satisfy k-anonymity without generalizing values more than necessary."""

import random
from collections import defaultdict
from math import sqrt

import pytest
from pyspark.sql.functions import col, count_distinct, rand
from tests.made_up import episodes, visit
from tests.test_cli import EPISODE_ARGS, LOOKUP_ARGS, run
from visitweave import Visits
from visitweave.operators.mondrian import mondrian_classes
from visitweave.plans import anonymous
from visitweave.queries import sql

FIRST_EPISODES_SQL = """-- uses: grouped_episodes
    SELECT ppn, enctr, area_identifier_chr AS area, arrival_dtg::DATE AS date, max_episodes,
        CASE WHEN age_recode BETWEEN 0 AND 119 THEN age_recode END AS age
    FROM grouped_episodes WHERE enctr_episode = 1
"""


def patients(rows):
    return len({row["ppn"] for row in rows})


def has_valid_split(rows, column, k):
    return any(
        patients(row for row in rows if row[column] <= value) >= k
        and patients(row for row in rows if row[column] > value) >= k
        for value in {row[column] for row in rows} - {None}
    )


def test_distributed_and_task_local_splits_produce_same_classes(spark):
    rng = random.Random(1)
    rows = [
        ("a", rng.randrange(9), rng.randint(-20, 19), rng.randrange(60))
        for _ in range(150)
    ]
    rows += [("a", 4, 0, ppn) for ppn in range(300)]
    rows += [
        (pool, 0, day, day % n)
        for pool, n in [("few", 2), ("some", 3)]
        for day in range(90)
    ]
    rows += [("crowded", 0, day, 0) for day in range(90)] + [
        ("crowded", 0, 5, n) for n in (1, 2)
    ]
    df = spark.createDataFrame(rows, "pool string, x int, y int, ppn bigint")

    def collect_classes(df, max_task_rows):
        cells_by_class = defaultdict(set)
        for *cell, class_id in mondrian_classes(
            df, {"x": 4, "y": 1}, 3, max_task_rows
        ).collect():
            cells_by_class[class_id].add(tuple(cell))
        return sorted(map(sorted, cells_by_class.values()))

    local_classes = collect_classes(df, 10_000)
    assert collect_classes(df.orderBy(rand(1)), 70) == local_classes
    assert {cell for cells in local_classes for cell in cells} == {
        r[:3] for r in rows if r[0] != "few"
    }


def test_nothing_is_published_if_a_class_is_too_small(
    spark, lookups, tmp_path, monkeypatch
):
    def assign_class_per_day(rows, scales, *_):
        return rows.select("pool", *scales, col("day").cast("string").alias("part"))

    monkeypatch.setattr(anonymous, "mondrian_classes", assign_class_per_day)
    visits = Visits(
        episodes(spark, [visit(ppn, 24 * ppn) for ppn in range(6)]), lookups
    )
    with pytest.raises(anonymous.SmallClassError, match="6 classes"):
        anonymous.publish_anonymized_release(
            visits, f"{tmp_path}/rows", f"{tmp_path}/key"
        )
    assert not list(tmp_path.iterdir())


def test_reidentification_requires_key_table(spark, odd_dir, tmp_path):
    release_args = "--output {out}/rows --key {out}/key --min-patients 8"
    run(
        f"anonymise {EPISODE_ARGS} {LOOKUP_ARGS} {release_args}",
        data=odd_dir,
        out=tmp_path,
    )
    release_df, key_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("rows", "key")
    )
    assert release_df.columns == ["release_row", *anonymous.RELEASED_COLUMNS]
    class_sizes_df = (
        release_df.join(key_df, "release_row")
        .groupBy("class_id")
        .agg(count_distinct("ppn"))
    )
    assert min(size for _, size in class_sizes_df.collect()) >= 8
