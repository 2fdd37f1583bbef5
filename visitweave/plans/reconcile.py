"""Control totals for the main job, which must reconcile before its output is published."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from visitweave.plans.encounter_job import episodes_to_encounters
from visitweave.sources.editions import new_edition
from visitweave.storage import create_local_df, save_new_table
from visitweave.visits import Visits


class UnbalancedRunError(ValueError):
    """Raised instead of publishing when control totals are inconsistent or exceed a threshold."""


def run_reconciled(
    visits: Visits, path: str, max_ungrouped_share: float = 1.0
) -> DataFrame:
    """Run the main job and reconcile its input and output row counts.

    Metrics are observed during the write, so the output isn't recomputed or reread, and Spark
    counts each write task once regardless of retries. Row counts for the input and the output
    files come from Parquet footers. `encounters` and `totals` are written to a new edition of
    `path`, which becomes current only if the totals reconcile.

    Args:
        max_ungrouped_share: Fail the run if a larger fraction of output rows lacks a patient or a
            parseable arrival time, as happens when a supplier changes its date format.

    Returns:
        One row per `measure`, with its `amount`. Each `unlabelled_` measure counts the output rows
        that have a code but a null in that label column.
    """
    spark = visits.raw.sparkSession
    observation = Observation()
    metrics = (
        metric.alias(name) for name, metric in _control_total_aggregates(visits).items()
    )
    episodes = episodes_to_encounters(visits).observe(observation, *metrics)
    with new_edition(spark, path) as edition:
        saved_df = save_new_table(episodes, f"{edition}/encounters")
        totals = {"rows_read": visits.raw.count(), **observation.get}
        totals["duplicates_dropped"] = totals["rows_read"] - totals["rows_saved"]
        _validate_control_totals(totals, saved_df.count(), max_ungrouped_share)
        schema = "measure string, amount bigint"
        report = create_local_df(
            spark, schema, measure=list(totals), amount=list(totals.values())
        )
        return save_new_table(report, f"{edition}/totals")


def _control_total_aggregates(visits: Visits) -> dict[str, Column]:
    has_patient = col("ppn").isNotNull()
    is_first_episode = col("enctr_episode") == 1
    unlabelled_counts = {
        f"unlabelled_{label}": count_if(col(code).isNotNull() & col(label).isNull())
        for code, _, label in visits.mappings
    }
    return {
        "rows_saved": count("*"),
        "without_patient": count_if(~has_patient),
        "without_arrival": count_if(has_patient & col("arrival_dtg").isNull()),
        "in_encounters": coalesce(
            F.sum(when(is_first_episode, col("max_episodes"))), lit(0)
        ),
        "encounters": count_if(is_first_episode),
        "patients": count_if(is_first_episode & (col("enctr") == 1)),
        "recorded_transfers": count_if(visits.rules.is_transfer()),
        **unlabelled_counts,
    }


def _validate_control_totals(
    totals: dict[str, int], file_row_count: int, max_ungrouped_share: float
) -> None:
    saved = totals["rows_saved"]
    ungrouped = totals["without_patient"] + totals["without_arrival"]
    failure_conditions = {
        "the files hold another number of rows than were written": file_row_count
        != saved,
        "more rows were saved than read": totals["duplicates_dropped"] < 0,
        "the sizes of the encounters don't add up": ungrouped + totals["in_encounters"]
        != saved,
        f"{ungrouped} of {saved} rows are in no encounter": ungrouped
        > max_ungrouped_share * saved,
    }
    if errors := [message for message, failed in failure_conditions.items() if failed]:
        raise UnbalancedRunError(f"The result wasn't published: {'; '.join(errors)}.")
