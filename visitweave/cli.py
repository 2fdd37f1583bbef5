"""The command line: one subcommand per job.

A source's settings can be kept in a file, written as on the command line, and given as `@FILE`.
"""

import argparse
import os
import shlex
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from visitweave.onboarding.settings import onboard_source
from visitweave.operators.arrivals import MIN_RELIABILITY, with_recovered_arrivals
from visitweave.operators.batches import DEFAULT_BATCH_COUNT
from visitweave.operators.lookups import Lookups
from visitweave.plans import (
    anonymous,
    as_of,
    batch_runs,
    encounter_job,
    history,
    publish,
    quarantine,
    reconcile,
    refresh,
    release,
)
from visitweave.queries.catalogue import all_queries
from visitweave.reports.uniqueness import assess_reidentification_risk
from visitweave.rules import DEFAULT_RULES, EncounterRules, TransferRule
from visitweave.schema import NUMBER_TYPES, resolve_coded_columns
from visitweave.session import start_session
from visitweave.sources.csv_files import Tolerance
from visitweave.sources.editions import current_edition
from visitweave.sources.extracts import Reading, read_lines
from visitweave.storage import require_separate_output, save_new_table
from visitweave.streaming import alerts, episodes, extract_files, update_feed
from visitweave.streaming.deliveries import (
    EPISODE_SCHEMA,
    UPDATE_SCHEMA,
    read_parquet_stream,
    with_coded_columns,
)
from visitweave.visits import Visits

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

_PATH_HELP = {
    "episodes": "raw visits in files of one layout, the output of a merge, or a rewound table",
    "dictionary": "the code dictionary",
    "facilities": "the facility list",
    "files": "a folder of delivered CSV files",
    "updates": "the feed of updates, as Parquet",
    "cohort": "study, ppn and index_date of each enrolment, as Parquet",
    "data": "a folder with the Parquet tables",
    "history": "a saved history of the episodes",
    "release": "the rows of a saved release",
    "landing": "the folder in which deliveries land",
}
_OUTPUT_OPTIONS = ("output", "key", "changes", "bad_rows")
_VISIT_PATH_OPTIONS = ("episodes", "dictionary", "facilities")
_STREAMS = (
    "extract-files",
    "prepared-episodes",
    "overlap-encounters",
    "encounters",
    "transfer-matches",
    "overdue-transfers",
    "facility-load",
    "latest-records",
    "reporting-delay",
)


def _build_rules(options: Options) -> EncounterRules:
    names = (field.name for field in fields(EncounterRules) if field.name in options)
    return EncounterRules(**{name: getattr(options, name) for name in names})


def _build_tolerance(options: Options) -> Tolerance:
    return Tolerance(options.pad_short_rows, options.bad_rows)


def _load_lookups(spark: SparkSession, options: Options) -> Lookups:
    if not (options.dictionary and options.facilities):
        raise ValueError("This job needs --dictionary and --facilities.")
    lists = (
        options.dictionary,
        options.facilities,
        options.format,
        options.numeric_codes,
    )
    return encounter_job.open_lookups(
        spark, *lists, options.mappings, options.pad_short_rows
    )


def _load_episodes(spark: SparkSession, options: Options) -> DataFrame:
    layout = (
        options.format,
        options.as_text,
        _build_tolerance(options),
        options.mappings,
    )
    return encounter_job.open_episodes(spark, options.episodes, *layout)


def _load_visits(spark: SparkSession, options: Options) -> Visits:
    return Visits(
        _load_episodes(spark, options),
        _load_lookups(spark, options),
        _build_rules(options),
    )


def _encounters(spark: SparkSession, options: Options) -> None:
    """Save every episode with the fields of its encounter."""
    inputs = (options.episodes, options.dictionary, options.facilities)
    encounter_job.run_encounter_job(
        spark,
        *inputs,
        options.output,
        _build_rules(options),
        options.format,
        options.numeric_codes,
        text_columns=options.as_text,
        in_input_order=options.in_input_order,
        mappings=options.mappings,
        tolerance=_build_tolerance(options),
        classify=options.classify,
    )


def _onboard(spark: SparkSession, options: Options) -> None:
    """Learn a new source's formats, domains and transfer labels, and write them as a @FILE."""
    print(
        onboard_source(_load_visits(spark, options), options.output).as_options(),
        end="",
    )


def _reconcile(spark: SparkSession, options: Options) -> None:
    """Run the main job with control totals, and publish its result only if they balance."""
    visits = _load_visits(spark, options)
    totals = reconcile.run_reconciled(visits, options.output, options.max_ungrouped)
    for measure, amount in sorted(totals.collect()):
        print(f"{measure}: {amount}")


def _extracts(spark: SparkSession, options: Options) -> None:
    """Build encounters from delivered files with differing layouts, setting bad lines aside."""
    encounter_job.run_extract_job(
        read_lines(spark, options.files),
        _load_lookups(spark, options),
        options.output,
        _build_rules(options),
        pad_short_rows=options.pad_short_rows,
        salvage=options.salvage,
    )


def _recover(spark: SparkSession, options: Options) -> None:
    """Save the raw visits with lost arrival dates and times recovered from their departures."""
    rows = with_recovered_arrivals(
        _load_visits(spark, options), options.min_reliability
    )
    saved = save_new_table(rows, options.output)
    for method, count in sorted(
        saved.groupBy("recovered_by").count().dropna().collect()
    ):
        print(f"{method}: {count}")


def _batches(spark: SparkSession, options: Options) -> None:
    """Build the encounters of a range of patient batches, skipping those that are finished."""
    wanted = range(options.first, (options.last or options.batch_count) + 1)
    done = batch_runs.run_batches(
        _load_visits(spark, options),
        options.output,
        options.batch_count,
        wanted,
        batches_per_run=options.batches_per_run,
    )
    print(
        f"Saved {len(done)} of {len(wanted)} batches; the others were already finished."
    )


def _combine(spark: SparkSession, options: Options) -> None:
    """Merge the folders of separate batch sessions into one table."""
    batch_runs.combine_sessions(spark, options.sessions, options.output)


def _merge(spark: SparkSession, options: Options) -> None:
    """Merge a feed of updates into the stored episodes, or into the output of an earlier merge."""
    stored = refresh.read_merged(spark, options.episodes) or _load_episodes(
        spark, options
    )
    refresh.run_merge(stored, spark.read.parquet(options.updates), options.output)


def _refresh(spark: SparkSession, options: Options) -> None:
    """Bring saved encounters up to date with updates. Only the first run needs --episodes."""
    updates = spark.read.parquet(options.updates)
    lookups = _load_lookups(spark, options)
    rules = _build_rules(options)
    if options.episodes:
        refresh.initialize_refresh(
            Visits(_load_episodes(spark, options), lookups, rules), options.output
        )
    refresh.apply_delivery(updates, options.output, lookups, rules)


def _history(spark: SparkSession, options: Options) -> None:
    """Save every version of every record with the period in which it held."""
    updates = spark.read.parquet(options.updates)
    history.save_episode_history(
        _load_episodes(spark, options), updates, options.output
    )


def _rewind(spark: SparkSession, options: Options) -> None:
    """Save the episode table as it stood at a chosen time."""
    saved = spark.read.parquet(options.history)
    save_new_table(history.episodes_as_of(saved, options.to), options.output)


def _as_of(spark: SparkSession, options: Options) -> None:
    """Save the encounters as they stood at a chosen time, and what has changed in each since."""
    saved = spark.read.parquet(options.history)
    lookups = _load_lookups(spark, options)
    changes = as_of.encounters_as_of(
        saved, options.to, lookups, options.output, _build_rules(options)
    )
    save_new_table(changes, options.changes)


def _release(spark: SparkSession, options: Options) -> None:
    """Release the episodes under pseudonyms, with the secret in VISITWEAVE_RELEASE_SECRET."""
    secret = os.environ.get(release.SECRET_VARIABLE, "").encode()
    release.release_episodes(
        _load_visits(spark, options), secret, options.output, options.key
    )


def _release_risk(spark: SparkSession, options: Options) -> None:
    """Count the patients of a saved release whom their history of visits singles out."""
    save_new_table(
        assess_reidentification_risk(spark.read.parquet(options.release)),
        options.output,
    )


def _anonymise(spark: SparkSession, options: Options) -> None:
    """Release encounters with ages and dates widened until several patients share them."""
    places = (options.output, options.key)
    anonymous.publish_anonymized_release(
        _load_visits(spark, options), *places, options.min_patients
    )


def _quarantine(spark: SparkSession, options: Options) -> None:
    """Set aside the raw visits that reach no encounter, by reason."""
    quarantine.quarantine_episodes(
        _load_episodes(spark, options), options.output, _build_rules(options)
    )


def _publish(spark: SparkSession, options: Options) -> None:
    """Save the table with one row per encounter, by start year."""
    publish.publish_encounter_table(_load_visits(spark, options), options.output)


def _export(spark: SparkSession, options: Options) -> None:
    """Write each study a CSV extract of its own patients."""
    cohort = spark.read.parquet(options.cohort)
    publish.export_study_extracts(_load_visits(spark, options), cohort, options.output)


def _stream(spark: SparkSession, options: Options) -> None:
    """Keep a table current as deliveries land."""
    place = (spark, options.output)
    rules = _build_rules(options)
    schema = EPISODE_SCHEMA
    match options.job:
        case "extract-files":
            reading = Reading(options.mappings, options.pad_short_rows)
            job = extract_files.ExtractFiles(*place, rules, reading)
            schema = None
        case "prepared-episodes":
            job = episodes.PreparedEpisodes(
                *place, _load_lookups(spark, options), rules
            )
        case "overlap-encounters":
            job = episodes.OverlapEncounters(*place, rules)
        case "encounters":
            job = episodes.Encounters(*place, _load_lookups(spark, options), rules)
        case "transfer-matches":
            job = episodes.TransferMatches(*place, _load_lookups(spark, options), rules)
        case "overdue-transfers":
            job = alerts.OverdueTransfers(*place, _load_lookups(spark, options), rules)
        case "facility-load":
            job = episodes.FacilityLoad(*place, _load_lookups(spark, options), rules)
        case "latest-records":
            job = update_feed.LatestRecords(*place, rules=rules)
            schema = UPDATE_SCHEMA
        case "reporting-delay":
            job = update_feed.ReportingDelay(
                *place, _load_lookups(spark, options), rules=rules
            )
            schema = UPDATE_SCHEMA

    if schema is None:
        stream = extract_files.read_csv_line_stream(spark, options.landing)
    else:
        schema = with_coded_columns(schema, resolve_coded_columns(options.mappings))
        stream = read_parquet_stream(spark, options.landing, schema)
    if options.interval:
        job.start(stream, options.interval)
        spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream)


def _query(spark: SparkSession, options: Options) -> None:
    """Run a ready-made query on a data folder and save its result."""
    save_new_table(all_queries()[options.name](spark, options.data), options.output)


def _add_input_options(command: argparse.ArgumentParser, with_episodes: bool) -> None:
    option = command.add_argument_group("input").add_argument
    option(
        "--format",
        choices=("csv", "parquet"),
        default="csv",
        help="of visits and code lists",
    )
    option(
        "--more-date-spellings",
        action="store_true",
        help="also read 05-01-2024 and 5.1.24",
    )
    option(
        "--date-formats",
        nargs="+",
        default=DEFAULT_RULES.date_formats,
        metavar="FORMAT",
        help="how dates are spelled, such as 'D Month Y' or DDMMYYYY %(default)s",
    )
    option(
        "--time-formats",
        nargs="+",
        default=DEFAULT_RULES.time_formats,
        metavar="FORMAT",
        help="how times are spelled, such as H:M or HHMM %(default)s",
    )
    option(
        "--map",
        dest="mappings",
        action="append",
        nargs=3,
        default=[],
        metavar=("COLUMN", "DOMAIN", "LABEL_COLUMN"),
        help="decode a column by a domain, in place of a standard mapping or besides; repeatable",
    )
    option(
        "--pad-short-rows", action="store_true", help="read missing CSV fields as null"
    )
    if with_episodes:
        option(
            "--bad-rows",
            metavar="FOLDER",
            help="set unfit CSV records aside here, and go on",
        )
        option(
            "--as-text",
            nargs="+",
            default=(),
            choices=list(NUMBER_TYPES),
            help="number columns of CSV input that may hold any text",
        )


def _add_rule_options(command: argparse.ArgumentParser) -> None:
    option = command.add_argument_group("rules").add_argument
    option(
        "--episode-hours",
        type=float,
        default=DEFAULT_RULES.episode_hours,
        help="the assumed length of a visit (%(default)s)",
    )
    option(
        "--transfer-hours",
        type=float,
        default=DEFAULT_RULES.transfer_hours,
        help="a transfer joins arrivals less than this far apart (%(default)s)",
    )
    option(
        "--transfer-rule",
        choices=[rule.value for rule in TransferRule],
        default=DEFAULT_RULES.transfer_rule.value,
        help="which two visits a transfer joins (%(default)s)",
    )
    option(
        "--id-separator",
        default="",
        help="put between the parts of enctr_id to make it unique",
    )
    for name, meaning in (
        ("transfer", "record a transfer"),
        ("terminal", "end emergency care"),
    ):
        option(
            f"--{name}-modes",
            nargs="+",
            default=getattr(DEFAULT_RULES, f"{name}_modes"),
            metavar="LABEL",
            help=f"the separation labels that {meaning}, if the source has its own",
        )
    option(
        "--numeric-codes",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="coded columns in which 03 and 3.0 mean 3",
    )


class _Parser(argparse.ArgumentParser):
    def convert_arg_line_to_args(self, arg_line: str) -> list[str]:
        return shlex.split(arg_line, comments=True)


def _build_parser() -> argparse.ArgumentParser:
    purpose = "Turn visits into encounters. @FILE stands for the options written in that file."
    parser = _Parser("visitweave", description=purpose, fromfile_prefix_chars="@")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, *paths: str, rules: bool = False, optional: str = ""
    ) -> _Parser:
        title = run.__name__[1:].replace("_", "-")
        command = commands.add_parser(title, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for name in paths:
            command.add_argument(
                f"--{name}", required=name != optional, help=_PATH_HELP[name]
            )
        command.add_argument(
            "--output", required=True, help="the folder for the result"
        )
        if rules or "episodes" in paths:
            _add_input_options(command, with_episodes="episodes" in paths)
        if rules:
            _add_rule_options(command)
        return command

    option = add(_encounters, *_VISIT_PATH_OPTIONS, rules=True).add_argument
    option(
        "--in-input-order",
        action="store_true",
        help="save the rows in the order of the input",
    )
    option(
        "--classify", action="store_true", help="add separation_class to every episode"
    )
    add(_onboard, *_VISIT_PATH_OPTIONS, rules=True)
    add(_reconcile, *_VISIT_PATH_OPTIONS, rules=True).add_argument(
        "--max-ungrouped",
        type=float,
        default=1.0,
        help="the largest share of rows in no encounter",
    )
    add(_extracts, "files", "dictionary", "facilities", rules=True).add_argument(
        "--salvage", action="store_true", help="mend damaged lines where that is safe"
    )
    add(_recover, *_VISIT_PATH_OPTIONS, rules=True).add_argument(
        "--min-reliability",
        type=float,
        default=MIN_RELIABILITY,
        help="the share of a facility's stays that must be plausible (%(default)s)",
    )
    batches = add(_batches, *_VISIT_PATH_OPTIONS, rules=True)
    batches.add_argument("--batch-count", type=int, default=DEFAULT_BATCH_COUNT)
    batches.add_argument("--first", type=int, default=1, help="the first batch to do")
    batches.add_argument("--last", type=int, help="the last batch to do")
    batches.add_argument(
        "--batches-per-run", type=int, help="record progress this often"
    )
    add(_combine).add_argument(
        "sessions", nargs="+", help="their folders; later ones win"
    )
    add(_merge, "episodes", "updates")
    add(_refresh, *_VISIT_PATH_OPTIONS, "updates", rules=True, optional="episodes")
    add(_history, "episodes", "updates")
    earlier = add(_as_of, "history", "dictionary", "facilities", rules=True)
    earlier.add_argument(
        "--changes", required=True, help="a new folder for the changes since"
    )
    for command in (add(_rewind, "history"), earlier):
        command.add_argument("--to", required=True, help="such as '2025-02-01 08:00'")
    anonymise = add(_anonymise, *_VISIT_PATH_OPTIONS, rules=True)
    anonymise.add_argument(
        "--min-patients", type=int, default=5, help="per class (%(default)s)"
    )
    for command in (add(_release, *_VISIT_PATH_OPTIONS, rules=True), anonymise):
        command.add_argument(
            "--key", required=True, help="the folder for the key to the patients"
        )
    add(_release_risk, "release")
    add(_quarantine, "episodes")
    add(_publish, *_VISIT_PATH_OPTIONS, rules=True)
    add(_export, *_VISIT_PATH_OPTIONS, "cohort", rules=True)
    stream = add(_stream, "landing", rules=True)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("--dictionary", help=_PATH_HELP["dictionary"])
    stream.add_argument("--facilities", help=_PATH_HELP["facilities"])
    stream.add_argument(
        "--interval", help="keep running and look this often, such as '5 minutes'"
    )
    add(_query, "data").add_argument(
        "name", choices=sorted(all_queries()), metavar="name"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one job. Faults in the input or the options end it with a message and status 2."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    spark = start_session()
    inputs = [path for name in _PATH_HELP if (path := getattr(options, name, None))]
    try:
        for output in filter(
            None, (getattr(options, name, None) for name in _OUTPUT_OPTIONS)
        ):
            require_separate_output(spark, output, *inputs)
        options.run(spark, options)
    except (ValueError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    print(f"The result is in {current_edition(spark, options.output)}")
