"""Test data builders. All patients, hospitals and notes are synthetic."""

import random
from collections.abc import Iterable
from contextlib import AbstractContextManager
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from visitweave.functions.clinical import TERMINAL_SEPARATIONS, TRANSFER_SEPARATIONS
from visitweave.schema import DIAGNOSIS, EPISODE_COLUMNS, PLACEHOLDER_PPN
from visitweave.session import temporary_settings

START = datetime(2024, 1, 1)
HOUR = 3600
COMPLETED, TRANSFERRED = "10", "11"

_NUMERIC_TYPES = {
    "project_recnum": pa.int64(),
    "ppn": pa.int64(),
    "age_recode": pa.int32(),
}
_EPISODE_FIELDS = {
    name: _NUMERIC_TYPES.get(name, pa.string()) for name in EPISODE_COLUMNS
}
SCHEMAS = {
    "ed_episodes": {"source_row": pa.int64(), **_EPISODE_FIELDS},
    "episode_updates": {
        "update_seq": pa.int64(),
        "received_at": pa.timestamp("us"),
        "change_type": pa.string(),
        **_EPISODE_FIELDS,
    },
    "extract_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line_text": pa.string(),
    },
    "code_dictionary": {
        "dictionary_row": pa.int64(),
        "domain_item_name": pa.string(),
        "domain_value_code": pa.string(),
        "domain_value_descriptive_term": pa.string(),
    },
    "facility_list": {
        "facility_row": pa.int64(),
        "facility_code": pa.string(),
        "facility_label": pa.string(),
    },
    "study_cohort": {
        "study": pa.string(),
        "ppn": pa.int64(),
        "index_date": pa.date32(),
    },
    "patient_links": {
        "ppn_a": pa.int64(),
        "ppn_b": pa.int64(),
        "notified_on": pa.date32(),
    },
}

DICTIONARY = [
    *(
        ("Mode of Separation (ED)", str(code), label)
        for code, label in enumerate(
            TERMINAL_SEPARATIONS + TRANSFER_SEPARATIONS, start=1
        )
    ),
    ("Mode of Separation (ED) ", "\t21", TRANSFER_SEPARATIONS[0] + "  "),
    ("Mode of Separation (ED)", "22", TRANSFER_SEPARATIONS[0].lower()),
    ("Mode of Separation (ED)", COMPLETED, TRANSFER_SEPARATIONS[0]),
    *(("Triage Category", str(code), f"Triage {code}") for code in range(1, 6)),
    ("triage category", "9", "Look-alike domain"),
    ("Area Identifier", "N", "North"),
    ("Area Identifier", "S", "South"),
    ("Facility Type", "1", "Trauma centre"),
    ("Mode of Arrival", "1", "On foot"),
    ("Mode of Arrival", "9", None),
    ("Mode of Arrival", "9", "Listed too late"),
    ("Referral Source - ED", "NA", "Not recorded"),
    ("Referral Source - ED", "1", "Own decision"),
    ("Facility", "Z", "Not the facility list"),
    (None, "1", "Stray"),
]
FACILITIES = [
    ("A", "Alder"),
    ("B ", 'Birch, "East"'),
    ("C", "Cèdre"),
    ("A2", "Alder"),
    ("a", "alder"),
    ("D", "NA"),
    ("A", "Listed too late"),
]

# Free-text values that are hard to round-trip through a file.
EDGE_CASE_NOTES = [
    'said "ouch", twice',
    "C:\\notes\\",
    'ends in \\"',
    "two\nlines",
    "windows\r\nlines",
    "lone\rreturn",
    "\u00a0no-break\u00a0",
    "38.4°C → 𝔘 review",
    "#not a comment",
    '""',
    "\x0bvertical\x0c",
    "null",
    "long " * 3000 + "note",
]


def override_conf(
    spark: SparkSession, key: str, value: object
) -> AbstractContextManager:
    """Return a context manager that temporarily overrides one Spark config value."""
    return temporary_settings(spark, {key: value})


def at(hours: float) -> datetime:
    """Return the naive timestamp `hours` after `START`, rounded to the second."""
    return START + timedelta(seconds=round(hours * HOUR))


def visit(
    ppn: int | None,
    hours: float | None,
    facility: str | None = "A",
    separation: str | None = COMPLETED,
    **extra_fields: object,
) -> dict:
    """Build a raw visit record. If `hours` is None, the arrival date is unparseable."""
    return {
        "ppn": ppn,
        "arrival_date": (
            "31/02/2024" if hours is None else at(hours).strftime("%d/%m/%Y")
        ),
        "arrival_time": at(hours or 0).strftime("%H:%M:%S"),
        "facility_identifier": facility,
        "mode_of_separation": separation,
        **extra_fields,
    }


def update(
    seq: int, change_type: str | None, record_id: int | None, row: dict | None = None
) -> dict:
    """Build a change record for the `episode_updates` feed."""
    received_at = at(400 * 24 + seq)
    metadata = {
        "update_seq": seq,
        "received_at": received_at,
        "change_type": change_type,
    }
    return metadata | (row or {}) | {"project_recnum": record_id}


def assign_row_ids(visits: Iterable[dict]) -> list[dict]:
    """Add sequential `source_row` (from 1) and `project_recnum` (from 101) where missing."""
    return [
        {"source_row": n, "project_recnum": 100 + n} | row
        for n, row in enumerate(visits, 1)
    ]


def table(name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from `rows` using the named table's schema."""
    columns = SCHEMAS[name]
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_df(spark: SparkSession, name: str, rows: Iterable[dict | tuple]) -> DataFrame:
    """Build a DataFrame from `rows` using the named table's schema."""
    arrow_table = table(name, rows)
    spark_types = {
        pa.int64(): "bigint",
        pa.int32(): "int",
        pa.date32(): "date",
        pa.string(): "string",
    }
    ddl = ", ".join(
        f"{f.name} {spark_types.get(f.type, 'timestamp_ntz')}"
        for f in arrow_table.schema
    )
    return spark.createDataFrame(arrow_table, ddl)


def episodes(spark: SparkSession, visits: Iterable[dict]) -> DataFrame:
    """Build an `ed_episodes` DataFrame, assigning row IDs in input order."""
    return make_df(spark, "ed_episodes", assign_row_ids(visits))


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls last."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_tables(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all tables as Parquet. Lookups default to synthetic data, other tables to empty."""
    default_lookups = {"code_dictionary": DICTIONARY, "facility_list": FACILITIES}
    for name, entries in default_lookups.items():
        tables.setdefault(name, [(3 * n, *entry) for n, entry in enumerate(entries, 1)])
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_timeline(
    rng: random.Random, ppn: int | None, length: int, start: float
) -> list[dict]:
    """Generate visits with gaps at and near the time thresholds, plus bursts within a day."""
    boundary_gaps = [
        hours * HOUR + offset for hours in (6, 12, 24, 48) for offset in (-1, 0, 1)
    ]
    gaps = [
        0,
        1,
        HOUR,
        5 * HOUR,
        *boundary_gaps,
        *[15 * HOUR, 18 * HOUR] * 3,
        84 * HOUR,
        732 * HOUR,
    ]
    arrival_seconds = round(start * HOUR)
    burst_remaining = 0
    visits = []
    for _ in range(length):
        burst_remaining = max(burst_remaining - 1, 14 if rng.random() < 0.02 else 0)
        arrival_seconds += (
            rng.randrange(1, 1800) if burst_remaining else rng.choice(gaps)
        )
        facility = rng.choice(
            ["A", "A", "B", "B", " C\t", "C", "A2", "a", "D", "Z", None]
        )
        separation = rng.choice(
            ["11", "12", "13", "21 ", "11", "22", "10", "3", "4", "8", "NA"]
        )
        visits.append(visit(ppn, arrival_seconds / HOUR, facility, separation))
    return visits


def _fill_random_details(rng: random.Random, row: dict) -> dict:
    """Fill a visit's remaining columns, using a random date format and some invalid values."""
    arrival = datetime.strptime(
        f"{row['arrival_date']} {row['arrival_time']}", "%d/%m/%Y %H:%M:%S"
    )
    departure = arrival + timedelta(hours=rng.choice([-1, 0, 2, 4, 5, 13, 200]))
    date_format = rng.choice(
        ["%d/%m/%Y", "%d/%m/%y", "%d-%b-%Y", " %d%b%y\t", "%d%b%Y"]
    )
    details = {
        "arrival_date": arrival.strftime(date_format).lstrip("0"),
        "departure_date": rng.choice([departure.strftime(date_format)] * 9 + [None]),
        "departure_time": departure.strftime("%H:%M:%S"),
        "project_recnum": rng.choice([rng.randrange(1, 3000)] * 19 + [None]),
        "ed_source_of_referral": rng.choice(["1", "", None, "01"]),
        "mode_of_arrival": rng.choice(["1", "9", "1.0"]),
        "triage_category": rng.choice(["1", "2", " 3", "4", "5", "03", "9", None]),
        "area_identifier": rng.choice(["N", "N", "S", "n"]),
        "facility_type": rng.choice(["1", "2"]),
        "ed_diagnosis_code": rng.choice(["078.90", "NA", None]),
        "ed_diagnosis_code_sct": rng.choice(["900000000000000017", None]),
        "age_recode": rng.choice([0, 9, 10, 64, 119, 120, 999, -1, None]),
        DIAGNOSIS: rng.choice([f"{rng.choice('STJsÉ')}{rng.randrange(4)}", None]),
        "text_dx": rng.choice([*EDGE_CASE_NOTES[:-1], " padded\t", None]),
    }
    invalid_arrivals = [
        {"arrival_date": "29/02/2023"},
        {"arrival_time": "8:30"},
        {"arrival_time": "NA"},
    ]
    return row | details | rng.choice([{}] * 90 + invalid_arrivals)


def _generate_extract_lines(rng: random.Random, visits: list[dict]) -> list[tuple]:
    """Generate the raw lines of CSV extract files, some deliberately malformed."""

    def format_csv_line(row: dict, columns: Iterable[str]) -> str:
        values = ("" if row.get(name) is None else str(row[name]) for name in columns)
        single_line_values = (" ".join(value.splitlines()) for value in values)
        return ",".join(
            (
                '"' + text.replace('"', '""') + '"'
                if "," in text or '"' in text or rng.random() < 0.1
                else text
            )
            for text in single_line_values
        )

    column_names = list(EPISODE_COLUMNS)
    spaced_headers = [
        f'"{name.replace("_", " ").upper()}"' for name in reversed(column_names)
    ]
    camel_headers = [name.title().replace("_", "") for name in column_names[:13]]
    extra_columns = ["PPN", "ppn_2", "", "2nd", "Café", "x"]
    layouts = {
        "z/plain.csv": (",".join(column_names), column_names),
        "Z/reversed.csv": ("\ufeff" + ",".join(spaced_headers), column_names[::-1]),
        "é/extras.csv": (
            ",".join(camel_headers + extra_columns),
            column_names[:13] + extra_columns,
        ),
        "lacking.csv": (",".join(column_names[1:]), column_names[1:]),
        "broken.csv": ('ppn,"arrival', column_names),
        "headless.csv": (None, column_names),
        "blank.csv": ("", column_names),
    }
    lines = [(file_name, header) for file_name, (header, _) in layouts.items()]
    lines.append(("only header.csv", ",".join(column_names)))
    for row in visits:
        file_name = rng.choice(list(layouts)[:3] * 6 + list(layouts))
        header, columns = layouts[file_name]
        valid = format_csv_line(row, columns)
        malformed = [
            None,
            " \t",
            header,
            valid + ",",
            valid[:40],
            f'"{valid}',
            f'x"{valid}',
            f'"1"{valid}',
        ]
        malformed += [
            format_csv_line(row | {"ppn": ppn}, columns)
            for ppn in ("4.1E+10", "-1", "1" * 19, "٣")
        ]
        lines.append(
            (file_name, valid if rng.random() < 0.8 else rng.choice(malformed))
        )
    return [(2 * n, *entry) for n, entry in enumerate(lines, 1)]


def generate_edge_case_visits(seed: int = 7) -> list[dict]:
    """Generate about 1,300 shuffled visits. A third use the placeholder PPN, starting near a DST change."""
    rng = random.Random(seed)
    visits = generate_timeline(rng, PLACEHOLDER_PPN, 400, start=-2210)
    visits += generate_timeline(rng, 1, 150, start=-9000)
    visits += generate_timeline(rng, None, 100, start=0)
    for ppn in range(2, 72):
        visits += generate_timeline(
            rng, ppn, rng.randrange(1, 14), rng.randrange(-20000, 8700)
        )
    visits += [
        visit(5, -473352),
        visit(11, 6698.5),
        visit(11, 6698.5 + 12),
        visit(-3, -473353),
    ]
    visits = [_fill_random_details(rng, row) for row in visits]
    visits += rng.choices(visits, k=40) + [visits[3]] * 100
    rng.shuffle(visits)
    return [row | {"source_row": 7 * n} for n, row in enumerate(visits, 1)]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> str:
    """Write a complete test dataset based on `generate_edge_case_visits`."""
    rng = random.Random(seed)
    visits = generate_edge_case_visits(seed)
    other_visits = generate_edge_case_visits(seed + 1)
    change_types = ["upsert"] * 6 + ["delete"] * 3 + ["UPSERT", None]
    updates = [
        update(
            seq,
            rng.choice(change_types),
            rng.choice(visits[:120])["project_recnum"],
            row,
        )
        for seq, row in enumerate(other_visits[:100] + visits[200:250], 1)
    ]
    index_dates = [
        date(2023, 10, 1) + timedelta(days=days) for days in range(0, 400, 9)
    ]
    studies = ["falls", "Falls", "falls ", "a/b=é", ""]
    ppns = [None, *range(1, 90)]
    cohort = [
        (rng.choice(studies), ppn, rng.choice([*index_dates, None]))
        for ppn in [PLACEHOLDER_PPN, 1] * 8 + rng.choices(ppns, k=60)
    ]
    links = [(rng.choice(ppns), rng.choice(ppns), None) for _ in range(30)]
    return write_tables(
        data_dir,
        ed_episodes=rng.sample(visits, len(visits)),
        episode_updates=updates + updates[::10],
        extract_lines=_generate_extract_lines(rng, other_visits[100:600]),
        study_cohort=cohort + cohort[:5],
        patient_links=links + [(95, 95, None), (PLACEHOLDER_PPN, 96, None)],
    )
