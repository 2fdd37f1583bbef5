"""Parse and validate CSV extracts with varying layouts and possibly malformed lines.

Files are loaded as a table of lines: `line_id` (position across all files), `file_name` and
`line_text`. Each line is parsed against its own file's header, so one job handles any number of
layouts, large files are read in parallel, and a bad file or line never blocks the others.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    array_sort,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    instr,
    lit,
    min_by,
    posexplode,
    replace,
    substr,
    transform,
    url_decode,
    when,
)

from visitweave.functions.clinical import holds
from visitweave.functions.csv_text import clean_names, split_header, split_line
from visitweave.functions.text import clean_text_array, trim_column
from visitweave.operators.prepare import parse_arrival
from visitweave.operators.ranking import file_position, number_in_file_order
from visitweave.operators.skew import salted_join
from visitweave.schema import (
    NUMBER_TYPES,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    CodedColumn,
    resolve_coded_columns,
    resolve_source_columns,
)
from visitweave.storage import absolute_path, checkpoint

LINE_SCHEMA = "line_id bigint, file_name string, line_text string"

ACCEPTED = "accepted"
STATUSES = (ACCEPTED, "bad_header", "malformed", "bad_number")

MAX_BROADCAST_FILES = 100_000

_NUMERIC_KEY_PATTERN = r"\A[0-9]{1,18}\z"


@dataclass(frozen=True)
class Reading:
    """Options for parsing a supplier's files.

    Attributes:
        mappings: Coded columns in the files that replace or supplement the standard ones; see
            `Lookups`.
        pad_short_rows: Accept lines with too few fields, and read the missing ones as null.
    """

    mappings: Sequence[CodedColumn] = ()
    pad_short_rows: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "mappings", resolve_coded_columns(self.mappings))

    @property
    def required(self) -> list[str]:
        """The columns a file must have to be accepted."""
        codes = (column.code for column in self.mappings)
        return list(
            dict.fromkeys(
                [*resolve_source_columns(REQUIRED_COLUMNS, self.mappings), *codes]
            )
        )

    @property
    def columns(self) -> list[str]:
        """All columns to read, in the same order as a layout's `places` array."""
        return list(dict.fromkeys([*self.required, *OPTIONAL_COLUMNS]))

    def place(self, name: str) -> Column:
        """Return a column's zero-based index in a line, or -1 if the file lacks the column."""
        return col("places")[self.columns.index(name)]

    def field(self, name: str) -> Column:
        """Return a column's string value from a line's `fields` array."""
        return expr(f"get(fields, places[{self.columns.index(name)}])")

    def has_bad_number(self) -> Column:
        """Check whether the patient or record number in the cleaned `fields` isn't plain digits."""
        ppn = self.field("ppn")
        record_number = self.field("project_recnum")
        return holds(
            ~ppn.rlike(_NUMERIC_KEY_PATTERN)
            | ~record_number.rlike(_NUMERIC_KEY_PATTERN)
        )


DEFAULT_READ_OPTIONS = Reading()


def with_line_positions(text_df: DataFrame, folder: str) -> DataFrame:
    """Add file name and position columns to a batch or streaming text scan of `folder`."""
    # Paths are URIs, where a plus sign is literal, so escape it before URL decoding.
    path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    _, _, root = absolute_path(text_df.sparkSession, folder).partition(":")
    root = root.strip("/") + "/"
    root_pos = instr(path, root)
    name = when(root_pos > 0, substr(path, root_pos + len(root))).otherwise(path)
    position = file_position() | {"_file": name}
    return text_df.withColumns({"file_name": name, **position}).withColumnRenamed(
        "value", "line_text"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under `folder`, numbered in code point order of file name."""
    text_df = spark.read.text(folder, recursiveFileLookup=True)
    lines = number_in_file_order(with_line_positions(text_df, folder), "line_id")
    return lines.select("line_id", "file_name", "line_text")


def get_header_lines(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    headers = lines.groupBy("file_name").agg(
        F.min("line_id"), min_by("line_text", "line_id")
    )
    return headers.toDF("file_name", "line_id", "line_text")


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Return each file's `header_id`, plus `raw_names` and cleaned `names` (null if unparsable)."""
    return (
        get_header_lines(lines)
        .select("file_name", "line_id", split_header(col("line_text")))
        .toDF("file_name", "header_id", "raw_names")
        .withColumn("names", clean_names(col("raw_names")))
    )


def explode_header_fields(lines: DataFrame) -> DataFrame:
    """Return one row per header field, with its position, raw name and cleaned name."""
    fields = posexplode(arrays_zip("raw_names", "names")).alias("index", "field")
    return (
        _parse_headers(lines)
        .select("file_name", fields)
        .select(
            "file_name",
            (col("index") + 1).alias("field_no"),
            col("field.raw_names").alias("raw_name"),
            col("field.names").alias("clean_name"),
        )
    )


def detect_file_layouts(
    lines: DataFrame, reading: Reading = DEFAULT_READ_OPTIONS
) -> DataFrame:
    """Return each file's missing and extra columns, and its episode column indexes (`places`)."""
    names = col("names")
    known_columns = lit(reading.columns)

    def get_column_index(name: Column) -> Column:
        return array_position(names, name).cast("int") - 1

    headers = _parse_headers(lines).withColumn("names", coalesce(names, array()))
    return checkpoint(
        headers.select(
            "file_name",
            "header_id",
            F.size(names).alias("header_fields"),
            array_sort(array_except(lit(reading.required), names)).alias("missing"),
            array_sort(array_except(names, known_columns)).alias("extra"),
            transform(known_columns, get_column_index).alias("places"),
        )
    )


def _with_layout(
    lines: DataFrame, layouts: DataFrame, max_broadcast_files: int
) -> DataFrame:
    is_complete = (F.size("missing") == 0).alias("complete")
    layout_lookup = layouts.select(
        "file_name", "header_id", "header_fields", "places", is_complete
    )
    if layouts.count() <= max_broadcast_files:
        return lines.join(broadcast(layout_lookup), "file_name")
    return salted_join(lines, layout_lookup, ["file_name"], spread_by="line_id")


def classify_lines(
    lines: DataFrame,
    layouts: DataFrame,
    reading: Reading = DEFAULT_READ_OPTIONS,
    max_broadcast_files: int = MAX_BROADCAST_FILES,
) -> DataFrame:
    """Return data lines with a `status` (see `parse_lines`), cleaned `fields` and file layout."""
    data_lines = (
        _with_layout(lines, layouts, max_broadcast_files)
        .where((col("line_id") > col("header_id")) & (trim_column("line_text") != ""))
        .withColumn("fields", when(col("complete"), split_line(col("line_text"))))
        .withColumn("fields", clean_text_array("fields"))
    )
    size = array_size("fields")
    header_size = col("header_fields")
    status = (
        when(~col("complete"), "bad_header")
        .when(
            ~holds(
                size <= header_size if reading.pad_short_rows else size == header_size
            ),
            "malformed",
        )
        .when(reading.has_bad_number(), "bad_number")
        .otherwise(ACCEPTED)
    )
    return data_lines.withColumn("status", status)


def parse_lines(
    lines: DataFrame,
    layouts: DataFrame | None = None,
    max_broadcast_files: int = MAX_BROADCAST_FILES,
    reading: Reading = DEFAULT_READ_OPTIONS,
) -> DataFrame:
    """Assign a `status` to each data line and parse the accepted lines into episode columns.

    Blank lines are skipped. The first matching status applies:

    - `bad_header`: the file's header is unparsable or lacks a required column.
    - `malformed`: the line has invalid quoting, more fields than the header, or fewer fields
      when `reading.pad_short_rows` is off.
    - `bad_number`: the patient or record number isn't plain digits, such as `4.1E+10`.
    - `accepted`

    Rejected lines keep their `line_text` and have null in all episode columns. A non-numeric age
    becomes null and doesn't cause the line to be rejected.
    """
    layouts = detect_file_layouts(lines, reading) if layouts is None else layouts
    text = col("line_text")
    is_accepted = col("status") == ACCEPTED
    masked_columns = {
        "fields": when(is_accepted, col("fields")),
        "line_text": when(~is_accepted, text),
    }
    typed_columns = (
        reading.field(name).try_cast(NUMBER_TYPES.get(name, "string")).alias(name)
        for name in reading.columns
    )
    return (
        classify_lines(lines, layouts, reading, max_broadcast_files)
        .withColumns(masked_columns)
        .select("line_id", "file_name", "status", *typed_columns, "line_text")
    )


def get_accepted_records(parsed_lines: DataFrame) -> DataFrame:
    """Return accepted lines as raw visits, keeping `file_name`, with `line_id` as `source_row`."""
    accepted = parsed_lines.where(col("status") == ACCEPTED)
    return accepted.withColumnRenamed("line_id", "source_row").drop(
        "status", "line_text"
    )


def get_rejected_lines(parsed_lines: DataFrame) -> DataFrame:
    """Return rejected lines with their raw text and the `reason` to report to the supplier."""
    rejected = parsed_lines.where(col("status") != ACCEPTED)
    return rejected.select(
        "file_name", "line_id", col("status").alias("reason"), "line_text"
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Report each file's schema differences, line counts by status and arrival time range."""
    layouts = detect_file_layouts(lines)
    file_stats = (
        parse_arrival(parse_lines(lines, layouts))
        .groupBy("file_name")
        .agg(
            *(count_if(col("status") == status).alias(status) for status in STATUSES),
            F.min("arrival_dtg").alias("first_arrival"),
            F.max("arrival_dtg").alias("last_arrival"),
        )
    )
    return layouts.join(file_stats, "file_name", "left").select(
        "file_name",
        "header_fields",
        array_join("missing", ",").alias("missing_columns"),
        array_join("extra", ",").alias("extra_columns"),
        *(coalesce(status, lit(0)).alias(status) for status in STATUSES),
        "first_arrival",
        "last_arrival",
    )
