"""String cleaning for manually entered and exported data.

These expressions are applied to dozens of columns at once, so they are written as SQL strings.
One call then builds a whole expression, where the Column API would need a hundred JVM round trips.
"""

from collections.abc import Container
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    is_valid_utf8,
    regexp_replace,
    split,
    when,
)

# Control characters used as the delimiter and null marker in packed strings.
_BETWEEN, _NO_VALUE = "\x1f", "\x1e"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def _trim_sql(expr: str) -> str:
    # Trimming a set of characters is several times slower than trimming spaces, and tabs are rare.
    return f"if(contains({expr}, '\t'), btrim({expr}, ' \t'), trim({expr}))"


def _clean_sql(expr: str) -> str:
    trimmed_expr = _trim_sql(expr)
    return f"if({trimmed_expr} IN ('', 'NA'), NULL, {trimmed_expr})"


def _clean_array_sql(array_expr: str) -> str:
    return f"transform({array_expr}, text -> {_clean_sql('text')})"


def trim_column(name: str) -> Column:
    """Trim leading and trailing spaces and tabs from a string column."""
    return F.expr(_trim_sql(quoted(name)))


def cleaned(name: str) -> Column:
    """Trim a string column, then replace empty strings and `NA` with null."""
    return F.expr(_clean_sql(quoted(name)))


def normalize_numeric_code(name: str) -> Column:
    """Normalise numeric codes such as `03` and `3.0` to `3`, leaving other values unchanged."""
    return regexp_replace(name, r"^0*(\d+)(?:\.0*)?\z", "$1")


def clean_text_array(name: str) -> Column:
    """Clean each element of a string array column using the same rules as `cleaned`."""
    return F.expr(_clean_array_sql(quoted(name)))


def _text_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype == "string"]


def clean_text(df: DataFrame) -> DataFrame:
    """Clean every string column, preserving case, inner whitespace and leading zeros."""
    return df.withColumns({name: cleaned(name) for name in _text_columns(df)})


class PackedText:
    """Cleans the string columns of a wide DataFrame and packs them into one value per row.

    Sorts and windows copy each column separately. Packing the pass-through string columns reduces
    this to one copy, which cuts runtime by about a third. It also keeps Spark's generated methods
    small enough for the JVM to compile, unlike cleaning twenty columns individually.

    Short values are much more compact as a delimited string than as an array, so a row falls back
    to an array only if its values could not be split again losslessly.

    Attributes:
        rows: The packed DataFrame. String columns in `unpacked_columns` are cleaned but not packed.
            If `clean` is false, all values are left unchanged.
    """

    def __init__(
        self, df: DataFrame, unpacked_columns: Container[str] = (), clean: bool = True
    ) -> None:
        self._columns = df.columns
        self._packed = [
            name for name in _text_columns(df) if name not in unpacked_columns
        ]
        columns_sql = ", ".join(map(quoted, self._packed))
        values = F.expr(f"array({columns_sql})")
        row_text = F.expr(f"concat_ws('\n', '', {columns_sql}, '')")
        if clean:
            # Check the concatenated values once so that most rows skip per-value cleaning.
            needs_cleaning = reduce(
                or_, map(row_text.contains, ("\n ", " \n", "\t", "\n\n", "\nNA\n"))
            )
            values = when(
                needs_cleaning, F.expr(_clean_array_sql(f"array({columns_sql})"))
            ).otherwise(values)
        can_delimit = (
            is_valid_utf8(row_text)
            & ~row_text.contains(_BETWEEN)
            & ~row_text.contains(_NO_VALUE)
        )
        packed_exprs = {
            "_joined": when(can_delimit, array_join(values, _BETWEEN, _NO_VALUE)),
            "_texts": when(~can_delimit, values),
        }
        cleaned_exprs = {
            name: cleaned(name)
            for name in _text_columns(df)
            if clean and name in unpacked_columns
        }
        self.rows = df.withColumns(packed_exprs | cleaned_exprs).drop(*self._packed)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Restore the original columns in order, followed by any columns added after packing."""
        output_columns = dict.fromkeys(
            [*self._columns, *df.drop("_joined", "_texts").columns]
        )
        split_exprs = {
            "_texts": coalesce("_texts", split("_joined", _BETWEEN)),
            "_null": when(col("_joined").isNotNull(), _NO_VALUE),
        }
        unpack_exprs = {
            name: f"nullif(get(_texts, {i}), _null)"
            for i, name in enumerate(self._packed)
        }
        df = df.withColumns(split_exprs)
        return df.selectExpr(
            *(
                f"{unpack_exprs.get(name, quoted(name))} AS {quoted(name)}"
                for name in output_columns
            )
        )
