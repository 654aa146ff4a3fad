"""Parse codes, numbers and CSV fields from raw strings. Unparseable values become null."""

import sys
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "NaN", "Infinity", "1d" and hexadecimal, which are invalid here.
_NUMBER_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

# Fast path: nearly all values match this pattern and parse several times faster as an int.
_PLAIN_COUNT_PATTERN = r"\A[0-9]{1,9}\z"

# A field and its trailing comma. Possessive quantifiers avoid a stack overflow on very long
# quoted names.
_CSV_FIELD_PATTERN = r'((?: *"[^"]*+(?:""[^"]*+)*+")?[^,]*+),'


def is_code(col: Column, min_digits: int = 1, max_digits: int | None = None) -> Column:
    """Check whether the value contains only ASCII digits, ignoring surrounding spaces."""
    return col.rlike(rf"\A *[0-9]{{{min_digits},{max_digits or ''}}} *\z")


def zero_pad(value: Column, width: int) -> Column:
    """Cast to string and left-pad with zeros. Unlike ``lpad``, this never truncates the value."""
    text = value.cast("string")
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), "0")


def parse_geo_code(col: Column, width: int) -> Column:
    """Parse a geographic code, restoring leading zeros dropped by spreadsheets."""
    return F.when(is_code(col), zero_pad(F.trim(col), width))


def parse_int(col: Column) -> Column:
    """Parse a code of at most nine digits as an int."""
    return F.when(is_code(col, max_digits=9), col.try_cast("int"))


def parse_year(col: Column) -> Column:
    """Parse a four-digit year as an int."""
    return F.when(is_code(col, 4, 4), col.try_cast("int"))


def parse_double(col_name: str, allow_negative: bool = True) -> Column:
    """Parse a string column as finite doubles, with optional sign, fraction and exponent."""
    return F.expr(_parse_double_sql(col_name, allow_negative))


def parse_long(col_name: str) -> Column:
    """Parse a string column as bigint, keeping integers exact and truncating other numbers.

    Accepts the same formats as :func:`parse_double`. Only values that are not plain integers, such
    as ``1e+05``, are matched against a regex. That rare fallback runs in a lambda, which makes
    Spark split the generated code for wide rows into small methods. A single method would be too
    large for the JVM to compile.
    """

    def parse_decimal(col: Column) -> Column:
        return F.when(
            col.rlike(_NUMBER_PATTERN), col.try_cast("double").try_cast("bigint")
        )

    return F.coalesce(
        F.col(col_name).try_cast("bigint"),
        F.transform(F.array(col_name), parse_decimal)[0],
    )


def parse_double_columns(
    col_names: Iterable[str], allow_negative: bool = True
) -> Column:
    """Parse several string columns into one array, using the rules of :func:`parse_double`."""
    return F.expr(
        f"array({', '.join(_parse_double_sql(name, allow_negative) for name in col_names)})"
    )


def parse_double_array(col_name: str) -> Column:
    """Parse each element of a string array column, using the rules of :func:`parse_double`.

    On small tables, interpreting this lambda is cheaper than compiling
    :func:`parse_double_columns`.
    """
    return F.expr(f"transform(`{col_name}`, cell -> {_parse_double_sql('cell')})")


def _parse_double_sql(col_name: str, allow_negative: bool = True) -> str:
    value_sql = (
        f"CASE WHEN `{col_name}` RLIKE r'{_PLAIN_COUNT_PATTERN}' THEN double(try_cast(`{col_name}` AS int))"
        f" WHEN `{col_name}` RLIKE r'{_NUMBER_PATTERN}' THEN try_cast(`{col_name}` AS double) END"
    )
    max_value = sys.float_info.max
    min_value = -max_value if allow_negative else 0.0
    # Subexpression elimination evaluates the repeated expression once, in a separate method. This
    # keeps the generated code for wide rows below the JVM's method size limit for compilation.
    return f"if({value_sql} >= {min_value}D AND {value_sql} <= {max_value}D, {value_sql}, null)"


def split_csv(line: Column) -> Column:
    """Split a CSV line into an array of fields, preserving quotes; see :func:`unquote`.

    Spaces before an opening quote are skipped while those in an unquoted field are kept. No
    combination of ``from_csv`` options supports this.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(F.split(line, ","))


def unquote(field_sql: str) -> Column:
    """Unquote a CSV field given as a SQL expression. Empty or missing fields become null."""
    unquoted_sql = f"""replace(substr(trim({field_sql}), 2, length(trim({field_sql})) - 2), '""', '"')"""
    return F.expr(
        f"""CASE WHEN trim({field_sql}) LIKE '"%"' THEN if(trim({field_sql}) = '""', null, {unquoted_sql})"""
        f" WHEN {field_sql} != '' THEN {field_sql} END"
    )


def extract_state_fips(area_code: Column | str) -> Column:
    """Extract the two-digit state FIPS code from a county, tract or rent area code."""
    return F.substring(area_code, 1, 2)


def extract_county_fips(area_code: Column | str) -> Column:
    """Extract the five-digit county FIPS code from a tract or rent area code."""
    return F.substring(area_code, 1, 5)
