"""Validation and type casting of raw CSV text, one line per row.

Spark's CSV parser flags malformed lines without saying why, and it accepts stray quotes. The rules
here are stricter and give every invalid line a rejection reason that the data provider can act on.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType

from tallyhouse.functions.conversions import try_cast_string
from tallyhouse.schemas import EXTRACTS, MAX_TEXT_LENGTH

LINEAGE_COLUMNS = ("file_name", "line_no", "delivery_date")

# A field is either fully quoted, with inner quotes doubled, or contains no quotes or commas. The quantifiers
# are possessive, so matching takes linear time and cannot overflow the stack on long lines.
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = f'(?:"{QUOTED_TEXT_PATTERN}"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Fast-path patterns for values that are always valid: too short to overflow, or on a day that every month has.
_UNQUOTED_VALUE_PATTERNS = {
    "string": rf'[^",]{{0,{MAX_TEXT_LENGTH}}}+',
    "int": "-?[0-9]{1,9}+",
    "bigint": "-?[0-9]{1,18}+",
    "date": "[12][0-9]{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])",
}


def delivery_dates(lines: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ascending order. There is at most one delivery per day."""
    return sorted(day for (day,) in lines.select("delivery_date").distinct().collect())


def is_header() -> Column:
    """Return whether a line is the first in its file."""
    return F.col("line_no") == 1


def _record(line: Column) -> Column:
    """Strip a single trailing carriage return, if present."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def normalize_record(line: Column) -> Column:
    """Strip the trailing carriage return and redundant quotes, so the result is independent of export settings."""
    return F.regexp_replace(_record(line), r'(?<![^,])"([^",]++)"(?![^,])', "$1")


def _fields(line: Column) -> Column:
    """Split a line into raw fields, preserving quotes. Return null if the quoting is malformed."""
    record = _record(line)
    quoted_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), quoted_fields
    )


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. Return null if it is empty and unquoted."""
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def parse_fields(record: Column) -> Column:
    """Parse a correctly quoted record into an array of strings. Empty unquoted fields become null."""
    return F.transform(_fields(record), _unquote_field)


def _field_error_reason(value: Column, type_name: Column) -> Column:
    reason = F.when(value.isNull(), None)
    for data_type in (IntegerType(), LongType(), DateType()):
        cast_error = F.when(try_cast_string(value, data_type).isNull(), "bad_value")
        reason = reason.when(type_name == data_type.simpleString(), cast_error)
    return reason.when(F.length(value) > MAX_TEXT_LENGTH, "too_long")


def _for_target_table(build_expr: Callable[[list[str]], Column]) -> Column:
    """Apply ``build_expr`` to the column type names of each line's target table. Return null for unknown tables."""
    target_table = F.col("target_table")
    case_expr = F.lit(None)
    for table, schema in EXTRACTS.items():
        type_names = [column.dataType.simpleString() for column in schema]
        case_expr = F.when(target_table == table, build_expr(type_names)).otherwise(
            case_expr
        )
    return case_expr


def _is_valid_unquoted_line(type_names: list[str]) -> Column:
    fields_pattern = ",".join(
        '(?:"{0}"|{0}|)'.format(_UNQUOTED_VALUE_PATTERNS[name]) for name in type_names
    )
    return F.rlike("raw_line", F.lit(rf"\A{fields_pattern}\r?\z"))


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each line's first validation failure, or null if the line is valid.

    In order of precedence, the reasons are 'unknown_table', 'quoting', 'field_count', 'bad_value' and 'too_long'.
    Headers are never rejected. Most lines pass a single regex check; only the rest are parsed field by field.
    """
    fields = _fields(F.col("raw_line"))
    types = _for_target_table(F.lit)
    reason = (
        F.when(is_header() | _for_target_table(_is_valid_unquoted_line), None)
        .when(types.isNull(), "unknown_table")
        .when(fields.isNull(), "quoting")
        .when(F.size(fields) != F.size(types), "field_count")
        .otherwise(
            F.array_min(
                F.zip_with(
                    F.transform(fields, _unquote_field), types, _field_error_reason
                )
            )
        )
    )
    return lines.withColumn("reason", reason)


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection reason."""
    return checked.filter(F.isnotnull("reason")).select(
        *LINEAGE_COLUMNS, "target_table", "raw_line", "reason"
    )


def accepted_rows(checked: DataFrame, table: str) -> DataFrame:
    """Parse the valid lines of one extract into typed rows, with ``LINEAGE_COLUMNS`` first."""
    schema = EXTRACTS[table]
    valid_df = checked.filter(
        (F.col("target_table") == table) & ~is_header() & F.isnull("reason")
    )
    parsed_df = valid_df.withColumn("fields", _fields(F.col("raw_line")))
    typed_cols = (
        _unquote_field(F.get("fields", i)).try_cast(column.dataType)
        for i, column in enumerate(schema)
    )
    return parsed_df.select(*LINEAGE_COLUMNS, *typed_cols).toDF(
        *LINEAGE_COLUMNS, *schema.names
    )
