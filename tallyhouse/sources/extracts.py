"""Read and write the six extracts as CSV files with a header row.

Fields are mapped by position and header names are ignored. An unquoted empty field is null; a quoted one is an
empty string. Quotes are escaped by doubling. Records end with LF or CRLF, and quoted values may contain either.
Every record is validated against this grammar, and every file can be split across multiple tasks.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.conversions import conversion_error, cast_string_or_fail
from tallyhouse.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACTS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tallyhouse.sources.lines import parse_fields
from tallyhouse.sources.records import (
    FIELD_PATTERN,
    MalformedExtractError,
    assemble_records,
)

# Relative paths of the delivered extracts. Each of the two source systems has its own directory.
FILES_BY_SYSTEM = {
    CUSTOMERS: "source_crm/cust_info.csv",
    PRODUCTS: "source_crm/prd_info.csv",
    SALES: "source_crm/sales_details.csv",
    DEMOGRAPHICS: "source_erp/CUST_AZ12.csv",
    LOCATIONS: "source_erp/LOC_A101.csv",
    CATEGORIES: "source_erp/PX_CAT_G1V2.csv",
}

_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# By default Spark also reads a quoted empty field as null. A custom null marker, made of
# Unicode noncharacters, keeps empty strings distinct from nulls.
_NULL_MARKER = "\ufdd0null\ufdd0"

_RECORDS_PER_FILE = 2_000_000


def _is_valid_record(record: Column, num_fields: int) -> Column:
    return record.rlike(
        rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{{num_fields - 1}}}\r?\z"
    )


def _is_single_line_record(line: Column, num_fields: int) -> Column:
    """Check that a line is a complete, valid record with no carriage return except at the end."""
    num_commas = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(",")))
    is_valid = F.when(line.contains('"'), _is_valid_record(line, num_fields)).otherwise(
        num_commas == num_fields - 1
    )
    return is_valid & (~line.contains("\r") | (F.instr(line, "\r") == F.length(line)))


def _parse_and_validate_fields(records: DataFrame, num_fields: int) -> DataFrame:
    """Parse non-header records into fields. A malformed record fails the job regardless of column pruning."""
    record = F.col("record")
    is_header = F.col("line_no") == 1
    is_valid_header = is_header & record.rlike(
        rf"\A(?=[^\r]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\r?\z"
    )
    error = F.raise_error(
        F.format_string(
            f"MALFORMED record in %s, line %d: not {num_fields} fields",
            "file",
            "line_no",
        )
    )
    is_data = (
        F.when(is_valid_header, False)
        .when(_is_valid_record(record, num_fields), True)
        .otherwise(error)
    )
    parsed = records.filter(is_data).select(parse_fields(record).alias("values"))
    return parsed.select(*(F.get("values", position) for position in range(num_fields)))


def write_extract(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a DataFrame to a new directory of CSV files that :class:`CsvSource` reads back losslessly.

    A ``compression`` codec such as 'gzip' makes files non-splittable, but records per file are capped to fit one task.
    """
    df.write.options(**_DIALECT, maxRecordsPerFile=_RECORDS_PER_FILE).csv(
        path, compression=compression
    )


@dataclass(frozen=True)
class CsvSource:
    """Reader for a directory containing the six CSV extracts.

    Each extract is the file or directory ``<table>.csv``, unless ``file_names`` maps it to another relative path
    or glob. If ``max_text_length`` is set, any longer string fails the load.
    """

    spark: SparkSession
    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    max_text_length: int | None = None

    def path(self, table: str) -> str:
        """Return the path of a table's extract."""
        return f"{self.folder}/{self.file_names.get(table, f'{table}.csv')}"

    def read(self, table: str) -> DataFrame:
        """Read an extract with its schema. A malformed record raises here or fails the job that reads all columns.

        Spark's CSV parser tolerates stray quotes and blank lines, and reads a file with multiline values in a single
        task. It is therefore used only for files in which a pre-scan finds nothing but valid single-line records.
        Records in other files are reassembled from their lines, which requires a copy in the scratch directory.
        """
        path = self.path(table)
        schema = EXTRACTS[table]
        file_path = F.col("_metadata.file_path")
        lines = self._reader().text(path, lineSep="\n")
        file_checks = (
            lines.groupBy(file_path)
            .agg(F.bool_and(_is_single_line_record(F.col("value"), len(schema))))
            .collect()
        )
        if not file_checks:
            raise MalformedExtractError(f"{path} does not even hold a header")

        # Spark's parser rejects padded integers and is lenient with dates, so read strings and cast afterwards.
        reader = self._reader().schema(
            StructType([StructField(name, StringType()) for name in schema.names])
        )
        parsed = reader.options(**_DIALECT).csv(
            path, mode="FAILFAST", nullValue=_NULL_MARKER
        )
        if fallback_files := [
            name for name, is_single_line in file_checks if not is_single_line
        ]:
            reassembled = _parse_and_validate_fields(
                assemble_records(lines.filter(file_path.isin(fallback_files))),
                len(schema),
            )
            parsed = parsed.filter(~file_path.isin(fallback_files)).union(reassembled)
        return parsed.select(
            *(self._typed(column).alias(column.name) for column in schema)
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.option("recursiveFileLookup", True)

    def _typed(self, column: StructField) -> Column:
        if column.dataType != StringType():
            return cast_string_or_fail(column.name, column.dataType)
        text = F.col(column.name)
        if self.max_text_length is None:
            return text
        return F.when(
            F.length(text) > self.max_text_length, conversion_error(column.name, text)
        ).otherwise(text)

    def fingerprint(self) -> str:
        """Return a hash of the file paths, sizes and modification times, which changes when a file is redelivered."""
        files = (
            self._reader()
            .format("binaryFile")
            .load([self.path(table) for table in EXTRACTS])
        )
        (digest,) = files.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        ).first()
        return str(digest)
