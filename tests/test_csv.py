"""Tests for CSV extracts and raw line validation. All test data, including malformed records, is synthetic."""

import re
from datetime import date
from random import Random

import pytest

from tallyhouse.concurrency import map_concurrently
from tallyhouse.plans import deliveries
from tallyhouse.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    EXTRACT_LINES,
    EXTRACTS,
    LOCATIONS,
    SALES,
)
from tallyhouse.session import session_settings
from tallyhouse.sources.extracts import (
    FILES_BY_SYSTEM,
    CsvSource,
    MalformedExtractError,
    write_extract,
)
from tallyhouse.sources.lines import (
    LINEAGE_COLUMNS,
    accepted_rows,
    validate_lines,
    rejected_lines,
)
from tests.support import (
    assert_same_rows,
    collect_rows,
    create_source_df,
    count_rows_per_task,
)


@pytest.fixture
def read_csv(spark, tmp_path):
    def read(table: str, text: str, **options):
        (tmp_path / "extract.csv").write_bytes(text.encode())
        return CsvSource(spark, str(tmp_path), {table: "extract.csv"}, **options).read(
            table
        )

    return read


def quote_field(value: str) -> str:
    return '"' + value.replace('"', '""') + '"'


def create_extract_lines_df(spark, table: str, lines: list[str], day: int = 1):
    metadata = {
        "file_name": f"{day}.csv",
        "delivery_date": date(2025, 1, day),
        "target_table": table,
    }
    numbered_lines = enumerate(["header", *lines], start=1)
    records = [
        metadata | {"line_no": line_no, "raw_line": line}
        for line_no, line in numbered_lines
    ]
    return create_source_df(spark, EXTRACT_LINES, records)


@pytest.mark.parametrize("table", EXTRACTS)
def test_extract_round_trip(spark, odd, tmp_path, table):
    source = CsvSource(spark, str(tmp_path))
    write_extract(odd.raw(table).repartition(3), source.path(table))
    assert_same_rows(source.read(table), odd.raw(table))


@pytest.mark.parametrize(
    "line_breaks", ["", "\r\n"], ids=["plain lines", "rejoined lines"]
)
def test_round_trip_preserves_special_characters(spark, tmp_path, line_breaks):
    rng, characters = Random(5), '\x00\t ,,""#\\a\N{BYTE ORDER MARK}' + line_breaks
    values = [
        None,
        *("".join(rng.choices(characters, k=rng.randrange(6))) for _ in range(5000)),
    ]
    df = create_source_df(
        spark,
        LOCATIONS,
        [{"cid": value, "cntry": rng.choice(values)} for value in values],
    )
    source = CsvSource(spark, str(tmp_path))
    write_extract(df, source.path(LOCATIONS))
    assert_same_rows(source.read(LOCATIONS), df)


def test_fields_are_mapped_by_position_regardless_of_header(read_csv):
    text = '\ufeff"ONE","TWO"\r\n"O""1",""," +07 ",0,,-1,"20",2,010\r\n,,,,,,,,'
    assert_same_rows(
        read_csv(SALES, text), [('O"1', "", 7, 0, None, -1, 20, 2, 10), (None,) * 9]
    )


@pytest.mark.parametrize(
    "record",
    [
        "K1,2020-01-01",
        "K1,,M,x",
        "K1,2020-02-30,M",
        "K1,2020-1-1,M",
        'K1,"",M',
        'K1,,"M',
        'K"1",,M',
        '"K"1,,M',
        "",
    ],
)
def test_malformed_record_fails_read(read_csv, record):
    with pytest.raises(Exception, match="MALFORMED|Cannot convert|stray or unclosed"):
        collect_rows(read_csv(DEMOGRAPHICS, f"cid,bdate,gen\n{record}\nK2,,F\n"))


def test_header_only_file_returns_no_rows_and_empty_file_raises(read_csv):
    assert collect_rows(read_csv(LOCATIONS, "cid,cntry")) == []
    with pytest.raises(MalformedExtractError):
        read_csv(LOCATIONS, "")


def test_reads_extract_from_nested_directories(spark, tmp_path):
    source = CsvSource(spark, str(tmp_path))
    for subdir in ("north", "south/east"):
        write_extract(
            create_source_df(spark, LOCATIONS, [{"cid": subdir}]),
            f"{source.path(LOCATIONS)}/{subdir}",
        )
    assert_same_rows(source.read(LOCATIONS), [("north", None), ("south/east", None)])


def test_optional_max_text_length_counts_code_points(read_csv):
    text = "cid,cntry\nK1,😀😀😀\n"
    assert collect_rows(read_csv(LOCATIONS, text, max_text_length=3)) == [
        ("K1", "😀😀😀")
    ]
    with pytest.raises(Exception, match="Cannot convert cntry"):
        collect_rows(read_csv(LOCATIONS, text, max_text_length=2))


def test_large_file_is_split_across_partitions(spark, read_csv):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = read_csv(
            LOCATIONS, "cid,cntry\n" + "".join(f'K{i},"a,b"\n' for i in range(3000))
        )
        assert df.rdd.getNumPartitions() > 5
        assert_same_rows(df, [(f"K{i}", "a,b") for i in range(3000)])


def test_file_with_multiline_records_spanning_splits_is_read_in_parallel(
    spark, read_csv
):
    values = [
        "plain",
        "a\nb",
        "\n",
        'x\r\n\r\nK0,"looks like a record"\n',
        "long\n" * 2000,
    ]
    rows = [(values[i % 3], values[i % 4 if i % 500 else 4]) for i in range(3000)]
    text = "cid,cntry\r\n" + "".join(
        f"{quote_field(cid)},{quote_field(country)}\r\n" for cid, country in rows
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        actual_df = read_csv(LOCATIONS, text)
        assert (
            max(
                count_rows_per_task(
                    actual_df.filter("NOT contains(cid || cntry, '\\n')")
                )
            )
            < 50
        )
        assert_same_rows(actual_df, rows)


@pytest.mark.parametrize(
    "records",
    [
        'K"1,DE\nK2,"US\nK3,FR\nK4,IT\nK5,ES\n',
        'K"1,DE\nK"2,US\n',
        'K1,"D\nE"\n\nK2,US\n',
        "K1,DE\n\t\n",
        "K1,D\rE\n",
    ],
)
def test_parse_errors_do_not_mask_each_other(read_csv, records):
    with pytest.raises(Exception, match="MALFORMED|stray or unclosed"):
        collect_rows(read_csv(LOCATIONS, f"cid,cntry\n{records}"))


def reference_parse_csv(text: str) -> list[tuple] | None:
    """Parse two-column CSV text character by character and return its records, or ``None`` if it is malformed."""
    records, fields, value, state = [], [], "", "start"
    for character in text if text.endswith("\n") else f"{text}\n":
        if state == "quoted":
            state, value = (
                ("closed", value) if character == '"' else (state, value + character)
            )
        elif (
            state == "return"
            and character != "\n"
            or state == "plain"
            and character == '"'
        ):
            return None
        elif character == '"':
            state, value = "quoted", value + character * (state == "closed")
        elif character in ",\r\n":
            fields += [] if state == "return" else [None if state == "start" else value]
            state = "return" if character == "\r" else "start"
            value = ""
            if character == "\n":
                records, fields = [*records, tuple(fields)], []
        elif state == "closed":
            return None
        else:
            state, value = "plain", value + character
    return (
        records
        if state == "start" and all(len(record) == 2 for record in records)
        else None
    )


def test_reader_matches_reference_parser_on_fuzzed_files(spark, tmp_path):
    def check_fuzzed_file(seed: int) -> bool:
        rng = Random(seed)
        fields = [
            rng.choice(["", "a", quote_field("".join(rng.choices('a,"\n\r', k=9)))])
            for _ in range(12)
        ]
        text = "".join(
            f"{a},{b}\n" for a, b in zip(fields[::2], fields[1::2], strict=True)
        )
        for pos in rng.sample(range(len(text)), rng.randint(2, 3)):
            text = (
                text[:pos] + rng.choice(['"', '""', "\n", "\r", ",", "a"]) + text[pos:]
            )
        (tmp_path / f"{seed}.csv").write_bytes(f"cid,cntry\n{text}".encode())
        source = CsvSource(spark, str(tmp_path), {LOCATIONS: f"{seed}.csv"})
        expected = reference_parse_csv(text)
        if expected is None:
            with pytest.raises(Exception, match="MALFORMED|stray or unclosed"):
                collect_rows(source.read(LOCATIONS))
        else:
            assert_same_rows(source.read(LOCATIONS), expected)
        return expected is not None

    assert 3 <= sum(map_concurrently(spark, check_fuzzed_file, range(40))) <= 37


def test_supports_one_directory_per_source_system(spark, odd, tmp_path):
    source = CsvSource(spark, str(tmp_path / "with space"), FILES_BY_SYSTEM)
    for table in (CUSTOMERS, LOCATIONS):
        write_extract(odd.raw(table), source.path(table))
        assert_same_rows(source.read(table), odd.raw(table))
    assert FILES_BY_SYSTEM.keys() == EXTRACTS.keys()
    assert sorted(file.name for file in tmp_path.glob("*/source_*/*")) == [
        "LOC_A101.csv",
        "cust_info.csv",
    ]


def test_invalid_lines_report_first_rejection_reason(spark):
    expected_reasons = {
        "K1,2020-01-31,M\r": None,
        '"a,""b""", 2020-01-31 ,""': None,
        '"' + '""' * 100_000 + '",,': "too_long",
        "x" * 51 + ",soon,": "bad_value",
        'K1,"",M': "bad_value",
        "": "field_count",
        "K1,soon,M,": "field_count",
        'K1,"open': "quoting",
        'K1,,"M" ': "quoting",
        'K1,,"M"\r\r': "quoting",
    }
    validated_df = validate_lines(
        create_extract_lines_df(spark, DEMOGRAPHICS, list(expected_reasons))
    )
    assert dict(
        collect_rows(validated_df.select("raw_line", "reason"))
    ) == expected_reasons | {"header": None}
    dob = date(2020, 1, 31)
    assert_same_rows(
        accepted_rows(validated_df, DEMOGRAPHICS).drop(*LINEAGE_COLUMNS),
        [("K1", dob, "M"), ('a,"b"', dob, "")],
    )
    assert_same_rows(
        validate_lines(create_extract_lines_df(spark, "other", ['"'])).select("reason"),
        [(None,), ("unknown_table",)],
    )


def reference_parse_line(line: str, type_names: list[str]) -> str | tuple:
    """Parse a line field by field and return its typed values or the rejection reason."""
    remaining = line.removesuffix("\r") + ","
    raw_values = []
    while remaining:
        if not (field := re.match(r'"((?:[^"]|"")*)",|([^",]*),', remaining)):
            return "quoting"
        raw_values.append(
            field[2] or None if field[1] is None else field[1].replace('""', '"')
        )
        remaining = remaining[field.end() :]
    if len(raw_values) != len(type_names):
        return "field_count"
    try:
        values = tuple(map(convert_by_hand, raw_values, type_names))
    except ValueError:
        return "bad_value"
    return (
        "too_long"
        if any(isinstance(value, str) and len(value) > 50 for value in values)
        else values
    )


def convert_by_hand(text: str | None, type_name: str) -> str | int | date | None:
    if text is None or type_name == "string":
        return text
    if type_name == "date" and re.fullmatch(" *[0-9]{4}-[0-9]{2}-[0-9]{2} *", text):
        return date.fromisoformat(text.strip())
    limit = {"int": 2**31, "bigint": 2**63}.get(type_name, 0)
    if re.fullmatch(" *[+-]?[0-9]+ *", text) and -limit <= int(text) < limit:
        return int(text)
    raise ValueError(text)


@pytest.mark.parametrize(
    ("table", "sound"),
    [
        (CUSTOMERS, f'922337203685477580,"K1",{"n" * 49},"a,""b""",,"",2024-02-28'),
        (SALES, f'"{"n" * 50}",P,"1",214748364,-214748364,0,,2,10\r'),
    ],
    ids=["customers", "sales"],
)
def test_validation_matches_reference_parser_on_fuzzed_lines(spark, table, sound):
    rng, lines = Random(6), []
    for _ in range(4000):
        line = sound
        for pos in rng.sample(range(len(sound) + 1), rng.randint(1, 2)):
            line = (
                line[:pos]
                + rng.choice(["", *'",+-.019 \t\r\n😀'])
                + line[pos + rng.randrange(2) :]
            )
        lines.append(line)
    type_names = [column.dataType.simpleString() for column in EXTRACTS[table]]
    validated_df = validate_lines(create_extract_lines_df(spark, table, lines))
    actual = dict(
        collect_rows(rejected_lines(validated_df).select("line_no", "reason"))
    )
    actual |= {
        row[1]: row[len(LINEAGE_COLUMNS) :]
        for row in collect_rows(accepted_rows(validated_df, table))
    }
    assert actual == {
        line_no: reference_parse_line(line, type_names)
        for line_no, line in enumerate(lines, start=2)
    }


def test_resent_delivery_overwrites_only_its_own_rows(spark, layer):
    day1_df = create_extract_lines_df(spark, LOCATIONS, ["a,DE", "bad"])
    day2_df = create_extract_lines_df(spark, LOCATIONS, ["b,US", "worse"], day=2)
    deliveries.store_extract_rows(layer, day1_df.union(day2_df), LOCATIONS)
    deliveries.store_extract_rows(
        layer,
        create_extract_lines_df(spark, LOCATIONS, ["c,US", "c,US"], day=2),
        LOCATIONS,
    )
    assert_same_rows(layer.read(LOCATIONS).select("cid"), [("a",), ("c",), ("c",)])
    assert_same_rows(
        layer.read(f"{LOCATIONS}_quarantine").select("raw_line"), [("bad",)]
    )


def test_audit_log_records_status_and_error_per_delivery(odd, warehouse):
    deliveries.load_deliveries(warehouse, odd.raw(EXTRACT_LINES))
    attempts = collect_rows(
        warehouse.audit.read()
        .filter("table_name IS NULL")
        .orderBy("request")
        .select("status", "error")
    )
    assert [status for status, _ in attempts] == [
        "failed",
        "loaded",
        "failed",
        "loaded",
        "failed",
    ]
    assert "erp_px_cat_g1v2 is missing" in attempts[0][1]
    assert "crm_sales_details has 6 bad lines" in attempts[2][1]
    assert_same_rows(
        warehouse.bronze.read(DEMOGRAPHICS), [("NASK1", date(1990, 5, 5), "Male")] * 2
    )
