"""Test that licence detection tolerates formatting changes but rejects altered terms. Copyright holders are fictional."""

import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.known_licences import common_licences, read_licence_texts
from tallyhouse.llm.licences import licence_digests, scan_licences
from tests.llm.support import EDGE_CASE_TEXTS, generate_random_text, table
from tests.support import assert_same_rows, collect_rows

CATALOGUE_SCHEMA = "licence string, category string, text string"
UNKNOWN_LICENCE_RESULT = [], "unknown", None

# Location of the long licence texts on Debian-based systems, and each file's licence identifier and category.
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")
LONG_LICENCES = {
    "Apache-2.0": ("Apache-2.0", "permissive"),
    "CC0-1.0": ("CC0-1.0", "public-domain"),
    "GFDL-1.2": ("GFDL-1.2", "copyleft"),
    "GFDL-1.3": ("GFDL-1.3", "copyleft"),
    "GPL-2": ("GPL-2.0", "copyleft"),
    "GPL-3": ("GPL-3.0", "copyleft"),
    "LGPL-2": ("LGPL-2.0", "weak-copyleft"),
    "LGPL-2.1": ("LGPL-2.1", "weak-copyleft"),
    "LGPL-3": ("LGPL-3.0", "weak-copyleft"),
    "MPL-1.1": ("MPL-1.1", "weak-copyleft"),
    "MPL-2.0": ("MPL-2.0", "weak-copyleft"),
}


def read_licence_text(licence: str) -> str:
    return (files("tallyhouse.llm") / "licence_texts" / f"{licence}.txt").read_text(
        encoding="utf-8"
    )


def test_classifies_variants_of_known_licences(spark):
    mit_text = read_licence_text("MIT")
    bsd_text = read_licence_text("BSD-3-Clause")
    mit_result = (["MIT"], "permissive", "document")
    bsd_result = (["BSD-3-Clause"], "permissive", "document")
    proprietary_result = ["LicenseRef-All-Rights-Reserved"], "proprietary", "passage"
    cases = [
        (
            f"The MIT License (MIT)\r\n\r\nCopyright (c) 2019-2024 Ann Lee <ann@example.org>\r\n\r\n{mit_text}",
            mit_result,
        ),
        (
            "/*\n * © Zoë Roy\n"
            + textwrap.indent(textwrap.fill(mit_text.upper(), 16), " * ")
            + "\n */",
            mit_result,
        ),
        (
            mit_text.replace("sublicense", "sub-licence")
            .replace(" and to", " & to")
            .replace('"', "”"),
            mit_result,
        ),
        (
            f"Copyright 2001 Acme.\nAll rights reserved.\n\n{bsd_text.replace('HOLDER', 'OWNER')}",
            bsd_result,
        ),
        (
            "(c) 2001 Acme\n"
            + bsd_text.replace("1.", "*").replace("2.", "(b)").replace("3.", "iii)"),
            bsd_result,
        ),
        (
            read_licence_text("BSD-2-Clause"),
            (["BSD-2-Clause"], "permissive", "document"),
        ),
        (
            bsd_text.replace("the copyright holder nor", "Acme,\nInc. nor").replace(
                "THE COPYRIGHT HOLDER", "ACME"
            ),
            bsd_result,
        ),
        (
            read_licence_text("ISC").replace("THE AUTHOR", "ZOË ROY"),
            (["ISC"], "permissive", "document"),
        ),
        (
            bsd_text.replace(
                "the copyright holder nor", f"{generate_random_text(2, 30)} nor"
            ),
            UNKNOWN_LICENCE_RESULT,
        ),
        (bsd_text.replace("IN NO EVENT", "IN ANY EVENT"), UNKNOWN_LICENCE_RESULT),
        (mit_text.replace("free of charge", "for a fee"), UNKNOWN_LICENCE_RESULT),
        (
            f"{mit_text}\nThe Software shall not be used commercially.",
            UNKNOWN_LICENCE_RESULT,
        ),
        ("It is not released under the MIT License.", UNKNOWN_LICENCE_RESULT),
        ("Copyright 2020 Acme", UNKNOWN_LICENCE_RESULT),
        ("Text.\nCopyright 2020 Acme. All rights reserved.", proprietary_result),
        (f"# Copyright 2001 Acme. All\n# rights reserved.\n{bsd_text}", bsd_result),
        (
            read_licence_text("ISC").replace("and/or", "and"),
            (["ISC"], "permissive", "document"),
        ),
        (
            "(c) 2020 Acme. All rights reserved.\nLicense: MIT\nText.",
            ([*proprietary_result[0], "MIT"], "permissive", "passage"),
        ),
        (
            f"# SPDX-License-Identifier: MIT\n{generate_random_text(1, 100_000)}\n\nThis work is licenced\nunder the GPLv3.\n",
            (["GPL-3.0", "MIT"], "copyleft", "passage"),
        ),
        *((text, UNKNOWN_LICENCE_RESULT) for text in EDGE_CASE_TEXTS),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (0, cases[6]), (None, cases[3])]
    docs_df = table(spark, [(doc_id, text) for doc_id, (text, _) in cases_with_ids])
    assert_same_rows(
        scan_licences(docs_df, common_licences(spark)),
        [(doc_id, *expected_result) for doc_id, (_, expected_result) in cases_with_ids],
    )


def test_each_catalogue_text_matches_only_its_own_licence(spark):
    catalogue_df = common_licences(spark)
    entries = collect_rows(catalogue_df.filter("sha256 IS NULL").drop("sha256"))
    docs_df = table(
        spark, [(doc_id, text) for doc_id, (_, _, text) in enumerate(entries)]
    )
    expected = [
        (doc_id, [licence], category, "document")
        for doc_id, (licence, category, _) in enumerate(entries)
    ]
    assert_same_rows(scan_licences(docs_df, catalogue_df), expected)


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(), reason="this system keeps no licence texts"
)
def test_matches_long_licences_by_digest(spark):
    cases = []
    for filename, (licence, category) in LONG_LICENCES.items():
        text, expected_result = (SYSTEM_LICENCES_DIR / filename).read_text(
            encoding="utf-8"
        ), ([licence], category, "document")
        with_copyright = text.replace("[yyyy] [name of copyright owner]", "2020 Acme")
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        cases += [
            (variant, expected_result)
            for variant in (
                text,
                textwrap.indent(with_copyright, "# "),
                without_appendix,
            )
        ]
        cases += [
            (text.replace(" not ", " ", 1), None),
            (f"{text}\nNo commercial use.", None),
        ]
    result_df = scan_licences(
        table(spark, enumerate(text for text, _ in cases)), common_licences(spark)
    )
    expected = [
        (doc_id, *expected_result)
        for doc_id, (_, expected_result) in enumerate(cases)
        if expected_result
    ]
    assert_same_rows(result_df.filter("scope = 'document'"), expected)


def test_handles_file_based_catalogue_with_edge_case_rows(spark, tmp_path):
    (tmp_path / "GPL-2.0-only.txt").write_text("Stand-in terms,\n\nin two paragraphs.")
    (tmp_path / "House").write_text("House terms.")
    edge_case_rows = [
        ("Twin", "permissive", "house terms"),
        (None, None, "Nameless."),
        ("A", None, " - "),
        ("B", None, None),
    ]
    catalogue_df = read_licence_texts(spark, str(tmp_path)).unionByName(
        table(spark, edge_case_rows, CATALOGUE_SCHEMA), True
    )
    docs_df = table(
        spark,
        enumerate(["STAND IN TERMS IN TWO PARAGRAPHS", "House terms", "Nameless.", ""]),
    )
    expected = [
        (0, ["GPL-2.0-only"], "copyleft", "document"),
        (1, ["House", "Twin"], "unclassed", "document"),
    ]
    for catalogue_variant_df in (catalogue_df, licence_digests(catalogue_df)):
        assert_same_rows(
            scan_licences(docs_df, catalogue_variant_df),
            [*expected, (2, *UNKNOWN_LICENCE_RESULT), (3, *UNKNOWN_LICENCE_RESULT)],
        )


def test_handles_empty_documents_or_catalogue(spark):
    assert collect_rows(scan_licences(table(spark, []), common_licences(spark))) == []
    assert collect_rows(
        scan_licences(table(spark, [(1, "MIT")]), table(spark, [], CATALOGUE_SCHEMA))
    ) == [(1, *UNKNOWN_LICENCE_RESULT)]


def test_query_detects_licence_notices_in_sample_documents(spark, sample_dirs):
    markers_by_licence = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC",
        "GPL-3.0": "General Public",
        "LicenseRef-All-Rights-Reserved": "rights reserved",
        "MIT": "MIT License",
    }
    rows = collect_rows(
        read_table(spark, sample_dirs["medium"], "documents").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            [
                licence
                for licence, marker in markers_by_licence.items()
                if marker in text
            ],
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        queries.document_licences(spark, sample_dirs["medium"]).select(
            "doc_id", "licences"
        ),
        expected,
    )
