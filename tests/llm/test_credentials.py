"""Test secret spans against Python regex matches, and ownership-based verdicts. All credentials are fake."""

import re
from hashlib import sha256
from random import Random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.credentials import OwnershipConfig, find_secrets
from tests.llm.support import EDGE_CASE_TEXTS, table
from tests.support import assert_same_rows, get_physical_plan, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string, source string"
FAKE_SECRET = "Zq7Lw2Xr9Kp4Vt6Ny8Hs3Gm5"

# Base credential kind -> (regex pattern, capture group to check, minimum length of that group).
BASE_CREDENTIAL_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def compute_expected_base_result(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(
            BASE_CREDENTIAL_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    return (
        *(sum(span[2] == kind for span in spans) for kind in BASE_CREDENTIAL_RULES),
        sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def collect_findings(
    spark,
    rows,
    *fields: str,
    schema: str = DOCS_SCHEMA,
    ownership: OwnershipConfig = OwnershipConfig(),
) -> dict:
    result_rows = collect_rows(find_secrets(table(spark, rows, schema), ownership))
    return {
        doc_id: [tuple(finding[field] for field in fields) for finding in findings]
        for doc_id, findings in result_rows
    }


def test_base_spans_match_reference_on_sample_random_and_edge_case_texts(
    spark, sample_dirs, folder_of
):
    rng = Random(1)
    fragments = [*"\"' \n:=😀é", "Token", "API_KEY", "apikey=", "ſecret=", "token="]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "xyz"]
    texts = [
        *("".join(rng.choices(fragments, k=40)) for _ in range(600)),
        *EDGE_CASE_TEXTS,
        f"😀 {'ab' * 12}" * 20_000,
    ]
    rows = collect_rows(
        read_table(spark, sample_dirs["medium"], "documents").select(
            "doc_id", "text", "source"
        )
    )
    rows += [(doc_id, text, None) for doc_id, text in enumerate(texts, 5000)]
    rows += [
        (doc_id, "token=token: abcdefg secret=abcdef", source)
        for doc_id in (1, 1, None)
        for source in "ab"
    ]
    spans_df = queries.secret_spans(
        spark, folder_of(documents=table(spark, rows, DOCS_SCHEMA))
    )
    expected = [
        (doc_id, *compute_expected_base_result(text)) for doc_id, text, _ in rows
    ]
    assert all(any(row[column_index] for row in expected) for column_index in (1, 2, 3))
    assert_same_rows(spans_df.select(spans_df.columns[:6]), expected)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(spans_df))


def test_detects_additional_credential_kinds(spark):
    texts_by_kind = {
        "service": f"ghp_{FAKE_SECRET}",
        "jwt": f"eyJ{FAKE_SECRET}.eyJ{FAKE_SECRET}.{FAKE_SECRET}",
        "bearer": f"Bearer {FAKE_SECRET}",
        "login": f"://ann:{FAKE_SECRET}@",
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{FAKE_SECRET}\n{FAKE_SECRET}\n-----END RSA PRIVATE KEY-----",
    }
    rows = [
        (doc_id, f"😀 {text} end", "owner")
        for doc_id, text in enumerate(texts_by_kind.values())
    ]
    expected = {
        doc_id: [(kind, 2, 2 + len(text), "live")]
        for doc_id, (kind, text) in enumerate(texts_by_kind.items())
    }
    assert collect_findings(spark, rows, "kind", "start", "end", "verdict") == expected


def test_ownership_distinguishes_examples_from_live_secrets(spark):
    rows = [
        *(
            (
                doc_id,
                f"token={FAKE_SECRET} ghp_{FAKE_SECRET}",
                f"owner {doc_id % 3}",
                f"repository {doc_id}",
            )
            for doc_id in range(6)
        ),
        *(
            (doc_id, f"token={FAKE_SECRET[::-1]}", "one", f"repository {doc_id % 7}")
            for doc_id in range(10, 40)
        ),
        (40, "password = hunter22", None, None),
        (41, "password = hunter22", None, None),
        (42, "api_key: YOUR_KEY_GOES_HERE_PLEASE", "one", "repository 1"),
    ]
    schema = "doc_id bigint, text string, owner string, repository string"
    fields = ("n_owners", "n_repositories")
    findings = collect_findings(
        spark,
        rows,
        "kind",
        *fields,
        "verdict",
        schema=schema,
        ownership=OwnershipConfig("owner", "repository"),
    )
    assert findings[0] == [("assign", 3, 6, "example")]
    assert findings[10] == [("assign", 1, 7, "live")]
    assert findings[40] == [("assign", 1, 1, "weak")]
    assert findings[42] == [("assign", 1, 1, "example")]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_skewed_secret_value_is_split_across_tasks(spark):
    text_expr = "md5(string(if(id % 5 < 3, 0, id))) AS text"
    docs_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id AS doc_id", text_expr, "sha(string(id)) AS source"
    )
    findings_df = find_secrets(docs_df)
    assert (
        sum(
            findings[0]["n_owners"] == 18_000
            for _, findings in collect_rows(findings_df)
        )
        == 18_000
    )
    assert re.search(
        r"hashpartitioning\([^\n]*digest[^\n]*_slice", get_physical_plan(findings_df)
    )


def test_empty_input_returns_no_findings(spark):
    assert collect_findings(spark, []) == {}
