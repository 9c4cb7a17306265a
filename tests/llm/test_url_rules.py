"""Test the Bloom filter cascade and URL verdicts against brute-force and SQL references. All URLs are synthetic."""

import re
from random import Random

import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.bloom_cascade import BloomCascade, build_cascade
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.url_rules import apply_url_rules
from tallyhouse.sources.tables import literal_table
from tests.llm.support import assert_matches_sql_definition, table
from tests.support import assert_same_rows, get_physical_plan, collect_rows

PAGES_SCHEMA = "page_id bigint, url string"
RULES_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = (
    *(
        None,
        "",
        "://",
        "example.org/es/",
        "http://org",
        "http://org/",
        "http://.org/",
        "http://notorg/",
    ),
    *(
        "HTTP://WWW.Example.ORG/es/x",
        "http://example.org/ES/",
        "http://badexample.org/es/",
        "http://example.org/en/2",
    ),
    *(
        "http://example.org?/es/",
        "http://example.org#/es/",
        "http://example.org:80/es/",
        "http://example.org./es/",
    ),
    *(
        "http://É.com/de/\n😀",
        "a?b://x.com/fr/://y.com/de/",
        "http://" + "a." * 50_000 + "com/de/" + "b" * 100_000,
    ),
)


def test_cascade_eliminates_bloom_filter_false_positives(spark):
    universe_df = spark.range(120_000).selectExpr("concat('key', id % 60000) AS key")
    cascade = build_cascade(
        spark.range(0, 66_000, 11).selectExpr("concat('key', id) AS key"), universe_df
    )
    keys = pa.array(f"key{i}" for i in range(60_000))
    expected = [i % 11 == 0 for i in range(60_000)]
    assert cascade.contains(keys).tolist() == expected
    assert BloomCascade(cascade.levels[:1]).contains(keys).sum() > sum(expected)
    assert len(cascade.levels) > 2 and cascade.size_in_bytes < 2 * 6000


@pytest.mark.parametrize("rules_per_cascade", [1000, 50])
def test_longest_matching_rule_takes_precedence(spark, rules_per_cascade):
    rng = Random(1)

    def generate_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c", "d"], k=rng.randint(min_labels, 3))
        )
        return host, ("/" + "".join(rng.choices("ab/ ", k=3)))[: rng.randint(0, 4)]

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(2)) for _ in range(120)
    ]
    url_parts = [generate_host_and_path(1) for _ in range(2000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[1] + rule[2]), rule[0], len(rule[1])),
            default=None,
        )
        expected.append(
            (
                page_id,
                host,
                path,
                best_rule and best_rule[1] + best_rule[2],
                best_rule[0] if best_rule else "block",
            )
        )
    pages_df = table(
        spark,
        enumerate(f"https://{host}{path}?q" for host, path in url_parts),
        PAGES_SCHEMA,
    )
    assert_same_rows(
        apply_url_rules(
            pages_df,
            literal_table(spark, rules, RULES_SCHEMA),
            "block",
            rules_per_cascade,
        ),
        expected,
    )


def test_url_verdicts_query_matches_sql_without_join_or_shuffle(
    spark, sample_dirs, folder_of
):
    rows = collect_rows(
        read_table(spark, sample_dirs["medium"], "pages").select("page_id", "url")
    )
    pages_df = table(
        spark,
        [*rows, rows[0], (None, rows[1][1]), *enumerate(EDGE_CASE_URLS, 1000)],
        PAGES_SCHEMA,
    )
    verdicts_df = queries.url_verdicts(spark, folder_of(pages=pages_df))
    assert_matches_sql_definition(
        verdicts_df, "url_verdicts", pages=pages_df.select("page_id", "url")
    )
    assert (
        len(set(collect_rows(verdicts_df.select("rule")))) == len(queries.URL_RULES) + 1
    )
    assert not re.search("Join|Exchange", get_physical_plan(verdicts_df))


def test_empty_tables(spark):
    assert (
        collect_rows(
            apply_url_rules(
                table(spark, [], PAGES_SCHEMA),
                literal_table(spark, [("block", "A", None)], RULES_SCHEMA),
            )
        )
        == []
    )
    unmatched_df = apply_url_rules(
        table(spark, [(1, "x://a/b")], PAGES_SCHEMA),
        literal_table(spark, [], RULES_SCHEMA),
    )
    assert collect_rows(unmatched_df) == [(1, "a", "/b", None, "allow")]


@pytest.mark.parametrize(
    "rule",
    [("deny", "a", "/"), (None, "a", "/"), ("block", None, "/"), ("block", "a", "b")],
)
def test_invalid_rule_fails_the_job(spark, rule):
    with pytest.raises(Exception, match="Not a URL rule"):
        apply_url_rules(
            table(spark, [], PAGES_SCHEMA), literal_table(spark, [rule], RULES_SCHEMA)
        )
