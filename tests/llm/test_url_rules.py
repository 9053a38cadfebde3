"""Test URL rule matching against a brute-force search. All URLs are synthetic."""

import random
import re
from fnmatch import fnmatchcase

import duckdb
from pyspark.sql import functions as F

from ordertide.llm import queries
from ordertide.llm.url_rules import index_rules, apply_url_rules
from tests.support import assert_same_rows, create_df, get_physical_plan, collect_tuples

RULE_SCHEMA = "verdict string, host string, path string"
PAGE_SCHEMA = "page_id long, url string"


def brute_force_rule_match(url, rules):
    host, path = re.search(r"://([^/?#]*)([^?#]*)|\Z", url or "").groups("")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule_host + rule_path), verdict == "block", rule_host + rule_path, verdict)
        for verdict, rule_host, rule_path in rules
        if fnmatchcase(f".{host}", f"*.{rule_host}")
        and fnmatchcase(path, f"{rule_path}*")
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def test_verdicts_match_brute_force(spark):
    rng = random.Random(1)
    labels = ["ad", "ads", "www", "x-y", "example", "test"]
    segments = ["en", "eng", "a.b", "c+d", ""]

    def generate_host() -> str:
        return ".".join(rng.choices(labels, k=rng.randint(1, 3)))

    def generate_path() -> str:
        return "".join(
            f"/{segment}" for segment in rng.choices(segments, k=rng.randint(0, 3))
        )

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(60)
    ]
    rules += [
        ("block", "ad*.test", "/"),
        ("block", "*", "/*/a.b"),
        ("allow", "*x*", "/e*"),
    ]
    suffixes = ["", "?q=/en/", "#/en/"]
    urls = [
        f"https://{generate_host()}{generate_path()}{rng.choice(suffixes)}"
        for _ in range(600)
    ]
    pages = list(enumerate(urls))
    verdicts_df = apply_url_rules(
        create_df(spark, pages, PAGE_SCHEMA), create_df(spark, rules, RULE_SCHEMA)
    )
    assert_same_rows(
        verdicts_df,
        [(page_id, *brute_force_rule_match(url, rules)) for page_id, url in pages],
    )


def test_handles_edge_case_pages_and_rules(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, "example.com/en/"),
        (4, "HTTP://WWW.Example.COM/en/A?b#c"),
        (5, "http://notexample.com/en/"),
        (6, "http://example.com"),
        (7, "http://example.com:8080/en/"),
        (8, "http://É.example.com/EN/?u=http://a.net/es/"),
        (None, "x://a.net/es/\n"),
        (9, "http://a.b.example.com/en/" + "x/" * 50_000),
        (9, "http://a.b.example.com/en/" + "x/" * 50_000),
    ]
    invalid_rules = [
        (None, "com", "/en/x"),
        ("block", None, "/"),
        ("block", "", None),
        ("?", "com", "/e"),
    ]
    rules_df = create_df(
        spark, [*queries.URL_RULES, *queries.URL_RULES, *invalid_rules], RULE_SCHEMA
    )
    conflicting_columns = dict.fromkeys(
        ("host", "path", "rule", "token", "verdict"), F.lit("x")
    )
    pages_df = create_df(spark, pages, PAGE_SCHEMA).withColumns(conflicting_columns)
    expected = [
        (page_id, *brute_force_rule_match(url, queries.URL_RULES))
        for page_id, url in pages
    ]
    assert_same_rows(apply_url_rules(pages_df, rules_df), expected)
    assert apply_url_rules(pages_df.limit(0), rules_df).isEmpty()
    assert set(
        collect_tuples(apply_url_rules(pages_df, rules_df.limit(0), "block"), "verdict")
    ) == {("block",)}


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [("block", "example.com", "/en/ra"), ("block", "ad*", "")]
    postings_df = create_df(
        spark, [("com",)] * 3 + [("example",)] * 2 + [("en",)], "token string"
    )
    indexed_rules = collect_tuples(
        index_rules(create_df(spark, rules, RULE_SCHEMA), postings_df), "rule", "token"
    )
    assert indexed_rules == [("ad*", ""), ("example.com/en/ra", "en")]


def test_url_verdicts_query_matches_sql_without_python_udfs(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    with duckdb.connect() as db:
        db.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        assert_same_rows(verdicts_df, db.sql(queries.URL_VERDICTS_SQL))
    assert not re.search(
        "Python|Arrow|RDD|Cartesian|NestedLoop", get_physical_plan(verdicts_df)
    )
