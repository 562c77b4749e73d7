"""Test URL verdicts against a Python reference, and the Bloom cascade against its input keys."""

import random
import re

from pyspark.sql.functions import col

from fluvane.llm import queries
from fluvane.llm.bloom_cascade import BloomCascade
from fluvane.llm.common.scratch import scratch_tables
from fluvane.llm.urls import classify_urls
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    lower_ascii,
    uses_python_udf,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_dicts, make_df, values


def compute_reference_verdict(url, rules, blocklist):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(match[1]), match[2]) if match else ("", "")

    def matches_domain(domain):
        return host == domain or host.endswith(f".{domain}")

    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for verdict, domain, prefix in rules
        if matches_domain(domain) and path.startswith(prefix)
    ]
    blocklist_verdict = "block" if any(map(matches_domain, blocklist)) else "allow"
    _, verdict, rule = max(matching_rules, default=(0, blocklist_verdict, None))
    return {"host": host, "path": path, "rule": rule, "verdict": verdict}


def test_multilevel_cascade_is_exact_for_known_keys(spark):
    keys_df = spark.range(3000).selectExpr("string(id) AS key", "id % 3 = 0 AS listed")
    with scratch_tables(spark) as materialize:
        cascade = BloomCascade.of(keys_df, 4, materialize)
    assert len(cascade.levels) > 3
    assert keys_df.filter(cascade.contains(col("key")) != col("listed")).count() == 0


def test_rules_and_multi_cascade_blocklist_match_reference(spark):
    rng = random.Random(2)

    def random_host():
        return ".".join(rng.choices("abcd", k=rng.randrange(1, 5)))

    def random_path():
        return "/" + "".join(rng.choices("xy/", k=rng.randrange(4)))

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path() + "x")
        for _ in range(25)
    ]
    blocklist = [f"{random_host()}.a" for _ in range(30)]
    urls = [(f"http://{random_host()}{random_path()}",) for _ in range(600)]
    invalid_rules = [
        ("block", None, "/"),
        ("maybe", "a", "/"),
        ("block", "", ""),
        ("block", "a", ".b"),
    ]
    classified_df = classify_urls(
        with_conflicting_columns(make_df(spark, "url string", urls), "host"),
        make_df(
            spark,
            "verdict string, host string, path string",
            rules + rules[:3] + invalid_rules,
        ),
        make_df(
            spark, "host string", [(host.upper(),) for host in blocklist] + [(None,)]
        ),
        bits_per_key=3,
        keys_per_cascade=20,
    )
    actual = collect_dicts(classified_df)
    assert len(actual) == len(urls)
    assert_conflicting_columns_preserved(actual)
    for row in actual:
        assert (
            compute_reference_verdict(row["url"], rules, blocklist).items()
            <= row.items()
        )


def test_report_handles_edge_case_urls_without_python_udf(spark, tmp_path):
    # Synthetic test URLs.
    urls = """
        https://A.Example.NET/en/1?q=/#x http://example.net/EN/ http://badexample.net/en/
        http://net/ http://a.net http://a.net?x=/ http://a.net:80/ ftp://x.org/fr/é a.net/ ://
        http://www.example.com/de/ http://example.com/de http://É.example.com/de/x
        http://m.casino-fun.example.com/en/ http://casino.example.org/fr/ http://roads.com/
        x://a.com/r?to=http://b.net/""".split()
    urls += ["", None, f"http://{'a.' * 50_000}net/"]
    pages = [*enumerate(urls), (0, urls[0]), (None, urls[1])]
    report = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert not uses_python_udf(report)
    rules = values(spark.sql(queries.URL_RULES))
    blocklist = ["m.casino-fun.example.com", "casino.example.org"]
    expected = [
        {"page_id": page_id, **compute_reference_verdict(url, rules, blocklist)}
        for page_id, url in pages
    ]
    assert_same_rows(collect_dicts(report), expected)
