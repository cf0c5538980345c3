import random

from tempoboard.llm import jobs
from tempoboard.llm.sql import load_sql
from tempoboard.llm.url_filter import RULE_COLUMNS, judge_urls
from tests.llm.support import query_sorted_rows, table
from tests.support import rows_of


def test_url_parsing_and_rule_precedence(spark):
    cases = [
        (
            "http://A.Example.ORG/es/1?x#y",
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=/es/", "example.org", "", None, "allow"),
        (
            "x://É.example.com/de/y://org/",
            "É.example.com",
            "/de/y://org/",
            "com/de/",
            "block",
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "x://com/de/\n" + "a" * 10**5,
            "com",
            "/de/\n" + "a" * 10**5,
            "com/de/",
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages_df = table(
        spark, n=range(len(cases)), url=[c[0] for c in cases], host=["old"] * len(cases)
    )
    invalid_rules = [
        ("block", None, "/"),
        (None, "org", "/E"),
        ("maybe", "org", "/E"),
        ("block", "", ""),
    ]
    rules_df = spark.createDataFrame(
        [*jobs.DEFAULT_URL_RULES * 2, *invalid_rules], RULE_COLUMNS
    )
    assert [row[1:] for row in rows_of(judge_urls(pages_df, rules_df))] == cases
    assert judge_urls(pages_df.limit(0), rules_df).isEmpty()
    default_verdicts_df = judge_urls(pages_df, rules_df.limit(0), default="block")
    assert set(rows_of(default_verdicts_df, "rule", "verdict")) == {(None, "block")}


def test_matches_brute_force_with_hash_prefix_collisions_and_skewed_url(
    spark, as_if_large
):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 4)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(300)
    ]
    url_parts = [generate_host_and_path() for _ in range(300)] + [rules[0][1:]] * 200

    def find_longest_match(host, path):
        matches = [
            (len(h + p), action, len(h), h + p)
            for action, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, action, _, rule = max(matches, default=(0, "allow", 0, None))
        return rule, action

    pages_df = table(
        spark, page_id=range(500), url=[f"http://{h}{p}" for h, p in url_parts]
    )
    verdicts_df = judge_urls(
        pages_df, spark.createDataFrame(rules, RULE_COLUMNS), prefix_bytes=1
    )
    expected = [(id, *find_longest_match(*parts)) for id, parts in enumerate(url_parts)]
    assert rows_of(verdicts_df, "page_id", "rule", "verdict") == expected


def test_url_verdicts_job_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.1")
    assert rows_of(jobs.url_verdicts(spark, data_dir)) == query_sorted_rows(
        data_dir, load_sql("url_verdicts")
    )
