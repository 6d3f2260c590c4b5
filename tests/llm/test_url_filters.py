import random
import re

import pytest
from pyspark.sql.functions import col, lit

from tests.comparison import get_query_plan
from tests.llm.samples import table
from tests.samples import collect_sorted_rows
from tillroll.llm.queries import URL_RULES
from tillroll.llm.url_filters import apply_url_rules

PAGES = "page_id long, url string"
RULES = "rule string, verdict string"


def get_url_verdicts(spark, urls, rules=URL_RULES, **options):
    result_df = apply_url_rules(
        table(spark, list(enumerate(urls)), PAGES),
        table(spark, rules, RULES),
        **options,
    )
    return [row[1:] for row in collect_sorted_rows(result_df)]


def test_parses_urls_and_matches_expected_rules(spark):
    expected = {
        "http://WWW.Example.COM/en/A?x=/": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "x://a.b.example.com/en/#/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "://É.net/fr/\n://b.com/": ("É.net", "/fr/\n://b.com/", "net/fr/", "block"),
        "http://"
        + "a." * 50_000
        + "net/es/": ("a." * 50_000 + "net", "/es/", "net/es/", "block"),
        "file:///com/": ("", "/com/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert get_url_verdicts(spark, list(expected)) == list(expected.values())


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_matches_brute_force_despite_prefix_collisions(
    spark, like_a_cluster, prefix_bytes
):
    rng = random.Random(1)

    def generate_address():
        return (
            ".".join(rng.choices("abc", k=rng.randint(1, 4)))
            + "/"
            + "".join(rng.choices("xy/", k=5))
        )

    rules = [
        (generate_address()[: rng.randint(7, 12)], rng.choice(["allow", "block"]))
        for _ in range(500)
    ]
    addresses = [generate_address() for _ in range(400)]

    def brute_force(url):
        host, path = re.fullmatch("([^/]*)(.*)", url).groups()
        parsed = (
            (rule, verdict, *re.fullmatch("([^/]*)(.*)", rule).groups())
            for rule, verdict in rules
        )
        matches = [
            (len(r), v, r)
            for r, v, h, p in parsed
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        _, verdict, rule = max(matches, default=(0, "block", None))
        return host, path, rule, verdict

    actual = get_url_verdicts(
        spark,
        [f"http://{url}" for url in addresses],
        rules,
        default="block",
        prefix_bytes=prefix_bytes,
    )
    assert actual == list(map(brute_force, addresses))


def test_handles_duplicates_null_ids_and_column_name_collisions(spark):
    pages_df = table(
        spark,
        [(1, "h://net/es/"), (1, "h://net/es/"), (1, "h://com/"), (None, None)],
        PAGES,
    )
    pages_df = pages_df.withColumns(
        {name: lit(0) for name in ("id", "host", "path", "rule", "verdict", "prefix")}
    )
    result_df = apply_url_rules(
        pages_df,
        table(spark, [*URL_RULES, *URL_RULES, (None, "block"), ("/", "block")], RULES),
    )
    assert collect_sorted_rows(result_df, "page_id", "verdict") == [
        (None, "allow"),
        (1, "allow"),
        (1, "block"),
    ]
    assert "Python" not in get_query_plan(result_df)


def test_skewed_host_uses_skew_join_when_rules_are_not_broadcast(
    spark, like_a_cluster, configure
):
    size_settings = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{setting}": "20k" for setting in size_settings})
    pages_df = spark.range(50_000, numPartitions=8).select(
        col("id").alias("page_id"), lit("h://a.com/").alias("url")
    )
    result_df = apply_url_rules(pages_df, table(spark, [("com/", "block")], RULES))
    assert set(result_df.toArrow()["verdict"].to_pylist()) == {"block"}
    assert "skew=true" in get_query_plan(result_df)


def test_handles_empty_pages_and_empty_rules(spark):
    assert get_url_verdicts(spark, []) == []
    assert get_url_verdicts(spark, ["h://com/"], []) == [("com", "/", None, "allow")]
