import random
from importlib.resources import files

import duckdb
import pytest
from pyspark.sql import functions as F

from skyledger.llm import queries
from skyledger.llm.bloom import Cascade, to_filter_keys
from skyledger.llm.url_filter import RULE_SCHEMA, apply_url_rules
from skyledger.sources.tables import table_path
from tests.compare import assert_same_table
from tests.llm.corpus import get_executed_plan, to_sorted_tuples


def run_url_filter(spark, urls: list, rules: list[tuple], **options):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return apply_url_rules(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), **options
    )


def test_deep_bloom_cascade_is_exact_on_its_universe(spark, monkeypatch):
    monkeypatch.setattr(Cascade, "BITS_PER_KEY", 2)
    monkeypatch.setattr(Cascade, "PROBES", 1)
    universe_df = spark.range(5_000).select(
        F.xxhash64("id").alias("high"), F.col("id").alias("low")
    )
    cascade = Cascade.build(universe_df.filter("low % 10 = 0"), universe_df)
    keys = to_filter_keys(universe_df.toArrow().combine_chunks().to_batches()[0])
    assert len(cascade.levels) > 3
    assert (cascade.contains(keys) == (keys[1] % 10 == 0)).all()


def test_edge_case_urls(spark):
    long_path = "/en/1" + "x" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        (
            "HTTP://É.Example.ORG/es/A#b?c",
            "É.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("://com/de/\nx://org/", "com", "/de/\nx://org/", "com/de/", "block"),
        ("://com/de/\nx://org/", "com", "/de/\nx://org/", "com/de/", "block"),
        (
            f"a://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/en/1",
            "block",
        ),
    ]
    result_df = run_url_filter(spark, [row[0] for row in expected], queries.URL_RULES)
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
    assert "Join" not in get_executed_plan(
        result_df
    ) and "Exchange" not in get_executed_plan(result_df)


@pytest.mark.parametrize("rules_per_pass", [1_000, 25])
def test_many_rules_match_brute_force(spark, rules_per_pass):
    rng = random.Random(0)

    def generate_host_and_path(max_path_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return (
            host,
            ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, max_path_length)],
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(4)) for _ in range(45)
    ]
    expected = []
    for host, path in (generate_host_and_path(5) for _ in range(400)):
        matches = [
            (len(h + p), len(h), h + p, verdict)
            for verdict, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append(
            (
                f"x://{host}{path}",
                host,
                path,
                *max(matches, default=(None, "other"))[-2:],
            )
        )
    rules += [
        (None, "a", "/"),
        ("maybe", "a", "/"),
        ("block", None, "/"),
        ("block", "a", "b"),
    ]
    urls = [row[0] for row in expected]
    result_df = run_url_filter(
        spark, urls, rules, default="other", rules_per_pass=rules_per_pass
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)


def test_default_verdict_applies_without_rules(spark):
    assert run_url_filter(spark, ["a://b/c"], [], default="block").first()[1:] == (
        "b",
        "/c",
        None,
        "block",
    )


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "pages")).create_view("pages")
        statement = files("skyledger.llm").joinpath("url_verdicts.sql").read_text()
        expected = connection.sql(statement).to_arrow_table()
    assert_same_table(queries.url_verdicts(spark, sample_dir).toArrow(), expected)
