import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr

from halfstar.llm.bloom import build_cascade, max_cascade_bytes
from halfstar.llm.queries import url_verdicts
from halfstar.llm.queries_sql import URL_VERDICTS_SQL
from halfstar.llm.url_filter import (
    CASCADE_BYTES,
    classify_urls,
    filter_allowed_urls,
    build_lookup_keys,
)
from halfstar.session import create_literal_df, settings
from tests.llm.support import (
    assert_keeps_clashing_columns,
    collect_by_id,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import assert_same_table, get_physical_plan, run_sql, tuples

PAGE_SCHEMA = "page_id BIGINT, url STRING"
RULE_SCHEMA = "action STRING, host STRING, path STRING"
# Synthetic URLs.
EDGE_CASE_URLS = (
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://com/",
    "http://.net/fr/",
    "HTTP://WWW.Example.COM/en/x",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://badexample.com/en/",
    "http://example.com/EN/",
    "http://example.com/en",
    "http://example.com:80/en/",
    "http://example.com./en/",
    "http://example.net?/es/",
    "http://É.example.net/es/é#a?b",
    "http://x.org/?u=http://example.com/en/",
    "http://a\nb.net/fr/\n",
    f"http://{'a.' * 20_000}net/es/{'b/' * 200_000}",
)


def test_bloom_cascade_is_exact_over_key_universe(spark):
    keys_df = spark.range(300_000).select("id", col("id").cast("string").alias("key"))
    cascade = build_cascade(keys_df.where("id % 60 = 0"), keys_df)
    assert (
        keys_df.where(cascade.contains(col("key")) != expr("id % 60 = 0")).count() == 0
    )
    assert len(cascade.levels) > 3
    assert (
        sum(8 * level.n_words for level in cascade.levels)
        <= max_cascade_bytes(5000) / 3
    )


def test_multi_page_cascade_level_is_single_binary_constant(spark):
    keys_df = spark.range(200_000).select("id", col("id").cast("string").alias("key"))
    cascade = build_cascade(keys_df.where("id % 3 = 0"), keys_df)
    assert (
        keys_df.where(cascade.contains(col("key")) != expr("id % 3 = 0")).count() == 0
    )
    first_level = cascade.levels[0]
    (bits,) = spark.range(1).select(first_level.bits.alias("bits")).first()
    assert len(bits) == 8 * first_level.n_words > 40_000
    assert 0.45 < int.from_bytes(bits).bit_count() / (8 * len(bits)) < 0.55


def test_lookup_keys_skip_rules_longer_than_url(spark):
    sites = [(1, "a.org", "/é/x"), (2, "org", "/"), (3, "", "")]
    sites = create_literal_df(spark, sites, "page_id BIGINT, host STRING, path STRING")
    rule_shapes = [(1, 1), (2, 0), (2, 3), (2, 4), (2, 5), (3, 1)]
    keys = build_lookup_keys(col("host"), col("path"), rule_shapes)
    assert dict(sites.select("page_id", keys).collect()) == {
        1: ["org/", "a.org", "a.org/é/", "a.org/é/x"],
        2: ["org/"],
        3: [],
    }


def test_url_verdicts_matches_reference_sql_without_join_shuffle_or_python_udf(
    spark, tmp_path
):
    urls = [*read_sample_table("pages", "sf0.1")["url"].to_pylist(), *EDGE_CASE_URLS]
    pages = pa.table({"page_id": range(len(urls)), "url": urls})
    pq.write_table(pages, tmp_path / "pages.parquet")
    result_df = url_verdicts(spark, str(tmp_path))
    assert_same_table(
        result_df.toArrow(), run_sql(URL_VERDICTS_SQL, tmp_path, pages=pages)
    )
    assert not any(
        node in get_physical_plan(result_df) for node in ("Join", "Exchange", "Python")
    )


def test_longest_match_applies_when_rules_exceed_cascade_size_limit(spark):
    rng = random.Random(4)

    def make_random_site():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randrange(5)))

    rules = [(rng.choice(["allow", "block"]), *make_random_site()) for _ in range(150)]
    sites = [make_random_site() for _ in range(500)]
    expected = {}
    for i, (host, path) in enumerate(sites):
        matching_rules = [
            (len(h + p), len(h), h + p, action)
            for action, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected[i] = (host, path, *max(matching_rules, default=(None, "block"))[-2:])

    pages_df = create_literal_df(
        spark, [(i, f"x://{h}{p}") for i, (h, p) in enumerate(sites)], PAGE_SCHEMA
    )
    with settings(spark, {CASCADE_BYTES.key: 800}):
        assert (
            collect_by_id(
                classify_urls(
                    pages_df, create_literal_df(spark, rules, RULE_SCHEMA), "block"
                )
            )
            == expected
        )


def test_filter_handles_edge_case_rules_and_rows(spark):
    rules = [("block", "BAD.org", None), (None, "org", "/"), ("block", None, "/")]
    rules += [
        ("block", "fine.or", "g/"),
        ("allow", "both.org", "/"),
        ("block", "both.org", "/"),
    ]
    rows = [
        (1, "x://bad.org"),
        (2, "x://both.org/"),
        (3, "x://fine.org/"),
        (None, None),
    ]
    pages_df = with_clashing_columns(create_literal_df(spark, rows * 2, PAGE_SCHEMA))
    allowed_df = filter_allowed_urls(
        pages_df, create_literal_df(spark, rules, RULE_SCHEMA)
    )
    assert tuples(allowed_df.select("page_id")) == [(3,), (3,), (None,), (None,)]
    assert_keeps_clashing_columns(allowed_df, pages_df)


def test_classify_urls_handles_empty_tables(spark):
    pages_df = create_literal_df(spark, [(1, "x://a.org/b")], PAGE_SCHEMA)
    rules_df = create_literal_df(spark, [("block", "org", "/")], RULE_SCHEMA)
    assert tuples(classify_urls(pages_df, rules_df.limit(0))) == [
        (1, "a.org", "/b", None, "allow")
    ]
    assert tuples(classify_urls(pages_df.limit(0), rules_df)) == []
