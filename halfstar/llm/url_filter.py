"""Classify URLs against allowlist and blocklist rules, with exact results and no join.

A rule has a ``host``, a ``path`` and an ``action``. It matches URLs on its host or any subdomain
whose path starts with the rule's path, and the longest matching rule wins. Each URL therefore has a
few *lookup keys*: host suffixes concatenated with path prefixes. Bloom filter cascades, built over
the keys of all pages, identify which keys are rules and which rules block. Pages are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    left,
    lit,
    pmod,
    regexp_extract,
    size,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from halfstar.llm.bloom import build_cascade, max_cascade_bytes
from halfstar.session import Setting
from halfstar.sources.scratch import release, stage

ALLOW, BLOCK = "allow", "block"
# Maximum bytes one cascade may add to a query plan. Larger rule sets are applied in multiple passes.
CASCADE_BYTES = Setting("spark.halfstar.cascadeBytes", 32 << 20)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_NO_MATCH = (
    "CAST(NULL AS STRUCT<length: INT, host_length: INT, rule: STRING, blocks: BOOLEAN>)"
)


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each row.

    The host runs from the first '://' to the next '/', '?' or '#', with A-Z lowercased. The path
    continues up to '?' or '#'. Both are empty if the URL is null or has no '://'. If no rule matches,
    ``rule`` is null and the verdict is ``default``. Rows are classified independently, and extra
    columns are ignored.

    Ties on rule length go to the longer host, and block takes precedence if a rule is listed with
    both actions. A null rule path is treated as empty. Rules with no host, an unknown action, or a
    non-empty path without a leading '/' are ignored.
    """
    classified_df = _with_verdicts(pages.select("page_id", "url"), rules, default)
    return classified_df.select("page_id", "host", "path", "match.rule", "verdict")


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows that `classify_urls` allows, preserving all input columns."""
    classified_df = _with_verdicts(
        pages.select("url", struct("*").alias("row")), rules, default
    )
    return classified_df.where(col("verdict") == ALLOW).select("row.*")


def build_lookup_keys(
    host: Column, path: Column, shapes: Iterable[Sequence[int]]
) -> Column:
    """Build a URL's lookup key for each applicable rule shape (host label count, path length).

    A rule with more labels or a longer path than the URL cannot match, so its shape is skipped.
    """
    shapes = expr(
        f"array({', '.join(f'array({n}, {length})' for n, length in shapes)})"
    )

    def filter_shapes(url_shape: Column) -> Column:
        return F.filter(
            shapes,
            lambda shape: (shape[0] <= url_shape[0]) & (shape[1] <= url_shape[1]),
        )

    def build_key(shape: Column) -> Column:
        host_suffix = call_function("substring_index", host, lit("."), -shape[0])
        return concat(host_suffix, left(path, shape[1]))

    # Wrap the URL's shape in an array so it is evaluated once rather than for each comparison.
    return transform(
        transform(array(_rule_shape(host, path)), filter_shapes)[0], build_key
    )


def _with_verdicts(pages: DataFrame, rules: DataFrame, default: str) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be '{ALLOW}' or '{BLOCK}': {default!r}")
    url = coalesce(col("url").cast("string"), lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    pages = pages.withColumns(
        {"host": _lower(host), "path": path, "match": expr(_NO_MATCH)}
    )

    rule_keys_df = stage(_build_rule_keys(rules))
    n_passes = math.ceil(
        max_cascade_bytes(rule_keys_df.count()) / CASCADE_BYTES.get(pages.sparkSession)
    )
    for pass_index in range(n_passes):
        pages = stage(pages) if pass_index else pages
        bucket_df = rule_keys_df.where(pmod(xxhash64("key"), n_passes) == pass_index)
        pages = pages.withColumn(
            "match", greatest("match", _longest_matching_rule(pages, bucket_df))
        )
    release(rule_keys_df)
    is_blocked = coalesce("match.blocks", lit(default == BLOCK))
    return pages.withColumn("verdict", when(is_blocked, BLOCK).otherwise(ALLOW))


def _build_rule_keys(rules: DataFrame) -> DataFrame:
    """Return the ``key``, ``shape`` and ``blocks`` flag of each distinct valid rule."""
    host = _lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid = (host != "") & path.rlike("^(/|\\z)") & col("action").isin(ALLOW, BLOCK)
    grouped_rules = rules.where(is_valid).groupBy(
        concat(host, path).alias("key"), _rule_shape(host, path).alias("shape")
    )
    return grouped_rules.agg(F.max(col("action") == BLOCK).alias("blocks"))


def _longest_matching_rule(pages: DataFrame, rule_keys_df: DataFrame) -> Column:
    """Return a column with each page's longest matching rule, or null if none matches."""
    # A key can only match if some rule has its shape, and even large rule sets have few shapes.
    shapes = [row.shape for row in rule_keys_df.select("shape").distinct().collect()]
    if not shapes:
        return expr(_NO_MATCH)
    keys = build_lookup_keys(col("host"), col("path"), shapes)
    rule_cascade = build_cascade(rule_keys_df, pages.select(explode(keys).alias("key")))
    block_cascade = build_cascade(rule_keys_df.where("blocks"), rule_keys_df)

    def build_match_struct(key: Column) -> Column:
        return struct(
            F.length(key).alias("length"),
            F.length(substring_index(key, "/", 1)).alias("host_length"),
            key.alias("rule"),
            block_cascade.contains(key).alias("blocks"),
        )

    return array_max(
        transform(
            F.filter(keys, lambda key: rule_cascade.contains(key)), build_match_struct
        )
    )


def _rule_shape(host: Column, path: Column) -> Column:
    return array(size(split(host, r"\.")), F.length(path))


def _lower(text: Column) -> Column:
    return translate(text, _CAPITALS, _CAPITALS.lower())
