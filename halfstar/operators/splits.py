"""Deterministic stratified sampling and holdout splits.

Sampling depends only on row content, never on row order or partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    conv,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lit,
    md5,
    pmod,
    when,
    xxhash64,
)

from halfstar.functions.ratings import cold_start_label
from halfstar.operators.joins import lookup
from halfstar.operators.quantiles import order_statistics
from halfstar.operators.ranking import with_place
from halfstar.operators.strata import (
    CellCounts,
    count_cells,
    find_strata,
    rating_cell,
    read_cell_counts,
)
from halfstar.session import ZONE_FOLDER_BYTES, estimate_size_bytes
from halfstar.sources.scratch import stage, stage_observed

# A row's sample hash is the integer value of the leading hex digits of its digest. Sample hashes
# sort in digest order and can be bucketed; the full digest breaks ties.
_SAMPLE_HASH_DIGITS = 10
_SAMPLE_HASH_RANGE = 16**_SAMPLE_HASH_DIGITS
_SAMPLE_HASH_BUCKETS = 32_768
# Rows are partitioned into three zones: hashes below, near and above the sampled fraction of the
# hash range. In a large table the cutoffs fall in the narrow middle zone, so most scans can prune
# one or two zones, and only rows in the middle zone are rehashed.
_CUTOFF_MARGIN = 0.01
_ROW_AS_TEXT = "concat_ws(':', user_id, movie_id, ts, floor(rating * 2))"
_STACK_KEYS_EXPR = "stack(2, false, movie_id, true, user_id) AS (is_user, id)"


@dataclass(frozen=True)
class SampleSpec:
    """Sampling parameters. Samples with different names or seeds are independent."""

    name: str
    fraction: Fraction | float
    seed: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1:
            raise ValueError(
                f"The fraction must be above 0 and at most 1: {self.fraction}"
            )

    @property
    def zone_column(self) -> str:
        """Name of the temporary column that holds each row's hash zone for this sample."""
        return f"ticket_zone_{self.name}"

    def digest(self, row_text_expr: str = _ROW_AS_TEXT) -> Column:
        """Return the seeded hash that determines the sampling order within a stratum."""
        return md5(concat(lit(f"{self.seed}:{self.name}:"), expr(row_text_expr)))

    def zone(self, digest: Column) -> Column:
        bounds = (
            int((self.fraction + sign * _CUTOFF_MARGIN) * _SAMPLE_HASH_RANGE)
            for sign in (-1, 1)
        )
        bounds = (
            f"{min(max(bound, 0), _SAMPLE_HASH_RANGE - 1):0{_SAMPLE_HASH_DIGITS}x}"
            for bound in bounds
        )
        return sum((digest >= bound).cast("int") for bound in bounds)

    def quota(self, n: int) -> int:
        """Return the sample size, ``ceil(n * fraction)``, treating a float as its printed decimal."""
        return math.ceil(n * Fraction(str(self.fraction)))


VALIDATION_SAMPLE_SPEC = SampleSpec("outer", Fraction(1, 10))
TEST_SAMPLE_SPEC = SampleSpec("inner", Fraction(1, 5))


class Holdout(NamedTuple):
    dev: DataFrame
    validation: DataFrame


@dataclass(frozen=True)
class Split:
    """A train/test split of ``marked``, whose ``drawn`` column flags the sampled rows.

    The ``observed`` metrics are collected over the sampled rows in the pass that adds ``unseen``.
    """

    marked: DataFrame
    observed: Sequence[Column] = ()

    @cached_property
    def train(self) -> DataFrame:
        return self.marked.where("NOT drawn").drop("drawn")

    @cached_property
    def drawn(self) -> DataFrame:
        return self.marked.where("drawn").drop("drawn")

    @property
    def test(self) -> DataFrame:
        """Sampled rows whose user and movie both appear in ``train``."""
        return self._flagged[0].where("NOT unseen").drop("unseen")

    @property
    def dropped(self) -> DataFrame:
        """Sampled cold-start rows, which a model fitted on ``train`` cannot score."""
        return self._flagged[0].where("unseen").drop("unseen")

    def returning_unseen(self) -> Holdout:
        """Return a holdout split that moves cold-start rows to ``dev`` instead of dropping them."""
        return Holdout(dev=self.train.unionByName(self.dropped), validation=self.test)

    def labelled(self, train: str, test: str, dropped: str | None = None) -> DataFrame:
        """Return the rows with a ``subset`` label, including dropped rows only if given a label.

        The sampled rows are read only once, which avoids staging them with their flags.
        """
        label = when(col("unseen"), dropped).otherwise(test).alias("subset")
        sampled = self._flags.select(*self.drawn.columns, label).where(
            "subset IS NOT NULL"
        )
        return self.train.withColumn("subset", lit(train)).unionByName(sampled)

    @property
    def observations(self) -> list:
        return self._flagged[1]

    @cached_property
    def _flagged(self) -> tuple[DataFrame, list]:
        return stage_observed(self._flags, self.observed)

    @cached_property
    def _flags(self) -> DataFrame:
        """Add ``unseen`` by joining to sample-only keys, which are far fewer than training keys."""
        by_key = self.marked.selectExpr(_STACK_KEYS_EXPR, "drawn").groupBy(
            "is_user", "id"
        )
        unseen_keys = by_key.agg(F.min("drawn").alias("lost")).where("lost")
        flagged = _flag_known_keys(self.drawn, unseen_keys.drop("lost"))
        unseen = expr("_has_user_id IS NOT NULL OR _has_movie_id IS NOT NULL AS unseen")
        return flagged.select(*self.drawn.columns, unseen)


def flag_stratified_sample(
    ratings: DataFrame, spec: SampleSpec = VALIDATION_SAMPLE_SPEC
) -> DataFrame:
    """Add ``stratum`` and ``drawn``, which flags an exact-size sample of each stratum."""
    return _flag_sampled(*_with_zones(ratings, spec), spec).drop(spec.zone_column)


def holdout_split(
    ratings: DataFrame, spec: SampleSpec = VALIDATION_SAMPLE_SPEC
) -> Holdout:
    """Split into dev and validation sets, moving rows with an unseen user or movie to ``dev``."""
    return train_test(ratings, spec).returning_unseen()


def train_test(dev: DataFrame, spec: SampleSpec = TEST_SAMPLE_SPEC) -> Split:
    """Split into train and test sets, dropping test rows with an unseen user or movie."""
    return _split(*_with_zones(dev, spec), spec)


def nested_split(
    ratings: DataFrame,
    outer: SampleSpec = VALIDATION_SAMPLE_SPEC,
    inner: SampleSpec = TEST_SAMPLE_SPEC,
) -> tuple[Holdout, Split]:
    """Apply `holdout_split`, then `train_test` to its dev set, staging the ratings only once."""
    if outer.name == inner.name:
        raise ValueError("The two draws need different names.")
    zoned, outer_counts, inner_counts = _with_zones(ratings, outer, inner)
    validation_counts = count_cells(
        rating_cell(), when(~col("unseen"), col(inner.zone_column))
    )
    outer_split = _split(zoned, outer_counts, outer, validation_counts)
    holdout = outer_split.returning_unseen()
    inner_split = _split(
        holdout.dev, inner_counts - read_cell_counts(*outer_split.observations), inner
    )
    return Holdout(*(df.drop(inner.zone_column) for df in holdout)), inner_split


def flag_unseen(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``unseen``: which key is missing from ``train`` ('user', 'movie' or 'both'), or null."""
    flagged = _flag_known_keys(rows, train.selectExpr(_STACK_KEYS_EXPR).distinct())
    label = cold_start_label(isnull("_has_user_id"), isnull("_has_movie_id"))
    return flagged.select(*rows.columns, label.alias("unseen"))


def label_subsets(**subsets: DataFrame) -> DataFrame:
    """Union the DataFrames, labelling each with its name in a ``subset`` column."""
    labelled = (df.withColumn("subset", lit(name)) for name, df in subsets.items())
    return reduce(DataFrame.unionByName, labelled)


def subset_balance(labelled: DataFrame) -> DataFrame:
    """Return counts and ``share`` per subset and rating, with the rating's ``overall_share``."""
    counts = stage(
        labelled.groupBy("subset", "rating").agg(
            count("*").alias("n"),
            count_distinct("user_id").alias("n_users"),
            count_distinct("movie_id").alias("n_movies"),
        )
    )
    # The broadcast table and each window partition hold only one row per subset.
    subset_sizes = broadcast(counts.groupBy("subset").agg(F.sum("n").alias("n_subset")))
    n_per_rating = F.sum("n").over(Window.partitionBy("rating"))
    return counts.join(subset_sizes, "subset").select(
        *counts.columns,
        (col("n") / col("n_subset")).alias("share"),
        (n_per_rating / counts.agg(F.sum("n")).scalar()).alias("overall_share"),
    )


def hash_sample(ratings: DataFrame, fraction: float = 0.1, seed: int = 1) -> DataFrame:
    """Sample about ``fraction`` of the rows by hashing each row independently of the others."""
    row_hash = xxhash64(lit(seed), "user_id", "movie_id", "rating", "ts")
    return ratings.where(
        pmod(row_hash, lit(_SAMPLE_HASH_RANGE)) < fraction * _SAMPLE_HASH_RANGE
    )


def _flag_known_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Add ``_has_user_id`` and ``_has_movie_id``: true if the id is in ``keys``, otherwise null."""
    is_user, flagged = col("is_user"), rows
    keys, counts = stage_observed(keys, [count_if(~is_user), count_if(is_user)])
    for key, n_keys in zip(("movie_id", "user_id"), counts):
        known_ids = keys.where(is_user == (key == "user_id"))
        known_ids = known_ids.selectExpr(f"id AS {key}", f"true AS _has_{key}")
        flagged = lookup(flagged, known_ids, key, max_rows=n_keys, like=rows)
    return flagged


def _with_zones(
    ratings: DataFrame, *specs: SampleSpec
) -> tuple[DataFrame, *tuple[CellCounts, ...]]:
    """Stage the ratings with a zone column per sample, since hashing is a split's costliest step.

    The same pass counts rows by rating and zone. All samples reuse the serialized row and rating
    cell. Only large tables are partitioned by zone on disk, to avoid small-file overhead.
    """
    digests = {spec.zone_column: spec.digest("_text") for spec in specs}
    zones = {spec.zone_column: spec.zone(col(spec.zone_column)) for spec in specs}
    rows = ratings.withColumns({"_text": expr(_ROW_AS_TEXT), "_cell": rating_cell()})
    rows = rows.withColumns(digests).withColumns(zones).drop("_text")
    metrics = [count_cells(col("_cell"), col(zone)) for zone in zones]
    is_large = estimate_size_bytes(ratings) >= ZONE_FOLDER_BYTES.get(
        ratings.sparkSession
    )
    zoned, cell_counts = stage_observed(
        rows, metrics, by=[*zones] if is_large else [], without=["_cell"]
    )
    return zoned, *map(read_cell_counts, cell_counts)


def _split(
    zoned: DataFrame, cell_counts: CellCounts, spec: SampleSpec, *metrics: Column
) -> Split:
    return Split(
        _flag_sampled(zoned, cell_counts, spec).drop(spec.zone_column, "stratum"),
        metrics,
    )


def _flag_sampled(
    zoned: DataFrame, cell_counts: CellCounts, spec: SampleSpec
) -> DataFrame:
    """Add the ``stratum`` column and the ``drawn`` sample flag.

    Sorting by stratum would limit parallelism to four tasks. Instead, find each stratum's cutoff
    hash and compare every row's sample hash against it. The counts identify the zones containing
    the cutoffs, which lie near the sampling fraction because hashes are uniformly distributed.
    """
    strata = find_strata(zoned, spec.zone_column, cell_counts)
    rows = zoned.withColumn("stratum", strata.number())
    zone_offsets = strata.rows_before_zones()
    if not zone_offsets:
        return rows.withColumn("drawn", lit(False))

    sample_hash = conv(spec.digest().substr(1, _SAMPLE_HASH_DIGITS), 16, 10).cast(
        "long"
    )
    zone = col(spec.zone_column)
    cutoff_zones = [
        bisect_left(n, spec.quota(n[-1])) - 1 for n in zone_offsets.values()
    ]
    ranks = {
        stratum: spec.quota(n[-1]) - n[min(cutoff_zones)]
        for stratum, n in zone_offsets.items()
    }
    candidates = rows.where(zone.between(min(cutoff_zones), max(cutoff_zones)))
    hashes = candidates.select("stratum", sample_hash, lit(1)).toDF(
        "group", "value", "weight"
    )
    fraction = float(spec.fraction)
    margin = 3 / math.sqrt(cell_counts.total())
    expected_range = (
        (fraction - margin) * _SAMPLE_HASH_RANGE,
        (fraction + margin) * _SAMPLE_HASH_RANGE,
    )
    _, cutoffs = order_statistics(
        hashes, lambda group, _: [ranks[group]], expected_range, _SAMPLE_HASH_BUCKETS
    )

    cutoff_hash = strata.choose(
        {group: span.low for (group, _), span in cutoffs.items()}
    )
    # The hash predicate implies the zone predicates, which enable partition pruning on both sides.
    is_sampled = (zone < min(cutoff_zones)) | (zone <= max(cutoff_zones)) & (
        sample_hash <= cutoff_hash
    )
    flagged = rows.withColumn("drawn", is_sampled)

    tie_quotas = {
        group: rank - span.below
        for (group, rank), span in cutoffs.items()
        if span.below + span.n > rank
    }
    if not tie_quotas:
        return flagged
    # A cutoff falls among rows with equal hashes, usually duplicates. Rank only the tied rows.
    is_tied = (
        zone.isin(cutoff_zones)
        & (sample_hash == cutoff_hash)
        & col("stratum").isin(list(tie_quotas))
    )
    tied = with_place(rows.where(is_tied), [spec.digest(), "rating"], by=["stratum"])
    tied = tied.withColumn("drawn", col("place") <= strata.choose(tie_quotas))
    return flagged.where(~is_tied).unionByName(stage(tied.drop("place")))
