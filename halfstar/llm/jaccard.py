"""Exact Jaccard similarity self-join on word shingles using rare-first prefix filtering (PPJoin+).

Words are split on ASCII whitespace, with A-Z lower-cased. A document's shingle set holds its
distinct sequences of ``n_words`` words; a shorter document forms a single shingle. Two documents
are *linked* if their Jaccard similarity is at least ``threshold``. Null texts and texts without
words have empty sets and never match. Shingles are compared by hash.

Linked sets share one of their rarest shingles, so candidates come from a join on these prefixes.
Length, positional, bitmap and suffix filters prune them, and each pair is verified once. Documents
with identical sets are deduplicated before the join to one *representative*, the one with the
smallest ID. Null and duplicate IDs are handled by `deduplicate_by_id`.

Large duplicate groups cause skew: exact duplicates on their digest, and near duplicates on their
prefix tokens and hub ID. Joins on all three keys are salted. Templated texts share even their
rarest shingles without matching, so each token's remaining pairs are generated in fixed-size tiles.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from halfstar.llm.corpus import select_id_and_text, deduplicate_by_id
from halfstar.llm.overlap_bounds import bitmap_bound, suffix_bound, suffix_pivots
from halfstar.llm.shingles import build_shingle_sets
from halfstar.operators.aggregates import sums
from halfstar.operators.components import connected_components
from halfstar.operators.joins import lookup, salted_join
from halfstar.session import (
    Setting,
    create_literal_df,
    shared_settings,
    get_shuffle_partitions,
)
from halfstar.sources.scratch import release, stage, stage_observed

N_WORDS = 5
THRESHOLD = 0.75
# Approximate number of posting pairs per tile.
TILE_PAIRS = Setting("spark.halfstar.tilePairs", 1 << 16)
# Bitmap size per set, in 64-bit words. Templated texts need about one bit per word of text.
BITMAP_WORDS = Setting("spark.halfstar.bitmapWords", 32)

# Stop the hub iterations once the full join would generate at most this many pairs per posting.
_PAIRS_PER_POSTING = 4
# Prevent wide bitmap comparisons from generating a method too large for the JVM to JIT-compile.
_CODEGEN_CONF = {"spark.sql.codegen.hugeMethodLimit": 8000}
_POSTING_COLUMNS = ("doc_id", "size", "place", "component_id")
_TILE_KEYS = ("token", "with_main", "row", "column")


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, n_words: int = N_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return all links between representatives, and the document-to-representative mapping.

    Links are (``a``, ``b``, ``jaccard``) with a < b, and the mapping is (``doc_id``,
    ``n_shingles``, ``representative``). The number of links is quadratic in the size of a
    near-duplicate group; `find_near_duplicate_groups` finds the groups without enumerating links.
    """
    join = _PrefixJoin(deduplicate_by_id(docs), threshold, n_words)
    join.verify(join.remaining_candidates(join.tally()[0]))
    return join.links(), join.members().drop("component_id")


def count_links(
    docs: DataFrame, threshold: float = THRESHOLD, n_words: int = N_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``representative`` and ``n_links`` for each document.

    ``n_links`` is the number of other documents it matches, including exact duplicates, and is 0
    for a text without words. Exact duplicates are counted without being paired, so the cost is the
    same as `find_similar_pairs`. Rows are deduplicated by `deduplicate_by_id`; other columns are
    ignored.
    """
    links, members = find_similar_pairs(docs, threshold, n_words)
    members = stage(members)
    group_sizes = stage(members.groupBy("representative").agg(F.count("*").alias("n")))
    directed_links = links.selectExpr(
        "stack(2, a, b, b, a) AS (representative, partner)"
    )
    neighbour_sizes = lookup(
        directed_links, group_sizes.toDF("partner", "n"), "partner", "inner"
    ).drop("partner")
    link_counts = neighbour_sizes.unionByName(group_sizes.withColumn("n", col("n") - 1))
    totals = stage(
        link_counts.groupBy("representative").agg(F.sum("n").alias("n_links"))
    )
    release(group_sizes)
    return lookup(members, totals, "representative", "inner").select(
        *members.columns, "n_links"
    )


def find_near_duplicate_groups(
    docs: DataFrame, threshold: float = THRESHOLD, n_words: int = N_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``representative`` for each document.

    ``component_id`` is the smallest document ID in the connected component. A text without words
    forms a singleton group. Rows are deduplicated by `deduplicate_by_id`; other columns are ignored.
    """
    return _compute_components(deduplicate_by_id(docs), threshold, n_words)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, n_words: int = N_WORDS
) -> DataFrame:
    """Keep the full row with the smallest ID in each group from `find_near_duplicate_groups`."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = stage(
        _compute_components(docs, threshold, n_words)
        .where("doc_id > component_id")
        .select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_components(docs: DataFrame, threshold: float, n_words: int) -> DataFrame:
    """Compute connected components, first comparing each set with one hub per prefix token.

    This merges near-duplicate groups in linear work, so the full join only has to pair sets that
    are not yet connected. New hubs are sampled while they substantially reduce the remaining pairs.
    """
    join = _PrefixJoin(docs, threshold, n_words)
    # The set with the lowest fraction of unshared shingles is likely the original of its group.
    priority = -col("n_shared") / col("size")
    prev_n_pairs = float("inf")
    for seed in count():
        join.verify(join.hub_candidates(priority))
        join.connect()
        token_stats, (n_postings, n_pairs) = join.tally()
        if n_pairs <= _PAIRS_PER_POSTING * n_postings or n_pairs > 0.75 * prev_n_pairs:
            break
        priority = xxhash64("doc_id", lit(seed))
        prev_n_pairs = n_pairs
        release(token_stats)
    if n_pairs:
        join.verify(join.remaining_candidates(token_stats))
        join.connect()
    return join.members()


class _PrefixJoin:
    """Prefix-filtered join state: distinct shingle sets, verified pairs and connected components."""

    def __init__(self, docs: DataFrame, threshold: float, n_words: int) -> None:
        if not 0 < threshold <= 1 or n_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and n_words positive."
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._width = BITMAP_WORDS.get(docs.sparkSession)
        shingle_sets = build_shingle_sets(
            select_id_and_text(docs), n_words, self._threshold, self._width
        )
        self._docs = stage(shingle_sets, bulky=True)
        self._sets = stage(self._distinct_sets(), bulky=True)
        self._prefix_tokens = self._sets.select(explode("prefix").alias("token"))
        self._verdicts: list[DataFrame] = []
        self._labels = create_literal_df(
            docs.sparkSession, [], "node BIGINT, component_id BIGINT"
        )

    def members(self) -> DataFrame:
        """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``representative``."""
        representatives = self._with_components(self._sets.select("digest", "doc_id"))
        representatives = representatives.selectExpr(
            "digest", "component_id", "doc_id AS representative"
        )
        docs = self._docs.selectExpr("doc_id", "size AS n_shingles", "digest")
        singletons = docs.where("digest IS NULL")
        singletons = singletons.selectExpr(
            "*", "doc_id AS component_id", "doc_id AS representative"
        )
        linkable = salted_join(
            docs.where("digest IS NOT NULL"), representatives, ["digest"]
        )
        return linkable.unionByName(singletons).drop("digest")

    def links(self) -> DataFrame:
        return reduce(DataFrame.union, self._verdicts).where(col("jaccard").isNotNull())

    def connect(self) -> None:
        """Recompute the connected components if the latest verification found new links."""
        if not self._verdicts[-1].where(col("jaccard").isNotNull()).isEmpty():
            release(self._labels)
            self._labels = connected_components(self.links())

    def tally(self) -> tuple[DataFrame, list]:
        """Return per-token statistics, and the total posting and pair counts over all tokens.

        The statistics are the posting counts, the number of cross-component pairs (``n_pairs``),
        and the component with the most internal pairs (``main``).
        """
        counts = F.count("*").alias("n_probing"), count_if("indexed").alias("n_indexed")
        component_counts = (
            self._postings().groupBy("token", "component_id").agg(*counts)
        )
        n_probing, n_indexed = (
            col(name).cast("decimal(14)") for name in ("n_probing", "n_indexed")
        )
        n_pairs = (
            F.sum(n_probing) * F.sum(n_indexed) - F.sum(n_probing * n_indexed)
        ).cast("double")
        main_component = F.max(
            struct(n_probing * n_indexed, "component_id", "n_probing", "n_indexed")
        )
        aggregates = (
            *sums("n_probing", "n_indexed"),
            n_pairs.alias("n_pairs"),
            main_component.alias("main"),
        )
        token_stats = component_counts.groupBy("token").agg(*aggregates)
        return stage_observed(token_stats, sums("n_probing", "n_pairs"), bulky=True)

    def hub_candidates(self, priority: Column) -> DataFrame:
        """Pair each posting with its token's hub, the posting with the lowest ``priority`` value."""
        hub = F.min(struct(priority, *_alias_as_other(*_POSTING_COLUMNS)))
        hubs = (
            self._postings()
            .groupBy("token")
            .agg(hub.alias("hub"), F.count("*").alias("n"))
        )
        hubs = stage(
            hubs.where("n > 1").select("token", "hub.*").drop("col1"), bulky=True
        )
        return self._postings_with(hubs).where("component_id <> other_component_id")

    def remaining_candidates(self, token_stats: DataFrame) -> DataFrame:
        """Pair each posting with its token's indexed postings of smaller sets in other components.

        This can generate many pairs, so the bitmap filter is applied before they are shuffled.
        """
        pairs = self.tiled_pairs(token_stats).where(
            "component_id <> other_component_id"
        )
        pairs = pairs.where(
            "other_size < size OR other_size = size AND other_doc_id < doc_id"
        )
        return pairs.where(self._suffices(bitmap_bound(self._width)))

    def tiled_pairs(self, token_stats: DataFrame) -> DataFrame:
        """Join each token's probing and indexed postings, except pairs within its main component.

        The pairs form two cross products: postings outside the main component with indexed postings
        inside it (``with_main``), and all postings with indexed postings outside it. Both are
        partitioned into square tiles.
        """
        spark = token_stats.sparkSession
        postings = self._postings_with(token_stats.where("n_pairs > 0"))
        postings = stage(
            postings.join(self._sets.select("doc_id", "bitmap"), "doc_id"), bulky=True
        )
        is_main = col("component_id") == col("main.component_id")
        with_main = col("with_main")
        axis_sizes = {
            "row": expr("n_probing - if(with_main, main.n_probing, 0)"),
            "column": expr("if(with_main, main.n_indexed, n_indexed - main.n_indexed)"),
        }
        tile_side = math.isqrt(TILE_PAIRS.get(spark))

        def partition_by_tile(
            df: DataFrame, hash_axis: str, replica_axis: str
        ) -> DataFrame:
            n_buckets, n_replicas = (
                ceil(axis_sizes[axis] / tile_side) for axis in (hash_axis, replica_axis)
            )
            df = df.where(n_replicas > 0).withColumn(
                hash_axis, pmod(xxhash64("doc_id"), n_buckets)
            )
            df = df.withColumn(replica_axis, explode(sequence(lit(0), n_replicas - 1)))
            df = df.select(*_TILE_KEYS, *_POSTING_COLUMNS, "n_shared", "bitmap")
            return df.repartition(get_shuffle_partitions(spark), *_TILE_KEYS)

        probing = postings.withColumn("with_main", explode(lit([False, True])))
        probing = partition_by_tile(
            probing.where(~(is_main & with_main)), "row", "column"
        )
        indexed = partition_by_tile(
            postings.where("indexed").withColumn("with_main", is_main), "column", "row"
        )
        indexed = indexed.select(
            *_TILE_KEYS, *_alias_as_other(*_POSTING_COLUMNS, "n_shared", "bitmap")
        )
        return probing.join(indexed.hint("merge"), list(_TILE_KEYS))

    def verify(self, candidates: DataFrame) -> None:
        """Filter the candidates and check the exact similarity of each pair not yet verified."""
        size = col("size")
        other_size = col("other_size")
        passes_length_filter = self._suffices(least(size, other_size))
        # Positional filter: a true match passes at its first common token, as no overlap precedes it.
        positional_bound = least(size - col("place"), other_size - col("other_place"))
        id_cols = ("doc_id", "other_doc_id")
        pairs = candidates.where(
            passes_length_filter & self._suffices(positional_bound)
        )
        pairs = pairs.select(
            least(*id_cols).alias("a"), greatest(*id_cols).alias("b")
        ).distinct()
        for verified_pairs in self._verdicts:
            pairs = pairs.join(verified_pairs, ["a", "b"], "left_anti")
        with shared_settings(pairs.sparkSession, _CODEGEN_CONF):
            pairs = stage(pairs, bulky=True)

        other_sets = self._sets.select(
            col("doc_id").alias("b"), *_alias_as_other("tokens")
        )
        joined = salted_join(self.plausible(pairs), other_sets, ["b"], like=pairs)
        joined = joined.withColumn(
            "overlap", F.size(array_intersect("tokens", "other_tokens"))
        )
        overlap = col("overlap")
        jaccard = when(self._suffices(overlap), overlap / (size + other_size - overlap))
        self._verdicts.append(
            stage(joined.select("a", "b", jaccard.alias("jaccard")), bulky=True)
        )
        release(pairs)

    def plausible(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that pass the bitmap and suffix filters, with the tokens of ``a``.

        Only a summary of ``b`` is joined to ``a``, so no tokens are shuffled for rejected pairs.
        """
        summary_cols = _alias_as_other("size", "n_shared", "bitmap", "pivots")
        summaries = self._sets.select(col("doc_id").alias("b"), *summary_cols)
        sets = self._sets.selectExpr(
            "doc_id AS a", "size", "n_shared", "bitmap", "tokens"
        )
        joined = salted_join(
            salted_join(pairs, summaries, ["b"]), sets, ["a"], like=pairs
        )
        bounds = bitmap_bound(self._width), suffix_bound(
            col("tokens"), col("other_pivots")
        )
        filtered = joined.where(self._suffices(bounds[0]) & self._suffices(bounds[1]))
        return filtered.select("a", "b", "size", "other_size", "tokens")

    def _suffices(self, overlap: Column) -> Column:
        """Check whether ``overlap`` meets the threshold for sets of ``size`` and ``other_size``."""
        p, q = self._threshold.as_integer_ratio()
        return (p + q) * overlap.cast("long") >= p * (col("size") + col("other_size"))

    def _distinct_sets(self) -> DataFrame:
        """Return the distinct sets that can match. The probing ``prefix`` omits unshared tokens."""
        p, q = self._threshold.as_integer_ratio()
        grouped = self._docs.where(col("digest").isNotNull()).groupBy("digest", "size")
        set_cols = (first(name).alias(name) for name in ("tokens", "bitmap"))
        prefix_length = expr(
            f"CAST(size(tokens) + 1 - ({p} * size + {q - 1}) DIV {q} AS INT)"
        )
        return grouped.agg(F.min("doc_id").alias("doc_id"), *set_cols).withColumns(
            {
                "n_shared": F.size("tokens"),
                "prefix": F.slice("tokens", 1, prefix_length),
                "pivots": suffix_pivots(col("tokens"), prefix_length),
            }
        )

    def _with_components(self, sets: DataFrame) -> DataFrame:
        labelled = sets.join(self._labels, col("doc_id") == col("node"), "left").drop(
            "node"
        )
        return labelled.withColumn("component_id", coalesce("component_id", "doc_id"))

    def _postings(self) -> DataFrame:
        """Return one row per set and probing token; ``indexed`` flags the shorter index prefix."""
        p, q = self._threshold.as_integer_ratio()
        sets = self._with_components(
            self._sets.select("doc_id", "size", "n_shared", "prefix")
        )
        position = col("size") - col("n_shared") + col("pos")
        return sets.select("*", posexplode("prefix").alias("pos", "token")).select(
            "token",
            "doc_id",
            "size",
            "n_shared",
            position.alias("place"),
            ((p + q) * (col("size") - position) >= 2 * p * col("size")).alias(
                "indexed"
            ),
            "component_id",
        )

    def _postings_with(self, token_lookup: DataFrame) -> DataFrame:
        return salted_join(
            self._postings(), token_lookup, ["token"], like=self._prefix_tokens
        )


def _alias_as_other(*names: str) -> list[Column]:
    return [col(name).alias(f"other_{name}") for name in names]
