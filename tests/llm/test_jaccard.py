import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, size

from halfstar.llm import jaccard
from halfstar.llm.blocks import BLOCK_BYTES
from halfstar.llm.jaccard import (
    count_links,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from halfstar.llm.overlap_bounds import (
    bitmap_bound,
    parity_bitmap,
    suffix_bound,
    suffix_pivots,
)
from halfstar.llm.queries import near_duplicates
from halfstar.session import settings
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_clashing_columns,
    collect_by_id,
    create_documents_df,
    make_random_text,
    read_sample_texts,
    with_clashing_columns,
)
from tests.support import LARGE_SCALE_CONF, largest_partition_share, sample_dir, tuples


def make_near_duplicate_corpus():
    """Build a corpus by making small edits to earlier texts, so many pairs lie near any threshold."""
    rng = random.Random(2)
    texts = [
        make_random_text(seed, n).split() for seed, n in enumerate([6, 12, 40, 40, 90])
    ]
    for i in range(220):
        words = list(rng.choice(texts))
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(3)] = make_random_text(
            i % 40, rng.randrange(3)
        ).split()
        texts.append(words)
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(texts)), texts))


def collect_duplicate_groups(docs, *args):
    return collect_by_id(find_near_duplicate_groups(docs, *args).drop("representative"))


def compute_bounds(spark, pairs):
    rows = [
        (
            sorted(x),
            sorted(y),
            *(parity_bitmap(np.array([*s]), 2).tolist() for s in (x, y)),
        )
        for x, y in pairs
    ]
    schema = ", ".join(
        f"{name} ARRAY<BIGINT>" for name in ("x", "y", "bitmap", "other_bitmap")
    )
    size_columns = {"n_shared": size("x"), "other_n_shared": size("y")}
    pivots = suffix_pivots(col("y"), expr("CAST(size(y) / 4 AS INT) + 1"))
    pairs_df = create_documents_df(spark, rows, schema).withColumns(size_columns)
    return pairs_df.select(bitmap_bound(2), suffix_bound(col("x"), pivots)).collect()


def test_bitmap_and_suffix_bounds_never_underestimate_overlap(spark):
    rng = random.Random(1)
    universes = [range(-n, n) for n in (1, 3, 13, 200) * 500]
    pairs = [
        [set(rng.sample(u, rng.randint(1, len(u)))) for _ in "xy"] for u in universes
    ]
    for (x, y), bounds in zip(pairs, compute_bounds(spark, pairs), strict=True):
        assert min(bounds) >= len(x & y)


def test_overlap_bounds_are_low_for_disjoint_sets(spark):
    assert max(*compute_bounds(spark, [(range(60), range(60, 120))])) <= 16


def test_templated_texts_are_tiled_and_most_candidates_are_pruned(spark, monkeypatch):
    rng = random.Random(6)
    paragraphs = [make_random_text(i, 30) for i in range(20)]
    corpus = {i: "\n".join(rng.sample(paragraphs, 8)) for i in range(500)}
    corpus |= {-i: f"{corpus[i]} with an edit" for i in range(1, 21)}
    tile_sizes = Counter()
    input_counts = []
    filtered_counts = []
    tiled_pairs = jaccard._PrefixJoin.tiled_pairs
    plausible = jaccard._PrefixJoin.plausible

    def spy_tiled_pairs(join, counts):
        pairs = tiled_pairs(join, counts)
        tile_sizes.update(
            {
                row[:-1]: row[-1]
                for row in pairs.groupBy(*jaccard._TILE_KEYS).count().collect()
            }
        )
        return pairs

    def spy_plausible(join, pairs):
        input_counts.append(pairs.count())
        filtered_counts.append((filtered_pairs := plausible(join, pairs)).count())
        return filtered_pairs

    monkeypatch.setattr(jaccard._PrefixJoin, "tiled_pairs", spy_tiled_pairs)
    monkeypatch.setattr(jaccard._PrefixJoin, "plausible", spy_plausible)
    with settings(spark, {jaccard.TILE_PAIRS.key: 1024}):
        assert collect_duplicate_groups(
            create_documents_df(spark, corpus.items())
        ) == brute_force.groups(corpus)
    assert tile_sizes.total() > 500_000 and max(tile_sizes.values()) < 3 * 1024
    assert 0 < sum(filtered_counts) < sum(input_counts) / 20


def test_groups_match_brute_force(spark):
    corpus = make_near_duplicate_corpus()
    assert collect_duplicate_groups(
        create_documents_df(spark, corpus.items())
    ) == brute_force.groups(corpus)


def test_groups_match_brute_force_with_custom_parameters_and_large_scale_conf(spark):
    corpus = make_near_duplicate_corpus()
    with settings(
        spark, {**LARGE_SCALE_CONF, BLOCK_BYTES.key: 2000, jaccard.TILE_PAIRS.key: 9}
    ):
        actual = collect_duplicate_groups(
            create_documents_df(spark, corpus.items()), 0.9, 2
        )
    assert actual == brute_force.groups(corpus, 90, 2)


def test_similar_pairs_contain_each_link_between_distinct_sets_once(spark):
    corpus = make_near_duplicate_corpus()
    sets = brute_force.shingle_sets(corpus)
    canonical_ids = {
        i: min(j for j in sets if sets[j] == shingles) if shingles else i
        for i, shingles in sets.items()
    }
    with settings(spark, {jaccard.TILE_PAIRS.key: 16, jaccard.BITMAP_WORDS.key: 1}):
        links, members = find_similar_pairs(create_documents_df(spark, corpus.items()))

    expected = brute_force.links({i: sets[i] for i in canonical_ids.values()})
    assert tuples(links) == sorted((*pair, value) for pair, value in expected.items())
    assert collect_by_id(members) == {i: (len(sets[i]), canonical_ids[i]) for i in sets}


def test_link_counts_match_brute_force_when_a_third_of_rows_are_duplicates(
    spark, either_route
):
    corpus = make_near_duplicate_corpus()
    corpus |= dict.fromkeys(range(len(corpus) // 2), make_random_text(4, 90))
    rows = [*corpus.items(), (0, corpus[0]), (None, corpus[0])]
    actual = count_links(with_clashing_columns(create_documents_df(spark, rows)))

    links = brute_force.links(brute_force.shingle_sets(corpus))
    degrees = Counter(doc_id for link in links for doc_id in link)
    assert collect_by_id(actual.select("doc_id", "n_links")) == {
        i: (degrees[i],) for i in corpus
    }


def test_near_duplicates_are_grouped_without_all_pairs_comparison(spark, monkeypatch):
    base = make_random_text("base", 100)
    # Documents -1 and -2 contain the base text and no unique content, so they are the group's first hub.
    corpus = {i: f"{base} edit{i}" for i in range(600)}
    corpus[-1] = corpus[-2] = f"{base} {make_random_text('tail', 50)}"
    corpus |= {
        i: f"{make_random_text('tail', 50)} {make_random_text(i, 200)}"
        for i in range(600, 1500)
    }
    verify = jaccard._PrefixJoin.verify
    candidate_counts = []

    def spy_verify(join, candidates):
        candidate_counts.append(candidates.count())
        verify(join, candidates)

    monkeypatch.setattr(jaccard._PrefixJoin, "verify", spy_verify)
    actual = collect_duplicate_groups(create_documents_df(spark, corpus.items()))
    assert {actual[i][1] for i in range(600)} == {0} and actual[-1][1] == -2
    assert sum(candidate_counts) < 100 * 600


def test_large_duplicate_groups_do_not_cause_partition_skew(spark, monkeypatch):
    base = make_random_text("base", 40)
    corpus = {i: f"{base} edit{i}" for i in range(600)} | dict.fromkeys(
        range(600, 1200), base
    )
    salted_join = jaccard.salted_join
    partition_shares = []

    def spy_salted_join(*args, **kwargs):
        joined = salted_join(*args, **kwargs)
        if "tokens" in joined.columns and not joined.isEmpty():
            partition_shares.append(largest_partition_share(joined))
        return joined

    monkeypatch.setattr(jaccard, "salted_join", spy_salted_join)
    with settings(spark, LARGE_SCALE_CONF):
        groups = find_near_duplicate_groups(create_documents_df(spark, corpus.items()))
        partition_shares.append(largest_partition_share(groups))
        assert collect_by_id(groups.select("doc_id", "component_id")) == dict.fromkeys(
            corpus, (0,)
        )
    assert len(partition_shares) > 1 and max(partition_shares) < 0.25, partition_shares


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    long_text = make_random_text("long", 150_000)
    corpus = {
        1: "a b c d e f g",
        2: "A b c d e f g h",
        3: "a b c d e f",
        4: "a b c d",
        5: "a b c",
    }
    corpus |= {
        6: long_text,
        7: "new start " + long_text,
        8: f"{long_text[:500_000]} {make_random_text('end', 70_000)}",
    }
    actual = collect_duplicate_groups(create_documents_df(spark, corpus.items()))
    assert actual == brute_force.groups(corpus)
    assert [actual[i][1] for i in corpus] == [1, 1, 3, 4, 5, 6, 6, 8]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_random_text("text", 60)
    rows = [
        (None, text),
        (2, text),
        (2, text),
        (3, text + " more"),
        (4, None),
        (5, None),
        (6, ""),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert tuples(deduplicated.select("doc_id")) == [(2,), (4,), (5,), (6,)]
    assert_keeps_clashing_columns(deduplicated, docs)


def test_empty_input_has_no_groups_and_invalid_threshold_raises(spark):
    assert collect_duplicate_groups(create_documents_df(spark, [])) == {}
    assert count_links(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="threshold"):
        find_near_duplicate_groups(create_documents_df(spark, []), threshold=0)


def test_near_duplicates_query_matches_brute_force_on_sample(spark):
    actual = near_duplicates(spark, sample_dir("sf0.01")).drop("representative")
    assert collect_by_id(actual) == brute_force.groups(read_sample_texts())
