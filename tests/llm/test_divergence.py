import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from halfstar.llm.divergence import (
    BAND_TERMS,
    PANEL_SOURCES,
    TERM_BLOCK_BYTES,
    term_weight,
    compute_term_weights,
)
from halfstar.llm.queries import source_divergence
from halfstar.llm.queries_sql import SOURCE_DIVERGENCE_SQL
from halfstar.session import settings
from tests.llm.brute_force import tokenize_lowercase
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_random_text,
    with_clashing_columns,
)
from tests.support import LARGE_SCALE_CONF, assert_matches_sql, sample_dir, tuples

CORPUS_SCHEMA = "text STRING, lang STRING, source STRING"
SMALL_TILE_CONF = {
    **LARGE_SCALE_CONF,
    PANEL_SOURCES.key: 3,
    BAND_TERMS.key: 16,
    TERM_BLOCK_BYTES.key: 900,
}


def make_mixed_rows():
    rng = random.Random(4)
    sources = ["hot"] * 5 + [*"abcdé", "😀", "￮", "", None]
    texts = [
        *EDGE_CASE_TEXTS * 9,
        *(make_random_text(i, 25, "abC") for i in range(200)),
    ]
    rows = [(text, rng.choice(["xx", "", None]), rng.choice(sources)) for text in texts]
    rows += [
        ("12 34", "xx", "no terms"),
        (None, "xx", "no text"),
        *[("so alone", "yy", "a")] * 3,
    ]
    return [*rows, ("rare", "zz", "a"), ("rarer", "zz", "b")]


def count_retained_terms(rows, min_docs):
    """Count terms by language and source, keeping those in at least `min_docs` documents of that language."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = tokenize_lowercase(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    vocabulary = {
        lang: [t for t, n in freqs.items() if n >= min_docs]
        for lang, freqs in doc_freqs.items()
    }
    return {
        lang: {
            source: {term: term_counts[term] for term in vocabulary[lang]}
            for source, term_counts in counts_by_source.items()
        }
        for lang, counts_by_source in counts.items()
    }


def brute_force_audit(rows, min_docs, smoothing, n_terms):
    def compute_weights(counts):
        total = sum(counts.values()) + smoothing * len(counts)
        return {
            term: 1 + 10**9 * (n + smoothing) // total for term, n in counts.items()
        }

    def compute_term_divergences(p, q):
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    def rank_descending(values):
        items = sorted(values, key=lambda item: (-values[item], item.encode()))
        return [(item, values[item], rank) for rank, item in enumerate(items, start=1)]

    audit_rows = []
    for lang, counts_by_source in count_retained_terms(rows, min_docs).items():
        q = compute_weights(sum(map(Counter, counts_by_source.values()), Counter()))
        for source, term_counts in counts_by_source.items():
            p, other_sources = compute_weights(term_counts), counts_by_source.keys() - {
                source
            }
            pair_scores = {
                other: sum(
                    compute_term_divergences(
                        p, compute_weights(counts_by_source[other])
                    ).values()
                )
                for other in other_sources
            }
            term_scores = {
                t: value
                for t, value in compute_term_divergences(p, q).items()
                if term_counts[t] and p[t] > q[t]
            }
            audit_rows += [
                (lang, source, "pair", *row) for row in rank_descending(pair_scores)
            ]
            audit_rows += [
                (lang, source, "term", *row)
                for row in rank_descending(term_scores)[:n_terms]
            ]
    return sorted(audit_rows)


@pytest.mark.parametrize("sizes", [{}, SMALL_TILE_CONF])
def test_audit_and_joint_tables_match_brute_force(spark, sizes):
    rows = make_mixed_rows()
    docs = with_clashing_columns(create_documents_df(spark, rows, CORPUS_SCHEMA))
    with settings(spark, sizes):
        weights = compute_term_weights(docs, min_docs=3, smoothing=1)
        audit = tuples(weights.audit(4))
        joint_tables = tuples(weights.joint_tables())

    assert audit == brute_force_audit(rows, 3, 1, 4)
    assert ("zz", "a", "pair", "b", 0, 1) in audit
    expected_cells = Counter(
        (lang, a, b, counts_by_source[a][term], counts_by_source[b][term])
        for lang, counts_by_source in count_retained_terms(rows, 3).items()
        for a, b in permutations(counts_by_source, 2)
        for term in counts_by_source[a]
    )
    assert joint_tables == sorted((*cell, n) for cell, n in expected_cells.items())


def test_audit_handles_more_distinct_counts_than_fit_in_one_matrix_product(spark):
    rng = random.Random(5)
    words = make_random_text("words", 1500).split()
    texts = [
        "".join(f"{word} " * rng.randrange(900) for word in words) for _ in range(3)
    ]
    rows = [(text, "xx", source) for text, source in zip(texts, "abc")]
    audit_df = compute_term_weights(
        create_documents_df(spark, rows, CORPUS_SCHEMA), min_docs=3
    ).audit()
    assert tuples(audit_df) == brute_force_audit(rows, 3, 2, 10)


def test_weights_are_exact_around_int64_overflow_boundary(spark):
    limit, total = 2**63 // 10**9, 3 * 10**13 + 1
    counts = [0, *range(limit - 4, limit + 2), total]
    rows = [(count, total, 7) for count in counts]
    rows = create_documents_df(spark, rows, "n BIGINT, total BIGINT, vocabulary BIGINT")
    actual = tuples(rows.select("n", term_weight("n", "total", 2)))
    assert actual == sorted((n, 1 + 10**9 * (n + 2) // (total + 14)) for n in counts)


def test_document_frequency_is_aggregated_across_blocks_and_sources(spark):
    rows = [
        ("kept " + "lost " * 5 * (i > 0), "xx", f"source {i % 5}") for i in range(10)
    ]
    with settings(spark, {TERM_BLOCK_BYTES.key: 1}):
        weights_df = compute_term_weights(
            create_documents_df(spark, [*rows, ("lost", "yy", "a")], CORPUS_SCHEMA)
        ).rows
    nonzero_df = weights_df.where("count > 0").select(
        "term", "count", "vocabulary", "n_sources"
    )
    assert tuples(nonzero_df) == [("kept", 2, 1, 5)] * 5


def test_accepts_empty_corpus_and_rejects_zero_smoothing(spark):
    assert (
        compute_term_weights(create_documents_df(spark, [], CORPUS_SCHEMA))
        .audit()
        .collect()
        == []
    )
    with pytest.raises(ValueError, match="positive"):
        compute_term_weights(create_documents_df(spark, [], CORPUS_SCHEMA), smoothing=0)


def test_report_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert_matches_sql(
        source_divergence(spark, data_dir), SOURCE_DIVERGENCE_SQL, data_dir
    )
