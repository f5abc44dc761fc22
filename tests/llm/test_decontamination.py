import hashlib
import random

import numpy as np
import pytest

from halfstar.llm import decontamination
from halfstar.llm.decontamination import (
    ITEMS_PER_PART,
    SHARD_BYTES,
    compute_benchmark_overlap,
    decontaminate,
)
from halfstar.llm.queries import benchmark_contamination
from halfstar.llm.sieve import BLOOM_FILTER_BYTES, build_bloom_filter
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
from tests.support import LARGE_SCALE_CONF, sample_dir, tuples

ITEMS_SCHEMA = "item_id BIGINT, text STRING"
SMALL_PARTITION_CONF = {**LARGE_SCALE_CONF, ITEMS_PER_PART.key: 2, SHARD_BYTES.key: 400}


def run_benchmark_overlap(spark, corpus, items, **parameters):
    docs = create_documents_df(spark, corpus.items())
    benchmark = create_documents_df(spark, items, ITEMS_SCHEMA)
    return compute_benchmark_overlap(docs, benchmark, **parameters)


@pytest.mark.parametrize("sizes", [{}, SMALL_PARTITION_CONF])
def test_hits_and_longest_matches_equal_brute_force(spark, sizes):
    chance = random.Random(3)

    def text(n_words):
        return " ".join(chance.choices(["ab", "AB,", "c-é", "d"], k=n_words))

    items = {i: text(chance.randrange(4, 30)) for i in range(15)}
    corpus = {i: f"{text(i)} unlisted {text(20)}" for i in range(60)}
    items |= {i: f"d d d ab d d d ab {text(i % 4)}" for i in range(15, 24)}
    corpus[60] = "d d d ab " * 9
    with settings(spark, sizes):
        found = collect_by_id(
            run_benchmark_overlap(spark, corpus, items.items(), window=7)
        )

    summary = {i: (*row[:3], row[4]) for i, row in found.items()}
    assert summary == brute_force.compute_overlap(corpus, items.items(), 7)
    for doc_id, (_, _, item_ids, matches, _) in found.items():
        assert [match.item_id for match in matches] == item_ids
        for item_id, length, doc_start, item_start in matches:
            doc, item = map(
                brute_force.match_words, (corpus[doc_id], items[int(item_id)])
            )
            assert length == brute_force.longest_common_run(doc, item)
            in_doc, in_item = (
                brute_force.word_ngrams(words, length) for words in (doc, item)
            )
            first = next(run for run in in_item if run in in_doc)
            assert (doc_start, item_start) == (
                in_doc.index(first),
                in_item.index(first),
            )


@pytest.fixture
def n_rows(monkeypatch):
    """The name of each step that runs in Python, and the number of rows that it gets."""
    map_batches = decontamination.map_batches
    counts = []

    def counting(rows, function, *arguments, **options):
        counts.append((function.__name__, rows.count()))
        return map_batches(rows, function, *arguments, **options)

    monkeypatch.setattr(decontamination, "map_batches", counting)
    return counts


def test_items_of_every_width_are_found_and_their_mere_beginnings_are_not_searched(
    spark, n_rows
):
    items = {
        width: " ".join(f"w{width}x{i}" for i in range(width)) for width in range(1, 14)
    }
    corpus = {
        -width: text.rpartition(" ")[0] + " other" for width, text in items.items()
    }
    corpus |= {
        width: f"{make_random_text(width, width % 3)} {text}"
        for width, text in items.items()
    }
    found = collect_by_id(
        run_benchmark_overlap(spark, corpus, items.items()).drop("matches")
    )
    assert found == brute_force.compute_overlap(corpus, items.items(), 13)
    assert dict(n_rows)["_search_shards"] == 2 * len(items)


def test_a_large_benchmark_takes_one_pass_and_shards_get_only_their_own_items(
    spark, n_rows
):
    items = {i: make_random_text(("item", i), 50) for i in range(20_000)}
    corpus = {
        i: make_random_text(i, 200) + f" {items[i]}" * (i % 10 == 0) for i in range(500)
    }
    with settings(spark, {SHARD_BYTES.key: 5000}):
        found = collect_by_id(
            run_benchmark_overlap(spark, corpus, items.items()).drop("matches")
        )
    assert found == brute_force.compute_overlap(corpus, items.items())
    assert n_rows[:2] == [("_hash_windows", 20_000), ("_screen", 500)]
    assert len(n_rows) == 3 and 50 + 50 <= n_rows[2][1] < 110


def test_a_sieve_lets_all_its_keys_through_even_when_it_is_overfull(spark):
    listed, others = np.random.default_rng(1).integers(
        1 << 64, size=(2, 100_000), dtype=np.uint64
    )
    keys = create_documents_df(
        spark, zip(listed.view(np.int64).tolist()), "hash BIGINT"
    )
    with settings(spark, {BLOOM_FILTER_BYTES.key: 1 << 16}):
        overfull = build_bloom_filter(keys, len(listed))
    roomy = build_bloom_filter(keys, len(listed))
    assert len(overfull.passing(listed)) == len(roomy.passing(listed)) == len(listed)
    assert overfull.segments.nbytes == 1 << 16 and len(roomy.passing(others)) < 5


def test_odd_items_and_texts(spark):
    question = make_random_text("question", 20).split()
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (None, "nameless"),
        (100, " ".join(question)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "the nameless",
        " ".join(question[:12]),
        " ".join(question[12:]),
    ]
    corpus = dict(enumerate([*texts, "; ".join(question[3:16]).upper()]))
    found = collect_by_id(run_benchmark_overlap(spark, corpus, items).drop("matches"))
    assert found == brute_force.compute_overlap(corpus, items)


def test_very_long_texts_and_items(spark):
    item = make_random_text("item", 30_000)
    corpus = {1: f"{make_random_text('doc', 200_000)} {item}", 2: "spam " * 100_000}
    found = collect_by_id(
        run_benchmark_overlap(spark, corpus, [(1, item), (2, "spam " * 20_000)])
    )
    assert found[1] == (230_000, 30_000, ["1"], [("1", 30_000, 200_000, 0)], True)
    assert found[2][:3] == (100_000, 100_000, ["2"]) and found[2][3][0].length == 20_000


def test_documents_go_from_a_twentieth_on_and_keep_their_columns(spark):
    item = make_random_text("item", 13)
    rows = [
        (1, f"{make_random_text(1, 247)} {item}"),
        (2, f"{make_random_text(2, 248)} {item}"),
        (3, None),
        (None, "x"),
    ]
    docs = with_clashing_columns(create_documents_df(spark, rows * 2))
    kept = decontaminate(
        docs,
        with_clashing_columns(create_documents_df(spark, [(1, item)], ITEMS_SCHEMA)),
    )
    assert tuples(kept.select("doc_id")) == [(2,), (3,)]
    assert_keeps_clashing_columns(kept, docs)


def test_empty_tables(spark):
    assert collect_by_id(run_benchmark_overlap(spark, {1: "two words"}, [])) == {
        1: (2, 0, [], [], False)
    }
    assert collect_by_id(run_benchmark_overlap(spark, {}, [(1, "two words")])) == {}


def test_the_report_equals_brute_force_on_the_sample(spark):
    overlap = brute_force.compute_overlap(
        read_sample_texts(), read_sample_texts("benchmark").items()
    )
    expected = {
        doc_id: (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bad,
        )
        for doc_id, (n_words, n_hit, ids, bad) in overlap.items()
    }
    found = benchmark_contamination(spark, sample_dir("sf0.01")).drop("longest_match")
    assert collect_by_id(found) == expected
    assert any(row[-1] for row in expected.values())
