import base64
import math
import random
import re
import tracemalloc
from collections import Counter
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import ngrams as counting
from halfstar.llm.language import fit_language_model
from halfstar.llm.queries import document_languages
from halfstar.session import BROADCAST_BYTES, settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_clashing_columns,
    collect_by_id,
    create_documents_df,
    make_random_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import sample_dir, tuples

LABELLED_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
# Two synthetic languages with overlapping alphabets.
ALPHABETS = {"xx": "abcdé", "yy": "cdéfg"}
TRAINING_ROWS = [
    (i, make_random_text(i, 30, ALPHABETS[lang]), lang)
    for i, lang in enumerate(["xx", "yy", "yy"] * 5)
]


def ngrams(text, max_n):
    letters = "".join(word + " " for word in re.findall(r"[^\W\d_]+", text.lower()))
    return [
        letters[i : i + n]
        for n in range(1, max_n + 1)
        for i in range(len(letters) - n + 1)
    ]


def test_posteriors_match_naive_bayes_without_hashing(spark):
    n_buckets = 1 << 20
    texts = ["cd", "C-D é!", "dé dé c", "a f", "z"]
    model = fit_language_model(
        create_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA),
        2,
        n_buckets,
        smoothing=1,
    )
    actual = collect_by_id(
        model.identify(create_documents_df(spark, enumerate(texts))).drop("fit")
    )

    for doc_id, text in enumerate(texts):
        joint = {}
        for lang in ALPHABETS:
            lang_texts = [row[1] for row in TRAINING_ROWS if row[2] == lang]
            counts = Counter(
                gram for example in lang_texts for gram in ngrams(example, 2)
            )
            likelihoods = (
                (counts[g] + 1) / (counts.total() + n_buckets) for g in ngrams(text, 2)
            )
            joint[lang] = len(lang_texts) * math.prod(likelihoods)
        best_lang = max(joint, key=joint.get)
        assert actual[doc_id] == (
            best_lang,
            pytest.approx(joint[best_lang] / sum(joint.values()), 1e-4),
        )


def test_training_and_scoring_handle_edge_case_rows(spark):
    invalid_rows = [(None, None, "zz"), (1, "123", "zz"), (2, "abc", None)]
    model = fit_language_model(
        with_clashing_columns(
            create_documents_df(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA)
        )
    )
    mixed_text = f"{make_random_text(0, 20_000, ALPHABETS['yy'])} {make_random_text(1, 100_000, ALPHABETS['xx'])}"
    texts = [*EDGE_CASE_TEXTS, "😀 ²½ 42", mixed_text]
    actual = collect_by_id(
        model.identify(
            with_clashing_columns(create_documents_df(spark, enumerate(texts)))
        )
    )

    assert model.languages == ("xx", "yy") and actual[len(texts) - 1][:2] == ("xx", 1.0)
    for doc_id, (lang, score, fit) in actual.items():
        if any(map(str.isalpha, texts[doc_id] or "")):
            assert lang in model.languages and 0.5 <= score <= 1
        else:
            assert (lang, score, fit) == ("und", 0.0, None)


def test_filter_keeps_requested_languages_and_preserves_columns(spark):
    model = fit_language_model(
        create_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA)
    )
    rows = [(None, "abba"), (1, "abba"), (1, "abba"), (2, "fggf"), (3, "42"), (4, None)]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    assert tuples(model.keep(docs).select("doc_id")) == [(1,), (1,), (2,), (None,)]
    assert tuples(model.keep(docs, ["yy"]).select("doc_id")) == [(2,)]
    assert_keeps_clashing_columns(model.keep(docs), docs)


def test_handles_ties_and_empty_input(spark, either_route):
    tied_docs = create_documents_df(
        spark, [(1, "same", "b"), (2, "same", "a"), (3, "42", "c")], LABELLED_SCHEMA
    )
    model = fit_language_model(tied_docs)
    empty_docs = tied_docs.limit(0)
    assert collect_by_id(model.identify(tied_docs).drop("fit")) == {
        1: ("a", 0.5),
        2: ("a", 0.5),
        3: ("und", 0),
    }
    assert {
        *collect_by_id(fit_language_model(empty_docs).identify(tied_docs)).values()
    } == {("und", 0, None)}
    assert model.identify(empty_docs).collect() == []


def test_scores_for_300_languages_are_independent_of_block_size(spark):
    alphabets = {
        f"l{i}": [chr(0x4E00 + i + offset) for offset in range(3)] for i in range(300)
    }
    rows = [
        (i, make_random_text(i, 20, letters), lang)
        for i, (lang, letters) in enumerate(alphabets.items())
    ]
    model = fit_language_model(create_documents_df(spark, rows, LABELLED_SCHEMA))
    texts = [make_random_text("new", 20, letters) for letters in alphabets.values()]
    docs = create_documents_df(
        spark, enumerate([*texts, *(letters[0] for letters in alphabets.values())])
    )

    actual = tuples(model.identify(docs))
    assert [row[1] for row in actual[:300]] == list(alphabets)
    with settings(spark, {BROADCAST_BYTES.key: 1 << 30}):
        assert actual == [pytest.approx(row) for row in tuples(model.identify(docs))]


@pytest.mark.parametrize("chunk_bytes", [1, 2, 3, 7, 64])
def test_chunked_ngram_counts_match_unchunked(monkeypatch, chunk_bytes):
    monkeypatch.setattr(counting, "CHUNK_BYTES", chunk_bytes)
    for text in (*EDGE_CASE_TEXTS, " ".join(EDGE_CASE_TEXTS[1:])):
        chunked, unchunked = (
            pa.array(texts, pa.string()) for texts in ([text], [text, None])
        )
        chunked, unchunked = (
            counting.sparse_counts(texts, 4, 999)[:2] for texts in (chunked, unchunked)
        )
        assert np.array_equal(chunked, unchunked)


def test_ngram_counting_uses_bounded_memory_on_20_mb_text():
    text = pa.array([make_random_text(0, 20_000, "abcdé") * 150])
    tracemalloc.start()
    _, counts, _ = counting.sparse_counts(text, 4, 1 << 16)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (
        text.nbytes > 20e6 > peak_bytes
        and counts.sum() == 4 * (len(text[0].as_py()) + 1) - 6
    )


@pytest.mark.parametrize("labels", [[None], ["en"], ["de", "en", "es", "fr"]])
def test_filter_keeps_sample_and_drops_noise_and_unknown_scripts_even_if_labelled(
    spark, labels
):
    rng = random.Random(1)
    sample = read_sample_table("documents").select(["doc_id", "text", "lang"])
    scripts = [
        [*map(chr, code_points)]
        for code_points in (range(0x430, 0x450), range(0x4E00, 0x5A00))
    ]
    noise = [
        make_random_text(i, 10 + 4 * i, letters)
        for letters in scripts
        for i in range(50)
    ]
    noise += [base64.b64encode(rng.randbytes(60 + 20 * i)).decode() for i in range(50)]
    rows = [*zip(*sample.to_pydict().values()), *zip(repeat(-1), noise, cycle(labels))]
    docs = create_documents_df(spark, rows, LABELLED_SCHEMA)
    retained_ids = {row.doc_id for row in fit_language_model(docs).keep(docs).collect()}
    assert retained_ids == {
        i for i, text, _ in rows if i >= 0 and any(map(str.isalpha, text))
    }


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    docs = read_sample_table("documents").to_pandas()
    predictions = docs.merge(document_languages(spark, sample_dir("sf0.01")).toPandas())
    held_out = predictions[predictions.held_out & (predictions.lang_pred != "und")]
    assert (
        len(predictions) == len(docs)
        and (held_out.lang == held_out.lang_pred).mean() > 0.98
    )

    docs.loc[predictions.held_out, "lang"] = "leaked"
    docs.to_parquet(tmp_path / "documents.parquet")
    rerun = docs.merge(document_languages(spark, str(tmp_path)).toPandas())
    assert rerun.lang_pred.equals(predictions.lang_pred) and rerun.score.equals(
        predictions.score
    )
