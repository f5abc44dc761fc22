import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from halfstar.llm.measures import MEASURES, Measures
from halfstar.llm.quality_model import (
    extract_features,
    fit_and_classify,
    fit_quality_model,
)
from halfstar.llm.quality_rules import RuleCascade, RuleEstimate, Rule, plan_cascade
from halfstar.llm.queries import quality_scores, quality_verdicts
from halfstar.llm.queries_sql import QUALITY_VERDICTS_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_clashing_columns,
    collect_by_id,
    create_documents_df,
    make_random_text,
    read_sample_table,
    with_clashing_columns,
)
from tests.support import (
    assert_same_table,
    get_physical_plan,
    run_sql,
    sample_dir,
    tuples,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"
CLEAN_TEXT = make_random_text("clean", 80)
# Synthetic low-quality texts, each violating one rule.
LOW_QUALITY_TEXTS = {
    "too_short": make_random_text(0, 49),
    "repeated_phrases": f"{make_random_text(0, 30)} " * 2,
    "repeated_lines": CLEAN_TEXT + "".join(f"\nmenu\nitem{i}" for i in range(6)),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "capitals": CLEAN_TEXT.upper(),
    "few_letters": " ".join(map(str, range(1000, 1060))),
    "short_words": " ".join(a + b for a in "abcdefgh" for b in "abcdefgh"),
    "long_words": CLEAN_TEXT.replace(" ", "abcdefghij "),
}


@given(
    st.lists(st.none() | st.text("aAé#1 \n\r\x00", max_size=40), min_size=1, max_size=5)
)
def test_measures_match_reference_implementation(texts):
    measures = Measures(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.strip(" \r")]
        trigrams = [*zip(words, words[1:], words[2:])]
        repeat_starts = [
            pos
            for pos, trigram in enumerate(trigrams)
            if Counter(trigrams)[trigram] > 1
        ]
        expected = {
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": (text or "").count("#"),
            "n_letter_words": sum(any(map(str.isalpha, word)) for word in words),
            "n_distinct_words": len(set(words)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(
                {pos + offset for pos in repeat_starts for offset in range(3)}
            ),
        }
        assert {
            name: measures[name][i] for name in MEASURES
        }.items() >= expected.items()


def test_each_rule_rejects_violating_text_regardless_of_order(spark):
    docs = create_documents_df(
        spark,
        enumerate([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT, make_random_text(0, 50)]),
    )
    expected = dict(
        enumerate(
            [*((name, False) for name in LOW_QUALITY_TEXTS), (None, True), (None, True)]
        )
    )
    cascade = plan_cascade(docs)
    assert collect_by_id(cascade.judge(docs)) == expected
    assert collect_by_id(RuleCascade(cascade.steps[::-1]).judge(docs)) == expected


def test_rules_are_ordered_by_rejections_per_cost(spark):
    def slow_predicate(measures):
        sum(range(3_000_000))
        return measures["n_words"] < 90

    rules = [
        Rule("never", lambda m: m["n_words"] < 0),
        Rule("slow", slow_predicate),
        Rule("rare", lambda m: m["n_words"] < 10),
        Rule("frequent", lambda m: m["n_words"] < 80),
    ]
    steps = plan_cascade(
        create_documents_df(spark, [(n, make_random_text(n, n)) for n in range(100)]),
        rules,
    ).steps
    actual = [(step.rule.name, step.selectivity) for step in steps]
    assert actual == [("frequent", 0.8), ("rare", 0.1), ("slow", 0.9), ("never", 0)]


def test_measure_cost_is_attributed_only_to_first_rule_using_it(spark):
    rules = [
        Rule("other_measure", lambda m: m["n_words"] < 2_030),
        Rule("same_measure", lambda m: m["n_distinct_words"] < 0),
        Rule("dear", lambda m: m["n_distinct_words"] + m["n_repeat_words"] > 0),
        Rule(
            "dear_and_rare",
            lambda m: (m["n_repeat_words"] >= 0) & (np.arange(len(m)) % 20 == 0),
        ),
    ]
    docs = create_documents_df(
        spark, [(n, make_random_text(n, 2_000 + n)) for n in range(60)]
    ).coalesce(1)

    def estimate_costs(*rule_indices, report=()):
        steps = plan_cascade(
            docs, [rules[i] for i in rule_indices], report=report
        ).steps
        return {step.rule.name: step.cost for step in steps}

    assert 10 * estimate_costs(1, 2)["same_measure"] < estimate_costs(1)["same_measure"]
    assert list(estimate_costs(3, 0)) == ["other_measure", "dear_and_rare"]
    assert list(estimate_costs(0, 3, report=["n_repeat_words"])) == [
        "dear_and_rare",
        "other_measure",
    ]


def test_cascade_short_circuits_rejected_rows(spark):
    def strict_predicate(measures):
        if measures["n_words"].min() < 5:
            raise ValueError("a rejected text came through")
        return measures["n_words"] > 8

    rules = [Rule("short", lambda m: m["n_words"] < 5), Rule("picky", strict_predicate)]
    docs = create_documents_df(
        spark, [(n, make_random_text(n, n)) for n in range(10)]
    ).coalesce(1)
    filtered_docs = RuleCascade(tuple(map(RuleEstimate, rules))).keep(docs)
    assert tuples(filtered_docs.select("doc_id")) == [(5,), (6,), (7,), (8,)]


def test_cascade_evaluates_null_and_duplicate_rows_independently(spark):
    rows = [(None, CLEAN_TEXT), (1, CLEAN_TEXT), (1, CLEAN_TEXT), (2, None)]
    docs = with_clashing_columns(create_documents_df(spark, rows))
    cascade = plan_cascade(docs.limit(0))
    assert tuples(cascade.keep(docs).select("doc_id")) == [(1,), (1,), (None,)]
    assert (2, 0, "too_short", False) in tuples(cascade.judge(docs, ["n_words"]))
    assert cascade.judge(docs.limit(0)).collect() == []
    assert_keeps_clashing_columns(cascade.keep(docs), docs)


def test_quality_verdicts_match_reference_sql(spark, tmp_path):
    texts = [
        *read_sample_table("documents")["text"].to_pylist(),
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
    ]
    texts.append(f"{make_random_text('long', 150_000)} {make_random_text('long', 30)}")
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    expected = run_sql(QUALITY_VERDICTS_SQL, tmp_path, documents=table)
    assert_same_table(quality_verdicts(spark, str(tmp_path)).toArrow(), expected)


def make_overlapping_classes():
    """Return labelled texts from two overlapping classes, so that scores cover a wide range."""
    return [
        (i, make_random_text(i, 20 + i % 17 + 6 * (i % 3 > 0)), int(i % 3 > 0))
        for i in range(90)
    ]


def test_scores_match_reference_discriminant_analysis(spark):
    rows = make_overlapping_classes()
    docs = create_documents_df(spark, rows, "doc_id BIGINT, text STRING, quality INT")
    actual = collect_by_id(
        fit_quality_model(docs, docs, pooling=0.3, shrinkage=0.2).classify(docs)
    )

    x = extract_features(pa.array([row[1] for row in rows]))
    y = np.array([row[2] for row in rows])
    class_covariances = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    pooled_covariance = np.average(class_covariances, axis=0, weights=np.bincount(y))
    densities = []
    for label in (0, 1):
        covariance = 0.8 * (0.7 * class_covariances[label] + 0.3 * pooled_covariance)
        covariance += 0.2 * np.diag(np.maximum(x.var(axis=0), 1e-6))
        deviations = x - x[y == label].mean(axis=0)
        distances = (deviations * np.linalg.solve(covariance, deviations.T).T).sum(
            axis=1
        )
        weight = (sum(y == label) + 1) / np.sqrt(np.linalg.det(covariance))
        densities.append(weight * np.exp(-distances / 2))
    scores = densities[1] / sum(densities)
    assert actual == {
        i: (pytest.approx(s, abs=1e-6), int(s >= 0.7)) for i, s in enumerate(scores)
    }
    assert ((0.1 < scores) & (scores < 0.9)).sum() > 10

    _, predictions = fit_and_classify(docs, docs, pooling=0.3, shrinkage=0.2)
    assert collect_by_id(predictions) == {
        i: pytest.approx(row, abs=1e-6) for i, row in actual.items()
    }
    assert "text" not in get_physical_plan(predictions)


def test_classifier_handles_invalid_labels_and_edge_case_rows(spark):
    rows = make_overlapping_classes()
    docs = create_documents_df(spark, [(None, "no id"), *(row[:2] for row in rows)])
    labels = [(i, label) for i, _, label in rows]
    dirty_labels = create_documents_df(
        spark, [*labels * 2, (None, 1), (1, None), (2, 7), (999, 0)], LABELS_SCHEMA
    )
    model = fit_quality_model(with_clashing_columns(docs), dirty_labels)
    baseline_model = fit_quality_model(
        docs, create_documents_df(spark, labels, LABELS_SCHEMA)
    )
    np.testing.assert_allclose(model.good.mean, baseline_model.good.mean)

    edge_case_docs = with_clashing_columns(
        create_documents_df(
            spark, enumerate([*EDGE_CASE_TEXTS, make_random_text(0, 200_000)])
        )
    )
    actual = collect_by_id(model.classify(edge_case_docs))
    assert actual[0] == actual[1] and all(
        0 <= score <= 1 for score, _ in actual.values()
    )
    assert model.classify(docs.union(docs)).count() == 182
    assert_keeps_clashing_columns(
        model.keep(edge_case_docs, threshold=0), edge_case_docs
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = create_documents_df(
        spark, [(1, CLEAN_TEXT), (2, make_random_text(2, 70)), (3, None)]
    )
    model = fit_quality_model(docs, create_documents_df(spark, labels, LABELS_SCHEMA))
    assert [row.score for row in model.classify(docs).collect()] == pytest.approx(
        [score] * 3
    )
    assert model.classify(docs.limit(0)).collect() == []


def test_held_out_predictions_are_accurate_without_label_leakage(spark, tmp_path):
    labels = read_sample_table("labels").to_pandas()
    predictions = labels.merge(quality_scores(spark, sample_dir("sf0.01")).toPandas())
    held_out = predictions[predictions.held_out]
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() > 0.8

    labels.loc[predictions.held_out, "quality"] = 1 - labels.quality
    labels.to_parquet(tmp_path / "labels.parquet")
    pq.write_table(read_sample_table("documents"), tmp_path / "documents.parquet")
    rerun = labels.merge(quality_scores(spark, str(tmp_path)).toPandas())
    np.testing.assert_allclose(rerun.score, predictions.score, atol=1e-9)
