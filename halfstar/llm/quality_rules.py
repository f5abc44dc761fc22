"""Heuristic quality rules, run as a short-circuit cascade.

Each rule runs only on documents that passed the earlier rules, and measures are computed lazily.
`plan_cascade` profiles the rules on a sample and orders them by rejections per second of marginal
CPU time, so a measure's cost counts only towards the first rule that needs it. Rule order affects
the cost and the reported rejection reason, but never which documents pass.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from halfstar.llm.measures import Measures
from halfstar.llm.texts import map_texts, iter_text_slices
from halfstar.workers import to_record_batch, map_batches

SAMPLE_ROWS = 2_000

_PROFILE_SCHEMA = pa.schema(
    {
        "rule": pa.int64(),
        "measure": pa.string(),
        "n": pa.int64(),
        "n_rejected": pa.int64(),
        "seconds": pa.float64(),
    }
)


class Rule(NamedTuple):
    """A named quality check. ``rejects`` maps `Measures` to a boolean mask of failing texts."""

    name: str
    rejects: Callable[[Measures], np.ndarray]


# These two rules use only arithmetic, so they also work on a DataFrame of measures.
TOO_SHORT = Rule("too_short", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)

RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    # Allow up to two duplicate lines even in short texts, e.g. a header repeated as the footer.
    Rule(
        "repeated_lines",
        lambda m: m["n_dup_lines"] > np.maximum(30 * m["n_lines"] // 100, 2),
    ),
    Rule("symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("capitals", lambda m: 100 * m["n_capitals"] > 50 * m["word_chars"]),
    Rule("few_letters", lambda m: 100 * m["n_letter_words"] < 80 * m["n_words"]),
    Rule("short_words", lambda m: m["word_chars"] < 3 * m["n_words"]),
    Rule("long_words", lambda m: m["word_chars"] > 12 * m["n_words"]),
)


class RuleEstimate(NamedTuple):
    """A rule's rejection rate on a sample and its marginal cost in CPU seconds per document."""

    rule: Rule
    selectivity: float = 0.0
    cost: float = 0.0

    @property
    def rejections_per_second(self) -> float:
        return self.selectivity / max(self.cost, 1e-12)


class RuleCascade(NamedTuple):
    """Quality rules in evaluation order.

    Each row is evaluated independently. Null text has no words, so it counts as too short.
    Identical texts get identical results, null ids are preserved, and other columns have no effect.
    """

    steps: tuple[RuleEstimate, ...]

    def judge(self, docs: DataFrame, report: Sequence[str] = ()) -> DataFrame:
        """Return ``doc_id``, the measures in ``report``, ``rejected_by`` and ``kept`` for each row.

        ``rejected_by`` is the first rule that fails, or null. Reported measures are computed for
        all rows, and the rules reuse them.
        """
        fields = [
            *((name, pa.int64()) for name in report),
            ("rejected_by", pa.string()),
        ]
        result = map_texts(col("text"), partial(self._judge, report), pa.struct(fields))
        results_df = docs.select("doc_id", result.alias("verdict")).select(
            "doc_id", "verdict.*"
        )
        return results_df.withColumn("kept", col("rejected_by").isNull())

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to rows that pass every rule, preserving all columns."""
        rejected_by = map_texts(
            col("text"), lambda texts: self._blame(Measures(texts)), pa.string()
        )
        return docs.where(rejected_by.isNull())

    def _judge(self, report: Sequence[str], texts: pa.Array) -> pa.StructArray:
        measures = Measures(texts)
        columns = [*(measures[name] for name in report), self._blame(measures)]
        return pa.StructArray.from_arrays(columns, [*report, "rejected_by"])

    def _blame(self, measures: Measures) -> pa.Array:
        rejected_by = np.full(len(measures), None)
        remaining = np.arange(len(measures))
        for step in self.steps:
            if len(remaining) == 0:
                break
            rejected = step.rule.rejects(measures)
            rejected_by[remaining[rejected]] = step.rule.name
            remaining = remaining[~rejected]
            measures = measures.where(~rejected)
        return pa.array(rejected_by, pa.string())


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    sample_rows: int = SAMPLE_ROWS,
    report: Sequence[str] = (),
) -> RuleCascade:
    """Order ``rules`` by rejections per marginal cost on about ``sample_rows`` random documents.

    Rules are selected greedily. Marginal cost excludes measures computed by earlier rules and
    those in ``report``, which `RuleCascade.judge` computes anyway. Ties preserve the input order;
    on an empty sample, all rules tie.
    """
    remaining = _profile_rules_on_sample(docs, rules, sample_rows)
    computed_measures = set(report)
    steps = []
    while remaining:
        estimates = [profile.estimate(computed_measures) for profile in remaining]
        best_index = int(
            np.argmax([estimate.rejections_per_second for estimate in estimates])
        )
        steps.append(estimates[best_index])
        computed_measures.update(remaining.pop(best_index).measure_costs)
    return RuleCascade(tuple(steps))


class _RuleProfile(NamedTuple):
    """A rule's profiling results, with per-measure costs separate from the rule's own cost."""

    own: RuleEstimate
    measure_costs: dict[str, float]

    def estimate(self, computed_measures: Collection[str]) -> RuleEstimate:
        added_cost = sum(
            cost
            for name, cost in self.measure_costs.items()
            if name not in computed_measures
        )
        return self.own._replace(cost=self.own.cost + added_cost)


class _TimedMeasures(Measures):
    """Records each measure's CPU time in ``seconds``, excluding time spent in nested measures."""

    def __init__(self, texts: pa.Array) -> None:
        super().__init__(texts)
        self.seconds: Counter[str | None] = Counter()

    def __getitem__(self, name: str) -> np.ndarray:
        return self.timed(name, partial(super().__getitem__, name))

    def timed(self, name: str | None, func: Callable[[], np.ndarray]) -> np.ndarray:
        baseline = time.thread_time() - self.seconds.total()
        result = func()
        self.seconds[name] += time.thread_time() - self.seconds.total() - baseline
        return result


def _profile_rules_on_sample(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int
) -> list[_RuleProfile]:
    fraction = min(1.0, sample_rows / max(docs.count(), 1))
    sample = docs.select(col("text").cast("string")).sample(fraction, seed=0)
    grouped = map_batches(
        sample, _profile_rule_batches, _PROFILE_SCHEMA, rules=rules
    ).groupBy("rule", "measure")
    totals_by_rule = [{} for _ in rules]
    for rule_index, measure, *totals in grouped.sum(
        "n", "n_rejected", "seconds"
    ).collect():
        totals_by_rule[rule_index][measure] = totals

    profiles = []
    for rule, totals_by_measure in zip(rules, totals_by_rule):
        n, n_rejected, seconds = totals_by_measure.pop(None, (1, 0, 0.0))
        costs = {
            measure: cpu_time / n
            for measure, (_, _, cpu_time) in totals_by_measure.items()
        }
        profiles.append(
            _RuleProfile(RuleEstimate(rule, n_rejected / n, seconds / n), costs)
        )
    return profiles


def _profile_rule_batches(
    batches: Iterable[pa.RecordBatch], rules: Sequence[Rule]
) -> Iterator[pa.RecordBatch]:
    """Yield a timing row per measure a rule uses, plus a null-measure row for the rule itself."""
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"]):
            rows = []
            for rule_index, rule in enumerate(rules):
                measures = _TimedMeasures(batch["text"][text_slice])
                rejected = measures.timed(None, partial(rule.rejects, measures))
                for measure, seconds in measures.seconds.items():
                    rows.append(
                        (rule_index, measure, len(rejected), rejected.sum(), seconds)
                    )
            yield to_record_batch(rows, _PROFILE_SCHEMA)
