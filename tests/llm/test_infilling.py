import hashlib
import re

import pytest
from pyspark.sql.functions import col

from halfstar.llm.infilling import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    InfillingTransform,
    Sentinels,
)
from halfstar.llm.queries import infilling_examples
from halfstar.llm.queries_sql import INFILLING_EXAMPLES_SQL
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_keeps_clashing_columns,
    collect_by_id,
    create_documents_df,
    make_random_text,
    with_clashing_columns,
)
from tests.support import assert_matches_sql, get_physical_plan, sample_dir, tuples

TEXTS = (
    *EDGE_CASE_TEXTS,
    *("\n", "\n\n\nend", "a\r\nb\rc d\x85e\n", "$1 \\ ${prefix} %s\n😀\n$"),
    *("has <M>\ninside", "P>\nS>\n<\nM>\n<M", "<\n<S\n>\n<", "[$s\nor [$s]"),
    "".join(f"{make_random_text(line, line % 5)}\n" for line in range(40)),
)


def expected_infilling(doc_id, text, infilling):
    text, sentinels = text or "", infilling.sentinels
    units = [match[0] for match in re.finditer(infilling.unit, text, re.ASCII)]
    digest = hashlib.sha256(f"{infilling.seed}:{doc_id}".encode()).hexdigest()
    random_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    contains_sentinel = any(
        sentinel in text
        for sentinel in (sentinels.prefix, sentinels.suffix, sentinels.middle)
    )
    if not text or contains_sentinel or random_values[2] % 100 >= infilling.percent:
        return len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in random_values[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "psm"
    context = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    if random_values[3] % 100 < infilling.spm_percent:
        form, context = "spm", context[::-1]
    return (
        len(units),
        form,
        len(prefix),
        len(middle),
        "".join([*context, sentinels.middle, middle]),
    )


@pytest.mark.parametrize(
    "infilling",
    [
        InfillingTransform(),
        InfillingTransform(CHARACTER_PATTERN, percent=60, spm_percent=20, seed=-1),
        InfillingTransform(
            WORD_PATTERN, sentinels=Sentinels("[\\p]", "[$s]", "[${middle}]")
        ),
        InfillingTransform(r"([^,]++)(,?+)|(,)"),
    ],
)
def test_examples_match_reference_and_restore_to_original_text(spark, infilling):
    corpus = dict(enumerate(TEXTS * 12, start=-50))
    examples_df = infilling.examples(
        with_clashing_columns(create_documents_df(spark, corpus.items()))
    )
    actual = collect_by_id(examples_df)
    assert actual == {
        i: expected_infilling(i, text, infilling) for i, text in corpus.items()
    }
    assert {form for _, form, *_ in actual.values()} == {"plain", "psm", "spm"}

    restored = infilling.sentinels.restore(col("output"), col("form"))
    assert collect_by_id(examples_df.select("doc_id", restored)) == {
        i: (corpus[i] or "",) for i in corpus
    }


@pytest.mark.parametrize(
    "infilling", [InfillingTransform(), InfillingTransform(CHARACTER_PATTERN)]
)
def test_many_units_and_long_lines_do_not_cause_stack_overflow(spark, infilling):
    corpus = {1: "é\n" * 1_000_000, 2: "😀" * 1_000_000}
    actual = collect_by_id(
        infilling.examples(create_documents_df(spark, corpus.items()))
    )
    assert actual == {
        i: expected_infilling(i, text, infilling) for i, text in corpus.items()
    }


def test_rewrite_preserves_null_ids_duplicate_rows_and_all_columns(spark):
    docs = with_clashing_columns(
        create_documents_df(spark, [(1, TEXTS[-1]), (None, TEXTS[-1])] * 2)
    )
    rewritten_df = InfillingTransform().rewrite(docs)
    expected = [
        (i, expected_infilling(i or "", TEXTS[-1], InfillingTransform())[-1])
        for i in (1, 1, None, None)
    ]
    assert tuples(rewritten_df.select("doc_id", "text")) == expected
    assert_keeps_clashing_columns(rewritten_df, docs)
    assert InfillingTransform().examples(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("marks", ["a,a,b", ",a,b", "ab,bc,d", "@@,a,b"])
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks.split(","))


def test_report_matches_reference_sql_and_evaluates_each_regex_once(spark):
    report_df = infilling_examples(spark, sample_dir("sf0.01"))
    assert_matches_sql(report_df, INFILLING_EXAMPLES_SQL, sample_dir("sf0.01"))
    plan = get_physical_plan(report_df)
    assert plan.count("regexp_replace(") == plan.count("regexp_extract_all(") == 1
    assert "Exchange" not in plan
