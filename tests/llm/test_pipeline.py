from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import STAGES, keep_known_languages, run
from halfstar.llm.queries import quality_verdicts
from halfstar.sources.scratch import stage
from tests.llm import brute_force
from tests.llm.support import (
    assert_keeps_clashing_columns,
    create_documents_df,
    make_random_text,
    with_clashing_columns,
)
from tests.support import sample_dir, tuples

RAW_DOCS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
QUESTION = make_random_text("question", 30)
PASSAGE = make_random_text("passage", 60)
STORY = make_random_text("story", 200)
TEXTS = {
    1: STORY,
    2: STORY + " the end",
    3: f"{make_random_text(3, 100)} {PASSAGE}",
    4: f"{make_random_text(4, 100)}.{PASSAGE}!",
    5: f"{make_random_text(5, 100)} {QUESTION}",
    6: "12345",
    7: None,
    8: "",
    9: make_random_text("long", 50_000),
    10: make_random_text("unlearned", 200, "абвгдежзик"),
}
EXPECTED_CLEANED_TEXTS = {
    1: STORY,
    3: TEXTS[3],
    4: f"{make_random_text(4, 100)}.!",
    9: TEXTS[9],
}


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def create_raw_documents_df(spark):
    texts = [*TEXTS.items(), (1, STORY), (None, make_random_text("no id", 20))]
    rows = [
        (i, text, None if i in (3, 10) else "xx", None, len(text or ""))
        for i, text in texts
    ]
    return with_clashing_columns(create_documents_df(spark, rows, RAW_DOCS_SCHEMA))


def test_each_stage_cleans_documents_and_preserves_columns(spark, folder):
    docs = raw_docs = create_raw_documents_df(spark)
    ids_by_stage = []
    for _, apply_stage in STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, folder))
        ids_by_stage.append([doc_id for (doc_id,) in tuples(docs.select("doc_id"))])
        assert_keeps_clashing_columns(docs, raw_docs)

    assert ids_by_stage[0] == [1, 1, 2, 3, 4, 5, 9, None]
    assert ids_by_stage[1:] == [[1, 3, 4, 5, 9], [1, 3, 4, 5, 9], [1, 3, 4, 9]]
    expected = [
        (doc_id, text, len(text)) for doc_id, text in EXPECTED_CLEANED_TEXTS.items()
    ]
    assert tuples(docs.select("doc_id", "text", "n_chars")) == expected


def test_language_filter_warns_and_retains_unlabelled_corpus(spark, folder):
    rows = [(doc_id, text, None, None, None) for doc_id, text in TEXTS.items()]
    with pytest.warns(UserWarning, match="to learn from"):
        filtered_docs = keep_known_languages(
            spark, create_documents_df(spark, rows, RAW_DOCS_SCHEMA), folder
        )
    assert tuples(filtered_docs.select("doc_id")) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (5,),
        (9,),
        (10,),
    ]


def test_pipeline_packs_exactly_the_cleaned_texts(spark, folder):
    create_raw_documents_df(spark).write.parquet(f"{folder}/documents.parquet")
    tokens_by_doc = defaultdict(list)
    for doc_id, _, ids in tuples(run(spark, folder).select("doc_id", "start", "ids")):
        tokens_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert tokens_by_doc == brute_force.token_ids(EXPECTED_CLEANED_TEXTS)
    assert spark.read.parquet(f"{folder}/documents.parquet").count() == len(TEXTS) + 2


def test_pipeline_excludes_documents_rejected_by_quality_rules(spark):
    data_dir = sample_dir("sf0.001")
    verdicts = dict(
        quality_verdicts(spark, data_dir).select("doc_id", "kept").collect()
    )
    packed_doc_ids = {
        row.doc_id for row in run(spark, data_dir, quality_rules=True).collect()
    }
    assert all(verdicts[doc_id] for doc_id in packed_doc_ids) and not all(
        verdicts.values()
    )
    assert len(packed_doc_ids) > 0.8 * sum(verdicts.values())


@pytest.mark.filterwarnings("ignore:No document has a language")
def test_pipeline_handles_empty_input(spark, folder):
    create_documents_df(spark, [], RAW_DOCS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    assert run(spark, folder).collect() == []
