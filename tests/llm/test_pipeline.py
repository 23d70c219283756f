import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from corpus_pipeline import STAGES, run
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_corpus_df,
    apply_random_edits,
    ids_of,
    edge_case_rows,
    random_text,
    texts_by_id,
)
from tests.support import assert_same_rows, write_table
from tillhouse.llm.corpus import prepare_documents

BENCHMARK_TEXT = random_text("item", 25)
EDGE_CASE_IDS = set(texts_by_id(edge_case_rows()))
DROPPED_IDS_BY_STAGE = {
    "quality_rules": EDGE_CASE_IDS - {1008, 1009, 1010, 2**62},
    "near_duplicates": {1004, 2**62},
    "repeated_spans": {1006, 1007, 1009, 2**62},
    "decontamination": {1010},
    "packing": set(),
}


@pytest.fixture
def folder(spark, tmp_path) -> str:
    items = [
        {"item_id": 1, "text": BENCHMARK_TEXT},
        {"item_id": 2, "text": random_text("greater", 20)},
    ]
    write_table(
        tmp_path, "benchmark", StructType.fromDDL("item_id long, text string"), items
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages(spark, folder, tmp_path):
    passage = random_text("passage", 60)
    texts = {doc_id: random_text(doc_id, 120) for doc_id in range(40)}
    texts |= {
        50: f"{random_text(50, 70)}<{passage}>{random_text(51, 9)}",
        52: f"{passage}+{random_text(52, 70)}",
    }
    expected_texts = {
        doc_id: text.replace(passage, "") for doc_id, text in texts.items()
    }
    texts |= {
        60: "too short",
        61: random_text(61, 90).upper(),
        62: texts[1],
        63: apply_random_edits(texts[2], 1, 0),
    }
    texts[64] = f"{random_text(64, 70)} {BENCHMARK_TEXT} {random_text(65, 70)}"
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()]
    write_table(tmp_path, "documents", StructType.fromDDL(DOCUMENTS_SCHEMA), rows)

    token_counts_df = run(spark, folder).groupBy("doc_id").sum("length")
    assert_same_rows(
        token_counts_df,
        [(doc_id, len(ids_of(text))) for doc_id, text in expected_texts.items()],
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_handles_edge_case_rows_and_conflicting_columns(spark, folder, name, stage):
    docs = create_corpus_df(spark, edge_case_rows(), clashing=True)
    result = stage(spark, docs, folder)
    rows = result.collect()
    assert {row.doc_id for row in rows} == EDGE_CASE_IDS - DROPPED_IDS_BY_STAGE[name]
    if name != "packing":
        assert result.dtypes == docs.dtypes and len(rows) == len(
            EDGE_CASE_IDS - DROPPED_IDS_BY_STAGE[name]
        )
        assert {(row.kept, row.spans) for row in rows} == {("other", "other")}
    if name == "repeated_spans":
        assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in STAGES])
def test_empty_corpus_returns_no_rows(spark, folder, stage):
    assert stage(spark, create_corpus_df(spark, []), folder).count() == 0


def test_replaces_invalid_utf8_bytes(spark):
    # Deliberately corrupted text.
    docs = (
        spark.range(1).toDF("doc_id").withColumn("text", lit(b"a\xffb").cast("string"))
    )
    assert prepare_documents(docs).first().text == "a�b"
