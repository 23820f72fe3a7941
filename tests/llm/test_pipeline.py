"""Tests that the corpus pipeline removes injected bad documents and keeps clean ones. All texts are synthetic."""

import re

import pytest

import corpus_pipeline
from candlemill.llm import queries
from candlemill.llm.frames import stored
from tests.llm.corpus import documents, mutate_text, make_edge_case_rows, generate_text

CLEAN, JUNK = range(150), range(200, 240)
SHARING = 300
EXACT_COPY = 301
NEAR_COPY = 302
LEAK = 303
BENCHMARK_ITEM = generate_text(900, 24)


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    docs = documents(spark, rows, clashing=True).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    label_rows = [(doc_id, int(doc_id in CLEAN)) for doc_id in (*CLEAN, *JUNK)]
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(label_rows, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    texts = {
        seed: generate_text(seed, 240 + seed, line_words=[12, 40, 400][seed % 3])
        for seed in CLEAN
    }
    texts |= {
        seed: generate_text(seed, 200).upper().replace(" ", "!! ") for seed in JUNK
    }
    texts[SHARING] = f"{generate_text(SHARING, 120)}\n{texts[0]}"
    texts[EXACT_COPY] = texts[3]
    texts[NEAR_COPY] = mutate_text(texts[2], seed=1, changes=2).replace("edit1x", "lu")
    texts[LEAK] = f"{generate_text(LEAK, 240)}\n{BENCHMARK_ITEM}"
    data_dir = write_corpus(spark, tmp_path, list(texts.items()))

    docs, removed_ids, remaining_ids = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
        set(texts),
    )
    schema = docs.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs.schema == schema and docs.where("n_chars <> length(text)").isEmpty()
        input_texts = {row.doc_id: row.text for row in docs.collect()}
        docs = stored(stage(spark, docs, data_dir), name)
        removed_ids.append(remaining_ids - {row.doc_id for row in docs.collect()})
        remaining_ids -= removed_ids[-1]
    assert removed_ids == [set(JUNK), {EXACT_COPY}, {NEAR_COPY}, {LEAK}, set()]
    assert all(input_texts[doc_id] == texts[doc_id] for doc_id in CLEAN)
    assert len(input_texts[SHARING]) < len(texts[SHARING]) / 2


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    data_dir = write_corpus(
        spark, tmp_path, [(1, generate_text(1, 100)), *make_edge_case_rows()]
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    counts = [
        stage(spark, docs, data_dir).count() for _, stage in corpus_pipeline.STAGES
    ]
    assert counts[:4] == [16, 16, 14, 16] and counts[4] > 16


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "report",
    [
        queries.texts_without_repeated_chunks,
        queries.secret_report,
        queries.personal_data_report,
    ],
)
def test_native_operators_run_no_python_on_executors(
    spark, sample_market, capsys, report
):
    report(spark, sample_market).explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)
