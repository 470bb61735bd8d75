"""End-to-end tests for the corpus pipeline."""

import corpus_pipeline
from starhatch.scratch import materialize
from tests.llm.corpus import replace_random_words, make_corpus_df, generate_text

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
BENCHMARK_ITEM = generate_text("item", 30)


def write_inputs(spark, input_dir, rows):
    make_corpus_df(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{input_dir}/benchmark.parquet")
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def test_each_stage_drops_only_expected_rows(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 200), "xx") for i in range(8)] + [
        (8, generate_text(8, 30_000), None)
    ]
    expected_drops = {
        "language_id": [(20, None, "xx"), (21, "", None), (22, "12 34 !!", "xx")],
        "near_dedup": [
            (30, clean_rows[0][1], "xx"),
            (31, replace_random_words(clean_rows[1][1], 0, 1), "xx"),
        ],
        "decontamination": [(40, f"{generate_text(40, 50)} {BENCHMARK_ITEM}", "xx")],
        # Dummy password, used only for this test.
        "secret_scan": [(50, f"{generate_text(50, 50)} password=not-a-real-one", "xx")],
    }
    docs_df = write_inputs(
        spark, tmp_path, clean_rows + clean_rows[:1] + sum(expected_drops.values(), [])
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert filtered_df.schema == docs_df.schema
        assert {row[:3] for row in docs_df.subtract(filtered_df).collect()} == set(
            expected_drops[name]
        )
        docs_df = filtered_df
    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert sorted(row.doc_id for row in chunks if row.piece == 0) == list(range(9))


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_inputs(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
