import pytest

import corpus_pipeline
from skyledger.llm.queries import read_table
from skyledger.workspace import stage
from tests.llm.support import collect_by_doc_id, generate_text, replace_random_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "lang_score",
    "doc",
    "node",
    "others",
    "repeated_spans",
    "benchmark_items",
    "size",
]


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = spark.createDataFrame(
        [(0, generate_text(50, 12))], "item_id long, text string"
    )
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    passage = generate_text(40, 60)
    long_text = generate_text(9, 50_000)
    texts = [
        *(None, "", "12345 !!!"),
        *(
            generate_text(3, 200),
            generate_text(3, 200),
            replace_random_words(generate_text(3, 200), 1, 0),
        ),
        *(
            f"{generate_text(6, 100)}<{passage}>",
            f"{generate_text(7, 100)}[{passage}]",
            passage,
        ),
        *(
            long_text,
            f"{generate_text(10, 50)} {generate_text(50, 12)}",
            generate_text(11, 30),
        ),
    ]
    rows = [
        (n, text, *(("xx", "a") if n < 11 else (None, None)), len(text or ""))
        for n, text in enumerate(texts)
    ]
    docs = spark.createDataFrame(rows + rows[-1:], SCHEMA).selectExpr(
        "*", *(f"7 AS {name}" for name in CONFLICTING_COLUMNS)
    )

    schema, doc_ids_by_stage = docs.dtypes, []
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(apply_stage(spark, docs, folder))
        assert docs.dtypes == schema and docs.select(
            CONFLICTING_COLUMNS
        ).distinct().collect() == [(7,) * len(CONFLICTING_COLUMNS)]
        doc_ids_by_stage.append(
            sorted(row.doc_id for row in docs.select("doc_id").collect())
        )
    assert doc_ids_by_stage == [
        [*range(3, 12), 11],
        [3, 6, 7, 8, 9, 10, 11],
        [3, 6, 7, 9, 10, 11],
        [3, 6, 7, 9, 11],
    ]
    expected = {
        3: texts[3],
        6: texts[6],
        7: f"{generate_text(7, 100)}[]",
        9: long_text,
        11: texts[11],
    }
    assert collect_by_doc_id(docs, "text") == expected and collect_by_doc_id(
        docs, "n_chars"
    ) == {n: len(text) for n, text in expected.items()}

    mixed_rows = corpus_pipeline.mix_to_weights(spark, docs, folder).collect()
    assert (
        all(row.text == expected[row.doc_id] for row in mixed_rows)
        and [row.doc_id for row in mixed_rows].count(11) == 3
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_output_has_no_duplicates_or_benchmark_contamination(spark, small_data_dir):
    mixed_df = corpus_pipeline.run(spark, small_data_dir)
    assert mixed_df.columns == [
        *read_table(spark, small_data_dir, "documents").columns,
        "epoch",
        "position",
    ]
    texts = list(collect_by_doc_id(mixed_df, "text").values())
    benchmark_items = [
        row.text for row in read_table(spark, small_data_dir, "benchmark").collect()
    ]
    assert len(set(texts)) == len(texts) > 100 and not any(
        item in text for item in benchmark_items for text in texts
    )
