"""Test the pipeline end to end on a corpus with a synthetic case for each stage."""

import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from cellwake.llm import queries
from cellwake.llm.__main__ import main
from cellwake.sources.workspace import materialize
from tests.llm import corpus


def write_tables(spark, output_dir, doc_rows, benchmark_rows):
    docs = corpus.documents(spark, doc_rows).fillna({"lang": "xx"})
    docs.write.parquet(f"{output_dir}/documents.parquet")
    corpus.table(spark, benchmark_rows, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path, model_path):
    rng = random.Random(17)
    clean_text, shared_line, benchmark_text, unique_line = (
        corpus.generate_text(rng, 60) for _ in range(4)
    )
    long_text = corpus.EDGE_CASE_TEXTS[-1]
    multiline_text = "\n".join(corpus.generate_text(rng, 150) for _ in range(60))
    texts = {
        1: f"{clean_text}\n{shared_line}",
        2: None,
        3: "",
        4: "12345 !!",
        5: f"{clean_text}\n{shared_line}",
        6: f"{shared_line}\n{unique_line}",
        7: long_text,
        8: f"{long_text} and one more",
        9: f"as they say: {benchmark_text.upper()}",
        10: multiline_text,
        11: multiline_text.replace("\n", " edited\n", 1),
        None: "baba koko without an id",
    }
    tables = write_tables(
        spark,
        tmp_path,
        [*texts.items(), (1, texts[1])],
        [(1, benchmark_text), (None, None)],
    )
    docs, removed_ids = queries.read(spark, tables, "documents"), {}
    *cleaning_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        input_df, docs = docs, materialize(stage(spark, docs, tables))
        assert docs.dtypes == input_df.dtypes
        removed_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        removed_ids[name] = {row.doc_id for row in removed_df.collect()}
    assert removed_ids == {
        "language_id": {2, 3, 4},
        "line_dedup": {5},
        "simhash_near_dedup": {1, 8, 11},
        "decontamination": {9},
    }
    tokenizer = SentencePieceProcessor(model_file=model_path)
    decoded = {
        row.doc_id: tokenizer.decode(row.ids)
        for row in encode(spark, docs, tables).collect()
    }
    assert decoded == {
        1: texts[1],
        6: unique_line,
        7: long_text,
        10: multiline_text,
        None: texts[None],
    }


def test_language_filter_without_labels_drops_only_texts_without_letters(spark):
    docs = corpus.documents(spark, enumerate(["some words", "漢字", "123", "", None]))
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "unused")
    assert sorted(row.doc_id for row in filtered_df.collect()) == [0, 1]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert (result_df.columns, result_df.count()) == (
        ["doc_id", "ids", "n_tokens", "round_trip"],
        0,
    )


def test_cli_writes_query_result(spark, tmp_path):
    tables = write_tables(spark, tmp_path, [(1, "two words")], [])
    main(
        [
            "quality_rule_verdicts",
            "--tables",
            tables,
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).first().n_words == 2
