"""Pipeline integration tests and empty-input tests for every query. All PII is synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from subledger.llm.packing import plan_batches
from subledger.llm.pieces import default_model_path, encode
from subledger.llm.plans import queries
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    rows_of,
)


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, random, tmp_path
):
    clean, original, passage = (generate_text(random, 120) for _ in range(3))
    unique_texts = [generate_text(random, 120) for _ in range(9)]
    texts = [
        clean,
        original,
        original,
        replace_random_words(random, original, 1),
        f"{unique_texts[0]}({passage})",
        f"[{passage}]{unique_texts[1]}",
    ]
    texts += [
        f"{unique_texts[2]} ann@mail.example.com",
        *(f"All rights reserved\n{text}" for text in unique_texts[3:]),
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(
        spark,
        [*texts, clean, unique_texts[0]],
        [*range(len(texts)), 0, None],
        lang=None,
        n_chars="0",
        doc="x",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    plan = rows_of(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"))
    stage_outputs = {
        name: rows_of(spark.read.parquet(f"{tmp_path}/out/{name}"))
        for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert [row["doc_id"] for row in stage_outputs["quality_rules"]] == [
        0,
        *range(13),
        None,
    ]
    assert [row["doc_id"] for row in stage_outputs["near_duplicates"]] == [
        0,
        1,
        *range(4, 13),
    ]
    expected = [
        clean,
        original,
        f"{unique_texts[0]}()",
        f"[]{unique_texts[1]}",
        f"{unique_texts[2]} <EMAIL>",
        *unique_texts[3:],
    ]
    assert [row["text"] for row in stage_outputs["personal_data"]] == expected
    for row in (row for rows in stage_outputs.values() for row in rows):
        assert list(row) == ["doc_id", "text", "lang", "source", "n_chars"] and row[
            "n_chars"
        ] == len(row["text"])
    assert [row["doc_id"] for row in plan if row["batch_id"] is not None] == [
        0,
        1,
        *range(4, 13),
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    documents(spark, ["a", "b", "c"]).write.parquet(f"{tmp_path}/documents.parquet")
    conditions = iter(
        ["doc_id > 0", "assert_true(doc_id < 0, 'lost') IS NULL", "doc_id > 1"]
    )

    def apply_next_filter(spark, docs, folder):
        return docs.filter(next(conditions))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", apply_next_filter), ("second", apply_next_filter)],
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    corpus_pipeline.main(["--data", str(tmp_path), "--out", f"{tmp_path}/out"])
    assert (
        capsys.readouterr().out
        == f"first\t2\t{tmp_path}/out/first\nsecond\t1\t{tmp_path}/out/second.2\n"
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_scan,
        queries.near_duplicate_documents,
        queries.piece_encoding,
        queries.toxicity_scores,
        queries.personal_data_scan,
        queries.near_duplicate_embeddings,
        queries.repeated_strings,
        queries.page_texts,
        queries.length_bucket_batches,
        queries.quality_verdicts,
        queries.benchmark_contamination,
        corpus_pipeline.run,
    ],
)
def test_queries_return_no_rows_for_empty_tables(spark, corpus, tmp_path, query):
    for table in ("benchmark", "documents", "embeddings", "labels", "pages"):
        pq.write_table(
            pq.read_schema(f"{corpus}/{table}.parquet").empty_table(),
            tmp_path / f"{table}.parquet",
        )
    assert query(spark, str(tmp_path)).collect() == []


def test_packing_query_and_stage_preserve_tokens_and_pad_sequences(
    spark, random, tmp_path
):
    texts = [generate_text(random, n_words) for n_words in (5000, *range(1, 40))] + [
        "",
        None,
    ]
    docs = documents(spark, texts, [0, 1, 1, None, None, *range(2, 39)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    encoded_df = encode(docs, default_model_path())
    expected = Counter(
        (row["doc_id"], start, tuple(row["token_ids"][start : start + 4096]))
        for row in encoded_df.collect()
        for start in range(0, row["n_tokens"], 4096)
    )
    plan = Counter(plan_batches(encoded_df).collect())
    for result in (
        queries.length_bucket_batches(spark, str(tmp_path)),
        corpus_pipeline.packing(spark, docs, ""),
    ):
        rows = result.collect()
        assert Counter(row[:7] for row in rows) == plan
        non_empty_rows = [row for row in rows if row.n_tokens]
        assert (
            Counter(
                (row.doc_id, row.token_start, tuple(row.input_ids[: row.n_tokens]))
                for row in non_empty_rows
            )
            == expected
        )
        assert all(
            row.input_ids[row.n_tokens :] == [0] * (row.padded_length - row.n_tokens)
            for row in non_empty_rows
        )


def test_removes_duplicate_passage_of_short_words(spark, random):
    passage = generate_text(random, 51, vocabulary=900)
    assert len(passage) == 203
    docs = documents(spark, [f"one({passage})", f"[{passage}]two"], lang="en")
    assert [
        row["text"]
        for row in rows_of(corpus_pipeline.repeated_strings(spark, docs, ""))
    ] == ["one()", "[]two"]


def test_downstream_stages_handle_edge_case_rows(spark, random):
    long_text = generate_text(random, 60_000, vocabulary=10**6)
    texts = [
        None,
        "",
        " \n",
        long_text,
        "token = 'abcd1234efgh'",
        *["ann@example.com " * 20] * 3,
    ]
    docs = documents(
        spark,
        texts,
        [0, 1, 2, 3, 4, 5, 5, None],
        lang=None,
        source=None,
        secrets="x",
        kept="x",
    )

    def run_stage(stage) -> list:
        return [row["text"] for row in rows_of(stage(spark, docs, ""))]

    assert run_stage(corpus_pipeline.near_duplicates) == texts[:6]
    assert run_stage(corpus_pipeline.repeated_strings) == ["", *texts[1:5], "", "", ""]
    assert run_stage(corpus_pipeline.personal_data) == [
        "",
        *texts[1:4],
        "<SECRET>'",
        *["<EMAIL> " * 20] * 3,
    ]


def test_keeps_one_document_from_near_duplicate_cluster_on_small_host(spark, random):
    original = "\n".join(generate_text(random, 30) for _ in range(6))
    docs = documents(
        spark,
        [original, *(replace_random_words(random, original, 1) for _ in range(9))],
        lang="en",
    )
    filtered_df = corpus_pipeline.quality_rules(spark, docs, "").checkpoint()
    assert [
        row["text"]
        for row in rows_of(corpus_pipeline.near_duplicates(spark, filtered_df, ""))
    ] == [original]
