"""Queries that run each corpus operator on a full table. Each takes a SparkSession and the table directory."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.decontamination import build_index, find_contamination
from subledger.llm.embedding_dedup import find_embedding_near_duplicates
from subledger.llm.html import extract_main_text
from subledger.llm.jaccard import jaccard_join
from subledger.llm.packing import pack_sequences
from subledger.llm.personal_data import BASE_RECOGNISERS, find_personal_data
from subledger.llm.pieces import default_model_path, encode, encode_compactly
from subledger.llm.quality import evaluate_quality
from subledger.llm.secrets import BASE_KINDS, find_secrets
from subledger.llm.suffixes import PASSAGE_BYTES, remove_repeats
from subledger.llm.toxicity import fit_toxicity, score_toxicity


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credential spans in each document."""
    return _build_span_report(
        find_secrets(read_table(spark, folder, "documents")), "secrets", BASE_KINDS
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return jaccard_join(read_table(spark, folder, "documents"))


def piece_encoding(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ids, with SentencePiece parity and round-trip checks."""
    encoded_df = encode(
        read_table(spark, folder, "documents"),
        model_path or default_model_path(),
        verify=True,
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "parity", "round_trip")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out the labels of 20% of the documents from training."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents")
    scored_df = score_toxicity(
        docs,
        fit_toxicity(docs, read_table(spark, folder, "labels").filter(~is_held_out)),
    )
    passages = F.transform(
        "passages", lambda passage: F.concat_ws(":", passage["start"], passage["end"])
    )
    return scored_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.array_join(passages, ",").alias("passages"),
    )


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Report the personal data (PII) spans in each document."""
    findings_df = find_personal_data(read_table(spark, folder, "documents"))
    return _build_span_report(
        findings_df,
        "personal_data",
        [recogniser.kind for recogniser in BASE_RECOGNISERS],
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate embeddings within each label using a cosine similarity threshold of 0.93."""
    return find_embedding_near_duplicates(read_table(spark, folder, "embeddings"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a hash of the remaining bytes.

    Also return the removed byte count and the resulting text when shorter repeated passages are removed too.
    """
    return remove_repeats(
        read_table(spark, folder, "documents"), passage_bytes=PASSAGE_BYTES
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "n_passage_bytes",
        "text_without_passages",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def length_bucket_batches(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return the training batch and padded token ids for each sequence in each document."""
    docs = read_table(spark, folder, "documents")
    return pack_sequences(encode_compactly(docs, model_path or default_model_path()))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics, source boilerplate counts and quality filter result."""
    quality_df = evaluate_quality(read_table(spark, folder, "documents"))
    return quality_df.withColumn(
        "n_removed_lines", F.size("removed_lines").cast("long")
    ).drop("removed_lines")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark item's 10-grams, and hash the matching item ids."""
    index = build_index(read_table(spark, folder, "documents"))
    return find_contamination(index, read_table(spark, folder, "benchmark")).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
        "bigint(size(near_item_ids)) AS n_near_items",
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it if it has multiple partitions but fewer than the number of cores."""
    df = spark.read.parquet(f"{folder}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 1 < df.rdd.getNumPartitions() < parallelism
        else df
    )


def read_equivalent_sql(name: str) -> str:
    """Read the DuckDB query from `<name>.sql`."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _build_span_report(
    findings_df: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Return each document's span count per base kind, a hash of those spans, and all spans as `kind:start:end`."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_col)).alias("spans"),
    )
