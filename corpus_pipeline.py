"""Five-stage pipeline that transforms raw documents into training batches.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except
the last return the `documents` schema. Every stage ignores extra columns and returns no rows for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.llm.jaccard import drop_near_duplicates
from subledger.llm.packing import pack_sequences
from subledger.llm.personal_data import redact_personal_data
from subledger.llm.pieces import default_model_path, encode_compactly
from subledger.llm.plans.queries import read_table
from subledger.llm.quality import filter_by_quality
from subledger.llm.suffixes import PASSAGE_BYTES, remove_repeats
from subledger.session import build_session
from subledger.storage.files import exists
from subledger.storage.scratch import new_scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines and drop documents that are short, repetitive or lost too much text.

    Null or empty text counts as too short. Duplicate rows are counted once and are kept or dropped together.
    """
    return _to_documents(filter_by_quality(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each near-duplicate cluster.

    Rows with a null id are dropped, and duplicate rows collapse to one. Null or empty text never matches and is kept.
    """
    return _to_documents(drop_near_duplicates(docs))


def repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove every duplicated substring of `PASSAGE_BYTES` bytes. Documents are kept even if they become empty.

    Null text becomes an empty string. Duplicate rows count as separate occurrences of the same text.
    """
    return _to_documents(remove_repeats(docs, PASSAGE_BYTES))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and PII with placeholders such as `<SECRET>` and `<EMAIL>`.

    All rows are kept, including duplicates. Null text becomes an empty string.
    """
    return _to_documents(redact_personal_data(docs, secrets_first=True))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into batches of padded sequences. Documents with no tokens appear without a batch."""
    return pack_sequences(encode_compactly(docs, default_model_path()))


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_strings", repeated_strings),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the final stage's output.

    Each stage is written as Parquet to `<output>/<stage>` and read back by the next. `output` defaults to a new
    directory under `spark.checkpoint.dir`. Pass the `output` of an interrupted run on the same input to resume after
    its completed stages. Partial output is left in place, and the stage is retried in `<stage>.2`, and so on.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_path = resolve_stage_path(spark, output, name)
        if not exists(spark, stage_path):
            writer = stage(spark, docs, sf_dir).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(stage_path)
        docs = spark.read.parquet(stage_path)
    return docs


def resolve_stage_path(spark: SparkSession, output: str, name: str) -> str:
    """Return the path of a stage's completed output, or the next unused path if there is none."""
    stage_path, attempt = f"{output}/{name}", 1
    while exists(spark, stage_path) and not exists(spark, f"{stage_path}/_SUCCESS"):
        attempt += 1
        stage_path = f"{output}/{name}.{attempt}"
    return stage_path


def main(arguments: list[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output path."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="the folder for the stages: a new one, or that of a stopped run",
    )
    options = parser.parse_args(arguments)
    spark = build_session("corpus pipeline")
    run(spark, options.data, options.out)
    for name, _ in STAGES:
        stage_path = resolve_stage_path(spark, options.out, name)
        print(name, spark.read.parquet(stage_path).count(), stage_path, sep="\t")


def _to_documents(rows: DataFrame) -> DataFrame:
    return rows.select(
        "doc_id",
        "text",
        "lang",
        "source",
        F.length("text").cast("long").alias("n_chars"),
    )


if __name__ == "__main__":
    main()
