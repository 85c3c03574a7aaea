"""Convert raw documents to packed training sequences: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_FOLDER``.

Each stage takes a session, the previous stage's output and the data directory. All stages except the last preserve
their input columns, regardless of name. Every stage reads full texts and returns empty output for empty input.
Stages can run independently, so each one configures the session's Arrow batch size.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closemark.llm.corpus import unwrap_documents
from closemark.llm.jaccard import drop_near_duplicates
from closemark.llm.quality_classifier import MIN_SCORE, quality_score
from closemark.llm.quality_rules import apply_quality_rules, order_rules
from closemark.llm.queries import pack_for_training, read_table, trained_classifier
from closemark.llm.substrings import remove_repeated_passages
from closemark.llm.texts import configure_arrow_batch_size
from closemark.scratch import new_scratch_path
from closemark.session import build_session


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including null and empty texts. Duplicate rows get the same result."""
    configure_arrow_batch_size(spark)
    return (
        apply_quality_rules(_wrap_in_struct(docs), order_rules(docs))
        .filter("kept")
        .select("row.*")
    )


def keep_by_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-scoring documents, including null and empty texts. Duplicate rows get the same result.

    The model is trained on the raw documents in ``sf_dir``, because few negative examples pass the quality rules.
    """
    configure_arrow_batch_size(spark)
    return docs.filter(
        quality_score(F.col("text"), trained_classifier(spark, sf_dir)).score
        >= MIN_SCORE
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest ID per exact or near-duplicate group. Rows with a null ID or no words are kept."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, update ``n_chars``, and drop documents whose words were all removed.

    Null and empty texts are unchanged, null IDs sort last, and duplicate rows get the same result.
    """
    configure_arrow_batch_size(spark)
    deduplicated_df = remove_repeated_passages(_wrap_in_struct(docs)).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    column_updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        column_updates["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(
            F.col("row.n_chars")
        )
    return unwrap_documents(deduplicated_df, **column_updates)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack every row, treating null text as empty. Return pieces with their positions and token IDs."""
    configure_arrow_batch_size(spark)
    return pack_for_training(docs)


STAGES = [
    ("quality_rules", keep_by_rules),
    ("quality_classifier", keep_by_classifier),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the data folder's documents through all stages. Each result is stored in the cluster's shared folder."""
    return run_pipeline(spark, sf_dir, new_scratch_path(spark, "corpus"))


def run_pipeline(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Write each stage's output to ``output_dir/STAGE``, which must not exist yet, and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


def _wrap_in_struct(docs: DataFrame) -> DataFrame:
    """Wrap the original row in a struct so that columns added by an operator cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir, arguments.output)
