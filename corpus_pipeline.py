"""Corpus preprocessing pipeline: language identification, deduplication, benchmark decontamination and tokenization.

Each stage takes the previous stage's output and the input table directory. All stages but the last pass their input
columns through. The first stage drops null and empty texts; the others treat them as texts with no words. Duplicate
rows are retained until near-duplicate removal, ties are broken by smallest ID, long texts are never truncated, and
empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from casemill.llm.decontamination import drop_contaminated
from casemill.llm.documents import eager_shuffle_cleanup
from casemill.llm.language import LanguageIdentifier
from casemill.llm.line_dedup import drop_repeated_lines
from casemill.llm.near_dedup import drop_near_duplicates
from casemill.llm.queries import load_default_codec, token_digest_columns
from casemill.scratch import job_scratch, new_scratch_path
from casemill.sources.tables import InputTables


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the corpus and drop documents that have no letters or can't be classified."""
    return LanguageIdentifier.fit(docs).keep_identified(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents that lose all their lines."""
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, InputTables(spark, sf_dir).read("benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token `ids`, token count, and checksums of the token IDs and the decoded text."""
    return (
        load_default_codec()
        .encode(docs, decoded=True)
        .select("doc_id", *token_digest_columns(), "ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet for the next to read."""
    docs = InputTables(spark, sf_dir).read("documents")
    for name, stage in STAGES:
        output_path = new_scratch_path(spark, name)
        with job_scratch(spark), eager_shuffle_cleanup(spark):
            stage(spark, docs, sf_dir).write.parquet(output_path)
        docs = spark.read.parquet(output_path)
    return docs
