"""Predefined corpus queries over a directory with the documents, labels, benchmark, pages and embeddings tables."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    regexp_extract,
    sha2,
    size,
    when,
)

from casemill.llm import warc
from casemill.llm.bpe import BytePairCodec
from casemill.llm.decontamination import find_overlaps
from casemill.llm.language import LanguageIdentifier
from casemill.llm.line_dedup import dedup_lines
from casemill.llm.near_dedup import find_near_duplicates
from casemill.llm.pseudo_likelihood import MaskedLanguageModel
from casemill.llm.quality import QualityClassifier
from casemill.llm.top_k import quantize, top_inner_products
from casemill.llm.url_filter import ALLOW, BLOCK, Rule, UrlClassifier
from casemill.scratch import new_scratch_path
from casemill.sources.tables import InputTables

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def load_default_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the corpus tokenizer from `tokenizer_dir`, falling back to the TOKENIZER_DIR environment variable."""
    return BytePairCodec.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digest_columns() -> list[Column]:
    """Return columns for comparing runs: the token count and checksums of `ids` and the `decoded` text."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and checksums of both results."""
    encoded = load_default_codec().encode(
        _read_documents(spark, data_dir), decoded=True
    )
    return encoded.select("doc_id", *token_digest_columns())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained with one of five folds held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = (
        InputTables(spark, data_dir)
        .read("labels")
        .where(~held_out)
        .selectExpr("doc_id", "quality = 1 AS label")
    )
    scores = QualityClassifier.fit(docs, labels).score(docs)
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(_read_documents(spark, data_dir))


def url_verdicts(pages: DataFrame, labelled_urls: DataFrame) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to trees trained on `labelled_urls` (`url`, `blocked`)."""
    return UrlClassifier.fit(labelled_urls).judge(pages, URL_RULES).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the top five others by inner product, quantizing vectors to steps of 1/256."""
    embeddings = InputTables(spark, data_dir).read("embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return find_near_duplicates(_read_documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files with deduplicated payloads, then read them back and summarize each capture."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        InputTables(spark, data_dir).read("pages"), archive_dir, datetime.now(UTC)
    )
    metadata_text = when(
        col("record_type") == "metadata", col("payload").cast("string")
    )
    page_id = (
        regexp_extract(metadata_text, r"page-id: (\S+)", 1)
        .try_cast("long")
        .alias("page_id")
    )
    columns = (
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        page_id,
    )
    return warc.resolve_revisits(
        warc.assemble_captures(warc.read_records(spark, archive_dir).select(*columns))
    ).selectExpr(
        "metadata[0].page_id AS page_id",
        "coalesce(original.response, response).payload_bytes AS payload_bytes",
        "coalesce(original.response, response).payload_digest AS payload_digest",
        "response.record_type",
        "original.metadata[0].page_id AS refers_to",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained with one of four folds held out."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = LanguageIdentifier.fit(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = _read_documents(spark, data_dir)
    return MaskedLanguageModel.fit(docs).score(docs)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains benchmark passages."""
    return find_overlaps(
        _read_documents(spark, data_dir), InputTables(spark, data_dir).read("benchmark")
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return InputTables(spark, data_dir).read("documents")


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string")) % of == fold
