"""Validate delivered files before loading, so corrupt or incomplete files are reported, not silently dropped."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from casemill.functions.nested import quoted
from casemill.operators.skew import HotKeys, with_preceding_aggregate
from casemill.schema import CASE_ID, PROVENANCE_COLUMNS
from casemill.scratch import materialize
from casemill.session import default_settings
from casemill.sources.documents import DOCUMENT_SETTINGS, parse_documents
from casemill.sources.landing import ReportFiles
from casemill.sources.stage import Stage, file_recency_key, get_latest_per_path


def validate_files(files: ReportFiles) -> DataFrame:
    """Return each delivery with its `status`, counts, `is_current` flag and, if it is corrupt, `unreadable_body`."""
    parsed = parse_documents(files.documents, StructType().add(CASE_ID, "string"))
    arrays_to_count = {
        "n_reports": col("results"),
        "n_without_id": F.filter(f"results.{CASE_ID}", isnull),
    }
    with_counts = parsed.withColumns(
        {
            name: array_size(values).cast("long")
            for name, values in arrays_to_count.items()
        }
    )
    with default_settings(parsed.sparkSession, DOCUMENT_SETTINGS):
        file_stats = materialize(
            files.described(
                with_counts, *arrays_to_count, "n_declared", "unreadable_body"
            )
        )
    is_readable = col("n_reports").isNotNull()
    current_files = get_latest_per_path(file_stats.where(is_readable)).select(
        "file_id", lit(True).alias("is_current")
    )
    status = (
        when(~is_readable, "unreadable")
        .when(col("n_declared") != col("n_reports"), "count_mismatch")
        .when(col("n_reports") == 0, "empty")
        .otherwise("ok")
    )
    return (
        file_stats.join(current_files, "file_id", "left")
        .fillna({"is_current": False})
        .withColumn("status", status)
    )


def diff_deliveries(stage: Stage) -> DataFrame:
    """Count added, removed, changed and unchanged cases between consecutive readable deliveries of each path.

    A case is changed if its reports in the two files differ in any parsed field or in number. Report order and
    JSON formatting don't matter, and reports without an id are ignored.
    """
    deliveries = materialize(
        stage.readable.select("path", "file_id", file_recency_key().alias("recency"))
    )
    with_previous = with_preceding_aggregate(
        deliveries,
        ["path"],
        ["recency"],
        "recency",
        F.max,
        HotKeys.find(deliveries, "path"),
    )
    redeliveries = materialize(
        with_previous.selectExpr(
            "path", "file_id", "preceding.file_id AS previous_file_id"
        ).dropna()
    )
    compared_files = redeliveries.selectExpr(
        "file_id AS repeat_id",
        "stack(2, file_id, true, previous_file_id, false) AS (file_id, is_repeat)",
    )

    fields = [
        quoted(name) for name in stage.reports.columns if name not in PROVENANCE_COLUMNS
    ]
    digest = xxhash64(to_json(struct(*fields))).cast("decimal(28,0)")
    counts = (
        stage.reports.where(col(CASE_ID).isNotNull())
        .select("file_id", CASE_ID, digest.alias("digest"))
        .join(compared_files, "file_id")
        .groupBy("repeat_id", CASE_ID)
        .agg(
            expr("sum(if(is_repeat, digest, NULL)) AS now"),
            expr("sum(if(is_repeat, NULL, digest)) AS before"),
        )
        .groupBy(col("repeat_id").alias("file_id"))
        .agg(
            count_if(isnull("before")).alias("n_added"),
            count_if(isnull("now")).alias("n_removed"),
            count_if(col("now") != col("before")).alias("n_changed"),
            count_if(col("now") == col("before")).alias("n_kept"),
        )
    )
    return redeliveries.join(counts, "file_id", "left").fillna(0)
