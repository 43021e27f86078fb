"""Case versioning: latest reports, validity periods and point-in-time snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    isnull,
    lead,
    lit,
    struct,
    unix_date,
)

from casemill.functions.dates import (
    parse_date,
    quarter_from_number,
    quarter_number,
    ntz_to_timestamp,
)
from casemill.functions.values import report_version, is_death_report
from casemill.operators.bad_cases import DEFAULT_LIMITS, ListLimits, case_ids
from casemill.operators.skew import HotKeys, with_preceding_aggregate
from casemill.schema import CASE_ID


def recency(*payload_cols: Column | str) -> Column:
    """Build a sort key of version, delivery time and delivery ID, whose maximum is a case's latest delivery.

    `payload_cols` are appended to the struct so that an aggregation can select their latest values without a window.
    """
    return struct(
        report_version().alias("version"), "delivered_at", "delivery_id", *payload_cols
    )


def get_latest_reports(patients: DataFrame) -> DataFrame:
    """Return the latest full archived row per case, with `n_rows`, the case's row count before deduplication.

    Rows are ranked by highest version, then latest receipt date, then reported death, then country in ascending order.
    """
    receipt_day = unix_date(parse_date("receiptdate"))
    sort_keys = [
        -report_version(),
        receipt_day.isNull(),
        -receipt_day,
        ~is_death_report(),
        isnull("occurcountry"),
        "occurcountry",
    ]
    latest_row = F.min(struct(*sort_keys, struct("*").alias("row")))["row"]
    per_case = patients.where(col(CASE_ID).isNotNull()).groupBy(CASE_ID)
    return per_case.agg(latest_row.alias("row"), count("*").alias("n_rows")).select(
        "row.*", "n_rows"
    )


def build_validity_periods(deliveries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the deliveries that increased a case's version, each valid until the next.

    Only a version's first delivery can take effect, and only if no higher version arrived before it. It is then
    superseded by the earliest delivery of a higher version, so one running minimum gives both the filter and `valid_to`.
    """
    keyed_df = deliveries.where(col(CASE_ID).isNotNull())
    arrival = struct("delivered_at", "delivery_id", is_death_report().alias("died"))
    first_deliveries = keyed_df.groupBy(CASE_ID, report_version().alias("version")).agg(
        F.min(arrival).alias("first")
    )
    hot_keys = HotKeys.find(keyed_df, CASE_ID)
    candidates = with_preceding_aggregate(
        first_deliveries, [CASE_ID], [desc("version")], "first", F.min, hot_keys
    )
    return candidates.where(
        col("preceding").isNull() | (col("first") < col("preceding"))
    ).select(
        CASE_ID,
        "version",
        "first.delivery_id",
        "first.died",
        ntz_to_timestamp("first.delivered_at").alias("valid_from"),
        ntz_to_timestamp("preceding.delivered_at").alias("valid_to"),
    )


def restated_quarters(deliveries: DataFrame, patients: DataFrame) -> DataFrame:
    """Count reports, cases and archived cases by delivery quarter and quarter of first receipt."""
    per_case = deliveries.groupBy(
        CASE_ID,
        quarter_number("delivered_at").alias("delivered"),
        quarter_number(parse_date("receivedate")).alias("received"),
    ).count()
    archived_ids = case_ids(patients).withColumn("archived", lit(True))
    delivered = col("delivered")
    received = col("received")
    return (
        per_case.join(archived_ids, CASE_ID, "left")
        .groupBy(
            quarter_from_number(delivered).alias("delivery_quarter"),
            quarter_from_number(received).alias("received_quarter"),
            (delivered - received).alias("quarters_late"),
        )
        .agg(
            F.sum("count").alias("n_reports"),
            count(CASE_ID).alias("n_cases"),
            count("archived").alias("n_archived_cases"),
        )
    )


def quarter_end_breakdowns(
    deliveries: DataFrame, feature: str, limits: ListLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count cases and deaths per value of a top-level field, as of the end of each quarter with a delivery.

    Each case uses its latest delivery at that point and is excluded while that delivery violates `limits`. Cases
    are aggregated by validity interval first, so only the counts are exploded per quarter. Window and array sizes
    are bounded by the number of quarters.
    """
    delivery_quarter = quarter_number("delivered_at")
    state = recency(
        col(feature).alias("value"),
        is_death_report().alias("died"),
        limits.report_offends().alias("bad"),
    )
    case_window = Window.partitionBy(CASE_ID).orderBy("since")
    interval_counts = (
        deliveries.where(col(CASE_ID).isNotNull())
        .select(CASE_ID, delivery_quarter.alias("since"), state.alias("state"))
        .groupBy(CASE_ID, "since")
        .agg(F.max("state").alias("state"))
        .withColumns(
            {
                "state": F.max("state").over(case_window),
                "until": lead("since").over(case_window),
            }
        )
        .where(~col("state.bad"))
        .groupBy("since", "until", col("state.value").alias(feature))
        .agg(count("*").alias("cases"), count_if("state.died").alias("deaths"))
    )
    snapshot_quarter = col("quarter")
    return (
        interval_counts.withColumn(
            "quarters", deliveries.agg(collect_set(delivery_quarter)).scalar()
        )
        .withColumn("quarter", explode("quarters"))
        .where(
            (snapshot_quarter >= col("since"))
            & (col("until").isNull() | (snapshot_quarter < col("until")))
        )
        .groupBy(quarter_from_number(snapshot_quarter + 1).alias("as_of"), feature)
        .agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    )
