"""Update a stored breakdown incrementally as reports are added, avoiding a full recomputation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, expr, lit, when

from casemill.functions.nested import list_length
from casemill.functions.values import is_death_report
from casemill.operators.bad_cases import (
    DEFAULT_LIMITS,
    ListLimits,
    find_limit_violations,
)
from casemill.operators.key_filter import bloom_prefilter
from casemill.operators.shaping import union_all
from casemill.operators.skew import lookup_join_with_counts
from casemill.schema import CASE_ID
from casemill.sources.store import Update

BREAKDOWN = "breakdown"
CASE_STATES = "case_states"
CASE_VALUES = "case_values"

# Case states in ascending order. Reports are never retracted, so a case's state never decreases.
UNREPORTED, ALIVE, DEAD, BAD = range(4)


@dataclass(frozen=True)
class IncrementalBreakdown:
    """Maintain case and death counts per value of a `feature` in the `entries` array (`drug` or `reaction`).

    Alongside the breakdown, two append-only tables track each case's state and distinct values. Each update
    filters them to the affected cases during the scan, subtracts those cases' previous contributions and adds
    their current ones. Adding reports is therefore idempotent.
    """

    entries: str
    feature: str
    limits: ListLimits = DEFAULT_LIMITS

    def add_archive(
        self,
        update: Update,
        patients: DataFrame,
        drugs: DataFrame,
        feature_df: DataFrame,
    ) -> None:
        """Update the breakdown from flat, raw tables; `feature_df` is the table containing the feature column."""
        states = [
            patients.select(
                CASE_ID, when(is_death_report(), DEAD).otherwise(ALIVE).alias("state")
            ),
            find_limit_violations(drugs, self.limits).select(
                CASE_ID, lit(BAD).alias("state")
            ),
            feature_df.select(
                CASE_ID, lit(UNREPORTED).alias("state"), lit(1).alias("entries")
            ),
        ]
        self._add(update, union_all(states), feature_df.select(CASE_ID, self.feature))

    def add_reports(self, update: Update, reports: DataFrame) -> None:
        """Update the breakdown from nested reports."""
        state = (
            when(self.limits.report_offends(), BAD)
            .when(is_death_report(), DEAD)
            .otherwise(ALIVE)
        )
        feature_path = f"patient.{self.entries}.{self.feature}"
        states = reports.select(
            CASE_ID, state.alias("state"), list_length(feature_path).alias("entries")
        )
        self._add(
            update,
            states,
            reports.select(CASE_ID, explode(feature_path).alias(self.feature)),
        )

    def _add(self, update: Update, states: DataFrame, values: DataFrame) -> None:
        """Apply a batch, storing each case's `entries` count with its state to detect hot keys without recounting."""
        store = update.store
        has_id = col(CASE_ID).isNotNull()
        breakdown_exists = BREAKDOWN in store
        states = states.where(has_id).withColumns(
            {"before": lit(UNREPORTED), "added": lit(True)}
        )
        if breakdown_exists:
            previous_states = bloom_prefilter(store.read(CASE_STATES), states, CASE_ID)
            states = union_all(
                [
                    states,
                    previous_states.selectExpr(
                        CASE_ID, "state", "state AS before", "entries"
                    ),
                ]
            )
        merged_states = states.groupBy(CASE_ID).agg(
            *[F.max(name).alias(name) for name in ("state", "before", "added")],
            expr("sum(entries) FILTER (WHERE added) AS entries"),
            F.sum("entries").alias("all_entries"),
        )
        update.append(CASE_STATES, merged_states.where("added").drop("added"))

        cases = update.written(CASE_STATES)
        values = values.where(has_id).withColumn("known", lit(False))
        if breakdown_exists:
            previous_values = bloom_prefilter(
                store.read(CASE_VALUES).where(~col("known")), cases, CASE_ID
            )
            values = values.unionByName(
                previous_values.select(CASE_ID, self.feature, lit(True).alias("known"))
            )
        joined = lookup_join_with_counts(values, cases, CASE_ID, count="all_entries")
        case_values = joined.groupBy(CASE_ID, self.feature, "state", "before").agg(
            bool_or("known").alias("known")
        )
        deltas = case_values.where(
            ~col("known") | (col("state") != col("before"))
        ).select(
            CASE_ID,
            self.feature,
            "known",
            _count_delta(ALIVE, DEAD).alias("cases"),
            _count_delta(DEAD).alias("deaths"),
        )
        update.append(CASE_VALUES, deltas)

        counts = union_all(
            [
                update.written(CASE_VALUES),
                *([store.read(BREAKDOWN)] if breakdown_exists else []),
            ]
        )
        totals = counts.groupBy(self.feature).agg(
            F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")
        )
        update.replace(BREAKDOWN, totals.where(col("cases") > 0))


def _count_delta(*states: int) -> Column:
    """Return the delta (-1, 0 or 1) a case contributes to a feature value's count of cases in any of `states`."""
    is_counted = col("state").isin(*states)
    was_counted = col("known") & col("before").isin(*states)
    return is_counted.cast("long") - was_counted.cast("long")
