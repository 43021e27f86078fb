"""Detect bad cases: reports with an ambiguous drug entry.

The catalogue lookup enriches a drug entry with every match for the reported name. If it returns several
routes, or many manufacturers or product types, the actual product can't be identified, and the case would
be unreliable training data.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    least,
    lit,
    sort_array,
    try_divide,
    when,
)

from casemill.functions.nested import list_length
from casemill.operators.shaping import with_null_row
from casemill.schema import CASE_ID


@dataclass(frozen=True)
class ListLimits:
    """Length limits for the product arrays. A drug entry at or above any limit is considered ambiguous."""

    product_type: int = 5
    manufacturer_name: int = 5
    route: int = 2

    def reached(self, product: Column | None = None) -> dict[str, Column]:
        """Return whether each array reaches its limit, in a flat drug row or in a nested `product` struct."""
        return {
            name: list_length(name if product is None else product[name]) >= limit
            for name, limit in asdict(self).items()
        }

    def entry_offends(self, product: Column | None = None) -> Column:
        """Return whether a drug entry reaches any limit. The result is never null."""
        return reduce(
            lambda acc, condition: acc | condition, self.reached(product).values()
        )

    def report_offends(self) -> Column:
        """Return whether any drug entry in a nested report reaches a limit. The result is never null."""
        return coalesce(
            exists("patient.drug.product", lambda product: self.entry_offends(product)),
            lit(False),
        )


DEFAULT_LIMITS = ListLimits()


def find_limit_violations(
    drugs: DataFrame, limits: ListLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the drug rows that reach a limit. The input arrays must not have been truncated."""
    return drugs.where(limits.entry_offends())


def case_ids(df: DataFrame) -> DataFrame:
    """Return the distinct non-null case IDs in a DataFrame."""
    return df.select(CASE_ID).where(col(CASE_ID).isNotNull()).distinct()


def summarize_violations(
    drugs: DataFrame, limits: ListLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return one row per bad case with its violation count, the limits reached and the affected products."""
    limit_reached = limits.reached()
    drugs = drugs.where(col(CASE_ID).isNotNull())
    violations = (
        find_limit_violations(drugs, limits)
        .groupBy(CASE_ID)
        .agg(
            count("*").alias("n_offending"),
            bool_or(limit_reached["product_type"]).alias("by_product_type"),
            bool_or(limit_reached["manufacturer_name"]).alias("by_manufacturer"),
            bool_or(limit_reached["route"]).alias("by_route"),
            sort_array(collect_set("medicinalproduct")).alias("products"),
        )
    )
    return (
        drugs.groupBy(CASE_ID)
        .agg(count("*").alias("n_entries"))
        .join(violations, CASE_ID)
    )


def limit_sensitivity(
    cases: DataFrame,
    drugs: DataFrame,
    type_limits: Sequence[int] = range(2, 8),
    manufacturer_limits: Sequence[int] = range(2, 8),
    route_limits: Sequence[int] = range(2, 5),
) -> DataFrame:
    """Compute the cases, deaths and share of `cases` that each combination of limits would exclude.

    Only a case's maximum array lengths matter, capped at the highest candidate limit. Cases are therefore
    pre-aggregated into a histogram of a few hundred bins before the combinations are evaluated.
    """
    grid = {
        "type_limit": ("product_type", type_limits),
        "manufacturer_limit": ("manufacturer_name", manufacturer_limits),
        "route_limit": ("route", route_limits),
    }
    max_lengths = drugs.groupBy(CASE_ID).agg(
        *[
            F.max(least(list_length(name), lit(max(candidates)))).alias(name)
            for name, candidates in grid.values()
        ]
    )
    histogram = (
        cases.join(max_lengths, CASE_ID, "left")
        .groupBy(*[name for name, _ in grid.values()])
        .agg(count("*").alias("cases"), count_if("died").alias("deaths"))
    )
    bins = with_null_row(histogram)
    is_bad = lit(False)
    for limit_col, (name, candidates) in grid.items():
        bins = bins.withColumn(limit_col, explode(lit(list(candidates))))
        is_bad |= col(name) >= col(limit_col)
    bad_cases, bad_deaths = (
        F.sum(when(is_bad, col(metric)).otherwise(0)) for metric in ("cases", "deaths")
    )
    return bins.groupBy(*grid).agg(
        bad_cases.alias("bad_cases"),
        bad_deaths.alias("bad_deaths"),
        try_divide(bad_cases, F.sum("cases")).alias("bad_share"),
    )
