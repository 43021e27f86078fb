"""Write and read the feature catalogue, which exploration tools query one feature at a time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from casemill.operators.entities import ENTITIES
from casemill.operators.explorer import Explorer
from casemill.operators.shaping import literal_name_array, stack_tables
from casemill.session import run_concurrently
from casemill.sources.store import Store

FEATURES = "features"
BREAKDOWNS = "breakdowns"

BY_FEATURE = ("table_name", "feature")


def create_explorer(store: Store) -> Explorer:
    """Create an explorer over the four tables written by a load, a refresh or the file stream."""
    return Explorer(
        {table: store.read(table) for table in ENTITIES}, store.read("bad_cases")
    )


def store_catalogue(
    explorer: Explorer, store: Store, count_flags: bool = False
) -> None:
    """Write the feature list and the breakdowns, with one partition per table and feature; see `Explorer.breakdown`."""
    breakdowns = explorer.catalogue(count_flags).hint("rebalance", *BY_FEATURE)
    with store.update() as update:
        run_concurrently(
            store.spark,
            lambda: update.replace(BREAKDOWNS, breakdowns, BY_FEATURE),
            lambda: update.replace(FEATURES, _list_available_features(explorer)),
        )


def read_breakdown(store: Store, feature: str) -> DataFrame:
    """Read a feature's breakdown from its partition. If several tables have the feature, use the last in `ENTITIES`."""
    feature_filter = col("feature") == feature
    table_names = [
        row.table_name for row in store.read(FEATURES).where(feature_filter).collect()
    ]
    if not table_names:
        raise ValueError(f"{feature!r} is not offered as a feature")
    return store.read(BREAKDOWNS).where(
        feature_filter & (col("table_name") == max(table_names, key=ENTITIES.index))
    )


def _list_available_features(explorer: Explorer) -> DataFrame:
    single_row_df = explorer.bad_cases.sparkSession.range(0, 1, numPartitions=1)
    feature_cols = {
        table: explode(literal_name_array(explorer.features(table))).alias("feature")
        for table in explorer.tables
    }
    return stack_tables(
        {
            table: single_row_df.select(feature)
            for table, feature in feature_cols.items()
        }
    )
