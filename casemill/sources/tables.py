"""Read the input tables at `<folder>/<name>.parquet`, each a Parquet file or a folder of Parquet files."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from casemill.functions.dates import timestamp_to_utc_ntz
from casemill.sources.landing import ReportFiles


class InputTables:
    """The archive tables (patients, drugs, reactions) and the two feeds, each loaded lazily on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def patients(self) -> DataFrame:
        """One row per archived report, with raw string values."""
        return self.read("patients")

    @cached_property
    def drugs(self) -> DataFrame:
        """One row per archived drug entry, with its full product lists."""
        return self.read("drugs")

    @cached_property
    def reactions(self) -> DataFrame:
        """One row per archived reaction entry."""
        return self.read("reactions")

    @cached_property
    def case_reports(self) -> DataFrame:
        """One row per delivery of a single nested report."""
        return self.read("case_reports")

    @cached_property
    def report_files(self) -> DataFrame:
        """One row per delivery of a JSON file, with its raw text."""
        return self.read("report_files")

    @property
    def files(self) -> ReportFiles:
        """The `report_files` table wrapped as `ReportFiles` for loading."""
        return ReportFiles.of(self.report_files)

    def read(self, name: str) -> DataFrame:
        """Read a table's current contents as a batch DataFrame."""
        return _timestamps_to_utc(
            self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        )

    def stream(self, name: str, max_bytes_per_batch: int = 32 << 30) -> DataFrame:
        """Read a table as a stream that picks up new Parquet files and splits a backlog into micro-batches."""
        schema = self.spark.read.parquet(f"{self.folder}/{name}.parquet").schema
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", max_bytes_per_batch
        )
        # The streaming file source only accepts a single file through a glob pattern, so wrap the name in braces.
        return _timestamps_to_utc(reader.parquet(f"{self.folder}/{{{name}.parquet}}"))


def _timestamps_to_utc(df: DataFrame) -> DataFrame:
    if ("delivered_at", "timestamp") in df.dtypes:
        return df.withColumn("delivered_at", timestamp_to_utc_ntz("delivered_at"))
    return df
