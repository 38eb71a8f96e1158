"""Shared table specs, input readers and scratch workspace for the employee jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimhistory.jobs.ingest import CsvExtract
from dimhistory.jobs.load import Loader
from dimhistory.runtime import create_scratch_dir
from dimhistory.sources.csv_files import CsvLayout
from dimhistory.sources.folder import FolderTable
from dimhistory.sources.histories import FolderHistory
from dimhistory.sources.line_tables import LineFileLayout
from dimhistory.spec import DimensionSpec, FactSpec, FeedSpec

NAME_COLUMNS = ("first_name", "last_name")
EMPLOYEE_SPEC = DimensionSpec(keys=["id"], tracked=["company", "role"])
ATTRIBUTE_COLUMNS = (*NAME_COLUMNS, *EMPLOYEE_SPEC.tracked)

# The same dimension with the column names used by exports and the legacy history.
EXPORT_SPEC = replace(
    EMPLOYEE_SPEC, surrogate_key="sk_customer_id", current_flag="current_flag"
)

COMPANY_SPEC = DimensionSpec(
    ["company"], ["parent_company", "sector"], surrogate_key="company_sk"
)
FEED_SPEC = FeedSpec()
TIMESHEET_SPEC = FactSpec(fact_id="entry_id", keys=["employee_id"], time="worked_at")

EXTRACT_LAYOUT = CsvLayout(
    StructType(
        [
            StructField("id", LongType()),
            *(StructField(name, StringType()) for name in ATTRIBUTE_COLUMNS),
        ]
    ),
    EMPLOYEE_SPEC.keys,
    line_end="\r\n",
)

# The initial delivery, whose files have a header row, and its as-of timestamp.
FIRST_DELIVERY = "initial"
FIRST_LOAD_TIME = "2023-12-15 00:00:00"

# As-of timestamp of the ``employees`` table.
LOAD_TIME = "2024-01-01 00:00:00"

SNAPSHOT_DATE = "snapshot_date"

# Tables the job writes: the landed snapshot, the history, its staging copy and rejected CSV lines.
SOURCE_TABLE = "source_scd"
TARGET_TABLE = "dest_scd"
STAGING_TABLE = "incremental"
REJECTED_LINES_TABLE = "rejected_lines"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``employee_history`` with the source columns first."""
    history = read_table(spark, data_dir, "employee_history")
    return history.selectExpr(
        *EMPLOYEE_SPEC.keys, *ATTRIBUTE_COLUMNS, *EMPLOYEE_SPEC.metadata
    )


class Workspace:
    """A new scratch directory on shared storage for the tables written by a single run."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._root = create_scratch_dir(spark, "workspace")

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def table(self, name: str) -> FolderTable:
        return FolderTable(self.spark, self.path(name))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table with ``df`` and read it back."""
        table = self.table(name)
        table.overwrite(df)
        return table.read()

    def loader(
        self, spec: DimensionSpec = EMPLOYEE_SPEC, name: str = TARGET_TABLE
    ) -> Loader:
        """Create a loader with its history and quarantine tables in this workspace."""
        target = FolderHistory(self.spark, self.path(name), spec)
        return Loader(target, self.table(f"{name}_quarantine"))

    def adopt(self, history: DataFrame, spec: DimensionSpec = EMPLOYEE_SPEC) -> Loader:
        """Copy ``history`` into this workspace and return a loader for it.

        Backdating is allowed because the timestamps came from another system's clock.
        """
        loader = self.loader(spec)
        loader.target.replace(history)
        return replace(loader, allow_backdating=True)

    def extract(self, data_dir: str, delivery: str = FIRST_DELIVERY) -> CsvExtract:
        """Write one ``employee_csv_lines`` delivery as a CSV extract that quarantines invalid lines."""
        lines = read_table(self.spark, data_dir, "employee_csv_lines")
        lines = lines.where(F.col("delivery") == delivery)
        files = LineFileLayout(self.path(delivery), ["file_name"])
        files.write(lines, EXTRACT_LAYOUT)
        has_header = delivery == FIRST_DELIVERY
        quarantine = self.table(REJECTED_LINES_TABLE)
        return CsvExtract(
            self.spark, files.path, EXTRACT_LAYOUT, has_header, quarantine, origin=files
        )
