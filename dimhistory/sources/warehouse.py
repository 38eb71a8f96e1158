"""Warehouse tables, identified by project, dataset and name."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.columns import quoted
from dimhistory.runtime import create_scratch_dir
from dimhistory.sources.folder import FolderTable
from dimhistory.sources.tables import ConnectorTable, StagedTable


@dataclass(frozen=True)
class Dataset(ABC):
    """A group of warehouse tables, with a staging folder for overwrites."""

    spark: SparkSession
    format: str
    project: str
    name: str
    temporary_location: str

    def table(self, name: str) -> DatasetTable:
        return DatasetTable(self, name)

    def staged_table(self, name: str) -> StagedTable:
        """Return the table, wrapped so it can be safely overwritten with rows read from it."""
        staging_path = f"{self.temporary_location}/{self.project}/{self.name}/{name}"
        return StagedTable(self.table(name), FolderTable(self.spark, staging_path))

    def has(self, table: str) -> bool:
        """Return whether the table exists in the dataset. Listing errors are propagated."""
        return not self.list_tables().where(F.col("table_name") == table).isEmpty()

    @abstractmethod
    def list_tables(self) -> DataFrame:
        """Return the ``table_name`` of each table in the dataset."""

    @abstractmethod
    def read(self, table: str) -> DataFrame: ...

    @abstractmethod
    def overwrite(self, table: str, rows: DataFrame) -> None: ...


@dataclass(frozen=True)
class DatasetTable:
    """A single table in a dataset."""

    dataset: Dataset
    name: str

    def exists(self) -> bool:
        return self.dataset.has(self.name)

    def read(self) -> DataFrame:
        return self.dataset.read(self.name)

    def overwrite(self, rows: DataFrame) -> None:
        self.dataset.overwrite(self.name, rows)


class CatalogDataset(Dataset):
    """A namespace in one of the session's catalogs; ``project`` is the catalog's name."""

    def has(self, table: str) -> bool:
        return super().has(table.lower())

    def list_tables(self) -> DataFrame:
        tables_df = self.spark.sql(f"SHOW TABLES IN {self._path()}").where(
            "NOT isTemporary"
        )
        return tables_df.select(F.lower("tableName").alias("table_name"))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._path(table))

    def overwrite(self, table: str, rows: DataFrame) -> None:
        rows.write.format(self.format).mode("overwrite").saveAsTable(self._path(table))

    def _path(self, *table: str) -> str:
        return ".".join(map(quoted, (self.project, self.name, *table)))


class BigQueryDataset(Dataset):
    """A BigQuery dataset. The session must provide the connector JAR and credentials."""

    def list_tables(self) -> DataFrame:
        tables_view = f"`{self.project}.{self.name}.INFORMATION_SCHEMA.TABLES`"
        return self.query(f"SELECT table_name FROM {tables_view}")

    def query(self, sql: str) -> DataFrame:
        """Run a SQL query in BigQuery and return the result."""
        view_options = {"viewsEnabled": "true", "materializationDataset": self.name}
        return self._connector(query=sql, **view_options).read()

    def read(self, table: str) -> DataFrame:
        return self._connector(table=f"{self.project}.{self.name}.{table}").read()

    def overwrite(self, table: str, rows: DataFrame) -> None:
        self._connector(table=f"{self.project}.{self.name}.{table}").overwrite(rows)

    def _connector(self, **options: str) -> ConnectorTable:
        write_options = {"temporaryGcsBucket": urlparse(self.temporary_location).netloc}
        options = {"parentProject": self.project, **options}
        return ConnectorTable(self.spark, self.format, options, write_options)


def get_warehouse_dataset(
    spark: SparkSession, format: str, project: str, name: str, temporary_location: str
) -> Dataset:
    """Return a BigQuery dataset if ``format`` is ``bigquery``, otherwise a catalog dataset."""
    dataset_cls = BigQueryDataset if format == "bigquery" else CatalogDataset
    return dataset_cls(spark, format, project, name, temporary_location)


@contextmanager
def scratch_dataset(
    spark: SparkSession, prefix: str, format: str = "parquet"
) -> Iterator[Dataset]:
    """Yield a new, empty dataset in the session's catalog and shared folder; drop it on exit."""
    folder = create_scratch_dir(spark, "dataset")
    name = f"{prefix}_{uuid4().hex}"
    location = f"{folder}/tables".replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA spark_catalog.{quoted(name)} LOCATION '{location}'")
    try:
        yield get_warehouse_dataset(
            spark, format, "spark_catalog", name, f"{folder}/staging"
        )
    finally:
        spark.sql(f"DROP SCHEMA spark_catalog.{quoted(name)} CASCADE")
