"""TOML configuration for loads, with one section per dimension.

Each section contains the ``DimensionSpec`` fields, a ``source``, a ``target``, and optionally a
``quarantine`` directory and other ``Loader`` settings. A source or target is one of:

* Files: ``path``, plus ``format`` and reader ``options`` for a source.
* A validated CSV extract (source only): ``path`` and ``columns``, e.g. ``"id long, name string"``,
  and optionally ``header = false``, ``line_end`` and a ``quarantine`` directory for invalid lines.
  If any line is invalid, missing keys stay open unless ``closes_despite_bad_lines = true``. For
  files written with ``LineFileLayout``, ``parts_by`` lists the columns that identify a file.
* A database table: ``url``, ``schema``, ``table``, and optionally ``options``, ``connections``, and
  either ``split_by`` with its ``bounds`` or a list of ``predicates``.
* A warehouse table: ``format``, ``project``, ``dataset`` and ``table``.

A ``seed`` is a CSV extract used to populate the source table when the target does not exist.

A database or warehouse target also requires a ``staging`` directory, and may set ``copy`` to
another table in the same store. Loads then read the copy and refresh it from the target.

In ``url`` and ``options``, ``${NAME}`` expands to an environment variable, which keeps passwords
out of the file.
"""

from __future__ import annotations

import os
import posixpath
import re
import tomllib
from dataclasses import fields
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from dimhistory.files import Folder
from dimhistory.functions.times import TimeLike
from dimhistory.jobs.ingest import CsvExtract, SeededTable
from dimhistory.jobs.load import Loader, Source
from dimhistory.jobs.series import load_atomically
from dimhistory.operators.revision import ChangeCounts
from dimhistory.sources.csv_files import CsvLayout, FileOrigin
from dimhistory.sources.folder import FolderTable
from dimhistory.sources.histories import FolderHistory, TableHistory
from dimhistory.sources.jdbc import Database, Split
from dimhistory.sources.line_tables import LineFileLayout
from dimhistory.sources.tables import ConnectorTable, MirroredTable, StagedTable, Table
from dimhistory.sources.warehouse import get_warehouse_dataset
from dimhistory.spec import DimensionSpec

Settings = dict[str, Any]


def run_loads(
    spark: SparkSession, path: str, load_time: TimeLike | None = None
) -> dict[str, ChangeCounts]:
    """Load all configured dimensions atomically at one load time. Entry point for schedulers."""
    return load_atomically(spark, read_load_config(spark, path), load_time)


def read_load_config(
    spark: SparkSession, path: str
) -> dict[str, tuple[Loader, Source]]:
    """Return the loader and source for each dimension. A path without a scheme is a local file."""
    folder, filename = posixpath.split(
        path if ":/" in path else f"file:{os.path.abspath(path)}"
    )
    sections = tomllib.loads(Folder(spark, folder).read_text(filename))
    return {name: _build_load(spark, **settings) for name, settings in sections.items()}


def _build_load(
    spark: SparkSession,
    source: Settings,
    target: Settings,
    seed: Settings | None = None,
    quarantine: str | None = None,
    **settings: Any,
) -> tuple[Loader, Source]:
    loader_options = {
        f.name: settings.pop(f.name) for f in fields(Loader) if f.name in settings
    }
    spec = DimensionSpec(**settings)
    loader = Loader(
        _build_target(spark, target, spec),
        _build_quarantine_table(spark, quarantine),
        **loader_options,
    )
    if "columns" in source:
        if seed:
            raise ValueError(
                "a seed fills a source table, so the source cannot be a CSV extract"
            )
        return loader, _build_csv_extract(spark, spec, **source)
    table = _table(spark, source)
    return loader, (
        SeededTable(table, _build_csv_extract(spark, spec, **seed))
        if seed
        else table.read()
    )


def _build_quarantine_table(
    spark: SparkSession, path: str | None
) -> FolderTable | None:
    return None if path is None else FolderTable(spark, path)


def _build_csv_extract(
    spark: SparkSession,
    spec: DimensionSpec,
    path: str,
    columns: str,
    header: bool = True,
    line_end: str | None = None,
    quarantine: str | None = None,
    parts_by: list[str] | None = None,
    **extract_options: bool,
) -> CsvExtract:
    layout = CsvLayout(StructType.fromDDL(columns), spec.keys, line_end)
    quarantine_table = _build_quarantine_table(spark, quarantine)
    origin = LineFileLayout(path, parts_by) if parts_by else FileOrigin()
    return CsvExtract(
        spark, path, layout, header, quarantine_table, origin=origin, **extract_options
    )


def _build_target(
    spark: SparkSession, config: Settings, spec: DimensionSpec
) -> TableHistory:
    if "table" not in config:
        return FolderHistory(spark, config["path"], spec)
    config = {"split_by": spec.surrogate_key, **config}
    table = _table(spark, config)
    if "copy" in config:
        table = MirroredTable(table, _table(spark, {**config, "table": config["copy"]}))
    staged_table = StagedTable(table, FolderTable(spark, _get_staging_path(config)))
    return TableHistory(staged_table, spec, always_rewrite="copy" in config)


def _get_staging_path(config: Settings) -> str:
    if "url" in config:
        return config["staging"]
    return "/".join(config[key] for key in ("staging", "project", "dataset", "table"))


def _table(spark: SparkSession, config: Settings) -> Table:
    if "url" in config:
        connections = config.get("connections", Database.connections)
        database = Database(
            spark,
            _expand_env_vars(config["url"]),
            _resolve_options(config),
            connections,
        )
        split = Split(
            config.get("split_by"), config.get("bounds"), config.get("predicates", ())
        )
        return database.table(config["schema"], config["table"], split)
    if "dataset" in config:
        dataset_args = (
            config["format"],
            config["project"],
            config["dataset"],
            config.get("staging", ""),
        )
        return get_warehouse_dataset(spark, *dataset_args).table(config["table"])
    options = {**_resolve_options(config), "path": config["path"]}
    return ConnectorTable(spark, config.get("format", "parquet"), options)


def _resolve_options(config: Settings) -> dict[str, str]:
    return {
        name: _expand_env_vars(str(value))
        for name, value in config.get("options", {}).items()
    }


def _expand_env_vars(text: str) -> str:
    return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], text)
