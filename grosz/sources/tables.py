"""Reading ledger tables with their declared schema.

A ledger lives in one folder (a namespace): one Parquet table per name.
Reports take a :class:`Ledger`, a lazy set of DataFrames; nothing is read
until an action runs, so Catalyst prunes columns and pushes filters into
each scan.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from grosz.schema import ALL_TABLES, FACT, TableSpec
from grosz.sources.manifest import Manifest, read_manifest

FOOTER_THREADS = 32


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the ledger folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def table_paths(base: str, name: str, manifest: Manifest | None) -> list[str]:
    """Where the rows of ``name`` lie: the folders that the manifest names, else the table in ``base``."""
    return manifest.tables.get(name, []) if manifest else [table_path(base, name)]


def read_declared(spark: SparkSession, paths: list[str], spec: TableSpec) -> DataFrame:
    """Read a Parquet table with the spec's schema (no inference, no footer merge)."""
    return spark.read.schema(spec.schema).parquet(*paths)


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def schema_mismatches(stored: T.StructType, spec: TableSpec) -> list[str]:
    """Differences between a stored schema and the declared one, as messages."""
    problems = []
    stored_cols = [(f.name, _type_name(f.dataType)) for f in stored.fields]
    declared = [(c.name, _type_name(c.dtype)) for c in spec.columns]
    names_stored = [n for n, _ in stored_cols]
    names_declared = [n for n, _ in declared]
    for n in names_declared:
        if n not in names_stored:
            problems.append(f"missing column {n}")
    for n in names_stored:
        if n not in names_declared:
            problems.append(f"undeclared column {n}")
    types_stored = dict(stored_cols)
    for n, t in declared:
        if n in types_stored and types_stored[n] != t:
            problems.append(f"column {n} is {types_stored[n]}, declared {t}")
    if not problems and names_stored != names_declared:
        problems.append(f"column order {names_stored} differs from {names_declared}")
    return problems


class SchemaMismatch(ValueError):
    pass


def files_lacking_columns(spark: SparkSession, files: list[str], spec: TableSpec) -> list[str]:
    """Declared columns that single files lack, as messages, from the footers of all files."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()

    def lacking(file: str) -> str | None:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(jvm.org.apache.hadoop.fs.Path(file), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            columns = reader.getFileMetaData().getSchema()
            absent = [c for c in spec.column_names if not columns.containsField(c)]
        finally:
            reader.close()
        return f"{file} lacks {', '.join(absent)}" if absent else None

    with ThreadPoolExecutor(FOOTER_THREADS) as pool:
        return [message for message in pool.map(lacking, files) if message]


def scan_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one ledger table by name, failing if any of its files disagrees with the spec.

    The stored schema is merged from every file's Parquet footer (Spark reads
    the footers in a distributed job, and files with conflicting types fail
    the merge); the merged column names and types must equal the
    declaration, in order.  As a merged schema hides a column that only some
    files lack, each file is then checked for all columns.  Rows are returned
    as stored: no trimming, no deduplication, no NULL replacement.
    """
    spec = ALL_TABLES[name]
    paths = table_paths(base, name, read_manifest(spark, base))
    merged = spark.read.option("mergeSchema", "true").parquet(*paths)
    problems = schema_mismatches(merged.schema, spec) or files_lacking_columns(spark, merged.inputFiles(), spec)
    if problems:
        raise SchemaMismatch(f"{', '.join(paths)}: " + "; ".join(problems))
    return read_declared(spark, paths, spec)


@dataclass
class Ledger:
    """The named tables of one ledger, as lazy DataFrames."""

    spark: SparkSession
    tables: dict[str, DataFrame]
    base: str | None = None
    manifest: Manifest | None = None

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    @property
    def fact(self) -> DataFrame:
        return self.tables[FACT]

    def replace(self, **tables: DataFrame) -> "Ledger":
        """A ledger with some tables swapped, e.g. the fact read from another copy."""
        return Ledger(self.spark, {**self.tables, **tables}, self.base, self.manifest)


def load_ledger(spark: SparkSession, base: str, names=None) -> Ledger:
    """Open the ledger in folder ``base`` with every table's declared schema, as its newest manifest has it, if any."""
    names = list(names) if names is not None else list(ALL_TABLES)
    manifest = read_manifest(spark, base)
    tables = {n: read_declared(spark, table_paths(base, n, manifest), ALL_TABLES[n]) for n in names}
    return Ledger(spark, tables, base, manifest)


def scan_catalog_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read ``namespace.name`` from the session catalog, failing if it disagrees with its spec.

    For tables stored with :func:`grosz.plans.tables.write_ledger_table`.
    """
    spec = ALL_TABLES[name]
    df = spark.table(f"`{namespace}`.`{name}`")
    problems = schema_mismatches(df.schema, spec)
    if problems:
        raise SchemaMismatch(f"{namespace}.{name}: " + "; ".join(problems))
    return df
