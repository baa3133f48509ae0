"""Ledgers that change: a manifest names the folders of every table.

A change writes its rows to new folders first.  Then one small file, the next
manifest, is moved into place and names them.  So readers see all tables of a
change or none of them, a failed run leaves the ledger as it was, and appended
rows cost no copy of the table they join.

A ledger's home can start from the tables of another folder, which are named
where they lie and never written to.  :func:`grosz.sources.tables.load_ledger`
opens a home like any other ledger folder, so every report sees its changes.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from grosz.sources.storage import file_names, publish, read_text, staging_dir, write_parquet, write_text

MANIFESTS = "_manifests"
SUFFIX = ".parquet"


class LedgerChanged(RuntimeError):
    """Another job changed the ledger since this one read it; nothing of this job took effect."""


@dataclass(frozen=True)
class Manifest:
    home: str
    number: int
    tables: dict[str, list[str]]

    def read(self, spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
        """The rows of ``table``, none if the ledger has no such table yet."""
        if table not in self.tables:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(*self.tables[table])


def _file(home: str, number: int) -> str:
    return os.path.join(home, MANIFESTS, f"{number:09}.json")


def read_manifest(spark: SparkSession, home: str) -> Manifest | None:
    """The newest manifest of the ledger at ``home``; None if its folder has none."""
    numbers = [int(n.removesuffix(".json")) for n in file_names(spark, os.path.join(home, MANIFESTS)) if n.endswith(".json")]
    if not numbers:
        return None
    return Manifest(home, max(numbers), json.loads(read_text(spark, _file(home, max(numbers)))))


def _publish(spark: SparkSession, manifest: Manifest) -> Manifest:
    path = _file(manifest.home, manifest.number)
    staging = staging_dir(path)
    write_text(spark, json.dumps(manifest.tables, indent=1), staging)
    try:
        publish(spark, staging, path)
    except FileExistsError as e:
        raise LedgerChanged(f"{manifest.home} was changed by another job; run this one again") from e
    return manifest


def adopt(spark: SparkSession, home: str, base: str) -> Manifest:
    """Start a ledger at ``home`` from the tables in the folder ``base``, which stay where they are."""
    names = [n for n in file_names(spark, base) if n.endswith(SUFFIX)]
    return _publish(spark, Manifest(home, 1, {n.removesuffix(SUFFIX): [os.path.join(base, n)] for n in names}))


def write_part(df: DataFrame, home: str, table: str) -> str:
    """Write rows for ``table`` to a new folder, which no reader sees before :func:`commit` names it."""
    path = os.path.join(home, table, uuid.uuid4().hex)
    write_parquet(df, path)
    return path


def commit(
    spark: SparkSession,
    before: Manifest,
    append: dict[str, str] | None = None,
    replace: dict[str, list[str]] | None = None,
    drop: Collection[str] = (),
) -> Manifest:
    """Name new folders in one step: those in ``append`` join their tables, those in ``replace`` become them.

    Tables in ``drop`` leave the ledger; their folders stay.  ``before`` is the manifest that the change was made from.
    If there is a newer one, this fails.
    """
    tables = {t: paths for t, paths in before.tables.items() if t not in drop} | (replace or {})
    for table, path in (append or {}).items():
        tables[table] = [*tables.get(table, []), path]
    return _publish(spark, Manifest(before.home, before.number + 1, tables))
