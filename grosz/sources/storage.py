"""Where jobs write, and the typed table writers.

Written tables go under the cluster's shared folder, the session's
``spark.checkpoint.dir``; when that is unset, under the session's warehouse
folder, which a cluster keeps on shared storage.  Each job run takes a fresh
sub-folder, so concurrent or repeated runs never overwrite each other's
output, and a failed run leaves earlier tables as they were.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grosz.schema import TableSpec


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or a folder in its warehouse when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_grosz")
    return root


def ensure_checkpointing(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint folder under the shared root if it has none."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_root(spark), "checkpoints"))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Later steps read the stored rows, so a lost executor costs a re-read,
    not a recomputation of the shuffles above, and non-deterministic
    steps (sampled range bounds) are fixed once.
    """
    ensure_checkpointing(df.sparkSession)
    return df.checkpoint(eager=True)


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "grosz", label, uuid.uuid4().hex)


def conform(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the spec's columns in order, cast to the declared types.

    A column absent from ``df`` is an error; extra columns are an error too,
    because a silent drop would lose data.
    """
    missing = [c for c in spec.column_names if c not in df.columns]
    extra = [c for c in df.columns if c not in spec.column_names]
    if missing or extra:
        raise ValueError(f"{spec.name}: missing columns {missing}, unknown columns {extra}")
    return df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _located(spark: SparkSession, path: str):
    """A path for Hadoop's file systems, and the one that holds it."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(spark._jsc.hadoopConfiguration())


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """The names of the files and folders in ``folder``, none if it does not exist."""
    location, store = _located(spark, folder)
    return [f.getPath().getName() for f in store.listStatus(location)] if store.exists(location) else []


def write_text(spark: SparkSession, text: str, path: str) -> None:
    """Write a small new text file."""
    location, store = _located(spark, path)
    out = store.create(location, False)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    location, store = _located(spark, path)
    stream = store.open(location)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished write has left a table at ``path``; an unreadable store is an error, not a no."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def staging_dir(path: str) -> str:
    """A new folder beside ``path``, for a table that :func:`publish` moves there or :func:`discard` removes."""
    return f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"


def publish(spark: SparkSession, staging: str, path: str) -> None:
    """Make the finished table in ``staging`` the one at ``path``, in one step; there must be none yet."""
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (staging, path))
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if store.exists(target) or not store.rename(source, target):
        raise FileExistsError(f"cannot publish {staging} as {path}")


def discard(spark: SparkSession, staging: str) -> None:
    """Remove a staging folder that this run has made."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(staging)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def any_written(spark: SparkSession, path: str) -> bool:
    """Whether a finished write has left a table in a folder of ``path``."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(path, "*/_SUCCESS")
    return bool(marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks))


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest finished version that :func:`write_version` left at ``path``, if any."""
    numbers = _versions(spark, path)
    return next((v for n in sorted(numbers, reverse=True) if is_written(spark, v := _version(path, n))), None)


def write_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the newest version of the table at ``path``; earlier ones stay as they are.

    A version counts once its write has finished, so a failed write leaves the one before in force.
    """
    version = _version(path, max(_versions(df.sparkSession, path), default=0) + 1)
    write_parquet(df, version)
    return version


def _version(path: str, number: int) -> str:
    return os.path.join(path, f"version-{number:06}")


def _versions(spark: SparkSession, path: str) -> list[int]:
    return [int(n.removeprefix("version-")) for n in file_names(spark, path) if n.startswith("version-")]


def read_back(spark: SparkSession, path: str, spec: TableSpec | None = None) -> DataFrame:
    r = spark.read
    if spec is not None:
        r = r.schema(spec.schema)
    return r.parquet(path)
