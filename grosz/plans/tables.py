"""Storing, reloading and reshaping ledger tables.

Parquet tables take no ``UPDATE``, ``DROP COLUMN`` or in-place overwrite of
a table that is being read, so every change here writes a new version to a
fresh folder and leaves the old one in place.  Checks run on the data before
it is written: a violation fails the job before any file of the new version
exists.  Large intermediate results that are both checked and written are
checkpointed once to the shared folder, so the checks and the write read the
same materialized rows instead of recomputing a shuffle.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grosz.functions import dates as D
from grosz.functions.curves import curve_position
from grosz.operators import constraints as C
from grosz.operators import imports as I
from grosz.operators.hashing import hashed
from grosz.operators.serial import assign_serial_ids, largest_positive_key
from grosz.plans import reports as R
from grosz.schema import (
    FACT,
    IMPORTS,
    LEDGER_V2,
    LEDGER_V3,
    TRANSACTIONS,
    TableSpec,
    referencing_tables,
    v1_spec,
)
from grosz.sources.storage import (
    checkpointed,
    conform,
    discard,
    fresh_dir,
    latest_version,
    publish,
    read_back,
    staging_dir,
    write_parquet,
    write_version,
)
from grosz.sources.tables import Ledger, scan_table

PARTITION_COLUMN = "transaction_year"


class ConstraintViolation(ValueError):
    pass


def _fail_if_any(df: DataFrame, what: str) -> None:
    bad = df.limit(5).collect()
    if bad:
        raise ConstraintViolation(f"{what}: {[r.asDict() for r in bad]}")


# --- typed tables in a namespace -------------------------------------------------------


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{table}")


def check_table(df: DataFrame, spec: TableSpec, parents: dict[str, DataFrame]) -> None:
    """Fail on NULL required columns, overlong strings, bad keys or missing parents."""
    nn = C.not_null_violations(spec.name, df, spec)
    if nn is not None:
        _fail_if_any(nn, f"{spec.name}: NULL in required column")
    tl = C.too_long_violations(spec.name, df, spec)
    if tl is not None:
        _fail_if_any(tl, f"{spec.name}: string over its limit")
    _fail_if_any(C.primary_key_violations(spec.name, df, spec), f"{spec.name}: repeated or NULL key")
    if absent := {r.parent for r in spec.references} - set(parents):
        raise ValueError(f"{spec.name}: its references cannot be checked without {', '.join(sorted(absent))}")
    for fk in C.foreign_key_violations(spec.name, df, spec, parents) if spec.references else []:
        _fail_if_any(fk, f"{spec.name}: reference without parent")


def write_ledger_table(
    spark: SparkSession,
    df: DataFrame,
    spec: TableSpec,
    namespace: str,
    location: str,
    mode: str = "overwrite",
    parents: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Store ``df`` as typed table ``namespace.<spec.name>`` and return it as read back.

    The namespace is created at ``location`` if absent.  Rows are cast to
    the declared types and checked first; any violation raises before a file
    is written.  ``parents`` holds the tables that it refers to; one that is
    missing there is read from the namespace, and has to exist.
    ``overwrite`` writes a new version folder and repoints the table to it in
    one step, so there is always a whole table; ``ignore`` leaves an existing
    table untouched.
    """
    if mode not in ("overwrite", "ignore"):
        raise ValueError("mode must be 'overwrite' or 'ignore'")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(namespace)} LOCATION '{location}'")
    name = f"{_quote(namespace)}.{_quote(spec.name)}"
    if mode == "ignore" and table_exists(spark, namespace, spec.name):
        return spark.table(name)
    typed = conform(df, spec)
    parents = dict(parents or {})
    for parent in {r.parent for r in spec.references} - set(parents):
        if parent == spec.name:
            parents[parent] = typed
        elif table_exists(spark, namespace, parent):
            parents[parent] = spark.table(f"{_quote(namespace)}.{_quote(parent)}")
    check_table(typed, spec, parents)
    version = os.path.join(location, spec.name, f"v-{os.urandom(8).hex()}")
    write_parquet(typed, version)
    if table_exists(spark, namespace, spec.name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{version}'")
    return spark.table(name)


def insert_with_defaults(ledger: Ledger, as_of: dt.datetime = I.DEFAULT_AS_OF) -> DataFrame:
    """Complete partial insert rows; a batch naming an unknown column fails whole."""
    lines = I.complete_lines(I.distinct_lines(ledger[IMPORTS]), I.load_time(as_of))
    bad = lines.groupBy("batch_id").agg(F.max("_unknown_column").alias("bad")).where("bad").select("batch_id")
    ok = lines.join(bad, "batch_id", "left_anti")
    return ok.select(
        "import_id",
        "batch_id",
        *[c for c in TRANSACTIONS.column_names if c != "id_transaction"],
    )


# --- consecutive keys -------------------------------------------------------------------


def assign_import_ids(ledger: Ledger) -> DataFrame:
    """New consecutive ``id_transaction`` per distinct feed line, above the ledger's largest."""
    lines = I.distinct_lines(ledger[IMPORTS]).select("import_id", "received_at", "batch_id")
    start = largest_positive_key(ledger[FACT], "id_transaction")
    numbered = assign_serial_ids(lines, ["received_at", "batch_id", "import_id"], start, "id_transaction")
    return numbered.select("import_id", "id_transaction")


# --- validated load of the feed -------------------------------------------------------------


def feed_dimensions(ledger: Ledger) -> dict[str, DataFrame]:
    return {t: ledger[t] for _, t, _ in I.FEED_REFERENCES}


def import_batch_rejections(ledger: Ledger, as_of: dt.datetime = I.DEFAULT_AS_OF) -> DataFrame:
    """Every rejected batch with each reason and its number of distinct lines."""
    lines = I.validated_lines(ledger[IMPORTS], feed_dimensions(ledger), I.load_time(as_of))
    return I.rejections(lines)


def judged_lines(ledger: Ledger, lines: DataFrame, start: DataFrame) -> DataFrame:
    """The accepted lines as ledger rows with ids after ``start``, beside their import and batch ids."""
    order = ["received_at", "batch_id", "import_id"]
    numbered = assign_serial_ids(I.accepted_lines(lines), order, start, "id_transaction")
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in loaded_schema().fields])


def loaded_schema():
    """Schema of the loaded feed rows: the ledger columns, then import_id and batch_id."""
    return T.StructType(
        TRANSACTIONS.schema.fields
        + [T.StructField("import_id", T.LongType(), True), T.StructField("batch_id", T.LongType(), True)]
    )


# --- truncate and reload ------------------------------------------------------------------


def truncate_reload(
    ledger: Ledger, table: str, rows: DataFrame, order_by: list[str], out_dir: str | None = None
) -> DataFrame:
    """Empty ``table`` and every table reaching it by references, then reload it with keys 1..n.

    The new versions are written under ``out_dir``; the output lists the
    affected tables with their row counts as read back.
    """
    spark = ledger.spark
    out_dir = out_dir or fresh_dir(spark, "reload")
    spec = LEDGER_V2[table]
    key = spec.first_column
    numbered = assign_serial_ids(rows, order_by, 0, "_new_key").drop(key).withColumnRenamed("_new_key", key)
    write_parquet(conform(numbered, spec), os.path.join(out_dir, table))
    affected = [table] + referencing_tables(LEDGER_V2, table)
    for name in affected[1:]:
        write_parquet(ledger[name].limit(0), os.path.join(out_dir, name))
    counts = [
        read_back(spark, os.path.join(out_dir, n)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count"
        )
        for n in affected
    ]
    return C.union_all(counts)


def truncate_reload_ledger(ledger: Ledger, table: str = "transaction_category") -> DataFrame:
    """Reload ``table`` with its current rows in key order, emptying its referencing tables."""
    key = LEDGER_V2[table].first_column
    return truncate_reload(ledger, table, ledger[table], [key])


# --- year-partitioned and clustered copies ----------------------------------------------------


def with_year(df: DataFrame) -> DataFrame:
    return df.withColumn(PARTITION_COLUMN, D.calendar_year("transaction_date"))


def write_range_partitioned(
    spark: SparkSession, rows: DataFrame, out_dir: str, first_year: int, last_year: int, enforce_key: bool = True
) -> None:
    """Write distinct fact rows partitioned by year, enforcing key and partition bounds.

    Exact repeats are stored once; a repeated ``(id_transaction,
    transaction_date)`` or a date outside ``first_year..last_year`` fails
    the whole copy and leaves no table.

    One range shuffle on (date, id) co-locates exact repeats for the
    de-duplication and leaves each task a contiguous date span, so a task
    writes one or two year folders and a hot year, or a hot day, spreads over
    many tasks.  The rows are written once, to a staging folder in their final
    layout; the checks read only the key columns there, and a copy that passes
    is moved to its place.
    """
    laid_out = (
        with_year(rows.select(*TRANSACTIONS.column_names))
        .repartitionByRange("transaction_date", "id_transaction")
        .dropDuplicates()
        .sortWithinPartitions("transaction_date", "id_transaction")
    )
    staging = staging_dir(out_dir)
    write_parquet(laid_out, staging, partition_by=[PARTITION_COLUMN])
    stored = read_partitioned(spark, staging)
    problems = C.partition_bound_violations(stored, first_year, last_year).select(
        F.lit("date outside the yearly partitions").alias("problem"), "id_transaction", "transaction_date"
    )
    if enforce_key:
        keys = C.primary_key_violations(FACT, stored, TRANSACTIONS, include_null=False).select(
            F.lit("repeated (id_transaction, transaction_date)").alias("problem"),
            F.col("id_value").alias("id_transaction"),
            F.col("key_date").alias("transaction_date"),
        )
        problems = problems.unionByName(keys)
    try:
        _fail_if_any(problems, "partitioned copy rejected")
        publish(spark, staging, out_dir)
    except Exception:
        discard(spark, staging)
        raise


def partitioned_schema():
    """The fact's schema plus its ``transaction_year`` partition column."""
    return T.StructType(TRANSACTIONS.schema.fields + [T.StructField(PARTITION_COLUMN, T.IntegerType(), True)])


def read_partitioned(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(partitioned_schema()).parquet(path)


def write_partitioned_transactions(
    ledger: Ledger, lo="2015-01-01", hi="2019-12-30", first_year: int = 2015, last_year: int = 2019,
    out_dir: str | None = None,
) -> DataFrame:
    """Copy the facts dated in ``[lo, hi]`` into a table partitioned by calendar year."""
    out_dir = out_dir or fresh_dir(ledger.spark, "partitioned")
    rows = ledger[FACT].where(D.between_dates("transaction_date", lo, hi))
    write_range_partitioned(ledger.spark, rows, out_dir, first_year, last_year)
    return read_partitioned(ledger.spark, out_dir)


def scan_partition_range(spark: SparkSession, path: str, lo, hi) -> DataFrame:
    """Read ``[lo, hi]`` from a year-partitioned copy, touching only overlapping years.

    The year predicate prunes partition folders; the date predicate is pushed
    to Parquet for the row groups inside them.  A date filter alone would
    prune no folder.
    """
    lo_d, hi_d = dt.date.fromisoformat(str(lo)), dt.date.fromisoformat(str(hi))
    df = read_partitioned(spark, path)
    return df.where(F.col(PARTITION_COLUMN).between(lo_d.year, hi_d.year)).where(
        D.between_dates("transaction_date", lo_d, hi_d)
    )


def partitioned_range_read(ledger: Ledger, lo="2016-01-01", hi="2016-04-30", out_dir: str | None = None) -> DataFrame:
    """Store the ledger's in-range distinct rows by year (2015-2021), then read ``[lo, hi]`` back.

    This copy keeps every distinct row, so its key is not enforced here;
    :func:`write_partitioned_transactions` is the copy that enforces it.
    """
    out_dir = out_dir or fresh_dir(ledger.spark, "by_year")
    rows = ledger[FACT].where(~C.outside_partitions("transaction_date"))
    write_range_partitioned(ledger.spark, rows, out_dir, 2015, 2021, enforce_key=False)
    return scan_partition_range(ledger.spark, out_dir, lo, hi)


def write_clustered(df: DataFrame, keys: list[str | Column], out_dir: str, rows_per_file: int = 1 << 20) -> None:
    """Lay rows out range-partitioned and sorted by ``keys`` so lookups skip data.

    Each task's output is sorted, and files are cut every ``rows_per_file``
    rows, so every file (and each 16 MB row group in it) covers a narrow
    key range whose min/max statistics let the reader skip it.
    """
    laid_out = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    laid_out.write.mode("errorifexists").option("parquet.block.size", 16 * 1024 * 1024).option(
        "maxRecordsPerFile", rows_per_file
    ).parquet(out_dir)


def write_clustered_transactions(
    ledger: Ledger, out_dir: str | None = None, rows_per_file: int = 1 << 20
) -> DataFrame:
    """Store the fact clustered by date and category, and read it back unchanged."""
    out_dir = out_dir or fresh_dir(ledger.spark, "clustered")
    write_clustered(ledger[FACT], ["transaction_date", "id_trans_cat", "id_transaction"], out_dir, rows_per_file)
    return read_back(ledger.spark, out_dir, TRANSACTIONS)


def write_interleaved_transactions(
    ledger: Ledger, out_dir: str | None = None, rows_per_file: int = 1 << 20
) -> DataFrame:
    """Store the fact so that a lookup by date alone, or by category alone, skips most of it; read it back unchanged.

    The clustered copy serves lookups by category only within a date range.  Here rows lie along a curve through
    both columns, which narrows both in every file and row group.
    """
    out_dir = out_dir or fresh_dir(ledger.spark, "interleaved")
    position = curve_position(ledger[FACT], ["transaction_date", "id_trans_cat"])
    write_clustered(ledger[FACT], [position, "transaction_date", "id_transaction"], out_dir, rows_per_file)
    return read_back(ledger.spark, out_dir, TRANSACTIONS)


# --- snapshots ------------------------------------------------------------------------------------


def materialize(df: DataFrame, out_dir: str, refresh: bool = False) -> DataFrame:
    """Store a result and return the stored copy; later source changes do not show.

    With ``refresh`` the current sources make a new version of the snapshot at
    ``out_dir``; the one before stays until that is complete, and for those who
    still read it.
    """
    if not refresh and latest_version(df.sparkSession, out_dir):
        raise ValueError(f"there is a snapshot at {out_dir} already")
    return df.sparkSession.read.schema(df.schema).parquet(write_version(df, out_dir))


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest version of the snapshot at ``out_dir``."""
    version = latest_version(spark, out_dir)
    if version is None:
        raise ValueError(f"there is no snapshot at {out_dir}")
    return spark.read.parquet(version)


def materialize_owner_statement(
    ledger: Ledger, owner: str = R.OWNER, year: int = 2016, out_dir: str | None = None, refresh: bool = False
) -> DataFrame:
    """Snapshot one owner's statement for a year; ``refresh=True`` rebuilds an existing one."""
    out_dir = out_dir or fresh_dir(ledger.spark, "owner_statement")
    return materialize(R.owner_statement(ledger, owner, year), out_dir, refresh)


def owner_statement_snapshot_all(ledger: Ledger, out_dir: str | None = None) -> DataFrame:
    """The labelled statement of every owner and year, stored by owner name and year.

    Rows are range-partitioned on (owner, year, date, value) before the write, so a
    hot owner is split over several tasks and each folder gets few files.
    """
    spark = ledger.spark
    out_dir = out_dir or fresh_dir(spark, "statements")
    facts = ledger[FACT].where(F.col("transaction_date").isNotNull())
    rows = R.labelled_facts(ledger, facts).select(*R.STATEMENT_COLUMNS)
    laid_out = rows.repartitionByRange("owner_name", "transaction_year", "transaction_date", "transaction_value")
    write_parquet(laid_out, out_dir, partition_by=["owner_name", "transaction_year"])
    return spark.read.schema(rows.schema).option("basePath", out_dir).parquet(out_dir).select(*R.STATEMENT_COLUMNS)


def read_owner_statement(spark: SparkSession, path: str, owner: str, year: int) -> DataFrame:
    """One owner's statement for one year from the stored snapshot (two folders read)."""
    df = spark.read.parquet(path)
    wanted = (F.col("owner_name") == owner) & (F.col("transaction_year") == year)
    return df.where(wanted).select(*R.STATEMENT_COLUMNS)


# --- new versions of stored tables -------------------------------------------------------------


def dedupe_transactions(ledger: Ledger, out_dir: str | None = None) -> DataFrame:
    """Write the fact without exact repeats (NULLs equal, text exact) as a new version."""
    out_dir = out_dir or fresh_dir(ledger.spark, "deduped")
    write_parquet(ledger[FACT].select(*TRANSACTIONS.column_names).distinct(), out_dir)
    return read_back(ledger.spark, out_dir, TRANSACTIONS)


def scan_ledger_table(spark: SparkSession, base: str, name: str = FACT) -> DataFrame:
    return scan_table(spark, base, name)


def migrate_v1_to_v2(spark: SparkSession, tables_v1: dict[str, DataFrame], out_dir: str) -> dict[str, DataFrame]:
    """Carry version-1 tables into version 2 and write them; values are kept as they are.

    The account's ``id_ba_typ`` becomes ``id_ba_type``.  Version-1 keys are
    kept, so existing references stay valid.  Returns the written tables as
    read back; :func:`migration_reference_report` checks their references.
    """
    out = {}
    for name, df in tables_v1.items():
        spec1 = v1_spec(LEDGER_V2[name])
        renames = {a.name: b.name for a, b in zip(spec1.columns, LEDGER_V2[name].columns) if a.name != b.name}
        v2 = conform(df.withColumnsRenamed(renames), LEDGER_V2[name])
        write_parquet(v2, os.path.join(out_dir, name))
        out[name] = read_back(spark, os.path.join(out_dir, name), LEDGER_V2[name])
    return out


def migration_reference_report(tables: dict[str, DataFrame]) -> DataFrame | None:
    """References without a parent among the migrated tables."""
    frames = []
    for name, df in tables.items():
        spec = LEDGER_V2[name]
        refs = tuple(r for r in spec.references if r.parent in tables)
        if refs:
            sub = TableSpec(name, spec.columns, spec.primary_key, refs)
            frames += C.foreign_key_violations(name, df, sub, tables)
    return C.union_all(frames) if frames else None


def migrate_ledger_v2(spark: SparkSession, tables_v1: dict[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Migrate version-1 tables, write the reference check beside them, return the accounts."""
    out_dir = out_dir or fresh_dir(spark, "v2")
    tables = migrate_v1_to_v2(spark, tables_v1, out_dir)
    report = migration_reference_report(tables)
    if report is not None:
        write_parquet(report, os.path.join(out_dir, "_reference_check"))
    return tables["transaction_bank_accounts"]


def migrate_to_v3(ledger: Ledger, out_dir: str | None = None) -> DataFrame:
    """Carry the version-2 ledger into version 3 and report rows in, out and quarantined.

    Users lose ``password_salt``; owners lose ``user_login`` and their
    description becomes ``owner_status``; the fact keeps one copy of exact
    repeats, and rows whose date is NULL or outside 2015-2021, or whose
    ``(id_transaction, transaction_date)`` is still repeated, go to a
    quarantine table with a reason, together with every row of that key.
    The fact is written partitioned by year.  Version-2 tables are only read.
    """
    spark = ledger.spark
    out_dir = out_dir or fresh_dir(spark, "v3")
    stats = []
    for name, spec in LEDGER_V3.items():
        if name == FACT:
            continue
        df = ledger[name]
        if name == "bank_account_owner":
            df = df.withColumnRenamed("owner_desc", "owner_status")
        df = df.select(*spec.column_names)
        write_parquet(df, os.path.join(out_dir, name))
        stats.append((name, ledger[name], read_back(spark, os.path.join(out_dir, name)), None))
    feed = ledger[IMPORTS]
    write_parquet(feed, os.path.join(out_dir, IMPORTS))
    stats.append((IMPORTS, feed, read_back(spark, os.path.join(out_dir, IMPORTS)), None))

    fact = ledger[FACT].select(*TRANSACTIONS.column_names)
    # One range shuffle on (date, id): de-duplication and the per-key copy count
    # both find their rows co-located, and the write keeps contiguous date spans.
    per_key = Window.partitionBy("id_transaction", "transaction_date")
    marked = (
        fact.repartitionByRange("transaction_date", "id_transaction")
        .dropDuplicates()
        .withColumn("_copies", F.count(F.lit(1)).over(per_key))
        .withColumn(
            "reason",
            F.when(F.col("transaction_date").isNull(), F.lit("missing_date"))
            .when(C.outside_partitions("transaction_date"), F.lit("date_out_of_range"))
            .when(F.col("_copies") > 1, F.lit("repeated_key")),
        )
        .drop("_copies")
    )
    # Written once, in columns; the partitioned fact and the quarantine are both read from there.
    staging = staging_dir(os.path.join(out_dir, FACT))
    write_parquet(marked, staging)
    marked = spark.read.schema(marked.schema).parquet(staging)
    good = marked.where(F.col("reason").isNull()).drop("reason")
    laid_out = with_year(good).sortWithinPartitions("transaction_date", "id_transaction")
    write_parquet(laid_out, os.path.join(out_dir, FACT), partition_by=[PARTITION_COLUMN])
    write_parquet(marked.where(F.col("reason").isNotNull()), os.path.join(out_dir, "quarantine_" + FACT))
    discard(spark, staging)
    stats.append(
        (
            FACT,
            fact,
            read_partitioned(spark, os.path.join(out_dir, FACT)),
            read_back(spark, os.path.join(out_dir, "quarantine_" + FACT)),
        )
    )
    frames = []
    for name, before, after, quarantined in stats:
        n_in = before.agg(F.count(F.lit(1)).alias("rows_in"))
        n_out = after.agg(F.count(F.lit(1)).alias("rows_out"))
        n_q = (
            quarantined.agg(F.count(F.lit(1)).alias("rows_quarantined"))
            if quarantined is not None
            else spark.range(1).select(F.lit(0).cast("bigint").alias("rows_quarantined"))
        )
        frames.append(
            n_in.withColumn("rows_out", n_out.scalar())
            .withColumn("rows_quarantined", n_q.scalar())
            .select(F.lit(name).alias("table_name"), "rows_in", "rows_out", "rows_quarantined")
        )
    return C.union_all(frames)


def hash_user_passwords(ledger: Ledger, out_dir: str | None = None) -> DataFrame:
    """Write a new users version with salted password hashes and no salt column.

    The previous version still holds the plain passwords; remove it once the
    new version is in use.
    """
    spark = ledger.spark
    out_dir = out_dir or fresh_dir(spark, "users")
    spec = LEDGER_V3["users"]
    users = ledger["users"]
    # Hashing is CPU-bound per row: spread the rows over at least every core.
    parts = max(users.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    users = users.repartition(parts).withColumn("user_password", hashed("user_password")).select(*spec.column_names)
    write_parquet(users, out_dir)
    return read_back(ledger.spark, out_dir, spec)


# --- reference SQL (DuckDB dialect, default parameters) ------------------------------------------

_LEDGER_COLUMN_LIST = ", ".join(f"'{c}'" for c in TRANSACTIONS.column_names)
_FEED_KEYS = (
    ("id_trans_ba", "transaction_bank_accounts"),
    ("id_trans_cat", "transaction_category"),
    ("id_trans_subcat", "transaction_subcategory"),
    ("id_trans_type", "transaction_type"),
    ("id_user", "users"),
)

_COMPLETED_FEED_SQL = (
    "WITH l AS (SELECT DISTINCT ON (import_id) * FROM transaction_imports),\n"
    "c AS (SELECT import_id, batch_id, received_at, columns_given,\n"
    + ",\n".join(
        f"  CASE WHEN list_contains(columns_given, '{k}') THEN {k} END AS {k}" for k, _ in _FEED_KEYS
    )
    + ",\n  CASE WHEN list_contains(columns_given, 'transaction_date') THEN transaction_date"
    " ELSE DATE '2021-12-31' END AS transaction_date,\n"
    "  CASE WHEN list_contains(columns_given, 'transaction_value') THEN transaction_value END AS transaction_value,\n"
    "  CASE WHEN list_contains(columns_given, 'transaction_description') THEN transaction_description END"
    " AS transaction_description,\n"
    f"  len(list_filter(columns_given, lambda x: x NOT IN ({_LEDGER_COLUMN_LIST}))) > 0 AS unknown_column\n"
    "  FROM l)"
)

INSERT_WITH_DEFAULTS_SQL = _COMPLETED_FEED_SQL + """
SELECT import_id, batch_id, id_trans_ba, id_trans_cat, id_trans_subcat, id_trans_type, id_user,
       transaction_date, transaction_value, transaction_description,
       TIMESTAMP '2021-12-31 23:59:59' AS insert_date, TIMESTAMP '2021-12-31 23:59:59' AS update_date
FROM c WHERE batch_id NOT IN (SELECT batch_id FROM c WHERE unknown_column)
"""

ASSIGN_SERIAL_IDS_SQL = """
WITH l AS (SELECT DISTINCT import_id, received_at, batch_id FROM transaction_imports),
m AS (SELECT coalesce(max(id_transaction) FILTER (WHERE id_transaction > 0), 0) AS m FROM ledger_transactions)
SELECT import_id, m.m + row_number() OVER (ORDER BY received_at, batch_id, import_id) AS id_transaction FROM l, m
"""

_PLAIN = r"'^-?[0-9]+(\.[0-9]+)?$'"
_REASONED_FEED_SQL = _COMPLETED_FEED_SQL + f""",
v AS (SELECT *, trim(transaction_value, ' \t\n\r') AS tv FROM c),
r AS (
  SELECT import_id, batch_id, received_at, unnest([
    CASE WHEN unknown_column THEN 'unknown_column' END,
    CASE WHEN tv IS NOT NULL AND NOT regexp_matches(tv, {_PLAIN}) THEN 'bad_value' END,
    CASE WHEN tv IS NOT NULL AND regexp_matches(tv, {_PLAIN})
         AND (TRY_CAST(tv AS DECIMAL(38,18)) IS NULL OR abs(round(TRY_CAST(tv AS DECIMAL(38,18)), 2)) > 9999999.99)
         THEN 'value_overflow' END,
    CASE WHEN {' OR '.join(f'({k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {t}))' for k, t in _FEED_KEYS)}
         THEN 'missing_reference' END,
    CASE WHEN transaction_date IS NULL THEN 'missing_date' END,
    CASE WHEN transaction_date < DATE '2015-01-01' OR transaction_date > DATE '2021-12-31'
         THEN 'date_out_of_range' END]) AS reason
  FROM v)"""

IMPORT_BATCH_REJECTIONS_SQL = _REASONED_FEED_SQL + """
SELECT batch_id, reason, count(DISTINCT import_id) AS lines FROM r WHERE reason IS NOT NULL GROUP BY 1, 2
"""

LOAD_TRANSACTION_IMPORTS_SQL = _REASONED_FEED_SQL + """,
ok AS (SELECT * FROM v WHERE batch_id NOT IN (SELECT batch_id FROM r WHERE reason IS NOT NULL)),
m AS (SELECT coalesce(max(id_transaction) FILTER (WHERE id_transaction > 0), 0) AS m FROM ledger_transactions)
SELECT m.m + row_number() OVER (ORDER BY received_at, batch_id, import_id) AS id_transaction,
       id_trans_ba, id_trans_cat, id_trans_subcat, id_trans_type, id_user, transaction_date,
       CAST(round(TRY_CAST(tv AS DECIMAL(38,18)), 2) AS DECIMAL(9,2)) AS transaction_value,
       transaction_description,
       TIMESTAMP '2021-12-31 23:59:59' AS insert_date, TIMESTAMP '2021-12-31 23:59:59' AS update_date,
       import_id, batch_id
FROM ok, m
"""

SCAN_LEDGER_TABLE_SQL = "SELECT * FROM ledger_transactions"
DEDUPE_TRANSACTIONS_SQL = "SELECT DISTINCT * FROM ledger_transactions"
WRITE_INTERLEAVED_TRANSACTIONS_SQL = "SELECT * FROM ledger_transactions"
WRITE_CLUSTERED_TRANSACTIONS_SQL = "SELECT * FROM ledger_transactions"
WRITE_LEDGER_TABLE_SQL = "SELECT * FROM transaction_category"

WRITE_PARTITIONED_TRANSACTIONS_SQL = """
SELECT DISTINCT *, CAST(year(transaction_date) AS INTEGER) AS transaction_year FROM ledger_transactions
WHERE transaction_date BETWEEN DATE '2015-01-01' AND DATE '2019-12-30'
"""

SCAN_PARTITION_RANGE_SQL = """
SELECT DISTINCT *, CAST(year(transaction_date) AS INTEGER) AS transaction_year FROM ledger_transactions
WHERE transaction_date BETWEEN DATE '2016-01-01' AND DATE '2016-04-30'
"""

TRUNCATE_RELOAD_LEDGER_SQL = """
SELECT 'transaction_category' AS table_name, count(*) AS row_count FROM transaction_category
UNION ALL SELECT 'transaction_subcategory', 0
UNION ALL SELECT 'ledger_transactions', 0
"""

MATERIALIZE_OWNER_STATEMENT_SQL = R.OWNER_STATEMENT_SQL

OWNER_STATEMENT_SNAPSHOT_ALL_SQL = """
SELECT o.owner_name, c.category_name, s.subcategory_name, y.transaction_type_name, t.transaction_date,
       CAST(year(t.transaction_date) AS INTEGER) AS transaction_year, t.transaction_value, b.ba_type
FROM ledger_transactions t
JOIN transaction_category c ON c.id_trans_cat = t.id_trans_cat
JOIN transaction_subcategory s ON s.id_trans_subcat = t.id_trans_subcat AND s.id_trans_cat = t.id_trans_cat
JOIN transaction_type y ON y.id_trans_type = t.id_trans_type
JOIN transaction_bank_accounts a ON a.id_trans_ba = t.id_trans_ba
JOIN bank_account_types b ON b.id_ba_type = a.id_ba_type
JOIN bank_account_owner o ON o.id_ba_own = a.id_ba_own
WHERE t.transaction_date IS NOT NULL
"""

MIGRATE_LEDGER_V3_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{n}' AS table_name, count(*) AS rows_in, count(*) AS rows_out, 0 AS rows_quarantined FROM {n}"
        for n in list(LEDGER_V3) + [IMPORTS]
        if n != FACT
    ]
    + [
        """SELECT 'ledger_transactions', (SELECT count(*) FROM ledger_transactions),
       count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad)
FROM (SELECT d.*, transaction_date IS NULL OR transaction_date < DATE '2015-01-01'
             OR transaction_date > DATE '2021-12-31'
             OR count(*) OVER (PARTITION BY id_transaction, transaction_date) > 1 AS bad
      FROM (SELECT DISTINCT * FROM ledger_transactions) d) q"""
    ]
)


def update_column(df: DataFrame, column: str, value, out_dir: str) -> DataFrame:
    """Write a new version of a table with ``column`` replaced in every row by ``value``.

    ``value`` is a Column expression over the row (or a literal).  Other
    columns, ``update_date`` included, are left as they are.
    """
    if column not in df.columns:
        raise ValueError(f"no column {column}")
    new = df.withColumn(column, (value if isinstance(value, Column) else F.lit(value)).cast(df.schema[column].dataType))
    write_parquet(new, out_dir)
    return read_back(df.sparkSession, out_dir)


def drop_column(df: DataFrame, column: str, out_dir: str) -> DataFrame:
    """Write a new version of a table without ``column``; the old version keeps it until removed."""
    if column not in df.columns:
        raise ValueError(f"no column {column}")
    write_parquet(df.drop(column), out_dir)
    return read_back(df.sparkSession, out_dir)
