"""Data-quality audit and constraint validation of the ledger.

Every check reads each table once and returns only offending keys with
counts; nothing row-sized is collected.  The audit and the violation list
are also written as tables, under a fresh folder in the shared root, and
returned as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grosz.functions.nulls import share
from grosz.operators import constraints as C
from grosz.operators import profiling as P
from grosz.operators.joins import join_dimension
from grosz.schema import FACT, IMPORTS, LEDGER_V2, UNKNOWN_KEY
from grosz.sources.storage import fresh_dir, read_back, write_parquet

LEDGER_TABLES = list(LEDGER_V2)


def _tables_with_references():
    return [s for s in LEDGER_V2.values() if s.references]


# --- profiles -------------------------------------------------------------------


def column_profile(ledger) -> DataFrame:
    """One row per column of the nine ledger tables: position, type, nullability, counts.

    Sorted by table name and position (a sort of one row per column).
    """
    rows = P.union_all([P.column_profile(n, ledger[n], LEDGER_V2[n]) for n in LEDGER_TABLES])
    return rows.orderBy("table_name", "ordinal_position")


def column_distinct_profile(ledger, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct non-NULL values per column (HLL sketches, ~0.4% standard error)."""
    return P.union_all([P.distinct_estimates(n, ledger[n], lg_config_k) for n in LEDGER_TABLES])


SENTINEL_KEY_COUNTS_SQL = """
SELECT 'transaction_subcategory' AS table_name, count_if(id_trans_subcat = -1) AS sentinel_rows FROM transaction_subcategory
UNION ALL SELECT 'bank_account_types', count_if(id_ba_type = -1) FROM bank_account_types
UNION ALL SELECT 'transaction_bank_accounts', count_if(id_trans_ba = -1) FROM transaction_bank_accounts
UNION ALL SELECT 'users_bank_account_owner', count_if(id = -1) FROM users_bank_account_owner
UNION ALL SELECT 'ledger_transactions', count_if(id_transaction = -1) FROM ledger_transactions
"""


def sentinel_key_counts(ledger, sentinel: int = UNKNOWN_KEY) -> DataFrame:
    """Rows whose own primary key is the sentinel, for each table that declares a reference."""
    frames = [
        ledger[s.name].agg(F.count_if(F.col(s.first_column) == sentinel).alias("sentinel_rows"))
        .select(F.lit(s.name).alias("table_name"), F.col("sentinel_rows").cast("bigint"))
        for s in _tables_with_references()
    ]
    return P.union_all(frames)


SENTINEL_REFERENCE_COUNTS_SQL = """
SELECT 'transaction_subcategory' AS child_table, 'id_trans_cat' AS child_column, 'transaction_category' AS parent_table,
       count_if(id_trans_cat = -1) AS sentinel_rows FROM transaction_subcategory
UNION ALL SELECT 'bank_account_types', 'id_ba_own', 'bank_account_owner', count_if(id_ba_own = -1) FROM bank_account_types
UNION ALL SELECT 'transaction_bank_accounts', 'id_ba_own', 'bank_account_owner', count_if(id_ba_own = -1) FROM transaction_bank_accounts
UNION ALL SELECT 'transaction_bank_accounts', 'id_ba_type', 'bank_account_types', count_if(id_ba_type = -1) FROM transaction_bank_accounts
UNION ALL SELECT 'users_bank_account_owner', 'id_user', 'users', count_if(id_user = -1) FROM users_bank_account_owner
UNION ALL SELECT 'users_bank_account_owner', 'id_ba_own', 'bank_account_owner', count_if(id_ba_own = -1) FROM users_bank_account_owner
UNION ALL SELECT 'ledger_transactions', 'id_trans_ba', 'transaction_bank_accounts', count_if(id_trans_ba = -1) FROM ledger_transactions
UNION ALL SELECT 'ledger_transactions', 'id_trans_cat', 'transaction_category', count_if(id_trans_cat = -1) FROM ledger_transactions
UNION ALL SELECT 'ledger_transactions', 'id_trans_subcat', 'transaction_subcategory', count_if(id_trans_subcat = -1) FROM ledger_transactions
UNION ALL SELECT 'ledger_transactions', 'id_trans_type', 'transaction_type', count_if(id_trans_type = -1) FROM ledger_transactions
UNION ALL SELECT 'ledger_transactions', 'id_user', 'users', count_if(id_user = -1) FROM ledger_transactions
"""


def sentinel_reference_counts(ledger, sentinel: int = UNKNOWN_KEY) -> DataFrame:
    """How often each declared reference column holds the sentinel; one scan per child table."""
    frames = []
    for s in _tables_with_references():
        agg = ledger[s.name].agg(
            *[F.count_if(F.col(r.column) == sentinel).alias(f"_r{i}") for i, r in enumerate(s.references)]
        )
        meta = F.array(
            *[
                F.struct(
                    F.lit(r.column).alias("child_column"),
                    F.lit(r.parent).alias("parent_table"),
                    F.col(f"_r{i}").cast("bigint").alias("sentinel_rows"),
                )
                for i, r in enumerate(s.references)
            ]
        )
        frames.append(
            agg.select(F.explode(meta).alias("m")).select(
                F.lit(s.name).alias("child_table"), "m.child_column", "m.parent_table", "m.sentinel_rows"
            )
        )
    return P.union_all(frames)


_NULLS_PER_ROW = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in LEDGER_V2[FACT].column_names)

NULL_SHARE_TABLE_SQL = f"""
SELECT CAST(count(*) * 11 AS BIGINT) AS number_of_records,
       CAST(sum({_NULLS_PER_ROW}) AS BIGINT) AS number_of_missing_val,
       CAST(sum({_NULLS_PER_ROW}) AS DOUBLE) / (count(*) * 11) * 100 AS pct_missing_val
FROM ledger_transactions
"""


def null_share_table(ledger) -> DataFrame:
    """Share of NULL cells over the fact's eleven columns, as one row."""
    return P.null_share_table(ledger[FACT])


NULL_SHARE_COLUMNS_SQL = "SELECT count(*) AS number_of_records, " + ", ".join(
    f"coalesce(CAST(count_if({c} IS NULL) AS DOUBLE) / nullif(count(*), 0) * 100, 0) AS pct_of_missing_val_{c}"
    for c in LEDGER_V2[FACT].column_names
) + " FROM ledger_transactions"


def null_share_columns(ledger) -> DataFrame:
    """Share of NULLs in each fact column, as one wide row."""
    return P.null_share_columns(ledger[FACT])


NULL_SHARE_ROWS_SQL = f"""
SELECT id_transaction, transaction_date, CAST(11 AS BIGINT) AS number_of_variable,
       CAST({_NULLS_PER_ROW} AS INTEGER) AS sum_missing_val_in_row,
       CAST({_NULLS_PER_ROW} AS DOUBLE) / 11 * 100 AS pct_of_missing_val_in_row
FROM ledger_transactions
"""


def null_share_rows(ledger) -> DataFrame:
    """Number and share of NULL columns in each fact row."""
    return P.null_share_rows(ledger[FACT], keep=("id_transaction", "transaction_date"))


def audit_measures(ledger, sentinel: int = UNKNOWN_KEY) -> DataFrame:
    """The four audit measures as (measure, table_name, column_name, value).

    Each table is read once: one aggregate computes its sentinel-key count,
    its sentinel-reference counts and, for the fact, its row and NULL
    counts; the single result row is then unfolded into measure rows.
    """
    frames = []
    for spec in _tables_with_references():
        df = ledger[spec.name]
        aggs = {
            "_key": F.count_if(F.col(spec.first_column) == sentinel),
            **{f"_ref{i}": F.count_if(F.col(r.column) == sentinel) for i, r in enumerate(spec.references)},
        }
        measures = [("sentinel_key", spec.first_column, F.col("_key").cast("double"))]
        measures += [
            ("sentinel_reference", r.column, F.col(f"_ref{i}").cast("double")) for i, r in enumerate(spec.references)
        ]
        if spec.name == FACT:
            cols = spec.column_names
            aggs["_rows"] = F.count(F.lit(1))
            aggs.update({f"_null{i}": F.count_if(F.col(c).isNull()) for i, c in enumerate(cols)})
            all_nulls = sum((F.col(f"_null{i}") for i in range(len(cols))), F.lit(0))
            measures.append(("null_pct_table", "all", share(all_nulls, F.col("_rows") * F.lit(len(cols)))))
            measures += [
                ("null_pct_column", c, F.coalesce(share(F.col(f"_null{i}"), F.col("_rows")), F.lit(0.0)))
                for i, c in enumerate(cols)
            ]
        one_row = df.agg(*[v.alias(k) for k, v in aggs.items()])
        unfolded = F.explode(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.lit(c).alias("column_name"), v.cast("double").alias("value"))
                    for m, c, v in measures
                ]
            )
        )
        frames.append(
            one_row.select(unfolded.alias("m")).select(
                "m.measure", F.lit(spec.name).alias("table_name"), "m.column_name", "m.value"
            )
        )
    return P.union_all(frames)


def ledger_quality_audit(ledger, out_dir: str | None = None) -> DataFrame:
    """Write the audit report table and return it as read back."""
    out_dir = out_dir or fresh_dir(ledger.spark, "quality_audit")
    write_parquet(audit_measures(ledger).coalesce(1), out_dir)
    return read_back(ledger.spark, out_dir)


# --- constraint checks -------------------------------------------------------------


def check_not_null(ledger) -> DataFrame:
    """NULLs in required columns: (table_name, column_name, id_value, rows)."""
    return C.union_all([C.not_null_violations(n, ledger[n], LEDGER_V2[n]) for n in LEDGER_TABLES])


def check_type_bounds(ledger) -> DataFrame:
    """Overlong strings in the ledger and feed amounts that do not fit decimal(9,2)."""
    frames = [C.too_long_violations(n, ledger[n], LEDGER_V2[n]) for n in LEDGER_TABLES]
    frames.append(C.amount_violations(ledger[IMPORTS]))
    return C.union_all(frames)


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{s.name}' AS table_name, CAST({s.first_column} AS BIGINT) AS id_value, "
        f"{'transaction_date' if s.name == FACT else 'CAST(NULL AS DATE)'} AS key_date, count(*) AS occurrences "
        f"FROM {s.name} GROUP BY 2, 3 HAVING count(*) > 1 OR id_value IS NULL"
        + (" OR key_date IS NULL" if s.name == FACT else "")
        for s in LEDGER_V2.values()
    ]
)


def check_primary_key(ledger) -> DataFrame:
    """Repeated or NULL keys; the fact's key is (id_transaction, transaction_date)."""
    return C.union_all([C.primary_key_violations(n, ledger[n], LEDGER_V2[n]) for n in LEDGER_TABLES])


CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{s.name}' AS child_table, '{r.column}' AS child_column, '{r.parent}' AS parent_table, "
        f"c.{r.column} AS missing_key, count(*) AS rows FROM {s.name} c "
        f"WHERE c.{r.column} IS NOT NULL AND NOT EXISTS "
        f"(SELECT 1 FROM {r.parent} p WHERE p.{r.parent_column} = c.{r.column}) GROUP BY c.{r.column}"
        for s in LEDGER_V2.values()
        for r in s.references
    ]
)


def check_foreign_key(ledger) -> DataFrame:
    """Non-NULL references with no parent row, per declared reference."""
    return C.missing_references({n: (ledger[n], LEDGER_V2[n]) for n in LEDGER_TABLES}, ledger.tables)


CHECK_PARTITION_BOUNDS_SQL = """
SELECT id_transaction, transaction_date, count(*) AS rows FROM ledger_transactions
WHERE transaction_date IS NULL OR transaction_date < DATE '2015-01-01' OR transaction_date > DATE '2021-12-31'
GROUP BY id_transaction, transaction_date
"""


def check_partition_bounds(ledger) -> DataFrame:
    """Facts whose date falls in no yearly partition of 2015 to 2021 (NULL dates included)."""
    return C.partition_bound_violations(ledger[FACT])


def _rule(df: DataFrame, table: str, rule: str, column) -> DataFrame:
    col = F.lit(column) if isinstance(column, str) else column
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), col.alias("column_name"),
                     "key_value", "rows")


def _fact_key_rules(fact: DataFrame) -> list[DataFrame]:
    """The fact's not-NULL, key and partition rules from one scan and one count per (id, date).

    Each (id, date) group is tagged with every rule it breaks, the tags are
    exploded, and a second partial aggregate sums the rows per rule and key:
    one pass over the largest table for four rules.
    """
    counts = C.key_counts(FACT, fact, LEDGER_V2[FACT])
    d = F.col("key_date")
    broken = F.filter(
        F.array(
            F.when(F.col("id_value").isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit("id_transaction").alias("column_name"))),
            F.when(d.isNull(), F.struct(F.lit("not_null").alias("rule"), F.lit("transaction_date").alias("column_name"))),
            F.when(F.col("occurrences") > 1, F.struct(F.lit("primary_key").alias("rule"), F.lit("id_transaction").alias("column_name"))),
            F.when(
                C.outside_partitions("key_date"),
                F.struct(F.lit("partition_bounds").alias("rule"), F.lit("transaction_date").alias("column_name")),
            ),
        ),
        lambda x: x.isNotNull(),
    )
    tagged = counts.select(F.col("id_value").alias("key_value"), "occurrences", F.explode(broken).alias("b"))
    summed = tagged.groupBy("b.rule", "b.column_name", "key_value").agg(F.sum("occurrences").cast("bigint").alias("rows"))
    return [summed.select(F.lit(FACT).alias("table_name"), "rule", "column_name", "key_value", "rows")]


def violations(ledger) -> DataFrame:
    """Every constraint violation as (table_name, rule, column_name, key_value, rows)."""
    frames = []
    for n in LEDGER_TABLES:
        spec = LEDGER_V2[n]
        if n == FACT:
            frames += _fact_key_rules(ledger[n])
        else:
            nn = C.not_null_violations(n, ledger[n], spec)
            if nn is not None:
                frames.append(_rule(nn.withColumnRenamed("id_value", "key_value"), n, "not_null", F.col("column_name")))
            pk = C.key_counts(n, ledger[n], spec).where(F.col("occurrences") > 1)
            frames.append(
                _rule(pk.select(F.col("id_value").alias("key_value"), F.col("occurrences").alias("rows")),
                      n, "primary_key", spec.first_column)
            )
        tl = C.too_long_violations(n, ledger[n], spec)
        if tl is not None:
            frames.append(_rule(tl.withColumnRenamed("id_value", "key_value"), n, "too_long", F.col("column_name")))
    amounts = C.amount_violations(ledger[IMPORTS]).withColumnRenamed("id_value", "key_value")
    frames.append(_rule(amounts, IMPORTS, "bad_amount", F.col("column_name")))
    fk = check_foreign_key(ledger)
    frames.append(
        fk.select(
            F.col("child_table").alias("table_name"),
            F.lit("foreign_key").alias("rule"),
            F.col("child_column").alias("column_name"),
            F.col("missing_key").alias("key_value"),
            "rows",
        )
    )
    return C.union_all(frames)


def validate_ledger(ledger, out_dir: str | None = None) -> DataFrame:
    """Write the full violation list and return it as read back."""
    out_dir = out_dir or fresh_dir(ledger.spark, "violations")
    write_parquet(violations(ledger), out_dir)
    return read_back(ledger.spark, out_dir)


# --- distribution -------------------------------------------------------------------


def value_quantiles_by_category(ledger, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of value per category name.

    ``percentile_approx`` keeps a mergeable sketch per group, so a category
    holding most facts is still summarised in partial aggregates per task;
    rank error is at most ``1 / accuracy`` of the group size.
    """
    facts = ledger[FACT].select("id_trans_cat", "transaction_value").where(F.col("transaction_value").isNotNull())
    cats = ledger["transaction_category"].select("id_trans_cat", "category_name")
    joined = join_dimension(facts, cats, "id_trans_cat")
    q = F.percentile_approx(F.col("transaction_value").cast("double"), [0.1, 0.5, 0.9], accuracy)
    return joined.groupBy("category_name").agg(q.alias("q"), F.count(F.lit(1)).alias("transactions")).select(
        "category_name",
        F.col("q")[0].alias("p10"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p90"),
        "transactions",
    )

