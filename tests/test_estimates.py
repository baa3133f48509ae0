"""Sketch-based estimates stay inside their stated error against exact answers."""

import duckdb

from grosz.plans import quality
from grosz.schema import LEDGER_V2
from grosz.sources.tables import load_ledger


def test_distinct_estimates_within_five_percent(spark, small):
    got = {(r.table_name, r.column_name): r.estimated_distinct
           for r in quality.column_distinct_profile(load_ledger(spark, small)).collect()}
    for name, spec in LEDGER_V2.items():
        for c in spec.column_names:
            exact = duckdb.sql(f"SELECT count(DISTINCT {c}) FROM '{small}/{name}.parquet'").fetchall()[0][0]
            assert abs(got[(name, c)] - exact) <= 0.05 * exact, (name, c, got[(name, c)], exact)


def test_quantiles_within_rank_error(spark, small):
    rows = quality.value_quantiles_by_category(load_ledger(spark, small)).collect()
    values = duckdb.sql(
        f"""SELECT c.category_name, CAST(t.transaction_value AS DOUBLE)
            FROM '{small}/ledger_transactions.parquet' t JOIN '{small}/transaction_category.parquet' c
            ON c.id_trans_cat = t.id_trans_cat WHERE t.transaction_value IS NOT NULL"""
    ).fetchall()
    groups = {}
    for name, v in values:
        groups.setdefault(name, []).append(v)
    assert {r.category_name for r in rows} == set(groups)
    for r in rows:
        vals = sorted(groups[r.category_name])
        n = len(vals)
        assert r.transactions == n
        for q, est in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == est]
            assert ranks, (r.category_name, q, est)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_column_profile_counts(spark, small):
    rows = quality.column_profile(load_ledger(spark, small)).collect()
    assert len(rows) == sum(len(s.columns) for s in LEDGER_V2.values())
    for r in rows:
        exact = duckdb.sql(
            f"SELECT count(*), count_if({r.column_name} IS NULL) FROM '{small}/{r.table_name}.parquet'"
        ).fetchall()[0]
        assert (r.row_count, r.null_count) == exact
        spec = LEDGER_V2[r.table_name]
        assert r.ordinal_position == spec.column_names.index(r.column_name) + 1
        assert r.is_nullable == (r.column_name not in spec.required)


def test_recurring_payments_match_brute_force(spark, data_root):
    import re
    from decimal import Decimal

    from grosz.plans import reports

    base = data_root + "/sf0.01"
    got = {(r.id_trans_ba, r.payee, r.transaction_year): r for r in reports.recurring_payments(load_ledger(spark, base)).collect()}
    df = duckdb.sql(
        f"""SELECT id_trans_ba, transaction_date, transaction_value, transaction_description
            FROM '{base}/ledger_transactions.parquet' JOIN '{base}/transaction_type.parquet' USING (id_trans_type)
            WHERE transaction_type_name = 'wydatek' AND id_trans_ba IS NOT NULL AND transaction_date IS NOT NULL
              AND transaction_value IS NOT NULL AND transaction_description IS NOT NULL"""
    ).df()
    df["payee"] = [re.sub(r"\s+", " ", re.sub(r"[0-9]+", " ", t.lower())).strip() for t in df.transaction_description]
    df = df[df.payee != ""]
    df["year"] = [d.year for d in df.transaction_date]
    df["month"] = [d.month for d in df.transaction_date]
    expected = {}
    for (ba, payee, year), g in df.groupby(["id_trans_ba", "payee", "year"]):
        if g.month.nunique() >= 10:
            expected[(ba, payee, year)] = g
    assert set(got) == set(expected)
    for k, g in expected.items():
        r = got[k]
        assert (r.months_charged, r.payments) == (g.month.nunique(), len(g))
        assert r.total_value == sum((Decimal(str(v)) for v in g.transaction_value), Decimal("0"))
        vals = sorted(float(v) for v in g.transaction_value)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.typical_amount]
        assert ranks and min(abs(x - 0.5 * len(vals)) for x in ranks) <= 0.01 * len(vals) + 1
