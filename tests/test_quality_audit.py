"""The audit and the sentinel and NULL reports, against values counted by hand on the edge ledger."""

import edge_ledger
import pytest

from grosz.plans import quality

NULLS = {"id_trans_subcat": 2, "id_trans_cat": 1, "id_user": 2, "transaction_value": 1, "transaction_description": 3}


def test_audit_measures(spark, scratch):
    ledger = edge_ledger.build(spark)
    got = {tuple(r)[:3]: r["value"] for r in quality.ledger_quality_audit(ledger, scratch + "/audit").collect()}
    keys = {k[1]: v for k, v in got.items() if k[0] == "sentinel_key"}
    assert keys == {
        "transaction_subcategory": 1, "bank_account_types": 0, "transaction_bank_accounts": 1,
        "ledger_transactions": 0, "users_bank_account_owner": 0,
    }
    references = {k[1:]: v for k, v in got.items() if k[0] == "sentinel_reference" and v}
    assert references == {
        ("transaction_subcategory", "id_trans_cat"): 1, ("ledger_transactions", "id_trans_ba"): 1,
        ("ledger_transactions", "id_trans_cat"): 1, ("ledger_transactions", "id_trans_subcat"): 1,
    }
    assert got["null_pct_table", "ledger_transactions", "all"] == pytest.approx(100 * 9 / (12 * 11))
    columns = {k[2]: v for k, v in got.items() if k[0] == "null_pct_column"}
    assert columns == pytest.approx({c: 100 * NULLS.get(c, 0) / 12 for c in ledger["ledger_transactions"].columns})


def test_sentinel_reports(spark):
    ledger = edge_ledger.build(spark)
    assert sum(r["sentinel_rows"] for r in quality.sentinel_key_counts(ledger).collect()) == 2
    assert sum(r[-1] for r in quality.sentinel_reference_counts(ledger).collect()) == 4
