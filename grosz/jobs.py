"""Entry points of the form ``job(spark, base) -> DataFrame``.

``base`` is the folder that holds the ledger's Parquet tables, one
``<name>.parquet`` per table.  Each job opens the ledger lazily with the
declared schemas and runs one report or maintenance task with its default
parameters; call the functions in :mod:`grosz.plans` directly for others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grosz.plans import erasing as E
from grosz.plans import families as FA
from grosz.plans import households as H
from grosz.plans import load_profiles as LP
from grosz.plans import loading as L
from grosz.plans import planning as PL
from grosz.plans import prediction as P
from grosz.plans import quality as Q
from grosz.plans import repair as RP
from grosz.plans import reports as R
from grosz.plans import search as S
from grosz.plans import tables as T
from grosz.schema import LEDGER_V2
from grosz.sources.manifest import adopt
from grosz.sources.storage import fresh_dir
from grosz.sources.tables import load_ledger, table_path
from grosz.streaming import alerts as SA
from grosz.streaming import imports as SI
from grosz.streaming import totals as ST


def _ledger(spark: SparkSession, base: str):
    return load_ledger(spark, base)


def _home(spark: SparkSession, base: str) -> str:
    """A new ledger that starts from the tables in ``base``, for jobs that change a ledger."""
    home = fresh_dir(spark, "ledger")
    adopt(spark, home, base)
    return home


def category_totals(spark: SparkSession, base: str) -> DataFrame:
    return R.category_totals(_ledger(spark, base))


def category_spend(spark: SparkSession, base: str) -> DataFrame:
    return R.category_spend(_ledger(spark, base))


def subcategory_totals(spark: SparkSession, base: str) -> DataFrame:
    return R.subcategory_totals(_ledger(spark, base))


def yearly_totals_by_type(spark: SparkSession, base: str) -> DataFrame:
    return R.yearly_totals_by_type(_ledger(spark, base))


def owner_monthly_category_spend(spark: SparkSession, base: str) -> DataFrame:
    return R.owner_monthly_category_spend(_ledger(spark, base))


def period_rollup(spark: SparkSession, base: str) -> DataFrame:
    return R.period_rollup(_ledger(spark, base))


def category_period_rollup(spark: SparkSession, base: str) -> DataFrame:
    return R.category_period_rollup(_ledger(spark, base))


def period_rollup_all_accounts(spark: SparkSession, base: str) -> DataFrame:
    return R.period_rollup_all_accounts(_ledger(spark, base))


def year_over_year(spark: SparkSession, base: str) -> DataFrame:
    return R.year_over_year(_ledger(spark, base))


def year_over_year_all_account_types(spark: SparkSession, base: str) -> DataFrame:
    return R.year_over_year_all_account_types(_ledger(spark, base))


def next_transaction_gap(spark: SparkSession, base: str) -> DataFrame:
    return R.next_transaction_gap(_ledger(spark, base))


def next_transaction_gap_all(spark: SparkSession, base: str) -> DataFrame:
    return R.next_transaction_gap_all(_ledger(spark, base))


def category_year_listing(spark: SparkSession, base: str) -> DataFrame:
    return R.category_year_listing(_ledger(spark, base))


def subcategory_like_listing(spark: SparkSession, base: str) -> DataFrame:
    return R.subcategory_like_listing(_ledger(spark, base))


def subcategory_text_listing(spark: SparkSession, base: str) -> DataFrame:
    return R.subcategory_text_listing(_ledger(spark, base))


def date_range_listing(spark: SparkSession, base: str) -> DataFrame:
    return R.date_range_listing(_ledger(spark, base))


def category_mismatch_rows(spark: SparkSession, base: str) -> DataFrame:
    return R.category_mismatch_rows(_ledger(spark, base))


def join_ledger_wide(spark: SparkSession, base: str) -> DataFrame:
    return R.join_ledger_wide(_ledger(spark, base))


def owner_statement(spark: SparkSession, base: str) -> DataFrame:
    return R.owner_statement(_ledger(spark, base))


def user_owner_pairs(spark: SparkSession, base: str) -> DataFrame:
    return R.user_owner_pairs(_ledger(spark, base))


# --- data quality -------------------------------------------------------------------


def column_profile(spark: SparkSession, base: str) -> DataFrame:
    return Q.column_profile(_ledger(spark, base))


def column_distinct_profile(spark: SparkSession, base: str) -> DataFrame:
    return Q.column_distinct_profile(_ledger(spark, base))


def profile_ledger_loads(spark: SparkSession, base: str) -> DataFrame:
    return LP.profile_ledger_loads(_ledger(spark, base).fact, fresh_dir(spark, "load_profiles"))


def sentinel_key_counts(spark: SparkSession, base: str) -> DataFrame:
    return Q.sentinel_key_counts(_ledger(spark, base))


def sentinel_reference_counts(spark: SparkSession, base: str) -> DataFrame:
    return Q.sentinel_reference_counts(_ledger(spark, base))


def null_share_table(spark: SparkSession, base: str) -> DataFrame:
    return Q.null_share_table(_ledger(spark, base))


def null_share_columns(spark: SparkSession, base: str) -> DataFrame:
    return Q.null_share_columns(_ledger(spark, base))


def null_share_rows(spark: SparkSession, base: str) -> DataFrame:
    return Q.null_share_rows(_ledger(spark, base))


def ledger_quality_audit(spark: SparkSession, base: str) -> DataFrame:
    return Q.ledger_quality_audit(_ledger(spark, base))


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_not_null(_ledger(spark, base))


def check_type_bounds(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_type_bounds(_ledger(spark, base))


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_primary_key(_ledger(spark, base))


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_foreign_key(_ledger(spark, base))


def check_partition_bounds(spark: SparkSession, base: str) -> DataFrame:
    return Q.check_partition_bounds(_ledger(spark, base))


def validate_ledger(spark: SparkSession, base: str) -> DataFrame:
    return Q.validate_ledger(_ledger(spark, base))


def value_quantiles_by_category(spark: SparkSession, base: str) -> DataFrame:
    return Q.value_quantiles_by_category(_ledger(spark, base))


# --- text search ----------------------------------------------------------------------


def description_pattern_search(spark: SparkSession, base: str) -> DataFrame:
    return S.description_pattern_search(_ledger(spark, base))


def description_text_search(spark: SparkSession, base: str) -> DataFrame:
    return S.description_text_search(_ledger(spark, base))


def build_trigram_index(spark: SparkSession, base: str) -> DataFrame:
    return S.build_trigram_index(_ledger(spark, base))


# --- stored tables ------------------------------------------------------------------------


def scan_ledger_table(spark: SparkSession, base: str) -> DataFrame:
    return T.scan_ledger_table(spark, base, "ledger_transactions")


def write_ledger_table(spark: SparkSession, base: str) -> DataFrame:
    """Store the category table in namespace ``household`` under the shared folder."""
    ledger = _ledger(spark, base)
    location = fresh_dir(spark, "namespace")
    return T.write_ledger_table(
        spark, ledger["transaction_category"], LEDGER_V2["transaction_category"], "household", location, "overwrite"
    )


def insert_with_defaults(spark: SparkSession, base: str) -> DataFrame:
    return T.insert_with_defaults(_ledger(spark, base))


def assign_serial_ids(spark: SparkSession, base: str) -> DataFrame:
    return T.assign_import_ids(_ledger(spark, base))


def import_batch_rejections(spark: SparkSession, base: str) -> DataFrame:
    return T.import_batch_rejections(_ledger(spark, base))


def load_transaction_imports(spark: SparkSession, base: str) -> DataFrame:
    return L.load_transaction_imports(spark, _home(spark, base))


def load_and_refresh_totals(spark: SparkSession, base: str) -> DataFrame:
    return L.load_and_refresh_totals(spark, _home(spark, base))


def register_dimension_rows(spark: SparkSession, base: str) -> DataFrame:
    return L.register_dimension_rows(spark, _home(spark, base), spark.read.parquet(table_path(base, "dimension_inserts")))


def repair_ledger_references(spark: SparkSession, base: str) -> DataFrame:
    return RP.repair_ledger_references(spark, _home(spark, base))


def split_ledger_by_family(spark: SparkSession, base: str) -> DataFrame:
    return FA.split_ledger_by_family(_ledger(spark, base))


def truncate_reload_ledger(spark: SparkSession, base: str) -> DataFrame:
    return T.truncate_reload_ledger(_ledger(spark, base))


def write_partitioned_transactions(spark: SparkSession, base: str) -> DataFrame:
    return T.write_partitioned_transactions(_ledger(spark, base))


def scan_partition_range(spark: SparkSession, base: str) -> DataFrame:
    return T.partitioned_range_read(_ledger(spark, base))


def write_clustered_transactions(spark: SparkSession, base: str) -> DataFrame:
    return T.write_clustered_transactions(_ledger(spark, base))


def write_interleaved_transactions(spark: SparkSession, base: str) -> DataFrame:
    return T.write_interleaved_transactions(_ledger(spark, base))


def erase_departed_users(spark: SparkSession, base: str) -> DataFrame:
    return E.erase_departed_users(spark, _home(spark, base))


def materialize_owner_statement(spark: SparkSession, base: str) -> DataFrame:
    return T.materialize_owner_statement(_ledger(spark, base))


def owner_statement_snapshot_all(spark: SparkSession, base: str) -> DataFrame:
    return T.owner_statement_snapshot_all(_ledger(spark, base))


def migrate_ledger_v3(spark: SparkSession, base: str) -> DataFrame:
    return T.migrate_to_v3(_ledger(spark, base))


def dedupe_transactions(spark: SparkSession, base: str) -> DataFrame:
    return T.dedupe_transactions(_ledger(spark, base))


def hash_user_passwords(spark: SparkSession, base: str) -> DataFrame:
    return T.hash_user_passwords(_ledger(spark, base))


# --- households and prediction -----------------------------------------------------------


def household_components(spark: SparkSession, base: str) -> DataFrame:
    return H.household_components(_ledger(spark, base))


def predict_missing_subcategory(spark: SparkSession, base: str) -> DataFrame:
    return P.predict_missing_subcategory(_ledger(spark, base))


# --- streams --------------------------------------------------------------------------------
# Each call starts a new stream over the whole stored table; pass the same
# output folder to the functions in grosz.streaming to resume one instead.
# The source is a glob, so a single-file table and a folder of arriving files
# both work as stream sources.


def _stream_source(base: str, name: str) -> str:
    return table_path(base, name) + "*"


def stream_category_totals(spark: SparkSession, base: str) -> DataFrame:
    ledger = _ledger(spark, base)
    return ST.stream_category_totals(
        spark, _stream_source(base, "ledger_transactions"), ledger["transaction_category"], fresh_dir(spark, "stream_cat")
    )


def stream_monthly_account_totals(spark: SparkSession, base: str) -> DataFrame:
    return ST.stream_monthly_account_totals(spark, _stream_source(base, "ledger_transactions"), fresh_dir(spark, "stream_month"))


def stream_budget_alerts(spark: SparkSession, base: str) -> DataFrame:
    accounts, budgets = _ledger(spark, base)["transaction_bank_accounts"], spark.read.parquet(table_path(base, "budgets"))
    source = _stream_source(base, "ledger_transactions")
    return SA.stream_budget_alerts(spark, source, accounts, budgets, fresh_dir(spark, "stream_alerts"))


def stream_transaction_imports(spark: SparkSession, base: str) -> DataFrame:
    return SI.stream_transaction_imports(
        _ledger(spark, _home(spark, base)), _stream_source(base, "transaction_imports"), fresh_dir(spark, "stream_imports")
    )


def description_trigram_search(spark: SparkSession, base: str) -> DataFrame:
    return S.description_trigram_search(_ledger(spark, base))


def account_daily_balance(spark: SparkSession, base: str) -> DataFrame:
    return R.account_daily_balance(_ledger(spark, base))


def suspected_double_entries(spark: SparkSession, base: str) -> DataFrame:
    return R.suspected_double_entries(_ledger(spark, base))


def recurring_payments(spark: SparkSession, base: str) -> DataFrame:
    return R.recurring_payments(_ledger(spark, base))


def payee_category_mix(spark: SparkSession, base: str) -> DataFrame:
    return R.payee_category_mix(_ledger(spark, base))


def owner_spend_vs_trailing_year(spark: SparkSession, base: str) -> DataFrame:
    return R.owner_spend_vs_trailing_year(_ledger(spark, base))


def spend_against_budget(spark: SparkSession, base: str) -> DataFrame:
    return PL.spend_against_budget(_ledger(spark, base), spark.read.parquet(table_path(base, "budgets")))


def compare_spend_with_peers(spark: SparkSession, base: str) -> DataFrame:
    return PL.compare_spend_with_peers(_ledger(spark, base))


def monthly_totals_as_loaded(spark: SparkSession, base: str) -> DataFrame:
    return PL.monthly_totals_as_loaded(_ledger(spark, base))


def unusual_amounts(spark: SparkSession, base: str) -> DataFrame:
    return PL.unusual_amounts(_ledger(spark, base))


def forecast_owner_spend(spark: SparkSession, base: str) -> DataFrame:
    """Write the forecasts and their errors over the past year; return the stored forecasts."""
    target = fresh_dir(spark, "forecasts")
    forecasts = T.materialize(PL.forecast_owner_spend(_ledger(spark, base)), f"{target}/forecasts")
    T.materialize(PL.forecast_errors(forecasts), f"{target}/errors")
    return forecasts.drop("previous_value")
