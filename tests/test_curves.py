"""The interleaved layout lets a reader skip files by either of its columns."""

import datetime as dt
import glob
import os

import pyarrow.parquet as pq

from grosz.plans.tables import write_interleaved_transactions
from grosz.sources.tables import load_ledger


def share_of_rows_read(path, column, low, high):
    """The share of rows in row groups whose statistics leave room for a value between ``low`` and ``high``."""
    read = every = 0
    for file in glob.glob(f"{path}/*.parquet"):
        meta = pq.ParquetFile(file).metadata
        at = meta.schema.to_arrow_schema().get_field_index(column)
        for k in range(meta.num_row_groups):
            group = meta.row_group(k)
            stats = group.column(at).statistics
            every += group.num_rows
            read += group.num_rows * bool(stats.has_min_max and stats.min <= high and stats.max >= low)
    return read / every


def test_either_column_alone_skips_most_rows(spark, data_root, scratch):
    ledger = load_ledger(spark, os.path.join(data_root, "sf0.01"))
    path = os.path.join(scratch, "interleaved")
    write_interleaved_transactions(ledger, path, rows_per_file=250)
    assert share_of_rows_read(path, "transaction_date", dt.date(2016, 1, 1), dt.date(2016, 4, 30)) < 0.25
    by_category = [share_of_rows_read(path, "id_trans_cat", k, k) for k in range(1, 11)]
    assert sum(by_category) / len(by_category) < 0.35, by_category
