"""Declared shape of the household ledger.

Parquet tables hold no primary keys, foreign keys, length limits or defaults,
so the ledger keeps them here as plain data.  Every job that validates, loads
or migrates tables reads these specs instead of hard-coding column lists.

Version 2 is the stored layout (the fact is named ``ledger_transactions``),
version 1 spells the account's type reference ``id_ba_typ``, and version 3
drops the users' salt, renames the owners' description to ``owner_status``
and keys the fact on ``(id_transaction, transaction_date)`` with yearly
partitions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

FACT = "ledger_transactions"
IMPORTS = "transaction_imports"
BRIDGE = "users_bank_account_owner"

# The sentinel key that stands for an unknown parent row.
UNKNOWN_KEY = -1

# First and last day that the yearly fact partitions accept.
PARTITION_FIRST_YEAR = 2015
PARTITION_LAST_YEAR = 2021


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    required: bool = False
    limit: int | None = None


@dataclass(frozen=True)
class Ref:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Col, ...]
    primary_key: tuple[str, ...]
    references: tuple[Ref, ...] = ()
    defaults: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def first_column(self) -> str:
        return self.columns[0].name

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    @property
    def limits(self) -> dict[str, int]:
        return {c.name: c.limit for c in self.columns if c.limit is not None}

    def column(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
AMOUNT = T.DecimalType(9, 2)


def _audit() -> tuple[Col, Col]:
    return Col("insert_date", TS), Col("update_date", TS)


def _active() -> Col:
    return Col("active", BOOL, required=True)


_AUDIT_DEFAULTS = {"active": True, "insert_date": "now", "update_date": "now"}

CATEGORY = TableSpec(
    "transaction_category",
    (
        Col("id_trans_cat", LONG, required=True),
        Col("category_name", STR, required=True, limit=50),
        Col("category_description", STR, limit=250),
        _active(),
        *_audit(),
    ),
    ("id_trans_cat",),
    defaults=_AUDIT_DEFAULTS,
)

SUBCATEGORY = TableSpec(
    "transaction_subcategory",
    (
        Col("id_trans_subcat", LONG, required=True),
        Col("id_trans_cat", LONG),
        Col("subcategory_name", STR, required=True, limit=50),
        Col("subcategory_description", STR, limit=250),
        _active(),
        *_audit(),
    ),
    ("id_trans_subcat",),
    (Ref("id_trans_cat", "transaction_category", "id_trans_cat"),),
    defaults=_AUDIT_DEFAULTS,
)

TRANSACTION_TYPE = TableSpec(
    "transaction_type",
    (
        Col("id_trans_type", LONG, required=True),
        Col("transaction_type_name", STR, required=True, limit=50),
        Col("transaction_type_desc", STR, limit=250),
        _active(),
        *_audit(),
    ),
    ("id_trans_type",),
    defaults=_AUDIT_DEFAULTS,
)

OWNER = TableSpec(
    "bank_account_owner",
    (
        Col("id_ba_own", LONG, required=True),
        Col("owner_name", STR, required=True, limit=50),
        Col("owner_desc", STR, limit=250),
        Col("user_login", INT, required=True),
        _active(),
        *_audit(),
    ),
    ("id_ba_own",),
    defaults=_AUDIT_DEFAULTS,
)

USERS = TableSpec(
    "users",
    (
        Col("id_user", LONG, required=True),
        Col("user_login", STR, required=True, limit=25),
        Col("user_name", STR, required=True, limit=50),
        Col("user_password", STR, required=True, limit=100),
        Col("password_salt", STR, required=True, limit=100),
        _active(),
        *_audit(),
    ),
    ("id_user",),
    defaults=_AUDIT_DEFAULTS,
)

ACCOUNT_TYPE = TableSpec(
    "bank_account_types",
    (
        Col("id_ba_type", LONG, required=True),
        Col("ba_type", STR, required=True, limit=50),
        Col("ba_desc", STR, limit=250),
        _active(),
        Col("is_common_account", BOOL, required=True),
        Col("id_ba_own", LONG),
        *_audit(),
    ),
    ("id_ba_type",),
    (Ref("id_ba_own", "bank_account_owner", "id_ba_own"),),
    defaults={**_AUDIT_DEFAULTS, "is_common_account": True},
)

ACCOUNT = TableSpec(
    "transaction_bank_accounts",
    (
        Col("id_trans_ba", LONG, required=True),
        Col("id_ba_own", LONG),
        Col("id_ba_type", LONG),
        Col("bank_account_name", STR, required=True, limit=50),
        Col("bank_account_desc", STR, limit=250),
        _active(),
        *_audit(),
    ),
    ("id_trans_ba",),
    (
        Ref("id_ba_own", "bank_account_owner", "id_ba_own"),
        Ref("id_ba_type", "bank_account_types", "id_ba_type"),
    ),
    defaults=_AUDIT_DEFAULTS,
)

BRIDGE_SPEC = TableSpec(
    BRIDGE,
    (
        Col("id", LONG, required=True),
        Col("id_ba_own", LONG, required=True),
        Col("id_user", LONG, required=True),
    ),
    ("id",),
    (
        Ref("id_user", "users", "id_user"),
        Ref("id_ba_own", "bank_account_owner", "id_ba_own"),
    ),
)

TRANSACTIONS = TableSpec(
    FACT,
    (
        Col("id_transaction", LONG, required=True),
        Col("id_trans_ba", LONG),
        Col("id_trans_cat", LONG),
        Col("id_trans_subcat", LONG),
        Col("id_trans_type", LONG),
        Col("id_user", LONG),
        Col("transaction_date", DATE, required=True),
        Col("transaction_value", AMOUNT),
        Col("transaction_description", STR),
        *_audit(),
    ),
    ("id_transaction", "transaction_date"),
    (
        Ref("id_trans_ba", "transaction_bank_accounts", "id_trans_ba"),
        Ref("id_trans_cat", "transaction_category", "id_trans_cat"),
        Ref("id_trans_subcat", "transaction_subcategory", "id_trans_subcat"),
        Ref("id_trans_type", "transaction_type", "id_trans_type"),
        Ref("id_user", "users", "id_user"),
    ),
    defaults={"transaction_date": "today", "insert_date": "now", "update_date": "now"},
)

IMPORTS_SPEC = TableSpec(
    IMPORTS,
    (
        Col("import_id", LONG, required=True),
        Col("batch_id", LONG, required=True),
        Col("received_at", TS, required=True),
        Col("columns_given", T.ArrayType(STR), required=True),
        Col("id_trans_ba", LONG),
        Col("id_trans_cat", LONG),
        Col("id_trans_subcat", LONG),
        Col("id_trans_type", LONG),
        Col("id_user", LONG),
        Col("transaction_date", DATE),
        Col("transaction_value", STR),
        Col("transaction_description", STR),
    ),
    ("import_id",),
)

# The nine ledger tables in dependency order (parents first), then the feed.
LEDGER_V2: dict[str, TableSpec] = {
    s.name: s
    for s in (
        CATEGORY,
        SUBCATEGORY,
        TRANSACTION_TYPE,
        OWNER,
        USERS,
        ACCOUNT_TYPE,
        ACCOUNT,
        BRIDGE_SPEC,
        TRANSACTIONS,
    )
}
ALL_TABLES: dict[str, TableSpec] = {**LEDGER_V2, IMPORTS: IMPORTS_SPEC}

# Version 1: caller-supplied keys, no references, and the account's type
# reference spelled id_ba_typ.
V1_RENAMES = {"transaction_bank_accounts": {"id_ba_type": "id_ba_typ"}}


def v1_spec(spec: TableSpec) -> TableSpec:
    renames = V1_RENAMES.get(spec.name, {})
    cols = tuple(
        Col(renames.get(c.name, c.name), c.dtype, c.required, c.limit) for c in spec.columns
    )
    return TableSpec(spec.name, cols, spec.primary_key, (), dict(spec.defaults))


def _v3() -> dict[str, TableSpec]:
    out = dict(LEDGER_V2)
    users = LEDGER_V2["users"]
    out["users"] = TableSpec(
        "users",
        tuple(c for c in users.columns if c.name != "password_salt"),
        users.primary_key,
        users.references,
        dict(users.defaults),
    )
    owner = LEDGER_V2["bank_account_owner"]
    cols = []
    for c in owner.columns:
        if c.name == "user_login":
            continue
        if c.name == "owner_desc":
            c = Col("owner_status", c.dtype, c.required, c.limit)
        cols.append(c)
    out["bank_account_owner"] = TableSpec(
        "bank_account_owner", tuple(cols), owner.primary_key, owner.references, dict(owner.defaults)
    )
    return out


LEDGER_V3: dict[str, TableSpec] = _v3()


def year_ranges(first: int = PARTITION_FIRST_YEAR, last: int = PARTITION_LAST_YEAR):
    """Half-open yearly ranges ``[Y-01-01, Y+1-01-01)`` for ``first..last``."""
    return [(y, dt.date(y, 1, 1), dt.date(y + 1, 1, 1)) for y in range(first, last + 1)]


def referencing_tables(specs: dict[str, TableSpec], table: str) -> list[str]:
    """Tables that reach ``table`` through declared references, transitively."""
    found: list[str] = []
    frontier = [table]
    while frontier:
        target = frontier.pop()
        for spec in specs.values():
            if spec.name in found or spec.name == table:
                continue
            if any(r.parent == target for r in spec.references):
                found.append(spec.name)
                frontier.append(spec.name)
    order = list(specs)
    return sorted(found, key=order.index)
