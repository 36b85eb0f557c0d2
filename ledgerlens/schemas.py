"""Table specifications of the banking data model.

A `TableSpec` carries everything the generic operators need to know about one table: its columns and
types, the JSON wire names, the store's text lengths, the primary key, the required fields in the order
the validator checks them and the foreign keys in check order. The quality, constraint and loading
operators take specs as arguments, so they work for any tables described this way.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    wire: str
    max_len: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str  # batch name of the parent table
    parent_key: str


@dataclass(frozen=True)
class TableSpec:
    name: str  # batch name, e.g. "customers"
    stored: str  # stored table name, e.g. "stored_customers"
    label: str  # the store's own name for the table, used in messages
    columns: tuple[Column, ...]
    pk: str
    required: tuple[str, ...] = ()
    fks: tuple[ForeignKey, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = field(default=())

    @property
    def landing(self) -> str:
        return f"landing_{self.name}"

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def wire(self, column: str) -> str:
        return next(c.wire for c in self.columns if c.name == column)

    def column(self, column: str) -> Column:
        return next(c for c in self.columns if c.name == column)


LONG = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
MONEY = T.DecimalType(15, 2)
TS = T.TimestampNTZType()

CUSTOMERS = TableSpec(
    name="customers",
    stored="stored_customers",
    label="Customer",
    columns=(
        Column("customer_id", LONG, "CustomerID"),
        Column("national_id", STR, "NationalID", 20),
        Column("name", STR, "Name", 100),
        Column("address", STR, "Address", 255),
        Column("contact", STR, "Contact", 50),
        Column("username", STR, "Username", 50),
        Column("password_hash", STR, "PasswordHash", 255),
    ),
    pk="customer_id",
    required=("customer_id", "national_id"),
    not_null=("customer_id", "national_id"),
    unique=("national_id",),
)

DEVICES = TableSpec(
    name="devices",
    stored="stored_devices",
    label="Device",
    columns=(
        Column("device_id", LONG, "DeviceID"),
        Column("customer_id", LONG, "CustomerID"),
        Column("device_type", STR, "DeviceType", 50),
        Column("device_info", STR, "DeviceInfo", 255),
        Column("is_verified", BOOL, "IsVerified"),
        Column("last_used", TS, "LastUsed"),
    ),
    pk="device_id",
    required=("device_id", "customer_id"),
    fks=(ForeignKey("customer_id", "customers", "customer_id"),),
    not_null=("device_id",),
)

ACCOUNTS = TableSpec(
    name="accounts",
    stored="stored_accounts",
    label="Account",
    columns=(
        Column("account_id", LONG, "AccountID"),
        Column("customer_id", LONG, "CustomerID"),
        Column("account_type", STR, "AccountType", 50),
        Column("balance", MONEY, "Balance"),
        Column("currency", STR, "Currency", 3),
        Column("status", STR, "Status", 20),
    ),
    pk="account_id",
    required=("account_id", "customer_id"),
    fks=(ForeignKey("customer_id", "customers", "customer_id"),),
    not_null=("account_id",),
)

TRANSACTIONS = TableSpec(
    name="transactions",
    stored="stored_transactions",
    label="Transaction",
    columns=(
        Column("transaction_id", LONG, "TransactionID"),
        Column("from_account_id", LONG, "FromAccountID"),
        Column("to_account_id", LONG, "ToAccountID"),
        Column("device_id", LONG, "DeviceID"),
        Column("txn_type", STR, "TxnType", 20),
        Column("amount", MONEY, "Amount"),
        Column("ts", TS, "Timestamp"),
    ),
    pk="transaction_id",
    required=("transaction_id", "from_account_id", "to_account_id", "device_id"),
    fks=(
        ForeignKey("from_account_id", "accounts", "account_id"),
        ForeignKey("to_account_id", "accounts", "account_id"),
        ForeignKey("device_id", "devices", "device_id"),
    ),
    not_null=("transaction_id",),
)

AUTH_LOGS = TableSpec(
    name="auth_logs",
    stored="stored_auth_logs",
    label="AuthenticationLog",
    columns=(
        Column("auth_id", LONG, "AuthID"),
        Column("customer_id", LONG, "CustomerID"),
        Column("device_id", LONG, "DeviceID"),
        Column("auth_method", STR, "AuthMethod", 20),
        Column("auth_status", STR, "AuthStatus", 10),
        Column("ts", TS, "Timestamp"),
    ),
    pk="auth_id",
    required=("auth_id", "customer_id", "device_id"),
    fks=(
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("device_id", "devices", "device_id"),
    ),
    not_null=("auth_id",),
)

ALERTS = TableSpec(
    name="alerts",
    stored="stored_alerts",
    label="RiskAlerts",
    columns=(
        Column("alert_id", LONG, "AlertID"),
        Column("customer_id", LONG, "CustomerID"),
        Column("transaction_id", LONG, "TransactionID"),
        Column("alert_type", STR, "alert_type", 50),
        Column("alert_level", STR, "alert_level", 20),
        Column("description", STR, "description", 255),
        Column("created_at", TS, "timestamp"),
    ),
    pk="alert_id",
    fks=(
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("transaction_id", "transactions", "transaction_id"),
    ),
    not_null=("alert_id", "alert_type"),
)

# Input tables in the order the validator and the loader take them: parents before children.
BATCH_TABLES: tuple[TableSpec, ...] = (CUSTOMERS, DEVICES, ACCOUNTS, TRANSACTIONS, AUTH_LOGS)
STORED_TABLES: tuple[TableSpec, ...] = BATCH_TABLES + (ALERTS,)
TABLES: dict[str, TableSpec] = {t.name: t for t in STORED_TABLES}
BY_STORED: dict[str, TableSpec] = {t.stored: t for t in STORED_TABLES}

BOOKKEEPING = (("batch_id", T.IntegerType()), ("row_no", LONG))


def landing_schema(spec: TableSpec) -> T.StructType:
    """Schema of a landing table: the table's columns, then batch_id and row_no."""
    fields = list(spec.schema.fields) + [T.StructField(n, t, True) for n, t in BOOKKEEPING]
    return T.StructType(fields)
