"""Declared model of the five subscription-business tables.

Column names, order and types; which columns are required; the declared
string lengths; the primary keys and the four foreign-key relationships.
The data-quality checks and the loaders are all driven from these tables.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

S, I, D, B = StringType(), IntegerType(), DateType(), BooleanType()
TS = TimestampNTZType()
M = DecimalType(10, 2)

# (column, type, required, declared max length or None) in declared order.
COLUMNS: dict[str, list[tuple[str, DataType, bool, int | None]]] = {
    "accounts": [
        ("account_id", S, True, 50),
        ("account_name", S, True, 255),
        ("industry", S, True, 100),
        ("country", S, True, 100),
        ("signup_date", D, True, None),
        ("referral_source", S, True, 100),
        ("plan_tier", S, True, 50),
        ("seats", I, True, None),
        ("is_trial", B, True, None),
        ("churn_flag", B, True, None),
    ],
    "subscriptions": [
        ("subscription_id", S, True, 50),
        ("account_id", S, True, 50),
        ("start_date", D, True, None),
        ("end_date", D, False, None),
        ("plan_tier", S, True, 50),
        ("seats", I, True, None),
        ("mrr_amount", M, True, None),
        ("arr_amount", M, True, None),
        ("is_trial", B, True, None),
        ("upgrade_flag", B, True, None),
        ("downgrade_flag", B, True, None),
        ("churn_flag", B, True, None),
        ("billing_frequency", S, True, 50),
        ("auto_renew_flag", B, True, None),
    ],
    "feature_usage": [
        ("usage_id", S, True, 50),
        ("subscription_id", S, True, 50),
        ("usage_date", D, True, None),
        ("feature_name", S, True, 100),
        ("usage_count", I, True, None),
        ("usage_duration_secs", I, True, None),
        ("error_count", I, True, None),
        ("is_beta_feature", B, True, None),
    ],
    "support_tickets": [
        ("ticket_id", S, True, 50),
        ("account_id", S, True, 50),
        ("submitted_at", TS, True, None),
        ("closed_at", TS, False, None),
        ("resolution_time_hours", M, False, None),
        ("priority", S, True, 50),
        ("first_response_time_minutes", I, False, None),
        ("satisfaction_score", I, False, None),
        ("escalation_flag", B, True, None),
    ],
    "churn_events": [
        ("churn_event_id", S, True, 50),
        ("account_id", S, True, 50),
        ("churn_date", D, True, None),
        ("reason_code", S, True, 100),
        ("refund_amount_usd", M, True, None),
        ("preceding_upgrade_flag", B, True, None),
        ("preceding_downgrade_flag", B, True, None),
        ("is_reactivation", B, True, None),
        ("feedback_text", S, False, None),
    ],
}

# Parents come before children.
TABLES = ["accounts", "subscriptions", "feature_usage", "support_tickets", "churn_events"]

PRIMARY_KEY = {
    "accounts": "account_id",
    "subscriptions": "subscription_id",
    "feature_usage": "usage_id",
    "support_tickets": "ticket_id",
    "churn_events": "churn_event_id",
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = [
    ("subscriptions", "account_id", "accounts", "account_id"),
    ("support_tickets", "account_id", "accounts", "account_id"),
    ("churn_events", "account_id", "accounts", "account_id"),
    ("feature_usage", "subscription_id", "subscriptions", "subscription_id"),
]

# Column defaults applied when a source file omits the column entirely.
DEFAULTS = {"churn_events": {"refund_amount_usd": Decimal("0.00")}}


def schema_of(table: str) -> StructType:
    return StructType([StructField(n, t, True) for n, t, _, _ in COLUMNS[table]])


def required_columns(table: str) -> list[str]:
    return [n for n, _, req, _ in COLUMNS[table] if req]


def bounded_columns(table: str) -> list[tuple[str, int]]:
    return [(n, ln) for n, _, _, ln in COLUMNS[table] if ln is not None]


def apply_defaults(df: DataFrame, table: str) -> DataFrame:
    """Add declared defaults for columns the input omits entirely.

    A column that is present keeps its values, NULLs included: an explicit
    NULL is a violation for the checks to find, not a value to overwrite.
    """
    present = set(df.columns)
    types = {n: t for n, t, _, _ in COLUMNS[table]}
    for name, value in DEFAULTS.get(table, {}).items():
        if name not in present:
            df = df.withColumn(name, F.lit(value).cast(types[name]))
    return df


def conform_schema(df: DataFrame, table: str) -> DataFrame:
    """Give ``df`` the declared column names, order and types of ``table``.

    Columns are matched by name, case-insensitively; missing declared
    columns get their default, or NULL; extra columns are dropped. Casts
    equal to the stored type are free (Catalyst removes them).
    """
    df = apply_defaults(df, table)
    declared = [(n, t) for n, t, _, _ in COLUMNS[table]]
    if [(f.name, f.dataType) for f in df.schema.fields] == declared:
        return df
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for name, typ, _, _ in COLUMNS[table]:
        src = by_lower.get(name.lower())
        col = F.col(src) if src else F.lit(None)
        # Text that the type can't hold becomes NULL, for the checks to find.
        parse = src is not None and isinstance(df.schema[src].dataType, StringType)
        cols.append((col.try_cast(typ) if parse else col.cast(typ)).alias(name))
    return df.select(*cols)
