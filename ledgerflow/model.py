"""Ledger data model: table schemas, value domains and the AR/AP side descriptor."""

from __future__ import annotations

from dataclasses import dataclass, fields, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TOTAL = T.DecimalType(38, 2)

# Stored invoice status values.
STATUS_DOMAIN = ("Unpaid", "Partially Paid", "Paid")
# Accepted payment methods.
PAYMENT_METHODS = ("Bank Transfer", "Cash", "Credit Card", "Netting")
# Aging buckets, from settled to oldest.
BUCKETS = ("Paid", "Current", "1-30 Days", "31-60 Days", "61-90 Days", "90+ Days")
OVERDUE_BUCKETS = BUCKETS[2:]


def _audit() -> list[T.StructField]:
    return [
        T.StructField("is_deleted", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]


def _partner_schema(prefix: str, with_credit_limit: bool) -> T.StructType:
    cols = [
        T.StructField(f"{prefix}_id", T.LongType()),
        T.StructField(f"{prefix}_code", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("contact_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("tax_code", T.StringType()),
    ]
    if with_credit_limit:
        cols.append(T.StructField("credit_limit", MONEY))
    return T.StructType(cols + _audit())


def _invoice_schema(partner_id: str) -> T.StructType:
    return T.StructType(
        [
            T.StructField("invoice_id", T.LongType()),
            T.StructField("invoice_number", T.StringType()),
            T.StructField(partner_id, T.LongType()),
            T.StructField("invoice_date", T.DateType()),
            T.StructField("due_date", T.DateType()),
            T.StructField("amount", MONEY),
            T.StructField("tax_amount", MONEY),
            T.StructField("total_amount", MONEY),
            T.StructField("description", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
        + _audit()
    )


def _payment_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("payment_id", T.LongType()),
            T.StructField("payment_number", T.StringType()),
            T.StructField("invoice_id", T.LongType()),
            T.StructField("payment_date", T.DateType()),
            T.StructField("amount_paid", MONEY),
            T.StructField("payment_method", T.StringType()),
            T.StructField("reference_number", T.StringType()),
        ]
        + _audit()
    )


SCHEMAS: dict[str, T.StructType] = {
    "customers": _partner_schema("customer", True),
    "suppliers": _partner_schema("supplier", False),
    "ar_invoices": _invoice_schema("customer_id"),
    "ap_invoices": _invoice_schema("supplier_id"),
    "ar_payments": _payment_schema(),
    "ap_payments": _payment_schema(),
}

SUBMISSION_FIELDS = (
    "invoice_type",
    "invoice_number",
    "partner_code",
    "invoice_date",
    "due_date",
    "amount",
    "tax_rate",
    "description",
)
SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("submission_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]
    + [T.StructField(name, T.StringType()) for name in SUBMISSION_FIELDS]
)

NETTING_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("customer_code", T.StringType()),
        T.StructField("supplier_code", T.StringType()),
        T.StructField("netting_date", T.DateType()),
    ]
)

INVOICE_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("side", T.StringType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("new_status", T.StringType()),
        T.StructField("new_description", T.StringType()),
        T.StructField("set_deleted", T.BooleanType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

INPUT_SCHEMAS: dict[str, T.StructType] = {
    "submissions": SUBMISSIONS_SCHEMA,
    "netting_requests": NETTING_REQUESTS_SCHEMA,
    "invoice_updates": INVOICE_UPDATES_SCHEMA,
}


@dataclass(frozen=True)
class Side:
    """Names that differ between the receivable (AR) and payable (AP) halves."""

    name: str
    partners: str
    invoices: str
    payments: str
    partner: str

    @property
    def partner_id(self) -> str:
        return f"{self.partner}_id"

    @property
    def partner_code(self) -> str:
        return f"{self.partner}_code"

    @property
    def partner_name(self) -> str:
        return f"{self.partner}_name"


AR = Side("AR", "customers", "ar_invoices", "ar_payments", "customer")
AP = Side("AP", "suppliers", "ap_invoices", "ap_payments", "supplier")
SIDES = (AR, AP)


def side_of(name: str) -> Side:
    return {"AR": AR, "AP": AP}[name]


@dataclass(frozen=True)
class Ledger:
    """The six ledger tables. Operators never mutate it; changes give a new Ledger."""

    customers: DataFrame
    suppliers: DataFrame
    ar_invoices: DataFrame
    ap_invoices: DataFrame
    ar_payments: DataFrame
    ap_payments: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def partners(self, side: Side) -> DataFrame:
        return self.table(side.partners)

    def invoices(self, side: Side) -> DataFrame:
        return self.table(side.invoices)

    def payments(self, side: Side) -> DataFrame:
        return self.table(side.payments)

    def with_tables(self, **tables: DataFrame) -> Ledger:
        return replace(self, **tables)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    @property
    def spark(self) -> SparkSession:
        return self.customers.sparkSession


TABLES = tuple(f.name for f in fields(Ledger))


def empty_ledger(spark: SparkSession) -> Ledger:
    """A ledger of six empty, correctly typed tables."""
    return Ledger(**{name: spark.createDataFrame([], SCHEMAS[name]) for name in TABLES})
