"""Integrity checks of the ledger against its declared constraints.

Parquet does not enforce the database's constraints, so they are checked as
one job.  One scan of each table turns its rows into narrow facts: the row rules
it breaks, the unique keys it owns and the parent it refers to.  The facts are
written once, with texts as hashes.  Keys owned twice, or referred to but owned by no row, are found by
counting them; they are normally few, so they are measured and broadcast back
to the facts, and whole rows are never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.keys import code_key
from ledgerflow.model import PAYMENT_METHODS, SCHEMAS, SIDES, STATUS_DOMAIN, TABLES, Ledger
from ledgerflow.operators.aging import live
from ledgerflow.operators.lineage import cut, lookup_side

# Columns that may be null.
NULLABLE = ("contact_name", "email", "phone", "address", "tax_code", "description", "reference_number")
# Maximum lengths in characters.
MAX_LENGTH = {
    "customer_code": 50,
    "supplier_code": 50,
    "invoice_number": 50,
    "payment_number": 50,
    "company_name": 150,
    "contact_name": 100,
    "email": 100,
    "phone": 20,
    "address": 250,
    "description": 250,
    "tax_code": 20,
    "status": 20,
    "payment_method": 50,
    "reference_number": 100,
}
# Unique columns of each table; codes and numbers compare as keys.
UNIQUE = {
    "customers": ("customer_id", "customer_code"),
    "suppliers": ("supplier_id", "supplier_code"),
    "ar_invoices": ("invoice_id", "invoice_number"),
    "ap_invoices": ("invoice_id", "invoice_number"),
    "ar_payments": ("payment_id", "payment_number"),
    "ap_payments": ("payment_id", "payment_number"),
}
# Keys that one task counts.
KEYS_A_TASK = 1 << 20
# Where keys are looked up.
TARGETS = [(table, column) for table, columns in UNIQUE.items() for column in columns]
# Must be > 0, and must be >= 0.
POSITIVE = ("amount", "total_amount", "amount_paid")
NON_NEGATIVE = ("tax_amount", "credit_limit")
DOMAINS = {"status": STATUS_DOMAIN, "payment_method": PAYMENT_METHODS}
# Child table -> (foreign key column, parent table, parent key).
FOREIGN_KEYS = {
    "ar_invoices": ("customer_id", "customers", "customer_id"),
    "ap_invoices": ("supplier_id", "suppliers", "supplier_id"),
    "ar_payments": ("invoice_id", "ar_invoices", "invoice_id"),
    "ap_payments": ("invoice_id", "ap_invoices", "invoice_id"),
}


def key_of(table: str, column: str) -> Column:
    """How values of a unique column compare: ids as they are, codes and numbers as keys."""
    return F.col(column) if column.endswith("_id") else code_key(column)


def row_rules(table: str) -> list[tuple[str, str, Column]]:
    """(rule, column, condition that breaks it) for all rules that need one row only,
    in the order in which they are reported."""
    cols = SCHEMAS[table].fieldNames()
    rules = [("NOT_NULL", c, F.col(c).isNull()) for c in cols if c not in NULLABLE]
    rules += [("LENGTH", c, F.char_length(c) > MAX_LENGTH[c]) for c in cols if c in MAX_LENGTH]
    rules += [("POSITIVE", c, F.col(c) <= 0) for c in cols if c in POSITIVE]
    rules += [("POSITIVE", c, F.col(c) < 0) for c in cols if c in NON_NEGATIVE]
    rules += [("DOMAIN", c, ~F.col(c).isin(*DOMAINS[c])) for c in cols if c in DOMAINS]
    if "due_date" in cols:
        rules.append(("DUE_DATE", "due_date", F.col("due_date") < F.col("invoice_date")))
    return rules


def table_facts(ledger: Ledger, table: str) -> DataFrame:
    """Broken row rules (without a key), owned unique keys and the reference to a parent.

    Columns: table_name, row_id, rule, column_name, target (number of the table
    and column where the key is looked up), key (an id, or the hash of a text)
    and text (empty for ids).
    """
    def fact(cond: Column, rule: str, column: str, target: tuple[str, str] | None = None, key: Column | None = None) -> Column:
        is_text = target is not None and not target[1].endswith("_id")
        return F.when(cond, F.struct(
            F.lit(rule).alias("rule"), F.lit(column).alias("column_name"),
            F.lit(None if target is None else TARGETS.index(target)).cast("int").alias("target"),
            (F.lit(None) if key is None else F.xxhash64(key) if is_text else key).cast("long").alias("key"),
            (key if is_text else F.lit("")).alias("text"),
        ))

    facts = [fact(broken, rule, column) for rule, column, broken in row_rules(table)]
    for column in UNIQUE[table]:
        key = key_of(table, column)
        facts.append(fact(key.isNotNull(), "UNIQUE", column, (table, column), key))
    if table in FOREIGN_KEYS:
        column, parent, parent_key = FOREIGN_KEYS[table]
        facts.append(fact(F.col(column).isNotNull(), "FOREIGN_KEY", column, (parent, parent_key), F.col(column)))
    row_id = SCHEMAS[table].fieldNames()[0]
    return ledger.table(table).select(
        F.lit(table).alias("table_name"), F.col(row_id).alias("row_id"), F.explode(F.array_compact(F.array(*facts))).alias("fact")
    ).select("table_name", "row_id", "fact.*")


def by_key(facts: DataFrame) -> DataFrame:
    """The keys dealt out so that a task counts at most some ``KEYS_A_TASK``, however many there are.

    Nearly every key is owned once, so adding up before the shuffle would only fill memory.
    """
    parts = 1 + facts.count() // KEYS_A_TASK
    return facts.filter("key IS NOT NULL").select("target", "key", "rule").repartition(parts, "target", "key")


def violations(ledger: Ledger) -> DataFrame:
    """One distinct row per (table_name, row_id, rule, column_name)."""
    facts = cut(reduce(DataFrame.unionByName, [table_facts(ledger, table) for table in TABLES]), "ledger-facts")
    keyed = facts.filter("key IS NOT NULL")
    owns = F.count_if(F.col("rule") == "UNIQUE").alias("owners")
    suspects = lookup_side(by_key(facts).groupBy("target", "key").agg(owns).filter("owners <> 1").select("target", "key"))
    # Different texts can share a hash.
    found = cut(keyed.join(suspects, ["target", "key"]), "ledger-suspects")
    exact = ["target", "key", "text"]
    wrong = found.join(found.groupBy(*exact).agg(owns), exact).filter(
        (F.col("rule") == "UNIQUE") == (F.col("owners") > 1)
    )
    columns = ["table_name", "row_id", "rule", "column_name"]
    return facts.filter("key IS NULL").select(columns).unionByName(wrong.select(columns)).distinct()


def violation_summary(found: DataFrame) -> DataFrame:
    """Violations per table, rule and column: distinct violating row ids."""
    return found.groupBy("table_name", "rule", "column_name").agg(
        F.count(F.lit(1)).alias("violations")
    )


def payment_anomalies(ledger: Ledger, late_days: int = 30) -> DataFrame:
    """Live payments without a live invoice, dated before it, or recorded more than
    ``late_days`` days after their date; one row per payment and anomaly."""
    found = []
    for side in SIDES:
        payments = live(ledger.payments(side)).repartition("invoice_id").dropDuplicates(["invoice_id", "payment_id"])
        invoices = ledger.invoices(side).select("invoice_id", "invoice_date", F.col("is_deleted").alias("_gone"))
        early = F.datediff("invoice_date", "payment_date")
        late = F.datediff(F.to_date("created_at"), "payment_date")
        rules = [
            ("MISSING_INVOICE", F.col("_gone").isNull(), F.lit(None)),
            ("DELETED_INVOICE", F.col("_gone"), F.lit(None)),
            ("BEFORE_INVOICE", early > 0, early),
            ("RECORDED_LATE", late > late_days, late),
        ]
        hits = F.array_compact(F.array(*[
            F.when(broken, F.struct(F.lit(name).alias("anomaly"), days.cast("int").alias("days")))
            for name, broken, days in rules
        ]))
        found.append(
            payments.join(invoices, "invoice_id", "left")
            .select("*", F.explode(hits).alias("_hit"))
            .select(
                F.lit(side.name).alias("side"), "payment_id", "_hit.anomaly", "payment_number", "invoice_id",
                "payment_date", "amount_paid", "_hit.days",
            )
        )
    return found[0].unionByName(found[1])
