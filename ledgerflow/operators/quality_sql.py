"""Reference SQL (DuckDB dialect) for the constraint checks, spelled out rule by rule."""

from ledgerflow.model import SCHEMAS, TABLES
from ledgerflow.operators.quality import (
    DOMAINS,
    FOREIGN_KEYS,
    MAX_LENGTH,
    NON_NEGATIVE,
    NULLABLE,
    POSITIVE,
    UNIQUE,
)


def _key(column: str) -> str:
    return column if column.endswith("_id") else f"upper(rtrim({column}))"


def violations_sql() -> str:
    """One SELECT per (table, rule, column), combined with UNION."""
    parts = []
    for table in TABLES:
        cols = SCHEMAS[table].fieldNames()
        rid = cols[0]

        def rule(cond: str, name: str, column: str) -> None:
            parts.append(
                f"SELECT '{table}' AS table_name, {rid} AS row_id, '{name}' AS rule, "
                f"'{column}' AS column_name FROM {table} WHERE {cond}"
            )

        for c in cols:
            if c not in NULLABLE:
                rule(f"{c} IS NULL", "NOT_NULL", c)
            if c in MAX_LENGTH:
                rule(f"length({c}) > {MAX_LENGTH[c]}", "LENGTH", c)
            if c in UNIQUE[table]:
                k = _key(c)
                rule(
                    f"{k} IN (SELECT {k} FROM {table} WHERE {k} IS NOT NULL "
                    f"GROUP BY {k} HAVING COUNT(*) > 1)",
                    "UNIQUE",
                    c,
                )
            if c in POSITIVE:
                rule(f"{c} <= 0", "POSITIVE", c)
            if c in NON_NEGATIVE:
                rule(f"{c} < 0", "POSITIVE", c)
            if c in DOMAINS:
                values = ", ".join(f"'{v}'" for v in DOMAINS[c])
                rule(f"{c} NOT IN ({values})", "DOMAIN", c)
        if "due_date" in cols:
            rule("due_date < invoice_date", "DUE_DATE", "due_date")
        if table in FOREIGN_KEYS:
            fk, parent, pk = FOREIGN_KEYS[table]
            rule(
                f"{fk} IS NOT NULL AND {fk} NOT IN (SELECT {pk} FROM {parent} WHERE {pk} IS NOT NULL)",
                "FOREIGN_KEY",
                fk,
            )
    return "\nUNION\n".join(parts)


def summary_sql() -> str:
    return (
        "SELECT table_name, rule, column_name, COUNT(*) AS violations FROM ("
        + violations_sql()
        + ") GROUP BY table_name, rule, column_name"
    )
