"""Writing query results to database tables over JDBC.

The writer validates the save mode before anything is sent, merges step
options over the engine's writer defaults (insert batch size, number of
writing connections, capped by the engine), and calls Spark's JDBC sink with
``.mode()``.  Each writing task commits on its own connection, so a failed
append can leave part of the rows behind; overwrite a staging table and swap
it in where that matters.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from stagehand.sinks.warehouse import validate_mode
from stagehand.sources.jdbc import WRITER_FIELDS, ConnectionProfile, jdbc_options, merge_options


def split_target(table: str) -> tuple[str, str]:
    """``db.rest`` into the database (chosen in the URL) and the table name inside it."""
    db, _, rest = table.strip().partition(".")
    if not rest:
        raise ValueError(f"expected db.table, got {table!r}")
    return db, rest


def write_options(profile: ConnectionProfile, table: str, step_options: dict[str, Any] | None = None) -> dict[str, str]:
    """All options of a batched JDBC write to ``db.table``."""
    db, name = split_target(table)
    merged = merge_options(step_options, profile.writer, WRITER_FIELDS)
    opts = jdbc_options(profile, db, merged)
    opts["dbtable"] = name
    return opts


def write_jdbc(
    df: DataFrame,
    profile: ConnectionProfile,
    table: str,
    mode: str | None = "error",
    step_options: dict[str, Any] | None = None,
    column_types: dict[str, str] | None = None,
) -> None:
    """Write ``df`` to database table ``db.table`` with a validated save mode.

    ``column_types`` overrides the database types used when the table is
    created (for example wider text than a dialect's default ``VARCHAR(255)``).
    An overwrite empties the table and keeps its definition and indexes.
    """
    m = validate_mode(mode)
    opts = write_options(profile, table, step_options)
    if m == "overwrite":
        opts["truncate"] = "true"
    if column_types:
        opts["createTableColumnTypes"] = ", ".join(f"{c} {t}" for c, t in column_types.items())
    df.write.format("jdbc").mode(m).options(**opts).save()
