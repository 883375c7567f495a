"""Reading from relational databases over JDBC.

A :class:`ConnectionProfile` describes one engine (PostgreSQL, Teradata or any
JDBC database): its address, driver, credentials and the default read and
write options with the cap on parallel connections.  Step options are merged
over those defaults field by field, then passed to Spark's JDBC source in the
camel-case form it understands (snake-case keys would be silently ignored).

The SQL of a step runs inside the database as a derived table, so filters,
joins and aggregates in it never leave the database.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stagehand.functions.sql_text import takes_fixed_rows

# Spark's JDBC option names for the step and profile fields.
OPTION_NAMES = {
    "num_partitions": "numPartitions",
    "partition_column": "partitionColumn",
    "lower_bound": "lowerBound",
    "upper_bound": "upperBound",
    "fetchsize": "fetchsize",
    "batchsize": "batchsize",
}
READER_FIELDS = ("num_partitions", "partition_column", "lower_bound", "upper_bound", "fetchsize")
WRITER_FIELDS = ("batchsize", "num_partitions")


class OverCapError(ValueError):
    """A step asked for more parallel connections than its engine allows."""


def _blank(value: Any) -> bool:
    return value is None or (isinstance(value, str) and value.strip() == "")


def _snake(key: str) -> str:
    return re.sub(r"(?<!^)(?=[A-Z])", "_", key).lower()


@dataclass(frozen=True)
class ConnectionProfile:
    """How to reach one database engine, and its default JDBC options."""

    engine: str
    url: str | None
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    tmode: str | None = None
    client_charset: str | None = None
    reader: dict[str, Any] = field(default_factory=dict)
    writer: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def from_row(cls, row: Any) -> ConnectionProfile:
        """Build a profile from a row of a connection table."""
        d = row.asDict(recursive=True) if hasattr(row, "asDict") else dict(row)
        return cls(
            engine=(d.get("engine") or "").strip().lower(),
            url=d.get("url"),
            driver=d.get("driver"),
            user=d.get("user_name"),
            password=d.get("password"),
            tmode=d.get("tmode"),
            client_charset=d.get("client_charset"),
            reader=dict(d.get("reader") or {}),
            writer=dict(d.get("writer") or {}),
        )

    def jdbc_url(self, db: str) -> str:
        """The JDBC address of database ``db`` on this engine, on one line."""
        if not self.url:
            raise ValueError(f"engine {self.engine!r} has no JDBC url")
        if self.engine == "teradata":
            return (
                f"jdbc:{self.url}/DATABASE={db},TMODE={self.tmode or 'ANSI'},"
                f"CLIENT_CHARSET={self.client_charset or 'UTF8'},COLUMN_NAME=ON,MAYBENULL=ON"
            )
        return f"jdbc:{self.url}/{db}"

    def credentials(self) -> dict[str, str]:
        """User and password, sent only when both are non-empty."""
        if self.user and self.password:
            return {"user": self.user, "password": self.password}
        return {}


def load_profiles(connections: DataFrame) -> dict[str, ConnectionProfile]:
    """Profiles keyed by clean engine name.

    The connection table holds one row per engine and does not grow with the
    data, so collecting it is safe.
    """
    return {p.engine: p for p in (ConnectionProfile.from_row(r) for r in connections.collect())}


def merge_options(step: dict[str, Any] | None, defaults: dict[str, Any] | None, fields: tuple[str, ...]) -> dict[str, Any]:
    """Merge step options over engine defaults and enforce the connection cap.

    Keys may be snake- or camel-case.  A null or empty step field takes the
    default.  Bounds are dropped when no partition column remains.
    """
    s = {_snake(k): v for k, v in (step or {}).items()}
    d = {_snake(k): v for k, v in (defaults or {}).items()}
    merged = {f: (d.get(f) if _blank(s.get(f)) else s.get(f)) for f in fields}
    asked, cap = s.get("num_partitions"), d.get("num_partitions")
    if not _blank(asked) and not _blank(cap) and int(asked) > 0 and int(cap) > 0 and int(asked) > int(cap):
        raise OverCapError(f"num_partitions {asked} exceeds the connection cap {cap}")
    if "partition_column" in merged and _blank(merged["partition_column"]):
        merged["partition_column"] = None
        merged["lower_bound"] = None
        merged["upper_bound"] = None
    return {k: v for k, v in merged.items() if not _blank(v)}


def strip_statement(sql: str) -> str:
    """Remove trailing white space and semicolons, which break a derived table."""
    return re.sub(r"[\s;]+$", "", sql)


_TEXT = r"'(?:[^']|'')*'|--[^\n]*|/\*.*?\*/"


def replace_names(sql: str, pattern: str, by: Callable[[re.Match], str]) -> str:
    """Replace a pattern wherever it stands outside string literals and comments, in any case."""
    found = re.compile(f"(?P<text>{_TEXT})|{pattern}", re.IGNORECASE | re.DOTALL)
    return found.sub(lambda m: by(m) if m["text"] is None else m["text"], sql)


def derived_table(sql: str, alias: str = "t1") -> str:
    """Wrap a query as a derived table; a newline keeps a trailing ``--`` comment closed."""
    return f"({strip_statement(sql)}\n) {alias}"


def jdbc_options(profile: ConnectionProfile, db: str, options: dict[str, Any]) -> dict[str, str]:
    """Connection and tuning options for Spark's JDBC source, camel-cased."""
    opts = {"url": profile.jdbc_url(db)}
    if profile.driver:
        opts["driver"] = profile.driver
    opts.update(profile.credentials())
    for key, value in options.items():
        opts[OPTION_NAMES.get(key, key)] = str(value)
    return opts


def read_options(profile: ConnectionProfile, db: str, sql: str, step_options: dict[str, Any] | None = None) -> dict[str, str]:
    """All options of a parallel JDBC read of ``sql`` in database ``db``.

    A ranged read runs the query once per range.  A query that takes a fixed number of
    rows (``LIMIT``, ``TOP`` or ``FETCH FIRST``) might pick others each time, so it uses one
    connection, as does a step that sets ``single_connection``.
    """
    merged = merge_options(step_options, profile.reader, READER_FIELDS)
    if (step_options or {}).get("single_connection") or takes_fixed_rows(sql):
        for key in ("partition_column", "lower_bound", "upper_bound", "num_partitions"):
            merged.pop(key, None)
    opts = jdbc_options(profile, db, merged)
    opts["dbtable"] = derived_table(sql)
    return opts


def cut_predicates(column: str, cuts: Iterable[int]) -> list[str]:
    """Conditions that part all rows at the given values of a column; each row, also one with a null, meets just one."""
    at = sorted(set(cuts))
    inner = [f"{column} >= {a} AND {column} < {b}" for a, b in zip(at, at[1:])]
    return [f"{column} < {at[0]} OR {column} IS NULL", *inner, f"{column} >= {at[-1]}"]


def read_query(
    spark: SparkSession, profile: ConnectionProfile, db: str, sql: str, step_options: dict[str, Any] | None = None
) -> DataFrame:
    """Run ``sql`` inside database ``db`` and return its rows.

    With a partition column, each of ``num_partitions`` tasks reads one range
    of it; the bounds only place the cut points, so no row is lost (rows below
    the first cut or with a null key go to the first range).  ``partition_cuts`` in the
    step options names the cut points themselves, such as those that
    :func:`stagehand.operators.splits.range_cuts` finds for a skewed column.
    """
    opts = read_options(profile, db, sql, step_options)
    cuts = (step_options or {}).get("partition_cuts")
    if cuts and "partitionColumn" in opts:
        cap = profile.reader.get("num_partitions")
        if not _blank(cap) and 0 < int(cap) <= len(cuts):
            raise OverCapError(f"{len(cuts) + 1} ranges exceed the connection cap {cap}")
        column = opts["partitionColumn"]
        plain = {k: v for k, v in opts.items() if k not in ("url", "dbtable", "partitionColumn", "numPartitions", "lowerBound", "upperBound")}
        return spark.read.jdbc(opts["url"], opts["dbtable"], predicates=cut_predicates(column, cuts), properties=plain)
    if "partitionColumn" in opts and ("lowerBound" not in opts or "upperBound" not in opts):
        bounds = (
            spark.read.format("jdbc")
            .options(**{k: v for k, v in opts.items() if k not in ("partitionColumn", "numPartitions", "lowerBound", "upperBound")})
            .option("dbtable", derived_table(f"select min({opts['partitionColumn']}) lo, max({opts['partitionColumn']}) hi from {opts['dbtable']}", "b"))
            .load()
            .first()
        )
        if bounds is None or bounds[0] is None:  # no keys, so there is nothing to split
            for key in ("partitionColumn", "lowerBound", "upperBound", "numPartitions"):
                opts.pop(key, None)
        else:
            opts["lowerBound"], opts["upperBound"] = str(bounds[0]), str(bounds[1])
    return spark.read.format("jdbc").options(**opts).load()
