"""Column expressions for database and table names.

Catalog listings store names as the database keeps them: upper or mixed case,
often right-padded with spaces.  Everything in the library compares names in
one normal form, trimmed and lower-cased, and reads a monthly shard name as
``<family><yyyymm>``: any non-empty prefix followed by exactly six digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A monthly shard: a non-empty family name followed by exactly six digits.
SHARD_PATTERN = r"^(.+)([0-9]{6})$"


def clean_name(col: Column | str) -> Column:
    """Trimmed, lower-cased name; the form every lookup compares."""
    return F.lower(F.trim(_col(col)))


def is_shard_name(name: Column) -> Column:
    """True when a clean name ends in six digits after at least one character."""
    return F.coalesce(name.rlike(SHARD_PATTERN), F.lit(False))


def shard_family(name: Column) -> Column:
    """The family of a shard name (name minus its six digits); null for non-shards."""
    return F.when(is_shard_name(name), F.regexp_extract(name, SHARD_PATTERN, 1))


def shard_period(name: Column) -> Column:
    """The six trailing digits of a shard name; null for non-shards."""
    return F.when(is_shard_name(name), F.regexp_extract(name, SHARD_PATTERN, 2))


def family_of(name: Column) -> Column:
    """The family a table belongs to: its shard family, or the name itself."""
    return F.coalesce(shard_family(name), name)


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
