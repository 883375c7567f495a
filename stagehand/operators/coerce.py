"""Type coercion for warehouse readers that cannot read every Parquet type.

Older Hive readers cannot read Parquet decimals written in Spark's standard
encoding, and readers before Hive 1.2.0 cannot read Parquet dates.  Before a
Parquet warehouse write the library therefore casts top-level decimals to
double (always, unless the caller keeps them) and top-level dates to
``yyyy-MM-dd`` text (for Hive < 1.2.0).  Nested fields are left alone.

Each coercion is a single projection chosen from the schema on the driver;
it adds no stage and runs inside the scan's generated code.
"""

from __future__ import annotations

import re
import warnings

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType

# First Hive release whose Parquet reader understands dates.
HIVE_PARQUET_DATES = (1, 2)


def _cast_top_level(df: DataFrame, kind: type[DataType], target: str) -> DataFrame:
    cols = [
        F.col(f"`{f.name}`").cast(target).alias(f.name) if isinstance(f.dataType, kind) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ]
    return df.select(*cols)


def decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every top-level decimal column to double, keeping names and order.

    Lossy above about 15 significant digits; see ``decimal_precision_loss``.
    """
    return _cast_top_level(df, DecimalType, "double")


def dates_to_string(df: DataFrame) -> DataFrame:
    """Cast every top-level date column to ``yyyy-MM-dd`` text; timestamps stay."""
    return _cast_top_level(df, DateType, "string")


def parse_version(version: str | None) -> tuple[int, ...] | None:
    """Dotted version text as a tuple of numbers (``"1.10.0"`` > ``"1.2.0"``)."""
    if version is None:
        return None
    parts = [int(p) for p in re.findall(r"\d+", str(version))]
    if not parts:
        return None
    while len(parts) > 1 and parts[-1] == 0:
        parts.pop()
    return tuple(parts)


def hive_compatible(
    df: DataFrame,
    table_format: str = "parquet",
    hive_version: str | None = None,
    keep_decimals: bool = False,
) -> DataFrame:
    """Apply the coercions a Parquet warehouse table needs for Hive readers.

    Other formats pass through unchanged.  ``keep_decimals`` writes decimals as
    they are, for tables whose amounts must stay exact; the alternative for old
    readers is ``spark.sql.parquet.writeLegacyFormat``.
    """
    if (table_format or "parquet").strip().lower() != "parquet":
        return df
    if keep_decimals:
        out = df
    else:
        if any(isinstance(f.dataType, DecimalType) for f in df.schema.fields):
            warnings.warn(
                "decimal columns are written as double and may lose digits; "
                "pass keep_decimals=True or enable spark.sql.parquet.writeLegacyFormat to keep them exact",
                stacklevel=2,
            )
        out = decimals_to_double(df)
    version = parse_version(hive_version)
    if version is not None and version < HIVE_PARQUET_DATES:
        out = dates_to_string(out)
    return out
