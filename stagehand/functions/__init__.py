"""Column-level building blocks: names, run dates and placeholders."""

from stagehand.functions.dates import (
    parse_run_date,
    reporting_period,
    shift_days,
    shift_months,
    strftime,
    yyyymm,
)
from stagehand.functions.names import clean_name, family_of, shard_family, shard_period
from stagehand.functions.variables import bind_variables, render, unknown_names, unknown_variable

__all__ = [
    "bind_variables",
    "clean_name",
    "family_of",
    "parse_run_date",
    "render",
    "reporting_period",
    "shard_family",
    "shard_period",
    "shift_days",
    "shift_months",
    "strftime",
    "unknown_names",
    "unknown_variable",
    "yyyymm",
]
