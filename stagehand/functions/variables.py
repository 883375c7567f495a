"""Run-date variables and ``$NAME`` placeholders, evaluated as Column expressions.

A step defines variables as ``array<struct<name, func, trace_num, fmt>>``:

* ``format``    -- the run date written with ``fmt`` (default ``%Y-%m-%d``);
* ``add_month`` -- the run date plus ``trace_num`` months, clamped to month end
  (default ``fmt`` ``%Y-%m``);
* ``add_day``   -- the run date plus ``trace_num`` days (default ``%Y-%m-%d``).

Placeholders are filled in one pass: at each ``$`` the longest defined name the
text continues with is replaced by its value, and values are never rescanned.
A ``$`` followed by a run of letters, digits or underscores that matches no
defined name is an unknown variable.  Everything runs as Spark higher-order
functions, so rendering scales with the number of (run, step) pairs and never
passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stagehand.functions.dates import (
    DEFAULT_DAY_FORMAT,
    DEFAULT_MONTH_FORMAT,
    shift_days,
    shift_months,
    strftime,
)

_WORD = r"^[A-Za-z0-9_]+"


def variable_value(run_date: Column, var: Column) -> Column:
    """Value of one variable struct for a run date; null for an unknown ``func``."""
    func = var["func"]
    n = F.coalesce(var["trace_num"], F.lit(0))
    fmt = var["fmt"]
    return (
        F.when(func == "format", strftime(run_date, F.coalesce(fmt, F.lit(DEFAULT_DAY_FORMAT))))
        .when(func == "add_month", strftime(shift_months(run_date, n), F.coalesce(fmt, F.lit(DEFAULT_MONTH_FORMAT))))
        .when(func == "add_day", strftime(shift_days(run_date, n), F.coalesce(fmt, F.lit(DEFAULT_DAY_FORMAT))))
    )


def bind_variables(run_date: Column, variables: Column) -> Column:
    """``array<struct<name, value>>`` of a step's variables for one run date."""
    return F.transform(
        F.coalesce(variables, F.array().cast("array<struct<name:string,func:string,trace_num:int,fmt:string>>")),
        lambda v: F.struct(v["name"].alias("name"), variable_value(run_date, v).alias("value")),
    )


def _best_match(part: Column, bound: Column) -> Column:
    """Longest bound name that ``part`` starts with, as struct(len, name, value)."""
    candidates = F.filter(
        bound,
        lambda v: v["name"].isNotNull() & (F.length(v["name"]) > 0) & part.startswith(v["name"]),
    )
    return F.array_max(
        F.transform(candidates, lambda v: F.struct(F.length(v["name"]).alias("len"), v["name"].alias("name"), v["value"].alias("value")))
    )


def _pieces(text: Column) -> Column:
    return F.split(text, r"\$", -1)


def render(text: Column, bound: Column) -> Column:
    """Fill ``$NAME`` placeholders of ``text`` from ``bound`` (``array<struct<name, value>>``).

    Unknown names, and names whose function gives no value, are left as written;
    use :func:`unknown_variable` to find them.
    """
    pieces = _pieces(text)
    rest = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def fill(part: Column) -> Column:
        best = _best_match(part, bound)
        return F.when(best["value"].isNotNull(), F.concat(best["value"], F.substr(part, best["len"] + 1))).otherwise(
            F.concat(F.lit("$"), part)
        )

    filled = F.concat(pieces[0], F.array_join(F.transform(rest, fill), ""))
    return F.when(text.isNotNull(), filled)


def unknown_names(text: Column, bound: Column, with_value: bool = False) -> Column:
    """``array<string>`` of placeholder names in ``text`` that match no bound name (empty for null text).

    ``with_value`` adds the names that are bound but have no value, as with an unknown function.
    """
    pieces = _pieces(text)
    rest = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))

    def unknown(part: Column) -> Column:
        word = F.regexp_extract(part, _WORD, 0)
        best = _best_match(part, bound)
        found = F.when(best.isNull() & (word != ""), word)
        return found.when(best.isNotNull() & best["value"].isNull(), best["name"]) if with_value else found

    names = F.filter(F.transform(rest, unknown), lambda w: w.isNotNull())
    return F.coalesce(F.when(text.isNotNull(), names), F.array().cast("array<string>"))


def unknown_variable(text: Column, bound: Column) -> Column:
    """First placeholder name in ``text`` that has no value for it, else null."""
    names = unknown_names(text, bound, with_value=True)
    return F.when(F.size(names) > 0, names[0])
