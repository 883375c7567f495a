"""Run-date functions and placeholder rendering, checked against plain Python."""

from __future__ import annotations

import calendar
import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagehand.functions import variables
from stagehand.functions.dates import parse_run_date, reporting_period, shift_days, shift_months, strftime
from stagehand.functions.variables import bind_variables, render, unknown_variable


def test_run_date_table(spark):
    # Columns use each function's default format: day, month minus one, day minus one, period.
    expected = [
        (dt.date(2024, 3, 31), "2024-03-31", "2024-02", "2024-03-30", "202403"),
        (dt.date(2024, 3, 3), "2024-03-03", "2024-02", "2024-03-02", "202403"),
        (dt.date(2024, 3, 2), "2024-03-02", "2024-02", "2024-03-01", "202402"),
        (dt.date(2024, 3, 1), "2024-03-01", "2024-02", "2024-02-29", "202402"),
        (dt.date(2024, 1, 1), "2024-01-01", "2023-12", "2023-12-31", "202312"),
    ]
    df = spark.createDataFrame([(e[0],) for e in expected], "d date")
    got = df.select(
        "d",
        strftime(F.col("d")).alias("a"),
        strftime(shift_months(F.col("d"), -1), "%Y-%m").alias("b"),
        strftime(shift_days(F.col("d"), -1)).alias("c"),
        reporting_period(F.col("d")).alias("p"),
    ).collect()
    assert sorted(tuple(r) for r in got) == sorted(expected)


def test_shift_months_clamps_to_month_end(spark):
    got = spark.sql("select date'2024-03-31' d").select(strftime(shift_months(F.col("d"), -1), "%Y-%m-%d")).first()[0]
    assert got == "2024-02-29"


def test_strftime_keeps_literal_text_and_nulls(spark):
    df = spark.createDataFrame([(dt.date(2021, 7, 4),), (None,)], "d date")
    got = [r[0] for r in df.select(strftime(F.col("d"), "Y=%Y m=%m d=%d %%")).collect()]
    assert got == ["Y=2021 m=07 d=04 %%", None]


def test_parse_run_date_rejects_bad_text(spark):
    # Made-up request dates covering padding, other separators and impossible days.
    texts = [" 2024-05-08 ", "2024/05/08", "", None, "2023-02-29", "2024-02-29", "2024-5-8", "x2024-05-08"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_run_date(F.col("t"))).collect()]
    assert got == [dt.date(2024, 5, 8), None, None, None, None, dt.date(2024, 2, 29), None, None]


# -- placeholders, against a direct Python rendering ---------------------------------------

def py_render(text, values):
    if text is None:
        return None, None
    out, i, unknown = [], 0, None
    while i < len(text):
        ch = text[i]
        if ch != "$":
            out.append(ch)
            i += 1
            continue
        rest = text[i + 1:]
        names = [n for n in values if n and rest.startswith(n)]
        if names:
            best = max(names, key=len)
            out.append(values[best])
            i += 1 + len(best)
            continue
        word = re.match(r"[A-Za-z0-9_]+", rest)
        if word and unknown is None:
            unknown = word.group(0)
        out.append("$")
        i += 1
    return "".join(out), unknown


NAMES = ["YYYY", "YYYYMM", "DAY", "D", "X_1"]
piece = st.one_of(st.sampled_from(["$" + n for n in NAMES] + ["$", "$$", "$Q", "$YYYYM", " ", "a", "-", "'"]), st.text("ab$ _", max_size=3))


@settings(max_examples=40, deadline=None, derandomize=True)
@given(st.lists(piece, max_size=8), st.lists(st.sampled_from(NAMES), unique=True, max_size=4))
def test_render_matches_python(spark, parts, defined):
    text = "".join(parts)
    values = {n: f"<{n.lower()}>" for n in defined}
    bound = "array(" + ",".join(f"named_struct('name','{n}','value','{v}')" for n, v in values.items()) + ")"
    if not values:
        bound = "cast(array() as array<struct<name:string,value:string>>)"
    df = spark.createDataFrame([(text,)], "t string").withColumn("b", F.expr(bound))
    got = df.select(render(F.col("t"), F.col("b")), unknown_variable(F.col("t"), F.col("b"))).first()
    assert tuple(got) == py_render(text, values)


def test_bound_variables_use_run_date(spark):
    df = spark.sql(
        "select date'2024-03-31' d, array(named_struct('name','YYYYMM','func','add_month','trace_num',-1,'fmt','%Y%m'),"
        " named_struct('name','YYYY','func','format','trace_num',cast(null as int),'fmt','%Y'),"
        " named_struct('name','DAY','func','add_day','trace_num',-3,'fmt',cast(null as string))) v"
    )
    out = df.select(render(F.lit("t$YYYYMM/$YYYY/$DAY/$NOPE"), bind_variables(F.col("d"), F.col("v")))).first()[0]
    assert out == "t202402/2024/2024-03-28/$NOPE"


def test_month_end_clamp_matches_calendar(spark):
    days = [dt.date(2023, m, calendar.monthrange(2023, m)[1]) for m in range(1, 13)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(shift_months(F.col("d"), 1)).orderBy("d").collect()]
    for d, g in zip(sorted(days), got):
        y, m = (d.year, d.month + 1) if d.month < 12 else (d.year + 1, 1)
        assert g == dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))


def test_variable_with_an_unknown_function_is_reported(spark):
    row = spark.sql("select 'select * from t$M where x = 1' t, date'2025-01-15' d, array(named_struct('name', 'M', 'func', 'add_week', 'trace_num', 1, 'fmt', cast(null as string))) v")
    bound = variables.bind_variables(F.col("d"), F.col("v"))
    assert row.select(variables.unknown_variable(F.col("t"), bound)).first()[0] == "M"
