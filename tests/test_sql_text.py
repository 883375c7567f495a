"""Reading table names out of SQL text."""

from __future__ import annotations

import pytest
from stagehand.operators.steps import step_sql_table_refs

CASES = [
    ("select * from a.b t, c where x in (select y from d.e join f on f.y = d.y)", ["a.b", "c", "d.e", "f"]),
    ("SELECT extract(day FROM x), substring(n from 2), trim(both from (select m from g.h)) FROM a.b", ["g.h", "a.b"]),
    ("with w as (select * from s.t), v (k) as (select 1 from w) select * from w join v on true, other", ["s.t", "other"]),
    ("with a as (select * from a) select * from a", ["a"]),  # the inner one is a real table
    ("with recursive r as (select 1 union all select * from r join u.x on true) select * from r", ["u.x"]),
    ("select 'from x.y', /* from c.c */ z -- from d.d\nfrom \"My Db\".\"T\"\"1\", `q`.`r`;", ['my db.t"1', "q.r"]),
    ("select * from (a.b cross join c.d) where p is distinct from q order by e, f", ["a.b", "c.d"]),
    ("select * from generate_series(1, 9) n, lateral (select 1 from o.p) z union all sel top 5 * from q.r", ["o.p", "q.r"]),
    ("select t.from, cast(x as timestamp with time zone) from a.t group by u, v having count(*) > 1", ["a.t"]),
    ("select k, v from t lateral view explode(m) e as k, v join u on u.k = k", ["t", "u"]),
    ("select 1", []),
    ("", []),
    ("select * from a.b where x = 'never closed", ["a.b"]),
]


def test_references_are_checked_against_the_listing(spark):
    texts = spark.createDataFrame(
        [(1, 1, 'select * from T1, "S"."t2", (select 1 from t1) x;', "Ops.t1"), (1, 2, None, "ops.t1"), (2, 1, "select * from gone", "ops.t1")],
        "run_id long, step_id long, src_sql string, src_table string",
    )
    listing = spark.createDataFrame([("OPS ", "T1  "), ("s", "T2"), ("S", "t2 "), ("ops", "t3")], "db_name string, table_name string")
    rows = step_sql_table_refs(texts, listing).collect()
    assert {tuple(r) for r in rows} == {(1, 1, "ops.t1", 1, True), (1, 1, "s.t2", 2, False), (2, 1, "ops.gone", 0, False)}
    assert len(rows) == 3
