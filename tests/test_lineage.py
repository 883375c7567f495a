"""Step dependency levels and table lineage on a made-up job graph with a cycle."""

from __future__ import annotations

import datetime as dt

from stagehand.operators.lineage import step_dependency_order, table_lineage_closure

# Made-up steps: a chain a -> b -> c, a fan-in, a self-read, and a cycle x <-> y feeding z.
STEPS = [
    (1, "db.src", "db.a"), (2, "db.a", "db.b"), (3, "db.b", "db.c"), (4, " DB.A ", "db.d"),
    (5, "db.c", "db.c"), (6, "db.y", "db.x"), (7, "db.x", "db.y"), (8, "db.y", "db.z"),
    (9, "db.other", "db.b"),
]


def steps_df(spark):
    rows = [
        (sid, 1, "job", 1, f"s{sid}", "hive", "X", src, "select 1", None, None, "hive", dst, "overwrite",
         None, None, None, None, None, None, None, dt.datetime(2024, 1, 1))
        for sid, src, dst in STEPS
    ]
    schema = (
        "step_id bigint, version int, job_name string, step_no int, step_name string, src_engine string, src_type string, "
        "src_table string, src_sql string, src_vars array<struct<name:string,func:string,trace_num:int,fmt:string>>, "
        "src_jdbc struct<num_partitions:int,partition_column:string,lower_bound:bigint,upper_bound:bigint,fetchsize:int>, "
        "dst_engine string, dst_table string, dst_mode string, dst_format string, dst_partition_by array<string>, "
        "dst_num_partitions int, dst_drop_table boolean, dst_vars array<struct<name:string,func:string,trace_num:int,fmt:string>>, "
        "dst_jdbc struct<batchsize:int,num_partitions:int>, hive_version string, updated_at timestamp"
    )
    old = [(2, 0, "job", 1, "old", "hive", "X", "db.zzz", "select 1", None, None, "hive", "db.b", None, None, None, None, None, None, None, None, dt.datetime(2020, 1, 1))]
    return spark.createDataFrame(rows + old, schema)


def test_levels_and_cycles(spark):
    got = {r.step_id: (r.level, r.n_upstream) for r in step_dependency_order(steps_df(spark)).collect()}
    assert got[1] == (0, 0)
    assert got[2] == (1, 1)
    assert got[4] == (1, 1)
    assert got[3] == (2, 2)  # db.b is written by steps 2 and 9
    assert got[5] == (3, 1)  # reads db.c, written by 3 and by itself
    assert got[6][0] is None and got[7][0] is None and got[8][0] is None
    assert got[9] == (0, 0)


def test_closure_matches_breadth_first_search(spark):
    edges = {(dst.strip().lower(), src.strip().lower()) for _, src, dst in STEPS}
    want = {}
    for start in {t for t, _ in edges}:
        frontier, hops = {start}, 0
        seen = {}
        while frontier:
            hops += 1
            nxt = {u for t, u in edges if t in frontier}
            for u in nxt:
                seen.setdefault(u, hops)
            frontier = {u for u in nxt if seen[u] == hops}
        for u, h in seen.items():
            want[(start, u)] = h
    got = {(r.table_name, r.upstream_table): r.hops for r in table_lineage_closure(steps_df(spark)).collect()}
    assert got == want
    assert got[("db.x", "db.x")] == 2
