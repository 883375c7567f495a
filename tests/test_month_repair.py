"""Months reloaded after partial loads, balanced read ranges, and tables behind failed steps."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from stagehand.operators.lineage import stale_downstream_tables
from stagehand.operators.splits import balanced_ranges

DAY = dt.date(2024, 5, 1)


@pytest.mark.parametrize("values", [[None] * 4, [5] * 9, [1, 1, 1, 2, 3], [None, 1, 2, 3, 4, 5], list(range(1000)) + [3] * 500, [-(2**63), 0, 2**63 - 1]])
def test_balanced_ranges_hold_each_row_once(spark, values):
    rows = spark.createDataFrame([("d", None, v) for v in values], "db_name string, table_name string, c long")
    parts = sorted(balanced_ranges(rows, "c", 3).collect(), key=lambda r: r.part)
    assert [r.part for r in parts] == list(range(1, len(parts) + 1)) and len(parts) <= 3
    assert parts[0].lower is None and parts[-1].upper is None
    assert all(a.upper == b.lower for a, b in zip(parts, parts[1:]))
    for r in parts:
        held = [v for v in values if (r.part == 1 if v is None else (r.lower is None or v >= r.lower) and (r.upper is None or v < r.upper))]
        assert len(held) == r.n_rows > 0
        assert r.n_rows <= 1.1 * len(values) / 3 + max(Counter(values).values())


def test_tables_behind_failed_steps(spark):
    steps = [(1, 1, "x", "a"), (2, 1, "A ", "b"), (3, 1, "b", "a"), (4, 1, "b", "c"), (5, 1, "y", "c"), (6, 1, "c", None), (7, 1, "z", "fine")]
    log = [(1, 1, 1, "SUCCEEDED"), (2, 1, 2, "failed "), (3, 5, 1, "FAILED"), (4, 7, 1, "FAILED"), (5, 7, 1, "SUCCEEDED"), (5, 7, 1, "SUCCEEDED")]
    steps = spark.createDataFrame(steps, "step_id long, version int, src_table string, dst_table string")
    log = spark.createDataFrame(log, "log_id long, step_id long, started_at long, status string")
    found = {tuple(r) for r in stale_downstream_tables(steps, log).collect()}
    assert found == {("a", 0, 1), ("b", 1, 1), ("c", 0, 2)}
