"""Shard resolution on random made-up listings, against a direct Python statement of the rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from stagehand.operators.catalog import resolve_shards

MONTHS = ["202311", "202312", "202401", "202402", "202403", "202413"]


def prev_month(m: str) -> str:
    y, mo = int(m[:4]), int(m[4:])
    return f"{y - 1}12" if mo == 1 else f"{y}{mo - 1:02d}"


def expected(listing, requests):
    names = {(db.strip().lower(), t.strip().lower()) for db, t in listing}
    out = {}
    for db, fam, m in requests:
        shards = sorted(t for d, t in names if d == db and t.startswith(fam) and len(t) == len(fam) + 6 and t[len(fam):].isdigit())
        if (db, fam + m) in names:
            out[(db, fam, m)] = (fam + m, None)
        elif shards and shards[-1][-6:] == prev_month(m):
            out[(db, fam, m)] = (fam, None)
        else:
            out[(db, fam, m)] = (None, "missing_period" if shards else "no_shards")
    return out


entries = st.lists(
    st.tuples(
        st.sampled_from(["mart", "MART ", "other"]),
        st.sampled_from(["sales", "SALES", "Sales  ", "stock"]),
        st.sampled_from(MONTHS + [""]),
    ),
    max_size=12,
)


@settings(max_examples=25, deadline=None, derandomize=True)
@given(entries, st.sampled_from(["202312", "202401", "202402", "202403", "202404"]))
def test_resolution_follows_the_rules(spark, rows, month):
    # Made-up listing rows: a family name plus an optional six-digit month, padded and in mixed case.
    listing = [(db, fam.rstrip() + m + (" " if i % 3 == 0 else "")) for i, (db, fam, m) in enumerate(rows)]
    df = spark.createDataFrame(
        [(i, db, t, "T", dt.datetime(2024, 1, 1)) for i, (db, t) in enumerate(listing)] or [(0, "x", "y", "T", dt.datetime(2024, 1, 1))],
        "tvm_id bigint, db_name string, table_name string, table_kind string, created_at timestamp",
    )
    if not listing:
        listing = [("x", "y")]
    requests = [(db, fam, month) for db in ("mart", "other") for fam in ("sales", "stock")]
    req = spark.createDataFrame(requests, "db string, family string, yyyymm string")
    got = {(r.db, r.family, r.yyyymm): (r.table_name, r.error) for r in resolve_shards(req, df).collect()}
    assert got == expected(listing, requests)
