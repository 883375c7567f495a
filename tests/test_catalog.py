"""Shard operators on a made-up catalog listing with padding, mixed case and look-alike names."""

from __future__ import annotations

import datetime as dt

import pytest

from stagehand.operators import catalog

# Made-up catalog: padded and mixed-case names, look-alikes of shards, a second database.
LISTING = [
    ("mart", "SALES  "), ("mart", "sales199712"), ("MART ", "Sales199801"), ("mart", "SALES199802   "),
    ("mart", "stock"), ("mart", "stock199802"),
    ("mart", "fees199801"), ("mart", "fees199802"),
    ("mart", "lookup"),
    ("other", "sales199803"),
    ("mart", "sales_bak"), ("mart", "sales19980"), ("mart", "sales1998021"), ("mart", "salesx199802"),
    ("mart", "dup"), ("MART", "DUP  "),
]


@pytest.fixture()
def listing(spark):
    rows = [(i + 1, db, name, "T", dt.datetime(2024, 1, 1)) for i, (db, name) in enumerate(LISTING)]
    return spark.createDataFrame(rows, "tvm_id bigint, db_name string, table_name string, table_kind string, created_at timestamp")


def by_key(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_list_and_latest(listing):
    shards = by_key(catalog.list_shards(listing), "db", "shard")
    assert ("mart", "sales199801") in shards and ("mart", "sales199802") in shards
    assert shards[("mart", "sales1998021")]["family"] == "sales1"
    assert shards[("mart", "salesx199802")]["family"] == "salesx"
    assert ("mart", "sales19980") not in shards and ("mart", "sales_bak") not in shards
    latest = by_key(catalog.latest_shard(listing), "db", "family")
    assert latest[("mart", "sales")]["latest_shard"] == "sales199802"
    assert latest[("mart", "sales")]["n_shards"] == 3
    assert latest[("other", "sales")]["latest_shard"] == "sales199803"
    assert ("mart", "lookup") not in latest


def test_monthly_families(listing):
    fam = by_key(catalog.is_monthly_family(listing), "db", "family")
    assert fam[("mart", "sales")]["is_monthly"] is True
    assert fam[("mart", "stock")]["is_monthly"] is False
    assert fam[("mart", "fees")]["has_live"] is False
    assert fam[("other", "sales")]["has_live"] is False


def test_resolution_rules(spark, listing):
    req = spark.createDataFrame(
        [("mart", "sales", "199802"), ("mart", "sales", "199803"), ("mart", "sales", "199804"), ("mart", "lookup", "199801")],
        "db string, family string, yyyymm string",
    )
    got = by_key(catalog.resolve_shards(req, listing), "family", "yyyymm")
    assert got[("sales", "199802")]["table_name"] == "sales199802"
    assert got[("sales", "199803")]["table_name"] == "sales"
    assert got[("sales", "199804")]["error"] == "missing_period"
    assert got[("lookup", "199801")]["error"] == "no_shards"


def test_duplicates_are_missing(spark, listing):
    dups = catalog.duplicate_catalog_entries(listing).collect()
    assert [(r.db, r.table_name, r.n_rows, r.tvm_ids) for r in dups] == [("mart", "dup", 2, [15, 16])]
    wanted = spark.createDataFrame([(" Mart.DUP ",), ("mart.sales",), ("mart.nothing",)], "name string")
    got = by_key(catalog.table_exists(wanted, listing), "name")
    assert got[("mart.dup",)]["exists"] is False and got[("mart.dup",)]["n_matches"] == 2
    assert got[("mart.sales",)]["exists"] is True
    assert got[("mart.nothing",)]["n_matches"] == 0


def test_gaps_and_anomalies(spark):
    rows = [(1, "d", "t202301"), (2, "d", "t202304"), (3, "d", "t202313"), (4, "d", "t20230"), (5, "d", "t")]
    listing = spark.createDataFrame(
        [(i, db, n, "T", dt.datetime(2024, 1, 1)) for i, db, n in rows],
        "tvm_id bigint, db_name string, table_name string, table_kind string, created_at timestamp",
    )
    gaps = sorted(r.yyyymm for r in catalog.shard_month_gaps(listing).collect())
    assert gaps == ["202302", "202303"]
    odd = {r.table_name: r.reason for r in catalog.shard_name_anomalies(listing).collect()}
    assert odd == {"t202313": "bad_month", "t20230": "digit_count"}
    audit = catalog.catalog_family_audit(listing, as_of="202305").first()
    assert (audit.n_shards, audit.n_missing, audit.months_behind, audit.has_live) == (2, 2, 1, True)


def test_stale_live_tables(spark):
    from stagehand.operators.ledger import stale_live_tables

    # Made-up catalog of three families and a made-up extract of their live tables.
    listing = spark.createDataFrame(
        [(i, "d", n, "T", dt.datetime(2024, 1, 1)) for i, n in enumerate(
            ["fresh", "fresh202411", "old", "old202411", "empty", "empty202411"])],
        "tvm_id bigint, db_name string, table_name string, table_kind string, created_at timestamp",
    )
    rows = spark.createDataFrame(
        [("d", "fresh", dt.date(2024, 12, 3)), ("d", "fresh", dt.date(2024, 11, 30)), ("d", "old", dt.date(2024, 11, 2)),
         ("d", "old", None)],
        "db_name string, table_name string, txn_day date",
    )
    got = {r.family: (r.live_rows, r.live_last_month, r.stale) for r in stale_live_tables(listing, rows).collect()}
    assert got == {"fresh": (2, "202412", False), "old": (2, "202411", True), "empty": (0, None, True)}
