"""Listings taken from a live catalog, and the loads that find their shards in them."""

from __future__ import annotations

from stagehand.operators.catalog import list_shards
from stagehand.sources.live_catalog import session_listing, teradata_listing_sql


def test_the_plan_of_a_listing_does_not_grow_with_the_databases(spark, capsys):
    databases = [f"many_{i}" for i in range(3)]
    for db in databases:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {db}")
        spark.sql(f"CREATE VIEW {db}.seen AS SELECT 1 AS id")
    listing = session_listing(spark, databases)
    listing.explain()
    plan = capsys.readouterr().out
    assert "Join" not in plan and "Union" not in plan
    assert {tuple(r) for r in listing.collect()} == {(db, "seen", "V") for db in databases}


def test_no_databases_give_an_empty_listing(spark):
    assert session_listing(spark, []).collect() == []


def test_teradata_query_names_its_databases():
    sql = teradata_listing_sql(["Ops ", "o'b"])
    assert "from dbc.tables" in sql and "in ('ops', 'o''b')" in sql
