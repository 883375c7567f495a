"""JDBC profiles and options: merging, the connection cap, addresses, credentials and range splits."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from stagehand.operators.splits import range_split_counts, stride
from stagehand.sinks.jdbc import write_options
from stagehand.sources.engines import JdbcEngine
from stagehand.sources.jdbc import ConnectionProfile, OverCapError, derived_table, merge_options, read_options, read_query

# Made-up connection profiles; hosts and passwords are placeholders.
TERADATA = ConnectionProfile(
    engine="teradata", url="teradata://td.example.invalid", driver="td.Driver", user="reader", password="pw",
    tmode=None, client_charset=None,
    reader={"num_partitions": 4, "partition_column": "", "lower_bound": 1, "upper_bound": 100, "fetchsize": 500},
    writer={"batchsize": 500, "num_partitions": None},
)
POSTGRES = ConnectionProfile(
    engine="postgresql", url="postgresql://pg.example.invalid:5432", driver="pg.Driver", user="", password="pw",
    reader={"num_partitions": 6, "fetchsize": 100}, writer={"batchsize": 2000, "num_partitions": 4},
)


def test_teradata_address_is_one_line():
    assert TERADATA.jdbc_url("ops") == (
        "jdbc:teradata://td.example.invalid/DATABASE=ops,TMODE=ANSI,CLIENT_CHARSET=UTF8,COLUMN_NAME=ON,MAYBENULL=ON"
    )
    assert POSTGRES.jdbc_url("stage") == "jdbc:postgresql://pg.example.invalid:5432/stage"


def test_credentials_only_when_both_set():
    assert TERADATA.credentials() == {"user": "reader", "password": "pw"}
    assert POSTGRES.credentials() == {}
    assert "pw" not in repr(TERADATA)


def test_merge_normalises_keys_and_drops_bounds_without_column():
    merged = merge_options({"numPartitions": 3, "fetchsize": None}, TERADATA.reader, ("num_partitions", "partition_column", "lower_bound", "upper_bound", "fetchsize"))
    assert merged == {"num_partitions": 3, "fetchsize": 500}
    with pytest.raises(OverCapError):
        merge_options({"num_partitions": 8}, TERADATA.reader, ("num_partitions",))
    opts = read_options(TERADATA, "ops", "select 1 from t;", {"partition_column": "id", "num_partitions": 2})
    assert opts["partitionColumn"] == "id" and opts["numPartitions"] == "2"
    assert opts["lowerBound"] == "1" and opts["upperBound"] == "100"


def test_derived_table_survives_semicolons_and_comments():
    assert derived_table("select 1 ;  \n") == "(select 1\n) t1"
    assert derived_table("select 1 -- trailing note") == "(select 1 -- trailing note\n) t1"


def test_write_options():
    opts = write_options(POSTGRES, "stage.copy_t", {"batchsize": 100})
    assert opts["dbtable"] == "copy_t" and opts["batchsize"] == "100" and opts["numPartitions"] == "4"
    assert "user" not in opts


def test_range_split_counts_against_brute_force(spark):
    keys = [None, -5, 0, 1, 2, 166, 167, 168, 332, 333, 334, 499, 500, 10_000] + list(range(600, 650))
    df = spark.createDataFrame([Row(k=k) for k in keys], "k bigint")
    lower, upper, n = 1, 500, 3
    s = stride(lower, upper, n)
    cuts = [lower + i * s for i in range(1, n)]

    def part(k):
        if k is None or k < cuts[0]:
            return 1
        for i in range(1, n - 1):
            if cuts[i - 1] <= k < cuts[i]:
                return i + 1
        return n

    want = {i: sum(1 for k in keys if part(k) == i) for i in range(1, n + 1)}
    got = {r.partition: r.n_rows for r in range_split_counts(df, "k", lower, upper, n).collect()}
    assert got == want and sum(got.values()) == len(keys)


def test_a_read_is_cut_where_the_rows_are(spark, monkeypatch):
    from pyspark.sql import DataFrameReader

    from stagehand.operators.splits import range_cuts

    keys = [None, -3, 0, 1, 2, 3, 4, 5, 10**15, 10**15]
    rows = spark.createDataFrame([(k,) for k in keys], "entry_id bigint")
    rows.createOrReplaceTempView("skewed_keys")
    cuts = range_cuts(rows, "entry_id", 4)
    sent = {}
    monkeypatch.setattr(DataFrameReader, "jdbc", lambda self, url, table, **more: sent.update(more, url=url, table=table))
    read_query(spark, TERADATA, "ops", "select entry_id from t;", {"partition_column": "entry_id", "partition_cuts": cuts})
    assert "DATABASE=ops" in sent["url"] and sent["table"].startswith("(select entry_id from t") and "partitionColumn" not in sent["properties"]
    assert sent["properties"]["driver"] == TERADATA.driver and 2 <= len(sent["predicates"]) <= 4
    # Also keys that came after the cuts were made are read exactly once.
    later = rows.union(spark.createDataFrame([(-(10**17),), (10**17,), (7,)], "entry_id bigint"))
    later.createOrReplaceTempView("skewed_keys")
    parts = [[r.entry_id for r in spark.sql(f"select entry_id from skewed_keys where {p}").collect()] for p in sent["predicates"]]
    assert sorted(map(str, sum(parts, []))) == sorted(str(r.entry_id) for r in later.collect())
    with pytest.raises(OverCapError):
        read_query(spark, TERADATA, "ops", "select 1", {"partition_column": "entry_id", "partition_cuts": list(range(100))})


def test_a_query_that_takes_some_rows_is_not_split():
    ranged = {"partition_column": "id", "num_partitions": 2}
    for sql, more in (("select id, name from t limit 100", {}), ("select * from t", {"single_connection": True})):
        opts = read_options(TERADATA, "ops", sql, {**ranged, **more})
        assert "partitionColumn" not in opts and "numPartitions" not in opts
    opts = read_options(TERADATA, "ops", "select * from t -- no limit 5 here", ranged)
    assert opts["partitionColumn"] == "id"


def test_ignoring_an_existing_table_writes_nothing(monkeypatch):
    monkeypatch.setattr(JdbcEngine, "has_table", lambda self, table: table == "ops.there")
    sent = []
    monkeypatch.setattr("stagehand.sources.engines.write_jdbc", lambda df, profile, table, *more: sent.append(table))
    assert not JdbcEngine(None, TERADATA).write(None, "ops.there", " Ignore")
    assert JdbcEngine(None, TERADATA).write(None, "ops.new", "ignore") and sent == ["ops.new"]


def test_a_database_table_that_the_sql_reads_is_not_replaced(spark, monkeypatch):
    from stagehand.plans.transfer import Destination, Source, Step, write_step
    from stagehand.sinks.warehouse import SelfOverwriteError

    monkeypatch.setattr("stagehand.sources.engines.write_jdbc", lambda *args: pytest.fail("rows were sent"))
    engines = {"teradata": JdbcEngine(spark, TERADATA)}
    for sql in ("select * from a join T on true", "select * from (select 1 from ops.t) x", "with w as (select * from t) select * from w", "select * from $table"):
        source = Source("teradata", "ops.t" if "$" in sql else "ops.a", sql)
        with pytest.raises(SelfOverwriteError):
            write_step(spark.range(1), Step(1, 1, "s", source, Destination("teradata", "ops.t", "overwrite")), engines)


def test_a_step_sets_the_column_types_of_its_target(monkeypatch):
    sent = []
    monkeypatch.setattr("stagehand.sources.engines.write_jdbc", lambda *args: sent.append(args))
    JdbcEngine(None, TERADATA).write(None, "ops.t", "append", jdbc={"batchsize": 10, "column_types": {"memo": "VARCHAR(9000)"}})
    assert sent[0][-2:] == ({"batchsize": 10}, {"memo": "VARCHAR(9000)"})


def test_engines_from_profiles(spark):
    from stagehand.sources.engines import JdbcEngine, WarehouseEngine, engines_from_profiles

    hive = ConnectionProfile(engine="hive", url=None)
    engines = engines_from_profiles(spark, {"teradata": TERADATA, "postgresql": POSTGRES, "hive": hive})
    assert isinstance(engines["hive"], WarehouseEngine)
    assert isinstance(engines["teradata"], JdbcEngine) and engines["postgresql"].profile is POSTGRES
