"""Analytics over a ledger extract: the rows held by every family table.

The extract has one row per source row, tagged with the ``db_name`` and
``table_name`` it was read from (a shard ``T<yyyymm>``, a live table ``T`` or a
one-time table).  The same ``entry_id`` can appear in several tables (a live
table copies its latest shard) and several times in one table (corrections).

Every operator is a declarative aggregation or join, so Catalyst prunes the
scan to the columns it needs and aggregates partially before each shuffle;
that partial step is what keeps a very hot account cheap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagehand.functions.dates import months_between_periods, previous_period, yyyymm
from stagehand.functions.names import family_of, shard_period
from stagehand.operators.catalog import latest_shard

EXACT_TOTAL = "decimal(38,2)"

# Columns of one ledger row as stored in its source table, in order.
ENTRY_COLUMNS = ["entry_id", "account_id", "amount", "txn_day", "posted_at", "status", "currency", "memo"]
#: Rows that one task sorts at most, about: they take some hundred MB of its memory.
ROWS_SORTED = 1_000_000


def with_family(ledger: DataFrame) -> DataFrame:
    """Add ``family``: ``table_name`` without a trailing six-digit suffix."""
    return ledger.withColumn("family", family_of(F.col("table_name")))


def family_month_totals(ledger: DataFrame) -> DataFrame:
    """Per (db, family, month of txn_day): rows, distinct entries, exact total, null amounts."""
    return (
        with_family(ledger)
        .withColumn("month", yyyymm(F.col("txn_day")))
        .groupBy("db_name", "family", "month")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("entry_id").alias("n_entries"),
            F.sum("amount").cast(EXACT_TOTAL).alias("total"),
            F.count_if(F.col("amount").isNull()).alias("n_null_amount"),
        )
    )


def family_month_over_month(ledger: DataFrame) -> DataFrame:
    """Each family month's total beside the previous calendar month's, with the change."""
    totals = (
        with_family(ledger)
        .where(F.col("txn_day").isNotNull())
        .withColumn("month", yyyymm(F.col("txn_day")))
        .groupBy("db_name", "family", "month")
        .agg(F.sum("amount").cast(EXACT_TOTAL).alias("total"))
    )
    prev = totals.select(
        "db_name", "family", F.col("month").alias("prev_month"), F.col("total").alias("prev_total")
    )
    joined = totals.withColumn("prev_month", previous_period(F.col("month"))).join(
        prev, ["db_name", "family", "prev_month"], "left"
    )
    change = (F.col("total") - F.col("prev_total")).cast(EXACT_TOTAL)
    pct = F.when(F.col("prev_total") != 0, change.cast("double") / F.col("prev_total").cast("double"))
    return joined.select("db_name", "family", "month", "total", "prev_total", change.alias("change"), pct.alias("pct_change"))


def late_rows_by_shard(ledger: DataFrame) -> DataFrame:
    """Per shard: rows whose transaction month is before, after, or missing vs. the shard month."""
    shard_rows = ledger.withColumn("yyyymm", shard_period(F.col("table_name"))).where(F.col("yyyymm").isNotNull())
    month = yyyymm(F.col("txn_day"))
    return shard_rows.groupBy("db_name", "table_name", "yyyymm").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(month < F.col("yyyymm")).alias("n_late"),
        F.count_if(month > F.col("yyyymm")).alias("n_ahead"),
        F.count_if(F.col("txn_day").isNull()).alias("n_null_day"),
    )


def live_shard_overlap(ledger: DataFrame) -> DataFrame:
    """Entries held both by a live table and by one of its shards, with row counts in each.

    Rows are counted per (db, family, table, entry) before anything else, so
    copies of one entry, however many, are combined inside each task before
    the shuffle; the join then works on one row per table and entry.
    """
    per_table = (
        ledger.withColumn("live_table", family_of(F.col("table_name")))
        .groupBy("db_name", "live_table", "entry_id", "table_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    period = shard_period(F.col("table_name"))
    live = per_table.where(period.isNull()).select("db_name", "live_table", "entry_id", F.col("n").alias("live_rows"))
    shard = per_table.where(period.isNotNull()).select(
        "db_name", "live_table", "entry_id", F.col("table_name").alias("shard"), F.col("n").alias("shard_rows")
    )
    return live.join(shard, ["db_name", "live_table", "entry_id"]).select(
        "db_name", "live_table", "shard", "entry_id", "live_rows", "shard_rows"
    )


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])


def _distinct_rows(df: DataFrame, keys: list[str], extra: list[tuple[Column, Callable[[str], Column]]] | None = None) -> DataFrame:
    """Per key: ``n_rows`` and the exact number of distinct rows ``n_distinct``.

    Rows are hashed over every column and counted per (key, hash), which
    shuffles narrow rows only.  A row whose hash occurs once is distinct from
    every other row; only rows sharing a hash (exact copies, or in theory a
    collision) are compared column by column.  ``extra`` pairs an aggregate
    that repeated rows cannot change (a min or max) with the function that
    combines its per-hash results per key.
    """
    extra = extra or []
    per_hash = (
        df.withColumn("_h", _row_hash(df))
        .groupBy(*keys, "_h")
        .agg(F.count(F.lit(1)).alias("_c"), *[e.alias(f"_e{i}") for i, (e, _) in enumerate(extra)])
    )
    shared = per_hash.where(F.col("_c") > 1).select(*keys, "_h")
    sharing = df.withColumn("_h", _row_hash(df)).join(shared, [*keys, "_h"], "left_semi")
    # One row per distinct row among those sharing a hash.
    verified = sharing.dropDuplicates().select(
        *keys,
        F.lit(0).cast("bigint").alias("_c"),
        F.lit(0).cast("bigint").alias("_single"),
        F.lit(1).cast("bigint").alias("_d"),
        *[F.lit(None).cast(per_hash.schema[f"_e{i}"].dataType).alias(f"_e{i}") for i in range(len(extra))],
    )
    hashed = per_hash.select(
        *keys,
        "_c",
        F.when(F.col("_c") == 1, 1).otherwise(0).cast("bigint").alias("_single"),
        F.lit(0).cast("bigint").alias("_d"),
        *[f"_e{i}" for i in range(len(extra))],
    )
    return (
        hashed.unionByName(verified)
        .groupBy(*keys)
        .agg(
            F.sum("_c").alias("n_rows"),
            (F.sum("_single") + F.sum("_d")).alias("n_distinct"),
            *[combine(f"_e{i}").alias(f"_e{i}") for i, (_, combine) in enumerate(extra)],
        )
    )


def entry_corrections(ledger: DataFrame) -> DataFrame:
    """Entries with two or more differing versions inside one table."""
    # Among versions tied on the latest posted_at, the greatest status wins
    # (nulls lowest), so reruns give the same answer.
    counted = _distinct_rows(
        ledger,
        ["db_name", "table_name", "entry_id"],
        [(F.min("posted_at"), F.min), (F.max("posted_at"), F.max), (F.max(F.struct("posted_at", "status")), F.max)],
    )
    return counted.where(F.col("n_distinct") >= 2).select(
        "db_name",
        "table_name",
        "entry_id",
        F.col("n_distinct").alias("n_versions"),
        F.col("_e0").alias("first_posted_at"),
        F.col("_e1").alias("last_posted_at"),
        F.col("_e2.status").alias("last_status"),
    )


def exact_duplicate_rows(ledger: DataFrame) -> DataFrame:
    """Per source table: rows, distinct rows, and how many rows repeat another."""
    return (
        _distinct_rows(ledger, ["db_name", "table_name"])
        .withColumn("n_repeated", F.col("n_rows") - F.col("n_distinct"))
        .where(F.col("n_repeated") > 0)
    )


def _top_account(counts: DataFrame, keys: list[str]) -> DataFrame:
    """From (keys..., account_id, n): rows per key and the account with most rows, ties to smallest id.

    Null accounts count towards ``n_rows`` but are never the top account.
    """
    best = F.max(F.when(F.col("account_id").isNotNull(), F.struct(F.col("n"), (-F.col("account_id")).alias("neg_id"))))
    return counts.groupBy(*keys).agg(F.sum("n").alias("n_rows"), best.alias("_best")).select(
        *keys,
        "n_rows",
        (-F.col("_best.neg_id")).alias("top_account_id"),
        F.col("_best.n").alias("top_rows"),
    )


def account_skew_report(ledger: DataFrame) -> DataFrame:
    """Per family, and once over all rows, the account with the most rows and its share."""
    # Counts are combined inside each task before the shuffle, so the hot
    # account costs one row per task and family, and both levels reuse them.
    per_family = with_family(ledger).groupBy("db_name", "family", "account_id").agg(F.count(F.lit(1)).alias("n"))
    families = _top_account(per_family, ["db_name", "family"])
    overall = _top_account(per_family.groupBy("account_id").agg(F.sum("n").alias("n")), []).select(
        F.lit(None).cast("string").alias("db_name"), F.lit(None).cast("string").alias("family"), "*"
    )
    return families.unionByName(overall).select(
        "db_name",
        "family",
        "n_rows",
        "top_account_id",
        "top_rows",
        (F.col("top_rows") / F.col("n_rows")).alias("share"),
    )


def latest_versions(rows: DataFrame, keys: Sequence[str] = ("entry_id",)) -> DataFrame:
    """The latest version of every ``entry_id`` (or of other ``keys``), with all the columns of ``rows``.

    The latest version has the greatest ``posted_at``; ties go to the row whose
    ``db_name`` then ``table_name`` sort first, then to the row whose values,
    in column order, sort first with nulls first.  Rows equal in every column
    are one version, so repeated rows and reruns change nothing.  ``rows`` may lack the
    last of ``ENTRY_COLUMNS``: the others come out the same without them.  ``rank <= 1``
    lets Catalyst keep one row per entry inside each task before the shuffle.
    Where most rows are kept, deal them out with :func:`dealt_by_entry` first: then no task
    has to sort a whole input split.
    """
    order = [F.col("posted_at").desc(), F.col("db_name").asc(), F.col("table_name").asc()] + [
        F.col(c).asc_nulls_first() for c in ENTRY_COLUMNS if c in rows.columns
    ]
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).drop("_rank")


def sorting_tasks(rows: DataFrame, most: int = ROWS_SORTED) -> int | None:
    """Into how many tasks to deal ``rows`` so that each sorts about ``most``; None if the session's number will do.

    Counts the rows, which is cheap for those read straight from files.
    """
    needed = -(-rows.count() // most)
    return needed if needed > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else None


def dealt_by_entry(rows: DataFrame, tasks: int | None = None) -> DataFrame:
    """``rows`` dealt out by ``entry_id`` to so many tasks, or to the session's number of them."""
    return rows.repartition(tasks, "entry_id") if tasks else rows.repartition("entry_id")


def entry_history(ledger: DataFrame, more: Sequence[str] = (), tasks: int | None = None) -> DataFrame:
    """Every version of each entry with the time it held: from its posting to the next one's.

    Rows of one entry posted at the same time are one version, chosen as in
    :func:`latest_versions`, so the current versions are those of :func:`latest_entries`.
    ``more`` names further columns to keep; ``tasks`` is how many tasks sort the rows
    (see :func:`sorting_tasks`), the session's number if None.
    """
    # Dealt out by entry once, for both windows.
    versions = latest_versions(dealt_by_entry(ledger, tasks), ["entry_id", "posted_at"])
    following = F.lead("posted_at").over(Window.partitionBy("entry_id").orderBy("posted_at"))
    values = [c for c in ENTRY_COLUMNS if c != "posted_at" and c in ledger.columns]
    return versions.select(*more, *values, F.col("posted_at").alias("valid_from"), following.alias("valid_to")).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def restated_month_totals(ledger: DataFrame, lag_days: int = 2) -> DataFrame:
    """Per transaction month: entries and total when it was reported, and now.

    A month is reported until ``lag_days`` into the next one; the versions valid right
    after that are its reported ones.  A side without entries has 0 of them and no total.
    """
    month = F.trunc("txn_day", "month")
    reported_at = F.date_add(F.add_months(month, 1), lag_days).cast("timestamp_ntz")
    then = (F.col("valid_from") <= reported_at) & (F.col("is_current") | (F.col("valid_to") > reported_at))
    # Versions are chosen by these columns before any other, so tasks need not sort the long ones.
    slim = ledger.select("db_name", "table_name", *ENTRY_COLUMNS[: ENTRY_COLUMNS.index("posted_at") + 1])
    sides = entry_history(slim, tasks=sorting_tasks(slim)).where("txn_day is not null").select(yyyymm(F.col("txn_day")).alias("yyyymm"), "amount", then.alias("then"), F.col("is_current").alias("now"))
    return sides.where(F.col("then") | F.col("now")).groupBy("yyyymm").agg(
        F.count_if("then").alias("n_reported"),
        F.sum(F.when(F.col("then"), F.col("amount"))).cast(EXACT_TOTAL).alias("total_reported"),
        F.count_if("now").alias("n_now"),
        F.sum(F.when(F.col("now"), F.col("amount"))).cast(EXACT_TOTAL).alias("total_now"),
    )


def latest_entries(ledger: DataFrame) -> DataFrame:
    """One row per ``entry_id``: its latest version across all tables (see :func:`latest_versions`)."""
    return latest_versions(ledger).select(*ENTRY_COLUMNS)


def top_accounts_by_month(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Per transaction month, the ``k`` accounts moving the largest absolute amounts."""
    volumes = (
        latest_entries(ledger)
        .where(F.col("txn_day").isNotNull() & F.col("amount").isNotNull())
        .groupBy(yyyymm(F.col("txn_day")).alias("month"), "account_id")
        .agg(F.sum(F.abs("amount")).cast(EXACT_TOTAL).alias("volume"))
    )
    window = Window.partitionBy("month").orderBy(F.col("volume").desc(), F.col("account_id").asc())
    # rank <= k lets Catalyst keep only the top rows of each month before the shuffle.
    return (
        volumes.withColumn("rank", F.row_number().over(window))
        .where(F.col("rank") <= k)
        .select("month", F.col("rank").cast("int"), "account_id", "volume")
    )


def account_running_balance(ledger: DataFrame) -> DataFrame:
    """Per account and month: net movement and the running balance through that month."""
    monthly = (
        latest_entries(ledger)
        .where(F.col("txn_day").isNotNull() & F.col("amount").isNotNull())
        .groupBy("account_id", yyyymm(F.col("txn_day")).alias("month"))
        .agg(F.sum("amount").cast(EXACT_TOTAL).alias("net"), F.count(F.lit(1)).alias("n_entries"))
    )
    running = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "account_id", "month", "net", F.sum("net").over(running).cast(EXACT_TOTAL).alias("balance"), "n_entries"
    )


def approx_distinct_accounts(ledger: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per family and month: approximate distinct accounts (HyperLogLog++) and exact rows."""
    return (
        with_family(ledger)
        .where(F.col("txn_day").isNotNull())
        .groupBy("db_name", "family", yyyymm(F.col("txn_day")).alias("month"))
        .agg(F.approx_count_distinct("account_id", rsd).alias("n_accounts"), F.count(F.lit(1)).alias("n_rows"))
    )


def heavy_hitter_accounts(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Accounts holding at least ``min_share`` of all rows, with exact row counts.

    Two passes, neither of which shuffles per-account counts of the whole
    extract.  First, Spark's one-pass frequent-items summary (a few hundred
    counters per task) returns a candidate set that contains every account
    above a slightly lower threshold; it holds at most ``1 / support``
    accounts.  Second, only the candidates' rows are counted exactly, with the
    candidate list pushed down to the scan as an ``IN`` filter.
    """
    support = min_share * 0.9
    total = ledger.count()
    found = ledger.select("account_id").freqItems(["account_id"], support=support).first()
    candidates = sorted({a for a in (found[0] if found else []) if a is not None})
    if not candidates:
        return ledger.sparkSession.createDataFrame([], "account_id bigint, n_rows bigint, share double")
    counts = (
        ledger.where(F.col("account_id").isin(candidates))
        .groupBy("account_id")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    return counts.where(F.col("n_rows") >= F.lit(total * min_share)).select(
        "account_id", "n_rows", (F.col("n_rows") / F.lit(total)).alias("share")
    )


def _exact_cents_of_double(d: Column) -> Column:
    """Round a double half-up to whole cents using its exact binary value.

    Returns a ``decimal(38,0)`` count of cents, or null when ``|d| < 2**45``: a
    double that small lies within 0.002 of any two-decimal value it was made
    from, so it always rounds back to that value.
    """
    a = F.abs(d)
    big = F.lit(float(2**53))
    mid = F.lit(float(2**45))
    # From 2**53 up every double is a whole number; from 2**45 up it is a multiple of 1/128.
    whole = a.cast("bigint").cast("decimal(38,0)") * F.lit(100)
    k = (a * F.lit(128.0)).cast("bigint").cast("decimal(38,0)")
    # round(k / 128 * 100) half-up == floor((100 k + 64) / 128)
    cents_mid = F.floor((k * F.lit(100) + F.lit(64)) / F.lit(128)).cast("decimal(38,0)")
    cents = F.when(a >= big, whole).when(a >= mid, cents_mid)
    return F.when(d < 0, -cents).otherwise(cents)


def decimal_precision_loss(ledger: DataFrame) -> DataFrame:
    """Rows whose amount would change if stored as a double (rounded back to cents)."""
    as_double = F.col("amount").cast("double")
    cents = _exact_cents_of_double(as_double)
    unscaled = (F.col("amount") * F.lit(100)).cast("decimal(38,0)")
    return (
        ledger.where(F.col("amount").isNotNull())
        .select("entry_id", "db_name", "table_name", "amount", as_double.alias("as_double"), cents.alias("_cents"), unscaled.alias("_unscaled"))
        .where(F.col("_cents").isNotNull() & (F.col("_cents") != F.col("_unscaled")))
        .drop("_cents", "_unscaled")
    )


def months_late(earlier: Column, later: Column) -> Column:
    """Calendar months from the month of ``earlier`` to the month of ``later``."""
    return months_between_periods(yyyymm(earlier), yyyymm(later))


def account_sketches(ledger: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Mergeable HyperLogLog sketches of the accounts per (db, family, month).

    Sketches of different months can be unioned later, so distinct counts for
    any span of months come from these rows without reading the ledger again.
    ``lg_config_k`` 14 gives a relative error of about 1 %.
    """
    return (
        with_family(ledger)
        .where(F.col("txn_day").isNotNull() & F.col("account_id").isNotNull())
        .groupBy("db_name", "family", yyyymm(F.col("txn_day")).alias("month"))
        .agg(F.hll_sketch_agg("account_id", lg_config_k).alias("accounts"), F.count(F.lit(1)).alias("n_rows"))
    )


def family_distinct_accounts(ledger: DataFrame) -> DataFrame:
    """Approximate distinct accounts per family over all its months, rolled up from month sketches."""
    return account_sketches(ledger).groupBy("db_name", "family").agg(
        F.hll_sketch_estimate(F.hll_union_agg("accounts")).alias("n_accounts"),
        F.count(F.lit(1)).alias("n_months"),
        F.sum("n_rows").alias("n_rows"),
    )


def stale_live_tables(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per shard family: is its live table's newest month after the latest shard?

    When a period has no shard yet, reads fall back to the live table, which
    should hold the months after the family's latest shard.  A live table
    whose newest transaction month is not later than that shard (or that has
    no rows in the extract) would serve stale data; ``stale`` flags it.
    """
    latest = latest_shard(listing).select("db", "family", F.col("yyyymm").alias("latest_shard_month"))
    live = (
        ledger.groupBy(F.col("db_name").alias("db"), F.col("table_name").alias("family"))
        .agg(F.count(F.lit(1)).alias("live_rows"), F.max(yyyymm(F.col("txn_day"))).alias("live_last_month"))
    )
    joined = latest.join(live, ["db", "family"], "left")
    stale = F.coalesce(F.col("live_last_month") <= F.col("latest_shard_month"), F.lit(True))
    return joined.select(
        "db",
        "family",
        "latest_shard_month",
        F.coalesce("live_rows", F.lit(0)).alias("live_rows"),
        "live_last_month",
        stale.alias("stale"),
    )
