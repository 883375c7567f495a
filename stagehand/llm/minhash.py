"""Short fingerprints of documents that tell how alike their texts are, by one-permutation MinHash.

A text's shingles are five words each, in lower case.  Every shingle is hashed once; the
upper bits of the hash choose one of 256 bins, and each bin keeps its least hash.  An empty
bin takes the value of another one, looked for in an order of its own that is the same
for all texts.  A fingerprint keeps the lowest four bits of each bin, 128 bytes in all.
Texts agree in a bin as often as they share shingles, and by chance in one of sixteen others,
which the estimate corrects.

Everything here is a column expression, so Spark computes it without Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 5
BINS, KEPT_BITS = 256, 4
#: Bits of a hash below those that choose its bin.
_LOW = (1 << 56) - 1
#: The greatest hash of each bin, in ascending order; it stands for an empty bin.
_EMPTY = [((b - BINS // 2) << 56) | _LOW for b in range(BINS)]
#: Bins that an empty one asks, one after the other, before all filled ones are compared.
_TRIES = 8


def _filled(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_LOW)) != _LOW


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with the fingerprint of column ``text`` as column ``name``, an array of 16 longs.

    A null text is an empty one.  Texts of one to four words have a single shingle;
    all texts without words have the same fingerprint.
    """
    # Each step is a column of its own that the next one names at least twice.  Otherwise
    # Spark would put it into the lambdas and compute it anew for every element.
    words, hashes, least, held, full = (f"_{name}_{step}" for step in ("words", "hashes", "least", "held", "full"))
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), "[ \t-\r]+")
    df = df.withColumn(words, F.transform(F.filter(parts, lambda w: w != ""), lambda w: F.xxhash64(w)))
    n = F.size(words)
    shingles = (
        F.when(n >= SHINGLE, F.transform(F.sequence(F.lit(0), n - SHINGLE), lambda i: F.xxhash64(*(F.col(words)[i + k] for k in range(SHINGLE)))))
        .when(n > 0, F.array(F.xxhash64(words)))
        .otherwise(F.array().cast("array<bigint>"))
    )
    df = df.withColumn(hashes, F.sort_array(F.concat(shingles, F.array(*(F.lit(e).cast("long") for e in _EMPTY)))))
    before = lambda i: F.get(hashes, i - 1)
    df = df.withColumn(least, F.filter(hashes, lambda x, i: (i == 0) | (F.shiftright(x, 56) != F.shiftright(before(i), 56))))
    df = df.withColumn(held, F.filter(least, _filled))

    def borrowed(i: Column) -> Column:
        asked = (F.get(least, F.xxhash64(i, F.lit(t)).bitwiseAND(F.lit(BINS - 1)).cast("int")) for t in range(_TRIES))
        nearest = F.array_min(F.transform(held, lambda x: F.struct(F.xxhash64(i, F.shiftright(x, 56)).alias("order"), x.alias("x"))))["x"]
        return F.coalesce(*(F.when(_filled(a), a) for a in asked), F.when(F.size(held) > 0, nearest), F.lit(0).cast("long"))

    # Borrowed values are hashed with their bin; otherwise all bins of a short text would agree by chance at once.
    df = df.withColumn(full, F.transform(least, lambda x, i: F.when(_filled(x), x).otherwise(F.xxhash64(borrowed(i), i))))
    per_long = 64 // KEPT_BITS
    packed = F.transform(
        F.sequence(F.lit(0), (F.size(full) / per_long).cast("int") - 1),
        lambda k: F.aggregate(
            F.slice(full, k * per_long + 1, F.lit(per_long)),
            F.lit(0).cast("long"),
            lambda bits, x: F.shiftleft(bits, KEPT_BITS).bitwiseOR(x.bitwiseAND(F.lit((1 << KEPT_BITS) - 1))),
        ),
    )
    return df.withColumn(name, packed).drop(words, hashes, least, held, full)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of shingles that two texts have in common, from 0 to 1, by their fingerprints."""

    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    apart = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda total, n: total + n)
    chance = 1 / (1 << KEPT_BITS)
    return F.greatest((1 - apart / BINS - chance) / (1 - chance), F.lit(0.0))


def as_text(fingerprint: Column | str) -> Column:
    """A fingerprint as 256 hex digits, one for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def with_following(df: DataFrame, order: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """``df`` with the values that ``columns`` have in the next row by ``order``, a long, and in the first row after the last.

    Rows are dealt into ranges of ``order``; the first row of each range also goes to the
    one before it.  So no task sees more than a few ranges, and rows are moved once.  Nulls
    come first; rows that share a value are ordered by the first of ``columns``.
    """
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(i / parts) for i in range(1, parts)))
    found = df.agg(
        F.percentile_approx(order, shares, F.lit(20 * parts)).alias("cuts"), F.min(order).alias("least"), F.count_if(F.col(order).isNull()).alias("nulls")
    ).first()
    # One value per range, each of them the least of its range.
    cuts = sorted(set(found["cuts"] or ()) - {found["least"]})
    known, value = F.array(*(F.lit(c).cast("long") for c in cuts)).cast("array<bigint>"), F.col(order)
    # A binary search: how many cuts are not above the value.
    steps = F.array(*(F.lit(1 << k) for k in reversed(range(len(cuts).bit_length() or 1))))
    df = df.withColumn("_range", F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= value, at + step).otherwise(at)))
    first = value.eqNullSafe(F.lit(None if found["nulls"] else found["least"]).cast("long"))
    follows = F.when(first, len(cuts)).when(value == F.get(known, F.col("_range") - 1), F.col("_range") - 1)
    places = F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy")), F.struct(follows.alias("range"), F.lit(True).alias("copy")))
    dealt = df.withColumn("_at", F.explode(F.filter(places, lambda p: p["range"].isNotNull()))).withColumn("_range", F.col("_at.range"))
    within = Window.partitionBy("_range").orderBy("_at.copy", F.asc_nulls_first(order), columns[0])
    led = dealt.select("*", *(F.lead(c).over(within).alias(prefix + c) for c in columns))
    return led.where("not _at.copy").drop("_range", "_at")
