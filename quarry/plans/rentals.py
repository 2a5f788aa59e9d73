"""Rental delay study: late returns, chained rentals and the minimum turnaround gap.

A car rental can follow an earlier ended rental of the same car; the export
records that predecessor and the gap between the two.  A late return can make
the next driver cancel.  These jobs size the fleet, profile delays, pair each
rental with its predecessor and choose the smallest gap between rentals that
would absorb most late returns that precede a cancellation, with the number of
completed rentals such a gap would block.

Input columns: rental_id, car_id, checkin_type, state,
delay_at_checkout_in_minutes (NaN is read as missing),
previous_ended_rental_id and time_delta_with_previous_rental_in_minutes.

Scale notes: the only join is rental -> predecessor on the unique rental_id,
so a car holding a large share of rentals does not skew it; every aggregate
is partial on the map side; quantiles are exact without buffering a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import label_threshold, nan_to_null, round_even
from quarry.operators.chains import chain_totals
from quarry.operators.stats import exact_quantile_value, exact_quantiles, fixed_width_bins, quantile_columns, shares
from quarry.session import run_dir
from quarry.sources.tables import read_table, write_parquet

RENTALS_SCHEMA = T.StructType([
    T.StructField("rental_id", T.LongType()),
    T.StructField("car_id", T.LongType()),
    T.StructField("checkin_type", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("delay_at_checkout_in_minutes", T.DoubleType()),
    T.StructField("previous_ended_rental_id", T.LongType()),
    T.StructField("time_delta_with_previous_rental_in_minutes", T.DoubleType()),
])

DELAY = "delay_at_checkout_in_minutes"
PREVIOUS = "previous_ended_rental_id"
GAP = "time_delta_with_previous_rental_in_minutes"
ROWS_PER_PART = 1_000_000  # rentals whose ids one task tells apart


def load_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rentals export with NaN delays read as null."""
    df = read_table(spark, tables_dir, "rentals")
    return df.withColumn(DELAY, nan_to_null(DELAY))


# ---------------------------------------------------------------- pairs

def chain_pairs(rentals: DataFrame) -> DataFrame:
    """Each successor rental joined to the rental recorded as its predecessor.

    Inner equi-join on the predecessor's unique rental_id: a dangling or null
    previous id gives no pair, and a predecessor with several successors
    appears once per successor.
    """
    prev = rentals.select(F.col("rental_id").alias("previous_rental_id"),
                          F.col("checkin_type").alias("previous_checkin_type"),
                          F.col(DELAY).alias("previous_delay"))
    succ = rentals.filter(F.col(PREVIOUS).isNotNull())
    pairs = succ.join(prev, succ[PREVIOUS] == prev["previous_rental_id"], "inner")
    return pairs.select(
        "rental_id", "previous_rental_id", "car_id", "checkin_type", "state",
        F.col(DELAY).alias("delay"), F.col(GAP).alias("time_delta"),
        "previous_checkin_type", "previous_delay",
        F.coalesce(F.col("previous_delay") > 0, F.lit(False)).alias("previous_late"))


def rental_chain_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rental beside the earlier ended rental recorded as its predecessor."""
    return chain_pairs(load_rentals(spark, tables_dir))


def late_return_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a late return keeps the next driver waiting, and how often such rentals are cancelled.

    Chained rentals are counted per check-in type and over all, by whether the car came back after their planned start.
    ``mean_wait`` is in minutes.
    """
    wait = F.col("previous_delay") - nan_to_null("time_delta")
    waited = F.when(wait.isNull(), "unknown").when(wait > 0, "yes").otherwise("no")
    per_type = chain_pairs(load_rentals(spark, tables_dir)).groupBy("checkin_type", waited.alias("waited")).agg(
        F.count(F.lit(1)).alias("_pairs"), F.count_if(F.col("state") == "canceled").alias("_canceled"), F.sum(wait).alias("_wait"))
    scoped = per_type.withColumn("scope", F.explode(F.array(F.lit("all"), "checkin_type")))
    pairs, canceled = F.sum("_pairs"), F.sum("_canceled")
    return scoped.groupBy("scope", "waited").agg(
        pairs.alias("pairs"), canceled.alias("canceled"), (100.0 * canceled / pairs).alias("canceled_share"),
        F.when(F.col("waited") == "yes", F.sum("_wait") / pairs).alias("mean_wait"))


LATE_RETURN_IMPACT_SQL = """
WITH r AS (SELECT *, if(isnan(delay_at_checkout_in_minutes), NULL, delay_at_checkout_in_minutes) AS delay,
                  if(isnan(time_delta_with_previous_rental_in_minutes), NULL, time_delta_with_previous_rental_in_minutes) AS gap FROM rentals),
p AS (SELECT s.checkin_type, s.state, b.delay - s.gap AS wait FROM r s JOIN r b ON s.previous_ended_rental_id = b.rental_id),
scoped AS (SELECT 'all' AS scope, state, wait FROM p UNION ALL SELECT checkin_type, state, wait FROM p)
SELECT scope, CASE WHEN wait IS NULL THEN 'unknown' WHEN wait > 0 THEN 'yes' ELSE 'no' END AS waited, count(*) AS pairs,
       count(*) FILTER (state = 'canceled') AS canceled, 100.0 * count(*) FILTER (state = 'canceled') / count(*) AS canceled_share,
       avg(wait) FILTER (wait > 0) AS mean_wait
FROM scoped GROUP BY 1, 2
"""


# ---------------------------------------------------------------- threshold

def turnaround_threshold_of(rentals: DataFrame, q: float = 0.75) -> DataFrame:
    """The gap that absorbs ``q`` of late returns before a cancellation, and what it would block.

    The threshold is computed once (an exact interpolated quantile over late
    predecessors of cancelled successors) and shared by every row; per
    successor check-in type, ``affected_rentals`` counts completed chained
    rentals whose gap is below it or unknown.
    """
    spark, folder = rentals.sparkSession, run_dir(rentals.sparkSession, "turnaround_threshold")
    # Both steps read the pairs, so the join runs once and its few needed columns are stored.
    chain_pairs(rentals).select("checkin_type", "state", "time_delta", "previous_delay").write.parquet(folder)
    pairs = spark.read.parquet(folder)
    late_before_cancel = pairs.filter((F.col("state") == "canceled") & (F.col("previous_delay") > 0))
    threshold = exact_quantile_value(late_before_cancel, "previous_delay", q).first()["quantile"]
    t = F.lit(threshold).cast("double")
    ended = pairs.filter(F.col("state") == "ended")
    return ended.groupBy("checkin_type").agg(
        F.count(F.lit(1)).alias("chained_rentals"),
        F.count_if(F.col("time_delta") >= t).alias("_absorbed"),
    ).select("checkin_type", t.alias("threshold"), "chained_rentals",
             (F.col("chained_rentals") - F.col("_absorbed")).alias("affected_rentals"))


def turnaround_threshold(spark: SparkSession, tables_dir: str, q: float = 0.75) -> DataFrame:
    """Minimum gap between rentals absorbing 75% of late returns that precede a cancellation."""
    return turnaround_threshold_of(load_rentals(spark, tables_dir), q)


TURNAROUND_THRESHOLD_SQL = """
WITH r AS (
  SELECT rental_id, checkin_type, state, previous_ended_rental_id AS prev_id,
         time_delta_with_previous_rental_in_minutes AS gap,
         CASE WHEN isnan(delay_at_checkout_in_minutes) THEN NULL ELSE delay_at_checkout_in_minutes END AS delay
  FROM rentals),
pairs AS (
  SELECT s.checkin_type, s.state, s.gap, p.delay AS prev_delay
  FROM r s JOIN r p ON s.prev_id = p.rental_id),
t AS (
  SELECT quantile_cont(prev_delay, 0.75) AS threshold
  FROM pairs WHERE state = 'canceled' AND prev_delay > 0)
SELECT checkin_type, CAST(t.threshold AS DOUBLE) AS threshold,
       CAST(count(*) AS BIGINT) AS chained_rentals,
       CAST(count(*) - count(*) FILTER (WHERE gap >= t.threshold) AS BIGINT) AS affected_rentals
FROM pairs, t
WHERE state = 'ended'
GROUP BY checkin_type, t.threshold
"""


# ---------------------------------------------------------------- overview

def distinct_per_scope(rentals: DataFrame, column: str, scopes: tuple[str, ...], name: str, parts: int) -> DataFrame:
    """Distinct values of ``column`` (its count is called ``name``) over 'all' rentals and per check-in type in ``scopes``.

    Rows are dealt to ``parts`` tasks by rental before anything is grouped, so a task never holds more keys than its
    share of the rentals, however large the files are.  A car with very many rentals is so spread over all tasks.
    """
    known = rentals.filter(F.col(column).isNotNull())
    dealt = known.repartition(parts, "rental_id" if column == "rental_id" else F.coalesce("rental_id", column))
    found = dealt.groupBy(column).agg(*[F.max(F.col("checkin_type") == s).alias(f"_in_{k}") for k, s in enumerate(scopes)])
    inside = F.array(F.lit("all"), *[F.when(F.col(f"_in_{k}"), F.lit(s)) for k, s in enumerate(scopes)])
    return (found.select(F.explode(F.array_compact(inside)).alias("scope")).groupBy("scope")
            .agg(F.count(F.lit(1)).alias(name)))


def delay_overview(rentals: DataFrame, scopes: tuple[str, ...] = ("connect", "mobile")) -> DataFrame:
    """Fleet figures for 'all' rentals and for each check-in type in ``scopes``.

    Distinct counts are exact.  All other figures are sums per check-in type that are added up for 'all'.
    """
    d = F.col(DELAY)
    parts = -(-rentals.count() // ROWS_PER_PART) or 1
    per_type = rentals.groupBy("checkin_type").agg(
        F.sum(d).alias("_delay"), F.count(d).alias("_known"), F.count_if(d > 0).alias("_late"),
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("state") == "canceled").alias("_canceled"))
    inside = F.array(F.lit("all"), F.when(F.col("checkin_type").isin(*scopes), F.col("checkin_type")))
    sums = per_type.withColumn("scope", F.explode(F.array_compact(inside))).groupBy("scope").agg(
        *[F.sum(c).alias(c) for c in ("_delay", "_known", "_late", "_rows", "_canceled")])
    for column, name in (("car_id", "cars"), ("rental_id", "rentals")):
        sums = sums.join(distinct_per_scope(rentals, column, scopes, name, parts), "scope", "left")
    return sums.withColumn("mean_delay", F.try_divide("_delay", "_known")).select(
        "scope", F.coalesce("cars", F.lit(0)).alias("cars"), F.coalesce("rentals", F.lit(0)).alias("rentals"), "mean_delay",
        round_even("mean_delay").cast("bigint").alias("mean_delay_rounded"),
        F.try_divide(F.lit(100.0) * F.col("_late"), F.col("_known")).alias("late_share"),
        (F.lit(100.0) * F.col("_canceled") / F.col("_rows")).alias("canceled_share"))


def rental_delay_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cars, rentals, mean checkout delay, late and cancelled shares, overall and per check-in type."""
    return delay_overview(load_rentals(spark, tables_dir))


RENTAL_DELAY_OVERVIEW_SQL = """
WITH r AS (
  SELECT car_id, rental_id, checkin_type, state,
         CASE WHEN isnan(delay_at_checkout_in_minutes) THEN NULL ELSE delay_at_checkout_in_minutes END AS delay
  FROM rentals),
s AS (
  SELECT 'all' AS scope, * FROM r
  UNION ALL SELECT checkin_type AS scope, * FROM r WHERE checkin_type IN ('connect', 'mobile'))
SELECT scope, CAST(count(DISTINCT car_id) AS BIGINT) AS cars, CAST(count(DISTINCT rental_id) AS BIGINT) AS rentals,
       avg(delay) AS mean_delay, CAST(round_even(avg(delay), 0) AS BIGINT) AS mean_delay_rounded,
       100.0 * count(*) FILTER (WHERE delay > 0) / NULLIF(count(delay), 0) AS late_share,
       100.0 * count(*) FILTER (WHERE state = 'canceled') / count(*) AS canceled_share
FROM s GROUP BY scope
"""


# ---------------------------------------------------------------- shares

def chained_cancellation_mix_of(rentals: DataFrame) -> DataFrame:
    """Predecessor check-in type and lateness among chained cancellations, as shares per dimension."""
    canceled = chain_pairs(rentals).filter(F.col("state") == "canceled")
    labelled = canceled.select(
        F.explode(F.array(
            F.struct(F.lit("checkin_type").alias("dimension"), F.col("previous_checkin_type").alias("value")),
            F.struct(F.lit("lateness").alias("dimension"),
                     label_threshold("previous_delay", 0, "late", "in time").alias("value")),
        )).alias("d")).select("d.*")
    return shares(labelled, ["dimension", "value"], ["dimension"], count_name="pairs")


def chained_cancellation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Among cancelled rentals with a recorded predecessor: shares of its check-in type and lateness."""
    return chained_cancellation_mix_of(load_rentals(spark, tables_dir))


CHAINED_CANCELLATION_MIX_SQL = """
WITH r AS (
  SELECT rental_id, checkin_type, state, previous_ended_rental_id AS prev_id,
         CASE WHEN isnan(delay_at_checkout_in_minutes) THEN NULL ELSE delay_at_checkout_in_minutes END AS delay
  FROM rentals),
p AS (
  SELECT pr.checkin_type AS prev_type, pr.delay AS prev_delay
  FROM r s JOIN r pr ON s.prev_id = pr.rental_id WHERE s.state = 'canceled'),
l AS (
  SELECT 'checkin_type' AS dimension, prev_type AS value FROM p
  UNION ALL
  SELECT 'lateness', CASE WHEN prev_delay > 0 THEN 'late' ELSE 'in time' END FROM p)
SELECT dimension, value, CAST(count(*) AS BIGINT) AS pairs,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share
FROM l GROUP BY dimension, value
"""


def cancellation_gap_shares_of(rentals: DataFrame) -> DataFrame:
    """Cancelled rentals per recorded gap to the previous rental; a missing gap reads '> 720 minutes'."""
    canceled = rentals.filter(F.col("state") == "canceled")
    counts = canceled.groupBy(F.col(GAP).alias("gap_minutes")).agg(F.count(F.lit(1)).alias("rentals"))
    totals = counts.agg(F.sum("rentals").alias("all"),
                        F.sum(F.when(F.col("gap_minutes").isNotNull(), F.col("rentals"))).alias("known")).first()
    label = F.when(F.col("gap_minutes").isNull(), F.lit("> 720 minutes")).otherwise(
        F.col("gap_minutes").cast("bigint").cast("string"))
    return counts.select(
        "gap_minutes", label.alias("label"), "rentals",
        (F.lit(100.0) * F.col("rentals") / F.lit(float(totals["all"] or 0))).alias("share_all"),
        F.when(F.col("gap_minutes").isNotNull(),
               F.try_divide(F.lit(100.0) * F.col("rentals"), F.lit(float(totals["known"] or 0)))).alias("share_within"))


def cancellation_gap_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How close cancelled rentals sit to the previous rental, as shares per recorded gap."""
    return cancellation_gap_shares_of(load_rentals(spark, tables_dir))


CANCELLATION_GAP_SHARES_SQL = """
WITH c AS (SELECT time_delta_with_previous_rental_in_minutes AS gap FROM rentals WHERE state = 'canceled'),
g AS (SELECT gap, count(*) AS n FROM c GROUP BY gap)
SELECT gap AS gap_minutes,
       CASE WHEN gap IS NULL THEN '> 720 minutes' ELSE CAST(CAST(gap AS BIGINT) AS VARCHAR) END AS label,
       CAST(n AS BIGINT) AS rentals,
       100.0 * n / (SELECT count(*) FROM c) AS share_all,
       CASE WHEN gap IS NULL THEN NULL ELSE 100.0 * n / (SELECT count(gap) FROM c) END AS share_within
FROM g
"""


def late_shares_of(rentals: DataFrame) -> DataFrame:
    """Late versus on-time checkouts within each check-in type, over known delays."""
    known = rentals.filter(F.col(DELAY).isNotNull()).select(
        "checkin_type", label_threshold(DELAY, 0, "late", "in time").alias("lateness"))
    return shares(known, ["checkin_type", "lateness"], ["checkin_type"], count_name="rentals")


def rental_late_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of late and on-time checkouts within each check-in type."""
    return late_shares_of(load_rentals(spark, tables_dir))


RENTAL_LATE_SHARES_SQL = """
WITH k AS (
  SELECT checkin_type, CASE WHEN delay_at_checkout_in_minutes > 0 THEN 'late' ELSE 'in time' END AS lateness
  FROM rentals WHERE delay_at_checkout_in_minutes IS NOT NULL AND NOT isnan(delay_at_checkout_in_minutes))
SELECT checkin_type, lateness, CAST(count(*) AS BIGINT) AS rentals,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY checkin_type) AS share
FROM k GROUP BY checkin_type, lateness
"""


def state_shares_of(rentals: DataFrame) -> DataFrame:
    """Ended and cancelled shares for 'all' rentals and within each check-in type."""
    scoped = rentals.select(F.explode(F.array(F.lit("all"), F.col("checkin_type"))).alias("scope"), "state")
    return shares(scoped, ["scope", "state"], ["scope"], count_name="rentals")


def rental_state_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ended and cancelled rentals, overall and within each check-in type."""
    return state_shares_of(load_rentals(spark, tables_dir))


RENTAL_STATE_SHARES_SQL = """
WITH s AS (SELECT 'all' AS scope, state FROM rentals UNION ALL SELECT checkin_type, state FROM rentals)
SELECT scope, state, CAST(count(*) AS BIGINT) AS rentals,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY scope) AS share
FROM s GROUP BY scope, state
"""


# ---------------------------------------------------------------- distributions

def delay_histogram_of(rentals: DataFrame, width: float = 10.0, bound: float = 720.0) -> DataFrame:
    """Checkout delays strictly within (-bound, bound), in fixed-width bins per check-in type."""
    d = F.col(DELAY)
    inside = rentals.filter((d > -bound) & (d < bound))
    return inside.groupBy("checkin_type", fixed_width_bins(d, width).alias("bin_start")).agg(
        F.count(F.lit(1)).alias("rentals"))


def delay_histogram(spark: SparkSession, tables_dir: str, width: float = 10.0) -> DataFrame:
    """Distribution of checkout delays within twelve hours either way, per check-in type."""
    return delay_histogram_of(load_rentals(spark, tables_dir), width)


DELAY_HISTOGRAM_SQL = """
SELECT checkin_type, CAST(floor(delay_at_checkout_in_minutes / 10.0) * 10.0 AS DOUBLE) AS bin_start,
       CAST(count(*) AS BIGINT) AS rentals
FROM rentals
WHERE delay_at_checkout_in_minutes > -720 AND delay_at_checkout_in_minutes < 720
  AND NOT isnan(delay_at_checkout_in_minutes)
GROUP BY 1, 2
"""


def threshold_impact_scan_of(rentals: DataFrame, step: int = 30, top: int = 720) -> DataFrame:
    """Blocked completed rentals and covered late-return cancellations for each candidate gap.

    Every rental is tagged with its predecessor (a left join on the unique
    rental id); one rollup pass then evaluates all candidate thresholds as
    conditional counts, so scopes without pairs still get zero rows.
    """
    thresholds = list(range(0, top + 1, step))
    prev = rentals.select(F.col("rental_id").alias("_pid"), F.col(DELAY).alias("previous_delay"))
    cols = ["checkin_type", "state", F.col(GAP).alias("gap")]
    # Rentals without a previous id cannot match: they skip the join instead of
    # all hashing to the partition of the null key.
    chained = rentals.filter(F.col(PREVIOUS).isNotNull())
    joined = chained.join(prev, chained[PREVIOUS] == prev["_pid"], "left").select(
        *cols, "previous_delay", F.col("_pid").isNotNull().alias("paired"))
    alone = rentals.filter(F.col(PREVIOUS).isNull()).select(
        *cols, F.lit(None).cast("double").alias("previous_delay"), F.lit(False).alias("paired"))
    tagged = joined.unionByName(alone)
    ended = F.col("paired") & (F.col("state") == "ended")
    late_cancel = F.col("paired") & (F.col("state") == "canceled") & (F.col("previous_delay") > 0)
    aggs = [F.grouping("checkin_type").alias("_g"), F.count_if(ended).alias("ended_chained"),
            F.count_if(late_cancel).alias("late_cancellations")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if(ended & (F.col("gap").isNull() | (F.col("gap") < t))).alias(f"b{i}"))
        aggs.append(F.count_if(late_cancel & (F.col("previous_delay") <= t)).alias(f"c{i}"))
    wide = tagged.rollup("checkin_type").agg(*aggs)
    scope = F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("checkin_type"))
    rows = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"b{i}").alias("blocked_rentals"),
                              F.col(f"c{i}").alias("covered_cancellations")) for i, t in enumerate(thresholds)])
    long = wide.select(scope.alias("scope"), "ended_chained", "late_cancellations", F.explode(rows).alias("t"))
    return long.select(
        "scope", "t.threshold", "t.blocked_rentals", "ended_chained", "t.covered_cancellations",
        "late_cancellations",
        F.when(F.col("late_cancellations") > 0,
               F.lit(100.0) * F.col("t.covered_cancellations") / F.col("late_cancellations")).alias("covered_share"))


def threshold_impact_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For gaps 0 to 720 minutes: completed chained rentals blocked and late-return cancellations covered."""
    return threshold_impact_scan_of(load_rentals(spark, tables_dir))


THRESHOLD_IMPACT_SCAN_SQL = """
WITH r AS (
  SELECT rental_id, checkin_type, state, previous_ended_rental_id AS prev_id,
         time_delta_with_previous_rental_in_minutes AS gap,
         CASE WHEN isnan(delay_at_checkout_in_minutes) THEN NULL ELSE delay_at_checkout_in_minutes END AS delay
  FROM rentals),
pairs AS (SELECT s.checkin_type, s.state, s.gap, p.delay AS prev_delay FROM r s JOIN r p ON s.prev_id = p.rental_id),
scopes AS (SELECT 'all' AS scope UNION SELECT DISTINCT checkin_type FROM rentals),
ts AS (SELECT CAST(t AS DOUBLE) AS threshold FROM range(0, 721, 30) tt(t)),
sp AS (SELECT 'all' AS scope, * FROM pairs UNION ALL SELECT checkin_type, * FROM pairs)
SELECT s.scope, ts.threshold,
  CAST((SELECT count(*) FROM sp WHERE sp.scope = s.scope AND state = 'ended' AND (gap IS NULL OR gap < ts.threshold)) AS BIGINT) AS blocked_rentals,
  CAST((SELECT count(*) FROM sp WHERE sp.scope = s.scope AND state = 'ended') AS BIGINT) AS ended_chained,
  CAST((SELECT count(*) FROM sp WHERE sp.scope = s.scope AND state = 'canceled' AND prev_delay > 0 AND prev_delay <= ts.threshold) AS BIGINT) AS covered_cancellations,
  CAST((SELECT count(*) FROM sp WHERE sp.scope = s.scope AND state = 'canceled' AND prev_delay > 0) AS BIGINT) AS late_cancellations,
  100.0 * (SELECT count(*) FROM sp WHERE sp.scope = s.scope AND state = 'canceled' AND prev_delay > 0 AND prev_delay <= ts.threshold)
    / NULLIF((SELECT count(*) FROM sp WHERE sp.scope = s.scope AND state = 'canceled' AND prev_delay > 0), 0) AS covered_share
FROM scopes s, ts
"""


def car_delay_profile_of(rentals: DataFrame) -> DataFrame:
    """Per car: rentals, cancellations, known/mean/worst delay, late returns and connect share.

    A car holding a large share of rentals is absorbed by map-side partial
    aggregation; no task sees the car's rows whole.
    """
    d = F.col(DELAY)
    return rentals.groupBy("car_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count_if(F.col("state") == "canceled").alias("canceled"),
        F.count(d).alias("known_delays"),
        F.avg(d).alias("mean_delay"),
        F.max(d).alias("max_delay"),
        F.count_if(d > 0).alias("late_returns"),
        (F.lit(100.0) * F.count_if(F.col("checkin_type") == "connect") / F.count(F.lit(1))).alias("connect_share"))


def car_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per car delay figures, to find cars that chain delays."""
    return car_delay_profile_of(load_rentals(spark, tables_dir))


CAR_DELAY_PROFILE_SQL = """
WITH r AS (SELECT car_id, state, checkin_type,
           CASE WHEN isnan(delay_at_checkout_in_minutes) THEN NULL ELSE delay_at_checkout_in_minutes END AS d
           FROM rentals)
SELECT car_id, CAST(count(*) AS BIGINT) AS rentals,
       CAST(count(*) FILTER (WHERE state = 'canceled') AS BIGINT) AS canceled,
       CAST(count(d) AS BIGINT) AS known_delays, avg(d) AS mean_delay, max(d) AS max_delay,
       CAST(count(*) FILTER (WHERE d > 0) AS BIGINT) AS late_returns,
       100.0 * count(*) FILTER (WHERE checkin_type = 'connect') / count(*) AS connect_share
FROM r GROUP BY car_id
"""


def approx_rental_counts_of(rentals: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog estimates of distinct cars and rentals for 'all' and each check-in type."""
    agg = rentals.rollup("checkin_type").agg(
        F.grouping("checkin_type").alias("_g"),
        F.approx_count_distinct("car_id", rsd).alias("cars_estimate"),
        F.approx_count_distinct("rental_id", rsd).alias("rentals_estimate"))
    scope = F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.col("checkin_type"))
    return agg.select(scope.alias("scope"), F.col("cars_estimate").cast("double"),
                      F.col("rentals_estimate").cast("double"))


def approx_rental_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct cars and rentals per check-in type, for very large exports."""
    return approx_rental_counts_of(load_rentals(spark, tables_dir))


APPROX_QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_delay_quantiles_of(rentals: DataFrame, qs: tuple[float, ...] = APPROX_QUANTILES,
                              accuracy: int = 10000) -> DataFrame:
    """Sketch-based quartiles and 90th percentile of checkout delay per check-in type."""
    d = F.col(DELAY)
    agg = rentals.filter(d.isNotNull()).groupBy("checkin_type").agg(
        F.percentile_approx(d, F.array(*[F.lit(q) for q in qs]), accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("delay"))
    return agg.select("checkin_type", F.explode(pairs).alias("p")).select(
        "checkin_type", F.col("p.q").alias("q"), F.col("p.delay").cast("double").alias("delay"))


def approx_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and ninetieth percentile of checkout delay per check-in type."""
    return approx_delay_quantiles_of(load_rentals(spark, tables_dir))


def delay_quartiles_exact_of(rentals: DataFrame, qs: tuple[float, ...] = APPROX_QUANTILES) -> DataFrame:
    """Exact, linearly interpolated delay quantiles per check-in type.

    Uses the bracketed exact quantile: a sketch narrows each rank to a small
    value range and only that range is gathered, so no task holds a type's
    delays whole.
    """
    names = quantile_columns(qs)
    q = exact_quantiles(rentals.filter(F.col(DELAY).isNotNull()), DELAY, qs, keys=["checkin_type"])
    pairs = F.array(*[F.struct(F.lit(x).alias("q"), F.col(names[x]).alias("delay")) for x in qs])
    return q.select("checkin_type", F.col("n").alias("rentals"), F.explode(pairs).alias("p")).select(
        "checkin_type", "p.q", "rentals", "p.delay")


def delay_quartiles_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and 90th percentile of checkout delay per check-in type (NaN read as missing)."""
    return delay_quartiles_exact_of(load_rentals(spark, tables_dir))


DELAY_QUARTILES_EXACT_SQL = """
WITH r AS (SELECT checkin_type, delay_at_checkout_in_minutes AS d FROM rentals
           WHERE delay_at_checkout_in_minutes IS NOT NULL AND NOT isnan(delay_at_checkout_in_minutes))
SELECT checkin_type, q, CAST(count(*) AS BIGINT) AS rentals,
       CASE q WHEN 0.25 THEN quantile_cont(d, 0.25) WHEN 0.5 THEN quantile_cont(d, 0.5)
              WHEN 0.75 THEN quantile_cont(d, 0.75) ELSE quantile_cont(d, 0.9) END AS delay
FROM r, (SELECT CAST(unnest([0.25, 0.5, 0.75, 0.9]) AS DOUBLE) AS q) qs
GROUP BY checkin_type, q
"""


# ---------------------------------------------------------------- export checks

EXPORT_CHECKS = ("checkin_type", "state", "nan_delay", "dangling_previous", "previous_not_ended",
                 "gap_without_previous", "gap_range")


def export_failures(raw: DataFrame) -> DataFrame:
    """Every rental with the array of checks it fails (empty when it passes).

    Raw delays are kept so that NaN can be flagged.  The predecessor lookup is
    a left join on the unique rental_id.
    """
    prev = raw.select(F.col("rental_id").alias("_pid"), F.col("state").alias("_pstate"))
    linked = raw.filter(F.col(PREVIOUS).isNotNull())
    # Rentals without a previous id skip the join (no null-key partition).
    j = linked.join(prev, linked[PREVIOUS] == prev["_pid"], "left").unionByName(
        raw.filter(F.col(PREVIOUS).isNull()).select(*raw.columns, F.lit(None).cast("bigint").alias("_pid"),
                                                     F.lit(None).cast("string").alias("_pstate")))
    gap, pid = F.col(GAP), F.col(PREVIOUS)
    checks = [
        ("checkin_type", ~F.coalesce(F.col("checkin_type").isin("mobile", "connect"), F.lit(False))),
        ("state", ~F.coalesce(F.col("state").isin("ended", "canceled"), F.lit(False))),
        ("nan_delay", F.coalesce(F.isnan(DELAY), F.lit(False))),
        ("dangling_previous", pid.isNotNull() & F.col("_pid").isNull()),
        ("previous_not_ended", F.col("_pid").isNotNull() & ~F.coalesce(F.col("_pstate") == "ended", F.lit(False))),
        ("gap_without_previous", pid.isNull() != gap.isNull()),
        ("gap_range", gap.isNotNull() & ((gap < 0) | (gap > 720) | F.isnan(gap))),
    ]
    failed = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]), lambda x: x.isNotNull())
    return j.select(*raw.columns, failed.alias("failed_checks"))


def rental_export_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate the rentals export against its declared schema and rules; quarantine failures.

    Rentals failing any check are written with their failed checks to a
    quarantine table in the job's run folder; the result lists one row per
    rental and failed check, read back from that table.
    """
    raw = read_table(spark, tables_dir, "rentals", schema=RENTALS_SCHEMA)
    failing = export_failures(raw).filter(F.size("failed_checks") > 0)
    path = write_parquet(failing, f"{run_dir(spark, 'rental_export_checks')}/quarantine")
    quarantined = spark.read.parquet(path)
    return quarantined.select("rental_id", F.explode("failed_checks").alias("check"))


RENTAL_EXPORT_CHECKS_SQL = """
WITH j AS (
  SELECT r.*, p.rental_id AS pid, p.state AS pstate
  FROM rentals r LEFT JOIN rentals p ON r.previous_ended_rental_id = p.rental_id)
SELECT rental_id, 'checkin_type' AS "check" FROM j WHERE checkin_type IS NULL OR checkin_type NOT IN ('mobile', 'connect')
UNION ALL SELECT rental_id, 'state' FROM j WHERE state IS NULL OR state NOT IN ('ended', 'canceled')
UNION ALL SELECT rental_id, 'nan_delay' FROM j WHERE isnan(delay_at_checkout_in_minutes)
UNION ALL SELECT rental_id, 'dangling_previous' FROM j WHERE previous_ended_rental_id IS NOT NULL AND pid IS NULL
UNION ALL SELECT rental_id, 'previous_not_ended' FROM j WHERE pid IS NOT NULL AND (pstate IS NULL OR pstate <> 'ended')
UNION ALL SELECT rental_id, 'gap_without_previous' FROM j
  WHERE (previous_ended_rental_id IS NULL) <> (time_delta_with_previous_rental_in_minutes IS NULL)
UNION ALL SELECT rental_id, 'gap_range' FROM j
  WHERE time_delta_with_previous_rental_in_minutes IS NOT NULL
    AND (time_delta_with_previous_rental_in_minutes < 0 OR time_delta_with_previous_rental_in_minutes > 720
         OR isnan(time_delta_with_previous_rental_in_minutes))
"""

RENTAL_CHAIN_PAIRS_SQL = """
WITH r AS (
  SELECT *, CASE WHEN isnan(delay_at_checkout_in_minutes) THEN NULL ELSE delay_at_checkout_in_minutes END AS d
  FROM rentals)
SELECT s.rental_id, p.rental_id AS previous_rental_id, s.car_id, s.checkin_type, s.state, s.d AS delay,
       s.time_delta_with_previous_rental_in_minutes AS time_delta, p.checkin_type AS previous_checkin_type,
       p.d AS previous_delay, coalesce(p.d > 0, false) AS previous_late
FROM r s JOIN r p ON s.previous_ended_rental_id = p.rental_id
"""



def checkin_type_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals of each check-in type and their share of all rentals in percent."""
    counts = load_rentals(spark, tables_dir).groupBy("checkin_type").agg(F.count(F.lit(1)).alias("rentals"))
    total = F.sum("rentals").over(Window.partitionBy())  # over one row per check-in type
    return counts.select("checkin_type", "rentals", (F.lit(100.0) * F.col("rentals") / total).alias("share"))


CHECKIN_TYPE_SHARES_SQL = """
SELECT checkin_type, count(*) AS rentals, 100.0 * count(*) / sum(count(*)) OVER () AS share
FROM rentals GROUP BY checkin_type
"""


# ---------------------------------------------------------------- delay chains

def car_delay_chains_of(rentals: DataFrame) -> DataFrame:
    """Per car, the runs of late rentals that ended in a cancellation.

    A chain starts with the late predecessor of a cancelled rental and goes back through predecessors while they are late
    and of the same car.  Only late rentals take part in the search, as a table of pointers.
    """
    folder = run_dir(rentals.sparkSession, "car_delay_chains")
    late = rentals.filter(F.col(DELAY) > 0).select("rental_id", "car_id", F.col(DELAY).alias("value"), PREVIOUS)
    earlier = late.select(F.col("rental_id").alias("next"), F.col("car_id").alias("next_car"))
    follows = (F.col(PREVIOUS) == F.col("next")) & (F.col("car_id") == F.col("next_car"))
    first = late.filter(F.col(PREVIOUS).isNull()).withColumn("next", F.lit(None).cast("long"))
    linked = late.filter(F.col(PREVIOUS).isNotNull()).join(earlier, follows, "left").drop("next_car").unionByName(first)
    write_parquet(linked.select(F.col("rental_id").alias("id"), "next", "value", F.col("car_id").alias("late_car")), folder)
    linked = rentals.sparkSession.read.parquet(folder)
    canceled = rentals.filter((F.col("state") == "canceled") & F.col(PREVIOUS).isNotNull()).select("car_id", PREVIOUS)
    ended = canceled.join(linked.select("id", "late_car"), (F.col(PREVIOUS) == F.col("id")) & (F.col("car_id") == F.col("late_car")))
    return ended.select("id", "car_id").join(chain_totals(linked), "id").groupBy("car_id").agg(
        F.count("*").alias("chains"), F.max("length").alias("longest_chain"), F.avg("length").alias("mean_length"),
        F.max("most").alias("worst_delay"))


def car_delay_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per car, how many runs of late returns ended in a cancellation, and how long they were."""
    return car_delay_chains_of(load_rentals(spark, tables_dir))


CAR_DELAY_CHAINS_SQL = """
WITH RECURSIVE late AS (
  SELECT rental_id, car_id, previous_ended_rental_id AS prev_id, delay_at_checkout_in_minutes AS delay
  FROM rentals WHERE delay_at_checkout_in_minutes > 0 AND NOT isnan(delay_at_checkout_in_minutes)),
walk AS (
  SELECT c.rental_id AS chain, l.car_id, l.prev_id, l.delay, [l.rental_id] AS seen
  FROM rentals c JOIN late l ON c.previous_ended_rental_id = l.rental_id AND c.car_id = l.car_id
  WHERE c.state = 'canceled'
  UNION ALL
  SELECT w.chain, w.car_id, l.prev_id, l.delay, list_append(w.seen, l.rental_id)
  FROM walk w JOIN late l ON w.prev_id = l.rental_id AND w.car_id = l.car_id
  WHERE NOT list_contains(w.seen, l.rental_id)),
chains AS (SELECT car_id, chain, count(*) AS length, max(delay) AS worst FROM walk GROUP BY car_id, chain)
SELECT car_id, CAST(count(*) AS BIGINT) AS chains, CAST(max(length) AS BIGINT) AS longest_chain,
       avg(length) AS mean_length, max(worst) AS worst_delay
FROM chains GROUP BY car_id
"""
