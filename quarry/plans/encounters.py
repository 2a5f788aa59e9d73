"""Speed-dating study: what relates to a match.

Each encounter row is one person (iid) meeting one partner (pid) on a dating
night (wave), stored once per direction.  ``match`` is 1 when both said yes;
``dec`` is the person's own yes.  The jobs give the match share, match rates
by age and by age gap, correlations between interests and between rating
criteria, the criteria most tied to a yes, per-night figures and the table's
null and numeric profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import abs_difference, label_threshold
from quarry.operators.profile import describe_numeric, null_profile, q
from quarry.operators.stats import pairwise_correlation, shares
from quarry.sources.tables import read_table

INTERESTS = ("sports", "tvsports", "exercise", "dining", "museums", "art", "hiking", "gaming", "clubbing",
             "reading", "tv", "theater", "movies", "concerts", "music", "shopping", "yoga")
CRITERIA = ("dec", "attr", "sinc", "intel", "fun", "amb", "shar", "like", "prob")


def load_encounters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "encounters")


def match_share_of(df: DataFrame) -> DataFrame:
    """'Yes' / 'No' rows by whether match is above 0, with their percentage."""
    labelled = df.select(label_threshold("match", 0, "Yes", "No").alias("success"))
    return shares(labelled, ["success"])


def match_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of encounter rows that ended in a match."""
    return match_share_of(load_encounters(spark, tables_dir))


MATCH_SHARE_SQL = """
SELECT CASE WHEN "match" > 0 THEN 'Yes' ELSE 'No' END AS success, CAST(count(*) AS BIGINT) AS rows,
       100.0 * count(*) / sum(count(*)) OVER () AS share
FROM encounters GROUP BY 1
"""


def match_rate_by_age_of(df: DataFrame) -> DataFrame:
    known = df.filter(F.col("age").isNotNull())
    return known.groupBy("gender", F.floor("age").cast("int").alias("age_bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("match").alias("match_rate"))


def match_rate_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average match rate by whole year of age, per gender."""
    return match_rate_by_age_of(load_encounters(spark, tables_dir))


MATCH_RATE_BY_AGE_SQL = """
SELECT gender, CAST(floor(age) AS INTEGER) AS age_bin, CAST(count(*) AS BIGINT) AS rows, avg("match") AS match_rate
FROM encounters WHERE age IS NOT NULL GROUP BY 1, 2
"""


def match_rate_by_age_gap_of(df: DataFrame) -> DataFrame:
    gap = abs_difference("age_o", "age")
    known = df.select(gap.alias("gap"), "match").filter(F.col("gap").isNotNull())
    return known.groupBy(F.floor("gap").cast("int").alias("gap_bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("match").alias("match_rate"))


def match_rate_by_age_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average match rate by absolute age difference between the two people."""
    return match_rate_by_age_gap_of(load_encounters(spark, tables_dir))


MATCH_RATE_BY_AGE_GAP_SQL = """
SELECT CAST(floor(abs(age_o - age)) AS INTEGER) AS gap_bin, CAST(count(*) AS BIGINT) AS rows, avg("match") AS match_rate
FROM encounters WHERE age IS NOT NULL AND age_o IS NOT NULL GROUP BY 1
"""


def age_histogram_by_gender_of(df: DataFrame) -> DataFrame:
    known = df.filter(F.col("age").isNotNull())
    return known.groupBy("gender", F.floor("age").cast("int").alias("age_bin")).agg(F.count(F.lit(1)).alias("rows"))


def age_histogram_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of encounter rows by whole year of age, per gender."""
    return age_histogram_by_gender_of(load_encounters(spark, tables_dir))


AGE_HISTOGRAM_BY_GENDER_SQL = """
SELECT gender, CAST(floor(age) AS INTEGER) AS age_bin, CAST(count(*) AS BIGINT) AS rows
FROM encounters WHERE age IS NOT NULL GROUP BY 1, 2
"""


def match_rate_by_shared_interests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match rate and yes rate by how alike two people's interests are.

    A person's interest scores are the largest on their rows.  Likeness is the Pearson correlation of the scores that both
    people gave, in bands of a tenth (-10 to 10); the null band holds encounters where it is undefined.
    """
    rows = load_encounters(spark, tables_dir)
    people = rows.groupBy("iid").agg(F.array(*[F.max(F.nanvl(q(c).cast("double"), F.lit(None))) for c in INTERESTS]).alias("scores"))
    partners = people.select(F.col("iid").alias("pid"), F.col("scores").alias("partner_scores"))
    met = rows.filter("pid is not null").select("iid", "pid", "match", "dec").join(partners, "pid").join(people, "iid")
    band = F.round(10 * likeness(F.col("scores"), F.col("partner_scores"))).cast("int")
    return met.groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("encounters"), F.avg("match").alias("match_rate"),
                                               F.avg("dec").alias("yes_rate"))


def likeness(a: Column, b: Column) -> Column:
    """Pearson correlation of two arrays over the places where both have a value; null if either is constant there."""
    both = F.filter(F.zip_with(a, b, lambda x, y: F.struct(x.alias("x"), y.alias("y"), (x * x).alias("xx"), (y * y).alias("yy"),
                                                           (x * y).alias("xy"))), lambda p: p["xy"].isNotNull())
    names = ("n", "x", "y", "xx", "yy", "xy")
    ends = {f"{pick.__name__}_{m}": (pick, m) for pick in (F.least, F.greatest) for m in ("x", "y")}
    start = F.struct(*[F.lit(0.0).alias(m) for m in names], *[F.lit(None).cast("double").alias(e) for e in ends])

    def add(total, p):
        return F.struct((total["n"] + 1).alias("n"), *[(total[m] + p[m]).alias(m) for m in names[1:]],
                        *[pick(total[e], p[m]).alias(e) for e, (pick, m) in ends.items()])

    def correlation(t):
        spread = (t["n"] * t["xx"] - t["x"] * t["x"]) * (t["n"] * t["yy"] - t["y"] * t["y"])
        varied = (t["least_x"] < t["greatest_x"]) & (t["least_y"] < t["greatest_y"])  # sums of equal scores may round apart
        return F.when(varied & (spread > 0), (t["n"] * t["xy"] - t["x"] * t["y"]) / F.sqrt(spread))

    return F.aggregate(both, start, add, correlation)


MATCH_RATE_BY_SHARED_INTERESTS_SQL = (
    "WITH p AS (" + " UNION ALL ".join(
        f"SELECT iid, '{c}' AS interest, max({c}) FILTER (WHERE NOT isnan({c})) AS score FROM encounters GROUP BY iid" for c in INTERESTS)
    + """),
r AS (SELECT a.iid, b.iid AS pid, CASE WHEN count(*) > 1 AND min(a.score) < max(a.score) AND min(b.score) < max(b.score)
             THEN corr(a.score, b.score) END AS likeness
      FROM p a JOIN p b ON a.interest = b.interest AND a.score IS NOT NULL AND b.score IS NOT NULL GROUP BY a.iid, b.iid),
k AS (SELECT DISTINCT iid FROM encounters)
SELECT CAST(round(10 * r.likeness) AS INTEGER) AS band, CAST(count(*) AS BIGINT) AS encounters, avg(e."match") AS match_rate,
       avg(e.dec) AS yes_rate
FROM encounters e JOIN k ON e.pid = k.iid LEFT JOIN r ON r.iid = e.iid AND r.pid = e.pid GROUP BY 1""")


def interest_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation between every pair of the 17 interest scores, pair by pair."""
    return pairwise_correlation(load_encounters(spark, tables_dir), INTERESTS)


def criteria_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation between every pair of the decision and rating columns."""
    return pairwise_correlation(load_encounters(spark, tables_dir), CRITERIA)


def correlation_matrix_sql(columns: tuple[str, ...]) -> str:
    """DuckDB SQL for the ordered-pair correlation matrix over pairwise-complete rows."""
    parts = []
    for a in columns:
        for b in columns:
            both = f'"{a}" IS NOT NULL AND "{b}" IS NOT NULL'
            parts.append(
                f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(count(*) FILTER (WHERE {both}) AS BIGINT) AS rows, "
                f'CASE WHEN stddev_samp("{a}") FILTER (WHERE {both}) > 0 AND stddev_samp("{b}") FILTER (WHERE {both}) > 0 '
                f'THEN greatest(least(corr("{a}", "{b}") FILTER (WHERE {both}), 1.0), -1.0) END AS r FROM encounters')
    return "\nUNION ALL\n".join(parts)


INTEREST_CORRELATION_MATRIX_SQL = correlation_matrix_sql(INTERESTS)
CRITERIA_CORRELATION_MATRIX_SQL = correlation_matrix_sql(CRITERIA)


def decision_correlates_of(df: DataFrame, target: str = "dec", columns: tuple[str, ...] = CRITERIA) -> DataFrame:
    """Columns ranked by |r| with the target (itself included), nulls last, ties by name."""
    matrix = pairwise_correlation(df.select(*[q(c) for c in columns]), columns)
    with_target = matrix.filter(F.col("column_a") == target).select(
        F.col("column_b").alias("column"), "rows", "r", F.abs("r").alias("abs_r"))
    # One row per column: a bounded table, ranked without partitioning.
    order = Window.orderBy(F.desc_nulls_last("abs_r"), F.asc("column"))
    return with_target.select("column", "rows", "r", "abs_r", F.row_number().over(order).alias("rank"))


def decision_correlates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating criteria ranked by the strength of their correlation with a yes decision."""
    return decision_correlates_of(load_encounters(spark, tables_dir))


def _decision_correlates_sql() -> str:
    rows = []
    for c in CRITERIA:
        both = f'dec IS NOT NULL AND "{c}" IS NOT NULL'
        rows.append(
            f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {both}) AS BIGINT) AS rows, "
            f'CASE WHEN stddev_samp(dec) FILTER (WHERE {both}) > 0 AND stddev_samp("{c}") FILTER (WHERE {both}) > 0 '
            f'THEN greatest(least(corr(dec, "{c}") FILTER (WHERE {both}), 1.0), -1.0) END AS r FROM encounters')
    return ("WITH c AS (" + "\nUNION ALL\n".join(rows) + ")\n"
            "SELECT \"column\", rows, r, abs(r) AS abs_r, "
            "CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, \"column\") AS INTEGER) AS rank FROM c")


DECISION_CORRELATES_SQL = _decision_correlates_sql()


def encounter_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per encounter column, most incomplete first."""
    return null_profile(load_encounters(spark, tables_dir))


def encounter_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric encounter column."""
    return describe_numeric(load_encounters(spark, tables_dir)).drop("position")


ENCOUNTER_COLUMNS = ("iid", "pid", "wave", "gender", "match", "age", "age_o") + INTERESTS + CRITERIA


def _null_profile_sql() -> str:
    rows = [f"SELECT '{c}' AS \"column\", {i} AS pos, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, count(*) AS n "
            f"FROM encounters" for i, c in enumerate(ENCOUNTER_COLUMNS)]
    return ("WITH p AS (" + "\nUNION ALL\n".join(rows) + ")\n"
            "SELECT \"column\", CAST(nulls AS BIGINT) AS nulls, CAST(nulls AS DOUBLE) / n AS null_fraction, "
            "CAST(row_number() OVER (ORDER BY nulls DESC, pos) AS INTEGER) AS rank FROM p")


def _describe_sql() -> str:
    rows = [f"SELECT '{c}' AS \"column\", CAST(count(\"{c}\") AS BIGINT) AS count, avg(\"{c}\") AS mean, "
            f"stddev_samp(\"{c}\") AS std, CAST(min(\"{c}\") AS DOUBLE) AS min, "
            f"quantile_cont(\"{c}\", 0.25) AS q25, quantile_cont(\"{c}\", 0.5) AS median, "
            f"quantile_cont(\"{c}\", 0.75) AS q75, CAST(max(\"{c}\") AS DOUBLE) AS max FROM encounters"
            for c in ENCOUNTER_COLUMNS]
    return "\nUNION ALL\n".join(rows)


ENCOUNTER_NULL_PROFILE_SQL = _null_profile_sql()
ENCOUNTER_DESCRIBE_SQL = _describe_sql()


def wave_match_summary_of(df: DataFrame) -> DataFrame:
    """Per night: people, rows, mutual matches, yes rate, reciprocal pairs and match rate.

    Reciprocal pairs come from a join of the distinct directed (wave, iid,
    pid) edges with their reverses, keyed on all three columns.
    """
    per_wave = df.groupBy("wave").agg(
        F.count_distinct("iid").alias("people"), F.count(F.lit(1)).alias("rows"),
        F.floor(F.count_if(F.col("match") == 1) / 2).cast("bigint").alias("matches"),
        F.avg("dec").alias("yes_rate"), F.avg("match").alias("match_rate"))
    edges = df.filter(F.col("pid").isNotNull()).select("wave", "iid", "pid").distinct()
    reverse = edges.select("wave", F.col("pid").alias("iid"), F.col("iid").alias("pid"))
    mutual = edges.join(reverse, ["wave", "iid", "pid"]).filter(F.col("iid") <= F.col("pid"))
    pairs = mutual.groupBy("wave").agg(F.count(F.lit(1)).alias("reciprocal_pairs"))
    out = per_wave.join(pairs, "wave", "left")
    return out.select("wave", "people", "rows", "matches", "yes_rate",
                      F.coalesce("reciprocal_pairs", F.lit(0)).cast("bigint").alias("reciprocal_pairs"), "match_rate")


def wave_match_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dating night: participants, encounters, mutual matches and reciprocity of decisions."""
    return wave_match_summary_of(load_encounters(spark, tables_dir))


WAVE_MATCH_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT wave, iid, pid FROM encounters WHERE pid IS NOT NULL),
m AS (SELECT a.wave, count(*) AS reciprocal_pairs FROM e a JOIN e b ON a.wave = b.wave AND a.iid = b.pid AND a.pid = b.iid
      WHERE a.iid <= a.pid GROUP BY a.wave),
w AS (SELECT wave, count(DISTINCT iid) AS people, count(*) AS rows, floor(count(*) FILTER (WHERE "match" = 1) / 2) AS matches,
             avg(dec) AS yes_rate, avg("match") AS match_rate FROM encounters GROUP BY wave)
SELECT w.wave, CAST(people AS BIGINT) AS people, CAST(rows AS BIGINT) AS rows, CAST(matches AS BIGINT) AS matches, yes_rate,
       CAST(coalesce(reciprocal_pairs, 0) AS BIGINT) AS reciprocal_pairs, match_rate
FROM w LEFT JOIN m ON w.wave = m.wave
"""


def encounter_outcome_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The speed-dating study as one job, as a long table of findings.

    Sections: 'match_share' (label Yes/No), 'match_rate_by_age' (label
    'gender=g age=a'), 'match_rate_by_age_gap' (label the whole-year gap),
    'interest_correlation' (label 'a~b', upper triangle) and
    'decision_correlates' (label the criterion, value r, rank).  ``rows`` is
    the support of each figure and ``value`` the figure itself.
    """
    df = load_encounters(spark, tables_dir)
    share = match_share_of(df).select(F.lit("match_share").alias("section"), F.col("success").alias("label"),
                                      "rows", F.col("share").alias("value"), F.lit(None).cast("int").alias("rank"))
    by_age = match_rate_by_age_of(df).select(
        F.lit("match_rate_by_age").alias("section"),
        F.format_string("gender=%d age=%d", "gender", "age_bin").alias("label"), "rows",
        F.col("match_rate").alias("value"), F.lit(None).cast("int").alias("rank"))
    by_gap = match_rate_by_age_gap_of(df).select(
        F.lit("match_rate_by_age_gap").alias("section"), F.col("gap_bin").cast("string").alias("label"), "rows",
        F.col("match_rate").alias("value"), F.lit(None).cast("int").alias("rank"))
    inter = pairwise_correlation(df, INTERESTS).filter(F.col("column_a") < F.col("column_b")).select(
        F.lit("interest_correlation").alias("section"), F.concat_ws("~", "column_a", "column_b").alias("label"),
        "rows", F.col("r").alias("value"), F.lit(None).cast("int").alias("rank"))
    drivers = decision_correlates_of(df).select(
        F.lit("decision_correlates").alias("section"), F.col("column").alias("label"), "rows",
        F.col("r").alias("value"), F.col("rank"))
    return share.unionByName(by_age).unionByName(by_gap).unionByName(inter).unionByName(drivers)
