"""Rental pricing: a daily price model for cars, and pricing of raw requests.

Car listings (13 features and a daily price) train a least-squares model on
one-hot categorical levels and standardised numeric columns.  The fitted
encoding and model are saved together as one Spark pipeline, with their
input and output schemas, and each run is logged.  Price requests arrive as
raw JSON bodies: they are conformed to the 13 typed features (defaults for
absent fields; explicit nulls and values of the wrong type make a request
invalid), invalid ones are quarantined, and valid ones are priced in batch or
as a stream.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.ml.encoding import DesignEstimator, fit_design, layout_rows
from quarry.ml.levels import fit_ridge, level_stats, predicted
from quarry.ml.linear import ranked_terms, total
from quarry.ml.registry import load_model, log_run, model_exists, save_model
from quarry.operators.sampling import split_label
from quarry.operators.stats import cumulative_distance, level_distance
from quarry.session import job_dir, run_dir, shared_dir
from quarry.sources.tables import read_table, write_parquet

CATEGORICAL = ("model_key", "fuel", "paint_color", "car_type", "private_parking_available", "has_gps",
               "has_air_conditioning", "automatic_car", "has_connect", "has_speed_regulator", "winter_tires")
NUMERIC = ("mileage", "engine_power")
TARGET = "rental_price_per_day"
TEXT_FIELDS = ("model_key", "fuel", "paint_color", "car_type")
INT_FIELDS = ("mileage", "engine_power")
BOOL_FIELDS = ("private_parking_available", "has_gps", "has_air_conditioning", "automatic_car", "has_connect",
               "has_speed_regulator", "winter_tires")
# Field order of a request, used for the first offending field.
FIELDS = ("model_key", "mileage", "engine_power", "fuel", "paint_color", "car_type", "private_parking_available",
          "has_gps", "has_air_conditioning", "automatic_car", "has_connect", "has_speed_regulator", "winter_tires")
# Defaults of a request's absent fields.
DEFAULTS = {
    "model_key": "Citroën", "mileage": 90401, "engine_power": 135, "fuel": "diesel", "paint_color": "grey",
    "car_type": "convertible", "private_parking_available": True, "has_gps": True, "has_air_conditioning": False,
    "automatic_car": False, "has_connect": True, "has_speed_regulator": True, "winter_tires": True,
}
# Text accepted for a boolean field (compared lower-cased and trimmed).
TRUE_WORDS = ("true", "yes", "on", "t", "y", "1")
FALSE_WORDS = ("false", "no", "off", "f", "n", "0")

FEATURE_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType() if f in TEXT_FIELDS else T.LongType() if f in INT_FIELDS else T.BooleanType())
     for f in FIELDS])
OUTPUT_SCHEMA = T.StructType([T.StructField("prediction", T.DoubleType())])


def load_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "car_listings")


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_requests")


# ---------------------------------------------------------------- listing profiles

def listing_design(df: DataFrame):
    return fit_design(df, NUMERIC, CATEGORICAL, numeric_first=False)


def listing_feature_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered feature names of the price model's encoding, fitted on all listings."""
    rows = layout_rows(listing_design(load_listings(spark, tables_dir)))
    return spark.createDataFrame(rows, "position int, name string, source_column string, level string")


def _layout_sql() -> str:
    parts = []
    for i, c in enumerate(CATEGORICAL):
        text = (f"CASE WHEN {c} THEN 'True' ELSE 'False' END" if c not in TEXT_FIELDS else c)
        parts.append(f"SELECT {i} AS ci, '{c}' AS col, {text} AS level, row_number() OVER (ORDER BY {c} NULLS LAST) AS k "
                     f"FROM (SELECT DISTINCT {c} FROM car_listings)")
    cats = "\nUNION ALL\n".join(parts)
    return ("WITH l AS (" + cats + "),\n"
            "f AS (SELECT ci, k, 'cat__' || col || '_' || coalesce(level, 'nan') AS name, col, coalesce(level, 'nan') AS level "
            "FROM l WHERE k > 1\n"
            "UNION ALL SELECT 100, 1, 'num__mileage', 'mileage', NULL UNION ALL SELECT 100, 2, 'num__engine_power', "
            "'engine_power', NULL)\n"
            "SELECT CAST(row_number() OVER (ORDER BY ci, k) - 1 AS INTEGER) AS position, name, col AS source_column, level "
            "FROM f")


LISTING_FEATURE_LAYOUT_SQL = _layout_sql()


def listing_scaler_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre and scale (population deviation, 1 when 0) of mileage and engine power."""
    design = fit_design(load_listings(spark, tables_dir), NUMERIC, [])
    rows = [(n["column"], n["rows"], n["mean"], n["scale"]) for n in design.numeric]
    return spark.createDataFrame(rows, "column string, rows bigint, mean double, scale double")


LISTING_SCALER_STATS_SQL = """
SELECT 'mileage' AS "column", CAST(count(mileage) AS BIGINT) AS rows, avg(mileage) AS mean,
       CASE WHEN stddev_pop(mileage) = 0 THEN 1.0 ELSE stddev_pop(mileage) END AS scale FROM car_listings
UNION ALL
SELECT 'engine_power', CAST(count(engine_power) AS BIGINT), avg(engine_power),
       CASE WHEN stddev_pop(engine_power) = 0 THEN 1.0 ELSE stddev_pop(engine_power) END FROM car_listings
"""


def price_fit(listings: DataFrame):
    """Design and least-squares model of the daily price on ``listings``; no model if there are none."""
    design = fit_design(listings, NUMERIC, CATEGORICAL, extras={"target_mean": F.avg(TARGET)})
    wide = design.widest()
    stats = level_stats(listings, design.narrow_features(), wide["column"], wide["levels"], F.col(TARGET),
                        shift=design.extras["target_mean"] or 0.0)
    return design, fit_ridge(total(stats)) if stats else None


def listing_price_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares coefficients of the daily price on all listings, ranked by magnitude."""
    design, model = price_fit(load_listings(spark, tables_dir))
    terms = ranked_terms(design.names(), model.intercept, design.in_order(model.weights, model.levels)) if model else []
    return spark.createDataFrame(terms, "name string, coefficient double, rank int")


def listing_price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listing's daily price beside the price that least squares expects for a car like it."""
    listings = load_listings(spark, tables_dir)
    design, model = price_fit(listings)
    priced = predicted(listings, design, model, "expected_price") if model else listings.withColumn(
        "expected_price", F.lit(None).cast("double"))
    ratio = F.when(F.col("expected_price") > 0, F.col(TARGET) / F.col("expected_price"))
    return priced.select("listing_id", TARGET, "expected_price", ratio.alias("price_ratio"))


def listing_category_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency, share and rank of every level of the categorical listing columns, with null counts."""
    listings = load_listings(spark, tables_dir)
    long = listings.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in CATEGORICAL])).alias("e"))
    counts = long.groupBy("e.column", "e.level").agg(F.count(F.lit(1)).alias("listings"))
    per_col = Window.partitionBy("column")
    known = counts.filter(F.col("level").isNotNull())
    nulls = counts.filter(F.col("level").isNull()).select("column", F.col("listings").alias("nulls"))
    ranked = known.select(
        "column", "level", "listings",
        (F.lit(100.0) * F.col("listings") / F.sum("listings").over(per_col)).alias("share"),
        F.row_number().over(per_col.orderBy(F.desc("listings"), F.asc("level"))).alias("rank"))
    out = ranked.join(nulls, "column", "left")
    return out.select("column", "level", "listings", "share", "rank",
                      F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"))


def _category_profile_sql() -> str:
    parts = [f"SELECT '{c}' AS col, CAST({c} AS VARCHAR) AS level FROM car_listings" for c in CATEGORICAL]
    return ("WITH l AS (" + " UNION ALL ".join(parts) + "),\n"
            "c AS (SELECT col, level, count(*) AS n FROM l GROUP BY col, level)\n"
            "SELECT c.col AS \"column\", c.level, CAST(c.n AS BIGINT) AS listings,\n"
            "  100.0 * c.n / sum(c.n) OVER (PARTITION BY c.col) AS share,\n"
            "  CAST(row_number() OVER (PARTITION BY c.col ORDER BY c.n DESC, c.level) AS INTEGER) AS rank,\n"
            "  CAST(coalesce((SELECT n FROM c z WHERE z.col = c.col AND z.level IS NULL), 0) AS BIGINT) AS nulls\n"
            "FROM c WHERE c.level IS NOT NULL")


LISTING_CATEGORY_PROFILE_SQL = _category_profile_sql()


# ---------------------------------------------------------------- model

def model_path(spark: SparkSession, tables_dir: str) -> str:
    """Where the price model trained on ``tables_dir`` is saved (one folder per input folder)."""
    tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{job_dir(spark, 'price_model')}/{tag}"


def runs_path(spark: SparkSession) -> str:
    return f"{shared_dir(spark)}/quarry/price_model/runs"


def price_pipeline() -> Pipeline:
    """Encoding (one-hot levels, standardised numbers) and least squares, as one pipeline."""
    design = DesignEstimator(numericCols=list(NUMERIC), categoricalCols=list(CATEGORICAL), outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol=TARGET, predictionCol="prediction", solver="auto",
                          regParam=0.0, elasticNetParam=0.0, standardization=False, fitIntercept=True)
    return Pipeline(stages=[design, lr])


def regression_scores(scored: DataFrame, label: str, by: str) -> DataFrame:
    """rows, R^2 = 1 - SSE/SST and RMSE per ``by`` group, in one aggregation."""
    err = F.col(label) - F.col("prediction")
    g = scored.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), F.sum(err * err).alias("_sse"),
                               F.var_pop(label).alias("_var"))
    return g.select(by, "rows", (F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("rows"))).alias("r2"),
                    F.sqrt(F.col("_sse") / F.col("rows")).alias("rmse"))


def price_model_training(spark: SparkSession, tables_dir: str, seed: int = 20, test_size: float = 0.3) -> DataFrame:
    """Train the daily price model on 70% of listings, score both splits, save it and log the run."""
    started = time.time()
    listings = load_listings(spark, tables_dir).withColumn(
        "split", split_label(seed, ["listing_id"], test_size, "test", "train")).cache()
    model = price_pipeline().fit(listings.filter(F.col("split") == "train"))
    scores = regression_scores(model.transform(listings), TARGET, "split").collect()
    listings.unpersist()
    path = save_model(spark, model, model_path(spark, tables_dir), FEATURE_SCHEMA, OUTPUT_SCHEMA)
    metrics = {f"{r['split']}_{k}": r[k] for r in scores for k in ("rows", "r2", "rmse")}
    log_run(spark, runs_path(spark), "rental_price", uuid.uuid4().hex, started,
            {"seed": seed, "test_size": test_size, "model": "least_squares", "path": path}, metrics)
    rows = [(r["split"], r["rows"], r["r2"], r["rmse"]) for r in scores]
    return spark.createDataFrame(rows, "split string, rows bigint, r2 double, rmse double")


# ---------------------------------------------------------------- requests

def _json_type(v: Column, field: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant"))


def conform_requests(requests: DataFrame) -> DataFrame:
    """Typed features, validity and the first offending field of raw request bodies.

    Adds ``valid``, ``reason`` ('not_json', 'null_field', 'bad_type' or null),
    ``field`` and the 13 typed feature columns (null when invalid).  Bodies
    are parsed once into a variant; each field's JSON type decides how it
    converts.  Absent fields take their defaults.
    """
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")  # of a repeated key the last counts
    mark = F.xxhash64("body").cast("string")
    whole = F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"'), mark, F.lit('"]')))
    ends_well = F.try_variant_get(whole, "$[1]", "string") == mark  # so the body is one value and nothing follows it
    parsed = requests.withColumn("_v", F.when(ends_well, F.try_variant_get(whole, "$[0]", "variant")))
    v = F.col("_v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    values, states = {}, {}
    for f in FIELDS:
        t = _json_type(v, f)
        present = t.isNotNull()
        explicit_null = t == "VOID"
        as_text = F.try_variant_get(v, f"$.{f}", "string")
        if f in TEXT_FIELDS:
            ok_type = (t == "STRING") | t.startswith("DECIMAL") | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT",
                                                                         "DOUBLE", "FLOAT")
            value = as_text
        elif f in INT_FIELDS:
            as_double = F.try_variant_get(v, f"$.{f}", "double")
            numeric = t.startswith("DECIMAL") | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            whole_number = numeric & (as_double == F.floor(as_double))
            digits = F.regexp_replace(as_text, r"^\s+|\s+$", "")
            text_int = (t == "STRING") & F.regexp_like(as_text, F.lit(r"^\s*[+-]?[0-9]+\s*$"))
            value = F.when(whole_number, F.try_variant_get(v, f"$.{f}", "bigint")).when(
                text_int, F.regexp_replace(digits, r"^\+", "").try_cast("bigint"))
            ok_type = (whole_number | text_int) & value.isNotNull()
        else:
            word = F.lower(as_text)
            as_double = F.try_variant_get(v, f"$.{f}", "double")
            numeric = t.startswith("DECIMAL") | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
            value = (F.when(t == "BOOLEAN", F.try_variant_get(v, f"$.{f}", "boolean"))
                     .when(numeric & (as_double == 1), F.lit(True)).when(numeric & (as_double == 0), F.lit(False))
                     .when((t == "STRING") & word.isin(*TRUE_WORDS), F.lit(True))
                     .when((t == "STRING") & word.isin(*FALSE_WORDS), F.lit(False)))
            ok_type = value.isNotNull()
        state = F.when(~present, F.lit("absent")).when(explicit_null, F.lit("null_field")).when(
            ok_type, F.lit("ok")).otherwise(F.lit("bad_type"))
        states[f] = state
        values[f] = F.when(~present, F.lit(DEFAULTS[f])).otherwise(value)
    staged = parsed.withColumns({**{f"_s_{f}": states[f] for f in FIELDS},
                                 **{f"_x_{f}": values[f] for f in FIELDS},
                                 "_object": is_object})
    problems = F.filter(F.array(*[F.when(F.col(f"_s_{f}").isin("null_field", "bad_type"),
                                         F.struct(F.col(f"_s_{f}").alias("reason"), F.lit(f).alias("field")))
                                  for f in FIELDS]), lambda x: x.isNotNull())
    checked = staged.withColumn("_problems", problems).withColumn(
        "valid", F.col("_object") & (F.size("_problems") == 0))
    first = F.get(F.col("_problems"), 0)
    row = F.struct(
        *[F.col(c) for c in requests.columns], F.col("valid"),
        F.when(~F.col("_object"), F.lit("not_json")).otherwise(first["reason"]).alias("reason"),
        F.when(F.col("_object"), first["field"]).alias("field"),
        *[F.when(F.col("valid"), F.col(f"_x_{f}")).cast(FEATURE_SCHEMA[f].dataType).alias(f) for f in FIELDS])
    # Emitting the row through a generator stops the optimizer from copying the
    # parsing expressions into later filters and projections: each body is
    # parsed once.
    return checked.select(F.inline(F.array(row)))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: retries are exact copies, so any copy stands for the request."""
    return requests.dropDuplicates(["request_id"])


def price_request_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct request conformed to the 13 typed features, with validity and an error text."""
    conformed = conform_requests(distinct_requests(load_requests(spark, tables_dir)))
    error = F.when(~F.col("valid"), F.when(F.col("reason") == "not_json", F.lit("body is not a JSON object"))
                   .otherwise(F.concat(F.col("reason"), F.lit(": "), F.col("field"))))
    return conformed.select("request_id", "valid", *FIELDS, error.alias("error"))


def price_request_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that cannot be priced, with the first reason, written to a quarantine table."""
    conformed = conform_requests(distinct_requests(load_requests(spark, tables_dir)))
    rejected = conformed.filter(~F.col("valid")).select("request_id", "reason", "field", "body")
    path = write_parquet(rejected, f"{run_dir(spark, 'price_request_quarantine')}/quarantine")
    return spark.read.parquet(path)


def score_requests(spark: SparkSession, requests: DataFrame, path: str) -> DataFrame:
    """(request_id, valid, prediction) with the model saved at ``path``, loaded once for the job.

    Invalid requests pass through the model with null features and get a
    null prediction, so the job is a single narrow pass with no join.
    """
    model, _, _ = load_model(spark, path)
    scored = model.transform(conform_requests(requests))
    return scored.select("request_id", "valid", F.when(F.col("valid"), F.col("prediction")).alias("prediction"))


def price_request_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price every distinct request with the saved model (trained first if none is saved yet)."""
    path = model_path(spark, tables_dir)
    if not model_exists(spark, path):
        price_model_training(spark, tables_dir)
    return score_requests(spark, distinct_requests(load_requests(spark, tables_dir)), path)


# ---------------------------------------------------------------- drift

def feature_drift(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Per feature, how far the features of priced requests lie from those of the listings a model learned from.

    ``outside`` counts requests beyond the listings' range (numbers) or with a level that no listing has.  ``distance`` runs
    from 0 (alike) to 1: the largest difference of the cumulative shares for numbers, half the summed difference of the
    shares for levels.  Shares and distances are null if there are no requests or no listings.
    """
    folder = run_dir(requests.sparkSession, "feature_drift")
    both = requests.select(*FIELDS, F.lit(True).alias("asked")).unionByName(listings.select(*FIELDS, F.lit(False).alias("asked")))
    both = requests.sparkSession.read.parquet(write_parquet(both, folder))  # request bodies are parsed once
    long = lambda fields, kind: both.select("asked", F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast(kind).alias("value")) for f in fields])))
    numbers, levels = long(INT_FIELDS, "bigint"), long([f for f in FIELDS if f not in INT_FIELDS], "string")

    end = lambda pick, asked: pick(F.when(F.col("asked") == asked, F.col("value")))
    ranges = numbers.groupBy("feature").agg(end(F.min, False).alias("listing_min"), end(F.max, False).alias("listing_max"),
                                            end(F.min, True).alias("request_min"), end(F.max, True).alias("request_max"))
    beyond = (F.col("value") < F.col("listing_min")) | (F.col("value") > F.col("listing_max")) | F.col("listing_min").isNull()
    numbers_out = numbers.filter("asked").join(F.broadcast(ranges), "feature").groupBy("feature").agg(F.count_if(beyond).alias("outside"))
    counts = levels.groupBy("feature", "value").agg(F.count_if("asked").alias("asked"), F.count_if(~F.col("asked")).alias("listed"))
    unseen = (F.col("listed") == 0) & (F.col("asked") > 0)
    levels_out = counts.groupBy("feature").agg(F.sum(F.when(unseen, F.col("asked")).otherwise(0)).alias("outside"),
                                               F.count_if(unseen).alias("unseen_levels"))
    outside = numbers_out.join(ranges, "feature", "right").unionByName(levels_out, allowMissingColumns=True)
    distance = cumulative_distance(numbers, ["feature"], "value", "asked").unionByName(
        level_distance(levels, ["feature"], "value", "asked"))

    sizes = both.agg(F.count_if("asked").alias("requests"), F.count_if(~F.col("asked")).alias("listings"))
    features = sizes.select("*", F.explode(F.array(*map(F.lit, FIELDS))).alias("feature"))
    found = features.join(outside, "feature", "left").join(distance, "feature", "left")
    out = F.coalesce("outside", F.lit(0)).cast("bigint")
    is_number = F.col("feature").isin(*INT_FIELDS)
    return found.select(
        "feature", "requests", out.alias("outside"),
        F.when(F.col("listings") > 0, F.try_divide(100.0 * out, "requests")).alias("outside_share"),
        F.when(~is_number, F.coalesce("unseen_levels", F.lit(0))).cast("bigint").alias("unseen_levels"),
        "listing_min", "listing_max", "request_min", "request_max", "distance")


def request_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feature, how received price requests differ from the listings, to tell when the price model needs new training."""
    conformed = conform_requests(distinct_requests(load_requests(spark, tables_dir)))
    return feature_drift(conformed.filter("valid"), load_listings(spark, tables_dir))
