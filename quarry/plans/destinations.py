"""Destinations study: which cities have the best forecast, and which hotels there score highest?

Inputs are stored replies of a geocoding and a forecast service per city
(``api_responses``), crawled hotel result pages (``search_pages``) and hotel
detail pages (``hotel_pages``).  The jobs rebuild the request URLs, extract
coordinates, 7-day forecasts and hotel cards, join them into one destination
table (published as CSV, a warehouse table and a JSON feed), keep a
per-city forecast table up to date batch by batch, and rank cities and hotels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.scalar import array_mean, parse_decimal, request_url
from quarry.operators.extract import extract_cards, first_attribute, latest_per_key, split_coordinates
from quarry.session import run_dir
from quarry.sources.tables import read_table, versions, write_csv, write_json_feed, write_table

GEOCODE_TEMPLATE = "https://geo.example/search?q={}&country=france&format=json"
# Fields of a hotel card: (tag or None, class, attribute or None).
CARD_FIELDS = {
    "name": (None, "sr-title", None),
    "href": ("a", "sr-link", "href"),
    "score_text": (None, "sr-score", None),
    "description": (None, "sr-desc", None),
}
DAY = T.StructType([
    T.StructField("temp", T.StructType([T.StructField("day", T.DoubleType())])),
    T.StructField("pop", T.DoubleType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("weather", T.ArrayType(T.StructType([T.StructField("description", T.StringType())]))),
])
FORECAST = T.StructType([T.StructField("daily", T.ArrayType(DAY))])
GEOCODE = T.ArrayType(T.StructType([T.StructField("lat", T.StringType()), T.StructField("lon", T.StringType())]))


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- URLs

def geocode_request_urls(spark: SparkSession, tables_dir: str, template: str = GEOCODE_TEMPLATE) -> DataFrame:
    """One geocoding request URL per city, spaces in the name turned into '+'."""
    cities = load(spark, tables_dir, "api_responses").select("city").distinct()
    return cities.select("city", request_url(template, "city").alias("url"))


GEOCODE_REQUEST_URLS_SQL = """
SELECT city, 'https://geo.example/search?q=' || replace(city, ' ', '+') || '&country=france&format=json' AS url
FROM (SELECT DISTINCT city FROM api_responses)
"""


def result_page_urls(spark: SparkSession, tables_dir: str, pages: int = 3, step: int = 25) -> DataFrame:
    """The first result page of each crawled location and the pages at offsets 25 and 50."""
    pages_df = load(spark, tables_dir, "search_pages")
    base = pages_df.filter(~F.col("url").contains("&offset=")).groupBy("location").agg(F.min("url").alias("base"))
    numbered = base.select("location", "base", F.explode(F.sequence(F.lit(0), F.lit(pages - 1))).alias("page_no"))
    url = F.when(F.col("page_no") == 0, F.col("base")).otherwise(
        F.concat(F.col("base"), F.lit("&offset="), (F.col("page_no") * step).cast("string")))
    return numbered.select("location", "page_no", url.alias("url"))


RESULT_PAGE_URLS_SQL = """
WITH b AS (SELECT location, min(url) AS base FROM search_pages WHERE strpos(url, '&offset=') = 0 GROUP BY location)
SELECT location, CAST(n AS INTEGER) AS page_no,
       CASE WHEN n = 0 THEN base ELSE base || '&offset=' || CAST(n * 25 AS VARCHAR) END AS url
FROM b, range(0, 3) t(n)
"""


# ---------------------------------------------------------------- replies

def latest_reply(replies: DataFrame) -> DataFrame:
    return latest_per_key(replies, ["city"], [F.col("fetched_at"), F.col("response_id")])


def city_coordinates_of(replies: DataFrame) -> DataFrame:
    geo = replies.filter((F.col("service") == "geocode") & (F.col("status") == 200))
    latest = latest_reply(geo)
    first = F.get(F.from_json("body", GEOCODE), 0)
    return latest.select("city", first["lat"].try_cast("double").alias("city_lat"),
                         first["lon"].try_cast("double").alias("city_lon"))


def city_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's latitude and longitude from its latest successful geocoding reply."""
    return city_coordinates_of(load(spark, tables_dir, "api_responses"))


CITY_COORDINATES_SQL = """
WITH g AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, response_id DESC) AS rn
           FROM api_responses WHERE service = 'geocode' AND status = 200)
SELECT city, TRY_CAST(json_extract_string(body, '$[0].lat') AS DOUBLE) AS city_lat,
       TRY_CAST(json_extract_string(body, '$[0].lon') AS DOUBLE) AS city_lon
FROM g WHERE rn = 1
"""


def usable_forecasts(replies: DataFrame, min_days: int = 8) -> DataFrame:
    """Forecast replies with status 200 and at least ``min_days`` daily entries, parsed once."""
    fc = replies.filter((F.col("service") == "forecast") & (F.col("status") == 200))
    parsed = fc.withColumn("_daily", F.from_json("body", FORECAST)["daily"])
    return parsed.filter(F.coalesce(F.size("_daily"), F.lit(0)) >= min_days)


def forecast_arrays(forecasts: DataFrame, days: int = 7) -> DataFrame:
    """Days 1..``days`` (day 0 skipped) of each forecast as four ordered arrays."""
    week = F.slice("_daily", 2, days)
    return forecasts.select(
        "city", "response_id", "fetched_at",
        F.transform(week, lambda d: d["temp"]["day"]).alias("temperature_7d"),
        F.transform(week, lambda d: d["pop"]).alias("pop_7d"),
        F.transform(week, lambda d: F.get(d["weather"], 0)["description"]).alias("weather_7d"),
        F.transform(week, lambda d: d["wind_speed"]).alias("wind_7d"))


def city_forecasts(replies: DataFrame) -> DataFrame:
    """The latest usable forecast per city, as four 7-day arrays."""
    return forecast_arrays(latest_reply(usable_forecasts(replies)))


def city_daily_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per city and forecast day 1..7 from its latest usable forecast reply."""
    latest = latest_reply(usable_forecasts(load(spark, tables_dir, "api_responses")))
    days = latest.select("city", F.posexplode(F.slice("_daily", 2, 7)).alias("i", "d"))
    return days.select("city", (F.col("i") + 1).alias("day"), F.col("d.temp.day").alias("temp_day"),
                       F.col("d.pop").alias("pop"), F.col("d.wind_speed").alias("wind_speed"),
                       F.get(F.col("d.weather"), 0)["description"].alias("description"))


CITY_DAILY_FORECAST_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY city ORDER BY fetched_at DESC, response_id DESC) AS rn
           FROM api_responses
           WHERE service = 'forecast' AND status = 200 AND coalesce(json_array_length(body, '$.daily'), 0) >= 8)
SELECT city, CAST(d AS INTEGER) AS day,
       TRY_CAST(json_extract(body, '$.daily[' || d || '].temp.day') AS DOUBLE) AS temp_day,
       TRY_CAST(json_extract(body, '$.daily[' || d || '].pop') AS DOUBLE) AS pop,
       TRY_CAST(json_extract(body, '$.daily[' || d || '].wind_speed') AS DOUBLE) AS wind_speed,
       json_extract_string(body, '$.daily[' || d || '].weather[0].description') AS description
FROM f, range(1, 8) t(d) WHERE rn = 1
"""


def forecast_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far forecasts miss the weather later reported for the day itself, by days ahead.

    A reply's first entry is the weather of its own day; the latest reply that starts on a day counts.  Errors are mean
    absolute differences over the forecasts where both values are known.
    """
    replies = load(spark, tables_dir, "api_responses").filter("service = 'forecast' and status = 200")
    entry = "struct<dt: bigint, temp: struct<day: double>, pop: double, wind_speed: double>"
    days = replies.select("city", "fetched_at", "response_id",
                          F.posexplode(F.from_json("body", f"struct<daily: array<{entry}>>")["daily"]).alias("days_ahead", "d"))
    days = days.select("city", "fetched_at", "response_id", "days_ahead", F.floor(F.col("d.dt") / 86400).alias("date"),
                       F.struct(F.col("d.temp.day").alias("temperature"), "d.pop", F.col("d.wind_speed").alias("wind")).alias("weather"))
    seen = days.filter("days_ahead = 0 and date is not null").groupBy("city", "date").agg(
        F.max_by("weather", F.struct("fetched_at", "response_id")).alias("seen"))
    errors = [F.avg(F.abs(F.col(f"weather.{m}") - F.col(f"seen.{m}"))).alias(f"{m}_error") for m in ("temperature", "pop", "wind")]
    return (days.filter("days_ahead > 0").join(seen, ["city", "date"])
            .groupBy("days_ahead").agg(F.count(F.lit(1)).alias("comparisons"), *errors))


FORECAST_RELIABILITY_SQL = """
WITH r AS (SELECT city, fetched_at, response_id, body, json_array_length(body, '$.daily') AS n
           FROM api_responses WHERE service = 'forecast' AND status = 200),
d AS (SELECT city, fetched_at, response_id, CAST(i AS INTEGER) AS days_ahead,
             CAST(json_extract(body, '$.daily[' || i || '].dt') AS BIGINT) // 86400 AS date,
             CAST(json_extract(body, '$.daily[' || i || '].temp.day') AS DOUBLE) AS temperature,
             CAST(json_extract(body, '$.daily[' || i || '].pop') AS DOUBLE) AS pop,
             CAST(json_extract(body, '$.daily[' || i || '].wind_speed') AS DOUBLE) AS wind
      FROM r, range(0, 32) t(i) WHERE i < n),
s AS (SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY fetched_at DESC, response_id DESC) AS place
      FROM d WHERE days_ahead = 0)
SELECT d.days_ahead, CAST(count(*) AS BIGINT) AS comparisons, avg(abs(d.temperature - s.temperature)) AS temperature_error,
       avg(abs(d.pop - s.pop)) AS pop_error, avg(abs(d.wind - s.wind)) AS wind_error
FROM d JOIN s ON d.city = s.city AND d.date = s.date AND s.place = 1
WHERE d.days_ahead > 0 GROUP BY d.days_ahead
"""


# ---------------------------------------------------------------- pages

def hotel_cards_of(pages: DataFrame, with_page_url: bool = False) -> DataFrame:
    src = pages.withColumn("page_url", F.col("url"))
    cards = extract_cards(src, "page_id", "html", "url", "sr-card", CARD_FIELDS, link_field="href",
                          carry=["location", "page_url"])
    extra = ["page_url"] if with_page_url else []
    return cards.select("page_id", "position", "location", "name", "href", "url", "score_text",
                        parse_decimal("score_text").alias("score"), "description", *extra)


def hotel_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hotel cards of each crawled result page: name, absolute link, score and description."""
    return hotel_cards_of(load(spark, tables_dir, "search_pages"))


def hotel_coordinates_of(pages: DataFrame) -> DataFrame:
    """Each detail page's map link and position; the page itself is dropped as soon as it is read."""
    found = first_attribute(pages, "html", "data-atlas-latlng", "latlng")
    lat, lon = split_coordinates(F.col("latlng"))
    others = [c for c in pages.columns if c not in ("page_id", "url", "html")]
    return found.select("page_id", "url", "latlng", lat.alias("lat"), lon.alias("lon"), *others)


def hotel_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latitude and longitude of each hotel detail page, from its map link."""
    return hotel_coordinates_of(load(spark, tables_dir, "hotel_pages").select("page_id", "url", "html"))


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Result pages with equal url and html counted once, keeping the lowest page_id."""
    keyed = pages.withColumn("_h", F.sha2("html", 256))
    keep = keyed.groupBy("url", "_h").agg(F.min("page_id").alias("page_id")).select("page_id")
    return pages.join(keep, "page_id", "left_semi")


def hotel_records_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hotel card once per (location, url), with its detail page's coordinates."""
    pages = distinct_pages(load(spark, tables_dir, "search_pages"))
    path = f"{run_dir(spark, 'hotel_cards')}/cards"
    hotel_cards_of(pages, with_page_url=True).write.parquet(path)  # pages are parsed once; cards are read twice below
    cards = spark.read.parquet(path)
    by_loc_url = Window.partitionBy("location", "url").orderBy("page_url", "position")
    linked = cards.filter(F.col("url").isNotNull()).withColumn("_rn", F.row_number().over(by_loc_url)).filter(
        F.col("_rn") == 1).drop("_rn")
    unlinked = cards.filter(F.col("url").isNull())
    detail = hotel_coordinates_of(load(spark, tables_dir, "hotel_pages").select("page_id", "url", "fetched_at", "html"))
    coords = latest_per_key(detail, ["url"], [F.col("fetched_at"), F.col("page_id")]).select("url", "lat", "lon")
    cols = ["location", "name", "url", "score", "description"]
    located = linked.select(*cols).join(coords, "url", "left")
    # Cards without a link have no detail page: they skip the join.
    bare = unlinked.select(*cols, F.lit(None).cast("double").alias("lat"), F.lit(None).cast("double").alias("lon"))
    return located.select(*cols, "lat", "lon").unionByName(bare)


def hotel_records(spark: SparkSession, tables_dir: str, feed: str | None = None) -> DataFrame:
    """The crawl's record feed, written as JSON Lines and read back.

    It becomes the newest version of the feed at ``feed``; without a path, a new feed is begun.
    """
    path = write_json_feed(hotel_records_of(spark, tables_dir), feed or f"{run_dir(spark, 'hotel_records')}/feed")
    schema = "location string, name string, url string, score double, description string, lat double, lon double"
    return spark.read.schema(schema).json(path)


# ---------------------------------------------------------------- destination table

DESTINATION_COLUMNS = ("city", "hotel_name", "url", "score", "description", "lat", "lon", "temperature_7d",
                       "pop_7d", "weather_7d", "wind_7d", "city_lat", "city_lon")


def destination_rows(spark: SparkSession, tables_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Complete hotel records joined to their city's forecast and position (left joins on the city text)."""
    records = hotel_records_of(spark, tables_dir) if records is None else records
    complete = records.na.drop(how="any", subset=["name", "url", "score", "description", "lat", "lon"])
    replies = load(spark, tables_dir, "api_responses")
    forecasts = city_forecasts(replies).drop("response_id", "fetched_at")
    coords = city_coordinates_of(replies)
    hotels = complete.select(F.col("location").alias("city"), F.col("name").alias("hotel_name"), "url", "score",
                             "description", "lat", "lon")
    return hotels.join(forecasts, "city", "left").join(coords, "city", "left").select(*DESTINATION_COLUMNS)


def destination_table_build(spark: SparkSession, tables_dir: str, table_name: str | None = None,
                            feed: str | None = None) -> DataFrame:
    """Build the destination table and publish it: CSV, a new warehouse table and the record feed.

    Fails, before any work, if a table called ``table_name`` exists; without a name, the table gets a new one.
    The record feed at ``feed`` gets a new version that replaces the one before; without a path, a new feed is begun.
    """
    out = run_dir(spark, "destination_table_build")
    name = table_name or "destinations_" + out.rsplit("/", 1)[-1]
    if spark.catalog.tableExists(name):
        raise ValueError(f"table {name} exists")
    records = hotel_records_of(spark, tables_dir)
    feed = write_json_feed(records, feed or f"{out}/hotel_records")
    feed_schema = "location string, name string, url string, score double, description string, lat double, lon double"
    table = destination_rows(spark, tables_dir, spark.read.schema(feed_schema).json(feed))
    stored = f"{out}/warehouse/destinations"
    write_table(table, name, stored)
    write_csv(spark.table(name), f"{out}/destinations_csv")
    return spark.table(name)


# ---------------------------------------------------------------- rankings

def city_summary(rows: DataFrame) -> DataFrame:
    return rows.groupBy("city").agg(
        F.first(array_mean("temperature_7d"), ignorenulls=True).alias("avg_temperature"),
        F.first(array_mean("pop_7d"), ignorenulls=True).alias("avg_pop"),
        F.first(array_mean("wind_7d"), ignorenulls=True).alias("avg_wind"),
        F.avg("lat").alias("hotel_lat"), F.avg("lon").alias("hotel_lon"), F.count(F.lit(1)).alias("hotels"))


def top_destinations_of(rows: DataFrame, cities: int = 5, warm_first: bool = True, dry_first: bool = True,
                        calm_first: bool = True) -> DataFrame:
    """Pick ``cities`` by temperature, then rank them by rain chance and wind (directions are parameters)."""
    summary = city_summary(rows)
    temp = F.desc_nulls_last("avg_temperature") if warm_first else F.asc_nulls_last("avg_temperature")
    picked = summary.orderBy(temp, F.asc("city")).limit(cities)
    pop = F.asc_nulls_last("avg_pop") if dry_first else F.desc_nulls_last("avg_pop")
    wind = F.asc_nulls_last("avg_wind") if calm_first else F.desc_nulls_last("avg_wind")
    # At most `cities` rows: ranking them needs no partitioning.
    rank = F.row_number().over(Window.orderBy(pop, wind, F.asc("city")))
    return picked.select(rank.alias("rank"), "city", "avg_temperature", "avg_pop", "avg_wind", "hotel_lat",
                         "hotel_lon", "hotels")


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five warmest crawled destinations, ordered driest then calmest first."""
    return top_destinations_of(destination_rows(spark, tables_dir))


def top_hotels_in_top_destinations(spark: SparkSession, tables_dir: str, hotels: int = 20) -> DataFrame:
    """The twenty best-scored hotels overall across the five chosen destinations."""
    rows = destination_rows(spark, tables_dir).cache()
    chosen = top_destinations_of(rows).select("city")
    members = rows.join(chosen, "city", "left_semi")
    order = [F.desc("score"), F.asc("hotel_name"), F.asc("url")]
    best = members.orderBy(*order).limit(hotels)
    # At most `hotels` rows: ranking them needs no partitioning.
    ranked = best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "city", "hotel_name", "url",
                         "score", "lat", "lon")
    out = ranked.collect()
    rows.unpersist()
    return spark.createDataFrame(out, "rank int, city string, hotel_name string, url string, score double, "
                                      "lat double, lon double")


def top_hotels_per_city(spark: SparkSession, tables_dir: str, hotels: int = 5) -> DataFrame:
    """The five best-scored hotels of every crawled city."""
    rows = destination_rows(spark, tables_dir)
    w = Window.partitionBy("city").orderBy(F.desc("score"), F.asc("hotel_name"), F.asc("url"))
    ranked = rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= hotels)
    return ranked.select("city", "rank", "hotel_name", "url", "score")


def hotel_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hotel position and score per city, for the destination map."""
    rows = destination_rows(spark, tables_dir)
    return rows.groupBy("city").agg(F.count(F.lit(1)).alias("hotels"), F.avg("lat").alias("mean_lat"),
                                    F.avg("lon").alias("mean_lon"), F.avg("score").alias("mean_score"))


# ---------------------------------------------------------------- forecast table upkeep

DAYS_PER_BATCH = 90  # a stopped run loses at most the merge of one batch
FORECAST_TABLE_COLUMNS = ("city", "response_id", "fetched_at", "temperature_7d", "pop_7d", "weather_7d", "wind_7d")


def merge_forecasts(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of replies into the per-city table: a usable reply replaces the stored one when later.

    The merge keeps, per city, the latest row by (fetched_at, response_id)
    among the stored row and the batch's usable replies.  It is associative
    and idempotent, so batch size, order and re-runs do not change the result.
    """
    cand = forecast_arrays(usable_forecasts(batch)).select(*FORECAST_TABLE_COLUMNS)
    if state is not None:
        cand = state.select(*FORECAST_TABLE_COLUMNS).unionByName(cand)
    return latest_per_key(cand, ["city"], [F.col("fetched_at"), F.col("response_id")])


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


def refresh_forecast_table(spark: SparkSession, replies: DataFrame, table_dir: str,
                           days_per_batch: int = DAYS_PER_BATCH) -> DataFrame:
    """Merge the replies of every new or changed day into the table at ``table_dir``, batch by batch.

    Replies are grouped by the UTC day of fetched_at; ``days_per_batch`` days
    form one batch.  Each merge writes a new
    state version and then logs its days with a digest of their replies, so a
    stopped run resumes after the last merge.  A day that got further replies
    since, however late, has another digest and is merged again; merging twice
    changes nothing.
    """
    log_path, state_root = f"{table_dir}/log", f"{table_dir}/state"
    day = F.to_date("fetched_at")
    replies_digest = F.sum(F.xxhash64("response_id", "status", "body").cast("decimal(38,0)")).cast("string")
    days = replies.groupBy(day.alias("day")).agg(replies_digest.alias("digest")).orderBy("day").collect()
    version, merged_days, state = 0, set(), None
    if _exists(spark, log_path):
        log = spark.read.parquet(log_path).collect()
        version, merged_days = max(r["version"] for r in log), {(r["day"], r["digest"]) for r in log}
        state = spark.read.parquet(f"{state_root}/v={version}")
    pending = [(r["day"], r["digest"]) for r in days if (r["day"], r["digest"]) not in merged_days]
    for start in range(0, len(pending), days_per_batch):
        chunk = pending[start:start + days_per_batch]
        batch = replies.filter(day.isin([d for d, _ in chunk]))
        merged = merge_forecasts(state, batch)
        version = max([version, *versions(spark, state_root)]) + 1  # passes over what a stopped run left
        merged.write.parquet(f"{state_root}/v={version}")
        spark.createDataFrame([(version, *row) for row in chunk], "version int, day date, digest string").coalesce(
            1).write.mode("append").parquet(log_path)
        state = spark.read.parquet(f"{state_root}/v={version}")
    if state is None:
        empty = forecast_arrays(usable_forecasts(replies.filter(F.lit(False)))).select(*FORECAST_TABLE_COLUMNS)
        return empty
    return state.select(*FORECAST_TABLE_COLUMNS)


def forecast_refresh_upsert(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Keep a per-city table of the latest usable forecast, merging the stored replies by day.

    The table at ``table_dir`` is carried on from earlier runs; without a path, a new one is begun.
    """
    replies = load(spark, tables_dir, "api_responses")
    return refresh_forecast_table(spark, replies, table_dir or f"{run_dir(spark, 'forecast_refresh_upsert')}/table")
