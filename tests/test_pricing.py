import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.ml.registry import load_model
from quarry.plans import pricing as P
from quarry.sources.tables import newest_version
from quarry.streaming import requests as S
from tests.conftest import assert_matches_sql


def _conform(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_id bigint, body string")
    return {r["request_id"]: r for r in P.conform_requests(df).collect()}


def test_conform_rules(spark):
    # Made-up request bodies for the test, including broken ones.
    bodies = [
        "{}",
        json.dumps({"mileage": " 95000 ", "engine_power": 120.0, "has_gps": "Yes", "winter_tires": 0}),
        json.dumps({"mileage": "95k"}),
        json.dumps({"fuel": None}),
        '{"model_key": "Citro\\u00ebn", "fuel": 12, "extra": true}',
        '{"model_key": "Rivo", "mileage": 12',
        json.dumps([1, 2]),
        json.dumps({"engine_power": 12.5}),
        json.dumps({"has_gps": "maybe", "mileage": None}),
    ]
    out = _conform(spark, bodies)
    assert out[0]["valid"] and out[0]["model_key"] == "Citroën" and out[0]["mileage"] == 90401
    assert out[0]["has_air_conditioning"] is False and out[0]["winter_tires"] is True
    assert out[1]["valid"] and out[1]["mileage"] == 95000 and out[1]["engine_power"] == 120
    assert out[1]["has_gps"] is True and out[1]["winter_tires"] is False
    assert not out[2]["valid"] and (out[2]["reason"], out[2]["field"]) == ("bad_type", "mileage")
    assert not out[3]["valid"] and (out[3]["reason"], out[3]["field"]) == ("null_field", "fuel")
    assert out[4]["valid"] and out[4]["fuel"] == "12" and out[4]["model_key"] == "Citroën"
    assert not out[5]["valid"] and out[5]["reason"] == "not_json" and out[5]["field"] is None
    assert not out[6]["valid"] and out[6]["reason"] == "not_json"
    assert not out[7]["valid"] and out[7]["field"] == "engine_power"
    assert (out[8]["reason"], out[8]["field"]) == ("null_field", "mileage")
    assert out[8]["model_key"] is None


def test_listing_profiles_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(P.listing_scaler_stats(spark, d), P.LISTING_SCALER_STATS_SQL, d)
        assert_matches_sql(P.listing_category_profile(spark, d), P.LISTING_CATEGORY_PROFILE_SQL, d)


def test_layout_order_and_names(spark, sf001):
    rows = P.listing_feature_layout(spark, sf001).collect()
    names = [r["name"] for r in rows]
    assert names[-2:] == ["num__mileage", "num__engine_power"]
    assert [r["position"] for r in rows] == list(range(len(rows)))
    assert "cat__has_gps_True" in names and "cat__has_gps_False" not in names


def test_training_save_reload_and_scoring(spark, sf001):
    scores = {r["split"]: r for r in P.price_model_training(spark, sf001).collect()}
    listings = P.load_listings(spark, sf001).count()
    assert scores["train"]["rows"] + scores["test"]["rows"] == listings
    assert scores["test"]["r2"] >= 0.4 and scores["train"]["r2"] - scores["test"]["r2"] < 0.2
    model, schema_in, schema_out = load_model(spark, P.model_path(spark, sf001))
    assert schema_in == P.FEATURE_SCHEMA and schema_out == P.OUTPUT_SCHEMA
    scored = P.price_request_scoring(spark, sf001)
    rows = scored.collect()
    assert len(rows) == len({r["request_id"] for r in rows})
    assert all((r["prediction"] is not None) == r["valid"] for r in rows)
    again = model.transform(P.conform_requests(P.distinct_requests(P.load_requests(spark, sf001)))
                            .filter(F.col("valid"))).select("request_id", "prediction").collect()
    first = {r["request_id"]: r["prediction"] for r in rows}
    assert all(abs(first[r["request_id"]] - r["prediction"]) < 1e-9 for r in again)


def test_scoring_without_saved_model_fails(spark, sf001, tmp_path):
    with pytest.raises(FileNotFoundError):
        P.score_requests(spark, P.load_requests(spark, sf001), str(tmp_path / "none"))


def test_stream_restart_neither_loses_nor_repeats(spark, sf001, tmp_path):
    P.price_model_training(spark, sf001)
    path = P.model_path(spark, sf001)
    src = str(tmp_path / "src")
    requests = P.load_requests(spark, sf001)
    days = requests.withColumn("d", F.date_format("received_at", "yyyy-MM"))
    for i, m in enumerate(sorted(r[0] for r in days.select("d").distinct().collect())[:6]):
        days.filter(F.col("d") == m).drop("d").coalesce(1).write.parquet(f"{src}/part{i:02d}")
    files = f"{src}/*"
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    first_folders = sorted(str(p) for p in (tmp_path / "src").iterdir())[:3]
    staged = str(tmp_path / "staged")
    for f in first_folders:
        spark.read.parquet(f).write.mode("append").parquet(staged)
    S.run_request_stream(spark, staged, sink, ck, S.pricing_transform(spark, path), max_files=1)
    for f in sorted(str(p) for p in (tmp_path / "src").iterdir())[3:]:
        spark.read.parquet(f).write.mode("append").parquet(staged)
    S.run_request_stream(spark, staged, sink, ck, S.pricing_transform(spark, path), max_files=1)
    S.run_request_stream(spark, staged, sink, ck, S.pricing_transform(spark, path), max_files=1)
    out = S.read_sink(spark, sink).collect()
    expected_ids = {r[0] for r in spark.read.parquet(files).select("request_id").distinct().collect()}
    assert sorted(r["request_id"] for r in out) == sorted(expected_ids)
    batch = {r["request_id"]: r for r in P.score_requests(spark, P.distinct_requests(
        spark.read.parquet(files)), path).collect()}
    for r in out:
        assert r["valid"] == batch[r["request_id"]]["valid"]
        if r["valid"]:
            assert abs(r["prediction"] - batch[r["request_id"]]["prediction"]) < 1e-9


def test_hourly_volume_matches_sql(spark, sf001):
    assert_matches_sql(S.request_volume_by_hour(spark, sf001), S.REQUEST_VOLUME_BY_HOUR_SQL, sf001)


def test_layout_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(P.listing_feature_layout(spark, d), P.LISTING_FEATURE_LAYOUT_SQL, d)


def test_hourly_volume_restart_counts_once(spark, sf001, tmp_path):
    requests = P.load_requests(spark, sf001)
    months = sorted(r[0] for r in requests.select(F.date_format("received_at", "yyyy-MM").alias("m"))
                    .distinct().collect())[:4]
    staged, table, ck = str(tmp_path / "in"), str(tmp_path / "hourly"), str(tmp_path / "ck")
    for i, m in enumerate(months):
        part = requests.filter(F.date_format("received_at", "yyyy-MM") == m)
        part.coalesce(1).write.mode("append").parquet(staged)
        if i in (1, 3):
            S.run_hourly_volume(spark, staged, table, ck, max_files=1)
    S.run_hourly_volume(spark, staged, table, ck, max_files=1)
    got = {r["hour_start"]: (r["requests"], r["late_requests"]) for r in spark.read.parquet(newest_version(spark, table)).collect()}
    pdf = spark.read.parquet(staged).dropDuplicates(["request_id"]).toPandas()
    pdf["hour"] = pdf["sent_at"].dt.floor("h")
    late = (pdf["received_at"] - pdf["sent_at"]).dt.total_seconds() > 3600
    expected = {}
    for hour, is_late in zip(pdf["hour"], late, strict=True):
        n, k = expected.get(hour, (0, 0))
        expected[hour] = (n + 1, k + int(is_late))
    assert sorted(got.values()) == sorted(expected.values()) and len(got) == len(expected)


def test_conform_reads_the_whole_body(spark):
    # Made-up request bodies: text after the object, a repeated key, a padded word.
    out = _conform(spark, ["{} more", '{}, "x": 1', '{"fuel": "a", "fuel": "b"}', '{"has_gps": " yes "}', "{} "])
    assert [out[i]["valid"] for i in range(5)] == [False, False, True, False, True]
    assert out[0]["reason"] == "not_json" and out[2]["fuel"] == "b" and out[3]["reason"] == "bad_type"


def test_hourly_volume_of_a_folder_of_part_files(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/price_requests.parquet").repartition(3).write.parquet(str(tmp_path / "price_requests.parquet"))
    parts = sorted(S.request_volume_by_hour(spark, str(tmp_path)).select("hour_start", "requests").collect())
    assert parts == sorted(S.request_volume_by_hour(spark, sf0001).select("hour_start", "requests").collect())


def test_expected_prices_average_to_the_real_ones(spark, sf001):
    out = P.listing_price_gaps(spark, sf001).toPandas()
    listings = pd.read_parquet(f"{sf001}/car_listings.parquet")
    assert sorted(out["listing_id"]) == sorted(listings["listing_id"])
    assert np.isclose(out["expected_price"].mean(), listings["rental_price_per_day"].mean())
    assert np.corrcoef(out["expected_price"], out["rental_price_per_day"])[0, 1] > 0.7


def test_named_streams_go_on_from_their_last_run(spark, sf0001, tmp_path):
    requests = spark.read.parquet(f"{sf0001}/price_requests.parquet").select("request_id").distinct().count()
    for _ in range(2):
        assert S.price_request_stream(spark, sf0001, str(tmp_path / "prices")).count() == requests
        hours = S.request_volume_by_hour(spark, sf0001, str(tmp_path / "hours"))
        assert hours.agg(F.sum("requests")).first()[0] == requests
