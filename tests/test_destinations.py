import re
from urllib.parse import urljoin

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.plans import destinations as D
from quarry.sources.tables import newest_version, versions
from tests.conftest import assert_matches_sql


def test_urls_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(D.geocode_request_urls(spark, d), D.GEOCODE_REQUEST_URLS_SQL, d)
        assert_matches_sql(D.result_page_urls(spark, d), D.RESULT_PAGE_URLS_SQL, d)


def test_cards_match_regex_reading(spark, sf001):
    pages = pd.read_parquet(f"{sf001}/search_pages.parquet")
    expected = {}
    for pid, url, html in zip(pages["page_id"], pages["url"], pages["html"], strict=True):
        for pos, card in enumerate(re.split(r'<div class="sr-card"[^>]*>', html)[1:]):
            name = re.search(r'class="sr-title"[^>]*>([^<]*)<', card)
            href = re.search(r'<a class="sr-link" href="([^"]*)"', card)
            expected[(int(pid), pos)] = (name.group(1).strip() if name else None,
                                         urljoin(url, href.group(1).replace("&amp;", "&")) if href else None)
    got = {(r["page_id"], r["position"]): (r["name"], r["url"]) for r in D.hotel_cards(spark, sf001).collect()}
    assert set(got) == set(expected)
    for k, (name, url) in expected.items():
        assert got[k][1] == url
        if name is not None and "&" not in name:
            assert got[k][0] == name


def test_coordinates_edge_cases(spark):
    # Made-up detail pages for the test.
    rows = [
        (1, "u1", '<a class="map-link" data-atlas-latlng="47.5, 0.25">x</a>'),
        (2, "u2", '<div><a data-atlas-latlng="47.5">one part</a>'),
        (3, "u3", "<p>no anchor</p>"),
        (4, "u4", '<a data-atlas-latlng="abc,1.0"></a><a data-atlas-latlng="1,2"></a>'),
        (5, "u5", '<script>var s = "<a data-atlas-latlng=\\"9,9\\">";</script><a data-atlas-latlng="3,4">'),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    out = {r["page_id"]: r for r in D.hotel_coordinates_of(pages).collect()}
    assert (out[1]["lat"], out[1]["lon"]) == (47.5, 0.25)
    assert out[2]["lat"] is None and out[2]["lon"] is None and out[2]["latlng"] == "47.5"
    assert out[3]["latlng"] is None and out[3]["lat"] is None
    assert out[4]["latlng"] == "abc,1.0" and out[4]["lat"] is None
    assert (out[5]["lat"], out[5]["lon"]) == (3.0, 4.0)


def test_forecast_upsert_independent_of_batches(spark, sf001, tmp_path):
    replies = D.load(spark, sf001, "api_responses")
    one = sorted(D.refresh_forecast_table(spark, replies, str(tmp_path / "a"), days_per_batch=10_000).collect())
    daily = sorted(D.refresh_forecast_table(spark, replies, str(tmp_path / "b"), days_per_batch=1).collect())
    again = sorted(D.refresh_forecast_table(spark, replies, str(tmp_path / "b"), days_per_batch=1).collect())
    direct = sorted(D.city_forecasts(replies).select(*D.FORECAST_TABLE_COLUMNS).collect())
    assert one == daily == again == direct


def test_destination_rankings(spark, sf001):
    rows = D.destination_rows(spark, sf001).collect()
    assert all(r["score"] is not None and r["lat"] is not None for r in rows)
    top = D.top_destinations(spark, sf001).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1)) and len(top) <= 5
    hotels = D.top_hotels_in_top_destinations(spark, sf001).collect()
    chosen = {r["city"] for r in top}
    assert len(hotels) <= 20 and all(h["city"] in chosen for h in hotels)
    scores = [h["score"] for h in hotels]
    assert scores == sorted(scores, reverse=True)
    per_city = D.top_hotels_per_city(spark, sf001).collect()
    assert max(r["rank"] for r in per_city) <= 5


def test_replies_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(D.city_coordinates(spark, d), D.CITY_COORDINATES_SQL, d)
        assert_matches_sql(D.city_daily_forecast(spark, d), D.CITY_DAILY_FORECAST_SQL, d)


def _regex_cards(pages: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for pid, loc, url, html in zip(pages["page_id"], pages["location"], pages["url"], pages["html"], strict=True):
        for pos, card in enumerate(re.split(r'<div class="sr-card"[^>]*>', html)[1:]):
            name = re.search(r'class="sr-title"[^>]*>([^<]*)<', card)
            href = re.search(r'<a class="sr-link" href="([^"]*)"', card)
            score = re.search(r'class="sr-score"[^>]*>([^<]*)<', card)
            desc = re.search(r'class="sr-desc"[^>]*>([^<]*)<', card)
            s = score.group(1).strip().replace(",", ".") if score else None
            try:
                s = float(s) if s is not None else None
            except ValueError:
                s = None
            rows.append({"page_id": int(pid), "page_url": url, "position": pos, "location": loc,
                         "name": name.group(1).strip() if name else None,
                         "url": urljoin(url, href.group(1).replace("&amp;", "&")) if href else None, "score": s,
                         "description": desc.group(1).strip() if desc else None})
    return pd.DataFrame(rows)


def test_hotel_records_match_pandas(spark, sf001):
    pages = pd.read_parquet(f"{sf001}/search_pages.parquet")
    pages = pages.sort_values("page_id").drop_duplicates(["url", "html"], keep="first")
    cards = _regex_cards(pages)
    linked = cards[cards["url"].notna()].sort_values(["page_url", "position"]).drop_duplicates(
        ["location", "url"], keep="first")
    kept = pd.concat([linked, cards[cards["url"].isna()]])
    detail = pd.read_parquet(f"{sf001}/hotel_pages.parquet").sort_values(["fetched_at", "page_id"])
    latest = detail.drop_duplicates("url", keep="last")
    coords = {}
    for url, html in zip(latest["url"], latest["html"], strict=True):
        m = re.search(r'data-atlas-latlng="([^"]*)"', html)
        parts = m.group(1).split(",") if m else []
        try:
            coords[url] = (float(parts[0]), float(parts[1])) if len(parts) >= 2 else (None, None)
        except ValueError:
            coords[url] = (None, None)
    def none_if_nan(v):
        return None if isinstance(v, float) and v != v else v

    expected = sorted(repr((r.location, r.url, none_if_nan(r.score), coords.get(r.url, (None, None))[0],
                            coords.get(r.url, (None, None))[1])) for r in kept.itertuples())
    got = sorted(repr((r["location"], r["url"], r["score"], r["lat"], r["lon"]))
                 for r in D.hotel_records(spark, sf001).collect())
    assert got == expected


def test_rankings_follow_their_rules(spark, sf001):
    rows = D.destination_rows(spark, sf001).toPandas()
    summary = rows.groupby("city").agg(t=("temperature_7d", lambda s: np.mean(s.iloc[0]) if s.iloc[0] is not None else np.nan),
                                       p=("pop_7d", lambda s: np.mean(s.iloc[0]) if s.iloc[0] is not None else np.nan),
                                       w=("wind_7d", lambda s: np.mean(s.iloc[0]) if s.iloc[0] is not None else np.nan))
    summary = summary.reset_index()
    picked = summary.sort_values(["t", "city"], ascending=[False, True], na_position="last").head(5)
    ranked = picked.sort_values(["p", "w", "city"], na_position="last")["city"].tolist()
    got = [r["city"] for r in sorted(D.top_destinations(spark, sf001).collect(), key=lambda r: r["rank"])]
    assert got == ranked
    best = rows[rows["city"].isin(ranked)].sort_values(["score", "hotel_name", "url"],
                                                       ascending=[False, True, True]).head(20)
    got_h = [r["url"] for r in sorted(D.top_hotels_in_top_destinations(spark, sf001).collect(), key=lambda r: r["rank"])]
    assert got_h == best["url"].tolist()


def test_forecast_upsert_resumes_after_a_stop(spark, sf001, tmp_path):

    replies = D.load(spark, sf001, "api_responses")
    days = sorted(r[0] for r in replies.select(F.to_date("fetched_at")).distinct().collect())
    cut = days[len(days) // 2]
    table = str(tmp_path / "t")
    D.refresh_forecast_table(spark, replies.filter(F.to_date("fetched_at") <= cut), table, days_per_batch=1)
    resumed = sorted(D.refresh_forecast_table(spark, replies, table, days_per_batch=1).collect())
    direct = sorted(D.city_forecasts(replies).select(*D.FORECAST_TABLE_COLUMNS).collect())
    assert resumed == direct
    versions = spark.read.parquet(f"{table}/log").count()
    assert versions == len(days)


def test_late_replies_reach_the_forecast_table(spark, sf001, tmp_path):
    replies = D.load(spark, sf001, "api_responses")
    late = F.pmod(F.col("response_id"), F.lit(3)) == 0
    table = str(tmp_path / "late")
    D.refresh_forecast_table(spark, replies.filter(~late), table)
    merged = sorted(D.refresh_forecast_table(spark, replies, table).collect())
    assert merged == sorted(D.refresh_forecast_table(spark, replies, str(tmp_path / "whole")).collect())


def test_nested_and_unclosed_cards_each_give_a_row(spark):
    # Pages made up for the test.
    pages = ["<div class='sr-card'><b class='sr-title'>A</b><div class='sr-card'><b class='sr-title'>B</b></div>"
             "<i class='sr-score'>7</i></div>",
             "<![x[ ]]><div class='sr-card'><b class='sr-title'>C</b><div class='sr-card'><b class='sr-title'>D</b>"]
    df = spark.createDataFrame([(i, "x", "http://h.example/", p) for i, p in enumerate(pages)],
                               "page_id long, location string, url string, html string")
    got = [(r["page_id"], r["position"], r["name"], r["score"]) for r in D.hotel_cards_of(df).orderBy("page_id", "position").collect()]
    assert got == [(0, 0, "A", 7.0), (0, 1, "B", None), (1, 0, "C", None), (1, 1, "D", None)]


def test_forecast_reliability_matches_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(D.forecast_reliability(spark, d), D.FORECAST_RELIABILITY_SQL, d)


def test_named_outputs_are_renewed_refused_or_carried_on(spark, sf0001, tmp_path):
    feed = str(tmp_path / "feed")
    first = D.hotel_records(spark, sf0001, feed).count()
    assert first and D.hotel_records(spark, sf0001, feed).count() == first
    assert spark.read.json(newest_version(spark, feed)).count() == first and versions(spark, feed) == [0, 1]
    table = D.destination_table_build(spark, sf0001, "destinations_named_in_test")
    assert table.columns == list(D.DESTINATION_COLUMNS)
    with pytest.raises(ValueError, match="exists"):
        D.destination_table_build(spark, sf0001, "destinations_named_in_test")
    spark.sql("DROP TABLE destinations_named_in_test")
    merged = [sorted(map(repr, D.forecast_refresh_upsert(spark, sf0001, str(tmp_path / "forecasts")).collect())) for _ in range(2)]
    assert merged[0] == merged[1]
    log = spark.read.parquet(str(tmp_path / "forecasts" / "log"))
    assert log.select("version").distinct().count() == -(-log.count() // D.DAYS_PER_BATCH)


def test_second_build_replaces_the_feed(spark, sf0001, odd, tmp_path):
    feed = str(tmp_path / "feed")
    for tables in (sf0001, odd):
        D.destination_table_build(spark, tables, feed=feed)
        assert spark.read.json(newest_version(spark, feed)).count() == D.hotel_records_of(spark, tables).count()


def test_first_forecast_run_resumes_after_a_stop(spark, sf001, tmp_path, monkeypatch):
    replies, table, merge, merged = D.load(spark, sf001, "api_responses"), str(tmp_path / "t"), D.merge_forecasts, []

    def stopping(state, batch):
        merged.append(batch.select(F.to_date("fetched_at")).distinct().count())
        if len(merged) == 3:
            raise RuntimeError("stopped")
        return merge(state, batch)

    monkeypatch.setattr(D, "merge_forecasts", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        D.refresh_forecast_table(spark, replies, table, days_per_batch=7)
    found = sorted(D.refresh_forecast_table(spark, replies, table, days_per_batch=7).collect())
    days = replies.select(F.to_date("fetched_at")).distinct().count()
    assert sum(merged) == days + merged[2]  # only the batch that was stopped is merged again
    assert found == sorted(D.city_forecasts(replies).select(*D.FORECAST_TABLE_COLUMNS).collect())
