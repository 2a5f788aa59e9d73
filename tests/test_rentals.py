import re

import pytest
from pyspark.sql import functions as F

from quarry.plans import rentals as R
from tests.conftest import assert_matches_sql

SQL_CHECKED = [
    (R.turnaround_threshold, R.TURNAROUND_THRESHOLD_SQL),
    (R.late_return_impact, R.LATE_RETURN_IMPACT_SQL),
    (R.rental_delay_overview, R.RENTAL_DELAY_OVERVIEW_SQL),
    (R.chained_cancellation_mix, R.CHAINED_CANCELLATION_MIX_SQL),
    (R.cancellation_gap_shares, R.CANCELLATION_GAP_SHARES_SQL),
    (R.rental_late_shares, R.RENTAL_LATE_SHARES_SQL),
    (R.rental_state_shares, R.RENTAL_STATE_SHARES_SQL),
    (R.delay_histogram, R.DELAY_HISTOGRAM_SQL),
    (R.threshold_impact_scan, R.THRESHOLD_IMPACT_SCAN_SQL),
    (R.car_delay_profile, R.CAR_DELAY_PROFILE_SQL),
    (R.rental_export_checks, R.RENTAL_EXPORT_CHECKS_SQL),
    (R.rental_chain_pairs, R.RENTAL_CHAIN_PAIRS_SQL),
    (R.delay_quartiles_exact, R.DELAY_QUARTILES_EXACT_SQL),
    (R.car_delay_chains, R.CAR_DELAY_CHAINS_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CHECKED, ids=[f.__name__ for f, _ in SQL_CHECKED])
def test_rental_queries_match_sql(spark, sf001, fn, sql):
    assert_matches_sql(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", SQL_CHECKED, ids=[f.__name__ for f, _ in SQL_CHECKED])
def test_rental_queries_match_sql_on_odd_rows(spark, odd, fn, sql):
    assert_matches_sql(fn(spark, odd), sql, odd)


def _rentals(spark, rows):
    return spark.createDataFrame(rows, R.RENTALS_SCHEMA).withColumn(R.DELAY, R.nan_to_null(R.DELAY))


def test_threshold_null_gap_and_nan_delay(spark):
    nan = float("nan")
    rows = [
        (1, 10, "mobile", "ended", 100.0, None, None),
        (2, 10, "mobile", "canceled", None, 1, 60.0),
        (3, 10, "connect", "ended", 10.0, 1, None),      # null gap counts as affected
        (4, 11, "mobile", "ended", nan, None, None),     # NaN predecessor delay is not late
        (5, 11, "connect", "canceled", None, 4, 30.0),
        (6, 11, "mobile", "ended", 5.0, 4, 120.0),       # gap above threshold is absorbed
        (7, 12, "mobile", "ended", 1.0, 999, 30.0),      # dangling predecessor gives no pair
    ]
    out = {r["checkin_type"]: r for r in R.turnaround_threshold_of(_rentals(spark, rows)).collect()}
    assert out["connect"]["threshold"] == 100.0
    assert out["connect"]["chained_rentals"] == 1 and out["connect"]["affected_rentals"] == 1
    assert out["mobile"]["chained_rentals"] == 1 and out["mobile"]["affected_rentals"] == 0


def test_threshold_without_late_predecessor_is_null(spark):
    rows = [(1, 10, "mobile", "ended", -5.0, None, None), (2, 10, "mobile", "ended", 1.0, 1, 30.0)]
    out = R.turnaround_threshold_of(_rentals(spark, rows)).collect()
    assert out[0]["threshold"] is None and out[0]["affected_rentals"] == 1


def test_overview_deals_rentals_to_tasks_by_number(spark, monkeypatch, capsys):
    rows = [(i % 900 if i % 7 else None, i % 40 if i % 3 else 7, ("mobile", "connect", "other", None)[i % 4], "ended", float(i % 5), None, None)
            for i in range(2000)]
    monkeypatch.setattr(R, "ROWS_PER_PART", 150)
    overview = R.delay_overview(_rentals(spark, rows))
    overview.explain()
    plan = capsys.readouterr().out
    for r in overview.collect():
        inside = [x for x in rows if r["scope"] in ("all", x[2])]
        assert r["cars"] == len({x[1] for x in inside})
        assert r["rentals"] == len({x[0] for x in inside} - {None})
        assert r["mean_delay"] == pytest.approx(sum(x[4] for x in inside) / len(inside))
    assert len(re.findall(r"hashpartitioning\(.*, 14\), REPARTITION_BY_NUM", plan)) == 2
    assert "Expand" not in plan  # no task groups copies of its rows for several counts


def test_approx_counts_within_error(spark, sf001):
    exact = {r["scope"]: r for r in R.rental_delay_overview(spark, sf001).collect()}
    for r in R.approx_rental_counts(spark, sf001).collect():
        if r["scope"] in exact:
            assert abs(r["cars_estimate"] - exact[r["scope"]]["cars"]) <= 0.1 * exact[r["scope"]]["cars"]
            assert abs(r["rentals_estimate"] - exact[r["scope"]]["rentals"]) <= 0.1 * exact[r["scope"]]["rentals"]


def test_approx_quantiles_rank_error(spark, sf001):
    df = R.load_rentals(spark, sf001).filter(F.col(R.DELAY).isNotNull())
    values = {}
    for r in df.select("checkin_type", R.DELAY).collect():
        values.setdefault(r[0], []).append(r[1])
    for r in R.approx_delay_quantiles(spark, sf001).collect():
        xs = sorted(values[r["checkin_type"]])
        n = len(xs)
        lo = sum(1 for x in xs if x < r["delay"])
        hi = sum(1 for x in xs if x <= r["delay"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_checkin_type_shares(spark, sf001):
    assert_matches_sql(R.checkin_type_shares(spark, sf001), R.CHECKIN_TYPE_SHARES_SQL, sf001)
