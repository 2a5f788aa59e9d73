import pytest
from pyspark.sql import functions as F

from quarry.plans import encounters as E
from tests.conftest import assert_matches_sql

SQL_CHECKED = [
    (E.match_share, E.MATCH_SHARE_SQL),
    (E.match_rate_by_age, E.MATCH_RATE_BY_AGE_SQL),
    (E.match_rate_by_age_gap, E.MATCH_RATE_BY_AGE_GAP_SQL),
    (E.age_histogram_by_gender, E.AGE_HISTOGRAM_BY_GENDER_SQL),
    (E.interest_correlation_matrix, E.INTEREST_CORRELATION_MATRIX_SQL),
    (E.criteria_correlation_matrix, E.CRITERIA_CORRELATION_MATRIX_SQL),
    (E.decision_correlates, E.DECISION_CORRELATES_SQL),
    (E.encounter_null_profile, E.ENCOUNTER_NULL_PROFILE_SQL),
    (E.encounter_describe, E.ENCOUNTER_DESCRIBE_SQL),
    (E.wave_match_summary, E.WAVE_MATCH_SUMMARY_SQL),
]


@pytest.mark.parametrize("fn,sql", SQL_CHECKED, ids=[f.__name__ for f, _ in SQL_CHECKED])
def test_encounter_queries_match_sql(spark, sf001, fn, sql):
    assert_matches_sql(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", SQL_CHECKED[4:], ids=[f.__name__ for f, _ in SQL_CHECKED[4:]])
def test_encounter_profiles_on_odd_rows(spark, odd, fn, sql):
    assert_matches_sql(fn(spark, odd), sql, odd)


def test_outcome_drivers_sections(spark, sf0001):
    rows = E.encounter_outcome_drivers(spark, sf0001).collect()
    sections = {r["section"] for r in rows}
    assert sections == {"match_share", "match_rate_by_age", "match_rate_by_age_gap", "interest_correlation",
                        "decision_correlates"}
    shares = [r["value"] for r in rows if r["section"] == "match_share"]
    assert abs(sum(shares) - 100.0) < 1e-9


def test_shared_interests_match_sql(spark, sf001, odd):
    for d in (sf001, odd):
        assert_matches_sql(E.match_rate_by_shared_interests(spark, d), E.MATCH_RATE_BY_SHARED_INTERESTS_SQL, d)


def test_equal_scores_have_no_likeness(spark):
    rows = [([x] * n, [1.0 + i for i in range(n)]) for x in (3.3, 0.7, 0.1) for n in (3, 7, 17)]
    both = spark.createDataFrame(rows + [(b, a) for a, b in rows] + [([1.0, 2.0, None], [2.0, 4.0, 9.0])], "a array<double>, b array<double>")
    found = [r[0] for r in both.select(E.likeness(F.col("a"), F.col("b"))).collect()]
    assert found[:-1] == [None] * 18 and round(found[-1], 9) == 1
