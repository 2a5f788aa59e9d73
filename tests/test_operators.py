import pytest
from quarry.operators.profile import column_info, null_profile, top_values


@pytest.fixture
def people(spark):
    rows = [(1, "ann", None), (2, "bob", 3.5), (3, None, 1.0), (4, "ann", None), (5, "ann", 2.0)]
    return spark.createDataFrame(rows, "id int, name string, score double")


def test_column_and_null_profiles(people):
    info = {r["column"]: r for r in column_info(people).collect()}
    assert info["score"]["type"] == "double" and info["score"]["non_null"] == 3 and info["name"]["position"] == 1
    nulls = {r["column"]: r for r in null_profile(people).collect()}
    assert nulls["score"]["rank"] == 1 and nulls["name"]["rank"] == 2 and nulls["id"]["rank"] == 3
    assert nulls["score"]["null_fraction"] == 0.4


def test_top_values_ties_by_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "v string")
    r = top_values(df, ["v"]).first()
    assert (r["count"], r["unique"], r["top"], r["freq"]) == (4, 2, "a", 2)
