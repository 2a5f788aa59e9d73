"""Chain totals against a plain walk from row to row."""

import random

from quarry.operators.chains import chain_totals
from quarry.plans import rentals as R


def walk(links, start):
    seen, at = [], start
    while at is not None and at not in seen:
        seen.append(at)
        at = links[at][0]
    return len(seen), max(links[i][1] for i in seen)


def test_chains_equal_a_plain_walk(spark):
    random.seed(3)
    links = {i: (i - 1 if i else None, float(random.randrange(900))) for i in range(300)}  # one long chain
    links |= {300: (None, 1.0), 301: (300, 0.5), 302: (300, 7.0)}
    links |= {400: (400, 3.0), 401: (400, 2.0)}  # a row that points at itself
    links |= {500 + i: (500 + (i + 1) % 7, float(i)) for i in range(7)}  # a circle with a long tail and a side branch
    links |= {600 + i: (600 + i - 1 if i else 503, 100.0 - i) for i in range(40)} | {700: (620, 4.0)}
    rows = [(i, n, v) for i, (n, v) in links.items()]
    found = chain_totals(spark.createDataFrame(rows, "id long, next long, value double").repartition(5)).collect()
    assert {r.id: (r.length, r.most) for r in found} == {i: walk(links, i) for i in links} and len(found) == len(links)


def test_chain_of_ten_thousand(spark):
    n = 10_000
    rows = spark.range(n).selectExpr("id", "nullif(id, 0) - 1 as next", "cast(id % 100 as double) as value")
    found = chain_totals(rows).filter(f"id in (0, 1, {n - 1})").orderBy("id").collect()
    assert [(r.length, r.most) for r in found] == [(1, 0.0), (2, 1.0), (n, 99.0)]


def test_chains_of_late_rentals(spark):
    late, nan = 30.0, float("nan")
    rows = [  # made-up rentals: id, car, type, state, delay, previous, gap
        (1, 1, "mobile", "ended", late, None, None), (2, 1, "mobile", "ended", 50.0, 1, 0.0), (3, 1, "mobile", "canceled", None, 2, 0.0),
        (4, 1, "mobile", "canceled", None, 2, 0.0), (5, 1, "mobile", "ended", 0.0, 2, 0.0), (6, 1, "mobile", "canceled", None, 5, 0.0),
        (7, 2, "mobile", "ended", late, 2, 0.0), (8, 2, "mobile", "canceled", None, 7, 0.0), (9, 3, "mobile", "canceled", None, 7, 0.0),
        (10, 4, "mobile", "ended", nan, None, None), (11, 4, "mobile", "canceled", None, 10, 0.0), (12, 4, "mobile", "canceled", None, 99, 0.0),
        (20, 5, "mobile", "ended", 1.0, 21, 0.0), (21, 5, "mobile", "canceled", 9.0, 20, 0.0)]
    table = spark.createDataFrame(rows, R.RENTALS_SCHEMA).withColumn(R.DELAY, R.nan_to_null(R.DELAY))
    found = {r.car_id: tuple(r)[1:] for r in R.car_delay_chains_of(table).collect()}
    assert found == {1: (2, 2, 2.0, 50.0), 2: (1, 1, 1.0, late), 5: (1, 2, 2.0, 9.0)}
    assert R.car_delay_chains_of(table.limit(0)).count() == 0
