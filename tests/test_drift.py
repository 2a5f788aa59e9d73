"""Feature drift against a plain NumPy version."""

import numpy as np
import pandas as pd
import pytest

from quarry.operators.stats import cumulative_distance
from quarry.plans import pricing as P


def plain_drift(requests, listings):
    rows = {}
    for f in P.FIELDS:
        a, b = requests[f], listings[f]
        sized = len(a) > 0 and len(b) > 0
        if f in P.INT_FIELDS:
            a, b = a.to_numpy(float), b.dropna().to_numpy(float)
            out = int(((a < b.min()) | (a > b.max())).sum()) if len(b) else len(a)
            at = np.unique(np.concatenate([a, b]))
            gaps = [abs((a <= v).mean() - (b <= v).mean()) for v in at] if sized else [None]
            ends = tuple(int(x) if n else None for v, n in ((b, len(b)), (a, len(a))) for x in ((v.min(), v.max()) if n else (0, 0)))
            rows[f] = (len(a), out, None, *ends, max(gaps))
        else:
            a, b = (x.map(lambda v: "none" if v is None else str(v)) for x in (a, b))
            seen = set(b)
            out = [x for x in a if x not in seen]
            shares = pd.concat([a.value_counts(normalize=True), b.value_counts(normalize=True)], axis=1).fillna(0).to_numpy()
            gap = np.abs(shares[:, 0] - shares[:, 1]).sum() / 2 if sized else None
            rows[f] = (len(a), len(out), len(set(out)), None, None, None, None, gap)
    return rows


@pytest.mark.parametrize("sides", ["both", "no requests", "no listings"])
def test_drift_equals_plain_version(spark, sf0001, odd, sides):
    for folder in (sf0001, odd):
        conformed = P.conform_requests(P.distinct_requests(P.load_requests(spark, folder))).filter("valid")
        listings = P.load_listings(spark, folder)
        conformed = conformed.limit(0) if sides == "no requests" else conformed
        listings = listings.limit(0) if sides == "no listings" else listings
        want = plain_drift(pd.DataFrame(conformed.select(*P.FIELDS).collect(), columns=P.FIELDS),
                           pd.DataFrame(listings.select(*P.FIELDS).collect(), columns=P.FIELDS))
        found = {r.feature: r for r in P.feature_drift(conformed, listings).collect()}
        assert set(found) == set(P.FIELDS)
        for f, (n, outside, unseen, *ends, distance) in want.items():
            r = found[f]
            assert (r.requests, r.outside, r.unseen_levels, r.listing_min, r.listing_max, r.request_min, r.request_max) == (
                n, outside, unseen, *ends)
            assert r.distance == (None if distance is None else pytest.approx(distance))
            assert r.outside_share == (None if sides != "both" else pytest.approx(100 * outside / n))


def test_cumulative_distance_with_ties(spark):
    random = np.random.default_rng(2)
    a, b = random.integers(0, 50, 4000) // 3, random.normal(25, 9, 1500).round() // 3
    rows = [("x", float(v), True) for v in a] + [("x", float(v), False) for v in b] + [("x", None, True), ("y", 1.0, True)]
    df = spark.createDataFrame(rows, "k string, v double, s boolean").repartition(7)
    found = {r.k: r.distance for r in cumulative_distance(df, ["k"], "v", "s").collect()}
    assert found["x"] == pytest.approx(max(abs((a <= v).mean() - (b <= v).mean()) for v in range(-20, 40))) and found["y"] is None
