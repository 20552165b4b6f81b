"""The latitude-band circle join finds exactly the circles a brute-force distance test finds."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st

from mediaflow.operators import microblog

R = 6371.0088


def distance(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(a, 1.0)))


points = st.lists(
    st.tuples(st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=40
)
circles = st.lists(
    st.tuples(st.floats(-90, 90), st.floats(-180, 180), st.floats(1, 6000)), min_size=1, max_size=6
)


@settings(max_examples=20, deadline=None)
@given(pts=points, circs=circles)
def test_band_join_equals_brute_force(spark, pts, circs):
    pdf = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "seq long, lat double, lon double")
    cdf = spark.createDataFrame([(f"c{j}", a, b, r) for j, (a, b, r) in enumerate(circs)],
                                "region string, lat double, lon double, radius_km double")
    got = {(r["seq"], r["region"]) for r in microblog.within_regions(pdf, cdf).collect()}
    want = set()
    for i, (a, b) in enumerate(pts):
        for j, (ca, cb, r) in enumerate(circs):
            d = distance(a, b, ca, cb)
            if abs(d - r) > 1e-6 and d <= r:
                want.add((i, f"c{j}"))
    borderline = {(i, f"c{j}") for i, (a, b) in enumerate(pts) for j, (ca, cb, r) in enumerate(circs)
                  if abs(distance(a, b, ca, cb) - r) <= 1e-6}
    assert got - borderline == want
