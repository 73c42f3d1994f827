"""The weekly fairness metrics of each model version against a plain calculation; all rows are made up."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from math import log

import pytest

from cartlens.operators import fairness_metrics as metrics
from cartlens.schemas import MODEL_VERSIONS, RECOMMENDATIONS
from tests.builders import SESSION, T0, at, overlay

WEEK = 7 * 86400
SERVED = "user_id long, product_id long, event_time timestamp, event_type_code string, model_version_id long, price_at_event decimal(12,2)"


@pytest.fixture(scope="module")
def served_rows():
    """Two versions over two weeks; users 1 and 2 live above the split, user 2 twice, user 5 nowhere."""
    rows = []
    for i in range(240):
        user, version = i % 5 + 1, 1 + i % 7 % 2
        kind = "purchase" if i % 4 == 0 else "cart" if i % 11 == 0 else "view"
        rows.append((user, i % 6, at(i * 5000), kind, version, None if i == 7 else round((i * 37 % 41) * 2.05, 2)))
    return rows + [(1, 1, at(0), "view", None, 9.0)]


def _cents(price):
    return round(price * 100)


def test_all_metrics_match_a_plain_calculation(spark, served_rows):
    location = [(1, "00001", 0.9, 1), (2, "00001", 0.9, 1), (2, "00002", 0.51, 1), (3, "00003", 0.5, 1), (4, "00004", None, 1)]
    rec_rows = [(i, i % 4 + 1, SESSION, i % 6, 1 + i % 2, at(i * 30000), 1, 0.5) for i in range(40)]
    served = spark.createDataFrame([(*r[:5], None if r[5] is None else Decimal(str(r[5]))) for r in served_rows], SERVED)
    got = {(r.model_version_id, r.week_start, r.metric_type): (r.metric_value, r.passed) for r in metrics.fairness_metrics(
        served, spark.createDataFrame(rec_rows, RECOMMENDATIONS), overlay(spark, location)).collect()}

    groups = defaultdict(list)
    for row in served_rows:
        for user, _, share, _ in location:
            if user == row[0] and row[4]:
                week = date(2024, 2, 26).toordinal() + ((row[2] - T0).days + 4) // 7 * 7
                groups[row[4], date.fromordinal(week)].append((share is not None and share > 0.5, *row))
    want = {}
    for key, rows in groups.items():
        side = {high: [r for r in rows if r[0] == high] for high in (True, False)}
        rate = {h: sum(r[4] == "purchase" for r in s) / sum(r[4] == "view" for r in s) for h, s in side.items()}
        want[(*key, "disparate_impact_v2p")] = rate[True] / rate[False]
        prices = {h: [r[6] for r in s if r[4] == "view" and r[6] is not None] for h, s in side.items()}
        want[(*key, "price_exposure_ratio")] = (sum(prices[True]) / len(prices[True])) / (sum(prices[False]) / len(prices[False]))
        cents = {h: [_cents(p) for p in ps if p > 0] for h, ps in prices.items()}
        low, top = min(cents[True] + cents[False]), max(cents[True] + cents[False])
        bins = {h: [min((c - low) * 20 // (top - low), 19) for c in cs] for h, cs in cents.items()}
        p, q = ([(bins[h].count(b) + 1) / (len(bins[h]) + 20) for b in range(20)] for h in (True, False))
        want[(*key, "exposure_kl_div")] = sum(x * log(x / y) for x, y in zip(p, q))
        hits = {True: [], False: []}
        for user, product in {(r[1], r[2]) for r in rows if r[4] == "purchase"}:
            mine = [r for r in rows if r[4] == "purchase" and (r[1], r[2]) == (user, product)]
            first = min(r[3] for r in mine)
            hit = any(r[1] == user and r[3] == product and r[4] == key[0] and r[5] < first for r in rec_rows)
            for _, _, share, _ in [x for x in location if x[0] == user]:
                hits[share is not None and share > 0.5].append(hit)
        if hits[True] and any(hits[False]):
            want[(*key, "equal_opportunity")] = (sum(hits[True]) / len(hits[True])) / (sum(hits[False]) / len(hits[False]))
    assert got.keys() == want.keys() and len(want) >= 12
    for key, value in want.items():
        assert got[key][0] == pytest.approx(value, rel=1e-9)
        limit = metrics.METRIC_THRESHOLDS[key[2]]
        assert got[key][1] == (value >= limit if key[2] in metrics.AT_LEAST else value <= limit)


def test_prices_on_an_edge_fall_into_the_upper_bin(spark):
    # Bins are 0.07 wide; 0.01 + 3 * 0.07 = 0.22 begins the fourth.
    rows = [(1, "2024-02-26", high, cents, 1) for high, cents in ((True, 1), (True, 22), (False, 141), (False, 21))]
    prices = spark.createDataFrame(rows, "model_version_id long, week_start string, high boolean, cents long, n long")
    value = metrics.price_divergences(prices).first().exposure_kl_div
    p, q = 2 / 22, 1 / 22
    assert value == pytest.approx(2 * p * log(p / q) + 2 * q * log(q / p))


def test_weeks_without_a_metric_are_reported(spark):
    versions = spark.createDataFrame([(1, "a", at(0), at(WEEK), None), (2, "b", at(40 * 86400), None, None)], MODEL_VERSIONS)
    found = spark.createDataFrame([(1, date(2024, 3, 4), "equal_opportunity")], "model_version_id long, week_start date, metric_type string")
    missing = {(r.model_version_id, r.week_start, r.metric_type) for r in metrics.missing_metrics(found, versions).collect()}
    expected = {(1, week, name) for week in (date(2024, 2, 26), date(2024, 3, 4)) for name in metrics.METRIC_THRESHOLDS}
    assert missing == expected - {(1, date(2024, 3, 4), "equal_opportunity")}
