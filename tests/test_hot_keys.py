"""Results stay exact when one user holds a third of all rows (compared with plain Python)."""

from collections import defaultdict

from cartlens.operators import fairness, temporal
from tests.builders import at, event, events, overlay, utc

DAY = 86_400


def _rows():
    rows = []
    for i in range(900):
        hot = i % 3 == 0
        user = 7 if hot else 100 + i % 40
        rows.append(event(t=(i * 977) % (5 * DAY) + (i % 4) * 0.5, etype=("view", "cart", "purchase")[i % 3 if not hot else 0],
                          product=i % 5, user=user))
    return rows


def test_tier_funnel_with_a_hot_user(spark):
    rows = _rows()
    loc_rows = [(7, "00007", 0.9, 1)] + [(u, "00001", 0.1 if u % 2 else 0.5, 1) for u in range(100, 140)]
    got = {r.tier: (r.n_views, r.n_carts, r.n_purchases) for r in
           fairness.tier_funnel(events(spark, rows), overlay(spark, loc_rows)).collect()}
    share = {u: s for u, _, s, _ in loc_rows}
    want = defaultdict(lambda: [0, 0, 0])
    for r in rows:
        s = share[r[7]]
        tier = "low(<30%)" if s <= 0.30 else "mid(30-60%)" if s <= 0.60 else "high(>60%)"
        if r[1] in ("view", "cart", "purchase"):
            want[tier][("view", "cart", "purchase").index(r[1])] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_gaps_with_a_hot_key_across_days(spark):
    rows = _rows()
    got = sorted((r.user_id, r.product_id, r.event_type, utc(r.event_time), r.gap_seconds) for r in
                 temporal.time_since_previous(events(spark, rows)).collect())
    by_key = defaultdict(list)
    for r in rows:
        by_key[(r[7], r[2], r[1])].append(r[0])
    want = []
    for (u, p, t), times in by_key.items():
        times.sort()
        for i, ts in enumerate(times):
            want.append((u, p, t, ts, None if i == 0 else (ts - times[i - 1]).total_seconds()))
    assert got == sorted(want)
