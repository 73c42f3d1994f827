"""Volumes, type-2 histories, interval joins and warehouse builders on hand-made rows."""



from cartlens.operators import temporal, warehouse
from cartlens.operators.attribution import attribute_model_version, price_as_of_event
from tests.builders import at, event, events, utc

DAY = 86_400


def test_daily_volume_zero_fills_gaps(spark):
    out = temporal.event_volume(events(spark, [event(t=0), event(t=2 * DAY), event(t=None)]), "day").collect()
    assert [(r.day.day, r.n_events) for r in sorted(out)] == [(1, 1), (2, 0), (3, 1)]


def test_empty_volume_has_no_rows(spark):
    assert temporal.event_volume(events(spark, []), "hour").count() == 0


def test_price_runs_merge_equal_neighbours(spark):
    rows = [event(t=t, price=p) for t, p in [(0, 10.0), (10, 10.0), (20, 12.0), (30, 10.0)]]
    cat = spark.createDataFrame([(1, "s", 10, "a.b", "x", 11.0, at(-5))], warehouse_catalogue_schema())
    h = sorted(warehouse.price_history(events(spark, rows), cat).collect(), key=lambda r: r.valid_from)
    assert [(float(r.price), utc(r.valid_from), utc(r.valid_to)) for r in h] == [
        (10.0, at(0), at(20)), (12.0, at(20), at(30)), (10.0, at(30), None)]
    assert {float(r.list_price) for r in h} == {11.0}


def test_runs_stitch_across_days(spark):
    rows = [event(t=t, price=p) for t, p in [(0, 5.0), (DAY + 1, 5.0), (2 * DAY + 1, 6.0)]]
    runs = temporal.scd2_runs(events(spark, rows).select("product_id", "event_time", "price"),
                              ["product_id"], "event_time", "price").collect()
    assert sorted((r.price, utc(r.valid_from), utc(r.valid_to)) for r in runs) == [
        (5.0, at(0), at(2 * DAY + 1)), (6.0, at(2 * DAY + 1), None)]


def warehouse_catalogue_schema():
    from cartlens.schemas import PRODUCT_CATALOGUE
    return PRODUCT_CATALOGUE


def test_address_history_pads_zips_and_keeps_last_per_instant(spark):
    from cartlens.schemas import ADDRESS_OBSERVATIONS

    obs = spark.createDataFrame([
        (1, 7, "2134", at(0), "s"), (2, 7, "02134", at(10), "s"), (3, 7, " 10001", at(20), "s"),
        (4, 7, "99999", at(20), "s"), (5, 7, "bad", at(30), "s")], ADDRESS_OBSERVATIONS)
    h = sorted(warehouse.address_history(obs).collect(), key=lambda r: r.valid_from)
    assert [(r.zip5, utc(r.valid_from), r.is_current) for r in h] == [("02134", at(0), False), ("99999", at(20), True)]
    assert len({r.address_id for r in h}) == 2


def test_category_tree_has_one_root_for_two_paths(spark):
    ev = events(spark, [event(code="a.b.c", category=5), event(code="a.d", category=7), event(code="A.x")])
    tree = {r.full_path: r for r in warehouse.build_dim_category(ev).collect()}
    assert set(tree) == {"a", "a.b", "a.b.c", "a.d"}
    assert tree["a"].parent_id is None and tree["a.b.c"].parent_id == tree["a.b"].category_id
    assert tree["a.d"].source_category_id == 7 and tree["a.b"].source_category_id is None


def test_session_owner_is_earliest_user(spark):
    ev = events(spark, [event(t=5, user=2), event(t=1, user=3), event(t=1, user=1), event(t=9, user=2)])
    s = warehouse.build_dim_session(ev).collect()[0]
    assert (s.user_id, s.n_events, s.n_users, utc(s.started_at), utc(s.last_event_at)) == (1, 4, 3, at(1), at(9))


def test_fact_survivor_and_price_lookup(spark):
    ev = events(spark, [event(t=0, user=5, price=3.0), event(t=0, user=2, price=4.0), event(t=50, price=4.0)])
    cat = spark.createDataFrame([], warehouse_catalogue_schema())
    facts = warehouse.fact_survivors(warehouse.accepted_hashed(ev, cat))
    rows = sorted(facts.collect(), key=lambda r: r.event_time)
    assert [(r.user_id, float(r.price_at_event)) for r in rows] == [(2, 4.0), (1, 4.0)]
    hist = warehouse.price_history(ev, cat)
    priced = {utc(r.event_time): r for r in price_as_of_event(facts, hist).collect()}
    assert float(priced[at(0)].history_price) == 4.0 and priced[at(0)].price_mismatch is False


def test_model_attribution_prefers_latest_recommendation(spark):
    from cartlens.schemas import MODEL_VERSIONS, RECOMMENDATIONS
    from tests.builders import SESSION

    ev = events(spark, [event(t=100), event(t=100, product=2), event(t=10_000, product=3)])
    cat = spark.createDataFrame([], warehouse_catalogue_schema())
    facts = warehouse.fact_survivors(warehouse.accepted_hashed(ev, cat))
    recs = spark.createDataFrame([
        (1, 1, SESSION.upper(), 1, 7, at(50), 1, 0.5), (2, 1, SESSION, 1, 8, at(100), 1, 0.5),
        (3, 1, SESSION, 1, 9, at(101), 1, 0.5)], RECOMMENDATIONS)
    versions = spark.createDataFrame([
        (1, "v1", at(-DAY), at(1000), None), (2, "v2", at(2000), None, None)], MODEL_VERSIONS)
    got = {r.product_id: (r.model_version_id, r.source) for r in attribute_model_version(facts, recs, versions).collect()}
    assert got == {1: (8, "recommendation"), 2: (1, "deployment"), 3: (2, "deployment")}


def test_interval_join_leaves_gaps_unmatched(spark):
    left = spark.createDataFrame([(1, at(5)), (1, at(15)), (2, at(5))], "k long, t timestamp")
    right = spark.createDataFrame([(1, at(0), at(10), "a"), (1, at(20), None, "b")],
                                  "k long, valid_from timestamp, valid_to timestamp, v string")
    out = temporal.interval_join(left, right, ["k"], "t").select("k", "t", "r_v").collect()
    assert sorted((r.k, utc(r.t), r.r_v) for r in out) == [(1, at(5), "a"), (1, at(15), None), (2, at(5), None)]

