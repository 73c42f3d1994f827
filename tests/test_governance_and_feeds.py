"""Feature controls, consent, audit summaries, constraint checks and feed flattening."""

import json

from cartlens.operators import constraints
from cartlens.schemas import  FEED_PAYLOADS
from cartlens.sources import feeds
from tests.builders import at, event, events


def test_foreign_keys_count_repeats_and_skip_nulls(spark):
    child = events(spark, [event(user=1), event(user=1), event(user=3), event(user=None)])
    parent = spark.createDataFrame([(1,)], "user_id long")
    r = constraints.orphan_references(child, "user_id", parent, "user_id").collect()[0]
    assert (r.n_checked, r.n_orphans) == (3, 1)


def _payloads(spark, rows):
    # The census, complaint and crosswalk bodies in these tests are made up for the test.
    return spark.createDataFrame(rows, FEED_PAYLOADS)


def test_census_cells_by_header_name(spark):
    body = json.dumps([["ZCTA", "NAME", "POP_TOTAL", "INCOME_MEDIAN", "RACE_WHITE", "RACE_BLACK", "ETH_HISPANIC"],
                       ["01111", "a", "200", "-999999999", "100", None, "50"],
                       ["02222", "b", "0", "x", "0", "0", "0"]])
    out = {r.zip5: r for r in feeds.flatten_census(_payloads(spark, [("census/acs_2023.json", "census_acs", at(0), body)])).collect()}
    a = out["01111"]
    assert (a.year, a.total_pop, a.median_hh_income, float(a.pct_white), a.pct_black, float(a.pct_hispanic)) == \
        (2023, 200, None, 50.0, None, 25.0)
    assert out["02222"].pct_white is None and out["02222"].median_hh_income is None


def test_complaint_pages_without_hits_give_no_rows(spark):
    page = json.dumps({"hits": {"hits": [{"_source": {"complaint_id": "1", "date_received": "2024-03-18"}},
                                         {"_id": "x"}, {"_source": {"complaint_id": "2", "date_received": "bad"}}]}})
    rows = [("c/0.json", "complaints", at(0), page), ("c/1.json", "complaints", at(0), '{"error": "rate limited"}'),
            ("c/2.json", "complaints", at(0), '{"hits": {"hits": []}}')]
    got = sorted(feeds.flatten_complaints(_payloads(spark, rows)).collect(), key=lambda r: r.complaint_id)
    assert [(r.complaint_id, str(r.date_received)) for r in got] == [("1", "2024-03-18"), ("2", "None")]


def test_zip_county_rows_per_result(spark):
    body = json.dumps({"data": {"results": [{"zip": "01539", "geoid": "1", "res_ratio": 0.9},
                                            {"zip": "01539", "geoid": "2", "tot_ratio": 0.1}]}})
    got = feeds.flatten_zip_county(_payloads(spark, [("z.json", "zip_county", at(0), body),
                                                      ("e.json", "zip_county", at(0), "{}")])).collect()
    assert sorted((r.geoid, r.res_ratio, r.tot_ratio) for r in got) == [("1", 0.9, None), ("2", None, 0.1)]
