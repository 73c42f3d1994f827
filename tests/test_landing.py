"""Landing jobs lose no row, whatever shape the landed files have."""

from cartlens.plans import landing
from cartlens.sources.landing import parse_time
from cartlens.workspace import new_run_dir


def test_folder_tables_are_read_whole(spark, sf001):
    events = spark.read.parquet(f"{sf001}/ecommerce_events.parquet")
    folder = new_run_dir(spark, "landing-test")
    events.repartition(4).write.parquet(f"{folder}/ecommerce_events.parquet")
    assert landing.land_event_log(spark, folder).count() == events.count()


def test_csv_columns_are_found_by_header(spark):
    folder = new_run_dir(spark, "landing-test")
    # Made-up overlay rows in another column order, without income.
    spark.createDataFrame([("07001", "2134", "0.25")], "zip string, user_id string, pct_minority string") \
        .write.option("header", "true").csv(f"{folder}/user_location.csv")
    row = landing.land_user_overlay(spark, folder, fmt="csv").first()
    assert (row.user_id, row.zip, row.pct_minority, row.median_income) == (2134, "07001", 0.25, None)


def test_times_are_utc_in_any_session_zone(spark):
    texts = ["2024-03-01 00:00:00 UTC", "2024-03-01 00:00:00", "2024-03-01T02:00:00+02:00"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(text,) for text in texts], "t string").select(parse_time("t").cast("long").alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {row.s for row in rows} == {1709251200}
