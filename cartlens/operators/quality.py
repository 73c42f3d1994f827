"""Data-quality rules over the event log and the severity-ranked issue ledger.

The fourteen rules fall into four independent branches, each one scan of the columns it
needs: row predicates together with the overlay rules (over per-user pre-aggregates),
full-row copies, rapid repeats (a keyed window) and per-product attribute conflicts. Each
branch yields its rules as rows; the union is the ledger.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.config import AS_OF
from cartlens.functions.cohorts import is_high_split
from cartlens.functions.events import is_known_type, is_valid_code, row_pk
from cartlens.functions.timecols import ts_literal
from cartlens.operators.temporal import time_since_previous
from cartlens.schemas import EVENT_COLUMNS

SEVERITY_RANK = {"Critical": 0, "High": 1, "Medium": 2, "Low": 3}

# rule_no: (table, column, dimension, severity, description)
RULES = {
    1: ("ecommerce_events", "category_code", "Completeness", "High", "category_code is NULL"),
    2: ("ecommerce_events", "brand", "Completeness", "Medium", "brand is NULL"),
    3: ("ecommerce_events", "user_session", "Completeness", "High", "user_session is NULL or empty"),
    4: ("ecommerce_events", "*", "Idempotency", "High", "full-row copies beyond the first"),
    5: ("ecommerce_events", "event_time", "Idempotency", "Medium",
        "repeat of the same user, product and type less than 1 s after the previous one"),
    6: ("ecommerce_events", "event_type", "Validity", "Critical",
        "event_type NULL or not one of view, cart, remove_from_cart, purchase"),
    7: ("ecommerce_events", "price", "Validity", "Critical", "price below 0"),
    8: ("ecommerce_events", "price", "Validity", "High", "price equal to 0"),
    9: ("ecommerce_events", "event_time", "Timeliness", "Medium", "event_time after the cut-off"),
    10: ("ecommerce_events", "category_code", "Validity", "Low", "category_code is not a dotted lower-case path"),
    11: ("ecommerce_events", "product_id", "Consistency", "High", "product with more than one category_code"),
    12: ("ecommerce_events", "product_id", "Consistency", "Medium", "product with more than one brand"),
    13: ("recommender_exposure", "pct_minority", "Fairness", "Critical",
         "views by users in ZIPs with minority share above 0.5"),
    14: ("ecommerce_events", "user_id", "Consistency", "Medium", "user missing from the location overlay"),
}

# rule_no: what to do about the rule's violations.
REMEDIES = {
    1: "Take the category from the catalogue, by product and then by category ID; mark what is left as unmapped.",
    2: "Take the brand from the catalogue or from the product's other events; leave it empty for unbranded products.",
    3: "Reject the event and have the collector send a session with every event.",
    4: "Keep one event per idempotency hash.",
    5: "Keep the first event of each burst of repeats and debounce clicks in the shop's pages.",
    6: "Reject the event and let the collector send the four declared types only.",
    7: "Reject the event and correct the price feed.",
    8: "Reject the event unless the catalogue lists the product as free.",
    9: "Reject events dated more than five minutes ahead and synchronise the collectors' clocks.",
    10: "Replace the code by the catalogue's and hand unknown codes to the catalogue's curators.",
    11: "Take the category of each product from its latest catalogue listing.",
    12: "Take the brand of each product from the brand overrides.",
    13: "Test each model version for disparate impact before it goes live, and keep location out of its features.",
    14: "Flag the event and leave it out of comparisons by location until the overlay holds its user.",
}

# Row-level rules: name -> predicate of an offending row (NULL counts as not offending).
def row_rule_predicates(as_of: datetime = AS_OF) -> dict[str, Column]:
    return {
        "null_code": F.col("category_code").isNull(),
        "null_brand": F.col("brand").isNull(),
        "empty_session": F.coalesce(F.length("user_session"), F.lit(0)) == 0,
        "unknown_type": ~is_known_type(),
        "negative_price": F.col("price") < 0,
        "zero_price": F.col("price") == 0,
        "future_time": F.col("event_time") > ts_literal(as_of),
        "bad_code": F.col("category_code").isNotNull() & ~is_valid_code(),
    }


def _rows(*triples: tuple[int, Column, Column]) -> Column:
    return F.array(*[F.struct(F.lit(no).alias("rule_no"), n.cast("bigint").alias("n_violations"),
                              t.cast("bigint").alias("n_total")) for no, n, t in triples])


def _count(pred: Column) -> Column:
    return F.count_if(F.coalesce(pred, F.lit(False)))


def exact_duplicate_groups(events: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equals NULL) holding two or more rows."""
    return (events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2))


def duplicate_count(events: DataFrame) -> DataFrame:
    """Further copies of rows that are equal in every column, told apart by 128 bits of hashes."""
    # A null leaves a hash as it is, so which columns are null is hashed too.
    content = [*EVENT_COLUMNS, *[F.col(c).isNull() for c in EVENT_COLUMNS]]
    groups = events.groupBy(F.xxhash64(F.lit(0), *content).alias("_a"), F.xxhash64(F.lit(1), *content).alias("_b")).agg(F.count(F.lit(1)).alias("c"))
    agg = groups.agg(F.coalesce(F.sum(F.col("c") - 1), F.lit(0)).alias("dups"),
                     F.coalesce(F.sum("c"), F.lit(0)).alias("n_all"))
    return agg.select(F.inline(_rows((4, F.col("dups"), F.col("n_all")))))


def rapid_repeat_count(events: DataFrame, seconds: float = 1.0) -> DataFrame:
    g = time_since_previous(events.select("user_id", "product_id", "event_type", "event_time"))
    agg = g.agg(F.count_if((F.col("gap_seconds") >= 0) & (F.col("gap_seconds") < seconds)).alias("n"),
                F.count(F.lit(1)).alias("n_all"))
    return agg.select(F.inline(_rows((5, F.col("n"), F.col("n_all")))))


def product_attribute_conflicts(events: DataFrame) -> DataFrame:
    """Products whose events carry more than one distinct non-NULL code or brand."""
    per = (events.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.array_sort(F.collect_set("category_code")).alias("codes"),
                F.array_sort(F.collect_set("brand")).alias("brands")))
    per = per.select("product_id", F.size("codes").cast("int").alias("n_codes"),
                     F.size("brands").cast("int").alias("n_brands"), "codes", "brands")
    return (per.withColumn("code_conflict", F.col("n_codes") > 1)
            .withColumn("brand_conflict", F.col("n_brands") > 1)
            .where(F.col("code_conflict") | F.col("brand_conflict")))


def conflict_counts(events: DataFrame) -> DataFrame:
    per = (events.where(F.col("product_id").isNotNull()).groupBy("product_id")
           .agg(F.count_distinct("category_code").alias("nc"), F.count_distinct("brand").alias("nb")))
    agg = per.agg(F.count_if(F.col("nc") > 1).alias("c"), F.count_if(F.col("nb") > 1).alias("b"),
                  F.count(F.lit(1)).alias("P"))
    return agg.select(F.inline(_rows((11, F.col("c"), F.col("P")), (12, F.col("b"), F.col("P")))))


def overlay_and_row_counts(events: DataFrame, location: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """Row rules (1-3, 6-10) and the overlay rules (13, 14) from one scan of the events.

    Events are reduced to one row per user (the NULL user included) carrying the row-rule
    counts, and the overlay to one row per user with its number of rows and of rows above
    the 0.5 share. One left join and one global aggregate then give every count: the row
    rules are sums, the fairness rule weights views by the user's overlay rows above the cut
    (the fan-out of the inner join), and missing users are those without overlay rows. The
    fairness rule also gets ``di``, purchases per view above the cut over those below it.
    """
    preds = row_rule_predicates(as_of)
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("event_type") == "view").alias("n_views"),
        F.count_if(F.col("event_type") == "purchase").alias("n_purchases"), F.count("category_code").alias("n_codes"),
        *[_count(pred).alias(name) for name, pred in preds.items()])
    overlay = (location.where(F.col("user_id").isNotNull()).groupBy("user_id")
               .agg(F.count(F.lit(1)).alias("_k"), F.count_if(is_high_split()).alias("_k_hi")))
    j = per_user.join(overlay, "user_id", "left")
    totals = j.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ["n_rows", "n_codes", *preds]],
        *[F.coalesce(F.sum(F.col(n) * weight), F.lit(0)).alias(f"{group}_{n[2:]}") for n in ("n_views", "n_purchases")
          for group, weight in (("high", F.col("_k_hi")), ("low", F.col("_k") - F.col("_k_hi")))],
        F.coalesce(F.sum(F.col("n_rows") * F.col("_k")), F.lit(0)).alias("joined_rows"),
        F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("n_rows"))), F.lit(0)).alias("missing_user"))
    N = F.col("n_rows")
    high, low = (F.coalesce(F.try_divide(f"{group}_purchases", f"{group}_views"), F.lit(0.0)) for group in ("high", "low"))
    di = F.when(low != 0, high / low)
    return totals.select(di.alias("di"), F.inline(_rows(
        (1, F.col("null_code"), N), (2, F.col("null_brand"), N), (3, F.col("empty_session"), N),
        (6, F.col("unknown_type"), N), (7, F.col("negative_price"), N), (8, F.col("zero_price"), N),
        (9, F.col("future_time"), N), (10, F.col("bad_code"), F.col("n_codes")),
        (13, F.col("high_views"), F.col("joined_rows")), (14, F.col("missing_user"), N)))) \
        .withColumn("di", F.when(F.col("rule_no") == 13, F.col("di")))


def rule_counts(events: DataFrame, location: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """rule_no, n_violations, n_total for the fourteen rules, and the disparate impact ``di`` beside the fairness rule."""
    others = duplicate_count(events).unionByName(rapid_repeat_count(events)).unionByName(conflict_counts(events))
    return overlay_and_row_counts(events, location, as_of).unionByName(others, allowMissingColumns=True)


def violated_share() -> Column:
    """Violations in percent of the rows they are counted over, to 4 places; 0 of nothing."""
    return F.when(F.col("n_total") > 0, F.bround(F.col("n_violations") * F.lit(100.0) / F.col("n_total"), 4)).otherwise(F.lit(0.0))


def remedy() -> Column:
    """What to do about the violations of the row's rule."""
    return F.create_map(*[F.lit(x) for pair in REMEDIES.items() for x in pair])[F.col("rule_no")]


def _lookup(index: int) -> Column:
    pairs = []
    for no, meta in RULES.items():
        pairs += [F.lit(no), F.lit(meta[index])]
    return F.create_map(*pairs)[F.col("rule_no")]


def issue_ledger(counts: DataFrame) -> DataFrame:
    """Ledger rows with share and rank: severity Critical..Low, pct descending, rule order."""
    sev_rank = F.create_map(*[x for k, v in SEVERITY_RANK.items() for x in (F.lit(k), F.lit(v))])
    led = counts.select(
        "rule_no", _lookup(0).alias("table_name"), _lookup(1).alias("column_name"),
        _lookup(2).alias("dimension"), _lookup(3).alias("severity"), "n_violations", "n_total",
        violated_share().alias("pct"), _lookup(4).alias("description"), remedy().alias("remedy"), "di")
    # The ledger holds one row per rule, so this ordering window is over fourteen rows.
    order = Window.orderBy(sev_rank[F.col("severity")], F.col("pct").desc(), F.col("rule_no"))
    return led.withColumn("issue_no", F.row_number().over(order).cast("int"))


def severity_summary(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("severity").agg(
        F.count(F.lit(1)).alias("n_rules"), F.count_if(F.col("n_violations") > 0).alias("n_nonzero"))


def orphan_events(events: DataFrame, location: DataFrame, flag: bool = False) -> DataFrame:
    """Event rows whose user is NULL or absent from the overlay.

    With ``flag`` every row is kept and ``is_orphan`` tells which ones have no overlay user.
    """
    users = location.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    if flag:
        known = users.withColumn("_known", F.lit(True))
        return (events.join(known, "user_id", "left")
                .select(*EVENT_COLUMNS, F.col("_known").isNull().alias("is_orphan")))
    return events.join(users, "user_id", "left_anti").select(*EVENT_COLUMNS)


def rule_violations(events: DataFrame, as_of: datetime = AS_OF) -> DataFrame:
    """One row per (row rule, row hash) with the number of offending rows of that hash."""
    preds = row_rule_predicates(as_of)
    names = F.array_compact(F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(n)) for n, p in preds.items()]))
    hits = events.select(names.alias("_rules"), row_pk().alias("row_pk")).where(F.size("_rules") > 0)
    return (hits.select(F.explode("_rules").alias("rule_name"), "row_pk")
            .groupBy("rule_name", "row_pk").agg(F.count(F.lit(1)).alias("n_rows")))


def update_violations(current: DataFrame, previous: DataFrame | None, captured_at) -> DataFrame:
    """New state of the violation table from this run's (rule_name, row_pk) pairs.

    Pairs not open before are appended with ``captured_at``; open violations whose row no
    longer offends get ``resolved_at``; resolved history is kept as it was.
    """
    stamp = F.lit(captured_at).cast("timestamp")
    cur = current.select("rule_name", "row_pk").distinct()
    if previous is None:
        return cur.select("rule_name", "row_pk", stamp.alias("captured_at"),
                          F.lit(None).cast("timestamp").alias("resolved_at"))
    prev = previous.select("rule_name", "row_pk", "captured_at", "resolved_at")
    open_prev = prev.where(F.col("resolved_at").isNull())
    closed_prev = prev.where(F.col("resolved_at").isNotNull())
    still = open_prev.join(cur, ["rule_name", "row_pk"], "left_semi")
    resolved = open_prev.join(cur, ["rule_name", "row_pk"], "left_anti").withColumn("resolved_at", stamp)
    new = cur.join(open_prev, ["rule_name", "row_pk"], "left_anti").select(
        "rule_name", "row_pk", stamp.alias("captured_at"), F.lit(None).cast("timestamp").alias("resolved_at"))
    return closed_prev.unionByName(still).unionByName(resolved).unionByName(new)
