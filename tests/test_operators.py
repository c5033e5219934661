"""Bands, quantile groups, concentration rounding, text simplification,
cleaning, estimates and the validation suite.

Rows built here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F
from parcelstat.functions.text import simplify
from parcelstat.operators import clean as C
from parcelstat.operators import profile as P
from parcelstat.plans import exploration as X
from parcelstat.plans import questions as Q
from parcelstat.sources import RawTables

from rows import money, table, ts


def _seller_rows(spark, n_sellers, late_for):
    orders, lines = [], []
    for s in range(n_sellers):
        for k in range(20):
            oid = f"o{s:03d}-{k:02d}"
            late = k < late_for(s)
            orders.append(dict(order_id=oid, customer_id="c", order_status="shipped",
                               order_purchase_timestamp=ts("2017-06-01 10:00:00"),
                               order_delivered_carrier_date=ts("2017-06-05 10:00:00" if late else "2017-06-02 10:00:00"),
                               order_estimated_delivery_date=ts("2017-06-20 00:00:00")))
            lines.append(dict(order_id=oid, order_item_id=1, product_id="p", seller_id=f"s{s:03d}",
                              shipping_limit_date=ts("2017-06-03 10:00:00"), price=money("1.00"),
                              freight_value=money("1.00")))
    return table(spark, "shop_orders", orders), table(spark, "order_lines", lines)


@pytest.mark.parametrize("n_sellers,expected_top", [(205, 20), (25, 2), (35, 4), (3, 1)])
def test_top_tenth_rounds_half_even(spark, n_sellers, expected_top):
    orders, lines = _seller_rows(spark, n_sellers, lambda s: s % 7)
    row = Q.late_handoff_concentration(orders, lines, thresholds=(20,)).collect()[0]
    assert row["sellers"] == n_sellers and row["top_10pct_sellers"] == expected_top
    per_seller = sorted(((s % 7, s) for s in range(n_sellers)), key=lambda x: (-x[0], x[1]))
    top_late = sum(late for late, _ in per_seller[:expected_top])
    all_late = sum(late for late, _ in per_seller)
    assert row["share_of_late_handoffs_pct"] == pytest.approx(100.0 * top_late / all_late)


def test_simplify(spark):
    # Spellings made up for the test: accents, case, edge spaces, compatibility forms.
    rows = [("  São Paulo ", "sao paulo"), ("ÁGUA", "agua"), ("ﬁlho²", "filho2"), ("", ""), (None, None)]
    for r in spark.createDataFrame(rows, "v string, expected string").select(simplify("v").alias("got"), "expected").collect():
        assert r["got"] == r["expected"]


def test_text_profile_counts(spark):
    # City values made up for the test.
    values = ["sao paulo", "São Paulo", " sao paulo", "sao  paulo", "rio 2", "rio²", "rio x", None]
    df = spark.createDataFrame([(v,) for v in values], "customer_city string")
    r = P.text_profile(df, "t", "customer_city").collect()[0]
    assert r["distinct"] == 7 and r["distinct_simplified"] == 5
    assert r["has_uppercase"] == 1 and r["extra_spaces"] == 2 and r["has_accents"] == 2 and r["has_digits"] == 2


def test_cleaning_report_matches_brute_force(spark, odd):
    raw = RawTables(spark, odd)
    report = {r["fix_id"]: r for r in
              C.fix_counts(raw["order_payments"], "order_payments").unionByName(
                  C.fix_counts(raw["products"], "products")).collect()}
    pays = raw["order_payments"].toPandas()
    prods = raw["products"].toPandas()
    assert report["not_defined_payment_type"]["rows_before"] == int((pays.payment_type == "not_defined").sum())
    assert report["zero_installments"]["rows_before"] == int((pays.payment_installments == 0).sum())
    assert report["blank_category"]["rows_before"] == int(prods.product_category_name.isna().sum())
    assert report["zero_weight"]["rows_before"] == int((prods.product_weight_g == 0).sum())
    assert all(r["rows_after"] == 0 for r in report.values())
    cleaned = C.clean_products(raw["products"])
    assert cleaned.count() == raw["products"].count()
    assert "product_name_length" in cleaned.columns


def test_person_estimate_within_five_percent(spark, sf001):
    customers = RawTables(spark, sf001.replace("sf0.01", "sf0.1"))["shop_customers"]
    est = X.approx_persons_by_state(customers)
    exact = customers.groupBy("customer_state").agg(F.countDistinct("customer_unique_id").alias("exact"))
    for r in est.join(exact, "customer_state").collect():
        assert abs(r["persons_estimate"] - r["exact"]) <= 0.05 * r["exact"]


def test_quantile_estimate_rank_error(spark, sf001):
    raw = RawTables(spark, sf001.replace("sf0.01", "sf0.1"))
    est = {r["customer_state"]: r for r in
           X.approx_delivery_quantiles_by_state(raw["shop_orders"], raw["shop_customers"]).collect()}
    days = (Q.with_state(Q.delivered_orders(raw["shop_orders"]), raw["shop_customers"])
            .select("customer_state", "total_delivery_time").toPandas())
    for state, group in days.groupby("customer_state"):
        values = sorted(group.total_delivery_time)
        n = len(values)
        slack = max(1, int(0.01 * n))
        for q, col in ((0.5, "median_days"), (0.9, "p90_days")):
            target = q * (n - 1)
            rank = values.index(est[state][col])
            assert abs(rank - target) <= slack + 1, (state, q, rank, target)


def test_reconcile_two_paths_agree(spark, sf001):
    raw = RawTables(spark, sf001)
    rows = X.reconcile_two_paths(raw["shop_orders"], raw["order_lines"], raw["order_reviews"]).collect()
    assert len(rows) == len(X.RECONCILED_METRICS)
    assert all(r["result"] == "PASS" for r in rows), rows


def test_concurrent_writes_count_rows_and_stop_on_a_wrong_count(spark, tmp_path):
    from parcelstat.sources import write_many
    a = spark.range(0, 1000).withColumnRenamed("id", "a")
    b = spark.range(0, 37).withColumnRenamed("id", "b")
    done = write_many([("a", a, 1000, "a rows"), ("b", b, spark.range(0, 37), "b rows"),
                       ("c", b.filter("b % 2 = 0"), None, None)], str(tmp_path / "ok"))
    assert {name: n for name, (_, n) in done.items()} == {"a": 1000, "b": 37, "c": 19}
    assert done["b"][0].count() == 37
    with pytest.raises(AssertionError, match="b rows"):
        write_many([("a", a, 1000, "a rows"), ("b", b, 36, "b rows")], str(tmp_path / "bad"))


def test_repeated_key_sample_and_filter_report(spark):
    # made-up review rows: key r1 repeats, r0 does not, one null key repeats too
    rows = spark.createDataFrame([("r0", 1), ("r1", 2), ("r1", 3), ("r2", 4), ("r2", 5),
                                  (None, 6), (None, 7)], "review_id string, v int")
    got = sorted(r["v"] for r in P.rows_of_one_repeated_key(rows, "review_id").collect())
    assert got == [2, 3]
    rep = P.filter_report(rows, F.col("v") > 3, "v above 3").collect()[0]
    assert (rep["rows_before"], rep["rows_after"], rep["rows_removed"]) == (7, 4, 3)


def test_duplicate_rows_are_counted_from_small_digests(spark):
    """Only 16 bytes of a row are compared, and they tell null, empty and shifted texts apart."""
    rows = [("a", "b", 0.0), ("a", "b", -0.0), ("ab", "", 0.0), (None, "ab", 0.0), ("ab", None, 0.0), ("", "ab", 0.0), ("-", None, None), (None, "-", None), (None, "-", None)]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    found = P.duplicate_rows(df, "t").first()
    assert (found["rows"], found["distinct_rows"], found["duplicate_rows"], found["duplicated_groups"]) == (9, 7, 2, 2)
    assert {len(r[0]) for r in df.select(P.row_digest(df)).collect()} == {16}
