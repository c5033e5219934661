"""Follow-up analyses on a few rows made up and worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from parcelstat.plans import audits, exploration, followup_jobs, late_risk, questions, refresh
from parcelstat.plans import followups as U
from parcelstat.sources import RawTables, current_version, read_table
from rows import money, table, ts


def order(name, bought, arrived=None, promised="2018-01-10", handed=None, status=None, customer=None):
    return {"order_id": name, "customer_id": customer or name, "order_status": status or ("delivered" if arrived else "shipped"),
            "order_purchase_timestamp": ts(bought), "order_delivered_customer_date": arrived and ts(arrived),
            "order_delivered_carrier_date": handed and ts(handed), "order_estimated_delivery_date": ts(promised)}


def test_backlog_by_day(spark):
    orders = table(spark, "shop_orders", [
        order("a", "2018-01-01 23:00", "2018-01-04 01:00", "2018-01-02", "2018-01-02 10:00"),
        order("b", "2018-01-02 08:00", promised="2018-01-02"),
        order("c", "2018-01-03", "2018-01-03 20:00"),
        order("d", "2018-01-01", status="canceled"), order("e", "2018-01-01", status="delivered"), order("f", "2018-01-05", status="unavailable")])
    found = [tuple(r) for r in U.order_backlog_by_day(orders).orderBy("day").collect()]
    day = lambda n: dt.date(2018, 1, n)
    assert found == [(day(1), 1, 1, 0, 0), (day(2), 2, 1, 1, 0), (day(3), 2, 1, 1, 2), (day(4), 1, 1, 0, 1), (day(5), 1, 1, 0, 1)]
    assert U.order_backlog_by_day(orders.limit(0)).count() == 0


def test_distance_bands(spark):
    orders = table(spark, "shop_orders", [order("near", "2018-01-01", "2018-01-05"), order("far", "2018-01-01", "2018-01-15"), order("lost", "2018-01-01", "2018-01-03")])
    customers = table(spark, "shop_customers", [{"customer_id": c, "customer_zip_code_prefix": p} for c, p in (("near", "01"), ("far", "02"), ("lost", "99"))])
    lines = table(spark, "order_lines", [{"order_id": o, "seller_id": "s", "freight_value": money("5.00"), "price": money("1.00")} for o in ("near", "far", "lost")])
    sellers = table(spark, "sellers", [{"seller_id": "s", "seller_zip_code_prefix": "01"}])
    point = lambda p, lat, lng: {"geolocation_zip_code_prefix": p, "geolocation_lat": lat, "geolocation_lng": lng}
    points = table(spark, "zip_points", [point("01", -20.0, -45.0), point("01", -20.0, -45.0), point("01", -22.0, -45.0), point("02", -11.0, -45.0),
                                         point("99", 50.0, -45.0), point("99", float("nan"), -45.0)])
    found = {r.distance_band: r for r in U.late_rate_by_distance(orders, customers, lines, sellers, points).collect()}
    assert set(found) == {"0-100 km", "1000-2000 km", "unknown"}  # 10 degrees of latitude are 1,112 km
    assert (found["0-100 km"].late_rate, found["1000-2000 km"].late_rate, found["unknown"].band_order) == (0.0, 1.0, 6)
    assert found["unknown"].late_rate_low_freight == 0.0 and found["unknown"].late_rate_high_freight is None


def test_only_persons_followed_long_enough_count(spark):
    orders = table(spark, "shop_orders", [
        order("a1", "2018-01-01", "2018-01-12"), order("a2", "2018-01-05"), order("a3", "2018-07-11"),  # late; one order before the arrival, one on the last day
        order("b1", "2018-01-01", "2018-01-09"), order("b2", "2018-09-01"),  # on time; too late to count
        order("c1", "2018-08-01", "2018-08-03"), order("c2", "2018-08-04")])  # not followed for 180 days
    customers = table(spark, "shop_customers", [{"customer_id": r.order_id, "customer_unique_id": r.order_id[0]} for r in orders.collect()])
    lines = table(spark, "order_lines", [{"order_id": "a3", "price": money("7.50")}] * 2)
    found = {tuple(r) for r in U.repeat_purchase_by_lateness(orders, customers, lines).collect()}
    assert found == {("Late", 1, 1, 1.0, money("15.00")), ("On time", 1, 0, 0.0, money("0.00"))}


def test_review_gap_always_has_three_rows(spark):
    empty = {name: table(spark, name, []) for name in ("shop_orders", "shop_customers", "order_lines", "products", "category_names", "order_reviews")}
    assert sorted(map(tuple, U.review_gap_within_groups(*empty.values()).collect())) == [(f, 0, 0, 0, None, None) for f in ("category", "customer_state", "seller")]


def test_review_gap_within_states(spark):
    """Late orders of A score 2 less, those of B 1 less; C has no on-time order."""
    cases = [("A", True, 1), ("A", False, 3), ("B", True, 4), ("B", True, 4), ("B", False, 5), ("C", True, 1)]
    orders = table(spark, "shop_orders", [order(str(i), "2018-01-01", "2018-01-15" if late else "2018-01-05") for i, (_, late, _) in enumerate(cases)])
    customers = table(spark, "shop_customers", [{"customer_id": str(i), "customer_state": s} for i, (s, _, _) in enumerate(cases)])
    reviews = table(spark, "order_reviews", [{"order_id": str(i), "review_id": str(i), "review_score": s} for i, (_, _, s) in enumerate(cases)])
    none = [table(spark, name, []) for name in ("order_lines", "products", "category_names")]
    row = U.review_gap_within_groups(orders, customers, *none, reviews).where("factor = 'customer_state'").first()
    assert (row.groups, row.late_orders, row.on_time_orders, row.raw_gap) == (2, 3, 2, -1.0)
    assert row.adjusted_gap == pytest.approx((1 * -2 + 2 * -1) / 3)


def test_later_orders_dont_change_a_promise(spark):
    bought = [order(f"h{n}", "2018-01-01", f"2018-01-{1 + n:02}") for n in range(1, 21)]
    tests = [order(f"t{n}", "2018-06-01", f"2018-06-{20 + n}", "2018-06-10") for n in range(3)]
    customers = lambda rows: table(spark, "shop_customers", [{"customer_id": r["order_id"], "customer_state": "SP"} for r in rows])
    row = lambda rows: U.recalibrate_promises(table(spark, "shop_orders", rows), customers(rows)).first()
    before, after = row(bought), row(bought + tests)
    assert (before.proposed_days, before.test_orders, before.test_late_rate) == (19, 0, None)  # 19 of 20 orders took up to 19 days
    assert (after.orders, after.proposed_days, after.test_orders, after.test_late_rate, after.test_late_rate_proposed) == (20, 19, 3, 1.0, pytest.approx(2 / 3))


def test_words_count_once_per_order(spark):
    orders = table(spark, "shop_orders", [order("a", "2018-01-01", "2018-01-15"), order("b", "2018-01-01", "2018-01-15"), order("c", "2018-01-01", "2018-01-02"), order("d", "2018-01-01", "2018-01-02")])
    # Review messages made up for the test; an earlier one, one with two stars and one without words are among them.
    said = [("a", 1, "Não CHEGOU, não chegou!! 😡2x", 2), ("a", 1, "antigo", 1), ("b", 1, "nao", 1), ("c", 1, "quebrado\nnão", 1), ("d", 1, "...", 1), ("d", 5, "bom", 0)]
    reviews = table(spark, "order_reviews", [{"order_id": o, "review_id": f"{o}{d}", "review_score": s, "review_comment_message": m, "review_creation_date": ts(f"2018-01-2{d}")} for o, s, m, d in said])
    found = {tuple(r) for r in U.one_star_words_by_lateness(orders, reviews).collect()}
    assert found == {("nao", 2, 1, 1.0, 0.5), ("chegou", 1, 0, 0.5, 0.0), ("x", 1, 0, 0.5, 0.0), ("quebrado", 0, 1, 0.0, 0.5)}


def test_join_losses(spark):
    left = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "k string")
    right = spark.createDataFrame([("b",), ("c",), (None,)], "k string")
    assert tuple(U.join_losses(left, right, "k", "r").first()) == ("r", 4, 3, 2, 2, 2)


def test_a_states_detail_rows_add_up_to_its_rates(spark, sf001):
    raw = RawTables(spark, sf001)
    states = {r.customer_state: r for r in questions.late_rate_by_state(raw["shop_orders"], raw["shop_customers"]).collect()}
    most = max(states.values(), key=lambda r: r.late_orders).customer_state
    for chosen, state in ((None, most), ("RQ", "RQ")):
        details = exploration.drillthrough_state_orders(raw["shop_orders"], raw["order_lines"], raw["order_reviews"], raw["shop_customers"], chosen)
        assert tuple(details.agg(F.min("customer_state"), F.count("*"), F.count_if("is_late")).first()) == (state, states[state].orders, states[state].late_orders)


def test_a_repeated_batch_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "fact")
    january = table(spark, "shop_orders", [order("a", "2018-01-01"), order("b", "2018-01-02")])
    february = table(spark, "shop_orders", [order("a", "2018-01-01", "2018-02-03"), order("c", "2018-02-01", "2018-02-02", "2018-02-09")])
    stored = lambda: {r.order_id: (r.is_delivered, r.is_late) for r in spark.read.parquet(path).collect()}
    assert refresh.apply_changes(january, path, first=True) == (2, 0)
    assert refresh.apply_changes(february, path) == (1, 1)
    assert stored() == {"a": (True, True), "b": (False, False), "c": (True, False)}
    assert refresh.apply_changes(february, path) == (0, 0)
    assert stored() == {"a": (True, True), "b": (False, False), "c": (True, False)}


def test_months_without_changes_are_reported(spark, tmp_path):
    batches = table(spark, "shop_orders", [order("a", "2018-01-01"), order("b", "2018-03-01", "2018-03-02", "2018-03-09")]).withColumn("arrival_month", F.date_format("order_purchase_timestamp", "yyyy-MM"))
    found = [tuple(r) for r in refresh.replay_batches(spark, batches, str(tmp_path)).collect()]
    assert found == [("2018-01", 1, 0, 1, 0, 0, None), ("2018-02", 0, 0, 1, 0, 0, None), ("2018-03", 1, 0, 2, 1, 0, 0.0)]
    assert spark.read.parquet(current_version(spark, str(tmp_path))).count() == 2


def test_risks_use_nothing_known_after_the_purchase(spark, sf001, tmp_path):
    raw = RawTables(spark, sf001)
    later = F.to_date("order_purchase_timestamp") >= F.lit(late_risk.CUTOFF)
    hidden = raw["shop_orders"].withColumns({c: F.when(~later, F.col(c)) for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date")} | {
        "order_status": F.when(later, "created").otherwise(F.col("order_status"))})
    scores = lambda orders: {r.order_id: r.risk for r in late_risk.late_risk_scores(late_risk.facts_at_purchase(
        orders, *(raw[name] for name in ("shop_customers", "order_lines", "products", "sellers")))).collect()}
    known, blind = scores(raw["shop_orders"]), scores(hidden)
    assert set(known) == {r.order_id for r in raw["shop_orders"].where(later).collect()}
    assert blind == pytest.approx(known) and all(0 <= risk <= 1 for risk in known.values())


def test_late_orders_get_higher_risks(spark, data_dir_large, tmp_path):
    scores = followup_jobs.late_risk_scores(spark, data_dir_large, out_dir=str(tmp_path))
    assert scores.where("is_late").count() >= 200
    assert read_table(spark, str(tmp_path / "late_risk"), "late_risk_quality").first().ordered_pairs >= 0.6


def test_ordered_pairs_and_missing_history(spark):
    scores = spark.createDataFrame([(True, 0.9), (True, 0.5), (False, 0.5), (False, 0.1), (None, 1.0)], "is_late boolean, risk double")
    assert late_risk.ordered_pairs(scores) == pytest.approx(3.5 / 4)
    orders = table(spark, "shop_orders", [order("a", "2018-07-01")])
    facts = late_risk.facts_at_purchase(orders, *(table(spark, name, []) for name in ("shop_customers", "order_lines", "products", "sellers")))
    assert [tuple(r) for r in late_risk.late_risk_scores(facts).collect()] == [("a", False, None, 0.5)]


def test_every_state_gets_its_share_of_test_persons(spark, sf001):
    raw = RawTables(spark, sf001)
    draw = lambda orders, **more: {r.customer_unique_id: (r.customer_state, r.in_test) for r in audits.draw_test_groups(orders, raw["shop_customers"], **more).collect()}
    first = draw(raw["shop_orders"])
    assert first == draw(raw["shop_orders"].repartition(7)) != draw(raw["shop_orders"], seed=2)
    for pct in (10, 33, 100):
        states = {}
        for state, chosen in draw(raw["shop_orders"], test_pct=pct).values():
            states.setdefault(state, []).append(chosen)
        assert all(sum(chosen) == -(-pct * len(chosen) // 100) for chosen in states.values())
