"""Order flags, child summaries and latest-review rules on hand-made rows.

All ids, dates and amounts below are made up for the tests.
"""

from pyspark.sql import functions as F

from parcelstat.operators import model as M

from rows import money, table, ts


def _orders(spark):
    base = {"customer_id": "c", "order_purchase_timestamp": ts("2018-01-01 10:00:00"),
            "order_approved_at": ts("2018-01-01 11:00:00")}
    rows = [
        # A. early: delivered 8 days before the promise
        dict(base, order_id="A", order_status="delivered", order_delivered_carrier_date=ts("2018-01-02 09:00:00"),
             order_delivered_customer_date=ts("2018-01-05 12:00:00"), order_estimated_delivery_date=ts("2018-01-13 00:00:00")),
        # B. on the promised day in the evening: not late by calendar day
        dict(base, order_id="B", order_status="delivered", order_delivered_carrier_date=ts("2018-01-02 09:00:00"),
             order_delivered_customer_date=ts("2018-01-13 21:52:00"), order_estimated_delivery_date=ts("2018-01-13 00:00:00")),
        # C. one day late
        dict(base, order_id="C", order_status="delivered", order_delivered_carrier_date=ts("2018-01-02 09:00:00"),
             order_delivered_customer_date=ts("2018-01-14 08:00:00"), order_estimated_delivery_date=ts("2018-01-13 00:00:00")),
        # D. 32 days late
        dict(base, order_id="D", order_status="delivered", order_delivered_carrier_date=ts("2018-01-02 09:00:00"),
             order_delivered_customer_date=ts("2018-02-14 08:00:00"), order_estimated_delivery_date=ts("2018-01-13 00:00:00")),
        # E. canceled, no dates
        dict(base, order_id="E", order_status="canceled", order_estimated_delivery_date=ts("2018-01-13 00:00:00")),
        # F. handoff after the delivery
        dict(base, order_id="F", order_status="delivered", order_delivered_carrier_date=ts("2018-01-06 09:00:00"),
             order_delivered_customer_date=ts("2018-01-05 12:00:00"), order_estimated_delivery_date=ts("2018-01-13 00:00:00")),
        # G. delivered without handoff; H. delivered status but no date; I. null status with a date
        dict(base, order_id="G", order_status="delivered", order_delivered_customer_date=ts("2018-01-05 12:00:00"),
             order_estimated_delivery_date=ts("2018-01-13 00:00:00")),
        dict(base, order_id="H", order_status="delivered", order_estimated_delivery_date=ts("2018-01-13 00:00:00")),
        dict(base, order_id="I", order_status=None, order_delivered_customer_date=ts("2018-01-05 12:00:00"),
             order_estimated_delivery_date=ts("2018-01-13 00:00:00")),
        # J. bulk-dated old order delivered on the bulk day after more than 60 days
        dict(base, order_id="J", order_status="delivered", order_purchase_timestamp=ts("2017-05-01 10:00:00"),
             order_delivered_carrier_date=ts("2017-05-03 10:00:00"),
             order_delivered_customer_date=ts("2017-09-19 15:00:00"), order_estimated_delivery_date=ts("2017-05-20 00:00:00")),
    ]
    return table(spark, "shop_orders", rows)


def test_timeline_scenarios(spark):
    got = {r["order_id"]: r for r in M.order_timeline(_orders(spark)).collect()}
    assert got["A"]["is_delivered"] and not got["A"]["is_late"] and got["A"]["delivery_variance"] == -8
    assert got["B"]["delivery_variance"] == 0 and not got["B"]["is_late"]
    assert got["C"]["delivery_variance"] == 1 and got["C"]["is_late"]
    assert got["D"]["delivery_variance"] == 32 and got["D"]["is_late"]
    e = got["E"]
    assert not e["is_delivered"] and not e["is_late"] and e["delivery_variance"] is None and e["transit_time"] is None
    assert got["F"]["is_delivered"] and not got["F"]["valid_transit_time"] and got["F"]["transit_time"] is None
    assert not got["G"]["valid_transit_time"]
    assert not got["H"]["is_delivered"] and not got["I"]["is_delivered"]
    assert got["J"]["suspicious_date"] and not got["A"]["suspicious_date"]
    for r in got.values():
        for name in ("is_delivered", "is_late", "valid_transit_time", "suspicious_date"):
            assert r[name] is not None
    assert abs(got["A"]["total_delivery_time"] - (4 + 2 / 24)) < 1e-12


def test_fact_orders_children(spark):
    orders = _orders(spark)
    lines = table(spark, "order_lines", [
        # A: two sellers; B: one seller, two items, one of unknown weight; C: zero price; D: mixed categories
        dict(order_id="A", order_item_id=1, product_id="p1", seller_id="s1", shipping_limit_date=ts("2018-01-02 00:00:00"),
             price=money("10.00"), freight_value=money("1.00")),
        dict(order_id="A", order_item_id=2, product_id="p1", seller_id="s2", shipping_limit_date=ts("2018-01-03 00:00:00"),
             price=money("20.00"), freight_value=money("2.00")),
        dict(order_id="B", order_item_id=1, product_id="p1", seller_id="s1", shipping_limit_date=ts("2018-01-01 20:00:00"),
             price=money("5.00"), freight_value=money("1.50")),
        dict(order_id="B", order_item_id=2, product_id="p2", seller_id="s1", shipping_limit_date=ts("2018-01-01 22:00:00"),
             price=money("5.00"), freight_value=money("0.00")),
        dict(order_id="C", order_item_id=1, product_id="p3", seller_id="s3", shipping_limit_date=ts("2018-01-05 00:00:00"),
             price=money("0.00"), freight_value=money("3.00")),
        dict(order_id="D", order_item_id=1, product_id="p1", seller_id="s3", shipping_limit_date=ts("2018-01-05 00:00:00"),
             price=money("1.00"), freight_value=money("1.00")),
        dict(order_id="D", order_item_id=2, product_id="p3", seller_id="s3", shipping_limit_date=ts("2018-01-05 00:00:00"),
             price=money("1.00"), freight_value=money("1.00")),
    ])
    products = table(spark, "products", [
        dict(product_id="p1", product_category_name="moveis", product_weight_g=500.0),
        dict(product_id="p2", product_category_name="moveis", product_weight_g=0.0),
        dict(product_id="p3", product_category_name=None, product_weight_g=250.0),
    ])
    categories = table(spark, "category_names", [
        dict(product_category_name="moveis", product_category_name_english="furniture")])
    reviews = table(spark, "order_reviews", [
        # two reviews created the same day: the later answer wins
        dict(review_id="r1", order_id="A", review_score=5, review_creation_date=ts("2018-01-10 00:00:00"),
             review_answer_timestamp=ts("2018-01-11 00:00:00")),
        dict(review_id="r2", order_id="A", review_score=1, review_creation_date=ts("2018-01-10 00:00:00"),
             review_answer_timestamp=ts("2018-01-12 00:00:00")),
        # full tie on both dates: the larger review_id wins
        dict(review_id="r3", order_id="B", review_score=3, review_creation_date=ts("2018-01-10 00:00:00"),
             review_answer_timestamp=ts("2018-01-12 00:00:00")),
        dict(review_id="r4", order_id="B", review_score=4, review_creation_date=ts("2018-01-10 00:00:00"),
             review_answer_timestamp=ts("2018-01-12 00:00:00")),
    ])
    fact = M.build_fact_orders(orders, lines, products, categories, reviews)
    assert fact.count() == orders.count()
    got = {r["order_id"]: r for r in fact.collect()}
    a, b, c, d, e = got["A"], got["B"], got["C"], got["D"], got["E"]
    assert a["seller_id"] is None and a["seller_count"] == 2 and not a["seller_late"]
    assert a["review_score"] == 1 and a["review_group"] == "Negative"
    assert b["seller_id"] == "s1" and b["seller_late"] and b["review_score"] == 4
    assert b["order_weight_kg"] is None and b["main_category"] == "furniture"
    assert c["freight_pct"] is None and c["main_category"] == "unknown" and c["order_weight_kg"] == 0.25
    assert d["main_category"] is None and d["order_weight_kg"] == 0.75
    assert e["order_item_count"] == 0 and e["seller_count"] == 0 and e["order_value"] is None
    assert e["review_score"] is None and e["review_group"] is None

    flagged = M.build_fact_reviews(reviews).filter("is_latest_for_order").select("review_id")
    assert sorted(r[0] for r in flagged.collect()) == ["r2", "r4"]
    items = M.build_fact_order_items(lines, orders).filter(F.col("order_id") == "B").collect()
    assert all(r["seller_late"] for r in items)


def test_dim_date_and_product(spark):
    orders = _orders(spark)
    dim = M.build_dim_date(orders)
    rows = dim.orderBy("date").collect()
    assert str(rows[0]["date"]) == "2017-05-01" and str(rows[-1]["date"]) == "2018-02-14"
    assert len(rows) == (rows[-1]["date"] - rows[0]["date"]).days + 1
    first = rows[0]
    assert (first["month_name"], first["weekday"], first["is_weekend"], first["quarter"]) == \
        ("May", "Monday", False, 2)
    products = table(spark, "products", [
        dict(product_id="p1", product_category_name="moveis", product_weight_g=0.0, product_name_lenght=3),
        dict(product_id="p2", product_category_name="novidade"),
        dict(product_id="p3")])
    categories = table(spark, "category_names", [
        dict(product_category_name="moveis", product_category_name_english="furniture")])
    got = {r["product_id"]: r for r in M.build_dim_product(products, categories).collect()}
    assert got["p1"]["product_weight_g"] is None and got["p1"]["product_name_length"] == 3
    assert got["p2"]["product_category_name_english"] == "novidade"
    assert got["p3"]["product_category_name"] == "unknown"
    assert got["p3"]["product_category_name_english"] == "unknown"
