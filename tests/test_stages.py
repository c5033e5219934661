"""Stages working together: CSV input, lookups checked before writing, saved answers and descriptions."""

import os
import shutil

import pandas as pd
import pytest
from pyspark.sql import functions as F

from parcelstat import session
from parcelstat.operators import model
from parcelstat.operators import profile as P
from parcelstat.plans import check_jobs, model_jobs, profiling, question_jobs, run_all
from parcelstat.sources import RAW_SCHEMAS, RAW_TABLES, RawTables, current_version, read_table, write_table


@pytest.fixture
def copied(sf0001, tmp_path):
    """A copy of the smallest data folder that a test may change."""
    return shutil.copytree(sf0001, tmp_path / "data", copy_function=shutil.copyfile)


def replaced(spark, folder, name, change):
    """Write the changed table in place of the one in `folder`."""
    path = os.path.join(folder, f"{name}.parquet")
    rows = change(spark.read.parquet(path)).toPandas()
    rows.to_parquet(path, coerce_timestamps="us")


def test_csv_sources_go_through_every_stage(spark, sf0001, tmp_path):
    source, out = tmp_path / "csv", str(tmp_path / "out")
    for name in RAW_TABLES:
        (RawTables(spark, sf0001)[name].write.option("header", True).option("escape", '"')
         .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{source}/{name}.csv"))
    report = run_all.run_all_jobs(spark, str(source), out, fmt="csv").collect()
    assert [r["stage"] for r in report[:5]] == ["ingest", "profile", "clean", "model", "validate"]
    assert all(r["status"] == "OK" for r in report), report
    assert len(report) == 5 + len(run_all.QUESTION_JOBS)
    answer = read_table(spark, f"{out}/answers", "q1_baseline").first().asDict()
    assert answer == pytest.approx(question_jobs.q1_baseline(spark, sf0001).first().asDict())


def test_questions_read_summarised_orders_alone(spark, sf0001, tmp_path):
    """Orders that carry their summaries give the same answers, without the tables they come from."""
    raw = RawTables(spark, sf0001)
    fact = model.build_fact_orders(*(raw[name] for name in ("shop_orders", "order_lines", "products", "category_names", "order_reviews")))
    orders = write_table(model.summarised_orders(fact, raw["shop_customers"]), str(tmp_path), "orders")
    sources = raw.replaced("shop_orders", orders)
    for job in run_all.QUESTION_JOBS:
        assert set(job(spark, sources).inputFiles()) <= set(orders.inputFiles()), job.__name__
    for name in ("q2_by_lateness_group", "q5_seller_vs_carrier", "q7_by_weight", "q8_by_quintile", "q9_by_state", "kpi_measures", "workbook_pivots"):
        job = next(job for job in run_all.QUESTION_JOBS if job.__name__ == name)
        found, expected = (job(spark, source).toPandas() for source in (sources, sf0001))
        keys = [c for c in expected if expected[c].dtype == object or c in ("measure", "group", "dimension", "value")]
        ordered = lambda table: table.sort_values(keys).reset_index(drop=True) if keys else table
        pd.testing.assert_frame_equal(ordered(found), ordered(expected))


def test_a_date_that_does_not_parse_stops_the_run(spark, tmp_path):
    for name in RAW_TABLES:
        folder = tmp_path / f"{name}.csv"
        folder.mkdir()
        fields = RAW_SCHEMAS[name].fieldNames()
        text = ",".join(fields) + "\n" + ",".join("31/31/2018" if f == "order_purchase_timestamp" else "" for f in fields)
        (folder / "part.csv").write_text(text + "\n")
    report = run_all.run_all_jobs(spark, str(tmp_path), str(tmp_path / "out"), fmt="csv").collect()
    assert len(report) == 1 and report[0]["status"].startswith("FAILED")


def test_a_repeated_product_leaves_the_earlier_fact_in_place(spark, copied, tmp_path):
    out = str(tmp_path / "out")
    before = model_jobs.build_fact_orders(spark, str(copied), out).count()
    replaced(spark, copied, "products", lambda p: p.union(p.limit(1)))
    with pytest.raises(ValueError, match="product_id .* is on 2 rows"):
        model_jobs.build_fact_orders(spark, str(copied), out)
    assert read_table(spark, out, "fact_orders").count() == before


def test_a_changed_order_fails_the_known_results(spark, copied, tmp_path):
    results = lambda **more: {r["check_name"]: r["result"] for r in
                              check_jobs.check_known_results(spark, str(copied), str(tmp_path / "out"), **more).collect()}
    assert set(results().values()) == {"NEW"}
    assert set(results().values()) == {"PASS"}
    delivered = F.col("order_status") == "delivered"
    one = spark.read.parquet(f"{copied}/shop_orders.parquet").where(delivered & F.col("order_delivered_customer_date").isNotNull()).first()["order_id"]
    replaced(spark, copied, "shop_orders", lambda o: o.withColumn(
        "order_status", F.when(F.col("order_id") == one, "canceled").otherwise(F.col("order_status"))))
    assert results()["q1_baseline.delivered_orders"] == "FAIL"
    assert set(results(accept=True).values()) == {"NEW"}
    assert set(results().values()) == {"PASS"}


def test_column_descriptions_survive_later_runs(spark, sf0001, tmp_path):
    out, schema = str(tmp_path / "out"), "table_name string, column_name string, description string"
    written = lambda: {(r["table_name"], r["column_name"]): r["description"] for r in
                       spark.read.parquet(f"{current_version(spark, out + '/profile')}/column_dictionary").where("description is not null").collect()}
    profiling.profile_raw_tables(spark, sf0001, out, spark.createDataFrame([("sellers", "seller_id", "who sells")], schema))
    found = profiling.profile_raw_tables(spark, sf0001, out)
    assert written() == {("sellers", "seller_id"): "who sells"}
    row = found.where("table_name = 'category_names' and column_name = 'product_category_name'").first()
    assert (row["data_type"], row["missing"], row["distinct"]) == ("string", 0, 42)
    profiling.profile_raw_tables(spark, sf0001, out, spark.createDataFrame(
        [("sellers", "seller_id", "other"), ("products", "product_id", "what is sold")], schema))
    assert written() == {("sellers", "seller_id"): "who sells", ("products", "product_id"): "what is sold"}


def test_city_variants_worked_out_by_hand(spark):
    # City spellings made up for the test.
    values = ["sao paulo", "São Paulo", "São Paulo", "sao paulo sp", "sao paulo2", "sao paulozinho", "rio", None]
    found = P.name_variants(spark.createDataFrame([(v,) for v in values], "city string"), "city", "sao paulo")
    assert {r["raw_value"]: r["rows"] for r in found.collect()} == {"sao paulo": 1, "São Paulo": 2, "sao paulo2": 1}


def test_reference_checks_worked_out_by_hand(spark):
    child = spark.createDataFrame([("a",), ("a",), ("b",), ("x",), ("x",), ("y",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("b",), ("b",), (None,)], "id string")
    row = P.foreign_key_test(child, "c", "k", parent, "p", "id").first()
    assert (row["child_rows"], row["blank_rows"], row["unmatched_rows"], row["unmatched_values"], row["status"]) == (7, 1, 3, 2, "BROKEN")
    found = P.unmatched_values(child, "k", parent, "id", "value", "rows").collect()
    assert {r["value"]: r["rows"] for r in found} == {"x": 2, "y": 1}


def test_tables_need_a_shared_folder_on_a_cluster():
    class Cluster:
        """Stands for a session whose executors run on other machines."""
        def __init__(self, **settings):
            self.settings = {key.replace("_", "."): value for key, value in settings.items()}
            self.conf = self.sparkContext = self
            self.master = "yarn"

        def get(self, key, default=None):
            return self.settings.get(key, default)

        def getCheckpointDir(self):
            return None

    with pytest.raises(ValueError, match="all executors share"):
        session.table_root(Cluster(spark_sql_warehouse_dir="file:/home/me/warehouse"))
    assert session.table_root(Cluster(spark_sql_warehouse_dir="hdfs://a/b")) == "hdfs://a/b/parcelstat"
    assert session.table_root(Cluster(spark_checkpoint_dir="/shared")) == "/shared/parcelstat-tables"
