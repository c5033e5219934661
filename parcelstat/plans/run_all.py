"""Run every stage in order: ingest, profile, clean, model, validate, answer the questions.

Each stage is a distributed Spark job; this module only sequences them, writes
each answer table and stops at the first failed stage. The returned report
has one row per job.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelstat.operators import model as M
from parcelstat.plans import check_jobs, exploration_jobs, model_jobs, profiling, question_jobs
from parcelstat.plans import validation as V
from parcelstat.session import table_root
from parcelstat.sources import RawTables, write_table

# Check groups whose failure means the model cannot be trusted.
BLOCKING_GROUPS = ("1. Row counts", "2. Money totals", "3. Unique keys")

QUESTION_JOBS = [
    question_jobs.q1_baseline, question_jobs.q2_late_vs_on_time, question_jobs.q2_by_lateness_group,
    question_jobs.q3_late_rate_by_month, question_jobs.q3_spike_share, question_jobs.q4_by_state,
    question_jobs.q5_seller_vs_carrier, question_jobs.q6_seller_late_handoffs,
    question_jobs.q6_concentration, question_jobs.q6_top_sellers, question_jobs.q7_by_category,
    question_jobs.q7_furniture_categories, question_jobs.q7_by_weight, question_jobs.q8_by_quintile,
    question_jobs.q8_freight_within_state, question_jobs.q8_freight_by_state_extremes,
    question_jobs.q9_overall, question_jobs.q9_by_state, question_jobs.q9_correlation,
    exploration_jobs.spike_by_state, exploration_jobs.seller_carrier_matrix,
    exploration_jobs.kpi_measures, exploration_jobs.workbook_pivots,
]

REPORT_SCHEMA = "step int, stage string, job string, status string, rows bigint, seconds double"


class StageFailed(RuntimeError):
    pass


def run_all_jobs(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 raise_on_failure: bool = False, fmt: str = "parquet") -> DataFrame:
    """Ingest, profile, clean, model, validate and answer; stop at the first failed stage.

    Sources in `data_dir` are Parquet or, with `fmt`, CSV. All later stages read the typed
    copy, and each table is built once. Checked orders are stored with their state, line
    summary and latest score, so that no question joins them again.
    """
    typed = ""
    root = (out_dir or table_root(spark)).rstrip("/")
    model: dict[str, DataFrame] = {}
    sources = None
    report: list[tuple] = []

    def record(stage: str, job: str, action) -> bool:
        start = time.perf_counter()
        try:
            rows = action()
            status = "OK"
        except Exception as exc:
            rows, status = None, f"FAILED: {type(exc).__name__}: {exc}"
        report.append((len(report) + 1, stage, job, status, rows, round(time.perf_counter() - start, 3)))
        return status == "OK"

    def count_of(df: DataFrame) -> int:
        return df.count()

    def ingest() -> int:
        nonlocal typed
        tables = count_of(model_jobs.ingest_raw_tables(spark, data_dir, root, fmt))
        typed = model_jobs.typed_folder(spark, root)
        return tables

    def build() -> int:
        written, sizes = model_jobs.write_star_schema(spark, typed, root, model_jobs.read_cleaned(spark, root))
        model.update(written)
        return len(sizes)

    def validate() -> int:
        nonlocal sources
        accepted = V.accepted_answers(model["fact_orders"], check_jobs.answers_path(spark, data_dir, root))
        checks = write_table(V.validation_suite(RawTables(spark, typed), model, accepted), root, "checks")
        blocking = checks.filter(F.col("check_group").isin(list(BLOCKING_GROUPS))
                                 & (F.col("result") != "PASS")).count()
        if blocking:
            raise StageFailed(f"{blocking} blocking checks failed")
        orders = write_table(M.summarised_orders(model["fact_orders"], model["dim_customer"]), root, "summarised_orders")
        sources = RawTables(spark, typed).replaced("shop_orders", orders)
        return checks.count()

    stages = [
        ("ingest", "ingest_raw_tables", ingest),
        ("profile", "profile_raw_tables", lambda: count_of(profiling.profile_raw_tables(spark, typed, root))),
        ("clean", "clean_raw_tables", lambda: count_of(model_jobs.clean_raw_tables(spark, typed, root))),
        ("model", "build_star_schema", build),
        ("validate", "validate_star_schema", validate),
    ]
    ok = True
    for stage, job, action in stages:
        ok = record(stage, job, action)
        if not ok:
            break
    if ok:
        for job in QUESTION_JOBS:
            name = job.__name__
            if not record("questions", name, lambda job=job, name=name: count_of(
                    write_table(job(spark, sources), root + "/answers", name))):
                break
    if raise_on_failure and any(r[3] != "OK" for r in report):
        raise StageFailed(next(r for r in report if r[3] != "OK")[3])
    return spark.createDataFrame(report, REPORT_SCHEMA)
