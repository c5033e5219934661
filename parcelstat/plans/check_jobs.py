"""Data-quality jobs: each reads the raw sources of a data folder, builds the
modelled tables it checks and returns the check rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelstat.operators import checks as K
from parcelstat.operators import model as M
from parcelstat.plans import model_jobs
from parcelstat.plans import validation as V
from parcelstat.session import table_root
from parcelstat.sources import RawTables, source_tag


def _fact_orders(raw: RawTables) -> DataFrame:
    return M.build_fact_orders(raw["shop_orders"], raw["order_lines"], raw["products"],
                               raw["category_names"], raw["order_reviews"])


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every modelled table keeps exactly the rows of its raw source."""
    raw = RawTables(spark, data_dir)
    return K.check_row_counts(raw, model_jobs.model_tables(raw))


def check_money_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money totals are not inflated by joins."""
    raw = RawTables(spark, data_dir)
    return K.check_money_totals(raw, model_jobs.model_tables(raw))


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the modelled tables are unique."""
    raw = RawTables(spark, data_dir)
    return K.check_unique_keys(model_jobs.model_tables(raw))


def check_null_iff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact fields are null exactly when their rule says so."""
    return K.check_null_iff(_fact_orders(RawTables(spark, data_dir)))


def check_in_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact references resolve in their dimensions."""
    raw = RawTables(spark, data_dir)
    return K.check_in_dimension(model_jobs.model_tables(raw))


def check_one_latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly one latest review per reviewed order."""
    raw = RawTables(spark, data_dir)
    return K.check_one_latest_review(M.build_fact_reviews(raw["order_reviews"]))


def check_flag_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery flags against independent recalculations and implications."""
    return K.check_flag_consistency(_fact_orders(RawTables(spark, data_dir)))


def check_freight_pct_recalculated(spark: SparkSession, data_dir: str) -> DataFrame:
    """freight_pct recomputed from items within tolerance; rates add to 100."""
    raw = RawTables(spark, data_dir)
    return K.check_freight_pct_recalculated(_fact_orders(raw), raw["order_lines"])


def check_largest_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest single payment equals its order's items plus freight."""
    raw = RawTables(spark, data_dir)
    return K.check_largest_payment(raw["order_payments"], raw["order_lines"])


def scenario_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One example order per named delivery scenario."""
    return K.scenario_examples(_fact_orders(RawTables(spark, data_dir)))


def check_known_results(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        accept: bool = False) -> DataFrame:
    """Answers of the business questions against those saved from this folder's first or last accepted run.

    The first run saves its answers and reports them as NEW, as does a run with `accept`.
    """
    fact = _fact_orders(RawTables(spark, data_dir))
    return V.check_known_results(fact, V.accepted_answers(fact, answers_path(spark, data_dir, out_dir), accept))


def answers_path(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    """Where the accepted answers of a data folder are saved."""
    return f"{(out_dir or table_root(spark)).rstrip('/')}/known_results/{source_tag(data_dir)}"


def validate_star_schema(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the star schema, then run the forty-check suite over raw and written tables."""
    written, _ = model_jobs.write_star_schema(spark, data_dir, out_dir)
    accepted = V.accepted_answers(written["fact_orders"], answers_path(spark, data_dir, out_dir))
    return V.validation_suite(RawTables(spark, data_dir), written, accepted)
