"""Writing tables as Parquet. An earlier table stays in use until the new one is complete and checked."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from parcelstat.sources.versions import next_version, switch_version

# Independent tables written at once: each write is its own Spark job, and
# concurrent jobs let small tables use executors a large write leaves idle.
WRITE_THREADS = 8


def _write_counted(df: DataFrame, path: str, expected_rows: int | DataFrame | None, what: str) -> tuple[DataFrame, int]:
    """Write Parquet files while counting their rows in the same pass; a wrong count raises."""
    if isinstance(expected_rows, DataFrame):
        expected_rows = expected_rows.count()
    seen = Observation(f"rows of {what}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("compression", "zstd").parquet(path)
    rows = seen.get["rows"]
    if expected_rows is not None and rows != expected_rows:
        raise AssertionError(f"{what}: expected {expected_rows} rows, wrote {rows}; the earlier table is still in use")
    return df.sparkSession.read.parquet(path), rows


def write_observed(df: DataFrame, root: str, name: str, expected_rows: int | None = None,
                   what: str | None = None) -> tuple[DataFrame, int]:
    """Replace the table `name` below `root`; returns it read back, with its row count.

    Reading it back cuts the lineage, so later stages start from the stored files. With
    `expected_rows`, another count stops the job before the table is replaced.
    """
    new = next_version(df.sparkSession, f"{root.rstrip('/')}/{name}")
    written = _write_counted(df, new.path, expected_rows, what or name)
    switch_version(df.sparkSession, new)
    return written


def write_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Replace the table `name` below `root` and return it read back."""
    return write_observed(df, root, name)[0]


def write_many(tables: list[tuple[str, DataFrame, int | DataFrame | None, str | None]],
               root: str) -> dict[str, tuple[DataFrame, int]]:
    """Replace a set of tables at once: (name, frame, expected rows, label) entries, written as concurrent jobs.

    The expected rows may be a number or a frame whose row count is taken in the same thread.
    Returns name -> (written table, rows written). The set is in `current_version(root)`, one
    folder for each name. A failed write or a wrong row count raises after the other writes
    finish, and the earlier set stays in use.
    """
    spark = tables[0][1].sparkSession
    new = next_version(spark, root.rstrip("/"))
    with ThreadPoolExecutor(max_workers=min(WRITE_THREADS, len(tables))) as pool:
        futures = {name: pool.submit(_write_counted, df, f"{new.path}/{name}", expected, what or name)
                   for name, df, expected, what in tables}
    written = {name: future.result() for name, future in futures.items()}
    switch_version(spark, new)
    return written
