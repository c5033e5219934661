"""CSV exports keep every value; a load that stops leaves the earlier tables in use."""

import datetime as dt

import pytest

from parcelstat.plans import model_jobs
from parcelstat.sources import RAW_SCHEMAS, RAW_TABLES, RawTables, read_table, write_observed, write_table

# Texts made up for the test: edges, quotes, separators and every kind of line break.
TEXTS = ["plain", " edge ", "\ttab\t", 'a "quote"', '"', "a,b", "back\\slash\\", '\\"', "é ñ 😀", "a\nb", "a\rb", "a\r\nb", "\n", "\r", "  ", "NA", "null", "#x", "a b"]


def quoted(value: str | None) -> str:
    return "" if value is None else '"' + value.replace('"', '""') + '"'


def write_csvs(folder, **tables):
    """One file for each source; those not given have a header only."""
    folder.mkdir()
    for name in RAW_TABLES:
        fields = RAW_SCHEMAS[name].fieldNames()
        lines = [",".join(fields), *(",".join(quoted(row.get(f)) for f in fields) for row in tables.get(name, []))]
        (folder / f"{name}.csv").write_bytes(("\n".join(lines) + "\n").encode())
    return str(folder)


def test_loaded_values_are_unchanged(spark, tmp_path):
    reviews = [{"review_id": f"{i:05}", "order_id": "0012", "review_score": "5", "review_comment_message": text, "review_comment_title": "",
                "review_creation_date": "2018-01-02 00:00:00", "review_answer_timestamp": f"2018-01-02 03:04:05.{i:06}"} for i, text in enumerate(TEXTS)]
    payments = [{"order_id": "0012", "payment_sequential": "1", "payment_value": "99999999999.01"}] * 2
    folder = write_csvs(tmp_path / "csv", order_reviews=reviews, order_payments=payments)
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in model_jobs.load_csv_exports(spark, folder, str(tmp_path / "out")).collect()}
    loaded = RawTables(spark, model_jobs.typed_folder(spark, str(tmp_path / "out")))
    rows = sorted(loaded["order_reviews"].collect(), key=lambda r: r.review_id)
    assert [r.review_comment_message for r in rows] == TEXTS
    assert [r.review_answer_timestamp for r in rows] == [dt.datetime(2018, 1, 2, 3, 4, 5, i) for i in range(len(TEXTS))]
    n = len(TEXTS)
    assert report["order_reviews", "review_comment_message"] == (n, 0, n, sum(map(len, TEXTS)))
    assert report["order_reviews", "review_comment_title"] == (n, n, 0, 0)
    assert report["order_reviews", "review_score"] == (n, 0, 1, None)
    assert report["order_payments", "payment_value"] == (2, 0, 1, None)
    assert report["sellers", "seller_id"] == (0, 0, 0, 0)
    assert len(report) == sum(len(RAW_SCHEMAS[name]) for name in RAW_TABLES)


@pytest.mark.parametrize("bad", [{"price": "12,50"}, {"price": "12.505"}, {"shipping_limit_date": "2018-02-30 00:00:00"}, {"order_item_id": "1.5"}])
def test_a_bad_value_leaves_the_earlier_tables(spark, tmp_path, bad):
    out, line = str(tmp_path / "out"), {"order_id": "a", "price": "12.50"}
    model_jobs.load_csv_exports(spark, write_csvs(tmp_path / "good", order_lines=[line]), out)
    before = model_jobs.typed_folder(spark, out)
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        model_jobs.load_csv_exports(spark, write_csvs(tmp_path / "bad", order_lines=[line, line | bad], sellers=[{"seller_id": "new"}]), out)
    assert model_jobs.typed_folder(spark, out) == before
    typed = RawTables(spark, before)
    assert [r.order_id for r in typed["order_lines"].collect()] == ["a"] and typed["sellers"].count() == 0


@pytest.mark.parametrize("text", ["seller_city,seller_id,seller_zip_code_prefix,seller_state\nrio,1,2,RJ\n",
                                  "seller_id,seller_zip_code_prefix,seller_city,seller_state\r\n1,2,rio,RJ\r\n"])
def test_other_columns_or_line_ends_stop_the_load(spark, tmp_path, text):
    folder = write_csvs(tmp_path / "csv")
    (tmp_path / "csv" / "sellers.csv").write_bytes(text.encode())
    with pytest.raises(Exception, match="(?i)header"):
        model_jobs.load_csv_exports(spark, folder, str(tmp_path / "out"))


def test_a_wrong_count_leaves_the_earlier_table(spark, tmp_path):
    root = str(tmp_path)
    write_table(spark.range(3), root, "t")
    with pytest.raises(AssertionError, match="expected 5 rows, wrote 4"):
        write_observed(spark.range(4), root, "t", 5)
    assert read_table(spark, root, "t").count() == 3
    write_table(read_table(spark, root, "t").union(spark.range(2)), root, "t")  # a table may be built from its own earlier version
    assert read_table(spark, root, "t").count() == 5
    with pytest.raises(FileNotFoundError):
        read_table(spark, root, "missing")
