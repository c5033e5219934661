"""The streaming alert equals the batch result, also across a stop and restart."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq

from parcelstat.sources import RawTables
from parcelstat.streaming.late_rate_alert import late_rate_alert_batch, run_late_rate_alert
from parcelstat.streaming.overdue_alerts import EVENT_SCHEMA, run_overdue_alerts


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_stream_resumes_without_double_counting(spark, sf001):
    source = tempfile.mkdtemp(prefix="stream-src-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    table = pq.read_table(os.path.join(sf001, "shop_orders.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(source, "shop_orders-0001.parquet"))
    first = run_late_rate_alert(spark, source, out_dir=out, state_dir=state)
    first_rows = _sorted(first)
    batch_first = _sorted(late_rate_alert_batch(spark.read.parquet(os.path.join(source, "shop_orders-0001.parquet"))))
    assert first_rows == batch_first
    # A second file arrives, holding the rest of the orders (late rows of old months included).
    pq.write_table(table.slice(half), os.path.join(source, "shop_orders-0002.parquet"))
    second = _sorted(run_late_rate_alert(spark, source, out_dir=out, state_dir=state))
    expected = _sorted(late_rate_alert_batch(RawTables(spark, sf001)["shop_orders"]))
    assert second == expected
    # Restart with nothing new: no order is counted twice.
    again = _sorted(run_late_rate_alert(spark, source, out_dir=out, state_dir=state))
    assert again == expected


def test_stream_reads_a_table_of_part_files(spark, sf001):
    source, out, state = (tempfile.mkdtemp(prefix=f"stream-{name}-") for name in ("src", "out", "state"))
    orders = RawTables(spark, sf001)["shop_orders"]
    orders.repartition(5).write.parquet(os.path.join(source, "shop_orders.parquet"))
    expected = _sorted(late_rate_alert_batch(orders))
    assert len(expected) > 0
    for _ in range(2):  # the second run finds nothing new
        assert _sorted(run_late_rate_alert(spark, source, out_dir=out, state_dir=state)) == expected


def test_overdue_orders_are_alerted_once(spark, tmp_path):
    """Events made up for the test arrive in three runs; the second is repeated without new files."""
    day = lambda n: dt.date(2018, 1, n)
    runs = [[("late", "purchase", day(1), day(5)), ("good", "purchase", day(1), day(5)), ("never", "purchase", day(2), day(8)), ("odd", "purchase", day(4), day(2)),
             ("early", "delivery", day(1), None), ("late", "handoff", day(3), None)],
            [("good", "delivery", day(5), None), ("early", "purchase", day(6), day(9)), (None, "purchase", day(7), day(7))], [],
            [("late", "delivery", day(10), None), ("late", "handoff", day(3), None)]]
    found = []
    for number, events in enumerate(runs):
        if events:
            spark.createDataFrame(events, EVENT_SCHEMA).write.parquet(str(tmp_path / "events" / str(number)))
        found.append(sorted(tuple(r) for r in run_overdue_alerts(spark, str(tmp_path / "events"), str(tmp_path / "alerts")).collect()))
    odd, late, never = ("odd", day(2), day(4), "seller"), ("late", day(5), day(6), "carrier"), ("never", day(8), day(9), "seller")
    assert found == [[odd], [late, odd], [late, odd], [late, never, odd]]
