"""Streaming jobs over a few small review files: per-game statistics equal
the batch aggregate, re-delivered copies are dropped, and a restart on the
same checkpoint emits nothing again.

The reviews below are made up for the test.
"""

import datetime as dt

from ludex.schemas import RECOMMENDATIONS
from ludex.session import new_work_dir
from ludex.streaming import reviews as rs

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def _rows():
    rows = []
    for i in range(1, 41):
        t = T0 + dt.timedelta(minutes=7 * i)
        rec = None if i % 13 == 0 else (i % 3 != 0)
        hours = None if i % 11 == 0 else float(i % 9) * 12.5
        rating = 7.5 if i % 10 == 0 else None
        rows.append((i, 100 + i % 4, 500 + i % 6, rec, hours, rating, 0, 0, t, t))
    copies = [r for r in rows if r[0] % 5 == 0]     # delivered twice
    return rows, copies


def _write(spark, folder, rows):
    spark.createDataFrame(rows, RECOMMENDATIONS).coalesce(1).write.mode("append").parquet(folder)


def test_stream_equals_batch_and_restart(spark):
    rows, copies = _rows()
    folder = new_work_dir(spark, "stream_src")
    _write(spark, folder, rows[:20])
    _write(spark, folder, rows[20:] + copies)
    table, ckpt = new_work_dir(spark, "stats"), new_work_dir(spark, "stats_ckpt")
    rs.start_item_stats(spark, folder, table, ckpt).awaitTermination()
    rs.start_item_stats(spark, folder, table, ckpt).awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(table).collect())
    batch = rs.item_stats_batch(spark.createDataFrame(rows + copies, RECOMMENDATIONS))
    exp = sorted(tuple(r) for r in batch.collect())
    assert [g[:4] for g in got] == [e[:4] for e in exp]

    sink, ckpt2 = new_work_dir(spark, "dedup"), new_work_dir(spark, "dedup_ckpt")
    rs.start_dedup(spark, folder, sink, ckpt2).awaitTermination()
    rs.start_dedup(spark, folder, sink, ckpt2).awaitTermination()
    ids = [r["review_id"] for r in spark.read.parquet(sink).collect()]
    assert sorted(ids) == list(range(1, 41))
