"""Streaming jobs keep to the rows that a batch concerns."""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal
from sparkbooks.schemas import POSTINGS
from sparkbooks.session import job_dir
from sparkbooks.streaming import bursts as SB


def test_delivery_that_comes_in_two_batches_is_whole(spark):
    def leg(batch, n, day):
        amount, loaded_at = Decimal("5.00"), dt.datetime(2010, 2, batch, tzinfo=dt.timezone.utc)
        return (batch, 1, 7, n, dt.date(2010, 1, day), None, None, "Expenses:Food", "$", amount, None, None, loaded_at)

    base = job_dir(spark, "cut-delivery-test")
    # The first delivery's last leg comes late, after a copy of another leg and a restatement.
    for rows in ([leg(1, 0, 1), leg(1, 1, 2)], [leg(1, 1, 2), leg(2, 0, 9)], [leg(1, 2, 3)]):
        spark.createDataFrame(rows, POSTINGS).write.mode("append").parquet(f"{base}/source")
        stream = spark.readStream.schema(POSTINGS).parquet(f"{base}/source")
        query = SB.start_bursts(spark, stream, f"{base}/state", f"{base}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
    want = (1, "Expenses:Food", "$", dt.date(2010, 1, 1), dt.date(2010, 1, 3), 3, Decimal("15.00"))
    assert [tuple(r) for r in SB.stored_bursts(spark, f"{base}/state").collect()] == [want]
