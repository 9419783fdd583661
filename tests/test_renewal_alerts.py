"""Renewal alerts over a feed that arrives in parts."""

from pyspark.sql import functions as F

from arrlens.sources.catalog import new_work_dir
from arrlens.sources.tables import read_subscription_records, read_subscription_updates
from arrlens.streaming.alerts import overdue_renewals, stream_renewal_alerts
from arrlens.streaming.updates import StreamPaths


def test_each_alert_is_raised_once_over_several_runs(spark, sf0001):
    records, updates = read_subscription_records(spark, sf0001), read_subscription_updates(spark, sf0001)
    folder = new_work_dir(spark, "feed-in-parts")
    paths = StreamPaths(f"{folder}/out", f"{folder}/progress")
    raised = []
    for months in ([1, 2, 3], [4, 5, 6], []):
        part = updates.where(F.month("received_at").isin(months))
        if months:
            part.coalesce(1).write.mode("append").parquet(f"{folder}/subscription_updates.parquet")
        raised.append(sorted(map(tuple, stream_renewal_alerts(spark, records, folder, paths).collect())))
    assert raised[0] and set(raised[0]) < set(raised[1])
    assert raised[1] == raised[2] == sorted(map(tuple, overdue_renewals(records, updates).collect()))
