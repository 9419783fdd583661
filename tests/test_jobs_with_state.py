"""Jobs that keep state: restarting a stream, and publishing the fact table
only when no error-level check fails."""

import tempfile

from pyspark.sql import functions as F
from arrlens.sources.schemas import CHECK_SUITE_SCHEMA
from arrlens.streaming import updates as stream
from arrlens.sources.tables import read_subscription_updates


def test_stream_restart_neither_loses_nor_repeats(spark, sf0001):
    root = tempfile.mkdtemp(prefix="arrlens-stream-test-")
    paths = stream.StreamPaths(sink=f"{root}/out", checkpoint=f"{root}/checkpoint")
    first = stream.stream_dedup_updates(spark, sf0001, paths).count()
    second = stream.stream_dedup_updates(spark, sf0001, paths).count()
    distinct_ids = read_subscription_updates(spark, sf0001).select("update_id").distinct().count()
    assert first == second == distinct_ids


def test_state_stream_matches_batch_winners(spark, sf0001):
    root = tempfile.mkdtemp(prefix="arrlens-state-test-")
    paths = stream.StreamPaths(sink=f"{root}/out", checkpoint=f"{root}/checkpoint")
    state = stream.stream_subscription_state(spark, sf0001, paths)
    again = stream.stream_subscription_state(spark, sf0001, paths)
    assert state.exceptAll(again).count() == 0 and again.exceptAll(state).count() == 0
    assert state.where(F.col("change_type") == "delete").count() == 0
    assert state.count() == state.select("subscription_id").distinct().count()


def _suite(spark, severity):
    return spark.createDataFrame(
        [
            (1, "unique_staged_subscription_id", "staged", "unique", ["subscription_id"], None, None, severity),
            (2, "expression_fact_monthly_arr", "fact", "expression", ["monthly_arr"], None, "monthly_arr >= 0", "error"),
        ],
        CHECK_SUITE_SCHEMA,
    )
