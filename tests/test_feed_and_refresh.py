"""The change feed in several forms and orders, refreshes after a stop, and models on hand-worked cases."""

import tempfile
from datetime import date

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from arrlens.operators import models
from arrlens.operators.arr import monthly_arr_fact
from arrlens.operators.changes import merge_subscription_updates, winning_changes
from arrlens.operators.quality import fact_violations
from arrlens.operators.staging import stage_subscriptions
from arrlens.plans import refresh
from arrlens.sources.schemas import FACT_COLUMNS, RAW_SUBSCRIPTION_SCHEMA
from arrlens.sources.tables import read_subscription_records, read_subscription_updates
from arrlens.streaming import updates as stream
from arrlens.streaming.state import ChangeState


@pytest.fixture
def split_feed(spark, sf0001):
    """A data folder whose feed is a folder; ``add(i)`` puts in the i-th quarter of the updates."""
    root = tempfile.mkdtemp(prefix="arrlens-feed-")
    feed = read_subscription_updates(spark, sf0001)
    quarter = F.floor(F.percent_rank().over(stream_order()) * 3.999)

    def add(number):
        part = feed.withColumn("part", quarter).where(F.col("part") == number).drop("part")
        part.coalesce(1).write.mode("append").parquet(f"{root}/subscription_updates.parquet")

    return root, add


def stream_order():
    from pyspark.sql import Window

    return Window.orderBy("received_at", "update_id")


def new_paths():
    root = tempfile.mkdtemp(prefix="arrlens-stream-")
    return stream.StreamPaths(sink=f"{root}/out", checkpoint=f"{root}/checkpoint")


def same_rows(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_a_folder_that_gains_files_in_any_order(spark, sf0001, split_feed):
    folder, add = split_feed
    paths, state_paths, day_paths = new_paths(), new_paths(), new_paths()
    for number in (3, 0, 2, 1):
        add(number)
        got = stream.stream_dedup_updates(spark, folder, paths)
        if number in (3, 1):
            state = stream.stream_subscription_state(spark, folder, state_paths)
            days = stream.stream_updates_per_day(spark, folder, day_paths)
    assert same_rows(got, read_subscription_updates(spark, sf0001).distinct())
    assert same_rows(state, stream.stream_subscription_state(spark, sf0001, new_paths()).select(state.columns))
    assert same_rows(days, stream.stream_updates_per_day(spark, sf0001, new_paths()))


def test_the_fact_follows_a_feed_of_several_batches(spark, sf0001, split_feed):
    folder, add = split_feed
    records, updates = read_subscription_records(spark, sf0001), read_subscription_updates(spark, sf0001)
    paths = new_paths()
    for number in (1, 3, 0, 2):
        add(number)
        if number in (3, 2):  # two files in one run, a batch each
            fact = stream.stream_monthly_arr_fact(spark, records, folder, paths, "streamed_fact", max_files_per_trigger=1)
    full = monthly_arr_fact(stage_subscriptions(merge_subscription_updates(records, updates))).select(*FACT_COLUMNS)
    assert same_rows(fact, full)


def test_a_small_batch_rewrites_one_bucket_and_may_run_twice(spark, sf0001):
    updates = read_subscription_updates(spark, sf0001).cache()
    root = new_paths().sink
    state = ChangeState(spark, root, buckets=8)
    state.apply(updates, 0)
    one = updates.where("change_type = 'update'").limit(1).withColumn("received_at", F.expr("timestamp'2027-01-01'")).cache()
    for batch_id in (1, 1, 2, 3):
        state.apply(one, batch_id)
    versions = spark.read.parquet(root).select("bucket", "version").distinct().collect()
    assert len([v for v in versions if v.version > 0]) == 2 and len(versions) <= 10
    assert same_rows(state.changes().select(updates.columns), winning_changes(updates.unionByName(one)))


def test_a_replayed_batch_adds_nothing(spark, sf0001):
    root = new_paths().sink
    rows = stream.arrival_day(read_subscription_updates(spark, sf0001))
    for batch_id in (0, 0, 1):
        stream.append_new(rows, batch_id, root)
    assert spark.read.parquet(root).count() == rows.select("update_id").distinct().count()


def test_refresh_rewrites_only_what_changed(spark, sf0001):
    records, updates = read_subscription_records(spark, sf0001), read_subscription_updates(spark, sf0001)
    database = "refreshed_by_bucket"
    merged = merge_subscription_updates(records, updates)
    assert len(refresh.refresh_fact(merged, database, buckets=8)) == 8
    assert refresh.refresh_fact(merged, database, buckets=8) == []
    # A bucket lost in a stop comes back.
    spark.sql(f"ALTER TABLE {database}.fct_monthly_arr DROP PARTITION (account_bucket = 3)")
    assert refresh.refresh_fact(merged, database, buckets=8) == [3]
    # One account more (made up): one bucket.
    more = spark.createDataFrame([period(7, "made-up", date(2024, 1, 5), date(2024, 6, 4), 12.5)], RAW_SUBSCRIPTION_SCHEMA)
    assert len(refresh.refresh_fact(merged.unionByName(more), database, buckets=8)) == 1
    full = monthly_arr_fact(stage_subscriptions(merged.unionByName(more))).select(*FACT_COLUMNS)
    assert same_rows(spark.table(f"{database}.fct_monthly_arr").select(*FACT_COLUMNS), full)
    # Back to the feed's own state.
    again = refresh.refresh_changed_accounts(records, updates, database, buckets=8)
    assert same_rows(again, monthly_arr_fact(stage_subscriptions(merged)).select(*FACT_COLUMNS))


def test_refresh_empties_buckets_and_follows_the_calendar(spark):
    """Made-up accounts; the one with the latest end date leaves, so every account's calendar moves."""
    rows = [period(i, f"p{i}", date(2024, 1, 5), date(2024, 8, 4), 10.0 * i) for i in range(1, 9)]
    rows.append(period(9, "last", date(2024, 1, 5), date(2025, 3, 4), 5.0))
    for kept in (rows, rows[:-1], rows[:2], [], rows[:3]):
        records = spark.createDataFrame(kept, RAW_SUBSCRIPTION_SCHEMA)
        refresh.refresh_fact(records, "refreshed_to_empty", buckets=4)
        full = monthly_arr_fact(stage_subscriptions(records)).select(*FACT_COLUMNS)
        assert same_rows(spark.table("refreshed_to_empty.fct_monthly_arr").select(*FACT_COLUMNS), full)


def test_refresh_writes_each_bucket_in_few_files(spark):
    """Made-up accounts, enough for every task to have some of each bucket if accounts were dealt otherwise."""
    rows = [period(i, f"p{i}", date(2024, 1, 5), date(2024, 8, 4), 10.0) for i in range(1, 401)]
    refresh.refresh_fact(spark.createDataFrame(rows, RAW_SUBSCRIPTION_SCHEMA), "refreshed_in_few_files", buckets=4)
    files = spark.table("refreshed_in_few_files.fct_monthly_arr").select(F.input_file_name()).distinct().count()
    assert 4 <= files <= int(spark.conf.get("spark.sql.shuffle.partitions"))


def period(account, key, start, end, arr, product="Desktop"):
    return (account, key, 1, start, product, "active", start, end, arr)


def test_one_account_over_five_years(spark):
    """Renewals, a paid contract beside free ones, inverted dates and a gap of one month (made-up ids)."""
    d = date
    groups = [
        (1, d(2021, 9, 11), d(2022, 9, 10), 2440.2), (11, d(2021, 9, 11), d(2022, 9, 10), 1e-9),
        (12, d(2022, 9, 9), d(2023, 9, 8), 2440.2), (1, d(2023, 9, 8), d(2022, 9, 9), 7520.2),
        (5, d(2023, 9, 9), d(2024, 11, 3), 3780.0), (5, d(2024, 11, 4), d(2025, 11, 3), 3780.0),
        (5, d(2025, 12, 9), d(2026, 12, 8), 3780.0), (2, d(2025, 12, 9), d(2026, 3, 8), 1e-9),
    ]
    rows = [period(1, f"{g}-{i}", *group[1:]) for g, group in enumerate(groups) for i in range(group[0])]
    fact = monthly_arr_fact(stage_subscriptions(spark.createDataFrame(rows, RAW_SUBSCRIPTION_SCHEMA)))
    got = [(r.date_month, r.monthly_arr, r.change_category, r.arr_change) for r in fact.orderBy("date_month").collect()]
    runs = [
        (12, 2440.2, "new", 2440.2), (12, 29282.4, "upgrade", 26842.2), (26, 18900.0, "downgrade", -10382.4),
        (1, 0.0, "churn", -18900.0), (12, 18900.0, "reactivation", 18900.0),
    ]
    want = [(arr, *((label, change) if i == 0 else ("no_change", 0.0))) for count, arr, label, change in runs for i in range(count)]
    assert len(got) == 63 and [g[1:] for g in got] == want
    assert (got[0][0], got[-1][0]) == (d(2021, 9, 1), d(2026, 11, 1))
    assert fact_violations(fact).count() == 0


def test_broken_facts_are_named(spark):
    months = [date(2024, m, 1) for m in range(1, 5)]
    columns = "account_id int, date_month date, monthly_arr double, previous_month_arr double, arr_change double, change_category string"
    rows = [(1, months[0], 5.0, 0.0, 5.0, "new"), (1, months[2], 5.0, 5.0, 0.0, "no_change")]
    rows += [(2, months[0], 5.0, 0.0, 5.0, "new"), (2, months[1], 7.0, 5.0, 1.0, "new")]
    rows += [(3, months[0], 5.0, 0.0, 5.0, "new"), (3, months[1], 5.0, 4.0, 0.0, "no_change"), (None, months[0], 1.0, 9.0, 0.0, "new")]
    got = {tuple(r) for r in fact_violations(spark.createDataFrame(rows, columns)).collect()}
    assert got == {(1, "non_contiguous"), (2, "change_sum"), (2, "many_new"), (3, "bad_previous")}


def test_an_account_that_stops_for_good_lowers_the_forecast(spark):
    """One of two equal accounts ends after March, so half of a month's ARR is lost once in six months."""
    end = date(2025, 12, 31)
    rows = [period(1, "a", date(2024, 1, 1), end, 100.0), period(2, "b", date(2024, 1, 1), date(2024, 3, 31), 100.0)]
    fact = monthly_arr_fact(stage_subscriptions(spark.createDataFrame(rows, RAW_SUBSCRIPTION_SCHEMA)))
    assert models.last_observed_month(date(2024, 6, 30)) == models.last_observed_month(date(2024, 7, 5)) == date(2024, 6, 1)
    assert models.monthly_retention(fact, date(2024, 6, 1)).first()[0] == pytest.approx(700 / 800)


def test_churn_scores_beat_chance_on_held_out_months(spark, sf001):
    fact = monthly_arr_fact(stage_subscriptions(read_subscription_records(spark, sf001))).where("account_id is not null")
    held = models.holdout_scores(fact, date(2026, 6, 30)).cache()
    assert held.agg(F.min("date_month"), F.max("date_month")).first() == (date(2025, 4, 1), date(2026, 3, 1))
    assert BinaryClassificationEvaluator(rawPredictionCol="churn_probability").evaluate(held) >= 0.6
