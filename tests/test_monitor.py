import datetime as dt

from netsentry.operators import monitor as mo
from netsentry.sources import read_alert_topic
from tests.build import BASE, messages


def test_read_alert_topic_from_offsets(spark):
    feed = (messages(spark, [["{}"]] * 4, topic="ids-alert", partition=0)
            .unionByName(messages(spark, [["{}"]] * 3, topic="ids-alert", partition=1))
            .unionByName(messages(spark, [["{}"]] * 2, topic="vds-alert", partition=0)))
    copies = feed.unionByName(feed)
    assert read_alert_topic(copies, "ids-alert").count() == 7
    got = sorted((r.kafka_partition, r.kafka_offset) for r in read_alert_topic(copies, "ids-alert", {0: 2}).collect())
    assert got == [(0, 2), (0, 3)]
    assert read_alert_topic(copies, "ids-alert", {}).count() == 0


def test_silent_periods_gaps_tail_and_idle_jobs(spark):
    def at(seconds):
        return dt.datetime.fromtimestamp(BASE + seconds, dt.timezone.utc).replace(tzinfo=None)

    log = spark.createDataFrame(
        [(1, "traffic", "t", at(0), 5, 1), (2, "traffic", "t", at(30), 0, None), (3, "traffic", "t", at(4000), 2, 3),
         (4, "ids", "a", at(100), 1, 1), (5, "ids", "a", at(9000), 1, 2)],
        "log_id bigint, job string, target string, batch_time timestamp, rows_written bigint, max_row_id bigint")
    rows = sorted((r.job, r.from_minute, r.to_minute) for r in mo.silent_periods(log, as_of=BASE + 9000).collect())
    def minute(s):
        return BASE + s - (BASE + s) % 60

    assert ("traffic", BASE, minute(4000)) in rows
    assert ("traffic", minute(4000), BASE + 9000) in rows
    assert ("ids", minute(100), BASE + 9000) in rows
    assert ("portscan", None, BASE + 9000) in rows and ("vds", None, BASE + 9000) in rows
    # The ids write at exactly the check time is not before it, so it does not end the silence.
    assert len(rows) == 6


def test_consumer_lag_and_resume_edge_cases(spark):
    at = dt.datetime(2024, 1, 1)
    # Made-up commits: a tie on commit time (larger offset wins), a lost offset and one past the newest.
    offsets = spark.createDataFrame(
        [("ids", "ids-alert", 0, 3, at), ("ids", "ids-alert", 0, 5, at), ("ids", "ids-alert", 0, 9, at - dt.timedelta(1)),
         ("ids", "ids-alert", 1, 0, at), ("vds", "vds-alert", 0, 50, at)],
        "consumer string, topic string, kafka_partition int, committed_offset bigint, committed_at timestamp")
    feed = (messages(spark, [["{}"]] * 8, topic="ids-alert", partition=0)
            .unionByName(messages(spark, [["{}"]] * 4, topic="ids-alert", partition=1, first_offset=2))
            .unionByName(messages(spark, [["{}"]] * 3, topic="vds-alert", partition=0)))
    copies = feed.unionByName(feed)
    lag = {(r.topic, r.kafka_partition): r for r in mo.consumer_lag(offsets, copies).collect()}
    assert (lag[("ids-alert", 0)].committed_offset, lag[("ids-alert", 0)].pending, lag[("ids-alert", 0)].in_range) == (
        5, 3, True)
    assert (lag[("ids-alert", 1)].in_range, lag[("ids-alert", 1)].pending) == (False, 4)
    assert (lag[("vds-alert", 0)].in_range, lag[("vds-alert", 0)].pending) == (False, 0)
    resumed = sorted((r.topic, r.kafka_partition, r.kafka_offset) for r in mo.resume_from_offsets(offsets, copies).collect())
    assert resumed == [("ids-alert", 0, 5), ("ids-alert", 0, 6), ("ids-alert", 0, 7)]
