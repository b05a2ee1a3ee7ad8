"""Model, clustering and alert outputs checked by held-out accuracy and batch recomputation."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from parcelflow.plans.couriers import tracked_pings
from parcelflow.plans.curation import curated_orders_frame
from parcelflow.session import prepare_session
from parcelflow.sources import landed
from parcelflow.streaming import alerts


@pytest.fixture(scope="module")
def tables(spark, data_root):
    prepare_session(spark)
    return os.path.join(data_root, "sf0.01")


def _at(hour, minute):
    return dt.datetime(2026, 3, 2, hour, minute, tzinfo=dt.timezone.utc)


def _minutes(*values):
    return pd.Series([v * 60_000_000 for v in values], dtype="int64")


def test_one_alert_for_a_silence_however_messages_are_batched():
    """Pings until minute 20, none for two hours, then pings again; order 7 is open all the time."""
    pings = [*range(0, 21, 5), *range(140, 161, 5)]
    whole = alerts.CourierWatch()
    whole.add_events(_minutes(1), [7], ["picked_up"])
    whole.add_pings(_minutes(*pings))
    want = [(20 * 60_000_000, 35 * 60_000_000, 1, 7)]
    assert whole.judge(160 * 60_000_000) == want

    got, memory = [], None
    for k, minute in enumerate(reversed(pings)):
        watch = alerts.CourierWatch(memory)
        watch.add_pings(_minutes(minute))
        if k == 3:
            watch.add_events(_minutes(1), [7], ["picked_up"])
        memory = watch.memory()
    for until in range(0, 161, 7):
        watch = alerts.CourierWatch(memory)
        got += watch.judge(until * 60_000_000)
        memory = watch.memory()
    assert got == want


def test_closed_orders_stay_closed_and_late_pick_ups_raise_the_alert():
    watch = alerts.CourierWatch()
    watch.add_pings(_minutes(0))
    watch.add_events(_minutes(5, 2, 40), [1, 1, 2], ["delivered", "picked_up", "picked_up"])
    assert watch.judge(600 * 60_000_000) == [(0, 40 * 60_000_000, 1, 2)]


def test_alerts_match_a_search_of_every_silence(spark, tables):
    got = Counter(tuple(r) for r in alerts.stream_stale_courier_alerts(spark, tables).collect())
    activity = alerts.courier_activity(
        landed.read_landed(spark, tables, landed.GPS_MESSAGES), landed.read_landed(spark, tables, landed.STATUS_MESSAGES)
    )
    pings, events = defaultdict(set), defaultdict(set)
    for r in activity.collect():
        if r["kind"] == "ping":
            pings[r["courier_id"]].add(r["event_time"])
        else:
            rank = alerts.STATUS_ORDER.index(r["status"])
            events[r["courier_id"]].add((r["event_time"], rank, r["order_id"]))
    want, wait = Counter(), dt.timedelta(minutes=15)
    for courier, times in pings.items():
        times = sorted(times)
        for last, following in zip(times, [*times[1:], dt.datetime.max]):
            if following - last <= wait:
                continue
            changes = {t for t, _, _ in events[courier] if last + wait < t < following}
            for moment in sorted(changes | {last + wait}):
                latest = {order: (t, rank) for t, rank, order in sorted(events[courier]) if t <= moment}
                still_open = {(t, order) for order, (t, rank) in latest.items() if rank < len(alerts.OPEN_STATUSES)}
                if still_open:
                    want[(courier, last, moment, len(still_open), max(still_open)[1])] += 1
                    break
    assert got == want and want
