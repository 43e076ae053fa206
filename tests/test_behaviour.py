"""Recommendations and burst alerts on small made-up events."""

from __future__ import annotations

from collections import defaultdict

from shoplake.operators import behaviour
from shoplake.schema import BRONZE_SCHEMA
from shoplake.streaming import sinks
from shoplake.streaming.alerts import BurstAlerts

SILVER = "user_id string, event_type string, product_id string"


def test_recommendations_follow_taste_and_leave_out_ordered_products(spark):
    # Made up for the test: two groups of users with separate tastes.
    rows = []
    for user in range(20):
        side = "a" if user % 2 else "b"
        for product in range(6):
            if (user // 2 + product) % 4:
                rows.append((f"u{user}", "order_created" if product == user % 6 else "page_view", f"{side}{product}"))
    rows += [("u1", "page_view", None), ("loner", "page_view", "z")]
    got = behaviour.product_recommendations(spark.createDataFrame(rows, SILVER), per_user=3).collect()
    ordered = {(u, p) for u, t, p in rows if t == "order_created"}
    per_user = defaultdict(list)
    for r in got:
        assert (r.user_id, r.product_id) not in ordered
        assert r.product_id[0] == ("a" if int(r.user_id[1:]) % 2 else "b")
        per_user[r.user_id].append(r.rank)
    assert len(per_user) == 20 and all(sorted(ranks) == [1, 2, 3] for ranks in per_user.values())


def event(i, user, time):
    return {"event_id": i, "user_id": user, "event_ts": time}


def test_alerts_count_ids_once_per_hour_across_restarts(spark, tmp_path):
    # Made up for the test: one hour that fills up over three runs, the last one late.
    runs = [
        [event("1", "bot", "2026-03-01T10:00:00Z"), event("1", "bot", "2026-03-01T10:30:00Z"), event("2", "bot", "2026-03-01T10:59:59.999999Z")],
        [event("2", "bot", "2026-03-01T10:05:00Z"), event("3", "bot", "2026-03-01T11:00:00Z"), event(None, "bot", "2026-03-01T10:01:00Z")],
        [event("4", "bot", "2026-03-01T12:10:00+02:00"), event("5", "Bot", "2026-03-01T10:10:00Z"), event("6", "bot", "yesterday")],
    ]
    source = str(tmp_path / "source")
    flagged = []
    for i, rows in enumerate(runs):
        full = [tuple(r.get(f.name) for f in BRONZE_SCHEMA) for r in rows]
        spark.createDataFrame(full, BRONZE_SCHEMA).write.parquet(f"{source}/chunk={i}")
        alerts = BurstAlerts(str(tmp_path / "alerts"), min_events=3)
        alerts.run(spark, sinks.stream_of(spark, source, BRONZE_SCHEMA))
        flagged.append([(r.user_id, str(r.window_start), r.events) for r in alerts.current(spark).collect()])
    assert flagged == [[], [], [("bot", "2026-03-01 10:00:00", 3)]]
