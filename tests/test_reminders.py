"""Cart reminders over several micro-batches."""

from __future__ import annotations

import random

from shoplake.streaming.reminders import HOUR, CartReminders

EVENTS = "user_id string, landed long, ordered long, added long"


def test_reminders_do_not_depend_on_the_batches(spark, tmp_path):
    choice = random.Random(3)
    events = []
    for i in range(240):
        happened = i * HOUR // 6 - choice.randrange(3 * HOUR)
        ordered, added = choice.choice([(happened, None), (None, happened), (None, happened), (None, None)])
        events.append((f"u{choice.randrange(12)}", i * HOUR // 6, ordered, added))
    ticks = [(None, landed, None, None) for _, landed, _, _ in events]
    given = []
    for name, size in (("one", 240), ("many", 40)):
        reminders = CartReminders(str(tmp_path / name), all_users_every=2)
        for i in range(0, 240, size):
            part = events[i : i + size] + ticks[i : i + size]
            reminders.remind(spark.createDataFrame(part, EVENTS), i // size)
            if i == 2 * size:  # a batch that is replayed counts once
                reminders.remind(spark.createDataFrame(part, EVENTS), i // size)
        given.append(sorted(tuple(r) for r in reminders.current(spark).collect()))
    assert given[0] == given[1]
    assert len(given[0]) > 12
