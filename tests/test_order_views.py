from __future__ import annotations

import datetime as dt

from shoplake.session import configure
from shoplake.streaming.order_views import OrderViews
from shoplake.streaming.silver import silver_schema


def test_pairs_are_found_across_runs_with_one_store_for_each_partition(spark, tmp_path):
    configure(spark)
    silver, schema = str(tmp_path / "silver"), silver_schema(with_arrival=True)
    pairs = OrderViews(str(tmp_path / "pairs"))
    found = []
    for hour, (event_id, event_type) in enumerate([("v", "page_view"), ("o", "order_created")]):
        at = dt.datetime(2026, 1, 1, hour)
        known = {"event_id": event_id, "event_type": event_type, "user_id": "u", "product_id": "p", "event_ts": at, "landed_at": at}
        row = tuple(known.get(name) for name in schema.fieldNames())
        spark.createDataFrame([row], schema).write.mode("append").parquet(silver)
        progress = pairs.run(spark, silver).recentProgress
        assert [p.numInputRows > 0 for p in progress] == [True]
        state = progress[0].stateOperators[0]
        assert state.numStateStoreInstances == state.numShufflePartitions
        found.append([(r.order_event_id, r.view_event_id) for r in pairs.current(spark).collect()])
    assert found == [[], [("o", "v")]]
