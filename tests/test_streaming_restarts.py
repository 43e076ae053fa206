"""Ingest and strict Silver when files come late, out of order, or a batch is replayed."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from shoplake.schema import BRONZE_SCHEMA
from shoplake.session import read_input
from shoplake.streaming import sinks
from shoplake.streaming.silver import StrictSilverStream


@pytest.fixture
def listing(spark, data_root):
    return read_input(spark, os.path.join(data_root, "sf0.001"), "landing_lines")


def landed_files(listing, root) -> str:
    """The listing's lines as files, written without the library."""
    lines: dict[str, list] = {}
    for row in listing.collect():
        lines.setdefault(row.file_path, []).append((row.line_no, row.line))
    for path, own in lines.items():
        os.makedirs(root / os.path.dirname(path), exist_ok=True)
        (root / path).write_text("\n".join(line for _, line in sorted(own)), encoding="utf-8", newline="")
    return str(root)


def test_events_of_late_files_reach_strict_silver_once(spark, data_root, tmp_path):
    bronze = read_input(spark, os.path.join(data_root, "sf0.001"), "landed_events").select(*BRONZE_SCHEMA.fieldNames())
    middle = bronze.select(F.sort_array(F.collect_set("landed_at")).alias("t")).first().t
    late = F.col("landed_at") <= F.lit(middle[len(middle) // 2])
    folder, pipeline = str(tmp_path / "bronze"), StrictSilverStream(str(tmp_path / "strict"))
    stream = lambda: sinks.stream_of(spark, folder, BRONZE_SCHEMA)
    for number, part in enumerate([bronze.filter(~late), bronze.filter(late), bronze.filter(late)]):
        sinks.write_batch(part, folder, number)
        pipeline.run(spark, stream())
    whole = StrictSilverStream(str(tmp_path / "whole"))
    whole.run(spark, stream())
    ids = [r.event_id for r in pipeline.silver_table(spark).select("event_id").collect()]
    assert len(ids) == len(set(ids))
    # Copies that differ may pass the rules in one order only.
    differing = bronze.groupBy("event_id").agg(F.count_distinct(F.to_json(F.struct("event_type", "event_ts", "user_id", "amount", "device_type"))).alias("n"))
    unsure = {r.event_id for r in differing.where("n > 1").collect()}
    expected = {r.event_id for r in whole.silver_table(spark).select("event_id").collect()}
    assert set(ids) - unsure == expected - unsure
