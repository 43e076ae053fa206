"""Erased users leave every table and every stored file; all other rows stay."""

from __future__ import annotations

import json
import os

import pytest

from shoplake.operators import clean, kpis
from shoplake.plans.erasure import ShopTables, UsersRemainError, erase_users_job
from shoplake.session import read_input
from shoplake.sources import commits, tables
from tests.compare import assert_same

# Bronze without the erased users, counted in SQL.
REMAINING_EVENTS = "SELECT count(*) AS n FROM landed_events WHERE user_id IS NULL OR user_id NOT IN ('u_1000', 'u_10000')"


def test_sizes_before_and_after(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    report = erase_users_job(spark, data_dir)
    assert_same(report.filter("table_name = 'bronze.events'").selectExpr("rows_after AS n"), data_dir, REMAINING_EVENTS)
    events = read_input(spark, data_dir, "landed_events")
    for row, bronze in (
        ("rows_before", events),
        ("rows_after", events.filter("user_id is null or user_id not in ('u_1000', 'u_10000')")),
    ):
        sizes = {r.table_name: r[row] for r in report.collect()}
        silver = clean.silver_basic(bronze)
        assert sizes["bronze.events"] == bronze.count()
        assert sizes["silver.events"] == silver.count()
        assert sizes["gold.user_conversion"] == kpis.user_conversion(silver).count()


def test_only_exact_ids_go_and_a_second_run_changes_nothing(spark, data_root, tmp_path):
    # Made-up users around a real event row.
    row = read_input(spark, os.path.join(data_root, "sf0.001"), "landed_events").limit(1)
    users = spark.createDataFrame([("gone",), ("gone",), ("Gone",), (" gone",), (None,)], "user_id string")
    bronze = row.drop("user_id").crossJoin(users).select(*row.columns)
    shop = ShopTables(spark, str(tmp_path))
    shop.bronze.append(bronze)
    shop.rebuild()
    first = shop.erase(["gone", "unknown"]).collect()
    assert first[0][:] == ("bronze.events", 5, 3)
    left = tables.read_table(spark, str(tmp_path), "bronze.events").select("user_id").collect()
    assert sorted(r.user_id or "" for r in left) == ["", " gone", "Gone"]
    assert all(r.rows_before == r.rows_after for r in shop.erase(["gone"]).collect())


def in_another_process(*paths: str) -> None:
    """Forget that this process wrote the tables, as a later run would not know."""
    commits._written.difference_update([f for f in commits._written if f.startswith(paths)])


def test_folders_of_earlier_runs_are_named_before_anything_is_written(spark, data_root, tmp_path):
    events = read_input(spark, os.path.join(data_root, "sf0.001"), "landed_events")
    shop = ShopTables(spark, str(tmp_path))
    shop.bronze.append(events)
    shop.rebuild()
    in_another_process(str(tmp_path))
    before = sorted(os.listdir(tmp_path / "bronze" / "events"))
    with pytest.raises(UsersRemainError, match="bronze.events/rows-.*silver.events/rows-.*gold.user_conversion/rows-"):
        shop.erase(["u_1000"])
    assert sorted(os.listdir(tmp_path / "bronze" / "events")) == before
    assert shop.erase(["u_1000"], leave_others=True).first().rows_after < events.count()
    assert shop.bronze.rows().where("user_id = 'u_1000'").isEmpty()
    assert len(shop.folders_of_others(["u_1000"])) == 3
    assert (tmp_path / "bronze" / "events" / next(n for n in before if n.startswith("rows-"))).exists()


def landed(root, files: dict[str, list[str]]) -> str:
    """Landing files with one event for each named user, made up for the test."""
    for name, users in files.items():
        path = root / f"date={name[:10]}" / f"{name}.json"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(json.dumps({"event_id": f"{name}-{i}", "user_id": u}) for i, u in enumerate(users)))
    return str(root)


def test_changes_made_at_the_same_time_are_both_kept(spark, tmp_path):
    path = str(tmp_path / "t")
    first, second, third = (commits.write_folder(spark.range(n), path) for n in (1, 2, 4))
    commits.commit(spark, path, lambda folders: {"rows": [first]})
    rivals = [second]

    def slow(folders):
        while rivals:  # another writer commits in between
            name = rivals.pop()
            commits.commit(spark, path, lambda f: {"rows": [*f["rows"], name]})
        return {"rows": [*folders["rows"], third]}

    commits.commit(spark, path, slow)
    assert commits.read(spark, path).count() == 7
