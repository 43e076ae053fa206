"""Erasing users on request: from Bronze and from every table built from it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators import clean
from shoplake.plans.jobs import GOLD_TABLES
from shoplake.schema import BRONZE_TABLE, SILVER_TABLE
from shoplake.session import configure, new_work_dir, read_input
from shoplake.sources import commits, tables
from shoplake.sources.bronze import BronzeTable, UsersRemainError

TABLES = [BRONZE_TABLE, SILVER_TABLE, *GOLD_TABLES]


class ShopTables:
    """Bronze, basic Silver and the four Gold tables of a warehouse.

    Bronze is the table that the ingest jobs fill and every other reader sees.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.spark, self.warehouse = spark, warehouse
        self.bronze = BronzeTable(spark, tables.layer_path(warehouse, BRONZE_TABLE))

    def rebuild(self) -> None:
        """Build Silver and Gold anew from the stored Bronze rows, and remove what this process wrote before."""
        tables.overwrite_table(clean.silver_basic(self.bronze.rows()), self.warehouse, SILVER_TABLE)
        silver = tables.read_table(self.spark, self.warehouse, SILVER_TABLE)
        for name, build in GOLD_TABLES.items():
            tables.overwrite_table(build(silver), self.warehouse, name)
        for name in TABLES:
            commits.remove_replaced(self.spark, tables.layer_path(self.warehouse, name))

    def erase(self, user_ids: Iterable[str], leave_others: bool = False) -> DataFrame:
        """Erase every row of ``user_ids`` and return (table_name, rows_before, rows_after) of all tables.

        Ids are compared exactly; rows without a user stay. Stored folders that other processes
        wrote are never removed. If one holds a user, :class:`UsersRemainError` names it before
        anything is written; with ``leave_others`` the erasure goes on and the folders are left
        to their owner (:meth:`folders_of_others` names them). A rerun completes a stopped erasure.
        """
        ids = sorted(set(user_ids))
        others = self.folders_of_others(ids)
        if others and not leave_others:
            raise UsersRemainError(f"other runs wrote folders that hold users to be erased: {', '.join(others)}")
        before = self._sizes()
        self.bronze.erase(ids, leave_others)
        self.rebuild()
        after = self._sizes()
        rows = [(name, before[name], after[name]) for name in TABLES]
        return self.spark.createDataFrame(rows, "table_name string, rows_before long, rows_after long")

    def folders_of_others(self, user_ids: Iterable[str]) -> list[str]:
        """Stored folders with rows of the users that another process wrote, as ``table/folder``."""
        found = []
        for name in TABLES:
            path = tables.layer_path(self.warehouse, name)
            holding = commits.folders_with(self.spark, path, "user_id", sorted(set(user_ids)))
            found += [f"{name}/{folder}" for folder in holding if not commits.written_here(path, folder)]
        return found

    def _sizes(self) -> dict[str, int]:
        return {name: tables.read_table(self.spark, self.warehouse, name).count() for name in TABLES}


def erase_users_job(spark: SparkSession, data_dir: str, user_ids: Iterable[str] = ("u_1000", "u_10000")) -> DataFrame:
    """Build all tables from the landed events, then erase ``user_ids`` from them."""
    shop = ShopTables(configure(spark), new_work_dir(spark, "erasure"))
    shop.bronze.append(read_input(spark, data_dir, "landed_events"))
    shop.rebuild()
    return shop.erase(user_ids)
