"""Named quality rules: keep rows passing every rule, and count passes and failures.

A rule is a name and a SQL predicate over an event with a parsed ``event_ts``. Only
a TRUE outcome passes; FALSE and NULL fail. Rules are read from the rule table (a
fixed-size configuration table: its few rows are read on the driver to build the
expressions) and evaluated as built-in expressions, so a rule check is a filter or
one aggregate with one ``count_if`` per rule - a single pass however many rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplake.operators.clean import dedupe_events
from shoplake.functions.timeparse import with_parsed_event_time


def load_rules(rules_table: DataFrame, layer: str | None = None) -> list[tuple[str, str, str]]:
    """Enabled rules as ``(rule_name, layer, predicate)``, optionally of one layer."""
    df = rules_table.filter(F.col("enabled") == F.lit(True))
    if layer is not None:
        df = df.filter(F.col("layer") == layer)
    rows = df.select("rule_name", "layer", "predicate").orderBy("rule_name").collect()
    return [(r.rule_name, r.layer, r.predicate) for r in rows]


def rule_passes(predicate: str):
    """A rule as a boolean column where only TRUE passes."""
    return F.coalesce(F.expr(predicate), F.lit(False))


def expect_or_drop(df: DataFrame, predicates: list[str]) -> DataFrame:
    """Keep the rows that pass every predicate (no predicate keeps every row)."""
    cond = F.lit(True)
    for p in predicates:
        cond = cond & rule_passes(p)
    return df.filter(cond)


def expectation_report(df: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Per rule, the rows passing and failing it, each rule counted independently.

    Returns ``rule_name, layer, passed, failed``. One aggregate pass computes every
    count, then the single row is unpivoted.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], "rule_name string, layer string, passed bigint, failed bigint")
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, (_, _, pred) in enumerate(rules):
        aggs.append(F.count_if(rule_passes(pred)).alias(f"_pass_{i}"))
    totals = df.agg(*aggs)
    entries = [
        F.struct(F.lit(name).alias("rule_name"), F.lit(layer).alias("layer"), F.col(f"_pass_{i}").alias("passed"))
        for i, (name, layer, _) in enumerate(rules)
    ]
    exploded = totals.select(F.col("_rows"), F.explode(F.array(*entries)).alias("r"))
    return exploded.select(
        F.col("r.rule_name").alias("rule_name"),
        F.col("r.layer").alias("layer"),
        F.col("r.passed").cast("long").alias("passed"),
        (F.col("_rows") - F.col("r.passed")).cast("long").alias("failed"),
    )


def apply_layer_rules(bronze: DataFrame, rules_table: DataFrame, layer: str = "silver") -> DataFrame:
    """Bronze rows (time parsed, no deduplication) passing every enabled rule of a layer."""
    preds = [p for _, _, p in load_rules(rules_table, layer)]
    return expect_or_drop(with_parsed_event_time(bronze), preds)


def rule_failure_report(bronze: DataFrame, rules_table: DataFrame) -> DataFrame:
    """Pass and fail counts of every enabled rule.

    Bronze rules see every Bronze row; Silver rules see the rows passing every
    Bronze rule, parsed and deduplicated with the repeatable survivor.
    """
    rules = load_rules(rules_table)
    bronze_rules = [r for r in rules if r[1] == "bronze"]
    silver_rules = [r for r in rules if r[1] == "silver"]
    parsed = with_parsed_event_time(bronze)
    bronze_report = expectation_report(parsed, bronze_rules)
    passed = expect_or_drop(parsed, [p for _, _, p in bronze_rules])
    silver_report = expectation_report(dedupe_events(passed), silver_rules)
    return bronze_report.unionByName(silver_report)


def observe_rules(df: DataFrame, rules: list[tuple[str, str, str]], name: str):
    """Attach per-rule pass counts to ``df``; they are collected by the next action on it.

    Returns the observed frame and a function giving the counts as a DataFrame
    ``rule_name, layer, passed, failed`` once that action has run.
    """
    obs = Observation(name)
    metrics = [F.count(F.lit(1)).alias("_rows")]
    metrics += [F.count_if(rule_passes(p)).alias(f"_pass_{i}") for i, (_, _, p) in enumerate(rules)]
    observed = df.observe(obs, *metrics)

    def counts(spark: SparkSession) -> DataFrame:
        got = obs.get
        rows = [
            (n, layer, int(got[f"_pass_{i}"]), int(got["_rows"]) - int(got[f"_pass_{i}"]))
            for i, (n, layer, _) in enumerate(rules)
        ]
        return spark.createDataFrame(rows, "rule_name string, layer string, passed bigint, failed bigint")

    return observed, counts
