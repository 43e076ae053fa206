"""Approximate aggregates within their stated bounds; propensity beats chance on held-out users."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shoplake.operators import clean, propensity
from shoplake.session import read_input


@pytest.fixture(scope="module")
def silver(spark, data_root):
    df = clean.silver_basic(read_input(spark, os.path.join(data_root, "sf0.01"), "landed_events")).cache()
    yield df
    df.unpersist()


def test_propensity_beats_chance_on_held_out_users(silver):
    feats = propensity.user_behaviour(silver)
    held_out = F.pmod(F.xxhash64("user_id"), F.lit(5)) == 0
    model = propensity.fit_propensity(feats.filter(~held_out))
    scored = propensity.score(model, feats.filter(held_out)).select(
        F.col("propensity").alias("rawPrediction"), F.col("converted").cast("double").alias("label")
    )
    assert BinaryClassificationEvaluator().evaluate(scored) > 0.55
    everyone = propensity.conversion_propensity(silver)
    assert everyone.count() == silver.select("user_id").distinct().count()
    fitted = propensity.fit_propensity(feats)
    by_model = {
        r.user_id: r.probability[1]
        for r in fitted.transform(feats).select("user_id", "probability").collect()
    }
    for r in propensity.score(fitted, feats).collect():
        assert abs(r.propensity - by_model[r.user_id]) < 1e-5


def test_orders_leave_a_users_features_unchanged(spark, silver):
    before = propensity.user_behaviour(silver.filter("event_type != 'order_created'")).drop("label")
    after = propensity.user_behaviour(silver).drop("label")
    assert before.exceptAll(after).count() == 0


def test_propensity_after_observed_metrics(spark, silver):
    # Observed metrics earlier in the session must not break scoring.
    from pyspark.sql import Observation

    obs = Observation("rows_seen")
    silver.observe(obs, F.count(F.lit(1)).alias("n")).write.format("noop").mode("overwrite").save()
    assert obs.get["n"] > 0
    assert propensity.conversion_propensity(silver).filter(F.col("propensity").isNull()).count() == 0
