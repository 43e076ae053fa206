"""Conversion propensity: how likely is a user to order, given how they browse and cart?

Per user, behaviour features are aggregated from Silver - page views, cart
additions, sessions with either of them, distinct products touched and the cart-to-view rate - never
the orders themselves. A logistic regression (Spark ML, trained with distributed
gradient aggregation over all users) learns ``P(converted)``, and every user is
scored. :func:`fit_propensity` is exposed separately so that a model can be fitted
on one set of users and judged on another.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import write_and_read

FEATURES = ["log_views", "log_carts", "log_sessions", "log_products", "cart_rate", "has_cart"]


def user_behaviour(silver: DataFrame) -> DataFrame:
    """Per-user features and the conversion label (orders with an id > 0).

    Sessions and products are counted by a first aggregation per (user, session)
    and per (user, product), so no distinct count needs an ``Expand``.
    """
    is_view = F.col("event_type") == "page_view"
    is_cart = F.col("event_type") == "add_to_cart"
    is_order = (F.col("event_type") == "order_created") & F.col("event_id").isNotNull()
    per_session = silver.groupBy("user_id", "session_id").agg(
        F.count_if(is_view).alias("v"), F.count_if(is_cart).alias("c"), F.max(is_order.cast("int")).alias("o")
    )
    per_user = per_session.groupBy("user_id").agg(
        F.sum("v").cast("long").alias("page_views"),
        F.sum("c").cast("long").alias("cart_adds"),
        F.count_if(F.col("v") + F.col("c") > 0).cast("long").alias("sessions"),
        F.max("o").cast("double").alias("label"),
    )
    products = (
        silver.filter(is_view | is_cart)
        .groupBy("user_id", "product_id")
        .agg(F.lit(1).alias("_one"))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).cast("long").alias("products"))
    )
    feats = per_user.join(products, "user_id", "left").fillna(0, ["products"])
    return feats.select(
        "user_id",
        "page_views",
        "cart_adds",
        "sessions",
        "products",
        "label",
        F.log1p("page_views").alias("log_views"),
        F.log1p("cart_adds").alias("log_carts"),
        F.log1p("sessions").alias("log_sessions"),
        F.log1p("products").alias("log_products"),
        (F.col("cart_adds") / (F.col("page_views") + 1)).alias("cart_rate"),
        (F.col("cart_adds") > 0).cast("double").alias("has_cart"),
    )


def fit_propensity(features: DataFrame, reg_param: float = 0.01):
    """Fit the scaled logistic regression on per-user features (see :func:`user_behaviour`)."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg_param),
        ]
    )
    return pipeline.fit(features)


def score(model, features: DataFrame) -> DataFrame:
    """Each user's probability of converting under ``model``, with the actual outcome.

    The fitted scaler and regression reduce to one standard deviation and one weight
    per feature plus an intercept (a handful of numbers); the probability is the
    logistic function of the scaled, weighted sum, computed with built-in
    expressions rather than the model's own per-row closure.
    """
    scaler, regression = model.stages[1], model.stages[2]
    stds = scaler.std.toArray()
    weights = regression.coefficients.toArray()
    margin = F.lit(float(regression.intercept))
    for name, std, weight in zip(FEATURES, stds, weights):
        if std > 0:
            margin = margin + F.col(name) * F.lit(float(weight / std))
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return features.select(
        "user_id",
        "page_views",
        "cart_adds",
        "sessions",
        "products",
        F.round(probability, 6).alias("propensity"),
        (F.col("label") > 0).alias("converted"),
    )


def conversion_propensity(silver: DataFrame, reg_param: float = 0.01) -> DataFrame:
    """Fit on every user's behaviour and score every user with the probability of converting."""
    feats = write_and_read(user_behaviour(silver), "user-behaviour")
    return score(fit_propensity(feats, reg_param), feats)
