"""Models of visitors: segments of similar viewing habits, and who comes back.

Rows whose visitor is the text ``null`` belong to nobody and are left out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KNOWN = "visitor_id != 'null'"
HABITS = ["n_sessions", "rows_per_session", "live_share"]
SECONDS_A_DAY = 86_400
HORIZON = 7                  # days within which a visitor counts as returned
LEARN_FROM = 3               # earlier forecasts to learn from, one day apart
SPANS = [1, 3, 7, 14]        # days before a forecast whose use is counted


def viewing_habits(rows: DataFrame) -> DataFrame:
    """Sessions, rows per session and share of live rows of each visitor.

    A row is live if its content has the length 0; an unknown length is not.
    """
    live = F.coalesce((F.col("content_total_time") == 0).cast("long"), F.lit(0))
    sessions = rows.where(KNOWN).groupBy("visitor_id", "session_id").agg(F.count("*").alias("n"), F.sum(live).alias("live"))
    return sessions.groupBy("visitor_id").agg(
        F.count("*").alias("n_sessions"), (F.sum("n") / F.count("*")).alias("rows_per_session"),
        (F.sum("live") / F.sum("n")).alias("live_share"))


def segments(habits: DataFrame, k: int = 5) -> DataFrame:
    """Group visitors into ``k`` segments, numbered from 0 by their mean number of sessions.

    k-means over the three habits, the first two as logarithms, each scaled to
    mean 0 and standard deviation 1.  Visitors of equal habits stay together;
    if there are no more than ``k`` different habits, each is a segment.
    """
    kinds = habits.groupBy(*HABITS).agg(F.count("*").alias("visitors"))
    if kinds.limit(k + 1).count() <= k:
        numbered = kinds.select(*HABITS, (F.row_number().over(Window.orderBy(*HABITS)) - 1).alias("segment"))
        return habits.join(F.broadcast(numbered), HABITS).select("visitor_id", "segment", *HABITS)

    values = {"n_sessions": F.log("n_sessions"), "rows_per_session": F.log("rows_per_session"), "live_share": F.col("live_share")}
    spread = habits.agg(*(f(v).alias(f"{c}_{n}") for c, v in values.items()
                          for n, f in {"mean": F.mean, "std": F.stddev_pop, "low": F.min, "high": F.max}.items())).first()
    scaled = {f"_{c}": (v - spread[f"{c}_mean"]) / spread[f"{c}_std"] if spread[f"{c}_low"] < spread[f"{c}_high"] else F.lit(0.0)
              for c, v in values.items()}
    assemble = VectorAssembler(inputCols=list(scaled), outputCol="_features")
    points = assemble.transform(kinds.withColumns(scaled)).select("_features", "visitors").persist()
    for seed in range(10):   # another start if a segment ended up empty
        model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, initMode="random" if seed else "k-means||", weightCol="visitors",
                       featuresCol="_features", predictionCol="_cluster").fit(points)
        placed = model.transform(assemble.transform(habits.withColumns(scaled)))
        order = [r[0] for r in placed.groupBy("_cluster").agg(F.avg("n_sessions").alias("m")).orderBy("m", "_cluster").collect()]
        if len(order) == k:
            break
    points.unpersist()
    number = F.array_position(F.lit(order), F.col("_cluster")) - 1
    return placed.select("visitor_id", number.cast("int").alias("segment"), *HABITS)


def visitor_days(rows: DataFrame) -> DataFrame:
    """Rows of each visitor on each UTC day since 1970 that has any."""
    day = F.floor(F.col("time_event") / SECONDS_A_DAY).cast("int")
    return (rows.where(KNOWN).where("time_event IS NOT NULL")
            .groupBy("visitor_id", day.alias("day")).agg(F.count("*").alias("n")))


def _as_of(days: DataFrame, moments: list[int]) -> DataFrame:
    """What is known of each visitor at the start of each of some days, and whether they came within the horizon after it."""
    ago = F.col("moment") - F.col("day")                      # 1 is the day before
    before, after = ago > 0, (ago <= 0) & (ago > -HORIZON)
    known = days.withColumn("moment", F.explode(F.lit(moments))).groupBy("visitor_id", "moment").agg(
        F.min(F.when(before, ago)).alias("last"), F.max(F.when(before, ago)).alias("first"),
        F.count(F.when(before, 1)).alias("days"), F.max(after).alias("returned"),
        *(F.count(F.when(before & (ago <= s), 1)).alias(f"days_{s}") for s in SPANS),
        F.sum(F.when(before & (ago <= SPANS[-1]), F.col("n")).otherwise(0)).alias("rows"))
    return known.where("last IS NOT NULL").select(
        "visitor_id", "returned", *(F.log(c).alias(f"log_{c}") for c in ("last", "first", "days")),
        *(f"days_{s}" for s in SPANS), F.log1p("rows").alias("log_rows"))


def return_forecast(days: DataFrame, day: dt.date) -> DataFrame:
    """Probability that each visitor seen before ``day`` comes back within a week from its start.

    A logistic regression on how recently and how often they came, learned
    from forecasts of earlier days whose week was over by then.  Without any
    visitor to learn from, every probability is one half.  ``returned`` tells
    what really happened.
    """
    moment = (day - dt.date(1970, 1, 1)).days
    now = _as_of(days, [moment])
    inputs = now.columns[2:]
    past = _as_of(days.where(F.col("day") < moment), [moment - HORIZON - k for k in range(LEARN_FROM)])
    past = VectorAssembler(inputCols=inputs, outputCol="features").transform(past.withColumn("label", F.col("returned").cast("double")))
    if past.isEmpty():
        return now.select("visitor_id", F.lit(0.5).alias("p_return"), "returned")
    model = LogisticRegression(regParam=0.01).fit(past.select("features", "label"))
    score = sum((F.col(c) * float(w) for c, w in zip(inputs, model.coefficients)), F.lit(float(model.intercept)))
    return now.select("visitor_id", (1 / (1 + F.exp(-score))).alias("p_return"), "returned")
