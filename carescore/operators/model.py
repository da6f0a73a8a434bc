"""Predicting a customer's category in the next run.

Training pairs come from consecutive runs of the score history: the features
of a customer's row in one run (score, totals, current band, and calls and
trouble tickets in the 30 days before that run) and the band the same customer
has in the next run.  The newest pair of runs is held out: the model is fitted
on the earlier pairs with Spark ML's multinomial logistic regression and then
predicts the newest run from the one before it, so its output can be checked
against what actually happened.

Interactions are counted per customer and day first (partial aggregation),
and each day is then assigned to the runs whose 30-day window covers it by
expanding against the short, size-checked list of run dates, so no range join
is needed.
"""

from __future__ import annotations


from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carescore import profile as P
from carescore.functions.steps import category_rank

RECENT_DAYS = 30
MAX_RUNS = 10_000
FEATURES = ["predicted_score", "total_tickets", "total_outages", "total_activities", "total_calls",
            "band", "recent_calls", "recent_tickets"]


def _run_list(history: DataFrame) -> list:
    runs = [r["run_date"] for r in history.select("run_date").distinct().limit(MAX_RUNS + 1).collect()]
    if len(runs) > MAX_RUNS:
        raise ValueError(f"more than {MAX_RUNS} runs")
    return sorted(runs)


def _recent_counts(rows: DataFrame, time_col: str, runs: list, out: str) -> DataFrame:
    """Per (userid, run_date): rows in the RECENT_DAYS before the run (run time included)."""
    per_day = (rows.where(F.col("userid").isNotNull() & F.col(time_col).isNotNull())
               .groupBy("userid", F.col(time_col).alias("t")).agg(F.count(F.lit(1)).alias("n")))
    run_arr = F.array(*[F.lit(r.isoformat(sep=" ")).cast("timestamp_ntz") for r in runs])
    span = F.make_dt_interval(F.lit(RECENT_DAYS))
    covering = F.filter(run_arr, lambda r: (F.col("t") <= r) & (F.col("t") > r - span))
    return (per_day.select("userid", "n", F.explode(covering).alias("run_date"))
            .groupBy("userid", "run_date").agg(F.sum("n").alias(out)))


def training_pairs(history: DataFrame, calls: DataFrame, tickets: DataFrame) -> DataFrame:
    """Rows of one run with features, and the customer's band in the next run (``next_band``)."""
    runs = _run_list(history)
    order = history.sparkSession.createDataFrame(
        [(r, i) for i, r in enumerate(runs)], "run_date TIMESTAMP_NTZ, run_index INT")
    h = history.join(F.broadcast(order), "run_date").withColumn("band", category_rank(F.col("score_category")))
    nxt = h.select("userid", (F.col("run_index") - 1).alias("run_index"), F.col("band").alias("next_band"))
    pairs = h.join(nxt, ["userid", "run_index"])
    rc = _recent_counts(calls.select("userid", "entry_time"), "entry_time", runs, "recent_calls")
    rt = _recent_counts(tickets.select("userid", "creation_time"), "creation_time", runs, "recent_tickets")
    return (pairs.join(rc, ["userid", "run_date"], "left").join(rt, ["userid", "run_date"], "left")
            .fillna(0, ["recent_calls", "recent_tickets"]))


def category_change_model(history: DataFrame, calls: DataFrame, tickets: DataFrame) -> DataFrame:
    """Predicted next-run category for every customer of the newest pair of runs, beside the actual one."""
    pairs = training_pairs(history, calls, tickets)
    last = pairs.agg(F.max("run_index")).first()[0]
    if last is None:
        return pairs.limit(0).select("userid")
    data = pairs.select("userid", "run_date", "run_index", "score_category",
                        *[F.col(c).cast("double").alias(c) for c in FEATURES],
                        F.col("next_band").cast("double").alias("label"))
    train = data.where(F.col("run_index") < last)
    test = data.where(F.col("run_index") == last)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(family="multinomial", maxIter=50, regParam=0.01, standardization=True),
    ])
    model = pipeline.fit(train if train.limit(1).count() else test)
    names = F.array(*[F.lit(c) for c in P.CATEGORIES])
    pred = model.transform(test)
    return pred.select(
        "userid", F.col("run_date").alias("from_run"), "score_category",
        F.element_at(names, F.col("label").cast("int") + 1).alias("next_category"),
        F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_category"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Share of held-out customers whose next category was predicted exactly, and of the stay-put guess."""
    return predictions.agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg((F.col("predicted_category") == F.col("next_category")).cast("double")).alias("accuracy"),
        F.avg((F.col("score_category") == F.col("next_category")).cast("double")).alias("stay_put_accuracy"),
    )
