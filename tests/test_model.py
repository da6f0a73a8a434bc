"""The next-category model, judged on the held-out newest pair of runs."""

from pyspark.sql import functions as F

from carescore import profile as P
from carescore.operators import model
from carescore.sources.tables import read_table


def test_held_out_accuracy_and_coverage(spark, sf001):
    hist = read_table(spark, sf001, "score_history")
    preds = model.category_change_model(hist, read_table(spark, sf001, "call_records"),
                                        read_table(spark, sf001, "ticket_faults"))
    acc = model.held_out_accuracy(preds).first()
    pairs = model.training_pairs(hist, read_table(spark, sf001, "call_records"),
                                 read_table(spark, sf001, "ticket_faults"))
    last = pairs.agg(F.max("run_index")).first()[0]
    assert acc["customers"] == pairs.where(F.col("run_index") == last).count() > 0
    assert acc["accuracy"] >= 0.8
    assert {r["predicted_category"] for r in preds.select("predicted_category").distinct().collect()} <= set(
        P.CATEGORIES)


def test_recent_counts_cover_the_thirty_days_before_each_run(spark):
    import datetime as dt
    run = dt.datetime(2026, 6, 30, 2, 30)
    # Made-up calls: inside, on the edge of and outside the window of the run.
    calls = spark.createDataFrame(
        [("u", run - dt.timedelta(days=1)), ("u", run), ("u", run - dt.timedelta(days=30)),
         ("u", run - dt.timedelta(days=31)), ("u", run + dt.timedelta(hours=1))],
        "userid STRING, entry_time TIMESTAMP_NTZ")
    got = model._recent_counts(calls, "entry_time", [run], "n").first()
    assert got["n"] == 2
