"""Top-n per group: the single-window and the salted plans both give the exact top n."""

from pyspark.sql import functions as F

from carescore.operators.topk import map_side_limit_applies, top_n_per_group


def rows():
    # One hot group holding most rows, with many exact copies and ties; small
    # groups; a NULL key and NULL points (NULLs sort first ascending).
    out = [("hot", float(i % 7), i % 3) for i in range(600)]
    out += [("hot", 0.0, 0)] * 200
    out += [("a", 5.0, 1), ("a", None, 2), ("a", 1.0, 3)]
    out += [("b", 2.0, 1)]
    out += [(None, 3.0, 1), (None, 3.0, 1)]
    return out


def brute_force(data, n):
    groups = {}
    for k, p, t in data:
        groups.setdefault(k, []).append((p, t))
    out = set()
    for k, vals in groups.items():
        vals.sort(key=lambda v: (v[0] is not None, v[0] if v[0] is not None else 0.0, -v[1]))
        for r, (p, t) in enumerate(vals[:n], start=1):
            out.add((k, r, p, t))
    return out


def result(df):
    return {(r["k"], r["rank"], r["p"], r["t"]) for r in df.collect()}


def test_both_plans_match_brute_force(spark):
    data = rows()
    df = spark.createDataFrame(data, "k STRING, p DOUBLE, t INT").repartition(6)
    order = [F.col("p").asc(), F.col("t").desc()]
    for n in (1, 3, 5):
        assert map_side_limit_applies(df, n)
        want = brute_force(data, n)
        single = result(top_n_per_group(df, ["k"], order, n))
        salted = result(top_n_per_group(df, ["k"], order, F.lit(n)))
        assert single == want
        assert salted == want


def test_single_window_plan_prunes_before_one_exchange(spark):
    df = spark.createDataFrame(rows(), "k STRING, p DOUBLE, t INT")
    plan = top_n_per_group(df, ["k"], [F.col("p").asc()], 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "WindowGroupLimit" in plan
