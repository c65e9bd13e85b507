"""Operators against their plain single-window equivalents, and plan-shape checks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from estrela import jobs
from estrela.operators.periods import previous_period_delta, running_total, trailing_day_average
from estrela.operators.ranking import rank_desc
from estrela.operators.sequence import number_in_order
from tests.builders import rows_of


def random_rows(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        day = rng.randint(0, 9)
        value = None if rng.random() < 0.15 else rng.randint(-3, 5)
        rows.append((i * 7 + rng.randint(0, 6), day, value, rng.choice("abc")))
    return rows


@pytest.mark.parametrize("seed,width", [(1, 1), (2, 3), (3, 1000), (4, 16)])
def test_number_in_order_equals_global_window(spark, seed, width):
    df = spark.createDataFrame(random_rows(seed, 300), "row_id long, day int, v int, g string")
    got = number_in_order(
        df, ["day", "row_id"], [F.col("day"), F.floor(F.col("row_id") / width)], "pos", {"v": "prev_v"}, "row_id"
    )
    w = Window.orderBy("day", "row_id")
    expected = df.withColumns({"pos": F.row_number().over(w).cast("bigint"), "prev_v": F.lag("v").over(w)})
    assert rows_of(got) == rows_of(expected.select(*got.columns))
    generic = number_in_order(df, ["day", "row_id"], [F.col("day")], "pos", {"v": "prev_v"})
    assert rows_of(generic) == rows_of(expected.select(*generic.columns))


@pytest.mark.parametrize("partition", [(), ("g",)])
def test_rank_desc_equals_sql_rank(spark, partition):
    df = spark.createDataFrame(random_rows(5, 200), "row_id long, day int, v int, g string")
    got = rank_desc(df, "v", "r", partition)
    w = Window.partitionBy(*partition).orderBy(F.col("v").desc())
    expected = df.withColumn("r", F.when(F.col("v").isNotNull(), F.rank().over(w)).cast("bigint"))
    assert rows_of(got) == rows_of(expected)


def test_running_total_and_delta_properties(spark):
    df = spark.createDataFrame([(d, v) for d, v in enumerate([5, -2, 7, 0, 3, 11])], "d int, v long")
    totals = rows_of(running_total(df, ["v"], ["acc"], ["d"]).orderBy("d"), order_by=True)
    assert totals[-1][2] == sum(r[1] for r in totals)
    deltas = rows_of(previous_period_delta(df, "v", ["d"], "delta").orderBy("d"), order_by=True)
    assert sum(r[2] for r in deltas) == deltas[-1][1]
    shuffled = previous_period_delta(df.repartition(5), "v", ["d"], "delta")
    assert rows_of(shuffled) == sorted(deltas, key=repr)


def test_trailing_average_counts_missing_days_as_zero(spark):
    df = spark.createDataFrame(
        [("s", "2021-01-01", 7), ("s", "2021-01-05", 14), ("s", "2021-01-09", 7)], "k string, d string, v long"
    ).withColumn("d", F.to_date("d"))
    got = {r["d"].day: r["avg"] for r in trailing_day_average(df, "d", ["v"], ["avg"], 7, ["k"]).collect()}
    assert got == {1: 1.0, 5: 3.0, 9: 3.0}


def plan_text(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", ["covid_fact", "fines_fact", "current", "covid_monthly", "fines_rows"])
def test_plans_have_no_python_udf_or_cartesian_product(spark, data_root, table):
    plan = plan_text(getattr(jobs.Star(spark, str(data_root / "sf0.001")), table))
    for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert bad not in plan, bad


def test_covid_fact_windows_are_partitioned_by_block(spark, data_root):
    df = jobs.Star(spark, str(data_root / "sf0.001")).covid_fact
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(_block0" in plan
    assert "PushedFilters: [IsNotNull(city)]" in plan


def test_results_do_not_depend_on_shuffle_partitions(spark, data_root):
    tables_dir = str(data_root / "sf0.001")
    before = rows_of(jobs.Star(spark, tables_dir).covid_fact)
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        after = rows_of(jobs.Star(spark, tables_dir).covid_fact)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after


EAGER_JOBS = {
    "publish_star_schema",
    "published_tables_readback",
    "fact_fines_incremental_refresh",
    "covid_stream_current",
    "fines_stream_monthly_totals",
    "covid_stream_state_daily_bounded_lateness",
}


def lazy_jobs():
    import inspect

    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters.values())
        if fn.__module__ != "estrela.jobs" or name.startswith("_") or name in EAGER_JOBS:
            continue
        if [p.name for p in params[:2]] == ["spark", "tables_dir"] and all(p.default is not p.empty for p in params[2:]):
            names.append(name)
    return sorted(names)


def test_no_query_plans_a_cross_product_or_row_wise_python(spark, data_root):
    tables_dir = str(data_root / "sf0.001")
    for name in lazy_jobs():
        plan = getattr(jobs, name)(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
        for bad in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]:
            assert bad not in plan, (name, bad)


def test_rank_desc_across_magnitudes_and_signs(spark):
    values = [0, 0, 1, -1, 2, 3, 1024, 1023, -1024, 7, 7, None, 2**40, -(2**40), 5, 0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "k int, v long")
    got = rank_desc(df, "v", "r")
    expected = df.withColumn("r", F.when(F.col("v").isNotNull(), F.rank().over(Window.orderBy(F.col("v").desc()))).cast("bigint"))
    assert rows_of(got) == rows_of(expected)


def test_dense_numbering_of_text_equals_row_number(spark):
    from estrela.operators.sequence import dense_numbering

    rng = random.Random(11)
    alphabet = ["a", "B", "z", "É", "ç", " ", "~", "0", "ü", "日", "\t"]
    words = sorted({"".join(rng.choice(alphabet) for _ in range(rng.randint(0, 4))) for _ in range(120)})
    df = spark.createDataFrame([(w,) for w in words], "label string")
    got = dense_numbering(df, "label", "id")
    expected = df.withColumn("id", F.row_number().over(Window.orderBy("label")).cast("bigint"))
    assert rows_of(got) == rows_of(expected)


def test_dense_numbering_puts_null_and_empty_text_first(spark):
    from estrela.operators.sequence import dense_numbering

    df = spark.createDataFrame([("b",), (None,), ("",), ("a",)], "label string")
    got = rows_of(dense_numbering(df, "label", "id").orderBy("id"), order_by=True)
    assert got == [(None, 1), ("", 2), ("a", 3), ("b", 4)]


def test_rows_are_dealt_out_before_they_are_compared(spark):
    from estrela.plans.publish import compare_rows

    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "n long, t string")
    assert [tuple(row) for row in compare_rows(rows, rows.where("n > 0")).collect()] == [(3, True)]
    assert [tuple(row) for row in compare_rows(rows, rows.distinct()).collect()] == [(3, False)]
    plan = compare_rows(rows, rows)._jdf.queryExecution().executedPlan().toString()
    computed = plan[plan.rindex("Exchange hashpartitioning") :]
    assert "Union" in computed and "Aggregate" not in computed, plan


def test_numbering_sorts_rows_once_also_beside_a_large_summary(spark):
    rows = spark.createDataFrame([(k % 7, k, -k) for k in range(50)], "day long, k long, v long")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        numbered = number_in_order(rows, ["day", "k"], [F.col("day")], previous={"v": "before"})
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        found = rows_of(numbered)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    order = Window.orderBy("day", "k")
    expected = rows.withColumn("id", F.row_number().over(order).cast("bigint")).withColumn("before", F.lag("v").over(order))
    assert found == rows_of(expected)
    # Numbered first, the rows are already in the order that the join needs.
    assert plan.index("SortMergeJoin") < plan.index("row_number()"), plan
