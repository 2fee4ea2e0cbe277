"""Plan shape and partitioning independence of the main queries."""

from cellscope.plans import location
from compare import rows_of_spark


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_broadcasts_dictionary_and_limits_ranking_map_side(spark, data_dir):
    plan = _plan(location.night_anchor(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "SortMergeJoin" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {q: rows_of_spark(getattr(location, q)(spark, root))
               for q in ("night_anchor", "grid_transitions", "signal_reject_report")}
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = {q: rows_of_spark(getattr(location, q)(spark, root)) for q in one}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven
