"""Reading physical plans."""

import re


def get_plan_text(rows):
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def get_scanned_paths(rows):
    """The path that each scan of files in the plan starts from."""
    return re.findall(r"Location: \w+ \[([^,\]]+)", get_plan_text(rows))


def assert_plan_is_scalable(plan):
    """The plan has no product of tables, no row-by-row Python and no window over all rows."""
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def find_shuffled_scans(node, key=None, shuffled=False):
    """The paths whose rows are shuffled before a broadcast join or a test of ``key`` cuts them."""
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return find_shuffled_scans(node.executedPlan(), key)
    if name.startswith("Scan parquet"):
        return [node.relation().location().rootPaths().mkString(",")] * shuffled
    selective_join = name == "BroadcastHashJoin" and node.joinType().sql() in (
        "INNER",
        "LEFT SEMI",
    )
    by_key = name == "Filter" and re.search(
        rf"{key}#\w+ (=|IN)", node.simpleString(1000)
    )
    shuffled = name == "Exchange" or (shuffled and not selective_join and not by_key)
    children = (node.children().apply(n) for n in range(node.children().size()))
    return [
        path for child in children for path in find_shuffled_scans(child, key, shuffled)
    ]
