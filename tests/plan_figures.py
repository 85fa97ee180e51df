"""What the steps of a query's plan counted while it ran."""

from __future__ import annotations

from pyspark.sql import DataFrame


def plan_figures(frame: DataFrame, metric: str, *steps: str) -> list[int]:
    """Run ``frame``; ``metric`` of every step of its final plan whose name begins with one of ``steps``."""
    frame.collect()
    found, left = [], [frame._jdf.queryExecution().executedPlan()]
    while left:
        node = left.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            left.append(node.executedPlan())
            continue
        if "QueryStage" in name:
            left.append(node.plan())
            continue
        value = node.metrics().get(metric)
        if name.startswith(steps) and value.isDefined():
            found.append(value.get().value())
        children = node.children()
        left += [children.apply(i) for i in range(children.size())]
    return found
