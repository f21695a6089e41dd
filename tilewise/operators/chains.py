"""Group transitively linked rows without enumerating every link in a dense cluster."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tilewise.operators.balanced_join import left_join_lookup
from tilewise.operators.box_tree import BoxTree
from tilewise.operators.components import connected_components
from tilewise.operators.ordering import top_rows
from tilewise.runtime import aggregate, checkpoint, checkpoint_with_metrics

# Maximum number of rows sampled per bucket. The first pass compares all rows against this sample.
SCOUTS_PER_BUCKET = 24


@dataclass(frozen=True)
class LinkRule:
    """A symmetric rule that defines which rows are linked.

    ``find`` returns the links ``(a, b)`` between the ``node`` ids of two DataFrames. ``bucket`` holds
    blocking key expressions: rows in the same bucket are usually linked. ``may_link`` tests whether a row
    can link to any row under a node of a :class:`BoxTree` over ``axes``, and must be exact on leaves.
    ``all_link`` tests whether it links to every row under that node.
    """

    find: Callable[[DataFrame, DataFrame], DataFrame]
    bucket: Sequence[str]
    axes: Mapping[str, float]
    may_link: str
    all_link: str = "false"


def assign_connected_groups(items: DataFrame, rule: LinkRule) -> DataFrame:
    """Add ``group_id`` and ``group_size``: the minimum ``node`` and total ``weight`` of each row's group.

    A dense cluster of m rows has m * m links, most of them redundant. All rows are therefore first compared
    with a small sample from each bucket, which includes small buckets in full. The unsampled rows are
    then compared with each other, skipping pairs already in the same group. The result is exact.
    """
    keys = [f"_bucket_{i}" for i in range(len(rule.bucket))]
    bucketed = items.selectExpr(
        "*", *(f"{sql} AS {key}" for key, sql in zip(keys, rule.bucket))
    )
    sampled, metrics = checkpoint_with_metrics(
        top_rows(bucketed, SCOUTS_PER_BUCKET, [xxhash64("node"), "node"], by=keys).drop(
            *keys
        ),
        full_buckets=f"count_if(position = {SCOUTS_PER_BUCKET})",
    )
    labelled = _merge(
        items.selectExpr("*", "node AS _group"),
        rule.find(items, sampled.drop("position")),
    )
    if metrics.full_buckets:
        labelled = _merge(
            labelled,
            _find_cross_group_links(labelled.join(sampled, "node", "left_anti"), rule),
        )
    groups = aggregate(
        labelled.groupBy("_group"), "min(node) AS group_id", "sum(weight) AS group_size"
    )
    return left_join_lookup(labelled, groups, ["_group"]).drop("_group")


def _merge(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """Merge groups connected by ``links`` under a single ``_group`` label."""
    components = connected_components(links.filter("a != b")).withColumnRenamed(
        "node", "_group"
    )
    return checkpoint(
        left_join_lookup(labelled, components, ["_group"]).selectExpr(
            "* EXCEPT (_group, component)", "coalesce(component, _group) AS _group"
        )
    )


def _find_cross_group_links(labelled: DataFrame, rule: LinkRule) -> DataFrame:
    tree = BoxTree(
        labelled.selectExpr(
            *rule.axes, "_group AS _least_group", "_group AS _greatest_group"
        ),
        rule.axes,
        {
            "_least_group": "min(_least_group)",
            "_greatest_group": "max(_greatest_group)",
        },
    )
    matches = tree.cover(
        labelled.select(*rule.axes, "_group"),
        may_match=f"(_least_group != _group OR _greatest_group != _group) AND {rule.may_link}",
        all_match=f"_least_group = _greatest_group AND {rule.all_link}",
    )
    return matches.selectExpr("_group AS a", "_least_group AS b").distinct()
