"""Traversal of chains in which every node has at most one successor, with no depth limit.

Chains may merge, form cycles or point to a missing node. They are split wherever a chain
starts or two chains merge, producing segments: linear runs of nodes that can only be entered
at their head. Nodes are ranked within their segment once. All further work runs on the much
smaller segment graph using pointer jumping, which doubles the distance covered on each pass.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storesift.operators.groups import join_lookup
from storesift.operators.links import connected_components, follow_links
from storesift.sources.scratch import stage, stage_and_aggregate, workspace

NODES_PER_SEGMENT = 1024


@dataclass(frozen=True)
class Chains:
    """Chains of nodes, split into segments.

    `members` holds the nodes with their other columns, the `head` of their segment and their
    `offset` from it. `segments` holds each `head` with its `start` label (if any), the
    segment's `length` and the `next` node after it.
    """

    members: DataFrame
    segments: DataFrame

    @classmethod
    def among(cls, nodes: DataFrame) -> Self:
        """Build chains from `nodes`, which should be staged and have these columns:

        node   a unique id
        next   the id of the successor, if any. It may refer to a missing node.
        start  a label if a chain starts at this node, otherwise null
        place  a sort key that helps co-locate a chain's nodes. It only affects performance.
        """
        members = _rank_within_segments(nodes)
        segments = members.groupBy("head").agg(
            F.max("start").alias("start"),
            F.max_by("next", "offset").alias("next"),
            F.count("*").alias("length"),
        )
        return cls(members, stage(segments))

    def routes(self) -> DataFrame:
        """Return one row per chain and segment: `start`, `head` and the node count `before` it.

        Start labels must be unique. If a chain points to a missing node, its last row has
        that node as its `head`.
        """
        # A path reaches `head` in `steps` segments. It is either a route from a chain's `start`
        # or a jump from the segment `origin`. A single join extends both kinds.
        routes = self.segments.filter("start IS NOT NULL").select(
            "start", "head", F.lit(0).alias("steps"), F.lit(0).alias("before")
        )
        jumps = self.segments.filter("next IS NOT NULL").select(
            F.col("head").alias("origin"),
            F.col("next").alias("head"),
            F.lit(1).cast("bigint").alias("steps"),
            F.col("length").alias("before"),
        )
        paths = routes.unionByName(jumps, allowMissingColumns=True)
        steps_covered = 0
        is_route = F.col("start").isNotNull()
        max_steps_agg = F.max(F.when(is_route, F.col("steps")))
        with workspace(self.segments.sparkSession) as work_dir:
            while True:
                shortest_paths = (
                    _extend_paths(paths, jumps=paths.filter(~is_route))
                    .unionByName(paths.filter(is_route))
                    .groupBy("start", "origin", "head")
                    .agg(F.min("steps").alias("steps"), F.min("before").alias("before"))
                )
                paths, max_steps = stage_and_aggregate(
                    shortest_paths, max_steps_agg, work_dir
                )
                steps_covered = 2 * steps_covered + 1
                if (max_steps or 0) < steps_covered:
                    return stage(
                        paths.filter(is_route).select("start", "head", "before")
                    )

    def ends(self, amount: Column, node_info: Column) -> DataFrame:
        """Return one row per chain with its `start`, `length` and total node `amount`.

        `last` is the `node_info` of the last node. `ending` is `finished` if that node has no
        successor, `broken` if the successor is missing, and `cycle` if it is already on the chain.
        Each pass keeps one row per segment, regardless of how many chains share it.
        """
        with workspace(self.segments.sparkSession) as work_dir:
            segment_totals = self.members.groupBy("head").agg(
                F.sum(amount).alias("amount"),
                F.max_by(node_info, "offset").alias("last"),
            )
            initial_ending = F.when(F.col("next").isNull(), "finished")
            paths = stage(
                self.segments.join(segment_totals, "head").withColumn(
                    "ending", initial_ending
                ),
                work_dir,
            )
            resolved, unresolved_count = _resolve_path_endings(paths, work_dir)
            if unresolved_count:
                cyclic_paths = paths.join(
                    resolved.filter("ending IS NULL"), "head", "semi"
                )
                closed_paths, _ = _resolve_path_endings(
                    _close_cycles(stage(cyclic_paths, work_dir), work_dir), work_dir
                )
                resolved = resolved.filter("ending IS NOT NULL").unionByName(
                    closed_paths
                )
            return stage(resolved.filter("start IS NOT NULL").drop("head", "next"))

    def positions(self) -> DataFrame:
        """Return one row per chain and node, with `start` and the node's 1-based `position`.

        Segments are joined to their chains in chunks, so long segments are spread across tasks.
        """
        last_chunk = F.floor((F.col("length") - 1) / NODES_PER_SEGMENT)
        routes = self.routes().join(self.segments.select("head", "length"), "head")
        route_chunks = routes.withColumn(
            "stretch", F.explode(F.sequence(F.lit(0), last_chunk))
        )
        members = self.members.withColumn(
            "stretch", F.floor(F.col("offset") / NODES_PER_SEGMENT)
        )
        return (
            members.drop("start")
            .join(route_chunks, ["head", "stretch"])
            .withColumn("position", F.col("before") + F.col("offset") + 1)
            .drop("head", "stretch", "length", "offset", "before")
        )

    def least_starts(self) -> DataFrame:
        """Return each reachable node once, with the minimum label of its chains as `start`.

        The cost does not grow with the number of chains that share a node.
        """
        segments, changed = self.segments, True
        with workspace(segments.sparkSession) as work_dir:
            # If a stride changes no label, no multiple of it can, so the labels have converged.
            while changed:
                segments, changed = stage_and_aggregate(
                    _propagate_labels(segments),
                    F.count_if(~F.equal_null("start", "earlier")),
                    work_dir,
                )
            labels = stage(segments.filter("start IS NOT NULL").select("head", "start"))
        return self.members.drop("start").join(labels, "head").drop("head", "offset")


def _rank_within_segments(nodes: DataFrame) -> DataFrame:
    sole_predecessors = (
        nodes.filter("next IS NOT NULL")
        .groupBy(F.col("next").alias("node"))
        .agg(F.when(F.count("*") == 1, F.min("node")).alias("predecessor"))
    )
    reversed_links = nodes.join(sole_predecessors, "node", "left").withColumns(
        {
            "successor": F.col("next"),
            "next": F.when(F.col("start").isNull(), F.col("predecessor")),
            "end": F.col("node"),
        }
    )
    # Nodes without a head belong to a cycle with no entry point.
    ranked = follow_links(reversed_links.drop("predecessor")).filter(
        F.col("end").isNotNull()
    )
    return ranked.withColumnsRenamed(
        {"end": "head", "hops": "offset", "successor": "next"}
    )


def _extend_paths(paths: DataFrame, jumps: DataFrame) -> DataFrame:
    """Extend each path with the jump that starts at its current `head`."""
    jump = F.struct("head", "steps", "before").alias("jump")
    jumps_by_origin = jumps.select(F.col("origin").alias("head"), jump)
    updates = {
        "head": F.col("jump.head"),
        "steps": F.col("steps") + F.col("jump.steps"),
        "before": F.col("before") + F.col("jump.before"),
    }
    return paths.join(jumps_by_origin, "head").withColumns(updates).drop("jump")


def _propagate_labels(segments: DataFrame) -> DataFrame:
    """Propagate the minimum `start` label along `next`, then double each pointer's stride.

    `earlier` holds the segment's label from before this pass.
    """
    linked = segments.filter("next IS NOT NULL")
    current_labels = segments.select("head", "start", F.col("start").alias("earlier"))
    propagated_labels = linked.select(F.col("next").alias("head"), "start")
    successors = linked.select(
        F.col("head").alias("next"), F.col("next").alias("beyond")
    )
    doubled_pointers = linked.join(successors, "next").select(
        "head", F.col("beyond").alias("next")
    )
    return (
        current_labels.unionByName(propagated_labels, allowMissingColumns=True)
        .unionByName(doubled_pointers, allowMissingColumns=True)
        .groupBy("head")
        .agg(*(F.min(name).alias(name) for name in ("start", "earlier", "next")))
    )


def _resolve_path_endings(paths: DataFrame, work_dir: str) -> tuple[DataFrame, int]:
    """Extend paths until no more reach an `ending`. Return them with the unresolved count."""
    successor = F.col("ahead")
    has_successor = F.col("ahead").isNotNull()
    updates = {
        "next": successor["next"],
        "length": F.col("length") + F.zeroifnull(successor["length"]),
        "amount": F.col("amount") + F.zeroifnull(successor["amount"]),
        "last": F.when(has_successor, successor["last"]).otherwise(F.col("last")),
        "ending": F.when(has_successor, successor["ending"]).otherwise("broken"),
    }
    is_unresolved = F.col("ending").isNull()
    previous_count = None
    while True:
        successors = paths.select(
            F.col("head").alias("next"), F.struct(*updates).alias("ahead")
        )
        extended = (
            paths.filter(is_unresolved)
            .join(successors, "next", "left")
            .withColumns(updates)
        )
        next_paths = paths.filter(~is_unresolved).unionByName(extended.drop("ahead"))
        paths, unresolved_count = stage_and_aggregate(
            next_paths, F.count_if(is_unresolved), work_dir
        )
        if unresolved_count in (0, previous_count):
            return paths, unresolved_count
        previous_count = unresolved_count


def _close_cycles(paths: DataFrame, work_dir: str) -> DataFrame:
    """End each path that starts on a cycle after one full loop. All `paths` must lead into cycles."""
    # Only segments on a cycle keep an incoming pointer after any number of doublings.
    pointers = paths.select("head", "next")
    previous_count = None
    count = 0
    while count != previous_count:
        targets = pointers.join(
            pointers.select(F.col("next").alias("head")), "head", "semi"
        )
        doubled_pointers = targets.join(pointers.toDF("next", "beyond"), "next").select(
            "head", "beyond"
        )
        previous_count = count
        pointers, count = stage_and_aggregate(
            doubled_pointers.toDF("head", "next"), F.count("*"), work_dir
        )

    cycle_edges = (
        paths.join(pointers, "head", "semi").select("head", "next").toDF("a", "b")
    )
    cycle_segments = paths.join(
        connected_components(cycle_edges).toDF("head", "cycle"), "head"
    )
    cycle_totals = cycle_segments.groupBy("cycle").agg(
        *(F.sum(name).alias(name) for name in ("length", "amount"))
    )
    entry_points = cycle_segments.select(F.col("next").alias("head"), "last", "cycle")
    closed_paths = join_lookup(entry_points, cycle_totals, ["cycle"]).join(
        paths.select("head", "start", "next"), "head"
    )
    closed_paths = closed_paths.withColumn("ending", F.lit("cycle")).drop("cycle")
    return stage(
        paths.join(pointers, "head", "anti").unionByName(closed_paths), work_dir
    )
