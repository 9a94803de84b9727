"""Graph analyses of patient transfers between hospitals.

A transfer is a pair of one patient's stays at two different known hospitals, where the second
begins on the day the first ends. These pairs are never enumerated. Instead, events are grouped by
*handover*: a patient and day with both discharges and admissions. All transfers are derived from
the per-hospital discharge and admission counts in each handover.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.common import graph
from wardbook.common.scratch import materialize
from wardbook.common.sizing import with_size_stats

# A handover with at most this many discharges or at most this many admissions has at most this many
# edges per hospital. Larger handovers are routed through an intermediate relay node instead.
MAX_DIRECT_SIDE = 4

# Approximate number of stays per salt bucket when counting partners in a large handover.
STAYS_PER_PIECE = 1_024


def _assign_node_ids(hospitals: DataFrame) -> DataFrame:
    return materialize(
        hospitals.selectExpr("hospital_id", "monotonically_increasing_id() AS node")
    )


def _build_transfer_members(stays: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per ``handover`` and hospital ``node``. Handover IDs are negative."""
    events = (
        stays.join(nodes, "hospital_id")
        .selectExpr(
            "patient_id",
            "node",
            "stack(2, discharge_date, 1, 0, admit_date, 0, 1) AS (day, departed, arrived)",
        )
        .dropna(subset=["patient_id", "day"])
    )
    handovers = materialize(
        events.groupBy("patient_id", "day")
        .agg(
            F.sum("departed").alias("all_departed"),
            F.sum("arrived").alias("all_arrived"),
            F.expr("min(node) != max(node) AS between_hospitals"),
        )
        .filter("all_departed > 0 AND all_arrived > 0 AND between_hospitals")
        .withColumn("handover", -1 - F.monotonically_increasing_id())
    )
    return materialize(
        events.join(handovers, ["patient_id", "day"])
        .groupBy("handover", "all_departed", "all_arrived", "node")
        .agg(F.sum("departed").alias("departed"), F.sum("arrived").alias("arrived"))
    )


def transfer_networks(stays: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Return each hospital's connected component and its number of direct transfer partners."""
    nodes = _assign_node_ids(hospitals)
    members = _build_transfer_members(stays, nodes)
    # All hospitals in a handover are connected, so star edges yield the same components.
    centres = members.groupBy("handover").agg(F.min("node").alias("target"))
    star_edges = members.join(with_size_stats(centres), "handover").selectExpr(
        "node AS source", "target"
    )
    components = materialize(graph.connected_components(nodes, star_edges))
    networks = components.groupBy("component").agg(
        F.min("hospital_id").alias("network_id"), F.count("*").alias("network_size")
    )
    return (
        components.join(with_size_stats(networks), "component")
        .join(_count_partners(members), "node", "left")
        .select("hospital_id", "network_id", "network_size", "partners")
        .fillna(0, "partners")
    )


def _count_partners(members: DataFrame) -> DataFrame:
    """Count the distinct other hospitals that each hospital transfers patients to or from.

    The sending and receiving sides of a handover are stored as bitsets with 64 hospitals per word.
    A hospital's partners are the bitwise OR of the opposite sides of its handovers.
    """
    sides = members.selectExpr(
        "handover",
        "node",
        f"(all_departed + all_arrived) div {STAYS_PER_PIECE} + 1 AS pieces",
        "stack(2, true, departed, false, arrived) AS (sending, stays)",
    ).filter("stays > 0")
    partner_bitsets = (
        sides.withColumns(
            {"sending": F.expr("NOT sending"), "word": F.expr("node div 64")}
        )
        .groupBy("handover", "pieces", "sending", "word")
        .agg(F.expr("bit_or(shiftleft(1L, node % 64)) AS bits"))
        .withColumn("piece", F.expr("explode(sequence(0, pieces - 1))"))
    )
    self_mask = "if(word = node div 64, shiftleft(1L, node % 64), 0)"
    return (
        sides.withColumn("piece", F.expr("pmod(xxhash64(node), pieces)"))
        .join(partner_bitsets, ["handover", "sending", "piece"])
        .groupBy("node", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("node")
        .agg(F.expr(f"sum(bit_count(bits & ~{self_mask})) AS partners"))
    )


def transfer_hub_rank(stays: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Compute each hospital's inbound and outbound transfers and transfer-weighted PageRank."""
    nodes = _assign_node_ids(hospitals)
    members = _build_transfer_members(stays, nodes)
    volumes = materialize(
        members.groupBy("node").agg(
            F.expr("sum(arrived * (all_departed - departed)) AS transfers_in"),
            F.expr("sum(departed * (all_arrived - arrived)) AS transfers_out"),
        )
    )
    scores = graph.page_rank(nodes, _build_transitions(nodes, members, volumes))
    return (
        nodes.join(scores, "node")
        .join(volumes, "node", "left")
        .selectExpr(
            "hospital_id", "transfers_in", "transfers_out", "score AS hub_score"
        )
        .fillna(0, ["transfers_in", "transfers_out"])
    )


def _build_transitions(
    nodes: DataFrame, members: DataFrame, volumes: DataFrame
) -> list[DataFrame]:
    """Build matrices whose product is each hospital's share of outbound transfers per target."""
    is_direct = F.least("all_departed", "all_arrived") <= MAX_DIRECT_SIDE
    senders = (
        members.filter("departed > 0")
        .join(volumes.filter("transfers_out > 0"), "node")
        .selectExpr("*", "node AS source", "departed / transfers_out AS share")
    )
    receivers = members.filter("arrived > 0").selectExpr(
        "*", "node AS target", "arrived AS stays"
    )

    def build_matrix(*edge_dfs: DataFrame, self_weight: int) -> DataFrame:
        edges = nodes.selectExpr(
            "node AS source", "node AS target", f"{self_weight}D AS share"
        )
        for edge_df in edge_dfs:
            edges = edges.union(edge_df)
        return materialize(
            edges.groupBy("source", "target").agg(F.sum("share").alias("share"))
        )

    direct_edges = (
        senders.filter(is_direct)
        .join(
            receivers.filter(is_direct).select("handover", "target", "stays"),
            "handover",
        )
        .filter("source != target")
        .selectExpr("source", "target", "share * stays")
    )
    if members.filter(~is_direct).isEmpty():
        return [build_matrix(direct_edges, self_weight=0)]
    # A relay fans out to all receivers, so a negative self-loop cancels flow back to the sender.
    relay_in_edges = senders.filter(~is_direct).selectExpr(
        "source", "stack(2, handover, share, source, -share * arrived)"
    )
    relay_out_edges = receivers.filter(~is_direct).select("handover", "target", "stays")
    return [
        build_matrix(direct_edges, relay_in_edges, self_weight=0),
        build_matrix(relay_out_edges, self_weight=1),
    ]
