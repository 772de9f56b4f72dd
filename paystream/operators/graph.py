"""Customer–device graph: connected components and distance to fraud, as iterated joins and aggregations.

Nodes are customers and devices; a landed record carrying both is an edge. Edges are reduced to distinct
(customer, device) pairs first, so a device seen in millions of records is one row per customer, and every step
below aggregates by key with map-side combining. No step pairs up the customers of a device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def edges(landed: DataFrame) -> DataFrame:
    """Distinct (customer_id, device_id) pairs of the landed records, stored once for the rounds that read them."""
    return (
        landed.where(F.col("customer_id").isNotNull() & F.col("device_id").isNotNull())
        .select("customer_id", "device_id")
        .distinct()
        .checkpoint()
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Per customer with an edge, the smallest customer id of its component, by min-label propagation.

    Each round sends every customer's label to its devices and back (two aggregations), then lets each customer
    jump to its label's label, which halves long chains; labels only ever decrease and stay inside the
    component, and rounds stop when none changes. Labels are checkpointed each round to cut the lineage.
    """
    labels = pairs.select("customer_id").distinct().withColumn("label", F.col("customer_id")).checkpoint()
    changed = 1
    while changed:
        device_min = pairs.join(labels, "customer_id").groupBy("device_id").agg(F.min("label").alias("_dl"))
        via_devices = pairs.join(device_min, "device_id").groupBy("customer_id").agg(F.min("_dl").alias("_l"))
        stepped = labels.join(via_devices, "customer_id").select(
            "customer_id", F.least(F.col("label"), F.col("_l")).alias("label")
        )
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("t"), F.col("s.label") == F.col("t.customer_id"), "left")
            .select(F.col("s.customer_id"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label"))
            .checkpoint()
        )
        changed = jumped.alias("n").join(labels.alias("o"), "customer_id").where(F.col("n.label") != F.col("o.label")).count()
        labels = jumped
    return labels


def component_summary(pairs: DataFrame) -> DataFrame:
    """Per customer: its component id and the numbers of customers and devices in the component."""
    labels = connected_components(pairs)
    customers = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_customers"))
    devices = (
        pairs.join(labels, "customer_id")
        .select("label", "device_id")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("component_devices"))
    )
    return (
        labels.join(customers, "label")
        .join(devices, "label")
        .select(
            "customer_id",
            F.col("label").cast("int").alias("component_id"),
            "component_customers",
            "component_devices",
        )
    )


def fraud_exposure(landed: DataFrame, max_hops: int = 2) -> DataFrame:
    """Customers without a fraud of their own within ``max_hops`` shared-device steps of a fraud customer.

    A breadth-first search from all fraud customers at once: each hop is a semi-join of the edges to the
    frontier's devices, then an anti-join against customers already reached.
    """
    known = landed.where(F.col("customer_id").isNotNull()).select("customer_id", "device_id", "is_fraud").checkpoint()
    pairs = edges(known)
    reached = (
        known.where(F.col("is_fraud") == 1)
        .select("customer_id")
        .distinct()
        .withColumn("hops", F.lit(0))
        .checkpoint()
    )
    frontier = reached
    for hop in range(1, max_hops + 1):
        devices = pairs.join(frontier.select("customer_id"), "customer_id", "left_semi").select("device_id").distinct()
        nxt = (
            pairs.join(devices, "device_id", "left_semi")
            .select("customer_id")
            .distinct()
            .join(reached.select("customer_id"), "customer_id", "left_anti")
            .withColumn("hops", F.lit(hop))
            .checkpoint()
        )
        reached = reached.unionByName(nxt)
        frontier = nxt
    return reached.where(F.col("hops") > 0).select(F.col("customer_id").cast("int"), F.col("hops").cast("int"))
