"""Trees given by parent pointers: the way to the top, and totals over all that lies below."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkpatterns.operators.lookups import spread_lookup
from sparkpatterns.sources.storage import RoundTable, checkpoint_root


def chain_to_root(nodes: DataFrame, id_col: str, parent_col: str) -> DataFrame:
    """For each node, the number of parent links to the top of its chain and that top node.

    A chain stops at a node whose parent is NULL or names no node. Nodes whose chain enters a
    loop get NULL depth and top.

    Pointer jumping: every unresolved node holds ``(nxt, dist)`` - following ``dist`` links
    reaches ``nxt`` - and each round replaces ``nxt`` by ``nxt``'s own pointer, doubling the
    distance covered, so a chain of length L resolves in about log2(L) rounds of one join each.
    A round that resolves nothing means only looping chains remain. State is checkpointed to
    the shared checkpoint folder every round so lineage stays short and a lost executor only
    costs one round. ``nodes`` must hold each id once.
    """
    checkpoint_root(nodes.sparkSession)
    ids = nodes.select(F.col(id_col).alias("_id"))
    links = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent"))
    known_parent = links.join(ids, links.parent == ids._id, "left").select(
        "node", F.when(F.col("_id").isNotNull(), F.col("parent")).alias("parent")
    )
    state = known_parent.select(
        "node",
        F.coalesce(F.col("parent"), F.col("node")).alias("nxt"),
        F.when(F.col("parent").isNotNull(), 1).otherwise(0).alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()
    active = state.where(~F.col("done")).count()
    while active:
        hop = state.select(
            F.col("node").alias("nxt"), F.col("nxt").alias("h_nxt"), F.col("dist").alias("h_dist"), F.col("done").alias("h_done")
        )
        # many nodes point at a popular parent, so they are spread over tasks
        stepped = spread_lookup(state.where(~F.col("done")), hop, "nxt", by="node").select(
            "node",
            F.col("h_nxt").alias("nxt"),
            (F.col("dist") + F.col("h_dist")).alias("dist"),
            F.col("h_done").alias("done"),
        )
        state = state.where(F.col("done")).unionByName(stepped).checkpoint()
        still = state.where(~F.col("done")).count()
        if still == active:
            break
        active = still
    return state.select(
        F.col("node").alias(id_col),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"),
        F.when(F.col("done"), F.col("nxt")).alias("top_id"),
    )


def _loops(links: DataFrame) -> DataFrame | None:
    """(node, loop) for the nodes of ``links`` (node, parent) that lie on a loop; ``loop`` is the
    loop's smallest node. None without loops.

    Following ever longer stretches of links, nodes whose chain ends drop out. Of those that
    remain, the nodes still reached after a long enough stretch are the loops themselves.
    """
    states = RoundTable(links.sparkSession, "loop-search")
    state = states.write(links.select("node", F.col("parent").alias("nxt"), F.col("node").alias("low")))
    seen = None
    while True:
        now = state.agg(F.count(F.lit(1)), F.count_distinct("nxt"), F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if not now[0]:
            return None
        if now == seen:
            break
        seen = now
        hop = state.select(F.col("node").alias("nxt"), F.col("nxt").alias("then"), F.col("low").alias("low2"))
        state = states.write(
            spread_lookup(state, hop, "nxt", by="node").select("node", F.col("then").alias("nxt"), F.least("low", "low2").alias("low"))
        )
    reached = state.select(F.col("nxt").alias("node")).distinct()
    return state.join(reached, "node", "left_semi").select("node", F.col("low").alias("loop"))


def totals_below(nodes: DataFrame, id_col: str, parent_col: str, value: str) -> DataFrame:
    """For each node with others below it: ``direct`` (nodes naming it as parent), ``below`` (nodes
    below it at any level) and ``total`` (the sum of their ``value``, NULLs adding nothing).

    Every node below counts once, and the members of a loop are below each other. A link from a
    node to itself, or to an id that is not in the table, ends a chain. ``nodes`` must hold each
    id once.

    A node's direct children are summed first, which leaves only the parents. Then each parent
    holds a partial sum and a pointer to an ancestor; in every round it adds its sum to the node
    that the pointer names and takes over that node's pointer. Sums and pointers then cover twice
    as many levels, so a chain of length L takes about log2(L) rounds and no table of all pairs
    of ancestors and descendants is ever built. Loops are first collapsed into one node.
    """
    linked = nodes.select(
        F.col(id_col).alias("node"),
        F.when(F.col(parent_col) != F.col(id_col), F.col(parent_col)).alias("parent"),
        F.coalesce(F.col(value), F.lit(0)).alias("own"),
    )
    direct = (
        linked.where("parent is not null")
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count(F.lit(1)).alias("direct"), F.sum("own").alias("direct_total"))
    )
    spark = nodes.sparkSession
    parents = RoundTable(spark, "parents").write(linked.join(direct, "node"))
    loops = _loops(parents.where("parent is not null").select("node", "parent"))
    merged = parents.select("node", F.col("parent").alias("nxt"), F.col("direct").alias("below"), F.col("direct_total").alias("total"))
    if loops is not None:
        # A loop is one node, named by its smallest member, at the top of all that hangs on it.
        own_loop = merged.join(loops, "node", "left").select(F.coalesce("loop", "node").alias("node"), "below", "total", F.when(F.col("loop").isNull(), F.col("nxt")).alias("nxt"))
        above = loops.select(F.col("node").alias("nxt"), "loop")
        merged = (
            spread_lookup(own_loop, above, "nxt", by="node", how="left")
            .groupBy("node")
            .agg(F.max(F.coalesce("loop", "nxt")).alias("nxt"), F.sum("below").alias("below"), F.sum("total").alias("total"))
        )
    states = RoundTable(spark, "totals-below")
    state = states.write(merged)
    while not state.where("nxt is not null").isEmpty():
        given = state.where("nxt is not null").groupBy(F.col("nxt").alias("node")).agg(F.sum("below").alias("more"), F.sum("total").alias("more_total"))
        hop = state.select(F.col("node").alias("nxt"), F.col("nxt").alias("then"))
        moved = spread_lookup(state, hop, "nxt", by="node", how="left")
        state = states.write(
            moved.join(given, "node", "left").select(
                "node",
                F.col("then").alias("nxt"),
                (F.col("below") + F.coalesce("more", F.lit(0))).alias("below"),
                (F.col("total") + F.coalesce("more_total", F.lit(0))).alias("total"),
            )
        )
    if loops is None:
        found = parents.select("node", "direct").join(state, "node")
    else:
        # A member of a loop is itself among those counted below the loop.
        members = parents.select("node", "direct", "own").join(loops, "node", "left").withColumn("top", F.coalesce("loop", "node"))
        totals = state.select(F.col("node").alias("top"), "below", "total")
        found = spread_lookup(members, totals, "top", by="node").select(
            "node",
            "direct",
            F.when(F.col("loop").isNull(), F.col("below")).otherwise(F.col("below") - 1).alias("below"),
            F.when(F.col("loop").isNull(), F.col("total")).otherwise(F.col("total") - F.col("own")).alias("total"),
        )
    return found.select(F.col("node").alias(id_col), "direct", "below", "total")
