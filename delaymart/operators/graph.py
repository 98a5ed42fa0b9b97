"""The airport network: PageRank hubs and connected components.

Both are iterative DataFrame jobs over the route graph.  Flights are first
reduced to one weighted edge per route (a map-side combined aggregate), so
every iteration works on routes and airports, never on flights.  Each
iteration's table is written to the run folder under the shared checkpoint
folder and deleted once the next one is written, so lineage is cut every
iteration, a lost executor recomputes at most one iteration, and plans do not
grow.  The rank table is broadcast to the edge
join only while its row count, checked up front, is within a fixed budget.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaymart.workspace import drop_folder, run_folder, store

MAX_BROADCAST_NODES = 2_000_000


def route_edges(flights: DataFrame) -> DataFrame:
    """Directed edges (src, dst, w): w counts the flights of each route."""
    return flights.groupBy(
        F.col("OriginAirportID").alias("src"), F.col("DestAirportID").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))


def route_nodes(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def _maybe_broadcast(df: DataFrame, n: int) -> DataFrame:
    return F.broadcast(df) if n <= MAX_BROADCAST_NODES else df


def pagerank(
    flights: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 500,
) -> DataFrame:
    """Weighted PageRank of the route graph, iterated to a fixed point.

    r(v) = (1-d)/V + d * (sum over in-edges r(u) w(u,v)/out(u) + dangling/V),
    where dangling is the rank of airports without departures.  Iterates
    until the L1 change between iterations is below ``tol``.
    """
    spark = flights.sparkSession
    # One pass over the flights: everything below derives from the routes.
    edges = route_edges(flights).persist(StorageLevel.MEMORY_AND_DISK)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    norm = (
        edges.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    has_out = out_w.select(F.col("src").alias("id"), F.lit(True).alias("has_out"))
    nodes = (
        route_nodes(edges)
        .join(has_out, "id", "left")
        .select("id", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id").cast("int").alias("airport_id"), F.lit(0.0).alias("pagerank"))
    work = run_folder(spark, "pagerank")
    ranks = store(nodes.select("id", "has_out", F.lit(1.0 / n).alias("r")), f"{work}/ranks-0")
    # Rank mass of airports without departures: one number per iteration.
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("r")).first()[0] or 0.0
    base = (1.0 - damping) / n
    for i in range(1, max_iter + 1):
        contrib = (
            norm.join(_maybe_broadcast(ranks.select(F.col("id").alias("src"), "r"), n), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("r") * F.col("p")).alias("c"))
        )
        step = nodes.join(contrib, "id", "left").select(
            "id", "has_out",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + F.lit(dangling / n))).alias("r"),
        )
        new = store(step, f"{work}/ranks-{i}")
        # ``ranks`` and ``new`` are read from written tables, so this join
        # adds nothing to later plans.  One small job gives the L1 change
        # and the next iteration's dangling mass.
        figures = (
            new.join(_maybe_broadcast(ranks.select("id", F.col("r").alias("old")), n), "id")
            .agg(
                F.sum(F.abs(F.col("r") - F.col("old"))).alias("delta"),
                F.sum(F.when(~F.col("has_out"), F.col("r"))).alias("dangling"),
            )
            .first()
        )
        ranks = new
        drop_folder(spark, f"{work}/ranks-{i - 1}")
        dangling = figures["dangling"] or 0.0
        if figures["delta"] is not None and figures["delta"] < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged to {tol} after {max_iter} iterations")
    # The result reads the last written rank table, not the cached inputs.
    for cached in (norm, nodes, edges):
        cached.unpersist()
    return ranks.select(F.col("id").cast("int").alias("airport_id"), F.col("r").alias("pagerank"))


def components(edges: DataFrame, on_round: Callable[[int], None] | None = None) -> DataFrame:
    """Connected components of an undirected graph: rows (id, component).

    ``edges`` has two columns of one orderable type; repeated edges, loops
    and NULL ends (ignored) are fine.  ``component`` is the smallest id that
    can be reached.  Every node named by an edge appears once.

    Each round every component adopts its smallest neighbour, the pointers
    are flattened, and the edges are contracted to run between the merged
    components.  Every component that still has a neighbour merges, so their
    number at least halves per round, whatever the shape of the graph.
    ``on_round`` is told the number of each round that starts.
    """
    spark = edges.sparkSession
    work = run_folder(spark, "components")
    a, b = edges.columns
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    links = store(
        pairs.union(pairs.select("b", "a")).distinct(), f"{work}/links-0"
    )
    labels = links.select(F.col("a").alias("id")).distinct().withColumn("label", F.col("id"))
    links = links.where("a <> b")
    turn = 0
    while not links.isEmpty():
        turn += 1
        if on_round:
            on_round(turn)
        roots = _flatten(_adopt_smallest(links), f"{work}/roots-{turn}")
        labels = store(
            labels.join(roots.select(F.col("id").alias("label"), "root"), "label", "left").select(
                "id", F.coalesce("root", "label").alias("label")
            ),
            f"{work}/labels-{turn}",
        )
        ends = roots.select(F.col("id").alias("a"), F.col("root").alias("ra"))
        contracted = (
            links.join(ends, "a")
            .join(ends.select(F.col("a").alias("b"), F.col("ra").alias("rb")), "b")
            .where("ra <> rb")
            .select(F.col("ra").alias("a"), F.col("rb").alias("b"))
            .distinct()
        )
        links = store(contracted, f"{work}/links-{turn}")
        drop_folder(spark, f"{work}/links-{turn - 1}")
        drop_folder(spark, f"{work}/roots-{turn}")
        if turn > 1:
            drop_folder(spark, f"{work}/labels-{turn - 1}")
    smallest = labels.groupBy("label").agg(F.min("id").alias("component"))
    return labels.join(smallest, "label").select("id", "component")


def _adopt_smallest(links: DataFrame) -> DataFrame:
    """Pointers (id, root) to each node's smallest neighbour.

    Such pointers can only form cycles of two nodes that chose each other;
    the smaller of the two becomes a root.
    """
    chosen = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("root"))
    back = chosen.select(F.col("id").alias("root"), F.col("root").alias("back"))
    return chosen.join(back, "root").select(
        "id", F.when((F.col("back") == F.col("id")) & (F.col("id") < F.col("root")), F.col("id")).otherwise(F.col("root")).alias("root")
    )


def _flatten(pointers: DataFrame, path: str) -> DataFrame:
    """Follow every pointer to its root, doubling the distance at each step."""
    spark = pointers.sparkSession
    step = 0
    current = store(pointers.withColumn("moved", F.lit(True)), f"{path}/0")
    while not current.where("moved").isEmpty():
        up = current.select(F.col("id").alias("root"), F.col("root").alias("above"))
        current = store(
            current.join(up, "root").select(
                "id", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("moved")
            ),
            f"{path}/{step + 1}",
        )
        drop_folder(spark, f"{path}/{step}")
        step += 1
    return current.select("id", "root")


def connected_components(flights: DataFrame) -> DataFrame:
    """Connected components of the undirected route graph, labelled by smallest id."""
    routes = flights.select("OriginAirportID", "DestAirportID").distinct()
    labels = components(routes)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("id").cast("int").alias("airport_id"),
        F.col("component").cast("int").alias("component_id"),
        "component_size",
    )
