"""Iterative graph operators over edge DataFrames.

Breadth-first search keeps its two large inputs in place across hops. The
edges are written once as a table bucketed by source, and the visited set is
a table bucketed by vertex that each hop appends to; a hop then shuffles
only the frontier and the vertices it reaches, while the edge and visited
tables are read where they lie. A source with very many edges is split over
several buckets by a salt, so a hub does not land in one task; the list of
such hubs is bounded by the edge count divided by the split size and is
broadcast. Frontiers are checkpointed reliably into the shared folder every
hop: the plan stays short, and a lost executor costs one hop, not the
search.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.session import ensure_checkpoint_dir, run_dir
from weft.sinks.tables import write_bucketed

# A source with more out-edges than this is spread over several buckets, one
# salt per this many edges.
HUB_EDGES = 1_000_000


class SearchDepthExceeded(RuntimeError):
    """A bounded search stopped with vertices still unexplored."""


def clean_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Directed ``(src, dst)`` pairs with self-loops and repeats removed."""
    return (edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _hubs(edges: DataFrame, hub_edges: int) -> DataFrame:
    """``(src, salts)`` for sources with more than ``hub_edges`` edges: at
    most (edge count / hub_edges) rows, whatever the data."""
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_edges"))
    return _checkpoint(degrees.where(F.col("_edges") > hub_edges).select(
        "src", F.ceil(F.col("_edges") / hub_edges).cast("int").alias("salts")))


def _store_adjacency(edges: DataFrame, hubs: DataFrame, name: str, path: str, buckets: int) -> None:
    """Edges bucketed by ``(src, salt)``; a hub's edges get a salt from the
    hash of their destination, every other edge salt 0."""
    salted = edges.join(F.broadcast(hubs), "src", "left").select(
        "src", "dst",
        F.when(F.col("salts").isNull(), F.lit(0))
        .otherwise(F.pmod(F.xxhash64("dst"), F.col("salts"))).cast("int").alias("salt"))
    write_bucketed(salted, name, path, ["src", "salt"], buckets)


def _with_salts(frontier: DataFrame, hubs: DataFrame) -> DataFrame:
    """Each frontier vertex once per salt of its edges, as ``(src, salt)``."""
    tagged = frontier.join(F.broadcast(hubs), frontier["vertex"] == hubs["src"], "left")
    salts = F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)
    return tagged.select(F.col("vertex").alias("src"), F.explode(salts).alias("salt"))


def bfs(edges: DataFrame, source: int, max_depth: int | None = None, target: int | None = None,
        fail_at_depth: bool = True, partitions: int | None = None,
        hub_edges: int = HUB_EDGES) -> DataFrame:
    """Hop distances from ``source`` along directed ``(src, dst)`` edges.

    Returns ``(vertex, distance)`` for every vertex reached, ``source``
    included at 0. With ``target`` the search stops as soon as the target is
    reached. With ``max_depth`` the search stops after that many hops; if
    vertices remain to explore and ``fail_at_depth`` is set it raises
    :class:`SearchDepthExceeded` rather than reporting an incomplete answer.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    base, tag = run_dir(spark, "bfs"), uuid.uuid4().hex[:12]
    adjacency_name, visited_name = f"weft_bfs_edges_{tag}", f"weft_bfs_visited_{tag}"
    # stored once: the hub list and the adjacency table both read the result
    edges = _checkpoint(edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint")))
    hubs = _hubs(edges, hub_edges)
    _store_adjacency(edges, hubs, adjacency_name, f"{base}/edges", n)
    start = spark.range(1).select(F.lit(source).cast("bigint").alias("vertex"), F.lit(0).alias("distance"))
    write_bucketed(start, visited_name, f"{base}/visited", ["vertex"], n)
    try:
        if target is None or target != source:
            _search(spark, adjacency_name, visited_name, f"{base}/visited", hubs, n,
                    max_depth, target, fail_at_depth)
    finally:
        # only the names are dropped: the tables are external, their files stay
        for name in (adjacency_name, visited_name):
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    return spark.read.schema("vertex bigint, distance int").parquet(f"{base}/visited")


def _search(spark: SparkSession, adjacency_name: str, visited_name: str, visited_path: str,
            hubs: DataFrame, n: int, max_depth: int | None, target: int | None,
            fail_at_depth: bool) -> None:
    adjacency = spark.table(adjacency_name)
    frontier = spark.table(visited_name).select("vertex")
    depth = 0
    while True:
        at_limit = max_depth is not None and depth >= max_depth
        if at_limit and not fail_at_depth:
            return
        depth += 1
        reached = (_with_salts(frontier, hubs).join(adjacency, ["src", "salt"])
                   .select(F.col("dst").alias("vertex")).distinct())
        visited = spark.table(visited_name)
        fresh = _checkpoint(reached.join(visited, "vertex", "left_anti")
                            .select("vertex", F.lit(depth).alias("distance")))
        if fresh.isEmpty():
            return
        if at_limit:
            raise SearchDepthExceeded(f"no answer after {max_depth} hops")
        write_bucketed(fresh, visited_name, visited_path, ["vertex"], n, mode="append")
        spark.catalog.refreshTable(visited_name)
        if target is not None and not fresh.where(F.col("vertex") == target).isEmpty():
            return
        frontier = fresh.select("vertex")


def _star_centres(oriented: DataFrame) -> DataFrame:
    """``(vertex, centre)``: for every vertex with a smaller neighbour, its
    smallest neighbour. Grouped ``min`` combines partially on the map side,
    so a hub vertex costs one row per task before the shuffle."""
    return oriented.groupBy(F.col("hi").alias("vertex")).agg(F.min("lo").alias("centre"))


def _large_star(oriented: DataFrame) -> DataFrame:
    """Each edge ``(hi, lo)`` becomes ``(hi, m(lo))``, where ``m(lo)`` is the
    smallest of ``lo`` and its smaller neighbours: all larger neighbours of a
    vertex are hung on that vertex's smallest neighbourhood member."""
    centres = _star_centres(oriented)
    # repeats are left in: they never outnumber the input edges, and the
    # small-star step that follows ignores them and removes them
    return (oriented.join(centres, oriented["lo"] == centres["vertex"], "left")
            .select("hi", F.coalesce(F.col("centre"), F.col("lo")).alias("lo")))


def _small_star(oriented: DataFrame) -> DataFrame:
    """For each vertex ``hi``, its smaller neighbours and ``hi`` itself are
    all linked to the smallest of them."""
    centres = _star_centres(oriented)
    joined = oriented.join(centres, oriented["hi"] == centres["vertex"])
    moved = joined.where(F.col("lo") != F.col("centre")).select(F.col("lo").alias("hi"),
                                                                  F.col("centre").alias("lo"))
    own = centres.select(F.col("vertex").alias("hi"), F.col("centre").alias("lo"))
    return moved.unionByName(own).distinct()


def _is_star_forest(oriented: DataFrame) -> bool:
    """True when every component is one star around its smallest vertex:
    each larger vertex has exactly one edge and no centre has a smaller
    neighbour. One grouped pass over the edges answers both."""
    roles = oriented.select(F.col("hi").alias("v"), F.lit(1).alias("_leaf"), F.lit(0).alias("_centre")).unionByName(
        oriented.select(F.col("lo").alias("v"), F.lit(0).alias("_leaf"), F.lit(1).alias("_centre")))
    per_vertex = roles.groupBy("v").agg(F.sum("_leaf").alias("_leaf"), F.max("_centre").alias("_centre"))
    return per_vertex.where((F.col("_leaf") > 1) | ((F.col("_leaf") == 1) & (F.col("_centre") == 1))).isEmpty()


def weak_components(edges: DataFrame) -> DataFrame:
    """Component of every vertex of an undirected view of ``(src, dst)``:
    the smallest vertex id connected to it.

    Alternating large-star and small-star steps (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) over edges oriented from the
    larger to the smaller id. Both steps are a grouped ``min`` and a join, no
    edge list is ever gathered per vertex, the number of edges never grows,
    and the rounds are bounded by O(log^2 n) (about log n in practice).
    The steps stop when the edges form one star per component, centred on
    its smallest vertex. Each round is checkpointed so lineage stays short
    and a lost executor costs one round.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    # stored once, as each round reads its edges several times and the end
    # needs the vertices of self-loops again; callers may pass a costly plan
    ends = _checkpoint(edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct())
    oriented = ends.where(F.col("hi") != F.col("lo"))
    while True:
        oriented = _checkpoint(_small_star(_large_star(oriented)))
        if _is_star_forest(oriented):
            vertices = ends.select(F.explode(F.array("hi", "lo")).alias("vertex")).distinct()
            leaves = oriented.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
            return (vertices.join(leaves, "vertex", "left")
                    .select("vertex", F.coalesce(F.col("component"), F.col("vertex")).alias("component")))


def _rank_step(state: DataFrame, edges: DataFrame, hubs: DataFrame, damping: float) -> DataFrame:
    """One step of :func:`page_rank`: every vertex takes 1 plus the damped
    shares of the vertices that point to it. ``change`` is the relative change."""
    shares = state.where("degree > 0").select("vertex", (F.col("weight") / F.col("degree")).alias("_share"))
    tagged = shares.join(F.broadcast(hubs), shares["vertex"] == hubs["src"], "left")
    salts = F.sequence(F.lit(0), F.coalesce(F.col("salts"), F.lit(1)) - 1)
    spread = tagged.select(F.col("vertex").alias("src"), "_share", F.explode(salts).alias("salt"))
    received = (spread.join(edges, ["src", "salt"]).groupBy(F.col("dst").alias("vertex"))
                .agg(F.sum("_share").alias("_sum")))
    weight = 1 + damping * F.coalesce(F.col("_sum"), F.lit(0.0))
    return (state.select("vertex", "degree", F.col("weight").alias("_old")).join(received, "vertex", "left")
            .select("vertex", "degree", weight.alias("weight"), (weight / F.col("_old") - 1).alias("change")))


def _scale_to_total(state: DataFrame, damping: float) -> DataFrame:
    """All weights times one factor, so that they meet the sum of the equations
    that :func:`page_rank` solves: the total is 1 per vertex plus the damped
    weights of the vertices that point somewhere."""
    passed_on = F.sum(F.when(F.col("degree") > 0, F.col("weight")).otherwise(0.0))
    factor = state.agg(F.count(F.lit(1)) / (F.sum("weight") - damping * passed_on)).first()[0]
    return state.withColumn("weight", F.col("weight") * F.lit(factor))


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3,
              steps_per_round: int = 4, partitions: int | None = None,
              hub_edges: int = HUB_EDGES) -> DataFrame:
    """``(vertex, rank)`` over directed ``(src, dst)`` edges, where a vertex
    shares its rank among the vertices it points to and the rank of vertices
    that point nowhere is shared among all. Ranks add up to 1.

    Repeated edges count once; a self-loop only names its vertex. Each rank is
    within about ``tolerance`` of the exact solution, relatively.

    The rank of vertices without out-edges is spread evenly, so it only scales
    all ranks alike: the steps leave it out and the ranks are scaled to 1 at
    the end. A change shrinks by ``damping`` each step, so the steps end once
    the largest relative change times ``damping / (1 - damping)`` is well under
    the tolerance. The edges lie in a table bucketed by source, with hubs split
    by a salt; a step shuffles one row per vertex and the partial sums. Every
    ``steps_per_round`` steps the weights are checkpointed, which is all that a
    lost executor costs, and scaled to the total of the solution: the steps
    alone would approach that total far more slowly than the proportions.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = _checkpoint(edges.select(F.col("src").cast("bigint"), F.col("dst").cast("bigint")).distinct())
    real = pairs.where(F.col("src") != F.col("dst"))
    hubs = _hubs(real, hub_edges)
    name = f"weft_rank_edges_{uuid.uuid4().hex[:12]}"
    _store_adjacency(real, hubs, name, run_dir(spark, "ranks"), n)
    state = _checkpoint(
        pairs.select(F.explode(F.array(
            F.struct(F.col("src").alias("vertex"), (F.col("src") != F.col("dst")).cast("bigint").alias("out")),
            F.struct(F.col("dst").alias("vertex"), F.lit(0).cast("bigint").alias("out")))).alias("e"))
        .groupBy("e.vertex").agg(F.sum("e.out").alias("degree"))
        .select("vertex", "degree", F.lit(1.0).alias("weight")))
    try:
        adjacency = spark.table(name)
        while True:
            state = _scale_to_total(state, damping)
            for _ in range(steps_per_round):
                state = _rank_step(state, adjacency, hubs, damping)
            state = _checkpoint(state)
            largest = state.agg(F.max(F.abs("change"))).first()[0]
            if largest is None or largest * damping / (1 - damping) < tolerance / 4:
                break
    finally:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    return state.select("vertex", (F.col("weight") / state.agg(F.sum("weight")).scalar()).alias("rank"))
