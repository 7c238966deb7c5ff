"""Connected components of a graph held as DataFrames.

Iterative min-label propagation with pointer jumping: in each round every
vertex takes the smallest label among itself and its neighbours, then the
label of its label. Labels are always ids of vertices in the same component
and only decrease, so the fixpoint labels each component with its smallest
id; the jump shortens label chains, so the number of rounds grows with the
logarithm of the component diameter rather than with the diameter. Each
round's result is written with ``checkpoint()`` into the session's
checkpoint directory, so plans stay short and a lost executor recomputes one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertices(id)`` and undirected ``edges(src, dst)`` to ``(id, component)``,
    where ``component`` is the smallest id in the vertex's component."""
    both = (
        edges.select("src", "dst")
        .union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = vertices.select("id", F.col("id").alias("component")).distinct().checkpoint()
    while True:
        offers = (
            both.join(labels.withColumnRenamed("id", "src"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("component").alias("offer"))
        )
        stepped = labels.join(offers, "id", "left").select(
            "id",
            F.col("component").alias("old"),
            F.least(F.col("component"), F.coalesce(F.col("offer"), F.col("component"))).alias("step"),
        )
        jumped = stepped.join(
            stepped.select(F.col("id").alias("step"), F.col("step").alias("jump")), "step", "left"
        )
        new = jumped.select(
            "id", "old", F.least(F.col("step"), F.coalesce(F.col("jump"), F.col("step"))).alias("component")
        ).checkpoint()
        changed = new.filter(F.col("component") != F.col("old")).limit(1).count()
        labels = new.select("id", "component")
        if changed == 0:
            return labels


def grid_components(cells: DataFrame, offsets, tile: int = 64) -> DataFrame:
    """Connected components of integer grid cells ``(id, x, y)``, where two
    cells are linked when they differ by one of ``offsets``.

    Cells are first joined exactly inside fixed tiles of ``tile`` x ``tile``
    cells (one bounded group per tile, union-find in ``applyInPandas``), so
    a group never holds more than ``tile**2`` cells whatever the data volume.
    The tile-local components are then joined across tile edges by label
    propagation on their much smaller graph. Returns ``(id, component)``
    with the smallest id of each component.
    """
    import pandas as pd

    steps = [(int(a), int(b)) for a, b in offsets]
    tiled = cells.select(
        "id", "x", "y", F.floor(F.col("x") / tile).alias("tx"), F.floor(F.col("y") / tile).alias("ty")
    )

    def local(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["id"].tolist()
        where = {(x, y): i for i, (x, y) in enumerate(zip(pdf["x"].tolist(), pdf["y"].tolist()))}
        parent = list(range(len(ids)))

        def root(i):
            while parent[i] != i:
                parent[i] = parent[parent[i]]
                i = parent[i]
            return i

        for (x, y), i in where.items():
            for a, b in steps:
                j = where.get((x + a, y + b))
                if j is not None:
                    ri, rj = root(i), root(j)
                    if ri != rj:
                        parent[max(ri, rj)] = min(ri, rj)
        smallest = {}
        for i in range(len(ids)):
            r = root(i)
            smallest[r] = min(smallest.get(r, ids[i]), ids[i])
        return pd.DataFrame({"id": ids, "local": [smallest[root(i)] for i in range(len(ids))]})

    local_labels = (
        tiled.groupBy("tx", "ty").applyInPandas(local, "id long, local long").checkpoint()
    )
    located = tiled.join(local_labels, "id")
    probes = located.select(
        "local",
        "tx",
        "ty",
        F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in steps])).alias("s"),
        "x",
        "y",
    ).select(
        F.col("local").alias("src"),
        "tx",
        "ty",
        (F.col("x") + F.col("s.a")).alias("nx"),
        (F.col("y") + F.col("s.b")).alias("ny"),
    )
    others = located.select(
        F.col("x").alias("nx"), F.col("y").alias("ny"), F.col("local").alias("dst"),
        F.col("tx").alias("ntx"), F.col("ty").alias("nty"),
    )
    crossing = (
        probes.join(others, ["nx", "ny"])
        .filter((F.col("tx") != F.col("ntx")) | (F.col("ty") != F.col("nty")))
        .select("src", "dst")
        .distinct()
    )
    merged = connected_components(local_labels.select(F.col("local").alias("id")).distinct(), crossing)
    return local_labels.join(merged.withColumnRenamed("id", "local"), "local").select("id", "component")
