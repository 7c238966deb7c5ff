"""Exact top-k search by inner product with an M-tree.

Vectors get one more component that makes them all equally long. A query has 0
there, so the largest inner products belong to the nearest vectors, and the
triangle inequality holds. The root level of the tree is a directory of at most
``CELLS`` routing vectors with covering radii. Below each lie subtrees of bounded
size, each stored as a row of pages: an entry has a vector, its distance to the
parent entry, and in inner pages a radius and a child page.

A search takes pages in the order of the nearest vector they could hold and ends
when that is farther than the k-th found. The stored parent distances rule out
entries before their own distance is computed. Every bound leaves room for
rounding, and scores themselves are whole numbers, so results are exact.
"""

from __future__ import annotations

import heapq
import io
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstream.llm.common import written

#: Routing vectors of the root level at most; the directory is sent to every task.
CELLS = 2048
#: Vectors in one subtree, about.
SUBTREE = 16_384
#: Entries in one page at most.
PAGE = 512
#: Queries that share one copy of a subtree's task.
SHARED_BY = 100_000


def _packed(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def _unpacked(data: bytes) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(data)))


def products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Whole-number inner products; sums of doubles are exact below 2**53."""
    longest = np.sqrt((vectors.astype(float) ** 2).sum(1).max(initial=0) * (query.astype(float) ** 2).sum())
    if longest < 2**53:
        return (vectors.astype(float) @ query.astype(float)).astype(np.int64)
    return vectors.astype(np.int64) @ query.astype(np.int64)


@dataclass
class MTree:
    """One subtree: entry ``i`` has ``points[i]`` (lengthened), ``parent[i]``, ``radius[i]``
    and ``child[i]``, a page or -1 for a vector; page ``p`` has the entries from
    ``pages[p]`` to ``pages[p + 1]``. The root is the last page."""

    points: np.ndarray
    ids: np.ndarray
    rows: np.ndarray
    parent: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    pages: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> MTree:
        entries, pages = [], [0]
        chance = np.random.default_rng(len(points))

        def page(members: np.ndarray, parent: np.ndarray) -> int:
            """Writes the page over ``members`` after the pages below it."""
            if len(members) <= PAGE:
                away = np.linalg.norm(points[members] - parent, axis=1)
                entries.append((members, away, np.zeros(len(members)), np.full(len(members), -1)))
            else:
                routes = members[chance.choice(len(members), min(PAGE, -(-2 * len(members) // PAGE)), replace=False)]
                near = ((points[routes] ** 2).sum(1) - 2 * points[members] @ points[routes].T).argmin(1)
                if np.bincount(near).max() > 0.9 * len(members):  # copies of one vector: any cut will do
                    near = np.arange(len(members)) * len(routes) // len(members)
                groups = [(route, members[near == i]) for i, route in enumerate(routes) if (near == i).any()]
                radii = [np.linalg.norm(points[group] - points[route], axis=1).max() for route, group in groups]
                below = [page(group, points[route]) for route, group in groups]
                routes = np.array([route for route, _ in groups])
                entries.append((routes, np.linalg.norm(points[routes] - parent, axis=1), np.array(radii), np.array(below)))
            pages.append(pages[-1] + len(entries[-1][0]))
            return len(pages) - 2

        page(np.arange(len(points)), np.zeros(points.shape[1]))
        at, parent, radius, child = (np.concatenate(x) for x in zip(*entries))
        return cls(points[at], ids[at], rows[at], parent, radius, child, np.array(pages))

    def search(self, query: np.ndarray, length: float, own: int, k: int, least: float) -> tuple[np.ndarray, np.ndarray]:
        """``(scores, ids)`` of up to ``k`` vectors but row ``own``, best first, ties to the
        smaller id. ``length`` is that of all points. Vectors that score below ``least`` may be left out."""
        asked = np.append(query.astype(float), 0.0)
        square = asked @ asked + length**2
        room = 1e-6 * (np.sqrt(square) + 1)
        reach = lambda score: np.sqrt(max(square - 2 * score, 0.0)) + room if np.isfinite(score) else np.inf
        scores, ids, limit = np.zeros(0, np.int64), np.zeros(0, np.int64), reach(least)
        queue = [(0.0, len(self.pages) - 2, float(np.linalg.norm(asked)))]
        while queue:
            nearest, page, to_parent = heapq.heappop(queue)
            if nearest > limit:
                break
            entries = np.arange(self.pages[page], self.pages[page + 1])
            entries = entries[np.abs(to_parent - self.parent[entries]) - self.radius[entries] <= limit]
            if not len(entries):
                continue
            if self.child[entries[0]] >= 0:
                away = np.sqrt(np.maximum(square - 2 * (self.points[entries] @ asked), 0.0))
                for gap, below, route in zip((away - self.radius[entries] - room).tolist(), self.child[entries].tolist(), away.tolist()):
                    if gap <= limit:
                        heapq.heappush(queue, (gap, below, route))
                continue
            found = products(self.points[entries, :-1], query)
            held = (self.rows[entries] != own) & (found >= least)
            scores, ids = np.concatenate([scores, found[held]]), np.concatenate([ids, self.ids[entries[held]]])
            best = np.lexsort((ids, -scores))[:k]
            scores, ids = scores[best], ids[best]
            if len(scores) == k:
                least = max(least, scores[-1])
                limit = reach(float(least))
        return scores, ids


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``(id, vector, square)``: each component times ``scale``, rounded down, as 64-bit
    integers, and the squared length. Vectors without id, and those that are null or
    hold a null or non-finite component, are left out."""

    def run(batches):
        for batch in batches:
            ids, out = batch.column(0), []
            for vector in batch.column(1):
                parts = vector.values
                values = None if parts is None or parts.null_count else parts.to_numpy(zero_copy_only=False).astype(float)
                out.append(None if values is None or not np.isfinite(values).all() else np.floor(scale * values).astype("<i8"))
            squares = [None if v is None else float((v.astype(float) ** 2).sum()) for v in out]
            data = pa.array([None if v is None else v.tobytes() for v in out], pa.binary())
            yield pa.RecordBatch.from_arrays([ids, data, pa.array(squares, pa.float64())], names=["id", "vector", "square"])

    chosen = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return chosen.mapInArrow(run, "id long, vector binary, square double").filter("id is not null and vector is not null")


def _matrix(values: list[bytes], width: int) -> np.ndarray:
    """Stored vectors under each other; shorter ones are filled up with zeros."""
    out = np.zeros((len(values), width), np.int64)
    for row, value in zip(out, values):
        row[: len(value) // 8] = np.frombuffer(value, "<i8")
    return out


def _lengthened(vectors: np.ndarray, length: float) -> np.ndarray:
    vectors = vectors.astype(float)
    return np.column_stack([vectors, np.sqrt(np.maximum(length**2 - (vectors**2).sum(1), 0.0))])


def top_products(
    vectors: DataFrame, queries_every: int, k: int, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows with the highest inner product for
    each row whose id is divisible by ``queries_every``, over all rows but itself.

    Components are multiplied by ``scale`` and rounded down first. Ties go to the
    smaller id; fewer rows give fewer ranks. Of vectors of different lengths the
    shorter counts as filled up with zeros. Repeated rows each count, also as queries.
    An empty table gives no rows.
    """
    spark = vectors.sparkSession
    whole = written(whole_vectors(vectors, id_col, vector_col, scale).withColumn("row", F.monotonically_increasing_id()), "whole-vectors")
    rows, width, square = whole.agg(F.count(F.lit(1)), F.max(F.octet_length("vector")), F.max("square")).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    width, length = width // 8, float(np.sqrt(square))

    # At most CELLS rows come to the driver, whatever the size of the table.
    wanted = min(CELLS, -(-2 * rows // SUBTREE))
    some = whole.select("vector").orderBy(F.xxhash64("row")).limit(wanted).collect()
    routes = _lengthened(_matrix(list({bytes(r["vector"]): 0 for r in some}), width), length)

    def assign(batches):
        for batch in batches:
            points = _lengthened(_matrix(batch.column(1).to_pylist(), width), length)
            away = (routes**2).sum(1) - 2 * points @ routes.T
            cell = away.argmin(1)
            gap = np.linalg.norm(points - routes[cell], axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(gap)], names=["id", "vector", "row", "cell", "gap"])

    placed = written(
        whole.select("id", "vector", "row").mapInArrow(assign, "id long, vector binary, row long, cell long, gap double"), "placed-vectors"
    )
    cells = placed.groupBy("cell").agg(F.max("gap").alias("radius"), F.ceil(F.count(F.lit(1)) / SUBTREE).alias("subtrees"))
    directory = cells.collect()  # one row per routing vector
    centres = routes[[r["cell"] for r in directory]]
    radii = np.array([r["radius"] for r in directory])

    def build(table: pa.Table) -> pa.Table:
        """A subtree, and its own queries with the least score that can still matter."""
        found = _matrix(table["vector"].to_pylist(), width)
        ids, own = table["id"].to_numpy(), table["row"].to_numpy()
        tree = MTree.build(_lengthened(found, length), ids, own)
        asked = np.flatnonzero(ids % queries_every == 0)
        best = [tree.search(found[i], length, own[i], k, -np.inf)[0] for i in asked]
        least = np.array([s[-1] if len(s) == k else -np.inf for s in best], float)
        queries = _packed(vectors=found[asked], ids=ids[asked], rows=own[asked], least=least)
        return pa.table({"cell": table["cell"][:1], "subtree": table["subtree"][:1], "pages": [_packed(**vars(tree))], "queries": [queries], "asked": [len(asked)]})

    split = F.pmod(F.xxhash64("row"), F.col("subtrees")).alias("subtree")
    dealt = placed.join(F.broadcast(spark.createDataFrame(directory)), "cell").select("id", "vector", "row", "cell", split)
    trees = written(
        dealt.groupBy("cell", "subtree").applyInArrow(build, "cell long, subtree long, pages binary, queries binary, asked long"), "subtrees"
    )
    copies = max(1, -(-trees.agg(F.sum("asked")).first()[0] // SHARED_BY))

    def send(batches):
        """Each block of queries to the cells that may hold something better."""
        cells = [r["cell"] for r in directory]
        for batch in batches:
            for block in batch.column(0):
                q = _unpacked(block.as_py())
                lifted = np.column_stack([q["vectors"].astype(float), np.zeros(len(q["ids"]))])
                square = (lifted**2).sum(1) + length**2
                away = np.sqrt(np.maximum(square[:, None] - 2 * lifted @ centres.T, 0.0)) - radii
                reach = np.sqrt(np.maximum(square - 2 * q["least"], 0.0)) + 1e-6 * (np.sqrt(square) + 1)
                for i in np.flatnonzero((away <= reach[:, None]).any(0)):
                    near = away[:, i] <= reach
                    data = _packed(**{name: values[near] for name, values in q.items()})
                    yield pa.RecordBatch.from_arrays([pa.array([cells[i]], pa.int64()), pa.array([data])], names=["cell", "data"])

    blocks = trees.filter("asked > 0").select("queries").mapInArrow(send, "cell long, data binary")
    blocks = blocks.join(trees.select("cell", "subtree"), "cell")
    copy = F.pmod(F.xxhash64("data"), F.lit(copies)).cast("int").alias("copy")
    both = trees.select("cell", "subtree", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy"), F.lit(0).alias("kind"), F.col("pages").alias("data"))
    both = both.union(blocks.select("cell", "subtree", copy, F.lit(1), "data"))

    def search(batches):
        """A subtree comes before its queries, so one is held at a time."""
        tree = None
        for batch in batches:
            for kind, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                parts = _unpacked(data.as_py())
                if kind == 0:
                    tree = MTree(**parts)
                    continue
                found = [tree.search(v, length, row, k, least) for v, row, least in zip(parts["vectors"], parts["rows"], parts["least"])]
                sizes = [len(ids) for _, ids in found]
                columns = [np.repeat(parts["rows"], sizes), np.repeat(parts["ids"], sizes)]
                columns += [np.concatenate([np.zeros(0, np.int64), *part]) for part in ([i for _, i in found], [s for s, _ in found])]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row", "query_id", "id", "score"])

    place = ["cell", "subtree", "copy"]
    found = (
        both.repartition(*place).sortWithinPartitions(*place, "kind").select("kind", "data")
        .mapInArrow(search, "row long, query_id long, id long, score long")
    )
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
