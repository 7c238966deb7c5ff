"""Near-duplicate vectors through an inverted multi-index.

Each half of a vector is quantised by a codebook of its own; a pair of codewords
names a cell of the product grid. A vector lies in its nearest cell and visits
others in order of distance, by the multi-sequence method: a queue walks the two
sorted lists of codewords. It stops at a distance fitted so that a partner at
exactly the wanted cosine lies in a visited cell with probability ``recall``;
closer partners are found more often. Found pairs are verified in double
precision, so no false link is reported.

The codebooks are fitted on a bounded sample; every vector is indexed. Crowded
cells are split into blocks compared pair by pair in separate tasks, and a block
hands on counts and a spanning forest of its links, never all pairs.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstream.llm.common import written
from dropstream.operators.components import connected_components

#: Vectors in one block of a crowded cell (expected size).
BLOCK = 2048


@dataclass
class MultiIndex:
    """``books`` holds the codewords of either half; ``slack`` is how much farther than
    the nearest cell a visited cell may lie, in squared distance."""

    books: tuple[np.ndarray, np.ndarray]
    slack: float

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each half of the unit vectors to its codewords."""
        half = self.books[0].shape[1]
        return tuple(
            (part**2).sum(1)[:, None] + (book**2).sum(1) - 2 * part @ book.T
            for part, book in zip((unit[:, :half], unit[:, half:]), self.books)
        )

    def home(self, unit: np.ndarray) -> np.ndarray:
        first, second = self.distances(unit)
        return first.argmin(1) * len(self.books[1]) + second.argmin(1)

    def visits(self, first: np.ndarray, second: np.ndarray) -> list[int]:
        """Cells in order of distance until the slack is used up; the nearest comes first."""
        a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
        x, y = first[a].tolist(), second[b].tolist()
        limit, cells, queue = x[0] + y[0] + self.slack, [], [(x[0] + y[0], 0, 0)]
        while queue:
            near, i, j = heapq.heappop(queue)
            if near > limit:
                break
            cells.append(int(a[i]) * len(y) + int(b[j]))
            if j + 1 < len(y):
                heapq.heappush(queue, (x[i] + y[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(x):
                heapq.heappush(queue, (x[i + 1] + y[0], i + 1, 0))
        return cells


def _codebook(sample: np.ndarray, words: int, apart: float, rounds: int = 10) -> np.ndarray:
    """Codewords by k-means, begun at evenly spaced rows of the sample.

    Of words within a squared distance of ``apart`` one stays: more would only part
    close copies, which then have to visit each other's cells.
    """
    book = sample[np.linspace(0, len(sample) - 1, words).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((book**2).sum(1) - 2 * sample @ book.T).argmin(1)
        for word in np.unique(nearest):
            book[word] = sample[nearest == word].mean(0)
    kept = book[:1]
    for word in book[1:]:
        if ((kept - word) ** 2).sum(1).min() > apart:
            kept = np.vstack([kept, word])
    return kept


def fit(sample: np.ndarray, words: int, cosine: float, recall: float) -> MultiIndex:
    """The index for unit vectors like ``sample``."""
    half = sample.shape[1] // 2
    # Half of what partners at the wanted cosine differ by in either half.
    apart = (1 - cosine) / 2
    index = MultiIndex((_codebook(sample[:, :half], words, apart), _codebook(sample[:, half:], words, apart)), 0.0)
    # Partners at exactly the wanted cosine, in random directions.
    aside = np.random.default_rng(0).normal(size=sample.shape)
    aside -= (aside * sample).sum(1)[:, None] * sample
    aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
    partners = cosine * sample + math.sqrt(1 - cosine**2) * aside
    first, second = index.distances(sample)
    a, b = (d.argmin(1) for d in index.distances(partners))
    rows = np.arange(len(sample))
    extra = first[rows, a] + second[rows, b] - first.min(1) - second.min(1)
    index.slack = float(np.quantile(extra, recall))
    return index


def _compare(members: dict, visitors: dict, index: MultiIndex, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(id, links, linked_to)`` of the vectors of one block that have links.

    A visitor counts its partners among the members. A member counts a visitor
    only if it does not visit the visitor's home itself, where it would count it.
    """
    linked = visitors["unit"] @ members["unit"].T >= cosine
    linked &= visitors["id"][:, None] != members["id"][None]
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    linked = linked[np.ix_(rows, columns)]
    if not len(rows):
        return (np.zeros(0, np.int64),) * 3
    unit = members["unit"][columns]
    first, second = index.distances(unit)
    homes = visitors["home"][rows]
    width = len(index.books[1])
    returned = first[:, homes // width] + second[:, homes % width] <= (first.min(1) + second.min(1) + index.slack)[:, None]
    visitor_ids, member_ids = visitors["id"][rows], members["id"][columns]
    # The smallest id that each vector reaches inside the block.
    to = member_ids.copy()
    far = np.iinfo(np.int64).max
    while True:
        own = np.minimum(np.where(linked, to[None], far).min(1), visitor_ids)
        back = np.minimum(np.where(linked, own[:, None], far).min(0), to)
        if (back == to).all():
            break
        to = back
    ids = np.concatenate([visitor_ids, member_ids])
    return ids, np.concatenate([linked.sum(1), (linked & ~returned.T).sum(0)]), np.concatenate([own, to])


def linked_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    cosine: float = 0.9,
    recall: float = 0.97,
    sample: int = 10_000,
    most_words: int = 256,
) -> DataFrame:
    """``(id_col, n_links, component_id)`` per row of ``vectors``.

    ``n_links`` counts the other ids linked directly, at a cosine of at least
    ``cosine``; ``component_id`` is the smallest id reachable over links. Vectors
    that are null, zero, hold null or non-finite numbers, or do not have the most
    common length link with nothing. Rows with the same id count as one
    vector, the one with the smallest bytes; rows with a null id have no links
    and a null component. ``sample`` bounds the vectors that codebooks are fitted
    on, ``most_words`` the size of a codebook.
    """
    spark = vectors.sparkSession

    def pack(batches):
        for batch in batches:
            ids, packed = [], []
            for i, values in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if i is None or not values or None in values:
                    continue
                values = np.array(values, np.float64)
                size = np.linalg.norm(values)
                if np.isfinite(size) and size > 0:
                    ids.append(i)
                    packed.append(values.astype("<f8").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(packed, pa.binary())], names=["id", "vector"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector_col).mapInArrow(pack, "id long, vector binary")
    usable = written(rows.groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    lengths = usable.groupBy(F.length("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    usable = usable.filter(F.length("vector") == (common["length"] if common else 0))
    picked = usable.orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    none = vectors.select(id_col, F.lit(0).cast("long").alias("n_links"), F.col(id_col).cast("long").alias("component_id"))
    if len(picked) < 2:
        return none
    unit = lambda packed: (lambda m: m / np.linalg.norm(m, axis=1)[:, None])(np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1))
    fitted = unit([r["vector"] for r in picked])
    words = int(min(most_words, len(fitted), max(2, math.isqrt(usable.count() // 50))))
    shared = spark.sparkContext.broadcast(fit(fitted, words, cosine, recall))

    def visit(batches):
        index = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            halves = index.distances(unit(batch.column(1).to_pylist()))
            cells = [index.visits(a, b) for a, b in zip(*halves)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))], names=["id", "vector", "cells"])

    placed = written(usable.mapInArrow(visit, "id long, vector binary, cells array<int>"), "vector-cells")
    # One row per cell: at most the square of ``most_words``.
    visits = placed.select("id", F.posexplode("cells").alias("turn", "cell"))
    crowds = visits.groupBy("cell").agg(F.count("*").alias("visitors"), F.sum((F.col("turn") == 0).cast("long")).alias("members"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    crowds = crowds.filter("members > 0").select("cell", blocks("visitors").alias("visitor_blocks"), blocks("members").alias("member_blocks"))
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    spread = placed.select("id", "vector", F.col("cells")[0].alias("home"), F.posexplode("cells").alias("turn", "cell"))
    spread = spread.join(F.broadcast(crowds), "cell")
    visitors = spread.select("cell", "id", "vector", "home", F.lit(0).alias("member"), block("visitor_blocks").alias("vb"), every("member_blocks").alias("mb"))
    members = spread.filter("turn = 0").select(
        "cell", "id", "vector", "home", F.lit(1).alias("member"), every("visitor_blocks").alias("vb"), block("member_blocks").alias("mb")
    )

    def compare(table: pa.Table) -> pa.Table:
        is_member = table["member"].to_numpy() == 1
        columns = {"id": table["id"].to_numpy(), "home": table["home"].to_numpy(), "unit": unit(table["vector"].to_pylist())}
        side = lambda mask: {name: values[mask] for name, values in columns.items()}
        found = _compare(side(is_member), side(~is_member), shared.value, cosine)
        return pa.table(dict(zip(("id", "links", "linked_to"), map(pa.array, found))))

    found = visitors.union(members).groupBy("cell", "vb", "mb").applyInArrow(compare, "id long, links long, linked_to long")
    found = written(found, "vector-links")
    links = found.groupBy("id").agg(F.sum("links").alias("n"))
    joined = connected_components(links.select("id"), found.select(F.col("id").alias("src"), F.col("linked_to").alias("dst")))
    known = links.join(joined, "id").withColumnRenamed("id", "_id")
    return none.join(known, F.col(id_col) == F.col("_id"), "left").select(
        id_col, F.coalesce("n", "n_links").alias("n_links"), F.coalesce("component", "component_id").alias("component_id")
    )
