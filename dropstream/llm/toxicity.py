"""Toxicity categories of whole texts by a classifier chain.

The categories are predicted one after the other. The linear model of each
category sees which marker words and word stems a text holds and the
probabilities of the categories before it. Those probabilities come from
out-of-fold predictions while fitting, so a later model learns how far an
earlier one can be trusted on texts it has not seen.

Markers are the words and four-letter stems that lean to a category by a
likelihood-ratio test over the whole labelled sample; stems catch inflected
forms. Fitting reads a bounded sample of labelled texts inside the cluster and
brings back one small count per marker candidate that passes the test.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstream.llm.common import written

_WORD = re.compile(r"\w+")
_STEM = 4


@dataclass
class ToxicityModel:
    """``markers`` numbers the marker words and stems; ``chain`` has one row per
    category: weights of the markers, of the earlier categories, and the bias."""

    categories: list[str]
    markers: dict[str, int]
    chain: list[np.ndarray]

    def probabilities(self, held: np.ndarray) -> np.ndarray:
        out = np.zeros((len(held), 0))
        for weights in self.chain:
            out = np.hstack([out, _predict(np.hstack([held, out]), weights)[:, None]])
        return out


def marker_names(text: str) -> set[str]:
    """Lower-case words of ``text`` and their stems, which end in ``*``."""
    words = set(_WORD.findall(text.lower()))
    return words | {word[:_STEM] + "*" for word in words if len(word) > _STEM}


def _held(texts: list[str], markers: dict[str, int]) -> np.ndarray:
    """Row per text: 1 for each marker it holds."""
    held = np.zeros((len(texts), len(markers)), np.float32)
    wanted = markers.keys()
    for i, text in enumerate(texts):
        held[i, [markers[name] for name in marker_names(text) & wanted]] = 1
    return held


def _predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the bias."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float64)
    weights = np.zeros(x.shape[1])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + penalty * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def fit_chain(held: np.ndarray, labels: np.ndarray, folds: int = 5) -> list[np.ndarray]:
    """One weight row per column of ``labels`` (0 or 1), fitted in turn. Later models
    are trained with out-of-fold probabilities of the earlier ones."""
    fold = np.arange(len(held)) % folds
    seen, chain = held.astype(np.float64), []
    for y in labels.T.astype(np.float64):
        chain.append(_logistic(seen, y))
        out_of_fold = np.zeros(len(y))
        for k in range(folds):
            if (fold == k).any():
                out_of_fold[fold == k] = _predict(seen[fold == k], _logistic(seen[fold != k], y[fold != k]))
        seen = np.hstack([seen, out_of_fold[:, None]])
    return chain


def train(
    docs: DataFrame,
    labels: DataFrame,
    categories: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    sample: int = 8_000,
    longest: int = 20_000,
    most_markers: int = 256,
    least_lean: float = 16.0,
) -> ToxicityModel:
    """Fits the chain of ``categories``, columns of ``labels`` that hold 0 or 1.

    Uses the ``sample`` labelled texts with the smallest hash of their id, each of
    at most ``longest`` characters; rows with a null text or label don't count.
    ``least_lean`` is the likelihood-ratio statistic a marker must reach for
    some category, and the ``most_markers`` strongest are kept.
    """
    wanted = labels.select(F.col(id_col).alias("id"), *[F.col(c).cast("int").alias(c) for c in categories])
    wanted = wanted.dropna().dropDuplicates(["id"])
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    texts = texts.filter(F.col("text").isNotNull() & (F.length("text") <= longest))
    picks = texts.select("id").join(wanted, "id").orderBy(F.xxhash64("id"), "id").limit(sample)
    # At most ``sample`` rows of ids and labels.
    chosen = written(texts.join(F.broadcast(picks.dropDuplicates(["id"])), "id"), "toxicity-sample")

    def count(batches):
        for batch in batches:
            texts, *labels = [column.to_pylist() for column in batch.columns]
            every, hits = Counter(), [Counter() for _ in categories]
            for text, *marks in zip(texts, *labels):
                names = marker_names(text)
                every.update(names)
                for mark, hit in zip(marks, hits):
                    if mark:
                        hit.update(names)
            counts = [pa.array([found[name] for name in every], pa.int64()) for found in (every, *hits)]
            yield pa.RecordBatch.from_arrays([pa.array(every, pa.string()), *counts], names=["name", "n", *categories])

    sums = ", ".join(f"`{c}` long" for c in categories)
    cut = chosen.select("text", *categories).mapInArrow(count, f"name string, n long, {sums}")
    totals = chosen.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    if not totals["n"]:
        return ToxicityModel(list(categories), {}, [np.array([-30.0])] + [np.zeros(i + 1) - 30.0 for i in range(1, len(categories))])
    counts = cut.groupBy("name").agg(*[F.sum(c).alias(c) for c in ("n", *categories)])
    lean = F.greatest(*[_lean(F.col(c), F.col("n"), totals[c], totals["n"]) for c in categories], F.lit(0.0))
    strongest = counts.withColumn("lean", lean).filter(F.col("lean") >= least_lean)
    strongest = strongest.orderBy(F.desc("lean"), "name").limit(most_markers).select("name").collect()
    markers = {row["name"]: i for i, row in enumerate(strongest)}

    rows = chosen.select("id", "text", *categories)

    def hold(batches):
        for batch in batches:
            get = lambda c: batch.column(batch.schema.get_field_index(c))
            held = _held(get("text").to_pylist(), markers)
            packed = pa.array([np.packbits(row.astype(bool)).tobytes() for row in held], pa.binary())
            yield pa.RecordBatch.from_arrays([packed, *[get(c) for c in categories]], names=["held", *categories])

    kinds = ", ".join(f"`{c}` int" for c in categories)
    fitted = rows.mapInArrow(hold, f"held binary, {kinds}").collect()
    fitted = sorted(tuple(r) for r in fitted)
    held = np.array([np.unpackbits(np.frombuffer(r[0], np.uint8))[: len(markers)] for r in fitted])
    return ToxicityModel(
        list(categories), markers, fit_chain(held.reshape(len(fitted), len(markers)), np.array([r[1:] for r in fitted]))
    )


def _lean(hits, n, all_hits, all_n):
    """The likelihood-ratio statistic of a name that is over-represented among a
    category's texts, and 0 for any other."""
    rate = (all_hits or 0) / all_n
    expected = n * rate
    missed = n - hits
    part = F.when(missed > 0, missed * F.log(missed / (n * (1 - rate)))).otherwise(0.0) if rate < 1 else F.lit(0.0)
    return F.when((hits > expected) & (expected > 0), 2 * (hits * F.log(hits / expected) + part)).otherwise(0.0)


def classify(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id_col, <category>_score...)`` for each row: probabilities from 0 to 1.

    Reads whole texts. A null text counts as empty and gets the scores of a
    text without markers. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"{c}_score" for c in model.categories]

    def score(batches):
        model = shared.value
        for batch in batches:
            for start in range(0, max(1, batch.num_rows), 2048):
                texts = [t or "" for t in batch.column(1).slice(start, 2048).to_pylist()]
                found = model.probabilities(_held(texts, model.markers))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, 2048), *[pa.array(p, pa.float64()) for p in found.T]],
                    names=[id_col, *names],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, " + ", ".join(f"`{n}` double" for n in names)
    return docs.select(id_col, text_col).mapInArrow(score, schema)
