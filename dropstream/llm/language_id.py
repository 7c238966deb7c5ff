"""Language of whole texts by string kernels.

Two texts are as alike as the character n-grams they share: a blended-spectrum
presence kernel over n-grams of one to four characters, normalised to 1 for
equal sets. Nyström landmarks turn it into a short vector per text, and one
ridge regression per language scores that vector. Scoring a batch is three
matrix products; the model is a few megabytes whatever the corpus holds.

The best of the learned languages may still be wrong for a text in none of them.
So a text also has to be made of trigrams that its language is known to use. How
many it needs is set, for each language by itself, on labelled texts held out
from the trigrams they are compared with.

Fitting uses a bounded sample: ``per_language`` labelled texts of each language,
each of at most ``longest`` characters. Prediction reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstream.llm.common import CHARS_AT_ONCE

#: Slots that the n-grams of each length are hashed to.
SLOTS = 2048
LENGTHS = (1, 2, 3, 4)
TRIGRAM_BITS = 18
#: A text is familiar with this part of the known trigrams that 19 in 20 held-out texts have.
FAMILIAR = 0.7
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """``landmarks``: presence rows of the landmark texts; ``whiten`` maps kernel
    rows to Nyström vectors; ``weights`` has one column per language. ``known`` has the
    trigrams of each language, ``least`` the share of them that its texts need."""

    languages: list[str]
    landmarks: np.ndarray
    whiten: np.ndarray
    weights: np.ndarray
    known: np.ndarray
    least: np.ndarray

    def scores(self, presence: np.ndarray) -> np.ndarray:
        vectors = _kernel(presence, self.landmarks) @ self.whiten
        return np.hstack([vectors, np.ones((len(vectors), 1), np.float32)]) @ self.weights


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter and a space if it isn't."""
    points = np.arange(0x110000, dtype=np.uint32)
    is_letter = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(is_letter, points, np.uint32(32))


def _characters(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(chars, rows)``: lower-cased letters with spaces for all else, and the text each is from.

    Long texts are read in overlapping pieces, so memory does not grow with them.
    """

    def spelled(pieces: list[tuple[int, str]]) -> tuple[np.ndarray, np.ndarray]:
        # Spaces between texts keep their n-grams apart.
        joined = "".join(" " + piece + "    " for _, piece in pieces).lower()
        if len(joined) != sum(len(p) + 5 for _, p in pieces):  # lower() lengthened a letter
            joined = "".join(" " + "".join(c.lower()[0] for c in p) + "    " for _, p in pieces)
        chars = _letters()[np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)]
        return chars, np.repeat([i for i, _ in pieces], [len(p) + 5 for _, p in pieces])

    pieces: list[tuple[int, str]] = []
    waiting = 0
    for i, text in enumerate(texts):
        for start in range(0, len(text), CHARS_AT_ONCE):
            piece = text[max(0, start - 3) : start + CHARS_AT_ONCE]
            pieces.append((i, piece))
            waiting += len(piece)
            if waiting >= CHARS_AT_ONCE:
                yield spelled(pieces)
                pieces, waiting = [], 0
    if pieces:
        yield spelled(pieces)


def _grams(chars: np.ndarray, n: int) -> np.ndarray:
    """The n-gram that ends at each character, as a hash of its last ``n`` characters."""
    grams = np.zeros(len(chars), np.uint32)
    for back in range(n):
        grams[n:] = grams[n:] * np.uint32(0x01000193) + chars[n - back : len(chars) - back]
    return grams * np.uint32(2654435761)


def presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Which hashed n-grams each text holds, and whether it has any letter."""
    seen = np.zeros((len(texts), SLOTS * len(LENGTHS)), bool)
    has_letter = np.zeros(len(texts), bool)
    for chars, rows in _characters(texts):
        has_letter[rows[chars != 32]] = True
        flat, base = seen.reshape(-1), rows.astype(np.int64) * seen.shape[1]
        for n in LENGTHS:
            slots = _grams(chars, n) >> np.uint32(21)
            flat[base[n:] + slots[n:] + (n - 1) * SLOTS] = True
    return seen, has_letter


def _trigrams(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(slots, rows)`` of every run of three characters that ends with a letter."""
    for chars, rows in _characters(texts):
        ends = chars != 32
        yield _grams(chars, 3)[ends] >> np.uint32(32 - TRIGRAM_BITS), rows[ends]


def known_trigrams(texts: list[str]) -> np.ndarray:
    """Which hashed trigrams the texts hold together."""
    known = np.zeros(1 << TRIGRAM_BITS, bool)
    for slots, _ in _trigrams(texts):
        known[slots] = True
    return known


def known_share(texts: list[str], known: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The share of each text's trigrams, repeats counted, that row ``which`` of ``known``
    holds. As a mean over the text it does not shift with the text's length."""
    hits, total = np.zeros(len(texts)), np.zeros(len(texts))
    for slots, rows in _trigrams(texts):
        hits += np.bincount(rows, known[which[rows], slots], len(texts))
        total += np.bincount(rows, minlength=len(texts))
    return hits / np.maximum(total, 1)


def _kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    a, b = a.astype(np.float32), b.astype(np.float32)
    sizes = np.sqrt(np.maximum(a.sum(1), 1))[:, None] * np.sqrt(np.maximum(b.sum(1), 1))[None]
    return (a @ b.T) / sizes


def fit(texts: list[str], languages: list[str], landmarks: int = 192, ridge: float = 0.1) -> LanguageModel:
    """The model of labelled texts. Every ``k``-th text, languages in turn, is a landmark."""
    names = sorted(set(languages))
    if not names:
        empty = np.zeros((0, 0), np.float32)
        return LanguageModel([], empty, empty, empty, empty, empty)
    seen, _ = presence(texts)
    turn = np.argsort([languages[:i].count(lang) for i, lang in enumerate(languages)], kind="stable")
    marks = seen[turn[:landmarks]]
    values, vectors = np.linalg.eigh(_kernel(marks, marks).astype(np.float64))
    kept = values > 1e-6 * values.max()
    whiten = (vectors[:, kept] / np.sqrt(values[kept])).astype(np.float32)
    x = _kernel(seen, marks) @ whiten
    x = np.hstack([x, np.ones((len(x), 1), np.float32)]).astype(np.float64)
    y = np.where(np.array(languages)[:, None] == np.array(names)[None], 1.0, -1.0)
    weight = 1 / np.array([languages.count(lang) for lang in languages])
    gram = (x * weight[:, None]).T @ x + ridge / len(texts) * np.eye(x.shape[1])
    weights = np.linalg.solve(gram, (x * weight[:, None]).T @ y)
    known, least = zip(*[_familiar([t for t, lang in zip(texts, languages) if lang == name]) for name in names])
    return LanguageModel(names, marks, whiten, weights.astype(np.float32), np.stack(known), np.array(least))


def _familiar(texts: list[str]) -> tuple[np.ndarray, float]:
    """The trigrams of one language's texts, and the share of them that a text needs.
    Each half of the texts is held out in turn; a single text sets no limit."""
    halves = [texts[::2], texts[1::2]]
    known = np.stack([known_trigrams(half) for half in halves])
    shares = [known_share(half, known, np.full(len(half), 1 - i)) for i, half in enumerate(halves)]
    return known.any(0), FAMILIAR * float(np.quantile(np.concatenate(shares), 0.05))


def train(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 250,
    longest: int = 20_000,
) -> LanguageModel:
    """Fits on a sample of ``labelled``: per language the ``per_language`` texts with
    the smallest hash of their id. Rows with a null text or language don't count."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    usable = rows.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= longest))
    # Ids alone are ranked; texts are read again for the few chosen ones.
    order = Window.partitionBy("lang").orderBy("pick", "id")
    picks = (
        usable.select("id", "lang", F.xxhash64("id").alias("pick"))
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= per_language)
    )
    chosen = usable.join(F.broadcast(picks.select("id").distinct()), "id").orderBy("lang", "id", "text")
    sample = chosen.select("text", "lang").collect()
    return fit([r["text"] for r in sample], [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, lang_pred, score, familiar)`` for each row of ``docs``.

    ``score`` runs from 0 to 1 and compares the learned languages; ``familiar`` is
    false for a text in none of them. A null text, one without a letter, or an empty
    model gives ``und`` with score 0, not familiar. Repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        model = shared.value
        for batch in batches:
            ids, column = batch.column(0), batch.column(1)
            for start in range(0, max(1, len(column)), 1024):
                texts = [t or "" for t in column.slice(start, 1024).to_pylist()]
                langs, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                familiar = np.zeros(len(texts), bool)
                if model.languages and texts:
                    seen, has_letter = presence(texts)
                    found = model.scores(seen)
                    best = found.argmax(1)
                    top = np.clip((found[np.arange(len(best)), best] + 1) / 2, 0, 1)
                    langs = [model.languages[b] if ok else UNKNOWN for b, ok in zip(best, has_letter)]
                    scores = np.where(has_letter, top, 0.0)
                    familiar = has_letter & (known_share(texts, model.known, best) >= model.least[best])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, 1024), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(familiar)],
                    names=[id_col, "lang_pred", "score", "familiar"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {kind}, lang_pred string, score double, familiar boolean")
