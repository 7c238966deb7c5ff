"""Near-duplicate documents by SimHash, with pigeonring filtering.

Each text gets a 64-bit fingerprint: the majority, bit by bit, of the hashes of
its word shingles. Texts whose fingerprints differ in few bits are linked, and
links join documents into components.

Candidates come from the ring of four 16-bit segments. If two fingerprints
differ in at most three bits, some segment starts a chain whose running
differences stay within the proportional budgets 0, 1, 2 and 3. A chain's first
segment is equal, and of its second segment one half is equal too, so
fingerprints meet only where those 24 bits agree; the chain test prunes what
meets before the full Hamming check.

Fingerprints are made distinct first, so thousands of copies cost one row. A
crowded meeting point is split into blocks of bounded size that are compared
pair by pair in separate tasks. Each comparison hands on a spanning forest of
the links it finds, not all pairs; the components are the same.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstream.llm.common import written
from dropstream.operators.components import connected_components

_SPLIT = re.compile(rb"[\x20\x09-\x0D]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SEGMENT = np.uint64(0xFFFF)
#: Fingerprints of one block at most (expected size) when a crowded key is split.
BLOCK = 1024


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The SimHash of one text: A-Z lower-cased, words at ASCII white space, shingles
    of ``words`` words with repeats. A null or blank text gives 0."""
    parts = [w for w in _SPLIT.split((text or "").encode("utf-8", "replace").translate(_LOWER)) if w]
    if not parts:
        return 0
    joined = b" ".join(parts)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    reach = min(words, len(parts)) - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(parts) - reach].tolist(), ends[reach:].tolist())
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in spans), "<u8", len(parts) - reach)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    majority = np.packbits(ones * 2 > len(hashes), bitorder="little")
    return int(majority.view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """``(id_col, simhash)`` per row; ``simhash`` is the fingerprint's 64 bits as a long."""

    def hashed(batches):
        for batch in batches:
            found = np.array([fingerprint(t, words) for t in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=[id_col, "simhash"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(hashed, f"`{id_col}` {kind}, simhash long")


def _within_chain(a: np.ndarray, b: np.ndarray, start: int, most: int) -> np.ndarray:
    """Whether the segments of ``a ^ b`` from ``start`` on stay within their budgets."""
    differ, so_far, fits = a ^ b, 0, True
    for step in range(4):
        segment = (differ >> np.uint64(16 * ((start + step) % 4))) & _SEGMENT
        so_far = so_far + np.bitwise_count(segment)
        fits = fits & (so_far <= (step + 1) * most / 4)
        if not fits.any():
            break
    return fits


def _forest(prints: np.ndarray, start: int, most: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among ``prints`` whose chain starts at ``start``."""
    prints = np.unique(prints)
    if len(prints) == 2:  # nearly all meeting points
        near = _within_chain(prints[:1], prints[1:], start, most)[0]
        return [tuple(prints.view(np.int64).tolist())] if near else []
    unseen = np.ones(len(prints), bool)
    links, edge = [], []
    for first in range(len(prints)):
        if not unseen[first]:
            continue
        unseen[first] = False
        edge.append(first)
        while edge:
            at = edge.pop()
            rest = np.flatnonzero(unseen)
            near = rest[_within_chain(prints[at], prints[rest], start, most)] if len(rest) else rest
            unseen[near] = False
            edge += near.tolist()
            links += [(int(prints[at].view(np.int64)), int(p)) for p in prints[near].view(np.int64)]
    return links


def similar_fingerprints(distinct: DataFrame, most: int = 3) -> DataFrame:
    """Links ``(src, dst)`` that join every pair of the distinct ``simhash`` values
    within ``most`` bits (at most 3), directly or through other links."""
    if not 0 <= most <= 3:
        raise ValueError("the 24-bit meeting points hold for 0 to 3 differing bits")
    value = F.col("simhash")
    keys = []
    for start in range(4):
        turned = F.shiftright(value, 16 * start)
        after = F.shiftright(value, 16 * ((start + 1) % 4))
        for half in range(2):
            known = turned.bitwiseAND(0xFFFF) * 256 + F.shiftright(after, 8 * half).bitwiseAND(0xFF)
            keys.append(F.lit((start * 2 + half) << 24) + known)
    meeting = distinct.select(F.explode(F.array(*keys)).alias("key"), "simhash")
    crowds = meeting.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    dealt = meeting.join(crowds, "key").select(
        "key", "simhash", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"),
    ).withColumn("own", F.pmod(F.xxhash64("simhash"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = dealt.select("key", "simhash", "own", other.alias("other")).select(
        "key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "simhash"
    )
    blocks = pairs.groupBy("key", "a", "b").agg(F.collect_list("simhash").alias("prints")).filter(F.size("prints") > 1)

    def compare(batches):
        for batch in batches:
            links = []
            for key, prints in zip(batch.column(0).to_pylist(), batch.column(1)):
                links += _forest(prints.values.to_numpy().view(np.uint64), key >> 25, most)
            src, dst = zip(*links) if links else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], names=["src", "dst"])

    return blocks.select("key", "prints").mapInArrow(compare, "src long, dst long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, most: int = 3
) -> DataFrame:
    """``(id_col, simhash, component_id)`` per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most ``most``
    differing bits, the row's own included. Blank texts share fingerprint 0 and
    link like any other. Rows with a null id take the smallest id of their
    component, null if there is none.
    """
    marked = written(fingerprints(docs, id_col, text_col, words), "simhash")
    classes = marked.groupBy("simhash").agg(F.min(id_col).alias("_smallest"))
    links = written(similar_fingerprints(classes.select("simhash"), most), "simhash-links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    # Only fingerprints with a link take part in the search for components.
    joined = connected_components(ends, links).withColumnRenamed("id", "simhash")
    named = classes.join(joined, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    named = named.select("simhash", "component", "_smallest")
    smallest = named.groupBy("component").agg(F.min("_smallest").alias("component_id"))
    of_print = named.join(smallest, "component").select("simhash", "component_id")
    return marked.join(of_print, "simhash").select(id_col, "simhash", "component_id")
