"""Byte-pair encoding and decoding of whole texts.

A word begins as a doubly linked list of byte symbols. A priority queue holds
the merge rank of every adjacent pair; the lowest rank is merged first, the
links are mended, and the two new pairs enter the queue. Entries whose symbols
have changed since are stale and are skipped. Decoding joins the strings of the
vocabulary. Each distinct word is merged once per worker.
"""

from __future__ import annotations

import heapq
import itertools
import json
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from dropstream.llm.tokenize import TextEncoder

#: Words of the byte-level 50k vocabulary: a word may begin with one space.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Bytes from which a word is cut before its symbols are listed.
LONG_WORD = 1000
#: Bytes of ids handed on at once.
BATCH_BYTES = 8 << 20


def _byte_names() -> dict[str, int]:
    """The printable character by which a vocabulary file writes each byte: itself
    if it is printable Latin-1, else the next code point from 256 on."""
    names, spare = {}, 256
    for byte in range(256):
        if 33 <= byte <= 126 or 161 <= byte <= 172 or byte >= 174:
            names[chr(byte)] = byte
        else:
            names[chr(spare)] = byte
            spare += 1
    return names


class BytePairs:
    """The vocabulary and merges of a byte-level ``tokenizers`` file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        vocabulary, merges = parts["model"]["vocab"], parts["model"]["merges"]
        names = _byte_names()
        self.specials = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.byte_ids = [0] * 256
        for name, byte in names.items():
            self.byte_ids[byte] = vocabulary[name]
        #: (left id, right id) to (rank, merged id)
        self.ranks = {}
        for rank, merge in enumerate(merges):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.ranks[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.strings = [b""] * (max([*vocabulary.values(), *self.specials.values()]) + 1)
        for text, token in vocabulary.items():
            self.strings[token] = bytes(names[c] for c in text) if all(c in names for c in text) else text.encode()
        for text, token in self.specials.items():
            self.strings[token] = text.encode()
        #: Whether some string of the vocabulary holds two bytes next to each other.
        self.beside = np.zeros((256, 256), bool)
        for string in self.strings:
            held = np.frombuffer(string, np.uint8)
            self.beside[held[:-1], held[1:]] = True
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")") if self.specials else None

    def merge(self, word: bytes) -> list[int]:
        """The ids of one word."""
        symbols = [self.byte_ids[b] for b in word]
        size, ranks = len(symbols), self.ranks
        before, after = list(range(-1, size - 1)), list(range(1, size + 1))
        queue = []
        for i in range(size - 1):
            found = ranks.get((symbols[i], symbols[i + 1]))
            if found:
                queue.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
        heapq.heapify(queue)
        while queue:
            _, i, left, right, merged = heapq.heappop(queue)
            j = after[i]
            if symbols[i] != left or j >= size or symbols[j] != right:
                continue  # stale: one of the two has been merged since
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                found = ranks.get((merged, symbols[k]))
                if found:
                    heapq.heappush(queue, (found[0], i, merged, symbols[k], found[1]))
            h = before[i]
            if h >= 0:
                found = ranks.get((symbols[h], merged))
                if found:
                    heapq.heappush(queue, (found[0], h, symbols[h], merged, found[1]))
        return [s for s in symbols if s >= 0]

    def encode(self, text: str) -> list[int]:
        """The ids of a text; the strings of special tokens become those tokens."""
        ids = []
        for part in self._special.split(text) if self._special else [text]:
            if part in self.specials:
                ids.append(self.specials[part])
            else:
                for word in WORDS.finditer(part):
                    for run in self._runs(word[0].encode("utf-8", "replace")):
                        ids += self.merge(run)
        return ids

    def _runs(self, word: bytes) -> list[bytes]:
        """A long word cut where no token could cross, so that its queue stays short."""
        if len(word) < LONG_WORD:
            return [word]
        data = np.frombuffer(word, np.uint8)
        cuts = [0, *(np.flatnonzero(~self.beside[data[:-1], data[1:]]) + 1).tolist(), len(word)]
        return [word[a:b] for a, b in itertools.pairwise(cuts)]

    def decode(self, ids) -> bytes:
        return b"".join(map(self.strings.__getitem__, ids))

    def text(self, ids: np.ndarray) -> str:
        """The text of an array of ids, worked through in pieces."""
        parts = (self.decode(ids[i : i + BATCH_BYTES // 8].tolist()) for i in range(0, len(ids), BATCH_BYTES // 8))
        return b"".join(parts).decode("utf-8", "replace")


_LOADED: dict[str, tuple[BytePairs, TextEncoder]] = {}


def _load(path: str) -> tuple[BytePairs, TextEncoder]:
    if path not in _LOADED:
        pairs = BytePairs(path)
        _LOADED[path] = pairs, TextEncoder(lambda texts: [array("I", pairs.encode(t)).tobytes() for t in texts], True)
    return _LOADED[path]


def encode(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``(id_col, ids)`` per row: the ids as little-endian 32-bit integers in one
    binary value. A null or empty text has no ids. Repeated rows stay repeated.
    With ``decoded``, the text that the ids give back follows, from the same pass."""

    def run(batches):
        pairs, encoder = _load(vocabulary)
        for batch in batches:
            begin, held, size = 0, [], 0
            for row, ids in enumerate(encoder.encode(batch.column(1)), 1):
                held.append(ids)
                size += ids.nbytes
                if size >= BATCH_BYTES or row == batch.num_rows:
                    columns = [batch.column(0).slice(begin, len(held)), pa.array([x.tobytes() for x in held], pa.binary())]
                    if decoded:
                        columns.append(pa.array([pairs.text(x) for x in held], pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    begin, held, size = row, [], 0

    names = [id_col, "ids", "decoded"][: 2 + decoded]
    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, ids binary" + ", decoded string" * decoded)


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded`` added: the text of ``ids_col``. Bytes that are not
    UTF-8 become U+FFFD; null ids give an empty text."""

    def run(batches):
        pairs, _ = _load(vocabulary)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(ids_col))
            texts = [pairs.text(np.frombuffer(x or b"", "<u4")) for x in column.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(run, f"{schema}, decoded string")
