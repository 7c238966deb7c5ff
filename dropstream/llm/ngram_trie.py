"""Language-model scores of documents from an Elias-Fano trie of word pairs.

The model interpolates pairs with single words by Witten-Bell smoothing:

    p(w | v) = c(v w) / (C + T) + T / (C + T) * p(w)

with C the tokens and T the distinct words seen after v. The trie's first level
holds contexts, its second the words seen after each. Both are sorted numbers in
Elias-Fano form; those of the second begin with the place of their context.
Probabilities take 16 bits on a log scale. A level is a memory-mapped file while it is asked.

The counts grow with the corpus, so no task ever holds the model. Texts are cut
into blocks. A block sends each distinct word and pair once, with its training
count, to the shard that owns it. The shard adds up the counts of all blocks,
builds its part of the trie and answers each block in the order asked. Contexts
with more than a thousandth of a large corpus are split over shards by classes
of the next word, so no context overloads a task. Each block also asks every class
how many distinct words it holds; with their sum T, split contexts follow the same
formula as all others.

Words are told apart by 64-bit hashes in counts and by 32-bit hashes in pairs.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstream.llm.common import written

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Stand-ins for the end and the beginning of a text. White space keeps them apart from words.
END, BEGIN = (xxhash.xxh64_intdigest(mark) for mark in (b" end", b" begin"))
BLOCK_BYTES = 12 << 20
SHARD_BYTES = 16 << 20
CLASSES = 16
#: A context is split if it has this many tokens and a thousandth of all.
CROWDED = 100_000
_STEP = 2048.0
_NONE = 65535


class EliasFano:
    """Sorted distinct numbers: low bits packed in an array, high bits in unary."""

    def __init__(self, values: np.ndarray, folder: str, name: str):
        span = int(values[-1]) + 1 if len(values) else 1
        self.low_bits = max(0, (span // max(1, len(values))).bit_length() - 1)
        low = values & np.uint64((1 << self.low_bits) - 1)
        kind = np.uint8 if self.low_bits <= 8 else np.uint16 if self.low_bits <= 16 else np.uint32 if self.low_bits <= 32 else np.uint64
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        unary = np.zeros((int(high[-1]) if len(values) else 0) + len(values) + 1, bool)
        unary[high + np.arange(len(values))] = True
        self.low = mapped(low.astype(kind), folder, f"{name}.low")
        self.high = mapped(np.packbits(unary), folder, f"{name}.high")
        self.bits = len(unary)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each wanted number, or -1."""
        zeros = np.flatnonzero(np.unpackbits(self.high, count=self.bits) == 0)
        high = (wanted >> np.uint64(self.low_bits)).astype(np.int64)
        known = high < len(zeros)
        high = np.where(known, high, 0)
        end = zeros[high] - high
        at = np.where(high > 0, zeros[high - 1] - high + 1, 0)
        low = wanted & np.uint64((1 << self.low_bits) - 1)
        # Halve each bucket until the last number not above the wanted one is left.
        known &= at < end
        wide = np.flatnonzero(known & (end - at > 1))
        while len(wide):
            middle = (at[wide] + end[wide]) >> 1
            above = self.low[middle] > low[wide]
            end[wide[above]] = middle[above]
            at[wide[~above]] = middle[~above]
            wide = wide[end[wide] - at[wide] > 1]
        known = np.flatnonzero(known)
        known = known[self.low[at[known]] == low[known]]
        found = np.full(len(wanted), -1)
        found[known] = at[known]
        return found


def mapped(values: np.ndarray, folder: str, name: str) -> np.ndarray:
    path = os.path.join(folder, name + ".npy")
    np.save(path, values)
    return np.load(path, mmap_mode="r") if len(values) else values


def _quantised(p: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log2(np.maximum(p, 1e-12)) * _STEP / 2 + 4096), 0, _NONE - 1).astype(np.uint16)


def _restored(q: np.ndarray) -> np.ndarray:
    return np.where(q == _NONE, 0.0, np.exp2((4096.0 - q) * 2 / _STEP))


class PairTrie:
    """Contexts, the words after each, and their quantised probabilities.

    ``pairs`` are sorted distinct ``context << 32 | word`` with training ``counts``.
    ``classes`` has, for each context that is one class of a split one, the tokens of
    the whole context. Its words have their share of those tokens, and word 0 stands
    for the number of its distinct words.
    """

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, classes: dict[int, int], folder: str):
        contexts, first = np.unique(pairs >> np.uint64(32), return_index=True)
        kinds = np.diff(np.append(first, len(pairs)))
        total = np.add.reduceat(counts, first) if len(first) else np.zeros(0)
        whole = total + kinds
        self.split = np.flatnonzero(np.isin(contexts, np.fromiter(classes, np.uint64, len(classes))))
        self.kinds = kinds[self.split].astype("<u4")
        whole[self.split] = [classes[int(c)] for c in contexts[self.split]]
        self.contexts = EliasFano(contexts, folder, "contexts")
        self.rest = mapped(_quantised(kinds / (total + kinds)), folder, "rest")
        # Words of one context follow those of the one before, so all are one rising row.
        place = np.repeat(np.arange(len(contexts), dtype=np.uint64), kinds)
        self.words = EliasFano(place << np.uint64(32) | pairs & np.uint64(0xFFFFFFFF), folder, "words")
        self.seen = mapped(_quantised(counts / np.repeat(whole, kinds)), folder, "seen")

    def ask(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each pair its quantised probability beside the shorter context's, and the
        weight of that one. Unseen pairs have the mark for none. For word 0 the two are
        the lower and upper half of the number of distinct words."""
        context = self.contexts.find(pairs >> np.uint64(32))
        rest = np.full(len(pairs), _quantised(np.ones(1))[0])
        seen = np.full(len(pairs), _NONE, np.uint16)
        known = np.flatnonzero(context >= 0)
        if len(known):
            rest[known] = self.rest[context[known]]
            word = self.words.find(context[known].astype(np.uint64) << np.uint64(32) | pairs[known] & np.uint64(0xFFFFFFFF))
            seen[known[word >= 0]] = self.seen[word[word >= 0]]
        sums = np.flatnonzero(pairs & np.uint64(0xFFFFFFFF) == 0)
        if len(sums):
            kinds = np.zeros(len(sums), "<u4")
            held = np.isin(context[sums], self.split)
            kinds[held] = self.kinds[np.searchsorted(self.split, context[sums][held])]
            seen[sums], rest[sums] = kinds & 0xFFFF, kinds >> 16
        return seen, rest


def _tokens(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the texts in a row, and how many each text has."""
    words = [(text or "").encode("utf-8", "replace").translate(_LOWER).split() for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    out = np.full(sizes.sum(), END, np.uint64)
    is_word = np.ones(len(out), bool)
    is_word[np.cumsum(sizes) - 1] = False
    digest = xxhash.xxh64_intdigest
    out[is_word] = np.fromiter((digest(w) for doc in words for w in doc), np.uint64, int(is_word.sum()))
    return out, sizes


def _contexts(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The token before each, or the beginning."""
    before = np.concatenate([[np.uint64(BEGIN)], tokens[:-1]]).astype(np.uint64)
    before[np.cumsum(sizes)[:-1]] = BEGIN
    return before


def _class_keys(crowded: np.ndarray) -> np.ndarray:
    """Word 0 after every class of every crowded context."""
    classes = np.tile(np.arange(CLASSES, dtype=np.uint64), len(crowded))
    return _class_context(np.repeat(crowded, CLASSES), classes) >> np.uint64(32) << np.uint64(32)


def _pairs(tokens: np.ndarray, sizes: np.ndarray, crowded: np.ndarray) -> np.ndarray:
    """``context << 32 | word`` for each token; a crowded context is mixed with the word's
    class. The keys of all classes follow."""
    before = _contexts(tokens, sizes)
    split = np.flatnonzero(np.isin(before, crowded))
    before[split] = _class_context(before[split], tokens[split] % np.uint64(CLASSES))
    words = np.maximum(tokens >> np.uint64(32), np.uint64(1))
    return np.concatenate([before >> np.uint64(32) << np.uint64(32) | words, _class_keys(crowded)])


def _class_context(context: np.ndarray, word_class: np.ndarray) -> np.ndarray:
    return (context ^ (word_class + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)


def _planes(values: np.ndarray) -> bytes:
    """Rows of numbers as bytes, the first byte of all rows first. Sorted and small
    numbers then hold long runs, which Spark's compression takes out of a shuffle."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def _from_planes(parts: list[bytes], kind: str) -> np.ndarray:
    """The numbers of all ``parts`` in a row."""
    width = np.dtype(kind).itemsize
    rows = [np.frombuffer(p, np.uint8).reshape(width, -1).T for p in parts]
    return np.concatenate([np.zeros((0, width), np.uint8), *rows]).view(kind).ravel()


def _shares(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's keys begin and end: a shard owns a range of the top 32 bits."""
    edges = (np.arange(1, shards, dtype=np.uint64) << np.uint64(32)) // np.uint64(shards)
    return np.concatenate([[0], np.searchsorted(keys >> np.uint64(32), edges), [len(keys)]])


def _blocks(docs: DataFrame, id_col: str, text_col: str, held_out) -> DataFrame:
    """Rows of about BLOCK_BYTES of text: ``(block, ids, held_out, texts, bytes)``."""

    def gather(batches):
        number, task = 0, TaskContext.get().partitionId()
        for batch in batches:
            sizes = np.array([len(t or "") for t in batch.column(2).to_pylist()], np.int64)
            part = np.cumsum(sizes) // BLOCK_BYTES
            for _, start, count in zip(*np.unique(part, return_index=True, return_counts=True)):
                piece = batch.slice(start, count)
                row = [task << 32 | number, *(c.to_pylist() for c in piece.columns), int(sizes[start : start + count].sum())]
                kinds = [pa.int64(), *(pa.list_(c.type) for c in piece.columns), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names=["block", "ids", "held_out", "texts", "bytes"])
                number += 1

    rows = docs.select(F.col(id_col).cast("long").alias("id"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    schema = "block long, ids array<long>, held_out array<boolean>, texts array<string>, bytes long"
    return written(rows.mapInArrow(gather, schema), "text-blocks", rows_a_file=2)


def _requests(blocks: DataFrame, shards: int, keys_of) -> DataFrame:
    """Each block's distinct keys with their training counts, one row per shard asked.
    Keys beyond the number of tokens are asked for but not counted."""

    def ask(batches):
        for batch in batches:
            for row in range(batch.num_rows):  # one block in memory at a time
                block, held_out, texts = (column[row].as_py() for column in batch.columns)
                tokens, sizes = _tokens(texts)
                keys, place = np.unique(keys_of(tokens, sizes), return_inverse=True)
                training = np.repeat(~np.array(held_out, bool), sizes)
                counts = np.bincount(place[: len(tokens)][training], minlength=len(keys)).astype("<u4")
                edges = _shares(keys, shards)
                asked = np.flatnonzero(np.diff(edges))
                cut = lambda values: pa.array([_planes(values[edges[s] : edges[s + 1]]) for s in asked], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(asked), block)), pa.array(asked.astype(np.int32)), cut(keys), cut(counts)],
                    names=["block", "shard", "keys", "counts"],
                )

    return blocks.select("block", "held_out", "texts").mapInArrow(ask, "block long, shard int, keys binary, counts binary")


def _merged(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The keys of a shard's requests in the order asked, the distinct trained ones with
    their summed counts, and the requests' sizes."""
    keys = _from_planes(table["keys"].to_pylist(), "<u8")
    counts = _from_planes(table["counts"].to_pylist(), "<u4")
    trained = counts > 0
    distinct, place = np.unique(keys[trained], return_inverse=True)
    summed = np.bincount(place, counts[trained], len(distinct)).astype(np.int64)
    return keys, distinct, summed, [len(k.as_py()) // 8 for k in table["keys"]]


def _answers(table: pa.Table, values: np.ndarray, sizes: list[int], extra: dict) -> pa.Table:
    ends = np.cumsum(sizes)
    cut = [_planes(values[end - size : end]) for end, size in zip(ends, sizes)]
    return pa.table({"block": table["block"], "shard": table["shard"], "answer": pa.array(cut, pa.binary()), **extra})


def score(docs: DataFrame, held_out, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per row.

    The model learns from the rows where the column ``held_out`` is false. Tokens
    are the words between ASCII white space, A-Z lower-cased, then one end; a
    null text has only the end. ``base_score`` is the log10 probability by single
    words with half a count added, ``score`` that by the model. Repeated rows stay.
    """
    blocks = _blocks(docs, id_col, text_col, held_out)
    size = blocks.agg(F.sum("bytes")).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))

    def count_words(table: pa.Table) -> pa.Table:
        keys, words, counts, sizes = _merged(table)
        place = np.minimum(np.searchsorted(words, keys), max(0, len(words) - 1))
        found = np.where(words[place] == keys, counts[place], 0) if len(words) else np.zeros(len(keys), np.int64)
        # Sums of the shard, and its words that could be crowded contexts: few by their size.
        large = np.flatnonzero(counts >= CROWDED)
        first = np.arange(table.num_rows) == 0
        totals = [[int(counts.sum()), len(words)] if f else [] for f in first]
        crowded = [[v for i in large for v in (int(words[i].view(np.int64)), int(counts[i]))] if f else [] for f in first]
        extra = {"totals": pa.array(totals, pa.list_(pa.int64())), "crowded": pa.array(crowded, pa.list_(pa.int64()))}
        return _answers(table, found.astype("<i8"), sizes, extra)

    words = _requests(blocks, shards, lambda tokens, sizes: tokens).groupBy("shard").applyInArrow(
        count_words, "block long, shard int, answer binary, totals array<long>, crowded array<long>"
    )
    words = written(words, "word-counts")
    # One short row per shard; at most a thousand words have a thousandth of all tokens.
    sums = words.filter(F.size("totals") > 0).select(*[F.col("totals")[i] for i in range(2)])
    sums = sums.agg(*[F.sum(c) for c in sums.columns]).first()
    total, distinct = [int(v or 0) for v in sums]
    large = words.filter(F.size("crowded") > 0).select("crowded")
    found = [pair for row in large.toLocalIterator() for pair in zip(row[0][::2], row[0][1::2]) if pair[1] * 1000 >= total]
    crowded = np.array([word for word, _ in found], np.int64).view(np.uint64)
    # Nothing follows an end; there are as many beginnings.
    crowded[crowded == END] = BEGIN
    order = np.argsort(crowded)
    crowded, crowd = crowded[order], np.array([n for _, n in found], np.int64)[order]
    classes = {int(key) >> 32: int(n) for key, n in zip(_class_keys(crowded), np.repeat(crowd, CLASSES))}

    def build_and_ask(table: pa.Table) -> pa.Table:
        keys, pairs, counts, sizes = _merged(table)
        with tempfile.TemporaryDirectory() as folder:
            seen, rest = PairTrie(pairs, counts, classes, folder).ask(keys)
        return _answers(table, np.stack([seen, rest], 1), sizes, {})

    pairs = _requests(blocks, shards, lambda tokens, sizes: _pairs(tokens, sizes, crowded)).groupBy("shard").applyInArrow(
        build_and_ask, "block long, shard int, answer binary"
    )
    answers = words.select("block", F.lit(0).alias("kind"), "shard", "answer").union(
        pairs.select("block", F.lit(1).alias("kind"), "shard", "answer")
    )

    def finish(block: pa.Table, answers: pa.Table) -> pa.Table:
        ids, held, texts = (block[c][0].as_py() for c in ("ids", "held_out", "texts"))
        answers = answers.sort_by([("kind", "ascending"), ("shard", "ascending")])
        kinds, data = answers["kind"].to_numpy(), answers["answer"].to_pylist()
        joined = lambda kind, width: _from_planes([d for k, d in zip(kinds, data) if k == kind], width)
        tokens, sizes = _tokens(texts)
        first = np.cumsum(sizes) - sizes
        counts = joined(0, "<i8")[np.unique(tokens, return_inverse=True)[1]]
        single = (counts + 0.5) / (total + 0.5 * (distinct + 1))
        place = np.unique(_pairs(tokens, sizes, crowded), return_inverse=True)[1]
        answered = joined(1, "<u4").view("<u2").reshape(-1, 2)[place]
        seen, rest = (_restored(values) for values in answered[: len(tokens)].T)
        if len(crowded):
            low, high = answered[len(tokens) :].astype(np.int64).T
            kinds = (low + (high << 16)).reshape(-1, CLASSES).sum(1)
            before = _contexts(tokens, sizes)
            split = np.flatnonzero(np.isin(before, crowded))
            which = np.searchsorted(crowded, before[split])
            seen[split] *= (crowd / (crowd + kinds))[which]
            rest[split] = (kinds / (crowd + kinds))[which]
        model = np.minimum(seen + rest * single, 1.0)
        add = lambda values: np.add.reduceat(values, first)
        return pa.table({
            id_col: pa.array(ids, pa.int64()), "held_out": pa.array(held), "n_tokens": sizes,
            "n_known": add((counts > 0).astype(np.int64)), "train_tokens": np.full(len(ids), total),
            "base_score": add(np.log10(single)), "score": add(np.log10(model)),
        })

    schema = f"`{id_col}` long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    texts = blocks.select("block", "ids", "held_out", "texts")
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(finish, schema)
