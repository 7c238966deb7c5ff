"""The documents of a corpus as a sparse document-term matrix.

A shard holds a run of documents in compressed rows: for each document the
columns of its distinct words and how often each occurs. A column is the number
of a word in one vocabulary shared by all shards. Words are first numbered within
a shard, so the vocabulary is matched once per shard and word, not once per
occurrence, and a very frequent word costs one row per shard.

Words are runs of characters other than the ASCII white space ``\\x20\\x09-\\x0D``;
case counts.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropstream.llm.common import written

#: Bytes of text in one shard; a longer document has a shard of its own.
SHARD_BYTES = 16 << 20
#: Bytes of text cut into words at once.
PIECE_BYTES = 4 << 20
#: Words are numbered within so many parts of the vocabulary side by side.
VOCABULARY_PARTS = 1024

_ONE_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")


def _runs(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Neighbouring documents of about ``most`` bytes together."""
    runs = np.cumsum(sizes, dtype=np.int64) // most
    for _, run in itertools.groupby(range(len(sizes)), runs.__getitem__):
        run = list(run)
        yield run[0], run[-1] + 1


def _spaced(data: memoryview, edges: np.ndarray) -> pa.Array:
    """The texts between ``edges``, white space turned into spaces."""
    offsets = (edges - edges[0]).astype(np.int32).tobytes()
    spaced = bytes(data[edges[0] : edges[-1]]).translate(_ONE_SPACE)
    return pa.StringArray.from_buffers(len(edges) - 1, pa.py_buffer(offsets), pa.py_buffer(spaced))


def _pieces(texts: pa.Array) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """``(rows, texts)`` of at most about PIECE_BYTES. A longer text comes in several
    pieces, cut at white space; a word longer than a piece stays whole."""
    edges = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = memoryview(texts.buffers()[2] or b"").cast("B")
    for first, last in _runs(np.diff(edges), PIECE_BYTES):
        if edges[last] - edges[first] <= 2 * PIECE_BYTES:
            yield np.arange(first, last), _spaced(data, edges[first : last + 1])
            continue
        for row in range(first, last):
            begin, end = edges[row], edges[row + 1]
            while begin < end:
                cut = min(begin + PIECE_BYTES, end)
                while cut < end and data[cut] not in b" \t\n\x0b\x0c\r":
                    cut += 1
                yield np.array([row]), _spaced(data, np.array([begin, cut]))
                begin = cut


def compressed_rows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """``(words, ends, columns, counts)``: the distinct words of ``texts``, and per text,
    up to its end, the places of its words in ``words`` and their counts."""
    found, words, known = [], [], 0
    for rows, piece in _pieces(texts):
        split = pc.split_pattern(piece, " ")
        coded = split.flatten().dictionary_encode()
        width = len(coded.dictionary)
        cells = np.repeat(np.arange(len(rows)) * width, np.diff(split.offsets.to_numpy()))
        cells += coded.indices.to_numpy()
        cells, counts = np.unique(cells, return_counts=True)
        row, code = np.divmod(cells, max(width, 1))
        held = code != coded.dictionary.index("").as_py()
        found.append([x[held].astype(np.int32) for x in (rows[row], known + code, counts)])
        words.append(coded.dictionary)
        known += width
    shared = pa.chunked_array(words, pa.string()).combine_chunks().dictionary_encode()
    in_pieces = any(len(a[0]) and len(b[0]) and a[0][-1] == b[0][0] for a, b in itertools.pairwise(found))
    rows, codes, counts = (np.concatenate([np.zeros(0, np.int32), *(f.pop(0) for f in found)]) for _ in range(3))
    columns = shared.indices.to_numpy()[codes]
    if in_pieces:  # a text in several pieces meets its words again
        cells = rows * np.int64(len(shared.dictionary)) + columns
        order = np.argsort(cells)
        firsts = np.flatnonzero(np.diff(cells[order], prepend=-1))
        rows, columns, counts = rows[order][firsts], columns[order][firsts], np.add.reduceat(counts[order], firsts)
    return shared.dictionary, np.searchsorted(rows, np.arange(len(texts)), "right"), columns, counts


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, kind: str, size: int) -> np.ndarray:
    """The ``size`` numbers in a packed column of a shard; its last end is their count."""
    return np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind)


def _shards(docs: DataFrame, text_col: str, describe: Callable | None, described: str) -> DataFrame:
    """Shards whose columns are places in the shard's own ``words``."""
    kept = [c for c in docs.columns if c != text_col]

    def run(batches):
        number = (TaskContext.get().partitionId() << 32) - 1
        for batch in batches:
            texts = pc.fill_null(batch.column(batch.schema.get_field_index(text_col)), "")
            others = [batch.column(batch.schema.get_field_index(c)) for c in kept]
            for begin, end in _runs(pc.binary_length(texts).to_numpy(zero_copy_only=False), SHARD_BYTES):
                number += 1
                some = texts.slice(begin, end - begin)
                more = describe(some) if describe else {}
                documents = pa.StructArray.from_arrays([*(c.slice(begin, end - begin) for c in others), *more.values()], [*kept, *more])
                words, ends, columns, counts = compressed_rows(some)
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
                flat = [pa.array([x], pa.binary()) for x in (ends.astype("<u4").tobytes(), _packed(columns.astype("<u4")), _packed(counts.astype("<u4")))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), whole(documents), whole(words), *flat],
                    names=["shard", "documents", "words", "ends", "columns", "counts"],
                )

    fields = ", ".join([*(f"`{f.name}`: {f.dataType.simpleString()}" for f in docs.schema if f.name != text_col), *filter(None, [described])])
    schema = f"shard long, documents array<struct<{fields}>>, words array<string>, ends binary, columns binary, counts binary"
    return docs.mapInArrow(run, schema)


def document_term_matrix(docs: DataFrame, text_col: str = "text", describe: Callable | None = None, described: str = "") -> DataFrame:
    """The matrix of all rows of ``docs``, one row per shard.

    ``documents`` has the columns of ``docs`` but the text, in order. ``ends`` (32-bit),
    ``columns`` (64-bit word numbers) and ``counts`` (32-bit) are little-endian; the
    latter two are packed (see :func:`unpacked`).
    ``n_words`` and ``n_distinct`` are the sum and the number of the nonzero counts of
    each document. A null text or one without words has an empty row; repeated
    documents stay repeated; an empty table has no shards.

    ``describe`` may add columns to ``documents``, of the type ``described``: it gets an
    Arrow array of texts and returns arrays by name.
    """
    shards = written(_shards(docs, text_col, describe, described), "term-shards")
    # Both lists take the words in the same order.
    numbers = numbered_words(shards).groupBy("shard").agg(F.collect_list("place").alias("places"), F.collect_list("column").alias("numbers"))
    numbered = shards.drop("words").join(numbers, "shard", "left")

    def renumber(batches):
        for shard in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            get = lambda name: shard.column(shard.schema.get_field_index(name))
            ends = np.frombuffer(get("ends")[0].as_buffer(), "<u4").astype(np.int64)
            read = lambda name: unpacked(get(name)[0].as_buffer(), "<u4", int(ends[-1]))
            table = np.zeros(len(get("numbers").flatten()), np.int64)
            table[get("places").flatten().to_numpy()] = get("numbers").flatten().to_numpy()
            total = np.concatenate([[0], np.cumsum(read("counts"), dtype=np.int64)])
            made = {"columns": pa.array([_packed(table[read("columns")])], pa.binary())}
            made |= {n: pa.array([np.diff(x, prepend=0)], pa.list_(pa.int64())) for n, x in (("n_words", total[ends]), ("n_distinct", ends))}
            yield pa.RecordBatch.from_arrays([made[n] if n in made else get(n) for n in schema.names], names=schema.names)

    counted = T.ArrayType(T.LongType())
    schema = T.StructType(shards.drop("words").schema.fields).add("n_words", counted).add("n_distinct", counted)
    return numbered.mapInArrow(renumber, schema)


def numbered_words(shards: DataFrame) -> DataFrame:
    """``(shard, place, word, column)``: the number of each word in the vocabulary of all
    shards. A shard's words are bounded by its text, and a word has a row per shard at most."""
    met = shards.select("shard", F.posexplode("words").alias("place", "word"))
    met = met.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(VOCABULARY_PARTS)))
    rank = F.dense_rank().over(Window.partitionBy("part").orderBy("word")).cast("long")
    return met.select("shard", "place", "word", ((rank - 1) * VOCABULARY_PARTS + F.col("part")).alias("column"))


def row_sums(matrix: DataFrame) -> DataFrame:
    """The documents of a matrix with their ``n_words`` and ``n_distinct``."""
    rows = matrix.select(F.explode(F.arrays_zip("documents", "n_words", "n_distinct")).alias("row"))
    return rows.select("row.documents.*", "row.n_words", "row.n_distinct")
