"""Token ids in compact files, by canonical length-limited Huffman coding.

One code serves the whole corpus: ids are counted in all documents, the
package-merge method gives each id a code of at most ``LONGEST`` bits, and codes
are numbered canonically, so a file needs only the code lengths. A block holds
the bits of a run of documents and a checkpoint, the bit offset of every
``STRIDE``-th id. Blocks decode without each other, and within a block all
checkpoints are decoded side by side with one look-up table.

Layout of a written folder, both parts Parquet: ``code`` has one row of
``(id, bits)`` per id; ``blocks`` has the documents in ascending order of id,
many to a row.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropstream.llm.common import written
from dropstream.llm.tokenize import library_encoder

LONGEST = 20
STRIDE = 64
#: Encoded bytes of a block; a longer document has a block of its own.
BLOCK_BYTES = 1 << 20
#: Bytes of ids coded at once, few enough to stay in a processor's cache.
BYTES_AT_ONCE = 1 << 17


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits per symbol of the best prefix code of at most ``longest`` bits, 0 for a
    symbol with count 0. Package-merge: pairs of the lightest packages are carried
    from each bit level to the next, and a symbol's length is how many of the
    chosen packages hold it."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols need codes of more than {longest} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights, levels, packages = counts[order].astype(np.int64), [], np.zeros(0, np.int64)
    for _ in range(longest):
        merged = np.concatenate([weights, packages])
        place = np.argsort(merged, kind="stable")
        merged, is_symbol = merged[place], place < len(weights)
        levels.append(is_symbol)
        even = len(merged) // 2 * 2
        packages = merged[0:even:2] + merged[1:even:2]
    # From the last level back: of the first ``taken`` entries, the symbols are the
    # lightest ones, and each package stands for two entries of the level before.
    taken, per_symbol = 2 * len(used) - 2, np.zeros(len(used), np.int64)
    for is_symbol in reversed(levels):
        symbols = int(is_symbol[:taken].sum())
        per_symbol[:symbols] += 1
        taken = 2 * (taken - symbols)
    lengths[order] = per_symbol
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes, code = np.zeros(len(lengths), np.uint64), 0
    for bits in range(1, int(lengths.max(initial=0)) + 1):
        code <<= 1
        members = np.flatnonzero(lengths == bits)
        codes[members] = code + np.arange(len(members))
        code += len(members)
    return codes


def pack_bits(ids: np.ndarray, tokens: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The codes of documents in a row: their bits, the bytes of each document, and all checkpoints.

    ``tokens`` has the number of ids of each document, at least one. Each document begins at a whole byte.
    """
    sizes = lengths[ids].astype(np.int64)
    ends, last = np.cumsum(sizes), np.cumsum(tokens)
    doc_bits = np.diff(ends[last - 1], prepend=0)
    doc_bytes = (doc_bits + 7) >> 3
    padded = 8 * doc_bytes - doc_bits
    begins = ends - sizes + np.repeat(np.cumsum(padded) - padded, tokens)
    word = begins >> 5
    shifted = codes[ids] << (64 - (begins & 31) - sizes).astype(np.uint64)
    firsts = np.flatnonzero(np.diff(word, prepend=-1))
    sums = np.add.reduceat(shifted, firsts)
    words = np.zeros(int(word[-1]) + 2, np.uint64)
    words[word[firsts]] = sums >> np.uint64(32)
    words[word[firsts] + 1] += sums & np.uint64(0xFFFFFFFF)
    lanes = -(-tokens // STRIDE)
    inside = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
    return words.astype(">u4").tobytes()[: int(doc_bytes.sum())], doc_bytes, begins[np.repeat(last - tokens, lanes) + STRIDE * inside]


class Decoder:
    """Decodes with one table: the next ``longest`` bits give the id and its length."""

    def __init__(self, lengths: np.ndarray):
        self.longest = int(max(lengths.max(initial=0), 1))
        codes = canonical_codes(lengths)
        self.symbol = np.zeros(1 << self.longest, np.uint32)
        self.bits = np.zeros(1 << self.longest, np.uint8)
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        spans = np.int64(1) << (self.longest - lengths[order].astype(np.int64))
        self.symbol[: spans.sum()] = np.repeat(order, spans)
        self.bits[: spans.sum()] = np.repeat(lengths[order], spans)
        assert not len(order) or codes[order[0]] == 0

    def decode(self, data: bytes, checkpoints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """``sizes`` ids from each bit offset in ``checkpoints``, one after another."""
        raw = np.frombuffer(data + b"\0" * 4, np.uint8)
        windows = np.zeros(len(raw) - 3, np.uint32)  # the 32 bits from each byte on
        for k in range(4):
            windows <<= np.uint32(8)
            windows |= raw[k : len(windows) + k]
        # Longest runs first, so that those still going on are always the first ones.
        order = np.argsort(-sizes, kind="stable")
        at, going = checkpoints[order].astype(np.int64), np.cumsum(np.bincount(sizes, minlength=STRIDE + 1)[::-1])[::-1]
        out, mask = np.zeros((STRIDE, len(order)), np.uint32), np.uint32((1 << self.longest) - 1)
        for step in range(int(sizes.max(initial=0))):
            spot = at[: going[step + 1]]
            key = (windows[spot >> 3] >> (32 - self.longest - (spot & 7)).astype(np.uint32)) & mask
            out[step, : len(spot)] = self.symbol[key]
            spot += self.bits[key]
        return out.T[np.argsort(order)][np.arange(STRIDE) < sizes[:, None]]


def token_ids(docs: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, ids)``: each text's ids, then ``end_id``, as little-endian integers of
    16 bits if the vocabulary fits into them, else 32. Null texts count as empty."""

    def run(batches):
        encoder, end = library_encoder(tokenizer, keeps_spaces=False), np.array([end_id], "<u4")
        for batch in batches:
            ids = [np.concatenate([x, end]) for x in encoder.encode(batch.column(1))]
            ids = pa.array([b"\2" + x.astype("<u2").tobytes() if x.max() < 65536 else b"\4" + x.tobytes() for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), text_col).mapInArrow(run, "doc_id long, ids binary")


def _unpack(value: bytes) -> np.ndarray:
    return np.frombuffer(value, "<u2" if value[0] == 2 else "<u4", offset=1)


def write(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Writes the ids of ``docs`` to the new folder ``path``, in ascending order of id.

    Every row is written; rows with equal ids lie next to each other, and null ids
    come first. An empty table gives files without rows.
    """
    spark = docs.sparkSession
    ids = written(token_ids(docs, tokenizer, end_id, id_col, text_col), "token-ids")

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.concatenate([np.zeros(0, np.int64), *map(_unpack, batch.column(0).to_pylist())]).astype(np.int64))
            if len(found) > len(total):
                total = np.pad(total, (0, len(found) - len(total)))
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["id", "n"])

    counts = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    rows = counts.collect()  # one row per id of the vocabulary at most
    table = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    table[[r["id"] for r in rows]] = [r["n"] for r in rows]
    lengths = code_lengths(table)
    code = [(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)]
    spark.createDataFrame(code, "id long, bits int").coalesce(1).write.parquet(f"{path}/code")
    shared = spark.sparkContext.broadcast((canonical_codes(lengths), lengths))

    def encode(batches):
        codes, lengths = shared.value
        for batch in batches:
            docs, values, ranges = (batch.column(i).to_pylist() for i in range(3))
            part = np.cumsum([len(v) for v in values]) // BYTES_AT_ONCE
            for _, run in itertools.groupby(range(len(values)), part.__getitem__):
                run = list(run)
                ids = [_unpack(values[i]) for i in run]
                tokens = np.array([len(x) for x in ids])
                data, sizes, checkpoints = pack_bits(np.concatenate(ids), tokens, codes, lengths)
                ends, marks = np.cumsum(sizes).tolist(), np.cumsum(-(-tokens // STRIDE)).tolist()
                byte = mark = 0
                for i, n, end, last in zip(run, tokens.tolist(), ends, marks):
                    yield docs[i], n, data[byte:end], checkpoints[mark:last] - 8 * byte, ranges[i]
                    byte, mark = end, last

    # Dealing rows out by range reads them twice, so they are coded afterwards.
    order = F.col("doc_id").asc_nulls_first(), F.xxhash64("ids")
    ordered = ids.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids", F.spark_partition_id().alias("range_no"))
    ordered.mapInArrow(lambda batches: _blocks(encode(batches)), BLOCK_SCHEMA).write.parquet(f"{path}/blocks")


BLOCK_SCHEMA = (
    "range_no int, block_no int, ids long, doc_ids array<long>, doc_tokens array<long>, doc_bytes array<long>, "
    "data binary, checkpoints binary"
)


def _blocks(rows):
    """Runs of coded documents joined into rows of about BLOCK_BYTES."""
    held, size, number = [], 0, 0

    def block():
        docs, tokens, data, marks, ranges = zip(*held)
        sizes = list(map(len, data))
        base = np.cumsum([0, *sizes[:-1]])
        marks = np.concatenate(marks) + np.repeat(8 * base, list(map(len, marks)))
        row = [ranges[0], number, sum(tokens), list(docs), list(tokens), sizes, b"".join(data)]
        kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary(), pa.binary()]
        # Differences of checkpoints are small and repeat, so Parquet packs them well.
        row.append(np.diff(marks, prepend=0).astype("<u4").tobytes())
        names = ["range_no", "block_no", "ids", "doc_ids", "doc_tokens", "doc_bytes", "data", "checkpoints"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, kinds)], names=names)

    for row in rows:
        held.append(row)
        size += len(row[2])
        if size >= BLOCK_BYTES:
            yield block()
            held, size, number = [], 0, number + 1
    if held:
        yield block()


def read(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a written folder: ``(doc_id, start, n_tokens, ids)``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    32-bit integers, the end id included.
    """
    code = spark.read.parquet(f"{path}/code").collect()  # one row per id of the vocabulary
    lengths = np.zeros(max((r["id"] for r in code), default=0) + 1, np.uint8)
    lengths[[r["id"] for r in code]] = [r["bits"] for r in code]
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")

    before = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = blocks.groupBy("range_no").agg(F.sum("ids").alias("ids"))
    ranges = ranges.select("range_no", F.coalesce(F.sum("ids").over(before("range_no")), F.lit(0)).alias("_range"))
    inside = Window.partitionBy("range_no").orderBy("block_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("range_no", "block_no", F.coalesce(F.sum("ids").over(inside), F.lit(0)).alias("_block"))
    starts = starts.join(ranges, "range_no").select("range_no", "block_no", (F.col("_range") + F.col("_block")).alias("start"))

    def decode(batches):
        decoder = Decoder(shared.value)
        for batch in batches:
            get = lambda c: batch.column(batch.schema.get_field_index(c))
            for i in range(batch.num_rows):
                docs, tokens = get("doc_ids")[i].as_py(), np.array(get("doc_tokens")[i].as_py(), np.int64)
                lanes = -(-tokens // STRIDE)
                sizes = np.full(lanes.sum(), STRIDE)
                sizes[np.cumsum(lanes) - 1] = tokens - (lanes - 1) * STRIDE
                marks = np.cumsum(np.frombuffer(get("checkpoints")[i].as_py(), "<u4").astype(np.int64))
                ids = decoder.decode(get("data")[i].as_py(), marks, sizes)
                ends = np.cumsum(tokens)
                values = [ids[b - n : b].astype("<u4").tobytes() for b, n in zip(ends, tokens)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs, pa.int64()), pa.array(get("start")[i].as_py() + ends - tokens), pa.array(tokens), pa.array(values, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    needed = blocks.join(starts, ["range_no", "block_no"]).select("doc_ids", "doc_tokens", "data", "checkpoints", "start")
    return needed.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
