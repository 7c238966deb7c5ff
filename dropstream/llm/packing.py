"""Packing documents into training sequences by cutting-stock column generation.

Each document's ids are cut at multiples of the sequence length. What is left
over, one piece shorter than a sequence per document, is packed: a linear
program over the histogram of lengths chooses how often each pattern of lengths
is used, and a knapsack dynamic program finds the patterns worth adding. The
program sees only counts per length, so its size is fixed whatever the corpus
holds. The rounded patterns are then dealt to documents by their rank among
pieces of the same length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropstream.llm.common import written
from dropstream.llm.cutting_stock import plan
from dropstream.llm.tokenize import library_encoder

SEQUENCE = 1024


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, room: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's pieces, numbered among those of equal length in the same task."""

    def cut(batches):
        encoder = library_encoder(tokenizer, keeps_spaces=True)
        end = np.array([end_id], "<u4")
        task, met = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows, at, out = [], [], []
            for i, ids in enumerate(encoder.encode(batch.column(1))):
                ids = np.concatenate([ids, end])
                for start in range(0, len(ids), room):
                    piece = ids[start : start + room]
                    rows.append(i)
                    out.append((start, len(piece), zlib.crc32(piece.tobytes()), len(ids), met[len(piece)]))
                    met[len(piece)] += 1
            columns = np.array(out, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns), pa.array(np.full(len(rows), task))],
                names=[id_col, "start", "length", "ids_crc32", "doc_tokens", "_place", "_task"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, start long, length long, ids_crc32 long, doc_tokens long, _place long, _task long"
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def pack(
    docs: DataFrame, tokenizer: str, end_id: int = 0, room: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: ``(id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset)``.

    A document is its ids under the byte-level ``tokenizer`` file, then ``end_id``;
    a null or empty text has only ``end_id``. ``start`` counts the document's ids before the piece, ``offset``
    the ids before it in its sequence of at most ``room``. Repeated rows are
    packed as often as they occur.
    """
    spark = docs.sparkSession
    pieces = written(_pieces(docs, tokenizer, end_id, room, id_col, text_col), "pieces")
    counts = pieces.groupBy("length", "_task").agg(F.count("*").alias("n"))
    by_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    whole = by_length.pop(room, 0)

    slots, ranks, sequence = [], Counter(), 0
    for pattern, times in [(Counter({room: 1}), whole), *plan(by_length, room)]:
        offset = 0
        for length, copies in sorted(pattern.items(), reverse=True):
            for _ in range(copies):
                slots.append((length, ranks[length], ranks[length] + times, sequence, offset))
                ranks[length] += times
                offset += length
        sequence += times
    # As many as the program has patterns: some ten thousand at most, whatever the corpus holds.
    slots = spark.createDataFrame(slots, "length long, first long, past long, sequence long, offset long")

    earlier = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    ranked = pieces.join(before, ["length", "_task"]).withColumn("_rank", F.col("_before") + F.col("_place"))
    mine = (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("past"))
    return (
        ranked.alias("p")
        .join(F.broadcast(slots).alias("s"), (F.col("p.length") == F.col("s.length")) & mine)
        .select(
            F.col(f"p.`{id_col}`"), "start", "p.length", "ids_crc32", "doc_tokens",
            (F.col("sequence") + F.col("_rank") - F.col("first")).alias("sequence_id"), "offset",
        )
    )
