"""How five corpus filters overlap, and what each removes in every order.

======  =======================================================
filter  a document fails if
======  =======================================================
A       it has under 200 words
B       under half of its words are distinct
C       over 2 % of its characters are capitals A-Z
D       it holds any of ``#$%&*|``
E       its text equals that of a document with a smaller id
======  =======================================================

Words and distinct words come from the sparse document-term matrix; the other
flags are attached to its rows. Documents are then counted by the set of filters
they fail, at most 32 sets per part, and every order follows from these counts.
"""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropstream.llm.term_matrix import document_term_matrix, row_sums

FILTERS = "ABCDE"
BIT = {letter: 1 << i for i, letter in enumerate(FILTERS)}
ORDERS = ["".join(order) for order in itertools.permutations(FILTERS)]


CAPITALS, MARKS = bytes(range(ord("A"), ord("Z") + 1)), b"#$%&*|"


def surface(texts: pa.Array) -> dict[str, pa.Array]:
    """Per text its digest, whether it has too many capitals, and whether it holds a mark."""
    found = []
    for text in texts:
        data = text.as_buffer().to_pybytes()
        capitals, marks = (len(data) - len(data.translate(None, some)) for some in (CAPITALS, MARKS))
        found.append((hashlib.sha256(data).digest(), capitals, marks > 0))
    digests, capitals, marks = zip(*found) if found else ((), (), ())
    return {
        "digest": pa.array(digests, pa.binary()),
        "capitals": pa.array(100 * np.array(capitals, np.int64) > 2 * pc.utf8_length(texts).to_numpy().astype(np.int64)),
        "marks": pa.array(marks, pa.bool_()),
    }


def document_flags(docs: DataFrame, part_col: str) -> DataFrame:
    """``doc_id, part, digest, fails`` per document; ``fails`` has the bits of A to D."""
    part = F.coalesce(F.col(part_col).cast("string"), F.lit(""))
    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"), part.alias("part"), "text")
    matrix = document_term_matrix(chosen, describe=surface, described="digest: binary, capitals: boolean, marks: boolean")
    fails = (
        F.when(F.col("n_words") < 200, BIT["A"]).otherwise(0)
        + F.when(F.lit(100) * F.col("n_distinct") < F.lit(50) * F.col("n_words"), BIT["B"]).otherwise(0)
        + F.when(F.col("capitals"), BIT["C"]).otherwise(0)
        + F.when(F.col("marks"), BIT["D"]).otherwise(0)
    )
    return row_sums(matrix).select("doc_id", "part", "digest", fails.alias("fails"))


def _with_copies(flags: DataFrame) -> DataFrame:
    """Counts by ``part, fails, good, toxic`` with the bit of E added.

    Equal texts are counted before they meet, so a text that fills a third of the
    corpus costs a row per part and task. A row without id is neither copy nor original.
    """
    kind = ["digest", "part", "fails", "good", "toxic"]
    by_id = flags.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    named = F.col("doc_id").isNotNull()
    by_text = by_id.groupBy(*kind, named.alias("named")).agg(
        F.sum("n").alias("n"), F.min(F.when(named, F.struct("doc_id", "n"))).alias("first")
    )
    least = F.min("first.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(~F.col("named"), F.col("n")).when(F.col("first.doc_id") == least, F.col("first.n")).otherwise(0)
    split = by_text.withColumn("originals", originals).select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("fails"), F.col("originals").alias("n")),
            F.struct(F.col("fails").bitwiseOR(BIT["E"]).alias("fails"), (F.col("n") - F.col("originals")).alias("n")),
        )),
    )
    return split.groupBy("part", "fails").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("n") * F.col("good")).alias("good"),
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"),
    )


def _set_of(letters: Column) -> Column:
    """The bits of the filters named in ``letters``."""
    return sum((F.when(letters.contains(x), bit).otherwise(0) for x, bit in BIT.items()), F.lit(0))


def audit(docs: DataFrame, labels: DataFrame, part_col: str = "source") -> DataFrame:
    """One row per part, order of the filters and step: ``part, filter_order, step,
    kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley``.

    ``labels`` has ``doc_id, quality, toxic``; a document without label is neither
    good nor toxic, and of several labels of one document any 1 counts. A null text
    counts as empty and a null part as the part named by the empty string. An
    empty table has no parts. ``shapley`` is what the filter removes, summed over all orders.
    """
    one = lambda column: F.max(F.when(F.col(column) == 1, 1).otherwise(0))
    marked = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(one("quality").alias("good"), one("toxic").alias("toxic"))
    flags = document_flags(docs, part_col).join(marked, "doc_id", "left").fillna(0, ["good", "toxic"])
    counts = _with_copies(flags)

    # Per part and set of filters: the documents that pass all of them.
    passing = F.filter(F.sequence(F.lit(0), F.lit(31)), lambda chosen: chosen.bitwiseAND(F.col("fails")) == 0)
    values = F.struct(*(F.sum(c).alias(c) for c in ("n", "good", "toxic")))
    passed = counts.select("part", F.explode(passing).alias("chosen"), "n", "good", "toxic").groupBy("part", "chosen").agg(values.alias("v"))
    passed = passed.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("chosen", "v"))).alias("passed"))
    sets = counts.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("fails", "n"))).alias("sets"))

    steps = (
        passed.join(sets, "part")
        .select("*", F.explode(F.array(*map(F.lit, ORDERS))).alias("filter_order"))
        .select("*", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("step"))
        .withColumn("letter", F.substring("filter_order", F.col("step"), F.lit(1)))
        .withColumn("bit", _set_of(F.col("letter")))
        .withColumn("before", _set_of(F.substring("filter_order", F.lit(1), F.col("step") - 1)))
    )
    left = lambda chosen, what="n": F.coalesce(F.try_element_at("passed", chosen)[what], F.lit(0))
    after = F.col("before").bitwiseOR(F.col("bit"))
    lost = lambda what="n": left(F.col("before"), what) - left(after, what)
    # A document that fails k filters is removed by each of them in 120 / k orders.
    share = F.aggregate(
        F.map_entries("sets"), F.lit(0).cast("long"),
        lambda total, s: total + F.when(
            s["key"].bitwiseAND(F.col("bit")) > 0, s["value"] * (F.lit(len(ORDERS)) / F.bit_count(s["key"])).cast("long")
        ).otherwise(0),
    )
    return steps.select(
        "part", "filter_order", "step",
        left(after).alias("kept"),
        lost().alias("removed"),
        (left(F.lit(0)) - left(F.col("bit")) - lost()).alias("redundant"),
        F.coalesce(F.try_element_at("sets", F.col("bit")), F.lit(0)).cast("long").alias("unique_fails"),
        lost("good").alias("good_lost"),
        lost("toxic").alias("toxic_lost"),
        share.alias("shapley"),
    )
