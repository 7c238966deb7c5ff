"""Document fingerprints from closed syncmers, in Spark column functions alone.

Characters are hashed, and a run of ``WINDOW`` characters is an anchor when the
smallest of its hashes stands first or last in the run. Whether a run is an anchor
depends on nothing outside it, so a passage keeps its anchors wherever it is
moved and an edit changes only the anchors it touches. Any ``WINDOW - 1`` runs in
a row hold an anchor, with or without spaces in the text.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 12


def plain(text: Column) -> Column:
    """``text`` with white space in a row as one space; a null text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def placed_anchors(text: Column, window: int = WINDOW, whole: Column | None = None) -> Column:
    """The anchors of a plain text, in order, each with its place in the bits from 32 on.

    In a text of up to four times ``window`` characters every run is an anchor, also
    those that begin before the text, so that an edit leaves some even in a few words.
    ``whole`` is false where ``text`` is the rest of a longer one, which has no such runs.
    """
    hashes = F.transform(F.split(F.concat(F.lit(" " * (window - 1)), text), ""), lambda c: F.xxhash64(c))
    whole = F.lit(True) if whole is None else whole

    def choose(h: Column) -> Column:
        last = F.size(h) - (window - 1)
        # The lesser of each hash and the one so many places on.
        lesser = lambda apart: F.transform(h, lambda x, i: F.least(x, F.get(h, i + apart)))

        def closed(pairs: Column) -> Column:
            # The smallest stands first or last. Hashes between the ends are compared two at a time;
            # most runs fail one of the first comparisons, and the rest are skipped.
            between = [*range(1, window - 3, 2), window - 3]
            inside = lambda i: (i >= window - 1) & (i < last)
            below = lambda end, i: reduce(lambda others, j: (end <= F.get(pairs, i + j)) & others, reversed(between), inside(i))
            return F.array_compact(F.transform(lesser(window - 1), lambda end, i: F.when(below(end, i), i + 1)))

        found = F.when(whole & (last <= 4 * window), F.sequence(F.lit(1), F.greatest(last, F.lit(1)))).when(
            last >= window, F.transform(F.array(lesser(1)), closed)[0]
        ).otherwise(F.array().cast("array<int>"))
        # Runs that begin before the text count as placed at its beginning.
        place = lambda i: F.shiftleft(F.greatest(i - window, F.lit(0)).cast("long"), 32)
        # Places past the end of a short text are null, which adds nothing to the hash.
        run = lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(-1, window - 1)))
        return F.transform(found, lambda i: run(i).bitwiseAND(0xFFFFFFFF).bitwiseOR(place(i)))

    # As the one element of an array, the hashes are computed once for all steps.
    return F.transform(F.array(hashes), choose)[0]


def unplaced(found: Column) -> Column:
    """Anchors without their places, as numbers below 2**32."""
    return F.transform(found, lambda a: a.bitwiseAND(0xFFFFFFFF))


def anchors(text: Column, window: int = WINDOW) -> Column:
    """The anchors of ``text`` in the order of their places, as an array of numbers below 2**32."""
    return unplaced(placed_anchors(plain(text), window))


def edited_anchors(own: Column, kept: Column, new: Column, window: int = WINDOW) -> Column:
    """The anchors of ``kept`` followed by ``new``, where ``own`` are those of a text that
    begins with ``kept``. Only runs that reach into ``new`` are looked at, unless ``kept`` is short."""

    def follow(start: Column) -> Column:
        redo = F.char_length(start) <= 4 * window
        rest = F.concat(F.when(redo, start).otherwise(F.right(start, F.lit(window - 1))), new)
        # As the one element of an array, the last place is found once and not for every anchor.
        last = F.when(redo, F.lit(-1)).otherwise(F.char_length(start) - window)
        held = F.transform(F.array(last), lambda most: F.filter(own, lambda a: F.shiftright(a, 32) <= most))[0]
        return unplaced(F.concat(held, placed_anchors(plain(rest), window, redo)))

    # The same holds for the kept text, which is long and used in several places.
    return F.transform(F.array(plain(kept)), follow)[0]


def spelled(found: Column) -> Column:
    """Anchors as text: hex numbers in order, joined by dots."""
    return F.array_join(F.transform(found, lambda a: F.hex(a)), ".")


def likeness(a: Column, b: Column) -> Column:
    """From 0 to 1, the share of distinct anchors that two documents have in common;
    1 for equal texts."""
    return 1.0 * F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def beside_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text, range, guest)``: documents dealt out so that each finds the next one
    by ascending id in its own range, in the order of :func:`in_order`. The first
    document follows the last. Null ids come first, equal ids in order of text hash.

    Documents are dealt into ranges of ids and every range is ordered by its own
    task. The first document of a range is also sent to the range before, so a
    single shuffle of the texts is enough.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))  # so that tasks get about as many each
    shares = [i / ranges for i in range(ranges)]
    seen = rows.agg(F.percentile_approx("id", shares, 100 * ranges).alias("starts"), F.max(F.col("id").isNull()).alias("nulls")).first()
    starts = sorted(set(seen["starts"] or []))
    if not starts:
        starts = [0]
    # Two short searches find the range: first a group of starts, then one in the group.
    width = math.isqrt(len(starts)) + 1
    groups = [starts[i : i + width] for i in range(0, len(starts), width)]
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    upto = lambda values: F.size(F.filter(values, lambda start: start <= F.col("id")))
    group = F.greatest(upto(longs([g[0] for g in groups])), F.lit(1))
    inside = F.element_at(F.array(*[longs(g) for g in groups]), group)
    number = F.when(F.col("id").isNull(), 0).otherwise((group - 1) * width + F.greatest(upto(inside), F.lit(1)) - 1)
    first = F.col("id").isNull() if seen["nulls"] else F.col("id") == starts[0]
    opens = F.element_at(inside, F.greatest(upto(inside), F.lit(1))) == F.col("id")
    before = F.when(first, len(starts) - 1).when(F.col("number") > 0, F.when(F.col("opens"), F.col("number") - 1))
    dealt = rows.withColumn("number", number).withColumn("opens", F.coalesce(opens, F.lit(False)))
    copies = F.array_compact(F.array(
        F.struct(F.col("number").alias("range"), F.lit(0).alias("guest")),
        F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(1).alias("guest"))),
    ))
    return dealt.select("id", "text", F.explode(copies).alias("at")).select("id", "text", "at.range", "at.guest")


def in_order() -> object:
    """Documents of one range in order, guests from the next range last."""
    return Window.partitionBy("range").orderBy("guest", F.col("id").asc_nulls_first(), "hash")


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How fingerprints follow an edit. Each text's last quarter is replaced by the
    beginning of the next document, and the fingerprints of both are compared.

    One row per document: ``(id_col, n_chars, edited, fingerprint, edited_fingerprint,
    near_edited, near_next)``. Null texts count as empty. Repeated rows stay.
    """
    size, quarter = F.char_length("text"), F.floor(F.char_length("text") / 4).cast("int")
    kept, new = F.substring("text", F.lit(1), size - quarter), F.substring("next_text", F.lit(1), quarter)
    order = in_order()
    # Only texts are shuffled and sorted; anchors take more room and are made afterwards.
    found = (
        beside_next(docs, id_col, text_col)
        .withColumn("hash", F.xxhash64("text"))
        .withColumn("next_text", F.lead("text").over(order))
        .withColumn("own", placed_anchors(plain(F.col("text"))))
        .select(
            "id", "range", "guest", "hash", "own", size.cast("long").alias("n_chars"),
            F.when(F.col("guest") == 0, F.concat(kept, new)).alias("edited"),
            F.when(F.col("guest") == 0, edited_anchors(F.col("own"), kept, new)).alias("changed"),
        )
        .withColumn("own", unplaced(F.col("own")))
        .withColumn("next_own", F.lead("own").over(order))
        .filter("guest = 0")
    )
    return found.select(
        F.col("id").alias(id_col),
        "n_chars",
        "edited",
        spelled(F.col("own")).alias("fingerprint"),
        spelled(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
