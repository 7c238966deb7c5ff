"""Crews whose walks cross: devices near each other at about the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstream.functions.geo import EARTH_RADIUS_KM, haversine_km
from dropstream.functions.time import MICROS_PER_MINUTE

#: Fixes of one place and time that are compared in one task, about.
FIXES_AT_ONCE = 2000


def _spread(blocks: str):
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))


def crews_crossing_paths(
    fixes: DataFrame, within_km: float = 1.0, within_minutes: int = 30, at_once: int = FIXES_AT_ONCE
) -> DataFrame:
    """One row per pair of devices that met: ``device_a, device_b, meetings, nearest_km``.

    ``fixes`` holds ordering_key, message_id, event_time, LATITUDE and LONGITUDE, all usable.
    Two fixes meet if they lie within the given distance and time of each other; a pair of
    messages counts once, however often either was received.

    Space and time are cut into boxes twice as wide as the distances. Each fix lies in one
    box and looks into every later box within reach, so that a pair of boxes is compared once.
    Places are seen from one of three sides, along the axis of the earth that they lie farthest
    out on, so the poles and the 180th meridian are no special cases. Crowded boxes are dealt into blocks.
    """
    reach = {"u": within_km * 1.000001, "v": within_km * 1.000001, "t": within_minutes * MICROS_PER_MINUTE}
    lat, lon = F.radians("LATITUDE"), F.radians("LONGITUDE")
    message = ["ordering_key", "message_id"]
    fixes = (
        fixes.select(*message, F.unix_micros("event_time").alias("t"), "LATITUDE", "LONGITUDE")
        # All steps below use this one shuffle.
        .repartition(*message)
        .distinct()
        .selectExpr("*", "count(*) OVER (PARTITION BY ordering_key, message_id) > 1 AS several")
    )
    placed = fixes.select(
        F.struct("ordering_key", "message_id", "t", "LATITUDE", "LONGITUDE", "several").alias("fix"), "t",
        (EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon)).alias("x"),
        (EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon)).alias("y"),
        (EARTH_RADIUS_KM * F.sin(lat)).alias("z"),
    )
    view = lambda side, out, u, v: F.struct(F.abs(out).alias("out"), F.lit(side).alias("side"), F.col(u).alias("u"), F.col(v).alias("v"))
    views = F.array(view(0, "x", "y", "z"), view(1, "y", "x", "z"), view(2, "z", "x", "y"))
    placed = placed.select("fix", "t", views.alias("views"), F.array_max(views).alias("own"))
    # Never null, or the plan would filter nulls early for some steps and read the fixes again for them.
    box = lambda axis, value, shift=0: F.coalesce(F.floor((value + shift * reach[axis]) / (2 * reach[axis])), F.lit(0))
    boxes = ["side", *(f"box_{axis}" for axis in reach)]
    home = F.struct(F.coalesce("own.side", F.lit(0)).alias("side"), *(box(axis, F.col(value)).alias(f"box_{axis}") for axis, value in (("u", "own.u"), ("v", "own.v"), ("t", "t"))))
    inside = placed.select(F.col("fix").alias("b"), home.alias("home")).select("b", "home.*")
    # Fixes near the border of two sides also look into the other one.
    looking = placed.select("fix", "t", "own.out", home.alias("home"), F.explode("views").alias("seen"))
    looking = looking.filter(F.col("seen.out") >= F.col("out") - 2 * reach["u"]).select(F.col("fix").alias("a"), "t", "home", "seen.side", "seen.u", "seen.v")
    for axis in reach:
        looking = looking.withColumn(f"box_{axis}", F.explode(F.sequence(box(axis, F.col(axis), -1), box(axis, F.col(axis), 1))))
    looking = looking.filter(F.struct(*boxes) >= F.col("home")).select("a", *boxes, (F.struct(*boxes) == F.col("home")).alias("at_home"))
    crowds = inside.groupBy(*boxes).agg(F.count(F.lit(1)).alias("fixes")).withColumn("blocks", F.ceil(F.col("fixes") / at_once))
    block = lambda side: F.pmod(F.xxhash64(side), F.col("blocks"))
    # Looks into boxes that hold nobody else end at this join.
    looking = looking.join(crowds, boxes).filter("NOT at_home OR fixes > 1")
    looking = looking.select("a", "at_home", *boxes, block("a").alias("from"), _spread("blocks").alias("to"))
    inside = inside.join(crowds, boxes).select("b", *boxes, _spread("blocks").alias("from"), block("b").alias("to"))

    km = haversine_km(F.col("a.LATITUDE"), F.col("a.LONGITUDE"), F.col("b.LATITUDE"), F.col("b.LONGITUDE"))
    # In its own box a fix meets each other one twice, and once everywhere else.
    pair = F.when(F.col("at_home"), F.col("a.ordering_key") < F.col("b.ordering_key")).otherwise(F.col("a.ordering_key") != F.col("b.ordering_key"))
    near = pair & (F.abs(F.col("a.t") - F.col("b.t")) <= reach["t"])
    met = looking.join(inside, [*boxes, "from", "to"]).filter(near).withColumn("km", km).filter(F.col("km") <= within_km)
    # Fixes compare by device first.
    met = met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "km")
    # Only messages with several fixes can meet twice; all others are counted before the shuffle.
    again = F.col("a.several") | F.col("b.several")
    return met.groupBy(F.col("a.ordering_key").alias("device_a"), F.col("b.ordering_key").alias("device_b")).agg(
        (
            F.count(F.when(~again, 1)) + F.countDistinct(F.when(again, F.struct("a.message_id", "b.message_id")))
        ).alias("meetings"),
        F.min("km").alias("nearest_km"),
    )
