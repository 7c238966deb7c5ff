"""Reports on drop points: their addresses, and the clients who share them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropstream.operators import parse as P
from dropstream.operators.monitoring import event_time_col
from dropstream.operators.reports import client_key

#: Record positions of the address.
ADDRESS_FIELDS = {"address": 13, "suburb": 16, "postcode": 17}
#: Clients of one drop point that are compared in one task, about.
CLIENTS_AT_ONCE = 1000


def drop_point_register(messages: DataFrame) -> DataFrame:
    """One row per address, suburb and postcode: the newest position, deliveries and clients.

    One aggregation over the typed rows with a usable position. Repeated rows change nothing.
    """
    classified = P.classify_messages(messages, extra=ADDRESS_FIELDS)
    rows = P.enforce_schema(classified, keep=("message_id", "publish_time", "ingest_time", *ADDRESS_FIELDS))
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    placed = rows.filter(lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)))
    names = [F.trim(F.coalesce(F.col(c), F.lit("")), F.lit(" ")).alias(c) for c in ADDRESS_FIELDS]
    placed = placed.select(*names, "message_id", event_time_col().alias("event_time"), lat, lon, client_key().alias("client"))
    found = placed.filter("address <> ''").groupBy(*ADDRESS_FIELDS).agg(
        F.max(F.struct("event_time", "LATITUDE", "LONGITUDE")).alias("newest"),
        F.countDistinct("message_id").alias("deliveries"),
        F.countDistinct(F.when(F.col("client") != "", F.col("client"))).alias("clients"),
    )
    return found.select(
        *ADDRESS_FIELDS, F.col("newest.LATITUDE").alias("latitude"), F.col("newest.LONGITUDE").alias("longitude"),
        F.col("newest.event_time").alias("last_event_time"), "deliveries", "clients",
    )


def clients_sharing_drop_points(table: DataFrame, at_once: int = CLIENTS_AT_ONCE) -> DataFrame:
    """One row per pair of clients with a common drop point: ``client_a, client_b,
    shared_points, overlap``; ``overlap`` is the shared part of all points of the two.

    The clients of a popular point are dealt into blocks, and each pair of blocks meets
    in a task of its own, so no task compares all clients of a point.
    """
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    served = (
        table.select(client_key().alias("client"), lat, lon)
        .filter((F.col("client") != "") & lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))
        .distinct()
    )
    points = served.groupBy("client").agg(F.count(F.lit(1)).alias("points"))
    popular = served.groupBy("LATITUDE", "LONGITUDE").agg(F.ceil(F.count(F.lit(1)) / at_once).alias("blocks"), F.count(F.lit(1)).alias("n"))
    dealt = served.join(popular.filter("n > 1"), ["LATITUDE", "LONGITUDE"]).withColumn("block", F.pmod(F.xxhash64("client"), F.col("blocks")))
    place = ["LATITUDE", "LONGITUDE", "low", "high"]
    first = dealt.select("LATITUDE", "LONGITUDE", F.col("client").alias("one"), F.col("block").alias("low"), F.explode(F.sequence("block", F.col("blocks") - 1)).alias("high"))
    second = dealt.select("LATITUDE", "LONGITUDE", F.col("client").alias("other"), F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("low"), F.col("block").alias("high"))
    met = first.join(second, place).filter((F.col("low") < F.col("high")) | (F.col("one") < F.col("other")))
    pairs = met.groupBy(F.least("one", "other").alias("client_a"), F.greatest("one", "other").alias("client_b")).agg(
        F.count(F.lit(1)).alias("shared_points")
    )
    of = lambda side: points.select(F.col("client").alias(f"client_{side}"), F.col("points").alias(f"points_{side}"))
    both = pairs.join(of("a"), "client_a").join(of("b"), "client_b")
    every = F.col("points_a") + F.col("points_b") - F.col("shared_points")
    return both.select("client_a", "client_b", "shared_points", (F.col("shared_points") / every).alias("overlap"))
