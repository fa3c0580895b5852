"""API snapshots: JSON bodies of the occupancy endpoint, one row per fetch.

A body is a JSON array of ``{IdRecinto, Ocupacion, Aforo, Entradas, Salidas}`` objects.  Each
configured place of the snapshot's site takes the first entry whose id equals its ``api_id``;
unknown ids are ignored.  A snapshot is complete when every place configured at its time has an
entry, which is the collector's gate for writing a log line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headcount.functions import calendar as cal
from headcount.functions.payload import dict_literal, python_str_literal, python_tuple
from headcount.operators.clean import latest_per_key

BODY_SCHEMA = ("array<struct<IdRecinto:int,Ocupacion:int,Aforo:int,Entradas:int,Salidas:int>>")


def decoded_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshots with the decoded body in ``_entries`` and ``valid`` (the body is a JSON array of objects)."""
    entries = F.from_json(F.col("body"), BODY_SCHEMA, {"mode": "PERMISSIVE"})
    valid = (
        F.col("body").isNotNull() & F.col("body").rlike(r"(?s)\A\s*\[.*\]\s*\z")
        & F.col("_entries").isNotNull()
        & ~F.exists(F.col("_entries"), lambda e: e.isNull())
    )
    return snapshots.withColumn("_entries", entries).withColumn("valid", F.coalesce(valid, F.lit(False)))


def distinct_snapshots(snapshots: DataFrame) -> DataFrame:
    """One decoded row per seq (exact replays share a seq and collapse map-side)."""
    return decoded_snapshots(snapshots.dropDuplicates(["seq"]))


def gated_snapshots(decoded: DataFrame, places: DataFrame) -> DataFrame:
    """Adds the number of places ``configured`` at ``ts``, the body's ids in ``_ids``, and ``complete``.

    Each snapshot meets the id list of its site once, and ``array_except`` looks ids up by hash, so the
    work grows with a site's places and not with their square.
    """
    listed = places.groupBy("site_id").agg(F.collect_list(F.struct("api_id", "active_from")).alias("_places"))
    ts = F.col("ts")
    configured = F.transform(
        F.filter(F.coalesce(F.col("_places"), F.array()), lambda p: p["active_from"] <= ts), lambda p: p["api_id"])
    ids = F.when(F.col("valid"), F.transform("_entries", lambda e: e["IdRecinto"])).otherwise(F.array())
    gated = decoded.join(listed, "site_id", "left").withColumn("_configured", configured).withColumn("_ids", ids)
    return (gated.withColumn("configured", F.size("_configured"))
            .withColumn("complete", F.col("valid") & (F.size(F.array_except("_configured", "_ids")) == 0))
            .drop("_places", "_configured"))


def place_entries(decoded: DataFrame, places: DataFrame) -> DataFrame:
    """Every body entry of a place configured at ``ts``, with its position ``pos`` in the body."""
    entries = decoded.where(F.col("valid")).select("seq", "site_id", "ts", "fetched_at", F.posexplode("_entries").alias("pos", "e"))
    known = places.select("site_id", F.col("api_id").alias("_api_id"), "place_id", "place", "active_from")
    return (entries.withColumn("_api_id", F.col("e.IdRecinto")).join(known, ["site_id", "_api_id"])
            .where(F.col("active_from") <= F.col("ts"))
            .select("seq", "site_id", "place", "ts", F.col("e.Ocupacion").alias("occupancy"), F.col("e.Aforo").alias("capacity"),
                    F.col("e.Entradas").alias("entries"), F.col("e.Salidas").alias("exits"), "fetched_at", "place_id", "pos"))


def _first_entries(entries: DataFrame) -> DataFrame:
    """The first entry of each place in each snapshot.  Snapshots are dealt by seq already, so no shuffle is added."""
    first = latest_per_key(entries, ["seq", "site_id", "ts", "fetched_at", "place_id", "place"], -F.col("pos"))
    return first.select(*(c for c in entries.columns if c != "pos"))


def normalize_snapshots(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """One reading per snapshot and configured place (active_from <= ts) that has an entry."""
    return _first_entries(place_entries(distinct_snapshots(snapshots), places)).drop("fetched_at", "place_id")


def complete_snapshots(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """Per snapshot: configured places, those found in the body, and whether all were found."""
    gated = gated_snapshots(distinct_snapshots(snapshots), places)
    keys = ["seq", "site_id", "ts", "configured", "complete"]
    ids = gated.select(*keys, F.explode_outer(F.array_distinct("_ids")).alias("_id")).alias("s")
    known = places.alias("p")
    found = ids.join(known, (F.col("s.site_id") == F.col("p.site_id")) & (F.col("s._id") == F.col("p.api_id"))
                     & (F.col("p.active_from") <= F.col("s.ts")), "left")
    return found.groupBy(*(f"s.{k}" for k in keys)).agg(F.count("p.place_id").cast("int").alias("found")).select(
        "seq", "site_id", "ts", "configured", "found", "complete")


def complete_readings(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """Normalized readings of complete snapshots only, with fetched_at and place_id."""
    gated = gated_snapshots(distinct_snapshots(snapshots), places)
    return _first_entries(place_entries(gated.where(F.col("complete")), places))


def collect_snapshots(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """One weekly log line per complete snapshot, places in place_id order."""
    rows = complete_readings(snapshots, places)
    entry = F.struct(
        F.col("place_id"),
        python_str_literal("place").alias("key"),
        python_tuple(F.col("occupancy"), F.col("capacity"), F.col("entries"), F.col("exits")).alias("value"),
    )
    lines = rows.groupBy("seq", "site_id", "ts").agg(F.array_sort(F.collect_list(entry)).alias("_e"))
    d = F.to_date("ts")
    return lines.select(
        "seq", "site_id", cal.iso_year(d).alias("iso_year"), cal.iso_week(d).alias("iso_week"),
        cal.weekday_name(cal.weekday("ts")).alias("day"), cal.hhmm("ts").alias("time"),
        dict_literal(F.col("_e")).alias("payload"), "ts",
    )


def collect_summary(snapshots: DataFrame, places: DataFrame) -> DataFrame:
    """Counts of snapshots turned into lines, skipped as incomplete and skipped as malformed."""
    return gated_snapshots(distinct_snapshots(snapshots), places).agg(
        F.count(F.when(F.col("complete"), 1)).alias("written"),
        F.count(F.when(~F.col("complete") & F.col("valid"), 1)).alias("incomplete"),
        F.count(F.when(~F.col("valid"), 1)).alias("malformed"),
    )
