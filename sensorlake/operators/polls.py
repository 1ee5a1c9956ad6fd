"""Jobs that come back to the stored tables night after night and go on where they stopped.

They work on the versions of stored rows: ``store``, ``row_key``, ``sensor`` (the label
of a metric), ``ts``, ``value``, ``written`` and ``version``, which rises with every write
of a key.  A visit sees what was written up to its time.  Several visits are worked
out in one pass over what was written since the last one, whose time is saved together
with the results, so a repeated visit changes nothing.

Times are texts such as ``2020-01-02 00:00:00``, in UTC.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions import minute_key
from sensorlake.operators.feeds import START_CURSOR, carries, with_local_name
from sensorlake.session import stage_table
from sensorlake.sources.published import PartedTable, SavedRuns

DELIVERIES_SCHEMA = "route string, row_key string, poll int, measurement string, ts timestamp, value double"
CURSORS_SCHEMA = "route string, cursor string"
VISITS_SCHEMA = "visits int, last string"
CHANGES_SCHEMA = "night int, store string, row_key string, change string, old_value double, new_value double"
VIEW_SCHEMA = "store string, day date, row_key string, value double"

# A last visit that sees everything written.
LATER = "9999-01-01 00:00:00"


class Visits:
    """Visits not made yet, and what they see that no earlier visit saw."""

    def __init__(self, runs: SavedRuns, times: Sequence[str]):
        saved = runs.read("visits", VISITS_SCHEMA, runs.numbers()[-1:]).first() or Row(visits=0, last="")
        self.last, self.first = saved.last, saved.visits + 1
        self.times = sorted(t for t in times if t > saved.last)

    def numbered(self) -> list[int]:
        return list(range(self.first, self.first + len(self.times)))

    def values(self, versions: DataFrame) -> DataFrame:
        """The latest value of each key among what each ``visit`` sees for the first time."""
        written = F.col("written")
        rows = versions.filter(written <= F.lit(self.times[-1]).cast("timestamp"))
        if self.last:
            rows = rows.filter(written > F.lit(self.last).cast("timestamp"))
        missed = [(written > F.lit(t).cast("timestamp")).cast("int") for t in self.times]
        visit = reduce(add, missed, F.lit(self.first)).alias("visit")
        # A key is a minute and a sensor, which are shorter to group by than its text.
        latest = rows.groupBy("store", "sensor", "ts", visit).agg(F.max_by("value", "version").alias("value"))
        return latest.withColumn("row_key", minute_key(F.col("ts"), F.col("sensor")))

    def first_values(self, versions: DataFrame) -> DataFrame:
        """Each key with the ``poll`` that sees it first, and its latest value then.

        Few keys have several versions, so grouping before a shuffle saves little:
        versions are dealt out by their key once, which serves both groupings.
        """
        seen = self.values(versions.repartition("store", "sensor", "ts"))
        # A key seen before lies behind all cursors, so only its first visit matters.
        first = seen.groupBy("store", F.col("sensor").alias("measurement"), "ts").agg(
            F.min("visit").alias("poll"), F.min_by("value", "visit").alias("value")
        )
        return first.withColumn("row_key", minute_key(F.col("ts"), F.col("measurement")))

    def saved(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(self.first + len(self.times) - 1, self.times[-1])], VISITS_SCHEMA)


class FeedPolls:
    """Delivers each feed's stored rows from its cursor on, and saves the new cursors with them.

    ``routes`` names each feed's store, sensor local names and first cursor.  A
    poll scans the rows of the store whose key is at or after the cursor, delivers those
    that the feed carries and moves the cursor past the last key scanned.  So no feed
    gets a key twice, and rows written behind its cursor are left out.
    """

    def __init__(self, spark: SparkSession, folder: str, routes: DataFrame, catalog: DataFrame):
        self.spark, self.runs = spark, SavedRuns(spark, folder)
        self.routes, self.catalog = routes, catalog

    def cursors(self) -> dict[str, str]:
        """Where each route's next poll starts."""
        saved = {row.route: row.cursor for row in self.runs.read("cursors", CURSORS_SCHEMA, self.runs.numbers()[-1:]).collect()}
        # One row per feed, whatever the size of the stores.
        first = {row.route: row.cursor or START_CURSOR for row in self.routes.select("route", "cursor").collect()}
        return first | saved

    def deliveries(self) -> DataFrame:
        """All rows delivered so far."""
        return self.runs.read("rows", DELIVERIES_SCHEMA)

    def poll(self, versions: DataFrame, times: Sequence[str]) -> None:
        """Poll at each of ``times``; those up to the last poll made are skipped."""
        visits, cursors = Visits(self.runs, times), self.cursors()
        if not visits.times or not cursors:
            return
        least = min(cursors.values())
        # Keys begin with the row's minute, so the day prunes the scan of tables stored by day.
        rows = versions.filter((F.col("row_key") >= least) & (F.to_date("ts").cast("string") >= least[:10]))
        first_seen = stage_table(visits.first_values(rows), "polled")
        tops = {(r.store, r.poll): r.top for r in first_seen.groupBy("store", "poll").agg(F.max("row_key").alias("top")).collect()}
        stores, starts = {r.route: r.store for r in self.routes.select("route", "store").collect()}, []
        for poll in visits.numbered():
            for route, store in stores.items():
                starts.append((route, store, poll, cursors[route]))
                top = tops.get((store, poll))
                if top is not None and top >= cursors[route]:
                    cursors[route] = top + "0"
        scans = self.spark.createDataFrame(starts, "route string, store string, poll int, cursor string")
        scans = scans.join(self.routes.select("route", "local_names"), "route")
        rows = (
            with_local_name(first_seen, self.catalog)
            .join(F.broadcast(scans), ["store", "poll"])
            .filter((F.col("row_key") >= F.col("cursor")) & carries(F.col("local_names"), F.col("local_name")))
            .select("route", "row_key", "poll", "measurement", "ts", "value")
        )
        moved = self.spark.createDataFrame(list(cursors.items()), CURSORS_SCHEMA)
        self.runs.save({"rows": (rows, []), "cursors": (moved, []), "visits": (visits.saved(self.spark), [])})


class LatestView:
    """The latest value of every stored key, brought up to date every night, and what each night changed.

    The view is stored in parts, one per store and day of the rows.  A night
    reads what was written since the last one and the parts it touches, and writes
    only those parts anew; the others stay in the run that wrote them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.runs = spark, PartedTable(spark, folder, VIEW_SCHEMA)

    def rows(self) -> DataFrame:
        """The view as of the last night: ``store``, ``day``, ``row_key``, ``value``."""
        return self.runs.rows()

    def changes(self) -> DataFrame:
        """All changes so far, by night."""
        return self.runs.read("changes", CHANGES_SCHEMA)

    def update(self, versions: DataFrame, nights: Sequence[str]) -> None:
        """Take in what was written up to each of ``nights``; those up to the last one are skipped."""
        visits = Visits(self.runs, nights)
        if not visits.times:
            return
        part = F.concat_ws("_", "store", "day")
        values = visits.values(versions).select("store", F.to_date("ts").alias("day"), "row_key", "value", "visit")
        new = stage_table(values, "nightly")
        # One row per store and day, whatever the number of rows.
        touched = [r.part for r in new.select(part.alias("part")).distinct().collect()]
        before = self.runs.rows(touched).withColumn("visit", F.lit(visits.first - 1))
        rows = before.unionByName(new)
        in_order = Window.partitionBy("store", "row_key").orderBy("visit")
        old, known = F.lag("value").over(in_order).alias("old_value"), F.lag("visit").over(in_order).isNotNull().alias("known")
        changes = (
            rows.select("store", "row_key", "visit", F.col("value").alias("new_value"), old, known)
            .filter((F.col("visit") >= visits.first) & ~(F.col("known") & F.col("new_value").eqNullSafe(F.col("old_value"))))
            .withColumn("change", F.when(F.col("known"), "update").otherwise("insert"))
            .select(F.col("visit").alias("night"), "store", "row_key", "change", "old_value", "new_value")
        )
        latest = rows.groupBy("store", "day", "row_key").agg(F.max_by("value", "visit").alias("value")).withColumn("part", part)
        self.runs.replace(latest, touched, {"changes": (changes, []), "visits": (visits.saved(self.spark), [])})
