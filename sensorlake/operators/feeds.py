"""Feeds over the stored tables and the dashboard series built from them.

A feed is a route that reads one stored table, optionally limited to sensor
local names, and moves a key cursor past what it scanned.  Dashboard panels
read the JSON messages the feeds delivered, type their fields, and filter,
stack or group them into series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import format_minute, label, parse_minute, parse_number, strip_ws
from sensorlake.session import small_side

# Cursor of a feed that starts from the beginning of its table.
START_CURSOR = "0000000000"
# Default dashboard period, in the sites' wall-clock time.
PERIOD_FROM = "2020-01-01 00:00:00"
PERIOD_TO = "2020-01-31 23:59:00"

FEED_COLUMNS = ["route", "received", "measurement", "value", "ts"]


def _field_type(doc: Column, path: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def read_feed_json(messages: DataFrame) -> DataFrame:
    """Type the fields of feed messages.

    ``parsed`` is true when the payload is one JSON object.  ``measurement``
    is its text field stripped; ``value`` is a text field read as a decimal
    number or a JSON number; ``ts`` is a text field read as a minute with
    optional seconds.  Anything else is null.
    """
    # The parser stops after one value, so the payload is read as the first element of a
    # list whose second one shows that nothing else stood between them.
    doc = F.try_variant_get("_list", "$[0]", "variant")
    alone = F.coalesce(F.try_variant_get("_list", "$[1]", "string") == "end of payload", F.lit(False))
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT") & alone, F.lit(False))
    measurement_text = F.try_variant_get(doc, "$.measurement", "string")
    value_text = F.try_variant_get(doc, "$.value", "string")
    value_type = _field_type(doc, "$.value")
    time_text = F.try_variant_get(doc, "$.timestamp", "string")
    numeric = value_type.rlike("^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    return (
        messages.withColumn("_list", F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(', "end of payload"]'))))
        .withColumn("parsed", is_object)
        .select(
            "route",
            "received",
            F.when(F.col("parsed") & (_field_type(doc, "$.measurement") == "STRING"), strip_ws(measurement_text)).alias(
                "measurement"
            ),
            F.when(F.col("parsed") & (value_type == "STRING"), parse_number(strip_ws(value_text)))
            .when(F.col("parsed") & numeric, F.try_variant_get(doc, "$.value", "double"))
            .alias("value"),
            F.when(F.col("parsed") & (_field_type(doc, "$.timestamp") == "STRING"), parse_minute(strip_ws(time_text))).alias(
                "ts"
            ),
            "parsed",
        )
    )


def filter_measurements(feed: DataFrame, names: DataFrame) -> DataFrame:
    """Feed rows whose measurement equals a name in ``names`` (column ``measurement``)."""
    return feed.join(small_side(names.select("measurement").distinct()), "measurement", "left_semi")


def filter_time_range(feed: DataFrame, lo: str = PERIOD_FROM, hi: str = PERIOD_TO) -> DataFrame:
    """Feed rows with ``ts`` from ``lo`` to ``hi`` inclusive."""
    return feed.filter(F.col("ts").between(F.lit(lo).cast("timestamp"), F.lit(hi).cast("timestamp")))


def complete_points(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("measurement").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull())


def series(rows: DataFrame, keys: list[str], value: str = "value") -> DataFrame:
    """One row per ``keys``: ``n`` and ``points``, the (ts, value) pairs in time order."""
    points = F.sort_array(F.collect_list(F.struct(F.col("ts"), F.col(value).alias(value))))
    return rows.groupBy(*keys).agg(points.alias("points")).select(
        *keys, F.size("points").cast("long").alias("n"), "points"
    )


def series_by_day(feed: DataFrame) -> DataFrame:
    """Time series per route, measurement and calendar day."""
    rows = complete_points(feed).withColumn("day", F.to_date("ts"))
    return series(rows, ["route", "measurement", "day"])


def stack_series(feed: DataFrame, sensors: DataFrame) -> DataFrame:
    """Cumulative value per site and minute across measurements in byte order.

    ``sensors`` maps ``measurement`` to ``site_id``.  Each row's ``stacked``
    adds the values of all rows of its site and minute whose measurement is
    less than or equal to its own, so the top of the stack is the total.
    """
    rows = complete_points(feed).join(small_side(sensors.select("measurement", "site_id")), "measurement")
    upto = (
        Window.partitionBy("site_id", "ts")
        .orderBy("measurement")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return rows.select("site_id", "measurement", "ts", "value", F.sum("value").over(upto).alias("stacked"))


def panel_totals(feed: DataFrame) -> DataFrame:
    """Rows and sum of values per route, as a table footer shows them."""
    return feed.groupBy("route").agg(F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total"))


# Stored tables and feeds ------------------------------------------------------


def stored_tables(raw_latest: DataFrame, aggregated: DataFrame, late_latest: DataFrame) -> DataFrame:
    """The three stored tables, one row per store and key: ``store``, ``row_key``,
    ``measurement``, ``ts``, ``value``."""
    cols = ["row_key", "measurement", "ts", "value"]
    return (
        raw_latest.select(F.lit("raw").alias("store"), "row_key", F.col("sensor").alias("measurement"), "ts", "value")
        .unionByName(
            aggregated.select(
                F.lit("aggregated").alias("store"),
                "row_key",
                F.col("label").alias("measurement"),
                F.col("day_end").alias("ts"),
                "value",
            )
        )
        .unionByName(late_latest.select(F.lit("late").alias("store"), "row_key", F.col("sensor").alias("measurement"), "ts", "value"))
        .select("store", *cols)
    )


def _routes(routes: DataFrame) -> DataFrame:
    return small_side(
        routes.select(
            "route", "store", "local_names", F.coalesce(F.col("cursor"), F.lit(START_CURSOR)).alias("cursor")
        )
    )


def with_local_name(stored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the name each measurement's sensor has within its site; null for metrics."""
    names = small_side(catalog.select(F.col("sensor").alias("measurement"), "local_name"))
    return stored.join(names, "measurement", "left")


def carries(local_names: Column, local_name: Column) -> Column:
    """Whether a feed limited to ``local_names`` (null: not limited) carries a sensor."""
    return local_names.isNull() | F.coalesce(F.array_contains(local_names, local_name), F.lit(False))


def scan_since(stored: DataFrame, routes: DataFrame) -> DataFrame:
    """Per route, the rows of its table with ``row_key`` at or after its cursor."""
    return (
        stored.join(_routes(routes), "store")
        .filter(F.col("row_key") >= F.col("cursor"))
        .select("route", "row_key", "measurement", "ts", "value")
    )


def route_feeds(stored: DataFrame, routes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per route, every row of its table whose sensor's local name it lists."""
    rows = with_local_name(stored, catalog).join(_routes(routes), "store")
    return rows.filter(carries(F.col("local_names"), F.col("local_name"))).select(
        "route", "row_key", "measurement", "ts", "value"
    )


def feed_cursors(stored: DataFrame, routes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scan counts and the advanced cursor of each route.

    The new cursor is the greatest scanned key followed by ``0``, whether or
    not the route kept that row; a route that scanned nothing keeps its cursor.
    """
    route_table = _routes(routes)
    scanned = (
        with_local_name(stored, catalog)
        .join(route_table, "store")
        .filter(F.col("row_key") >= F.col("cursor"))
        .groupBy("route")
        .agg(
            F.count(F.lit(1)).alias("scanned"),
            F.count(F.when(carries(F.col("local_names"), F.col("local_name")), F.lit(1))).alias("delivered"),
            F.max("row_key").alias("last_key"),
        )
    )
    return route_table.join(scanned, "route", "left").select(
        "route",
        F.col("cursor").alias("old_cursor"),
        F.coalesce(F.concat(F.col("last_key"), F.lit("0")), F.col("cursor")).alias("new_cursor"),
        F.coalesce(F.col("scanned"), F.lit(0)).cast("long").alias("scanned"),
        F.coalesce(F.col("delivered"), F.lit(0)).cast("long").alias("delivered"),
    )


def feed_message() -> Column:
    """The JSON text a feed row is sent as: measurement, value and minute text."""
    return F.to_json(F.struct("measurement", "value", format_minute(F.col("ts")).alias("timestamp"))).alias("message")


def feed_messages_json(feed_rows: DataFrame) -> DataFrame:
    """One JSON message per feed row."""
    return feed_rows.select("route", "row_key", feed_message())


def write_feed_json(messages: DataFrame, path: str) -> None:
    """Write messages as text files, one folder per route."""
    messages.select("route", "message").write.mode("overwrite").partitionBy("route").text(path)


def metric_label_names(sensors: DataFrame, metric: str) -> DataFrame:
    """Labels ``metric[sensor]`` of the given sensors, as measurement names."""
    return sensors.select(label(F.lit(metric), F.col("sensor")).alias("measurement"))
