"""Continuous delivery of feed rows from the stored log, following arrival.

A key cursor misses rows written behind it (a resend dated days back has
an old key); following the log's arrival instead delivers every version of
every row once.  The log's batches appear whole and once, so its stream has no
repeats to remove.  Routes and the catalog are small static tables joined to
the stream.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.feeds import carries, feed_message
from sensorlake.session import small_side
from sensorlake.sources.published import exists
from sensorlake.streaming.ingest import LOG_SCHEMA, StreamLayout, write_batch

FEED_COLUMNS = ["route", "row_key", "version", "measurement", "ts", "value"]
SENT_SCHEMA = "route string, row_key string, version bigint, message string"


def feed_stream(
    spark: SparkSession,
    log_path: str,
    log_schema: str,
    routes: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """One row per route and stored log row the route carries."""
    # One row per feed; the log is stored by store, so a feed reads only its own part of it.
    stores = [row.store for row in routes.select("store").distinct().collect()]
    log = spark.readStream.schema(log_schema).parquet(log_path).filter(F.col("store").isin(stores))
    route_table = small_side(routes.select("route", "store", "local_names"))
    names = small_side(catalog.select(F.col("sensor"), "local_name"))
    rows = (
        log.join(names, "sensor", "left")
        .join(route_table, "store")
        .filter(carries(F.col("local_names"), F.col("local_name")))
    )
    return rows.select("route", "row_key", "version", F.col("sensor").alias("measurement"), "ts", "value")


class FeedSender:
    """Sends each route's new stored rows as JSON text messages, at the route's own pace.

    Every route has a query, a checkpoint and a folder of text files of its own, one
    message a line.  Beside the messages, a table tells which stored rows they carry.
    """

    def __init__(self, layout: StreamLayout, routes: DataFrame, catalog: DataFrame):
        self.layout, self.routes, self.catalog = layout, routes, catalog

    def folder(self, kind: str, route: str) -> str:
        return self.layout.table(f"{kind}/{quote(route, safe='')}")

    def send(self, batch: DataFrame, batch_id: int, route: str) -> None:
        """Publish the messages of one batch; a batch sent before a failure is not sent again."""
        messages = batch.select("route", "row_key", "version", feed_message()).persist()
        try:
            write_batch(messages.select("message"), self.folder("messages", route), batch_id, [], "text")
            write_batch(messages, self.folder("sent", route), batch_id, [])
        finally:
            messages.unpersist()

    def launch(self, spark: SparkSession, keep_looking: bool = True) -> list[StreamingQuery]:
        """Start all routes.  They look for new rows every ``poll_ms`` of the route, or only once."""
        queries = []
        # One query per feed, whatever the size of the log.
        for row in self.routes.select("route", "poll_ms").collect():
            own = self.routes.filter(F.col("route") == row.route)
            rows = feed_stream(spark, self.layout.log, LOG_SCHEMA, own, self.catalog)
            pace = {"processingTime": f"{row.poll_ms} milliseconds"} if keep_looking else {"availableNow": True}
            writer = rows.writeStream.foreachBatch(lambda batch, batch_id, route=row.route: self.send(batch, batch_id, route))
            queries.append(writer.option("checkpointLocation", self.layout.checkpoint(f"send_{quote(row.route, safe='')}")).trigger(**pace).start())
        return queries

    def sent(self, spark: SparkSession) -> DataFrame:
        """Which stored rows were sent so far, with their messages."""
        folders = [self.folder("sent", row.route) for row in self.routes.select("route").collect()]
        reader = spark.read.schema(SENT_SCHEMA).option("recursiveFileLookup", True)
        return reader.parquet(*[f for f in folders if exists(spark, f)])
