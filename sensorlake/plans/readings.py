"""The batch job from broker records to readings, lateness and daily metrics.

``ReadingsJob`` builds each stage once and shares it among the outputs that
need it, so a report, its late table and its raw log are planned from the
same parsed, deduplicated readings.  Stages are lazy DataFrames except the
closing table, which is small and materialised once so it can be broadcast.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import daily, lateness, storage
from sensorlake.operators.parse import parse_lines, quarantined, reading_part, usable
from sensorlake.operators.records import RECORD_KEY, distinct_records, with_arrival_seq
from sensorlake.operators.routing import catalog_side, with_catalog
from sensorlake.session import materialize_small, small_side, stage_table

READING_COLUMNS = [
    "topic",
    "partition_id",
    "record_offset",
    "arrival",
    "sensor",
    "ts",
    "value",
    "error",
]


class ReadingsJob:
    """Daily sensor job over one input of broker records and a catalog.

    ``start`` is the first wall-clock minute of operation (metrics stamped at
    or before it are warm-up), ``delay_days`` how long a day stays open
    after it ends.
    """

    def __init__(
        self,
        wire: DataFrame,
        catalog: DataFrame,
        start: str = daily.DEFAULT_START,
        delay_days: int = lateness.DEFAULT_DELAY_DAYS,
    ):
        self.wire = wire
        self.catalog = catalog
        self.start = start
        self.delay_days = delay_days

    # Records and parsing -------------------------------------------------

    @cached_property
    def records(self) -> DataFrame:
        """Distinct broker records, lines unchanged."""
        return distinct_records(self.wire)

    @cached_property
    def records_with_seq(self) -> DataFrame:
        """Distinct records with their 1-based rank in arrival order."""
        return with_arrival_seq(self.records)

    @cached_property
    def parsed(self) -> DataFrame:
        """One parsed row per distinct record (narrow columns, no line text).

        Copies are removed on the record key and the part of the line that
        parsing reads, so the shuffle carries short rows and the parsing
        runs after it, spread over all shuffle partitions.

        The result is written once as a table: filters on ``error`` placed
        directly over the parse would be pushed below the deduplication and
        parse every line twice; over the written table they reach the scan.
        """
        short = self.wire.select(*RECORD_KEY, "arrival", reading_part(F.col("line")).alias("line"))
        return stage_table(parse_lines(distinct_records(short)).select(*READING_COLUMNS), "parsed")

    @cached_property
    def parsed_with_seq(self) -> DataFrame:
        """Parsed records with their rank in arrival order, ranked on the narrow table."""
        return with_arrival_seq(self.parsed)

    @cached_property
    def quarantine(self) -> DataFrame:
        """Distinct records whose line has a missing field or an unusable time."""
        return quarantined(parse_lines(self.records))

    @cached_property
    def readings(self) -> DataFrame:
        """Distinct records that are readings (no error or a bad value)."""
        return usable(self.parsed)

    @cached_property
    def catalogued(self) -> DataFrame:
        """Readings of catalogued sensors with their family, kind and parent."""
        return with_catalog(self.readings, self.catalog)

    # Lateness --------------------------------------------------------------

    @cached_property
    def closing(self) -> DataFrame:
        """Closing table per family and day, computed once and broadcast."""
        source = self.catalogued.select("family", "ts", "arrival", "partition_id", "record_offset")
        return materialize_small(lateness.closing_table(source, self.delay_days))

    @cached_property
    def classified(self) -> DataFrame:
        """Catalogued readings with ``day_end`` and ``is_late``."""
        return lateness.classify_late(self.catalogued, self.closing)

    @cached_property
    def accepted(self) -> DataFrame:
        return self.classified.filter(~F.col("is_late"))

    @cached_property
    def family_progress(self) -> DataFrame:
        return lateness.family_progress(self.closing)

    def closed_days(self) -> DataFrame:
        return lateness.closed_days(self.catalogued, self.parsed, self.closing, self.delay_days)

    def late_summary(self) -> DataFrame:
        return lateness.late_summary(self.classified)

    # Daily metrics -----------------------------------------------------------

    @cached_property
    def stats(self) -> DataFrame:
        """The single per-sensor-day aggregate every daily metric derives from.

        It holds one row per sensor and day, far fewer than the readings, and
        is written once: the report's branches each filter and prune it
        differently, so without the written table every branch would scan
        and aggregate the readings again.
        """
        return stage_table(daily.daily_stats(self.accepted), "daily_stats")

    def after_start(self, metrics: DataFrame) -> DataFrame:
        return metrics.filter(F.col("day_end") > F.lit(self.start).cast("timestamp"))

    def counters(self) -> DataFrame:
        return daily.meter_counters(self.stats)

    def diffs(self) -> DataFrame:
        return self.after_start(daily.counter_diffs(self.counters()))

    def all_metrics(self) -> DataFrame:
        return daily.all_metrics(self.stats)

    def report(self) -> DataFrame:
        """All daily metrics after warm-up, open days included."""
        return daily.drop_warmup(self.all_metrics(), self.start)

    def closed_only(self, metrics: DataFrame) -> DataFrame:
        """Metric rows whose day is closed for the family of their sensor or meter."""
        return (
            metrics.join(catalog_side(self.catalog, ["sensor", "family"]), "sensor")
            .join(small_side(self.family_progress), "family")
            .filter(lateness.is_day_closed("day_end", "max_ts", self.delay_days))
            .select(*daily.METRIC_COLUMNS)
        )

    def report_closed(self) -> DataFrame:
        return self.closed_only(self.report())

    def written_versions(self) -> DataFrame:
        """Every version of every stored row, with the time it was written."""
        metrics = self.report_closed().join(catalog_side(self.catalog, ["sensor", "family"]), "sensor")
        return storage.written_versions(
            storage.raw_rows(self.classified), storage.late_rows(self.classified), metrics, small_side(lateness.close_arrivals(self.closing))
        )

    def restatement(self) -> DataFrame:
        """Metrics of closed days as published, and with their late readings counted in.

        ``published`` is null where only late readings give the metric.
        """
        stats = stage_table(daily.daily_stats(self.classified), "restated_stats")
        restated = self.closed_only(daily.drop_warmup(daily.all_metrics(stats), self.start))
        key = ["metric", "sensor", "day_end"]
        published = self.report_closed().select(*key, F.col("value").alias("published"))
        return restated.join(published, key, "left").select(*key, "published", F.col("value").alias("restated"))
