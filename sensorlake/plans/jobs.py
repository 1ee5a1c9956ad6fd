"""Jobs over a folder of input tables, each returning one DataFrame.

Every function takes a Spark session and the folder that holds the input
Parquet tables, builds the plan and returns it without collecting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import day_end
from sensorlake.operators import billing, cells, daily, feeds, lateness, migration, polls, presence, repairs, routing, silences, sites, storage, unusual
from sensorlake.operators.parse import encode_line, storage_fields
from sensorlake.plans.readings import ReadingsJob
from sensorlake.session import ensure_session, small_side, work_dir
from sensorlake.sources import read_table

KEY = ["topic", "partition_id", "record_offset"]


def readings_job(spark: SparkSession, tables_dir: str) -> ReadingsJob:
    """The daily job over the broker records and catalog in ``tables_dir``."""
    ensure_session(spark)
    return ReadingsJob(read_table(spark, tables_dir, "wire_messages"), read_table(spark, tables_dir, "meter_catalog"))


# Ingest ---------------------------------------------------------------------


def broker_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct broker record, unparsed, with its rank in arrival order."""
    job = readings_job(spark, tables_dir)
    return job.records_with_seq.select(*KEY, "arrival", "msg_key", "line", "seq")


def parsed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct record split into sensor, minute and value, with its error."""
    job = readings_job(spark, tables_dir)
    return job.parsed_with_seq.select(*KEY, "seq", "sensor", "ts", "value", "error")


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose line lacks a field or has an unusable time, with the reason."""
    job = readings_job(spark, tables_dir)
    return job.quarantine.select(*KEY, "arrival", "msg_key", "line", "error")


def event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's wall-clock minute and the UTC instant in its site's zone."""
    job = readings_job(spark, tables_dir)
    site_table = read_table(spark, tables_dir, "sites")
    return routing.with_event_time(job.readings, job.catalog, site_table).select(*KEY, "sensor", "ts", "event_utc")


def family_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's family topic, key and rebuilt line; unknown sensors go to new_topic."""
    job = readings_job(spark, tables_dir)
    return routing.route_by_family(job.readings, job.catalog)


def uncatalogued_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors sending readings that the catalog lacks."""
    job = readings_job(spark, tables_dir)
    return routing.unknown_sensors(job.readings, job.catalog)


def encoded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings rendered back into clean wire lines."""
    job = readings_job(spark, tables_dir)
    return job.readings.select(*KEY, encode_line(F.col("sensor"), F.col("ts"), F.col("value")).alias("out_line"))


def readings_by_kind(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued readings tagged as cumulative meters or other sensors."""
    job = readings_job(spark, tables_dir)
    return routing.split_by_kind(job.catalogued).select(*KEY, "sensor", "ts", "value", "branch")


# Lateness -------------------------------------------------------------------


def late_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogued reading with its day and whether it arrived too late."""
    job = readings_job(spark, tables_dir)
    return job.classified.select(*KEY, "sensor", "family", "ts", "day_end", "value", "is_late")


def day_closings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family and day: readings, and the record that closed the day."""
    return readings_job(spark, tables_dir).closed_days()


def lateness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted and rejected readings per family and day."""
    return readings_job(spark, tables_dir).late_summary()


def lateness_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late readings per site and day, and those held back by a gateway outage."""
    job = readings_job(spark, tables_dir)
    return lateness.late_summary_by_site(job.classified, read_table(spark, tables_dir, "gateway_outages"))


def lateness_by_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late readings per family for each number of days that reports could wait."""
    job = readings_job(spark, tables_dir)
    return lateness.late_by_allowed_delay(job.catalogued, job.closing)


def silent_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which a sensor sent nothing for longer than its reporting interval."""
    job = readings_job(spark, tables_dir)
    return silences.sensor_silences(job.readings, job.catalog, job.family_progress)


# Daily metrics ----------------------------------------------------------------


def temperature_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = readings_job(spark, tables_dir)
    return job.after_start(daily.daily_means(job.stats))


def energy_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = readings_job(spark, tables_dir)
    return job.after_start(daily.daily_sums(job.stats, family="energy"))


def water_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = readings_job(spark, tables_dir)
    return job.after_start(daily.daily_sums(job.stats, family="water"))


def motion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = readings_job(spark, tables_dir)
    return daily.motion_counts(job.stats)


def meter_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings_job(spark, tables_dir).diffs()


def unmetered_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = readings_job(spark, tables_dir)
    diffs = daily.counter_diffs(job.counters())
    return job.after_start(daily.residuals(diffs, job.stats))


def warmup_dropped(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = readings_job(spark, tables_dir)
    return daily.drop_warmup(job.all_metrics(), job.start)


def daily_and_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = readings_job(spark, tables_dir)
    return daily.drop_warmup(daily.daily_and_diff(job.stats), job.start)


def chosen_daily_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily job with the default per-family aggregate choices of ``custom_daily``."""
    job = readings_job(spark, tables_dir)
    return daily.drop_warmup(daily.custom_daily(job.accepted), job.start)


def meter_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    job = readings_job(spark, tables_dir)
    return daily.meter_gap_days(job.counters())


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All daily metrics of all sensors after warm-up, open days included."""
    return readings_job(spark, tables_dir).report()


def daily_report_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report limited to days closed at the end of the input."""
    return readings_job(spark, tables_dir).report_closed()


def restated_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed days' metrics as published and with late readings counted in."""
    return readings_job(spark, tables_dir).restatement()


def site_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature, consumption and motion of each site and day."""
    job = readings_job(spark, tables_dir)
    return sites.site_daily_profile(job.report(), job.catalog, read_table(spark, tables_dir, "sites"))


def billed_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption of each meter and day without holes, late readings included."""
    job = readings_job(spark, tables_dir)
    meters = job.catalogued.filter("kind = 'cumulative' and error is null").withColumn("day_end", day_end("ts"))
    counters = daily.meter_counters(daily.daily_stats(meters.filter(F.col("day_end") >= F.lit(job.start).cast("timestamp"))))
    return billing.billable_consumption(counters)


def unattended_energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy each site used by day, and how much of it while nobody moved there."""
    job = readings_job(spark, tables_dir)
    energy = job.after_start(job.accepted.filter("kind = 'interval' and family = 'energy'"))
    return presence.energy_without_presence(energy, job.catalogued.filter("kind = 'event'"))


def unusual_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from what their sensor usually reports at that hour of the day."""
    job = readings_job(spark, tables_dir)
    readings = job.catalogued.filter("kind in ('gauge', 'interval') and error is null")
    return unusual.unusual_readings(readings.select(*KEY, "sensor", "ts", "value")).select(*KEY, "sensor", "ts", "value", "usual", "spread")


def repaired_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings from lines with a misspelt sensor, another form of time or a decimal comma."""
    ensure_session(spark)
    return repairs.repair_readings(read_table(spark, tables_dir, "wire_messages"), read_table(spark, tables_dir, "meter_catalog"))


def encoded_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily report rows rendered as keyless lines of the aggregated topic."""
    report = daily_report(spark, tables_dir)
    return report.select(
        "label",
        "day_end",
        F.lit(None).cast("string").alias("out_key"),
        encode_line(F.col("label"), F.col("day_end"), F.col("value")).alias("out_line"),
    )


# Stored tables ----------------------------------------------------------------


def raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogued reading, late or not, as a keyed raw row."""
    return storage.raw_rows(readings_job(spark, tables_dir).classified)


def late_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected readings of energy and water sub-meters, keyed like raw rows."""
    return storage.late_rows(readings_job(spark, tables_dir).classified)


def aggregated_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics of closed days keyed by day end and label."""
    return storage.aggregated_rows(readings_job(spark, tables_dir).report_closed())


def stored_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, aggregated and late rows as one versioned log."""
    job = readings_job(spark, tables_dir)
    return storage.versioned_log(
        storage.raw_rows(job.classified),
        storage.aggregated_rows(job.report_closed()),
        storage.late_rows(job.classified),
    )


def storage_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored-row texts and keys of every record outside ``new_topic``."""
    job = readings_job(spark, tables_dir)
    rows = storage_fields(job.records.filter(F.col("topic") != routing.NEW_TOPIC))
    return rows.select(*KEY, "row_key", "sensor_text", "datetime_text", "value_text")


def latest_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest-version view of the raw table."""
    return storage.latest_versions(raw_log(spark, tables_dir)).select(
        "row_key", "sensor", "ts", "value", "arrival", "versions"
    )


def raw_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four newest versions of each raw row key."""
    return storage.newest_versions(raw_log(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per stored table."""
    job = readings_job(spark, tables_dir)
    return storage.store_counts(
        job.classified, storage.aggregated_rows(job.report_closed()), storage.late_rows(job.classified)
    )


def imported_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The older store's cell export folded into typed records."""
    ensure_session(spark)
    return cells.cells_to_rows(read_table(spark, tables_dir, "store_cells"))


def latest_datetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Greatest datetime text per table of the cell export."""
    ensure_session(spark)
    return cells.latest_datetimes(read_table(spark, tables_dir, "store_cells"))


def merged_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four newest versions of each key of the older store and the new tables together."""
    job = readings_job(spark, tables_dir)
    metrics = job.report_closed().join(routing.catalog_side(job.catalog, ["sensor", "family"]), "sensor")
    closings = small_side(lateness.close_arrivals(job.closing))
    new = migration.new_versions(storage.raw_rows(job.classified), storage.late_rows(job.classified), metrics, closings)
    return migration.merge_versions(migration.old_versions(read_table(spark, tables_dir, "store_cells")), new)


# Feeds over the stored tables -------------------------------------------------------


def _stored(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ReadingsJob]:
    job = readings_job(spark, tables_dir)
    raw = storage.raw_rows(job.classified)
    late = storage.late_rows(job.classified)
    stored = feeds.stored_tables(
        storage.latest_versions(raw),
        storage.aggregated_rows(job.report_closed()),
        storage.latest_versions(late),
    )
    return stored, job


def feed_scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each feed's table at or after its cursor."""
    stored, _ = _stored(spark, tables_dir)
    return feeds.scan_since(stored, read_table(spark, tables_dir, "feed_routes"))


def feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each feed carries: its table, limited to its sensor local names."""
    stored, job = _stored(spark, tables_dir)
    return feeds.route_feeds(stored, read_table(spark, tables_dir, "feed_routes"), job.catalog)


def advanced_cursors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed's cursor after one scan, with scanned and delivered counts."""
    stored, job = _stored(spark, tables_dir)
    return feeds.feed_cursors(stored, read_table(spark, tables_dir, "feed_routes"), job.catalog)


def feed_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON message per feed row."""
    return feeds.feed_messages_json(feed_rows(spark, tables_dir))


# Nightly visits of January 2020, and one after everything has arrived.
NIGHTS = [f"2020-01-{day:02} 00:00:00" for day in range(2, 32)] + ["2020-02-01 00:00:00", polls.LATER]


def polled_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows each feed got from nightly polls that went on from its saved cursor."""
    job = readings_job(spark, tables_dir)
    folder = f"{work_dir(spark)}/polls/{uuid.uuid4().hex}"
    feed_polls = polls.FeedPolls(spark, folder, read_table(spark, tables_dir, "feed_routes"), job.catalog)
    feed_polls.poll(job.written_versions(), NIGHTS)
    return feed_polls.deliveries()


def nightly_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each night changed in the latest-version view of the stored tables."""
    view = polls.LatestView(spark, f"{work_dir(spark)}/views/{uuid.uuid4().hex}")
    view.update(readings_job(spark, tables_dir).written_versions(), NIGHTS)
    return view.changes()


# Dashboard panels over received feed messages ------------------------------------------


def typed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages with typed measurement, value and minute."""
    ensure_session(spark)
    return feeds.read_feed_json(read_table(spark, tables_dir, "feed_messages"))


def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "meter_catalog")


def _sensors_named(spark: SparkSession, tables_dir: str, local_names: list[str]) -> DataFrame:
    cat = _catalog(spark, tables_dir)
    return cat.filter(F.col("local_name").isin(local_names)).select(
        "sensor", F.col("sensor").alias("measurement"), "site_id"
    )


def _route(feed: DataFrame, route: str) -> DataFrame:
    return feed.filter(F.col("route") == route)


SITE_CODE = "B000000"


def site_feed(spark: SparkSession, tables_dir: str, site_code: str = SITE_CODE) -> DataFrame:
    """Feed rows of the sensors of one site (by exact name)."""
    cat = _catalog(spark, tables_dir)
    sites = read_table(spark, tables_dir, "sites").filter(F.col("site_code") == site_code).select("site_id")
    names = cat.join(sites, "site_id", "left_semi").select(F.col("sensor").alias("measurement"))
    return feeds.filter_measurements(typed_feed(spark, tables_dir), names).select(*feeds.FEED_COLUMNS)


def period_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of January 2020."""
    return feeds.filter_time_range(typed_feed(spark, tables_dir)).select(*feeds.FEED_COLUMNS)


def day_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time series per route, measurement and day."""
    return feeds.series_by_day(typed_feed(spark, tables_dir))


def stacked_miac(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Small-appliance meters stacked per site and minute."""
    feed = _route(typed_feed(spark, tables_dir), "live/miac")
    return feeds.stack_series(feed, _sensors_named(spark, tables_dir, ["MiAC1", "MiAC2"]))


def feed_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and total value per route."""
    return feeds.panel_totals(typed_feed(spark, tables_dir))


def hvac1_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of each site's first air-conditioning sub-meter on the HVAC feed."""
    feed = _route(typed_feed(spark, tables_dir), "live/hvac")
    rows = feeds.filter_measurements(feed, _sensors_named(spark, tables_dir, ["HVAC1"]))
    return rows.select("measurement", "ts", "value")


def etot_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total-energy counter readings of January 2020 from the meters feed."""
    feed = _route(typed_feed(spark, tables_dir), "live/meters")
    rows = feeds.filter_measurements(feed, _sensors_named(spark, tables_dir, ["Etot"]))
    rows = feeds.filter_time_range(rows.filter(F.col("value").isNotNull()))
    return rows.select("measurement", "ts", "value")


def temperature_mean_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-mean series of TH1 and TH2 of every site for January 2020."""
    feed = _route(typed_feed(spark, tables_dir), "metrics/all")
    names = feeds.metric_label_names(_sensors_named(spark, tables_dir, ["TH1", "TH2"]), daily.DAY)
    rows = feeds.filter_time_range(feeds.filter_measurements(feed, names))
    return feeds.series(feeds.complete_points(rows), ["measurement"])


def miac_stacked_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stacked small-appliance series for January 2020."""
    rows = feeds.filter_time_range(stacked_miac(spark, tables_dir))
    return feeds.series(rows, ["measurement"], value="stacked")


def temperature_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw temperature series of January 2020, one per measurement on the feed."""
    feed = _route(typed_feed(spark, tables_dir), "live/temperature")
    return feeds.series(feeds.complete_points(feeds.filter_time_range(feed)), ["measurement"])


def late_events_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the late feed, unfiltered."""
    feed = _route(typed_feed(spark, tables_dir), "late/all")
    return feed.select("measurement", "ts", "value", "received")
