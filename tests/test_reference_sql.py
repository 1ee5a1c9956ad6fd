"""Every batch job against its reference SQL in DuckDB, on clean and dirty tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows, data_dir
from sensorlake.plans import jobs
from sensorlake.plans import reference_sql as sql

PAIRS = [
    (jobs.broker_records, sql.BROKER_RECORDS_SQL),
    (jobs.parsed_records, sql.PARSED_RECORDS_SQL),
    (jobs.quarantined_lines, sql.QUARANTINED_LINES_SQL),
    (jobs.event_times, sql.EVENT_TIMES_SQL),
    (jobs.uncatalogued_sensors, sql.UNCATALOGUED_SENSORS_SQL),
    (jobs.readings_by_kind, sql.READINGS_BY_KIND_SQL),
    (jobs.late_flags, sql.LATE_FLAGS_SQL),
    (jobs.day_closings, sql.DAY_CLOSINGS_SQL),
    (jobs.lateness_by_day, sql.LATENESS_BY_DAY_SQL),
    (jobs.temperature_means, sql.TEMPERATURE_MEANS_SQL),
    (jobs.energy_sums, sql.ENERGY_SUMS_SQL),
    (jobs.water_sums, sql.WATER_SUMS_SQL),
    (jobs.motion_counts, sql.MOTION_COUNTS_SQL),
    (jobs.meter_differences, sql.METER_DIFFERENCES_SQL),
    (jobs.unmetered_residuals, sql.UNMETERED_RESIDUALS_SQL),
    (jobs.warmup_dropped, sql.DAILY_REPORT_SQL),
    (jobs.daily_and_differences, sql.DAILY_AND_DIFFERENCES_SQL),
    (jobs.meter_gaps, sql.METER_GAPS_SQL),
    (jobs.daily_report, sql.DAILY_REPORT_SQL),
    (jobs.daily_report_closed, sql.DAILY_REPORT_CLOSED_SQL),
    (jobs.raw_log, sql.RAW_LOG_SQL),
    (jobs.late_log, sql.LATE_LOG_SQL),
    (jobs.aggregated_log, sql.AGGREGATED_LOG_SQL),
    (jobs.stored_log, sql.STORED_LOG_SQL),
    (jobs.storage_texts, sql.STORAGE_TEXTS_SQL),
    (jobs.latest_raw, sql.LATEST_RAW_SQL),
    (jobs.raw_snapshot, sql.RAW_SNAPSHOT_SQL),
    (jobs.table_counts, sql.TABLE_COUNTS_SQL),
    (jobs.imported_cells, sql.IMPORTED_CELLS_SQL),
    (jobs.latest_datetimes, sql.LATEST_DATETIMES_SQL),
    (jobs.typed_feed, sql.TYPED_FEED_SQL),
    (jobs.site_feed, sql.SITE_FEED_SQL),
    (jobs.period_feed, sql.PERIOD_FEED_SQL),
    (jobs.day_series, sql.DAY_SERIES_SQL),
    (jobs.stacked_miac, sql.STACKED_MIAC_SQL),
    (jobs.feed_totals, sql.FEED_TOTALS_SQL),
    (jobs.hvac1_table, sql.HVAC1_TABLE_SQL),
    (jobs.etot_chart, sql.ETOT_CHART_SQL),
    (jobs.temperature_mean_series, sql.TEMPERATURE_MEAN_SERIES_SQL),
    (jobs.miac_stacked_series, sql.MIAC_STACKED_SERIES_SQL),
    (jobs.temperature_series, sql.TEMPERATURE_SERIES_SQL),
    (jobs.late_events_table, sql.LATE_EVENTS_TABLE_SQL),
    (jobs.feed_scans, sql.FEED_SCANS_SQL),
    (jobs.feed_rows, sql.FEED_ROWS_SQL),
    (jobs.advanced_cursors, sql.ADVANCED_CURSORS_SQL),
    (jobs.lateness_by_site, sql.LATENESS_BY_SITE_SQL),
    (jobs.lateness_by_delay, sql.LATENESS_BY_DELAY_SQL),
    (jobs.silent_periods, sql.SILENT_PERIODS_SQL),
    (jobs.restated_days, sql.RESTATED_DAYS_SQL),
    (jobs.site_profiles, sql.SITE_PROFILES_SQL),
    (jobs.merged_store, sql.MERGED_STORE_SQL),
    (jobs.polled_feeds, sql.POLLED_FEEDS_SQL),
    (jobs.nightly_changes, sql.NIGHTLY_CHANGES_SQL),
    (jobs.billed_consumption, sql.BILLED_CONSUMPTION_SQL),
    (jobs.unattended_energy, sql.UNATTENDED_ENERGY_SQL),
    (jobs.unusual_values, sql.UNUSUAL_VALUES_SQL),
    (jobs.repaired_readings, sql.REPAIRED_READINGS_SQL),
]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,reference", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_reference_sql(spark, scale, job, reference):
    tables = data_dir(scale)
    rows = assert_same_rows(job(spark, tables), reference, tables)
    # Two of the appliance panels, the counter chart and energy at sites with motion have no rows in the smallest clean tables.
    assert rows > 0 or scale == "sf0.001" and job in (jobs.stacked_miac, jobs.miac_stacked_series, jobs.etot_chart, jobs.unattended_energy)
