"""Check every deterministic query against its reference SQL in DuckDB on typical, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyflow.plans.delivery import audits, open_report, publishing, trends
from tallyflow.plans.delivery import sql as delivery_sql
from tallyflow.plans.inbox import changes, inference, open_schema, scans, validation
from tallyflow.plans.inbox import sql as inbox_sql
from tallyflow.plans.jobs import chain, configurable
from tallyflow.plans.jobs import sql as jobs_sql
from tallyflow.plans.names import spelling
from tallyflow.plans.names import sql as names_sql
from tallyflow.plans.population import inputs, replay
from tallyflow.plans.population import sql as population_sql
from tallyflow.plans.records import archive, distributions, increments, quality, views
from tallyflow.plans.records import sql as records_sql
from tallyflow.plans.reports import breakdowns, country, coverage, pivots
from tallyflow.plans.reports import sql as reports_sql
from tallyflow.plans.store import freshness, history, vacuum
from tallyflow.plans.store import sql as store_sql
from tallyflow.session import overridden
from tallyflow.streaming import arrivals, loader, overdue
from tallyflow.streaming import reports as live_reports
from tallyflow.streaming import sql as streaming_sql
from tests.support import NO_PARTITION_COALESCING, NO_BROADCAST, assert_matches_sql

REFERENCE_SQL = {
    inputs.genders_and_names: population_sql.GENDERS_AND_NAMES,
    inputs.read_names: population_sql.RENAMED_NAMES,
    inputs.distinct_name_rows: population_sql.DISTINCT_NAME_ROWS,
    inputs.distinct_names: population_sql.DISTINCT_NAMES,
    inputs.name_key_counts: population_sql.NAME_KEY_COUNTS,
    inputs.input_count_audit: population_sql.INPUT_COUNT_AUDIT,
    inputs.location_weight_audit: population_sql.LOCATION_WEIGHT_AUDIT,
    replay.replayable_country_report: population_sql.REPLAYABLE_COUNTRY_REPORT,
    country.country_report: reports_sql.COUNTRY_REPORT,
    country.report_sixth_row: reports_sql.REPORT_SIXTH_ROW,
    country.asof_report_backfill: reports_sql.ASOF_REPORT_BACKFILL,
    breakdowns.continent_rollup_report: reports_sql.CONTINENT_ROLLUP_REPORT,
    breakdowns.age_gender_report: reports_sql.AGE_GENDER_REPORT,
    breakdowns.outcomes_by_vaccine: reports_sql.OUTCOMES_BY_VACCINE,
    breakdowns.top_names_per_country: reports_sql.TOP_NAMES_PER_COUNTRY,
    coverage.status_with_listed_continent: reports_sql.STATUS_WITH_LISTED_CONTINENT,
    coverage.listed_country_vaccinations: reports_sql.LISTED_COUNTRY_VACCINATIONS,
    coverage.country_coverage_report: reports_sql.COUNTRY_COVERAGE_REPORT,
    coverage.country_rates: reports_sql.COUNTRY_RATES,
    pivots.status_pivot: reports_sql.STATUS_PIVOT,
    pivots.vaccination_pivot: reports_sql.VACCINATION_PIVOT,
    pivots.medicine_pivot: reports_sql.MEDICINE_PIVOT,
    pivots.discovered_category_pivot: reports_sql.DISCOVERED_CATEGORY_PIVOT,
    pivots.attach_status_counts: reports_sql.ATTACH_STATUS_COUNTS,
    pivots.attach_medicine_counts: reports_sql.ATTACH_MEDICINE_COUNTS,
    views.record_count: records_sql.RECORD_COUNT,
    views.records_preview: records_sql.RECORDS_PREVIEW,
    views.placed_records: records_sql.RECORDS_WITH_CONTINENT,
    views.anonymous_records: records_sql.ANONYMOUS_RECORDS,
    views.typed_records: records_sql.TYPED_RECORDS,
    views.canonical_numbers: records_sql.CANONICAL_NUMBERS,
    views.vaccinated_records: records_sql.VACCINATED_RECORDS,
    views.labelled_records: records_sql.LABELLED_RECORDS,
    views.vaccination_label: records_sql.VACCINATION_LABEL,
    views.record_run_dates: records_sql.RECORD_RUN_DATES,
    views.distinct_people: records_sql.DISTINCT_PEOPLE,
    views.latest_record_per_name: records_sql.LATEST_RECORD_PER_NAME,
    archive.deduplicated_export: records_sql.DEDUPLICATED_EXPORT,
    archive.records_csv_overwrite: records_sql.RECORDS_CSV_OVERWRITE,
    archive.records_by_asof_date: records_sql.RECORDS_BY_ASOF_DATE,
    increments.person_upsert: records_sql.PERSON_UPSERT,
    increments.incremental_report_merge: records_sql.INCREMENTAL_REPORT_MERGE,
    quality.record_validation: records_sql.RECORD_VALIDATION,
    quality.record_column_profile: records_sql.RECORD_COLUMN_PROFILE,
    distributions.attribute_uniformity: records_sql.ATTRIBUTE_UNIFORMITY,
    distributions.attribute_independence: records_sql.ATTRIBUTE_INDEPENDENCE,
    spelling.name_spelling_conflicts: names_sql.NAME_SPELLING_CONFLICTS,
    spelling.unlisted_names: names_sql.UNLISTED_NAMES,
    validation.inbound_file_validation: inbox_sql.INBOUND_FILE_VALIDATION,
    scans.locations_csv_scan: inbox_sql.LOCATIONS_CSV_SCAN,
    inference.csv_type_inference: inbox_sql.CSV_TYPE_INFERENCE,
    open_schema.open_schema_report_load: inbox_sql.OPEN_SCHEMA_REPORT_LOAD,
    publishing.exported_country_report: delivery_sql.COUNTRY_REPORT_CSV_ROUND_TRIP,
    publishing.published_country_report: delivery_sql.COUNTRY_REPORT_CSV_ROUND_TRIP,
    publishing.daily_report_markers: delivery_sql.DAILY_REPORT_MARKERS,
    publishing.publish_daily_reports: delivery_sql.PUBLISH_DAILY_REPORTS,
    publishing.published_report_scan: delivery_sql.PUBLISHED_REPORT_SCAN,
    audits.uploaded_lines_preview: delivery_sql.UPLOADED_LINES_PREVIEW,
    audits.uploaded_line_at: delivery_sql.SIXTH_UPLOADED_LINE,
    audits.report_batch_validation: delivery_sql.REPORT_BATCH_VALIDATION,
    audits.delivery_ledger: delivery_sql.DELIVERY_LEDGER,
    trends.report_long_form: delivery_sql.REPORT_LONG_FORM,
    trends.report_drift: delivery_sql.REPORT_DRIFT,
    trends.report_run_spread: delivery_sql.REPORT_RUN_SPREAD,
    freshness.store_refreshed_from_records: store_sql.STORE_REFRESHED_FROM_RECORDS,
    freshness.stale_store_countries: store_sql.STALE_STORE_COUNTRIES,
    freshness.store_reconciliation: store_sql.STORE_RECONCILIATION,
    history.store_history: store_sql.STORE_HISTORY,
    history.store_load_changes: store_sql.STORE_LOAD_CHANGES,
    history.store_restore: store_sql.STORE_RESTORE,
    chain.daily_reports_to_store: jobs_sql.DAILY_REPORTS_TO_STORE,
    configurable.configurable_category_report: jobs_sql.COUNTS_BY_COUNTRY_AND_GENDER,
    loader.marked_report_load: streaming_sql.MARKED_REPORT_LOAD,
    arrivals.stream_inputs_ready: streaming_sql.STREAM_INPUTS_READY,
    arrivals.ingest_arriving_names: streaming_sql.INGEST_ARRIVING_NAMES,
    live_reports.stream_country_report: streaming_sql.STREAM_COUNTRY_REPORT,
    live_reports.stream_weekly_status: streaming_sql.STREAM_WEEKLY_STATUS,
    overdue.stream_overdue_batches: streaming_sql.STREAM_OVERDUE_BATCHES,
    changes.resent_input_changes: inbox_sql.RESENT_INPUT_CHANGES,
    open_report.discovered_column_report: delivery_sql.DISCOVERED_COLUMN_REPORT,
    vacuum.store_vacuum_plan: store_sql.STORE_VACUUM_PLAN,
}

# These queries use a different code path on large data: salted joins, or windows that span partitions.
SIZE_DEPENDENT_QUERIES = [
    replay.replayable_country_report,
    pivots.attach_medicine_counts,
    pivots.discovered_category_pivot,
    scans.locations_csv_scan,
    open_schema.open_schema_report_load,
    publishing.published_report_scan,
    trends.report_drift,
    trends.report_run_spread,
    freshness.store_reconciliation,
    history.store_history,
    history.store_load_changes,
    history.store_restore,
    loader.marked_report_load,
    changes.resent_input_changes,
    vacuum.store_vacuum_plan,
]


@pytest.fixture(scope="module")
def comparisons(spark, request, empty_dir):
    """Run the selected comparisons concurrently, because queries this small leave most cores idle."""

    def compare(query, data_dir):
        assert_matches_sql(
            query(spark.newSession(), data_dir), data_dir, REFERENCE_SQL[query]
        )

    # PySpark initializes its streaming callbacks on first use, and that initialization is not thread-safe.
    arrivals.stream_inputs_ready(spark, empty_dir)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.obj is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            compare, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_its_sql(comparisons, query, tables):
    comparisons[query, tables].result()


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
def test_query_matches_its_sql_on_large_data_path(spark, awkward_dir, query):
    with overridden(spark, NO_BROADCAST | NO_PARTITION_COALESCING):
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, REFERENCE_SQL[query])
