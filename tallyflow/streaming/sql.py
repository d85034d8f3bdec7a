"""DuckDB SQL queries for the expected final state of each stream."""

from tallyflow.plans.inbox.sql import PARSED_LINES, field
from tallyflow.plans.sql import (
    BY_STATUS,
    COUNTS,
    SPARSE_COUNT_AGGREGATES,
    conditional_counts,
    seconds_between,
)
from tallyflow.plans.store.sql import LATEST_FIRST, PUTS
from tallyflow.vocabulary import NAME_HEADER

MARKED_REPORT_LOAD = f"""{PUTS}
SELECT country, continent, {COUNTS}, remark, batch_id FROM states
QUALIFY row_number() OVER (PARTITION BY country {LATEST_FIRST}) = 1
"""

INGEST_ARRIVING_NAMES = f"""{PARSED_LINES}
SELECT file_id, run_id, line_no, {field("Gender")} AS gender, {field(NAME_HEADER)} AS user_name
FROM good JOIN inbound_files USING (file_id)
WHERE file_name = 'names.csv' AND list_has_all(header, ['Gender', $${NAME_HEADER}$$])
"""

STREAM_INPUTS_READY = f"""
SELECT run_id, min(arrived_at) FILTER (WHERE file_name = 'names.csv') AS names_at,
       min(arrived_at) FILTER (WHERE file_name = 'locations.csv') AS locations_at,
       greatest(names_at, locations_at) AS ready_at,
       {seconds_between("least(names_at, locations_at)", "ready_at")} AS wait_seconds
FROM inbound_files GROUP BY run_id HAVING names_at IS NOT NULL AND locations_at IS NOT NULL
"""

STREAM_COUNTRY_REPORT = f"""
SELECT coalesce(min(nullif(continent, '')), min(continent)) AS continent, country, {SPARSE_COUNT_AGGREGATES},
       max(arrived_at) AS last_arrived_at
FROM person_records WHERE country <> '' GROUP BY country
"""

STREAM_WEEKLY_STATUS = f"""
SELECT window_start, country, count(*) AS records, {conditional_counts(BY_STATUS)}
FROM (SELECT *, recorded_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
      FROM (SELECT DISTINCT * FROM person_records)
      WHERE arrived_at BETWEEN recorded_at AND recorded_at + INTERVAL 72 HOUR)
GROUP BY window_start, country
"""

STREAM_OVERDUE_BATCHES = """
SELECT batch_id, published_at, published_at + INTERVAL 1 HOUR AS deadline, first_marked_at
FROM (SELECT batch_id, min(published_at) AS published_at FROM report_lines GROUP BY batch_id)
LEFT JOIN (SELECT batch_id, min(marked_at) AS first_marked_at FROM ready_markers GROUP BY batch_id) USING (batch_id)
WHERE first_marked_at IS NULL OR first_marked_at > deadline
"""
