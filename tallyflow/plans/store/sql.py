"""DuckDB SQL queries for the keyed table."""

from tallyflow.plans.sql import COUNTS, country_report

_VALUES = f"continent, {COUNTS}"

# Shared CTEs: loads (distinct markers), puts (the lines they upsert) and states (puts plus initial rows).
PUTS = """
WITH loads AS (
    SELECT DISTINCT marker_id, batch_id, marked_at FROM ready_markers
), puts AS (
    SELECT * FROM loads JOIN report_lines USING (batch_id)
    WHERE batch_id NOT IN (SELECT batch_id FROM report_lines WHERE coalesce(country, '') = '')
    QUALIFY row_number() OVER (PARTITION BY marker_id, country ORDER BY line_no DESC) = 1
), states AS (
    SELECT * FROM puts UNION ALL BY NAME SELECT * FROM country_store
)"""

LATEST_FIRST = "ORDER BY marked_at DESC NULLS LAST, marker_id DESC"
_LOAD_ORDER_WINDOW = "(PARTITION BY country ORDER BY marked_at NULLS FIRST, marker_id)"
_HAS_CHANGED = " OR ".join(
    f"{name} IS DISTINCT FROM lag({name}) OVER {_LOAD_ORDER_WINDOW}"
    for name in _VALUES.split(", ")
)

STORE_HISTORY = f"""{PUTS}
SELECT country, row_number() OVER {_LOAD_ORDER_WINDOW} AS version_no, batch_id, {_VALUES}, marked_at AS valid_from,
       lead(marked_at) OVER {_LOAD_ORDER_WINDOW} AS valid_to
FROM (SELECT * FROM puts QUALIFY row_number() OVER {_LOAD_ORDER_WINDOW} = 1 OR {_HAS_CHANGED})
"""

STORE_LOAD_CHANGES = f"""{PUTS}, compared AS (
    SELECT marker_id, row_number() OVER {_LOAD_ORDER_WINDOW} = 1 AS is_new, ({_HAS_CHANGED}) AS differs,
           lag(published_at) OVER {_LOAD_ORDER_WINDOW} > published_at AS is_older
    FROM states
)
SELECT marker_id, batch_id, count(is_new) > 0 AS loaded, count(*) FILTER (WHERE is_new) AS inserted,
       count(*) FILTER (WHERE NOT is_new AND differs) AS changed,
       count(*) FILTER (WHERE NOT is_new AND NOT differs) AS unchanged,
       count(*) FILTER (WHERE is_older) AS overwrote_newer
FROM loads LEFT JOIN compared USING (marker_id) GROUP BY marker_id, batch_id
"""

STORE_RESTORE = f"""{PUTS}
SELECT month_end, country, {_VALUES}, batch_id
FROM (SELECT DISTINCT last_day(marked_at) AS month_end FROM loads)
JOIN states ON marked_at IS NULL OR marked_at::DATE <= month_end
QUALIFY row_number() OVER (PARTITION BY month_end, country {LATEST_FIRST}) = 1
"""

STALE_STORE_COUNTRIES = f"""{PUTS}
SELECT country, last_loaded_at, (idle // 86400000000)::INT AS idle_days, loads
FROM (SELECT country, max(marked_at) AS last_loaded_at, count(marker_id) AS loads,
             epoch_us((SELECT max(marked_at) FROM ready_markers)) - epoch_us(max(marked_at)) AS idle
      FROM states GROUP BY country)
WHERE last_loaded_at IS NULL OR idle > 168 * 3600000000
"""

STORE_RECONCILIATION = f"""{PUTS}
SELECT country, stored_batch_id, newest_batch_id,
       CASE WHEN newest_batch_id IS NULL THEN 'unpublished' WHEN is_stored IS NULL THEN 'missing'
            WHEN stored_batch_id = newest_batch_id THEN 'current' ELSE 'behind' END AS verdict
FROM (SELECT country, first(batch_id {LATEST_FIRST}) AS stored_batch_id, true AS is_stored
      FROM states WHERE country <> '' GROUP BY country)
FULL JOIN (SELECT country, first(batch_id ORDER BY published_at DESC, batch_id DESC) AS newest_batch_id
           FROM report_lines WHERE country <> '' GROUP BY country) USING (country)
"""

STORE_REFRESHED_FROM_RECORDS = f"""
WITH report AS (SELECT country, {_VALUES}, NULL::VARCHAR AS remark FROM ({country_report()}) WHERE country <> '')
SELECT * FROM report UNION ALL SELECT * FROM country_store ANTI JOIN report USING (country)
"""

STORE_VACUUM_PLAN = """
WITH cut AS (SELECT max(committed_at) - INTERVAL 168 HOUR AS cutoff FROM store_commits), judged AS (
    SELECT *, committed_at > cutoff
           OR coalesce(lead(committed_at) OVER (PARTITION BY table_id ORDER BY commit_no) > cutoff, true) AS retained
    FROM store_commits, cut
), named AS (
    SELECT table_id, part_no, max(commit_no) AS last_commit_no, bool_or(retained) AS needed
    FROM (SELECT *, unnest(part_nos) AS part_no FROM judged) GROUP BY ALL
)
SELECT table_id, part_no, part_path, part_bytes, last_commit_no, if(needed IS NULL, 'orphaned', 'superseded') AS reason
FROM store_parts LEFT JOIN named USING (table_id, part_no), cut WHERE written_at <= cutoff AND needed IS NOT TRUE
"""
