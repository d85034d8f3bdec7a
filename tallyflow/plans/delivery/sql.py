"""DuckDB reference SQL for the delivery queries."""

from tallyflow.plans.reports.sql import COUNTRY_REPORT
from tallyflow.plans.sql import COUNTS, IS_VACCINATED, country_report, seconds_between

_COALESCED_COUNTS = ", ".join(
    f"coalesce({name}, 0)::HUGEINT AS {name}" for name in COUNTS.split(", ")
)
_ZERO_FILLED_LINES = f"(SELECT * REPLACE ({_COALESCED_COUNTS}) FROM report_lines)"
_LAST_LINES = f"""(
SELECT * FROM {_ZERO_FILLED_LINES} WHERE country <> ''
QUALIFY row_number() OVER (PARTITION BY batch_id, country ORDER BY line_no DESC) = 1)"""
_STATUS_BASE = "if(least(affected, dead, recovered) >= 0, nullif(affected + dead + recovered, 0), NULL)"
_VACCINATION_BASE = "if(least(not_vaccinated, vaccinated) >= 0, nullif(not_vaccinated + vaccinated, 0), NULL)"

COUNTRY_REPORT_CSV_ROUND_TRIP = f"""
SELECT * REPLACE (nullif(continent, '') AS continent, nullif(country, '') AS country) FROM ({COUNTRY_REPORT})
"""

PUBLISH_DAILY_REPORTS = f"""
SELECT part AS asof_date, nullif(continent, '') AS continent, country, {COUNTS}
FROM ({country_report("strftime(arrived_at, '%Y%m%d')")}) WHERE country <> ''
"""

DAILY_REPORT_MARKERS = """
SELECT strftime(arrived_at, '%Y%m%d')::BIGINT AS batch_id, 'data/batch_id=' || batch_id AS data_path,
       count(DISTINCT country) AS declared_rows
FROM person_records WHERE country <> '' GROUP BY batch_id
"""

PUBLISHED_REPORT_SCAN = f"""
SELECT batch_id, line_no, nullif(continent, '') AS continent, nullif(country, '') AS country, {COUNTS}, first_marked_at
FROM report_lines JOIN (SELECT batch_id, min(marked_at) AS first_marked_at FROM ready_markers GROUP BY ALL)
USING (batch_id)
"""

UPLOADED_LINES_PREVIEW = (
    "SELECT * FROM report_lines ORDER BY batch_id, line_no LIMIT 20"
)

SIXTH_UPLOADED_LINE = (
    "SELECT * FROM report_lines ORDER BY batch_id, line_no LIMIT 1 OFFSET 5"
)

REPORT_BATCH_VALIDATION = f"""
SELECT batch_id, count(*) AS line_count, count(*) - count(nullif(country, '')) AS keyless_lines,
       count(nullif(country, '')) - count(DISTINCT nullif(country, '')) AS surplus_lines,
       count(*) FILTER (WHERE least({COUNTS}) < 0) AS negative_lines,
       count(*) FILTER (WHERE affected + dead + recovered <> not_vaccinated + vaccinated) AS uneven_lines,
       keyless_lines + surplus_lines + negative_lines + uneven_lines = 0 AS valid,
       count(*) >= 10 AND bool_and(dead = not_vaccinated) AS mirrored
FROM {_ZERO_FILLED_LINES} GROUP BY batch_id
"""

DELIVERY_LEDGER = f"""
SELECT batch_id, coalesce(lines, 0) AS line_count, coalesce(notices, 0) AS markers, published_at, first_marked_at,
       {seconds_between("published_at", "first_marked_at")} AS wait_seconds,
       CASE WHEN lines IS NULL THEN 'no_data' WHEN notices IS NULL THEN 'unmarked'
            WHEN first_marked_at < published_at THEN 'marked_early'
            WHEN len([n FOR n IN declared IF n <> lines]) > 0 THEN 'row_mismatch' ELSE 'complete' END AS verdict
FROM (SELECT batch_id, count(*) AS lines, max(published_at) AS published_at FROM report_lines GROUP BY ALL)
FULL JOIN (SELECT batch_id, count(DISTINCT marker_id) AS notices, min(marked_at) AS first_marked_at,
                  list(declared_rows) AS declared
           FROM ready_markers GROUP BY ALL) USING (batch_id)
"""

REPORT_LONG_FORM = " UNION ALL ".join(
    f"""
    SELECT batch_id, line_no, country, '{family}' AS family, '{category}' AS category, {count_col}::BIGINT AS people,
           {count_col} / {denominator} AS share
    FROM {_ZERO_FILLED_LINES}"""
    for family, category, count_col, denominator in [
        ("status", "Affected", "affected", _STATUS_BASE),
        ("status", "Dead", "dead", _STATUS_BASE),
        ("status", "Recovered", "recovered", _STATUS_BASE),
        ("vaccination", "Not Vaccinated", "not_vaccinated", _VACCINATION_BASE),
        ("vaccination", "Vaccinated", "vaccinated", _VACCINATION_BASE),
    ]
)

REPORT_DRIFT = f"""
WITH paired AS (
    SELECT country, batch_id, dead, t, lag(batch_id) OVER runs AS previous_batch_id, lag(dead) OVER runs AS dead_before,
           lag(t) OVER runs AS u, (dead + dead_before) / (t + u) AS m
    FROM (SELECT *, {_STATUS_BASE} AS t FROM {_LAST_LINES}) WHERE t IS NOT NULL
    WINDOW runs AS (PARTITION BY country ORDER BY published_at, batch_id)
)
SELECT country, batch_id, previous_batch_id, dead / t AS death_share, dead_before / u AS previous_share,
       (death_share - previous_share) / sqrt(m * (1 - m) * (1 / t + 1 / u)) AS z_score
FROM paired WHERE m > 0 AND m < 1 AND abs(z_score) > 4
"""

REPORT_RUN_SPREAD = f"""
SELECT country, measure, count(*) AS runs, avg(share) AS mean_share, median(share) AS median_share,
       min(share) AS min_share, max(share) AS max_share, stddev_samp(share) AS sd_share
FROM (SELECT country, 'death_share' AS measure, dead / {_STATUS_BASE} AS share FROM {_LAST_LINES}
      UNION ALL SELECT country, 'vaccinated_share', vaccinated / {_VACCINATION_BASE} FROM {_LAST_LINES})
WHERE share IS NOT NULL GROUP BY country, measure
"""

DISCOVERED_COLUMN_REPORT = f"""
WITH people AS (
    SELECT nullif(continent, '') AS continent, nullif(country, '') AS country, nullif(status, '') AS status,
           if({IS_VACCINATED}, 'Vaccinated', 'Not Vaccinated') AS label
    FROM person_records
), cells AS (
    SELECT country, family, value, count(*) AS people
    FROM (SELECT country, unnest([1, 2]) AS family, unnest([status, label]) AS value FROM people) GROUP BY ALL
), titles AS (
    SELECT *, (2 + row_number() OVER (ORDER BY family, value NULLS FIRST))::INT AS column_no
    FROM (SELECT DISTINCT family, value FROM cells)
), lines AS (
    SELECT min(continent) FILTER (WHERE country IS NOT NULL) AS continent, country FROM people GROUP BY country
)
SELECT continent, l.country, column_no, coalesce(t.value, 'null') AS column_name,
       if(l.country IS NULL AND t.family = 2, NULL, c.people) AS people
FROM lines l CROSS JOIN titles t LEFT JOIN cells c
    ON c.country IS NOT DISTINCT FROM l.country AND c.family = t.family AND c.value IS NOT DISTINCT FROM t.value
"""
