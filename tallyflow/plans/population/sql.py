"""DuckDB SQL equivalents of the population queries that have an exact expected result."""

GENDERS_AND_NAMES = "SELECT gender, first_name AS user_name FROM first_names"

RENAMED_NAMES = "SELECT first_name AS user_name, gender, birth_year, district, births FROM first_names"

DISTINCT_NAME_ROWS = f"SELECT DISTINCT * FROM ({RENAMED_NAMES})"

_DISTINCT_NAME_COUNT = (
    "(SELECT count(*) FROM (SELECT DISTINCT first_name FROM first_names))"
)

NAME_KEY_COUNTS = f"SELECT count(*) AS total_rows, {_DISTINCT_NAME_COUNT} AS distinct_keys FROM first_names"

DISTINCT_NAMES = """
SELECT first_name AS user_name, gender, birth_year, district, count(*) OVER (PARTITION BY first_name) AS name_rows
FROM first_names
QUALIFY row_number() OVER (
    PARTITION BY first_name ORDER BY gender NULLS FIRST, birth_year NULLS FIRST, district NULLS FIRST) = 1
"""

_INPUT_COUNTS = f"""
SELECT (SELECT count(*) FROM locations) AS location_rows,
       (SELECT count(continent) FROM locations) AS kept_location_rows,
       (SELECT count(*) FROM (SELECT DISTINCT location_name FROM locations WHERE continent IS NOT NULL)) AS countries,
       (SELECT count(*) FROM first_names) AS name_rows,
       {_DISTINCT_NAME_COUNT} AS distinct_names
"""

INPUT_COUNT_AUDIT = f"""
SELECT *, kept_location_rows * distinct_names AS pairs, 0.2::DOUBLE * pairs AS expected_people
FROM ({_INPUT_COUNTS})
"""

LOCATION_WEIGHT_AUDIT = f"""
SELECT *, 0.2::DOUBLE * kept_rows * {_DISTINCT_NAME_COUNT} AS expected_people,
       CASE WHEN kept_rows = 0 THEN 'dropped' WHEN continents > 1 THEN 'ambiguous'
            WHEN kept_rows > 1 THEN 'inflated' ELSE 'ok' END AS verdict
FROM (SELECT location_name AS country, count(continent) AS kept_rows,
             count(*) - count(continent) AS dropped_rows, count(DISTINCT continent) AS continents
      FROM locations GROUP BY location_name)
"""


def _seeded_hash_sql(salt: str, *keys: str) -> str:
    keys_sql = ", ".join(f"coalesce({key}::VARCHAR, '<null>')" for key in keys)
    return f"('0x' || md5(concat_ws('|', '42', '{salt}', {keys_sql}))[:8])::BIGINT"


REPLAYABLE_COUNTRY_REPORT = f"""
WITH people AS (
    SELECT first_name, {_seeded_hash_sql("status", "first_name")} % 3 AS status, {_seeded_hash_sql("dose", "first_name")} % 3 AS doses
    FROM (SELECT DISTINCT first_name FROM first_names)
), places AS (
    SELECT continent, location_name AS country, row_number() OVER (PARTITION BY continent, location_name) AS number
    FROM locations WHERE continent IS NOT NULL
)
SELECT min(continent) FILTER (WHERE country IS NOT NULL) AS continent, country,
       nullif(count(*) FILTER (WHERE status = 0), 0) AS affected,
       nullif(count(*) FILTER (WHERE status = 1), 0) AS dead,
       nullif(count(*) FILTER (WHERE status = 2), 0) AS recovered,
       nullif(count(country) FILTER (WHERE doses = 0), 0) AS not_vaccinated,
       nullif(count(country) FILTER (WHERE doses > 0), 0) AS vaccinated
FROM places JOIN people ON {_seeded_hash_sql("sample", "continent", "country", "number", "first_name")} < 858993459
GROUP BY country
"""
