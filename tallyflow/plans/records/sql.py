"""DuckDB SQL equivalents of the exact queries over person records."""

from itertools import combinations

from tallyflow.plans.sql import (
    AGES,
    BRANDS,
    DOSES,
    GENDERS,
    IS_VACCINATED,
    STATUSES,
    COUNT_AGGREGATES,
    parse_whole_number,
)

_ATTRIBUTES = "continent, country, gender, user_name, age, status, med, med_count"
_TEXT_COLUMNS = [*_ATTRIBUTES.split(", "), "remark"]
_LABEL = f"if({IS_VACCINATED}, 'Vaccinated', 'Not Vaccinated') AS vaccine_status"
_EMPTY_AS_NULL = ", ".join(f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS)

RECORD_COUNT = "SELECT count(*) AS records FROM person_records"

RECORDS_PREVIEW = """
SELECT row_number() OVER (ORDER BY record_id)::INT AS row_no, * FROM person_records QUALIFY row_no <= 20
"""

RECORDS_WITH_CONTINENT = "SELECT record_id, continent, country FROM person_records WHERE continent IS NOT NULL"

ANONYMOUS_RECORDS = (
    "SELECT * EXCLUDE (gender, user_name, age, remark) FROM person_records"
)

TYPED_RECORDS = f"""
SELECT * REPLACE ({parse_whole_number("age")} AS age, {parse_whole_number("med_count")} AS med_count)
FROM (SELECT record_id, {_ATTRIBUTES} FROM person_records)
"""

CANONICAL_NUMBERS = f"SELECT record_id, age::VARCHAR AS age, med_count::VARCHAR AS med_count FROM ({TYPED_RECORDS})"

VACCINATED_RECORDS = (
    f"SELECT record_id, med, med_count FROM person_records WHERE {IS_VACCINATED}"
)

LABELLED_RECORDS = f"SELECT record_id, country, status, {_LABEL} FROM person_records"

VACCINATION_LABEL = f"""
SELECT record_id, med_count, {parse_whole_number("med_count")} AS doses, doses::VARCHAR AS doses_text, {_LABEL}
FROM person_records
"""

RECORD_RUN_DATES = (
    "SELECT record_id, strftime(arrived_at, '%Y%m%d') AS asof_date FROM person_records"
)

DISTINCT_PEOPLE = (
    f"SELECT {_ATTRIBUTES}, count(*) AS copies FROM person_records GROUP BY ALL"
)

LATEST_RECORD_PER_NAME = """
SELECT * FROM person_records
QUALIFY row_number() OVER (PARTITION BY user_name ORDER BY arrived_at DESC, record_id DESC) = 1
"""

RECORDS_CSV_ROUND_TRIP = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM person_records"

RECORDS_CSV_OVERWRITE = f"{RECORDS_CSV_ROUND_TRIP} WHERE continent <> ''"

DEDUPLICATED_EXPORT = f"""
SELECT DISTINCT * REPLACE (nullif(country, '') AS country, nullif(status, '') AS status) FROM ({LABELLED_RECORDS})
"""

RECORDS_BY_ASOF_DATE = """
SELECT asof_date, if(asof_date = max(asof_date) OVER (), records, delivered) AS stored_rows, records,
       first_arrived_at, last_arrived_at
FROM (SELECT strftime(arrived_at, '%Y%m%d') AS asof_date, count(*) AS delivered, count(DISTINCT record_id) AS records,
             min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
      FROM person_records GROUP BY ALL)
"""

PERSON_UPSERT = """
SELECT * FROM person_records WHERE country <> '' AND user_name <> ''
QUALIFY row_number() OVER (PARTITION BY country, user_name ORDER BY arrived_at DESC, record_id DESC) = 1
"""

INCREMENTAL_REPORT_MERGE = f"""
SELECT recorded_at::DATE AS recorded_on, country, count(*) AS records, {COUNT_AGGREGATES}, max(arrived_at) AS last_arrived_at
FROM (SELECT DISTINCT * FROM person_records) GROUP BY 1, 2
"""

RECORD_VALIDATION = f"""
SELECT record_id, faults = '' AS valid, nullif(faults, '') AS faults
FROM (SELECT DISTINCT record_id, concat_ws(',',
          if(continent <> '', NULL, 'continent'),
          if(country IN (SELECT location_name FROM locations WHERE continent IS NOT NULL), NULL, 'country'),
          if(user_name <> '', NULL, 'user_name'),
          if(age IN {AGES}, NULL, 'age'),
          if(status IN {STATUSES}, NULL, 'status'),
          if(med IN {BRANDS}, NULL, 'med'),
          if(med_count IN {DOSES}, NULL, 'med_count')) AS faults
      FROM person_records)
"""

RECORD_COLUMN_PROFILE = " UNION ALL ".join(f"""
    (WITH top AS (SELECT {name} AS value, count(*) AS n FROM person_records WHERE {name} IS NOT NULL
                  GROUP BY ALL ORDER BY n DESC, value LIMIT 1)
     SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
            count(*) FILTER (WHERE {name} = '') AS empty_rows, count(DISTINCT {name}) AS distinct_values,
            max(length({name}))::INT AS max_length, (SELECT value FROM top) AS top_value,
            (SELECT n FROM top) AS top_rows
     FROM person_records)""" for name in _TEXT_COLUMNS)

ATTRIBUTE_UNIFORMITY = " UNION ALL ".join(
    f"""
    SELECT country, '{name}' AS attribute, n::BIGINT AS records, count(*)::INT AS values_seen,
           sum((seen - n / {k}) ** 2 / (n / {k})) + ({k} - count(*)) * n / {k} AS chi_square, {k - 1} AS degrees
    FROM (SELECT country, count(*) AS seen, sum(count(*)) OVER (PARTITION BY country) AS n
          FROM person_records WHERE {name} IN {allowed} GROUP BY country, {name})
    GROUP BY country, n"""
    for name, allowed, k in [
        ("status", STATUSES, 3),
        ("med", BRANDS, 3),
        ("med_count", DOSES, 3),
        ("age", AGES, 81),
    ]
)

_ALLOWED = {
    "country": "IS NOT NULL",
    "gender": f"IN {GENDERS}",
    "status": f"IN {STATUSES}",
    "med": f"IN {BRANDS}",
    "med_count": f"IN {DOSES}",
}

ATTRIBUTE_INDEPENDENCE = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS attribute_a, '{b}' AS attribute_b, coalesce(n, 0)::BIGINT AS records,
           if(least(r, c) > 1, greatest(n * (fit - 1), 0), NULL) AS chi_square,
           if(least(r, c) > 1, (r - 1) * (c - 1), NULL) AS degrees,
           sqrt(chi_square / (n * (least(r, c) - 1))) AS cramers_v
    FROM (SELECT sum(seen) AS n, count(DISTINCT a) AS r, count(DISTINCT b) AS c, fsum(seen / of_a * seen / of_b) AS fit
          FROM (SELECT {a} AS a, {b} AS b, count(*) AS seen, sum(count(*)) OVER (PARTITION BY {a}) AS of_a,
                       sum(count(*)) OVER (PARTITION BY {b}) AS of_b
                FROM person_records WHERE {a} {_ALLOWED[a]} AND {b} {_ALLOWED[b]} GROUP BY {a}, {b}))"""
    for a, b in combinations(_ALLOWED, 2)
)
