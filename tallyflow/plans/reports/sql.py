"""DuckDB SQL equivalents of the exact reports."""

from tallyflow.plans.sql import (
    BRANDS,
    BY_BRAND,
    BY_STATUS,
    BY_VACCINATION,
    DOSES,
    GENDERS,
    SPARSE_COUNT_AGGREGATES,
    STATUSES,
    COUNT_AGGREGATES,
    conditional_counts,
    country_report,
    fold,
    parse_whole_number,
)

LISTED_COUNTRIES = """
SELECT location_name AS country, min(continent) AS continent, count(*) AS location_rows,
       max(inhabitants) FILTER (WHERE inhabitants > 0) AS inhabitants
FROM locations WHERE continent IS NOT NULL AND location_name IS NOT NULL GROUP BY location_name
"""

COUNTRY_REPORT = f"""
SELECT if(country IS NULL, NULL, continent) AS continent, country, affected, dead, recovered,
       if(country IS NULL, NULL, not_vaccinated) AS not_vaccinated, if(country IS NULL, NULL, vaccinated) AS vaccinated
FROM ({country_report()})
"""

REPORT_SIXTH_ROW = f"""
SELECT country, {SPARSE_COUNT_AGGREGATES} FROM person_records WHERE country IS NOT NULL
GROUP BY country ORDER BY country LIMIT 1 OFFSET 5
"""

ASOF_REPORT_BACKFILL = f"""
SELECT strftime(day, '%Y%m%d') AS asof_date, country, {SPARSE_COUNT_AGGREGATES}
FROM (SELECT DISTINCT arrived_at::DATE AS day FROM person_records) JOIN person_records ON arrived_at::DATE <= day
WHERE country IS NOT NULL GROUP BY day, country
"""

CONTINENT_ROLLUP_REPORT = f"""
SELECT CASE grouping(continent, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'world' END AS area_kind,
       continent, country, count(*) AS records, {COUNT_AGGREGATES}
FROM person_records GROUP BY ROLLUP (continent, country)
"""

AGE_GENDER_REPORT = f"""
SELECT country, gender, age_from, count(*) AS records, {COUNT_AGGREGATES}
FROM (SELECT * REPLACE (if(gender IN {GENDERS}, gender, NULL) AS gender),
             {parse_whole_number("age")} AS years, if(years BETWEEN 5 AND 85, years // 10 * 10, NULL) AS age_from
      FROM person_records)
GROUP BY country, gender, age_from
"""

OUTCOMES_BY_VACCINE = f"""
WITH outcomes AS (
    SELECT continent, if(med_count = '0', NULL, med) AS med, med_count::INT AS doses, {conditional_counts(BY_STATUS)},
           count(*) FILTER (WHERE status = 'Dead') / count(*) AS death_share
    FROM person_records
    WHERE status IN {STATUSES} AND med_count IN {DOSES} AND (med_count = '0' OR med IN {BRANDS})
    GROUP BY 1, 2, 3
)
SELECT o.*, o.death_share / nullif(base.death_share, 0) AS relative_risk
FROM outcomes o LEFT JOIN outcomes base ON base.doses = 0 AND base.continent IS NOT DISTINCT FROM o.continent
"""

TOP_NAMES_PER_COUNTRY = """
SELECT country, row_number() OVER (PARTITION BY country ORDER BY records DESC, user_name)::INT AS name_rank,
       user_name, records, records / sum(records) OVER (PARTITION BY country) AS share
FROM (SELECT country, user_name, count(*) AS records FROM person_records WHERE user_name <> '' GROUP BY ALL)
QUALIFY name_rank <= 10
"""

STATUS_PIVOT = f"SELECT country, {conditional_counts(BY_STATUS, zero_as_null=True)} FROM person_records GROUP BY country"

VACCINATION_PIVOT = f"SELECT country, {conditional_counts(BY_VACCINATION, zero_as_null=True)} FROM person_records GROUP BY country"

MEDICINE_PIVOT = f"SELECT country, {conditional_counts(BY_BRAND, zero_as_null=True)} FROM person_records GROUP BY country"

ATTACH_MEDICINE_COUNTS = f"""
SELECT record_id, country, user_name, med, covaxin, covishield, sputnik
FROM person_records LEFT JOIN ({MEDICINE_PIVOT}) USING (country)
"""

ATTACH_STATUS_COUNTS = f"""
SELECT record_id, country, status, affected, dead, recovered
FROM person_records LEFT JOIN ({STATUS_PIVOT}) USING (country)
"""

DISCOVERED_CATEGORY_PIVOT = """
WITH grid AS (
    SELECT country, generate_subscripts(categories, 1)::INT AS column_no, unnest(categories) AS category
    FROM (SELECT DISTINCT country, (SELECT list(DISTINCT med ORDER BY med NULLS FIRST) FROM person_records) categories
          FROM person_records)
)
SELECT grid.*, people
FROM grid LEFT JOIN (SELECT country, med, count(*) AS people FROM person_records GROUP BY ALL) cells
    ON cells.country IS NOT DISTINCT FROM grid.country AND med IS NOT DISTINCT FROM category
"""

STATUS_WITH_LISTED_CONTINENT = f"""
SELECT country, continent, affected, dead, recovered
FROM ({LISTED_COUNTRIES}) RIGHT JOIN ({STATUS_PIVOT}) USING (country)
"""

LISTED_COUNTRY_VACCINATIONS = f"""
SELECT country, continent, not_vaccinated, vaccinated
FROM ({LISTED_COUNTRIES}) LEFT JOIN ({VACCINATION_PIVOT}) USING (country)
"""

COUNTRY_COVERAGE_REPORT = f"""
WITH listed AS ({LISTED_COUNTRIES}),
reported AS (SELECT country, count(*) AS records FROM person_records WHERE country IS NOT NULL GROUP BY country)
SELECT coalesce(l.country, r.country) AS country, coalesce(l.location_rows, 0) AS location_rows,
       coalesce(r.records, 0) AS records,
       CASE WHEN l.country IS NULL THEN 'unlisted' WHEN r.country IS NULL THEN 'no_records' ELSE 'both' END AS coverage,
       (SELECT min(s.country) FROM listed s WHERE l.country IS NULL AND {fold("s.country")} = {fold("r.country")})
           AS likely_country
FROM listed l FULL JOIN reported r ON l.country = r.country
"""

COUNTRY_RATES = f"""
SELECT continent, country, inhabitants, records, dead / records AS death_share,
       vaccinated / records AS vaccinated_share, 100000 * dead / inhabitants AS deaths_per_100k,
       rank() OVER (PARTITION BY continent ORDER BY dead / records DESC)::INT AS death_rank
FROM ({LISTED_COUNTRIES})
JOIN (SELECT country, count(*) AS records, {COUNT_AGGREGATES} FROM person_records GROUP BY country) USING (country)
"""
