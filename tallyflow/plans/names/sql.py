"""DuckDB SQL equivalents of the spelling queries."""

from tallyflow.plans.sql import fold

NAME_SPELLING_CONFLICTS = f"""
SELECT {fold("first_name")} AS folded_name, count(*) AS spellings, sum(n)::BIGINT AS name_rows,
       sum(female)::BIGINT AS female_rows, sum(male)::BIGINT AS male_rows,
       first(first_name ORDER BY n DESC, first_name) AS usual_spelling
FROM (SELECT first_name, count(*) AS n, count(*) FILTER (WHERE gender = 'FEMALE') AS female,
             count(*) FILTER (WHERE gender = 'MALE') AS male
      FROM first_names GROUP BY first_name)
WHERE folded_name <> '' GROUP BY folded_name
HAVING spellings > 1 OR (female_rows > 0 AND male_rows > 0)
"""

UNLISTED_NAMES = f"""
SELECT user_name, count(*) AS records, count(DISTINCT country) AS countries, min(arrived_at) AS first_arrived_at,
       EXISTS (SELECT 1 FROM first_names WHERE {fold("first_name")} = {fold("user_name")}) AS respelled
FROM person_records ANTI JOIN first_names ON first_name = user_name
WHERE user_name IS NOT NULL GROUP BY user_name
"""
