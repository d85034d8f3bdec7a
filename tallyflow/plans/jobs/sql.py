"""DuckDB SQL for the output tables of the jobs that do not use random sampling."""

from tallyflow.plans.delivery.sql import PUBLISH_DAILY_REPORTS
from tallyflow.plans.sql import (
    BY_BRAND,
    BY_STATUS,
    BY_VACCINATION,
    COUNTS,
    conditional_counts,
)

DAILY_REPORTS_TO_STORE = f"""
SELECT continent, country, {COUNTS}, asof_date::BIGINT AS batch_id FROM ({PUBLISH_DAILY_REPORTS})
QUALIFY row_number() OVER (PARTITION BY country ORDER BY asof_date DESC) = 1
"""


def _category_counts_sql(column: str, conditions: dict[str, str]) -> str:
    unlisted = f"NOT coalesce({' OR '.join(conditions.values())}, false)"
    return conditional_counts(
        {
            f"{column}_{name}": expr
            for name, expr in (conditions | {"unlisted": unlisted}).items()
        }
    )


COUNTS_BY_COUNTRY_AND_GENDER = f"""
SELECT country, gender, nullif(first(continent ORDER BY seen DESC, continent NULLS FIRST), '') AS continent,
       count(*) AS total_rows,
       {_category_counts_sql("status", BY_STATUS)}, {_category_counts_sql("vaccine_status", BY_VACCINATION)}, {_category_counts_sql("med", BY_BRAND)}
FROM (SELECT *, count(*) OVER (PARTITION BY country, gender, continent) AS seen FROM person_records)
WHERE country <> '' AND gender <> '' GROUP BY country, gender
"""
