"""DuckDB SQL fragments shared across the plan packages."""

STATUSES = "('Affected', 'Dead', 'Recovered')"
BRANDS = "('Covaxin', 'Covishield', 'Sputnik')"
DOSES = "('0', '1', '2')"
GENDERS = "('FEMALE', 'MALE')"
AGES = "(SELECT n::VARCHAR FROM range(5, 86) t(n))"
COUNTS = "affected, dead, recovered, not_vaccinated, vaccinated"


def parse_whole_number(expr: str) -> str:
    """Build SQL that parses ``expr`` as an integer of one to nine digits, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, ' *[0-9]{{1,9}} *') THEN TRY_CAST(trim({expr}, ' ') AS INT) END"


def fold(expr: str) -> str:
    """Build SQL that trims surrounding spaces from ``expr`` and lowercases it."""
    return f"lower(trim({expr}, ' '))"


def seconds_between(start: str, end: str) -> str:
    """Build SQL for the seconds elapsed from ``start`` to ``end``, rounded down."""
    return f"floor((epoch_us({end}) - epoch_us({start})) / 1e6)::BIGINT"


def conditional_counts(conditions: dict[str, str], zero_as_null: bool = False) -> str:
    """Build a select list that counts the rows matching each named condition."""
    template = (
        "nullif(count(*) FILTER (WHERE {}), 0) AS {}"
        if zero_as_null
        else "count(*) FILTER (WHERE {}) AS {}"
    )
    return ", ".join(
        template.format(condition, name) for name, condition in conditions.items()
    )


def country_report(group_expr: str = "NULL") -> str:
    """Build SQL for the counts and most frequent continent by country and ``group_expr`` (aliased as ``part``)."""
    return f"""
    SELECT part, first(continent ORDER BY seen DESC, continent NULLS FIRST) AS continent, country, {SPARSE_COUNT_AGGREGATES}
    FROM (SELECT *, count(*) OVER (PARTITION BY part, country, continent) AS seen
          FROM (SELECT *, {group_expr} AS part FROM person_records))
    GROUP BY part, country"""


IS_VACCINATED = f"coalesce({parse_whole_number('med_count')} > 0, false)"
BY_STATUS = {
    "affected": "status = 'Affected'",
    "dead": "status = 'Dead'",
    "recovered": "status = 'Recovered'",
}
BY_VACCINATION = {"not_vaccinated": f"NOT {IS_VACCINATED}", "vaccinated": IS_VACCINATED}
BY_BRAND = {
    "covaxin": "med = 'Covaxin'",
    "covishield": "med = 'Covishield'",
    "sputnik": "med = 'Sputnik'",
}
COUNT_AGGREGATES = conditional_counts(BY_STATUS | BY_VACCINATION)
SPARSE_COUNT_AGGREGATES = conditional_counts(
    BY_STATUS | BY_VACCINATION, zero_as_null=True
)
