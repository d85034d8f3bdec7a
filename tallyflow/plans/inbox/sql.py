"""DuckDB SQL equivalents of the inbox queries."""

_FIELD = '(?:"(?:[^"]|"")*"|[^",]*)'

# Shared CTEs: parsed (all lines), headers, and good (valid data lines joined to their file's header).
PARSED_LINES = f"""
WITH parsed AS (
    SELECT *, CASE WHEN line_text <> '' AND regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN
        [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
         FOR f IN regexp_extract_all(line_text || ',', '({_FIELD}),', 1)] END AS fields
    FROM inbound_lines
), headers AS (
    SELECT file_id, fields AS header FROM parsed WHERE line_no = 1 AND fields IS NOT NULL
), good AS (
    SELECT * FROM parsed JOIN headers USING (file_id) WHERE line_no > 1 AND len(fields) = len(header)
)"""


def field(name: str) -> str:
    """Return a SQL expression that selects the first column called ``name`` from a valid line."""
    return f"fields[list_position(header, $${name}$$)]"


def _is_date(expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d"
    return f"(regexp_full_match({expr}, '{pattern}') AND {expr} > '0001' AND TRY_CAST({expr} AS DATE) NOTNULL)"


INBOUND_FILE_VALIDATION = f"""{PARSED_LINES}, judged AS (
    SELECT file_id, run_id, file_name, header,
           CASE WHEN file_name NOT IN ('names.csv', 'locations.csv', 'report.csv') THEN 'unexpected'
                WHEN header IS NULL THEN 'no_header'
                WHEN list_has_all(header, CASE file_name WHEN 'names.csv' THEN ['Gender', 'Child''s First Name']
                                                         WHEN 'locations.csv' THEN ['continent', 'location']
                                                         ELSE ['country'] END) THEN 'ok'
                ELSE 'missing_column' END AS verdict
    FROM inbound_files LEFT JOIN headers USING (file_id)
)
SELECT judged.file_id, run_id, file_name, verdict,
       if(verdict = 'ok', count(*) FILTER (WHERE line_text = ''), NULL) AS blank_lines,
       if(verdict = 'ok', count(*) FILTER (WHERE line_text <> '' AND fields IS NULL), NULL) AS malformed_lines,
       if(verdict = 'ok', count(*) FILTER (WHERE len(fields) <> len(header)), NULL) AS ragged_lines,
       if(verdict = 'ok', count(*) FILTER (WHERE len(fields) = len(header)), NULL) AS good_lines
FROM judged LEFT JOIN parsed ON parsed.file_id = judged.file_id AND line_no > 1
GROUP BY judged.file_id, run_id, file_name, verdict
"""

LOCATIONS_CSV_SCAN = f"""{PARSED_LINES}
SELECT file_id, run_id, line_no, {field("continent")} AS continent, {field("location")} AS country,
       {field("code")} AS location_code,
       if(regexp_full_match({field("inhabitants")}, '[0-9]{{1,18}}'), TRY_CAST({field("inhabitants")} AS BIGINT), NULL)
           AS inhabitants,
       if({_is_date(field("updated"))}, TRY_CAST({field("updated")} AS DATE), NULL) AS updated_on
FROM good JOIN inbound_files USING (file_id)
WHERE file_name = 'locations.csv' AND list_contains(header, 'location') AND continent IS NOT NULL
"""

CSV_TYPE_INFERENCE = rf"""{PARSED_LINES}, columns AS (
    SELECT file_id, generate_subscripts(header, 1)::INT AS column_no, unnest(header) AS column_name FROM headers
), cells AS (
    SELECT * FROM (SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS v FROM good)
    WHERE v IS NOT NULL
)
SELECT file_id, columns.column_no, column_name,
       CASE WHEN count(v) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(v, '[-+]?\d+') AND TRY_CAST(v AS INT) NOTNULL) THEN 'int'
            WHEN bool_and(regexp_full_match(v, '[-+]?\d+') AND TRY_CAST(v AS BIGINT) NOTNULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(v, '[-+]?\d+(\.\d+)?([eE][-+]?\d+)?')) THEN 'double'
            WHEN bool_and({_is_date("v")}) THEN 'date'
            WHEN bool_and({_is_date("v[:10]")} AND regexp_full_match(v[11:], '( ([01]\d|2[0-3])(:[0-5]\d){{2}})?'))
                THEN 'timestamp'
            WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS column_type,
       count(v) AS filled
FROM columns LEFT JOIN cells USING (file_id, column_no) GROUP BY file_id, columns.column_no, column_name
"""

OPEN_SCHEMA_REPORT_LOAD = f"""{PARSED_LINES}, loadable AS (
    SELECT *, {field("country")} AS country FROM good JOIN inbound_files USING (file_id)
    WHERE file_name = 'report.csv' QUALIFY bool_and(country IS NOT NULL) OVER (PARTITION BY file_id)
), items AS (
    SELECT * FROM loadable
    QUALIFY row_number() OVER (PARTITION BY country ORDER BY arrived_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT country, attribute, fields[list_position(header, attribute)] AS attribute_value, file_id
FROM (SELECT *, unnest(list_distinct(header)) AS attribute FROM items)
WHERE attribute <> 'country' AND attribute_value IS NOT NULL
"""

_NAME = field("Child's First Name")

RESENT_INPUT_CHANGES = f"""{PARSED_LINES}, versions AS (
    SELECT run_id, file_name, file_id,
           lag(file_id) OVER (PARTITION BY run_id, file_name ORDER BY arrived_at, file_id) AS previous_file_id
    FROM inbound_files JOIN headers USING (file_id)
    WHERE file_name = 'names.csv' AND list_has_all(header, ['Gender', 'Child''s First Name'])
       OR file_name = 'locations.csv' AND list_has_all(header, ['continent', 'location'])
), entries AS (
    SELECT DISTINCT file_id AS source, NULL::VARCHAR AS continent, {_NAME} AS entry_name
    FROM good JOIN versions USING (file_id) WHERE file_name = 'names.csv'
    UNION ALL
    SELECT file_id, {field("continent")} AS continent, {field("location")}
    FROM good JOIN versions USING (file_id) WHERE file_name = 'locations.csv' AND continent IS NOT NULL
)
SELECT run_id, file_name, file_id, previous_file_id, continent, entry_name,
       count(*) FILTER (WHERE source <> file_id) AS count_before,
       count(*) FILTER (WHERE source = file_id) AS count_after
FROM versions JOIN entries ON source IN (file_id, previous_file_id)
WHERE previous_file_id IS NOT NULL GROUP BY ALL HAVING count_before <> count_after
"""
