"""DuckDB reference queries for the CSV and HTML ingestion jobs, run against views named after the source tables.

The tests compare each job's output with its query. Names ending in `_CTE` are shared CTE definitions.
"""

from gatelag.schemas import AIRPORT_HOURS, FLIGHTS, HOURLY_FIELDS, WEATHER_OBS
from gatelag.sources.downloads import COORDINATES, STATION_DETAILS, WEATHER_CSV_NAMES
from gatelag.sources.flight_files import (
    CSV_NAMES,
    LOADED_FIELDS,
    LOADED_TYPES,
    NUMERIC_FIELDS,
    REVIEW_FIELDS,
)
from gatelag.sources.report_pages import HEADINGS, REPORT_TERMS

DECIMAL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
MISSING = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"


def strict_cast_sql(text: str, data_type: str) -> str:
    """Return SQL that strictly casts the expression `text` to `data_type`, yielding null for invalid values."""
    number = f"CASE WHEN regexp_full_match({text}, {DECIMAL}) THEN TRY_CAST(trim({text}) AS DOUBLE) END"
    date_re = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    time_re = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    return {
        "string": text,
        "double": number,
        "int": f"CASE WHEN ({number}) % 1 = 0 THEN TRY_CAST({number} AS INTEGER) END",
        "bigint": f"CASE WHEN ({number}) % 1 = 0 THEN TRY_CAST({number} AS BIGINT) END",
        "date": f"CASE WHEN regexp_full_match({text}, '{date_re}') THEN TRY_CAST({text} AS DATE) END",
        "timestamp": f"CASE WHEN regexp_full_match({text}, '{date_re}T{time_re}') THEN TRY_CAST({text} AS TIMESTAMP) END",
    }[data_type]


def parse_csv_line_sql(line: str) -> str:
    """Return SQL that splits a CSV line into a list of unquoted, unescaped fields."""
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


FILES_CTE = f"""
files AS (
    SELECT file_path, split_part(file_path, '/', 1) AS year_folder,
           regexp_split_to_array(ltrim(csv_text, chr(65279)), '\\r?\\n') AS lines,
           CASE WHEN lines[1] = '' THEN [] ELSE {parse_csv_line_sql("lines[1]")} END AS names
    FROM flight_files
    WHERE ends_with(file_path, '.csv') AND len(string_split(file_path, '/')) > 2
),
headers AS (
    SELECT file_path, year_folder, row_number() OVER natural_order AS file_order, len(names)::INTEGER AS n_columns,
           CASE WHEN len(names) = 0 THEN 'empty'
                WHEN NOT list_has_all(names, ['Year', 'Origin', 'Dest']) THEN 'missing columns'
                WHEN names <> first_value(names) OVER natural_order THEN 'different header'
                ELSE 'ok' END AS verdict
    FROM (SELECT *, list_transform(regexp_extract_all(lower(file_path), '[0-9]+|[^0-9]+'),
                        lambda run: CASE WHEN run[1] BETWEEN '0' AND '9' THEN lpad(run, 40, '0') ELSE run END) AS runs
          FROM files)
    WINDOW natural_order AS (PARTITION BY year_folder ORDER BY runs, file_path)
),
records AS (
    SELECT file_path, year_folder, names, record_no, {parse_csv_line_sql("line")} AS fields
    FROM (SELECT file_path, year_folder, names, unnest(data) AS line, generate_subscripts(data, 1) AS record_no
          FROM (SELECT *, list_filter(lines[2:], lambda line: line <> '') AS data FROM files))
)"""

FLIGHT_FILE_HEADERS = f"WITH {FILES_CTE} SELECT * FROM headers"

_REVIEWED = ", ".join(
    f"nullif(fields[list_position(names, '{csv}')], '') AS {c}"
    for c, csv in REVIEW_FIELDS.items()
)
EXTRACT_FLIGHTS = f"""
WITH {FILES_CTE},
kept AS (
    SELECT file_path, year_folder, record_no, {_REVIEWED}
    FROM records
    WHERE fields[list_position(names, 'Year')] = year_folder
      AND year_folder NOT IN (SELECT year_folder FROM headers WHERE verdict <> 'ok')
)
SELECT airport AS ds_airport,
       CASE WHEN regexp_full_match(kept.year_folder, '[0-9]+') THEN TRY_CAST(kept.year_folder AS INT) END AS ds_year,
       file_path, record_no,
       row_number() OVER (PARTITION BY airport, kept.year_folder ORDER BY file_order, record_no) AS position,
       {", ".join(REVIEW_FIELDS)}
FROM kept JOIN headers USING (file_path) JOIN stations ON airport IN (origin, dest)"""

_TEXTS = ", ".join(
    f"fields[list_position(names, '{csv}')] AS {c}" for c, csv in LOADED_FIELDS.items()
)
_LOADED = ", ".join(
    f"CASE WHEN {c} NOT IN {MISSING} THEN {strict_cast_sql(c, dtype.simpleString())} END AS {c}"
    for c, dtype in LOADED_TYPES.items()
)
LOAD_FLIGHT_FILES = f"""
WITH {FILES_CTE} SELECT file_path, record_no, {_LOADED} FROM (SELECT file_path, record_no, {_TEXTS} FROM records)"""

_KIND = f"""CASE WHEN text IS NULL OR text IN {MISSING} THEN 'missing'
    WHEN regexp_full_match(text, {DECIMAL}) THEN 'numeric'
    WHEN regexp_full_match(lower(text), ' *[+-]?(inf|infinity) *') THEN 'infinite'
    WHEN regexp_full_match(lower(text), ' *(true|false) *') THEN 'boolean' ELSE 'other' END"""

AUDIT_NUMERIC_FIELDS = f"""
WITH {FILES_CTE},
cells AS (
    SELECT year_folder, field_name, fields[list_position(names, field_name)] AS text, {_KIND} AS kind
    FROM (SELECT *, unnest({NUMERIC_FIELDS}) AS field_name FROM records)
)
SELECT year_folder, field_name, count(*) FILTER (kind = 'missing') AS n_missing,
       count(*) FILTER (kind = 'numeric') AS n_numeric, count(*) FILTER (kind = 'infinite') AS n_infinite,
       count(*) FILTER (kind IN ('boolean', 'other')) AS n_failed
FROM cells GROUP BY ALL"""

AUDIT_MIXED_TYPES = f"""
WITH {FILES_CTE},
cells AS (
    SELECT 'flight_files' AS source, unnest(names) AS column_name, unnest(fields) AS text FROM records
    UNION ALL
    SELECT 'weather_obs', unnest({HOURLY_FIELDS}), unnest([{", ".join(HOURLY_FIELDS)}]) FROM weather_obs
)
SELECT source, column_name, count(*) FILTER (kind IN ('numeric', 'infinite')) AS n_number,
       count(*) FILTER (kind = 'boolean') AS n_boolean, count(*) FILTER (kind = 'other') AS n_other
FROM (SELECT *, {_KIND} AS kind FROM cells WHERE column_name <> '')
GROUP BY ALL HAVING sign(n_number) + sign(n_boolean) + sign(n_other) >= 2"""

_POINTS = " + ".join(
    f"{weight} * contains(text, '{term}')::INTEGER"
    for term, weight in REPORT_TERMS.items()
)
_CELLS_BY_HEADING = ", ".join(
    f"first(cell_text ORDER BY column_no) FILTER (column_name = '{heading}') AS {c}"
    for c, heading in HEADINGS.items()
)
_FIGURES = ", ".join(
    strict_cast_sql(f"replace({c}, ',', '')", AIRPORT_HOURS[c].dataType.simpleString())
    + f" AS {c}"
    for c in HEADINGS
)

# Decodes only the two HTML entities used in reports: `&nbsp;` and `&amp;`.
PAGES_CTE = rf"""
page_tables AS (
    SELECT file_path, (generate_subscripts(found, 1) - 1)::INTEGER AS table_no, unnest(found) AS markup
    FROM (SELECT file_path, regexp_extract_all(html, '(?is)<table.*?</table>') AS found FROM report_pages)
),
table_rows AS (
    SELECT file_path, table_no, generate_subscripts(found, 1)::INTEGER AS row_no, unnest(found) AS markup
    FROM (SELECT *, regexp_extract_all(regexp_replace(markup, '(?is)<thead.*?</thead>', ''), '(?is)<tr.*?</tr>')
                     AS found
          FROM page_tables)
    UNION ALL
    SELECT file_path, table_no, 0,
           regexp_extract_all(regexp_extract(markup, '(?is)<thead.*?</thead>'), '(?is)<tr.*?</tr>')[-1] AS header
    FROM page_tables WHERE header IS NOT NULL
),
grid AS (
    SELECT file_path, table_no, row_no, (generate_subscripts(cells, 1) - 1)::INTEGER AS column_no,
           trim(regexp_replace(replace(replace(
               regexp_replace(regexp_replace(unnest(cells), '(?i)<br[^>]*>', ' ', 'g'), '<[^>]*>', '', 'g'),
               '&nbsp;', ' '), '&amp;', '&'), '\s+', ' ', 'g')) AS text
    FROM (SELECT *, flatten(list_transform(regexp_extract_all(markup, '(?is)<t[dh].*?</t[dh]>'), lambda cell:
                        repeat([cell], coalesce(TRY_CAST(regexp_extract(cell, 'colspan="?(\d+)', 1) AS BIGINT), 1))
                    )) AS cells
          FROM table_rows)
),
table_columns AS (
    SELECT file_path, table_no, column_no, text AS column_name
    FROM grid WHERE row_no = 0 AND text <> '' AND text NOT ILIKE 'unnamed%'
    UNION
    SELECT file_path, table_no, column_no, column_no::VARCHAR
    FROM grid ANTI JOIN (SELECT * FROM table_rows WHERE row_no = 0) USING (file_path, table_no)
),
cells AS (
    SELECT file_path, table_no, row_no, column_no, column_name, nullif(text, '') AS cell_text
    FROM grid JOIN table_columns USING (file_path, table_no, column_no) WHERE row_no > 0
),
shapes AS (
    SELECT file_path, table_no, coalesce(n_rows, 0)::INTEGER AS n_rows, coalesce(n_columns, 0)::INTEGER AS n_columns,
           lower(concat_ws(' ', names, first_rows)) AS text
    FROM page_tables
    LEFT JOIN (SELECT file_path, table_no, max(row_no) AS n_rows FROM table_rows GROUP BY ALL)
        USING (file_path, table_no)
    LEFT JOIN (SELECT file_path, table_no, count(*) AS n_columns,
                      string_agg(column_name, ' ' ORDER BY column_no) AS names
               FROM table_columns GROUP BY ALL) USING (file_path, table_no)
    LEFT JOIN (SELECT file_path, table_no, string_agg(cell_text, ' ' ORDER BY row_no, column_no) AS first_rows
               FROM cells WHERE row_no <= 5 GROUP BY ALL) USING (file_path, table_no)
),
scores AS (
    SELECT *, score >= 5 AND row_number() OVER (PARTITION BY file_path ORDER BY score DESC, table_no) = 1 AS chosen
    FROM (SELECT file_path, table_no, n_rows, n_columns,
                 CASE WHEN n_rows = 0 OR n_columns = 0 THEN -100
                      ELSE {_POINTS} + 4 * (n_rows >= 10)::INTEGER + 4 * (n_columns >= 4)::INTEGER END AS score
          FROM shapes)
),
judged_pages AS (
    SELECT file_path, saved_at, CASE WHEN report_date IS NOT NULL THEN name.airport END AS airport, report_date,
           CASE WHEN report_date IS NULL THEN 'bad name'
                WHEN contains(text, 'session expired') THEN 'session expired'
                WHEN contains(text, 'invalid query') THEN 'invalid query'
                WHEN contains(text, 'no records found') THEN 'no records found'
                WHEN file_path NOT IN (SELECT file_path FROM scores) THEN 'no table'
                WHEN file_path NOT IN (SELECT file_path FROM scores WHERE chosen) THEN 'weak table' END AS error
    FROM (SELECT *, {strict_cast_sql("name.day", "date")} AS report_date
          FROM (SELECT *, regexp_replace(lower(html), '\s+', ' ', 'g') AS text,
                       regexp_extract(file_path, '(?:^|/)([A-Z0-9]{{3,4}})_([^/]*)\.html$', ['airport', 'day']) AS name
                FROM report_pages))
),
page_hours AS (
    SELECT file_path, row_no, airport, report_date, {_FIGURES}
    FROM table_rows JOIN scores USING (file_path, table_no) JOIN judged_pages USING (file_path)
    LEFT JOIN (SELECT file_path, table_no, row_no, {_CELLS_BY_HEADING} FROM cells GROUP BY ALL) AS texts
        USING (file_path, table_no, row_no)
    WHERE chosen AND error IS NULL AND row_no > 0 AND texts.report_hour IS DISTINCT FROM 'Total :'
)"""

HTML_TABLE_CELLS = f"WITH {PAGES_CTE} SELECT * FROM cells"
HTML_TABLE_SCORES = f"WITH {PAGES_CTE} SELECT * FROM scores"
EXTRACT_AIRPORT_HOURS = f"WITH {PAGES_CTE} SELECT * FROM page_hours"
PAGE_FAILURES = f"WITH {PAGES_CTE} SELECT * EXCLUDE (saved_at) FROM judged_pages WHERE error IS NOT NULL"

RUNS_CTE = r"""
runs AS (
    SELECT *, CASE WHEN airport IS NULL OR NOT regexp_full_match(airport, '[A-Z0-9]{3,4}') THEN 'bad airport'
                   WHEN end_date < start_date THEN 'bad range' END AS problem
    FROM (SELECT * REPLACE (upper(regexp_replace(airport, '^\s+|\s+$', '', 'g')) AS airport) FROM report_runs)
),
planned AS (
    SELECT run_name, airport, continue_on_error,
           unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS report_date
    FROM runs WHERE problem IS NULL
)"""

MISSING_REPORT_DAYS = f"""
WITH {PAGES_CTE}, {RUNS_CTE}
SELECT airport, report_date, n_runs, count(file_path) AS failed_pages
FROM (SELECT airport, report_date, count(*) AS n_runs FROM planned GROUP BY ALL)
LEFT JOIN judged_pages USING (airport, report_date)
GROUP BY ALL HAVING count(file_path) = count(error)"""

REPORT_RUN_STATUS = f"""
WITH {PAGES_CTE}, {RUNS_CTE},
days AS (
    SELECT planned.*, page.file_path IS NOT NULL AS loads,
           (SELECT count(*) FROM page_hours WHERE page_hours.file_path = page.file_path) AS n_rows,
           min(planned.report_date) FILTER (page.file_path IS NULL) OVER (PARTITION BY run_name) AS first_failure
    FROM planned LEFT JOIN judged_pages AS page ON page.error IS NULL
         AND page.file_path = run_name || '/raw_html/' || planned.airport || '_' || planned.report_date || '.html'
),
visited AS (SELECT * FROM days WHERE continue_on_error OR first_failure IS NULL OR report_date <= first_failure)
SELECT run_name, runs.airport,
       coalesce(problem, CASE WHEN NOT bool_or(loads) THEN 'failed'
                              WHEN bool_and(loads) THEN 'complete' ELSE 'partial' END) AS status,
       CASE WHEN problem IS NULL THEN end_date - start_date + 1 ELSE 0 END AS planned_days,
       count(*) FILTER (loads) AS loaded_days, count(*) FILTER (NOT loads) AS failed_days,
       coalesce(sum(n_rows), 0)::BIGINT AS loaded_rows, min(first_failure) AS resume_from
FROM runs LEFT JOIN visited USING (run_name)
GROUP BY run_name, runs.airport, problem, start_date, end_date"""


def csv_column_sql(name: str, csv_name: str, data_type: str) -> str:
    """Return SQL that looks up a CSV field by its header name, casts it to `data_type` and aliases it as `name`."""
    text = f"fields[list_position(names, '{csv_name}')]"
    return f"CASE WHEN {text} NOT IN {MISSING} THEN {strict_cast_sql(text, data_type)} END AS {name}"


_OBSERVED = [
    csv_column_sql(c, csv, "double" if c in COORDINATES else "string")
    for c, csv in WEATHER_CSV_NAMES.items()
]
OBSERVATIONS_CTE = f"""
station_files AS (
    SELECT file_path, regexp_split_to_array(ltrim(csv_text, chr(65279)), '\\r?\\n') AS lines,
           {parse_csv_line_sql("lines[1]")} AS names, list_filter(lines[2:], lambda line: line <> '') AS data
    FROM weather_files WHERE regexp_full_match(file_path, '[0-9]{{4}}/[0-9]{{11}}[.]csv')
),
observations AS (
    SELECT file_path, record_no, file_path[6:16] AS station, file_path[:4]::INTEGER AS ds_year, {", ".join(_OBSERVED)}
    FROM (SELECT *, {parse_csv_line_sql("line")} AS fields
          FROM (SELECT file_path, names, unnest(data) AS line, generate_subscripts(data, 1) AS record_no
                FROM station_files))
    WHERE obs_time IS NOT NULL
)"""

LOAD_WEATHER_FILES = f"WITH {OBSERVATIONS_CTE} SELECT * FROM observations"

_IMPORTED_TYPES = {
    "flights": {
        field.name: field.dataType.simpleString() for field in FLIGHTS.fields[1:]
    },
    "airport_hours": {
        field.name: field.dataType.simpleString() for field in AIRPORT_HOURS.fields[1:]
    },
    "weather_obs": {
        field.name: field.dataType.simpleString() for field in WEATHER_OBS.fields[1:]
    },
    "stations": dict.fromkeys(["station", "airport", "station_name"], "string")
    | dict.fromkeys(COORDINATES, "double"),
}
_FLIGHT_VALUES = [
    csv_column_sql(c, CSV_NAMES[c], dtype)
    for c, dtype in _IMPORTED_TYPES["flights"].items()
]
_LATEST = [
    f"last({c} ORDER BY file_path, record_no) FILTER ({c} IS NOT NULL) AS {c}"
    for c in STATION_DETAILS
]
_PROFILES = [
    f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count({c}) AS n_filled,
        count(DISTINCT {c}) AS n_distinct,
        coalesce(sum({f"length({c})" if dtype == "string" else c}), 0)::DOUBLE AS total
    FROM imported_{table}"""
    for table, column_types in _IMPORTED_TYPES.items()
    for c, dtype in column_types.items()
]
IMPORT_DOWNLOADS = f"""
WITH {FILES_CTE}, {PAGES_CTE}, {OBSERVATIONS_CTE},
imported_flights AS MATERIALIZED (SELECT {", ".join(_FLIGHT_VALUES)} FROM records),
imported_airport_hours AS MATERIALIZED (
    SELECT airport AS ds_airport, year(report_date) AS ds_year, * REPLACE (report_date::VARCHAR AS report_date)
    FROM page_hours
),
imported_weather_obs AS MATERIALIZED (SELECT * FROM observations),
imported_stations AS MATERIALIZED (
    SELECT station, airport, {", ".join(_LATEST)}
    FROM (SELECT station, airport FROM stations) LEFT JOIN imported_weather_obs USING (station) GROUP BY ALL
)
{" UNION ALL ".join(_PROFILES)}"""
