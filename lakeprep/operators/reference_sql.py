"""Reference SQL (DuckDB dialect) stating what the export queries return.

Each constant is a complete query over the lake's input tables registered as
views under their own names.  The tests run them in DuckDB and compare the
Spark jobs' results with them; they are an independent statement of the
rules, not the way the jobs compute.
"""

# Lines of each file's earliest delivery, with the final carriage return and
# a leading byte-order mark removed and the fields split and unquoted.
_FILE_LINES = r"""
WITH firsts AS (
  SELECT file_name, min(received_at) AS received_at, min(dataset) AS file_dataset
  FROM export_lines GROUP BY file_name
),
stripped AS (
  SELECT l.file_name, l.dataset, l.line_no, l.text, l.received_at,
         CASE WHEN ends_with(l.text, chr(13)) THEN left(l.text, length(l.text) - 1) ELSE l.text END AS t1
  FROM export_lines l JOIN firsts f ON l.file_name = f.file_name AND l.received_at = f.received_at
),
fl AS (
  SELECT *,
         list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2
                     THEN replace(substr(x, 2, length(x) - 2), '""', '"') ELSE x END) AS fields
  FROM (SELECT *, CASE WHEN starts_with(t1, chr(65279)) THEN substr(t1, 2) ELSE t1 END AS line FROM stripped)
),
hdr AS (
  SELECT f.file_name, f.file_dataset, f.received_at AS first_received_at,
         max(fl.line) FILTER (WHERE fl.line_no = 5) AS header,
         max(fl.fields) FILTER (WHERE fl.line_no = 5) AS hf,
         CASE WHEN regexp_full_match(max(fl.fields) FILTER (WHERE fl.line_no = 3)[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(max(fl.fields) FILTER (WHERE fl.line_no = 3)[2] AS DATE) END AS release_date,
         bool_or(fl.line_no = 1 AND starts_with(fl.text, chr(65279))) AS has_bom,
         bool_and(ends_with(fl.text, chr(13))) AS crlf
  FROM firsts f LEFT JOIN fl ON fl.file_name = f.file_name
  GROUP BY f.file_name, f.file_dataset, f.received_at
),
after_header AS (
  SELECT fl.file_name, fl.dataset, fl.line_no, fl.text, fl.line, fl.fields, hdr.hf, hdr.release_date,
         hdr.first_received_at,
         CASE WHEN fl.line = '' THEN 'blank'
              WHEN fl.line IS NOT DISTINCT FROM hdr.header THEN 'repeated_header'
              WHEN fl.fields[2] IS NULL OR regexp_full_match(fl.fields[2], '\s*') THEN 'no_country_code'
         END AS reason
  FROM fl JOIN hdr ON fl.file_name = hdr.file_name
  WHERE fl.line_no > 5
),
body AS (
  SELECT *, fields[1] AS country_name, fields[2] AS country_code FROM after_header WHERE reason IS NULL
)
"""

_NUMBER = r"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({c} AS DOUBLE) END"

_CLEAN_ROWS = _FILE_LINES + r""",
accepted AS (
  SELECT * FROM hdr
  WHERE hf IS NOT NULL
    AND len(list_filter(range(2010, 2025), lambda y: coalesce(list_position(hf, CAST(y AS VARCHAR)), 0) = 0)) = 0
),
clean AS (
  SELECT b.dataset, b.file_name, b.line_no, b.country_name, b.country_code, CAST(y.yr AS INTEGER) AS year,
         """ + _NUMBER.format(c="b.fields[list_position(b.hf, CAST(y.yr AS VARCHAR))]") + r""" AS value,
         b.release_date, b.first_received_at
  FROM body b JOIN accepted a ON a.file_name = b.file_name
  CROSS JOIN range(2010, 2025) AS y(yr)
)
"""

CLEAN_INDICATOR_EXPORTS_SQL = _CLEAN_ROWS + """
SELECT dataset, file_name, line_no, country_name, country_code, year, value FROM clean
"""

UNPIVOT_ALL_YEARS_SQL = _FILE_LINES + r""",
years AS (
  SELECT file_name, unnest(list_filter(range(1, len(hf) + 1), lambda i: regexp_full_match(hf[i], '[0-9]{4}'))) AS pos, hf
  FROM hdr WHERE hf IS NOT NULL
)
SELECT b.dataset, b.file_name, b.line_no, b.country_name, b.country_code, CAST(y.hf[y.pos] AS INTEGER) AS year,
       """ + _NUMBER.format(c="b.fields[y.pos]") + r""" AS value
FROM body b JOIN years y ON y.file_name = b.file_name
"""

_LATEST = _CLEAN_ROWS + r""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, country_code, year
       ORDER BY release_date DESC NULLS LAST, first_received_at DESC, file_name DESC, line_no DESC) AS rn,
       row_number() OVER (PARTITION BY dataset, country_code, year
       ORDER BY release_date ASC NULLS FIRST, first_received_at ASC, file_name ASC, line_no ASC) AS rn_first
  FROM clean WHERE value IS NOT NULL
),
latest AS (
  SELECT dataset, country_code, year, value, country_name, file_name FROM ranked WHERE rn = 1
)
"""

LATEST_INDICATOR_VALUES_SQL = _LATEST + """
SELECT * FROM latest
"""

VALUE_REVISIONS_SQL = _LATEST + """
SELECT dataset, country_code, year, count(DISTINCT file_name) AS n_files,
       max(value) FILTER (WHERE rn_first = 1) AS first_value,
       max(value) FILTER (WHERE rn = 1) AS latest_value,
       min(value) AS min_value, max(value) AS max_value
FROM ranked GROUP BY dataset, country_code, year HAVING count(DISTINCT file_name) >= 2
"""

EXPORT_HEADER_CHECK_SQL = _FILE_LINES + r""",
yrs AS (
  SELECT file_name,
         list_transform(list_filter(hf, lambda x: regexp_full_match(x, '[0-9]{4}')), lambda x: CAST(x AS INTEGER)) AS ys
  FROM hdr
),
chk AS (
  SELECT h.*, CAST(list_min(y.ys) AS INTEGER) AS first_year, CAST(list_max(y.ys) AS INTEGER) AS last_year,
         CAST(len(y.ys) AS INTEGER) AS n_year_columns
  FROM hdr h JOIN yrs y USING (file_name)
)
SELECT file_name, file_dataset AS dataset, release_date, first_year, last_year, n_year_columns,
       coalesce(hf IS NOT NULL AND first_year IS NOT NULL
         AND hf[1:4] = ['Country Name', 'Country Code', 'Indicator Name', 'Indicator Code']
         AND hf[5:4 + last_year - first_year + 1] = list_transform(range(first_year, last_year + 1), lambda y: CAST(y AS VARCHAR))
         AND (len(hf) = 4 + last_year - first_year + 1
              OR (len(hf) = 5 + last_year - first_year + 1 AND regexp_full_match(hf[len(hf)], '\s*'))), false) AS header_ok,
       coalesce(has_bom, false) AS has_bom, crlf
FROM chk
"""

STRAY_EXPORT_LINES_SQL = _FILE_LINES + """
SELECT file_name, line_no, reason, text FROM after_header WHERE reason IS NOT NULL
"""

REPEATED_BODY_LINES_SQL = _FILE_LINES + """
SELECT file_name, line_no, country_code FROM (
  SELECT file_name, line_no, country_code, line,
         lag(line) OVER (PARTITION BY file_name ORDER BY line_no) AS prev_line
  FROM body)
WHERE line = prev_line
"""

UNKNOWN_COUNTRY_LINES_SQL = _FILE_LINES + """
SELECT file_name, line_no, country_code, country_name FROM body
WHERE country_code NOT IN (SELECT country_code FROM country_meta)
"""

APPROX_DISTINCT_COUNTRIES_SQL = _FILE_LINES + """
SELECT dataset, count(DISTINCT country_code) AS approx_countries FROM body GROUP BY dataset
"""

LATE_EXPORT_FILES_SQL = _FILE_LINES + """
SELECT file_name, file_dataset AS dataset, release_date, first_received_at,
       CAST(date_diff('day', release_date, CAST(first_received_at AS DATE)) AS INTEGER) AS days_late
FROM hdr
WHERE release_date IS NOT NULL AND date_diff('day', release_date, CAST(first_received_at AS DATE)) > 30
"""

GDP_PER_CAPITA_PANEL_SQL = _LATEST + """
SELECT p.country_code, p.year, p.country_name, p.value AS population, g.value AS gdp,
       CASE WHEN p.value <> 0 THEN g.value / p.value END AS gdp_per_capita
FROM latest p JOIN latest g ON p.country_code = g.country_code AND p.year = g.year
WHERE p.dataset = 'population_data' AND g.dataset = 'gdp_data'
"""

FEMALE_POPULATION_SHARE_SQL = _LATEST + """
SELECT t.country_code, t.year, t.value AS total, f.value AS female,
       CASE WHEN t.value <> 0 THEN 100 * f.value / t.value END AS female_share_pct
FROM latest t JOIN latest f ON t.country_code = f.country_code AND t.year = f.year
WHERE t.dataset = 'population_data' AND f.dataset = 'female_population_data'
"""

POPULATION_GROWTH_SQL = _LATEST + """
SELECT c.country_code, c.year, c.value, p.value AS prev_value, c.value - p.value AS change,
       CASE WHEN p.value <> 0 THEN 100 * (c.value / p.value - 1) END AS growth_pct
FROM (SELECT * FROM latest WHERE dataset = 'population_data') c
LEFT JOIN (SELECT * FROM latest WHERE dataset = 'population_data') p
  ON p.country_code = c.country_code AND p.year = c.year - 1
"""

INDICATOR_COVERAGE_SQL = _LATEST + """
SELECT l.dataset, l.year,
       count(DISTINCT l.country_code) FILTER (WHERE m.is_aggregate = false) AS n_countries,
       count(DISTINCT l.country_code) FILTER (WHERE m.is_aggregate = true) AS n_aggregates,
       count(DISTINCT l.country_code) FILTER (WHERE m.country_code IS NULL) AS n_unknown
FROM latest l LEFT JOIN country_meta m ON m.country_code = l.country_code
GROUP BY l.dataset, l.year
"""

REGIONAL_POPULATION_TOTALS_SQL = _LATEST + """
SELECT m.region, l.year, sum(l.value) AS population, count(*) AS n_countries
FROM latest l JOIN country_meta m ON m.country_code = l.country_code
WHERE l.dataset = 'population_data' AND NOT m.is_aggregate AND m.region IS NOT NULL
GROUP BY m.region, l.year
"""

TOP_GDP_COUNTRIES_SQL = _LATEST + """
SELECT CAST(rank AS INTEGER) AS rank, country_code, country_name, value FROM (
  SELECT row_number() OVER (ORDER BY value DESC, country_code ASC) AS rank, country_code, country_name, value
  FROM latest
  WHERE dataset = 'gdp_data' AND year = 2023
    AND country_code IN (SELECT country_code FROM country_meta WHERE NOT is_aggregate))
WHERE rank <= 25
"""

COUNTRY_LATEST_YEAR_SQL = _LATEST + """
SELECT dataset, country_code, max(year) AS latest_year, arg_max(value, year) AS value, count(*) AS n_years
FROM latest GROUP BY dataset, country_code
"""

INCOME_GROUP_MEDIANS_SQL = _LATEST + """
SELECT m.income_group, l.year, median(l.value) AS median, count(*) AS n_countries
FROM latest l JOIN country_meta m ON m.country_code = l.country_code
WHERE l.dataset = 'gdp_per_capita_data' AND NOT m.is_aggregate AND m.income_group IS NOT NULL
GROUP BY m.income_group, l.year
"""

POPULATION_TREND_SLOPE_SQL = _LATEST + """
SELECT country_code, regr_slope(value, year) AS slope, regr_intercept(value, year) AS intercept,
       count(*) AS n_years, avg(value) AS mean_value
FROM latest WHERE dataset = 'population_data'
GROUP BY country_code HAVING count(DISTINCT year) >= 2
"""

APPROX_VALUE_QUANTILES_SQL = _LATEST + """
SELECT dataset, year, count(*) AS n, quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.9) AS p90
FROM latest GROUP BY dataset, year
"""

LATEST_VALUES_WIDE_SQL = _LATEST + """
SELECT dataset, country_code, """ + ",\n       ".join(
    f'max(value) FILTER (WHERE year = {y}) AS "{y}"' for y in range(2010, 2025)
) + """
FROM latest GROUP BY dataset, country_code
"""

# The indicator datasets, in the order of the indicator metadata table.
PANEL_DATASETS = (
    "population_data", "gdp_data", "gdp_per_capita_data", "population_growth_data", "urban_population_data",
    "female_population_data", "life_expectancy_data", "birth_rate_data", "death_rate_data", "inflation_data",
    "exports_data", "imports_data", "unemployment_data", "co2_data", "forest_area_data", "land_area_data",
    "electricity_access_data", "internet_use_data", "literacy_data", "gni_per_capita_data",
)

COUNTRY_YEAR_PANEL_SQL = _LATEST + """
SELECT country_code, year, """ + ",\n       ".join(
    f"max(value) FILTER (WHERE dataset = '{d}') AS {d}" for d in PANEL_DATASETS
) + """
FROM latest GROUP BY country_code, year
"""

_DELIVERIES = """
WITH d AS (
  SELECT file_name, received_at, min(dataset) AS dataset, count(*) AS lines, max(line_no) AS n_lines
  FROM export_lines GROUP BY file_name, received_at
)
"""

REDELIVERED_FILES_SQL = _DELIVERIES + """,
pf AS (
  SELECT file_name, min(dataset) AS dataset, count(*) AS deliveries,
         min(received_at) AS first_received_at, max(received_at) AS last_received_at
  FROM d GROUP BY file_name HAVING count(*) >= 2
),
pairs AS (
  SELECT file_name, line_no, text, count(DISTINCT received_at) AS c
  FROM export_lines WHERE file_name IN (SELECT file_name FROM pf) GROUP BY file_name, line_no, text
)
SELECT pf.file_name, pf.dataset, pf.deliveries, pf.first_received_at, pf.last_received_at,
       min(pairs.c) = pf.deliveries AS identical
FROM pf JOIN pairs ON pairs.file_name = pf.file_name
GROUP BY pf.file_name, pf.dataset, pf.deliveries, pf.first_received_at, pf.last_received_at
"""

UNLISTED_EXPORT_FILES_SQL = """
SELECT file_name, min(dataset) AS dataset, max(line_no) AS n_lines, min(received_at) AS first_received_at
FROM export_lines WHERE file_name NOT IN (SELECT file_name FROM file_manifest)
GROUP BY file_name
"""

DELIVERY_VOLUME_BY_MONTH_SQL = _DELIVERIES + """
SELECT dataset, CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS deliveries,
       count(*) FILTER (WHERE received_at > first_at) AS redeliveries, CAST(sum(lines) AS BIGINT) AS lines
FROM (SELECT *, min(received_at) OVER (PARTITION BY file_name) AS first_at FROM d)
GROUP BY dataset, month
"""

CHECK_MANIFEST_SQL = _DELIVERIES + """
SELECT m.entry_id, m.file_name, m.dataset, s.file_name IS NOT NULL AS present, s.n_lines,
       coalesce(s.deliveries, 0) AS deliveries
FROM file_manifest m
LEFT JOIN (SELECT file_name, max(n_lines) AS n_lines, count(*) AS deliveries FROM d GROUP BY file_name) s
  ON s.file_name = m.file_name
"""

DEDUPE_SAVED_QUERIES_SQL = r"""
SELECT min(query_id) AS query_id, query_name, database_name, count(*) AS copies
FROM saved_queries
GROUP BY query_name, database_name, regexp_replace(sql_text, '[\s;]+$', '')
"""

STAGE_EXPORTS_SQL = """
WITH m AS (
  SELECT file_name, regexp_replace(arg_min(dataset, (listed_at, entry_id)), '/$', '') AS dataset
  FROM file_manifest GROUP BY file_name
),
d AS (SELECT file_name, received_at, count(*) AS n FROM export_lines GROUP BY file_name, received_at),
e AS (SELECT file_name, arg_min(n, received_at) AS n_lines FROM d GROUP BY file_name)
SELECT m.file_name, m.dataset,
       CASE WHEN m.dataset = '' OR starts_with(m.dataset, '/') OR list_contains(string_split(m.dataset, '/'), '..')
            THEN 'refused' WHEN e.file_name IS NULL THEN 'missing' ELSE 'staged' END AS status,
       CASE WHEN m.dataset = '' OR starts_with(m.dataset, '/') OR list_contains(string_split(m.dataset, '/'), '..')
            THEN NULL ELSE e.n_lines END AS n_lines
FROM m LEFT JOIN e ON e.file_name = m.file_name
"""

# Cleaned rows of the files staging lands, under the folder each is staged to.
CLEAN_STAGED_FILES_SQL = _CLEAN_ROWS + """,
m AS (
  SELECT file_name, regexp_replace(arg_min(dataset, (listed_at, entry_id)), '/$', '') AS dataset
  FROM file_manifest GROUP BY file_name
),
staged AS (
  SELECT file_name, dataset FROM m
  WHERE NOT (dataset = '' OR starts_with(dataset, '/') OR list_contains(string_split(dataset, '/'), '..'))
)
SELECT s.dataset, c.file_name, c.line_no, c.country_name, c.country_code, c.year, c.value
FROM clean c JOIN staged s ON s.file_name = c.file_name
"""

ADDRESS_SITE_PAGES_SQL = """
SELECT doc_id, CASE WHEN file_name IS NOT NULL THEN folder || file_name END AS key,
       coalesce(content_type, 'text/html') AS content_type,
       CASE WHEN file_name IS NOT NULL THEN 'https://pages.example.org/' || replace(replace(replace(replace(
         url_encode(folder || file_name), '%2F', '/'), '%7E', '~'), '+', '%20'), '*', '%2A') END AS url
FROM site_pages
"""

PUBLISH_SITE_PAGES_SQL = """
WITH a AS (
  SELECT doc_id, updated_at, content, CASE WHEN file_name IS NOT NULL THEN folder || file_name END AS key,
         coalesce(content_type, 'text/html') AS content_type
  FROM site_pages
),
b AS (
  SELECT *, key IS NULL OR key = '' OR starts_with(key, '/') OR list_contains(string_split(key, '/'), '..')
            OR content IS NULL AS rej
  FROM a
),
w AS (SELECT key, arg_max(doc_id, (updated_at, doc_id)) AS win FROM b WHERE NOT rej GROUP BY key)
SELECT b.doc_id, b.key, b.content_type,
       CASE WHEN b.rej THEN 'rejected' WHEN b.doc_id = w.win THEN 'published' ELSE 'superseded' END AS status,
       CAST(octet_length(b.content) AS BIGINT) AS n_bytes,
       CASE WHEN NOT b.rej AND b.doc_id = w.win THEN 'https://pages.example.org/' || replace(replace(replace(replace(
         url_encode(b.key), '%2F', '/'), '%7E', '~'), '+', '%20'), '*', '%2A') END AS url
FROM b LEFT JOIN w ON w.key = b.key
"""

INFER_EXPORT_SCHEMA_SQL = _FILE_LINES + r""",
hcols AS (
  SELECT file_dataset AS dataset, unnest(hf) AS column_name, unnest(range(1, len(hf) + 1)) AS ordinal
  FROM hdr WHERE hf IS NOT NULL
),
cols AS (
  SELECT dataset, column_name, min(ordinal) AS ordinal FROM hcols
  WHERE NOT regexp_full_match(column_name, '\s*') GROUP BY dataset, column_name
),
cells AS (SELECT dataset, unnest(hf) AS column_name, unnest(fields) AS cell FROM body),
typed AS (
  SELECT dataset, column_name,
         bool_and(regexp_full_match(cell, '[+-]?[0-9]+') AND TRY_CAST(cell AS BIGINT) IS NOT NULL) AS is_int,
         bool_and(regexp_full_match(cell, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS is_num
  FROM cells WHERE column_name IS NOT NULL AND cell IS NOT NULL AND cell <> ''
  GROUP BY dataset, column_name
)
SELECT c.dataset, c.column_name, CAST(c.ordinal AS INTEGER) AS ordinal,
       CASE WHEN t.is_int IS NULL THEN 'string' WHEN t.is_int THEN 'bigint' WHEN t.is_num THEN 'double'
            ELSE 'string' END AS data_type
FROM cols c LEFT JOIN typed t ON t.dataset = c.dataset AND t.column_name = c.column_name
"""

_PREFIXES = """,
pre AS (
  SELECT regexp_replace(dataset, '/$', '') AS dataset, min(table_prefix) AS prefix
  FROM file_manifest WHERE table_prefix IS NOT NULL GROUP BY 1
)
"""

CATALOG_DATASETS_SQL = _CLEAN_ROWS + _PREFIXES + """
SELECT coalesce(pre.prefix, '') || c.dataset AS table_name, c.dataset, count(*) AS row_count,
       CAST(4 AS INTEGER) AS n_columns
FROM clean c LEFT JOIN pre ON pre.dataset = c.dataset
GROUP BY pre.prefix, c.dataset
"""

PREVIEW_CATALOGED_TABLE_SQL = _CLEAN_ROWS + """
SELECT country_name, country_code, year, value FROM clean WHERE dataset = 'population_data'
ORDER BY country_code, year, value NULLS FIRST, country_name
LIMIT 10
"""

INDICATOR_GROWTH_SQL = _LATEST + """
SELECT c.dataset, c.country_code, c.year, c.value, p.value AS prev_value, c.value - p.value AS change,
       CASE WHEN p.value <> 0 THEN 100 * (c.value / p.value - 1) END AS growth_pct
FROM latest c LEFT JOIN latest p
  ON p.dataset = c.dataset AND p.country_code = c.country_code AND p.year = c.year - 1
"""

INDICATOR_CORRELATION_SQL = _LATEST + """
SELECT x.year, count(*) AS n_countries, corr(x.value, y.value) AS correlation
FROM latest x JOIN latest y ON x.country_code = y.country_code AND x.year = y.year
WHERE x.dataset = 'gdp_per_capita_data' AND y.dataset = 'life_expectancy_data'
  AND x.country_code IN (SELECT country_code FROM country_meta WHERE NOT is_aggregate)
GROUP BY x.year
"""

DATASET_RELEASES_SQL = _FILE_LINES + """
SELECT h.file_dataset AS dataset, h.release_date, count(*) AS n_files,
       coalesce((SELECT count(DISTINCT b.country_code) FROM body b JOIN hdr h2 ON h2.file_name = b.file_name
                 WHERE b.dataset = h.file_dataset AND h2.release_date IS NOT DISTINCT FROM h.release_date), 0) AS n_countries,
       min(h.first_received_at) AS first_received_at, max(h.first_received_at) AS last_received_at
FROM hdr h GROUP BY h.file_dataset, h.release_date
"""

INDICATOR_VALUE_HISTORY_SQL = _LATEST + """,
arrivals AS (SELECT DISTINCT dataset, country_code, year, first_received_at AS t FROM ranked),
then_current AS (
  SELECT a.*, r.value, r.file_name
  FROM arrivals a JOIN ranked r
    ON r.dataset = a.dataset AND r.country_code = a.country_code AND r.year = a.year AND r.first_received_at <= a.t
  QUALIFY row_number() OVER (PARTITION BY a.dataset, a.country_code, a.year, a.t ORDER BY r.rn) = 1
),
changed AS (
  SELECT * FROM then_current
  QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY dataset, country_code, year ORDER BY t)
)
SELECT dataset, country_code, year, t AS valid_from,
       lead(t) OVER (PARTITION BY dataset, country_code, year ORDER BY t) AS valid_to, value, file_name
FROM changed
"""

FILL_INDICATOR_GAPS_SQL = _LATEST + """,
spans AS (SELECT dataset, country_code, min(year) AS y0, max(year) AS y1 FROM latest GROUP BY ALL),
years AS (SELECT dataset, country_code, CAST(unnest(range(y0, y1 + 1)) AS INTEGER) AS year FROM spans),
around AS (
  SELECT y.*, l.value,
         (SELECT max(b.year) FROM latest b WHERE b.dataset = y.dataset AND b.country_code = y.country_code AND b.year <= y.year) AS b,
         (SELECT min(a.year) FROM latest a WHERE a.dataset = y.dataset AND a.country_code = y.country_code AND a.year >= y.year) AS a
  FROM years y LEFT JOIN latest l USING (dataset, country_code, year)
)
SELECT r.dataset, r.country_code, r.year,
       coalesce(r.value, p.value + (n.value - p.value) * (r.year - r.b) / (r.a - r.b)) AS value, r.value IS NULL AS filled
FROM around r
JOIN latest p ON p.dataset = r.dataset AND p.country_code = r.country_code AND p.year = r.b
JOIN latest n ON n.dataset = r.dataset AND n.country_code = r.country_code AND n.year = r.a
"""

PUBLISHED_OBJECTS_SQL = """
WITH published AS (SELECT doc_id, key FROM (""" + PUBLISH_SITE_PAGES_SQL + """) WHERE status = 'published')
SELECT p.key, octet_length(s.content) AS n_bytes, sha256(s.content) AS sha256
FROM published p JOIN site_pages s USING (doc_id)
"""
