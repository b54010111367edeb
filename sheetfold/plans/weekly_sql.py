"""DuckDB SQL stating what the weekly datasets hold, over views named like the landing tables.

These statements are an independent, single-machine description of the same rules, used by the
tests to check the Spark plans; they are not used by the jobs themselves.
"""


def count_sql(x: str) -> str:
    """The lenient 32-bit count reading of text ``x`` in DuckDB."""
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND abs(TRY_CAST({t} AS DOUBLE)) < 2147483648 "
            f"THEN CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END)")


def double_sql(x: str) -> str:
    t = f"trim({x})"
    return (f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND NOT isinf(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END)")


def band_code_sql(label: str) -> str:
    parts = f"regexp_split_to_array({label}, '[^A-Za-z0-9]+')"
    lower = double_sql(f"{parts}[1]")
    upper = f"(CASE WHEN {lower} = 90 THEN 90 ELSE {double_sql(f'{parts}[2]')} END)"
    return (f"(CASE WHEN {upper} = 1 THEN 1 WHEN {upper} > 1 AND {upper} <= 14 THEN 2 "
            f"WHEN {upper} > 14 AND {upper} <= 44 THEN 3 WHEN {upper} > 44 AND {upper} <= 64 THEN 4 "
            f"WHEN {upper} > 64 AND {upper} <= 74 THEN 5 WHEN {upper} > 74 AND {upper} <= 84 THEN 6 "
            f"WHEN {upper} > 84 THEN 7 END)")


BAND_LABEL_SQL = "(['<1', '1-14', '15-44', '45-64', '65-74', '75-84', '85<'])"

RECODE_SQL = ("(CASE WHEN label = 'Under 1 year' THEN '<1' WHEN label = '01-14' THEN '1-14' "
              "WHEN label = '85+' THEN '85<' ELSE label END)")

CHOSEN_RELEASES_SQL = """
wanted AS (SELECT * FROM (VALUES ('region', 22), ('age', 20), ('age_gender', 22)) t(dataset, edition)),
cand AS (
  SELECT w.area_code, d.dataset, w.year, w.workbook_id, w.file_name, w.revision, w.published_at
  FROM workbooks w, wanted d
  WHERE w.year BETWEEN 2010 AND 2020
    AND w.file_name = 'publishedweek'
        || CASE WHEN w.year <= 2015 THEN '' WHEN w.year <= 2019 THEN '52' ELSE lpad(CAST(d.edition AS VARCHAR), 2, '0') END
        || CAST(w.year AS VARCHAR) || CASE WHEN w.year <= 2019 THEN '.xls' ELSE '.xlsx' END),
manifest AS (
  SELECT area_code, dataset, year, workbook_id, file_name, revision,
         CASE WHEN year <= 2015 THEN 'Weekly Figures ' ELSE 'Weekly figures ' END || CAST(year AS VARCHAR) AS sheet
  FROM (SELECT *, row_number() OVER (PARTITION BY area_code, dataset, year
                                     ORDER BY revision DESC, published_at DESC, workbook_id DESC) AS rn
        FROM cand) WHERE rn = 1),
disp AS (
  SELECT m.*,
    CASE WHEN e.dataset IS NOT NULL THEN e.header_row ELSE d.header_row END AS header_row,
    CASE WHEN e.dataset IS NOT NULL THEN e.first_row ELSE d.first_row END AS first_row,
    CASE WHEN e.dataset IS NOT NULL THEN e.last_row ELSE d.last_row END AS last_row,
    CASE WHEN e.dataset IS NOT NULL THEN e.gap_first ELSE d.gap_first END AS gap_first,
    CASE WHEN e.dataset IS NOT NULL THEN e.gap_last ELSE d.gap_last END AS gap_last,
    CASE WHEN e.dataset IS NOT NULL THEN e.block_rows ELSE d.block_rows END AS block_rows,
    c.id_col, c.label_col, c.first_value_col
  FROM manifest m
  LEFT JOIN (SELECT DISTINCT * FROM row_layouts WHERE year IS NOT NULL) e ON e.dataset = m.dataset AND e.year = m.year
  LEFT JOIN (SELECT DISTINCT * FROM row_layouts WHERE year IS NULL) d ON d.dataset = m.dataset
  LEFT JOIN column_layouts c ON m.year BETWEEN c.from_year AND c.to_year),
drows AS (SELECT DISTINCT ON (workbook_id, sheet, row_idx) workbook_id, sheet, row_idx, cells FROM sheet_rows),
sec AS (
  SELECT d.*, r.row_idx, r.cells FROM disp d JOIN drows r ON r.workbook_id = d.workbook_id AND r.sheet = d.sheet
  WHERE r.row_idx BETWEEN least(d.header_row, d.first_row) AND d.last_row),
sec2 AS (
  SELECT *,
    max(CASE WHEN row_idx >= header_row THEN len(cells) END) OVER (PARTITION BY workbook_id, dataset) AS width,
    max(CASE WHEN row_idx = header_row THEN cells END) OVER (PARTITION BY workbook_id, dataset) AS header
  FROM sec),
blk AS (
  SELECT *, nullif(trim(cells[label_col]), '') AS label,
    CASE WHEN id_col IS NOT NULL THEN nullif(trim(cells[id_col]), '') END AS id_text,
    greatest(coalesce(width, 0) - first_value_col + 1, 0) AS n_values
  FROM sec2
  WHERE row_idx BETWEEN first_row AND last_row
    AND NOT (gap_first IS NOT NULL AND row_idx BETWEEN gap_first AND coalesce(gap_last, gap_first))),
longc AS (
  SELECT b.workbook_id, b.area_code, b.dataset, b.year, b.row_idx, b.label, b.id_text, b.gap_first, p.pos AS position,
         b.header[b.first_value_col + p.pos - 1] AS header_raw, b.cells[b.first_value_col + p.pos - 1] AS raw
  FROM blk b, LATERAL (SELECT unnest(range(1, b.n_values + 1)) AS pos) p)
"""

WEEKLY_DEATHS_BY_REGION_SQL = "WITH " + CHOSEN_RELEASES_SQL + f""",
dim AS (SELECT DISTINCT area_code, label AS reg_nm, id_text AS reg_id FROM blk WHERE dataset = 'region' AND year = 2020)
SELECT l.area_code, l.label AS reg_nm, {count_sql('l.header_raw')} AS week,
       CAST({count_sql('l.raw')} AS BIGINT) AS deaths, CAST(l.year AS VARCHAR) AS year,
       CASE WHEN l.year = 2020 THEN l.id_text ELSE d.reg_id END AS reg_id
FROM longc l
LEFT JOIN dim d ON l.year < 2020 AND d.area_code = l.area_code AND d.reg_nm IS NOT DISTINCT FROM l.label
WHERE l.dataset = 'region'
"""

WEEKLY_DEATHS_BY_AGE_SQL = "WITH " + CHOSEN_RELEASES_SQL + f""",
a AS (SELECT area_code, year, label, {count_sql('header_raw')} AS week, {count_sql('raw')} AS deaths
      FROM longc WHERE dataset = 'age')
SELECT area_code, {RECODE_SQL} AS age, week, CAST(deaths AS BIGINT) AS deaths, CAST(year AS VARCHAR) AS year
FROM a WHERE year < 2020
UNION ALL
SELECT area_code, {BAND_LABEL_SQL}[code] AS age, week,
       CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths, '2020' AS year
FROM (SELECT *, {band_code_sql('label')} AS code FROM a WHERE year = 2020) g
GROUP BY area_code, code, week
"""

WEEKLY_DEATHS_BY_AGE_GENDER_SQL = "WITH " + CHOSEN_RELEASES_SQL + f""",
a AS (SELECT area_code, year, label, CASE WHEN row_idx < gap_first THEN 'Men' ELSE 'Women' END AS gender,
             {count_sql('header_raw')} AS week, {count_sql('raw')} AS deaths
      FROM longc WHERE dataset = 'age_gender')
SELECT area_code, {RECODE_SQL} AS age, gender, week, CAST(deaths AS BIGINT) AS deaths, CAST(year AS VARCHAR) AS year
FROM a WHERE year < 2020
UNION ALL
SELECT area_code, {BAND_LABEL_SQL}[code] AS age, gender, week,
       CAST(CASE WHEN count(deaths) = count(*) THEN sum(deaths) END AS BIGINT) AS deaths, '2020' AS year
FROM (SELECT *, {band_code_sql('label')} AS code FROM a WHERE year = 2020) g
GROUP BY area_code, gender, code, week
"""
