"""Fragments shared by the DuckDB statements that state report results."""

from __future__ import annotations


def strip(expr: str) -> str:
    """DuckDB: remove leading and trailing characters at or below U+0020."""
    return f"regexp_replace({expr}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def is_int(expr: str) -> str:
    return f"regexp_full_match({expr}, '[+-]?[0-9]+')"


def is_int32(expr: str) -> str:
    return f"({is_int(expr)} AND TRY_CAST({expr} AS HUGEINT) BETWEEN -2147483648 AND 2147483647)"


def is_decimal(expr: str) -> str:
    return f"regexp_full_match({expr}, '[+-]?[0-9]+(\\.[0-9]+)?')"


def month(epoch_col: str) -> str:
    return f"CAST(strftime(make_timestamp({epoch_col} * 1000000), '%Y%m') AS INTEGER)"


MARKER = "PRODUCT_RATING_PREFIX:"

CATALOGUE_PARSED = f"""
catalogue_parsed AS (
  SELECT line_no, line, coalesce(len(f), 0) AS n, {strip('f[1]')} AS id_txt,
         {strip('f[2]')} AS name, {strip('f[5]')} AS image_url,
         {strip('f[6]')} AS categories, {strip('f[7]')} AS tags
  FROM (SELECT line_no, line, string_split(line, '^') AS f FROM catalogue_lines)
), products_sql AS (
  SELECT line_no, CAST(id_txt AS BIGINT) AS product_id, name, image_url, categories, tags
  FROM catalogue_parsed WHERE n >= 7 AND {is_int32('id_txt')}
), current_sql AS (
  SELECT product_id, arg_max(line_no, line_no) AS line_no, arg_max(name, line_no) AS name,
         arg_max(image_url, line_no) AS image_url, arg_max(categories, line_no) AS categories,
         arg_max(tags, line_no) AS tags
  FROM products_sql GROUP BY product_id
)"""

RATING_LINES_PARSED = f"""
rating_parsed AS (
  SELECT line_no, line, coalesce(len(f), 0) AS n, {strip('f[1]')} AS u, {strip('f[2]')} AS p,
         {strip('f[3]')} AS s, {strip('f[4]')} AS t
  FROM (SELECT line_no, line, string_split(line, ',') AS f FROM rating_lines)
), rating_ok AS (
  SELECT *, n >= 4 AND coalesce({is_int32('u')} AND {is_int32('p')} AND {is_decimal('s')}
                     AND {is_int('t')} AND TRY_CAST(t AS BIGINT) IS NOT NULL, false) AS ok
  FROM rating_parsed
)"""

EVENTS_PARSED = f"""
events_sql AS (
  SELECT log_offset AS event_id, CAST(u AS BIGINT) AS user_id, CAST(p AS BIGINT) AS product_id,
         CAST(s AS DOUBLE) AS score, CAST(t AS BIGINT) AS event_ts
  FROM (
    SELECT log_offset, len(f) AS n, {strip('f[1]')} AS u, {strip('f[2]')} AS p,
           {strip('f[3]')} AS s, {strip('f[4]')} AS t
    FROM (SELECT log_offset, string_split(split_part(value, '{MARKER}', 2), '|') AS f
          FROM log_records WHERE value IS NOT NULL AND contains(value, '{MARKER}'))
  )
  WHERE n >= 4 AND {is_int('u')} AND TRY_CAST(u AS BIGINT) IS NOT NULL
    AND {is_int('p')} AND TRY_CAST(p AS BIGINT) IS NOT NULL
    AND {is_decimal('s')} AND {is_int('t')} AND TRY_CAST(t AS BIGINT) IS NOT NULL
)"""

HISTORY_PARSED = f"""
history_sql AS (
  SELECT CAST(ut AS BIGINT) AS user_id, position, CAST(pt AS BIGINT) AS product_id,
         CAST(st AS DOUBLE) AS score
  FROM (
    SELECT substr(list_key, 8) AS ut, CAST(i AS INTEGER) AS position,
           {strip("split_part(entries[i], ':', 1)")} AS pt,
           {strip("substr(entries[i], instr(entries[i], ':') + 1)")} AS st,
           instr(entries[i], ':') AS colon
    FROM (SELECT list_key, entries, unnest(range(1, len(entries) + 1)) AS i FROM history_lists
          WHERE starts_with(list_key, 'userId:'))
  )
  WHERE {is_int('ut')} AND TRY_CAST(ut AS BIGINT) IS NOT NULL AND colon > 0
    AND {is_int('pt')} AND TRY_CAST(pt AS BIGINT) IS NOT NULL AND {is_decimal('st')}
)"""
