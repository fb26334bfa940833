"""Shared DuckDB common-table expressions for the reference SQL of the jobs.

The reference SQL states independently, in plain SQL over the input tables
(``hotel_bookings``, ``weather_messages``, ``stay_baselines``), what each
job returns; tests compare the Spark jobs with it. Fragments are
``name AS (...)`` items joined into one ``WITH`` clause by ``with_ctes``.
"""

from __future__ import annotations


def _date_part(core: str, i: int) -> str:
    return f"CAST(coalesce(nullif(split_part({core}, '-', {i}), ''), '1') AS INTEGER)"


def lenient_date_sql(col: str) -> str:
    """A booking date text read leniently: trimmed yyyy[-M[-d]] naming a real day."""
    core = f"regexp_extract({col}, '^\\s*(\\d{{4}}(?:-\\d{{1,2}}){{0,2}})\\s*$', 1)"
    return (f"(CASE WHEN {core} <> '' THEN TRY_CAST(printf('%s-%02d-%02d', split_part({core}, '-', 1), "
            f"{_date_part(core, 2)}, {_date_part(core, 3)}) AS DATE) END)")


def strict_date_sql(col: str) -> str:
    """An exact yyyy-MM-dd text naming a real day."""
    return f"(CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({col} AS DATE) END)"


def booking_time_sql(col: str) -> str:
    """An exact yyyy-MM-dd HH:mm:ss text naming a real UTC time."""
    return (f"(CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:[0-5]\\d$') "
            f"THEN TRY_STRPTIME({col}, '%Y-%m-%d %H:%M:%S') END)")


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


# Messages decoded; a bare NaN number is marked so DuckDB's parser accepts the document.
MSGS = """msgs AS (
  SELECT decode(key) AS key, decode(value) AS value, CAST("timestamp" AS TIMESTAMP) AS ts,
         "partition" AS part, "offset" AS off,
         regexp_replace(decode(value), ':\\s*NaN\\s*([,}])', ':"__NaN__"\\1', 'g') AS jv
  FROM weather_messages)"""

# Parsed fields: exact names, wrong kinds give null, NaN stays NaN.
PARSED = """parsed AS (
  SELECT key, value, ts, part, off,
    CASE WHEN j IS NOT NULL AND json_type(j, '$.Id') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract_string(j, '$.Id') AS BIGINT) END AS Id,
    json_extract_string(j, '$.wthr_date') AS wthr_date,
    CASE WHEN json_extract_string(j, '$.avg_tmpr_c') = '__NaN__' THEN CAST('NaN' AS DOUBLE)
         WHEN json_type(j, '$.avg_tmpr_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
         THEN CAST(json_extract_string(j, '$.avg_tmpr_c') AS DOUBLE) END AS avg_tmpr_c,
    json_extract_string(j, '$.year') AS "year",
    json_extract_string(j, '$.month') AS "month",
    json_extract_string(j, '$.day') AS "day"
  FROM (SELECT *, CASE WHEN json_valid(jv) AND json_type(jv) = 'OBJECT' THEN jv END AS j FROM msgs))"""

# The latest message per key: greatest time, then offset, then partition.
LATEST = """latest AS (
  SELECT * FROM parsed
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY ts DESC, off DESC, part DESC) = 1)"""

WARM = """warm AS (SELECT key, Id, wthr_date, avg_tmpr_c FROM latest WHERE avg_tmpr_c > 0)"""

BOOKINGS = f"""bk AS (
  SELECT *, {lenient_date_sql('srch_ci')} AS ci_date, {lenient_date_sql('srch_co')} AS co_date
  FROM hotel_bookings)"""

PREPARED = """prep AS (
  SELECT id, srch_ci, srch_co, srch_children_cnt, hotel_id,
         coalesce(srch_children_cnt > 0, false) AS withChildren,
         CAST(co_date - ci_date AS INTEGER) AS durationOfStay,
         CAST(hotel_id AS VARCHAR) || '/' || srch_ci AS key,
         year(ci_date) AS ci_year, month(ci_date) AS ci_month
  FROM bk WHERE ci_date IS NOT NULL)"""


def stay_type_sql(n: str = "durationOfStay", zero_as_long: bool = False) -> str:
    long_cond = f"{n} BETWEEN 15 AND 30" + (f" OR {n} = 0" if zero_as_long else "")
    return (f"CASE WHEN {n} = 1 THEN 'Short Stay' WHEN {n} BETWEEN 2 AND 7 THEN 'Standard Stay' "
            f"WHEN {n} BETWEEN 8 AND 14 THEN 'Standard Extended Stay' WHEN {long_cond} THEN 'Long Stay' "
            f"ELSE 'Erroneous' END")


# Warm stays of every year, classified.
STAYS = f"""stays AS (
  SELECT p.*, w.avg_tmpr_c, {stay_type_sql()} AS stay_type
  FROM prep p JOIN warm w ON p.key = w.key)"""

COUNTS_SELECT = """CAST(count(*) FILTER (WHERE stay_type = 'Erroneous') AS INTEGER) AS erroneous_data_cnt,
  CAST(count(*) FILTER (WHERE stay_type = 'Short Stay') AS INTEGER) AS short_stay_cnt,
  CAST(count(*) FILTER (WHERE stay_type = 'Standard Stay') AS INTEGER) AS standard_stay_cnt,
  CAST(count(*) FILTER (WHERE stay_type = 'Standard Extended Stay') AS INTEGER) AS standard_extended_stay_cnt,
  CAST(count(*) FILTER (WHERE stay_type = 'Long Stay') AS INTEGER) AS long_stay_cnt"""

LABEL_SELECT = """CASE WHEN erroneous_data_cnt > greatest(short_stay_cnt, standard_stay_cnt,
                                          standard_extended_stay_cnt, long_stay_cnt) THEN 'Erroneous'
       WHEN short_stay_cnt = greatest(short_stay_cnt, standard_stay_cnt, standard_extended_stay_cnt, long_stay_cnt) THEN 'Short Stay'
       WHEN standard_stay_cnt = greatest(short_stay_cnt, standard_stay_cnt, standard_extended_stay_cnt, long_stay_cnt) THEN 'Standard Stay'
       WHEN standard_extended_stay_cnt = greatest(short_stay_cnt, standard_stay_cnt, standard_extended_stay_cnt, long_stay_cnt) THEN 'Standard Extended Stay'
       ELSE 'Long Stay' END AS most_popular_stay_type"""

BASE = (MSGS, PARSED, LATEST, WARM, BOOKINGS, PREPARED, STAYS)


def profile_sql(where: str, keys: str = "hotel_id, withChildren", head: str = "") -> str:
    """Profiles of ``stays`` filtered by ``where``, grouped by ``keys``; ``head`` renames leading keys."""
    return (with_ctes(*BASE, f"c AS (SELECT {keys}, {COUNTS_SELECT} FROM stays WHERE {where} GROUP BY {keys})")
            + f"SELECT {head or '*, '}{LABEL_SELECT} FROM c")


def fold_sql(zero_as_long: bool = False, arrival: bool = False) -> str:
    """2017 warm stays folded into stay_baselines (rank or arrival tie rule)."""
    st = stay_type_sql("durationOfStay", zero_as_long)
    seed_first = "CASE WHEN t = incumbent AND added = 0 THEN 1 ELSE 0 END" if arrival else \
        "CASE WHEN t = incumbent THEN 1 ELSE 0 END"
    return with_ctes(*BASE,
        f"""arr AS (SELECT p.hotel_id, p.withChildren, p.id, {st} AS t
                    FROM prep p JOIN warm w ON p.key = w.key WHERE p.ci_year = 2017)""",
        """types(t, rnk) AS (VALUES ('Short Stay', 1), ('Standard Stay', 2), ('Standard Extended Stay', 3),
                                    ('Long Stay', 4), ('Erroneous', 5))""",
        """e AS (SELECT hotel_id, withChildren, t, count(*) AS added, max(id) AS last_id FROM arr GROUP BY ALL)""",
        """k AS (SELECT DISTINCT hotel_id, withChildren FROM e)""",
        f"""grid AS (
          SELECT k.hotel_id, k.withChildren, types.t, types.rnk, coalesce(e.added, 0) AS added, e.last_id,
                 coalesce(s.most_popular_stay_type, 'Erroneous') AS incumbent,
                 coalesce(e.added, 0) + coalesce(CASE types.t
                    WHEN 'Erroneous' THEN s.erroneous_data_cnt WHEN 'Short Stay' THEN s.short_stay_cnt
                    WHEN 'Standard Stay' THEN s.standard_stay_cnt
                    WHEN 'Standard Extended Stay' THEN s.standard_extended_stay_cnt
                    ELSE s.long_stay_cnt END, 0) AS total
          FROM k CROSS JOIN types
          LEFT JOIN e ON e.hotel_id = k.hotel_id AND e.withChildren = k.withChildren AND e.t = types.t
          LEFT JOIN stay_baselines s ON s.hotel_id = k.hotel_id AND s.withChildren = k.withChildren)""",
        f"""ranked AS (SELECT *, {seed_first} AS seed_first FROM grid)""") + f"""
SELECT hotel_id, withChildren,
  CAST(max(total) FILTER (WHERE t = 'Erroneous') AS INTEGER) AS erroneous_data_cnt,
  CAST(max(total) FILTER (WHERE t = 'Short Stay') AS INTEGER) AS short_stay_cnt,
  CAST(max(total) FILTER (WHERE t = 'Standard Stay') AS INTEGER) AS standard_stay_cnt,
  CAST(max(total) FILTER (WHERE t = 'Standard Extended Stay') AS INTEGER) AS standard_extended_stay_cnt,
  CAST(max(total) FILTER (WHERE t = 'Long Stay') AS INTEGER) AS long_stay_cnt,
  first(t ORDER BY total DESC, {'seed_first DESC, last_id' if arrival else 'seed_first DESC, rnk'})
    FILTER (WHERE added > 0 OR t = incumbent) AS most_popular_stay_type
FROM ranked GROUP BY ALL"""
