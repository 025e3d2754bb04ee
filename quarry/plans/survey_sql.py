"""Reference SQL (DuckDB dialect) for the survey jobs, over ``activity_summary``.

The test suite runs these in DuckDB and compares the rows with the Spark jobs.
"""

from __future__ import annotations

# Respondents once each, rows holding a null set aside, labor force only;
# activity columns summed per group by name prefix (first group wins).
_RESPONDENTS = r"""
WITH d AS (SELECT DISTINCT * FROM activity_summary),
clean AS (SELECT * FROM d WHERE COLUMNS(*) IS NOT NULL),
resp AS (
  SELECT tucaseid,
    CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
    CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
    CASE WHEN teage BETWEEN 15 AND 22 THEN 'young'
         WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
    list_sum(list_value(*COLUMNS('^t(01|03|11|1801|1803)'))) AS p_min,
    list_sum(list_value(*COLUMNS('^t(05|1805)'))) AS w_min,
    list_sum(list_value(*COLUMNS('^t(02|04|06|07|08|09|10|12|13|14|15|16|18(0[0246789]|[1-9][0-9]))')))
      AS o_min
  FROM clean WHERE telfs <= 4),
cohort AS (
  SELECT working, sex, age, COUNT(*) AS n, SUM(p_min) AS p, SUM(w_min) AS w, SUM(o_min) AS o
  FROM resp GROUP BY ALL)
"""

RESPONDENT_SUMMARY = _RESPONDENTS + """
SELECT tucaseid, working, sex, age, p_min / 60 AS primaryNeeds, w_min / 60 AS work,
       o_min / 60 AS other
FROM resp"""

# Exact half-up rounding to one decimal of s / (60 n) for s >= 0.
_R = "floor(({s} * 20 + 60 * n) / (120 * n)) / 10"

COHORT_AVERAGES = _RESPONDENTS + f"""
SELECT working, sex, age, {_R.format(s='p')} AS primaryNeeds, {_R.format(s='w')} AS work,
       {_R.format(s='o')} AS other
FROM cohort"""

COHORT_MEANS = _RESPONDENTS + """
SELECT working, sex, age, p / (60 * n) AS primaryNeeds, w / (60 * n) AS work,
       o / (60 * n) AS other
FROM cohort"""

RECONCILE_COHORT_VARIANTS = _RESPONDENTS + """
SELECT working, sex, age, 'OK' AS status FROM cohort"""

JOIN_COHORTS_USING = _RESPONDENTS + f""",
avg AS (
  SELECT working, sex, age, {_R.format(s='p')} AS ap, {_R.format(s='w')} AS aw,
         {_R.format(s='o')} AS ao
  FROM cohort WHERE age = 'active')
SELECT r.tucaseid, r.working, r.sex, r.age, r.p_min / 60 AS primaryNeeds,
       r.w_min / 60 AS work, r.o_min / 60 AS other,
       a.ap AS avg_primaryNeeds, a.aw AS avg_work, a.ao AS avg_other
FROM resp r LEFT JOIN avg a USING (working, sex, age)"""

COMPARE_BY_SEX = _RESPONDENTS + f"""
SELECT sex, {_R.format(s='p')} AS primaryNeeds, {_R.format(s='w')} AS work,
       {_R.format(s='o')} AS other
FROM cohort WHERE working = 'working' AND age = 'active'
ORDER BY work DESC, sex"""

COMPARE_BY_EMPLOYMENT = _RESPONDENTS + f"""
SELECT sex, {_R.format(s='p')} AS primaryNeeds, {_R.format(s='w')} AS work,
       {_R.format(s='o')} AS other, working
FROM cohort WHERE age = 'active' AND sex = 'male'"""

LABEL_RESPONDENTS = """
SELECT DISTINCT tucaseid,
  CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
  CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
  CASE WHEN teage BETWEEN 15 AND 22 THEN 'young'
       WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age
FROM activity_summary"""

CLASSIFY_ACTIVITY_COLUMNS = r"""
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
  CASE WHEN regexp_matches(column_name, '^t(01|03|11|1801|1803)') THEN 'primaryNeeds'
       WHEN regexp_matches(column_name, '^t(05|1805)') THEN 'work'
       WHEN regexp_matches(column_name, '^t(02|04|06|07|08|09|10|12|13|14|15|16|18)') THEN 'other'
  END AS activity_group
FROM information_schema.columns WHERE table_name = 'activity_summary'"""

UNPIVOT_ACTIVITIES = r"""
WITH d AS (SELECT DISTINCT * FROM activity_summary),
src AS (SELECT tucaseid, COLUMNS('^t[0-9]{6}$') FROM d),
u AS (FROM src UNPIVOT INCLUDE NULLS (minutes FOR activity IN (COLUMNS(* EXCLUDE tucaseid))))
SELECT tucaseid, activity,
  CASE WHEN regexp_matches(activity, '^t(01|03|11|1801|1803)') THEN 'primaryNeeds'
       WHEN regexp_matches(activity, '^t(05|1805)') THEN 'work'
       WHEN regexp_matches(activity, '^t(02|04|06|07|08|09|10|12|13|14|15|16|18)') THEN 'other'
  END AS activity_group,
  CAST(minutes AS DOUBLE) AS minutes
FROM u"""

SURVEY_NULL_AUDIT = """
UNPIVOT (SELECT COUNT(*) - COUNT(COLUMNS(*)) FROM activity_summary)
ON COLUMNS(*) INTO NAME column_name VALUE null_cells"""

QUARANTINED_RESPONDENTS = """
WITH d AS (SELECT DISTINCT * FROM activity_summary),
u AS (FROM d UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE tucaseid))))
SELECT tucaseid, CAST(COUNT(*) FILTER (WHERE v IS NULL) AS INTEGER) AS null_columns
FROM u GROUP BY tucaseid HAVING COUNT(*) FILTER (WHERE v IS NULL) > 0"""

DUPLICATE_RESPONDENTS = """
SELECT tucaseid, COUNT(*) AS copies FROM activity_summary GROUP BY 1 HAVING COUNT(*) > 1"""

COHORT_ACTIVITY_MEANS = r"""
WITH d AS (SELECT DISTINCT * FROM activity_summary),
clean AS (SELECT * FROM d WHERE COLUMNS(*) IS NOT NULL),
resp AS (
  SELECT CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
    CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
    CASE WHEN teage BETWEEN 15 AND 22 THEN 'young'
         WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
    COLUMNS('^t(0[1-9]|1[0-6]|18)')
  FROM clean WHERE telfs <= 4),
u AS (UNPIVOT resp ON COLUMNS(* EXCLUDE (working, sex, age)) INTO NAME activity VALUE m)
SELECT working, sex, age, activity,
  CASE WHEN regexp_matches(activity, '^t(01|03|11|1801|1803)') THEN 'primaryNeeds'
       WHEN regexp_matches(activity, '^t(05|1805)') THEN 'work'
       ELSE 'other' END AS activity_group,
  AVG(m) AS mean_minutes
FROM u GROUP BY ALL"""

READ_HEADER_CSV = "SELECT * FROM activity_summary"

WEIGHTED_COHORT_AVERAGES = r"""
WITH d AS (SELECT DISTINCT * FROM activity_summary),
clean AS (SELECT * FROM d WHERE COLUMNS(*) IS NOT NULL),
resp AS (
  SELECT tufnwgtp AS w,
    CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
    CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
    CASE WHEN teage BETWEEN 15 AND 22 THEN 'young'
         WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
    list_sum(list_value(*COLUMNS('^t(01|03|11|1801|1803)'))) AS p_min,
    list_sum(list_value(*COLUMNS('^t(05|1805)'))) AS w_min,
    list_sum(list_value(*COLUMNS('^t(02|04|06|07|08|09|10|12|13|14|15|16|18(0[0246789]|[1-9][0-9]))')))
      AS o_min
  FROM clean WHERE telfs <= 4)
SELECT working, sex, age, COUNT(*) AS respondents, SUM(w) AS weight,
       SUM(w * p_min) / (60 * SUM(w)) AS primaryNeeds, SUM(w * w_min) / (60 * SUM(w)) AS work,
       SUM(w * o_min) / (60 * SUM(w)) AS other
FROM resp GROUP BY ALL"""


COHORT_SUBTOTALS = _RESPONDENTS + f""",
totals AS (
  SELECT CASE GROUPING(working) WHEN 1 THEN 'all' ELSE working END AS working,
         CASE GROUPING(sex) WHEN 1 THEN 'all' ELSE sex END AS sex, CASE GROUPING(age) WHEN 1 THEN 'all' ELSE age END AS age,
         CAST(COUNT(*) AS BIGINT) AS n, SUM(p_min) AS p, SUM(w_min) AS w, SUM(o_min) AS o
  FROM resp GROUP BY CUBE (resp.working, resp.sex, resp.age))
SELECT working, sex, age, n AS respondents, {_R.format(s='p')} AS primaryNeeds, {_R.format(s='w')} AS work, {_R.format(s='o')} AS other
FROM totals WHERE n > 0"""

ACTIVITY_PAIRS = r"""
WITH d AS (SELECT DISTINCT * FROM activity_summary),
clean AS (SELECT * FROM d WHERE COLUMNS(*) IS NOT NULL),
resp AS (SELECT tucaseid, tufnwgtp AS w, COLUMNS('^t[0-9]{6}$') FROM clean),
done AS (SELECT * FROM (UNPIVOT resp ON COLUMNS(* EXCLUDE (tucaseid, w)) INTO NAME activity VALUE m) WHERE m > 0),
own AS (SELECT activity, SUM(w) AS w FROM done GROUP BY activity),
both_done AS (
  SELECT a.activity AS activity_a, b.activity AS activity_b, COUNT(*) AS respondents, SUM(a.w) AS w
  FROM done a JOIN done b ON a.tucaseid = b.tucaseid AND a.activity < b.activity GROUP BY ALL),
everyone AS (SELECT SUM(w) AS total FROM resp)
SELECT activity_a, activity_b, respondents, 100 * p.w / NULLIF(total, 0) AS percent_both,
       p.w * total / NULLIF(a.w * b.w, 0) AS lift
FROM both_done p JOIN own a ON a.activity = activity_a JOIN own b ON b.activity = activity_b, everyone"""
