"""Reference SQL (DuckDB dialect) for the forum and feed jobs.

Each constant states in plain SQL what one job returns, over the table
``post_feed`` registered under its name. The test suite runs them in DuckDB
and compares the rows with the Spark jobs. They share the parsing steps below.
"""

from __future__ import annotations

# The feed parsed once per record: split on every comma after dropping
# trailing empty fields; integers are an optional sign and ASCII digits.
_PARSE = r"""
recs AS (SELECT DISTINCT feed_partition, feed_offset, published_at, value FROM post_feed),
split AS (
  SELECT feed_partition, feed_offset, published_at, value,
         string_split(regexp_replace(value, ',+$', ''), ',') AS f
  FROM recs),
parsed AS (
  SELECT feed_partition, feed_offset, published_at, value, len(f) AS n_fields, f[3] AS f3, f[4] AS f4,
    CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS posting_type,
    CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS id,
    CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS accepted_answer,
    CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS parent_id,
    CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS score,
    NULLIF(f[6], '') AS tags
  FROM split),
checked AS (
  SELECT *, CASE
      WHEN n_fields < 5 THEN 'too_few_fields'
      WHEN posting_type IS NULL OR id IS NULL OR score IS NULL
        OR (f3 <> '' AND accepted_answer IS NULL) OR (f4 <> '' AND parent_id IS NULL)
      THEN 'bad_number' END AS reason
  FROM parsed),
postings AS (
  SELECT feed_partition, feed_offset, posting_type, id, accepted_answer, parent_id, score, tags
  FROM checked WHERE reason IS NULL),
keyed AS (
  SELECT feed_partition, feed_offset,
         CASE posting_type WHEN 1 THEN 'question' ELSE 'answer' END AS role,
         CASE posting_type WHEN 1 THEN id ELSE COALESCE(parent_id, 0) END AS qid,
         id, score, tags, parent_id
  FROM postings WHERE posting_type IN (1, 2)),
postings_k AS (
  SELECT k.*, p.accepted_answer FROM keyed k
  JOIN postings p USING (feed_partition, feed_offset)),
questions AS (SELECT * FROM keyed WHERE role = 'question'),
answers AS (SELECT * FROM keyed WHERE role = 'answer'),
reps AS (
  SELECT qid, score AS question_score, tags FROM (
    SELECT qid, score, tags,
           row_number() OVER (PARTITION BY qid ORDER BY score, tags IS NOT NULL, tags) AS rn
    FROM questions) WHERE rn = 1),
answer_max AS (SELECT qid, MAX(score) AS max_score, COUNT(*) AS answer_rows FROM answers GROUP BY qid),
best AS (
  SELECT r.qid AS id, r.tags, GREATEST(a.max_score, 0) AS high_score
  FROM reps r JOIN answer_max a USING (qid)),
scored AS (
  SELECT id, tags, high_score,
    CASE tags WHEN 'JavaScript' THEN 0 WHEN 'Java' THEN 1 WHEN 'PHP' THEN 2 WHEN 'Python' THEN 3
      WHEN 'C#' THEN 4 WHEN 'C++' THEN 5 WHEN 'Ruby' THEN 6 WHEN 'CSS' THEN 7
      WHEN 'Objective-C' THEN 8 WHEN 'Perl' THEN 9 WHEN 'Scala' THEN 10 WHEN 'Haskell' THEN 11
      WHEN 'MATLAB' THEN 12 WHEN 'Clojure' THEN 13 WHEN 'Groovy' THEN 14 ELSE 1 END AS lang_index
  FROM best),
points AS (SELECT id, CAST(lang_index AS BIGINT) * 50000 AS x, CAST(high_score AS BIGINT) AS y FROM scored),
grid AS (
  SELECT CAST(c AS INTEGER) AS cluster_id, CAST((c // 3) * 50000 AS BIGINT) AS cx,
         CAST(CASE c % 3 WHEN 0 THEN 0 WHEN 1 THEN 10 ELSE 1000 END AS BIGINT) AS cy
  FROM range(45) t(c)),
dist AS (
  SELECT p.id, p.x, p.y, g.cluster_id, (p.x - g.cx) * (p.x - g.cx) + (p.y - g.cy) * (p.y - g.cy) AS d
  FROM points p CROSS JOIN grid g),
nearest AS (
  SELECT id, x, y, cluster_id, d FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY d, cluster_id) AS rn FROM dist)
  WHERE rn = 1)
"""

# Label of a zero-based language index.
_LABEL = ("['JavaScript', 'Java', 'PHP', 'Python', 'C#', 'C++', 'Ruby', 'CSS', 'Objective-C', "
          "'Perl', 'Scala', 'Haskell', 'MATLAB', 'Clojure', 'Groovy'][{i} + 1]")


def _with(body: str) -> str:
    return "WITH " + _PARSE + body


PARSE_POST_LINES = _with("""
SELECT feed_partition, feed_offset, posting_type, id, accepted_answer, parent_id, score, tags
FROM postings""")

MALFORMED_POST_LINES = _with("""
SELECT feed_partition, feed_offset, value, reason FROM checked WHERE reason IS NOT NULL""")

KEYED_POSTINGS = _with("""
SELECT feed_partition, feed_offset, role, qid, id, score, tags FROM keyed""")

JOIN_QUESTIONS_ANSWERS = _with("""
SELECT q.qid, q.feed_partition AS q_partition, q.feed_offset AS q_offset,
       q.score AS question_score, q.tags,
       a.feed_partition AS a_partition, a.feed_offset AS a_offset,
       a.id AS answer_id, a.score AS answer_score
FROM questions q JOIN answers a USING (qid)""")

LOOKUP_THREAD = _with("""
SELECT q.qid, q.feed_partition AS q_partition, q.feed_offset AS q_offset,
       q.score AS question_score, q.tags,
       a.feed_partition AS a_partition, a.feed_offset AS a_offset,
       a.id AS answer_id, a.score AS answer_score
FROM questions q JOIN answers a USING (qid) WHERE q.qid = 999983""")

GROUP_THREADS = _with("""
SELECT r.qid, r.question_score, r.tags, COUNT(*) AS answer_count,
       list_sort(list(a.id)) AS answer_ids
FROM reps r JOIN answers a USING (qid)
GROUP BY r.qid, r.question_score, r.tags""")

BEST_ANSWER_SCORE = _with("SELECT id, tags, high_score FROM best")

COUNT_SCORED = _with("SELECT COUNT(*) AS n FROM best")

ENCODE_LANGUAGE = _with("SELECT id, tags, CAST(lang_index AS INTEGER) AS lang_index FROM scored")

VECTORIZE_QUESTIONS = _with("SELECT id, x, y FROM points")

FILTER_THREADS = _with("""
SELECT qid, COUNT(*) AS answer_count, COUNT(*) FILTER (WHERE score >= 10) AS matching
FROM answers WHERE qid IN (SELECT qid FROM questions)
GROUP BY qid HAVING COUNT(*) FILTER (WHERE score >= 10) > 0""")

ORPHAN_ANSWERS = _with("""
SELECT feed_partition, feed_offset, id, parent_id FROM answers
WHERE qid NOT IN (SELECT qid FROM questions)""")

THREAD_ANSWER_COUNTS = _with("""
SELECT COALESCE(a.answer_rows, 0) AS answer_count, COUNT(*) AS questions
FROM (SELECT DISTINCT qid FROM questions) q LEFT JOIN answer_max a USING (qid)
GROUP BY 1""")

TOP_QUESTIONS_BY_SCORE = _with(f"""
SELECT CAST(row_number() OVER (ORDER BY high_score DESC, id) AS INTEGER) AS rank, id,
       {_LABEL.format(i='lang_index')} AS language, high_score
FROM scored ORDER BY high_score DESC, id LIMIT 100""")

_QUESTION_LANGS = """,
qlang AS (
  SELECT r.qid,
    CASE r.tags WHEN 'JavaScript' THEN 0 WHEN 'Java' THEN 1 WHEN 'PHP' THEN 2 WHEN 'Python' THEN 3
      WHEN 'C#' THEN 4 WHEN 'C++' THEN 5 WHEN 'Ruby' THEN 6 WHEN 'CSS' THEN 7
      WHEN 'Objective-C' THEN 8 WHEN 'Perl' THEN 9 WHEN 'Scala' THEN 10 WHEN 'Haskell' THEN 11
      WHEN 'MATLAB' THEN 12 WHEN 'Clojure' THEN 13 WHEN 'Groovy' THEN 14 ELSE 1 END AS lang_index,
    CASE WHEN a.max_score IS NOT NULL THEN GREATEST(a.max_score, 0) END AS high_score
  FROM reps r LEFT JOIN answer_max a USING (qid))
"""


def _median(source: str, key: str, value: str) -> str:
    # Exact integer median per group: the middle value, or the two middle
    # values' sum halved and truncated toward zero.
    return f"""
  SELECT {key}, n, CAST(CASE WHEN n % 2 = 1 THEN l[(n + 1) // 2]
                        ELSE trunc((l[n // 2] + l[n // 2 + 1]) / 2) END AS BIGINT) AS med
  FROM (SELECT {key}, COUNT(*) AS n, list_sort(list({value})) AS l
        FROM {source} GROUP BY {key})"""


LANGUAGE_SUPPORT_SUMMARY = _with(_QUESTION_LANGS + f""",
med AS ({_median("(SELECT * FROM qlang WHERE high_score IS NOT NULL)", "lang_index", "high_score")})
SELECT CAST(v.i AS INTEGER) AS lang_index, {_LABEL.format(i='v.i')} AS language,
  COUNT(q.qid) AS questions, COUNT(q.high_score) AS answered,
  CASE WHEN COUNT(q.qid) > 0 THEN COUNT(q.high_score) / COUNT(q.qid) END AS answered_share,
  AVG(q.high_score) AS mean_high_score,
  ANY_VALUE(m.med) AS median_high_score
FROM range(15) v(i)
LEFT JOIN qlang q ON q.lang_index = v.i
LEFT JOIN med m ON m.lang_index = v.i
GROUP BY v.i""")

UNANSWERED_BY_LANGUAGE = _with(_QUESTION_LANGS + f"""
SELECT CAST(lang_index AS INTEGER) AS lang_index, {_LABEL.format(i='lang_index')} AS language,
       COUNT(*) AS unanswered
FROM qlang WHERE high_score IS NULL GROUP BY lang_index""")

MEDIAN_SCORE_BY_LANGUAGE = _with(f""",
med AS ({_median("scored", "lang_index", "high_score")})
SELECT CAST(lang_index AS INTEGER) AS lang_index, {_LABEL.format(i='lang_index')} AS language,
       n AS questions, med AS median_score
FROM med""")

DOMINANT_LANGUAGE_BY_SCORE = _with(f""",
counts AS (SELECT high_score, lang_index, COUNT(*) AS c FROM scored GROUP BY 1, 2),
ranked AS (
  SELECT *, SUM(c) OVER (PARTITION BY high_score) AS size,
         row_number() OVER (PARTITION BY high_score ORDER BY c DESC, lang_index) AS rn
  FROM counts)
SELECT high_score, CAST(size AS BIGINT) AS size, {_LABEL.format(i='lang_index')} AS language,
       c AS dominant_count, CAST(100 * c AS DOUBLE) / size AS percent_exact,
       CAST(CASE WHEN c = size THEN 100 ELSE 0 END AS DOUBLE) AS percent
FROM ranked WHERE rn = 1""")

MEAN_POINT_BY_LANGUAGE = _with("""
SELECT CAST(x // 50000 AS INTEGER) AS lang_index, COUNT(*) AS points,
       CAST(trunc(SUM(x) / COUNT(*)) AS BIGINT) AS mean_x,
       CAST(trunc(SUM(y) / COUNT(*)) AS BIGINT) AS mean_y
FROM points GROUP BY 1""")

CENTROID_DISTANCES = _with("""
SELECT id, cluster_id, CAST(d AS DOUBLE) AS distance FROM dist""")

ASSIGN_CLUSTERS = _with("""
SELECT id, cluster_id, CAST(d AS DOUBLE) AS distance FROM nearest""")

KMEANS_STEP = _with("""
SELECT cluster_id, COUNT(*) AS size,
       CAST(trunc(SUM(x) / COUNT(*)) AS BIGINT) AS x,
       CAST(trunc(SUM(y) / COUNT(*)) AS BIGINT) AS y
FROM nearest GROUP BY cluster_id""")

_CLUSTER_SUMMARY = f""",
lang_counts AS (SELECT cluster_id, x // 50000 AS lang_index, COUNT(*) AS c FROM nearest GROUP BY 1, 2),
dom AS (
  SELECT * FROM (
    SELECT *, SUM(c) OVER (PARTITION BY cluster_id) AS size,
           row_number() OVER (PARTITION BY cluster_id ORDER BY c DESC, lang_index) AS rn
    FROM lang_counts) WHERE rn = 1),
med AS ({_median("nearest", "cluster_id", "y")}),
summary AS (
  SELECT d.cluster_id, {_LABEL.format(i='d.lang_index')} AS language,
         CAST(CASE WHEN d.c = d.size THEN 100 ELSE 0 END AS DOUBLE) AS percent,
         CAST(100 * d.c AS DOUBLE) / d.size AS percent_exact, CAST(d.size AS BIGINT) AS size,
         m.med AS median_score
  FROM dom d JOIN med m USING (cluster_id))
"""

CLUSTER_SUMMARY = _with(_CLUSTER_SUMMARY + """
SELECT cluster_id, language, percent, percent_exact, size, median_score FROM summary""")

FORMAT_CLUSTER_REPORT = _with(_CLUSTER_SUMMARY + """
SELECT cluster_id,
       printf('%7d  %-17s (%-5.1f%%)      %7d', median_score, language, percent, size) AS line
FROM summary""")

DUPLICATE_FEED_RECORDS = """
SELECT feed_partition, feed_offset, COUNT(*) AS copies
FROM post_feed GROUP BY 1, 2 HAVING COUNT(*) > 1"""

FEED_OFFSET_GAPS = """
WITH o AS (SELECT DISTINCT feed_partition, feed_offset FROM post_feed),
n AS (SELECT feed_partition, feed_offset,
             lead(feed_offset) OVER (PARTITION BY feed_partition ORDER BY feed_offset) AS nxt
      FROM o)
SELECT feed_partition, feed_offset + 1 AS gap_start, nxt - 1 AS gap_end,
       nxt - feed_offset - 1 AS missing
FROM n WHERE nxt - feed_offset > 1"""

LATE_FEED_RECORDS = """
WITH r AS (SELECT DISTINCT feed_partition, feed_offset, published_at FROM post_feed),
m AS (SELECT *, max(published_at) OVER (PARTITION BY feed_partition ORDER BY feed_offset
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT feed_partition, feed_offset, published_at,
       CAST(floor((epoch_us(prior) - epoch_us(published_at)) / 1000000) AS BIGINT)
         AS lateness_seconds
FROM m WHERE epoch_us(prior) - epoch_us(published_at) > CAST(3600000000 AS BIGINT)"""

REPUBLISHED_POSTS = _with("""
SELECT posting_type, id, COUNT(*) AS lines,
       COUNT(DISTINCT (accepted_answer, parent_id, score, tags)) AS variants
FROM postings GROUP BY 1, 2 HAVING COUNT(*) > 1""")

INGEST_POST_FEED = _with("""
SELECT feed_partition, feed_offset, posting_type, id, accepted_answer, parent_id, score, tags,
       published_at
FROM checked WHERE reason IS NULL""")

FEED_VOLUME_BY_HOUR = _with("""
SELECT date_trunc('hour', published_at) AS window_start,
       CASE WHEN reason IS NULL THEN posting_type END AS posting_type, COUNT(*) AS records
FROM checked GROUP BY 1, 2""")

STREAM_LANGUAGE_COUNTS = _with(f""",
qlines AS (
  SELECT CASE tags WHEN 'JavaScript' THEN 0 WHEN 'Java' THEN 1 WHEN 'PHP' THEN 2 WHEN 'Python' THEN 3
      WHEN 'C#' THEN 4 WHEN 'C++' THEN 5 WHEN 'Ruby' THEN 6 WHEN 'CSS' THEN 7
      WHEN 'Objective-C' THEN 8 WHEN 'Perl' THEN 9 WHEN 'Scala' THEN 10 WHEN 'Haskell' THEN 11
      WHEN 'MATLAB' THEN 12 WHEN 'Clojure' THEN 13 WHEN 'Groovy' THEN 14 ELSE 1 END AS lang_index
  FROM postings WHERE posting_type = 1)
SELECT CAST(lang_index AS INTEGER) AS lang_index, {_LABEL.format(i='lang_index')} AS language,
       COUNT(*) AS question_lines
FROM qlines GROUP BY lang_index""")

# Every stored line parsed on its own (plain text has no feed position).
SCAN_TEXT_LINES = ("WITH " + _PARSE.replace(
    "SELECT DISTINCT feed_partition, feed_offset, published_at, value FROM post_feed",
    "SELECT feed_partition, feed_offset, published_at, value FROM post_feed") + """
SELECT posting_type, id, accepted_answer, parent_id, score, tags FROM postings""")


def _fit(points: str, start: str) -> str:
    # Integer k-means as a recursive query: one row per update holding the
    # centroid list; a point goes to the first centroid at the smallest squared
    # distance; a non-empty cluster moves to its truncated mean, an empty one
    # stays; stop after the first total shift below 20 or 120 updates.
    return f""",
pts AS (SELECT x, y, COUNT(*) AS w FROM {points} GROUP BY x, y),
it(iter, cents, total) AS (
  SELECT 0, (SELECT list({{'x': cx, 'y': cy}} ORDER BY cluster_id) FROM {start}),
         CAST(NULL AS DOUBLE)
  UNION ALL
  SELECT it.iter + 1, s.nc, s.shift
  FROM it, LATERAL (
    SELECT list_transform(range(len(it.cents)), lambda i:
             CASE WHEN list_position(agg.ids, i) IS NOT NULL
                  THEN {{'x': CAST(trunc(agg.sx[list_position(agg.ids, i)]
                                         / agg.n[list_position(agg.ids, i)]) AS BIGINT),
                        'y': CAST(trunc(agg.sy[list_position(agg.ids, i)]
                                        / agg.n[list_position(agg.ids, i)]) AS BIGINT)}}
                  ELSE it.cents[i + 1] END) AS nc
    FROM (
      SELECT list(cid ORDER BY cid) AS ids, list(n ORDER BY cid) AS n,
             list(sx ORDER BY cid) AS sx, list(sy ORDER BY cid) AS sy
      FROM (
        SELECT cid, SUM(w) AS n, SUM(x * w) AS sx, SUM(y * w) AS sy
        FROM (SELECT x, y, w, list_position(d, list_min(d)) - 1 AS cid
              FROM (SELECT x, y, w,
                      list_transform(it.cents, lambda c:
                        (x - c.x) * (x - c.x) + (y - c.y) * (y - c.y)) AS d
                    FROM pts))
        GROUP BY cid)) agg
  ) s0, LATERAL (
    SELECT s0.nc,
      CAST(list_sum(list_transform(range(len(it.cents)), lambda i:
        (s0.nc[i + 1].x - it.cents[i + 1].x) * (s0.nc[i + 1].x - it.cents[i + 1].x)
        + (s0.nc[i + 1].y - it.cents[i + 1].y) * (s0.nc[i + 1].y - it.cents[i + 1].y)))
        AS DOUBLE) AS shift
  ) s
  WHERE (it.total IS NULL OR it.total >= 20) AND it.iter < 120),
final AS (SELECT * FROM it ORDER BY iter DESC LIMIT 1)
"""


KMEANS_FIT = "WITH RECURSIVE " + _PARSE + _fit("points", "grid") + """
SELECT CAST(i AS INTEGER) AS cluster_id, cents[i + 1].x AS x, cents[i + 1].y AS y,
       CAST(iter AS INTEGER) AS iterations
FROM final, range(len(cents)) t(i)"""

KMEANS_TRACE = "WITH RECURSIVE " + _PARSE + _fit("points", "grid") + """
SELECT CAST(n.iter AS INTEGER) AS iteration, CAST(i AS INTEGER) AS cluster_id,
       o.cents[i + 1].x AS old_x, o.cents[i + 1].y AS old_y,
       n.cents[i + 1].x AS new_x, n.cents[i + 1].y AS new_y,
       CAST((n.cents[i + 1].x - o.cents[i + 1].x) * (n.cents[i + 1].x - o.cents[i + 1].x)
            + (n.cents[i + 1].y - o.cents[i + 1].y) * (n.cents[i + 1].y - o.cents[i + 1].y)
            AS DOUBLE) AS shift,
       n.total AS total_shift, n.total < 20 AS converged
FROM it n JOIN it o ON o.iter = n.iter - 1, range(len(n.cents)) t(i)"""

# Spread 1: x is the language index; cluster c starts at (c mod 15, 0 / 10 / 1000).
_SMALL = """,
points1 AS (SELECT id, CAST(lang_index AS BIGINT) AS x, CAST(high_score AS BIGINT) AS y FROM scored),
grid1 AS (
  SELECT CAST(c AS INTEGER) AS cluster_id, CAST(c % 15 AS BIGINT) AS cx,
         CAST(CASE c // 15 WHEN 0 THEN 0 WHEN 1 THEN 10 ELSE 1000 END AS BIGINT) AS cy
  FROM range(45) t(c))"""

KMEANS_SMALL_SPREAD = "WITH RECURSIVE " + _PARSE + _SMALL + _fit("points1", "grid1") + f""",
assigned AS (
  SELECT p.x, p.y, list_position(d, list_min(d)) - 1 AS cluster_id
  FROM (SELECT x, y, list_transform((SELECT cents FROM final), lambda c:
          (x - c.x) * (x - c.x) + (y - c.y) * (y - c.y)) AS d FROM points1) p),
lc AS (SELECT cluster_id, x AS lang_index, COUNT(*) AS c FROM assigned GROUP BY 1, 2),
dom AS (
  SELECT * FROM (
    SELECT *, SUM(c) OVER (PARTITION BY cluster_id) AS size,
           row_number() OVER (PARTITION BY cluster_id ORDER BY c DESC, lang_index) AS rn
    FROM lc) WHERE rn = 1),
med AS ({_median("assigned", "cluster_id", "y")})
SELECT CAST(d.cluster_id AS INTEGER) AS cluster_id,
       f.cents[d.cluster_id + 1].x AS x, f.cents[d.cluster_id + 1].y AS y,
       {_LABEL.format(i='d.lang_index')} AS language,
       CAST(CASE WHEN d.c = d.size THEN 100 ELSE 0 END AS DOUBLE) AS percent,
       CAST(100 * d.c AS DOUBLE) / d.size AS percent_exact, CAST(d.size AS BIGINT) AS size,
       m.med AS median_score
FROM dom d JOIN med m USING (cluster_id), final f"""

ACCEPTED_ANSWER_COVERAGE = _with(f""",
named AS (SELECT DISTINCT qid, accepted_answer AS aid FROM postings_k
          WHERE role = 'question' AND accepted_answer IS NOT NULL),
cov AS (
  SELECT n.qid, bool_or(a.id IS NOT NULL) AS found
  FROM named n LEFT JOIN answers a ON a.qid = n.qid AND a.id = n.aid
  GROUP BY n.qid),
lang AS (
  SELECT qid,
    CASE tags WHEN 'JavaScript' THEN 0 WHEN 'Java' THEN 1 WHEN 'PHP' THEN 2 WHEN 'Python' THEN 3
      WHEN 'C#' THEN 4 WHEN 'C++' THEN 5 WHEN 'Ruby' THEN 6 WHEN 'CSS' THEN 7
      WHEN 'Objective-C' THEN 8 WHEN 'Perl' THEN 9 WHEN 'Scala' THEN 10 WHEN 'Haskell' THEN 11
      WHEN 'MATLAB' THEN 12 WHEN 'Clojure' THEN 13 WHEN 'Groovy' THEN 14 ELSE 1 END AS lang_index
  FROM reps)
SELECT CAST(l.lang_index AS INTEGER) AS lang_index, {_LABEL.format(i='l.lang_index')} AS language,
       COUNT(*) AS naming, COUNT(*) FILTER (WHERE c.found) AS found,
       COUNT(*) FILTER (WHERE c.found) / COUNT(*) AS found_share
FROM cov c JOIN lang l USING (qid) GROUP BY l.lang_index""")

_HISTORY = """
, lines AS (
  SELECT p.*, c.published_at, row(p.accepted_answer, p.parent_id, p.score, p.tags) AS content
  FROM postings p JOIN checked c USING (feed_partition, feed_offset)),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND content IS NOT DISTINCT FROM lag(content) OVER w
                 THEN 0 ELSE 1 END AS changed
  FROM lines WINDOW w AS (PARTITION BY posting_type, id ORDER BY published_at, feed_partition, feed_offset)),
numbered AS (
  SELECT *, SUM(changed) OVER (PARTITION BY posting_type, id ORDER BY published_at, feed_partition, feed_offset
                               ROWS UNBOUNDED PRECEDING) AS version FROM marked),
versions AS (
  SELECT posting_type, id, CAST(version AS INTEGER) AS version, accepted_answer, parent_id, score, tags,
         COUNT(*) AS lines, MIN(published_at) AS valid_from
  FROM numbered GROUP BY ALL),
history AS (
  SELECT *, lead(valid_from) OVER (PARTITION BY posting_type, id ORDER BY version) AS valid_to FROM versions)"""

POSTING_HISTORY = _with(_HISTORY + """
SELECT * FROM history""")

QUESTION_AT_ANSWER = _with(_HISTORY + """,
matched AS (
  SELECT a.feed_partition AS a_partition, a.feed_offset AS a_offset, a.id AS answer_id, a.qid, c.published_at AS answered_at,
         h.*, h.valid_from <= c.published_at AS held,
         row_number() OVER (PARTITION BY a.feed_partition, a.feed_offset
                            ORDER BY CASE WHEN h.valid_from <= c.published_at THEN h.version ELSE 0 END DESC) AS place
  FROM answers a JOIN checked c USING (feed_partition, feed_offset) JOIN history h ON h.posting_type = 1 AND h.id = a.qid)
SELECT a_partition, a_offset, answer_id, qid, answered_at, CASE WHEN held THEN version END AS question_version,
       CASE WHEN held THEN score END AS question_score, CASE WHEN held THEN tags END AS question_tags,
       CASE WHEN held THEN accepted_answer END AS accepted_answer
FROM matched WHERE place = 1""")

CONCURRENT_VERSIONS = _with(_HISTORY + """,
spans AS (SELECT *, COALESCE(valid_to, 'infinity'::TIMESTAMPTZ) AS until FROM history)
SELECT q.id AS qid, q.version AS question_version, q.score AS question_score, a.id AS answer_id, a.version AS answer_version,
       a.score AS answer_score, GREATEST(q.valid_from, a.valid_from) AS held_from,
       NULLIF(LEAST(q.until, a.until), 'infinity'::TIMESTAMPTZ) AS held_to
FROM spans q JOIN spans a ON a.parent_id = q.id
WHERE q.posting_type = 1 AND a.posting_type = 2 AND GREATEST(q.valid_from, a.valid_from) < LEAST(q.until, a.until)""")

ANSWER_BURSTS = _with("""
, gaps AS (
  SELECT a.qid, c.published_at, a.feed_partition, a.feed_offset, CASE WHEN c.published_at <= lag(c.published_at) OVER w + INTERVAL 30 MINUTES THEN 0 ELSE 1 END AS begins
  FROM answers a JOIN checked c USING (feed_partition, feed_offset) WHERE a.parent_id IS NOT NULL
  WINDOW w AS (PARTITION BY a.qid ORDER BY c.published_at, a.feed_partition, a.feed_offset)),
numbered AS (
  SELECT *, SUM(begins) OVER (PARTITION BY qid ORDER BY published_at, feed_partition, feed_offset ROWS UNBOUNDED PRECEDING) AS burst
  FROM gaps)
SELECT qid, MIN(published_at) AS burst_start, MAX(published_at) AS burst_end, COUNT(*) AS answers FROM numbered GROUP BY qid, burst""")

ACCEPTED_ANSWERS = _with("""
, timed AS (SELECT k.*, c.published_at FROM postings_k k JOIN checked c USING (feed_partition, feed_offset))
SELECT q.feed_partition AS q_partition, q.feed_offset AS q_offset, a.feed_partition AS a_partition, a.feed_offset AS a_offset,
       q.qid, a.id AS answer_id, q.published_at AS asked_at, a.published_at AS answered_at
FROM timed q JOIN timed a ON a.id = q.accepted_answer AND a.qid = q.qid
WHERE q.role = 'question' AND a.role = 'answer'
  AND a.published_at BETWEEN q.published_at - INTERVAL 7 DAYS AND q.published_at + INTERVAL 7 DAYS""")

_TIMED_THREADS = """,
timed AS (SELECT k.*, c.published_at FROM keyed k JOIN checked c USING (feed_partition, feed_offset)),
spans AS (
  SELECT qid, MIN(published_at) FILTER (role = 'question') AS asked_at,
         MIN(published_at) FILTER (role = 'answer') AS first_answer_at
  FROM timed GROUP BY qid HAVING asked_at IS NOT NULL)"""

FIRST_ANSWER_TIMES = _with(_QUESTION_LANGS + _TIMED_THREADS + f""",
delays AS (
  SELECT q.lang_index, CASE WHEN first_answer_at IS NOT NULL
    THEN GREATEST(epoch_us(first_answer_at) - epoch_us(asked_at), 0) // 1000000 END AS delay
  FROM spans JOIN qlang q USING (qid)),
med AS ({_median("(SELECT * FROM delays WHERE delay IS NOT NULL)", "lang_index", "delay")})
SELECT CAST(d.lang_index AS INTEGER) AS lang_index, {_LABEL.format(i='d.lang_index')} AS language,
       COUNT(*) AS questions, COUNT(delay) AS answered, ANY_VALUE(m.med) AS median_seconds,
       COUNT(*) FILTER (delay <= 3600) / COUNT(*) AS hour_share
FROM delays d LEFT JOIN med m USING (lang_index) GROUP BY d.lang_index""")

OVERDUE_QUESTIONS = _with(_TIMED_THREADS + """
SELECT qid AS id, asked_at, first_answer_at FROM spans
WHERE asked_at + INTERVAL 24 HOURS <= (SELECT MAX(published_at) FROM recs)
  AND (first_answer_at IS NULL OR first_answer_at > asked_at + INTERVAL 24 HOURS)""")

RANGE_PARTITION_POINTS = _with(""",
ranges AS (SELECT x, ntile(10) OVER (ORDER BY x) - 1 AS range_no FROM (SELECT DISTINCT x FROM points))
SELECT id, x, y, CAST(range_no AS INTEGER) AS range_no FROM points JOIN ranges USING (x)""")

OPEN_QUESTION_BALANCE = _with(_QUESTION_LANGS + _TIMED_THREADS + f""",
opened AS (
  SELECT q.lang_index, asked_at::DATE AS opened, GREATEST(first_answer_at, asked_at)::DATE AS closed, first_answer_at
  FROM spans JOIN qlang q USING (qid)),
days AS (
  SELECT CAST(unnest(generate_series(MIN(published_at)::DATE, MAX(published_at)::DATE, INTERVAL 1 DAY)) AS DATE) AS day FROM timed),
counts AS (
  SELECT day, l.lang_index, COUNT(*) FILTER (opened < day) - COUNT(*) FILTER (first_answer_at IS NOT NULL AND closed < day) AS opening,
         COUNT(*) FILTER (opened = day) AS asked, COUNT(*) FILTER (first_answer_at IS NOT NULL AND closed = day) AS answered
  FROM days CROSS JOIN opened l GROUP BY day, l.lang_index)
SELECT day, CAST(lang_index AS INTEGER) AS lang_index, {_LABEL.format(i='lang_index')} AS language,
       opening, asked, answered, opening + asked - answered AS closing FROM counts""")

CLUSTER_DRIFT = "WITH RECURSIVE " + _PARSE + _TIMED_THREADS + """,
aged AS (SELECT p.*, s.asked_at < TIMESTAMPTZ '2026-03-16 00:00:00+00' AS old FROM points p JOIN spans s ON s.qid = p.id),
old_points AS (SELECT * FROM aged WHERE old)""" + _fit("old_points", "grid") + """,
placed AS (
  SELECT old, list_position(d, list_min(d)) - 1 AS cluster_id, list_min(d) AS d
  FROM (SELECT old, list_transform((SELECT cents FROM final), lambda c: (x - c.x) * (x - c.x) + (y - c.y) * (y - c.y)) AS d FROM aged)),
sizes AS (
  SELECT i AS cluster_id, COUNT(*) FILTER (old) AS old_size, COUNT(*) FILTER (NOT old) AS new_size,
         AVG(d) FILTER (old) AS old_cost, AVG(d) FILTER (NOT old) AS new_cost
  FROM range(45) t(i) LEFT JOIN placed ON cluster_id = i GROUP BY i)
SELECT CAST(cluster_id AS INTEGER) AS cluster_id, cents[cluster_id + 1].x AS x, cents[cluster_id + 1].y AS y, old_size, new_size,
       100 * old_size / NULLIF(SUM(old_size) OVER (), 0) AS old_share, 100 * new_size / NULLIF(SUM(new_size) OVER (), 0) AS new_share,
       old_cost, new_cost
FROM sizes, final"""
