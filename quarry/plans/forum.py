"""Forum jobs over the posting feed: threads, scores, languages and clustering.

Plan shape shared by the jobs: the feed is scanned for ``value`` (and the feed
key when needed), parsed by a narrow projection, and

* per-question results (best score, language) come from one aggregation by
  ``qid`` with only max/min, so they skip the redelivery shuffle entirely;
* row-level results (pairs, counts of answer lines) first drop redelivered
  copies by the feed key, on the projected columns only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.config import checkpointed, fresh_dir, tasks_for
from quarry.functions.categories import LANGUAGES, category_index, category_label
from quarry.functions.numeric import truncated_div
from quarry.functions.report import REPORT_HEADER, cluster_report_line
from quarry.operators import kmeans as km
from quarry.operators import stats, threads
from quarry.operators import sampling
from quarry.operators.ordering import first_rows
from quarry.operators.sampling import sample_per_group
from quarry.sources import catalog, tables
from quarry.sources.feed import (FEED_KEY, distinct_records, malformed_lines, parse_records,
                                 postings, scan_text_lines)

SPREAD = 50_000
K = 45
ETA = 20.0
MAX_ITERATIONS = 120
SEED = 42
BUSIEST_THREAD = 999983


# ---------------------------------------------------------------- inputs

def feed_records(spark: SparkSession, data_dir: str, with_time: bool = False) -> DataFrame:
    """Feed key and line (and publication time) of every stored record."""
    cols = [*FEED_KEY, *(["published_at"] if with_time else []), "value"]
    return catalog.load(spark, data_dir, "post_feed", cols)


def all_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well-formed postings, redelivered copies still present (no shuffle)."""
    return postings(parse_records(feed_records(spark, data_dir)))


def keyed(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Questions and answers keyed by thread, one row per feed record."""
    return distinct_records(threads.keyed_postings(all_postings(spark, data_dir), extra))


def keyed_with_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed questions and answers without the redelivery shuffle (for idempotent aggregates)."""
    return threads.keyed_postings(all_postings(spark, data_dir))


def scored_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best answer score per answered question, with its language index."""
    return _with_language(threads.best_answer_score(keyed_with_copies(spark, data_dir)))


def _with_language(best: DataFrame) -> DataFrame:
    return best.withColumn("lang_index", category_index(F.col("tags")))


def question_points(spark: SparkSession, data_dir: str, spread: int = SPREAD) -> DataFrame:
    """One point per scored question: ``id``, ``x`` = language × spread, ``y`` = best score."""
    if spread <= 0:
        raise ValueError("spread must be above 0")
    return as_points(scored_questions(spark, data_dir), spread)


def as_points(scored: DataFrame, spread: int = SPREAD, keep: tuple[str, ...] = ()) -> DataFrame:
    """Scored questions (``id``, ``lang_index``, ``high_score``) as points, with the columns in ``keep``."""
    return scored.select("id", *keep, (F.col("lang_index").cast("bigint") * F.lit(spread)).alias("x"),
                         F.col("high_score").cast("bigint").alias("y"))


# ---------------------------------------------------------------- parsing

def parse_feed(spark: SparkSession, feed_path: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse the feed once into a postings table and a quarantine table under ``out_dir``.

    Copies of a record are dropped; both tables are written in one pass
    (partitioned by validity) and read back, so later steps never re-parse.
    """
    parsed = parse_records(spark.read.parquet(feed_path), keep=(*FEED_KEY, "value"))
    valid = F.col("reason").isNull()
    # Only malformed lines keep their text, so dropping copies moves narrow rows.
    narrow = distinct_records(parsed.withColumn("value", F.when(~valid, F.col("value"))))
    (narrow.withColumn("status", F.when(valid, F.lit("ok")).otherwise(F.lit("malformed")))
     .write.partitionBy("status").parquet(out_dir))
    table = spark.read.parquet(out_dir)
    good = table.where(F.col("status") == "ok").select(*FEED_KEY, "posting_type", "id", "accepted_answer",
                                              "parent_id", "score", "tags")
    bad = table.where(F.col("status") == "malformed").select(*FEED_KEY, "value", "reason")
    return good, bad


def parse_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed postings of every well-formed feed line, written as a table and read back."""
    good, _ = parse_feed(spark, catalog.table_path(data_dir, "post_feed"),
                         fresh_dir(spark, "parse_post_lines"))
    return good


def text_postings(spark: SparkSession, location: str) -> DataFrame:
    """Postings parsed from plain text files of posting lines (one line per row).

    Text carries no feed position, so every stored line is parsed on its own.
    """
    lines = scan_text_lines(spark, location).select(
        F.lit(None).cast("int").alias("feed_partition"),
        F.lit(None).cast("bigint").alias("feed_offset"), "value")
    return postings(parse_records(lines, keep=())).select(
        "posting_type", "id", "accepted_answer", "parent_id", "score", "tags")


def malformed_post_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines that fail the posting schema, once per record, with the reason."""
    return distinct_records(malformed_lines(feed_records(spark, data_dir)))


# ---------------------------------------------------------------- threads

def keyed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions and answers keyed by their thread's question id."""
    return keyed(spark, data_dir)


def join_questions_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every question line paired with every answer line of its thread."""
    return threads.join_questions_answers(keyed(spark, data_dir))


def group_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answered question with all its answer ids."""
    return threads.group_threads(keyed(spark, data_dir))


def best_answer_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best answer score (never below 0) of every answered question."""
    return threads.best_answer_score(keyed_with_copies(spark, data_dir))


def count_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of answered questions."""
    return threads.count_rows(best_answer_score(spark, data_dir))


def encode_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored question's tag as its index in the language list (unknown: Java)."""
    return scored_questions(spark, data_dir).select("id", "tags", "lang_index")


def vectorize_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored question as a point (language × 50000, best score)."""
    return question_points(spark, data_dir)


def filter_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threads with an answer scoring 10 or more."""
    return threads.filter_threads(keyed(spark, data_dir), 10)


def lookup_thread(spark: SparkSession, data_dir: str, qid: int = BUSIEST_THREAD) -> DataFrame:
    """All question-answer pairs of one thread (default: the busiest)."""
    return threads.lookup_thread(keyed(spark, data_dir), qid)


def orphan_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer lines whose question never appears."""
    return threads.orphan_answers(keyed(spark, data_dir, extra=("parent_id",)))


def thread_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Questions by number of answer lines, 0 included."""
    return threads.thread_answer_counts(keyed(spark, data_dir))


def republished_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts published on more than one line and how many content variants they have."""
    from quarry.operators.feed_audit import republished_posts as rp
    return rp(all_postings(spark, data_dir), tasks_for(feed_records(spark, data_dir)))


def approx_distinct_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct post ids per posting type (HyperLogLog++, within 2%)."""
    p = all_postings(spark, data_dir)  # distinct counts ignore copies
    return stats.approx_distinct_by_key(p, ["posting_type"], "id")


# ---------------------------------------------------------------- languages

def _vocabulary(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(enumerate(LANGUAGES)), "lang_index int, language string")


def _question_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    # One row per question id: its language index and best score (null: unanswered).
    k = keyed_with_copies(spark, data_dir)
    return threads.question_scores(k).select(
        "qid", category_index(F.col("tags")).alias("lang_index"), "high_score")


def language_support_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language (all 15): questions, share answered, mean and median best score."""
    q = _question_languages(spark, data_dir)
    # One aggregation: counts, mean and the exact median (percentile skips
    # the unanswered questions' null scores).
    counts = q.groupBy("lang_index").agg(
        F.count(F.lit(1)).alias("questions"), F.count("high_score").alias("answered"),
        F.avg("high_score").alias("mean_high_score"),
        F.percentile(F.col("high_score"), F.lit(0.5)).cast("bigint").alias("median_high_score"))
    out = _vocabulary(spark).join(counts, "lang_index", "left")
    questions = F.coalesce(F.col("questions"), F.lit(0).cast("bigint"))
    return out.select(
        "lang_index", "language", questions.alias("questions"),
        F.coalesce(F.col("answered"), F.lit(0).cast("bigint")).alias("answered"),
        F.when(questions > 0, F.col("answered") / questions).alias("answered_share"),
        "mean_high_score", "median_high_score")


def unanswered_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: questions that received no answer line."""
    q = _question_languages(spark, data_dir)
    counts = (q.groupBy("lang_index").agg(F.count_if(F.col("high_score").isNull())
                                          .alias("unanswered"))
              .where(F.col("unanswered") > 0))
    return counts.select("lang_index", category_label(F.col("lang_index")).alias("language"),
                         "unanswered")


def accepted_answer_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: questions naming an accepted answer and how many find it in their thread."""
    k = threads.keyed_postings(all_postings(spark, data_dir), ("accepted_answer",))
    per_lang = (threads.accepted_answer_coverage(k)
                .groupBy(category_index(F.col("tags")).alias("lang_index"))
                .agg(F.count(F.lit(1)).alias("naming"), F.count_if("found").alias("found")))
    return per_lang.select("lang_index", category_label(F.col("lang_index")).alias("language"),
                           "naming", "found", (F.col("found") / F.col("naming")).alias("found_share"))


def top_questions_by_score(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` questions with the best answer scores (ties by id)."""
    s = scored_questions(spark, data_dir)
    top = first_rows(s, n, ["high_score"], ["id"], descending=["high_score"])
    rank = F.row_number().over(Window.orderBy(F.desc("high_score"), F.asc("id")))
    return top.select(rank.cast("int").alias("rank"), "id",
                      category_label(F.col("lang_index")).alias("language"), "high_score")


def median_score_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median best score per language."""
    s = scored_questions(spark, data_dir)
    med = stats.exact_median_by_key(s, ["lang_index"], "high_score", name="median_score",
                                    count_name="questions")
    return med.select("lang_index", category_label(F.col("lang_index")).alias("language"),
                      "questions", "median_score")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of best score per language."""
    s = scored_questions(spark, data_dir)
    return stats.approx_quantiles_by_key(s, ["lang_index"], "high_score", [0.5, 0.9, 0.99],
                                         ["p50", "p90", "p99"], count_name="questions")


def dominant_language_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per best-score value: the most common language and its share."""
    s = scored_questions(spark, data_dir)
    d = stats.dominant_by_key(s, ["high_score"], "lang_index")
    return d.select("high_score", F.col("size").cast("bigint").alias("size"),
                    category_label(F.col("lang_index")).alias("language"),
                    F.col("dominant_count").cast("bigint").alias("dominant_count"),
                    "percent_exact", "percent")


def mean_point_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncated integer mean point per language."""
    p = _lang_points(spark, data_dir)
    return stats.truncated_mean_by_key(p, ["lang_index"], ["x", "y"], count_name="points")


def range_partition_points(spark: SparkSession, data_dir: str, ranges: int = 10) -> DataFrame:
    """The question points stored in ten ranges of x, one folder per range, so a job can read one alone."""
    out = fresh_dir(spark, "point_ranges")
    numbered = sampling.number_ranges(question_points(spark, data_dir), "x", ranges)
    numbered.write.partitionBy("range_no").parquet(out)
    return spark.read.schema(numbered.schema).parquet(out).select("id", "x", "y", "range_no")


# ---------------------------------------------------------------- sampling and clustering

def _lang_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return question_points(spark, data_dir).withColumn(
        "lang_index", truncated_div(F.col("x"), F.lit(SPREAD)).cast("int"))


def sample_per_language(spark: SparkSession, data_dir: str, n: int = 3,
                        seed: int = SEED) -> DataFrame:
    """Exactly ``n`` question points per language; fails when a language has fewer."""
    return sample_per_group(_lang_points(spark, data_dir), "lang_index", n, seed).select(
        "id", "lang_index", "x", "y")


def sample_fixed_size(spark: SparkSession, data_dir: str, k: int = K,
                      seed: int = SEED) -> DataFrame:
    """``k`` question points regardless of language."""
    return sampling.sample_fixed_size(question_points(spark, data_dir), k, seed)


def seed_centroids(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """45 starting centroids, three per language."""
    return km.seed_centroids(question_points(spark, data_dir), K, SPREAD, len(LANGUAGES), seed)


def grid_centroids() -> km.Centroids:
    """The fixed starting centroids: three per language."""
    return km.grid_centroids(SPREAD, len(LANGUAGES))


def centroid_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared distance of every point to each of the 45 grid centroids."""
    return km.centroid_distances(question_points(spark, data_dir), grid_centroids())


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest grid centroid of every point."""
    return km.assign_clusters(question_points(spark, data_dir), grid_centroids())


def kmeans_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One update from the grid centroids."""
    return km.kmeans_step(question_points(spark, data_dir), grid_centroids())


def _fit(spark: SparkSession, data_dir: str, spread: int = SPREAD,
         start: km.Centroids | None = None) -> tuple[DataFrame, km.KMeansResult]:
    pts = km.prepare_points(question_points(spark, data_dir, spread))
    result = km.kmeans_fit(pts, start or grid_centroids(), ETA, MAX_ITERATIONS, weight="weight")
    return pts, result


def kmeans_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centroids of integer k-means from the grid, with the number of updates."""
    _, r = _fit(spark, data_dir)
    rows = [(i, x, y, r.iterations) for i, (x, y) in enumerate(r.centroids)]
    return spark.createDataFrame(rows, "cluster_id int, x bigint, y bigint, iterations int")


def kmeans_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per update and cluster: old and new centroid, shift, total shift, convergence."""
    _, r = _fit(spark, data_dir)
    return km.trace_frame(spark, r)


def cluster_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dominant language, share, size and median score of each grid cluster, lowest median first."""
    pts = km.weighted_points(question_points(spark, data_dir))
    return km.cluster_summary(pts, grid_centroids(), SPREAD, weight="weight").orderBy("median_score", "cluster_id")


def kmeans_cost_by_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Updates, used clusters and total squared distance of fits with 15 to 75 clusters."""
    pts = km.prepare_points(question_points(spark, data_dir))
    rows = []
    for per_language in range(1, 6):
        start = km.grid_centroids(SPREAD, len(LANGUAGES), (0, 10, 1000, 100, 10000)[:per_language])
        fit = km.kmeans_fit(pts, start, ETA, MAX_ITERATIONS, weight="weight")
        used = km.fit_cost(pts, fit.centroids, "weight").first()
        rows.append((len(start), fit.iterations, used["clusters"], used["cost"]))
    return spark.createDataFrame(rows, "k int, iterations int, clusters int, cost double")


def kmeans_small_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of spread-1 points (languages mix), fitted and summarised."""
    start = km.grid_centroids(1, len(LANGUAGES), language_major=False)
    pts, r = _fit(spark, data_dir, spread=1, start=start)
    summary = km.cluster_summary(pts, r.centroids, 1, weight="weight")
    cents = km.centroid_frame(spark, r.centroids)
    return cents.join(summary, "cluster_id").select(
        "cluster_id", "x", "y", "language", "percent", "percent_exact", "size", "median_score")


def kmeans_real_centres(spark: SparkSession, data_dir: str, k: int = K,
                        seed: int = SEED) -> DataFrame:
    """Standard real-valued k-means (k-means|| start) on the same points, for comparison."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    pts = km.prepare_points(question_points(spark, data_dir))
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        pts.select(F.col("x").cast("double").alias("x"), F.col("y").cast("double").alias("y"),
                   F.col("weight").cast("double").alias("weight")))
    model = KMeans(k=k, seed=seed, weightCol="weight", maxIter=MAX_ITERATIONS).fit(vec)
    sizes = (model.transform(vec).groupBy(F.col("prediction").alias("cluster_id"))
             .agg(F.sum("weight").cast("bigint").alias("size")))
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster_id int, centre_x double, centre_y double")
    return centres.join(sizes, "cluster_id", "left").select(
        "cluster_id", "centre_x", "centre_y",
        F.coalesce(F.col("size"), F.lit(0).cast("bigint")).alias("size"))


def format_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid cluster summary as fixed-width report lines."""
    return cluster_summary(spark, data_dir).select("cluster_id", _report_line().alias("line"))


def _report_line():
    return cluster_report_line(F.col("median_score"), F.col("language"), F.col("percent"), F.col("size"))


# ---------------------------------------------------------------- the whole job

FORUM_RESULT_COLUMNS = ["cluster_id", "centroid_x", "centroid_y", "language", "percent",
                        "percent_exact", "size", "median_score"]
QUARANTINE_VIEW = "malformed_lines"
CLUSTERS_TABLE = "forum_clusters"
REPORT_TABLE = "forum_cluster_report"


def _parsed_points(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Question points from the feed parsed once; malformed lines are set aside in view ``malformed_lines``."""
    good, bad = parse_feed(spark, catalog.table_path(data_dir, "post_feed"), fresh_dir(spark, name))
    tables.register_view(bad, QUARANTINE_VIEW)
    return checkpointed(as_points(_with_language(threads.best_answer_score(threads.keyed_postings(good)))))


def forum_clusters(spark: SparkSession, data_dir: str, seed: int = SEED, table: str = CLUSTERS_TABLE) -> DataFrame:
    """Raw posting lines to the k-means cluster report, written as ``table``.

    Steps: parse the lines, set malformed ones aside, score answered questions,
    vectorize, seed three points per language (failing when a language has
    fewer), fit and summarise. The table also holds each cluster's report line
    (``line``). Returns the cluster rows, lowest median score first.
    """
    points = _parsed_points(spark, data_dir, "forum_clusters")
    seeds = km.draw_seeds(points, K, SPREAD, len(LANGUAGES), seed)
    pts = km.prepare_points(points)
    r = km.kmeans_fit(pts, [(s["x"], s["y"]) for s in seeds], ETA, MAX_ITERATIONS, weight="weight")
    summary = km.cluster_summary(pts, r.centroids, SPREAD, weight="weight")
    cents = km.centroid_frame(spark, r.centroids).select(
        "cluster_id", F.col("x").alias("centroid_x"), F.col("y").alias("centroid_y"))
    result = cents.join(summary, "cluster_id").select(*FORUM_RESULT_COLUMNS, _report_line().alias("line"))
    return (tables.replace_table(result, table).select(*FORUM_RESULT_COLUMNS)
            .orderBy("median_score", "cluster_id"))


def cluster_report_file(spark: SparkSession, data_dir: str, table: str = REPORT_TABLE) -> DataFrame:
    """Raw posting lines to the written cluster report, from fixed starting centroids.

    The lines are written as one text file in their order; table ``table``
    always names the latest one.
    """
    pts = km.prepare_points(_parsed_points(spark, data_dir, "cluster_report"))
    r = km.kmeans_fit(pts, grid_centroids(), ETA, MAX_ITERATIONS, weight="weight")
    summary = km.cluster_summary(pts, r.centroids, SPREAD, weight="weight")
    in_order = Window.orderBy("median_score", "cluster_id")  # one row per cluster
    body = summary.select((F.row_number().over(in_order) + len(REPORT_HEADER)).alias("line_no"),
                          _report_line().alias("line"))
    header = spark.createDataFrame(list(enumerate(REPORT_HEADER, 1)), "line_no int, line string")
    report = checkpointed(header.union(body))
    tables.replace_table(report.repartition(1).sortWithinPartitions("line_no").select("line"), table, "text")
    return report.orderBy("line_no")
