"""Integer k-means on (language × spread, score) points, as DataFrame aggregates.

Semantics: distances are squared (no root); a point goes to the nearest
centroid, the lowest cluster id on a tie; a non-empty cluster moves to the
truncated integer mean of its points and an empty one stays; fitting stops
after the first update whose summed squared shift is below ``eta``, or after
``max_iterations`` updates.

Execution: points are first reduced to counted distinct coordinates
(``x, y, weight``) and checkpointed to shared storage. Each update is one
aggregate over that small table with the k centroids inlined as an array
literal (no join, no broadcast of data-sized state); at most k rows per task
reach the shuffle and k rows reach the driver. The plan of every iteration is
built fresh from the checkpoint, so it never grows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.config import checkpointed, session_conf
from quarry.functions.categories import LANGUAGES, category_label
from quarry.functions.numeric import truncated_div
from quarry.operators.sampling import sample_fixed_size, sample_per_group
from quarry.operators.stats import dominant_by_key, exact_median_by_key

Centroids = list[tuple[int, int]]

CENTROID_SCHEMA = T.StructType([
    T.StructField("cluster_id", T.IntegerType(), False),
    T.StructField("x", T.LongType(), False),
    T.StructField("y", T.LongType(), False),
])


def grid_centroids(spread: int = 50_000, languages: int = 15,
                   levels: Sequence[int] = (0, 10, 1000), language_major: bool = True
                   ) -> Centroids:
    """Fixed starting centroids: one per (language, level).

    ``language_major``: cluster 3L + j sits at (spread·L, levels[j]); otherwise
    cluster c sits at (spread·(c mod languages), levels[c div languages]).
    """
    if language_major:
        return [(spread * lang, y) for lang in range(languages) for y in levels]
    return [(spread * (c % languages), levels[c // languages])
            for c in range(languages * len(levels))]


def centroid_frame(spark: SparkSession, centroids: Centroids) -> DataFrame:
    """The centroids as rows ``cluster_id, x, y`` (k rows)."""
    return spark.createDataFrame([(i, int(x), int(y)) for i, (x, y) in enumerate(centroids)],
                                 CENTROID_SCHEMA)


def _nearest_sql(x: str, y: str, centroids: Centroids) -> str:
    # least() over (distance, id) structs: the smallest distance, then the
    # lowest id on a tie. Built as one SQL expression so the plan is created
    # in a single call and the whole comparison is code-generated.
    items = ", ".join(
        f"named_struct('d', ({x} - {int(cx)}L) * ({x} - {int(cx)}L)"
        f" + ({y} - {int(cy)}L) * ({y} - {int(cy)}L), 'cid', {i})"
        for i, (cx, cy) in enumerate(centroids))
    return f"least({items})" if len(centroids) > 1 else f"coalesce({items})"


def nearest(x: str, y: str, centroids: Centroids) -> Column:
    """Struct ``(d, cid)``: squared distance to and id of the nearest centroid.

    ``x`` and ``y`` name BIGINT columns. Runs inside the projection: no
    shuffle, no join.
    """
    return F.expr(_nearest_sql(x, y, centroids))


def assign_clusters(points: DataFrame, centroids: Centroids, keep: Sequence[str] = ("id",)
                    ) -> DataFrame:
    """Each point with ``cluster_id`` and squared ``distance`` (double) to it."""
    near = nearest("x", "y", centroids)
    return (points.withColumn("__near", near)
            .select(*keep, F.col("__near.cid").cast("int").alias("cluster_id"),
                    F.col("__near.d").cast("double").alias("distance")))


def centroid_distances(points: DataFrame, centroids: Centroids) -> DataFrame:
    """One row per point and centroid with the squared distance (double).

    Each point row expands to k rows in place (a generator, no join).
    """
    rows = ", ".join(f"named_struct('cluster_id', {i}, 'cx', {int(cx)}L, 'cy', {int(cy)}L)"
                     for i, (cx, cy) in enumerate(centroids))
    expanded = points.select("id", "x", "y", F.expr(f"explode(array({rows}))").alias("c"))
    dx = F.col("x") - F.col("c.cx")
    dy = F.col("y") - F.col("c.cy")
    return expanded.select("id", F.col("c.cluster_id").cast("int").alias("cluster_id"),
                           (dx * dx + dy * dy).cast("double").alias("distance"))


def weighted_points(points: DataFrame) -> DataFrame:
    """Counted distinct coordinates ``x, y, weight`` (exact stand-in for the points)."""
    return points.groupBy("x", "y").agg(F.count(F.lit(1)).alias("weight"))


def cluster_sums(points: DataFrame, centroids: Centroids, weight: str | None = None
                 ) -> DataFrame:
    """Per non-empty cluster: ``size`` and the sums ``sx``, ``sy`` of its points.

    Each map task folds its points into at most k partial rows before the
    shuffle.
    """
    w = weight or "1L"
    near = _nearest_sql("x", "y", centroids)
    assigned = points.selectExpr(f"CAST(({near}).cid AS INT) AS cluster_id",
                                 f"{w} AS w", f"x * {w} AS wx", f"y * {w} AS wy")
    return assigned.groupBy("cluster_id").agg(
        F.sum("w").alias("size"), F.sum("wx").alias("sx"), F.sum("wy").alias("sy"))


def kmeans_step(points: DataFrame, centroids: Centroids, weight: str | None = None
                ) -> DataFrame:
    """One Lloyd update: ``cluster_id, size, x, y`` of each non-empty cluster."""
    sums = cluster_sums(points, centroids, weight)
    return sums.select("cluster_id", "size",
                       truncated_div(F.col("sx"), F.col("size")).alias("x"),
                       truncated_div(F.col("sy"), F.col("size")).alias("y"))


def _div_toward_zero(a: int, b: int) -> int:
    q = abs(a) // b
    return q if a >= 0 else -q


#: Session settings for the small per-update job.
ITERATION_CONF = {"spark.sql.codegen.wholeStage": "false", "spark.sql.shuffle.partitions": "1"}


@dataclass
class KMeansResult:
    """Final centroids, number of updates and the per-update history."""
    centroids: Centroids
    iterations: int
    history: list[tuple]  # (iteration, cluster_id, old_x, old_y, new_x, new_y, shift, total, conv)
    converged: bool


def _shift(a: tuple[int, int], b: tuple[int, int]) -> int:
    return (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2


def kmeans_fit(points: DataFrame, centroids: Centroids, eta: float = 20.0,
               max_iterations: int = 120, weight: str | None = None) -> KMeansResult:
    """Lloyd iterations from ``centroids`` until the total shift is below ``eta``.

    ``points`` should be small and materialised (see :func:`weighted_points`
    and :func:`prepare_points`); each update reads it once.
    """
    current = [(int(x), int(y)) for x, y in centroids]
    history: list[tuple] = []
    converged = False
    iteration = 0
    while iteration < max_iterations:
        iteration += 1
        # Centroids are literals, so every update is a new plan; compiling a
        # whole-stage program per update costs more than the small scan it runs.
        # Each map task sends at most k rows, so one reduce task merges them.
        with session_conf(points.sparkSession, ITERATION_CONF):
            rows = cluster_sums(points, current, weight).collect()  # at most k rows
        new = list(current)
        for r in rows:
            n = int(r["size"])
            new[r["cluster_id"]] = (_div_toward_zero(int(r["sx"]), n),
                                    _div_toward_zero(int(r["sy"]), n))
        shifts = [_shift(o, n) for o, n in zip(current, new)]
        total = float(sum(shifts))
        converged = total < eta
        history.extend((iteration, c, o[0], o[1], n[0], n[1], float(s), total, converged)
                       for c, (o, n, s) in enumerate(zip(current, new, shifts)))
        current = new
        if converged:
            break
    return KMeansResult(current, iteration, history, converged)


TRACE_SCHEMA = T.StructType([
    T.StructField("iteration", T.IntegerType()), T.StructField("cluster_id", T.IntegerType()),
    T.StructField("old_x", T.LongType()), T.StructField("old_y", T.LongType()),
    T.StructField("new_x", T.LongType()), T.StructField("new_y", T.LongType()),
    T.StructField("shift", T.DoubleType()), T.StructField("total_shift", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
])


def trace_frame(spark: SparkSession, result: KMeansResult) -> DataFrame:
    """The fit's history as rows (k per update)."""
    return spark.createDataFrame(result.history, TRACE_SCHEMA)


def fit_cost(points: DataFrame, centroids: Centroids, weight: str) -> DataFrame:
    """One row: ``clusters`` nearest to some point, and ``cost``, the sum of squared distances to them."""
    near = points.select(nearest("x", "y", centroids).alias("near"), F.col(weight).alias("w"))
    return near.agg(F.count_distinct("near.cid").cast("int").alias("clusters"),
                    F.coalesce(F.sum(F.col("near.d").cast("double") * F.col("w")), F.lit(0.0)).alias("cost"))


def prepare_points(points: DataFrame) -> DataFrame:
    """Weighted distinct points, checkpointed to shared storage for the iterations."""
    return checkpointed(weighted_points(points))


def counted_by_age(points: DataFrame) -> DataFrame:
    """Distinct coordinates with their number of ``old`` (a boolean of each point) and ``new`` points, checkpointed."""
    return checkpointed(points.groupBy("x", "y").agg(F.count_if("old").alias("old"), F.count_if(~F.col("old")).alias("new")))


def drift(points: DataFrame, saved: DataFrame) -> DataFrame:
    """Size, share and mean squared distance of old and new points per cluster of ``saved`` centroids.

    ``points`` are counted as by :func:`counted_by_age`. Clusters without points
    are listed too; values without points to stand on are null.
    """
    centroids = saved.orderBy("cluster_id").collect()  # one row per cluster
    near = points.select(nearest("x", "y", [(c["x"], c["y"]) for c in centroids]).alias("near"), "old", "new")
    sums = near.groupBy(F.col("near.cid").alias("cluster_id")).agg(
        *[F.sum(age).alias(f"{age}_size") for age in ("old", "new")],
        *[F.sum(F.col("near.d").cast("double") * F.col(age)).alias(f"{age}_sum") for age in ("old", "new")])
    sized = saved.join(sums, "cluster_id", "left").fillna(0, ["old_size", "new_size"])
    everything = Window.partitionBy()  # one row per cluster
    return sized.select(
        "cluster_id", "x", "y", "old_size", "new_size",
        *[F.try_divide(100 * F.col(f"{age}_size"), F.sum(f"{age}_size").over(everything)).alias(f"{age}_share") for age in ("old", "new")],
        *[F.try_divide(f"{age}_sum", f"{age}_size").alias(f"{age}_cost") for age in ("old", "new")])


def cluster_summary(points: DataFrame, centroids: Centroids, spread: int = 50_000,
                    weight: str | None = None, vocabulary: Sequence[str] = LANGUAGES
                    ) -> DataFrame:
    """Per non-empty cluster: dominant language, its share, size and median score.

    A point's language index is ``x div spread``; the median is the exact
    integer median of ``y``.
    """
    w = F.col(weight) if weight else F.lit(1).cast("bigint")
    near = nearest("x", "y", centroids)
    assigned = points.select(near["cid"].cast("int").alias("cluster_id"),
                             truncated_div(F.col("x"), F.lit(spread)).cast("int")
                             .alias("lang_index"),
                             "y", w.alias("__w"))
    dom = dominant_by_key(assigned, ["cluster_id"], "lang_index", weight="__w")
    med = exact_median_by_key(assigned, ["cluster_id"], "y", weight="__w",
                              name="median_score", count_name="__n")
    return (dom.join(med, "cluster_id")
            .select("cluster_id", category_label(F.col("lang_index"), vocabulary)
                    .alias("language"), "percent", "percent_exact",
                    F.col("size").cast("bigint").alias("size"), "median_score"))


class SeedingError(ValueError):
    """The points cannot give the requested seeds."""


def draw_seeds(points: DataFrame, k: int = 45, spread: int = 50_000,
               languages: int = 15, seed: int = 42) -> list[Row]:
    """``k`` starting points (``id, x, y``) in order of (x, y, id).

    With ``spread`` of at least 500 every language index gets ``k / languages``
    distinct points of its own; below that, ``k`` points are drawn regardless of
    language. Fails before producing rows when ``k`` is not a multiple of
    ``languages`` or a language has too few points.
    """
    if k % languages != 0:
        raise SeedingError(f"k = {k} is not a multiple of {languages} languages")
    if spread >= 500:
        lang = truncated_div(F.col("x"), F.lit(spread)).cast("int").alias("lang_index")
        drawn = sample_per_group(points.select("id", "x", "y", lang), "lang_index",
                                 k // languages, seed).drop("lang_index")
    else:
        drawn = sample_fixed_size(points.select("id", "x", "y"), k, seed)
    rows = drawn.orderBy("x", "y", "id").collect()  # exactly k rows
    if len(rows) != k:
        raise SeedingError(f"expected {k} seeds, drew {len(rows)}")
    return rows


def seed_centroids(points: DataFrame, k: int = 45, spread: int = 50_000,
                   languages: int = 15, seed: int = 42) -> DataFrame:
    """The points of :func:`draw_seeds` as rows ``cluster_id, id, x, y``."""
    rows = draw_seeds(points, k, spread, languages, seed)
    return points.sparkSession.createDataFrame([(i, r["id"], r["x"], r["y"]) for i, r in enumerate(rows)],
                                               "cluster_id int, id bigint, x bigint, y bigint")
