"""Integer k-means: exact small cases and a brute-force comparison on real points."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators import kmeans as km
from quarry.operators.sampling import SampleTooSmall
from quarry.plans import forum


def _points(spark, ys, xs=None):
    xs = xs or [0] * len(ys)
    return spark.createDataFrame([(i, x, y) for i, (x, y) in enumerate(zip(xs, ys))],
                                 "id bigint, x bigint, y bigint")


def test_small_fit_ties_and_empty_cluster(spark):
    pts = _points(spark, [0, 1, 5, 10, 11, 30])
    r = km.kmeans_fit(pts, [(0, 0), (0, 10), (0, 1000)], eta=20.0)
    # y = 5 ties between 0 and 10 and goes to cluster 0; cluster 2 stays empty.
    assert r.centroids == [(0, 2), (0, 17), (0, 1000)]
    assert r.iterations == 2 and r.converged
    assert [h[7] for h in r.history if h[1] == 0] == [53.0, 0.0]
    summary = km.cluster_summary(pts, r.centroids).orderBy("cluster_id").collect()
    assert [(s["cluster_id"], s["size"], s["median_score"]) for s in summary] == [
        (0, 3, 1), (1, 3, 11)]


def test_exact_median(spark):
    from quarry.operators.stats import exact_median_by_key
    values = {0: [12, 2, 30, 7], 1: [9, 4, 100], 2: [6], 3: [-3, -4], 4: [5, 5, 5, 8]}
    rows = [(k, v) for k, vs in values.items() for v in vs]
    df = spark.createDataFrame(rows, "k int, v bigint")
    got = {r["k"]: r["median"] for r in exact_median_by_key(df, ["k"], "v").collect()}
    assert got == {0: 9, 1: 9, 2: 6, 3: -3, 4: 5}  # (7 + 12) / 2 and (-4 - 3) / 2 lose their half


def _brute_kmeans(points, centroids, eta=20.0, max_iter=120):
    pts = np.array(points, dtype=np.int64)
    cents = np.array(centroids, dtype=np.int64)
    for it in range(1, max_iter + 1):
        d = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)  # first index on ties
        new = cents.copy()
        for c in range(len(cents)):
            m = pts[assign == c]
            if len(m):
                s = m.sum(axis=0)
                new[c] = [int(s[0] / len(m)) if s[0] >= 0 else -int(-s[0] / len(m)),
                          int(s[1] / len(m)) if s[1] >= 0 else -int(-s[1] / len(m))]
        shift = float(((new - cents) ** 2).sum())
        cents = new
        if shift < eta:
            return [tuple(map(int, c)) for c in cents], it
    return [tuple(map(int, c)) for c in cents], max_iter


@pytest.mark.parametrize("spread,language_major", [(50_000, True), (1, False)])
def test_fit_matches_brute_force(spark, sf001, spread, language_major):
    pts = forum.question_points(spark, sf001, spread)
    local = [(r["x"], r["y"]) for r in pts.collect()]
    start = km.grid_centroids(spread, 15, language_major=language_major)
    want, iters = _brute_kmeans(local, start)
    r = km.kmeans_fit(km.prepare_points(pts), start, weight="weight")
    assert r.centroids == want and r.iterations == iters


def test_seeds_three_per_language(spark, sf001):
    seeds = forum.seed_centroids(spark, sf001).collect()
    assert [s["cluster_id"] for s in seeds] == list(range(45))
    langs = [s["x"] // 50_000 for s in seeds]
    assert sorted(langs) == sorted(list(range(15)) * 3)
    assert len({s["id"] for s in seeds}) == 45
    keys = [(s["x"], s["y"], s["id"]) for s in seeds]
    assert keys == sorted(keys)
    again = forum.seed_centroids(spark, sf001).collect()
    assert again == seeds


def test_seeding_failures(spark):
    pts = _points(spark, [1, 2, 3, 4], xs=[0, 0, 50_000, 50_000])
    with pytest.raises(km.SeedingError):
        km.seed_centroids(pts, k=44)
    with pytest.raises(SampleTooSmall):
        km.seed_centroids(pts, k=6, languages=2)


def test_forum_clusters_cover_all_points(spark, sf001):
    out = forum.forum_clusters(spark, sf001)
    total = forum.count_scored(spark, sf001).first()["n"]
    rows = out.collect()
    assert sum(r["size"] for r in rows) == total
    assert all(r["percent"] in (0.0, 100.0) for r in rows)


def test_written_reports(spark, sf001):
    forum.forum_clusters(spark, sf001)
    lines = [r["line"] for r in spark.table(forum.CLUSTERS_TABLE).orderBy("median_score", "cluster_id").collect()]
    assert lines and all("%)" in line for line in lines)
    for _ in range(2):  # a second run replaces the first report
        report = [r["line"] for r in forum.cluster_report_file(spark, sf001).collect()]
    assert [r[0] for r in spark.table(forum.REPORT_TABLE).collect()] == report
    assert report[0] == "Resulting clusters:" and len(report[2]) == 48
    medians = [int(line[:7]) for line in report[3:]]
    assert medians == sorted(medians)
    assert sum(int(line[-7:]) for line in report[3:]) == forum.count_scored(spark, sf001).first()["n"]


def test_cost_of_45_clusters_is_that_of_the_fit(spark, sf001):
    got = {r["k"]: r for r in forum.kmeans_cost_by_k(spark, sf001).collect()}
    fit = forum.kmeans_fit(spark, sf001).collect()
    centres = np.array([(r["x"], r["y"]) for r in sorted(fit)])
    local = np.array([(r["x"], r["y"]) for r in forum.question_points(spark, sf001).collect()])
    d = ((local[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert sorted(got) == [15, 30, 45, 60, 75]
    assert tuple(got[45]) == (45, fit[0]["iterations"], len(set(d.argmin(axis=1))), float(d.min(axis=1).sum()))


def test_report_line_format(spark):
    from pyspark.sql import functions as F
    from quarry.functions.report import cluster_report_line
    df = spark.createDataFrame([(1, "Java", 100.0, 383480), (10271, "Objective-C", 0.0, 2)],
                               "m bigint, l string, p double, s bigint")
    lines = [r[0] for r in df.select(cluster_report_line(F.col("m"), F.col("l"), F.col("p"),
                                                         F.col("s"))).collect()]
    assert lines == ["      1  Java              (100.0%)       383480",
                     "  10271  Objective-C       (0.0  %)            2"]


def test_forum_clusters_match_brute_force_from_its_seeds(spark, sf001):
    seeds = forum.seed_centroids(spark, sf001).orderBy("cluster_id").collect()
    local = [(r["x"], r["y"]) for r in forum.question_points(spark, sf001).collect()]
    want, _ = _brute_kmeans(local, [(s["x"], s["y"]) for s in seeds])
    got = {r["cluster_id"]: (r["centroid_x"], r["centroid_y"], r["size"])
           for r in forum.forum_clusters(spark, sf001).collect()}
    pts = np.array(local, dtype=np.int64)
    cents = np.array(want, dtype=np.int64)
    assign = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    sizes = np.bincount(assign, minlength=len(want))
    assert got == {c: (want[c][0], want[c][1], int(sizes[c])) for c in range(len(want))
                   if sizes[c] > 0}


def test_real_valued_centres_are_a_lloyd_fixed_point(spark, sf001):
    out = forum.kmeans_real_centres(spark, sf001).collect()
    local = np.array([(r["x"], r["y"]) for r in forum.question_points(spark, sf001).collect()],
                     dtype=float)
    centres = np.array([(r["centre_x"], r["centre_y"]) for r in sorted(out, key=lambda r: r[0])])
    assert sum(r["size"] for r in out) == len(local)
    assign = ((local[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    for c in range(len(centres)):
        members = local[assign == c]
        if len(members):
            assert np.allclose(members.mean(axis=0), centres[c], rtol=1e-3, atol=1e-3)


def test_small_spread_seeds_ignore_language(spark, sf001):
    pts = forum.question_points(spark, sf001, spread=1)
    seeds = km.seed_centroids(pts, k=45, spread=1).collect()
    assert len({s["id"] for s in seeds}) == 45
    local = {(r["id"], r["x"], r["y"]) for r in pts.collect()}
    assert all((s["id"], s["x"], s["y"]) in local for s in seeds)
