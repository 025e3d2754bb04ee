"""Pairs of activities, and the adjusted gap in work hours against a plain matrix computation over every person."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from quarry.operators.activities import GAP_TERMS, activity_pairs, adjusted_work_gap
from quarry.plans.survey_sql import _RESPONDENTS


def employed(data_dir: str) -> np.ndarray:
    """Weight, hours and terms of every employed respondent."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW activity_summary AS SELECT * FROM read_parquet('{data_dir}/activity_summary.parquet')")
    rows = con.execute(_RESPONDENTS + """
        SELECT tufnwgtp, w_min / 60, 1, sex = 'male', age = 'young', age = 'elder', tudiaryday IN (1, 7), trchildnum > 0
        FROM resp JOIN clean USING (tucaseid) WHERE working = 'working' AND tufnwgtp > 0""").fetchall()
    return np.array(rows, float)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_gap_equals_plain_least_squares(spark, data_root, folder):
    people = employed(f"{data_root}/{folder}")
    w, hours, facts = people[:, 0], people[:, 1], people[:, 2:]
    wanted = np.linalg.lstsq(facts * np.sqrt(w)[:, None], hours * np.sqrt(w), rcond=None)[0]
    inverse = np.linalg.inv(facts.T @ (facts * w[:, None]))
    scores = facts * (w * (hours - facts @ wanted))[:, None]
    errors = np.sqrt(np.diag(inverse @ scores.T @ scores @ inverse))
    survey = spark.read.parquet(f"{data_root}/{folder}/activity_summary.parquet")
    got = {r.term: r for r in adjusted_work_gap(survey).collect()}
    assert list(got) == list(GAP_TERMS) and {r.respondents for r in got.values()} == {len(people)}
    assert np.allclose([r.coefficient for r in got.values()], wanted, rtol=1e-8, atol=1e-9)
    assert np.allclose([r.std_error for r in got.values()], errors, rtol=1e-8)


def test_no_gap_without_distinguishable_terms(spark, sf001, odd):
    """Men only, nobody, and a table where every employed person has a null somewhere."""
    survey = spark.read.parquet(f"{sf001}/activity_summary.parquet")
    for some in (survey.where("tesex = 1"), survey.limit(0), spark.read.parquet(f"{odd}/activity_summary.parquet")):
        rows = adjusted_work_gap(some).collect()
        assert len(rows) == 6 and all(r.coefficient is None and r.std_error is None for r in rows)


PEOPLE = [("a", 2.0, 10.0, 5.0, 0.0), ("a", 2.0, 10.0, 5.0, 0.0), ("a", 2.0, 20.0, 5.0, 0.0), ("idle", 1.0, 0.0, 0.0, 0.0),
          ("d", 1.0, 1.0, 0.0, 4.0), ("gap", 3.0, 1.0, None, 4.0), (None, 3.0, 1.0, 1.0, 4.0)]
SURVEY = "tucaseid string, tufnwgtp double, t010101 double, t020101 double, t500101 double"


def test_pairs_of_odd_people(spark):
    """Equal rows count once, others of the same id again; nulls are left out; who does nothing counts in the total."""
    rows = {(r.activity_a, r.activity_b): r[2:] for r in activity_pairs(spark.createDataFrame(PEOPLE, SURVEY)).collect()}
    assert rows.keys() == {("t010101", "t020101"), ("t010101", "t500101")}
    assert rows["t010101", "t020101"] == pytest.approx((2, 400 / 6, 1.2))
    assert rows["t010101", "t500101"] == pytest.approx((1, 100 / 6, 1.2))
    for nobody in (PEOPLE[3:4], PEOPLE[5:], []):
        assert activity_pairs(spark.createDataFrame(nobody, SURVEY)).collect() == []


def test_lists_of_activities_are_built_once(spark):
    """Only after copies are dropped, not in a filter on the stored rows too."""
    pairs = activity_pairs(spark.createDataFrame(PEOPLE, SURVEY))
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("array_insert") == 1
