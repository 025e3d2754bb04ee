"""Survey folding, cohort averages and their rounding, on small exact inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from quarry.functions.numeric import balanced_sum
from quarry.operators import cohorts
from quarry.sources.survey import read_header_csv

# A made-up survey with every rule of the folding in view.
SURVEY = """tucaseid,telfs,tesex,teage,t010101,t180101,t050101,t180501,t120303,t181201,t500101
r1,1,1,23,480,30,420,60,120,30,99
r2,2,1,55,510,30,300,0,240,0,0
r3,3,2,22,600,0,0,0,300,15,0
r4,4,2,56,540,0,60,0,360,0,0
r5,5,1,40,700,0,0,0,500,0,0
r6,1,2,14,570,0,120,0,180,0,0
"""


@pytest.fixture(scope="module")
def survey(spark, scratch):
    path = f"{scratch}/survey_small.csv"
    with open(path, "w") as fh:
        fh.write(SURVEY)
    return read_header_csv(spark, path)


def test_cohort_averages_small(survey):
    summary = cohorts.respondent_summary(survey)
    got = sorted(tuple(r) for r in cohorts.cohort_averages(summary).collect())
    assert got == [
        ("not working", "female", "elder", 9.0, 1.0, 6.0),
        ("not working", "female", "young", 10.0, 0.0, 5.3),  # 5.25 rounds up
        ("working", "female", "elder", 9.5, 2.0, 3.0),       # 14 is elder
        ("working", "male", "active", 8.8, 6.5, 3.3),        # t500101 ignored
    ]
    sql = {tuple(r[:3]): tuple(r[3:]) for r in cohorts.cohort_averages_sql(summary).collect()}
    assert sql[("working", "male", "active")] == (8.75, 6.5, 3.25)
    typed = sorted(tuple(r) for r in cohorts.cohort_averages_typed(summary).collect())
    assert typed == got
    udf = sorted(tuple(r) for r in cohorts.udf_round(cohorts.cohort_averages_sql(summary),
                                                     cohorts.decimal_half_up).collect())
    assert udf == got


def test_classification_precedence():
    cols = ["tucaseid", "t010101", "t180101", "t180301", "t180501", "t181201", "t050101",
            "t500101", "teage", "t030101", "t110101"]
    groups = cohorts.classify_columns(cols)
    assert groups == {"primaryNeeds": ["t010101", "t180101", "t180301", "t030101", "t110101"],
                      "work": ["t180501", "t050101"], "other": ["t181201"]}


def test_conform_fails_on_missing_column(survey):
    summary = cohorts.respondent_summary(survey).drop("work")
    with pytest.raises(cohorts.SchemaMismatch):
        cohorts.cohort_averages_typed(summary)


def test_wide_sum_is_balanced(spark):
    n = 400
    df = spark.range(3).select(*[(F.col("id") + i).alias(f"c{i}") for i in range(n)])
    total = df.select(balanced_sum([f"c{i}" for i in range(n)]).alias("s"))
    assert [r["s"] for r in total.orderBy("s").collect()] == [
        sum(range(n)) + k * n for k in range(3)]


@pytest.mark.parametrize("value", ["x", "NaN", "Inf", "12d", "1-2"])
def test_bad_number_fails(spark, scratch, value):
    path = f"{scratch}/survey_bad_{value}.csv"
    # A made-up survey line with a deliberately non-numeric code.
    with open(path, "w") as fh:
        fh.write(f"tucaseid,telfs,tesex\nr1,1,{value}\n")
    with pytest.raises(Exception, match="not a number"):
        read_header_csv(spark, path).select("tucaseid").collect()


def test_dropped_respondents_are_set_aside(spark, odd):
    from quarry.plans import survey
    for job in (survey.respondent_summary, survey.cohort_activity_means):
        spark.catalog.dropTempView("summary_quarantine")
        job(spark, odd)
        held = {r["tucaseid"]: r["null_columns"] for r in spark.table("summary_quarantine").collect()}
        rows = spark.read.parquet(f"{odd}/activity_summary.parquet").collect()
        assert held == {r["tucaseid"]: n for r in rows if (n := sum(v is None for v in r))}


def test_participation(spark):
    """Made-up people: r3 leaves out one answer, r1 is stored twice, r4 has no weight."""
    rows = [("r1", 1, 1, 2.0, 30, 10, 5), ("r1", 1, 1, 2.0, 30, 10, 5), ("r2", 1, 7, 1.0, 0, 0, 5),
            ("r3", 1, 1, 4.0, 10, None, 0), ("r4", 2, 3, 0.0, 20, 0, 0)]
    survey = spark.createDataFrame(rows, "tucaseid string, tesex int, tudiaryday int, tufnwgtp double, "
                                         "t010101 int, t010201 int, t500101 int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in cohorts.participation(survey).collect()}
    assert got == {("01", "male", "weekend"): (2, 1, 200 / 3, 80 / 3, 40.0),
                   ("50", "male", "weekend"): (3, 2, 300 / 7, 15 / 7, 5.0),
                   ("01", "female", "weekday"): (1, 1, None, None, None),
                   ("50", "female", "weekday"): (1, 0, None, None, None)}


def test_nulls_are_quarantined(spark, scratch):
    path = f"{scratch}/survey_nulls.csv"
    # The made-up survey with two cells blanked on purpose.
    with open(path, "w") as fh:
        fh.write(SURVEY.replace("r2,2,1,55,510,30,300,0,240,0,0", "r2,2,1,55,510,,300,0,240,,0"))
    df = read_header_csv(spark, path)
    _, held = cohorts.split_nulls(df)
    assert [tuple(r) for r in held.collect()] == [("r2", 2)]
    assert "r2" not in {r["tucaseid"] for r in cohorts.respondent_summary(df).collect()}


def test_reconcile_flags(spark):
    unrounded = spark.createDataFrame([("w", "m", "a", 1.25, 2.0, 3.0), ("w", "f", "a", 1.0, 1.0, 1.0),
                                       ("n", "f", "a", 1.0, 1.0, 1.0)],
                                      "working string, sex string, age string, "
                                      "primaryNeeds double, work double, other double")
    rounded = spark.createDataFrame([("w", "m", "a", 1.3, 2.0, 3.0), ("w", "f", "a", 1.1, 1.0, 1.0)],
                                    unrounded.schema)
    got = {tuple(r[:3]): r["status"] for r in cohorts.reconcile(unrounded, rounded).collect()}
    assert got == {("w", "m", "a"): "OK", ("w", "f", "a"): "NOK", ("n", "f", "a"): "NOK"}


def test_csv_round_trip_keeps_values(spark, odd, scratch):
    import tempfile

    from quarry.plans import survey, survey_sql
    from tests.oracle import assert_same_rows
    out = tempfile.mkdtemp(prefix="csv-", dir=scratch) + "/survey"
    spark.read.parquet(f"{odd}/activity_summary.parquet").write.option("header", True).csv(out)
    assert_same_rows(survey.survey_from_csv(spark, out), survey_sql.READ_HEADER_CSV, odd)
    report = survey.time_use_report(spark, out, table="report_check")
    assert_same_rows(report, survey_sql.COHORT_AVERAGES, odd)
    assert_same_rows(survey.compare_by_sex(spark, "report_check"), survey_sql.COMPARE_BY_SEX, odd,
                     ordered=True)


def test_report_quarantines_rows_with_empty_fields(spark, scratch):
    from quarry.plans import survey
    path = f"{scratch}/survey_report_nulls.csv"
    # The made-up survey with two cells blanked on purpose.
    with open(path, "w") as fh:
        fh.write(SURVEY.replace("r3,3,2,22,600,0,0,0,300,15,0", "r3,3,2,22,600,,0,0,300,15,"))
    report = survey.time_use_report(spark, path, table="report_nulls")
    held = [tuple(r) for r in spark.table("summary_quarantine").collect()]
    assert held == [("r3", 2)]
    assert ("not working", "female", "young") not in {tuple(r[:3]) for r in report.collect()}


def test_replace_table_keeps_the_latest_rows(spark):
    from quarry.sources.tables import replace_table, scan_table
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    replace_table(first, "replace_check")
    replace_table(second, "replace_check")
    assert sorted(tuple(r) for r in scan_table(spark, "replace_check").collect()) == [
        (2, "b"), (3, "c")]
