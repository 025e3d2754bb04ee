"""Time-use survey jobs: respondent summaries, cohort averages, audits and the report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.config import fresh_dir
from quarry.operators import activities, cohorts
from quarry.operators.sampling import sample_fraction_of_copies
from quarry.sources import catalog, tables
from quarry.sources.survey import read_header_csv

SUMMARY_VIEW = "summary_view"
SUMMARY_TABLE = "summary_view_tab"
QUARANTINE_VIEW = "summary_quarantine"


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.load(spark, data_dir, "activity_summary")


def _survey_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey; view ``summary_quarantine`` has the respondents that a null sets aside."""
    tables.register_view(quarantined_respondents(spark, data_dir), QUARANTINE_VIEW)
    return _survey(spark, data_dir)


def respondent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hours of primary needs, work and other per respondent, with labels."""
    return cohorts.respondent_summary(_survey_with_quarantine(spark, data_dir))


def cohort_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily hours per cohort, rounded to one decimal."""
    return cohorts.cohort_averages(respondent_summary(spark, data_dir))


def cohort_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily hours per cohort and per subtotal over working status, sex and age band."""
    return cohorts.cohort_subtotals(respondent_summary(spark, data_dir))


def cohort_averages_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded cohort means through SQL over a named view."""
    return cohorts.cohort_averages_sql(respondent_summary(spark, data_dir), "respondents")


def cohort_averages_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded cohort means bound to the declared record type."""
    return cohorts.cohort_averages_typed(respondent_summary(spark, data_dir))


def udf_round_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded cohort means rounded by a caller-supplied Python function."""
    return cohorts.udf_round(cohort_averages_sql(spark, data_dir), cohorts.decimal_half_up)


def classify_activity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every survey column with its activity group (or null)."""
    return cohorts.classify_activity_columns(spark, _survey(spark, data_dir).columns)


def unpivot_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per respondent and activity column."""
    return cohorts.unpivot_activities(_survey(spark, data_dir))


def label_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working status, sex and age band of every respondent."""
    cols = ["tucaseid", "telfs", "tesex", "teage"]
    s = catalog.load(spark, data_dir, "activity_summary", cols)
    return cohorts.label_respondents(cohorts.distinct_respondents(s))


def survey_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cells per survey column."""
    return cohorts.null_audit(_survey(spark, data_dir))


def quarantined_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents set aside because their row holds a null, with the number of nulls."""
    _, held = cohorts.split_nulls(_survey(spark, data_dir))
    return cohorts.distinct_respondents(held)


def duplicate_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondent ids stored more than once."""
    ids = catalog.load(spark, data_dir, "activity_summary", ["tucaseid"])
    return (ids.groupBy("tucaseid").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def reconcile_cohort_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded cohort averages checked against the unrounded SQL means: OK or NOK."""
    summary = respondent_summary(spark, data_dir)
    return cohorts.reconcile(cohorts.cohort_averages_sql(summary, "respondents"),
                             cohorts.cohort_averages(summary))


def join_cohorts_using(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each respondent beside the rounded averages of their cohort (active age only)."""
    summary = respondent_summary(spark, data_dir)
    active = cohorts.cohort_averages(summary).where(F.col("age") == "active")
    return cohorts.join_cohorts(summary, active)


def cohort_activity_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean minutes of each classified activity per cohort."""
    return cohorts.cohort_activity_means(_survey_with_quarantine(spark, data_dir))


def sample_fraction(spark: SparkSession, data_dir: str, fraction: float = 0.2,
                    seed: int = 42) -> DataFrame:
    """A repeatable Bernoulli fifth of the stored survey rows."""
    cols = ["tucaseid", "telfs", "tesex", "teage"]
    s = catalog.load(spark, data_dir, "activity_summary", cols)
    return sample_fraction_of_copies(s, "tucaseid", fraction, seed)


def survey_from_csv(spark: SparkSession, location: str) -> DataFrame:
    """The survey CSV files at ``location`` with names from the header and types by position."""
    return read_header_csv(spark, location)


def weighted_cohort_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey-weighted mean daily hours per cohort."""
    return cohorts.weighted_cohort_means(_survey(spark, data_dir))


def activity_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of people engaged in each major activity and their minutes, by sex and kind of day."""
    return cohorts.participation(_survey(spark, data_dir))


def activity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of activities that people do on one day, and how that compares with chance."""
    return activities.activity_pairs(_survey_with_quarantine(spark, data_dir))


def adjusted_work_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily work hours of employed men against women, with age, kind of day and children held equal."""
    return activities.adjusted_work_gap(_survey_with_quarantine(spark, data_dir))


def time_use_report(spark: SparkSession, location: str, table: str = SUMMARY_TABLE
                    ) -> DataFrame:
    """Survey CSV files (with a header) to the saved table of cohort averages.

    Names come from the header and types by position; a non-numeric value
    fails the job and rows with an empty field are quarantined (view
    ``summary_quarantine``: id and number of empty fields). The cohort rows
    are bound to the record type, registered as view ``summary_view`` and
    replace ``table``, which is returned.
    """
    stage = fresh_dir(spark, "time_use_report")
    survey = read_header_csv(spark, location)
    # One pass over the files: every respondent folded to a few narrow columns
    # with its null count, written once, split into kept and quarantined rows.
    narrow = survey.select(cohorts.ID,
                           cohorts.null_count(survey.columns).cast("int").alias("null_columns"),
                           "telfs", *cohorts.respondent_columns(survey.columns)).distinct()
    status = F.when(F.col("null_columns") > 0, F.lit("quarantined")).otherwise(F.lit("ok"))
    narrow.withColumn("status", status).write.partitionBy("status").parquet(stage)
    staged = spark.read.parquet(stage)
    kept = staged.where((F.col("status") == "ok") & (F.col("telfs") <= 4))
    summary = kept.select(cohorts.ID, *cohorts.COHORT_KEYS,
                          *[(F.col(f"{g}_minutes") / 60.0).alias(g) for g in cohorts.GROUPS])
    result = cohorts.cohort_averages_typed(summary)
    tables.register_view(staged.where(F.col("status") == "quarantined")
                         .select(cohorts.ID, "null_columns"), QUARANTINE_VIEW)
    tables.register_view(result, SUMMARY_VIEW)
    return tables.replace_table(result, table)


def compare_by_sex(spark: SparkSession, table: str = SUMMARY_TABLE) -> DataFrame:
    """Dashboard: working people of active age by sex, most work first."""
    t = tables.scan_table(spark, table)
    return (t.where((F.col("working") == "working") & (F.col("age") == "active"))
            .select("sex", "primaryNeeds", "work", "other")
            .orderBy(F.desc("work"), F.asc("sex")))


def compare_by_employment(spark: SparkSession, table: str = SUMMARY_TABLE) -> DataFrame:
    """Dashboard: men of active age, working and not working."""
    t = tables.scan_table(spark, table)
    return (t.where((F.col("age") == "active") & (F.col("sex") == "male"))
            .select("sex", "primaryNeeds", "work", "other", "working"))
