"""Time-use survey: classify activity columns, fold them per respondent, average per cohort.

The survey is wide: an id column, demographic codes and about a hundred
activity columns in minutes. Everything here is one ``select`` over the wide
table (narrow, code-generated) followed by at most one grouped aggregate over
a dozen cohorts, which Spark pre-aggregates on every map task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.categories import age_band, sex_label, working_status
from quarry.functions.numeric import balanced_sum, round_half_up

ID = "tucaseid"
COHORT_KEYS = ["working", "sex", "age"]
GROUPS = ["primaryNeeds", "work", "other"]

# Activity groups by column-name prefix. A column joins the first group (in
# this order) with a prefix it starts with; names matching none are ignored.
ACTIVITY_PREFIXES: dict[str, tuple[str, ...]] = {
    "primaryNeeds": ("t01", "t03", "t11", "t1801", "t1803"),
    "work": ("t05", "t1805"),
    "other": ("t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14",
              "t15", "t16", "t18"),
}

#: The declared record type of respondent and cohort rows.
SUMMARY_TYPE = T.StructType([
    T.StructField("working", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("primaryNeeds", T.DoubleType()),
    T.StructField("work", T.DoubleType()),
    T.StructField("other", T.DoubleType()),
])


def activity_group(name: str, prefixes: Mapping[str, Sequence[str]] = ACTIVITY_PREFIXES
                   ) -> str | None:
    """The group of column ``name`` (first matching prefix list), or None."""
    for group, pre in prefixes.items():
        if any(name.startswith(p) for p in pre):
            return group
    return None


def classify_columns(columns: Sequence[str],
                     prefixes: Mapping[str, Sequence[str]] = ACTIVITY_PREFIXES
                     ) -> dict[str, list[str]]:
    """Columns per group, in table order."""
    out: dict[str, list[str]] = {g: [] for g in prefixes}
    for c in columns:
        g = activity_group(c, prefixes)
        if g is not None:
            out[g].append(c)
    return out


def classify_activity_columns(spark: SparkSession, columns: Sequence[str],
                              prefixes: Mapping[str, Sequence[str]] = ACTIVITY_PREFIXES
                              ) -> DataFrame:
    """One row per column: ``column_name``, ``position`` (from 1), ``activity_group``."""
    schema = T.StructType([T.StructField("column_name", T.StringType()),
                           T.StructField("position", T.IntegerType()),
                           T.StructField("activity_group", T.StringType())])
    rows = [(c, i + 1, activity_group(c, prefixes)) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, schema)


def distinct_respondents(survey: DataFrame) -> DataFrame:
    """One row per respondent id (rows sharing an id are identical copies)."""
    return survey.distinct()


def null_count(columns: Sequence[str]) -> Column:
    """Number of null cells among ``columns`` in a row."""
    return balanced_sum([f"CAST(`{c}` IS NULL AS INT)" for c in columns], "0")


def split_nulls(survey: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows without nulls, quarantined rows with ``null_columns``).

    Works on stored rows; apply :func:`distinct_respondents` to the narrow
    quarantine result (copies are identical) to report each respondent once.
    """
    n = null_count(survey.columns)
    clean = survey.where(n == 0)
    held = survey.select(ID, n.cast("int").alias("null_columns")).where(F.col("null_columns") > 0)
    return clean, held


def label_respondents(survey: DataFrame) -> DataFrame:
    """``tucaseid`` with working status, sex and age band; no filter."""
    return survey.select(ID, working_status(F.col("telfs")).alias("working"),
                         sex_label(F.col("tesex")).alias("sex"),
                         age_band(F.col("teage")).alias("age"))


def respondent_columns(columns: Sequence[str],
                       prefixes: Mapping[str, Sequence[str]] = ACTIVITY_PREFIXES
                       ) -> list[Column]:
    """The three labels and the summed minutes per group (``<group>_minutes``)."""
    groups = classify_columns(columns, prefixes)
    sums = [balanced_sum([f"`{c}`" for c in groups[g]]).cast("double").alias(f"{g}_minutes")
            for g in GROUPS]
    return [working_status(F.col("telfs")).alias("working"),
            sex_label(F.col("tesex")).alias("sex"),
            age_band(F.col("teage")).alias("age"), *sums]


def respondent_minutes(clean: DataFrame,
                       prefixes: Mapping[str, Sequence[str]] = ACTIVITY_PREFIXES,
                       max_telfs: float = 4) -> DataFrame:
    """Labels and summed minutes per group (``<group>_minutes``) of labor-force rows."""
    return (clean.where(F.col("telfs") <= max_telfs)
            .select(ID, *respondent_columns(clean.columns, prefixes)))


def respondent_summary(survey: DataFrame,
                       prefixes: Mapping[str, Sequence[str]] = ACTIVITY_PREFIXES) -> DataFrame:
    """Per respondent: three labels and daily hours of each group.

    Copies count once, rows holding a null are left out (see
    :func:`split_nulls`) and only ``telfs <= 4`` is kept. Because copies are
    identical, each row is filtered and folded to seven narrow columns
    *before* copies are dropped, so the shuffle moves those columns instead
    of the whole wide row.
    """
    clean = survey.where(null_count(survey.columns) == 0)
    minutes = respondent_minutes(clean, prefixes).distinct()
    return minutes.select(ID, *COHORT_KEYS,
                          *[(F.col(f"{g}_minutes") / 60.0).alias(g) for g in GROUPS])


def _exact_means(summary: DataFrame) -> DataFrame:
    # Hours are minutes / 60; recovering the minutes (to 1e-6) before summing
    # makes the mean exactly sum(minutes) / (60 n), so halves round correctly.
    aggs = [F.sum(F.round(F.col(g) * 60.0, 6)).alias(f"__{g}") for g in GROUPS]
    agg = summary.groupBy(*COHORT_KEYS).agg(F.count(F.lit(1)).alias("__n"), *aggs)
    return agg.select(*COHORT_KEYS,
                      *[(F.col(f"__{g}") / (F.col("__n") * 60.0)).alias(g) for g in GROUPS])


def cohort_averages(summary: DataFrame, scale: int = 1) -> DataFrame:
    """Mean hours per cohort rounded half away from zero; plain column names."""
    means = _exact_means(summary)
    return means.select(*COHORT_KEYS, *[round_half_up(F.col(g), scale).alias(g) for g in GROUPS])


def cohort_subtotals(summary: DataFrame, scale: int = 1) -> DataFrame:
    """Mean hours per cohort and per subtotal, where ``all`` stands for every label of a key.

    People are added up per cohort first, so the subtotals are built from a dozen
    rows and still are exact means over people.
    """
    minutes = [F.sum(F.round(F.col(g) * 60.0, 6)).alias(g) for g in GROUPS]
    per_cohort = summary.groupBy(*COHORT_KEYS).agg(F.count("*").alias("respondents"), *minutes)
    totals = per_cohort.cube(*COHORT_KEYS).agg(
        F.sum("respondents").alias("respondents"), *[F.sum(g).alias(g) for g in GROUPS],
        *[F.grouping(k).alias(f"all_{k}") for k in COHORT_KEYS])
    return totals.select(
        *[F.when(F.col(f"all_{k}") == 1, "all").otherwise(F.col(k)).alias(k) for k in COHORT_KEYS], "respondents",
        *[round_half_up(F.col(g) / (F.col("respondents") * 60.0), scale).alias(g) for g in GROUPS])


# The cohort means as SQL over a named view of respondent rows ({view}); exact
# as above, unrounded.
COHORT_MEANS_SQL = """
SELECT working, sex, age,
       SUM(ROUND(primaryNeeds * 60, 6)) / (COUNT(*) * 60.0) AS primaryNeeds,
       SUM(ROUND(work * 60, 6)) / (COUNT(*) * 60.0) AS work,
       SUM(ROUND(other * 60, 6)) / (COUNT(*) * 60.0) AS other
FROM {view}
GROUP BY working, sex, age
"""


def cohort_averages_sql(summary: DataFrame, view: str = "respondents") -> DataFrame:
    """Unrounded cohort means through SQL over ``summary`` registered as ``view``."""
    summary.createOrReplaceTempView(view)
    return summary.sparkSession.sql(COHORT_MEANS_SQL.format(view=view))


class SchemaMismatch(ValueError):
    """A DataFrame lacks a column of the declared record type."""


def conform(df: DataFrame, schema: T.StructType = SUMMARY_TYPE) -> DataFrame:
    """Bind columns by name to ``schema``: fail on a missing column, cast, drop extras."""
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise SchemaMismatch(f"missing columns {missing}")
    nullable = T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
    return df.to(nullable)


def cohort_averages_typed(summary: DataFrame, scale: int = 1) -> DataFrame:
    """Rounded cohort means, with input and output bound to the record type."""
    return conform(cohort_averages(conform(summary), scale))


def _ship_self() -> None:
    import sys
    from quarry.config import ship_by_value
    ship_by_value(sys.modules[__name__])


def udf_round(means: DataFrame, rounder, scale: int = 1) -> DataFrame:
    """Round the mean columns with a caller-supplied scalar function.

    ``rounder(value: float, scale: int) -> float`` runs per value through an
    Arrow-batched Python UDF; use :func:`round_half_up` when a built-in suffices.
    """
    _ship_self()
    fn = F.udf(lambda v: None if v is None else float(rounder(v, scale)), "double",
               useArrow=True)
    return means.select(*COHORT_KEYS, *[fn(F.col(g)).alias(g) for g in GROUPS])


def decimal_half_up(value: float, scale: int) -> float:
    """Round the shortest decimal form of ``value`` half away from zero."""
    from decimal import ROUND_HALF_UP, Decimal
    q = Decimal(1).scaleb(-scale)
    return float(Decimal(repr(value)).quantize(q, rounding=ROUND_HALF_UP))


def unpivot_activities(survey: DataFrame,
                       prefixes: Mapping[str, Sequence[str]] = ACTIVITY_PREFIXES,
                       pattern: str = r"^t[0-9]{6}$") -> DataFrame:
    """One row per respondent and activity column: ``activity``, ``activity_group``, ``minutes``.

    Copies of a respondent count once; only the id and the activity columns are compared.
    """
    rx = re.compile(pattern)
    cols = [c for c in survey.columns if rx.match(c)]
    # As one array the minutes shuffle as a single value; a hundred columns make generated code too long to be compiled.
    packed = survey.selectExpr(ID, f"array({', '.join(f'`{c}`' for c in cols)}) AS minutes").distinct()
    names = ", ".join(f"'{c}'" for c in cols)
    groups = ", ".join(f"'{g}'" if g else "NULL" for g in (activity_group(c, prefixes) for c in cols))
    return packed.select(ID, F.posexplode("minutes").alias("at", "minutes")).selectExpr(
        ID, f"array({names})[at] AS activity", f"array({groups})[at] AS activity_group", "CAST(minutes AS DOUBLE) AS minutes")


def cohort_activity_means(survey: DataFrame,
                          prefixes: Mapping[str, Sequence[str]] = ACTIVITY_PREFIXES
                          ) -> DataFrame:
    """Mean stored minutes of each classified activity per cohort (unrounded).

    Respondents are compared and shuffled with their minutes as one array; each
    task adds them up per cohort and activity as it takes the arrays apart.
    """
    clean, _ = split_nulls(survey)
    groups = classify_columns(clean.columns, prefixes)
    cols = [(c, g) for g in GROUPS for c in groups[g]]
    labelled = (clean.where(F.col("telfs") <= 4)
                .select(ID, working_status(F.col("telfs")).alias("working"), sex_label(F.col("tesex")).alias("sex"),
                        age_band(F.col("teage")).alias("age"), F.expr(f"array({', '.join(f'`{c}`' for c, _ in cols)})").alias("minutes"))
                .distinct())
    means = (labelled.select(*COHORT_KEYS, F.posexplode("minutes").alias("at", "minutes"))
             .groupBy(*COHORT_KEYS, "at").agg(F.avg("minutes").alias("mean_minutes")))
    names, own = (", ".join(f"'{pair[i]}'" for pair in cols) for i in (0, 1))
    return means.selectExpr(*COHORT_KEYS, f"array({names})[at] AS activity", f"array({own})[at] AS activity_group", "mean_minutes")


def null_audit(survey: DataFrame) -> DataFrame:
    """Null cells per column (all columns listed), in one pass over the table."""
    counts = survey.agg(*[F.expr(f"count_if(`{c}` IS NULL) AS `{c}`") for c in survey.columns])
    return counts.unpivot([], survey.columns, "column_name", "null_cells")


def reconcile(unrounded: DataFrame, rounded: DataFrame, scale: int = 1,
              tolerance: float = 1e-9) -> DataFrame:
    """Left join on the cohort keys; 'OK' when every rounded value matches, else 'NOK'."""
    left = unrounded.alias("l")
    right = rounded.alias("r")
    cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in COHORT_KEYS]
    ok = F.col("r.working").isNotNull()
    for g in GROUPS:
        ok = ok & (F.abs(round_half_up(F.col(f"l.{g}"), scale) - F.col(f"r.{g}")) <= tolerance)
    return (left.join(right, cond, "left")
            .select(*[F.col(f"l.{k}").alias(k) for k in COHORT_KEYS],
                    F.when(ok, F.lit("OK")).otherwise(F.lit("NOK")).alias("status")))


def join_cohorts(summary: DataFrame, averages: DataFrame) -> DataFrame:
    """Respondent rows beside their cohort's averages (left join, one copy of the keys).

    There are twelve cohorts at most (two working states, two sexes, three age
    bands), so their table goes to every task and respondents stay where they are.
    """
    right = averages.select(*COHORT_KEYS, *[F.col(g).alias(f"avg_{g}") for g in GROUPS])
    return summary.join(F.broadcast(right), COHORT_KEYS, "left").select(
        ID, *COHORT_KEYS, *GROUPS, *[f"avg_{g}" for g in GROUPS])


def weighted_cohort_means(survey: DataFrame, weight: str = "tufnwgtp",
                          prefixes: Mapping[str, Sequence[str]] = ACTIVITY_PREFIXES
                          ) -> DataFrame:
    """Survey-weighted mean daily hours per cohort (unrounded).

    Respondents as :func:`respondent_summary` keeps them; each contributes in
    proportion to its survey weight: sum(weight × minutes) / (60 × sum(weight)).
    """
    clean = survey.where(null_count(survey.columns) == 0)
    rows = (clean.where(F.col("telfs") <= 4)
            .select(ID, F.col(weight).alias("__w"), *respondent_columns(clean.columns, prefixes))
            .distinct())
    agg = rows.groupBy(*COHORT_KEYS).agg(
        F.count(F.lit(1)).alias("respondents"), F.sum("__w").alias("weight"),
        *[F.sum(F.col("__w") * F.col(f"{g}_minutes")).alias(f"__{g}") for g in GROUPS])
    return agg.select(*COHORT_KEYS, "respondents", "weight",
                      *[(F.col(f"__{g}") / (F.col("weight") * 60.0)).alias(g) for g in GROUPS])


def participation(survey: DataFrame, weight: str = "tufnwgtp") -> DataFrame:
    """Who does what: people engaged in each major activity and their minutes, by sex and kind of day.

    A major activity is the first two digits of the activity columns' names.
    Respondents with a null in one of its columns are left out of that activity
    only. ``percent_engaged`` and both means are survey-weighted, and null where
    the weights add up to 0.
    """
    groups: dict[str, list[str]] = {}
    for c in survey.columns:
        if re.fullmatch("t[0-9]{6}", c):
            groups.setdefault(c[1:3], []).append(c)
    day_type = F.when(F.col("tudiaryday").isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))
    people = survey.select(ID, sex_label(F.col("tesex")).alias("sex"), day_type.alias("day_type"),
                           F.col(weight).cast("double").alias("w"),
                           *[balanced_sum([f"`{c}`" for c in cols]).cast("double").alias(g)
                             for g, cols in groups.items()]).distinct()
    long = people.unpivot(["sex", "day_type", "w"], list(groups), "major_group", "minutes").where("minutes IS NOT NULL")
    busy = F.col("minutes") > 0
    sums = long.groupBy("major_group", "sex", "day_type").agg(
        F.count("*").alias("respondents"), F.count_if(busy).alias("engaged"), F.sum("w").alias("w_all"),
        F.coalesce(F.sum(F.when(busy, F.col("w"))), F.lit(0.0)).alias("w_busy"),
        F.sum(F.col("w") * F.col("minutes")).alias("w_minutes"),
        F.sum(F.when(busy, F.col("w") * F.col("minutes"))).alias("w_busy_minutes"))
    return sums.select("major_group", "sex", "day_type", "respondents", "engaged",
                       F.try_divide(F.col("w_busy") * 100, "w_all").alias("percent_engaged"),
                       F.try_divide("w_minutes", "w_all").alias("mean_minutes"),
                       F.try_divide("w_busy_minutes", "w_busy").alias("engaged_minutes"))
