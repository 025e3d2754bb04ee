"""Survey statistics that look at people across activities: what goes together, and gaps with the rest held equal."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.config import checkpointed
from quarry.operators.cohorts import ID, respondent_columns, split_nulls


def activity_pairs(survey: DataFrame, weight: str = "tufnwgtp") -> DataFrame:
    """How many people do both activities of a pair on one day, and how that compares with chance (``lift``).

    Copies of a respondent count once and respondents with a null anywhere are
    left out. Tasks add their people up to one row per pair of activity
    columns, so the shuffle doesn't grow with the number of people.
    """
    clean, _ = split_nulls(survey)
    cols = sorted(c for c in clean.columns if re.fullmatch("t[0-9]{6}", c))
    people = clean.select(ID, F.col(weight).cast("double").alias("w"),
                          F.expr(f"array({', '.join(f'`{c}`' for c in cols)})").alias("minutes")).distinct()
    # Everybody does -1, which gives the total; a pair of an activity with itself gives its own weight.
    done = people.selectExpr("w", f"array_prepend(filter(sequence(0, {len(cols) - 1}), i -> minutes[i] > 0), -1) AS done")
    # No list is empty, so the outer form gives the same rows. For the plain one Spark would look for empty lists
    # before it drops copies, and build each list there from the columns, all of them again for every element.
    pairs = (done.select("w", "done", F.posexplode_outer("done").alias("at", "a"))
             .select("w", "a", F.explode(F.expr("slice(done, at + 1, size(done))")).alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("respondents"), F.sum("w").alias("w")))

    def own_weight(*keys: str) -> Column:
        return F.max(F.when(F.col("a") == F.col("b"), F.col("w"))).over(Window.partitionBy(*keys))

    total = F.max(F.when(F.col("b") == -1, F.col("w"))).over(Window.partitionBy())
    names = F.expr(f"array({', '.join(f'{c!r}' for c in cols)})")
    return (pairs.select("*", own_weight("a").alias("w_a"), own_weight("b").alias("w_b"), total.alias("w_all"))
            .where("a >= 0 AND a < b")
            .select(names[F.col("a")].alias("activity_a"), names[F.col("b")].alias("activity_b"), "respondents",
                    F.try_divide(F.col("w") * 100, "w_all").alias("percent_both"),
                    F.try_divide(F.col("w") * F.col("w_all"), F.col("w_a") * F.col("w_b")).alias("lift")))


#: Terms that explain the daily hours of work, each 1 where its condition holds and else 0.
GAP_TERMS = {"intercept": "true", "male": "sex = 'male'", "young": "age = 'young'", "elder": "age = 'elder'",
             "weekend": "tudiaryday IN (1, 7)", "children": "trchildnum > 0"}


def adjusted_work_gap(survey: DataFrame, weight: str = "tufnwgtp") -> DataFrame:
    """Weighted least squares of employed people's daily work hours on :data:`GAP_TERMS`, with robust standard errors.

    The terms are yes-or-no facts, so people fall into a few dozen kinds and
    the sums per kind are all that reaches the driver. Where the data can't tell
    the terms apart, coefficients and errors are null.
    """
    clean, _ = split_nulls(survey)
    people = checkpointed(
        clean.select(ID, F.col(weight).cast("double").alias("w"), "tudiaryday", "trchildnum", *respondent_columns(clean.columns))
        .where("working = 'working' AND w > 0").distinct()
        .selectExpr("w", "work_minutes / 60 AS hours", *[f"CAST({rule} AS INT) AS {term}" for term, rule in GAP_TERMS.items()]))
    kinds = people.groupBy(*GAP_TERMS).agg(F.count("*").alias("n"), F.sum("w").alias("w"),
                                           F.sum(F.col("w") * F.col("hours")).alias("w_hours")).collect()
    facts = np.array([[row[t] for t in GAP_TERMS] for row in kinds], float).reshape(-1, len(GAP_TERMS))
    respondents = sum(row["n"] for row in kinds)
    schema = "term string, coefficient double, std_error double, respondents bigint"
    if not kinds or np.linalg.matrix_rank(facts) < len(GAP_TERMS):
        return people.sparkSession.createDataFrame([(t, None, None, respondents) for t in GAP_TERMS], schema)
    scale = sum(row["w"] for row in kinds)
    inverse = np.linalg.inv(facts.T * [row["w"] / scale for row in kinds] @ facts)
    coefficients = inverse @ facts.T @ [row["w_hours"] / scale for row in kinds]

    expected = sum((F.col(t) * float(c) for t, c in zip(GAP_TERMS, coefficients, strict=True)), F.lit(0.0))
    squares = people.groupBy(*GAP_TERMS).agg(
        F.sum(F.pow(F.col("w") / scale * (F.col("hours") - expected), 2)).alias("squares")).collect()
    facts = np.array([[row[t] for t in GAP_TERMS] for row in squares], float)
    spread = inverse @ (facts.T * [row["squares"] for row in squares] @ facts) @ inverse
    rows = [(t, float(c), float(e), respondents)
            for t, c, e in zip(GAP_TERMS, coefficients, np.sqrt(spread.diagonal()), strict=True)]
    return people.sparkSession.createDataFrame(rows, schema)
