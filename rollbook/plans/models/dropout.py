"""Dropout risk model: the probability that a student does not re-enrol the following year.

Class is the strongest predictor of leaving, because students in final classes graduate. The model
therefore uses each class's historical log odds as an offset in a logistic regression on student
features. There are few feature combinations, so it is fitted on aggregated counts rather than on
individual students.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ages import census_age
from rollbook.functions.codes import IS_NEW_ENTRANT, IS_REPEATER
from rollbook.functions.text import Sql, all_not_null
from rollbook.operators.counting import count_by
from rollbook.operators.histories import build_student_transitions
from rollbook.plans.models.evaluation import EvaluationResult
from rollbook.sources.workspace import checkpoint, stage

AGE_IN_FIRST_CLASS = 6
MOST_ITERATIONS = 25

FEATURES = {
    "is_repeater": IS_REPEATER,
    "is_new_entrant": IS_NEW_ENTRANT,
    "is_male": "gender = 'M'",
    "is_public": "school_type = 1",
    "has_no_age": "years_over IS NULL",
    **{f"is_{years}_over": f"years_over >= {years}" for years in range(1, 7)},
}


def predict_dropout(enrolment: DataFrame, year: int) -> EvaluationResult:
    """Score the students enrolled in ``year`` with a model trained on earlier years.

    The following year is used only to derive the ``has_left`` label. The baseline predicts the
    historical leaving rate of each student's class.
    """
    examples = stage(_build_examples(enrolment, year), "dropout_examples")
    history = examples.where("student_id IS NULL")
    n_total, n_left = history.selectExpr("sum(n)", "sum(IF(has_left, n, 0))").first()
    n_total, n_left = n_total or 0, n_left or 0
    # Safe to broadcast: five-digit class codes bound the size of this table.
    class_counts = F.broadcast(
        history.groupBy("class_code").agg(
            F.expr("sum(n) AS class_total"),
            F.expr("sum(IF(has_left, n, 0)) AS class_left"),
        )
    )

    # Smooth with one pseudo-observation per class to keep log odds finite, even for unseen classes.
    prior_rate = f"{(n_left + 0.5) / (n_total + 1)}D"
    smoothed_rate = (
        f"(coalesce(class_left, 0) + {prior_rate}) / (coalesce(class_total, 0) + 1)"
    )
    log_odds = f"ln({smoothed_rate} / (1 - {smoothed_rate}))"
    has_converged = True
    # Skip fitting if all labels are the same, since no feature can have an effect.
    if 0 < n_left < n_total:
        effects, has_converged = _fit_feature_effects(
            history.join(class_counts, "class_code"), log_odds, n_total
        )
        log_odds += f" + {effects}"

    scored = (
        examples.where("student_id IS NOT NULL")
        .join(class_counts, "class_code", "left")
        .selectExpr(
            "student_id",
            "class_code",
            "has_left",
            f"1 / (1 + exp(-({log_odds}))) AS risk",
            f"coalesce(class_left / class_total, {prior_rate}) AS baseline",
        )
    )
    errors = scored.selectExpr(
        *(
            f"avg(pow({prediction} - CAST(has_left AS INT), 2))"
            for prediction in ("risk", "baseline")
        )
    ).first()
    return EvaluationResult(
        scored.drop("baseline"), "mean squared error", *errors, has_converged
    )


def _build_examples(enrolment: DataFrame, year: int) -> DataFrame:
    """Build per-student examples for ``year`` and aggregated training examples for earlier years.

    Training examples have a null ``student_id``, and ``n`` is their number of student-years.
    """
    feature_mask = " + ".join(
        f"IF({predicate}, {1 << bit}, 0)"
        for bit, predicate in enumerate(FEATURES.values())
    )
    records = enrolment.where(
        f"{all_not_null('class_code')} AND school_year <= {year + 1}"
    ).selectExpr(
        "*",
        f"{census_age()} - CAST(class_code AS INT) - {AGE_IN_FIRST_CLASS - 1} AS years_over",
    )
    transitions = build_student_transitions(
        records, f"struct(class_code, {feature_mask} AS traits)"
    )
    return count_by(
        transitions.where(f"school_year <= {year}"),
        f"IF(school_year = {year}, student_id, NULL) AS student_id",
        "state.class_code AS class_code",
        "state.traits AS traits",
        "next_state IS NULL AS has_left",
    ).selectExpr(
        "*", *(f"getbit(traits, {bit}) AS {name}" for bit, name in enumerate(FEATURES))
    )


def _fit_feature_effects(
    history: DataFrame, class_log_odds: Sql, n_total: int
) -> tuple[Sql, bool]:
    """Fit the model and return the SQL term to add to the class log odds, and whether it converged.

    A fit that has not converged is still returned as the best available estimate; regularisation
    keeps its coefficients finite.
    """
    counts = history.groupBy(*FEATURES, F.expr(f"{class_log_odds} AS offset")).agg(
        F.expr("sum(n) AS n"), F.expr("sum(IF(has_left, n, 0)) / sum(n) AS label")
    )
    training = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(counts)
    # The L2 penalty is equivalent to about one example, enough to stabilise rare features.
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="n",
        offsetCol="offset",
        regParam=1 / n_total,
        tol=1e-4,
        maxIter=MOST_ITERATIONS,
    ).fit(checkpoint(training))
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    terms = [
        f"{model.intercept}D",
        *(f"{weight}D * {name}" for name, weight in weights),
    ]
    return " + ".join(terms), model.summary.numIterations < MOST_ITERATIONS
