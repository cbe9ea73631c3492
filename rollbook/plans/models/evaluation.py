"""Result type for model predictions and their evaluation on a held-out year."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class EvaluationResult:
    """Predictions with the held-out errors of the model and a naive baseline.

    Both errors are ``None`` if there are no rows to evaluate.
    """

    predictions: DataFrame
    measure: str
    error: float | None
    baseline_error: float | None
    has_converged: bool = True
