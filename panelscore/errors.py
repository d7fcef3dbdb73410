"""Exceptions and warnings."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame


class InputError(ValueError):
    """Raised when an input is unreadable or does not match its schema."""


class GateFailure(InputError):
    """Raised when data quality checks fail in strict mode.

    Attributes:
        report: the result of every check.
        culprits: the invalid keys or lines for each failed check.
    """

    def __init__(
        self, message: str, report: DataFrame, violations: dict[str, DataFrame]
    ) -> None:
        super().__init__(message)
        self.report = report
        self.culprits = violations


class ConvergenceWarning(UserWarning):
    """Issued when a model fit reaches its iteration limit before converging."""


def warn_if_not_converged(
    model_name: str, iterations: int, max_iterations: int
) -> None:
    if iterations >= max_iterations:
        message = f"the {model_name} did not converge in {max_iterations} iterations"
        warnings.warn(message, ConvergenceWarning, stacklevel=3)
