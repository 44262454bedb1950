"""Detect when an iterative solver stops converging."""

import math


class ConvergenceMonitor:
    """Track a solver's error. There is no iteration limit as long as the error keeps improving."""

    def __init__(self, solver_name: str, patience: int = 50) -> None:
        self._solver = solver_name
        self._patience = patience
        self._least, self._idle = math.inf, 0

    def report(self, error: float) -> None:
        """Raise ArithmeticError if `error` is non-finite or hasn't improved in `patience` calls."""
        self._idle = 0 if error < self._least else self._idle + 1
        self._least = min(self._least, error)
        if self._idle >= self._patience or not math.isfinite(error):
            raise ArithmeticError(
                f"{self._solver} stalled at {error}; the least was {self._least}"
            )
