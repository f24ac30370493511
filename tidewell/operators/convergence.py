"""Shared warning for iterative algorithms that hit a limit before converging."""

import warnings


class ConvergenceWarning(RuntimeWarning):
    """A fit hit its limit before converging. Use ``warnings.simplefilter("error", ConvergenceWarning)`` to raise."""


def warn_not_converged(algorithm: str, **limit: int) -> None:
    """Warn that ``algorithm`` did not converge. Pass the limit it reached as a single keyword argument."""
    ((name, value),) = limit.items()
    warnings.warn(
        f"{algorithm} stopped at {name}={value} before it converged.",
        ConvergenceWarning,
        stacklevel=3,
    )
