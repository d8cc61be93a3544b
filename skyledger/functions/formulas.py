"""SQL builders that inline a small fitted model's parameters, so scoring needs no join or Python UDF."""

from __future__ import annotations

from collections.abc import Iterable


def number(value: float) -> str:
    """Format a value as a full-precision SQL double literal."""
    return f"{float(value)!r}D"


def value_at_index(values: Iterable[float], index: str) -> str:
    """Return SQL that looks up a zero-based index in ``values``. A null index yields null."""
    return f"get(array({', '.join(map(number, values))}), {index})"


def weighted_sum(weights: Iterable[float], terms: Iterable[str]) -> str:
    """Return SQL for the dot product of constant weights and expressions."""
    return " + ".join(
        f"{number(weight)} * ({term})"
        for weight, term in zip(weights, terms, strict=True)
    )


def offsets(terms: Iterable[str], origin: Iterable[float]) -> list[str]:
    """Return SQL for each expression minus the corresponding value in ``origin``."""
    return [
        f"{term} - {number(value)}" for term, value in zip(terms, origin, strict=True)
    ]


def sum_of_squares(terms: Iterable[str]) -> str:
    """Return SQL for the squared L2 norm of a vector of expressions."""
    return " + ".join(f"pow({term}, 2)" for term in terms)


def clamp(term: str, low: float, high: float) -> str:
    """Return SQL that clamps an expression to a range. Preserves nulls, which ``least`` and ``greatest`` would skip."""
    return f"nvl2({term}, least(greatest({term}, {low}), {high}), NULL)"
