"""Funnel step classification."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's default conversion funnel: URL fragments of steps 0 to 3.
DEFAULT_STEPS: tuple[str, ...] = ("/home", "/products", "/cart", "/checkout")


def check_steps(steps: Sequence[str]) -> tuple[str, ...]:
    steps = tuple(steps)
    if not steps:
        raise ValueError("a funnel needs at least one step")
    return steps


def funnel_step(url: Column | str, steps: Sequence[str] = DEFAULT_STEPS) -> Column:
    """Highest step index whose fragment is a case-sensitive substring of ``url``.

    ``Column.contains`` is a plain substring test, unlike ``like`` where ``_``
    and ``%`` are wildcards. Null when no step matches.
    """
    url = F.col(url) if isinstance(url, str) else url
    steps = check_steps(steps)
    expr = None
    for i in range(len(steps) - 1, -1, -1):
        cond = url.contains(F.lit(steps[i]))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def step_url(step: Column | str, steps: Sequence[str] = DEFAULT_STEPS) -> Column:
    """Fragment of a step number."""
    step = F.col(step) if isinstance(step, str) else step
    arr = F.array(*[F.lit(s) for s in check_steps(steps)])
    return F.element_at(arr, step + F.lit(1))
