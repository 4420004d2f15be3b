"""Column names that an operator needs for itself."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame


def spares(*names: str) -> Callable:
    """Let an operator use these column names while a caller's columns of the same names pass through unchanged."""

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            aside = {c: f"{c}-{uuid4().hex}" for c in docs.columns if c.lower() in names}
            if not aside:
                return operator(docs, *args, **kwargs)
            made = operator(docs.withColumnsRenamed(aside), *args, **kwargs)
            return made.withColumnsRenamed({new: old for old, new in aside.items()})

        return run

    return wrap
