"""Column descriptions stored in the schema (``comment`` metadata)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def describe_columns(df: DataFrame, comments: Mapping[str, str]) -> DataFrame:
    """Attach ``{'comment': text}`` to the named columns, keeping any other
    metadata they carry. Apply it last: recomputing a column drops it."""
    missing = [c for c in comments if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns to describe: {missing}")
    cols = []
    for field in df.schema.fields:
        if field.name in comments:
            meta = dict(field.metadata)
            meta["comment"] = comments[field.name]
            cols.append(F.col(field.name).alias(field.name, metadata=meta))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def column_comments(df: DataFrame) -> dict[str, str | None]:
    """Column name to stored comment."""
    return {f.name: f.metadata.get("comment") for f in df.schema.fields}
