"""Reverse geocoding through a hosted service.

Lookups cost money and time, so each distinct point is looked up exactly once:
the distinct points are spread over tasks, each task builds one client from
the caller's factory and asks it about its points, and the answers are
materialised before anything joins them back (a retried or recomputed plan
never asks again). A service error fails the task, and so the job, instead of
turning into a missing address. The number of partitions caps the number of
concurrent clients.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.functions.address import extract_zip
from citylake.operators.joins import materialize


class ReverseGeocoder(Protocol):
    def reverse(self, latitude: float, longitude: float) -> str | None:
        """The formatted address of the first result, or None when the
        service knows no address there. Raises on a service error."""


def service_geocode(
    points: DataFrame,
    client_factory: Callable[[], ReverseGeocoder],
    concurrency: int = 8,
    lat: str = "latitude",
    lon: str = "longitude",
) -> DataFrame:
    """``lat, lon, address, zip_code`` for every distinct non-NULL point, one
    service lookup per point, materialised."""
    distinct = points.select(lat, lon).where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).distinct()

    def lookup(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        for pdf in batches:
            addresses = [client.reverse(float(a), float(b)) for a, b in zip(pdf[lat], pdf[lon])]
            yield pdf.assign(address=addresses)

    schema = f"{lat} double, {lon} double, address string"
    answered = distinct.repartition(concurrency, lat, lon).mapInPandas(lookup, schema)
    return materialize(answered.withColumn("zip_code", extract_zip("address")))
