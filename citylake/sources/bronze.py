"""Bronze layer: header CSV folders that keep every value exactly.

Options on both sides make the round trip lossless: quotes are doubled
(``escape='"'``), no white space is trimmed, records may span lines, NULL is
an empty unquoted field and the empty string a quoted ``""``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}

# On read, an unquoted empty field yields this marker, which Spark then turns
# into NULL, while a quoted "" stays the empty string. (With the default, both
# would read as NULL.)
NULL_MARKER = "\u0000citylake:null\u0000"
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": NULL_MARKER, "emptyValue": ""}


def write_bronze_csv(df: DataFrame, path: str, num_files: int | None = None, part: str | None = None) -> None:
    """Overwrite ``path`` with header CSV; non-string columns are written as
    their text. With the column ``part``, each of its values has a folder of its
    own, and only folders of values in ``df`` are overwritten."""
    out = df.select(*[df[c].cast("string").alias(c) for c in df.columns])
    if num_files is not None:
        out = out.repartition(num_files)
    writer = out.write.mode("overwrite").options(**CSV_OPTIONS)
    if part is not None:
        writer = writer.partitionBy(part).option("partitionOverwriteMode", "dynamic")
    writer.csv(path)


def read_bronze_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read a bronze folder with every column a string, bound by header name."""
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
