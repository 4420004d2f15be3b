"""Feed profiling, typing and validation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citylake.functions.parsing import (
    DECIMAL_WITH_EXPONENT,
    INTEGER_TEXT,
    NA_TOKENS,
    PLAIN_DECIMAL,
    na_to_null,
    parse_price,
    plain_decimal,
    whole_date,
)
from citylake.session import new_work_path
from citylake.sources import feeds
from citylake.sources.sinks import read_table_at, write_table


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: missing values (NULL or an NA token) and the
    narrowest type the other values allow ('bigint', 'double' or 'string').

    One pass: every value is classified once, and each column's count and widest
    class are combined map-side, whatever the table size.
    """
    def kind(c):  # NULL for missing values; an integer is a decimal as well
        v = F.col(c)
        return F.when(v.isNull() | v.isin(*NA_TOKENS), None).when(
            v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull(), 1).when(v.rlike(DECIMAL_WITH_EXPONENT), 2).otherwise(3)

    kinds = df.select(*[kind(c).alias(c) for c in df.columns])
    wide = kinds.agg(F.count("*").alias("_rows"), *[f(c).alias(f"{c}__{f.__name__}") for c in df.columns for f in (F.count, F.max)])
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col("_rows") - F.col(f"{c}__count")).alias("missing"),
            F.when(F.col(f"{c}__max") == 1, "bigint").when(F.col(f"{c}__max") == 2, "double").otherwise("string").alias("inferred_type"),
        )
        for c in df.columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select(
        F.lit(table_name).alias("table_name"), "r.column_name", "r.missing", "r.inferred_type")


def feed_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the three raw feeds."""
    out = None
    for name in ("crime_reports", "rental_listings", "guest_reviews"):
        p = profile_columns(feeds.read_table(spark, data_dir, name), name)
        out = p if out is None else out.unionByName(p)
    return out


def type_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """``df`` with every column cast to its type in ``types`` ('bigint', 'double'
    or 'string'); NA tokens are NULL."""
    return df.select(*[na_to_null(c).cast(types[c]).alias(c) for c in df.columns])


def summarize_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: type, non-NULL and distinct values, and the extremes
    of numeric columns as doubles. Strings of more than 32 bytes are told apart by
    128 bits of two hashes, so no long text is shuffled."""
    def text(f):
        c = F.col(f.name)
        if f.dataType.typeName() == "string":
            digest = [F.lpad(F.hex(h), 16, "0") for h in (F.xxhash64(c), F.xxhash64(F.lit(1), c))]
            return F.when(F.octet_length(c) > 32, F.concat_ws("-", *digest)).otherwise(c)
        # Adding 0.0 makes one value of 0 and -0.
        return (c + F.lit(0.0) if f.dataType.typeName() == "double" else c).cast("string")

    cells = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), text(f).alias("value"))
        for f in df.schema.fields]))
    values = df.select(cells.alias("c")).select("c.*").groupBy("column_name", "data_type", "value").count()
    known, number = F.col("value").isNotNull(), F.when(F.col("data_type") != "string", F.col("value").try_cast("double"))
    return values.groupBy("column_name", "data_type").agg(
        F.coalesce(F.sum(F.when(known, F.col("count"))), F.lit(0)).alias("filled"),
        F.count("value").alias("distinct_values"), F.min(number).alias("smallest"), F.max(number).alias("largest"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def typed_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the three raw feeds with the types that their values allow and
    describe the columns of the stored tables."""
    types: dict[str, dict[str, str]] = {}
    for r in feed_column_types(spark, data_dir).collect():  # one row per column
        types.setdefault(r.table_name, {})[r.column_name] = r.inferred_type
    out = []
    for name, of in types.items():
        path = new_work_path(spark, f"typed-{name}")
        write_table(type_columns(feeds.read_table(spark, data_dir, name), of), path)
        out.append(summarize_columns(read_table_at(spark, path), name))
    return reduce(DataFrame.unionByName, out)


LISTING_INT_COLUMNS = ("id", "host_id")
LISTING_INT32_COLUMNS = (
    "minimum_nights", "number_of_reviews", "calculated_host_listings_count", "availability_365", "number_of_reviews_ltm")


def type_listings(listings: DataFrame) -> DataFrame:
    """The listing snapshot with declared types; unparseable values are NULL."""
    def na(c):
        return F.when(~F.col(c).isin(*NA_TOKENS), F.col(c))

    def integer(c, typ):
        t = F.trim(na(c))
        return F.when(t.rlike(INTEGER_TEXT), t.try_cast(typ)).alias(c)

    def decimal(c):
        t = F.trim(na(c))
        return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double")).alias(c)

    cols = {
        "id": integer("id", "bigint"),
        "name": na("name").alias("name"),
        "host_id": integer("host_id", "bigint"),
        "host_name": na("host_name").alias("host_name"),
        "neighbourhood_group": na("neighbourhood_group").alias("neighbourhood_group"),
        "neighbourhood": na("neighbourhood").alias("neighbourhood"),
        "latitude": decimal("latitude"),
        "longitude": decimal("longitude"),
        "room_type": na("room_type").alias("room_type"),
        "price": parse_price(na("price")).alias("price"),
        "last_review": whole_date(F.trim(na("last_review"))).alias("last_review"),
        "reviews_per_month": decimal("reviews_per_month"),
        "license": na("license").alias("license"),
    }
    for c in LISTING_INT32_COLUMNS:
        cols[c] = integer(c, "int")
    return listings.select(*[cols[c] for c in feeds.LISTING_COLUMNS])


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing snapshot with a declared typed schema."""
    return type_listings(feeds.rental_listings(spark, data_dir))


def listing_rule_failures(listings: DataFrame) -> DataFrame:
    """Every (listing row, broken rule) with the rule name in ``reason``."""
    lat, lon = plain_decimal("latitude"), plain_decimal("longitude")
    p = F.regexp_replace(F.regexp_replace(F.trim("price"), r"^\$", ""), ",", "")
    checks = {
        "bad_point": lat.isNull() | lon.isNull() | ~lat.between(-90.0, 90.0) | ~lon.between(-180.0, 180.0),
        "no_price": F.col("price").isNull(),
        "bad_price": F.col("price").isNotNull() & ~p.rlike(PLAIN_DECIMAL),
        "no_name": F.col("name").isNull() | F.col("name").rlike(r"^(?U)\s*\z"),
    }
    reasons = F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks.items()]),
                       lambda x: x.isNotNull())
    return listings.withColumn("reason", F.explode(reasons))


def quarantine_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failing listings with their reasons to a quarantine table and
    list (id, reason) from it."""
    failing = listing_rule_failures(feeds.rental_listings(spark, data_dir))
    path = new_work_path(spark, "quarantine-listings")
    write_table(failing, path)
    return read_table_at(spark, path, failing.schema).select("id", "reason").distinct()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _profile_sql(table: str, columns) -> str:
    na = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)
    parts = []
    for c in columns:
        v = f'"{c}"'
        present = f"({v} IS NOT NULL AND {v} NOT IN ({na}))"
        is_int = f"(regexp_full_match({v}, '-?[0-9]+') AND TRY_CAST({v} AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807)"
        is_dec = f"regexp_full_match({v}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE NOT {present}) AS missing, "
            f"CASE WHEN count(*) FILTER (WHERE {present}) = 0 THEN 'string' "
            f"WHEN count(*) FILTER (WHERE {present} AND NOT coalesce({is_int}, false)) = 0 THEN 'bigint' "
            f"WHEN count(*) FILTER (WHERE {present} AND NOT coalesce({is_dec}, false)) = 0 THEN 'double' "
            f"ELSE 'string' END AS inferred_type FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


FEED_COLUMN_TYPES_SQL = "\nUNION ALL\n".join([
    _profile_sql("crime_reports", feeds.CRIME_COLUMNS),
    _profile_sql("rental_listings", feeds.LISTING_COLUMNS),
    _profile_sql("guest_reviews", feeds.REVIEW_COLUMNS),
])


def _typed_listings_sql() -> str:
    na = ", ".join("'" + t.replace("'", "''") + "'" for t in NA_TOKENS)

    def v(c):
        return f"(CASE WHEN {c} NOT IN ({na}) THEN {c} END)"

    def integer(c, typ):
        t = f"trim({v(c)})"
        return f"CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS {typ}) END AS {c}"

    def dec(c):
        t = f"trim({v(c)})"
        return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({t} AS DOUBLE) END AS {c}"

    price_t = f"replace(regexp_replace(trim({v('price')}), '^\\$', ''), ',', '')"
    lr = f"trim({v('last_review')})"
    cols = {
        "id": integer("id", "BIGINT"), "host_id": integer("host_id", "BIGINT"),
        "latitude": dec("latitude"), "longitude": dec("longitude"), "reviews_per_month": dec("reviews_per_month"),
        "price": f"CASE WHEN regexp_full_match({price_t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({price_t} AS DOUBLE) END AS price",
        "last_review": f"CASE WHEN regexp_full_match({lr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({lr}, '%Y-%m-%d') AS DATE) END AS last_review",
    }
    for c in LISTING_INT32_COLUMNS:
        cols[c] = integer(c, "INTEGER")
    for c in ("name", "host_name", "neighbourhood_group", "neighbourhood", "room_type", "license"):
        cols[c] = f"{v(c)} AS {c}"
    return "SELECT " + ", ".join(cols[c] for c in feeds.LISTING_COLUMNS) + " FROM rental_listings"


TYPED_LISTINGS_SQL = _typed_listings_sql()

QUARANTINE_LISTINGS_SQL = """
WITH r AS (
  SELECT id,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim(latitude) AS DOUBLE) END AS la,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST(trim(longitude) AS DOUBLE) END AS lo,
    price, replace(regexp_replace(trim(price), '^\\$', ''), ',', '') AS p, name
  FROM rental_listings
)
SELECT DISTINCT id, reason FROM (
  SELECT id, 'bad_point' AS reason FROM r WHERE la IS NULL OR lo IS NULL OR la NOT BETWEEN -90 AND 90 OR lo NOT BETWEEN -180 AND 180
  UNION ALL SELECT id, 'no_price' FROM r WHERE price IS NULL
  UNION ALL SELECT id, 'bad_price' FROM r WHERE price IS NOT NULL AND NOT regexp_full_match(p, '[+-]?[0-9]+(\\.[0-9]+)?')
  UNION ALL SELECT id, 'no_name' FROM r WHERE name IS NULL OR regexp_full_match(name, '[\\s\\x{00A0}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x{0085}\\x{1680}]*')
)
"""
