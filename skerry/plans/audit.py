"""Table audits: column profiles, most frequent values, numeric and categorical summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.operators import profile as prof
from skerry.tables import load

# Column names and Spark type names of the contacts table, as profiled below.
_CONTACT_COLUMNS = [
    ("contact_id", "bigint"), ("full_name", "string"), ("email", "string"), ("phone", "string"),
    ("street", "string"), ("city", "string"), ("region", "string"), ("postal", "string"),
    ("country", "string"), ("lat", "double"), ("lon", "double"), ("aliases", "string"),
    ("segment", "string"), ("created_at", "timestamp_ntz"),
]


def _profile_sql_part(name: str, typ: str) -> str:
    if typ == "string":
        missing = f"count(*) FILTER (WHERE {name} IS NULL OR {name} = '')"
    else:
        missing = f"count(*) - count({name})"
    if typ in ("bigint", "double"):
        ok = f"NOT isnan({name}::DOUBLE)"
        nums = (f"min({name}::DOUBLE) FILTER (WHERE {ok}), max({name}::DOUBLE) FILTER (WHERE {ok}), "
                f"avg({name}::DOUBLE) FILTER (WHERE {ok})")
    else:
        nums = "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
    return (f"SELECT '{name}' AS name, '{typ}' AS type, count(DISTINCT {name}) AS cardinality, "
            f"{missing} AS nb_missing, {nums} FROM contacts")


# Reference result of profile_columns, for DuckDB over the same tables.
PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(_profile_sql_part(n, t) for n, t in _CONTACT_COLUMNS)

# Spark's text form of a timestamp: fraction digits trimmed, none when zero.
_TS_TEXT = "regexp_replace(strftime({c}, '%Y-%m-%d %H:%M:%S.%f'), '\\.?0+$', '')"

_WEBLOG_TEXT = [
    ("hit_id", "CAST(hit_id AS VARCHAR)"), ("ts", _TS_TEXT.format(c="ts")),
    ("received_at", _TS_TEXT.format(c="received_at")), ("account_id", "CAST(account_id AS VARCHAR)"),
    ("client_ip", "client_ip"), ("url", "url"), ("status", "CAST(status AS VARCHAR)"),
    ("bytes", "CAST(bytes AS VARCHAR)"), ("country", "country"), ("user_agent", "user_agent"),
]

# Reference result of most_frequent_values, for DuckDB over the same tables.
MOST_FREQUENT_VALUES_SQL = f"""
WITH s AS ({" UNION ALL ".join(f"SELECT '{n}' AS c, {e} AS v FROM weblog" for n, e in _WEBLOG_TEXT)}),
cnt AS (SELECT c, v, count(*) AS n FROM s GROUP BY c, v),
r AS (SELECT c, v, n, row_number() OVER (PARTITION BY c ORDER BY n DESC, v ASC NULLS LAST) AS rk
      FROM cnt)
SELECT c AS column_name, v AS most_frequent_value, n AS most_frequent_count,
       n / (SELECT count(*) FROM weblog) AS most_frequent_value_ratio
FROM r WHERE rk = 1
"""

# Reference result of numeric_stats, for DuckDB over the same tables.
NUMERIC_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, min({c}) AS min, avg({c}) AS mean, "
    f"quantile_cont({c}, 0.5) AS median, max({c}) AS max, quantile_cont({c}, 0.99) AS p99, "
    f"stddev_samp({c}) AS stddev, count(*) - count({c}) AS nb_null FROM observations"
    for c in ("x1", "x2", "x3", "outcome"))

# Reference result of category_stats, for DuckDB over the same tables.
CATEGORY_STATS_SQL = f"""
WITH s AS ({" UNION ALL ".join(f"SELECT '{c}' AS c, {c} AS v FROM contacts" for c in ("country", "segment", "city"))}),
cnt AS (SELECT c, v, count(*) AS n FROM s GROUP BY c, v),
r AS (SELECT c, v, n, row_number() OVER (PARTITION BY c ORDER BY n DESC, v ASC NULLS LAST) AS rk
      FROM cnt),
k AS (SELECT * FROM r WHERE rk <= 200)
SELECT k.c AS column_name, k.v AS value, k.n AS count, k.rk AS rank,
       coalesce((SELECT sum(n) FROM cnt WHERE cnt.c = k.c AND cnt.v IS NULL), 0) AS nb_null,
       (SELECT sum(n) FROM k k2 WHERE k2.c = k.c) AS kept_total
FROM k
"""


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the contacts table: type, exact cardinality, missing count, numeric range and mean."""
    return prof.profile(load(spark, data_dir, "contacts"))


def most_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value of every web-log column, with its count and share of rows."""
    return prof.most_frequent(load(spark, data_dir, "weblog"))


def numeric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the numeric training columns."""
    return prof.numeric_stats(load(spark, data_dir, "observations"), ["x1", "x2", "x3", "outcome"])


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 200 values of the contacts' categorical columns with counts and coverage."""
    return prof.category_stats(load(spark, data_dir, "contacts"), ["country", "segment", "city"])
