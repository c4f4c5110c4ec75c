"""Jobs over landed service pages: records, tickets, users, workflows, page views, weather
and title lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.sources import landed
from skerry.session import write_table
from skerry.tables import load


def _pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return landed.usable_pages(load(spark, data_dir, "landed_pages"), kind)


def unwrap_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed record with its id and fields; bad pages are quarantined.

    Writes the records table and a quarantine table of pages whose JSON is broken.
    """
    latest = landed.latest_pages(load(spark, data_dir, "landed_pages"), "records")
    good, bad = landed.split_valid(latest)
    write_table(bad, "records_quarantine")
    records = landed.unwrap_records(good, landed.RECORD_FIELDS, json_fields=["Tags"])
    return write_table(records, "records")


def flatten_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support tickets with custom fields lifted to columns and nested values as JSON."""
    return landed.flatten_tickets(_array_pages(spark, data_dir, "tickets"), landed.TICKET_SCALARS,
                                  ["cf_plan", "cf_region"], ["tags", "requester"])


def _array_pages(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Pages whose payload is a JSON array (an object or scalar payload holds no items)."""
    return _pages(spark, data_dir, kind).where(F.ltrim("payload").startswith("["))


def flatten_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messaging-service users, one column per key, non-string values as JSON text."""
    return landed.flatten_objects(_pages(spark, data_dir, "objects"), "users",
                                  ["id", "email", "custom_attributes", "signed_up_at"])


def explode_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per workflow state with the parent workflow's id and inherited fields."""
    return landed.explode_states(_array_pages(spark, data_dir, "workflows"))


def pageview_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily page views per project and page."""
    return landed.pageview_series(_pages(spark, data_dir, "pageviews"))


def top_pages_per_day(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The ``k`` most viewed pages per project and day from 2025-01-01 up to 2025-03-01."""
    series = landed.pageview_series(_pages(spark, data_dir, "pageviews"),
                                    start=date(2025, 1, 1), end=date(2025, 3, 1))
    return landed.top_per_day(series, k)


def weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed weather day: day, first daily summary, hourly data, raw payload."""
    return landed.weather_days(_pages(spark, data_dir, "weather"))


def clean_title_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned title lookups; failed lookups are written to a not-found table."""
    titles, missing = landed.clean_title_records(_pages(spark, data_dir, "titles"))
    write_table(missing, "titles_not_found")
    return titles


def flatten_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets with single-element list columns expanded and longer lists kept as JSON."""
    tickets = landed.flatten_tickets(_array_pages(spark, data_dir, "tickets"),
                                     landed.TICKET_SCALARS, [], ["tags", "requester"])
    return landed.flatten_singletons(tickets, ["tags"], keep=["seed", "display_id"])


def _latest_sql(kind: str) -> str:
    return f"""
lp0 AS (SELECT *, row_number() OVER (PARTITION BY seed, page_no
                                     ORDER BY fetched_at DESC, payload DESC) AS rn
        FROM landed_pages WHERE source_kind = '{kind}'),
lp AS (SELECT seed, page_no, payload, fetched_at FROM lp0 WHERE rn = 1 AND json_valid(payload))"""


def _is_array(col: str) -> str:
    return f"json_type(CASE WHEN json_valid({col}) THEN {col} ELSE '0' END) = 'ARRAY'"


def _readable(obj: str, key: str) -> str:
    t = f"json_type({obj}, '$.{key}')"
    return (f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN NULL WHEN {t} = 'VARCHAR' "
            f"THEN json_extract_string({obj}, '$.{key}') ELSE json_extract({obj}, '$.{key}')::VARCHAR END")


# Reference result of unwrap_records.
UNWRAP_RECORDS_SQL = f"""
WITH {_latest_sql("records")},
r AS (SELECT seed, page_no, unnest(json_extract(payload, '$.records[*]')) AS rec FROM lp)
SELECT seed, page_no, json_extract_string(rec, '$.id') AS record_id,
       json_extract_string(rec, '$.fields.Name') AS "Name",
       TRY_CAST(json_extract_string(rec, '$.fields.Amount') AS DOUBLE) AS "Amount",
       json_extract(rec, '$.fields.Tags')::VARCHAR AS "Tags"
FROM r
"""

_TICKETS_SQL = f"""
WITH {_latest_sql("tickets")},
t AS (SELECT seed, fetched_at, unnest(json_extract(payload, '$[*]')) AS t FROM lp
      WHERE {_is_array("payload")})"""

# Reference result of flatten_tickets.
FLATTEN_TICKETS_SQL = f"""{_TICKETS_SQL}
SELECT seed, TRY_CAST(json_extract_string(t, '$.display_id') AS BIGINT) AS display_id,
       json_extract_string(t, '$.subject') AS subject,
       TRY_CAST(json_extract_string(t, '$.status') AS BIGINT) AS status,
       json_extract_string(t, '$.custom_field.cf_plan') AS custom_field_cf_plan,
       json_extract_string(t, '$.custom_field.cf_region') AS custom_field_cf_region,
       json_extract(t, '$.tags')::VARCHAR AS tags,
       json_extract(t, '$.requester')::VARCHAR AS requester,
       fetched_at AS query_date
FROM t
"""

# Reference result of flatten_singletons.
FLATTEN_SINGLETONS_SQL = f"""{_TICKETS_SQL},
x AS (SELECT seed, TRY_CAST(json_extract_string(t, '$.display_id') AS BIGINT) AS display_id,
             json_extract(t, '$.tags')::VARCHAR AS tags FROM t)
SELECT seed, display_id,
       CASE WHEN (SELECT max(json_array_length(tags)) FROM x) <= 1
            THEN coalesce(json_extract_string(tags, '$[0]'), '') ELSE tags END AS tags
FROM x
"""

# Reference result of flatten_objects.
FLATTEN_OBJECTS_SQL = f"""
WITH {_latest_sql("objects")},
u AS (SELECT seed, unnest(json_extract(payload, '$.users[*]')) AS u FROM lp)
SELECT seed, {_readable("u", "id")} AS id, {_readable("u", "email")} AS email,
       {_readable("u", "custom_attributes")} AS custom_attributes,
       {_readable("u", "signed_up_at")} AS signed_up_at
FROM u
"""

# Reference result of explode_states.
EXPLODE_STATES_SQL = f"""
WITH {_latest_sql("workflows")},
w AS (SELECT unnest(json_extract(payload, '$[*]')) AS w FROM lp WHERE {_is_array("payload")}),
s AS (SELECT w, unnest(json_extract(w, '$.states[*]')) AS s FROM w)
SELECT TRY_CAST(json_extract_string(w, '$.id') AS BIGINT) AS workflow_id,
       TRY_CAST(json_extract_string(s, '$.id') AS BIGINT) AS id,
       coalesce(json_extract_string(s, '$.name'), json_extract_string(w, '$.name')) AS name,
       json_extract_string(s, '$.type') AS type,
       coalesce(TRY_CAST(json_extract_string(s, '$.team_id') AS BIGINT),
                TRY_CAST(json_extract_string(w, '$.team_id') AS BIGINT)) AS team_id
FROM s
"""

_SERIES_SQL = f"""
WITH {_latest_sql("pageviews")},
i AS (SELECT unnest(json_extract(payload, '$.items[*]')) AS it FROM lp),
series AS (
  SELECT json_extract_string(it, '$.project') AS project,
         json_extract_string(it, '$.article') AS page,
         CAST(try_strptime(substr(json_extract_string(it, '$.timestamp'), 1, 8), '%Y%m%d') AS DATE) AS date,
         sum(TRY_CAST(json_extract_string(it, '$.views') AS BIGINT)) AS views
  FROM i GROUP BY 1, 2, 3)"""

# Reference result of pageview_series.
PAGEVIEW_SERIES_SQL = _SERIES_SQL + "\nSELECT * FROM series\n"

# Reference result of top_pages_per_day.
TOP_PAGES_PER_DAY_SQL = _SERIES_SQL + """,
r AS (SELECT *, row_number() OVER (PARTITION BY project, date ORDER BY views DESC, page) AS rank
      FROM series WHERE date >= DATE '2025-01-01' AND date < DATE '2025-03-01')
SELECT project, page, date, views, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 1000
"""

# Reference result of weather_days.
WEATHER_DAYS_SQL = f"""
WITH {_latest_sql("weather")},
d AS (SELECT seed, page_no, payload,
             CAST(to_timestamp(TRY_CAST(json_extract_string(payload, '$.daily.data[0].time') AS BIGINT))
                  AS TIMESTAMP) AS day
      FROM lp)
SELECT seed, page_no, day, CAST(day AS DATE) AS day_date,
       json_extract(payload, '$.daily.data[0]')::VARCHAR AS daily_summary,
       json_extract(payload, '$.hourly.data')::VARCHAR AS hourly, payload AS raw
FROM d
"""

# Reference result of clean_title_records.
CLEAN_TITLE_RECORDS_SQL = f"""
WITH {_latest_sql("titles")}
SELECT seed, page_no, json_extract_string(payload, '$.Title') AS title,
       json_extract_string(payload, '$.Year') AS year,
       TRY_CAST(replace(nullif(json_extract_string(payload, '$.Votes'), 'N/A'), ',', '') AS BIGINT) AS votes,
       TRY_CAST(regexp_replace(nullif(json_extract_string(payload, '$.Runtime'), 'N/A'), ' min$', '')
                AS INTEGER) AS runtime_min,
       nullif(json_extract_string(payload, '$.Metascore'), 'N/A') AS metascore,
       nullif(json_extract_string(payload, '$.Website'), 'N/A') AS website,
       string_split(json_extract_string(payload, '$.Genre'), ', ') AS genres
FROM lp WHERE json_extract_string(payload, '$.Response') = 'True'
"""
