"""Text corpus jobs: book cleanup, book metadata and line splitting of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.operators import text
from skerry.session import write_table
from skerry.tables import load


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books without header, footer and legal blocks; the cleaned corpus is written."""
    return write_table(text.strip_boilerplate(load(spark, data_dir, "book_lines")), "clean_books")


def header_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author, title and release date of each book from its header lines."""
    return text.header_metadata(load(spark, data_dir, "book_lines"))


def read_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents split into numbered non-empty lines."""
    return text.read_text_lines(load(spark, data_dir, "documents").select("doc_id", "text"))


_ANNOTATED_SQL = """
b AS (SELECT book_id, line_no, regexp_replace(text, '\\r\\z', '') AS t FROM book_lines),
f AS (SELECT *, starts_with(t, '*** START OF THE FREE LIBRARY EDITION') AS is_start,
             starts_with(t, '*** END OF THE FREE LIBRARY EDITION') AS is_end,
             starts_with(t, '<<THIS ELECTRONIC EDITION IS LICENSED') AS is_ls,
             ends_with(t, 'SERVICE THAT CHARGES FOR DOWNLOAD TIME>>') AS is_le FROM b),
g AS (SELECT *,
        max(CASE WHEN is_ls THEN line_no END) OVER (PARTITION BY book_id ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ls,
        max(CASE WHEN is_le THEN line_no END) OVER (PARTITION BY book_id ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS le FROM f),
h AS (SELECT *, (ls IS NOT NULL AND (le IS NULL OR le < ls)) AS legal FROM g),
k AS (SELECT *, coalesce(sum(CASE WHEN NOT is_start AND NOT legal THEN 1 ELSE 0 END)
        OVER (PARTITION BY book_id ORDER BY line_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n FROM h),
ft AS (SELECT book_id, min(line_no) AS footer FROM k
       WHERE is_end AND n >= 100 AND NOT (is_start AND n <= 600) GROUP BY book_id),
kf AS (SELECT k.*, ft.footer FROM k LEFT JOIN ft USING (book_id)),
hd AS (SELECT book_id, max(line_no) AS header_end FROM kf
       WHERE is_start AND n <= 600 AND (footer IS NULL OR line_no < footer) GROUP BY book_id),
a AS (SELECT kf.*, hd.header_end FROM kf LEFT JOIN hd USING (book_id))"""

# Reference result of strip_boilerplate.
STRIP_BOILERPLATE_SQL = f"""
WITH {_ANNOTATED_SQL},
kept AS (SELECT book_id, line_no, t FROM a
         WHERE NOT legal AND (header_end IS NULL OR line_no > header_end)
           AND (footer IS NULL OR line_no < footer))
SELECT book_id, CAST(row_number() OVER (PARTITION BY book_id ORDER BY line_no) - 1 AS INTEGER) AS id,
       t AS text
FROM kept
"""

# Reference result of header_metadata.
HEADER_METADATA_SQL = f"""
WITH {_ANNOTATED_SQL},
s AS (SELECT * FROM a WHERE n <= 600 AND (footer IS NULL OR line_no < footer)),
m AS (SELECT book_id,
        arg_min(CASE WHEN starts_with(t, 'Author:') THEN substr(t, 8)
                     WHEN starts_with(t, 'by ') THEN substr(t, 4)
                     WHEN starts_with(t, 'By ') THEN substr(t, 4) END,
                CASE WHEN starts_with(t, 'Author:') OR starts_with(t, 'by ') OR starts_with(t, 'By ')
                     THEN line_no END) AS author,
        arg_min(CASE WHEN starts_with(t, 'Title:') THEN substr(t, 7) END,
                CASE WHEN starts_with(t, 'Title:') THEN line_no END) AS title,
        arg_min(CASE WHEN starts_with(t, 'Release Date:') THEN substr(t, 14) END,
                CASE WHEN starts_with(t, 'Release Date:') THEN line_no END) AS release_date
      FROM s GROUP BY book_id)
SELECT bk.book_id, m.author, m.title, m.release_date
FROM (SELECT DISTINCT book_id FROM book_lines) bk LEFT JOIN m USING (book_id)
"""

# Reference result of read_text_lines.
READ_TEXT_LINES_SQL = """
SELECT d.doc_id, CAST(u.pos - 1 AS INTEGER) AS id, u.line AS text
FROM documents d,
     unnest(list_filter(regexp_split_to_array(d.text, '[\\r\\n]'), lambda x: x <> ''))
       WITH ORDINALITY AS u(line, pos)
"""
