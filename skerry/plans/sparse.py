"""Sparse-vector file jobs over landed lines: map form, wide form and damaged lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skerry.sources import libsvm
from skerry.tables import load


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "svm_lines").select("file_name", "line_no", "line")


def read_libsvm_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled line as a label and an index-to-value map (no width cap)."""
    return libsvm.read_libsvm_map(_lines(spark, data_dir))


def read_libsvm_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled line as a label and one column per feature index (first 2000 indices)."""
    return libsvm.read_libsvm_wide(_lines(spark, data_dir), max_features=2000)


def libsvm_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damaged lines: skipped lines without a label and lines cut at a bad token."""
    return libsvm.libsvm_rejects(_lines(spark, data_dir))


_PARSED_SQL = """
l AS (SELECT file_name, line_no, line,
             string_split_regex(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS tok
      FROM svm_lines),
p AS (SELECT *,
             CASE WHEN strpos(tok[1], ':') = 0 AND tok[1] <> '' THEN TRY_CAST(tok[1] AS DOUBLE) END
               AS label,
             list_position(list_transform(tok[2:], lambda t:
                 coalesce(regexp_full_match(t, '[0-9]+:.+'), false)
                 AND coalesce(TRY_CAST(split_part(t, ':', 1) AS INTEGER) > 0, false)
                 AND TRY_CAST(substr(t, strpos(t, ':') + 1) AS DOUBLE) IS NOT NULL), false) AS bad
      FROM l)"""

# Reference result of read_libsvm_map.
READ_LIBSVM_MAP_SQL = f"""
WITH {_PARSED_SQL},
e AS (SELECT p.file_name, p.line_no, u.t, u.pos
      FROM p, unnest(p.tok[2:coalesce(p.bad, len(p.tok))]) WITH ORDINALITY AS u(t, pos)
      WHERE p.label IS NOT NULL),
kv AS (SELECT file_name, line_no, CAST(split_part(t, ':', 1) AS INTEGER) AS k,
              arg_max(CAST(substr(t, strpos(t, ':') + 1) AS DOUBLE), pos) AS v
       FROM e GROUP BY ALL),
m AS (SELECT file_name, line_no, map_from_entries(list(struct_pack(k := k, v := v))) AS features
      FROM kv GROUP BY ALL)
SELECT p.file_name, p.line_no, p.label AS "Label",
       coalesce(m.features, CAST(MAP {{}} AS MAP(INTEGER, DOUBLE))) AS "Features"
FROM p LEFT JOIN m ON p.file_name = m.file_name AND p.line_no = m.line_no
WHERE p.label IS NOT NULL
"""

# Reference result of libsvm_rejects.
LIBSVM_REJECTS_SQL = f"""
WITH {_PARSED_SQL}
SELECT file_name, line_no, 'no label' AS reason, NULL::INTEGER AS token_pos, line AS remainder
FROM p WHERE label IS NULL
UNION ALL
SELECT file_name, line_no, 'bad token', CAST(bad AS INTEGER),
       regexp_extract(line, '^\\s*(?:\\S+\\s+){{' || bad || '}}(\\S.*)$', 1)
FROM p WHERE label IS NOT NULL AND bad IS NOT NULL
"""
