"""Dataset comparison: all rows of two tables matched on keys, with per-column verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, DoubleType, FloatType


def _nan_to_null(c: Column, is_float: bool) -> Column:
    # Spark treats NaN as equal to itself; a missing number must never compare ok.
    return F.when(F.isnan(c), F.lit(None)).otherwise(c) if is_float else c


def compare_datasets(left: DataFrame, right: DataFrame, keys: Sequence[str],
                     values: Sequence[str] | None = None, tolerance: float = 1e-5,
                     nulls_equal: bool = False) -> DataFrame:
    """Full outer join of ``left`` and ``right`` on ``keys`` with a verdict per shared column.

    * Null keys match each other (null-safe equality); repeated keys multiply (m x n rows).
    * Shared non-key columns appear as ``c_x`` and ``c_y``. Numeric pairs add
      ``c_diff = abs(x - y)`` and ``c_isok = c_diff < tolerance`` (strict); other pairs add
      ``c_isok = (x = y)``. A missing side is not ok unless ``nulls_equal`` and both are missing.
    * ``isok_summary`` comes first and is the AND of every ``c_isok``.

    Matches come from an inner join and the rest from an anti join for each side: adaptive execution
    can split a hot key in these, but not in a full outer join.
    """
    keys = list(keys)
    if not keys:
        raise ValueError("compare_datasets needs at least one key column")
    if values is None:
        values = [c for c in left.columns if c not in keys and c in right.columns]
    values = list(values)
    ltypes = {f.name: f.dataType for f in left.schema.fields}
    rtypes = {f.name: f.dataType for f in right.schema.fields}

    def side(df: DataFrame, types: dict, suffix: str) -> DataFrame:
        cols = [F.col(k).alias(f"__k{i}{suffix}") for i, k in enumerate(keys)]
        for v in values:
            is_float = isinstance(types[v], (DoubleType, FloatType))
            cols.append(_nan_to_null(F.col(v), is_float).alias(f"{v}{suffix}"))
        return df.select(*cols)

    lhs = side(left, ltypes, "_x")
    rhs = side(right, rtypes, "_y")
    cond = None
    for i in range(len(keys)):
        c = F.col(f"__k{i}_x").eqNullSafe(F.col(f"__k{i}_y"))
        cond = c if cond is None else cond & c
    joined = (lhs.join(rhs, cond).unionByName(lhs.join(rhs, cond, "left_anti"), True)
              .unionByName(rhs.join(lhs, cond, "left_anti"), True))

    out_cols: list[Column] = []
    flags: list[Column] = []
    for i, k in enumerate(keys):
        out_cols.append(F.coalesce(F.col(f"__k{i}_x"), F.col(f"__k{i}_y")).alias(k))
    for v in values:
        x, y = F.col(f"{v}_x"), F.col(f"{v}_y")
        both_null = x.isNull() & y.isNull()
        numeric = isinstance(ltypes[v], NumericType) and isinstance(rtypes[v], NumericType)
        out_cols += [x.alias(f"{v}_x"), y.alias(f"{v}_y")]
        if numeric:
            diff = F.abs(x.cast("double") - y.cast("double"))
            ok = diff < F.lit(tolerance)
            out_cols.append(diff.alias(f"{v}_diff"))
        else:
            ok = x == y
        ok = F.coalesce(ok, both_null if nulls_equal else F.lit(False))
        out_cols.append(ok.alias(f"{v}_isok"))
        flags.append(F.col(f"{v}_isok"))
    result = joined.select(*out_cols)
    summary = F.lit(True)
    for f in flags:
        summary = summary & f
    return result.select(summary.alias("isok_summary"), *result.columns)
