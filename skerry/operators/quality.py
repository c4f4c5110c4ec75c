"""Email screening: format check, disposable domains and mail-exchanger presence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accepted email shape: local part, one at-sign, dotted domain ending in 2-10 letters.
EMAIL_PATTERN = r"^[A-Za-z0-9.+_-]+@[A-Za-z0-9._-]+\.[a-zA-Z]{2,10}$"

WRONG_FORMAT = "Wrong format"
DISPOSABLE = "Disposable domain"
NO_MX = "No MX record for domain"

BROADCAST_LIMIT = 5_000_000


def _domain_side(domains: DataFrame, limit: int) -> DataFrame:
    side = domains.select(F.col(domains.columns[0]).alias("__d")).distinct()
    n = side.count()
    return F.broadcast(side) if n <= limit else side


def _has_domain(side: DataFrame) -> Column:
    return side.where(F.col("__d") == F.col("__domain").outer()).exists()


def validate_emails(df: DataFrame, col: str, level: int = 1, disposable: DataFrame | None = None,
                    mx: DataFrame | None = None, broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Add ``email_is_valid`` and ``email_error`` (the first failing check, '' when valid).

    White space around the email is ignored. Level 1 checks the format, level 2 also rejects domains in
    ``disposable``, level 3 also requires the domain in ``mx``. Domains are the text after
    the last at-sign and compare case-sensitively. Domain tables are one-column tables; each
    lookup is an existence join, broadcast when the counted table size allows.
    """
    e = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    tmp = df.withColumn("__domain", F.substring_index(e, "@", -1))
    ok_format = F.coalesce(e.rlike(EMAIL_PATTERN), F.lit(False))
    error = F.when(~ok_format, F.lit(WRONG_FORMAT))
    if level >= 2 and disposable is not None:
        error = error.when(_has_domain(_domain_side(disposable, broadcast_limit)), F.lit(DISPOSABLE))
    if level >= 3 and mx is not None:
        error = error.when(~_has_domain(_domain_side(mx, broadcast_limit)), F.lit(NO_MX))
    error = error.otherwise(F.lit(""))
    return (tmp.withColumn("email_error", error)
            .withColumn("email_is_valid", F.col("email_error") == "")
            .drop("__domain"))
