"""Catalog and profile lookups re-expressed as joins: expanding artists to their tracks,
profiles of graph neighbours, profiles per search keyword, and best title matches.

Each lookup that a service would answer one request at a time is an equi-join here, so its
cost grows with the rows, not with the number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEAREST_DAYS = 730


def expand_catalog(artists: DataFrame, artist_col: str, tracks: DataFrame, lyrics: DataFrame,
                   lyrics_key: str = "track_id") -> DataFrame:
    """For each distinct non-null artist id in ``artist_col``: all its ``tracks``
    ``(artist_id, ...)`` that have ``lyrics``, matched on ``lyrics_key``, with the lyrics
    columns added."""
    ids = artists.where(F.col(artist_col).isNotNull()).select(
        F.col(artist_col).alias("artist_id")).distinct()
    return ids.join(tracks, "artist_id").join(lyrics, lyrics_key)


def neighbor_profiles(accounts: DataFrame, account_col: str, edges: DataFrame,
                      profiles: DataFrame, profile_id: str, direction: str = "followers") -> DataFrame:
    """Profiles of each account's neighbours in ``edges`` ``(src, dst)`` (``src`` follows
    ``dst``): its followers (``src`` of edges into it) or the accounts it follows. Neighbours
    without a profile are dropped; each (account, neighbour) pair appears once."""
    if direction not in ("followers", "following"):
        raise ValueError("direction must be 'followers' or 'following'")
    me, other = ("dst", "src") if direction == "followers" else ("src", "dst")
    ids = accounts.where(F.col(account_col).isNotNull()).select(
        F.col(account_col).alias("account")).distinct()
    pairs = edges.select(F.col(me).alias("account"), F.col(other).alias("neighbor")).distinct()
    return ids.join(pairs, "account").join(
        profiles.withColumnRenamed(profile_id, "neighbor"), "neighbor").select(
        "account", "neighbor", *[c for c in profiles.columns if c != profile_id])


def keyword_profiles(keywords: DataFrame, keyword_col: str, profiles: DataFrame, id_col: str,
                     text_col: str, rank_col: str, k: int = 20) -> DataFrame:
    """Up to ``k`` profiles per non-blank keyword: profiles whose ``text_col`` has the keyword
    as a word (any case), the highest ``rank_col`` first (then the lowest id), tagged with
    the keyword in ``search_keywords``.

    The top ``k`` per keyword is a ranking window with a limit, which Spark cuts per partition
    before the shuffle, so a keyword matching a third of all profiles moves only ``k`` rows
    per partition.
    """
    words = keywords.select(F.lower(F.trim(F.col(keyword_col))).alias("search_keywords")).where(
        F.col("search_keywords") != "").distinct()
    tokens = profiles.select("*", F.explode(F.array_distinct(F.split(
        F.lower(F.col(text_col)), r"[^\p{L}\p{N}]+"))).alias("search_keywords")).where(
        F.col("search_keywords") != "")
    matched = tokens.join(words, "search_keywords")
    order = Window.partitionBy("search_keywords").orderBy(F.col(rank_col).desc_nulls_last(),
                                                          F.col(id_col).asc())
    return (matched.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(*profiles.columns, "search_keywords", "rank"))


def best_match(df: DataFrame, title: str, candidates: DataFrame, cand_title: str, cand_id: str,
               popularity: str, date: str | None = None, cand_date: str | None = None,
               max_days: int = NEAREST_DAYS) -> tuple[DataFrame, DataFrame]:
    """The best candidate for each row's ``title``: among candidates with the same title, the
    one nearest in date when the row has a date and some candidate lies within ``max_days``,
    otherwise the most popular. Rows without a title are skipped; titles without candidates go
    to the second table.

    Ties: nearest date, then the earlier date, then the most popular, then the smallest id.
    Nearness is solved once per distinct (title, day): candidates shrink to the best one per
    (title, day), query days are matched to candidate days within the window, and rows join
    that small result on (title, day). No row is ever paired with every candidate of its
    title, however many candidates a title has; the day matching grows with the calendar
    span, not with the rows.
    """
    rows = df.where(F.col(title).isNotNull())
    cands = candidates.where(F.col(cand_title).isNotNull()).select(
        F.col(cand_title).alias("__t"), F.col(cand_id).alias("__id"),
        F.col(popularity).alias("__pop"),
        *([F.to_date(F.col(cand_date)).alias("__day")] if cand_date else []))
    best_pop = cands.groupBy("__t").agg(
        F.max_by("__id", F.struct(F.col("__pop"), -F.col("__id"))).alias("__popular"))
    result = rows.join(best_pop, rows[title] == best_pop["__t"], "left")
    if date and cand_date:
        per_day = cands.where(F.col("__day").isNotNull()).groupBy("__t", "__day").agg(
            F.max_by("__id", F.struct(F.col("__pop"), -F.col("__id"))).alias("__day_best"))
        query_days = rows.where(F.col(date).isNotNull()).select(
            F.col(title).alias("__t"), F.to_date(F.col(date)).alias("__qday")).distinct()
        window = query_days.join(per_day, "__t").where(
            F.abs(F.datediff("__day", "__qday")) <= max_days)
        near = window.groupBy("__t", "__qday").agg(F.min_by(
            "__day_best", F.struct(F.abs(F.datediff("__day", "__qday")), F.col("__day"))
        ).alias("__nearest"))
        result = result.drop("__t").join(
            near, (result[title] == near["__t"]) & (F.to_date(result[date]) == near["__qday"]), "left")
        chosen = F.coalesce(F.col("__nearest"), F.col("__popular"))
    else:
        chosen = F.col("__popular")
    found = result.where(chosen.isNotNull()).select(*df.columns, chosen.alias("match_id"),
                                                    F.col(title).alias("title_queried"))
    missing = result.where(chosen.isNull()).select(F.col(title).alias("title_queried")).distinct() \
        .withColumn("error", F.lit("no matches"))
    return found, missing
