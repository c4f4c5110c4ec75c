"""What is known about each contact, gathered from all tables that mention them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.plans import contacts, countries, places
from skerry.session import write_table
from skerry.tables import load


def web_activity(hits: DataFrame) -> DataFrame:
    """Distinct hits and the latest one of each account; copies of a hit count once."""
    once = hits.where("account_id IS NOT NULL").groupBy("account_id", "hit_id").agg(F.max("ts").alias("ts"))
    return once.groupBy("account_id").agg(F.count(F.lit(1)).alias("n_hits"), F.max("ts").alias("last_hit"))


def current_balances(balances: DataFrame) -> DataFrame:
    """The latest known balance of each account after the change; the larger one of equally late rows."""
    known = balances.where("snapshot = 'after' AND account_id IS NOT NULL AND balance IS NOT NULL AND NOT isnan(balance)")
    return known.groupBy("account_id").agg(F.max(F.struct("updated_at", "balance"))["balance"].alias("balance"))


def contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per contact: email validity, country, home area, web activity and current balance."""
    valid = contacts.validate_emails(spark, data_dir).select("contact_id", "email_is_valid")
    country = countries.resolve_country(spark, data_dir).select("contact_id", F.col("isocode2").alias("iso2"))
    home = places.assign_area(spark, data_dir).groupBy("contact_id").agg(F.min("geoid").alias("geoid"))
    of_account = lambda df: df.withColumnRenamed("account_id", "contact_id")
    found = (valid.join(country, "contact_id").join(home, "contact_id", "left")
             .join(of_account(web_activity(load(spark, data_dir, "weblog"))), "contact_id", "left")
             .join(of_account(current_balances(load(spark, data_dir, "balances"))), "contact_id", "left"))
    return write_table(found.withColumn("n_hits", F.coalesce("n_hits", F.lit(0))), "contact_profiles")


CONTACT_PROFILE_SQL = """
WITH hits AS (SELECT account_id, count(DISTINCT hit_id) AS n_hits, max(ts) AS last_hit FROM weblog GROUP BY 1),
latest AS (SELECT account_id, balance, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC, balance DESC) AS r
           FROM balances WHERE snapshot = 'after' AND balance IS NOT NULL AND NOT isnan(balance))
SELECT c.contact_id, k.iso2, coalesce(h.n_hits, 0) AS n_hits, h.last_hit, b.balance
FROM contacts c LEFT JOIN countries k ON upper(trim(c.country)) = k.iso2
LEFT JOIN hits h ON h.account_id = c.contact_id
LEFT JOIN latest b ON b.account_id = c.contact_id AND b.r = 1
"""
