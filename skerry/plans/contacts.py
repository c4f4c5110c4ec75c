"""Contact masking and screening jobs: pseudonyms, email checks and the masked export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skerry.operators import privacy, quality
from skerry.session import write_table
from skerry.tables import load


def word_dictionary(spark: SparkSession, data_dir: str) -> privacy.Dictionary:
    """Pseudonym words: mail-exchanger domains in entry order, each cut before its first dot."""
    entries = load(spark, data_dir, "screen_lists").where(F.col("list_kind") == "mx_domain")
    return privacy.build_dictionary(entries, "entry_id", F.substring_index("entry", ".", 1))


def domain_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(disposable domains, mail-exchanger domains) from the screening lists."""
    lists = load(spark, data_dir, "screen_lists")
    disposable = lists.where(F.col("list_kind") == "disposable_domain").select("entry")
    mx = lists.where(F.col("list_kind") == "mx_domain").select("entry")
    return disposable, mx


_DICT_SQL = """
dict AS (SELECT row_number() OVER (ORDER BY entry_id) - 1 AS idx, split_part(entry, '.', 1) AS word
         FROM screen_lists WHERE list_kind = 'mx_domain'),
n AS (SELECT count(*) AS size FROM dict)"""


def _bucket_sql(x: str) -> str:
    return f"(('0x' || substr(md5({x}), 1, 8))::UBIGINT % (SELECT size FROM n))"


# Reference result of pseudonymize_names.
PSEUDONYMIZE_NAMES_SQL = f"""
WITH {_DICT_SQL}
SELECT c.contact_id, c.full_name,
       CASE WHEN c.full_name IS NULL OR trim(c.full_name) = '' THEN NULL ELSE d.word END
         AS full_name_pseudo
FROM contacts c LEFT JOIN dict d ON d.idx = {_bucket_sql("c.full_name")}
"""

# Reference result of pseudonymize_emails.
PSEUDONYMIZE_EMAILS_SQL = f"""
WITH {_DICT_SQL},
e AS (SELECT contact_id, email, len(email) - len(replace(email, '@', '')) AS n_at,
             split_part(email, '@', 1) AS local_part FROM contacts)
SELECT e.contact_id, e.email,
       CASE WHEN e.email IS NULL OR trim(e.email) = '' THEN NULL
            WHEN e.n_at <> 1 THEN '???'
            ELSE d.word || '@' || split_part(e.email, '@', 2) END AS email_pseudo
FROM e LEFT JOIN dict d ON d.idx = {_bucket_sql("e.local_part")}
"""

# Reference result of pseudonymize_aliases.
PSEUDONYMIZE_ALIASES_SQL = f"""
WITH {_DICT_SQL},
a AS (SELECT contact_id, aliases,
             CASE WHEN aliases IS NOT NULL AND json_valid(aliases)
                  THEN json_type(CASE WHEN json_valid(aliases) THEN aliases ELSE '0' END) = 'ARRAY'
                  ELSE false END AS is_arr
      FROM contacts),
m AS (SELECT contact_id, u.pos, u.member
      FROM a, unnest(json_extract_string(CASE WHEN is_arr THEN aliases ELSE '[]' END, '$[*]'))
              WITH ORDINALITY AS u(member, pos)
      WHERE u.member IS NOT NULL AND trim(u.member) <> ''),
w AS (SELECT m.contact_id, '[' || string_agg('"' || d.word || '"', ',' ORDER BY m.pos) || ']' AS arr
      FROM m JOIN dict d ON d.idx = {_bucket_sql("m.member")} GROUP BY m.contact_id)
SELECT a.contact_id, a.aliases,
       CASE WHEN a.aliases IS NULL THEN NULL WHEN NOT a.is_arr THEN '??'
            ELSE coalesce(w.arr, '[]') END AS aliases_pseudo
FROM a LEFT JOIN w ON a.contact_id = w.contact_id
"""

# Reference result of pseudonymize_unique.
PSEUDONYMIZE_UNIQUE_SQL = f"""
WITH {_DICT_SQL},
v AS (SELECT DISTINCT full_name FROM contacts
      WHERE full_name IS NOT NULL AND trim(full_name) <> ''),
b AS (SELECT full_name, {_bucket_sql("full_name")} AS bucket FROM v)
SELECT b.full_name,
       d.word || '-' || CAST(row_number() OVER (PARTITION BY d.word ORDER BY b.full_name) AS VARCHAR)
         AS pseudonym
FROM b JOIN dict d ON d.idx = b.bucket
"""

# Reference result of validate_emails.
VALIDATE_EMAILS_SQL = """
WITH e AS (SELECT contact_id, email, regexp_replace(email, '^\\s+|\\s+$', '', 'g') AS t FROM contacts),
x AS (SELECT contact_id, email,
             coalesce(regexp_full_match(t, '[A-Za-z0-9.+_-]+@[A-Za-z0-9._-]+\\.[a-zA-Z]{2,10}'), false) AS ok,
             CASE WHEN strpos(t, '@') > 0 THEN reverse(split_part(reverse(t), '@', 1)) ELSE t END AS domain
      FROM e)
SELECT contact_id, email,
       CASE WHEN NOT ok THEN 'Wrong format'
            WHEN domain IN (SELECT entry FROM screen_lists WHERE list_kind = 'disposable_domain')
              THEN 'Disposable domain'
            WHEN domain NOT IN (SELECT entry FROM screen_lists WHERE list_kind = 'mx_domain')
              THEN 'No MX record for domain'
            ELSE '' END = '' AS email_is_valid,
       CASE WHEN NOT ok THEN 'Wrong format'
            WHEN domain IN (SELECT entry FROM screen_lists WHERE list_kind = 'disposable_domain')
              THEN 'Disposable domain'
            WHEN domain NOT IN (SELECT entry FROM screen_lists WHERE list_kind = 'mx_domain')
              THEN 'No MX record for domain'
            ELSE '' END AS email_error
FROM x
"""


def pseudonymize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact names replaced by dictionary words chosen from a hash of the name."""
    contacts = load(spark, data_dir, "contacts").select("contact_id", "full_name")
    return privacy.pseudonymize(contacts, "full_name", word_dictionary(spark, data_dir),
                                out="full_name_pseudo")


def pseudonymize_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact emails with the local part replaced by a dictionary word."""
    contacts = load(spark, data_dir, "contacts").select("contact_id", "email")
    return privacy.pseudonymize_email(contacts, "email", word_dictionary(spark, data_dir),
                                      out="email_pseudo")


def pseudonymize_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member of the contacts' JSON alias arrays pseudonymised."""
    contacts = load(spark, data_dir, "contacts").select("contact_id", "aliases")
    return privacy.pseudonymize_array(contacts, "aliases", word_dictionary(spark, data_dir),
                                      out="aliases_pseudo")


def pseudonymize_unique(spark: SparkSession, data_dir: str,
                        mapping: DataFrame | None = None) -> DataFrame:
    """Collision-free name pseudonyms, kept as a table.

    Give an earlier run's table as ``mapping`` to keep its pseudonyms and only add new names.
    """
    contacts, words = load(spark, data_dir, "contacts"), word_dictionary(spark, data_dir)
    if mapping is None:
        found = privacy.unique_pseudonyms(contacts, "full_name", words)
    else:
        found = privacy.extend_unique_pseudonyms(mapping, contacts, "full_name", words)
    return write_table(found, "pseudonym_mapping")


def validate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact emails checked for format, disposable domain and mail exchanger."""
    contacts = load(spark, data_dir, "contacts").select("contact_id", "email")
    disposable, mx = domain_lists(spark, data_dir)
    out = quality.validate_emails(contacts, "email", level=3, disposable=disposable, mx=mx)
    return out.select("contact_id", "email", "email_is_valid", "email_error")


def screened_contact_frame(contacts: DataFrame, words: privacy.Dictionary,
                           disposable: DataFrame, mx: DataFrame) -> DataFrame:
    """Masked contacts with email verdicts; no original name or email remains."""
    checked = quality.validate_emails(contacts.select("contact_id", "full_name", "email", "country"),
                                      "email", level=3, disposable=disposable, mx=mx)
    masked = privacy.pseudonymize(checked, "full_name", words, out="full_name_pseudo")
    masked = privacy.pseudonymize_email(masked, "email", words, out="email_pseudo")
    return masked.select("contact_id", "full_name_pseudo", "email_pseudo", "email_is_valid",
                         "email_error", "country")


def screened_contact_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen contact emails, then publish the masked contact table with validity flags."""
    disposable, mx = domain_lists(spark, data_dir)
    frame = screened_contact_frame(load(spark, data_dir, "contacts"),
                                   word_dictionary(spark, data_dir), disposable, mx)
    return write_table(frame, "screened_contacts")


# Reference result of screened_contact_export.
SCREENED_CONTACT_EXPORT_SQL = f"""
WITH names AS ({PSEUDONYMIZE_NAMES_SQL}),
mails AS ({PSEUDONYMIZE_EMAILS_SQL}),
checks AS ({VALIDATE_EMAILS_SQL})
SELECT c.contact_id, names.full_name_pseudo, mails.email_pseudo, checks.email_is_valid,
       checks.email_error, c.country
FROM contacts c JOIN names USING (contact_id) JOIN mails USING (contact_id)
JOIN checks USING (contact_id)
"""
