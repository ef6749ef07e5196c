"""Customer contact plans over the contact extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import contacts as ops
from ledgerline.operators.cleaning import drop_placeholders
from ledgerline.operators.graphs import connected_components
from ledgerline.plans.inputs import warehouse_table
from ledgerline.session import configure, fresh_dir
from ledgerline.sources.warehouse import TableStore, append_table, scan_table


def consolidate_contacts_job(spark: SparkSession, source: TableStore, target: TableStore,
                             table: str = "contact_info",
                             target_table: str = "contact_profiles") -> DataFrame:
    """Read contacts, build complete profiles and append them to the target table."""
    configure(spark)
    profiles = ops.consolidate_contacts(scan_table(spark, source, table), table=table)
    append_table(profiles, target, target_table)
    return scan_table(spark, target, target_table)


def consolidate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One complete contact profile per customer, written to a fresh target folder."""
    target = TableStore.parquet(fresh_dir(spark, "contact-profiles"))
    return consolidate_contacts_job(spark, TableStore.parquet(tables_dir), target)


def contact_profiles_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's contact profile before the completeness filter."""
    return ops.contact_profiles(warehouse_table(spark, tables_dir, "contact_info"))


def validate_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact with ``checked_contact``: failing phones blanked."""
    c = warehouse_table(spark, tables_dir, "contact_info")
    return ops.with_checked_contact(c).select("uid", "con_type", "contact", "checked_contact")


def drop_placeholder_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts whose value is present and not a placeholder."""
    c = warehouse_table(spark, tables_dir, "contact_info")
    return drop_placeholders(c).select("uid", "con_type", "contact", "etl_dt")


def split_contact_kinds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every contact placed in a phone or an address column by its kind."""
    return ops.split_by_kind(warehouse_table(spark, tables_dir, "contact_info"))


def incomplete_contact_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles that lack a phone, an address or both."""
    return ops.incomplete_profiles(warehouse_table(spark, tables_dir, "contact_info"))


def phone_validity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per contact kind: rows, placeholders and phones passing or failing the check."""
    return ops.phone_validity_report(warehouse_table(spark, tables_dir, "contact_info"))


def shared_phone_groups(contacts: DataFrame) -> DataFrame:
    """Customers linked through shared phones: (uid, group_id, group_size), groups of 2+.

    Customers and phones form one bipartite graph (a phone links to each of
    its customers, never customer-to-customer pairs); its components are the
    groups. group_id is the smallest uid of the group.
    """
    phones = ops.kept_phones(contacts).where(F.col("uid").isNotNull()).distinct()
    edges = phones.select(F.concat(F.lit("u"), "uid").alias("src"),
                          F.concat(F.lit("p"), "phone").alias("dst"))
    comps = connected_components(edges)
    members = (comps.where(F.col("vertex").startswith("u"))
               .select(F.expr("substring(vertex, 2)").alias("uid"), "component"))
    groups = members.groupBy("component").agg(F.min("uid").alias("group_id"),
                                              F.count(F.lit(1)).alias("group_size"))
    return (members.join(groups.where(F.col("group_size") >= 2), "component")
            .select("uid", "group_id", "group_size"))


def shared_contact_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who share a phone number, directly or through others, grouped."""
    return shared_phone_groups(warehouse_table(spark, tables_dir, "contact_info"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the contact queries return; the test suite compares each query with it.

PLACEHOLDER_FREE_CONTACTS_SQL = """
SELECT uid, con_type, contact, etl_dt FROM contact_info
WHERE contact IS NOT NULL AND contact NOT IN ('', '无', '-')
"""

CONTACT_KIND_SPLIT_SQL = """
SELECT uid,
       CASE WHEN con_type IN ('TEL', 'OTH', 'MOB') THEN contact END AS contact_phone,
       CASE WHEN con_type IN ('TEL', 'OTH', 'MOB') THEN NULL ELSE contact END AS contact_address
FROM contact_info
"""

CHECKED_CONTACTS_SQL = r"""
SELECT uid, con_type, contact,
       CASE WHEN con_type IN ('TEL', 'OTH', 'MOB') AND contact IS NOT NULL
                 AND NOT regexp_matches(contact, '^1[3-9]\d{9}$|\d{7,8}$') THEN ''
            ELSE contact END AS checked_contact
FROM contact_info
"""

PHONE_VALIDITY_SQL = r"""
SELECT con_type,
       count(*) AS rows,
       count(*) FILTER (WHERE contact IS NULL OR contact IN ('', '无', '-')) AS placeholders,
       count(*) FILTER (WHERE con_type IN ('TEL', 'OTH', 'MOB') AND contact IS NOT NULL
                        AND contact NOT IN ('', '无', '-')
                        AND regexp_matches(contact, '^1[3-9]\d{9}$|\d{7,8}$')) AS phone_pass,
       count(*) FILTER (WHERE con_type IN ('TEL', 'OTH', 'MOB') AND contact IS NOT NULL
                        AND contact NOT IN ('', '无', '-')
                        AND NOT regexp_matches(contact, '^1[3-9]\d{9}$|\d{7,8}$')) AS phone_fail
FROM contact_info
GROUP BY con_type
"""

_PROFILES_SQL = r"""
WITH checked AS (
    SELECT uid, con_type IN ('TEL', 'OTH', 'MOB') AS is_phone,
           CASE WHEN con_type IN ('TEL', 'OTH', 'MOB') AND contact IS NOT NULL
                     AND NOT regexp_matches(contact, '^1[3-9]\d{9}$|\d{7,8}$') THEN ''
                ELSE contact END AS contact
    FROM contact_info
), kept AS (
    SELECT uid, coalesce(is_phone, false) AS is_phone, contact FROM checked
    WHERE contact IS NOT NULL AND contact NOT IN ('', '无', '-')
), profiles AS (
    SELECT uid,
           string_agg(DISTINCT CASE WHEN is_phone THEN contact END, ','
                      ORDER BY CASE WHEN is_phone THEN contact END) AS contact_phone,
           string_agg(DISTINCT CASE WHEN NOT is_phone THEN contact END, ','
                      ORDER BY CASE WHEN NOT is_phone THEN contact END) AS contact_address
    FROM kept GROUP BY uid
)
"""

CONTACT_PROFILES_SQL = _PROFILES_SQL + """
SELECT uid, contact_phone, contact_address FROM profiles
WHERE contact_phone IS NOT NULL AND contact_address IS NOT NULL
"""

INCOMPLETE_PROFILES_SQL = _PROFILES_SQL + """
SELECT uid, contact_phone, contact_address,
       CASE WHEN contact_phone IS NULL AND contact_address IS NULL THEN 'both'
            WHEN contact_phone IS NULL THEN 'phone' ELSE 'address' END AS missing
FROM profiles
WHERE contact_phone IS NULL OR contact_address IS NULL
"""
