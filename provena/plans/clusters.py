"""Facilities linked by shared contact details (phone numbers, email addresses).

Two facilities are linked when they share a phone number (an element of
``phone_numbers``, trimmed, compared exactly) or an email (trimmed and
lower-cased, placeholders left out).  Clusters are the connected components
of that relation, found through the shared contacts
(``provena.operators.components``) -- the facility pairs are never built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provena.functions import presence as P
from provena.operators.components import min_label_components
from provena.plans.scorecard import facilities
from provena.sources.tables import Tables

EMAIL_PLACEHOLDERS = ("", "null", "none")  # lower-cased texts that mean "no email"


def contact_edges(fac: DataFrame, *keys: str) -> DataFrame:
    """(``keys``, contact) for every usable phone and email of a record, contacts prefixed by their kind.

    Without ``keys`` records go by their ``facility_id``.
    """
    keys = keys or ("facility_id",)
    phones = fac.select(*keys, F.explode("phone_numbers").alias("_p")).selectExpr(
        *keys, f"{P.strip('_p')} AS _v"
    ).filter("_v IS NOT NULL AND _v <> ''").selectExpr(*keys, "concat('phone:', _v) AS contact")
    placeholders = ", ".join(f"'{p}'" for p in EMAIL_PLACEHOLDERS)
    emails = fac.selectExpr(*keys, f"lower({P.strip('email')}) AS _v").filter(
        f"_v IS NOT NULL AND _v NOT IN ({placeholders})"
    ).selectExpr(*keys, "concat('email:', _v) AS contact")
    return phones.unionByName(emails).distinct()


def contact_clusters(fac: DataFrame) -> DataFrame:
    """(facility_id, cluster_id, cluster_size) for facilities sharing a contact with another."""
    edges = contact_edges(fac, "facility_id")
    shared = edges.groupBy("contact").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2").select("contact")
    edges = edges.join(shared, "contact", "left_semi")
    comp = min_label_components(edges, item="facility_id", key="contact")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        "facility_id", F.col("component").alias("cluster_id"), "cluster_size"
    )


def shared_contact_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of facilities linked directly or transitively by a shared phone or email."""
    return contact_clusters(facilities(Tables(spark, folder).facility_directory))
