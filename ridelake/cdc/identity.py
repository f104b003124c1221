"""Identity resolution for customers who signed up more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.cdc.envelope import with_image_columns
from ridelake.cdc.source_tables import CUSTOMERS
from ridelake.functions.values import ascii_lower
from ridelake.operators.bounded import join_lookup
from ridelake.operators.graphs import connected_components
from ridelake.session import checkpoint, materialize_with_counts


def identity_groups(changes: DataFrame) -> DataFrame:
    """Group ids that ever shared an email or phone number, directly or transitively.

    Emails are trimmed and ASCII-lowercased, and phone numbers are reduced to digits. Returns every
    id that had a row image, with ``group_id`` (the group's smallest id) and ``group_size``.
    """
    images = with_image_columns(
        changes.filter(F.col("op") != "d"), CUSTOMERS, ["email", "phone"]
    )
    # Hashes are short and fixed-length, so the contact count also bounds the size in bytes.
    contact_hash = F.unhex(F.sha2(F.concat("kind", "contact"), 256))
    contacts = checkpoint(
        images.select(
            "id",
            ascii_lower(F.trim("email")).alias("email"),
            F.regexp_replace("phone", "[^0-9]", "").alias("phone"),
        )
        .unpivot("id", ["email", "phone"], "kind", "contact")
        .select("id", F.when(F.col("contact") != "", contact_hash).alias("contact"))
        .distinct()
    )
    # Linking each id to the smallest id sharing its contact needs one edge per id, not one per pair.
    shared_contacts, shared_count = materialize_with_counts(
        contacts.filter(F.isnotnull("contact"))
        .groupBy("contact")
        .agg(F.min("id").alias("first_holder"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = join_lookup(contacts, shared_contacts, ["contact"], shared_count)
    components = connected_components(edges.select("id", "first_holder").toDF("a", "b"))
    non_root_counts = components.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    group_assignments = (
        contacts.select("id")
        .distinct()
        .join(components.toDF("id", "root"), "id", "left")
        .select("id", F.coalesce("root", "id").alias("group_id"))
    )
    return join_lookup(
        group_assignments, non_root_counts, ["group_id"], components.count()
    ).select("id", "group_id", (F.zeroifnull("others") + 1).alias("group_size"))
