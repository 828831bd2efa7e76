"""Entity resolution: find customer records with different IDs that may be the same person or business."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridload.functions.frames import aggregate
from gridload.operators.components import connected_components
from gridload.operators.joins import lookup_join, filter_by_keys
from gridload.plans.cleansing import standardize_contacts
from gridload.scratch import ScratchSpace
from gridload.sources.source import Source


def cluster_linked_customers(source: Source, scratch: ScratchSpace) -> DataFrame:
    """Group customers into connected components by shared emails and phone numbers.

    Customers sharing a contact value are linked to the lowest customer ID among them instead of pairwise,
    so an agent's phone number on a million customers produces only a million edges.
    """
    customers = source.rows("utility_customer").select("customer_id").distinct()
    contact_key = ["contact_type", "contact_value"]
    contacts = standardize_contacts(source.latest("customer_contact")).filter(
        "contact_type IN ('EMAIL', 'PHONE') AND contact_value IS NOT NULL"
    )
    customer_contacts = scratch.stage(
        filter_by_keys(
            contacts.select("customer_id", *contact_key), customers, "customer_id"
        )
    )
    id_bounds = aggregate(
        customer_contacts,
        contact_key,
        "min(customer_id) AS first_holder",
        "max(customer_id) AS last_holder",
    )
    edges = lookup_join(
        customer_contacts,
        id_bounds.filter("first_holder < last_holder"),
        contact_key,
        "inner",
    )
    components = connected_components(
        edges.select("customer_id", "first_holder"), scratch
    )
    scratch.release(customer_contacts)

    group_sizes = aggregate(
        components.selectExpr("root AS group_id"),
        ["group_id"],
        "count(*) + 1 AS group_size",
    )
    customer_groups = customers.join(
        components.toDF("customer_id", "root"), "customer_id", "left"
    ).selectExpr("customer_id", "coalesce(root, customer_id) AS group_id")
    groups_with_size = lookup_join(customer_groups, group_sizes, "group_id")
    return groups_with_size.selectExpr(
        "customer_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )
