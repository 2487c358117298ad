"""Entity resolution: find customer IDs that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import comparable_email, comparable_phone
from starmill.operators.components import connected_components
from starmill.operators.joins import join_back, lookup_join


def group_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Group customers transitively by shared contact details, returning each ID's group ID and group size.

    The group ID is the smallest ID in the group. Each ID is linked only to the smallest ID with the
    same email or phone, so the edge count for a widely shared contact is linear rather than quadratic.
    """
    # Emails contain an '@' and phone numbers only digits, so they cannot collide in one column.
    normalized_contacts = F.array_compact(
        F.array(comparable_email("email"), comparable_phone("telefone"))
    )
    contacts = customers.select(
        "id_cliente", F.explode(normalized_contacts).alias("contact")
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(
            F.min("id_cliente").alias("first_id"), F.max("id_cliente").alias("last_id")
        )
        .where("first_id < last_id")
    )
    edges = join_back(contacts, shared_contacts, ["contact"], sample_from=contacts)
    non_root_nodes = connected_components(edges, "id_cliente", "first_id")
    sizes = non_root_nodes.groupBy("component").agg((F.count("*") + 1).alias("size"))
    memberships = lookup_join(
        non_root_nodes, "component", sizes, "component", sample_from=non_root_nodes
    ).unionByName(sizes.withColumn("node", F.col("component")))
    return lookup_join(
        customers.select("id_cliente").distinct(), "id_cliente", memberships, "node"
    ).selectExpr(
        "id_cliente",
        "coalesce(component, id_cliente) AS group_id",
        "coalesce(size, 1) AS group_size",
    )
