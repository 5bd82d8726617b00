"""Group product dimension members that are linked by shared IDs or names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkmart.functions.expressions import named_columns
from sparkmart.operators.components import connected_components, relabel
from sparkmart.operators.salting import SkewAwareJoiner
from sparkmart.schema import PRODUCT
from sparkmart.sources.scratch import stage
from sparkmart.warehouse import WarehouseSource, open_warehouse


def product_alias_groups(spark: SparkSession, source: WarehouseSource) -> DataFrame:
    """Assign each product to a connected component of products linked by shared IDs or names.

    To avoid a pairwise self-join, each ID and name is represented by its minimum product key (its
    anchor), and each product is a single edge between its two anchors. The edge count stays linear
    even when millions of products share a name.
    """
    products_df = open_warehouse(spark, source).table(PRODUCT)
    id_anchors_df = products_df.groupBy("product_id").agg(
        *named_columns(id_anchor="min(product_key)")
    )
    name_anchors_df = products_df.groupBy("product_name").agg(
        *named_columns(name_anchor="min(product_key)")
    )
    joiner = SkewAwareJoiner(products_df, "product_key")
    edges_df = joiner.join(
        joiner.join(products_df, id_anchors_df, ["product_id"]),
        name_anchors_df,
        ["product_name"],
    )
    edges_df = stage(edges_df.select("product_key", "id_anchor", "name_anchor"))
    components_df = connected_components(
        edges_df.selectExpr("id_anchor AS a", "name_anchor AS b")
    )
    initial_labels_df = edges_df.selectExpr("*", "id_anchor AS component")
    labeled_df = stage(relabel(initial_labels_df, components_df, "component"))
    groups_df = labeled_df.groupBy("component").agg(
        *named_columns(
            group_key="min(product_key)",
            group_members="count(*)",
            group_ids="count_if(product_key = id_anchor)",
            group_names="count_if(product_key = name_anchor)",
        )
    )
    keys_df = labeled_df.select("component", "product_key")
    return (
        SkewAwareJoiner(keys_df, "product_key")
        .join(keys_df, groups_df, ["component"])
        .drop("component")
    )
