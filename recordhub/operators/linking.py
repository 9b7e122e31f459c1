"""Record linkage: cluster feed rows by shared email or phone and merge each cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordhub.operators.components import BLOCK_EDGES, connected_components
from recordhub.operators.joins import salted_join
from recordhub.operators.shaping import normalize_identity
from recordhub.scratch import checkpoint

MERGED_COLUMNS = ("name", "email", "phone", "dob", "company", "city")


def link_rows(feed: DataFrame, edges_per_block: int = BLOCK_EDGES) -> DataFrame:
    """Deduplicate and normalize the feed, then label each row with its connected ``component``.

    Rows match on emails containing ``@`` and on phones of ten or more digits. Those *values* are
    the graph's nodes, and each row adds at most one edge, from its email to its phone. A value
    shared by a billion rows is therefore one node, and rows are never compared pairwise.
    """
    normalized = checkpoint(
        normalize_identity(feed.distinct()).selectExpr(
            "*",
            "if(contains(email, '@'), email, NULL) AS a",
            r"if(phone RLIKE r'\A[0-9]{10,}\z', phone, NULL) AS b",
        )
    )
    components = connected_components(normalized.select("a", "b"), edges_per_block)
    with_nodes = normalized.withColumn(
        "node", F.expr("coalesce(a, b, 'row ' || row_id)")
    )
    return salted_join(with_nodes, components, "node", "row_id").selectExpr(
        *feed.columns, "coalesce(component, node) AS component"
    )


def assign_cluster_ids(linked: DataFrame) -> DataFrame:
    """Map each ``row_id`` in materialized linked rows to its cluster's minimum row ID and size."""
    members = linked.select("row_id", "component")
    clusters = members.groupBy("component").agg(
        F.expr("min(row_id) AS cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return salted_join(members, clusters, "component", "row_id", "inner").drop(
        "component"
    )


def cluster_rows(feed: DataFrame) -> DataFrame:
    """Return (row_id, cluster_id, cluster_size) for each distinct feed row."""
    return assign_cluster_ids(
        checkpoint(link_rows(feed.select("row_id", "email", "phone")))
    )


def merge_clusters(linked: DataFrame) -> DataFrame:
    """Merge each cluster using each field's most frequent value, breaking ties by latest row."""
    fields = (*MERGED_COLUMNS, "source_name")
    unpivot_sql = f"posexplode(array({', '.join(fields)})) AS (field, value)"
    value_counts = (
        linked.selectExpr("component", "row_id", unpivot_sql)
        .filter(f"value != '' OR field = {fields.index('source_name')}")
        .groupBy("component", "field", "value")
        .agg(
            F.expr("count(*) AS votes"),
            F.expr("min(row_id) AS earliest"),
            F.expr("max(row_id) AS latest"),
        )
    )

    def build_filter(name: str) -> str:
        return f"FILTER (WHERE field = {fields.index(name)})"

    merged = value_counts.groupBy("component").agg(
        F.expr("min(earliest) AS cluster_id"),
        *(
            F.expr(
                f"coalesce(max_by(value, (votes, latest)) {build_filter(name)}, '') AS {name}"
            )
            for name in MERGED_COLUMNS
        ),
        F.expr(f"sum(votes) {build_filter('source_name')} AS n_rows"),
        F.expr(f"count(*) {build_filter('source_name')} AS n_sources"),
    )
    return merged.drop("component")
