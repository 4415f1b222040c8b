"""Traverse the drug relationships found in captured responses, including superseded ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, json_object_keys, lower, transform, when

from pricemill.functions.attempts import parse_response
from pricemill.functions.binding import with_pushdown_barrier
from pricemill.functions.json_text import is_json_object
from pricemill.operators.graphs import connected_components, shortest_hops
from pricemill.operators.keyed import lookup_join
from pricemill.phases import COMBOS, INFO
from pricemill.plans.harvest.answers import COMBOS_BODY_SCHEMA
from pricemill.sources.workspace import Workspace

_SIMILAR_DRUGS_SCHEMA = """struct<data: struct<drugConcept: struct<
    similar_drugs: array<struct<name: string>>>>>"""


def extract_drug_details(captures: DataFrame) -> DataFrame:
    """Extract the request key, `display` name and raw `drug_equivalents` from combos responses."""
    return (
        captures.where(col("phase") == COMBOS.name)
        .withColumn("doc", parse_response(COMBOS_BODY_SCHEMA))
        .select(*COMBOS.request, "doc.data.coupon._analytics.drug_detail.*")
    )


def build_equivalence_groups(captures: DataFrame) -> DataFrame:
    """Return each lowercased name in `drug_equivalents` with its group's name and size."""
    details = extract_drug_details(captures)
    equivalents_json = col("drug_equivalents")
    keys = when(is_json_object(equivalents_json), json_object_keys(equivalents_json))
    # A star graph per response yields the same connected components as linking every pair of names.
    edges = (
        details.select(
            with_pushdown_barrier(transform(keys, lambda key: lower(key))).alias(
                "names"
            )
        )
        .selectExpr("names", "array_min(names) AS source")
        .selectExpr("source", "explode(names) AS target")
    )
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_name"), count("*").alias("group_size")
    )
    group_members = lookup_join(components, groups, ["component"])
    return group_members.selectExpr("node AS name", "group_name", "group_size")


def equivalent_drug_groups(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Group equivalent brand and generic drugs by their lowercased names.

    Names listed in the same response's equivalents are equivalent, and the relation is transitive.
    Each group is labeled with its lexicographically smallest name.
    """
    return build_equivalence_groups(
        Workspace(spark, data_dir, out_dir).read("captures")
    )


def find_unlisted_drugs(captures: DataFrame, names: DataFrame) -> DataFrame:
    """Return the drugs that are reachable from `names` via similar-drug links but not in it."""
    edges = (
        captures.where(col("phase") == INFO.name)
        .withColumn("doc", parse_response(_SIMILAR_DRUGS_SCHEMA))
        .selectExpr(
            "drug_name AS source",
            "explode(doc.data.drugConcept.similar_drugs.name) AS target",
        )
    )
    start_nodes = names.selectExpr("drug_name AS node")
    return shortest_hops(edges, start_nodes).toDF("drug_name", "hops", "found_via")


def discover_unlisted_drugs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Traverse similar-drug links from the stored names to find drugs missing from the list.

    `hops` is the shortest path length from a listed name, and `found_via` is the drug's
    lexicographically smallest predecessor on a shortest path.
    """
    read = Workspace(spark, data_dir, out_dir).read
    return find_unlisted_drugs(read("captures"), read("drug_names"))
