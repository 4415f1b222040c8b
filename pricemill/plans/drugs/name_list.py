"""Data quality checks for the drug name list. Comparisons are case- and whitespace-sensitive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from pricemill.functions.text import slugify
from pricemill.operators.keyed import with_group_size
from pricemill.plans.harvest.names import extract_page_names
from pricemill.sources.workspace import Workspace


def find_duplicate_names(names: DataFrame) -> DataFrame:
    """Return the names that occur more than once, with their first and last line numbers."""
    return (
        names.where("drug_name IS NOT NULL")
        .groupBy("drug_name")
        .agg(
            count("*").alias("occurrences"),
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
        .where("occurrences > 1")
    )


def duplicate_drug_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report duplicate names, which make resuming by position ambiguous."""
    return find_duplicate_names(Workspace(spark, data_dir, out_dir).read("drug_names"))


def build_slugs(names: DataFrame) -> DataFrame:
    """Return each distinct name with its slug and the number of names sharing that slug."""
    distinct_names = names.where("drug_name IS NOT NULL").select("drug_name").distinct()
    slugs = distinct_names.withColumn("slug", slugify(col("drug_name")))
    return with_group_size(slugs, "slug", "names_with_slug")


def drug_slugs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build each name's lookup slug; names whose slugs collide would get the same info response."""
    return build_slugs(Workspace(spark, data_dir, out_dir).read("drug_names"))


def diff_names(pages: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Return the names found only in the index pages or only in the stored list."""
    return (
        extract_page_names(pages)
        .selectExpr("drug_name", "true AS is_fresh")
        .union(stored_names.selectExpr("drug_name", "false"))
        .where("drug_name IS NOT NULL")
        .groupBy("drug_name")
        .agg(
            expr("count_if(is_fresh) AS fresh_count"),
            expr("count_if(NOT is_fresh) AS stored_count"),
        )
        .where("fresh_count = 0 OR stored_count = 0")
        .withColumn("change", expr("IF(stored_count = 0, 'ADDED', 'NOT_SEEN')"))
        .select("drug_name", "change", "fresh_count", "stored_count")
    )


def catalog_name_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the latest index pages with the stored names to find added and missing drugs.

    A missing name is marked NOT_SEEN rather than deleted, since its page may have failed to load.
    """
    read = Workspace(spark, data_dir, out_dir).read
    return diff_names(read("index_pages"), read("drug_names"))
