"""The names stage: extract drug names from the catalog's index pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from pricemill.functions.index_html import CONTAINER_ID, listed_names
from pricemill.sources.tables import Table
from pricemill.sources.workspace import Workspace


def names_table(workspace: Workspace) -> Table:
    """Return the table of drug names from the latest crawl."""
    return workspace.table(
        "names", "page_id bigint, pos int, letter string, drug_name string"
    )


def extract_page_names(pages: DataFrame) -> DataFrame:
    """Return one row per name listed on each HTTP 200 page, with its 1-based position there."""
    return (
        pages.where((col("status") == 200) & col("html").contains(CONTAINER_ID))
        .select(
            "page_id",
            "letter",
            posexplode(listed_names("html")).alias("pos", "drug_name"),
        )
        .selectExpr("page_id", "pos + 1 AS pos", "letter", "drug_name")
        .distinct()
    )


def run_names_stage(workspace: Workspace) -> DataFrame:
    """Overwrite the names table and the report of pages that could not be fetched."""
    pages = workspace.read("index_pages")
    failed_pages = pages.where("NOT status <=> 200").drop("html").distinct()
    workspace.json_table("reports/unfetched_pages").replace(failed_pages)
    return names_table(workspace).replace(extract_page_names(pages))


def collect_drug_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the names table, the initial input of a harvest, from the captured index pages.

    Names listed more than once are preserved, but redelivered pages are deduplicated. Overwrites
    `names` and writes pages with a non-200 status to `reports/unfetched_pages`.
    """
    return run_names_stage(Workspace(spark, data_dir, out_dir))
