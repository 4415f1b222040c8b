"""Plan and verify drug image downloads, and rewrite the catalog's image URLs to local paths."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    lit,
    max_by,
    split,
    struct,
    when,
)

from pricemill.functions.binding import with_pushdown_barrier
from pricemill.functions.log_lines import SEPARATOR
from pricemill.functions.text import after_first, before_first
from pricemill.functions.urls import download_filename, path_basename
from pricemill.operators.keyed import (
    latest,
    lookup_join,
    with_group_size,
    drop_null_rows,
)
from pricemill.plans.upkeep.formatting import clean_info
from pricemill.sources.workspace import Workspace, as_harvested

# Where the fetcher saves images, and where the published catalog expects them.
DOWNLOAD_FOLDER = "results/images/"
PUBLIC_FOLDER = "/images/"

# Prefixes of the fetcher's log messages for download attempts.
DOWNLOADED_PREFIX = "Downloaded image from "
FAILED_PREFIX = "An error occurred while downloading "


def _read_info_with_source_urls(workspace: Workspace) -> DataFrame:
    return as_harvested(workspace.existing_table("info_rows").read())


def _local_path(url: Column) -> Column:
    return concat(lit(PUBLIC_FOLDER), path_basename(url))


def build_download_list(info_df: DataFrame) -> DataFrame:
    """Return each distinct image URL with its target file and the number of drugs that use it."""
    return (
        info_df.where("image_url IS NOT NULL")
        .groupBy("image_url")
        .agg(count_distinct("drug_name").alias("drug_count"))
        .withColumn("file_name", download_filename(col("image_url")))
        .withColumn("target_path", concat(lit(DOWNLOAD_FOLDER), "file_name"))
        .select("image_url", "file_name", "target_path", "drug_count")
    )


def plan_image_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List each distinct drug image URL with its target file.

    Overwrites `image_downloads` and reports the number of URLs.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    planned_df = build_download_list(_read_info_with_source_urls(workspace))
    downloads_df = workspace.table("image_downloads").replace(planned_df)
    workspace.report("image_downloads", distinct_urls=downloads_df.count())
    return downloads_df


def localize_image_urls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Point the image URLs in `info_rows` to the local image folder and overwrite the table.

    This job is idempotent.
    """
    return clean_info(Workspace(spark, data_dir, out_dir), "image_url", _local_path)


def find_filename_collisions(info_df: DataFrame) -> DataFrame:
    """Return image URLs whose download and local file names differ or collide with another URL's."""
    url = col("image_url")
    urls_df = info_df.where(url.isNotNull()).select(url).distinct()
    names_df = urls_df.withColumns(
        {"file_name": download_filename(url), "local_name": path_basename(url)}
    )
    names_df = with_group_size(names_df, "file_name", "urls_with_file_name")
    names_df = with_group_size(names_df, "local_name", "urls_with_local_name")
    return names_df.where(
        "urls_with_file_name > 1 OR urls_with_local_name > 1 OR file_name <> local_name"
    )


def image_name_collisions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find images that would overwrite each other or whose file name would not match the catalog.

    `file_name` is the name the fetcher saves under; `local_name` is the name in the localized URL.
    """
    return find_filename_collisions(
        _read_info_with_source_urls(Workspace(spark, data_dir, out_dir))
    )


def parse_download_attempts(image_log_df: DataFrame) -> DataFrame:
    """Parse logged download attempts into `line_no`, `image_url`, `failed` and `error`."""
    message = col("message")
    failure_details = after_first(message, FAILED_PREFIX)
    error = when(message.startswith(FAILED_PREFIX), after_first(failure_details, ": "))
    is_failure = col("error").isNotNull()
    downloaded_url = after_first(message, DOWNLOADED_PREFIX)
    return (
        image_log_df.withColumn(
            "message", with_pushdown_barrier(get(split("line", SEPARATOR, 4), 3))
        )
        .withColumn("error", error)
        .where(message.startswith(DOWNLOADED_PREFIX) | is_failure)
        .select(
            "line_no",
            when(is_failure, before_first(failure_details, ": "))
            .otherwise(downloaded_url)
            .alias("image_url"),
            is_failure.alias("failed"),
            expr("nullif(error, '') AS error"),
        )
    )


def summarize_download_history(image_log_df: DataFrame) -> DataFrame:
    """Return the attempt count, failure count and `last` attempt for each attempted URL."""
    return (
        parse_download_attempts(image_log_df)
        .groupBy("image_url")
        .agg(
            count("*").alias("attempts"),
            count_if("failed").alias("failures"),
            F.max(struct("line_no", "failed", "error")).alias("last"),
        )
    )


def image_retry_failures(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the images whose last download attempt failed, with the error and all attempt counts."""
    history_df = summarize_download_history(
        Workspace(spark, data_dir, out_dir).read("image_log")
    )
    return history_df.where("last.failed").selectExpr(
        "image_url",
        "attempts",
        "failures",
        "last.line_no AS last_line_no",
        "last.error AS last_error",
        "failures < attempts AS ever_downloaded",
    )


def pending_image_downloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the planned images that have never been downloaded, so a rerun fetches only those."""
    workspace = Workspace(spark, data_dir, out_dir)
    history_df = summarize_download_history(workspace.read_or_empty("image_log"))
    return (
        build_download_list(_read_info_with_source_urls(workspace))
        .join(history_df, "image_url", "left")
        .where("failures <=> attempts")
        .selectExpr(
            "image_url",
            "target_path",
            "drug_count",
            "coalesce(failures, 0) AS failures",
        )
    )


def audit_images(info_df: DataFrame, image_log_df: DataFrame) -> DataFrame:
    """Return each drug's `local_path`, the URL last saved there (`held_url`), and a `verdict`."""
    url = col("image_url")
    last_success = expr("max(IF(failed, NULL, line_no)) AS saved_at")
    attempts_df = (
        parse_download_attempts(image_log_df)
        .groupBy(url)
        .agg(last_success, count("*").alias("tries"))
    )
    saved_files_df = (
        attempts_df.where(col("saved_at").isNotNull() & (download_filename(url) != ""))
        .groupBy(concat(lit(PUBLIC_FOLDER), download_filename(url)).alias("local_path"))
        .agg(max_by(url, "saved_at").alias("held_url"))
    )
    named_drugs_df = drop_null_rows(
        info_df.select("line_no", "drug_name", url), ["drug_name"]
    )
    drugs_df = latest(named_drugs_df, ["drug_name"], ["line_no"]).withColumn(
        "local_path", _local_path(url)
    )
    verdict_expr = """CASE
        WHEN image_url IS NULL THEN 'NO_IMAGE'
        WHEN held_url = image_url THEN 'OK'
        WHEN held_url IS NOT NULL THEN 'OTHER_IMAGE'
        WHEN saved_at IS NOT NULL THEN 'MISPLACED'
        WHEN tries > 0 THEN 'FAILED'
        ELSE 'NOT_TRIED'
    END AS verdict"""
    joined_df = lookup_join(
        lookup_join(drugs_df, saved_files_df, ["local_path"]),
        attempts_df,
        ["image_url"],
    )
    return joined_df.selectExpr(
        "drug_name", "image_url", "local_path", "held_url", verdict_expr
    )


def verify_drug_images(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the download log to check that each drug's local path contains the correct image.

    A successful download overwrites any file with the same name, even if no drug uses its URL; a
    failed one leaves the file intact. An existing file is OK or OTHER_IMAGE. A missing file is
    MISPLACED (saved under another name), FAILED or NOT_TRIED. A drug without a URL is NO_IMAGE.
    """
    workspace = Workspace(spark, data_dir, out_dir)
    return audit_images(
        _read_info_with_source_urls(workspace), workspace.read_or_empty("image_log")
    )
