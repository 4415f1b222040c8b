"""Entity resolution for drug names: map all spellings of a drug to a single identity.

Spellings that differ only in case, whitespace, punctuation or Unicode form are the same drug. Other
names match if the catalog gives them the same product ids, since an id is the service's own
resolution of the name. Ids are trusted only from stored rows and accepted responses, and an outlier
id does not link names whose other ids conflict. The same rule applies to display names, which often
belong to an equivalent drug rather than the requested one. Without ids, `Name (Brand)` matches
`Name` only if it is the sole bracketed variant of that name, since brackets can also distinguish
different drugs.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    lower,
    nullif,
    regexp_replace,
    size,
    sort_array,
    struct,
    trim,
    upper,
    xxhash64,
)
from pyspark.sql.types import StringType

from pricemill.functions.json_text import lookup_ignoring_case, parse_json_object
from pricemill.functions.text import strip_whitespace
from pricemill.operators.graphs import connected_components
from pricemill.operators.keyed import lookup_join, union_all
from pricemill.operators.staging import materialize
from pricemill.phases import ADJ, COMBOS, PRICES
from pricemill.plans.drugs.relations import extract_drug_details
from pricemill.plans.harvest.answers import EQUIVALENTS_SCHEMA, OK, parse_responses
from pricemill.sources.workspace import Workspace

# Anything except letters, digits, symbols such as "<" or "+", and decimal points.
_SEPARATORS = r"(?:[^\p{L}\p{M}\p{N}\p{Sm}%.]|(?<!\d)\.|\.(?!\d))++"
_BRACKETED = r"\([^()]*\)"


@arrow_udf(StringType())
def _normalize_nfkd(names: pa.Array) -> pa.Array:
    return pc.utf8_normalize(names, "NFKD")


def normalize_name(name: Column) -> Column:
    """Normalize a name's case, whitespace, punctuation and Unicode form for matching."""
    normalized = trim(
        regexp_replace(lower(upper(_normalize_nfkd(name))), _SEPARATORS, " ")
    )
    return coalesce(nullif(normalized, lit("")), name)


def _read_name_occurrences(workspace: Workspace) -> DataFrame:
    """Return the distinct combinations of `drug_name`, product id and `source`."""
    captures = workspace.read("captures")
    equivalents = parse_json_object(col("drug_equivalents"), EQUIVALENTS_SCHEMA)
    ids_expr = """flatten(array_compact(
        transform(map_values(entry.forms), form -> map_values(form.dosages).drug_id)
    ))"""
    display_names = (
        extract_drug_details(captures)
        .withColumn("entry", lookup_ignoring_case(equivalents, col("display")))
        .selectExpr("display AS drug_name", f"explode_outer({ids_expr}) AS drug_id")
    )
    successful_requests = [
        parse_responses(captures, phase)
        .where(col("outcome") == OK)
        .select("drug_name", "drug_id")
        for phase in (COMBOS, PRICES, ADJ)
    ]
    sources = {
        "names": workspace.read("drug_names"),
        "info": workspace.read("info_rows"),
        "combos": workspace.read("combo_rows"),
        "requests": union_all([captures.select("drug_name"), *successful_requests]),
        "display": display_names,
    }
    occurrences = union_all(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    valid_occurrences = occurrences.where("drug_name IS NOT NULL")
    return valid_occurrences.select("drug_name", "drug_id", "source").distinct()


def _link_by_product_id(occurrences: DataFrame) -> DataFrame:
    """Build edges from each id's names to its min and max name, unless their other ids conflict.

    Two names conflict if their shared ids make up at most half of each name's ids, or if both are
    in the info table and one resolves there only to ids that the other never has.
    """
    name_ids = (
        occurrences.where("drug_id IS NOT NULL")
        .groupBy("key", "drug_id")
        .agg(expr("bool_or(source = 'info') AS is_default"))
    )
    name_stats = name_ids.groupBy("key").agg(
        count("*").alias("ids"), F.max("is_default").alias("has_default")
    )
    name_ids = materialize(
        lookup_join(name_ids, name_stats, ["key"]).selectExpr(
            "drug_id", "struct(*) AS own"
        )
    )
    hubs = name_ids.groupBy("drug_id").agg(
        expr("array_distinct(array(min(own), max(own))) AS hubs")
    )

    def build_default_mismatch_expr(side: str) -> str:
        return f"bool_and({side}.has_default AND NOT {side}.is_default)"

    match_condition = f"""2 * count(*) > least(min(own.ids), min(hub.ids))
        AND NOT (({build_default_mismatch_expr("own")} AND max(hub.has_default))
              OR ({build_default_mismatch_expr("hub")} AND max(own.has_default)))"""
    return (
        lookup_join(name_ids, hubs, ["drug_id"])
        .selectExpr("own", "explode(hubs) AS hub")
        .groupBy(col("own.key").alias("source"), col("hub.key").alias("target"))
        .agg(expr(match_condition).alias("agree"))
        .where("agree")
        .drop("agree")
    )


def _link_bracketed_names(occurrences: DataFrame) -> DataFrame:
    """Link a bracketed name to its base name, unless other variants exist or both have ids."""
    keys = occurrences.groupBy("key").agg(expr("count(drug_id) > 0 AS has_id"))
    base_name = normalize_name(regexp_replace("drug_name", _BRACKETED, " "))
    return (
        occurrences.where(col("drug_name").rlike(_BRACKETED))
        .groupBy(base_name.alias("target"))
        .agg(F.min("key").alias("source"), F.max("key").alias("rival"))
        .where("source = rival")
        .join(keys.toDF("source", "source_has_id"), "source")
        .join(keys.toDF("target", "target_has_id"), "target")
        .where("NOT (source_has_id AND target_has_id)")
        .select("source", "target")
    )


def resolve_drug_identities(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve each drug's spellings, bracketed names and display names to a single identity.

    Returns one row per exact spelling, with its source tables in `seen_in`. The `canonical_name`
    is chosen by preferring spellings that are well formatted, displayed by the service and widely
    used, in that order; `identity_id` is its hash.
    """
    occurrences = _read_name_occurrences(Workspace(spark, data_dir, out_dir))
    occurrences = materialize(
        occurrences.withColumn("key", normalize_name(col("drug_name")))
    )
    edges = union_all(
        [_link_by_product_id(occurrences), _link_bracketed_names(occurrences)]
    )
    components = connected_components(edges.where("source <> target")).toDF(
        "key", "component"
    )

    sources = sort_array(collect_set("source")).alias("sources")
    spellings = lookup_join(
        occurrences.groupBy("drug_name", "key").agg(sources), components, ["key"]
    )
    spellings = spellings.withColumn("component", coalesce("component", "key"))

    name = col("drug_name")
    sort_key = struct(
        (name != strip_whitespace(name)) | name.endswith("/"),
        ~array_contains("sources", "display"),
        ~name.rlike(r"\A\P{Ll}.*\p{Ll}"),
        -size("sources"),
        name,
    )
    identities = spellings.groupBy("component").agg(
        F.min(sort_key)["drug_name"].alias("canonical_name"),
        count("*").alias("spellings"),
    )
    return lookup_join(spellings, identities, ["component"]).select(
        "drug_name",
        xxhash64("canonical_name").alias("identity_id"),
        "canonical_name",
        "spellings",
        array_join("sources", ",").alias("seen_in"),
    )
