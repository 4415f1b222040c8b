"""Parse captured responses, classify their outcomes and extract their result rows.

A parsed response has an `outcome`, an optional `detail` and an array of result `rows`. Unrequested
captures are filtered out before parsing. The remaining bodies are parsed map-side, so only parsed
responses are shuffled, at most one per request per task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from pricemill.functions.attempts import failure_cause, parse_response
from pricemill.functions.binding import let, with_pushdown_barrier
from pricemill.functions.json_text import lookup_ignoring_case, parse_json_object
from pricemill.functions.numbers import MONEY_TYPE
from pricemill.operators.bloom import bloom_prefilter
from pricemill.operators.keyed import latest, union_all, drop_null_rows
from pricemill.phases import ADJ, COMBOS, INFO, PRICES, Phase

OK = "OK"
ERROR = "ERROR"
NO_COUPON = "NO_COUPON"
NO_ROUTING = "NO_ROUTING"
NO_PHARMACY = "NO_PHARMACY"
UNREADABLE_EQUIVALENTS = "UNREADABLE_EQUIVALENTS"
NO_ENTRY = "NO_ENTRY"
FAILED = "FAILED"

# The request is complete and its rows, if any, belong in the result table.
ACCEPTED = (OK, NO_COUPON, NO_ROUTING, NO_PHARMACY)
# The service responded, but the payload needs investigation.
QUARANTINED = (UNREADABLE_EQUIVALENTS, NO_ENTRY)

# Selects one response per request from a phase's captures.
ResponseSelector = Callable[[DataFrame, Phase], DataFrame]

# Price types to include in the results.
PRICE_TYPES = ("COUPON", "CASH", "GOLD")

_INFO_BODY_SCHEMA = """struct<
    errors: array<struct<message: string>>,
    data: struct<drugConcept: struct<
        selected_index: int,
        description: string,
        subtitles: struct<words: array<struct<label: string>>>,
        drug_class: struct<name: string>,
        choices: array<struct<
            id: bigint,
            schedule: int,
            display_info: struct<has_images: boolean>,
            image_transparent: struct<src: string>>>>>>"""

COMBOS_BODY_SCHEMA = """struct<data: struct<coupon: struct<_analytics: struct<
    drug_detail: struct<display: string, drug_equivalents: string>>>>>"""

EQUIVALENTS_SCHEMA = """map<string, struct<
    generic: string,
    form_sort: array<string>,
    forms: map<string, struct<
        dosages: map<string, struct<drug_id: bigint, quantities: array<int>>>>>>>"""

# Parse prices directly as decimals to round the exact value, not a double approximation of it.
PRICES_BODY_SCHEMA = f"""struct<data: struct<apiV4Prices: struct<results: array<struct<
    pharmacy: struct<id: bigint, name: string>,
    prices: array<struct<price: {MONEY_TYPE}, type: string>>>>>>>"""

_ADJ_BODY_SCHEMA = """struct<data: struct<coupon: struct<
    adjudication_info: struct<group_id: string, bin: string, pcn: string>>>>"""

# A coupon without a pharmacy cannot be requested, so it gets a row with null routing ids.
_NO_PHARMACY_RESPONSE = {
    "outcome": f"'{NO_PHARMACY}'",
    "rows": "array(struct(NULL AS group_id, NULL AS bin, NULL AS pcn, 'COUPON' AS type))",
}


def _parse_info(captures: DataFrame) -> DataFrame:
    outcome_expr = f"""CASE
        WHEN array_size(doc.errors) > 0 THEN '{ERROR}'
        WHEN choice IS NOT NULL THEN '{OK}'
    END"""
    row_expr = """struct(
        choice.id AS drug_id,
        concept.drug_class.name AS drug_class,
        get(concept.subtitles.words, 0).label AS sub_name,
        choice.schedule,
        concept.description,
        IF(choice.display_info.has_images, choice.image_transparent.src, NULL) AS image_url
    )"""
    return (
        captures.withColumn("doc", parse_response(_INFO_BODY_SCHEMA))
        .selectExpr("*", "doc.data.drugConcept AS concept")
        .selectExpr("*", "get(concept.choices, concept.selected_index) AS choice")
        .selectExpr(
            "*", f"{outcome_expr} AS outcome", "get(doc.errors, 0).message AS detail"
        )
        .selectExpr("*", f"IF(outcome = '{OK}', array({row_expr}), NULL) AS rows")
    )


def _parse_combos(captures: DataFrame) -> DataFrame:
    matched_entry = let(
        parse_json_object(col("drug.drug_equivalents"), EQUIVALENTS_SCHEMA),
        lambda equivalents: struct(
            equivalents.isNotNull().alias("readable"),
            coalesce(
                lookup_ignoring_case(equivalents, col("drug_name")),
                lookup_ignoring_case(equivalents, col("drug.display")),
            ).alias("entry"),
        ),
    )
    outcome_expr = f"""CASE
        WHEN doc.data IS NULL THEN NULL
        WHEN doc.data.coupon IS NULL THEN '{NO_COUPON}'
        WHEN NOT own.readable THEN '{UNREADABLE_EQUIVALENTS}'
        WHEN own.entry IS NULL THEN '{NO_ENTRY}'
        ELSE '{OK}'
    END"""
    rows_expr = """flatten(array_compact(transform(own.entry.form_sort, form ->
        transform(map_entries(try_element_at(own.entry.forms, form).dosages), dosage -> struct(
            dosage.value.drug_id AS drug_id,
            own.entry.generic AS generic_status,
            form AS form,
            dosage.key AS dosage,
            dosage.value.quantities AS qtys
        ))
    )))"""
    detail_expr = "IF(own.entry IS NULL, drug.drug_equivalents, NULL)"
    return (
        captures.withColumn("doc", parse_response(COMBOS_BODY_SCHEMA))
        .selectExpr("*", "doc.data.coupon._analytics.drug_detail AS drug")
        .withColumn("own", with_pushdown_barrier(matched_entry))
        .selectExpr(
            "*",
            f"{outcome_expr} AS outcome",
            f"{detail_expr} AS detail",
            f"{rows_expr} AS rows",
        )
    )


def _parse_prices(captures: DataFrame) -> DataFrame:
    prices_expr = f"""flatten(transform(
        filter(results, result -> result.pharmacy IS NOT NULL AND result.prices IS NOT NULL),
        result -> transform(
            filter(result.prices, entry -> entry.type IN {PRICE_TYPES}),
            entry -> struct(
                result.pharmacy.id AS pharmacy_id,
                result.pharmacy.name AS pharmacy_name,
                entry.type AS type,
                entry.price AS price
            )
        )
    ))"""
    placeholder_expr = """array(struct(
        NULL AS pharmacy_id, NULL AS pharmacy_name, 'COUPON' AS type, NULL AS price
    ))"""
    rows_expr = f"""CASE
        WHEN array_size(results) > 0 THEN {prices_expr}
        WHEN outcome IS NOT NULL THEN {placeholder_expr}
    END"""
    return (
        captures.withColumn("doc", parse_response(PRICES_BODY_SCHEMA))
        .selectExpr(
            "*",
            "doc.data.apiV4Prices.results",
            f"IF(doc.data.apiV4Prices IS NOT NULL, '{OK}', NULL) AS outcome",
            "string(NULL) AS detail",
        )
        .selectExpr("*", f"{rows_expr} AS rows")
    )


def _parse_adj(captures: DataFrame) -> DataFrame:
    outcome_expr = f"""CASE
        WHEN routing IS NOT NULL THEN '{OK}'
        WHEN doc.data IS NOT NULL THEN '{NO_ROUTING}'
    END"""
    row_expr = "struct(routing.group_id, routing.bin, routing.pcn, 'COUPON' AS type)"
    return (
        captures.withColumn("doc", parse_response(_ADJ_BODY_SCHEMA))
        .selectExpr("*", "doc.data.coupon.adjudication_info AS routing")
        .selectExpr("*", f"{outcome_expr} AS outcome", "string(NULL) AS detail")
        .selectExpr("*", f"IF(outcome IS NOT NULL, array({row_expr}), NULL) AS rows")
    )


_PARSERS: dict[Phase, Callable[[DataFrame], DataFrame]] = {
    INFO: _parse_info,
    COMBOS: _parse_combos,
    PRICES: _parse_prices,
    ADJ: _parse_adj,
}


def parse_responses(captures: DataFrame, phase: Phase) -> DataFrame:
    """Parse each of the phase's captures, marking unusable responses as FAILED with a reason."""
    reason = when(col("doc").isNull(), failure_cause()).otherwise(
        "no answer in the body"
    )
    return _PARSERS[phase](captures.where(col("phase") == phase.name)).select(
        *phase.request,
        "seq",
        "captured_at",
        coalesce("outcome", lit(FAILED)).alias("outcome"),
        when(col("outcome").isNull(), reason).otherwise(col("detail")).alias("detail"),
        "rows",
    )


def newest_answers(captures: DataFrame, phase: Phase) -> DataFrame:
    """Return the latest non-failed response per request, falling back to its latest failure.

    Captures with a null in the request key are dropped.
    """
    attempts = parse_responses(drop_null_rows(captures, phase.request), phase)
    attempts = attempts.withColumn("answered", col("outcome") != FAILED)
    return latest(attempts, phase.request, ["answered", "seq"]).drop("answered")


def match_entry_responses(
    entries: DataFrame,
    captures: DataFrame,
    phase: Phase,
    entry_count: int | None = None,
) -> DataFrame:
    """Return the latest response per work list request that was attempted or needs no capture.

    `line_no` and `pos` identify the entry after which a run would resume if it stopped at that
    request. Entries and attempts are unioned and aggregated, which takes one shuffle and no join.
    """
    candidates = bloom_prefilter(
        drop_null_rows(captures, phase.request), entries, phase.request, entry_count
    )
    attempt_expr = f"struct(outcome <> '{FAILED}' AS answered, seq, captured_at, outcome, detail, rows)"
    union_inputs = [
        parse_responses(candidates, phase).selectExpr(
            *phase.request, f"{attempt_expr} AS answer"
        ),
        entries.selectExpr(*phase.request, "struct(line_no, pos) AS entry"),
    ]
    entry_agg = F.min if phase.resumes_after_first else F.max
    matched = (
        union_all(union_inputs)
        .groupBy(*phase.request)
        .agg(F.max("answer").alias("answer"), entry_agg("entry").alias("entry"))
        .where("entry IS NOT NULL")
        .select(*phase.request, "answer.*", "entry.*")
    )
    if phase is ADJ:
        for name, value in _NO_PHARMACY_RESPONSE.items():
            matched = matched.withColumn(
                name, expr(f"IF(pharmacy_id IS NULL, {value}, {name})")
            )
    return matched.where("outcome IS NOT NULL").drop("answered")


def match_request_responses(
    requests: DataFrame,
    captures: DataFrame,
    phase: Phase,
    selector: ResponseSelector = newest_answers,
) -> DataFrame:
    """Deduplicate `requests` and join each one to the response chosen by `selector`."""
    candidates = bloom_prefilter(captures, requests, phase.request)
    request_keys = requests.select(*phase.request).distinct()
    responses = selector(candidates, phase).join(request_keys, list(phase.request))
    if phase is not ADJ:
        return responses
    defaults = [f"{value} AS {name}" for name, value in _NO_PHARMACY_RESPONSE.items()]
    return union_all(
        [
            responses,
            request_keys.where("pharmacy_id IS NULL").selectExpr("*", *defaults),
        ]
    )


def explode_result_rows(responses: DataFrame, phase: Phase) -> DataFrame:
    """Explode each response's `rows` array, adding a 1-based `pos` and keeping other columns."""
    if phase is COMBOS:
        responses = responses.withColumnRenamed("drug_id", "request_drug_id")
    other_cols = [column for column in responses.columns if column != "rows"]
    # With an inner explode, Spark would first filter on the array and so evaluate it three times.
    exploded = responses.selectExpr(*other_cols, "posexplode_outer(rows) AS (pos, row)")
    rows = exploded.where("pos IS NOT NULL").selectExpr(
        *other_cols, "pos + 1 AS pos", "row.*"
    )
    if phase is PRICES:
        rows = rows.selectExpr(
            "*", "IF(price IS NULL, 'NO_PRICE', 'OK') AS price_status"
        )
    return rows
