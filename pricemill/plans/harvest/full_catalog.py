"""End-to-end harvest pipeline from index pages to routed prices; each stage feeds the next."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode_outer, expr

from pricemill.functions.text import strip_tags
from pricemill.operators.keyed import earliest, lookup_join
from pricemill.phases import ADJ, COMBOS, INFO, PHASE_NAMES, PRICES, Phase
from pricemill.plans.harvest.names import names_table, run_names_stage
from pricemill.plans.harvest.stage import Stage
from pricemill.plans.harvest.work_lists import filter_complete_requests
from pricemill.sources.tables import MissingTableError
from pricemill.sources.workspace import Workspace

log = logging.getLogger(__name__)

STAGE_NAMES = ("names", *PHASE_NAMES)

_PACK_SCHEMA = """drug_name string, drug_id bigint, qty int, pos int,
    generic_status string, form string, dosage string"""

# Sort key expressions for each phase's work list.
_WORK_LIST_SORT_KEYS = {
    INFO: ("page_id", "pos"),
    COMBOS: ("seq", "0"),
    PRICES: ("drug_id", "qty"),
    ADJ: ("seq", "pos"),
}

_CATALOG_COLUMNS = (
    """drug_name drug_id qty pos drug_class schedule generic_status form dosage
    pharmacy_id pharmacy_name type price price_status group_id bin pcn""".split()
)


def _strip_description_html(info: DataFrame) -> DataFrame:
    return info.withColumn("description", strip_tags(col("description")))


class Crawl:
    """The stages and tables of a harvest built solely from index pages and captures."""

    def __init__(self, workspace: Workspace) -> None:
        self._workspace = workspace
        self.names = names_table(workspace)
        self.packs = workspace.table("exploded_combos", _PACK_SCHEMA)
        self.stages = {
            INFO.name: Stage(workspace, INFO, tidy=_strip_description_html),
            COMBOS.name: Stage(workspace, COMBOS),
            PRICES.name: Stage(workspace, PRICES),
            ADJ.name: Stage(workspace, ADJ),
        }

    def is_complete(self, name: str) -> bool:
        """Return whether the named stage has completed."""
        return (
            self.names.exists() if name == "names" else self.stages[name].is_complete()
        )

    def run(self, name: str) -> None:
        """Run or resume the named stage. Its upstream stage must be complete."""
        if name == "names":
            run_names_stage(self._workspace)
            return
        upstream = STAGE_NAMES[STAGE_NAMES.index(name) - 1]
        if not self.is_complete(upstream):
            raise MissingTableError(
                f"stage {name} has no work list: run stage {upstream} first"
            )
        stage = self.stages[name]
        line_no, pos = _WORK_LIST_SORT_KEYS[stage.phase]
        requests = filter_complete_requests(
            self._prepare_input(stage.phase), stage.phase
        )
        entries = requests.withColumns({"line_no": expr(line_no), "pos": expr(pos)})
        stage.run(entries, self._workspace.read("captures"))

    def routed_prices(self) -> DataFrame:
        """Return all price rows so far, enriched with drug, form, dosage and coupon routing."""
        drugs = self._results(INFO).select("drug_name", "drug_class", "schedule")
        packs = earliest(self.packs.read_or_empty(), PRICES.request, ["pos"]).drop(
            "pos"
        )
        routing = self._results(ADJ).drop("outcome", "seq")
        prices = lookup_join(
            self._results(PRICES),
            lookup_join(packs, drugs, INFO.request),
            PRICES.request,
        )
        return lookup_join(prices, routing, [*ADJ.request, "type"]).select(
            *_CATALOG_COLUMNS
        )

    def _results(self, phase: Phase) -> DataFrame:
        return self.stages[phase.name].results.read_or_empty()

    def _prepare_input(self, phase: Phase) -> DataFrame:
        if phase is INFO:
            return self.names.read()
        if phase is COMBOS:
            return self._results(INFO)
        if phase is PRICES:
            packs = self._results(COMBOS).withColumn("qty", explode_outer("qtys"))
            return self.packs.replace(packs.select(*self.packs.columns))
        return self._results(PRICES).where("type = 'COUPON'")


def harvest_full_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    phase: str | None = None,
    locations: Mapping[str, str] | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Run all stages from index pages to routed prices, or resume them where they stopped.

    Tables are written to `out_dir/crawl` unless `locations` overrides their paths, e.g.
    `{"prices": "s3a://..."}`. Pass `phase` to run only that stage. Completed stages are skipped
    unless `refresh` is set, which reruns them to ingest newly arrived captures.
    """
    if phase is not None and phase not in STAGE_NAMES:
        raise ValueError(
            f"unknown phase {phase!r}: choose one of {', '.join(STAGE_NAMES)}"
        )
    crawl = Crawl(Workspace(spark, data_dir, out_dir, locations).section("crawl"))
    for name in [phase] if phase else STAGE_NAMES:
        if refresh or not crawl.is_complete(name):
            crawl.run(name)
            log.info("stage %s is complete", name)
        else:
            log.info("skipping stage %s: it was complete already", name)
    return crawl.routed_prices()
