"""Jobs that run a single phase against the stored results of the previous phase.

Each job appends its typed rows to the table named after its phase and returns that table. The same
rows are appended to the phase's stored table, such as `info_rows`, for the next phase and all
reports to read. They are written in work-list order, skipping rows that are already stored.
Requests that were attempted but failed are written to `PHASE_failed` with the reason and queued in
`failed_requests`. `run_log` is appended to last. Reruns with the same `out_dir` are incremental:
they add only requests that have received a response since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pricemill.operators.keyed import union_all
from pricemill.phases import ADJ, COMBOS, INFO, PRICES, Phase
from pricemill.plans.harvest.answers import ERROR, OK
from pricemill.plans.harvest.stage import Stage, StoredStage
from pricemill.plans.harvest.work_lists import work_list
from pricemill.sources.schemas import RESULT_COLUMNS
from pricemill.sources.workspace import Workspace


def _run_stage(workspace: Workspace, phase: Phase) -> Stage:
    stage = StoredStage(workspace, phase)
    stage.run(work_list(workspace, phase), workspace.read("captures"))
    return stage


def harvest_drug_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract each listed drug's details from its latest response, storing errors separately.

    Returns the union of the `info` table (outcome OK) and `info_errors` (outcome ERROR). A response
    body that contains errors is treated as an error even if it also contains data.
    """
    stage = _run_stage(Workspace(spark, data_dir, out_dir), INFO)
    results = stage.results.read().withColumn("outcome", lit(OK))
    errors = stage.errors.read().withColumn("outcome", lit(ERROR))
    columns = [*RESULT_COLUMNS[INFO.name], "outcome", "err_msg", "seq"]
    return union_all([results, errors]).select(*columns)


def harvest_drug_combos(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode each drug's equivalents into one row per form and dosage.

    The drug's entry is matched case-insensitively by name, falling back to the response's display
    name. Responses with malformed equivalents or no matching entry go to `combos_quarantine`.
    """
    return _run_stage(Workspace(spark, data_dir, out_dir), COMBOS).results.read()


def harvest_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract one row per pharmacy and price type from each pack's latest response.

    A response with no results produces a placeholder COUPON row without a pharmacy or price, which
    marks the pack as processed.
    """
    return _run_stage(Workspace(spark, data_dir, out_dir), PRICES).results.read()


def harvest_adjudications(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Enrich each coupon price with the IDs that a pharmacy uses to route the claim.

    The IDs are null if the response has none (outcome NO_ROUTING) or the price has no pharmacy
    (outcome NO_PHARMACY). The member ID in the responses is never read.
    """
    return _run_stage(Workspace(spark, data_dir, out_dir), ADJ).results.read()
