"""Co-locate similarity join candidates without materializing a row per pair.

Each item probes with a set of signatures and is indexed under a subset of them. It forms a
candidate pair with every item indexed under one of its probe signatures. Items with candidates are
partitioned into cells of bounded weight. Similar items usually share a cell, and a cluster too
large for one cell is split. Two cells (or a cell paired with itself) that share a signature form a
comparison group, identified by the `meeting` column, which contains only the items involved.

Each candidate pair therefore belongs to exactly one group, with one item on the index side
(`is_host`) and the other on the probe side (`is_guest`). No group is larger than two cells, and an
item is shuffled once per group, regardless of how many signatures and candidates it has there.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, ceil, col, lit, pmod, xxhash64

from pricemill.operators.bloom import bloom_prefilter
from pricemill.operators.keyed import lookup_join
from pricemill.operators.staging import ScratchSpace

CELLS_PER_BATCH = 4

_BATCHES_PER_CORE = 3


def assign_comparison_groups(
    items: DataFrame, candidates: DataFrame, cell_weight: int, scratch: ScratchSpace
) -> DataFrame:
    """Return one row per item and comparison group (`meeting`), with `is_host` and `is_guest`.

    `items` must be a scan with a unique `id` and a positive `weight`. `candidates` comes from
    `find_candidate_postings`, and this call releases its storage. Small groups share a `batch` so
    that one task can verify many at once.
    """
    anchors = scratch.materialize(
        candidates.groupBy("id").agg(F.min("first").alias("home"))
    )
    members = scratch.materialize(
        bloom_prefilter(items, anchors, ["id"]).join(anchors, "id"), replacing=anchors
    )

    cell_counts = members.groupBy("home").agg(
        ceil(F.sum("weight") / cell_weight).alias("cells")
    )
    cells = lookup_join(members, cell_counts, ["home"]).selectExpr(
        "id", "weight", "xxhash64(home, pmod(xxhash64(id), cells)) AS cell"
    )
    cell_postings = scratch.materialize(
        candidates.drop("first").join(cells, "id"), replacing=candidates
    )
    memberships = scratch.materialize(
        _build_group_memberships(cell_postings), replacing=cell_postings
    )

    assigned_items = memberships.drop("weight").join(members.drop("home"), "id")
    return assigned_items.withColumn(
        "batch", comparison_batch_id(memberships, cell_weight)
    )


def comparison_batch_id(memberships: DataFrame, cell_weight: int) -> Column:
    """Return the batch id for a row's `meeting`, given a scan with every membership's `weight`."""
    n_full_batches = (memberships.agg(F.sum("weight")).first()[0] or 0) // (
        CELLS_PER_BATCH * cell_weight
    )
    n_batches = (
        n_full_batches
        + _BATCHES_PER_CORE * memberships.sparkSession.sparkContext.defaultParallelism
    )
    return pmod("meeting", lit(n_batches))


def find_candidate_postings(
    index: DataFrame, probes: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the postings that match another item, with the `first` id indexed per signature.

    `index` and `probes` have `id` and `signature` columns. `probes` also has `indexed`, which is
    true if the item is indexed under that signature.
    """
    index_stats = scratch.materialize(
        index.groupBy("signature").agg(
            F.min("id").alias("first"), (F.min("id") < F.max("id")).alias("several")
        )
    )
    matches = probes.join(index_stats, "signature").where("several OR first <> id")
    # A signature's only indexed item has no match of its own, so matching probes emit its posting.
    postings_sql = """slice(
        array(struct(id, indexed), struct(first AS id, true AS indexed)), 1, IF(several, 1, 2))"""
    return scratch.materialize(
        matches.selectExpr("signature", "first", f"inline({postings_sql})")
    )


def _build_group_memberships(cell_postings: DataFrame) -> DataFrame:
    index_side = cell_postings.where("indexed").withColumnRenamed("cell", "host_cell")
    probe_side = cell_postings.withColumnRenamed("cell", "guest_cell")

    def assign_groups(
        side: DataFrame, other_side: DataFrame, other_cell_col: str, is_index_side: bool
    ) -> DataFrame:
        joined = lookup_join(
            side,
            other_side.select("signature", other_cell_col).distinct(),
            ["signature"],
            "inner",
        )
        group_id = xxhash64("host_cell", "guest_cell").alias("meeting")
        return joined.select(
            "id", "weight", group_id, lit(is_index_side).alias("hosting")
        )

    return (
        assign_groups(index_side, probe_side, "guest_cell", is_index_side=True)
        .union(assign_groups(probe_side, index_side, "host_cell", is_index_side=False))
        .groupBy("id", "weight", "meeting")
        .agg(
            bool_or("hosting").alias("is_host"),
            bool_or(~col("hosting")).alias("is_guest"),
        )
    )
