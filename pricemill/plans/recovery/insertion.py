"""Assign recovered rows line numbers directly after their anchor, without moving stored rows.

Jobs number appended rows in increments of `LINE_STEP`, leaving a gap after each. Recovered rows use
the upper half of the gap after their anchor, leaving space for later repairs, and are appended like
any other rows. Landed rows are numbered without gaps; the first repair rescales their line numbers,
which requires a rewrite but no shuffle. The whole table is renumbered only when a gap is
exhausted.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pricemill.operators.keyed import lookup_join, union_all
from pricemill.operators.ordered import (
    Sequences,
    with_row_number,
    sum_after,
    sum_before,
)
from pricemill.operators.staging import materialize
from pricemill.phases import Phase
from pricemill.plans.harvest.stored_rows import (
    LINE_STEP,
    next_line_boundary,
    to_stored_rows,
)
from pricemill.sources.schemas import STORED_COLUMNS
from pricemill.sources.tables import Table

# Keep rescaled line numbers well below the 64-bit limit to leave headroom for future rows.
_MAX_SCALED_LINE_NO = 1 << 62
_STEP_END = f"(anchor | {LINE_STEP - 1}) + 1"


class Spacing(NamedTuple):
    """A table's row count, last line number and step-aligned dense range (`low` to `high`)."""

    row_count: int
    last_line_no: int
    has_recovered_rows: bool
    low: int
    high: int

    @classmethod
    def of(cls, stored: DataFrame) -> "Spacing":
        """Compute the line number statistics of a stored table."""
        dense_line_no = (
            f"IF(failure_id IS NULL AND line_no % {LINE_STEP} <> 0, line_no, NULL)"
        )
        agg_exprs = ["count(*)", "zeroifnull(max(line_no))", "count(failure_id) > 0"]
        agg_exprs += [f"min({dense_line_no})", f"max({dense_line_no})"]
        *stats, low, high = stored.selectExpr(*agg_exprs).first()
        if low is None:
            return cls(*stats, 0, 0)
        return cls(
            *stats, next_line_boundary(low) - LINE_STEP, next_line_boundary(high)
        )

    def stretched(self, column: str) -> Column:
        """Rescale line numbers so the dense range is spaced by `LINE_STEP`, preserving order."""
        offset = f"least(greatest({column}, {self.low}L), {self.high}L) - {self.low}L"
        return expr(f"{column} + ({offset}) * {LINE_STEP - 1}")

    @property
    def next_line_no(self) -> int:
        """A multiple of `LINE_STEP` greater than all rescaled line numbers."""
        return next_line_boundary(
            max(self.last_line_no, self.high) + (self.high - self.low) * LINE_STEP
        )


class InsertionPlan(NamedTuple):
    """A repaired table's rows, the inserted row count, and the new rows if an append suffices."""

    rows: DataFrame
    added: int
    appendix: DataFrame | None = None

    def store(self, table: Table) -> None:
        """Apply the plan with a single append or overwrite; do nothing if no rows were added."""
        if self.added and self.appendix is None:
            table.replace(self.rows)
        elif self.added:
            table.append(self.appendix)


def plan_insertion(
    stored: DataFrame, spacing: Spacing, responses: DataFrame, phase: Phase
) -> InsertionPlan:
    """Plan the insertion of rows from `responses`, a scan with `failure_id` and `anchor_line_no`."""
    if spacing.has_recovered_rows:
        recovered_ids = (
            stored.where("failure_id IS NOT NULL").select("failure_id").distinct()
        )
        responses = materialize(
            responses.join(recovered_ids, "failure_id", "left_anti")
        )
    responses = responses.selectExpr("*", "array_size(rows) AS row_count").where(
        "row_count > 0"
    )
    if spacing.next_line_no - min(spacing.low, 0) > _MAX_SCALED_LINE_NO:
        return _insert_and_renumber(stored, responses, phase)

    rescaled_rows = stored.withColumn("line_no", spacing.stretched("line_no"))
    anchored = responses.withColumn("anchor", spacing.stretched("anchor_line_no"))
    numbered = materialize(_assign_line_numbers(anchored, rescaled_rows, spacing))
    added_count, is_gap_exhausted = numbered.selectExpr(
        "sum(row_count)", "any(first_line <= anchor)"
    ).first()
    if is_gap_exhausted:
        return _insert_and_renumber(stored, responses, phase)
    new_rows = to_stored_rows(numbered, phase).selectExpr(
        "first_line + (pos - 1) * step AS line_no",
        *STORED_COLUMNS[phase.name],
        "failure_id",
    )
    is_rescaled = spacing.high > spacing.low
    return InsertionPlan(
        union_all([rescaled_rows, new_rows]),
        added_count or 0,
        None if is_rescaled else new_rows,
    )


def _assign_line_numbers(
    responses: DataFrame, stored: DataFrame, spacing: Spacing
) -> DataFrame:
    """Add each response's `first_line` and the line number `step` between its rows."""
    groups = Sequences.of(responses, ["anchor"], ["failure_id"])
    ranked = groups.with_running(
        before=sum_before("row_count"), after=sum_after("row_count")
    ).rows
    if spacing.has_recovered_rows:
        ranked = lookup_join(ranked, _find_gap_ends(responses, stored), ["anchor"])
    else:
        ranked = ranked.selectExpr("*", f"{_STEP_END} AS room_end")
    half_gap_step = "(room_end - anchor) DIV (2 * (before + row_count + after))"
    step = f"IF(anchor IS NULL, {LINE_STEP}, greatest({half_gap_step}, 1)) AS step"
    append_line_no = f"{spacing.next_line_no}L + before * step"
    first_line = (
        f"IF(anchor IS NULL, {append_line_no}, room_end - (row_count + after) * step)"
    )
    return ranked.selectExpr("*", step, f"{first_line} AS first_line")


def _find_gap_ends(responses: DataFrame, stored: DataFrame) -> DataFrame:
    """Find the end of the gap after each `anchor`: the next recovered row or step boundary."""
    recovered = stored.where(f"failure_id IS NOT NULL AND line_no % {LINE_STEP} <> 0")
    line_numbers = (
        responses.select("anchor").union(recovered.select("line_no")).distinct()
    )
    next_line_no = f"lead(anchor) OVER (PARTITION BY {_STEP_END} ORDER BY anchor)"
    return line_numbers.selectExpr(
        "anchor", f"coalesce({next_line_no}, {_STEP_END}) AS room_end"
    )


def _insert_and_renumber(
    stored: DataFrame, responses: DataFrame, phase: Phase
) -> InsertionPlan:
    recovered = to_stored_rows(responses, phase)
    merged = insert_after_anchors(stored, recovered)
    return InsertionPlan(
        merged.withColumn("line_no", col("line_no") * LINE_STEP), recovered.count()
    )


def insert_after_anchors(stored: DataFrame, recovered: DataFrame) -> DataFrame:
    """Insert the recovered rows after their anchors and renumber `line_no` from 1."""
    # Stored rows have a null `turn`, so they sort before the rows inserted at the same position.
    combined = union_all(
        [
            stored.selectExpr("*", "false AS at_end", "line_no AS place"),
            recovered.selectExpr(
                "*",
                "anchor_line_no IS NULL AS at_end",
                "anchor_line_no AS place",
                "failure_id AS turn",
            ),
        ]
    )
    return with_row_number(
        combined, ["at_end", "place", "turn", "pos"], "line_no"
    ).select(*stored.columns)
