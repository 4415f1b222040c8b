"""Test that compaction deduplicates rows, keeping the last, and scales file count with table size."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from pricemill.functions.fingerprints import row_hash
from pricemill.operators import bloom
from pricemill.plans.upkeep import compaction
from pricemill.plans.upkeep.compaction import compact_stored_tables
from pricemill.plans.upkeep.images import localize_image_urls, pending_image_downloads
from pricemill.sources.tables import Table
from tests import builders as make
from tests.support import get_physical_plan, stop_before_writing, values


def read_line_numbers_by_file(site, table_name):
    """Return the line numbers in each file of a table's latest version, in stored order."""
    paths = sorted(max((site.out_dir / table_name).iterdir()).rglob("*.parquet"))
    return [
        pq.read_table(path, columns=["line_no"])["line_no"].to_pylist()
        for path in paths
    ]


def test_removes_only_exact_duplicates(site):
    row = make.price_row(None, "9.2")
    near_duplicates = [
        make.price_row(None, "9.20"),
        make.price_row(None, "9.2", day=1),
        {**row, "drug_name": "abc"},
    ]
    site.land(price_rows=make.with_line_numbers(row, *near_duplicates, row, row))
    with stop_before_writing("price_rows"):
        site.run(compact_stored_tables)
    original_rows = values(site.table("price_rows"))
    compacted = values(site.run(compact_stored_tables).drop("table_name"))
    assert compacted == [(20, 20, 1), (30, 30, 1), (40, 40, 1), (60, 10, 3)]
    assert values(site.table("price_rows")) == [*original_rows[1:4], original_rows[5]]
    assert values(site.run(compact_stored_tables), "copies") == [1] * 4
    assert not site.workspace.table("adj_rows").exists()


def test_file_count_scales_with_table_size(site):
    def count_files():
        return len(list(max((site.out_dir / "adj_rows").iterdir()).rglob("*.parquet")))

    for line_no in range(20):
        site.land(adj_rows=[{"line_no": line_no, "qty": line_no}])
    site.run(compact_stored_tables, file_bytes=10_000)
    assert 1 < count_files() < 20
    site.run(compact_stored_tables)
    assert count_files() == 1


def test_keeps_rows_that_are_duplicates_only_after_cleaning(site):
    urls = [f"https://h.example/{folder}/a.png" for folder in "pq"]
    site.land(
        info_rows=make.with_line_numbers(*({"image_url": url} for url in urls * 2))
    )
    site.run(localize_image_urls)
    assert values(site.run(compact_stored_tables), "line_no", "copies") == [
        (30, 2),
        (40, 2),
    ]
    assert values(site.run(pending_image_downloads), "image_url") == urls


def test_highly_compressed_table_is_sorted_by_multiple_tasks(site):
    # Synthetic data: 300 MB of descriptions that compress to almost nothing in Parquet.
    description = "x" * 25_000
    rows = [
        {"line_no": n, "drug_id": n, "description": description} for n in range(12_000)
    ]
    for start in range(4):
        site.land(info_rows=rows[start::4])
    site.run(compact_stored_tables)
    lines_by_file = read_line_numbers_by_file(site, "info_rows")
    assert max(map(len, lines_by_file)) * len(description) < 256 << 20
    assert len(lines_by_file) == 2
    assert lines_by_file[0] + lines_by_file[1] == list(range(12_000))


def test_oversized_input_split_is_repartitioned_before_counting_duplicates(site):
    def compact(**size_options):
        with patch.object(
            Table, "replace", autospec=True, side_effect=Table.replace
        ) as replace_spy:
            compacted_df = site.run(compact_stored_tables, **size_options).drop(
                "table_name"
            )
        return (
            values(compacted_df),
            get_physical_plan(replace_spy.call_args.args[1]).partition("partial_count")[
                2
            ],
        )

    site.land(
        adj_rows=[
            {"line_no": n, "qty": n % 1000 if n % 2 else None} for n in range(2000)
        ]
    )
    expected = sorted([(1998, 0, 1000), *((n + 1000, n, 2) for n in range(1, 1000, 2))])
    compacted, agg_input_plan = compact(task_bytes=50_000)
    assert compacted == expected
    assert "Exchange hashpartitioning(line_no" in agg_input_plan
    lines_by_file = read_line_numbers_by_file(site, "adj_rows")
    assert max(map(len, lines_by_file)) < len(expected) / 4
    assert [line for lines in lines_by_file for line in lines] == [
        line for line, _, _ in expected
    ]

    compacted, agg_input_plan = compact()
    assert compacted == [(line, line, 1) for line, _, _ in expected]
    assert "FileScan" in agg_input_plan and "Exchange" not in agg_input_plan


@pytest.mark.parametrize(
    ("copies", "blocks", "compared"),
    [(200, 1024, range(400, 450)), (200, 1, range(2000, 5200)), (2000, 1024, [7000])],
    ids=["few copies", "overfilled filter", "mostly copies"],
)
def test_unique_rows_bypass_aggregation_when_duplicates_are_rare(
    site, copies, blocks, compared
):
    original_deduplicate = compaction.without_copies
    aggregated_lines = []

    def deduplicate_spy(df):
        aggregated_lines.extend(values(df, "line_no"))
        return original_deduplicate(df)

    site.land(adj_rows=[{"line_no": n, "qty": n % 5000} for n in range(5000 + copies)])
    with (
        patch.object(compaction, "without_copies", deduplicate_spy),
        patch.object(bloom, "MAX_SPLIT_BLOCKS", blocks),
    ):
        compacted = values(
            site.run(compact_stored_tables, task_bytes=60_000).drop("table_name")
        )
    assert compacted == [
        (n, n % 5000, 1 + n // 5000) for n in range(copies, 5000 + copies)
    ]
    assert sum(read_line_numbers_by_file(site, "adj_rows"), []) == [
        line for line, _, _ in compacted
    ]
    assert len(aggregated_lines) in compared


@pytest.mark.parametrize(
    "hashing", [row_hash, lambda _: "7L"], ids=["apart", "colliding"]
)
def test_deduplication_is_exact_with_nulls_repeated_line_numbers_and_hash_collisions(
    site, hashing
):
    edge_case_rows = [
        (1, None, None),
        (1, None, None),
        (2, "a", None),
        (2, None, "a"),
        (3, "", None),
    ]
    edge_case_rows += [
        (None, "b", None),
        (None, "c", None),
        (4, "c", None),
        (5, "a", None),
    ]
    unique_rows = [(n, str(n), "p") for n in range(10, 20)]
    rows = [
        dict(zip(["line_no", "bin", "pcn"], row))
        for row in edge_case_rows + unique_rows
    ]
    site.land(adj_rows=rows, info_rows=[])
    with patch.object(compaction, "row_hash", hashing):
        compacted = values(site.run(compact_stored_tables).drop("table_name"))
    assert compacted[:6] == [
        (None, None, 1),
        (1, 1, 2),
        (2, 2, 1),
        (3, 3, 1),
        (4, 4, 2),
        (5, 2, 2),
    ]
    stored_rows = values(site.table("adj_rows"), "line_no", "bin", "pcn")
    assert stored_rows == [edge_case_rows[i] for i in (5, 0, 3, 4, 7, 8)] + unique_rows
    assert site.table("info_rows").isEmpty()
