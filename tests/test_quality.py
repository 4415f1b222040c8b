"""Test reconciliation and completeness checks on the stored tables."""

import pytest

from pricemill.phases import PHASES
from pricemill.plans.quality.completeness import MissingColumnError, required_fields
from pricemill.plans.quality.reconciliation import (
    orphan_rows,
    stage_lineage,
    stage_reconcile,
)
from tests import builders as make
from tests.support import read_landed_records, values


def test_first_incomplete_phase_runs_next(site):
    site.land(
        drug_names=make.names("a", "b"),
        info_rows=make.with_line_numbers(make.request("a", 1), make.request("b", 2)),
        combo_rows=make.with_line_numbers(
            make.combo_row("a", 7, "[]"), make.combo_row("a", 8, "[]")
        ),
        run_log=[
            make.log_row(1, "info", make.COMPLETED),
            make.log_row(2, "combos", make.COMPLETED),
        ],
    )
    assert values(site.run(stage_reconcile)) == [
        ("adj", 0, 0, 0, 0, False, False, False),
        ("combos", 2, 1, 1, 2, True, False, True),
        ("info", 2, 2, 0, 2, True, True, False),
        ("prices", 0, 0, 0, 0, False, False, False),
    ]


def test_unrequested_rows_are_excluded_from_lineage_and_reported_as_orphans(site):
    prices = [
        make.price_row(1, "1"),
        make.price_row(None, None),
        make.price_row(2, "1", qty=90),
    ]
    routes = [
        {**make.request("Abc", 1, 30, pharmacy_id), "bin": "1"}
        for pharmacy_id in (None, 3)
    ]
    site.land(
        drug_names=make.names("Abc", "new", None),
        info_rows=make.with_line_numbers(make.request("Abc", 1), make.request(None, 1)),
        combo_rows=make.with_line_numbers(make.combo_row("Abc", 1, "[30, 60, 30]")),
        price_rows=make.with_line_numbers(*prices, make.price_row(3, "1", "CASH")),
        adj_rows=make.with_line_numbers(*routes),
    )
    assert values(site.run(stage_lineage)) == [
        ("Abc", 1, 2, 1, 1, 0, "adj"),
        ("new", 0, 0, 0, 0, 0, "info"),
    ]
    orphans = values(site.run(orphan_rows), "phase", "line_no")
    assert orphans == [("adj", 20), ("info", 20), ("prices", 30)]


def reference_missing_value_counts(data_dir):
    expected = []
    for phase in PHASES:
        rows = read_landed_records(data_dir, phase.result_table)
        for column in rows[0].keys() - {"line_no", "fetched_at"}:
            column_values = [row[column] for row in rows]
            blank_count = sum(
                isinstance(value, str) and not value.strip(" ")
                for value in column_values
            )
            expected.append(
                (
                    phase.result_table,
                    column,
                    len(rows),
                    column_values.count(None),
                    blank_count,
                )
            )
    return sorted(expected)


def test_missing_values_are_counted(spark, sample_dir, site):
    assert values(required_fields(spark, sample_dir)) == reference_missing_value_counts(
        sample_dir
    )
    site.land(
        **{
            phase.result_table: make.names("", "  ", "\t", "NA", None)
            for phase in PHASES
        }
    )
    assert values(site.run(required_fields)) == reference_missing_value_counts(
        site.data_dir
    )


def test_missing_column_error_names_table_and_column(site):
    site.land(info_rows=[], combo_rows=[], price_rows=[])
    without_bin_df = site.workspace.read_or_empty("adj_rows").drop("bin")
    without_bin_df.write.parquet(site.workspace.landed_path("adj_rows"))
    with pytest.raises(
        MissingColumnError, match="adj_rows lacks required columns: bin"
    ):
        site.run(required_fields)


@pytest.mark.parametrize(
    "where",
    ["data/adj_rows.parquet", "out/adj_rows/version=00000000/write_id=appended"],
)
def test_detects_columns_missing_only_from_appended_file(site, tmp_path, where):
    site.land(
        info_rows=[], combo_rows=[], price_rows=[], adj_rows=make.with_line_numbers({})
    )
    site.table("adj_rows").drop("bin", "qty").write.mode("append").parquet(
        str(tmp_path / where)
    )
    with pytest.raises(
        MissingColumnError, match="adj_rows lacks required columns: bin, qty"
    ):
        site.run(required_fields)
