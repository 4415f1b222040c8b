"""Tests for refreshing stored tables from a crawl, importing old exports and verifying images."""

from unittest.mock import patch

import pyarrow as pa
import pytest

from pricemill import crosscheck
from pricemill.phases import ADJ, PHASES, PRICES
from pricemill.plans.quality.reconciliation import orphan_rows
from pricemill.plans.recovery.backlog import remaining_work
from pricemill.plans.upkeep import refreshing
from pricemill.plans.upkeep.images import localize_image_urls, verify_drug_images
from pricemill.plans.upkeep.importing import import_result_files
from pricemill.plans.upkeep.refreshing import refresh_stored_catalog
from pricemill.sources.workspace import Workspace
from tests import builders as make
from tests.builders import capture
from tests.support import (
    assert_same_records,
    list_data_files,
    sort_by_line_number,
    read_landed_records,
    records,
    get_source_relations,
    create_duckdb_connection,
    query_records,
    stop_before_writing,
    values,
)
from tests.test_harvest import reference_names


def test_sample_refresh_matches_reference_sql_and_leaves_no_orphan_rows(
    spark, sample_dir, tmp_path
):
    conn = create_duckdb_connection(sample_dir)
    name_rows = [
        *read_landed_records(sample_dir, "drug_names"),
        *reference_names(sample_dir),
    ]
    conn.register("listed", pa.Table.from_pylist(name_rows))
    conn.execute("CREATE OR REPLACE VIEW drug_names AS FROM listed")
    units = records(refresh_stored_catalog(spark, sample_dir, tmp_path))
    assert_same_records(
        units, query_records(conn, crosscheck.load_sql("refreshed_units"))
    )
    assert orphan_rows(spark, sample_dir, tmp_path).isEmpty()

    read_table = Workspace(spark, sample_dir, tmp_path).read
    for phase in PHASES:
        phase_units = [unit for unit in units if unit["phase"] == phase.name]
        removed_count = sum(
            unit["rows_before"] for unit in phase_units if unit["action"] != "KEPT"
        )
        assert read_table(phase.result_table).count() == sum(
            unit["rows_after"] for unit in phase_units
        )
        assert read_table(f"archive/{phase.result_table}").count() == removed_count


def test_withdrawn_drug_deletes_cascade_even_after_interrupted_refresh(site):
    drugs = ["gone", "busy"]
    site.land(
        index_pages=[make.index_page(1, "new", "busy", "new")],
        drug_names=make.names(*drugs),
        info_rows=make.with_line_numbers(
            *(make.request(name, 1) for name in [*drugs, None])
        ),
        combo_rows=make.with_line_numbers(
            *(make.combo_row(name, 1, "[30]") for name in drugs)
        ),
        price_rows=make.with_line_numbers(
            *(make.price_row(5, "1", name=name) for name in [*drugs, "busy"])
        ),
        adj_rows=make.with_line_numbers(make.request("busy", 1, 30, 5)),
        captures=[
            capture(
                1, "info", ["gone"], {"errors": [{}], "data": {"drugConcept": None}}
            ),
            capture(2, "info", ["busy"], {"errors": [{}], "data": None}),
            capture(3, "info", ["new"], make.info_body(2)),
            capture(
                4, "prices", ["busy", 1, 30], make.prices_body(make.result(6, COUPON=2))
            ),
        ],
    )
    with stop_before_writing("out/info_rows"):
        site.run(refresh_stored_catalog)
    assert values(site.run(refresh_stored_catalog).drop("drug_id", "qty")) == [
        ("adj", "busy", 5, "RETIRED", 1, 0),
        ("adj", "busy", 6, "MISSING", 0, 0),
        ("combos", "busy", None, "KEPT", 1, 1),
        ("combos", "gone", None, "RETIRED", 1, 0),
        ("combos", "new", None, "MISSING", 0, 0),
        ("info", None, None, "RETIRED", 1, 0),
        ("info", "busy", None, "KEPT", 1, 1),
        ("info", "gone", None, "RETIRED", 1, 0),
        ("info", "new", None, "FRESH", 0, 1),
        ("prices", "busy", None, "FRESH", 2, 1),
        ("prices", "gone", None, "RETIRED", 1, 0),
    ]
    assert sort_by_line_number(site.table("drug_names"), "drug_name") == [
        "gone",
        "busy",
        "new",
    ]
    assert values(site.table("price_rows"), "pharmacy_name", "price") == [
        ("Shop 6", "2.00")
    ]
    assert values(site.table("archive/info_rows"), "line_no") == [10, 30]

    files_before_rerun = list_data_files(site.out_dir)
    assert site.run(refresh_stored_catalog).where("rows_before <> rows_after").isEmpty()
    assert list_data_files(site.out_dir) == files_before_rerun


def test_refresh_caches_each_work_list_and_handles_nulls_and_duplicates(site):
    prices = [
        make.price_row(5, "1"),
        make.price_row(None, None, qty=60),
        make.price_row(5, "3", name=None),
    ]
    site.land(
        index_pages=[],
        drug_names=make.names("Abc", None),
        info_rows=make.with_line_numbers(make.request("Abc", 1)),
        combo_rows=make.with_line_numbers(
            make.combo_row("Abc", 1, "[30, 60]"), make.combo_row("Abc", 1, None)
        )
        * 2,
        price_rows=make.with_line_numbers(*prices) * 2,
        captures=[
            capture(
                1, "prices", ["Abc", 1, 30], make.prices_body(make.result(6, CASH=2))
            )
        ],
    )
    original_turns_for = refreshing.turns_for
    cache_states = []

    def record_cache_state(entries_df, *args):
        cache_states.append(
            (get_source_relations(entries_df), entries_df.storageLevel.useMemory)
        )
        return original_turns_for(entries_df, *args)

    with patch.object(refreshing, "turns_for", record_cache_state):
        units_df = site.run(refresh_stored_catalog)
    assert values(units_df.drop("drug_id", "pharmacy_id")) == [
        ("adj", "Abc", 60, "FRESH", 0, 1),
        ("combos", "Abc", None, "KEPT", 4, 4),
        ("info", "Abc", None, "KEPT", 1, 1),
        ("prices", None, 30, "RETIRED", 2, 0),
        ("prices", "Abc", 30, "FRESH", 2, 1),
        ("prices", "Abc", 60, "KEPT", 2, 2),
    ]
    assert values(site.table("price_rows"), "qty", "price") == [
        (30, "2.00"),
        *[(60, None)] * 2,
    ]
    archived = values(site.table("archive/price_rows"), "line_no", "action")
    assert archived == [(10, "FRESH")] * 2 + [(30, "RETIRED")] * 2

    assert cache_states == [(["InMemoryRelation"], False)] * len(PHASES)


def reference_actions(loaded_rows, stored_rows, phase):
    def get_result_key(row):
        return tuple(row[name] for name in phase.result_key)

    def is_complete(row):
        required_columns = {*phase.result_key, *["type"] * (phase is PRICES)} - {
            "pharmacy_id"
        }
        return all(row[name] is not None for name in required_columns)

    loaded_rows = sorted(
        loaded_rows, key=lambda row: (row["file_id"], row["record_no"])
    )
    latest_file_by_key = {
        get_result_key(row): row["file_id"] for row in filter(is_complete, loaded_rows)
    }
    stored_keys = set(map(get_result_key, stored_rows))
    imported = set()
    for row in loaded_rows:
        dedup_key = tuple(value for name, value in row.items() if name != "record_no")
        skip_reasons = {
            "INCOMPLETE": not is_complete(row),
            "STORED": get_result_key(row) in stored_keys,
            "SUPERSEDED": latest_file_by_key.get(get_result_key(row)) != row["file_id"],
            "REPEAT": dedup_key in imported,
        }
        action = next(filter(skip_reasons.get, skip_reasons), "IMPORTED")
        imported |= {dedup_key} if action == "IMPORTED" else set()
        yield {
            "file_id": row["file_id"],
            "record_no": row["record_no"],
            "phase": phase.name,
            **dict.fromkeys(ADJ.request)
            | dict(zip(phase.result_key, get_result_key(row), strict=True)),
            "action": action,
            "position": len(imported) if action == "IMPORTED" else None,
        }


@pytest.mark.parametrize("from_folder", [False, True])
def test_imported_prices_predate_stored_rows_and_import_is_idempotent(
    site, tmp_path, from_folder
):
    header = "drug_name,drug_id,qty,type,price\n"
    csv_contents = [
        header + "Abc,1,60,CASH,1\nAbc,1,90,CASH,$3\n",
        header
        + "Abc,1,30,CASH,1\nAbc,1,60,CASH,2.5\nAbc,1,60,CASH,2.50\nAbc,1,90,,1\ncut off\n",
    ]
    files = [
        {
            "file_id": n,
            "folder": "drug_prices",
            "file_name": f"{n}.csv",
            "content": content,
        }
        for n, content in enumerate(csv_contents, 1)
    ]
    (tmp_path / "csv" / "drug_prices").mkdir(parents=True)
    for file in files:
        (tmp_path / "csv" / "drug_prices" / file["file_name"]).write_text(
            file["content"]
        )
    options = {"csv_dir": str(tmp_path / "csv")} if from_folder else {}
    site.land(
        csv_files=[] if from_folder else files,
        combo_rows=make.with_line_numbers(make.combo_row("Abc", 1, "[30, 60, 90]")),
        price_rows=make.with_line_numbers(make.price_row(5, "9", "CASH")),
    )
    with stop_before_writing("price_rows"):
        site.run(import_result_files, **options)
    actions_df = site.run(import_result_files, **options)
    assert values(actions_df, "file_id", "record_no", "action", "position") == [
        (1, 1, "SUPERSEDED", None),
        (1, 2, "IMPORTED", 1),
        (2, 1, "STORED", None),
        (2, 2, "IMPORTED", 2),
        (2, 3, "REPEAT", None),
        (2, 4, "INCOMPLETE", None),
    ]
    assert "IMPORTED" not in values(site.run(import_result_files, **options), "action")
    backdated_ts = make.to_naive(make.timestamp_at(seconds=-1))
    stored_ts = make.to_naive(make.timestamp_at())
    rows = sort_by_line_number(site.table("price_rows"), "price", "fetched_at")
    assert rows == [("$3", backdated_ts), ("2.5", backdated_ts), ("9", stored_ts)]
    quarantined = values(
        site.table("imported_prices_quarantine"), "file_name", "record_no"
    )
    assert quarantined == [("2.csv", 4), ("2.csv", 5)]
    assert site.run(remaining_work).isEmpty()


def test_image_verification_uses_latest_download_per_file_name(site):
    urls = {
        "NO_IMAGE": None,
        "OK": "http://h/ok.png",
        "OTHER_IMAGE": "http://h/own/shared.png",
        "MISPLACED": "http://h/query.png?size=2",
        "FAILED": "http://h/failed.png",
        "NOT_TRIED": "http://h/folder/",
    }
    downloaded_urls = [
        urls["OK"],
        urls["OTHER_IMAGE"],
        "http://h/shared.png",
        urls["MISPLACED"],
        "http://h/",
    ]
    messages = [f"Downloaded image from {url}" for url in downloaded_urls]
    messages += [
        f"An error occurred while downloading {urls[n]}: 404" for n in ("OK", "FAILED")
    ]
    drugs = [
        {"drug_name": name, "image_url": url}
        for name, url in [("OK", None), *urls.items()]
    ]
    log_rows = make.with_line_numbers(
        *({"line": f"2024-01-02 03:04:05,678 - root - X - {m}"} for m in messages)
    )
    site.land(info_rows=make.with_line_numbers(*drugs), image_log=log_rows).run(
        localize_image_urls
    )
    actual = values(site.run(verify_drug_images), "drug_name", "verdict", "image_url")
    assert actual == [(name, name, urls[name]) for name in sorted(urls)]
