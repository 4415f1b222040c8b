"""Tests for the harvest stages and restarts. Malformed response bodies are synthetic."""

import json
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
import pytest

from pricemill import crosscheck
from pricemill.plans.drugs.name_list import catalog_name_changes
from pricemill.plans.harvest.full_catalog import harvest_full_catalog
from pricemill.plans.harvest.names import collect_drug_names
from pricemill.plans.harvest.single_stages import (
    harvest_adjudications,
    harvest_drug_combos,
    harvest_drug_info,
    harvest_prices,
)
from pricemill.plans.harvest.stored_rows import LINE_STEP
from pricemill.plans.harvest.top_up import top_up_prices_and_adjudications
from pricemill.plans.monitoring.run_logs import parse_lines
from pricemill.sources.tables import MissingTableError
from tests import builders as make
from tests.builders import capture
from tests.support import (
    assert_same_records,
    read_landed_records,
    records,
    create_duckdb_connection,
    query_records,
    stop_before_writing,
    values,
)


def reference_names(data_dir):
    pages = {
        page["page_id"]: page for page in read_landed_records(data_dir, "index_pages")
    }
    for page_id, page in pages.items():
        if page["status"] != 200 or page["html"] is None:
            continue
        root = ElementTree.fromstring(page["html"].replace("&nbsp;", "&#160;"))
        parents = [
            div for div in root.iter("div") if "allDrugs" in div.get("class", "")
        ]
        xpath = "div[@id='desktop-all-drugs-container']//span"
        for pos, span in enumerate(
            (s for div in parents for s in div.findall(xpath)), 1
        ):
            yield {
                "page_id": page_id,
                "pos": pos,
                "letter": page["letter"],
                "drug_name": span.text,
            }


def test_names_match_xml_parser_reference(spark, sample_dir, tmp_path):
    expected = list(reference_names(sample_dir))
    assert_same_records(
        records(collect_drug_names(spark, sample_dir, tmp_path)), expected
    )

    parsed_names = [row["drug_name"] for row in expected]
    stored_names = [
        row["drug_name"] for row in read_landed_records(sample_dir, "drug_names")
    ]
    assert values(catalog_name_changes(spark, sample_dir)) == [
        (
            name,
            "ADDED" if name in parsed_names else "NOT_SEEN",
            parsed_names.count(name),
            stored_names.count(name),
        )
        for name in sorted((set(parsed_names) ^ set(stored_names)) - {None})
    ]


def test_names_are_overwritten_and_unfetched_pages_are_reported(site):
    error_page = make.index_page(2, "b", status=503)
    no_response_page = make.index_page(3, status=None)
    site.land(
        index_pages=[
            make.index_page(1, "a", "a"),
            make.index_page(1, "a", "a"),
            error_page,
            error_page,
        ]
    )
    site.run(collect_drug_names)
    site.land(index_pages=[no_response_page, make.index_page(4, "c")]).run(
        collect_drug_names
    )
    assert values(site.table("names"), "drug_name") == ["a", "a", "c"]
    assert sorted(row["page_id"] for row in site.report("unfetched_pages")) == [2, 3]


@pytest.fixture
def info_site(site):
    error_body = {
        "errors": [{"message": "first"}, {"message": "second"}],
        **make.info_body(9),
    }
    captures = [
        capture(1, "info", ["retried"], make.info_body(1)),
        capture(2, "info", ["retried"], make.info_body(2)),
        capture(2, "info", ["retried"], make.info_body(2)),
        capture(3, "info", ["retried"], make.info_body(3), status=503),
        capture(4, "info", ["retried"], json.dumps(make.info_body(4))[:-1]),
        capture(5, "info", ["refused"], error_body),
        capture(6, "info", ["negative"], make.info_body(6, selected_index=-1)),
        capture(7, "info", ["offline"], None, status=None, error="timeout"),
        capture(8, "info", ["unlisted"], make.info_body(8)),
        capture(9, "INFO", ["untried"], make.info_body(9)),
    ]
    drug_names = make.names(
        "retried", "retried", "refused", "negative", "offline", "untried", None
    )
    return site.land(drug_names=drug_names, captures=captures)


def check_info_stage(site):
    assert values(
        site.run(harvest_drug_info), "drug_name", "drug_id", "outcome", "err_msg"
    ) == [
        ("refused", None, "ERROR", "first"),
        ("retried", 2, "OK", None),
    ]
    assert values(site.table("info"), "drug_name") == ["retried"]
    assert values(site.table("info_rows"), "line_no", "drug_name") == [
        (LINE_STEP, "retried")
    ]
    assert values(site.table("failed_requests"), "drug_name") == ["negative", "offline"]
    assert values(site.table("info_errors"), "drug_name") == ["refused"]
    assert values(site.table("info_failed"), "drug_name", "reason") == [
        ("negative", "no answer in the body"),
        ("offline", "no response: timeout"),
    ]
    log_df = parse_lines(site.table("run_log").where("session_id = 1"))
    kinds = [kind for _, kind in values(log_df, "seq", "kind")]
    assert kinds == ["REQUEST", "REQUEST", "FAILURE", "FAILURE", "COMPLETED"]


def test_info_keeps_latest_valid_response_and_separates_failures(info_site):
    check_info_stage(info_site)


@pytest.mark.parametrize(
    "table",
    ["info_answers", "info", "info_errors", "info_rows", "failed_requests", "run_log"],
)
def test_interrupted_stage_writes_no_log_and_restarts_cleanly(info_site, table):
    with stop_before_writing(table):
        info_site.run(harvest_drug_info)
    assert not info_site.workspace.table("run_log").exists()
    check_info_stage(info_site)


def test_rerun_processes_only_pending_requests(info_site):
    info_site.run(harvest_drug_info)
    new_captures = [
        capture(10, "info", ["offline"], make.info_body(10)),
        capture(11, "info", ["retried"], make.info_body(11)),
    ]
    info_site.land(captures=new_captures).run(harvest_drug_info)
    assert values(info_site.table("info"), "drug_id") == [2, 10]
    assert values(info_site.table("info_failed"), "drug_name") == ["negative"]


@pytest.mark.parametrize(
    ("job", "work_list"),
    [
        (harvest_drug_info, "drug_names"),
        (harvest_drug_combos, "info_rows"),
        (harvest_prices, "combo_rows"),
        (harvest_adjudications, "price_rows"),
    ],
)
def test_stage_raises_when_work_list_is_missing(site, job, work_list):
    with pytest.raises(MissingTableError, match=work_list):
        site.land(captures=[]).run(job)


def test_combos_are_parsed_from_matching_entry_in_source_order(site):
    generic_entry = make.equivalents_entry(
        tablet={"5mg": (2, [30]), "1mg": (3, None)}, drops={"1ml": (4, [])}
    )
    generic_entry["form_sort"] = ["drops", "absent", None, "tablet"]
    generic_entry["forms"]["unlisted"] = {"dosages": {"9mg": {"drug_id": 9}}}
    brand_entry = make.equivalents_entry("brand", vial={"2ml": (7, [1])})
    bodies = {
        "Ärz": make.combos_body(
            {"Ärz": brand_entry, "äRZ": generic_entry, "Brand": brand_entry},
            display="Brand",
        ),
        "by display": make.combos_body(
            {"by display": None, "BRAND": brand_entry}, display="Brand"
        ),
        "no coupon": {"data": {"coupon": None}},
        "broken": make.combos_body('{"broken": {'),
        "no entry": make.combos_body({"no entry ": brand_entry}),
    }
    captures = [
        capture(seq, "combos", [name, 1], bodies[name])
        for seq, name in enumerate(bodies)
    ]
    site.land(
        info_rows=make.with_line_numbers(*(make.request(name, 1) for name in bodies)),
        captures=captures,
    )

    columns = ["drug_name", "pos", "drug_id", "generic_status", "dosage", "qtys"]
    assert values(site.run(harvest_drug_combos), *columns) == [
        ("by display", 1, 7, "brand", "2ml", [1]),
        ("Ärz", 1, 4, "generic", "1ml", []),
        ("Ärz", 2, 2, "generic", "5mg", [30]),
        ("Ärz", 3, 3, "generic", "1mg", None),
    ]
    assert values(site.table("combos_quarantine"), "drug_name", "reason") == [
        ("broken", "UNREADABLE_EQUIVALENTS"),
        ("no entry", "NO_ENTRY"),
    ]
    assert "no coupon" in values(parse_lines(site.table("run_log")), "drug_name")
    assert site.table("combos_failed").isEmpty()


def test_prices_are_rounded_from_source_text_and_empty_responses_yield_placeholder(
    site,
):
    body = make.prices_body(
        make.result(1, COUPON=2.675, OTHER=1, cash=1, GOLD="LONG"),
        None,
        {"pharmacy": None, "prices": [{"type": "CASH", "price": 1}]},
        {"pharmacy": {"id": 2}, "prices": None},
        make.result(3, CASH=1e40, GOLD=None, COUPON=7),
    )
    captures = [
        capture(
            1,
            "prices",
            ["a", 1, 1],
            json.dumps(body).replace('"LONG"', "5.894" + "9" * 20),
        ),
        capture(2, "prices", ["a", 1, 2], make.prices_body()),
        capture(3, "prices", ["a", 1, 3], make.prices_body(make.result(1, OTHER=1))),
        capture(4, "prices", ["a", 1, 4], {"data": {"apiV4Prices": None}}),
        capture(5, "prices", ["a", 1, 5], body),
    ]
    combo_rows = make.with_line_numbers(
        make.combo_row("a", 1, "[1, 2, 3, 4, 1]"), make.combo_row("a", 1, "[5, 2.5]")
    )
    site.land(combo_rows=combo_rows, captures=captures)

    columns = ["qty", "pos", "pharmacy_id", "type", "price", "price_status"]
    assert values(site.run(harvest_prices), *columns) == [
        (1, 1, 1, "COUPON", Decimal("2.68"), "OK"),
        (1, 2, 1, "GOLD", Decimal("5.89"), "OK"),
        (1, 3, 3, "CASH", None, "NO_PRICE"),
        (1, 4, 3, "GOLD", None, "NO_PRICE"),
        (1, 5, 3, "COUPON", Decimal("7"), "OK"),
        (2, 1, None, "COUPON", None, "NO_PRICE"),
    ]
    assert values(site.table("prices_failed"), "qty") == [4]


def test_adjudications_include_coupons_without_pharmacy_or_routing(site):
    coupons = [
        make.price_row(pharmacy_id, "1") for pharmacy_id in (None, None, 0, 1, 2)
    ]
    captures = [
        capture(1, "adj", ["Abc", 1, 30, 0], {"data": {"coupon": None}}),
        capture(2, "adj", ["Abc", 1, 30, 1], make.adj_body("000123")),
        capture(3, "adj", ["Abc", 1, 30, 3], make.adj_body()),
        capture(4, "adj", ["Abc", 1, 30, None], make.adj_body()),
    ]
    site.land(
        price_rows=make.with_line_numbers(*coupons, make.price_row(3, "1", "CASH")),
        captures=captures,
    )
    assert values(
        site.run(harvest_adjudications), "pharmacy_id", "bin", "outcome", "seq"
    ) == [
        (None, None, "NO_PHARMACY", None),
        (0, None, "NO_ROUTING", 1),
        (1, "000123", "OK", 2),
    ]
    assert "MEMBER" not in str(records(site.table("adj_answers")))


@pytest.fixture
def crawl_site(site):
    entry = make.equivalents_entry(tablet={"5mg": (2, [30, None]), "same": (2, [30])})
    captures = [
        capture(1, "info", ["a"], make.info_body(1, description="<p>Eases</p>")),
        capture(2, "combos", ["a", 1], make.combos_body({"a": entry})),
        capture(
            3,
            "prices",
            ["a", 2, 30],
            make.prices_body(make.result(5, COUPON=1, CASH=2)),
        ),
        capture(4, "adj", ["a", 2, 30, 5], make.adj_body()),
    ]
    return site.land(index_pages=[make.index_page(1, "a")], captures=captures)


def test_restarted_harvest_skips_completed_stages(crawl_site):
    with stop_before_writing("prices_log"):
        crawl_site.run(harvest_full_catalog)
    catalog_df = crawl_site.run(harvest_full_catalog)
    expected = [("CASH", "5mg", None), ("COUPON", "5mg", "012345")]
    assert values(catalog_df, "type", "dosage", "bin") == expected
    assert values(crawl_site.table("crawl/info"), "description") == ["Eases"]
    assert values(crawl_site.table("crawl/exploded_combos"), "qty") == [None, 30, 30]
    for table in ("names", "info", "combos"):
        assert (
            len(list(crawl_site.out_dir.glob(f"crawl/{table}/version=*/write_id=*")))
            == 1
        )


def test_harvest_runs_selected_stage_with_custom_output_location(crawl_site, tmp_path):
    with pytest.raises(ValueError, match="unknown phase 'images'"):
        crawl_site.run(harvest_full_catalog, phase="images")
    with pytest.raises(MissingTableError, match="run stage names first"):
        crawl_site.run(harvest_full_catalog, phase="info")
    locations = {"names": str(tmp_path / "elsewhere")}
    assert crawl_site.run(
        harvest_full_catalog, phase="names", locations=locations
    ).isEmpty()
    assert (tmp_path / "elsewhere").exists()
    assert [path.name for path in (crawl_site.out_dir / "crawl").iterdir()] == [
        "reports"
    ]


def test_stage_refresh_includes_newly_landed_data(crawl_site):
    crawl_site.run(harvest_full_catalog, phase="names")
    crawl_site.land(index_pages=[make.index_page(2, "b")])
    crawl_site.run(harvest_full_catalog, phase="names", refresh=True)
    assert values(crawl_site.table("crawl/names"), "drug_name") == ["a", "b"]


def test_full_catalog_matches_chained_sql_reference(spark, sample_dir, tmp_path):
    conn = create_duckdb_connection(sample_dir)
    conn.register("names", pa.Table.from_pylist(list(reference_names(sample_dir))))
    combo_projection = (
        "* REPLACE (list_filter(qtys, lambda qty: qty IS NOT NULL)::VARCHAR AS qtys)"
    )
    for work_list, source_sql, job_name, result_table in [
        ("drug_names", "* FROM names", "harvest_drug_info", "info"),
        ("info_rows", "* FROM info", "harvest_drug_combos", "combos"),
        ("combo_rows", f"{combo_projection} FROM combos", "harvest_prices", "prices"),
        ("price_rows", "* FROM prices", "harvest_adjudications", "adj"),
    ]:
        conn.execute(
            f"CREATE OR REPLACE VIEW {work_list} AS SELECT 0 AS line_no, {source_sql}"
        )
        conn.execute(f"CREATE TABLE {result_table} AS {crosscheck.load_sql(job_name)}")
    catalog_sql = """
        SELECT p.drug_name, p.drug_id, p.qty, p.pos, drug_class, schedule, generic_status, form,
            dosage, p.pharmacy_id, pharmacy_name, p.type, price, price_status, group_id, bin, pcn
        FROM prices p
        LEFT JOIN adj USING (drug_name, drug_id, qty, pharmacy_id, type)
        JOIN info i ON i.drug_name = p.drug_name
        JOIN combos c ON c.drug_name = p.drug_name AND c.drug_id = p.drug_id AND p.qty IN c.qtys
        QUALIFY c.pos = min(c.pos) OVER (PARTITION BY p.drug_name, p.drug_id, p.qty)
    """
    actual = records(harvest_full_catalog(spark, sample_dir, tmp_path))
    assert_same_records(actual, query_records(conn, catalog_sql))


@pytest.fixture
def unfinished_site(site):
    captures = [
        capture(
            1, "prices", ["Abc", 1, 30], make.prices_body(make.result(9, COUPON=9))
        ),
        capture(
            2,
            "prices",
            ["Abc", 1, 60],
            make.prices_body(make.result(5, COUPON=1.5, CASH=2)),
        ),
        capture(3, "adj", ["Abc", 1, 60, 5], make.adj_body()),
    ]
    return site.land(
        combo_rows=make.with_line_numbers(make.combo_row("Abc", 1, "[30, 60]")),
        captures=captures,
    )


def test_top_up_interrupted_between_stages_writes_no_duplicates(unfinished_site):
    site = unfinished_site.land(
        price_rows=make.with_line_numbers(make.price_row(None, "No Price Found"))
    )
    with stop_before_writing("adj_rows"):
        site.run(top_up_prices_and_adjudications)
    appended_df = site.run(top_up_prices_and_adjudications)
    assert values(appended_df, "phase", "qty", "bin") == [
        ("adj", 30, None),
        ("adj", 60, "012345"),
    ]
    assert site.run(top_up_prices_and_adjudications).isEmpty()
    stored_rows = values(site.table("price_rows"), "line_no", "price")
    assert stored_rows == [
        (10, "No Price Found"),
        (LINE_STEP, "1.50"),
        (2 * LINE_STEP, "2.00"),
    ]


def test_top_up_treats_missing_result_tables_as_empty(unfinished_site):
    appended_df = unfinished_site.run(top_up_prices_and_adjudications)
    assert values(appended_df, "phase") == ["adj", "prices", "prices", "prices"]
