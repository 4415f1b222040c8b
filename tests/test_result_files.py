"""Test CSV ingestion, with Python's csv module as the reference. Malformed files are synthetic."""

import csv
import io
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from pricemill.plans.recovery.resume import resume_info_harvest
from pricemill.plans.upkeep.migration import import_collector_files
from tests import builders as make
from tests.support import read_landed_records, records, values


def parse_csv_files(data_dir):
    for file in read_landed_records(data_dir, "csv_files"):
        rows = [
            row for row in csv.reader(io.StringIO(file["content"], newline="")) if row
        ]
        yield file, (rows[0] if rows else []), rows[1:]


def map_fields_to_columns(header, fields, columns):
    record = dict(zip(header, fields))
    for name, legacy_name in [("type", "price_type"), ("price", "coupon_price")]:
        if name not in header:
            record[name] = record.get(legacy_name)
    return {name: record.get(name) or None for name in columns}


def typed(text, data_type):
    if data_type == "string" or text is None:
        return text
    match = re.fullmatch(r"([0-9]+)(\.0)?", text)
    in_range = match and int(match[1]) < 2 ** (31 if data_type == "int" else 63)
    return int(match[1]) if in_range else None


def parse_amount_and_status(text):
    if re.fullmatch(r"[0-9]{1,9}(\.[0-9]+)?", text or ""):
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP), "OK"
    return None, "NO_PRICE" if text in (None, "No Price Found") else "INVALID"


def write_files(directory, contents):
    for name, content in contents.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def test_harvest_resumes_from_imported_collector_files(site, tmp_path):
    contents = {
        "all_drugs/all_drug_names.csv": 'NA\r\n"b, c"\r\n""\r\nd\r\n',
        "results/drug_info/info.csv": "drug_name,drug_id\nNA,1.0\nTrue,not found,x\n",
        "results/drug_adj/adj.csv": "drug_name,bin,type\nNA,015000\n",
        "logs/info_log_prev.log": make.log_row(0, "info", make.COMPLETED)["line"],
        "logs/info_log.log": make.log_row(0, "info", make.request_log_message("b, c"))[
            "line"
        ]
        + "\r\n",
    }
    import_collector_files(
        site.spark, write_files(tmp_path / "old", contents), str(site.out_dir)
    )
    assert values(site.table("drug_names")) == [
        (1, "NA"),
        (2, "b, c"),
        (3, None),
        (4, "d"),
    ]
    assert values(site.table("adj_rows"), "bin", "type") == [("015000", None)]
    assert values(site.table("import_quarantine"), "file_name", "record_no") == [
        ("info.csv", 2)
    ]
    assert values(site.run(resume_info_harvest), "drug_name") == ["d"]
