"""Builders for test rows and response bodies. All names, IDs and prices are synthetic."""

import json
from datetime import UTC, datetime, timedelta

START_TIME = datetime(2024, 4, 1, tzinfo=UTC)
COMPLETED = "Scraping process completed."


def timestamp_at(**offset):
    return START_TIME + timedelta(**offset)


def to_naive(timestamp):
    return timestamp.replace(tzinfo=None)


def request(*key):
    """Build request fields from a drug name and an optional drug ID, quantity and pharmacy ID."""
    return dict(zip(["drug_name", "drug_id", "qty", "pharmacy_id"], key))


def with_line_numbers(*rows):
    """Add line numbers 10, 20, ... to the rows in the given order."""
    return [{"line_no": 10 * index, **row} for index, row in enumerate(rows, 1)]


def names(*drug_names):
    return with_line_numbers(*(request(name) for name in drug_names))


def combo_row(name, drug_id, qtys, **overrides):
    return {"drug_name": name, "drug_id": drug_id, "qtys": qtys, **overrides}


def price_row(
    pharmacy_id,
    amount,
    price_type="COUPON",
    *,
    name="Abc",
    drug_id=1,
    qty=30,
    day=0,
    **overrides,
):
    row = request(name, drug_id, qty, pharmacy_id)
    return {
        **row,
        "type": price_type,
        "price": amount,
        "fetched_at": timestamp_at(days=day),
        **overrides,
    }


def capture(seq, phase, key, body, **overrides):
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    attempt = {"seq": seq, "phase": phase, "session_id": 1, "status": 200, "body": text}
    return {
        **attempt,
        **request(*key),
        "captured_at": timestamp_at(seconds=seq % 10**6),
        **overrides,
    }


def failed_capture(seq, phase, key, **overrides):
    return capture(seq, phase, key, None, **{"status": 503, **overrides})


def failure_row(failure_id, phase, key, last_success_row=None):
    failure = {
        "failure_id": failure_id,
        "phase": phase,
        "session_id": 1,
        "failed_at": START_TIME,
    }
    return {**failure, **request(*key), "last_success_row": last_success_row}


def log_row(seq, phase, message, session_id=1, level="INFO"):
    line = f"2024-01-02 03:04:05,678 - {level} - {message}"
    return {"seq": seq, "phase": phase, "session_id": session_id, "line": line}


def request_log_message(*key):
    return f"Request parameters: {json.dumps(request(*key))}"


def index_page(page_id, *drug_names, status=200):
    spans = "".join(f"<li><span>{name}</span></li>" for name in drug_names)
    html = f'<div class="allDrugs"><div id="desktop-all-drugs-container">{spans}</div></div>'
    return {
        "page_id": page_id,
        "letter": "a",
        "status": status,
        "html": html,
        "captured_at": START_TIME,
    }


def info_body(drug_id, **concept):
    return {
        "data": {
            "drugConcept": {
                "selected_index": 0,
                "choices": [{"id": drug_id}],
                **concept,
            }
        }
    }


def equivalents_entry(generic="generic", **forms):
    """Build an equivalents entry from `form={dosage: (drug_id, quantities)}` arguments."""
    dosages = {
        form: {
            "dosages": {
                d: {"drug_id": i, "quantities": q} for d, (i, q) in products.items()
            }
        }
        for form, products in forms.items()
    }
    return {"generic": generic, "form_sort": list(forms), "forms": dosages}


def combos_body(equivalents, display=None):
    text = equivalents if isinstance(equivalents, str) else json.dumps(equivalents)
    detail = {"display": display, "drug_equivalents": text}
    return {"data": {"coupon": {"_analytics": {"drug_detail": detail}}}}


def result(pharmacy_id, **prices):
    """Build one pharmacy's entry in a prices response from `TYPE=amount` arguments."""
    pharmacy = {"id": pharmacy_id, "name": f"Shop {pharmacy_id}"}
    return {
        "pharmacy": pharmacy,
        "prices": [{"type": k, "price": v} for k, v in prices.items()],
    }


def prices_body(*results):
    return {"data": {"apiV4Prices": {"results": list(results)}}}


def adj_body(bin_number="012345"):
    routing = {"member_id": "MEMBER", "group_id": "G", "bin": bin_number, "pcn": "P"}
    return {"data": {"coupon": {"adjudication_info": routing}}}
