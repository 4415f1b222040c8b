"""Compare multi-table jobs with their reference SQL queries on randomized data.

Values have low cardinality so that nulls, duplicates, ties and near matches often occur together.
IDs exceed the precision of a double. The malformed values are synthetic.
"""

import json
import random

import pytest

from pricemill.phases import PHASES
from pricemill.sources.schemas import RESULT_COLUMNS
from tests import builders as make
from tests.support import JobWorkspace, assert_same_records, run_reference_query

LARGE_ID = 2**60
EDGE_CASE_VALUES = {
    "drug_name": [None, "", "a", "A", "a ", "Ü'\"\\", "b", "c", "d"],
    "drug_id": [None, 0, LARGE_ID, LARGE_ID + 1],
    "qty": [None, 0, 1, 2],
    "pharmacy_id": [None, 0, LARGE_ID, LARGE_ID + 1],
    "type": ["COUPON", "COUPON", "CASH", "coupon"],
    "qtys": [None, "[]", "[0]", "[1,2]", "[1, 2]", "[2, 2.0]", "[null]"],
    "price": [None, "1.5", "1.50", "$1", "No Price Found"],
    "schedule": [None, 0],
}


class EdgeCaseRowGenerator:
    def __init__(self, seed):
        self._random = random.Random(seed)
        self._pick = self._random.choice

    def tables(self):
        names = [self._row(["drug_name"]) for _ in range(9)]
        tables = {"drug_names": self._numbered("line_no", names)}
        failures = []
        for phase, count in zip(PHASES, [12, 40, 150, 80]):
            rows = [self._row(RESULT_COLUMNS[phase.name]) for _ in range(count)]
            timestamped_rows = [
                {**row, "fetched_at": self._time()} for row in rows + rows[:3]
            ]
            tables[phase.result_table] = self._numbered("line_no", timestamped_rows)
            for _ in range(count):
                anchor = self._pick([None, {}, *rows])
                failures.append(
                    make.failure_row(0, phase.name, self._request(), anchor)
                )
        captures = self._numbered("seq", [self._capture() for _ in range(3000)])
        log_rows = self._numbered("seq", [self._log_row() for _ in range(300)])
        return tables | {
            "failed_requests": self._numbered("failure_id", failures),
            "captures": captures + captures[:300],
            "run_log": log_rows + log_rows[:30],
        }

    def _numbered(self, column, rows):
        ids = self._random.sample(range(LARGE_ID, LARGE_ID + 2 * len(rows)), len(rows))
        return [{**row, column: self._pick([n, -n])} for row, n in zip(rows, ids)]

    def _row(self, columns):
        return {
            column: self._pick(EDGE_CASE_VALUES.get(column, [None, "", "x"]))
            for column in columns
        }

    def _request(self):
        return list(self._row(["drug_name", "drug_id", "qty", "pharmacy_id"]).values())

    def _time(self):
        return make.timestamp_at(days=self._pick([-40, 0, 1]))

    def _with_holes(self, value):
        if isinstance(value, dict):
            value = {key: self._with_holes(item) for key, item in value.items()}
        elif isinstance(value, list):
            value = [self._with_holes(item) for item in value]
        return None if self._random.random() < 0.06 else value

    def _capture(self):
        name, drug_id, _, pharmacy_id = self._request()
        entry = make.equivalents_entry("x", x={"x": (drug_id, [1, 2]), "": (0, [])})
        equivalents = {
            key: self._with_holes(entry) for key in self._random.sample("aAbBcD", 3)
        }
        results = [
            make.result(pharmacy_id, COUPON=1.005, CASH=2),
            make.result(0, COUPON=3, X=1),
        ]
        bodies = {
            "info": make.info_body(
                drug_id, description="x", similar_drugs=[{"name": name}]
            ),
            "combos": make.combos_body(equivalents, display=name),
            "prices": make.prices_body(*results[: self._pick([0, 1, 2])]),
            "adj": make.adj_body(),
        }
        phase = self._pick(list(bodies))
        body = {"errors": self._pick([[], [], [], [{"message": "m"}]]), **bodies[phase]}
        body_json = json.dumps(self._with_holes(body) or {})
        return make.capture(
            0,
            phase,
            self._request(),
            self._pick([body_json, body_json, body_json, body_json[:-1], None]),
            status=self._pick([200, 200, 200, 503, None]),
            captured_at=self._time(),
        )

    def _log_row(self):
        request = make.request_log_message(*self._request())
        message = self._pick([request, request, request[:-1], make.COMPLETED])
        return make.log_row(
            0, self._pick(PHASES).name, message, self._pick(range(-5, 5))
        )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return (
        JobWorkspace(spark, tmp_path_factory.mktemp("odd"))
        .land(**EdgeCaseRowGenerator(seed=9).tables())
        .data_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "compact_stored_tables",
        "continue_stored_harvest",
        "finish_stopped_runs",
        "fresh_price_changes",
        "harvest_adjudications",
        "harvest_drug_combos",
        "harvest_with_repair",
        "match_anchors",
        "orphan_rows",
        "price_entry_census",
        "queue_missed_requests",
        "remove_regenerated_combos",
        "repair_adjudications",
        "repair_drug_combos",
        "repair_prices",
        "request_manifest",
        "request_positions",
        "route_captures",
        "stage_lineage",
        "stage_reconcile",
        "stream_failure_rates",
        "top_up_prices_and_adjudications",
        "unanswered_requests",
        "upsert_drug_info",
        "upsert_prices",
        "verify_checkpoints",
    ],
)
def test_job_matches_reference_sql(result_of, data_dir, name):
    expected = run_reference_query(data_dir, name)
    assert expected
    assert_same_records(result_of(name), expected)
