"""Tests for duplicate drug names, identity resolution and drug relationships."""

from collections import defaultdict

from pricemill.plans.drugs.identities import resolve_drug_identities
from pricemill.plans.drugs.name_list import duplicate_drug_names
from pricemill.plans.drugs.relations import (
    discover_unlisted_drugs,
    equivalent_drug_groups,
)
from tests import builders as make
from tests.support import read_landed_records, values


def test_merges_name_variants_and_keeps_distinct_drugs_separate(site):
    variants_by_canonical = {
        "Abc / Def": ["Abc / Def", "ABC/DEF", " Abc / Def", "Abc / Def /"],
        "Ghi": ["Ghi", "Ghi (Brand)"],
        "Unfetched": ["Unfetched", "Unfetched (Brand)"],
        "Renamed": ["Renamed", "NA"],
    }
    singletons = [
        "Abc",
        "Brand",
        "Jkl (One)",
        "Jkl (Two)",
        "Jkl",
        "Mno",
        "Mno (Other)",
        "P 1.5",
        "P 15",
    ]
    drug_ids = {
        "Ghi (Brand)": 1,
        "Brand": 2,
        "Renamed": 3,
        "NA": 3,
        "Mno": 4,
        "Mno (Other)": 5,
    }
    equivalents = {
        "ghi": make.equivalents_entry(vial={"1": (1, [])}),
        "Brand": make.equivalents_entry(vial={"1": (2, [])}),
    }
    body = make.combos_body(equivalents, display="Ghi")
    expected = {
        name: canonical
        for canonical, variants in variants_by_canonical.items()
        for name in variants
    }
    expected |= dict(zip(singletons, singletons))
    site.land(
        drug_names=make.names(None, *(name for name in expected if name != "Ghi")),
        info_rows=make.with_line_numbers(
            *(make.request(*name_and_id) for name_and_id in drug_ids.items())
        ),
        combo_rows=[],
        captures=[make.capture(1, "combos", ["Brand", 2], body)],
    )
    resolved_df = site.run(resolve_drug_identities)
    assert dict(values(resolved_df, "drug_name", "canonical_name")) == expected


def test_each_name_and_drug_id_resolves_to_one_identity(spark, sample_dir):
    resolved = values(
        resolve_drug_identities(spark, sample_dir), "drug_name", "identity_id"
    )
    identity_by_name = dict(resolved)
    assert len(identity_by_name) == len(resolved)

    identities_by_key = defaultdict(set)
    for table in ("drug_names", "info_rows", "combo_rows", "captures"):
        for row in read_landed_records(sample_dir, table):
            if (name := row["drug_name"]) is not None:
                for match_key in {name.strip().lower(), row.get("drug_id")} - {None}:
                    identities_by_key[match_key].add(identity_by_name[name])
    assert {len(identities) for identities in identities_by_key.values()} == {1}
    assert len(set(identity_by_name.values())) > 0.8 * len(identity_by_name)


def test_identity_resolution_ignores_mismatched_ids_and_normalizes_unicode(site):
    site.land(
        drug_names=make.names("Caf\u00e9", "Cafe\u0301", "Gamma"),
        info_rows=make.with_line_numbers(
            make.request("Alpha", 1), make.request("Beta", 2)
        ),
        combo_rows=make.with_line_numbers(make.combo_row("Alpha", 2, "[]")),
        captures=[
            make.failed_capture(1, "probe", ["Alpha", 2]),
            make.failed_capture(2, "prices", ["Gamma", 2, 30]),
        ],
    )
    resolved = values(site.run(resolve_drug_identities), "drug_name", "spellings")
    assert dict(resolved) == {
        "Alpha": 1,
        "Beta": 1,
        "Gamma": 1,
        "Caf\u00e9": 2,
        "Cafe\u0301": 2,
    }


def test_duplicate_names_require_exact_match(site):
    site.land(drug_names=make.names("NA", "a", None, "A", "a ", None, "NA", "NA"))
    assert values(site.run(duplicate_drug_names)) == [("NA", 3, 10, 80)]


def test_equivalence_is_transitive_across_shared_names(site):
    payloads = [{"C": {}, "B": None}, {"b": {}, "Ä": {}}, {"c ": {}}, '{"c": {}, "z": ']
    captures = [
        make.capture(seq, "combos", ["x", 1], make.combos_body(payload))
        for seq, payload in enumerate(payloads)
    ]
    groups = values(site.land(captures=captures).run(equivalent_drug_groups))
    assert groups == [("b", "b", 3), ("c", "b", 3), ("c ", "c ", 1), ("ä", "b", 3)]


def test_discovers_unlisted_drugs_by_shortest_path_breaking_ties_by_name(site):
    graph = {
        "s": ["b", "a", None, "t"],
        "a": ["c", "a"],
        "b": ["c", "a"],
        "c": ["s"],
        "x": ["a"],
    }
    captures = [
        make.capture(
            seq,
            "info",
            [source],
            make.info_body(1, similar_drugs=[{"name": n} for n in neighbors]),
        )
        for seq, (source, neighbors) in enumerate(graph.items())
    ]
    site.land(drug_names=make.names("s", "t", None), captures=captures)
    discovered = values(site.run(discover_unlisted_drugs))
    assert discovered == [("a", 1, "s"), ("b", 1, "s"), ("c", 2, "a")]
