"""Tests that each candidate pair is assigned to exactly one comparison group of bounded size."""

from collections import Counter, defaultdict
from itertools import product

from pricemill.llm.meetings import assign_comparison_groups, find_candidate_postings
from pricemill.operators.staging import ScratchSpace
from tests.llm import corpus
from tests.support import values


def test_hot_signature_is_split_without_dropping_or_duplicating_pairs(spark):
    postings = [(item_id, 0, item_id % 4 > 0) for item_id in range(200)]
    postings += [
        (item_id, 1 + item_id // 2, item_id % 2 == 0) for item_id in range(150, 400)
    ]
    postings += [(item_id, 1000 + item_id, True) for item_id in range(600)]
    probes = corpus.table(spark, postings, "id long, signature long, indexed boolean")
    items = spark.range(600).selectExpr("id", "1 AS weight")
    with ScratchSpace() as scratch:
        candidate_postings = find_candidate_postings(
            probes.where("indexed"), probes, scratch
        )
        grouped = assign_comparison_groups(items, candidate_postings, 25, scratch)
        assignments = values(grouped, "meeting", "id", "is_host", "is_guest")

    members_by_group = defaultdict(list)
    for group_id, *member in assignments:
        members_by_group[group_id].append(member)
    pair_counts = Counter(
        (indexed_id, probe_id)
        for members in members_by_group.values()
        for (indexed_id, is_indexed, _), (probe_id, _, is_probe) in product(
            members, members
        )
        if is_indexed and is_probe
    )
    candidate_pairs = {
        (indexed_id, probe_id)
        for (indexed_id, signature, is_indexed), (
            probe_id,
            probe_signature,
            _,
        ) in product(postings, postings)
        if is_indexed and signature == probe_signature and indexed_id != probe_id
    }
    assert {pair_counts[pair] for pair in candidate_pairs} == {1}
    assert max(map(len, members_by_group.values())) < 80
    assert max(item_id for _, item_id, *_ in assignments) == 399
