from __future__ import annotations

import json

import pytest

from shelfwise.operators.components import connected_components
from shelfwise.plans import catalog as cat
from shelfwise.plans import catalog_sql as sql
from shelfwise.schemas import CARDS
from tests.support import assert_same_rows

CASES = {
    "split_models": (cat.split_models_job, sql.SPLIT_MODELS, ()),
    "card_id_check": (cat.card_id_check_job, sql.CARD_ID_CHECK, ()),
    "bundle_mixed_models": (cat.bundle_mixed_models_job, sql.BUNDLE_MIXED_MODELS, ()),
    "card_merge_requests": (cat.card_merge_requests_job, sql.CARD_MERGE_REQUESTS, ("body",)),
    "bundle_merge_preview": (cat.bundle_merge_preview_job, sql.BUNDLE_MERGE_PREVIEW, ()),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, folder):
    job, text, json_cols = CASES[name]
    path = str(data_root / folder)
    assert_same_rows(job(spark, path), path, text, json_cols)


def _cards(spark, rows):
    return spark.createDataFrame([(v, n, i, None) for v, n, i in rows], CARDS)


def test_split_models_golden(spark):
    # Made-up cards for the test.
    cards = _cards(
        spark,
        [
            ("M1-01", "11", "100"),
            ("M1-02", "12", "90"),
            ("M1-02", "12", "90"),
            ("M1", "13", None),
            ("M2-01", "21", "200"),
            ("M2-02", "22", None),
        ],
    )
    rows = cat.split_models(cards).collect()
    assert [tuple(r) for r in rows] == [
        ("M1", 2, 4, [90, 100, None], ["M1", "M1-01", "M1-02"], [11, 12, 13])
    ]
    req = cat.merge_requests(cat.split_models(cards)).collect()[0]
    assert (req.kind, req.request_id, req.n_items) == ("merge", "merge:M1", 3)
    assert json.loads(req.body) == {"targetIMT": 90, "nmIDs": [11, 12, 13]}
    assert req.body.index("targetIMT") < req.body.index("nmIDs")


def test_bad_ids_fail_consolidation_and_are_quarantined(spark):
    # Made-up cards with deliberately broken ids.
    cards = _cards(spark, [("M1-01", "11", "100"), ("M1-02", "1x", "90"), ("M1-03", " 7 ", "9" * 20)])
    bad = sorted(tuple(r) for r in cat.card_id_check(cards).collect())
    assert bad == [("M1-02", "1x", "90"), ("M1-03", " 7 ", "9" * 20)]
    with pytest.raises(Exception):
        cat.split_models(cards).collect()


def _union_find_groups(pairs):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for nm, _, _ in pairs:
        parent.setdefault(nm, nm)
    by_hub = {}
    for nm, md, bundle in pairs:
        by_hub.setdefault(("m", md), []).append(nm)
        if bundle is not None:
            by_hub.setdefault(("b", bundle), []).append(nm)
    for members in by_hub.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for nm in parent:
        groups.setdefault(find(nm), []).append(nm)
    out = {}
    for members in groups.values():
        gid = min(members)
        for nm in members:
            out[nm] = (gid, len(members))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_card_groups_match_union_find(spark, data_root, folder):
    path = str(data_root / folder)
    typed = cat.typed_cards(cat.read_table(spark, path, "cards")).collect()
    expected = _union_find_groups([(r.nm_id, r.md, r.bundle_id) for r in typed])
    got = {r.nm_id: (r.group_id, r.group_size) for r in cat.card_groups_job(spark, path).collect()}
    assert got == expected


def test_components_on_a_long_chain(spark):
    # A path 0-1-2-...-199 with shuffled ids: one component, smallest id 0.
    n = 200
    order = [(i * 37) % n for i in range(n)]
    edges = spark.createDataFrame(
        [(order[i], order[i + 1]) for i in range(n - 1)], "u long, v long"
    )
    nodes = spark.createDataFrame([(i,) for i in range(n)] + [(1000,)], "id long")
    got = dict(connected_components(nodes, edges).collect())
    assert got == {**{i: 0 for i in range(n)}, 1000: 1000}
