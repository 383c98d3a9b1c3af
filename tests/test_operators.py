"""Compare the distributed algorithms with brute-force implementations on random input."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, permutations, product

import pytest
from pyspark.sql import functions as F

from levymill import layouts
from levymill.operators import placements
from levymill.operators.containment import find_contained_sets
from levymill.operators.graphs import connected_components, resolve_pointer_chains
from levymill.operators.near_text import fuzzy_join
from levymill.operators.running import with_cumulative_sums
from tests.support.frames import (
    assert_same_rows,
    collect_multiset,
    collect_by_key,
    make_df,
    make_input_df,
)


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, start=1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize(("pieces", "crowd"), [(3, 200), (8, 200), (8, 0)])
def test_fuzzy_join_finds_all_matches_regardless_of_edit_position(spark, pieces, crowd):
    rng, alphabet = random.Random(1), "abÑ🍫"
    targets = {"".join(rng.choices(alphabet, k=k)) for k in [*range(1, 26)] * 3 + [60]}
    texts = set()
    for text, num_edits in product(sorted(targets), [0, 1, 2, 2, 2, 2, 3]):
        for _ in range(num_edits):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "", *alphabet])
                + text[pos + rng.randint(0, 1) :]
            )
        texts.add(text)
    expected = [
        (text, target, distance)
        for text, target in product(texts, targets)
        if abs(len(text) - len(target)) <= 2
        and (distance := edit_distance(text, target)) <= 2
    ]
    result_df = fuzzy_join(
        make_df(spark, "text string", *zip(texts)),
        make_df(spark, "target string", *zip(targets)),
        pieces,
        crowd,
    )
    assert_same_rows(collect_multiset(result_df), expected)


def test_fuzzy_join_handles_long_common_prefix(spark):
    def make_prefixed_df(num_rows, column_name):
        suffix = F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 12)
        prefix = F.lit("SEASONAL ASSORTMENT, LARGE CASE, LOT ")
        return spark.range(num_rows).select(F.concat(prefix, suffix).alias(column_name))

    result_df = fuzzy_join(
        make_prefixed_df(500, "text"), make_prefixed_df(3_000, "target")
    )
    assert collect_multiset(result_df, "edit_count") == {(0,): 500}


def test_containment_join_matches_brute_force(spark):
    rng = random.Random(2)
    sets = [{0, *rng.sample(range(1, 40), rng.randint(0, 25))} for _ in range(40)]
    sets += [
        {100 + set_id, *sorted(members)[rng.randint(0, 1) :]}
        for set_id, members in enumerate(sets)
    ]
    sets += [
        set(rng.sample(range(1_000, 1_400), rng.randint(300, 400))) for _ in range(30)
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in permutations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) * 100 >= len(sets[a]) * 80
    ]
    member_rows = [
        (set_id, member) for set_id, members in enumerate(sets) for member in members
    ]
    sizes_df = make_df(spark, "set_id int, size long", *enumerate(map(len, sets)))
    result_df = find_contained_sets(
        make_df(spark, "set_id int, member int", *member_rows), sizes_df, 80
    )
    assert_same_rows(collect_multiset(result_df), expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(199, n) for n in range(100, 199)],
        (7, 7),
    ]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    result_df = connected_components(make_df(spark, "a int, b int", *edges))
    assert collect_by_key(result_df, "node", "root") == {
        n: root for n, root in roots.items() if n != root
    }


def test_resolve_pointer_chains_finds_terminal_nodes_and_detects_cycles(spark):
    pointers = {n: n + 1 for n in range(37)} | {n: 20 for n in range(50, 70)}
    pointers |= {100: 100, 101: 102, 102: 103, 103: 101} | {
        n: n - 1 for n in range(104, 190)
    }

    def follow_chain(node):
        for hops in range(len(pointers) + 1):
            if node not in pointers:
                return node, hops
            node = pointers[node]
        return None, None

    result_df = resolve_pointer_chains(
        make_df(spark, "node int, target int", *pointers.items())
    )
    assert collect_by_key(result_df, "node", "target", "hops") == {
        node: follow_chain(node) for node in pointers
    }


def test_graph_operators_handle_empty_input(spark):
    empty_df = make_df(spark, "node int, target int")
    assert resolve_pointer_chains(empty_df).isEmpty()
    assert connected_components(empty_df).isEmpty()


def test_cumulative_sums_carry_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result_df = with_cumulative_sums(
        spark.range(200), [F.desc("id")], {"so_far": F.col("id")}
    )
    descending_ids = range(199, -1, -1)
    assert_same_rows(
        collect_multiset(result_df),
        zip(descending_ids, accumulate(descending_ids), strict=True),
    )


def test_device_intervals_match_brute_force_daily_lookup(spark):
    rng = random.Random(4)
    days = [date(2025, 1, 1) + timedelta(n) for n in range(12)]
    placement_rows = [
        {
            "device_number": str(rng.randrange(80)),
            "jurisdiction_code": rng.choice(["A", "A", "B", "C", None, None]),
            "zip": rng.choice(["a", "shared", None]),
            "effective_from": rng.choice([*days[1:-1], None, None]),
            "effective_to": rng.choice([*days[1:-1], None, None]),
        }
        for _ in range(320)
    ]

    def is_effective_on(row, day):
        start = row["effective_from"]
        end = row["effective_to"]
        return (start or day) <= day <= (end or day) if day else not start and not end

    def resolve_jurisdiction(device, day):
        device_rows = [row for row in placement_rows if row["device_number"] == device]
        effective_rows = [row for row in device_rows if is_effective_on(row, day)]
        explicit_codes = {row["jurisdiction_code"] for row in effective_rows} - {None}
        codes_from_zip = {
            "A"
            for row in effective_rows
            if not row["jurisdiction_code"] and row["zip"] == "a"
        }
        if len(candidates := explicit_codes | codes_from_zip) == 1:
            return candidates.pop(), "code" if explicit_codes else "zip"
        reasons = {
            "conflict": candidates,
            "unresolved": effective_rows,
            "no_placement": device_rows,
        }
        return None, next(
            (reason for reason, matches in reasons.items() if matches), "unknown_device"
        )

    jurisdictions_df = make_input_df(
        spark,
        layouts.JURISDICTIONS,
        {"jurisdiction_code": "A", "zips": ["a", "shared"]},
        {"jurisdiction_code": "B", "zips": ["shared"]},
    )
    sales = list(product(map(str, range(82)), [*days, None]))
    result_df = placements.with_jurisdiction(
        make_df(spark, "device_number string, txn_date date", *sales),
        placements.build_device_intervals(
            make_input_df(spark, layouts.MACHINE_MAP, *placement_rows), jurisdictions_df
        ),
    )
    assert_same_rows(
        collect_multiset(result_df),
        [(*sale, *resolve_jurisdiction(*sale)) for sale in sales],
    )


def test_adjacent_and_duplicate_placements_merge_into_one_interval(spark):
    device = {"device_number": "D", "jurisdiction_code": "A"}
    first = device | {"effective_to": date(2025, 3, 31)}
    second = device | {
        "effective_from": date(2025, 4, 1),
        "effective_to": date(9999, 12, 31),
    }
    intervals_df = placements.build_device_intervals(
        make_input_df(spark, layouts.MACHINE_MAP, first, first, second)
    )
    assert collect_multiset(placements.placement_timeline(intervals_df)) == Counter(
        [("D", None, date(9999, 12, 31), "A", "code")]
    )
