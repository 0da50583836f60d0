"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from slotcast.llm import jaccard_deletions
from slotcast.llm.components import find_connected_components, find_local_components
from slotcast.llm.jaccard import drop_near_duplicates, jaccard_groups
from slotcast.llm.jaccard_filter import Candidates
from slotcast.llm.jaccard_verify import Verifier
from slotcast.llm.shingles import SizeBands
from slotcast.sources.small import create_small_dataframe
from tests.llm.samples import EDGE_CASE_TEXTS, documents, lower_words, generate_sentence


def brute_force_jaccard(rows, width, threshold):
    shingle_sets = []
    for _, text in rows:
        words = lower_words(text)
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[start : start + width]) for start in starts})
    groups = [{i} for i in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and len(
            shingle_sets[a] & shingle_sets[b]
        ) >= threshold * len(shingle_sets[a] | shingle_sets[b]):
            link_counts.update([a, b])
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return Counter(
        (row[0], len(shingle_sets[n]), component_ids[n], link_counts[n])
        for n, row in enumerate(rows)
    )


def generate_near_duplicates(seed):
    """Generate near-duplicate chains and clusters, pages sharing a template, and edge-case rows."""
    rng, texts = random.Random(seed), []

    def apply_random_edit(words):
        words = list(words)
        position = rng.randrange(len(words))
        words[position : position + rng.choice([0, 1, 1, 3])] = generate_sentence(
            rng, rng.randint(1, 2)
        ).split()
        return words

    for size in (6, 20, 33, 52, 85, 140, 900):
        variants = [generate_sentence(rng, size).split()]
        variants += [
            variants[0][: size - n_trimmed]
            for n_trimmed in range(1, size // 4, size // 30 + 1)
        ]
        for _ in range(25):
            variants.append(apply_random_edit(rng.choice([variants[0], variants[-1]])))
        texts += [" ".join(words) for words in variants]
    template = generate_sentence(rng, 100)
    texts += [
        f"{template} {generate_sentence(rng, rng.randint(1, 30))}" for _ in range(80)
    ]
    texts += [
        texts[40].upper(),
        *[texts[70]] * 150,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_sentence(rng, 30_000),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return [
        *rows,
        rows[3],
        (None, template),
        (None, "alone and nameless"),
        (7, template),
    ]


@pytest.mark.parametrize(
    ("width", "threshold", "costs"),
    [
        (4, "0.85", {"short_list": 8, "tile_shingles": 20_000}),
        (2, "0.6", {"short_list": 0}),
    ],
)
def test_groups_and_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold, costs
):
    monkeypatch.setattr(jaccard_deletions, "_BATCH_SHINGLES", 5000)
    rows = generate_near_duplicates(width)
    docs = documents(spark, rows, ["set_id", "n_shingles", "row_key"])
    actual = jaccard_groups(docs, width, float(threshold), **costs)
    actual = actual.select("doc_id", "n_shingles", "component_id", "n_links").collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard(
        rows, width, Fraction(threshold)
    )


def test_groups_match_brute_force_without_link_counting(spark):
    rows = generate_near_duplicates(3)
    actual = jaccard_groups(
        documents(spark, rows), 3, 0.8, 8, tile_shingles=3000, count_links=False
    )
    assert "n_links" not in actual.columns
    expected = list(brute_force_jaccard(rows, 3, Fraction("0.8")).elements())
    actual = actual.select("doc_id", "n_shingles", "component_id").collect()
    assert Counter(map(tuple, actual)) == Counter(row[:3] for row in expected)


def test_groups_large_cluster_with_few_tile_assignments(spark, monkeypatch):
    words = generate_sentence(random.Random(0), 150).split()
    n_copies = 1500
    rows = [
        (n, " ".join([*words[: n % 150], f"new{n}", *words[n % 150 :]]))
        for n in range(n_copies)
    ]
    assignment_counts = []
    assign_tiles = Verifier._seats

    def assign_tiles_spy(*args):
        assignments = assign_tiles(*args)
        assignment_counts.append(assignments.count())
        return assignments

    monkeypatch.setattr(Verifier, "_seats", assign_tiles_spy)
    actual = jaccard_groups(
        documents(spark, rows), tile_shingles=50_000, count_links=False
    )
    assert (
        actual.select("component_id", "group_rows").collect()
        == [(0, n_copies)] * n_copies
    )
    # An all-pairs comparison would replicate each set to about 60 tiles.
    assert sum(assignment_counts) < 8 * n_copies


def test_not_within_excludes_only_intra_cluster_pairs(spark):
    cluster_by_set_id = {1: 1, 2: 1, 3: 3, 4: 3}
    sets = spark.range(1, 7).toDF("set_id")
    candidates = Candidates(
        sets.selectExpr("set_id", "6L AS length", "1L AS anchor", "array(9L) AS lists"),
        sets.selectExpr("set_id", "array(9L) AS lists"),
    ).not_within(
        create_small_dataframe(
            spark, list(cluster_by_set_id.items()), "set_id long, crowd long"
        )
    )
    members = candidates.members.collect()
    pairs = {
        tuple(sorted([probe.set_id, member.set_id]))
        for probe in candidates.probes.collect()
        for member in members
        if probe.set_id != member.set_id and set(probe.lists) & set(member.lists)
    }
    assert pairs == set(combinations(range(1, 7), 2)) - {(1, 2), (3, 4)}


@pytest.mark.parametrize(
    "threshold", [Fraction(17, 20), Fraction(4, 5), Fraction(1, 3)]
)
def test_compatible_sizes_share_a_band_with_enough_units(threshold):
    bands = SizeBands(threshold)
    sizes = np.arange(400)
    units = {}
    for side in (0, 1):
        placement = bands.place(sizes, side)
        assert (placement.spare >= 0).all()
        for size, band, n_units in zip(
            placement.sets,
            placement.band,
            placement.segments - placement.spare,
            strict=True,
        ):
            units.setdefault(size, {})[band] = n_units
    for large in range(1, 400):
        for small in range(1, large + 1):
            min_overlap = -(-threshold * (small + large) // (1 + threshold))
            max_distance = small + large - 2 * min_overlap
            if min_overlap <= small and max_distance:
                shared_bands = units[small].keys() & units[large].keys()
                assert any(
                    min(units[small][b], units[large][b]) > max_distance
                    for b in shared_bands
                )


def test_dedup_keeps_one_row_per_group_and_preserves_columns(at_scale):
    words = [f"w{i}" for i in range(24)]
    at_threshold = " ".join(words[:20])
    below_threshold = " ".join(words[5:])
    rows = [
        (5, " ".join(words)),
        (3, at_threshold),
        (3, at_threshold),
        (None, at_threshold),
    ]
    rows += [(8, below_threshold), (1, None), (2, ""), (4, "")]
    deduplicated_df = drop_near_duplicates(
        documents(at_scale, rows, ["row_key", "count", "a.b"])
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row_key", "count", "a.b"]
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2, 3, 4, 8]


def test_empty_input_returns_no_groups(spark):
    assert jaccard_groups(documents(spark, [])).count() == 0


def test_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(1).sample(range(12), 12)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:], strict=False)] + [
        (21, 20)
    ]
    roots = find_connected_components(
        create_small_dataframe(spark, edges, "node long, root long")
    ).collect()
    assert sorted(map(tuple, roots)) == [
        *((node, 0) for node in range(1, 12)),
        (21, 20),
    ]
    assert find_local_components(12, *np.array(edges[:-1]).T).tolist() == [0] * 12
