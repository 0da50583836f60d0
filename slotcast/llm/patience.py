"""Patience diff: align two sequences on the items that occur exactly once in each."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Match = tuple[int, int]


def align(target: Sequence[Hashable], source: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching items, in increasing order in both sequences.

    The longest common subsequence (LCS) of unique items is matched first. Each remaining gap has
    its common prefix and suffix matched, and is then aligned in the same way.
    """
    matches: list[Match] = []
    gaps = [(0, len(target), 0, len(source))]
    while gaps:
        start, end, source_start, source_end = gaps.pop()
        anchors = _find_unique_lcs(
            target, range(start, end), source, range(source_start, source_end)
        )
        for anchor, source_anchor in anchors:
            if start < anchor and source_start < source_anchor:
                gaps.append((start, anchor, source_start, source_anchor))
            start = anchor + 1
            source_start = source_anchor + 1
        matches += anchors
        if anchors:
            gaps.append((start, end, source_start, source_end))
            continue
        prev_match_count = len(matches)
        while (
            start < end
            and source_start < source_end
            and target[start] == source[source_start]
        ):
            matches.append((start, source_start))
            start, source_start = start + 1, source_start + 1
        while (
            start < end
            and source_start < source_end
            and target[end - 1] == source[source_end - 1]
        ):
            end, source_end = end - 1, source_end - 1
            matches.append((end, source_end))
        if len(matches) > prev_match_count:
            gaps.append((start, end, source_start, source_end))
    return sorted(matches)


def common_blocks(
    target: Sequence[Hashable], source: Sequence[Hashable]
) -> list[range]:
    """Return the ranges of ``target`` that align with contiguous ranges of ``source``."""
    blocks: list[range] = []
    expected = None
    for position, source_position in align(target, source):
        start = (
            blocks.pop().start if (position, source_position) == expected else position
        )
        blocks.append(range(start, position + 1))
        expected = position + 1, source_position + 1
    return blocks


def moved_blocks(
    target: Sequence[Hashable], source: Sequence[Hashable], aligned: Sequence[range]
) -> list[range]:
    """Return ranges of ``target`` also found in ``source``, seeded from items outside ``aligned``.

    An alignment preserves order and uses each item once, so it misses moved or repeated blocks.
    Each match is extended in both directions from the seed's first occurrence in ``source``.
    """
    first_positions = {item: i for i, item in reversed(list(enumerate(source)))}
    matched = {position for block in aligned for position in block}
    blocks, end = [], 0
    for position, item in enumerate(target):
        if position < end or position in matched or item not in first_positions:
            continue
        start = position
        end = position + 1
        shift = first_positions[item] - position
        while (
            min(start, start + shift) > 0
            and target[start - 1] == source[start + shift - 1]
        ):
            start -= 1
        while (
            end < min(len(target), len(source) - shift)
            and target[end] == source[end + shift]
        ):
            end += 1
        blocks.append(range(start, end))
    return blocks


def _find_unique_lcs(
    target: Sequence[Hashable],
    target_span: range,
    source: Sequence[Hashable],
    source_span: range,
) -> list[Match]:
    """Find the LCS of the items that are unique in both spans, using patience sorting."""
    source_positions = _find_unique_positions(source, source_span)
    pile_tops: list[int] = []
    top_matches: list[Match] = []
    predecessors: dict[Match, Match | None] = {}
    for item, position in _find_unique_positions(target, target_span).items():
        if item in source_positions:
            match = position, source_positions[item]
            pile = bisect_left(pile_tops, match[1])
            predecessors[match] = top_matches[pile - 1] if pile else None
            pile_tops[pile : pile + 1], top_matches[pile : pile + 1] = [match[1]], [
                match
            ]
    lcs = []
    match = top_matches[-1] if top_matches else None
    while match:
        lcs.append(match)
        match = predecessors[match]
    return lcs[::-1]


def _find_unique_positions(
    items: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for position in span:
        positions[items[position]] = -1 if items[position] in positions else position
    return {item: position for item, position in positions.items() if position >= 0}
