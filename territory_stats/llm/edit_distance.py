"""Approximate substring matching using exact edit distance."""

from __future__ import annotations


def find_closest_substring(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance from the pattern to any substring, and its earliest end.

    Uses the bit-parallel algorithm of Myers (1999), with one bit per pattern character.
    """
    char_masks: dict[str, int] = {}
    for pos, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << pos
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, char in enumerate(text, 1):
        match_mask = char_masks.get(char, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def find_approximate_matches(
    pattern: str, text: str, max_edits: int
) -> list[tuple[int, int, int]]:
    """Return non-overlapping ``(start, end, edits)`` matches, preferring those with fewer edits."""
    matches, pending = [], [(0, len(text))]
    while pending:
        low, high = pending.pop()
        if high - low < len(pattern) - max_edits:
            continue
        start = text.find(pattern, low, high)
        edits, end = 0, start + len(pattern)
        if start < 0:
            edits, relative_end = find_closest_substring(pattern, text[low:high])
            if edits > max_edits:
                continue
            end = low + relative_end
            window = text[max(low, end - len(pattern) - edits) : end]
            start = end - find_closest_substring(pattern[::-1], window[::-1])[1]
        matches.append((start, end, edits))
        pending += [(low, start), (end, high)]
    return sorted(matches)
