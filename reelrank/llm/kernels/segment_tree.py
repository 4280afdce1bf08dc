"""A segment tree for incrementally updating a text's token count after edits."""

import re
from collections.abc import Callable

Encoder = Callable[[str], list[int]]

# Minimum characters per segment (a sequence of pre-tokens). The last segment may be shorter.
SEGMENT_CHARACTERS = 256
# GPT-2 pre-tokens never cross from a non-whitespace character into the following whitespace, or
# depend on text across that boundary, so segments split there can be encoded independently.
_SEGMENT = re.compile(rf".{{{SEGMENT_CHARACTERS - 1},}}?\S(?=[ \t\r\n])|.+", re.DOTALL)


class SegmentTree:
    """Array-backed tree where `characters[n]` and `tokens[n]` are the subtree totals of node `n`.

    Node 1 is the root, and node `n` has children `2n` and `2n + 1`. The second half of each array
    holds the leaves, in segment order. Some leaves are empty to allow for insertions.
    """

    def __init__(self, characters: list[int], tokens: list[int]):
        self.characters, self.tokens = characters, tokens

    @classmethod
    def of(cls, segments: list[tuple[int, int]]) -> "SegmentTree":
        num_leaves = 1 << max(len(segments) - 1, 0).bit_length()
        tree = cls([0] * 2 * num_leaves, [0] * 2 * num_leaves)
        tree._fill(num_leaves, 2 * num_leaves, segments)
        return tree

    def replace(
        self, text: str, start: int, end: int, replacement: str, encode: Encoder
    ) -> int:
        """Update counts for replacing `text[start:end]`; return the re-encoded character count.

        Re-encodes the segments that overlap the edit or contain the character on either side of
        it, since an edit can invalidate an adjacent segment boundary.
        """
        first_leaf, first_offset = self._segment_at(start - 1)
        last_leaf, last_offset = self._segment_at(end)
        region = (
            text[first_offset:start]
            + replacement
            + text[end : last_offset + self.characters[last_leaf]]
        )
        segments = measure_segments(region, encode)
        if len(segments) <= last_leaf + 1 - first_leaf:
            self._fill(first_leaf, last_leaf + 1, segments)
        else:
            old_nodes = list(zip(self.characters, self.tokens))
            num_leaves = len(self.tokens) // 2
            rebuilt = self.of(
                [
                    s
                    for s in old_nodes[num_leaves:first_leaf]
                    + segments
                    + old_nodes[last_leaf + 1 :]
                    if s[0]
                ]
            )
            self.characters, self.tokens = rebuilt.characters, rebuilt.tokens
        return len(region)

    def _segment_at(self, position: int) -> tuple[int, int]:
        """Return the leaf containing `position` (clamped to the text) and its start offset."""
        node, offset = 1, 0
        position = max(0, min(position, self.characters[1] - 1))
        while 2 * node < len(self.characters):
            node *= 2
            if position >= offset + self.characters[node]:
                node, offset = node + 1, offset + self.characters[node]
        return node, offset

    def _fill(self, start: int, stop: int, segments: list[tuple[int, int]]) -> None:
        """Distribute segments evenly over the leaves `start:stop` and update their ancestors."""
        for column, sums in enumerate((self.characters, self.tokens)):
            sums[start:stop] = [0] * (stop - start)
            for i, segment in enumerate(segments):
                sums[start + i * (stop - start) // len(segments)] = segment[column]
            low, high = start // 2, (stop - 1) // 2
            while low:
                sums[low : high + 1] = [
                    sums[2 * n] + sums[2 * n + 1] for n in range(low, high + 1)
                ]
                low, high = low // 2, high // 2


def measure_segments(text: str, encode: Encoder) -> list[tuple[int, int]]:
    """Return the character and token counts of each segment."""
    return [(len(segment), len(encode(segment))) for segment in _SEGMENT.findall(text)]


def build_trees(texts: list[str], encode: Encoder) -> list[tuple]:
    trees = (SegmentTree.of(measure_segments(text, encode)) for text in texts)
    return [(tree.tokens[1], (tree.characters, tree.tokens)) for tree in trees]


def apply_text_edits(
    text: str, tree_state: dict, edits: list[dict], encode: Encoder
) -> tuple:
    """Apply edits in order and return the new text, its tree and the re-encoded character count."""
    tree = SegmentTree(**tree_state)
    reencoded_chars = 0
    for edit in edits:
        start = max(0, min(edit["start"], len(text)))
        end = max(start, min(edit["end"], len(text)))
        reencoded_chars += tree.replace(text, start, end, edit["replacement"], encode)
        text = text[:start] + edit["replacement"] + text[end:]
    return text, (tree.characters, tree.tokens), reencoded_chars
