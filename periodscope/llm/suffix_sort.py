"""Deep-shallow sorting of byte strings that share long beginnings.

Multikey quicksort orders the strings by a few units of bytes.  Groups that still agree
after that depth would cost it a pass for every further unit; they are put in order by a blind trie, whose
inner nodes hold only the depth where branches part.  Inserting a string compares it
with a single other string.
"""

from __future__ import annotations

UNIT = 4
SHALLOW = 24


def common_prefix(a: bytes, b: bytes) -> int:
    """Number of leading bytes on which two strings agree."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


class _Node:
    __slots__ = ("depth", "branches", "leaf")

    def __init__(self, depth: int, leaf: int):
        self.depth, self.branches, self.leaf = depth, {}, leaf


def _byte(s: bytes, depth: int) -> int:
    """Byte at ``depth``; the end of a string comes before every byte."""
    return s[depth] if depth < len(s) else -1


def blind_trie_order(strings: list[bytes], group: list[int]) -> list[int]:
    """The strings numbered in ``group``, in order."""
    root: _Node | int = group[0]
    ties: dict[int, list[int]] = {}
    for new in group[1:]:
        s, node = strings[new], root
        while isinstance(node, _Node):
            # where the branch is missing any leaf below tells the common depth
            node = node.branches.get(_byte(s, node.depth), node.leaf)
        other = strings[node]
        depth = common_prefix(s, other)
        if depth == len(s) == len(other):
            ties.setdefault(node, []).append(new)
            continue
        above, below = None, root
        while isinstance(below, _Node) and below.depth < depth:
            above, below = below, below.branches[_byte(s, below.depth)]
        if isinstance(below, _Node) and below.depth == depth:
            below.branches[_byte(s, depth)] = new
            continue
        part = _Node(depth, node)
        part.branches = {_byte(other, depth): below, _byte(s, depth): new}
        if above is None:
            root = part
        else:
            above.branches[_byte(s, above.depth)] = part
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if isinstance(node, _Node):
            stack += [node.branches[k] for k in sorted(node.branches, reverse=True)]
        else:
            out += [node, *ties.get(node, ())]
    return out


def deep_shallow_order(strings: list[bytes], depth: int = 0) -> list[int]:
    """Numbers of the strings in sorted order; all agree in the first ``depth`` bytes."""
    out: list[int] = []
    limit = depth + SHALLOW
    stack = [(list(range(len(strings))), depth)]
    while stack:
        group, at = stack.pop()
        if len(group) < 2:
            out += group
        elif at >= limit or len(group) < 4:
            out += blind_trie_order(strings, group)
        else:
            pivot = strings[group[len(group) // 2]][at : at + UNIT]
            less, same, more = [], [], []
            for i in group:
                unit = strings[i][at : at + UNIT]
                (same if unit == pivot else less if unit < pivot else more).append(i)
            stack += [(more, at), (same, at + UNIT if len(pivot) == UNIT else limit), (less, at)]
    return out
