"""Deep-shallow string sorting (Manzini and Ferragina, 2004).

Multikey quicksort orders strings by their first few bytes. Strings that are still tied share a long
prefix, which quicksort would rescan repeatedly. They are sorted with a blind trie instead, which
inspects only the positions where strings differ and reads each string in full once.
"""

from collections.abc import Sequence
from dataclasses import dataclass

SHALLOW_DEPTH = 32
_KEY_BYTES = 8


@dataclass(slots=True)
class _TrieNode:
    """An internal trie node whose strings share their first ``depth`` bytes.

    Leaves are lists holding the indices of equal strings.
    """

    depth: int
    children: "dict[bytes, _Branch | list[int]]"


def argsort_strings(
    strings: Sequence[bytes], shallow_depth: int = SHALLOW_DEPTH
) -> list[int]:
    """Return the indices that sort the strings lexicographically. The sort is stable."""
    order: list[int] = []
    stack = [(list(range(len(strings))), 0)]
    while stack:
        indices, depth = stack.pop()
        if len(indices) < 2:
            order += indices
        elif depth >= shallow_depth:
            order += _blind_trie_order(strings, indices)
        else:
            end = depth + _KEY_BYTES
            pivot = strings[indices[len(indices) // 2]][depth:end]
            less, equal, greater = [], [], []
            for index in indices:
                key = strings[index][depth:end]
                (equal if key == pivot else less if key < pivot else greater).append(
                    index
                )
            stack += [(greater, depth), (equal, end), (less, depth)]
    return order


def common_prefix_length(first: bytes, second: bytes) -> int:
    """Return the length in bytes of the longest common prefix of two strings."""
    length = min(len(first), len(second))
    diff_bits = int.from_bytes(first[:length]) ^ int.from_bytes(second[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _blind_trie_order(strings: Sequence[bytes], indices: list[int]) -> list[int]:
    trie: dict[bytes, _TrieNode | list[int]] = {b"": indices[:1]}
    for index in indices[1:]:
        _insert(trie, strings, index)
    order, stack = [], [trie[b""]]
    while stack:
        node = stack.pop()
        if isinstance(node, list):
            order += node
        else:
            stack += [node.children[key] for key in sorted(node.children, reverse=True)]
    return order


def _insert(
    trie: dict[bytes, _TrieNode | list[int]], strings: Sequence[bytes], index: int
) -> None:
    """Insert ``strings[index]`` by finding a candidate leaf and branching at the first mismatch."""
    string, node = strings[index], trie[b""]
    while isinstance(node, _TrieNode):
        children = node.children
        node = children.get(string[node.depth : node.depth + 1]) or next(
            iter(children.values())
        )
    leaf_string = strings[node[0]]
    if leaf_string == string:
        node.append(index)
        return

    depth = common_prefix_length(leaf_string, string)
    siblings, key = trie, b""
    while isinstance(node := siblings[key], _TrieNode) and node.depth < depth:
        siblings = node.children
        key = string[node.depth : node.depth + 1]
    if isinstance(node, list) or node.depth > depth:
        node = siblings[key] = _TrieNode(depth, {leaf_string[depth : depth + 1]: node})
    node.children[string[depth : depth + 1]] = [index]
