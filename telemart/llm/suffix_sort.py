"""Sorting strings with long common prefixes, and the long strings they share around an anchor."""

from __future__ import annotations

STEP = 8  # bytes compared at once
SHALLOW = 16  # bytes after which groups of still equal strings go to a blind trie


def common_prefix(a: bytes, b: bytes) -> int:
    """The length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class BlindTrie:
    """A trie that stores only where strings branch; each insertion compares with one string."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.root: tuple[int, dict] | list[int] | None = None  # (depth, children by byte, -1: end) or equal strings

    def add(self, i: int) -> None:
        text = self.strings[i]
        if self.root is None:
            self.root = [i]
            return
        path, node = [], self.root
        while isinstance(node, tuple):  # follow known branches without looking at what lies between
            path.append(node)
            depth, children = node
            key = text[depth] if depth < len(text) else -1
            node = children.get(key) or next(iter(children.values()))
        other = self.strings[node[0]]
        shared = common_prefix(text, other)
        if shared == len(text) == len(other):
            node.append(i)
            return
        key = text[shared] if shared < len(text) else -1
        above = [n for n in path if n[0] < shared]
        here = path[len(above)] if len(above) < len(path) else node
        if isinstance(here, tuple) and here[0] == shared:
            here[1][key] = [i]
            return
        branch = (shared, {key: [i], other[shared] if shared < len(other) else -1: here})
        if above:
            depth, children = above[-1]
            children[text[depth] if depth < len(text) else -1] = branch
        else:
            self.root = branch

    def walk(self, shared: int) -> tuple[list[int], list[int]]:
        """Strings in order, each with the length it shares with the one before (``shared`` for the first)."""
        order, lengths, stack = [], [], [(self.root, shared)]
        while stack:
            node, shared = stack.pop()
            if isinstance(node, list):
                order += node
                lengths += [shared, *[len(self.strings[node[0]])] * (len(node) - 1)]
            else:
                depth, children = node
                keys = sorted(children)
                stack += [(children[k], depth) for k in reversed(keys[1:])]
                stack.append((children[keys[0]], shared))
        return order, lengths


def deep_shallow_sort(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """The sorted order of ``strings``, and each one's common prefix with its predecessor (0 for the first).

    Multikey quicksort, eight bytes at a time, splits the strings by their first bytes; what is still
    equal after ``SHALLOW`` bytes is ordered by a blind trie.
    """
    order: list[int] = []
    lengths: list[int] = []
    stack = [(list(range(len(strings))), 0)] if strings else []
    while stack:
        group, depth = stack.pop()
        if len(group) > 1 and depth < SHALLOW:
            keys = [strings[i][depth : depth + STEP] for i in group]
            pivot = keys[len(keys) // 2]
            less, equal, more = [], [], []
            for i, key in zip(group, keys, strict=True):
                (equal if key == pivot else less if key < pivot else more).append(i)
            done = len(pivot) < STEP  # the strings end here and are equal
            stack += [(part, at) for part, at in ((more, depth), (equal, SHALLOW if done else depth + STEP), (less, depth)) if part]
            continue
        shared = common_prefix(strings[order[-1]], strings[group[0]]) if order else 0
        if len(group) == 1:
            order.append(group[0])
            lengths.append(shared)
            continue
        trie = BlindTrie(strings)
        for i in group:
            trie.add(i)
        ordered, own = trie.walk(0)
        own[0] = common_prefix(strings[order[-1]], strings[ordered[0]]) if order else 0
        order += ordered
        lengths += own
    return order, lengths


def shared_windows(before: list[bytes], after: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each string, the parts covered by ``length`` bytes that another one has at the same place.

    String i is cut at its anchor: ``before[i]`` (reversed) and ``after[i]``. Parts are (bytes before
    the anchor, bytes after it). Strings that share h bytes after the anchor are neighbours in sorted
    order; among them, the neighbour in the order of the reversed strings shares most bytes before it.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in before]
    order, lengths = deep_shallow_sort(after)
    reach = max(map(len, before), default=0)
    stack = [(0, len(order))]
    while stack:
        low, high = stack.pop()
        if high - low < 2:
            continue
        shared = min(lengths[low + 1 : high])
        if shared + reach >= length:
            near = sorted(order[low:high], key=before.__getitem__)
            left = [0, *(common_prefix(before[a], before[b]) for a, b in zip(near, near[1:], strict=False)), 0]
            for k, i in enumerate(near):
                if (most := max(left[k], left[k + 1])) + shared >= length:
                    found[i].append((most, shared))
        start = low
        for k in range(low + 1, high):
            if lengths[k] == shared:
                stack.append((start, k))
                start = k
        stack.append((start, high))
    return found
