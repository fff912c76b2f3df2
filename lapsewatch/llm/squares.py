"""Online detection of all primitive squares (tandem repeats) using a suffix automaton.

The suffixes of the input read so far lie on one path of suffix links. Each state is *coloured* with
the end position of its most recent occurrence, and a link-cut tree stores each single-colour path
segment as a splay tree. Appending a symbol accesses the new path and visits each old colour on it
once, in an amortized logarithmic number of steps. If the distance to the previous occurrence of a
segment's longest suffix is at most that suffix's length, the two occurrences are adjacent or
overlap, and the distance is a period.
"""

from collections.abc import Hashable, Iterable, Iterator

# The automaton's initial state (the empty string). Also the null node sentinel in the forest.
_ROOT = 0


def iter_periodic_suffixes(
    symbols: Iterable[Hashable],
) -> Iterator[tuple[int, int, int]]:
    """After each symbol, yield every left-maximal periodic suffix spanning at least two periods.

    Yields:
        The suffix's start, end and smallest period.
    """
    forest = _ColouredLinkCutForest()
    lengths = [0]
    suffix_links = [-1]
    transitions = [{}]
    last_state = _ROOT

    def add_state(length: int, suffix_link: int, state_transitions: dict) -> int:
        lengths.append(length)
        suffix_links.append(suffix_link)
        transitions.append(state_transitions)
        return forest.new_node()

    for end, symbol in enumerate(symbols, 1):
        state = last_state
        last_state = add_state(end, _ROOT, {})
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last_state
            state = suffix_links[state]
        if state >= 0:
            target = suffix_links[last_state] = transitions[state][symbol]
            if lengths[target] > lengths[state] + 1:
                clone = add_state(
                    lengths[state] + 1, suffix_links[target], transitions[target].copy()
                )
                forest.insert_above(target, clone)
                suffix_links[target] = suffix_links[last_state] = clone
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = clone
                    state = suffix_links[state]
        for deepest_state, previous_end in forest.attach(
            last_state, suffix_links[last_state], end
        ):
            if end - previous_end <= lengths[deepest_state]:
                yield previous_end - lengths[deepest_state], end, end - previous_end


class _ColouredLinkCutForest:
    """A link-cut forest with one colour per preferred path, stored at the root of its splay tree.

    Each splay tree is ordered by depth. The `parent` of its root is the path-parent pointer.
    """

    def __init__(self) -> None:
        self._left = [_ROOT]
        self._right = [_ROOT]
        self._parent = [_ROOT]
        self._colour = [0]

    def new_node(self) -> int:
        """Add an unlinked node and return its index."""
        for array in self._left, self._right, self._parent, self._colour:
            array.append(_ROOT)
        return len(self._left) - 1

    def insert_above(self, node: int, new_node: int) -> None:
        """Insert `new_node` between `node` and its forest parent, on `node`'s preferred path."""
        self._splay(node)
        if left_child := self._left[node]:
            self._left[new_node], self._parent[left_child] = left_child, new_node
        self._left[node], self._parent[new_node] = new_node, node

    def attach(self, leaf: int, node: int, colour: int) -> list[tuple[int, int]]:
        """Link a new `leaf` under `node` and assign `colour` to the whole leaf-to-root path.

        Returns:
            The deepest node and old colour of each segment previously on the path.
        """
        right = self._right
        parent = self._parent
        colours = self._colour
        segments, child, parent[leaf] = [], leaf, node
        while node:
            self._splay(node)
            segments.append((node, colours[node]))
            # The deeper part of the old path splits off as its own path and keeps its colour.
            colours[right[node]] = colours[node]
            right[node] = child
            child, node = node, parent[node]
        colours[child] = colour
        return segments

    def _splay(self, node: int) -> None:
        left = self._left
        right = self._right
        parent = self._parent
        while left[parent_node := parent[node]] == node or right[parent_node] == node:
            if (
                left[grandparent := parent[parent_node]] == parent_node
                or right[grandparent] == parent_node
            ):
                is_zig_zig = (left[grandparent] == parent_node) == (
                    left[parent_node] == node
                )
                self._rotate(parent_node if is_zig_zig else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        left = self._left
        right = self._right
        parent = self._parent
        parent_node = parent[node]
        same_side, opposite_side = (
            (left, right) if left[parent_node] == node else (right, left)
        )
        if left[grandparent := parent[parent_node]] == parent_node:
            left[grandparent] = node
        elif right[grandparent] == parent_node:
            right[grandparent] = node
        inner_child = same_side[parent_node] = opposite_side[node]
        if inner_child:
            parent[inner_child] = parent_node
        opposite_side[node], parent[parent_node], parent[node] = (
            parent_node,
            node,
            grandparent,
        )
        self._colour[node] = self._colour[parent_node]
