"""A word-level generalised suffix automaton for finding windows (n-grams) of test items in a text."""

import math
from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate


class SuffixAutomaton:
    """Recognises every word n-gram that occurs in any item, using at most two states per item word.

    State 0 is the empty sequence. The n-grams of a state share their end positions in the items; the longest has
    `length[state]` words, and `link[state]` is the suffix link. Transitions are stored in flat arrays.
    """

    def __init__(self, items: Sequence[Sequence[int]]):
        transitions, link, length = _build_automaton(items)
        self.link = array("i", link)
        self.length = array("i", length)
        self.first_edge = array("i", accumulate(map(len, transitions), initial=0))
        self.edge_word = array(
            "i", (word for edges in transitions for word in sorted(edges))
        )
        self.edge_target = array(
            "i", (edges[word] for edges in transitions for word in sorted(edges))
        )

    def longest_matches(self, words: Sequence[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word."""
        first_edge = self.first_edge
        edge_word = self.edge_word
        state = match_length = 0
        for word in words:
            while True:
                stop = first_edge[state + 1]
                edge = bisect_left(edge_word, word, first_edge[state], stop)
                if edge < stop and edge_word[edge] == word:
                    state = self.edge_target[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = self.link[state]
                match_length = self.length[state]
            yield state, match_length


class WindowMatcher:
    """Finds item overlaps too long to be coincidental: `window` words, or a `coverage` fraction of a shorter item."""

    def __init__(self, items: Sequence[Sequence[int]], window: int, coverage: float):
        self.automaton = SuffixAutomaton(items)
        link = self.automaton.link
        length = self.automaton.length
        items_by_window = defaultdict(set)
        for item_index, words in enumerate(items):
            width = min(window, math.ceil(coverage * len(words)))
            for state, match_length in self.automaton.longest_matches(words):
                if match_length >= width:
                    while length[link[state]] >= width:
                        state = link[state]
                    items_by_window[state, width].add(item_index)

        # Window ids start at 1. Each state points to its longest window, and each window to its next shorter suffix.
        self.width = array("i", [0])
        self.shorter = array("i", [0])
        self.items = [()]
        self.longest = array("i", [0]) * len(link)
        widths_by_state = defaultdict(list)
        for state, width in sorted(items_by_window):
            widths_by_state[state].append(width)
        for state in sorted(range(1, len(link)), key=length.__getitem__):
            self.longest[state] = self.longest[link[state]]
            for width in widths_by_state.get(state, ()):
                self.width.append(width)
                self.shorter.append(self.longest[state])
                self.items.append(tuple(items_by_window[state, width]))
                self.longest[state] = len(self.width) - 1
        self.least_width = min(self.width[1:], default=window)

    def find(self, words: Sequence[int]) -> tuple[list[int], set[int], int]:
        """Return the positions covered by windows, their item indices, and the longest match containing a window."""
        spans, seen, longest_match = [], set(), 0
        for stop, (state, match_length) in enumerate(
            self.automaton.longest_matches(words), 1
        ):
            window = self.longest[state]
            while self.width[window] > match_length:
                window = self.shorter[window]
            if window:
                start = stop - self.width[window]
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, stop))
                longest_match = max(longest_match, match_length)
            while window and window not in seen:
                seen.add(window)
                window = self.shorter[window]
        positions = [
            position for start, stop in spans for position in range(start, stop)
        ]
        return (
            positions,
            {item_index for window in seen for item_index in self.items[window]},
            longest_match,
        )


def _build_automaton(
    items: Sequence[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build the automaton with Blumer's online algorithm, restarting from the initial state for each item."""
    transitions, link, length = [{}], [-1], [0]

    def add_state(max_length: int, edges: dict[int, int], suffix_link: int) -> int:
        transitions.append(edges)
        link.append(suffix_link)
        length.append(max_length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the transition target for `word`, cloning it first if it also represents longer n-grams."""
        target = transitions[state][word]
        if length[target] == length[state] + 1:
            return target
        link[target] = clone = add_state(
            length[state] + 1, dict(transitions[target]), link[target]
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

    for words in items:
        last = 0
        for word in words:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state(length[last] + 1, {}, 0)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = get_or_clone_target(state, word)
    return transitions, link, length
