"""A deterministic finite automaton (DFA) that accepts exactly the token sequences that BPE can produce.

The construction follows M. Berglund, W. Martens and B. van der Merwe, "Constructing a BPE Tokenization
DFA" (2024). It starts from one state with a self-loop for each symbol, and applies a gadget for each merge (u, v):
an arc uv is added parallel to every path u, v, and the u arcs are redirected to a copy of their target with no v arc.

Every word corresponds to exactly one path, and the labels along that path are its tokens.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from itertools import accumulate, chain

Merge = tuple[int, int, int]
Gaps = tuple[int, ...]

START_STATE = 0
NO_ARC = -1


class TokenAutomaton:
    """The tokenization DFA for ``merges`` (left ID, right ID, merged ID), given in priority order.

    ``symbols`` maps the ID of each base token to the single character that represents it in a word.

    Each state has an arc for nearly every token, so its transition table row stores only the gaps (missing arcs),
    as sorted boundaries of column ranges. All arcs with the same label lead to the same state.
    """

    def __init__(self, symbols: Mapping[int, str], merges: Sequence[Merge]):
        self._column, self._family_end = _arrange_columns(symbols, merges)
        token_texts, target_gaps = self._apply_gadgets(symbols, merges)

        states = {
            gaps: state
            for state, gaps in enumerate(dict.fromkeys([(), *target_gaps.values()]))
        }
        self._target = {token: states[gaps] for token, gaps in target_gaps.items()}
        self._rows = array("i", accumulate(map(len, states), initial=0))
        self._gaps = array("i", chain.from_iterable(states))

        self._label_of = {
            text[:end]: None
            for text in token_texts.values()
            for end in range(1, len(text))
        }
        self._label_of.update((text, token) for token, text in token_texts.items())

    def step(self, state: int, token: int) -> int:
        """Return the next state after reading ``token``, or ``NO_ARC`` if there is no such transition."""
        in_gap = (
            bisect_right(
                self._gaps,
                self._column[token],
                self._rows[state],
                self._rows[state + 1],
            )
            % 2
        )
        return NO_ARC if in_gap else self._target.get(token, NO_ARC)

    def path(self, word: str) -> list[int]:
        """Tokenize a word by returning the labels along its path through the automaton.

        The search backtracks, trying the longest label first. Each prefix also has a unique path, so no position
        is visited twice and the running time is linear in the word length.
        """
        labels, stack = [], []
        state, position = START_STATE, 0
        while position < len(word):
            for end in range(position + 1, len(word) + 1):
                label = self._label_of.get(word[position:end], NO_ARC)
                if label == NO_ARC:
                    break
                if label is not None:
                    stack.append((len(labels), state, label, end))
            state = NO_ARC
            while state == NO_ARC:
                depth, source_state, label, position = stack.pop()
                state = self.step(source_state, label)
            labels[depth:] = [label]
        return labels

    def _apply_gadgets(
        self, symbols: Mapping[int, str], merges: Sequence[Merge]
    ) -> tuple[dict[int, str], dict[int, Gaps]]:
        """Apply the merges and return, for each token that labels an arc, its text and its target state's gaps.

        A state with no v arc also has none for later merges that extend v, so those columns are removed together.
        """
        token_texts = dict(symbols)
        target_gaps = dict.fromkeys(symbols, ())
        pending_end = dict(self._family_end)
        for left, right, merged in merges:
            if (
                left in token_texts
                and right in token_texts
                and not bisect_right(target_gaps[left], self._column[right]) % 2
            ):
                token_texts[merged] = token_texts[left] + token_texts[right]
                target_gaps[merged] = target_gaps[right]
                target_gaps[left] = _insert_gap(
                    target_gaps[left], self._column[right], pending_end[right]
                )
            pending_end[left] = self._column[merged]
        return token_texts, target_gaps


def _arrange_columns(
    symbols: Mapping[int, str], merges: Sequence[Merge]
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each token's column index and the end column of its subtree (the tokens that extend it on the right).

    Children follow their parent in reverse merge order, so a token and its pending merges are always contiguous.
    """
    known_tokens = set(symbols)
    children = defaultdict(list)
    for left, right, merged in merges:
        if (
            left not in known_tokens
            or right not in known_tokens
            or merged in known_tokens
        ):
            raise ValueError(
                f"merge ({left}, {right}) must join two earlier tokens into a new one"
            )
        known_tokens.add(merged)
        children[left].append(merged)

    column_index, stack = {}, list(symbols)
    while stack:
        token = stack.pop()
        column_index[token] = len(column_index)
        stack += children[token]
    subtree_end = {token: index + 1 for token, index in column_index.items()}
    for left, _, merged in reversed(merges):
        subtree_end[left] = subtree_end[merged]
    return column_index, subtree_end


def _insert_gap(gaps: Gaps, start: int, end: int) -> Gaps:
    lo = bisect_left(gaps, start)
    hi = bisect_right(gaps, end)
    return gaps[:lo] + (start,) * (lo % 2 == 0) + (end,) * (hi % 2 == 0) + gaps[hi:]
