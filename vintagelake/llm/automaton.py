"""A deterministic finite automaton (DFA) that accepts exactly the token sequences BPE produces.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA"
(CIAA 2024). It starts from a single state with a transition for every symbol, then applies each
merge ``(u, v)`` in rank order:

1. for every path ``u v``, add a transition ``uv`` to the same target state;
2. redirect transitions on ``u`` to a new copy of their target that has no transition on ``v``.

All transitions with the same label share a target, so a state is defined by its outgoing labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd

from vintagelake.errors import ConfigError
from vintagelake.llm.arrays import lengths_to_offsets
from vintagelake.llm.vocabulary import Vocabulary

# Each state's row of the transition table is stored in copy-on-write pages. Sharing unmodified
# pages shrinks a table of roughly 100 MB to a tenth of that size.
_PAGE_BITS = 512
_START_STATE = 0
_LONG_WORD = 128
_STRAGGLERS = 4
_REMEMBERED_STEPS = 1 << 16


class TokenAutomaton:
    """Compiled DFA tables for a vocabulary. Their size depends only on the vocabulary."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        builder = _AutomatonBuilder(vocabulary)
        for merge in vocabulary.merges:
            builder.apply(*merge)
        self._column = np.array(builder.column, np.int32)
        self._target, self._rows, self._pages = builder.tables()

        self._size = len(vocabulary.tokens)
        self._symbol = np.zeros((2, ord(max(vocabulary.symbols)) + 1), np.int32)
        for is_final, symbols in enumerate(
            (vocabulary.symbols, vocabulary.final_symbols)
        ):
            self._symbol[is_final, list(map(ord, symbols))] = list(symbols.values())

        # Transitions are matched one symbol at a time using a trie of all labels. Edge ``n`` leads
        # to node ``n + 1``, and the root is node 0.
        edges: dict[int, int] = {}
        labels: dict[int, int] = {}
        self._length = np.ones(self._size, np.int32)
        for token, token_symbols in builder.spellings.items():
            node = 0
            for symbol in token_symbols:
                node = edges.setdefault(node * self._size + symbol, len(edges) + 1)
            labels[node], self._length[token] = token, len(token_symbols)
        self._steps = pd.Index(np.fromiter(edges, np.int64))
        self._label = np.full(len(edges) + 1, -1, np.int32)
        self._label[list(labels)] = list(labels.values())

    def accepts(self, tokens: list[int]) -> bool:
        """Return whether ``tokens`` is exactly the BPE encoding of the word they form."""
        labels = np.array(tokens, np.int32)
        states = np.concatenate([[_START_STATE], self._target[labels]])[:-1]
        return bool(
            (np.isin(labels, self._label) & self._has_arc(states, labels)).all()
        )

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as a batch, returning flattened token ids and per-word offsets.

        Words must be non-empty and use the byte alphabet. Each has a unique path through the DFA.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = lengths_to_offsets(lengths)
        is_final = np.zeros(offsets[-1], bool)
        is_final[offsets[1:] - 1] = True
        chars = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._symbol[is_final.view(np.uint8), chars]
        is_outlier = _find_length_outliers(lengths)
        last_tokens = self._arrivals(symbols, offsets[:-1][~is_outlier], is_final)
        for start, end in zip(
            offsets[:-1][is_outlier], offsets[1:][is_outlier], strict=True
        ):
            last_tokens[start:end] = list(
                self._arrivals_alone(symbols[start:end].tolist())
            )

        is_token_end = np.zeros(len(is_final), bool)
        pos = offsets[1:] - 1
        while len(pos):
            is_token_end[pos] = True
            pos = pos - self._length[last_tokens[pos]]
            pos = pos[~is_final[pos]]
        token_ends = np.flatnonzero(is_token_end)
        return last_tokens[token_ends], np.searchsorted(token_ends, offsets)

    def _arrivals(
        self, symbols: np.ndarray, cursor: np.ndarray, is_final: np.ndarray
    ) -> np.ndarray:
        """Return, for each position, the last token in the encoding of the word prefix ending there.

        Every prefix has a unique path, so exactly one active transition completes at each symbol.
        """
        last_tokens = np.zeros(len(symbols), np.int32)
        pos = source = node = np.zeros(0, np.int64)
        state = np.full(len(cursor), _START_STATE)
        while len(cursor):
            pos = np.concatenate([pos, cursor])
            source = np.concatenate([source, state])
            node = np.concatenate([node, np.zeros_like(cursor)])
            node = self._steps.get_indexer(node * self._size + symbols[pos]) + 1
            label = self._label[node]
            matched = np.flatnonzero(label >= 0)
            accepted = matched[self._has_arc(source[matched], label[matched])]
            last_tokens[pos[accepted]] = label[accepted]

            active = np.flatnonzero((node > 0) & ~is_final[pos])
            pos = pos[active] + 1
            source = source[active]
            node = node[active]
            cursor = cursor[~is_final[cursor]]
            state = self._target[last_tokens[cursor]]
            cursor = cursor + 1
        return last_tokens

    def _arrivals_alone(self, symbols: list[int]) -> Iterator[int]:
        """Scalar version of ``_arrivals`` for one long word, with repeated steps memoized."""

        @lru_cache(maxsize=_REMEMBERED_STEPS)
        def advance(source: int, node: int, symbol: int) -> tuple[int, int]:
            edge = node * self._size + symbol
            node = self._steps.get_loc(edge) + 1 if edge in self._steps else 0
            label = int(self._label[node])
            return node, label if label >= 0 and self._has_arc(source, label) else -1

        active, state = [], _START_STATE
        for symbol in symbols:
            advanced = [
                (entry[0], *advance(*entry, symbol)) for entry in (*active, (state, 0))
            ]
            active = [(source, node) for source, node, _ in advanced if node]
            yield (last_token := max(label for _, _, label in advanced))
            state = int(self._target[last_token])

    def _has_arc(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        column = self._column[labels]
        page = self._rows[states, column // _PAGE_BITS]
        return (
            self._pages[page, (column & (_PAGE_BITS - 1)) >> 3] >> (column & 7)
        ) & 1 == 1


def _find_length_outliers(lengths: np.ndarray) -> np.ndarray:
    """Flag the few words so much longer than the rest that vectorizing them would not help."""
    long_lengths = np.sort(lengths[lengths > _LONG_WORD])
    return lengths > 2 * long_lengths[:-_STRAGGLERS].max(initial=_LONG_WORD)


class _AutomatonBuilder:
    """Builds the DFA one merge at a time.

    A state gets a transition on ``uv`` exactly when it has one on ``u`` at the time of the merge.
    To avoid updating all those states, each token reserves the columns directly after its own for
    the tokens that will extend it. Removing its transition also clears any columns still reserved.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        vocab_size = len(vocabulary.tokens)
        symbols = sorted(
            {*vocabulary.symbols.values(), *vocabulary.final_symbols.values()}
        )
        self.spellings = {symbol: (symbol,) for symbol in symbols}
        self._made = set(symbols)
        self._reserved = [1] * vocab_size
        for left, _, merged in reversed(vocabulary.merges):
            self._reserved[left] += self._reserved[merged]
        self.column, width = [0] * vocab_size, 0
        for symbol in symbols:
            self.column[symbol], width = width, width + self._reserved[symbol]
        self._pages = [(1 << _PAGE_BITS) - 1]
        self._start = (0,) * (width // _PAGE_BITS + 1)
        self._target = [self._start] * vocab_size

    def apply(self, left: int, right: int, merged: int) -> None:
        """Apply one merge rule. Unreachable merges add no transitions."""
        if merged in self._made or left not in self._made or right not in self._made:
            raise ConfigError(
                "each token must be made by one merge, before any merge uses it"
            )
        self._made.add(merged)
        left_target = self._target[left]
        page, bit = divmod(self.column[right], _PAGE_BITS)
        reachable = left in self.spellings and right in self.spellings
        if reachable and self._pages[left_target[page]] >> bit & 1:
            self.spellings[merged] = self.spellings[left] + self.spellings[right]
            self._target[merged] = self._target[right]
            self._target[left] = self._copy_without(left_target, right)
        self._reserved[left] -= self._reserved[merged]
        self.column[merged] = self.column[left] + self._reserved[left]

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each label's target state, each used state's page ids, and each page's bitmap."""
        states = {self._start: _START_STATE}
        targets = [states.setdefault(state, len(states)) for state in self._target]
        rows, used_pages = pd.factorize(np.array(list(states), np.int32).ravel())
        bits = b"".join(
            self._pages[page].to_bytes(_PAGE_BITS // 8, "little") for page in used_pages
        )
        return (
            np.array(targets, np.int32),
            rows.astype(np.int32).reshape(len(states), -1),
            np.frombuffer(bits, np.uint8).reshape(len(used_pages), -1),
        )

    def _copy_without(self, state: tuple[int, ...], label: int) -> tuple[int, ...]:
        new_state = list(state)
        page, bit = divmod(self.column[label], _PAGE_BITS)
        clear_mask = ((1 << self._reserved[label]) - 1) << bit
        while clear_mask:
            self._pages.append(self._pages[new_state[page]] & ~clear_mask)
            new_state[page] = len(self._pages) - 1
            page = page + 1
            clear_mask = clear_mask >> _PAGE_BITS
        return tuple(new_state)
