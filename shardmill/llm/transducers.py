"""Count tokens by compiling a BPE tokenizer with end-of-word suffixes into a cascade of deterministic transducers.

`Alphabet` normalizes and classifies characters, `PreTokenizer` marks where each pre-token starts, and `BpeMerger`
reads a pre-token's bytes and emits the number of tokens finalized by each transition.
"""

import unicodedata
from collections.abc import Iterable, Sequence
from itertools import pairwise

import numpy as np
from tokenizers import Tokenizer

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPLIT_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+", r"[\p{N}]", r"[^\s\p{L}\p{N}]+"])

# One representative per character class in the pattern: whitespace, letter, digit, other, and each literal.
_CHARACTER_CLASSES = " a0." + "".join(sorted(set("".join(CONTRACTIONS))))
SPACE, _UNSEEN = 0, 255
_STARTS_HERE, _STARTED_BEFORE = 1, 2
# A pre-token's last byte gets its own symbol because merges distinguish it from the same byte inside a word.
_LAST, _SYMBOLS = 256, 512


class Alphabet:
    """Caches each character's lowercase form and class, querying the tokenizer so that its Unicode tables apply."""

    def __init__(self, tokenizer: Tokenizer):
        self._normalize = tokenizer.normalizer.normalize_str
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._lower = np.zeros(0x110000, np.uint32)
        self._class = np.full(0x110000, _UNSEEN, np.uint8)

    def composed(self, text: str) -> str:
        """Prepare text for per-character normalization. Only İ expands when lowercased."""
        return (
            text
            if unicodedata.is_normalized("NFC", text) and "İ" not in text
            else self._normalize(text)
        )

    def read(self, composed_text: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(composed_text.encode("utf-32-le"), np.uint32)
        classes = self._class[code_points]
        if (unseen := classes == _UNSEEN).any():
            for cp in np.unique(code_points[unseen]):
                lower = self._normalize(chr(cp))
                self._lower[cp], self._class[cp] = ord(lower), _CHARACTER_CLASSES.index(
                    self._classify(lower)
                )
            classes = self._class[code_points]
        return self._lower[code_points], classes

    def _classify(self, character: str) -> str:
        if character in _CHARACTER_CLASSES:
            return character
        if not self._split(character):
            return " "
        return next(
            (sample for sample in "a." if len(self._split(sample + character)) == 1),
            "0",
        )


class PreTokenizer:
    """Vectorized transducer that implements the split pattern.

    Each chunk of text defines a map from entry state to exit state. There are few distinct maps, so composing two
    is a table lookup, and a prefix scan over them gives the state before every character.
    """

    def __init__(self):
        states = [
            " ",
            "a",
            ".",
            *sorted({contraction[:-1] for contraction in CONTRACTIONS}),
        ]
        transitions = [
            [_split_step(state, symbol) for state in states]
            for symbol in _CHARACTER_CLASSES
        ]
        class_maps = [
            tuple(states.index(next_state) for next_state, _ in row)
            for row in transitions
        ]
        maps = list(dict.fromkeys(class_maps))
        for first in maps:
            maps.extend(
                sorted({_compose(first, second) for second in class_maps} - set(maps))
            )
        self._marks = np.array(
            [[flags for _, flags in row] for row in transitions], np.uint8
        )
        self._map_of_class = np.array(
            [maps.index(state_map) for state_map in class_maps], np.uint8
        )
        self._applied = np.array(maps, np.uint8)
        self._composed = np.array(
            [[maps.index(_compose(left, right)) for right in maps] for left in maps],
            np.uint8,
        )

    def piece_starts(self, classes: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token. The text must end in whitespace."""
        flags = self._marks[classes, self._entry_states(self._map_of_class[classes])]
        starts = (flags & _STARTS_HERE).astype(bool)
        starts[:-1] |= flags[1:] >= _STARTED_BEFORE
        return starts

    def _entry_states(self, chunks: np.ndarray) -> np.ndarray:
        """Run a Blelloch scan: compose adjacent chunks in the up-sweep and propagate entry states in the down-sweep."""
        states = np.zeros(len(chunks), np.uint8)
        if len(chunks) > 1:
            left, right = chunks[:-1:2], chunks[1::2]
            states[::2] = self._entry_states(
                np.append(self._composed[left, right], chunks[2 * len(right) :])
            )
            states[1::2] = self._applied[left, states[:-1:2]]
        return states


def _compose(first: Sequence[int], second: Sequence[int]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _split_step(state: str, symbol: str) -> tuple[str, int]:
    """Return the next state and boundary flags. A state is a gap, a run of one class, or a contraction prefix."""
    if state.startswith("'"):
        if any(contraction.startswith(state + symbol) for contraction in CONTRACTIONS):
            return " " if state + symbol in CONTRACTIONS else state + symbol, 0
        if state == "'":
            return _split_step(".", symbol)
        next_state, flags = _split_step("a", symbol)
        return next_state, flags | _STARTED_BEFORE
    run_class = "a" if symbol.isalpha() else "." if symbol == "'" else symbol
    if run_class in (" ", state):
        return run_class, 0
    return {"'": "'", "0": " "}.get(symbol, run_class), _STARTS_HERE


class BpeMerger:
    """Applies BPE merges as a deterministic transducer from bytes to token counts.

    A token sequence is a word's encoding if and only if every adjacent pair is the encoding of its own bytes (Berglund
    and van der Merwe, 2023). A state is therefore a set of candidates, each holding the last complete token, the bytes
    after it, and the number of tokens not yet emitted. The full automaton is far too large to build, so transitions
    are compiled lazily and cached. The cache is cleared when it would exceed `max_transitions`.
    """

    def __init__(
        self,
        merges: Iterable[Sequence[str]],
        eow_suffix: str,
        max_transitions: int = 400_000,
    ):
        self._ranks = {(left, right): rank for rank, (left, right) in enumerate(merges)}
        self._word_end = eow_suffix
        self._max_transitions = max_transitions
        self._symbols = [
            character + suffix
            for suffix in ("", eow_suffix)
            for character in _build_byte_alphabet()
        ]
        self._tokens = {*self._symbols, *(left + right for left, right in self._ranks)}
        self._beginnings = {
            token[:end]
            for token in self._tokens
            for end in range(len(token.removesuffix(eow_suffix)))
        }
        self._transitions: dict[int, tuple[int, int]] = {}
        self._forget()

    def count(self, pre_token: bytes) -> int:
        transitions = self._transitions
        state = 0
        total = 0
        for symbol in (*pre_token[:-1], pre_token[-1] + _LAST):
            state, emitted = transitions.get(state + symbol) or self._compile(
                state, symbol
            )
            total += emitted
        return total

    def _forget(self) -> None:
        self._transitions.clear()
        self._guesses, self._states, self._neighbours, self._shared = [], {}, {}, {}
        self._state_of([("", "", 0)])

    def _state_of(self, candidates: Iterable[tuple[str, str, int]]) -> int:
        candidates = tuple(
            self._shared.setdefault(candidate, candidate) for candidate in candidates
        )
        if candidates not in self._states:
            self._states[candidates] = len(self._guesses) * _SYMBOLS
            self._guesses.append(candidates)
        return self._states[candidates]

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        candidates = self._guesses[state // _SYMBOLS]
        successors = []
        if len(self._transitions) >= self._max_transitions:
            self._forget()
            state = self._state_of(candidates)
        for previous, pending, unemitted in candidates:
            pending += self._symbols[symbol]
            if pending in self._beginnings:
                successors.append((previous, pending, unemitted))
            if pending in self._tokens and self._may_follow(previous, pending):
                successors.append((pending, "", unemitted + 1))
        emitted = min(unemitted for _, _, unemitted in successors)
        residuals = [
            (previous, pending, unemitted - emitted)
            for previous, pending, unemitted in successors
        ]
        self._transitions[state + symbol] = transition = (
            0 if symbol >= _LAST else self._state_of(residuals),
            emitted,
        )
        return transition

    def _may_follow(self, previous: str, token: str) -> bool:
        if (previous, token) not in self._neighbours:
            last_index = len(token.removesuffix(self._word_end)) - 1
            parts = [*previous, *token[:last_index], token[last_index:]]
            while ranked := [
                (self._ranks[pair], i)
                for i, pair in enumerate(pairwise(parts))
                if pair in self._ranks
            ]:
                _, i = min(ranked)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._neighbours[previous, token] = parts == (
                [previous, token] if previous else [token]
            )
        return self._neighbours[previous, token]


def _build_byte_alphabet() -> list[str]:
    """Build the byte-level BPE alphabet: printable bytes map to themselves, the rest to code points from U+0100."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        chr(b if chr(b).isprintable() and b != ord(" ") else next(fallback_code_points))
        for b in range(256)
    ]
