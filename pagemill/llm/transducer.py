"""A byte-level BPE tokenizer as a deterministic transducer from code points to token counts.

A state holds only what later input can still affect: a partial special token, the character class
of the current pre-token (piece), buffered characters not yet assigned to a piece, and bytes whose
tokens are not yet final. Each transition outputs the number of tokens it finalizes. The full state
space has many millions of states, so transitions are compiled lazily into a bounded cache.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from pagemill.llm.batches import GOLDEN_RATIO_64
from pagemill.llm.tokenizer import is_plain_byte_level

State = tuple[str, str, str, bytes]
START_STATE: State = ("", "", "", b"")

# End-of-text sentinel that follows the last code point.
END_SYMBOL = 0x110000

MAX_TRANSITIONS = 1 << 19

# Character classes, each identified by a sample character. Runs of one class form BPE pre-tokens.
_VISIBLE_KINDS, _WHITE = "a1!", " "
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_SYMBOL_BITS = 21
_SYMBOL_MASK = (1 << _SYMBOL_BITS) - 1
_EMPTY_SLOT = -1

# Tokenizer files encode printable bytes as themselves and map the rest to U+0100 onwards.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODEPOINT_TO_BYTE = dict(
    enumerate(sorted({*range(0x100)} - {*_PRINTABLE}), start=0x100)
)


def require_compilable(tokenizer_json: str) -> None:
    """Raise `ValueError` unless the tokenizer is a plain byte-level BPE."""
    spec = json.loads(tokenizer_json)
    special_tokens = sorted(token["content"] for token in spec["added_tokens"])
    has_prefix_conflict = any(
        token.startswith(prev) for prev, token in pairwise(special_tokens)
    )
    if has_prefix_conflict or not is_plain_byte_level(spec):
        raise ValueError(
            "only a plain byte-level BPE tokenizer compiles to a transducer"
        )


class _TransitionRules:
    """The transition function: match special tokens, pre-tokenize, then apply BPE merges."""

    def __init__(self, spec: dict):
        def to_bytes(token: str) -> bytes:
            return token.translate(_CODEPOINT_TO_BYTE).encode("latin-1")

        merges = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        self._ranks = {
            (to_bytes(left), to_bytes(right)): n
            for n, (left, right) in enumerate(merges)
        }
        tokens = map(b"".join, self._ranks)
        self._openings = {token[:n] for token in tokens for n in range(1, len(token))}
        self._specials = {token["content"] for token in spec["added_tokens"]}
        self._special_openings = {
            text[:n] for text in self._specials for n in range(len(text))
        }
        self._splitter = ByteLevel(add_prefix_space=False)
        self.forget()

    def forget(self) -> None:
        self._kinds: dict[str, str] = {}
        self._known_boundaries: dict[bytes, int] = {}

    def step(self, state: State, symbol: int) -> tuple[State, int]:
        """Consume `symbol` and return the next state and the number of tokens finalized."""
        special, run_class, buffered, pending = state
        text = special if symbol == END_SYMBOL else special + chr(symbol)
        special = "" if symbol == END_SYMBOL else self._special_ending(text)
        pieces = [""]
        for character in text[: len(text) - len(special)]:
            run_class, buffered = self._split(run_class, buffered, character, pieces)
        should_flush = symbol == END_SYMBOL or special in self._specials
        if should_flush:
            pieces[-1] += buffered[:1]
            pieces += [buffered[1:], ""]
        count = 0
        for piece in pieces[:-1]:
            count += self._boundaries(pending + piece.encode()).bit_count() - 1
            pending = b""
        if should_flush:
            return START_STATE, count + bool(special)
        pending, n_finalized = self._settle(pending + pieces[-1].encode())
        return (special, run_class, buffered, pending), count + n_finalized

    def _special_ending(self, text: str) -> str:
        while (
            text and text not in self._special_openings and text not in self._specials
        ):
            text = text[1:]
        return text

    def _split(
        self, run_class: str, buffered: str, character: str, pieces: list[str]
    ) -> tuple[str, str]:
        """Append `character` to the last piece, start a new piece with it, or buffer it."""
        char_class = self._kind(character)
        if run_class == _WHITE:
            if char_class == _WHITE:
                pieces[-1] += buffered
                return _WHITE, character
            # A run's last whitespace character is its own piece, but a space prefixes the next one.
            pieces.append(buffered)
            return self._split(
                char_class if buffered == " " else "", "", character, pieces
            )
        if buffered:
            buffered += character
            if buffered in _CONTRACTIONS:
                pieces[-1] += buffered
                return "", ""
            if any(contraction.startswith(buffered) for contraction in _CONTRACTIONS):
                return run_class, buffered
            pieces[-1] += "'"
            remainder, buffered = buffered[1:], ""
            for character in remainder:
                run_class, buffered = self._split(
                    run_class, buffered, character, pieces
                )
            return run_class, buffered
        if char_class != run_class:
            pieces.append("")
            if char_class == _WHITE or character == "'":
                return char_class, character
        pieces[-1] += character
        return char_class, ""

    def _kind(self, character: str) -> str:
        """Get the character class from the library's pre-tokenizer, to match its Unicode version."""
        if character not in self._kinds:
            split = self._splitter.pre_tokenize_str
            matches = (
                sample
                for sample in _VISIBLE_KINDS
                if len(split(sample + character)) == 1
            )
            self._kinds[character] = next(matches, _WHITE)
        return self._kinds[character]

    def _settle(self, pending: bytes) -> tuple[bytes, int]:
        """Strip and count the leading tokens of `pending` that no further input can change.

        If a token extends past the end of `pending`, the bytes before it tokenize as they would in
        isolation. Boundaries shared by all possible start offsets of that token are therefore final.
        """
        final_mask = self._boundaries(pending)
        for start in range(len(pending)):
            if pending[start:] in self._openings:
                final_mask &= self._boundaries(pending[:start])
        return pending[final_mask.bit_length() - 1 :], final_mask.bit_count() - 1

    def _boundaries(self, piece: bytes) -> int:
        """Return a bitmask of the token boundaries after BPE merges, including both ends."""
        if piece not in self._known_boundaries:
            tokens = [piece[i : i + 1] for i in range(len(piece))]
            while ranks := [
                self._ranks.get(pair, math.inf) for pair in pairwise(tokens)
            ]:
                if (min_rank := min(ranks)) == math.inf:
                    break
                i = ranks.index(min_rank)
                tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
            ends = accumulate(map(len, tokens), initial=0)
            self._known_boundaries[piece] = sum(1 << end for end in ends)
        return self._known_boundaries[piece]


class Transducer:
    """A hash table of compiled transitions, with lookups vectorized across chunks."""

    def __init__(self, tokenizer_json: str, max_transitions: int = MAX_TRANSITIONS):
        self._rules = _TransitionRules(json.loads(tokenizer_json))
        self._capacity = max_transitions
        self._slot_bits = (4 * max_transitions - 1).bit_length()
        self._keys = np.empty(1 << self._slot_bits, np.int64)
        self._values = np.empty_like(self._keys)
        self._clear()

    def run(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        entry_states: Sequence[State],
    ) -> list[tuple[State, int]]:
        """Run each span of `symbols` from its entry state; return its exit state and token count."""
        results = [(START_STATE, 0)] * len(entry_states)
        longest_first = np.argsort(-lengths)
        batch_size = max(1, self._capacity // 64)
        for batch_start in range(0, len(entry_states), batch_size):
            spans = longest_first[batch_start : batch_start + batch_size]
            state_ids = self._numbers([entry_states[span] for span in spans])
            offsets = starts[spans]
            counts = np.zeros(len(spans), np.int64)
            active_counts = np.searchsorted(
                -lengths[spans], -np.arange(lengths[spans[0]])
            )
            for step, n in enumerate(active_counts.tolist()):
                if self._n_transitions + n > self._capacity:
                    current_states = [self._states[state_id] for state_id in state_ids]
                    self._clear()
                    state_ids = self._numbers(current_states)
                transitions = self._take(
                    state_ids[:n] << _SYMBOL_BITS | symbols[step:].take(offsets[:n])
                )
                state_ids[:n] = transitions >> _SYMBOL_BITS
                counts[:n] += transitions & _SYMBOL_MASK
            for span, state_id, count in zip(
                spans.tolist(), state_ids.tolist(), counts.tolist()
            ):
                results[span] = self._states[state_id], count
        return results

    def _take(self, keys: np.ndarray) -> np.ndarray:
        """Look up transitions by linear probing, compiling them on a cache miss."""
        slots = (
            keys.view(np.uint64) * GOLDEN_RATIO_64 >> np.uint64(64 - self._slot_bits)
        ).view(np.int64)
        unresolved = np.flatnonzero(self._keys.take(slots) != keys)
        while len(unresolved):
            probe_slots = slots[unresolved]
            probe_keys = keys[unresolved]
            for i in np.flatnonzero(self._keys[probe_slots] == _EMPTY_SLOT).tolist():
                self._compile(int(probe_slots[i]), int(probe_keys[i]))
            unresolved = unresolved[self._keys[probe_slots] != probe_keys]
            slots[unresolved] = (slots[unresolved] + 1) % len(self._keys)
        return self._values.take(slots)

    def _compile(self, slot: int, key: int) -> None:
        if self._keys[slot] == _EMPTY_SLOT:
            state, count = self._rules.step(
                self._states[key >> _SYMBOL_BITS], key & _SYMBOL_MASK
            )
            self._keys[slot], self._values[slot] = (
                key,
                self._number(state) << _SYMBOL_BITS | count,
            )
            self._n_transitions += 1

    def _numbers(self, states: Sequence[State]) -> np.ndarray:
        return np.array([self._number(state) for state in states], np.int64)

    def _number(self, state: State) -> int:
        state_id = self._state_numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        return state_id

    def _clear(self) -> None:
        self._keys.fill(_EMPTY_SLOT)
        self._n_transitions = 0
        self._states: list[State] = []
        self._state_numbers: dict[State, int] = {}
        self._rules.forget()
