"""Byte-pair encoding (BPE) as a finite-state transducer from bytes to token ids.

A token sequence is a valid BPE tokenization if and only if every adjacent pair, re-encoded in
isolation, yields the same two tokens (Berglund et al., "Constructing a BPE Tokenization DFA",
2024). A nondeterministic automaton therefore only has to guess token boundaries and validate each
token against its predecessor. Full determinisation would need far too many states, so states are
built lazily as the input reaches them.
"""

from array import array
from collections.abc import Iterable, Mapping
from itertools import pairwise
from math import inf

Tokens = tuple[bytes, ...]

START_STATE = 0


def pack_token_ids(ids: Iterable[int]) -> bytes:
    """Pack token ids as 32-bit integers, which are cheap to store and concatenate."""
    return array("i", ids).tobytes()


class MergeTransducer:
    """BPE transducer that emits a token as soon as all candidate tokenizations agree on it.

    A candidate consists of pending tokens and a prefix of the next token. A state is the set of
    viable candidates; its last candidate ends a token at the most recent byte. Lookahead depends on
    the vocabulary, not on the input length. The cached automaton is cleared and rebuilt whenever it
    reaches ``max_moves`` transitions.
    """

    def __init__(self, ranks: Mapping[bytes, int], max_moves: int = 450_000):
        self._ranks, self._max_moves = ranks, max_moves
        prefixes = (token[:end] for token in ranks for end in range(1, len(token) + 1))
        self._token_starts = {prefix: prefix for prefix in prefixes}
        # State ids are multiples of 256, so state + byte is a unique transition key.
        self._moves: dict[int, tuple[int, bytes]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Encode one match of the split pattern as packed token ids."""
        if piece in self._ranks:
            return pack_token_ids([self._ranks[piece]])
        state = START_STATE
        transitions = self._moves
        encoded = bytearray()
        for byte in piece:
            state, output = transitions.get(state + byte) or self.determinise(
                state, byte
            )
            encoded += output
        return bytes(encoded + self.final_output(state))

    def final_output(self, state: int) -> bytes:
        """Return the packed ids left to emit if the input ends in ``state``."""
        return self._finals[state >> 8]

    def determinise(self, state: int, byte: int) -> tuple[int, bytes]:
        """Build and cache one transition, returning the next state and the emitted packed ids."""
        current = self._guesses[state >> 8]
        if len(self._moves) >= self._max_moves:
            self._forget()
            state = self._state_of(current)
        symbol = bytes([byte])
        prefixes = self._token_starts
        candidates = [
            (tokens, extended)
            for tokens, prefix in zip(current[::2], current[1::2])
            if (extended := prefixes.get(prefix + symbol))
        ]
        for tokens, prefix in candidates:
            if prefix in self._ranks and self._is_stable((*tokens[-1:], prefix)):
                break
        parse, common_len = (*tokens, prefix), len(tokens)
        for other, _ in candidates:
            while other[:common_len] != parse[:common_len]:
                common_len -= 1

        candidates.append((parse, b""))
        remaining = tuple(
            part
            for tokens, prefix in candidates
            for part in (tokens[common_len:], prefix)
        )
        transition = self._moves[state + byte] = self._state_of(remaining), self._ids(
            parse[:common_len]
        )
        return transition

    def _state_of(self, candidates: tuple) -> int:
        """Get or create the state id for a flattened tuple of (tokens, prefix) candidates."""
        pending = candidates[-2]
        if pending not in self._states:
            self._states[pending] = len(self._guesses) << 8
            self._guesses.append(
                tuple(map(self._shared.setdefault, candidates, candidates))
            )
            self._finals.append(self._ids(pending))
        return self._states[pending]

    def _ids(self, tokens: Tokens) -> bytes:
        ids = pack_token_ids(map(self._ranks.get, tokens)) if tokens else b""
        return self._shared.setdefault(ids, ids)

    def _is_stable(self, tokens: Tokens) -> bool:
        """Check whether re-encoding the bytes of one or two tokens yields the same tokens."""
        stable = self._stable.get(tokens)
        if stable is None:
            parts = [bytes([byte]) for byte in b"".join(tokens)]
            while len(parts) > 1:
                ranks = [
                    self._ranks.get(left + right, inf)
                    for left, right in pairwise(parts)
                ]
                if (min_rank := min(ranks)) == inf:
                    break
                index = ranks.index(min_rank)
                parts[index : index + 2] = [parts[index] + parts[index + 1]]
            stable = self._stable[tokens] = tuple(parts) == tokens
        return stable

    def _forget(self) -> None:
        self._moves.clear()
        self._states: dict[Tokens, int] = {}
        self._guesses: list[tuple] = []
        self._finals: list[bytes] = []
        self._stable: dict[Tokens, bool] = {}
        self._shared: dict = {}
        self._state_of(((), b""))
