"""Byte-pair encoding as a finite-state transducer.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair of tokens. A
nondeterministic transducer can therefore encode by traversing the vocabulary trie, guessing where each token ends,
and validating it against the previous token. The subset construction makes this deterministic: a state is the set of
active hypotheses, and a transition emits their common token prefix. A hypothesis is pruned within the length of the
longest token, and the merges bound how far back hypotheses can diverge, so the lookahead does not grow with the input
(Berglund, Martens and van der Merwe, 2024).

The full transducer is far too large to build, so transitions are computed lazily on first use.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping, Sequence
from itertools import pairwise

# Each hypothesis takes two entries: its packed tokens that are complete but not yet emitted, followed by the
# trie node of its partial token.
Guesses = Sequence[bytes | int]

_TOKEN_BYTES = 4
_START_STATE = 0
_NO_MERGE_RANK = float("inf")


class Transducer:
    """Encodes byte strings using a rank table, in which a token's rank is both its id and its merge priority.

    Caches up to about ``capacity`` transitions. When full, the cache is cleared and rebuilt on demand.
    """

    def __init__(self, ranks: Mapping[bytes, int], capacity: int = 300_000):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self._capacity = capacity
        self._parts = _recover_merges(ranks)
        self._merged = {pair: token for token, pair in self._parts.items()}
        self._children: dict[int, int] = {}
        self._token_at: dict[int, int] = {}
        for token_bytes, token in ranks.items():
            if len(token_bytes) == 1 or token in self._parts:
                node = 0
                for byte in token_bytes:
                    node = self._children.setdefault(
                        node << 8 | byte, len(self._children) + 1
                    )
                self._token_at[node] = token
        self._transitions: dict[int, tuple[int, bytes]] = {}
        self._forget()

    @property
    def state_count(self) -> int:
        """The number of states currently cached."""
        return len(self._guesses)

    def encode(self, piece: bytes) -> bytes:
        """Return the token ids of a piece, packed as 32-bit integers."""
        state = _START_STATE
        emitted = []
        transitions = self._transitions
        for byte in piece:
            state, tokens = transitions.get(state | byte) or self._determinise(
                state, byte
            )
            emitted.append(tokens)
        emitted.append(self._endings[state >> 8])
        return b"".join(emitted)

    def _forget(self) -> None:
        # State ids are multiples of 256, so that a state and a byte pack into a single key.
        self._states: dict[Guesses, int] = {(): _START_STATE}
        self._guesses: list[Guesses] = [()]
        self._endings: list[bytes] = [b""]
        self._packed: dict[bytes, bytes] = {}
        self._transitions.clear()

    def _determinise(self, state: int, byte: int) -> tuple[int, bytes]:
        children, prev_hypotheses, hypotheses = (
            self._children,
            self._guesses[state >> 8],
            [],
        )
        for i in range(0, len(prev_hypotheses), 2):
            if node := children.get(prev_hypotheses[i + 1] << 8 | byte):
                hypotheses += prev_hypotheses[i], node
        hypotheses += self._endings[state >> 8], children[byte]
        common_prefix = hypotheses[0]
        for completed in hypotheses[2::2]:
            while not completed.startswith(common_prefix):
                common_prefix = common_prefix[:-_TOKEN_BYTES]
        if common_prefix:
            hypotheses[::2] = [
                completed[len(common_prefix) :] for completed in hypotheses[::2]
            ]

        cache_full = len(self._transitions) >= self._capacity
        if cache_full:
            self._forget()
        transition = self._states.get(tuple(hypotheses)) or self._new_state(
            hypotheses
        ), self._shared(common_prefix)
        if not cache_full:
            self._transitions[state | byte] = transition
        return transition

    def _new_state(self, hypotheses: list[bytes | int]) -> int:
        hypotheses[::2] = map(self._shared, hypotheses[::2])
        state = len(self._guesses) << 8
        self._guesses.append(tuple(hypotheses))
        self._endings.append(self._shared(self._ending(hypotheses)))
        self._states[self._guesses[-1]] = state
        return state

    def _shared(self, tokens: bytes) -> bytes:
        return self._packed.setdefault(tokens, tokens)

    def _ending(self, hypotheses: Guesses) -> bytes:
        """Return the tokens to emit at end of input, from the one hypothesis that ends in a valid token."""
        for i in range(0, len(hypotheses), 2):
            completed = hypotheses[i]
            token = self._token_at.get(hypotheses[i + 1])
            if token is None:
                continue
            if not completed or self._may_follow(
                int.from_bytes(completed[-_TOKEN_BYTES:], sys.byteorder), token
            ):
                return completed + token.to_bytes(_TOKEN_BYTES, sys.byteorder)
        raise AssertionError("Every byte string has an encoding.")

    def _may_follow(self, left: int, right: int) -> bool:
        """Undo both tokens' merges in reverse order and check that no merge across their boundary takes priority."""
        merged = self._merged
        parts = self._parts
        limit = _NO_MERGE_RANK
        while merged.get((left, right), _NO_MERGE_RANK) >= limit:
            if left in parts and (left > right or right not in parts):
                limit, left = left, parts[left][1]
            elif right in parts:
                # Equal-rank merges apply left to right, so the one across the boundary takes priority.
                limit, right = right + 1, parts[right][0]
            else:
                return True
        return False


def _recover_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each token reachable by merging to the pair of tokens it is merged from."""
    merges = {}
    for token_bytes, token in ranks.items():
        parts, max_rank = [token_bytes[i : i + 1] for i in range(len(token_bytes))], -1
        while len(parts) > 2:
            rank, i = min(
                (ranks.get(a + b, _NO_MERGE_RANK), i)
                for i, (a, b) in enumerate(pairwise(parts))
            )
            if rank == _NO_MERGE_RANK:
                break
            parts[i : i + 2], max_rank = [parts[i] + parts[i + 1]], max(max_rank, rank)
        if len(parts) == 2:
            if max_rank > token:
                raise ValueError(
                    f"Token {token} ranks before a token that it is merged from."
                )
            merges[token] = ranks[parts[0]], ranks[parts[1]]
    return merges
