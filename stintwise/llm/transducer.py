"""Byte-pair encoding (BPE) merges compiled into a lazily determinised finite-state transducer.

A token sequence is a valid BPE encoding if and only if every adjacent pair of tokens is the encoding of its own bytes
(Berglund, Martens and van der Merwe, 2024). A nondeterministic transducer that guesses token boundaries and validates
each token against the previous one therefore has exactly one accepting path per input. Tracking all candidate paths
at once makes it deterministic: a state holds the pending bytes, and a token is emitted as soon as all active
candidates agree on it. Input after an emitted token is encoded independently, so a state needs no earlier context.
The maximum lookahead depends on the vocabulary, not on the text. Only the states that a corpus reaches are built.
"""

import base64
from collections.abc import Mapping
from pathlib import Path

# The pending bytes and, for each prefix length starting at 0, the last token in the encoding of that prefix.
State = tuple[bytes, tuple[int, ...]]

_NO_TOKEN = -1
_START: State = (b"", (_NO_TOKEN,))
_END_OF_PIECE = 256
_ALPHABET_SIZE = 257


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file, where each line holds a base64-encoded token and its rank, which is also its token ID."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def derive_merges(ranks: Mapping[bytes, int]) -> dict[int, tuple[int, int]]:
    """Map each multi-byte token to the pair of lower-ranked tokens that merge into it."""
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("a byte-level vocabulary must have a token for every byte")
    merges = {}
    for token, rank in ranks.items():
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            min_rank, pos = min(
                (ranks.get(left + right, rank), i)
                for i, (left, right) in enumerate(zip(parts, parts[1:]))
            )
            if min_rank >= rank:
                raise ValueError(
                    f"token {token!r} is not a merge of two earlier tokens"
                )
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        if len(parts) == 2:
            merges[rank] = (ranks[parts[0]], ranks[parts[1]])
    return merges


class MergeTransducer:
    """BPE encoder that tokenises a piece of text in a single pass over its bytes.

    Transitions are built on demand and cached. The cache is cleared when it reaches `max_transitions` entries.
    """

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        merges: Mapping[int, tuple[int, int]],
        max_transitions: int = 300_000,
    ) -> None:
        self._ranks = ranks
        self._merges = merges
        self._max_transitions = max_transitions
        self._merged = {pair: token for token, pair in merges.items()}
        self._lengths = {rank: len(token) for token, rank in ranks.items()}
        self._beginnings = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._states: list[State] = [_START]
        self._rows: dict[bytes, int] = {b"": 0}
        self._transitions: dict[int, tuple[int, tuple[int, ...]]] = {}

    def encode(self, piece: bytes) -> list[int]:
        transitions = self._transitions
        row = 0
        token_ids = []
        for symbol in (*piece, _END_OF_PIECE):
            row, emitted = transitions.get(row + symbol) or self._add_transition(
                row, symbol
            )
            token_ids += emitted
        return token_ids

    @property
    def lookahead(self) -> int:
        """The maximum number of pending bytes in any cached state."""
        return max(len(pending) for pending, _ in self._states)

    def _add_transition(self, row: int, symbol: int) -> tuple[int, tuple[int, ...]]:
        state = self._states[row // _ALPHABET_SIZE]
        if len(self._transitions) >= self._max_transitions:
            self._states, self._rows = [_START], {b"": 0}
            self._transitions.clear()
            row = self._row_of(state)
        if symbol == _END_OF_PIECE:
            next_state = _START
            emitted = self._tokens_up_to(len(state[0]), state[1])
        else:
            next_state, emitted = self._step(state, symbol)
        transition = self._transitions[row + symbol] = (
            self._row_of(next_state),
            emitted,
        )
        return transition

    def _row_of(self, state: State) -> int:
        row = self._rows.setdefault(state[0], len(self._states) * _ALPHABET_SIZE)
        if len(self._rows) > len(self._states):
            self._states.append(state)
        return row

    def _step(self, state: State, byte: int) -> tuple[State, tuple[int, ...]]:
        pending = state[0] + bytes((byte,))
        last_tokens = state[1]
        candidate_starts = {len(pending)}
        last_token = None
        for start, prev_token in enumerate(last_tokens):
            suffix = pending[start:]
            if suffix in self._beginnings:
                candidate_starts.add(start)
            if (
                last_token is None
                and suffix in self._ranks
                and self._may_follow(prev_token, self._ranks[suffix])
            ):
                last_token = self._ranks[suffix]
        last_tokens += (last_token,)
        # Backtrack from each candidate start of the current token until all paths reach a common token boundary.
        while len(candidate_starts) > 1:
            latest = max(candidate_starts)
            candidate_starts.remove(latest)
            candidate_starts.add(latest - self._lengths[last_tokens[latest]])
        boundary = candidate_starts.pop()
        return (
            pending[boundary:],
            (_NO_TOKEN, *last_tokens[boundary + 1 :]),
        ), self._tokens_up_to(boundary, last_tokens)

    def _tokens_up_to(self, end: int, last_tokens: tuple[int, ...]) -> tuple[int, ...]:
        tokens = ()
        while end:
            tokens = (last_tokens[end], *tokens)
            end -= self._lengths[last_tokens[end]]
        return tokens

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether `right` can follow `left` in a valid BPE encoding.

        Undoes the merges of both tokens in reverse order, checking that no merge across their boundary would have
        taken priority. Ties in rank go to the leftmost merge.
        """
        merges, rank_limit = self._merges, float("inf")
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left in merges and (left > right or right not in merges):
                rank_limit, left = left, merges[left][1]
            elif right in merges:
                rank_limit, right = right + 1, merges[right][0]
            else:
                return True
        return False
