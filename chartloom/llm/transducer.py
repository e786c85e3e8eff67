"""Byte-pair encoding (BPE) as a lazily determinized finite-state transducer.

Any span of an encoding between two token boundaries is the encoding of its own bytes (Berglund and van der Merwe,
2023). After reading a prefix, the only unknown is therefore where the token containing its last byte starts. Each
candidate start determines the preceding tokens. Tokens common to all candidates are emitted, and the remaining bytes
form the state. Lookahead is thus bounded by the vocabulary, regardless of input length.
"""

from os.path import commonprefix

from chartloom.llm.tokens import ID_TYPE

MAX_TRANSITIONS = 600_000
END_OF_INPUT = 256


class Transducer:
    """Encode byte strings using `ranks`, merging the lowest-ranked adjacent pair first and the leftmost on ties.

    Transitions are computed on first use and cached. The cache is cleared when full, which only affects performance.
    """

    def __init__(
        self, ranks: dict[bytes, int], most_transitions: int = MAX_TRANSITIONS
    ):
        self.ranks = ranks
        self.widths = {rank: len(token) for token, rank in ranks.items()}
        self.ids = {
            rank: rank.to_bytes(ID_TYPE.itemsize, "little") for rank in ranks.values()
        }
        self.beginnings = {
            token[:end] for token in ranks for end in range(1, len(token) + 1)
        }
        self.most_transitions = most_transitions
        self.table: dict[int, tuple[bytes, int]] = {}
        self._forget()

    def encode(self, piece: bytes) -> bytes:
        """Return the packed token ids of `piece`. A piece already in the vocabulary maps directly to its id."""
        if piece in self.ranks:
            return self.ids[self.ranks[piece]]
        get_transition, state, ids = self.table.get, 0, []
        for byte in piece:
            emitted, state = get_transition(state + byte) or self._determinise(
                state, byte
            )
            ids.append(emitted)
        ids.append(
            (
                get_transition(state + END_OF_INPUT)
                or self._determinise(state, END_OF_INPUT)
            )[0]
        )
        return b"".join(ids)

    def _forget(self) -> None:
        # State ids are spaced so that state + symbol is a unique transition key.
        self.table.clear()
        self.states, self.pending, self.merged = {b"": 0}, {0: b""}, {}

    def _determinise(self, state: int, symbol: int) -> tuple[bytes, int]:
        data = self.pending[state]
        if len(self.table) >= self.most_transitions:
            self._forget()
            state = self._state(data)
        if symbol == END_OF_INPUT:
            emitted_ids = self._merge(data)
        else:
            data += bytes([symbol])
            token_starts = [
                start for start in range(len(data)) if data[start:] in self.beginnings
            ]
            emitted_ids = (
                commonprefix([self._merge(data[:start]) for start in token_starts])
                if token_starts[0]
                else ()
            )
        transition = b"".join(map(self.ids.get, emitted_ids)), self._state(
            data[sum(map(self.widths.get, emitted_ids)) :]
        )
        self.table[state + symbol] = transition
        return transition

    def _state(self, pending: bytes) -> int:
        state = self.states.setdefault(pending, len(self.states) * (END_OF_INPUT + 1))
        self.pending[state] = pending
        return state

    def _merge(self, data: bytes) -> tuple[int, ...]:
        """Return the token ids of a short run of pending bytes, assuming no more input follows."""
        if data not in self.merged:
            tokens = [data[index : index + 1] for index in range(len(data))]
            no_merge = float("inf")
            while len(tokens) > 1:
                ranks = [
                    self.ranks.get(left + right, no_merge)
                    for left, right in zip(tokens, tokens[1:])
                ]
                if (min_rank := min(ranks)) is no_merge:
                    break
                index = ranks.index(min_rank)
                tokens[index] += tokens.pop(index + 1)
            self.merged[data] = tuple(map(self.ranks.get, tokens))
        return self.merged[data]
