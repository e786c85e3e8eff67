"""Incrementally decode UTF-8 from chunks, such as tokens, that may end mid-character."""

CONTINUATION_RANGE = (0x80, 0xBF)

# Well-formed sequences per the Unicode Standard: a lead byte range and the range of each continuation byte.
SEQUENCES = (
    ((0xC2, 0xDF), (CONTINUATION_RANGE,)),
    ((0xE0, 0xE0), ((0xA0, 0xBF), CONTINUATION_RANGE)),
    ((0xE1, 0xEC), (CONTINUATION_RANGE, CONTINUATION_RANGE)),
    ((0xED, 0xED), ((0x80, 0x9F), CONTINUATION_RANGE)),
    ((0xEE, 0xEF), (CONTINUATION_RANGE, CONTINUATION_RANGE)),
    ((0xF0, 0xF0), ((0x90, 0xBF), CONTINUATION_RANGE, CONTINUATION_RANGE)),
    ((0xF1, 0xF3), (CONTINUATION_RANGE, CONTINUATION_RANGE, CONTINUATION_RANGE)),
    ((0xF4, 0xF4), ((0x80, 0x8F), CONTINUATION_RANGE, CONTINUATION_RANGE)),
)
CONTINUATIONS_BY_LEAD_BYTE = {
    lead_byte: ranges
    for (low, high), ranges in SEQUENCES
    for lead_byte in range(low, high + 1)
}
MAX_PENDING_BYTES = 3


class Utf8Decoder:
    """Incremental decoder that emits each character as soon as it is complete, and U+FFFD for invalid sequences."""

    def __init__(self):
        self.held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the text completed by `chunk`, buffering any incomplete trailing character.

        The decoder state is the ranges of the continuation bytes still expected. Any lead byte resets it, so the last
        few bytes determine the state, and everything before the incomplete character can be decoded in bulk.
        """
        data = self.held + chunk
        expected = ()
        pending_length = 0
        for byte in data[-MAX_PENDING_BYTES:]:
            if expected and expected[0][0] <= byte <= expected[0][1]:
                expected = expected[1:]
                pending_length = pending_length + 1
            else:
                expected = CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                pending_length = 1
        complete_length = len(data) - pending_length if expected else len(data)
        self.held = data[complete_length:]
        return data[:complete_length].decode(errors="replace")

    def finish(self) -> str:
        """Flush and reset the decoder, returning U+FFFD if the stream ended mid-character."""
        is_truncated, self.held = bool(self.held), b""
        return "\N{REPLACEMENT CHARACTER}" * is_truncated
