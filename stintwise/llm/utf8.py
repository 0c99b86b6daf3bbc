"""Incremental UTF-8 decoding for byte streams whose chunks may end mid-character."""

# Decoder states, named for the input expected next. The four _AFTER_* states restrict the range of the next byte to
# reject overlong encodings, surrogates and code points above U+10FFFF.
(
    _BETWEEN,
    _ONE_MORE,
    _TWO_MORE,
    _THREE_MORE,
    _AFTER_E0,
    _AFTER_ED,
    _AFTER_F0,
    _AFTER_F4,
) = range(8)

# The well-formed byte sequences of the Unicode standard, as (state, lowest byte, highest byte, next state).
_TRANSITION_RANGES = (
    (_BETWEEN, 0xC2, 0xDF, _ONE_MORE),
    (_BETWEEN, 0xE0, 0xE0, _AFTER_E0),
    (_BETWEEN, 0xE1, 0xEC, _TWO_MORE),
    (_BETWEEN, 0xED, 0xED, _AFTER_ED),
    (_BETWEEN, 0xEE, 0xEF, _TWO_MORE),
    (_BETWEEN, 0xF0, 0xF0, _AFTER_F0),
    (_BETWEEN, 0xF1, 0xF3, _THREE_MORE),
    (_BETWEEN, 0xF4, 0xF4, _AFTER_F4),
    (_ONE_MORE, 0x80, 0xBF, _BETWEEN),
    (_TWO_MORE, 0x80, 0xBF, _ONE_MORE),
    (_THREE_MORE, 0x80, 0xBF, _TWO_MORE),
    (_AFTER_E0, 0xA0, 0xBF, _ONE_MORE),
    (_AFTER_ED, 0x80, 0x9F, _ONE_MORE),
    (_AFTER_F0, 0x90, 0xBF, _TWO_MORE),
    (_AFTER_F4, 0x80, 0x8F, _TWO_MORE),
)
_NEXT_STATE = {
    (state, byte): next_state
    for state, low, high, next_state in _TRANSITION_RANGES
    for byte in range(low, high + 1)
}
_MAX_PENDING_BYTES = 3


class Utf8StreamDecoder:
    """Streaming decoder that emits each character once it is complete and replaces invalid bytes with U+FFFD."""

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        data = self._held + chunk
        # UTF-8 is self-synchronising, so the final state depends only on the last few bytes.
        state, char_start = _BETWEEN, len(data)
        for pos in range(max(len(data) - _MAX_PENDING_BYTES, 0), len(data)):
            if state == _BETWEEN or (state, data[pos]) not in _NEXT_STATE:
                state, char_start = _BETWEEN, pos
            state = _NEXT_STATE.get((state, data[pos]), _BETWEEN)
        consumed = len(data) if state == _BETWEEN else char_start
        self._held = data[consumed:]
        return data[:consumed].decode(errors="replace")

    def close(self) -> str:
        """Flush the buffer at the end of the stream, replacing a truncated character with U+FFFD."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
