"""Incremental UTF-8 decoding of chunks that may end in the middle of a character."""

_READY, _BROKEN = "ready", "broken"

# Well-formed byte sequences per the Unicode standard: (state, min byte, max byte, next state).
_TRANSITION_RANGES = (
    (_READY, 0x00, 0x7F, _READY),
    (_READY, 0xC2, 0xDF, "one more"),
    (_READY, 0xE0, 0xE0, "after E0"),
    (_READY, 0xE1, 0xEC, "two more"),
    (_READY, 0xED, 0xED, "after ED"),
    (_READY, 0xEE, 0xEF, "two more"),
    (_READY, 0xF0, 0xF0, "after F0"),
    (_READY, 0xF1, 0xF3, "three more"),
    (_READY, 0xF4, 0xF4, "after F4"),
    ("one more", 0x80, 0xBF, _READY),
    ("two more", 0x80, 0xBF, "one more"),
    ("three more", 0x80, 0xBF, "two more"),
    ("after E0", 0xA0, 0xBF, "one more"),
    ("after ED", 0x80, 0x9F, "one more"),
    ("after F0", 0x90, 0xBF, "two more"),
    ("after F4", 0x80, 0x8F, "two more"),
)
_TRANSITIONS = {
    (state, byte): next_state
    for state, min_byte, max_byte, next_state in _TRANSITION_RANGES
    for byte in range(min_byte, max_byte + 1)
}


class Utf8StreamDecoder:
    """Emits each character as soon as it is complete, replacing invalid bytes with U+FFFD."""

    def __init__(self):
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        buffer = self._held + chunk
        # An incomplete character has at most three bytes, so only the last three need scanning.
        state, char_start = _READY, len(buffer)
        for index in range(max(len(buffer) - 3, 0), len(buffer)):
            if (_READY, buffer[index]) in _TRANSITIONS:
                state, char_start = _READY, index
            state = _TRANSITIONS.get((state, buffer[index]), _BROKEN)
        decode_end = len(buffer) if state in (_READY, _BROKEN) else char_start
        self._held = buffer[decode_end:]
        return buffer[:decode_end].decode(errors="replace")

    def finish(self) -> str:
        """Flush any buffered bytes and reset the decoder for a new stream."""
        remaining, self._held = self._held, b""
        return remaining.decode(errors="replace")
