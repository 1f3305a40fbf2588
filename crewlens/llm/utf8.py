"""An incremental UTF-8 decoder for byte streams that may split a character across chunks."""

from __future__ import annotations

import numpy as np

# Valid range of each byte in the well-formed UTF-8 sequences defined by the Unicode standard.
_VALID_BYTE_RANGES = (
    ((0x00, 0x7F),),
    ((0xC2, 0xDF), (0x80, 0xBF)),
    ((0xE0, 0xE0), (0xA0, 0xBF), (0x80, 0xBF)),
    ((0xE1, 0xEC), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xED, 0xED), (0x80, 0x9F), (0x80, 0xBF)),
    ((0xEE, 0xEF), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xF0, 0xF0), (0x90, 0xBF), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xF1, 0xF3), (0x80, 0xBF), (0x80, 0xBF), (0x80, 0xBF)),
    ((0xF4, 0xF4), (0x80, 0x8F), (0x80, 0xBF), (0x80, 0xBF)),
)
_CONTINUATION_RANGES = {
    lead: tuple(rest)
    for (low, high), *rest in _VALID_BYTE_RANGES
    for lead in range(low, high + 1)
}

REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()


class Utf8StateMachine:
    """Streaming validator that buffers an incomplete character and tracks the valid ranges of its remaining bytes."""

    def __init__(self) -> None:
        self._held = bytearray()
        self._expected: tuple[tuple[int, int], ...] = ()

    def feed(self, chunk: bytes) -> bytes:
        """Return the characters completed by this chunk, with one replacement character per ill-formed sequence."""
        output = bytearray()
        for byte in chunk:
            if self._expected and self._expected[0][0] <= byte <= self._expected[0][1]:
                self._expected = self._expected[1:]
            else:
                output += self.finish()
                if byte not in _CONTINUATION_RANGES:
                    output += REPLACEMENT
                    continue
                self._expected = _CONTINUATION_RANGES[byte]
            self._held.append(byte)
            if not self._expected:
                output += self._held
                self._held.clear()
        return bytes(output)

    def finish(self) -> bytes:
        """End the stream, returning a replacement character if the last character is incomplete."""
        is_incomplete, self._expected = bool(self._held), ()
        self._held.clear()
        return REPLACEMENT if is_incomplete else b""


def is_complete_utf8(chunks: list[bytes]) -> np.ndarray:
    """Return a boolean mask of the chunks that are complete, valid UTF-8."""
    return np.array(
        [chunk.isascii() or Utf8StateMachine().feed(chunk) == chunk for chunk in chunks]
    )
