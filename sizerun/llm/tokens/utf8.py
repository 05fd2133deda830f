"""Incremental UTF-8 decoding, needed because a byte-level token can end mid-character."""

_REPLACEMENT = "�"
_CONTINUATION = range(0x80, 0xC0)

# Lead bytes with a restricted second byte, to reject overlong encodings, surrogates and overflow.
_SECOND_BYTES = {
    0xE0: range(0xA0, 0xC0),
    0xED: range(0x80, 0xA0),
    0xF0: range(0x90, 0xC0),
    0xF4: range(0x80, 0x90),
}


class Utf8Decoder:
    """State machine that buffers an incomplete character and tracks the valid next bytes.

    Bytes at chunk boundaries are processed one at a time; complete characters between them are
    decoded in bulk. Each maximal invalid sequence becomes one replacement character.
    """

    def __init__(self) -> None:
        self._held = b""
        self._missing = 0
        self._allowed = _CONTINUATION

    def feed(self, data: bytes) -> str:
        """Decode a chunk of bytes, buffering any incomplete trailing character."""
        head, start = "", 0
        while self._missing and start < len(data):
            head += self._step(data[start])
            start += 1
        tail_indices = range(max(start, len(data) - 3), len(data))
        stop = next((i for i in reversed(tail_indices) if data[i] >= 0xC0), len(data))
        middle = data[start:stop].decode("utf-8", "replace")
        return head + middle + "".join(map(self._step, data[stop:]))

    def finish(self) -> str:
        """Flush the decoder, returning a replacement character if the input ended mid-character."""
        was_incomplete, self._missing = self._missing, 0
        return _REPLACEMENT if was_incomplete else ""

    def _step(self, byte: int) -> str:
        if self._missing and byte in self._allowed:
            self._held += bytes([byte])
            self._missing -= 1
            self._allowed = _CONTINUATION
            return "" if self._missing else self._held.decode()
        flushed = self.finish()
        if not 0xC2 <= byte <= 0xF4:
            return flushed + (chr(byte) if byte < 0x80 else _REPLACEMENT)
        self._held = bytes([byte])
        self._missing = 1 + (byte >= 0xE0) + (byte >= 0xF0)
        self._allowed = _SECOND_BYTES.get(byte, _CONTINUATION)
        return flushed
