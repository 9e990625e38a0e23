"""Payload decoding by column: many rows of one layout at a time.

All rows lie in one byte buffer, as Arrow holds them.  Each argument is read from every row at once through numpy
offsets; only strings, byte strings and integers beyond 64 bits are rendered one by one.  A row that breaks any rule of
the encoding is left to the row-wise codec, which knows the reason, and so are layouts with arrays or tuples.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

from ledgerloom.functions.codec import parse_layout, parse_type

_BAD = 255
_NIBBLE = np.full(256, _BAD, np.uint8)
for _i, _c in enumerate(b"0123456789abcdef"):
    _NIBBLE[_c] = _NIBBLE[ord(chr(_c).upper())] = _i
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("F") + 1] += 32
_ZERO, _X, _COMMA = b"0x,"


@lru_cache(maxsize=4096)
def by_column(layout: str) -> bool:
    """Whether all arguments of a layout can be read by column."""
    keys, types, indexed = parse_layout(layout)
    return len({*keys}) == len(keys) and all(i or parse_type(t)[0] == "elem" for t, i in zip(types, indexed))


class Texts:
    """Some rows of an Arrow string column: one buffer, with where each row starts and ends."""

    def __init__(self, column: pa.Array, rows: np.ndarray):
        column = column.cast(pa.large_string())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
        self.data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
        self.start, self.end = offsets[rows], offsets[rows + 1]
        self.present = ~column.is_null().to_numpy(zero_copy_only=False)[rows]

    def window(self, at: np.ndarray | int, width: int) -> np.ndarray:
        """``width`` bytes of each row from its character ``at``; of no meaning beyond the row's end."""
        places = (self.start + at)[:, None] + np.arange(width)
        return self.data[np.minimum(places, len(self.data) - 1)]

    def hex_from(self, at: int) -> np.ndarray:
        """Which rows are '0x' and hex, with whole bytes from character ``at`` on."""
        size = self.end - self.start
        ok = self.present & (size >= at) & ((size - at) % 2 == 0) & (self.window(0, 2) == (_ZERO, _X)).all(1)
        junk = np.concatenate(([0], np.cumsum(_NIBBLE[self.data] == _BAD)))
        return ok & (junk[self.end] == junk[np.minimum(self.start + 2, self.end)])


def _strings(chars: np.ndarray) -> pa.Array:
    """Rows of ASCII characters, all of one width, as texts."""
    n, width = chars.shape
    offsets = np.arange(n + 1, dtype=np.int64) * width
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(chars)))


def _prefixed(chars: np.ndarray) -> pa.Array:
    return _strings(np.concatenate([np.broadcast_to(np.array([_ZERO, _X], np.uint8), (len(chars), 2)), chars], 1))


def _small(nibbles: np.ndarray) -> np.ndarray:
    """The last 16 hex digits of each row as one number."""
    value = np.zeros(len(nibbles), np.uint64)
    for column in nibbles[:, -16:].T:
        value = (value << np.uint64(4)) | column
    return value


def _integers(words: np.ndarray, nibbles: np.ndarray, bits: int, signed: bool) -> tuple[np.ndarray, pa.Array]:
    pad = 64 - bits // 4
    small = ~nibbles[:, :48].any(1)
    ok = ~nibbles[:, :pad].any(1)
    negative = np.zeros(len(words), bool)
    if signed:
        negative = nibbles[:, 0] >= 8
        ok = np.where(negative, (nibbles[:, :pad] == 15).all(1), ok) & ((nibbles[:, pad] >= 8) == negative)
    text = pa.array(_small(nibbles)).cast(pa.large_string())
    if small.all():
        return ok, text
    wide = np.flatnonzero(~small)
    digits = np.ascontiguousarray(words[wide]).view("S64").ravel().tolist()
    values = [str(int(d, 16) - (1 << 256) if n else int(d, 16)) for d, n in zip(digits, negative[wide].tolist())]
    source = np.arange(len(words))
    source[wide] = len(words) + np.arange(len(wide))
    return ok, pa.concat_arrays([text, pa.array(values, pa.large_string())]).take(pa.array(source))


def _static(name: str, words: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Which 64-digit words follow the padding rules of an elementary type, and their texts."""
    words = _LOWER[words]
    nibbles = _NIBBLE[words]
    if name == "address":
        return ~nibbles[:, :24].any(1), _prefixed(words[:, 24:])
    if name == "bool":
        texts = pa.array(["false", "true"], pa.large_string())
        return ~nibbles[:, :63].any(1) & (nibbles[:, 63] <= 1), texts.take(pa.array(nibbles[:, 63] & 1))
    if name.startswith("uint"):
        return _integers(words, nibbles, int(name[4:]), False)
    if name.startswith("int"):
        return _integers(words, nibbles, int(name[3:]), True)
    width = 2 * (24 if name == "function" else int(name[5:]))
    return ~nibbles[:, width:].any(1), _prefixed(words[:, :width])


def _number(texts: Texts, at: np.ndarray | int, ok: np.ndarray) -> np.ndarray:
    """The word at character ``at`` as an offset or length; rows where it can't be one leave ``ok``."""
    nibbles = _NIBBLE[texts.window(at, 64)]
    # No payload reaches 2^60 bytes.
    ok &= (texts.start + at + 64 <= texts.end) & ~nibbles[:, :49].any(1)
    return np.where(ok, _small(nibbles), 0).astype(np.int64)


def _dynamic(name: str, texts: Texts, head: int, body: int, ok: np.ndarray) -> pa.Array:
    """Texts of a ``string`` or ``bytes`` argument whose offset stands at character ``head``."""
    at = body + 2 * _number(texts, head, ok)
    ok &= texts.start + at + 64 <= texts.end
    at = np.where(ok, at, body)
    size = 2 * _number(texts, at, ok)
    ok &= texts.start + at + 64 + size <= texts.end
    out = []
    buffer = memoryview(texts.data)
    starts = texts.start + at + 64
    for i, (good, a, b) in enumerate(zip(ok.tolist(), starts.tolist(), (starts + size).tolist())):
        if not good:
            out.append(None)
            continue
        digits = str(buffer[a:b], "ascii")
        if name == "bytes":
            out.append("0x" + digits.lower())
            continue
        try:
            out.append(bytes.fromhex(digits).decode("utf-8"))
        except UnicodeDecodeError:
            ok[i] = False
            out.append(None)
    return pa.array(out, pa.large_string())


def decode_columns(layout: str, payloads: Texts, body: int, topics: Texts | None = None) -> tuple[np.ndarray, list[pa.Array]]:
    """Decode rows of one layout: which of them are sound, and one column of texts per argument.

    Arguments lie in the payload from character ``body`` on; indexed ones are topics 2 to 4.
    """
    _, types, indexed = parse_layout(layout)
    ok = payloads.hex_from(body)
    if topics is not None:
        n = 1 + sum(indexed)
        selector = topics.window(0, 66)
        ok &= topics.present & (topics.end - topics.start == 67 * n - 1)
        ok &= (selector[:, :2] == (_ZERO, _X)).all(1) & (_NIBBLE[selector[:, 2:]] != _BAD).all(1)
    head, topic = body, 67
    columns = []
    for t, is_indexed in zip(types, indexed if topics is not None else [False] * len(types)):
        node = parse_type(t)
        if is_indexed:
            raw = topics.window(topic - 1, 67)
            topic += 67
            ok &= (raw[:, :3] == (_COMMA, _ZERO, _X)).all(1) & (_NIBBLE[raw[:, 3:]] != _BAD).all(1)
            if node[0] != "elem" or node[1] in ("string", "bytes"):
                columns.append(_strings(np.where(ok[:, None], raw[:, 1:], _ZERO)))
                continue
            words = raw[:, 3:]
        elif node[1] in ("string", "bytes"):
            columns.append(_dynamic(node[1], payloads, head, body, ok))
            head += 64
            continue
        else:
            ok &= payloads.start + head + 64 <= payloads.end
            words = payloads.window(head, 64)
            head += 64
        # Rows that are not sound may hold anything.
        sound, texts = _static(node[1], np.where(ok[:, None], words, _ZERO))
        ok &= sound
        columns.append(texts)
    return ok, columns
