"""Keccak-256 as used for Ethereum event hashes and method ids.

Neither Spark nor the Python standard library ships Keccak with its original
padding (``hashlib.sha3_256`` uses the FIPS 202 padding byte 0x06, Ethereum
uses 0x01).  This is a compact implementation of the Keccak-f[1600]
permutation from the FIPS 202 description; the round constants and rotation
offsets are generated from their defining rules rather than tabulated.

It is only ever applied to distinct signature strings, never to data rows.
"""

from __future__ import annotations

_MASK = (1 << 64) - 1


def _round_constants() -> list[int]:
    # Output of the degree-8 LFSR x^8 + x^6 + x^5 + x^4 + 1, as in FIPS 202 3.2.5.
    state = 1
    bits = []
    for _ in range(255):
        bits.append(state & 1)
        state <<= 1
        if state & 0x100:
            state ^= 0x171
    constants = []
    for rnd in range(24):
        value = 0
        for j in range(7):
            if bits[(j + 7 * rnd) % 255]:
                value |= 1 << ((1 << j) - 1)
        constants.append(value)
    return constants


def _rotation_offsets() -> list[list[int]]:
    # FIPS 202 3.2.2: walk (x, y) -> (y, 2x + 3y) with offsets (t+1)(t+2)/2.
    offsets = [[0] * 5 for _ in range(5)]
    x, y = 1, 0
    for t in range(24):
        offsets[x][y] = ((t + 1) * (t + 2) // 2) % 64
        x, y = y, (2 * x + 3 * y) % 5
    return offsets


_RC = _round_constants()
_ROT = _rotation_offsets()
# Flat lane index i = x + 5y.  For rho and pi together: lane i moves to _PI_DST[i] rotated by _PI_ROT[i].
_PI_DST = [y + 5 * ((2 * x + 3 * y) % 5) for y in range(5) for x in range(5)]
_PI_ROT = [_ROT[x][y] for y in range(5) for x in range(5)]
_PI = list(zip(range(25), _PI_DST, _PI_ROT))


def _permute(a: list[int]) -> None:
    mask = _MASK
    for rc in _RC:
        c = [a[x] ^ a[x + 5] ^ a[x + 10] ^ a[x + 15] ^ a[x + 20] for x in range(5)]
        for x in range(5):
            r = c[(x + 1) % 5]
            d = c[(x - 1) % 5] ^ (((r << 1) | (r >> 63)) & mask)
            for y in range(0, 25, 5):
                a[x + y] ^= d
        b = [0] * 25
        for src, dst, n in _PI:
            v = a[src]
            b[dst] = ((v << n) | (v >> (64 - n))) & mask if n else v
        for y in range(0, 25, 5):
            b0, b1, b2, b3, b4 = b[y], b[y + 1], b[y + 2], b[y + 3], b[y + 4]
            a[y] = b0 ^ (~b1 & b2)
            a[y + 1] = b1 ^ (~b2 & b3)
            a[y + 2] = b2 ^ (~b3 & b4)
            a[y + 3] = b3 ^ (~b4 & b0)
            a[y + 4] = b4 ^ (~b0 & b1)
        a[0] ^= rc


def keccak256(data: bytes, pad_byte: int = 0x01) -> bytes:
    """Keccak-256 digest of ``data``; ``pad_byte=0x06`` gives SHA3-256."""
    rate = 136
    msg = bytearray(data)
    msg.append(pad_byte)
    while len(msg) % rate:
        msg.append(0)
    msg[-1] |= 0x80
    a = [0] * 25
    for off in range(0, len(msg), rate):
        for i in range(rate // 8):
            a[i] ^= int.from_bytes(msg[off + 8 * i:off + 8 * i + 8], "little")
        _permute(a)
    return b"".join(a[i].to_bytes(8, "little") for i in range(4))


def keccak256_hex(text: str) -> str:
    """``0x`` plus the 64 lower-case hex digits of Keccak-256 of UTF-8 ``text``."""
    return "0x" + keccak256(text.encode("utf-8")).hex()


def _permute_many(a) -> None:
    """The same permutation on a (25, n) uint64 array: one column per message."""
    import numpy as np

    shifts = [(np.uint64(n), np.uint64(64 - n)) for n in range(64)]
    one, sixty_three = np.uint64(1), np.uint64(63)
    for rc in _RC:
        c = [a[x] ^ a[x + 5] ^ a[x + 10] ^ a[x + 15] ^ a[x + 20] for x in range(5)]
        for x in range(5):
            r = c[(x + 1) % 5]
            d = c[(x - 1) % 5] ^ ((r << one) | (r >> sixty_three))
            a[x::5] ^= d
        b = np.empty_like(a)
        for src, dst, n in _PI:
            if n:
                left, right = shifts[n]
                b[dst] = (a[src] << left) | (a[src] >> right)
            else:
                b[dst] = a[src]
        for y in range(0, 25, 5):
            row = b[y:y + 5]
            a[y:y + 5] = row ^ (~np.roll(row, -1, axis=0) & np.roll(row, -2, axis=0))
        a[0] ^= np.uint64(rc)


def keccak256_many(messages: list[bytes]) -> list[bytes]:
    """Keccak-256 of many messages at once, vectorized across messages with numpy."""
    import numpy as np

    rate = 136
    out: list[bytes | None] = [None] * len(messages)
    by_blocks: dict[int, list[int]] = {}
    for i, m in enumerate(messages):
        by_blocks.setdefault(len(m) // rate + 1, []).append(i)
    for blocks, idx in by_blocks.items():
        padded = np.zeros((len(idx), blocks * rate), dtype=np.uint8)
        for row, i in enumerate(idx):
            m = messages[i]
            padded[row, :len(m)] = np.frombuffer(m, dtype=np.uint8)
            padded[row, len(m)] ^= 0x01
        padded[:, -1] |= 0x80
        lanes = padded.view("<u8").reshape(len(idx), blocks, rate // 8)
        a = np.zeros((25, len(idx)), dtype=np.uint64)
        for blk in range(blocks):
            a[:rate // 8] ^= lanes[:, blk, :].T
            _permute_many(a)
        digests = np.ascontiguousarray(a[:4].T).astype("<u8").tobytes()
        for row, i in enumerate(idx):
            out[i] = digests[32 * row:32 * row + 32]
    return out


def keccak256_hex_many(texts: list[str]) -> list[str]:
    return ["0x" + d.hex() for d in keccak256_many([t.encode("utf-8") for t in texts])]
