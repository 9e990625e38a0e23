"""Decoding a known argument layout with built-in Spark expressions.

When the entry is fixed at planning time (a typed view of one event or
function), every argument becomes a Column over the hex payload, so the
decode runs inside the JVM and pushes nothing through Python.  Elementary
types (address, bool, bytesN, function, intN, uintN), ``string`` /
``bytes`` and one-level arrays of static elementary types are expressed
here.  A layout with tuples or nested arrays falls back to the Arrow-batched
codec for that entry.

Exact integers: values below 2^64 use ``conv``; below 2^120 a
``decimal(38,0)`` product; wider values fold eight 32-bit chunks into nine
base-10^9 limbs with ``aggregate``.  Negative ``intN`` values are rendered
from their two's complement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.codec import head_size, parse_type
from ledgerloom.operators.decode import decode_rows

HEX_DIGITS = r"^[0-9a-fA-F]*\z"
TOPIC = r"^0x[0-9a-fA-F]{64}\z"
_ZEROS = "0" * 64
_FS = "f" * 64
_BASE = 10 ** 9


def _static_elem(node) -> bool:
    return node[0] == "elem" and node[1] not in ("string", "bytes")


def supported(args: list[dict]) -> bool:
    """Whether every argument of the layout has an expression decoder here.

    Elementary types, ``string``/``bytes`` and one-level arrays of static
    elementary types are; indexed arguments of any type are (a static one is
    read from its topic, any other is the topic itself).
    """
    for a in args:
        node = parse_type(a["type"])
        if a.get("indexed") or node[0] == "elem":
            continue
        if node[0] == "array" and _static_elem(node[1]):
            continue
        return False
    return True


def _zeros(n: int) -> Column:
    return F.lit(_ZEROS[:n])


def _limb_pass(limbs: Column, mult: int, carry0: Column) -> Column:
    init = F.struct(F.array().cast("array<long>").alias("out"), carry0.cast("long").alias("carry"))

    def step(acc, limb):
        t = limb * F.lit(mult).cast("long") + acc["carry"]
        rem = t % F.lit(_BASE)
        # Exact integer division: the difference is a multiple of the base.
        carry = ((t - rem).cast("decimal(20,0)") / F.lit(_BASE).cast("decimal(10,0)")).cast("long")
        return F.struct(F.array_append(acc["out"], rem).alias("out"), carry.alias("carry"))

    return F.aggregate(limbs, init, step)["out"]


def _wide_dec(word: Column, add_one: bool) -> Column:
    chunks = F.transform(F.sequence(F.lit(0), F.lit(7)),
                         lambda j: F.conv(F.substring(word, 1, 64).substr(j * 8 + 1, F.lit(8)), 16, 10).cast("long"))
    zero_limbs = F.array(*[F.lit(0).cast("long") for _ in range(9)])
    limbs = F.aggregate(chunks, zero_limbs, lambda acc, c: _limb_pass(acc, 1 << 32, c))
    if add_one:
        limbs = _limb_pass(limbs, 1, F.lit(1))
    text = F.array_join(F.transform(F.reverse(limbs), lambda x: F.lpad(x.cast("string"), 9, "0")), "")
    return F.regexp_replace(text, "^0+(?=.)", "")


def unsigned_dec(word: Column, add_one: bool = False) -> Column:
    """Exact base-10 text of a 64-digit lower-case hex word (plus one when asked)."""
    low = F.conv(F.substring(word, 49, 16), 16, 10)
    mid = (F.conv(F.substring(word, 35, 14), 16, 10).cast("decimal(38,0)")
           * F.lit(str(1 << 64)).cast("decimal(38,0)") + low.cast("decimal(38,0)"))
    if add_one:
        small = (low.cast("decimal(38,0)") + 1).cast("string")
        mid = mid + 1
    else:
        small = low
    return (F.when(F.substring(word, 1, 48) == _zeros(48), small)
            .when(F.substring(word, 1, 34) == _zeros(34), mid.cast("string"))
            .otherwise(_wide_dec(word, add_one)))


def _complement(word: Column) -> Column:
    return F.translate(word, "0123456789abcdef", "fedcba9876543210")


def static_value(type_name: str, word: Column) -> tuple[Column, Column]:
    """``(ok, value)`` for one elementary static type read from a lower-case hex word."""
    if type_name == "address":
        return F.substring(word, 1, 24) == _zeros(24), F.concat(F.lit("0x"), F.substring(word, 25, 40))
    if type_name == "bool":
        ok = (F.substring(word, 1, 63) == _zeros(63)) & F.substring(word, 64, 1).isin("0", "1")
        return ok, F.when(F.substring(word, 64, 1) == "1", "true").otherwise("false")
    if type_name.startswith("uint"):
        pad = 64 - int(type_name[4:]) // 4
        ok = F.lit(True) if pad == 0 else F.substring(word, 1, pad) == _zeros(pad)
        return ok, unsigned_dec(word)
    if type_name.startswith("int"):
        bits = int(type_name[3:])
        pad = 64 - bits // 4
        lead = F.substring(word, pad + 1, 1)
        if pad == 0:
            ok = F.lit(True)
        else:
            ok = (((F.substring(word, 1, pad) == _zeros(pad)) & lead.isin(*"01234567"))
                  | ((F.substring(word, 1, pad) == F.lit(_FS[:pad])) & lead.isin(*"89abcdef")))
        negative = F.substring(word, 1, 1).isin(*"89abcdef")
        if bits <= 64:
            value = F.conv(F.substring(word, 49, 16), 16, -10)
        else:
            value = F.when(negative, F.concat(F.lit("-"), unsigned_dec(_complement(word), add_one=True))).otherwise(
                unsigned_dec(word))
        return ok, value
    width = 24 if type_name == "function" else int(type_name[5:])
    ok = F.lit(True) if width == 32 else F.substring(word, 2 * width + 1, 64) == _zeros(64 - 2 * width)
    return ok, F.concat(F.lit("0x"), F.substring(word, 1, 2 * width))


class _Payload:
    """Bounds-checked reads from a hex payload column (no ``0x``)."""

    def __init__(self, hex_col: Column):
        self.hex = F.lower(hex_col)
        self.nbytes = (F.length(hex_col) / 2).cast("long")

    def word(self, pos: Column | int) -> Column:
        pos = F.lit(pos) if isinstance(pos, int) else pos
        return self.hex.substr(pos * 2 + 1, F.lit(64))

    def fits(self, pos: Column | int, size: Column | int = 32) -> Column:
        pos = F.lit(pos) if isinstance(pos, int) else pos
        size = F.lit(size) if isinstance(size, int) else size
        return (pos + size) <= self.nbytes

    def uint_at(self, pos: Column | int) -> tuple[Column, Column]:
        """A word used as an offset or length: ``(small_enough, value)``."""
        w = self.word(pos)
        small = F.substring(w, 1, 48) == _zeros(48)
        value = F.conv(F.substring(w, 49, 16), 16, 10).try_cast("decimal(20,0)")
        # Any offset or length beyond 2^40 bytes cannot fit a payload; capping keeps the
        # bounds arithmetic below far from long overflow.
        fits_long = small & (value <= F.lit((1 << 40)).cast("decimal(20,0)"))
        return self.fits(pos) & fits_long, F.when(fits_long, value.cast("long"))

    def dynamic(self, head: int, type_name: str) -> tuple[Column, Column]:
        ok_off, off = self.uint_at(head)
        ok_len, n = self.uint_at(off)
        body = self.hex.substr((off + 32) * 2 + 1, n * 2)
        ok = ok_off & self.fits(off) & ok_len & self.fits(off + 32, n)
        if type_name == "bytes":
            return ok, F.concat(F.lit("0x"), body)
        text = F.unhex(body).cast("string")
        return ok & F.coalesce(F.is_valid_utf8(text), F.lit(False)), text


def _array(payload: _Payload, elem: str, start: Column, n: Column) -> tuple[Column, Column]:
    """``n`` consecutive words of type ``elem`` from byte ``start`` as a JSON array of texts."""
    fits = F.coalesce((n >= 0) & payload.fits(start, n * 32), F.lit(False))
    idx = F.when(n > 0, F.sequence(F.lit(0).cast("long"), (n - 1).cast("long"))).otherwise(
        F.array().cast("array<bigint>"))
    ok = F.when(fits, F.forall(idx, lambda j: static_value(elem, payload.word(start + j * 32))[0])).otherwise(
        F.lit(False))
    value = F.to_json(F.transform(idx, lambda j: static_value(elem, payload.word(start + j * 32))[1]))
    return ok, value


def _decode_plain(payload: _Payload, args: list[dict]) -> list[tuple[Column, Column]]:
    out = []
    head = 0
    for a in args:
        node = parse_type(a["type"])
        if node[0] == "array":
            elem, length = node[1][1], node[2]
            if length is None:
                ok_off, off = payload.uint_at(head)
                ok_len, n = payload.uint_at(off)
                ok, value = _array(payload, elem, off + 32, n)
                out.append((ok_off & payload.fits(off) & ok_len & ok, value))
            else:
                ok, value = _array(payload, elem, F.lit(head).cast("long"), F.lit(length).cast("long"))
                out.append((ok, value))
        elif node[1] in ("string", "bytes"):
            out.append(payload.dynamic(head, node[1]))
        else:
            ok, value = static_value(node[1], payload.word(head))
            out.append((payload.fits(head) & ok, value))
        head += head_size(node)
    return out


def _valid_hex(text: Column, start: int) -> Column:
    body = F.substr(text, F.lit(start + 1))
    return (F.coalesce(text.startswith("0x"), F.lit(False)) & (F.length(text) >= start)
            & (F.length(body) % 2 == 0) & body.rlike(HEX_DIGITS))


def _apply(df: DataFrame, args: list[dict], oks: list[Column], values: list[Column], row_ok: Column) -> DataFrame:
    ok_all = row_ok
    for ok in oks:
        ok_all = ok_all & F.coalesce(ok, F.lit(False))
    df = df.withColumn("_ok", ok_all)
    cols = [F.when(F.col("_ok"), v).alias(a["column"]) for a, v in zip(args, values)]
    return df.select("*", *cols).withColumn("decode_error", F.when(~F.col("_ok"), F.lit("undecodable"))).drop("_ok")


def _fallback(df: DataFrame, args: list[dict], kind: str, payload_col: str) -> DataFrame:
    from ledgerloom.operators.catalog import layout_json
    rows = df.withColumn("layout", F.lit(layout_json(args))).withColumn("payload", F.col(payload_col))
    if kind == "fn":
        rows = rows.drop("topics")
    out = decode_rows(rows, kind)
    return out.select("*", *[F.element_at("args", a["column"][4:]).alias(a["column"]) for a in args]).drop("args")


def decode_event_columns(logs: DataFrame, args: list[dict]) -> DataFrame:
    """Add one ``inp_*`` column per argument (null when the log does not decode)."""
    if not supported(args):
        return _fallback(logs, args, "evt", "data")
    indexed = [a for a in args if a["indexed"]]
    plain = [a for a in args if not a["indexed"]]
    topics = F.when(F.col("topics") == "", F.array().cast("array<string>")).otherwise(F.split("topics", ","))
    payload = _Payload(F.substr("data", F.lit(3)))
    row_ok = (F.size(topics) == 1 + len(indexed)) & _valid_hex(F.col("data"), 2)
    plain_iter = iter(_decode_plain(payload, plain))
    oks, values, t = [], [], 1
    for a in args:
        if a["indexed"]:
            topic = F.get(topics, t)
            t += 1
            node = parse_type(a["type"])
            fmt = F.coalesce(topic.rlike(TOPIC), F.lit(False))
            if node[0] == "elem" and node[1] not in ("string", "bytes"):
                ok, value = static_value(node[1], F.lower(F.substring(topic, 3, 64)))
                oks.append(fmt & ok)
                values.append(value)
            else:
                oks.append(fmt)
                values.append(topic)
        else:
            ok, value = next(plain_iter)
            oks.append(ok)
            values.append(value)
    return _apply(logs, args, oks, values, row_ok)


def decode_call_columns(calls: DataFrame, args: list[dict]) -> DataFrame:
    """Add one ``inp_*`` column per argument decoded from ``input`` after its selector."""
    if not supported(args):
        return _fallback(calls, args, "fn", "input")
    payload = _Payload(F.substr("input", F.lit(11)))
    pairs = _decode_plain(payload, args)
    return _apply(calls, args, [p[0] for p in pairs], [p[1] for p in pairs], _valid_hex(F.col("input"), 10))
