"""Reading ABI JSON text into event and function entries.

``parse_abi`` is the per-row helper behind the catalog job: it turns one ABI
text into a status and a list of entries with canonical argument types.
Everything else about the catalog (overload names, column names, signatures,
hashes, output names, gates) is computed by Spark over the parsed entries.
"""

from __future__ import annotations

import json
import re

# Elementary ABI types accepted in event and function arguments:
# bool, address, string, bytes, function, bytes1..bytes32,
# uint8..uint256 and int8..int256 in steps of 8, plus the aliases uint and int.
_ELEMENTARY = re.compile(
    r"^(bool|address|string|bytes|function|bytes([1-9]|[12][0-9]|3[0-2])|u?int(8|16|24|32|40|48|56|64|72|80|88|96|"
    r"104|112|120|128|136|144|152|160|168|176|184|192|200|208|216|224|232|240|248|256)?)$"
)
_ARRAY_SUFFIX = re.compile(r"^(\[\d*\])*$")

NULL_ABI = "null_abi"
UNREADABLE_ABI = "unreadable_abi"
UNSUPPORTED_TYPE = "unsupported_type"


class UnsupportedType(ValueError):
    pass


def canonical_type(arg: dict) -> str:
    """Canonical type string of one ABI argument object, tuples expanded."""
    raw = arg.get("type") if isinstance(arg, dict) else None
    if not isinstance(raw, str):
        raise UnsupportedType(repr(raw))
    cut = raw.find("[")
    base, suffix = (raw, "") if cut < 0 else (raw[:cut], raw[cut:])
    if not _ARRAY_SUFFIX.match(suffix):
        raise UnsupportedType(raw)
    if base == "tuple":
        comps = arg.get("components")
        if not isinstance(comps, list):
            raise UnsupportedType(raw)
        return "(" + ",".join(canonical_type(c) for c in comps) + ")" + suffix
    if not _ELEMENTARY.match(base):
        raise UnsupportedType(raw)
    if base in ("uint", "int"):
        base += "256"
    return base + suffix


def parse_abi(text: str | None) -> tuple[str | None, list[dict]]:
    """Return ``(status, entries)``; status is None when the ABI is usable.

    Each entry is ``{entry_pos, kind, raw_name, anonymous, inputs}`` with
    ``inputs`` a list of ``{name, type, indexed}``; ``name`` is the raw
    argument name ('' when unnamed) and ``type`` is canonical.
    """
    if text is None:
        return NULL_ABI, []
    try:
        doc = json.loads(text)
    except (ValueError, RecursionError):
        return UNREADABLE_ABI, []
    if not isinstance(doc, list) or not all(isinstance(e, dict) for e in doc):
        return UNREADABLE_ABI, []
    entries = []
    try:
        for pos, ent in enumerate(doc):
            kind = ent.get("type", "function")
            if kind not in ("event", "function"):
                continue
            inputs = ent.get("inputs") or []
            if not isinstance(inputs, list):
                raise UnsupportedType("inputs")
            is_event = kind == "event"
            args = []
            for arg in inputs:
                if not isinstance(arg, dict):
                    raise UnsupportedType("argument")
                name = arg.get("name")
                args.append({
                    "name": name if isinstance(name, str) else "",
                    "type": canonical_type(arg),
                    "indexed": bool(arg.get("indexed")) if is_event else False,
                })
            name = ent.get("name")
            entries.append({
                "entry_pos": pos,
                "kind": "evt" if is_event else "fn",
                "raw_name": name if isinstance(name, str) else "",
                "anonymous": bool(ent.get("anonymous")) if is_event else False,
                "inputs": args,
            })
        # JSON escapes can spell half a surrogate pair, which is no text and can't be stored.
        json.dumps(entries, ensure_ascii=False).encode("utf-8")
    except UnsupportedType:
        return UNSUPPORTED_TYPE, []
    except UnicodeEncodeError:
        return UNREADABLE_ABI, []
    return None, entries
