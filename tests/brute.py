"""Plain-Python reference computations over small tables, for tests only.

They share only the per-value helpers (ABI parsing, Keccak, payload codec)
with the library; selection, naming, matching, reconciliation and every
aggregation are written out here independently.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict

import pyarrow.parquet as pq
from ledgerloom.functions.abi import parse_abi
from ledgerloom.functions.keccak import keccak256_hex


def load(root: str, name: str) -> list[dict]:
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def sha(text):
    return None if text is None else hashlib.sha256(text.encode("utf-8")).hexdigest()


def distinct_pairs(meta):
    return sorted({(m["contract_address"].lower(), m["abi"]) for m in meta}, key=lambda p: (p[0], p[1] or ""))


def log_counts(logs):
    counts = defaultdict(int)
    for r in logs:
        counts[r["address"].lower()] += 1
    return counts


def selected_pairs(meta, logs, min_logs=5):
    counts = log_counts(logs)
    return [p for p in distinct_pairs(meta) if counts.get(p[0], 0) >= min_logs]


def _overloads(entries):
    taken = {"evt": set(), "fn": set()}
    names = []
    for e in entries:
        t = taken[e["kind"]]
        name = e["raw_name"]
        if name in t:
            k = 0
            while f"{name}{k}" in t:
                k += 1
            name = f"{name}{k}"
        t.add(name)
        names.append(name)
    return names


def _columns(entry):
    cols, seen = [], set()
    for i, a in enumerate(entry["inputs"]):
        if a["name"] == "":
            base = f"inp_inp_{i}" if entry["kind"] == "fn" else f"inp_arg{i}"
        else:
            base = "inp_" + a["name"]
        col = base + f"_{i}" if base.lower() in seen else base
        seen.add(col.lower())
        cols.append(col)
    return cols


def catalog(pairs, namespace="core", limit=255):
    """``(entries, rejects)``; entries carry everything the jobs publish."""
    entries, rejects = [], []
    for address, abi in pairs:
        status, parsed = parse_abi(abi)
        if status:
            rejects.append((address, sha(abi), None, status))
            continue
        names = _overloads(parsed)
        for e, name in zip(parsed, names):
            sig = e["raw_name"] + "(" + ",".join(a["type"] for a in e["inputs"]) + ")"
            h = keccak256_hex(sig)
            view = f"{namespace}_{address}_{e['kind']}_{name}"
            json_args = [{"name": a["name"] or (f"inp_{i}" if e["kind"] == "fn" else f"arg{i}"),
                          "type": a["type"], "indexed": a["indexed"]} for i, a in enumerate(e["inputs"])]
            entries.append({
                "contract_address": address, "abi_hash": sha(abi), "kind": e["kind"], "entry_pos": e["entry_pos"],
                "raw_name": e["raw_name"], "name": name, "signature": sig,
                "selector": h if e["kind"] == "evt" else h[:10], "anonymous": e["anonymous"],
                "n_inputs": len(e["inputs"]), "inputs": e["inputs"], "columns": _columns(e),
                "inputs_json": json.dumps(json_args, ensure_ascii=False, separators=(",", ":")),
                "view_name": view, "name_bytes": len(view.encode("utf-8")),
            })
    by_pair = defaultdict(list)
    for e in entries:
        by_pair[(e["contract_address"], e["abi_hash"])].append(e)
    skipped = {k for k, es in by_pair.items() if max(e["name_bytes"] for e in es) > limit}
    rejects += [(a, h, None, "name_too_long") for a, h in skipped]
    kept = [e for e in entries if (e["contract_address"], e["abi_hash"]) not in skipped]
    first = {}
    published = []
    for e in sorted(kept, key=lambda e: (e["abi_hash"], e["entry_pos"])):
        key = (e["contract_address"], e["view_name"].lower())
        if key in first:
            rejects.append((e["contract_address"], e["abi_hash"], e["entry_pos"], "name_clash"))
        else:
            first[key] = e
            published.append(e)
    return entries, rejects, skipped, published


def _layout(e):
    return json.dumps([[c[4:], a["type"], a["indexed"]] for c, a in zip(e["columns"], e["inputs"])])


def _by_selector(published, kind):
    out = {}
    for e in sorted(published, key=lambda e: (e["abi_hash"], e["entry_pos"])):
        if e["kind"] == kind and not (kind == "evt" and e["anonymous"]):
            out.setdefault((e["contract_address"], e["selector"]), e)
    return out
