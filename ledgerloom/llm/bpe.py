"""Byte-level BPE encoding and decoding in numpy merge rounds.

The distinct words of many texts lie in one flat array of symbols.  Each round
looks up all neighbouring pairs by binary search in the sorted table of merges
and joins every word's lowest-ranked pair, until no pair is left.

Defined results: a null text counts as empty and has no tokens; special tokens
written out in a text become their own id; repeated rows get equal results; an
empty table gives an empty result; other columns are ignored.  A single word's
cost grows with its length times the number of different merges in it.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import pre_tokenizers

SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?{L}+| ?{N}+| ?[^\s{L}{N}]+|\s+(?!\S)|\s+"
WORDS = regex.compile(SPLIT.replace("{L}", r"\p{L}").replace("{N}", r"\p{N}"))
_NONE = np.iinfo(np.int64).max
_CACHED_WORDS = 1 << 19
_CHARS_AT_ONCE = 1 << 20


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, other bytes for U+0100 onwards.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=1)
def unknown_characters() -> tuple[str, str]:
    """Letters and numbers that `regex` knows and the ``tokenizers`` library, with older Unicode tables, takes for symbols.

    Both as ranges for a character class.
    """
    split = pre_tokenizers.ByteLevel(add_prefix_space=False)
    every = "".join(chr(i) for i in range(0x110000) if not 0xD800 <= i < 0xE000)
    classes = []
    for kind, first in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        line = first + "".join(regex.findall(kind, every))
        # The library cuts the line where known characters give way to unknown ones, and back.
        unknown = sorted(ord(c) for _, (a, b) in split.pre_tokenize_str(line)[1::2] for c in line[a:b])
        starts = [c for c, before in zip(unknown, [-1, *unknown]) if c != before + 1]
        ends = [c for c, after in zip(unknown, [*unknown[1:], -1]) if c != after - 1]
        classes.append("".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(starts, ends)))
    return classes[0], classes[1]


class ByteBpe:
    """A byte-level BPE vocabulary, from the text of a ``tokenizers`` JSON file.

    ``unknown`` is what `unknown_characters` gives.
    """

    def __init__(self, spec: bytes, unknown: tuple[str, str]):
        self._unknown = re.compile(f"[{''.join(unknown)}]") if any(unknown) else None
        letters, numbers = (rf"[\p{{{k}}}--[{u}]]" if u else rf"\p{{{k}}}" for k, u in zip("LN", unknown))
        self._older_words = regex.compile("(?V1)" + SPLIT.replace("{L}", letters).replace("{N}", numbers))
        spec = json.loads(spec)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        byte = byte_characters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [b""] * (1 + max([*vocab.values(), *special.values()]))
        for token, i in vocab.items():
            self.pieces[i] = bytes(byte[c] for c in token)
        for token, i in special.items():
            self.pieces[i] = token.encode()
        self.byte_ids = np.zeros(256, np.int64)
        for c, b in byte.items():
            self.byte_ids[b] = vocab[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        self._n = len(self.pieces)
        keys = np.array([vocab[a] * self._n + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self._keys, self._ranks = keys[order], order.astype(np.int64)
        self._merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self._special = re.compile("(%s)" % "|".join(map(re.escape, sorted(special, key=len, reverse=True)))) \
            if special else None
        self._fixed = {t: np.array([i], "<u4").tobytes() for t, i in special.items()}
        self._cache = dict(self._fixed)

    def _pair_ranks(self, symbol: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of the merge of each symbol ``at`` with the next one of its word, if there is one."""
        after = np.minimum(at + 1, len(symbol) - 1)
        key = symbol[at] * self._n + symbol[after]
        found = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        pair = (self._keys[found] == key) & (word[after] == word[at]) & (after > at)
        return np.where(pair, self._ranks[found], _NONE)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit numbers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbol = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        rank = np.empty(len(symbol), np.int64)
        stale = np.arange(len(symbol))
        done = []
        while len(symbol):
            rank[stale] = self._pair_ranks(symbol, word, stale)
            start = np.flatnonzero(np.diff(word, prepend=-1))
            low = np.repeat(np.minimum.reduceat(rank, start), np.diff(start, append=len(word)))
            gone = low == _NONE
            done.append((word[gone], symbol[gone]))
            hit = np.flatnonzero((rank == low) & ~gone)
            # In a run such as "aaa" the pairs overlap: every other one is joined, from the left.
            first = np.maximum.accumulate(np.where(np.diff(hit, prepend=-2) != 1, hit, 0))
            hit = hit[(hit - first) % 2 == 0]
            symbol[hit] = self._merged[rank[hit]]
            gone[hit + 1] = True
            changed = np.zeros(len(symbol), bool)
            changed[hit] = changed[np.maximum(hit - 1, 0)] = True
            kept = ~gone
            symbol, word, rank, stale = symbol[kept], word[kept], rank[kept], np.flatnonzero(changed[kept])
        if not done:
            return [b""] * len(words)
        word, symbol = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        ids = symbol[order].astype("<u4").tobytes()
        ends = 4 * np.cumsum(np.bincount(word, minlength=len(words)))
        return [ids[a:b] for a, b in zip(np.concatenate(([0], ends[:-1])).tolist(), ends.tolist())]

    def _words(self, text: str) -> list[str]:
        plain = text.isascii() or self._unknown is None or not self._unknown.search(text)
        words = (WORDS if plain else self._older_words).findall
        if self._special is None or not self._special.search(text):
            return words(text)
        out = []
        for i, part in enumerate(self._special.split(text)):
            out += [part] if i % 2 else words(part)
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit numbers."""
        split = [self._words(t) for t in texts]
        if len(self._cache) > _CACHED_WORDS:
            self._cache = dict(self._fixed)
        new = list(set().union(*split).difference(self._cache))
        self._cache.update(zip(new, self.merge([w.encode("utf-8") for w in new])))
        ids = self._cache.__getitem__
        return [b"".join(map(ids, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of ids as `encode` gives them; broken UTF-8 becomes U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _loaded(spec: bytes, unknown: tuple[str, str]) -> ByteBpe:
    """One vocabulary per Python worker, kept with its cache of words from task to task."""
    return ByteBpe(spec, unknown)


def _runs(texts: list[str]):
    """Slices of ``texts`` of about a million characters."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= _CHARS_AT_ONCE:
            yield texts[start:i + 1]
            start, size = i + 1, 0
    yield texts[start:]


def encode_and_decode(docs: DataFrame, vocabulary: str, tokens: bool = False) -> DataFrame:
    """Every text as token ids, and decoded again: digests of both, and the ids if ``tokens``.

    ``vocabulary`` is a ``tokenizers`` JSON file that the driver can open; its text
    travels with the tasks.
    """
    with open(vocabulary, "rb") as f:
        spec = f.read()
    unknown = unknown_characters()
    docs = docs.select("doc_id", "text")
    extra = [T.StructField("ids", T.BinaryType())] if tokens else []
    schema = T.StructType([docs.schema["doc_id"], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_sha256", T.StringType()),
                           T.StructField("decoded_sha256", T.StringType()), *extra])

    def run(batches):
        bpe = _loaded(spec, unknown)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            counts, ids_hash, text_hash, kept = [], [], [], []
            for part in _runs(texts):
                for ids in bpe.encode(part):
                    counts.append(len(ids) // 4)
                    ids_hash.append(hashlib.sha256(ids).hexdigest())
                    text_hash.append(hashlib.sha256(bpe.decode(ids).encode()).hexdigest())
                    if tokens:
                        kept.append(ids)
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()),
                       pa.array(text_hash, pa.string())] + ([pa.array(kept, pa.binary())] if tokens else [])
            yield pa.RecordBatch.from_arrays(columns, schema.names)
    return docs.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document; ``vocabulary`` defaults to one in TOKENIZER_DIR."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
