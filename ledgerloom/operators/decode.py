"""Bulk payload decoding over rows that each carry their entry's layout.

The join to the catalog happens in Spark; only the columns decoding needs
cross into Python, as Arrow batches.  Rows of one layout are decoded together,
column by column.  Few rows of a layout, layouts with arrays or tuples and
payloads that break the encoding are decoded row by row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerloom.functions import codec
from ledgerloom.functions.columnar import Texts, by_column, decode_columns

ARGS_TYPE = T.MapType(T.StringType(), T.StringType())
_ARROW_ARGS = pa.map_(pa.string(), pa.string())
#: From so many rows of a layout in a batch on, decoding by column pays.
ROWS_BY_COLUMN = 24


def decode_row(kind: str, layout: str, topics: str | None, payload: str | None) -> tuple[dict | None, str | None]:
    """The arguments of one log or call, or the reason why it does not decode."""
    try:
        return codec.decode_event(layout, topics, payload) if kind == "evt" else codec.decode_call(layout, payload), None
    except codec.DecodeError as err:
        return None, err.reason
    except (ArithmeticError, RecursionError, ValueError):
        # Whatever a sender put into the payload, the row stays and the job goes on.
        return None, codec.UNDECODABLE


class _Arguments:
    """Argument maps of a batch, gathered in any order."""

    def __init__(self, rows: int):
        self.sizes = np.zeros(rows, np.int64)
        self.missing = np.zeros(rows, bool)
        self.parts = []     # (rows, argument, key, texts)
        self.maps = []      # (row, arguments)

    def add(self, rows: np.ndarray, keys: list[str], columns: list[pa.Array]) -> None:
        self.sizes[rows] = len(keys)
        self.parts += [(rows, i, *part) for i, part in enumerate(zip(keys, columns))]

    def add_row(self, row: int, args: dict | None) -> None:
        if args is None:
            self.missing[row] = True
        else:
            self.sizes[row] = len(args)
            self.maps.append((row, args))

    def to_arrow(self) -> pa.Array:
        offsets = np.concatenate(([0], np.cumsum(self.sizes)))
        source, key_of = np.zeros(offsets[-1], np.int64), np.zeros(offsets[-1], np.int64)
        keys, texts, n = [], [], 0
        for rows, i, key, column in self.parts:
            source[offsets[rows] + i] = n + np.arange(len(rows))
            key_of[offsets[rows] + i] = len(keys)
            keys.append(key)
            texts.append(column)
            n += len(rows)
        alone = [(offsets[row] + i, *item) for row, args in self.maps for i, item in enumerate(args.items())]
        if alone:
            places, names, values = zip(*alone)
            source[list(places)] = n + np.arange(len(alone))
            key_of[list(places)] = len(keys) + np.arange(len(alone))
            keys += names
            texts.append(pa.array(values, pa.large_string()))
        items = pa.concat_arrays(texts or [pa.array([], pa.large_string())]).take(pa.array(source)).cast(pa.string())
        missing = np.append(self.missing, False)
        return pa.MapArray.from_arrays(pa.array(offsets.astype(np.int32), mask=missing),
                                       pa.array(keys, pa.string()).take(pa.array(key_of)), items)


def decode_batch(kind: str, layouts: pa.Array, payloads: pa.Array, topics: pa.Array | None) -> tuple[pa.Array, pa.Array]:
    """The argument maps of all rows of a batch, and the reasons of those that do not decode."""
    args, errors = _Arguments(len(layouts)), [None] * len(layouts)
    coded = layouts.dictionary_encode()
    code = coded.indices.to_numpy()
    order = np.argsort(code, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(code[order])) + 1):
        if not len(rows):
            continue
        layout = coded.dictionary[int(code[rows[0]])].as_py()
        if len(rows) >= ROWS_BY_COLUMN and by_column(layout):
            sound, columns = decode_columns(layout, Texts(payloads, rows), 2 if kind == "evt" else 10,
                                            Texts(topics, rows) if kind == "evt" else None)
            kept = pa.array(np.flatnonzero(sound))
            args.add(rows[sound], codec.parse_layout(layout)[0], columns if sound.all() else [c.take(kept) for c in columns])
            rows = rows[~sound]
        for i in rows.tolist():
            values, errors[i] = decode_row(kind, layout, topics[i].as_py() if kind == "evt" else None, payloads[i].as_py())
            args.add_row(i, values)
    return args.to_arrow(), pa.array(errors, pa.string())


def decode_first_fit(rows: DataFrame) -> DataFrame:
    """Decode logs whose layout is not certain under the first of their ``layouts`` that fits.

    ``payload``, ``topics`` and ``layouts`` give way to ``args``, ``fit`` (the place of the layout used, from 1) and
    ``decode_error``, the reason of the layout that came closest if none fits.
    """
    keep = [c for c in rows.columns if c not in ("layouts", "payload", "topics")]
    schema = T.StructType([rows.schema[c] for c in keep] + [
        T.StructField("args", ARGS_TYPE), T.StructField("fit", T.IntegerType()), T.StructField("decode_error", T.StringType())])

    def run(batches):
        for batch in batches:
            layouts, topics, payloads = batch["layouts"], batch["topics"], batch["payload"]
            args = pa.nulls(len(layouts), _ARROW_ARGS)
            fit, errors = np.zeros(len(layouts), np.int32), np.full(len(layouts), codec.TOPIC_COUNT, object)
            choices = pc.list_value_length(layouts).to_numpy(zero_copy_only=False)
            # Each pass tries one more layout on the rows that are left.
            for n in range(max(choices, default=0)):
                rest = np.flatnonzero((fit == 0) & (choices > n))
                at = pa.array(rest)
                found, reasons = decode_batch("evt", pc.list_element(layouts.take(at), n), payloads.take(at), topics.take(at))
                reasons = np.array(reasons.to_pylist(), object)
                good = np.equal(reasons, None)
                source = np.arange(len(layouts))
                source[rest[good]] = len(layouts) + np.flatnonzero(good)
                args = pa.concat_arrays([args, found]).take(pa.array(source))
                fit[rest[good]] = n + 1
                closer = ~good & (reasons != codec.TOPIC_COUNT)
                errors[rest[closer]] = reasons[closer]
            failed = fit == 0
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep), args, pa.array(fit, mask=failed),
                 pa.array([e if f else None for e, f in zip(errors, failed)], pa.string())], schema.names)
    return rows.mapInArrow(run, schema)


def decode_rows(rows: DataFrame, kind: str) -> DataFrame:
    """Decode ``payload`` (and ``topics`` for events) with each row's ``layout``.

    All other columns pass through; ``args`` and ``decode_error`` are added.
    """
    keep = [c for c in rows.columns if c not in ("layout", "payload", "topics")]
    fields = [rows.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField("args", ARGS_TYPE), T.StructField("decode_error", T.StringType())])

    def run(batches):
        for batch in batches:
            decoded = decode_batch(kind, batch["layout"], batch["payload"], batch["topics"] if kind == "evt" else None)
            yield pa.RecordBatch.from_arrays([batch[c] for c in keep] + [*decoded], names=keep + ["args", "decode_error"])
    return rows.mapInArrow(run, schema)
