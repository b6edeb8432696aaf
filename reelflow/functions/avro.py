"""Avro binary encoding of the wire event, as Spark column expressions.

The wire record is flat: five strings, two enums and a nullable int.  Avro
writes a string as a zig-zag varint byte length followed by UTF-8 bytes, an
enum as the zig-zag varint of its index, and the nullable int as the union
branch (0 null, 1 int) followed by the zig-zag varint of the value.  A message
is byte 0, the 4-byte big-endian schema id, then the body.

Encoding is built from JVM built-ins (bit operations, binary concatenation)
and runs inside whole-stage codegen.  Decoding is an Arrow-batched step (see below).
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import DEVICE_TYPES, EVENT_TYPES, INT32_MAX, INT32_MIN

MAX_VARINT_BYTES = 5

# (field, kind, symbols) in record order.
WIRE_FIELDS: list[tuple[str, str, list[str] | None]] = [
    ("event_id", "string", None),
    ("user_id", "string", None),
    ("movie_id", "string", None),
    ("event_type", "enum", EVENT_TYPES),
    ("timestamp", "string", None),
    ("device_type", "enum", DEVICE_TYPES),
    ("session_id", "string", None),
    ("progress_seconds", "nullable_int", None),
]


# ---- encoding ----------------------------------------------------------------------------------

def zigzag(n: Column) -> Column:
    n = n.cast("long")
    return F.when(n >= 0, n * 2).otherwise(-(n * 2) - 1)


def varint_hex(zz: Column) -> Column:
    """Hex text of the unsigned varint of a non-negative long (up to 35 bits)."""
    parts = []
    for i in range(MAX_VARINT_BYTES):
        group = F.shiftright(zz, 7 * i).bitwiseAND(F.lit(127))
        more = F.shiftright(zz, 7 * (i + 1)) > 0
        byte = F.when(more, group.bitwiseOR(F.lit(128))).otherwise(group)
        hexbyte = F.lpad(F.hex(byte), 2, "0")
        parts.append(hexbyte if i == 0 else F.when(F.shiftright(zz, 7 * i) > 0, hexbyte).otherwise(F.lit("")))
    return F.concat(*parts)


def varint_bytes(zz: Column) -> Column:
    """The varint as bytes; values of one byte, as most lengths are, come from a table."""
    one_byte = F.array(*[F.lit(bytearray([i])) for i in range(128)])
    return F.when(zz < 128, F.get(one_byte, zz.cast("int"))).otherwise(F.unhex(varint_hex(zz)))


def string_bytes(s: Column) -> Column:
    """Avro string: varint byte length, then the UTF-8 bytes as they are."""
    return F.concat(varint_bytes(zigzag(F.octet_length(s))), s.cast("binary"))


def enum_index(value: Column, symbols: list[str]) -> Column:
    """0-based index of an exact symbol, null when the value is not a member."""
    pos = F.array_position(F.array(*[F.lit(s) for s in symbols]), value)
    return F.when(pos > 0, pos - 1)


def nullable_int_bytes(n: Column) -> Column:
    return F.when(n.isNull(), F.lit(bytearray(b"\x00"))).otherwise(
        F.concat(F.lit(bytearray(b"\x02")), varint_bytes(zigzag(n))))


def header_bytes(schema_id: int) -> bytes:
    return b"\x00" + int(schema_id).to_bytes(4, "big")


def encode_wire_event(cols: dict[str, Column], schema_id: int) -> Column:
    """Framed Avro bytes of one wire event given its eight columns (timestamp as text).

    Parts are concatenated as binary: strings contribute their UTF-8 bytes
    directly and only the short varints are built through hex text.
    """
    parts = [F.lit(bytearray(header_bytes(schema_id)))]
    for name, kind, symbols in WIRE_FIELDS:
        c = cols[name]
        if kind == "string":
            parts.append(string_bytes(c))
        elif kind == "enum":
            parts.append(varint_bytes(zigzag(enum_index(c, symbols))))
        else:
            parts.append(nullable_int_bytes(c))
    return F.concat(*parts)


# ---- decoding ----------------------------------------------------------------------------------
#
# Decoding walks each message byte by byte: every field's position depends on
# the lengths before it.  Written as column expressions this needs dozens of
# dependent projections whose generated code outgrows what the JIT compiler
# handles, so decoding runs as an Arrow-batched ``mapInArrow`` step instead.
# Within a batch, numpy advances the cursors of all messages together
# (``decode_arrow_values``); ``decode_message`` is the plain per-message
# decoder, used for rare rows and as the definition the fast path must match.

# The decoding functions run in Python workers.  Pickling this module by value
# sends them with the task, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED_FIELDS = "event_id string, user_id string, movie_id string, event_type string, timestamp string, " \
                 "device_type string, session_id string, progress_seconds int, reason string"


_KINDS = [(name, 0 if kind == "string" else 1 if kind == "enum" else 2, symbols)
          for name, kind, symbols in WIRE_FIELDS]


def _read_long(buf: bytes, pos: int, end: int) -> tuple[int, int]:
    """Zig-zag varint at ``pos``: (value, next position); next position -1 when truncated."""
    shift, acc = 0, 0
    while pos < end and shift < 70:
        b = buf[pos]
        pos += 1
        acc |= (b & 0x7F) << shift
        if b < 0x80:
            return (acc >> 1) ^ -(acc & 1), pos
        shift += 7
    return 0, -1


def decode_message(value: bytes | None, schema_id: int) -> tuple[list, str | None]:
    """(eight wire values, None) for a good message, or (eight Nones, reason).

    Single-byte varints (string lengths under 64, every enum index, the
    union branch) take a fast path; longer ones go through ``_read_long``.
    """
    empty = [None] * len(WIRE_FIELDS)
    if value is None:
        return empty, "null value"
    end = len(value)
    if end == 0:
        return empty, "empty value"
    if value[0] != 0:
        return empty, "bad magic byte"
    if end < 5:
        return empty, "truncated header"
    if int.from_bytes(value[1:5], "big") != schema_id:
        return empty, "unknown schema id"
    out, pos = [], 5
    for name, kind, symbols in _KINDS:
        if pos >= end:
            return empty, f"truncated {name}"
        b = value[pos]
        if b < 0x80:
            num, pos = (b >> 1) ^ -(b & 1), pos + 1
        else:
            num, pos = _read_long(value, pos, end)
            if pos < 0:
                return empty, f"truncated {name}"
        if kind == 0:
            if num < 0 or pos + num > end:
                return empty, f"truncated {name}"
            try:
                out.append(value[pos:pos + num].decode("utf-8"))
            except UnicodeDecodeError:
                return empty, f"invalid utf-8 in {name}"
            pos += num
        elif kind == 1:
            if not 0 <= num < len(symbols):
                return empty, f"{name} index out of range"
            out.append(symbols[num])
        elif num == 0:
            out.append(None)
        elif num == 1:
            num, pos = _read_long(value, pos, end)
            if pos < 0:
                return empty, f"truncated {name}"
            if not INT32_MIN <= num <= INT32_MAX:
                return empty, f"{name} out of int range"
            out.append(num)
        else:
            return empty, f"{name} union branch out of range"
    if pos != end:
        return empty, "trailing bytes"
    return out, None


_LONG_VARINT = 9  # bytes; longer varints (only in corrupt data) take the per-row path


def _varints(data, pos, end, alive):
    """Read one zig-zag varint per alive row at ``pos``, for all rows at once.

    Returns (value, next position, truncated, too_long) as numpy arrays.
    """
    import numpy as np

    acc = np.zeros(len(pos), dtype=np.int64)
    cur = pos.copy()
    done = ~alive
    truncated = np.zeros(len(pos), dtype=bool)
    for i in range(_LONG_VARINT):
        active = ~done
        if not active.any():
            break
        short = active & (cur >= end)
        truncated |= short
        done |= short
        rows = np.nonzero(active & ~short)[0]
        b = data[cur[rows]].astype(np.int64)
        acc[rows] |= (b & 0x7F) << (7 * i)
        cur[rows] += 1
        done[rows[b < 0x80]] = True
    too_long = ~done
    value = (acc >> 1) ^ -(acc & 1)
    return value, cur, truncated, too_long


def decode_arrow_values(values, schema_id: int):
    """Decode a pyarrow binary array; returns (list of eight arrow arrays, reasons as a Python list).

    Every row's byte cursor advances in step, field by field, with numpy; the
    string fields are then cut out of the data buffer with one gather each.
    Rows with a varint longer than nine bytes, and batches with invalid UTF-8,
    are decoded by ``decode_message`` so the results and reasons are the same.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    n = len(values)
    if n == 0 or values.null_count == n:
        return _rows_fallback(values.to_pylist(), schema_id, range(n), None)
    values = values.cast(pa.binary())
    bufs = values.buffers()
    offsets = np.frombuffer(bufs[1], dtype=np.int32)[values.offset: values.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, dtype=np.uint8)
    start, end = offsets[:-1], offsets[1:]
    valid = np.asarray(values.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
    length = np.where(valid, end - start, 0)
    codes = np.zeros(n, dtype=np.int16)  # 0: no problem found yet; k: texts[k]
    texts: list[str | None] = [None]

    def unset():
        return codes == 0

    def fail(mask, text):
        mask = mask & unset()
        if mask.any():
            texts.append(text)
            codes[mask] = len(texts) - 1

    fail(~valid, "null value")
    fail(valid & (length == 0), "empty value")
    first = np.where(length > 0, data[np.minimum(start, max(len(data) - 1, 0))] if len(data) else 0, 0)
    fail(valid & (length > 0) & (first != 0), "bad magic byte")
    fail(valid & (length > 0) & (length < 5), "truncated header")
    alive = unset()
    if alive.any():
        sid = np.zeros(n, dtype=np.int64)
        for k in range(1, 5):
            idx = np.where(alive, start + k, 0)
            sid = (sid << 8) | np.where(alive, data[idx].astype(np.int64), 0)
        fail(alive & (sid != schema_id), "unknown schema id")
    slow = np.zeros(n, dtype=bool)
    pos = start + 5
    cuts, picks, nullable = {}, {}, None
    for name, kind, symbols in _KINDS:
        alive = unset() & ~slow
        fail(alive & (pos >= end), f"truncated {name}")
        alive = unset() & ~slow
        num, nxt, truncated, too_long = _varints(data, pos, end, alive)
        slow |= alive & too_long
        fail(alive & truncated, f"truncated {name}")
        alive = unset() & ~slow
        if kind == 0:
            fail(alive & ((num < 0) | (nxt + num > end)), f"truncated {name}")
            alive = unset() & ~slow
            cuts[name] = (np.where(alive, nxt, 0), np.where(alive, num, 0))
            pos = np.where(alive, nxt + num, pos)
        elif kind == 1:
            fail(alive & ((num < 0) | (num >= len(symbols))), f"{name} index out of range")
            alive = unset() & ~slow
            picks[name] = np.where(alive, num, 0)
            pos = np.where(alive, nxt, pos)
        else:
            fail(alive & (num != 0) & (num != 1), f"{name} union branch out of range")
            alive = unset() & ~slow
            has = alive & (num == 1)
            pos = np.where(alive, nxt, pos)
            val, nxt2, truncated, too_long = _varints(data, pos, end, has)
            slow |= has & too_long
            fail(has & truncated, f"truncated {name}")
            has = has & unset() & ~slow
            fail(has & ((val < INT32_MIN) | (val > INT32_MAX)), f"{name} out of int range")
            has = has & unset()
            nullable = (has, val)
            pos = np.where(has, nxt2, pos)
    alive = unset() & ~slow
    fail(alive & (pos != end), "trailing bytes")
    good = unset() & ~slow
    mask = pa.array(~good)
    arrays = []
    for name, kind, symbols in _KINDS:
        if kind == 0:
            s0, ln = cuts[name]
            ln = np.where(good, ln, 0)
            out_off = np.zeros(n + 1, dtype=np.int64)
            np.cumsum(ln, out=out_off[1:])
            total = int(out_off[-1])
            idx = np.arange(total, dtype=np.int64) - np.repeat(out_off[:-1], ln) + np.repeat(s0, ln)
            raw = data[idx] if total else np.zeros(0, dtype=np.uint8)
            if total > 2**31 - 1:
                return _rows_fallback(values.to_pylist(), schema_id, range(n), None)
            arr = pa.StringArray.from_buffers(n, pa.py_buffer(out_off.astype(np.int32).tobytes()),
                                              pa.py_buffer(raw.tobytes()))
            try:
                arr.validate(full=True)
            except pa.ArrowInvalid:
                return _rows_fallback(values.to_pylist(), schema_id, range(n), None)
            arrays.append(pc.if_else(mask, pa.scalar(None, pa.string()), arr))
        elif kind == 1:
            taken = pa.array(symbols, type=pa.string()).take(pa.array(picks[name], type=pa.int64()))
            arrays.append(pc.if_else(mask, pa.scalar(None, pa.string()), taken))
        else:
            has, val = nullable if nullable is not None else (np.zeros(n, bool), np.zeros(n, np.int64))
            ints = pa.array(np.where(has & good, val, 0).astype(np.int32), type=pa.int32())
            arrays.append(pc.if_else(pa.array(~(has & good)), pa.scalar(None, pa.int32()), ints))
    reason_list = np.array(texts, dtype=object)[codes].tolist()
    if slow.any():
        return _rows_fallback(values.to_pylist(), schema_id, np.nonzero(slow)[0], (arrays, reason_list))
    return arrays, reason_list


def _rows_fallback(pyvalues, schema_id, rows, partial):
    """Decode ``rows`` one by one and merge them into ``partial`` (or decode everything)."""
    import pyarrow as pa

    names = [f for f, _, _ in WIRE_FIELDS]
    types = [pa.int32() if name == "progress_seconds" else pa.string() for name in names]
    if partial is None:
        results = [decode_message(v, schema_id) for v in pyvalues]
        columns = list(zip(*[f for f, _ in results])) if results else [()] * len(names)
        return [pa.array(c, type=t) for c, t in zip(columns, types)], [r for _, r in results]
    arrays, reasons = partial
    columns = [a.to_pylist() for a in arrays]
    for i in rows:
        fields, reason = decode_message(pyvalues[i], schema_id)
        reasons[i] = reason
        for c, v in zip(columns, fields):
            c[i] = v
    return [pa.array(c, type=t) for c, t in zip(columns, types)], reasons


def decode_batches(batches, value_col: str, schema_id: int):
    """``mapInArrow`` body: append the decoded fields and ``reason`` to each Arrow batch."""
    import pyarrow as pa

    names = [f for f, _, _ in WIRE_FIELDS]
    for batch in batches:
        arrays, reasons = decode_arrow_values(batch.column(value_col), schema_id)
        out = list(batch.columns) + arrays + [pa.array(reasons, type=pa.string())]
        yield pa.RecordBatch.from_arrays(out, names=batch.schema.names + names + ["reason"])


def decode_wire_event(df: DataFrame, value_col: str, schema_id: int) -> DataFrame:
    """Append the eight wire fields and ``reason`` (null when the message is good) to ``df``.

    A message is good when it is non-null and non-empty, starts with byte 0
    and the given schema id, and its body decodes completely: every length
    stays inside the message, every enum index is a member, the union branch
    is 0 or 1, the int fits 32 bits, strings are valid UTF-8, and no bytes are
    left over.
    """
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    return df.mapInArrow(lambda it: decode_batches(it, value_col, schema_id), f"{schema}, {DECODED_FIELDS}")
