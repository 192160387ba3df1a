"""Pack many short strings or small numbers into a single value to reduce shuffle size.

A shuffled row stores an offset, a length and padding per string, which take more space than a short
code. It also stores eight bytes per number, although most counts and sums need only one or two.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.functions.columns import quoted
from claimsieve.operators.vectors import as_matrix, pickle_module_by_value

_PACKED = "_packed"

# Each number has a 4-bit type tag: 0 to 7 for an integer of that many bytes, or one of these.
_DOUBLE, _NULL = 8, 9
_BYTE_MASKS = np.arange(8) < np.arange(_NULL + 1)[:, None] % _NULL


def pack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Concatenate string columns with `|`, encoding null as `%`, `%` as `%0` and `|` as `%1`."""
    escape_sql = "text -> replace(replace(text, '%', '%0'), '|', '%1')"
    pack_sql = f"array_join(transform(array({', '.join(map(quoted, columns))}), {escape_sql}), '|', '%')"
    return df.withColumn(_PACKED, F.expr(pack_sql)).drop(*columns)


def unpack_texts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the columns packed by `pack_texts`, appending them after the existing columns."""
    unescape_sql = (
        "text -> replace(replace(if(text = '%', NULL, text), '%1', '|'), '%0', '%')"
    )
    values = F.expr(rf"transform(split({_PACKED}, r'\|'), {unescape_sql})")
    unpacked_columns = {
        name: F.expr(f"{_PACKED}[{i}]") for i, name in enumerate(columns)
    }
    return df.withColumn(_PACKED, values).withColumns(unpacked_columns).drop(_PACKED)


def pack_numbers(name: str, width: int) -> Column:
    """Losslessly encode a column of arrays of `width` doubles as binary."""
    return _apply_arrow_udf(name, width, _to_bytes, "binary")


def unpack_numbers(name: str, width: int) -> Column:
    """Decode the output of `pack_numbers` back into arrays of doubles."""
    return _apply_arrow_udf(name, width, _from_bytes, "array<double>")


def _apply_arrow_udf(
    name: str, width: int, func: Callable[[pa.Array, int], pa.Array], return_type: str
) -> Column:
    def apply_null_safe(column: pa.Array) -> pa.Array:
        is_valid = column.is_valid().to_numpy(zero_copy_only=False)
        return func(column.drop_null(), width).take(
            pa.array(is_valid.cumsum() - 1, mask=~is_valid)
        )

    return F.arrow_udf(apply_null_safe, return_type)(quoted(name))


def _to_bytes(arrays: pa.Array, width: int) -> pa.Array:
    values = as_matrix(arrays, width).astype("<f8", copy=False)
    is_uint = (values == np.floor(values)) & (values < 2**56) & ~np.signbit(values)
    words = np.where(
        is_uint, np.where(is_uint, values, 0).astype("<u8"), values.view("<u8")
    )
    tags = np.where(is_uint, (np.frexp(values)[1] + 7) // 8, _DOUBLE).astype("u1")
    tags.flat[arrays.flatten().is_null().to_numpy(zero_copy_only=False)] = _NULL
    padded_tags = np.pad(tags, [(0, 0), (0, width % 2)])
    row_bytes = np.hstack(
        [padded_tags[:, ::2] * 16 + padded_tags[:, 1::2], words.view("u1")]
    )
    mask = _row_byte_mask(tags)
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(row_bytes[mask])]
    return pa.Array.from_buffers(pa.binary(), len(arrays), buffers)


def _from_bytes(packed: pa.Array, width: int) -> pa.Array:
    rows = packed.to_pylist()
    header_size = (width + 1) // 2
    headers = np.frombuffer(b"".join(row[:header_size] for row in rows), "u1")
    tags = np.column_stack(np.divmod(headers, 16)).reshape(len(rows), 2 * header_size)[
        :, :width
    ]
    row_bytes = np.zeros((len(rows), header_size + 8 * width), "u1")
    row_bytes[_row_byte_mask(tags)] = np.frombuffer(b"".join(rows), "u1")
    words = row_bytes[:, header_size:].copy().view("<u8")
    values = np.where(tags == _DOUBLE, words.view("<f8"), words).ravel()
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(
        offsets, pa.array(values, mask=(tags == _NULL).ravel())
    )


def _row_byte_mask(tags: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes to serialize: the tag header and the bytes each value needs."""
    num_rows, width = tags.shape
    payload_mask = _BYTE_MASKS.take(tags, axis=0).reshape(num_rows, 8 * width)
    return np.hstack([np.ones((num_rows, (width + 1) // 2), bool), payload_mask])


pickle_module_by_value(__name__)
