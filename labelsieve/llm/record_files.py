"""Files of length-delimited binary records.

Each record is framed as: its length (8 bytes), a masked checksum of those
bytes, the data, and a masked checksum of the data. Numbers are little-endian
and the checksum is CRC-32C, so readers of this common layout can use the files.
Checksums of many records are computed together in array arithmetic.
"""

from __future__ import annotations

import numpy as np

_STRIDE = 256
_POLYNOMIAL = np.uint32(0x82F63B78)
_MASK = np.uint32(0xA282EAD8)


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), _POLYNOMIAL, np.uint32(0))
    return table


_TABLE = _byte_table()


def _apply(columns: np.ndarray, states: np.ndarray) -> np.ndarray:
    """Each state through the linear map that sends bit i to ``columns[i]``."""
    out = np.zeros_like(states)
    for bit, column in enumerate(columns):
        out ^= np.where(states >> np.uint32(bit) & np.uint32(1), column, np.uint32(0))
    return out


def _doubled_maps() -> list[np.ndarray]:
    """Maps that carry a checksum past 1, 2, 4, ... bytes of zeros."""
    bits = np.uint32(1) << np.arange(32, dtype=np.uint32)
    maps = [_TABLE[bits & np.uint32(255)] ^ (bits >> np.uint32(8))]
    for _ in range(40):
        maps.append(_apply(maps[-1], maps[-1]))
    return maps


_PAST = _doubled_maps()


def _past_zeros(states: np.ndarray, counts: np.ndarray) -> np.ndarray:
    states = states.copy()
    for power in range(int(counts.max(initial=0)).bit_length()):
        chosen = np.flatnonzero(counts >> power & 1)
        states[chosen] = _apply(_PAST[power], states[chosen])
    return states


def masked_checksums(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of ``data[bounds[i]:bounds[i + 1]]`` for each i.

    Records are laid out in strides, filled with zeros in front, which leave an
    empty checksum as it is; all strides then advance together, byte by byte.
    """
    sizes = np.diff(bounds)
    strides = np.maximum(1, -(-sizes // _STRIDE))
    ends = np.cumsum(strides) * _STRIDE
    padded = np.zeros(int(ends[-1]) if len(ends) else 0, np.uint8)
    padded[np.repeat(ends - bounds[1:], sizes) + np.arange(bounds[0], bounds[-1])] = data[bounds[0] : bounds[-1]]
    states = np.zeros(len(padded) // _STRIDE, np.uint32)
    for column in np.ascontiguousarray(padded.reshape(-1, _STRIDE).T):
        states = _TABLE[(states ^ column) & np.uint32(255)] ^ (states >> np.uint32(8))
    after = (np.repeat(np.cumsum(strides), strides) - np.arange(len(states)) - 1) * _STRIDE
    first = np.cumsum(strides) - strides
    sums = np.bitwise_xor.reduceat(_past_zeros(states, after), first) if len(first) else states
    sums = ~(sums ^ _past_zeros(np.full(len(sizes), 0xFFFFFFFF, np.uint32), sizes))
    return (sums >> np.uint32(15) | sums << np.uint32(17)) + _MASK


HEAD, TAIL = 12, 4


def framed(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Records ``data[bounds[i]:bounds[i + 1]]`` as the bytes of a file, and where each frame starts."""
    sizes = np.diff(bounds).astype("<u8")
    starts = bounds[:-1] - bounds[0] + np.arange(len(sizes)) * (HEAD + TAIL)
    out = np.zeros(int(bounds[-1] - bounds[0]) + len(sizes) * (HEAD + TAIL), np.uint8)
    lengths = sizes.view(np.uint8)
    heads = np.hstack([lengths.reshape(-1, 8), _bytes(masked_checksums(lengths, np.arange(len(sizes) + 1) * 8))])
    out[starts[:, None] + np.arange(HEAD)] = heads
    shift = starts + HEAD - bounds[:-1]
    out[np.repeat(shift, sizes.astype(np.int64)) + np.arange(bounds[0], bounds[-1])] = data[bounds[0] : bounds[-1]]
    tails = starts + HEAD + sizes.astype(np.int64)
    out[tails[:, None] + np.arange(TAIL)] = _bytes(masked_checksums(data, bounds))
    return out, starts


def unframed(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The records whose frames start at ``starts``, in one array, and their
    bounds. Raises ValueError where a checksum or a length does not fit."""
    if not len(starts):
        return data[:0], np.zeros(1, np.int64)
    heads = data[starts[:, None] + np.arange(HEAD)]
    sizes = np.ascontiguousarray(heads[:, :8]).view("<u8").ravel().astype(np.int64)
    lengths = np.ascontiguousarray(heads[:, :8]).ravel()
    if not np.array_equal(_bytes(masked_checksums(lengths, np.arange(len(starts) + 1) * 8)), heads[:, 8:]):
        raise ValueError("damaged record length")
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    tails = starts + HEAD + sizes
    if tails.max() + TAIL > len(data):
        raise ValueError("record cut short")
    records = data[np.repeat(starts + HEAD - bounds[:-1], sizes) + np.arange(bounds[-1])]
    if not np.array_equal(_bytes(masked_checksums(records, bounds)), data[tails[:, None] + np.arange(TAIL)]):
        raise ValueError("damaged record")
    return records, bounds


def _bytes(values: np.ndarray) -> np.ndarray:
    return values.astype("<u4").view(np.uint8).reshape(-1, 4)
