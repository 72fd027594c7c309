"""XXH64 of many byte spans at once."""

from __future__ import annotations

import numpy as np

_U = np.uint64
_P1, _P2, _P3, _P4, _P5 = map(_U, (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << _U(bits)) | (x >> _U(64 - bits))


def _round(state, lane):
    return _rotate(state + lane * _P2, 31) * _P1


def _at(data: np.ndarray, kind: str) -> np.ndarray:
    """The little-endian number that begins at each byte; ``data`` is padded behind."""
    return np.ndarray(len(data) - 8, kind, data, strides=(1,))


def xxh64_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """The unsigned XXH64 of ``data[start:end]`` for each span."""
    data = np.concatenate([data, np.zeros(9, np.uint8)])
    eight, four = _at(data, "<u8"), _at(data, "<u4")
    length = (end - start).astype(np.int64)
    at = start.astype(np.int64)
    h = np.full(len(at), (seed + int(_P5)) % 2**64, _U)

    long = np.flatnonzero(length >= 32)
    if len(long):
        pos, left = at[long], length[long]
        starts = (seed + int(_P1) + int(_P2), seed + int(_P2), seed, seed - int(_P1))
        state = [np.full(len(long), s % 2**64, _U) for s in starts]
        live = np.arange(len(long))
        while len(live):
            p = pos[live]
            for k in range(4):
                state[k][live] = _round(state[k][live], eight[p + 8 * k])
            pos[live] += 32
            left[live] -= 32
            live = live[left[live] >= 32]
        merged = _rotate(state[0], 1) + _rotate(state[1], 7) + _rotate(state[2], 12) + _rotate(state[3], 18)
        for s in state:
            merged = (merged ^ _round(_U(0), s)) * _P1 + _P4
        h[long] = merged
        at[long] = pos
    h += length.astype(_U)

    left = end - at
    live = np.flatnonzero(left >= 8)
    while len(live):
        p = at[live]
        h[live] = _rotate(h[live] ^ _round(_U(0), eight[p]), 27) * _P1 + _P4
        at[live] = p + 8
        live = live[end[live] - at[live] >= 8]
    live = np.flatnonzero(end - at >= 4)
    p = at[live]
    h[live] = _rotate(h[live] ^ (four[p].astype(_U) * _P1), 23) * _P2 + _P3
    at[live] = p + 4
    for _ in range(3):
        live = np.flatnonzero(end > at)
        p = at[live]
        h[live] = _rotate(h[live] ^ (data[p].astype(_U) * _P5), 11) * _P1
        at[live] = p + 1
    h = (h ^ (h >> _U(33))) * _P2
    h = (h ^ (h >> _U(29))) * _P3
    return h ^ (h >> _U(32))
