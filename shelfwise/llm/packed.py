"""Arrays as compressed bytes, to send many numbers in one row."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(*arrays: np.ndarray, level: int = 3) -> bytes:
    """Arrays of one dimension as compressed bytes; `unpack` needs their types.

    First bytes of all numbers come first, then all second bytes, and so on, as high
    bytes are mostly alike.
    """
    sizes = np.array([len(a) for a in arrays], np.int64)
    planes = [np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T.tobytes() for a in arrays]
    return zstandard.compress(b"".join([sizes.tobytes(), *planes]), level)


def unpack(data: bytes, *types: type | str) -> list[np.ndarray]:
    raw = zstandard.decompress(data)
    sizes, at, out = np.frombuffer(raw, np.int64, len(types)), 8 * len(types), []
    for n, kind in zip(sizes.tolist(), types, strict=True):
        width = np.dtype(kind).itemsize
        out.append(np.ascontiguousarray(np.frombuffer(raw, np.uint8, n * width, at).reshape(width, n).T).view(kind).ravel())
        at += n * width
    return out
