"""Row comparison with a tolerance for floating-point values, also inside arrays."""

from __future__ import annotations

import datetime as dt
import math


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return float(v)
    if isinstance(v, tuple):
        return tuple(_norm(x) for x in v)
    if isinstance(v, list):
        return [_norm(x) for x in v]
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(u, v, tol) for u, v in zip(x, y))
    return x == y


def same_rows(got, want, tol: float = 1e-6) -> str | None:
    """None when the two row lists match as multisets (floats within ``tol``), else a message."""
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    if len(g) != len(w):
        return f"row counts differ: {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        if not _close(a, b, tol):
            return f"{a} != {b}"
    return None
