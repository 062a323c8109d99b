"""Plain-Python statements of the enrichment rules, used as brute-force
versions for the Spark expressions."""

from __future__ import annotations

import json


class _Dup(ValueError):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def strict_loads(text):
    """json.loads without NaN/Infinity or repeated keys; None when invalid."""
    if text is None:
        return None, False
    try:
        return json.loads(text, object_pairs_hook=_no_dups, parse_constant=_no_constants), True
    except (ValueError, TypeError, RecursionError):
        return None, False


def unwrap(status, body):
    if status != 200:
        return None, f"HTTP_{status}"
    doc, ok = strict_loads(body)
    if not ok:
        return None, "INTERNAL_ERROR"
    cands = doc.get("candidates") if isinstance(doc, dict) else None
    if not isinstance(cands, list) or not cands:
        return None, "NO_CANDIDATES"
    c0 = cands[0]
    if not isinstance(c0, dict) or "content" not in c0:
        return None, "NO_CONTENT"
    content = c0["content"]
    parts = content.get("parts") if isinstance(content, dict) else None
    if not isinstance(parts, list) or not parts:
        return None, "INTERNAL_ERROR"
    p0 = parts[0]
    text = p0.get("text") if isinstance(p0, dict) else None
    if not isinstance(text, str):
        return None, "INTERNAL_ERROR"
    return text, None


def validate(repaired):
    """(kept aspect objects or None, code) of repaired model text."""
    doc, ok = strict_loads(repaired)
    if not ok:
        return None, "JSON_ERROR"
    if not isinstance(doc, list):
        return None, "NOT_ARRAY"
    kept = [e for e in doc if isinstance(e, dict) and "aspect" in e and "polarity" in e]
    return (kept, None) if kept else (None, "NO_VALID_ASPECTS")
