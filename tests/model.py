"""Brute-force, row-at-a-time model of the log jobs, used as the expected result in tests.

It reads JSON with Python's own parser (keeping repeated names and field
order), writes numbers in Java's double notation and escapes strings the way
Jackson does, then applies each job's rules one record at a time.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

LONG_MAX = 2**63 - 1
LONG_MIN = -(2**63)


class Pairs(list):
    """A JSON object as its list of (name, value) pairs, repeats included."""


def _no_constants(name):
    raise ValueError(name)


def load(text):
    """``(kind, value)`` with kind ``null``, ``malformed``, ``object`` or ``other``."""
    if text is None:
        return "null", None
    try:
        value = json.loads(text, object_pairs_hook=Pairs, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "malformed", None
    return ("object" if isinstance(value, Pairs) else "other"), value


def java_double(x: float) -> str:
    if x != x:
        return "NaN"
    if x in (math.inf, -math.inf):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exp = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).rstrip("0") or "0"
    point = len(digits) + exp  # digits before the decimal point
    neg = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return neg + "0." + "0" * (-point) + ds
        whole = ds[:point].ljust(point, "0")
        frac = ds[point:] or "0"
        return neg + whole + "." + frac
    return neg + ds[0] + "." + (ds[1:] or "0") + "E" + str(point - 1)


_SHORT = {"\b": "\\b", "\t": "\\t", "\n": "\\n", "\f": "\\f", "\r": "\\r", '"': '\\"', "\\": "\\\\"}


def quote(s: str) -> str:
    out = []
    for ch in s:
        if ch in _SHORT:
            out.append(_SHORT[ch])
        elif ord(ch) < 0x20:
            out.append("\\u%04X" % ord(ch))
        else:
            out.append(ch)
    return '"' + "".join(out) + '"'


def kind_of(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "decimal"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, Pairs) else "array"


def dumps(v) -> str:
    """Compact JSON; repeated names inside nested objects are kept."""
    k = kind_of(v)
    if k == "null":
        return "null"
    if k == "boolean":
        return "true" if v else "false"
    if k == "integer":
        return str(v)
    if k == "decimal":
        return java_double(v)
    if k == "string":
        return quote(v)
    if k == "object":
        return "{" + ",".join(quote(n) + ":" + dumps(x) for n, x in v) + "}"
    return "[" + ",".join(dumps(x) for x in v) + "]"


def text_of(v) -> str:
    k = kind_of(v)
    if k in ("object", "array"):
        return ""
    if k == "string":
        return v
    return dumps(v)


def collapse(pairs: Pairs) -> list[tuple[str, object]]:
    """Each name once, at its first position, with its last value."""
    order, last = [], {}
    for n, v in pairs:
        if n not in last:
            order.append(n)
        last[n] = v
    return [(n, last[n]) for n in order]


def fields_of(text):
    """``(body_kind, [(name, kind, text, json)] or None)``."""
    kind, value = load(text)
    if kind != "object":
        return kind, None
    return kind, [(n, kind_of(v), text_of(v), dumps(v)) for n, v in collapse(value)]


def render(fields) -> str:
    return "{" + ",".join(quote(n) + ":" + j for n, _, _, j in fields) + "}"


def lookup(fields, name):
    for f in fields or ():
        if f[0] == name:
            return f
    return None


def user_key(text, field="user"):
    kind, fields = fields_of(text)
    f = lookup(fields, field) if kind == "object" else None
    return "unknown" if f is None else f[2]


def as_double(text):
    t = text.strip(" \t\n\r\x0b\x0c")
    try:
        d = float(t)
    except ValueError:
        return None
    if "_" in t or t.lower() in ("nan", "inf", "+inf", "-inf", "infinity", "+infinity",
                                 "-infinity"):
        return None
    return d if math.isfinite(d) else None


def _sat(d):
    if d != d:
        return 0
    if d >= 9.223372036854775807e18:
        return LONG_MAX
    if d <= -9.223372036854775808e18:
        return LONG_MIN
    return int(d)


def as_long(field):
    """A field read as a long; None when the field is absent."""
    if field is None:
        return None
    _, kind, text, _ = field
    if kind == "integer":
        v = int(text)
        return v if LONG_MIN <= v <= LONG_MAX else _sat(float(text))
    if kind == "decimal":
        return _sat(float(text))
    if kind == "boolean":
        return 1 if text == "true" else 0
    if kind == "string":
        t = text.strip("".join(chr(i) for i in range(0x21)))
        body = t[1:] if t[:1] in "+-" else t
        if t and body.isdigit() and body.isascii():
            v = int(t)
            return v if LONG_MIN <= v <= LONG_MAX else 0
        try:
            if t.lower() in ("inf", "+inf", "-inf") or "_" in t:
                return 0
            return _sat(float(t))
        except ValueError:
            return 0
    return 0


def distinct(rows, key=("partition_id", "record_offset")):
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in key)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def arrival(r):
    return (r["broker_ts"], r["partition_id"], r["record_offset"])
