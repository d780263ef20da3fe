"""Line-by-line Python decoder of event JSON, written straight from the binding rules.

Used as the brute-force expectation for the Spark decoder.
"""

from __future__ import annotations

import decimal
import json
import re

KEYS = [
    ("userId", "user_id"),
    ("eventType", "event_type"),
    ("pageUrl", "page_url"),
    ("referrer", "referrer"),
    ("ipAddress", "ip_address"),
    ("userAgent", "user_agent"),
    ("timestamp", "ts_ms"),
    ("duration", "duration_ms"),
]
LONGS = {"timestamp", "duration"}
LO, HI = -(2**63), 2**63 - 1


class Bad(Exception):
    pass


class _Float:
    def __init__(self, text):
        self.text = text


class _Int(int):
    text: str


def _int(text):
    value = _Int(text)
    value.text = text
    return value


def _no_constants(name):
    raise Bad(name)


_DECODER = json.JSONDecoder(parse_float=_Float, parse_int=_int, parse_constant=_no_constants)


def is_blank(text: str) -> bool:
    return all(ord(c) <= 0x20 for c in text)


def _first_value(text: str, start_chars: str):
    i = 0
    while i < len(text) and text[i] in " \t\n\r":
        i += 1
    if i >= len(text) or text[i] not in start_chars:
        raise Bad("not the expected value")
    try:
        value, _ = _DECODER.raw_decode(text, i)
    except (ValueError, RecursionError) as e:
        raise Bad(str(e)) from e
    return value


def _string_field(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (_Int, _Float)):
        return v.text
    raise Bad("object or array in a string field")


def _long_field(v):
    if v is None:
        return None
    if isinstance(v, bool):
        raise Bad("boolean in a number field")
    if isinstance(v, int):
        n = v
    elif isinstance(v, _Float):
        n = int(decimal.Decimal(v.text))
    elif isinstance(v, str):
        m = re.fullmatch(r"[\x00-\x20]*([+-]?[0-9]+)[\x00-\x20]*", v)
        if not m:
            raise Bad("non-integer string")
        n = int(m.group(1))
    else:
        raise Bad("object or array in a number field")
    if not LO <= n <= HI:
        raise Bad("beyond 64 bits")
    return n


def event_of(obj) -> dict:
    if not isinstance(obj, dict):
        raise Bad("not an object")
    out = {}
    for key, name in KEYS:
        v = obj.get(key)
        out[name] = _long_field(v) if key in LONGS else _string_field(v)
    return out


def decode_line(text: str):
    """('blank', None), ('error', None) or ('event', fields)."""
    if is_blank(text):
        return "blank", None
    try:
        return "event", event_of(_first_value(text, "{"))
    except Bad:
        return "error", None


def decode_batch(text: str):
    """('bad_json' | 'empty_batch' | 'ok', [fields, ...])."""
    try:
        arr = _first_value(text, "[")
        if not isinstance(arr, list):
            raise Bad("not an array")
        events = [event_of(e) for e in arr]
    except Bad:
        return "bad_json", []
    return ("empty_batch" if not events else "ok"), events
