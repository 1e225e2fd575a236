"""Reading attributes stored as an array in PHP's serialization format."""

from __future__ import annotations

import re

_SCALAR = rb"N;|b:[01];|[irR]:[-+]?\d+;|d:(?:-?INF|NAN|[-+]?[\d.]+(?:[eE][-+]?\d+)?);"
_TOKEN = re.compile(rb'(?P<scalar>' + _SCALAR + rb')|s:(?P<length>\d+):"|(?:a|O:\d+:"[^"]*"):(?P<items>\d+):\{')


def string_attributes(raw: str) -> dict[str, str | None] | None:
    """The top-level entries with text keys; values that are no strings are None.

    Returns None unless ``raw`` is exactly one complete array. String lengths count UTF-8 bytes, so texts may
    hold quotes and braces. Of repeated keys the last counts.
    """
    data, at, found, key = raw.encode(), 0, {}, None
    left: list[int] = []  # keys and values still to come in each open array
    while left or at == 0:
        if left and left[-1] == 0:
            if data[at : at + 1] != b"}":
                return None
            left.pop()
            at += 1
            continue
        token = _TOKEN.match(data, at)
        if not token or (not left and data[:1] != b"a"):
            return None
        at, depth, text = token.end(), len(left), None
        if left:
            left[-1] -= 1
        is_key = bool(left) and left[-1] % 2 == 1
        if token["length"]:
            end = at + int(token["length"])
            if data[end : end + 2] != b'";':
                return None
            text, at = data[at:end].decode(errors="replace"), end + 2
        elif is_key and token[0][:1] != b"i":
            return None
        if token["items"]:
            left.append(2 * int(token["items"]))
        if depth == 1 and is_key:
            key = text
        elif depth == 1 and key is not None:
            found[key] = text
    return found if at == len(data) else None
