"""A plain-Python statement of the line rules, used as a brute-force check.

It follows the rules one line at a time: tokens are the line with trailing
spaces dropped, split at every single space; a host is an endpoint's text
before its last dot.  Nothing here is used by the library."""

from __future__ import annotations

import re

SIZE = re.compile(r"[+-]?[0-9]+")
INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1


def tokens(line: str) -> list[str]:
    return line.rstrip(" ").split(" ")


def host(endpoint: str | None) -> str | None:
    if endpoint is None or "." not in endpoint:
        return None
    return endpoint[: endpoint.rindex(".")]


def size(token: str | None) -> int | None:
    if token is None or not SIZE.fullmatch(token):
        return None
    v = int(token)
    return v if INT64_MIN <= v <= INT64_MAX else None


def five_parts(endpoint: str) -> bool:
    trimmed = endpoint.rstrip(".")
    return len(trimmed.split(".")) == 5 if trimmed else False


def parse(line: str) -> dict:
    t = tokens(line)

    def get(i: int) -> str | None:
        return t[i] if i < len(t) else None

    rec = {
        "line": line,
        "n_tokens": len(t),
        "tag": get(0),
        "left_endpoint": get(2),
        "direction": get(3),
        "right_endpoint": get(4),
        "left_host": host(get(2)),
        "right_host": host(get(4)),
        "n_bytes": size(get(5)),
    }
    if len(t) < 6:
        reason = "too_few_tokens"
    elif "ADU" not in t[0]:
        reason = "not_adu"
    elif not five_parts(t[2]):
        reason = "bad_left_endpoint"
    elif not five_parts(t[4]):
        reason = "bad_right_endpoint"
    elif t[3] not in ("<", ">"):
        reason = "bad_direction"
    elif rec["n_bytes"] is None:
        reason = "bad_bytes"
    else:
        reason = None
    rec["reject_reason"] = reason
    return rec
