"""Plain-Python statements of the JSON reading rules, used as brute-force checks."""

from __future__ import annotations

import json


def to_int(v):
    """(value, bad): numbers and numeric strings truncate toward zero; None reads 0."""
    if v is None:
        return 0, False
    if isinstance(v, bool):
        return None, True
    if isinstance(v, (int, float)):
        x = int(v)
    elif isinstance(v, str):
        try:
            x = int(float(v))
        except (ValueError, OverflowError):
            return None, True
    else:
        return None, True
    if not -2**31 <= x < 2**31:
        return None, True
    return x, False


def team_object(o):
    """A decoded JSON value as (teamName, teamScore, scorers), or None when malformed."""
    if not isinstance(o, dict):
        return None
    score, bad = to_int(o.get("teamScore"))
    if bad:
        return None
    name = o.get("teamName")
    if name is not None and not isinstance(name, str):
        name = json.dumps(name, separators=(",", ":"))
    scorers = o.get("scorers")
    out = None
    if scorers is not None:
        if not isinstance(scorers, list):
            return None
        out = []
        for e in scorers:
            if e is None:
                out.append(None)
                continue
            if not isinstance(e, dict):
                return None
            ints = []
            for k in ("goals", "goalAssists", "games"):
                v, bad = to_int(e.get(k))
                if bad:
                    return None
                ints.append(v)
            out.append((e.get("scorerFirstName"), e.get("scorerLastName"), *ints))
    return (name, score, out)


def team_line(line):
    """One line of team JSON; text after the first value is ignored."""
    if line is None:
        return None
    try:
        value, _ = json.JSONDecoder().raw_decode(line.lstrip())
    except ValueError:
        return None
    return team_object(value)


def string_map(body):
    """A whole document holding one object of string/null values: (ok, {key: last value})."""
    if body is None:
        return False, None
    try:
        pairs = json.loads(body, object_pairs_hook=lambda p: ("obj", p))
    except ValueError:
        return False, None
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return False, None
    out = {}
    for k, v in pairs[1]:
        if v is not None and not isinstance(v, str):
            return False, None
        out[k] = v
    return True, out


def team_array(body):
    """A document holding one JSON array of teams: None when malformed, else per-element results."""
    if body is None or not body.strip().startswith("["):
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    if not isinstance(value, list):
        return None
    return [None if e is None else team_object(e) for e in value]


def single_line(body):
    """The body's only line (one final empty piece after a trailing line feed ignored), or None."""
    if body is None:
        return None
    pieces = body.split("\n")
    if pieces and pieces[-1] == "" and len(pieces) > 1:
        pieces = pieces[:-1]
    return pieces[0] if len(pieces) == 1 and pieces[0] != "" else None
