"""Plain-Python versions of the request and topic rules, written from the
rules' wording, used only to check the Spark jobs on small tables."""

from __future__ import annotations

import json
import re
import urllib.parse

NUMBER = re.compile(r"\s*[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|inf|infinity|nan)\s*", re.I | re.ASCII)
INTEGER = re.compile(r"[ \t\n\r\f\v]*([+-]?[0-9]+)[ \t\n\r\f\v]*", re.ASCII)

ROUTES = {
    "purchase_sword": ["purchase_a_sword", "{color}", "{quantity}"],
    "purchase_horse": ["purchase_a_horse", "{speed}", "{size}", "{quantity}"],
    "guild": ["guild", "{action}"],
}


def integer(text):
    if text is None:
        return None
    m = INTEGER.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def route_of(path):
    p = path.split("?", 1)[0]
    if p == "/":
        return "default", {}
    segs = p.split("/")
    for name, pattern in ROUTES.items():
        if len(segs) != len(pattern) + 1 or segs[0] != "":
            continue
        params, ok = {}, True
        for seg, pat in zip(segs[1:], pattern):
            if pat.startswith("{"):
                if seg == "":
                    ok = False
                params[pat[1:-1]] = seg
            elif seg != pat:
                ok = False
        if ok:
            return name, params
    return None, {}


def _num(s):
    return NUMBER.fullmatch(s) is not None


def _neg(s):
    return float(s.strip()) < 0


def classify(method, path):
    """(route, reason or None, decoded params)."""
    route, raw = route_of(path)
    if route is None:
        return None, "not_found", {}
    allowed = ("GET", "HEAD") if route == "default" else ("POST",)
    if method.upper() not in allowed:
        return route, "method_not_allowed", {}
    params = {k: urllib.parse.unquote(v) for k, v in raw.items()}
    if route == "purchase_horse":
        if params["size"].lower() not in ("small", "medium", "large"):
            return route, "bad_size", params
        for f in ("speed", "quantity"):
            if not _num(params[f]):
                return route, f"{f}_not_numeric", params
            if _neg(params[f]):
                return route, f"{f}_negative", params
    if route == "guild" and params["action"].lower() not in ("join", "leave"):
        return route, "bad_action", params
    return route, None, params


def header_map(lines):
    out: dict[str, list[str]] = {}
    for line in lines or []:
        if ":" not in line:
            continue
        name, value = line.split(":", 1)
        name = "-".join(w[:1].upper() + w[1:].lower() for w in name.strip().split("-"))
        out.setdefault(name, []).append(value.strip())
    return {k: ", ".join(v) for k, v in out.items()}


def event_of(route, params, headers):
    ev = {"event_type": route}
    for k, v in params.items():
        ev[k] = v.lower() if k in ("size", "action") else v
    ev.update(header_map(headers))
    return ev


def outcome(route, reason, params):
    if reason:
        return reason
    return {"default": "default", "purchase_sword": "sword_purchased", "purchase_horse": "horse_purchased",
            "guild": {"join": "guild_joined", "leave": "guild_left"}.get(params.get("action", "").lower())}[route]


# --- topic messages ------------------------------------------------------

def _text(v):
    """A JSON value as the text a string field holds."""
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def load(raw):
    """The top-level object of a message, with the last value of a repeated
    key; None when not an object."""
    if raw is None:
        return None
    text = raw.strip()
    for candidate in (text, re.sub(r"'", '"', text) if text.startswith("{'") else None):
        if candidate is None:
            continue
        try:
            obj, _end = json.JSONDecoder(parse_float=lambda s: float(s), parse_int=int).raw_decode(candidate)
        except ValueError:
            continue
        if isinstance(obj, dict):
            return obj
        return None
    return None


def parse(raw):
    """As ``load``, with non-string values as their JSON text."""
    obj = load(raw)
    return None if obj is None else {k: _text(v) for k, v in obj.items()}


def disposition(obj):
    if obj is None:
        return "malformed"
    et = obj.get("event_type")
    if et is None:
        return "missing_event_type"
    return {"purchase_sword": "sword_purchases", "purchase_horse": "horse_purchases",
            "guild": "guild_actions"}.get(et, "unrouted")
