"""Plain-Python statement of the request routing and JSON decoding rules, used to check the Spark jobs row by row."""

from __future__ import annotations

import json
import re
from urllib.parse import unquote, unquote_plus

INT_RE = re.compile(r"\A[+-]?[0-9]+\Z")
LONG_MIN, LONG_MAX = -(1 << 63), (1 << 63) - 1
INT_MIN, INT_MAX = -(1 << 31), (1 << 31) - 1


def _decode(text: str, plus_is_space: bool = True):
    if re.search(r"%(?![0-9A-Fa-f]{2})", text):
        return None
    try:
        raw = unquote_plus(text, errors="strict") if plus_is_space else unquote(text, errors="strict")
    except UnicodeDecodeError:
        return None
    return raw


def params(query: str) -> list[tuple]:
    out = []
    for piece in query.split("&"):
        if piece == "":
            continue
        k, _, v = piece.partition("=")
        out.append((_decode(k), _decode(v)))
    return out


def first_param(query: str, name: str):
    for k, v in params(query):
        if k == name:
            return True, v
    return False, None


def integer(text):
    if text is None or not INT_RE.match(text):
        return None
    v = int(text)
    return v if LONG_MIN <= v <= LONG_MAX else None


class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def parse_one(body):
    if body is None:
        return None, "missing body"
    try:
        return json.loads(body, object_pairs_hook=_no_dups, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c))), None
    except (ValueError, _Dup):
        return None, "malformed JSON"


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def decode(body, fields):
    """fields: (json name, kind, required); returns (valid, values list, error)."""
    v, err = parse_one(body)
    if err:
        return False, [None] * len(fields), err
    if not isinstance(v, dict):
        return False, [None] * len(fields), "not a JSON object"
    values = []
    for name, kind, required in fields:
        if name not in v:
            if required:
                return False, [None] * len(fields), f"missing {name}"
            values.append(None)
            continue
        m = v[name]
        ok = isinstance(m, str) if kind == "string" else (_is_int(m) and INT_MIN <= m <= INT_MAX)
        if not ok:
            return False, [None] * len(fields), f"{name} is not a JSON {kind}"
        values.append(m)
    return True, values, None


GUITAR_FIELDS = [("make", "string", True), ("model", "string", True), ("quantity", "int", False)]
PLAYER_FIELDS = [("nickname", "string", True), ("characterClass", "string", True), ("level", "int", True)]


def route_guitar(method, uri, body):
    path, sep, query = uri.partition("?")
    has_id, id_s = first_param(query, "id")
    _, q_s = first_param(query, "quantity")
    _, stock = first_param(query, "inStock")
    out = dict(command=None, status=404, id=None, quantity=None, in_stock=None, make=None, model=None)
    if method == "POST" and path == "/api/guitar/inventory":
        i, q = integer(id_s), integer(q_s)
        out.update(command="add_quantity", status=200 if i is not None and q is not None else 400)
        if out["status"] == 200:
            out.update(id=i, quantity=q)
    elif method == "GET" and path == "/api/guitar/inventory":
        s = stock.lower() if stock is not None else None
        out.update(command="stock_filter", status=200 if s in ("true", "false") else 400)
        if out["status"] == 200:
            out["in_stock"] = s == "true"
    elif method == "GET" and path == "/api/guitar" and query == "":
        out.update(command="list_guitars", status=200)
    elif method == "GET" and path == "/api/guitar" and has_id:
        i = integer(id_s)
        out.update(command="find_guitar", status=200 if i is not None else 400)
        if i is not None:
            out["id"] = i
    elif method == "POST" and path == "/api/guitar":
        ok, (make, model, qty), _ = decode(body, GUITAR_FIELDS)
        out.update(command="create_guitar", status=200 if ok else 400)
        if ok:
            out.update(make=make, model=model, quantity=qty if qty is not None else 0)
    return out


def route_player(method, uri, body):
    path, sep, query = uri.partition("?")
    out = dict(command=None, status=404, nickname=None, character_class=None, level=None)
    under = path == "/api/player" or path.startswith("/api/player/")
    root = path in ("/api/player", "/api/player/")
    rest = path[len("/api/player/"):] if path.startswith("/api/player/") else None
    segs = rest.split("/") if rest is not None else []
    if method == "GET" and len(segs) == 2 and _decode(segs[0], False) == "class" and segs[1] != "":
        c = _decode(segs[1], False)
        out.update(command="players_by_class", status=200 if c is not None else 400, character_class=c)
    elif method == "GET" and rest is not None and rest != "" and "/" not in rest:
        n = _decode(rest, False)
        out.update(command="find_player", status=200 if n is not None else 400,
                   nickname=n)
    elif method == "GET" and root and first_param(query, "nickname")[0]:
        n = first_param(query, "nickname")[1]
        out.update(command="find_player", status=200 if n is not None else 400, nickname=n)
    elif method == "GET" and root:
        out.update(command="list_players", status=200)
    elif method in ("POST", "DELETE") and under:
        ok, (nick, cls, level), _ = decode(body, PLAYER_FIELDS)
        out.update(command="add_player" if method == "POST" else "remove_player",
                   status=200 if ok else 400)
        if ok:
            out.update(nickname=nick, character_class=cls, level=level)
    elif under and method not in ("GET", "POST", "DELETE"):
        out.update(status=405)
    return out


def routed_log(log_rows, host, route):
    """One routed command per req_id of ``host``, in req_id order."""
    seen = {}
    for r in log_rows:
        if r["host"] == host:
            seen[r["req_id"]] = r
    return [(k, route(seen[k]["method"], seen[k]["uri"], seen[k]["body"])) for k in sorted(seen)]


def replay_guitars(guitars, commands):
    """Sequential inventory: returns (final dict id -> row, creates, history, lookups)."""
    inv = {g["id"]: dict(g) for g in guitars}
    next_id = max(inv, default=-1) + 1
    creates, history, lookups = [], [], []
    for req_id, c in commands:
        if c["status"] != 200:
            continue
        if c["command"] == "create_guitar":
            g = dict(id=next_id, make=c["make"], model=c["model"], quantity=c["quantity"])
            inv[next_id] = g
            creates.append((req_id, next_id, c["make"], c["model"], c["quantity"]))
            history.append((req_id, next_id, c["quantity"]))
            next_id += 1
        elif c["command"] == "add_quantity":
            if c["id"] in inv:
                inv[c["id"]]["quantity"] += c["quantity"]
                history.append((req_id, c["id"], inv[c["id"]]["quantity"]))
        elif c["command"] == "find_guitar":
            g = inv.get(c["id"])
            lookups.append((req_id, c["id"], g is not None, g and g["make"], g and g["model"],
                            g and g["quantity"]))
    return inv, creates, history, lookups


def replay_players(players, commands):
    """Sequential registry: returns (final dict nickname -> row, lookups)."""
    reg = {p["nickname"]: dict(p) for p in players}
    lookups = []
    for req_id, c in commands:
        if c["status"] != 200:
            continue
        if c["command"] == "add_player":
            reg[c["nickname"]] = dict(nickname=c["nickname"], character_class=c["character_class"],
                                      level=c["level"])
        elif c["command"] == "remove_player":
            reg.pop(c["nickname"], None)
        elif c["command"] == "find_player":
            p = reg.get(c["nickname"])
            lookups.append((req_id, c["nickname"], p is not None, p and p["character_class"],
                            p and p["level"]))
    return reg, lookups
