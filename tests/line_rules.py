"""A plain-Python reading of the line rules, used by the tests as a brute-force
check of the Spark parse.  It shares nothing with the library: it walks the
characters of each payload itself.
"""

from __future__ import annotations

import json
import re

BEHAVIOR_KEYS = ("session_id", "visitor_id", "time", "type", "playerkey", "video_id",
                 "https", "action", "content_time", "content_total_time")
DEMOGRAPHIC_KEYS = ("session_id", "visitor_id", "time", "type", "playerkey", "video_id",
                    "https", "device", "host", "location", "country_name", "city")
_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
_IDENT = re.compile(r"[A-Za-z_$][A-Za-z0-9_$]*")
_WS = " \t\n\r"


class Bad(Exception):
    pass


class _Reader:
    def __init__(self, text: str):
        self.s = text
        self.i = 0

    def ws(self):
        while self.i < len(self.s) and self.s[self.i] in _WS:
            self.i += 1

    def peek(self):
        self.ws()
        if self.i >= len(self.s):
            raise Bad("end")
        return self.s[self.i]

    def string(self):
        q = self.s[self.i]
        self.i += 1
        out = []
        while True:
            if self.i >= len(self.s):
                raise Bad("open string")
            c = self.s[self.i]
            if c == q:
                self.i += 1
                return "".join(out)
            if c == "\\":
                e = self.s[self.i + 1:self.i + 2]
                simple = {'"': '"', "'": "'", "\\": "\\", "/": "/", "b": "\b", "f": "\f",
                          "n": "\n", "r": "\r", "t": "\t"}
                if e in simple:
                    out.append(simple[e])
                    self.i += 2
                elif e == "u":
                    out.append(chr(int(self.s[self.i + 2:self.i + 6], 16)))
                    self.i += 6
                else:
                    raise Bad("escape")
                continue
            if ord(c) < 32:
                raise Bad("control")
            out.append(c)
            self.i += 1

    def value(self, top=False):
        c = self.peek()
        if c == "{":
            return self.obj(top)
        if c == "[":
            self.i += 1
            items = []
            if self.peek() == "]":
                self.i += 1
                return items
            while True:
                items.append(self.value())
                c = self.peek()
                self.i += 1
                if c == "]":
                    return items
                if c != ",":
                    raise Bad("array")
                if self.peek() == "]":
                    self.i += 1
                    return items
        if c in "\"'":
            return self.string()
        for word, v in (("true", True), ("false", False), ("null", None)):
            if self.s.startswith(word, self.i):
                self.i += len(word)
                return v
        m = _NUMBER.match(self.s, self.i)
        if not m:
            raise Bad("value")
        self.i = m.end()
        txt = m.group(0)
        if m.group(2) or m.group(3):
            return float(txt)
        return int(txt)

    def obj(self, top):
        self.i += 1
        pairs = []
        if self.peek() == "}":
            self.i += 1
            return pairs if top else dict(pairs)
        while True:
            c = self.peek()
            if c in "\"'":
                k = self.string()
            else:
                m = _IDENT.match(self.s, self.i)
                if not m:
                    raise Bad("key")
                k = m.group(0)
                self.i = m.end()
            if self.peek() != ":":
                raise Bad("colon")
            self.i += 1
            pairs.append((k, self.value()))
            c = self.peek()
            self.i += 1
            if c == "}":
                break
            if c != ",":
                raise Bad("object")
            if self.peek() == "}":
                self.i += 1
                break
        return pairs if top else dict(pairs)


def text(v) -> str:
    """Stored text of a JSON value."""
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        return repr(v)
    return json.dumps(v, separators=(",", ":"))


def verdict(line: str, feed: str):
    """(reason, texts) of one line; texts maps stored column to text."""
    start = line.find("{")
    if start < 0:
        return "no_payload", None
    try:
        pairs = _Reader(line[start:]).value(top=True)
    except (Bad, ValueError, IndexError):
        return "bad_json", None
    names = [k for k, _ in pairs]
    if len(names) != len(set(names)):
        return "duplicate_key", None
    rec = dict(pairs)
    required = BEHAVIOR_KEYS if feed == "behavior" else DEMOGRAPHIC_KEYS
    if any(k not in rec for k in required):
        return "missing_field", None
    out = {("time_event" if k == "time" else k): text(rec[k])
           for k in required if k not in ("device", "location")}
    if feed == "demographic":
        dev = rec["device"]
        leaves = []
        for a, b in (("browser", "family"), ("os", "name"), ("device", "type")):
            node = dev.get(a) if isinstance(dev, dict) else None
            leaf = node.get(b) if isinstance(node, dict) else None
            leaves.append(leaf)
        if not all(isinstance(x, str) for x in leaves):
            return "bad_device", None
        out["browser"], out["os"], out["device"] = leaves
        loc = rec["location"]
        if not isinstance(loc, list) or len(loc) < 2:
            return "bad_location", None
        out["loc1"], out["loc2"] = text(loc[0]), text(loc[1])
    out["key"] = "-".join([out["visitor_id"], out["session_id"], out["time_event"]])
    return None, out
