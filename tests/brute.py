"""Plain-Python statements of the message rules, used as a brute-force check
of the Spark plans on small inputs."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from ledgerline.plans.registry import EVENT_TYPES, SCHEMAS

_WS = " \t\r\n"


class Raw(str):
    """A JSON number kept as its source text."""


def _no_constants(name):
    raise ValueError(name)


_DEC = json.JSONDecoder(parse_float=Raw, parse_int=Raw, parse_constant=_no_constants)


def parse(text):
    if text is None:
        return None, False
    i = len(text) - len(text.lstrip(_WS))
    if i == len(text):
        return None, False
    try:
        doc, _ = _DEC.raw_decode(text, i)
    except ValueError:
        return None, False
    return doc, True


def body_json(value: bytes) -> str:
    """Compact JSON text of a message's body, numbers in their standard JSON form."""
    text = value.decode("utf-8", "replace")
    doc, _ = json.JSONDecoder().raw_decode(text, len(text) - len(text.lstrip(_WS)))
    return json.dumps(doc["eventBody"], ensure_ascii=False, separators=(",", ":"))


def compact(v):
    if isinstance(v, Raw):
        return str(v)
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if v is True:
        return "true"
    if v is False:
        return "false"
    if v is None:
        return "null"
    if isinstance(v, dict):
        return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x)
                              for k, x in v.items()) + "}"
    return "[" + ",".join(compact(x) for x in v) + "]"


def classify(value: bytes | None):
    """(event_type, body, reason) for one record value."""
    if value is None or len(value) == 0:
        return None, None, "blank"
    text = value.decode("utf-8", "replace")
    doc, ok = parse(text)
    if not ok:
        return None, None, "malformed"
    if not isinstance(doc, dict) or doc.get("eventType") is None:
        return None, None, "missing_type"
    et = doc["eventType"]
    et = et if isinstance(et, str) else compact(et)
    if doc.get("eventBody") is None:
        return et, None, "missing_body"
    if et not in EVENT_TYPES:
        return et, doc["eventBody"], "unknown_type"
    return et, doc["eventBody"], None


_INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")


def to_decimal(v, scale: int, precision: int = 18):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if len(q.as_tuple().digits) > precision and q != 0:
        digits = len(str(abs(q)).replace(".", "").lstrip("0"))
        if digits > precision:
            return None
    if abs(q) >= Decimal(10) ** (precision - scale):
        return None
    return q


def to_int(v):
    if isinstance(v, bool) or v is None or isinstance(v, (dict, list)):
        return None
    if isinstance(v, Raw):
        d = Decimal(str(v))
        i = int(d)
    elif isinstance(v, str):
        if not _INT_TEXT.match(v):
            return None
        i = int(v.strip())
    else:
        return None
    return i if -2**31 <= i < 2**31 else None


def to_text(v):
    if v is None:
        return None
    if isinstance(v, str) and not isinstance(v, Raw):
        return v
    return compact(v)


def project(event_type: str, body):
    """One detail row (a tuple in layout order) for a loadable body."""
    out = []
    for f in SCHEMAS[event_type].fields:
        v = body.get(f.name) if isinstance(body, dict) else None
        t = f.dataType.simpleString()
        if t == "string":
            out.append(to_text(v))
        elif t == "int":
            out.append(to_int(v))
        else:
            out.append(to_decimal(v, f.dataType.scale))
    return tuple(out)


def read_records(path: str) -> list[dict]:
    import pyarrow.parquet as pq
    return pq.read_table(path).to_pylist()


def detail_rows(recs: list[dict], event_type: str) -> list[dict]:
    """Detail rows of one type as dicts, with the record's metadata under '_rec'."""
    names = [f.name for f in SCHEMAS[event_type].fields]
    out = []
    for r in recs:
        et, body, reason = classify(r["value"])
        if reason is None and et == event_type:
            row = dict(zip(names, project(et, body)))
            row["_rec"] = r
            out.append(row)
    return out


def header_route(headers) -> str:
    last = None
    for h in headers or []:
        if h["key"] == "groupNo":
            last = h
    if last is None:
        return "normal"
    return "special" if last["value"] == b"15" else "dropped"


PHONE = re.compile(r"^1[3-9]\d{9}\Z|\d{7,8}\Z", re.ASCII)


def is_phone(s: str) -> bool:
    if PHONE.search(s) is None:
        return False
    # Java's '$' also matches before one final line terminator; ASCII digits only.
    return True


def checked_contact(contact, con_type):
    if con_type in ("TEL", "OTH", "MOB") and contact is not None:
        return contact if is_phone(contact) else ""
    return contact


def profiles(rows: list[dict]) -> dict:
    """uid -> (phones, addresses) joined strings (None when empty)."""
    acc: dict = {}
    for r in rows:
        c = checked_contact(r["contact"], r["con_type"])
        if c is None or c in ("", "无", "-"):
            continue
        phones, addrs = acc.setdefault(r["uid"], (set(), set()))
        (phones if r["con_type"] in ("TEL", "OTH", "MOB") else addrs).add(c)
    return {u: (",".join(sorted(p)) or None, ",".join(sorted(a)) or None)
            for u, (p, a) in acc.items()}


def components(edges) -> dict:
    """Union-find components: vertex -> smallest vertex of its component."""
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            if ra < rb:
                parent[rb] = ra
            else:
                parent[ra] = rb
    return {v: find(v) for v in list(parent)}
