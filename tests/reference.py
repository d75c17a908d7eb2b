"""Plain-Python statements of what the jobs compute, for checking them.

These read the Parquet tables with pyarrow and use the standard ``json``
module and plain loops, sharing no code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq

INT64 = (-(2**63), 2**63 - 1)
INT32 = (-(2**31), 2**31 - 1)


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def distinct_records(folder: str) -> list[dict]:
    seen, out = set(), []
    for r in table(folder, "topic_records"):
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def decode(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", errors="replace")


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def reason(value: bytes | None) -> tuple[str | None, dict | None]:
    """(rejection reason or None, parsed object)."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        doc = json.loads(decode(value))
    except ValueError:
        return "corrupt", None
    if not isinstance(doc, dict):
        return "corrupt", None
    c, t = doc.get("createdAt"), doc.get("text")
    if c is not None and not (_is_int(c) and INT64[0] <= c <= INT64[1]):
        return "corrupt", None
    if t is not None and not isinstance(t, str):
        return "corrupt", None
    if c is None or t is None:
        return "missing", None
    return None, doc


def _typed(v, kind):
    if kind == "int64":
        return v if _is_int(v) and INT64[0] <= v <= INT64[1] else None
    if kind == "int32":
        return v if _is_int(v) and INT32[0] <= v <= INT32[1] else None
    return v if isinstance(v, str) else None


def post(doc: dict) -> dict:
    user = doc.get("user")
    if isinstance(user, dict):
        user = (_typed(user.get("screenName"), "str"), _typed(user.get("location"), "str"))
    else:
        user = None
    tags = doc.get("hashtagEntities")
    if isinstance(tags, list):
        tags = tuple((h.get("text") if isinstance(h, dict) else None,) for h in tags)
    else:
        tags = None
    return {
        "id": _typed(doc.get("id"), "int64"),
        "createdAt": doc["createdAt"],
        "text": doc["text"],
        "lang": _typed(doc.get("lang"), "str"),
        "source": _typed(doc.get("source"), "str"),
        "retweetCount": _typed(doc.get("retweetCount"), "int32"),
        "user": user,
        "hashtagEntities": tags,
    }


def accepted(folder: str) -> list[tuple[dict, dict]]:
    """(record, post) for every accepted record."""
    out = []
    for r in distinct_records(folder):
        why, doc = reason(r["value"])
        if why is None:
            out.append((r, post(doc)))
    return out


def latest_posts(folder: str) -> list[dict]:
    best: dict[int, tuple] = {}
    for r, p in accepted(folder):
        if p["id"] is None:
            continue
        order = (r["timestamp"], r["partition"], r["offset"], r["topic"])
        if p["id"] not in best or order > best[p["id"]][0]:
            best[p["id"]] = (order, p)
    return [p for _, p in best.values()]


def weights(folder: str) -> dict[str, int]:
    w: Counter = Counter()
    for r in table(folder, "word_lists"):
        if r["list"] in ("positive", "negative") and r["value"] != "":
            w[r["value"].lower()] += 1 if r["list"] == "positive" else -1
    return dict(w)


def score(text: str | None, w: dict[str, int]) -> int | None:
    if text is None:
        return None
    return sum(w.get(tok, 0) for tok in text.split(" ") if tok)


def label(s: int | None) -> str | None:
    if s is None:
        return None
    return "positive" if s > 0 else "negative" if s < 0 else "neutral"


def utc(ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


LINK = re.compile(r"""<a(?:\s(?:[^>"']|"[^"]*"|'[^']*')*)?>(.*?)(?:</a\s*>|\Z)""", re.I | re.S)
TAG = re.compile(r"""<(?:[^>"']|"[^"]*"|'[^']*')*>""")


def client(source: str | None) -> str | None:
    if source is None:
        return None
    m = LINK.search(source)
    if not m:
        return None
    s = TAG.sub("", m.group(1))
    for a, b in [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&amp;", "&")]:
        s = s.replace(a, b)
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", s).strip(" ")


def group_count(rows, key) -> Counter:
    c: Counter = Counter()
    for r in rows:
        c[key(r)] += 1
    return c


def by_group(rows, key) -> dict:
    g = defaultdict(list)
    for r in rows:
        g[key(r)].append(r)
    return g


def as_tuple(v):
    """A pyarrow row value with structs as tuples of their fields, in order."""
    if isinstance(v, dict):
        return tuple(as_tuple(x) for x in v.values())
    if isinstance(v, list):
        return tuple(as_tuple(x) for x in v)
    return v


def row_tuple(row: dict) -> tuple:
    return tuple(as_tuple(v) for v in row.values())
