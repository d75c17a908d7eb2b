"""The filter audit against filters really applied one after the other, on made-up documents."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from postflow.llm import filter_audit

BODY = " ".join(f"w{i}" for i in range(210))
TEXTS = [
    None, "", "", "too short", BODY, BODY, BODY + " end", BODY.upper(), "same " * 300, "same " * 300, BODY + " #1", "A&B",
    BODY + "\x0b\x0cx y", "Ä" * 300, "x" * 100_000,
]


def failures(text: str, is_copy: bool) -> str:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    checks = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": is_copy,
    }
    return "".join(name for name, failed in checks.items() if failed)


def applied(docs: list[tuple], labels: dict) -> dict:
    """Every order of the filters applied document by document."""
    parts = defaultdict(list)
    for i, text, source in docs:
        is_copy = i is not None and any((t or "") == (text or "") and j is not None and j < i for j, t, _ in docs)
        parts[source or ""].append((failures(text or "", is_copy), *labels.get(i, (0, 0))))
    out = {}
    for part, rows in parts.items():
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                total[name] += len(gone)
                fails = sum(name in r[0] for r in rows)
                out[part, "".join(order), step] = [len(left), len(gone), fails - len(gone), sum(r[0] == name for r in rows), sum(r[1] == 1 for r in gone), sum(r[2] == 1 for r in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(total[order[step - 1]])
    return out


def test_audit_equals_filters_applied_in_order(spark):
    docs = [(i, t, ("a", "b", None, "")[i % 4]) for i, t in enumerate(TEXTS)] + [(None, "", "a"), (4, BODY, "a"), (4, "another text", "a")]
    labels = [(i, i % 2, i % 3 // 2) for i in range(0, 12)] + [(50, 1, 1), (None, 1, 1), (13, None, 1)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, quality int")
    found = filter_audit.audit_filters(frame, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in found.collect()}
    known = {i: (q, t) for i, q, t in labels if i is not None}
    assert got == applied(docs, known)
    assert len(got) == 3 * 600


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(docs, labels).count() == 0
