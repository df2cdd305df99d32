"""The filter audit against applying the filters one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from stockplan.llm import filter_audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def failed(i, text, rows):
    """Names of the filters that a text fails."""
    words, text = WORDS.findall(text or ""), text or ""
    return {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
        "E": any(other is not None and i is not None and other < i and (t or "") == text for other, t, *_ in rows),
    }


def by_brute_force(rows, labels):
    label = {i: [max((r[k] or 0 for r in labels if r[0] == i), default=0) for k in (1, 2)] for i, *_ in rows}
    fails, out = [failed(i, t, rows) for i, t, _ in rows], []
    for part in {p or "" for *_, p in rows}:
        inside = [n for n, r in enumerate(rows) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = set(inside)
            for at, name in enumerate(order):
                gone = {n for n in left if fails[n][name]}
                redundant = sum(fails[n][name] for n in inside) - len(gone)
                left -= gone
                removed_by[name] += len(gone)
                lost = [sum(label[rows[n][0]][k] == 1 for n in gone) for k in (0, 1)]
                unique = sum(fails[n][name] and sum(fails[n].values()) == 1 for n in inside)
                steps.append((name, (part, "".join(order), at + 1, len(left), len(gone), redundant, unique, *lost)))
        out += [(*row, removed_by[name]) for name, row in steps]
    return sorted(out)


def test_audit_equals_applying_the_filters(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "A & B", "word\x0bword\x85word"]
    for _ in range(60):  # made-up texts that fail different filters
        words = rng.choices([f"w{i}" for i in range(rng.choice([40, 4000]))], k=rng.choice([190, 200, 210, 900]))
        texts.append(rng.choice(["", "$ "]) + rng.choice(["", "THIS IS LOUD AND LONG " * 3]) + rng.choice([" ", "\n "]).join(words))
    rows = [(i, rng.choice(texts), rng.choice(["a", "b", None, ""])) for i in range(250)]
    rows += [rows[5], rows[5], (None, texts[-1], "a"), (None, texts[-1], "a")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 300, 2)] + [(4, 1, 1)]
    table = spark.createDataFrame([(*r, 0, 1) for r in rows], "doc_id long, text string, source string, n int, hash int")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_filters(table, marks, "doc_id", "text", "source")
    assert found.columns[3:] == ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, labels)
    assert filter_audit.audit_filters(table.limit(0), marks, "doc_id", "text", "source").count() == 0
