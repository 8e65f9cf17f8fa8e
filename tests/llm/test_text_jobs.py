"""Jobs over a whole dataset folder against plain Python versions."""

from __future__ import annotations

import hashlib
import re

import pytest

from support import dataset
from tidewater.llm import queries
from tidewater.sources.tables import read_table

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def strong_spans(text):
    """Secrets that need no other part beside them, found one text at a time."""
    found = [("assign", m) for m in re.finditer(ASSIGN, text, re.IGNORECASE | re.ASCII) if len(m[2]) >= 12]
    found += [("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    rank = ["assign", "access", "hex"]
    return sorted(((m.start(), rank.index(kind), kind, m.end()) for kind, m in found))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_secret_spans_equal_plain_regular_expressions(spark, name):
    docs = read_table(spark, dataset(name), "documents").select("doc_id", "text").collect()
    want = []
    for i, text in docs:
        spans = strong_spans(text or "")
        listed = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = [sum(s[2] == kind for s in spans) for kind in ("assign", "access", "hex")]
        want.append((i, *counts, hashlib.sha256(listed.encode()).hexdigest()))
    got = queries.secret_spans(spark, dataset(name)).drop("spans").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_languages_of_documents_not_learned_from(spark):
    folder = dataset("sf0.01")
    truth = {r.doc_id: r.lang for r in read_table(spark, folder, "documents").collect()}
    rows = queries.predict_languages(spark, folder).collect()
    assert len(rows) == len(truth)
    held = [r for r in rows if r.held_out and truth[r.doc_id]]
    assert len(held) > 100
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) >= 0.95 * len(held)
