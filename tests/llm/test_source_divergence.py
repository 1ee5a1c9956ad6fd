"""Divergence of sources, against exact sums over every term."""

import random
import re
from collections import Counter, defaultdict

import pytest

from llm.corpus import ODD, sentence
from sensorlake.llm import source_divergence
from sensorlake.llm.source_divergence import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def audit(rows, min_docs, top):
    terms, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        terms[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    result = set()
    for lang in docs:
        kept = {t for t, n in docs[lang].items() if n >= min_docs}
        groups = {s: {t: c[t] for t in kept} for (other, s), c in terms.items() if other == lang}
        everywhere = {t: sum(c[t] for c in groups.values()) for t in kept}

        def shares(counts):
            total = sum(counts.values()) + 2 * len(kept)
            return {t: 1 + 10**9 * (n + 2) // total for t, n in counts.items()}

        p, q = {s: shares(c) for s, c in groups.items()}, shares(everywhere)
        for s in groups:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in groups if o != s]
            above = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if groups[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(above)[:top])):
                result |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("block_terms,held_terms,cells", [(1 << 14, 400_000, 1 << 20), (100, 50, 90)])
def test_audit_equals_sums_over_all_terms(spark, monkeypatch, block_terms, held_terms, cells):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", block_terms)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", held_terms)
    monkeypatch.setattr(source_divergence, "CELLS", cells)
    rng, rows = random.Random(8), []
    for i in range(900):
        lang, source = rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "b", "b", "é", "", None])
        text = sentence(rng, rng.randrange(1, 30)) + rng.choice(["", " Ünique ÜNIQUE", " x1y_z", "日本 日本"] + [f" {source}word"] * 3)
        rows.append((i % 800, text, lang, source, "extra"))
    rows += [(None, text, "en", "odd", None) for text in ODD] + [(1, "only here", "xx", s, None) for s in "pqr"] + [(2, None, "yy", "alone", None)]
    got = audit_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=4, top_terms=7).collect()
    assert len(got) == len(set(got)) > 100
    assert {tuple(r[c] for c in ("lang", "source", "part", "item", "value", "rank")) for r in got} == audit(rows, 4, 7)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).count() == 0
