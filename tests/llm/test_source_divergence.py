"""The audit of sources against plain loops over every term, on small made-up texts."""

import collections
import random
import re

import pytest

from leadledger.llm import divergence, text

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, top):
    docs, n, groups = collections.Counter(), collections.Counter(), set()
    for lang, source, said in ((a or "", b or "", c or "") for a, b, c in rows):
        groups.add((lang, source))
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", said.translate(FOLD))
        docs.update((lang, t) for t in set(found))
        n.update((lang, source, t) for t in found)
    result = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (a, t), d in docs.items() if a == lang and d >= min_docs]
        sources = sorted(s for a, s in groups if a == lang)
        count = {s: {t: n[lang, s, t] for t in kept} for s in sources}
        count[None] = {t: sum(count[s][t] for s in sources) for t in kept}
        p = {s: {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c.values()) + 5 * len(kept)) for t in kept} for s, c in count.items()}
        for s in sources:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s)
            terms = sorted((p[None][t] - p[s][t], t.encode()) for t in kept if count[s][t] and p[s][t] > p[None][t])[:top]
            result |= {(lang, s, "pair", o, -v, k + 1) for k, (v, o) in enumerate(pairs)}
            result |= {(lang, s, "term", t.decode(), -v, k + 1) for k, (v, t) in enumerate(terms)}
    return result


@pytest.mark.parametrize("min_docs, top", [(1, 50), (4, 3), (7, 50), (1000, 50)])
def test_matches_loops_over_every_term(spark, monkeypatch, min_docs, top):
    monkeypatch.setattr(divergence, "PIECE_BYTES", 300)  # so that several pieces and cut texts arise
    monkeypatch.setattr(text, "STRETCH_BYTES", 300)
    rng = random.Random(3)
    words = ["tea", "Tea", "tea,", "TEA-tea", "Été", "été!", "日本", "x1y2", "42", "&&&", "o'clock", "river", "stone", "a b", "🙂", "\x7f"]
    rows = [(rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "", None]),
             rng.choice([" ", "\n", " \t "]).join(rng.choices(words, range(1, 17), k=rng.randrange(12)))) for _ in range(60)]
    rows += [("en", "a", None), ("en", "long", " tea river " * 500 + "stone"), ("fr", "only blank", " \n"), ("de", "alone", "one two two"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, chunk string, n int").repartition(3)
    found = [tuple(r) for r in divergence.audit_sources(docs, min_docs, top).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, min_docs, top)


def test_no_documents(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_punctuation_and_case_make_no_chunks_of_their_own(spark):
    said = "Tea, tea (TEA) 'tea'. 42 tea-time tea;time"
    docs = spark.createDataFrame([("en", "a", said), ("en", "a", "tea")], "lang string, source string, text string").coalesce(1)
    found = {row.chunk: [(use.n, use.docs) for use in row.uses] for row in divergence.count_chunks(docs).collect()}
    assert found == {"tea": [(5, 2)], "tea.time": [(2, 1)]}
