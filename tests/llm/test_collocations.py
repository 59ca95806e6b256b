import random
import re
from collections import Counter, defaultdict

import numpy as np

from opsmetrics.llm.collocations import collocations
from opsmetrics.llm.phrase_trie import PhraseTrie

SCHEMA = "text string, lang string, phrase long, n string"


def by_hand(rows, min_count, max_words, top):
    """The same phrases from a plain count of every stretch of words."""
    f, n = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, max_words + 1):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, counts in f.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        inside = {q[i : i + k] for q in candidates for k in range(2, len(q)) for i in range(len(q) - k + 1) if candidates[q] >= counts[q[i : i + k]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                cuts = [(1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(found)


def test_matches_plain_count(spark):
    draw = random.Random(3)
    words = ["a", "B", "été", "New", "york", "c\0d", "x" * 30, "x" * 31, "-", "."]
    rows = []
    for _ in range(300):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", "! "]) for _ in range(draw.randint(0, 30)))
        rows.append((draw.choice([text, text, text + "in new YORK city today", None, "", "  ", "a a a a a a a"]), draw.choice(["en", "en", "fr", None, "und"]), 1, "clash"))
    got = collocations(spark.createDataFrame(rows, SCHEMA).repartition(6), 8, 5, 40)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, 8, 5, 40)


def test_real_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(r.text, r.lang) for r in docs.collect()]
    assert sorted(map(tuple, collocations(docs, 20).collect())) == by_hand(rows, 20, 5, 2000)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations(spark.createDataFrame([(None, None, 1, ""), ("one two", "en", 1, "")], SCHEMA)).count() == 0


def test_trie_knows_its_phrases_only():
    draw = np.random.default_rng(0)
    trie = PhraseTrie(3000)
    state = {(w,): w for w in range(1, 3001)}
    shorter = list(state)
    for _ in range(3):
        longer = sorted({shorter[a] + (int(w),) for a, w in zip((draw.zipf(1.3, 9000) - 1) % len(shorter), draw.integers(1, 3001, 9000))})
        state |= dict(zip(longer, trie.add(np.array([state[p[:-1]] for p in longer]), np.array([p[-1] for p in longer])).tolist()))
        shorter = longer
    assert len(set(state.values())) == len(state)
    for phrase in [*state, *(tuple(draw.integers(1, 3001, 2).tolist()) for _ in range(3000))]:
        at = np.array(phrase[:1])
        for word in phrase[1:]:
            at = trie.advance(at, np.array([word]))
        assert at[0] == state.get(phrase, 0)
