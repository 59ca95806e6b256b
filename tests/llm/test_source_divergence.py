import re
from collections import Counter, defaultdict

from opsmetrics.llm.source_divergence import SCALE, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, item string"


def by_hand(rows, min_docs, top_terms):
    """The same report from plain counters."""
    words, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", lowered)
        words[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    found = set()
    for lang, sources in groups.items():
        kept = sorted((t for t, n in docs[lang].items() if n >= min_docs), key=str.encode)

        def share(count, kept=kept):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + SCALE * (count[t] + 1) // total for t in kept}

        def ranked(source, part, values, most, lang=lang):
            order = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:most]
            found.update((lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(order))

        shares = {s: share(words[lang, s]) for s in sources}
        whole = share(sum((words[lang, s] for s in sources), Counter()))
        for source, p in shares.items():
            ranked(source, "pair", {o: sum((p[t] - q[t]) ** 2 // q[t] for t in kept) for o, q in shares.items() if o != source}, None)
            mine = {t: (p[t] - whole[t]) ** 2 // whole[t] for t in kept if words[lang, source][t] and p[t] > whole[t]}
            ranked(source, "term", mine, top_terms)
    return found


def test_matches_plain_counters(spark):
    texts = ["The cat, the DOG", "the cat sat", "ÉTÉ été the-cat", "dog dog dog", None, "", "12 34", "a" * 40 + "b the", "a" * 40 + "b", "a" * 40 + "b cat"]
    langs, sources = ["en", "en", "fr", None, ""], ["one", "two", None, "three", "", "four", "two"]
    rows = [(i // 2, texts[i * 7 % 10], langs[i * i % 5], sources[i % 7], "clash") for i in range(120)]
    rows += [(500, "the end", "xx", "alone", None), (501, None, "xx", "other", None)]
    got = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(5), 3, 4).collect()
    assert {tuple(r) for r in got} == by_hand(rows, 3, 4)
    assert len(got) == len({tuple(r) for r in got})


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_real_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text, r.lang, r.source, None) for r in docs.collect()]
    assert {tuple(r) for r in source_divergence(docs).collect()} == by_hand(rows, 3, 200)
