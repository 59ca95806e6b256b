import random
import re

from opsmetrics.llm.passage_dedup import deduplicated_documents, without_repeats
from opsmetrics.runtime import work_dir

SCHEMA = "doc_id long, text string, removed string, high string, repeats string"


def units(text):
    """Lines cut after each sentence end, with the words of each."""
    found = []
    for line in re.finditer("[^\n]+", text or ""):
        at = line.start()
        for end in [*(m.end() for m in re.finditer(r"[.!?](?=\s)", text[line.start() : line.end() + 1])), len(line[0])]:
            stop = line.start() + end
            words = tuple(re.findall(r"\w+", text[at:stop].lower()))
            if words:
                found.append((at, stop, words))
            at = stop
    return found


def by_hand(rows):
    """Walks the texts in order of doc_id and cuts what was seen before."""
    seen, done, result = set(), {}, []
    for doc_id, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        kept, at, gone = "", 0, 0
        for first, last, words in units(text):
            if words in seen:
                kept, at, gone = kept + text[at:first], last, gone + 1
            seen.add(words)
        done[doc_id, text] = (kept + text[at:]) if gone else text
    for row in rows:
        result.append((row[0], done[row]))
    return sorted(result, key=repr)


def letters(text):
    return None if text is None else re.sub(r"\W", "", text)


def test_matches_a_walk_in_order(spark):
    draw = random.Random(5)
    parts = ["One two three.", "one, TWO three!", "Été là?", "x", "  ", "A b c d e f g", "11.5 is", "...", "Long " * 300]
    rows = [(i, "".join(draw.choice(parts) + draw.choice([" ", "\n", "\n\n"]) for _ in range(draw.randint(0, 6)))) for i in range(150)]
    rows += [(500, None), (501, ""), (None, "Only here once. x"), rows[3], rows[3], (9000, "One two three. New words\nold news.")]
    docs = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], SCHEMA).repartition(7)
    found = without_repeats(docs)
    assert found.columns == ["doc_id", "text", "high", "repeats", "removed"]
    got = found.collect()
    # Space and punctuation between two cut units go with them.
    assert sorted(((r.doc_id, letters(r.text)) for r in got), key=repr) == sorted(((a, letters(b)) for a, b in by_hand(rows)), key=repr)
    texts = {r[0]: r[1] for r in rows}
    for r in got:
        if r.removed and r.doc_id is not None:
            kept, at = "", 0
            for first, last in r.removed:
                kept, at = kept + texts[r.doc_id][at:first], last
            assert kept + texts[r.doc_id][at:] == r.text


def test_no_unit_is_left_twice(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    rows = without_repeats(docs).collect()
    seen = set()
    for row in sorted(rows, key=lambda r: r.doc_id):
        for _, _, words in units(row.text):
            assert words not in seen
            seen.add(words)


def test_documents_lose_what_earlier_ones_hold(spark):
    line, other = (" ".join(f"{word}{i}" for i in range(25)) + "." for word in ("one", "two"))
    big = 2**60 + 1
    rows = [(1, f"One.\n{line}"), (2, f"🙂 Two.\n{line}\nEnd."), (2, f"{other} Two again."), (big, f"{other}\nThree."), (None, "Four."), (6, None)]
    path = work_dir(spark, "passages-test")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    got = {(r.doc_id, r.text, tuple(map(tuple, r.removed or []))) for r in deduplicated_documents(spark, path).collect()}
    at = len("🙂 Two.\n")
    assert got == {
        (1, rows[0][1], ()), (2, "🙂 Two.\n\nEnd.", ((at, at + len(line)),)), (2, rows[2][1], ()), (big, "\nThree.", ((0, len(other)),)),
        (None, "Four.", ()), (6, None, ()),
    }


def test_empty_table(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
