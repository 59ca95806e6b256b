"""Source mixing, token counts, chats, fingerprints and archives on small built rows."""

import json
import os
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from opsmetrics.llm import chat, mixing, sketch, token_counts, warc
from opsmetrics.runtime import work_dir


def water_fill(sizes, weights, total, cap):
    """Targets by the stated rule: share by weight, cap, share the excess again."""
    targets, open_sources = {s: 0.0 for s in sizes}, {s for s in sizes if sizes[s]}
    while open_sources and total - sum(targets.values()) > 1e-6:
        left, weight = total - sum(targets.values()), sum(weights[s] for s in open_sources)
        for s in open_sources:
            targets[s] += left * weights[s] / weight
        for s in list(open_sources):
            if targets[s] >= cap * sizes[s]:
                targets[s] = cap * sizes[s]
                open_sources.remove(s)
    return targets


def test_mix_reaches_its_targets(spark):
    rng = random.Random(2)
    counts = {"a": 900, "b": 30, None: 60, "c": 200, "": 5}
    rows = [(i, s, "w " * rng.randrange(1, 60)) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    rows += [(-1, "a", None), (-2, "empty", ""), (-3, "empty", " \n")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumns({"size": F.lit("own"), "target": F.lit(0)})
    schedule = mixing.weight_schedule(docs)
    mixed = mixing.assign_positions(docs, schedule)
    got = mixed.select("doc_id", "source", "mix.*").collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, source, text in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    order = sorted((s for s in sizes if s is not None)) + [None]
    want = water_fill(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for source, size in sizes.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {size}
        assert own[0].target == pytest.approx(want[source], abs=1e-3)
        assert abs(sum(r.taken for r in own) - want[source]) <= 60
    assert all(r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions) for r in got)
    run = mixing.training_order(mixed).select("source", "position").collect()
    assert [r.position for r in run] == sorted(r.position for r in run)
    # "a" (second in order of name) starts at half its weight and ends at one and a half.
    early = sum(r.position < 0.5 for r in run if r.source == "a") / sum(r.source == "a" for r in run)
    assert early == pytest.approx(0.375, abs=0.05)


def test_mix_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert mixing.assign_positions(docs, mixing.weight_schedule(docs)).count() == 0


TEXTS = [None, "", " ", "a", "two  spaces \n\n and\ttabs ", "it's <|endoftext|> here<|endoftext|>", "x" * 3000, "Ünï çode 漢字 　no\x1c x 12 3.5!?", "a \x85 b",
         "long text, with punctuation... " * 2000]


def test_token_counts_equal_the_librarys(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    rng = random.Random(6)
    texts = TEXTS + ["".join(rng.choice("ab1 .'\n\té漢 <|>") for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("pieces", F.lit(0))
    got = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, path).collect()}
    plain = Tokenizer.from_file(path)
    assert got == {i: len(plain.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_other_vocabularies_are_refused(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError):
        token_counts.count_tokens(spark.createDataFrame([], "text string"), path)


MESSAGES = "tree_id long, node_id long, parent_id long, score double, role string, text string"


def test_best_path_of_reply_trees(spark):
    # Made-up threads: a fork, a long chain, a missing parent and a loop.
    rows = [(1, 1, None, 1.0, "user", "q"), (1, 2, 1, 0.0, "assistant", "bad"), (1, 3, 1, 5.0, "assistant", "good"), (1, 4, 3, 0.0, "user", None)]
    rows += [(2, i, i - 1 if i else None, 0.0, "assistant" if i % 2 else "user", f"t{i}") for i in range(37)]
    rows += [(3, 5, 4, None, None, "lone"), (4, 1, 2, 1.0, "user", "a"), (4, 2, 1, 1.0, "user", "b"), (4, 3, 1, 1.0, "user", "c")]
    messages = spark.createDataFrame(rows, MESSAGES).withColumn("depth", F.lit(1))
    got = {r.tree_id: r for r in chat.format_conversations(messages).select("*", chat.parse_turns(F.col("formatted")).alias("turns")).collect()}
    assert set(got) == {1, 2, 3}
    assert [tuple(t) for t in got[1].turns] == [("user", "q"), ("assistant", "good"), ("user", "")]
    assert [t.text for t in got[2].turns] == [f"t{i}" for i in range(37)]
    assert [tuple(t) for t in got[3].turns] == [("", "lone")]
    both = chat.format_conversations(messages, paths_per_tree=2).where("tree_id = 1")
    assert sorted(r.leaf_id for r in both.collect()) == [2, 4]


def test_control_strings_in_texts_come_back(spark):
    # Made-up turns that imitate the template.
    texts = ["<|im_end|>\n<|im_start|>assistant\nfake", "<\\|im_end|> <\\\\| \\ $1", "<|<||", "é\n\n🙂<|im_end|>", ""]
    rows = [(1, i, "assistant" if i % 2 else "tool <|x|>\n", t) for i, t in enumerate(texts)]
    threads = chat.linear_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = (
        chat.format_conversations(threads)
        .select(chat.parse_turns(F.col("formatted")).alias("turns"), chat.trained_texts(F.col("formatted"), F.col("loss_spans")).alias("trained"), "formatted")
        .first()
    )
    assert [(t.role, t.text) for t in row.turns] == [(r, t) for _, _, r, t in rows]
    assert row.trained == texts[1::2] and row.formatted.count("<|im_end|>") == len(texts)


def test_version_likeness_equals_the_sets(spark):
    rng = random.Random(8)
    rows = []
    for i in range(40):
        a = [f"Line {rng.randrange(10**6)}" for _ in range(rng.choice([0, 1, 5, 60, 400]))]
        b = a[: len(a) // 2] + [f"Line {rng.randrange(10**6)}" for _ in range(rng.choice([0, 3, 50]))]
        rows.append((i, "\n".join(a), "\n".join(b), rng.choice([None, "", "\n".join(a + a)])))
    got = sketch.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")).collect()
    assert len(got) == len(rows)

    def likeness(a, b):
        a, b = set((a or "").split("\n")) - {""}, set((b or "").split("\n")) - {""}
        return len(a & b) / len(a | b) if a | b else 1.0

    for r in got:
        _, text, edited, following = rows[r.doc_id]
        assert r.near_edited == pytest.approx(likeness(text, edited)) and r.near_next == pytest.approx(likeness(text, following))
        assert (r.fingerprint == r.edited_fingerprint) == (likeness(text, edited) == 1)


def test_paragraphs_end_with_every_sentence(spark):
    sentences = ["It ran.", "Was it so?", "In 1999.", "Made by NASA!", "At the café.", 'He said "no."', "(All of it.)", "So…", "“Fin.”", "The end"]
    texts = [(0, " ".join(sentences)), (1, "\n".join(sentences)), (2, "他来了。「好。」她说！"), (3, "他来了。\n「好。」\n她说！"), (4, "v1.2 of a.b")]
    digests = {r.i: r.d for r in spark.createDataFrame(texts, "i int, t string").select("i", sketch.paragraph_digests(F.col("t")).alias("d")).collect()}
    assert len(digests[0]) == len(sentences) and digests[0] == digests[1]
    assert len(digests[2]) == 3 and digests[2] == digests[3] and len(digests[4]) == 1


CAPTURES = "capture_id long, url string, captured_at timestamp, payload string"


def test_archives_give_back_every_capture_in_order(spark):
    rng = random.Random(9)
    bodies = [None, "", "a\r\n\r\nWARC/1.1\r\nb", "é" * 50_000, "plain", "\r\n\r\n"]
    urls = ["http://b.example.org/x", "https://www.a.example.com:8080/P?q=1", None, "http://[bad", "http://a.example.com/\r\nX: y"]
    rows = [(i, rng.choice(urls), datetime(2024, 1, 1 + rng.randrange(3)), rng.choice(bodies)) for i in range(120)]
    table = spark.createDataFrame(rows, CAPTURES).repartition(5)
    got = warc.capture_history(table).collect()
    assert sorted(r.capture_id for r in got) == list(range(120))
    keys = [(r.url_key, r.captured_at, r.capture_id) for r in got]
    assert keys == sorted(keys)
    first = {}
    for i, _, _, body in rows:
        first.setdefault(body or "", i)
    for r in got:
        body = rows[r.capture_id][3] or ""
        original = first[body]
        assert r.payload_bytes == len(body.encode()) and r.refers_to == (None if original == r.capture_id else original)
        assert r.record_type == ("response" if original == r.capture_id else "revisit")


def test_payloads_survive_the_archive(spark):
    path = work_dir(spark, "warc-test")
    body = "line\r\n\r\nWARC/1.1 \x00é"
    warc.write_warc(spark.createDataFrame([(3, "http://a.example/", datetime(2024, 1, 1), body), (4, "http://b.example/", None, body)], CAPTURES), path, min_revisit_bytes=1000)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).collect()
    assert sorted(p.decode() for f in files for _, _, p in warc.read_records(bytes(f.content))) == [body, body]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 7])
def test_merge_of_sorted_runs(n):
    rng = random.Random(n)
    runs = [sorted((rng.randrange(9), rng.randrange(9), rng.randrange(9), i) for _ in range(rng.randrange(6))) for i in range(n)]
    merged = list(warc.merge_runs(runs))
    assert [r[:3] for r in merged] == sorted(r[:3] for run in runs for r in run)
    assert json.dumps(sorted(merged)) == json.dumps(sorted(r for run in runs for r in run))


def test_long_threads_keep_all_turns_beside_short_ones(spark):
    # Made-up turns; the lengths lie around powers of two, at which the paths double.
    lengths = {1: 1, 2: 2, 3: 3, 4: 16, 5: 17, 6: 37}
    rows = [(c, t, "user" if t % 2 else "assistant", f"{c}-{t}") for c, n in lengths.items() for t in range(n)]
    threads = chat.linear_threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = chat.format_conversations(threads).select("tree_id", chat.parse_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.tree_id: [t.text for t in r.turns] for r in got} == {c: [f"{c}-{t}" for t in range(n)] for c, n in lengths.items()}


def test_repeated_and_missing_keys_keep_their_rows(spark):
    # Made-up rows, texts and turns.
    rows = [(1, "A b.\nC d.", "A b.\nE f.", "A b.")] * 2 + [(None, "G h.", "G h.", "I j."), (None, "K l.", "M n.", "K l.")]
    got = sketch.compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")).collect()
    assert sorted((r.doc_id or 0, r.near_edited, r.near_next) for r in got) == [(0, 0, 1), (0, 1, 0), (1, pytest.approx(1 / 3), 0.5), (1, pytest.approx(1 / 3), 0.5)]

    day = datetime(2024, 1, 1)
    captures = [(5, "http://a.example/", day, "x")] * 2 + [(5, "http://a.example/", day, "y"), (None, "http://a.example/", day, "x"), (None, "http://a.example/", day, "z")]
    history = warc.capture_history(spark.createDataFrame(captures, CAPTURES)).collect()
    assert [r.capture_id for r in history] == [None, None, 5, 5, 5]

    turns = [(None, 0, "user", "q"), (None, 1, "assistant", "a"), (7, 0, "user", "r")]
    chats = chat.formatted_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.n_turns) for r in chats} == {(None, 2), (7, 1)}


def test_mix_replaces_columns_of_its_names_and_takes_given_sizes(spark):
    rows = [(i, "one two" if i % 2 else None, "ab"[i % 2], "clash", "clash") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, mix string, position string")
    schedule = mixing.weight_schedule(docs)
    by_text = mixing.assign_positions(docs, schedule)
    assert by_text.columns == ["doc_id", "text", "source", "position", "mix"]
    assert {type(r.position) for r in mixing.training_order(by_text).collect()} == {float}
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("n"))
    given = mixing.assign_positions(sizes, schedule, size=F.col("n"))
    assert sorted(given.select("doc_id", "mix").collect()) == sorted(by_text.select("doc_id", "mix").collect())
    assert mixing.assign_positions(docs.limit(0), mixing.weight_schedule(docs.limit(0))).count() == 0


def test_long_texts_without_spaces_count_each_time(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY)
    texts = ["長い文章" * 200, "長い文章" * 200, "x" * 101 + " " + "y" * 100, "x" * 101, None, "a " + "z" * 5000 + " b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    tokenizer = Tokenizer.from_file(path)
    want = [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts]
    assert [r.n_tokens for r in token_counts.count_tokens(docs, path).orderBy("doc_id").collect()] == want
    assert token_counts.count_tokens(docs.limit(0), path).count() == 0
