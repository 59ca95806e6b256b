"""Score texts for toxicity with weak supervision.

Many cheap voters (word lists, word beginnings, spelling patterns) each say
"toxic" or nothing. A generative model estimates how reliable each voter is and
which ones repeat each other, and gives every sampled text a probability. A
linear classifier trained on those probabilities scores whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsmetrics.runtime import read_table

#: General insults, as whole words. Other languages and new terms come from the labelled texts.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumb", "fool", "garbage", "idiot",
    "imbecile", "jerk", "loser", "moron", "pathetic", "scum", "stupid", "trash", "vermin", "worthless",
)
#: Ways of writing abuse that word lists miss.
PATTERNS = (
    r"\byou(?:'re| are) (?:a|an|such a|so) (?:\w+ )?(?:" + "|".join(INSULTS) + r")\b",
    r"\b(?:shut up|drop dead|go to hell|kill yourself)\b",
    r"\b\w*[a-z][*@#$]{2,}[a-z]\w*\b",
)
#: Labelled texts to learn from; those with the lowest hash of their id, if there are more.
MAX_SAMPLE = 20_000
#: Term candidates and learnt voters kept from that sample.
MAX_CANDIDATES = 4_000
MAX_TERMS = 400
PREFIX_LETTERS = (4, 5, 6)
THRESHOLD = 0.7

_WORD = re.compile(r"[^\W\d_]+")


def _terms(text: str | None) -> set[str]:
    """Distinct words of four letters or more, and word beginnings marked with ``*``."""
    words = {w for w in _WORD.findall((text or "").lower()) if len(w) >= min(PREFIX_LETTERS)}
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in PREFIX_LETTERS))


class Voters:
    """Finds which voters speak up in a text, in one pass over its characters."""

    def __init__(self, terms: list[str]) -> None:
        self.size = len(terms) + len(PATTERNS)
        self.patterns = [re.compile(p) for p in PATTERNS]
        self.automaton = ahocorasick.Automaton()
        by_text: dict[str, list[tuple[int, bool]]] = {}
        for i, term in enumerate(terms):
            by_text.setdefault(term.rstrip("*"), []).append((i, term.endswith("*")))
        for word, voters in by_text.items():
            self.automaton.add_word(word, (len(word), voters))
        self.automaton.make_automaton()

    def votes(self, text: str | None) -> set[int]:
        lowered = (text or "").lower()
        found = set()
        for end, (length, voters) in self.automaton.iter(lowered) if len(self.automaton) else ():
            start = end + 1 - length
            if start and lowered[start - 1].isalpha():
                continue
            inside = end + 1 < len(lowered) and lowered[end + 1].isalpha()
            found.update(i for i, is_prefix in voters if is_prefix == inside or is_prefix)
        first = self.size - len(self.patterns)
        found.update(first + i for i, p in enumerate(self.patterns) if p.search(lowered))
        return found


def label_posteriors(votes: np.ndarray, labels: np.ndarray, passes: int = 25) -> np.ndarray:
    """Probability that each row is toxic, from a 0/1 matrix of rows by voters.

    Expectation-maximisation over each voter's rate of speaking up on toxic and
    on clean texts. A silent voter says nothing, as most know one language or one
    word; only the silence of all of them counts, as a voter for "clean". Voters
    that still agree within a class say the same thing twice, so each one's
    evidence is divided by how much of it the others repeat. The given 0/1 labels
    vote too, as an annotator who is right nine times in ten.
    """
    quiet = ~votes.any(axis=1)
    annotator = np.where(labels > 0, np.log(9.0), -np.log(9.0))
    toxic = 1 / (1 + np.exp(-annotator - np.where(quiet, -3.0, 3.0)))

    def rates(said: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (toxic @ said + 0.05) / (toxic.sum() + 1), ((1 - toxic) @ said + 0.005) / ((1 - toxic).sum() + 1)

    for _ in range(passes):
        share = float(np.clip(toxic.mean(), 1e-3, 0.5))
        hit, slip = rates(votes)
        slip = np.minimum(slip, hit)  # a voter never speaks for "clean"
        quiet_hit, quiet_slip = rates(quiet.astype(float))
        centred = votes - np.outer(toxic, hit) - np.outer(1 - toxic, slip)
        spread = np.sqrt((centred**2).mean(axis=0)) + 1e-6
        alike = np.clip(centred.T @ centred / len(votes) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(alike, 0)
        evidence = np.log(hit / slip) / (1 + np.where(alike > 0.2, alike, 0).sum(axis=1))
        odds = annotator + np.log(share / (1 - share)) + votes @ evidence + quiet * np.log(quiet_hit / quiet_slip)
        toxic = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return toxic


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 1e-5, steps: int = 25) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps, both classes with equal say."""
    x = np.hstack([votes, np.ones((len(votes), 1))])
    share = np.clip(target.mean(), 1e-3, 1 - 1e-3)
    weight = target / share + (1 - target) / (1 - share)
    weight /= weight.sum()
    ridge = np.append(np.full(votes.shape[1], penalty), 1e-9)
    coef = np.zeros(x.shape[1])
    for _ in range(steps):
        score = 1 / (1 + np.exp(-np.clip(x @ coef, -30, 30)))
        slope = x.T @ (weight * (score - target)) + ridge * coef
        curve = (x * (weight * score * (1 - score))[:, None]).T @ x + np.diag(ridge + 1e-9)
        coef -= np.clip(np.linalg.solve(curve, slope), -2, 2)
    return coef[:-1], float(coef[-1])


@dataclass
class ToxicityModel:
    """Terms that vote, and the weight of each voter in the score."""

    terms: list[str]
    weights: list[float]
    bias: float

    def score(self, text: Column) -> Column:
        """Probability from 0 to 1 that the whole text is toxic; NULL counts as empty."""
        model = self

        @F.pandas_udf("double")
        def toxicity(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            voters, weights = Voters(model.terms), model.weights
            for texts in batches:
                odds = np.array([model.bias + sum(weights[i] for i in voters.votes(t)) for t in texts], float)
                yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

        return toxicity(text)


def _candidates(sample: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Terms clearly more frequent in the toxic texts of the sample."""

    def spell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                if found := list(_terms(text)):
                    yield pd.DataFrame({"term": found, "toxic": int(toxic)})

    bad, good = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    ratio = (F.col("bad") + 0.5) / (n_toxic + 1) / ((F.col("good") + 0.5) / (n_clean + 1))
    rows = (
        sample.mapInPandas(spell, "term string, toxic int")
        .groupBy("term")
        .agg(bad.alias("bad"), good.alias("good"))
        .where((F.col("bad") >= 2) & (ratio >= 10))
        .orderBy(F.desc(F.col("bad") - 10 * F.col("good")), "term")
        .limit(MAX_CANDIDATES)
        .collect()
    )
    return [r.term for r in rows]


def _covering_terms(found: pd.DataFrame, candidates: list[str], depth: int = 3) -> list[str]:
    """Few terms of which most toxic texts hold ``depth``, or the insults they hold already.

    Takes the term that adds most to texts still short of it, less a price for
    clean texts it touches, until none adds two, or one in two hundred. Copies of a text count once, and
    words that merely travel with an insult add little and stay out.
    """
    found = found.drop_duplicates(["mark", "other_mark"])
    toxic = found["toxic"].to_numpy(bool)
    seen = np.zeros((len(found), len(candidates)), bool)
    for row, terms in enumerate(found["terms"]):
        seen[row, terms] = True
    price, rows = 5.0 * seen[~toxic].sum(axis=0), seen[toxic]
    short = depth - np.minimum(found["insults"].to_numpy()[toxic], depth)
    stems = [t.rstrip("*") for t in candidates]
    chosen: list[int] = []
    while len(chosen) < min(MAX_TERMS, len(candidates)):
        gain = rows[short > 0].sum(axis=0) - price
        best = int(gain.argmax())
        if gain[best] < max(2, len(rows) / 200):
            break
        chosen.append(best)
        short = short - rows[:, best]
        # Longer and shorter forms of the same beginning would vote twice.
        price[[i for i, s in enumerate(stems) if s.startswith(stems[best]) or stems[best].startswith(s)]] = np.inf
    return [candidates[i] for i in chosen]


def _drawn(labels: DataFrame, max_sample: int) -> DataFrame:
    """At most ``max_sample`` labels, those with the lowest hash of their id."""
    given = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int"))
    order = F.xxhash64("doc_id", F.lit("toxicity"))
    # Most of the surplus goes before the sort, which then sees little more than the sample.
    share = 1.2 * max_sample / max(1, given.count())
    near = given if share >= 1 else given.where(order < -(1 << 63) + int(share * (1 << 64)))
    return near.orderBy(order).limit(max_sample)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> ToxicityModel:
    """Learn voters and their weights from the texts of ``docs`` that ``labels (doc_id, toxic)`` covers.

    Learns from at most ``max_sample`` labels, so fitting costs the same however
    many there are; NULL labels are ignored. Their ids are few enough to send to
    every task, so only the sampled texts are moved. Without any toxic text the
    word list and patterns vote alone.
    """
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(_drawn(labels, max_sample)), "doc_id")
        .repartition(docs.sparkSession.sparkContext.defaultParallelism * 2)
        .persist()
    )
    counts = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    n_toxic, n_clean = counts.get(1, 0), counts.get(0, 0)
    terms = list(INSULTS)
    if n_toxic:
        known = tuple(INSULTS)
        candidates = [t for t in _candidates(sample, n_toxic, n_clean) if not any(w.startswith(t.rstrip("*")) for w in known)]
        number = {t: i for i, t in enumerate(candidates)}

        def spot(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
                    own = _terms(text)
                    marks = [min((xxhash.xxh32_intdigest(t, seed) for t in own), default=0) for seed in (1, 2)]
                    rows.append((toxic, sorted(number[t] for t in own if t in number), len(own.intersection(known)), *marks))
                yield pd.DataFrame(rows, columns=["toxic", "terms", "insults", "mark", "other_mark"])

        found = sample.mapInPandas(spot, "toxic int, terms array<int>, insults int, mark long, other_mark long").toPandas()
        terms += _covering_terms(found, candidates)

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(terms)
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "votes": [sorted(voters.votes(t)) for t in batch["text"]]})

    ballots = sample.mapInPandas(vote, "toxic int, votes array<int>").toPandas()
    sample.unpersist()
    # Each voter also gets a made-up text that it alone calls toxic, so that one which
    # the sample never woke keeps some weight, and a silent one counts as clean.
    size = len(terms) + len(PATTERNS)
    votes = np.vstack([np.zeros((len(ballots) + 1, size)), np.eye(size)])
    for row, spoken in enumerate(ballots["votes"]):
        votes[row, spoken] = 1
    labels = np.concatenate([ballots["toxic"].to_numpy(float), [0.0], np.ones(size)])
    target = label_posteriors(votes, labels)
    coef, bias = fit_linear(votes, target)
    return ToxicityModel(terms, np.maximum(coef, 0).round(6).tolist(), round(bias, 6))


def is_held_out(doc_id: Column) -> Column:
    """A third of the ids, never learnt from, by a checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame) -> DataFrame:
    """Labels outside the held-out third."""
    return labels.where(~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, and whether its id is in the held-out third."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, training_labels(read_table(spark, sf_dir, "labels")))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
