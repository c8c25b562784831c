"""Toxicity by a weighted finite-state grammar over clauses.

Words are first read as symbols: insult, threat, person, speaker, negation, reported speech. Three small
transducers, for denials, for reports and for whom a clause is aimed at, are composed into one that
reads the symbols of a clause and says what it does, such as aiming an insult at someone or only
reporting one. Each such reading has a weight. Single words have none, so a clause counts once
however many bad words it has.

Insults, threats and weights are learned from labelled texts. A word is known by its beginning, so
that all its endings are found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.llm.language import is_held_out
from nestflow.llm.shingles import shingle_sets
from nestflow.llm.storage import read_table
from nestflow.session import store

# At most this many labelled texts teach, chosen by a hash of their ids.
SAMPLE_TEXTS = 40_000
# Lengths of word beginnings that may name an insult or a threat; shorter words are learned whole. What
# one needs: a share of toxic texts among those that have it, and a chance below ``CHANCE`` of such a
# share if it had nothing to do with the labels.
STEM_CHARS = range(4, 9)
WHOLE_WORDS = range(2, 4)
MIN_PURITY = 0.95
CHANCE = 2e-4
MAX_STEMS = 10_000

# Words of the symbols in English, German, French and Spanish.
WORDS = {
    "threat": "kill hurt destroy murder töten umbringen verletzen tuer détruire frapper matar destruir golpear",
    "person": "you your yourself he she they du dich dir ihr sie tu te toi vous ils tú usted ustedes ellos",
    "speaker": "i i'll i'm we we'll ich wir je nous yo voy vamos nosotros",
    "negation": "not never isn't aren't don't won't nicht kein keine nie pas jamais nunca jamás",
    "only": "only just nur seulement solo sólo",
    "report": "said says called quoted wrote sagte nannte schrieb dit écrit appelé dijo llamó escribió",
}
SYMBOLS = [*WORDS, "insult"]


@dataclass(frozen=True)
class Transducer:
    """What each symbol leads to: from (state, symbol) to (state, output).

    Any other pair leaves the state as it is and passes the symbol on.
    """

    start: object
    steps: dict[tuple[object, str], tuple[object, str]]

    def step(self, state: object, symbol: str) -> tuple[object, str]:
        return self.steps.get((state, symbol), (state, symbol))


def compose(first: Transducer, second: Transducer) -> Transducer:
    """One transducer that does what ``second`` does with the output of ``first``."""
    start = (first.start, second.start)
    steps: dict[tuple[object, str], tuple[object, str]] = {}
    waiting = [start]
    while waiting:
        state = waiting.pop()
        if (state, SYMBOLS[0]) in steps:
            continue
        for symbol in SYMBOLS:
            one, passed = first.step(state[0], symbol)
            two, output = second.step(state[1], passed)
            steps[state, symbol] = (one, two), output
            waiting.append((one, two))
    return Transducer(start, steps)


# "not a fool" denies, "not only a fool" does not. A second insult outweighs a denial or a report of the first.
DENIALS = Transducer("plain", {
    ("plain", "negation"): ("denying", ""), ("denying", "only"): ("plain", ""),
    ("denying", "insult"): ("plain", "negated insult"), ("denying", "threat"): ("plain", "negated threat")})
REPORTS = Transducer("plain", {
    ("plain", "report"): ("reporting", ""),
    ("reporting", "insult"): ("plain", "reported insult"), ("reporting", "threat"): ("plain", "reported threat")})
# An insult is aimed if its clause names a person. A threat needs someone whom it is aimed at: "I will
# hurt you" or "hurt you", but not "you hurt my ears".
AIMS = Transducer("open", {
    ("open", "person"): ("facing", ""), ("open", "speaker"): ("vowing", ""), ("open", "threat"): ("striking", ""),
    ("open", "insult"): ("insulting", "insult"), ("insulting", "person"): ("facing", "aimed insult"),
    ("facing", "insult"): ("facing", "aimed insult"), ("facing", "speaker"): ("vowing", ""),
    ("vowing", "threat"): ("striking", ""), ("vowing", "person"): ("vowing to", ""), ("vowing", "insult"): ("insulting", "insult"),
    ("vowing to", "threat"): ("open", "aimed threat"), ("vowing to", "insult"): ("facing", "aimed insult"),
    ("striking", "person"): ("open", "aimed threat"), ("striking", "insult"): ("insulting", "insult")})
CLAUSE = compose(compose(DENIALS, REPORTS), AIMS)

# Weights of the readings before any label is seen, and how many labelled texts they count for.
PRIOR = {"insult": 0.7, "aimed insult": 0.9, "aimed threat": 0.8, "negated insult": 0.2, "reported insult": 0.2,
         "negated threat": 0.05, "reported threat": 0.1}
PRIOR_TEXTS = 4
CLAUSE_END = re.compile(r"[.!?;:,\n|]+")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of the stored ``documents``, learned from three quarters of their ``labels``."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = is_held_out(F.col("doc_id"), 4, 2)
    found = score(docs, learn(docs, labels.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= 0.3).cast("int").alias("predicted"), "clauses")


@dataclass
class Grammar:
    """Beginnings of insults and of threats, and the weight of each reading of a clause."""

    stems: list[str]
    threats: list[str]
    weights: dict[str, float]


def learn(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> Grammar:
    """Insults, threats and weights from a bounded sample of the labelled texts.

    Near copies of one text teach once. Null texts and labels are ignored.
    """
    sample = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
              .filter("toxic in (0, 1) and id is not null").orderBy(F.xxhash64("id"), "toxic").limit(SAMPLE_TEXTS))
    texts = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).filter("text is not null")
             .join(F.broadcast(sample), "id").mapInArrow(_with_smallest_shingle, "shingle long, toxic int, text string")
             .dropDuplicates(["shingle", "toxic"]).select("toxic", "text"))
    texts = store(texts, "labelled")
    share = texts.agg(F.avg("toxic")).first()[0] or 0.0
    counts = (texts.mapInArrow(_count_stems, "kind string, stem string, toxic long, others long").groupBy("kind", "stem")
              .agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"))
              .filter(_telling(F.col("toxic"), F.col("others"), share))
              .orderBy(F.desc("toxic"), "stem", "kind").limit(MAX_STEMS).collect())
    stems = _shortest({row["stem"] for row in counts if row["kind"] == "insult"})
    threats = [t for t in _shortest({row["stem"] for row in counts if row["kind"] == "threat"}) if not _begins(t, set(stems))]
    ends = (texts.mapInArrow(partial(_count_ends, stems, threats), "state string, toxic long, texts long")
            .groupBy("state").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")).collect())
    weights = dict(PRIOR)
    for row in ends:
        prior = PRIOR.get(row["state"], 0.0)
        weights[row["state"]] = (row["toxic"] + PRIOR_TEXTS * prior) / (row["texts"] + PRIOR_TEXTS)
    return Grammar(stems, threats, weights)


def _telling(toxic: Column, others: Column, share: float) -> Column:
    """Whether a word's texts are toxic too often to be so by chance, if ``share`` of all texts are.

    The chance is bounded by the relative entropy of the two shares (Chernoff).
    """
    texts = toxic + others
    pure = toxic / texts
    if not 0 < share < 1:
        return F.lit(False)
    entropy = pure * F.log(pure / share) + F.when(others > 0, (1 - pure) * F.log((1 - pure) / (1 - share))).otherwise(0)
    return (toxic > 0) & (pure >= MIN_PURITY) & (pure > share) & (texts * entropy > -math.log(CHANCE))


def _begins(word: str, stems: set[str]) -> bool:
    """Whether a word is one of the stems or begins with one; short stems are whole words."""
    return word in stems or any(word[:k] in stems for k in STEM_CHARS if k < len(word))


def _shortest(stems: set[str]) -> list[str]:
    """The stems without those that begin with another."""
    return sorted(s for s in stems if not any(s[:k] in stems for k in STEM_CHARS if k < len(s)))


def score(docs: DataFrame, grammar: Grammar, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score, clauses)``, one row per input row.

    ``clauses`` names the matched clauses of the whole text by kind, with their numbers; the
    score is the chance that at least one kind of them is toxic. A text without a matched
    clause, as an empty or null one, has the share of toxic texts among such labelled texts.
    Other columns are ignored.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).mapInArrow(
        partial(_score, grammar), f"id {id_type}, score double, clauses map<string, int>").withColumnRenamed("id", id_column)


class Clauses:
    """Finds the clauses of a text that may insult or threaten, and where each ends in the grammar."""

    def __init__(self, stems: list[str], threats: Iterable[str] = ()) -> None:
        self.stems, self.threats = set(stems), set(threats)
        self.symbols = {word: symbol for symbol, words in WORDS.items() for word in words.split()}
        self.search = ahocorasick.Automaton()
        for word in [*stems, *threats, *WORDS["threat"].split()]:
            self.search.add_word(word, len(word))
        self.search.make_automaton()

    def ends(self, text: str | None) -> Counter[str]:
        text = (text or "").lower()
        found: Counter[str] = Counter()
        done = 0
        for last, size in self.search.iter(text):
            first = last - size + 1
            if first < done or (first and text[first - 1].isalpha()) or (size in WHOLE_WORDS and text[last + 1:last + 2].isalpha()):
                continue
            start = max((text.rfind(mark, done, first) for mark in ".!?;:,\n|"), default=-1) + 1
            end = CLAUSE_END.search(text, last + 1)
            done = end.end() if end else len(text)
            found[self.read(text[start:done])] += 1
        return +Counter({state: n for state, n in found.items() if state in PRIOR})

    def read(self, clause: str) -> str:
        """What a clause does, by its gravest reading; ``start`` if it does nothing."""
        state, found = CLAUSE.start, "start"
        for word in WORD.findall(clause):
            symbol = self.symbol(word)
            if symbol:
                state, output = CLAUSE.step(state, symbol)
                found = max(found, output, key=lambda reading: PRIOR.get(reading, 0))
        return found

    def symbol(self, word: str) -> str | None:
        if word in self.symbols:
            return self.symbols[word]
        return "insult" if _begins(word, self.stems) else "threat" if _begins(word, self.threats) else None


def _with_smallest_shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near copies mostly share their smallest shingle hash."""
    for batch in batches:
        first = [int(s[0].view("int64")) if len(s) else 0 for s in shingle_sets(batch["text"].to_pylist(), 5)]
        yield pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), batch["toxic"], batch["text"]],
                                         names=["shingle", "toxic", "text"])


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts each beginning occurs at all, and in how many where a threat would stand."""
    for batch in batches:
        counts: tuple[Counter[tuple[str, str]], Counter[tuple[str, str]]] = (Counter(), Counter())
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            text = text.lower()
            for kind, words in (("insult", set(WORD.findall(text))), ("threat", _vowed(text))):
                counts[toxic].update({(kind, stem) for w in words for stem in _beginnings(w)})
        keys = sorted(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict({
            "kind": pa.array([kind for kind, _ in keys], pa.string()), "stem": pa.array([stem for _, stem in keys], pa.string()),
            "toxic": pa.array([counts[1][k] for k in keys], pa.int64()), "others": pa.array([counts[0][k] for k in keys], pa.int64())})


def _beginnings(word: str) -> list[str]:
    return [word] if len(word) in WHOLE_WORDS else [word[:k] for k in STEM_CHARS if k <= len(word)]


def _vowed(text: str) -> set[str]:
    """Words that a speaker may be about to do to someone, as in "I will ... you"."""
    speakers, persons = set(WORDS["speaker"].split()), set(WORDS["person"].split())
    found: set[str] = set()
    for clause in CLAUSE_END.split(text):
        words = WORD.findall(clause)
        first = next((i for i, w in enumerate(words) if w in speakers), len(words))
        if not persons.isdisjoint(words[first:]):
            found.update(words[first:])
    return found - speakers - persons


def _count_ends(stems: list[str], threats: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    clauses = Clauses(stems, threats)
    texts: Counter[str] = Counter()
    toxic: Counter[str] = Counter()
    for batch in batches:
        for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            for state in clauses.ends(text) or ["none"]:
                texts[state] += 1
                toxic[state] += label
    states = sorted(texts)
    yield pa.RecordBatch.from_pydict({"state": pa.array(states, pa.string()),
                                      "toxic": pa.array([toxic[s] for s in states], pa.int64()),
                                      "texts": pa.array([texts[s] for s in states], pa.int64())})


def _score(grammar: Grammar, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    clauses = Clauses(grammar.stems, grammar.threats)
    for batch in batches:
        found = [clauses.ends(text) for text in batch["text"].to_pylist()]
        scores = []
        for states in found:
            harmless = 1.0
            for state in states or ["none"]:
                harmless *= 1 - grammar.weights.get(state, 0.0)
            scores.append(1 - harmless)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(scores, pa.float64()),
             pa.array([list(f.items()) for f in found], pa.map_(pa.string(), pa.int32()))], names=["id", "score", "clauses"])
