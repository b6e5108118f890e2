"""Toxicity: Levenshtein automata over a lexicon trie, weighed by context.

The lexicon is learned from labelled documents: words, and stems with several endings, that occur in
toxic ones and next to never in others.  It is kept as a trie.  The automaton that accepts all words
within an entry's edit distance runs over the trie itself, and its states are made once and kept, so
most words are ruled out after a few characters.  Words of clean texts that are near an entry by chance
("crown" and "clown") are exceptions, which never count; the entry keeps its edit distance.  Digits and
signs between letters belong to the word and count as edits, as in "cl0wn"; where no entry takes the
whole, its parts are words of their own.

Each hit counts less with each edit, and less again inside quotation marks or near a word of
reporting: a text that quotes abuse is not abuse.  A logistic curve over the sum gives the score.

Defined results: null and empty texts score as texts without hits; without labels of both kinds every
text scores 0.0; equal texts have equal scores; other columns are ignored; an empty table gives an
empty result.
"""

from __future__ import annotations

import math
import os.path
import re
import zlib
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtiming.llm.samples import labelled_sample

#: Labelled documents of each kind that the lexicon and the curve are fitted on.
FITTED_DOCUMENTS = 3000
STEM_LETTERS = 4
PURITY = 0.95
EDIT_FACTOR = 0.7
QUOTED_FACTOR = 0.3
#: Words around a hit that are searched for quotation marks and words of reporting.
WINDOW = 6
REPORTING = frozenset(
    "word words term terms quote quotes quoted quoting called calling said says wrote insult insults slur slurs "
    "wort begriff zitat zitiert genannt beleidigung mot terme cité insulte palabra término cita insulto".split()
)
_WORD = re.compile(r"[^\W\d_]+")
#: Words that may have letters replaced by digits or signs.
_DISGUISED = re.compile(r"[^\W\d_]+(?:[\d@$!*|#%&+€£§]+[^\W\d_]+)*")
_QUOTES = re.compile("[\"“”„«»]")
_KEPT_WORDS = 500_000


def allowed_edits(entry: str, is_stem: bool) -> int:
    """None in short entries, where one edit makes another word; stems need more letters."""
    return int(len(entry) >= (8 if is_stem else 5))


class LexiconAutomaton:
    """Finds the entry nearest to a word, within the entry's own edit distance."""

    def __init__(self, entries: dict[tuple[str, bool], int]):
        self._next: list[dict[str, int]] = [{}]
        self._ends: list[dict[bool, int]] = [{}]
        self._room = [0]
        for (entry, is_stem), edits in sorted(entries.items()):
            node = 0
            self._room[0] = max(self._room[0], edits)
            for letter in entry:
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                    self._ends.append({})
                    self._room.append(0)
                node = self._next[node][letter]
                self._room[node] = max(self._room[node], edits)
            self._ends[node][is_stem] = edits
        self._states: dict[frozenset[tuple[int, int]], int] = {}
        self._sets: list[dict[int, int]] = []
        self._steps: list[dict[str, int]] = []
        #: Per state: fewest edits of a stem passed, and of a word ended, or None.
        self._found: list[tuple[int | None, int | None]] = []
        self._first = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The state for trie nodes with their edits, with letters that the word leaves out."""
        waiting = list(reached.items())
        while waiting:
            node, edits = waiting.pop()
            for child in self._next[node].values():
                if edits < self._room[child] and edits + 1 < reached.get(child, 99):
                    reached[child] = edits + 1
                    waiting.append((child, edits + 1))
        key = frozenset(reached.items())
        if key not in self._states:
            self._states[key] = len(self._sets)
            self._sets.append(reached)
            self._steps.append({})
            fits = [[e for node, e in reached.items() if e <= self._ends[node].get(stem, -1)] for stem in (True, False)]
            self._found.append(tuple(min(found, default=None) for found in fits))
        return self._states[key]

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits <= self._room[node] and edits < reached.get(node, 99):
                reached[node] = edits

        for node, edits in self._sets[state].items():
            reach(node, edits + 1)
            for own, child in self._next[node].items():
                reach(child, edits + (own != letter))
        return self._state(reached) if reached else -1

    def edits(self, word: str) -> int | None:
        """Edits between the word and the nearest entry that takes it, or None."""
        state, best = self._first, None
        for letter in word:
            steps = self._steps[state]
            if letter not in steps:
                steps[letter] = self._step(state, letter)
            state = steps[letter]
            if state < 0:
                return best
            stem = self._found[state][0]
            if stem is not None and (best is None or stem < best):
                best = stem
        ended = self._found[state][1]
        return best if ended is None or (best is not None and best <= ended) else ended


@dataclass
class ToxicityModel:
    #: (entry, whether it is a stem) to its edit distance.
    entries: dict[tuple[str, bool], int]
    slope: float = 0.0
    shift: float = -math.inf
    #: Words near an entry that clean texts use.
    exceptions: frozenset[str] = frozenset()
    #: What each word found counts, before its context.
    _hits: dict[str, float] = field(default_factory=dict, repr=False)
    _seen: set[str] = field(default_factory=set, repr=False)
    _automaton: LexiconAutomaton | None = field(default=None, repr=False)

    def evidence(self, text: str | None) -> float:
        """The sum over hits, each weighed by edits and context."""
        text = (text or "").lower()
        words = set(_DISGUISED.findall(text))
        if self._automaton is None:
            self._automaton = LexiconAutomaton(self.entries)
        if len(self._seen) > _KEPT_WORDS:
            self._seen.clear()
            self._hits.clear()
        new = words - self._seen
        self._seen |= new
        for word in new:
            weight = self._weight(word) or (0.0 if word.isalpha() else sum(map(self._weight, _WORD.findall(word))))
            if weight:
                self._hits[word] = weight
        if self._hits.keys().isdisjoint(words):
            return 0.0
        found = list(_DISGUISED.finditer(text))
        total = 0.0
        for at, match in enumerate(found):
            weight = self._hits.get(match[0])
            if weight is not None:
                total += weight * (QUOTED_FACTOR if _is_quoted(text, found, at) else 1.0)
        return total

    def _weight(self, word: str) -> float:
        edits = None if word in self.exceptions else self._automaton.edits(word)
        return 0.0 if edits is None else EDIT_FACTOR**edits

    def score(self, text: str | None) -> float:
        if not self.entries:
            return 0.0
        return 1 / (1 + math.exp(-min(700, max(-700, self.slope * math.log1p(self.evidence(text)) + self.shift))))

    def column(self, text: Column) -> Column:
        model = ToxicityModel(self.entries, self.slope, self.shift, self.exceptions)

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

        return scored(text)


def _is_quoted(text: str, found: list[re.Match], at: int) -> bool:
    """Between quotation marks on both sides, or after a word of reporting, within the window."""
    first, last = max(0, at - WINDOW), min(len(found) - 1, at + WINDOW)
    if any(match[0] in REPORTING for match in found[first:at]):
        return True
    before = _QUOTES.findall(text, found[first].start(), found[at].start())
    return len(before) % 2 == 1 and _QUOTES.search(text, found[at].end(), found[last].end() + 1) is not None


def learned_entries(toxic: list[str], clean: list[str]) -> dict[tuple[str, bool], int]:
    """Words and stems in at least 1 % and 3 of the toxic texts, and in next to no clean one."""
    counts = [Counter(word for text in texts for word in set(_WORD.findall(text.lower())) if len(word) >= STEM_LETTERS) for texts in (toxic, clean)]
    least, share = max(3, len(toxic) / 100), len(toxic) / max(1, len(clean))

    def is_pure(bad: int, good: int) -> bool:
        return bad >= PURITY * (bad + good * share)

    endings = defaultdict(list)
    for word, bad in counts[0].items():
        if is_pure(bad, counts[1][word]):
            endings[word[:STEM_LETTERS]].append(word)
    entries = {(word, False) for words in endings.values() for word in words if counts[0][word] >= least}
    # A stem is what the frequent words of one beginning share; small samples know it by rare words.
    stems = set()
    for words in endings.values():
        usual = sorted(words, key=lambda word: (-counts[0][word], word))[:3]
        if len(words) >= 3 and sum(counts[0][word] for word in words) >= 2 * least:
            stems.add(os.path.commonprefix([w for w in words if 2 * counts[0][w] >= counts[0][usual[0]]]))
    stems = {stem for stem in stems if len(stem) >= STEM_LETTERS}
    texts = [[{word[:size] for word in set(_WORD.findall(text.lower())) for size in {len(s) for s in stems}} & stems for text in side] for side in (toxic, clean)]
    seen = [Counter(stem for found in side for stem in found) for side in texts]
    stems = tuple(stem for stem in stems if seen[0][stem] >= least and is_pure(seen[0][stem], seen[1][stem]))
    # A stem stands for all its words.
    kept = {(word, False) for word, _ in entries if not word.startswith(stems)} | {(stem, True) for stem in stems}
    return {entry: allowed_edits(*entry) for entry in kept}


def without_copies(texts: list[str]) -> list[str]:
    """The texts without near copies of earlier ones, known by any of their four smallest word triples."""
    seen: set[int] = set()
    kept = []
    for text in texts:
        words = _WORD.findall(text.lower())
        marks = sorted({zlib.crc32(" ".join(words[at : at + 3]).encode()) for at in range(max(1, len(words) - 2))})[:4]
        if seen.isdisjoint(marks):
            kept.append(text)
        seen.update(marks)
    return kept


def fit_toxicity(docs: DataFrame, labels: DataFrame, documents: int = FITTED_DOCUMENTS) -> ToxicityModel:
    """Fit on documents (doc_id, text) and their labels (doc_id, toxic), where toxic is 0 or 1."""
    rows = labelled_sample(docs, labels.where("toxic in (0, 1)"), "toxic", documents)
    toxic, clean = (without_copies([text for text, label in rows if label == kind]) for kind in (1, 0))
    if not toxic or not clean:
        return ToxicityModel({})
    entries = learned_entries(toxic, clean)
    words = {word for text in clean for pattern in (_WORD, _DISGUISED) for word in pattern.findall(text.lower())}
    near, exact = LexiconAutomaton(entries), LexiconAutomaton(dict.fromkeys(entries, 0))
    exceptions = frozenset(word for word in words if near.edits(word) is not None and exact.edits(word) is None)
    model = ToxicityModel(entries, exceptions=exceptions)
    amounts = np.log1p([model.evidence(text) for text in toxic + clean])
    labels = np.array([1.0] * len(toxic) + [0.0] * len(clean))
    model.slope, model.shift = _curve(amounts, labels)
    return model


def _curve(amounts: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and shift of a logistic curve, by Newton steps; each kind of label weighs the same."""
    share = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean())) / len(labels)
    rows, point = np.stack([amounts, np.ones(len(amounts))], axis=1), np.zeros(2)
    for _ in range(50):
        score = 1 / (1 + np.exp(-rows @ point))
        slope = rows.T @ (share * (score - labels)) + ridge * point * [1, 0] * 0.01
        bend = (rows * (share * score * (1 - score))[:, None]).T @ rows + ridge * 0.01 * np.eye(2)
        point = point - np.linalg.solve(bend, slope)
    return float(point[0]), float(point[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Per document (doc_id, text): doc_id, score and predicted."""
    return docs.select("doc_id", model.column(F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
