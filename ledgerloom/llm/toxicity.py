"""Score texts for toxicity with a learned lexicon that also catches misspelled terms.

The lexicon comes from labelled texts: beginnings of words that toxic texts use
far more often than clean ones, in different surroundings (so a repeated text
proves nothing), and the whole words seen with them. Words are matched by a trie
of the lexicon intersected with a Levenshtein automaton: a word may differ from
a whole term by one edit. How far such near matches count is measured on the
labelled texts, too.

Each different word that is found adds its log likelihood ratio to the log odds
of a toxic text; it adds less where the words around it quote or report it.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.frames import SLICE_BYTES, stored, tidy, with_arrow_columns
from ledgerloom.llm.words import text_slices
from ledgerloom.workers import ship_package

#: Labelled texts that a lexicon is learned from, about.
SAMPLE_ROWS = 20_000
#: Letters of the shortest beginning of a word that may stand for the word.
MIN_STEM = 4
#: A stem has so many surroundings that chance gives them all to toxic texts with a probability below 10^-CERTAINTY.
CERTAINTY = 5
#: Times that a stem is more frequent in toxic texts, at least; and what counts at most.
LEAST_RATIO, MOST_RATIO = 5.0, 5000.0
#: Surroundings of a term that a toxic text has, about; a ratio of texts is so much lower than one of surroundings.
PER_TEXT = 9.0
#: Closes a word, so that a whole word is the beginning of no other.
END = "$"
#: A beginning stands for words never seen if so many different letters follow it.
PRODUCTIVE = 3
#: Words before and after a term that tell a quotation from abuse.
CONTEXT = 6
#: What a term still counts where it is quoted or reported.
QUOTED = 0.4
REPORTING = frozenset("said says say called calling wrote writes quote quoted quotes word term slur insult insults reported".split())
QUOTES = "\"“”„«»‘’"
_EDGES = string.punctuation + QUOTES + "…–—¿¡"
#: Words, and states of the automaton, that a Python worker remembers.
KNOWN = 100_000


def plain_word(word: str) -> str:
    return word.strip(_EDGES)


@dataclass
class Lexicon:
    """Log likelihood ratios of words with the beginnings ``stems`` and of misspelled terms (``near``); log odds before."""

    stems: dict[str, float] = field(default_factory=dict)
    near: dict[str, float] = field(default_factory=dict)
    prior: float = -2.2


def edits_allowed(term: str) -> int:
    return 1 if len(term) > MIN_STEM else 0


class LexiconAutomaton:
    """Deterministic automaton of all words within the allowed edits of a term, built as words ask for it.

    A state is a set of (trie node, edits so far). States and their steps are
    kept, so most words take one dictionary lookup per letter.
    """

    def __init__(self, lexicon: Lexicon):
        self.children: list[dict[str, int]] = [{}]
        self.stem: dict[int, float] = {}
        self.term: dict[int, str] = {}
        self.near = lexicon.near
        for stem, weight in lexicon.stems.items():
            self.stem[self._add(stem)] = weight
        for term in lexicon.near:
            self.term[self._add(term)] = term
        #: Most edits that a term below each node allows; -1 where there is none.
        self.most = [-1] * len(self.children)
        for term in lexicon.near:
            node = 0
            for letter in ["", *term]:
                node = self.children[node][letter] if letter else 0
                self.most[node] = max(self.most[node], edits_allowed(term))
        self._clear()

    def _add(self, word: str) -> int:
        node = 0
        for letter in word:
            if letter not in self.children[node]:
                self.children[node][letter] = len(self.children)
                self.children.append({})
            node = self.children[node][letter]
        return node

    def _clear(self) -> None:
        self.states: list[dict[int, int]] = []
        self.number: dict[frozenset, int] = {}
        self.steps: list[dict[str, int]] = []
        self.start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """Number of the state with these nodes and all that follow them by leaving letters out."""
        todo = list(nodes.items())
        while todo:
            node, edits = todo.pop()
            if nodes[node] == edits:
                for child in self.children[node].values():
                    if edits < self.most[child] and nodes.get(child, edits + 2) > edits + 1:
                        nodes[child] = edits + 1
                        todo.append((child, edits + 1))
        key = frozenset(nodes.items())
        if key not in self.number:
            self.number[key] = len(self.states)
            self.states.append(nodes)
            self.steps.append({})
        return self.number[key]

    def _step(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, edits in self.states[state].items():
            moves = [(child, edits + (own != letter)) for own, child in self.children[node].items()] + [(node, edits + 1)]
            for to, cost in moves:
                if cost <= self.most[to] and cost < after.get(to, cost + 1):
                    after[to] = cost
        self.steps[state][letter] = to = self._state(after) if after else -1
        return to

    def weight(self, word: str) -> float:
        """Log likelihood ratio of the word: of its longest stem or the term it nearly is; 0 if it matches nothing."""
        node, weight = 0, 0.0
        for letter in word + END:
            node = self.children[node].get(letter, -1)
            if node < 0:
                break
            weight = self.stem.get(node, weight)
        if weight:
            return weight
        term = self.nearest(word)
        return self.near[term] if term else 0.0

    def nearest(self, word: str) -> str | None:
        """The term with the fewest edits to ``word`` among those close enough."""
        if len(self.states) > KNOWN // 10:
            self._clear()
        state = self.start
        for letter in word:
            to = self.steps[state].get(letter)
            state = self._step(state, letter) if to is None else to
            if state < 0:
                return None
        found = [(edits, self.term[n]) for n, edits in self.states[state].items()
                 if n in self.term and edits <= edits_allowed(self.term[n])]
        return min(found)[1] if found else None


def word_evidence(labelled: DataFrame) -> DataFrame:
    """(word, toxic, clean): different surroundings in toxic texts, and clean texts, that have a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch, "text", SLICE_BYTES // 4):
                clean: Counter[str] = Counter()
                seen = []
                for text, toxic in zip(rows.column("text").to_pylist(), rows.column("toxic").to_pylist()):
                    words = [w for w in map(plain_word, (text or "").lower().split()) if w]
                    if toxic:
                        seen += zip(words, (f"{a} {b}" for a, b in zip(["", *words], [*words[1:], ""])))
                    else:
                        clean.update(set(words))
                seen = list(dict.fromkeys(seen))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([*(w for w, _ in seen), *clean], pa.string()),
                     pa.array([*(c for _, c in seen), *[None] * len(clean)], pa.string()),
                     pa.array([*[0] * len(seen), *clean.values()], pa.int64())], ["word", "around", "clean"])

    made = labelled.mapInArrow(tidy(run), "word string, around string, clean long")
    each = made.groupBy("word", F.xxhash64("around").alias("around"), F.col("around").isNotNull().cast("long").alias("toxic")).agg(
        F.sum("clean").alias("clean"))
    return each.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Learn from ``labelled`` (text, toxic 0 or 1), a sample of bounded size. Null labels are left out.

    Without toxic or without clean texts there is nothing to tell apart, and the lexicon is empty.
    """
    ship_package(labelled.sparkSession)
    labelled = stored(labelled.where("toxic IS NOT NULL"))
    n = {bool(r["toxic"]): r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return Lexicon()
    evidence = stored(word_evidence(labelled))
    share = n[True] / sum(n.values())
    least = max(2.0, CERTAINTY / -math.log10(share))
    ratio = lambda toxic, clean: (toxic / PER_TEXT / n[True]) / ((clean + 0.5) / n[False])
    # Beginnings have a least length; whole words count whatever theirs.
    begin = evidence.select(F.explode(F.expr(
        f"transform(sequence(least({MIN_STEM}, length(word) + 1), length(word) + 1), n -> left(word || '{END}', n))")).alias("stem"), "toxic", "clean")
    stems = begin.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where(
        (F.col("toxic") >= least) & (ratio(F.col("toxic"), F.col("clean")) >= LEAST_RATIO)).collect()
    followed = Counter(r["stem"][:-1] for r in stems)
    lexicon = Lexicon({r["stem"]: math.log(min(ratio(r["toxic"], r["clean"]), MOST_RATIO)) for r in stems
                       if r["stem"].endswith(END) or followed[r["stem"]] >= PRODUCTIVE},
                      prior=math.log(share / (1 - share)))
    if not lexicon.stems:
        return lexicon
    # Whole terms: words that are stems themselves and that clean texts do not use.
    terms = evidence.where((F.col("toxic") >= 2 * least) & (F.col("clean") == 0) & (F.length("word") > MIN_STEM))
    lexicon.near = {r["word"]: 0.0 for r in terms.select("word").collect() if r["word"] + END in lexicon.stems}
    lexicon.near = near_weights(evidence, lexicon)
    return lexicon


def near_weights(evidence: DataFrame, lexicon: Lexicon) -> dict[str, float]:
    """Log likelihood ratio of words that nearly match a term; terms that clean words come close to are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(lexicon)
        for batch in batches:
            found = [automaton.nearest(w) if w not in lexicon.near else None for w in batch.column("word").to_pylist()]
            yield batch.append_column("term", pa.array(found, pa.string()))

    near = evidence.where("clean > 0").mapInArrow(run, "word string, toxic long, clean long, term string")
    close = {r["term"] for r in near.where("term IS NOT NULL").select("term").distinct().collect()}
    return {t: lexicon.stems[t + END] / 2 for t in lexicon.near if t not in close}


def context_factor(words: list[str], at: int) -> float:
    """QUOTED if the words around a term quote or report it, else 1."""
    before, after = words[max(0, at - CONTEXT):at + 1], words[at:at + CONTEXT + 1]
    marked = any(w[0] in QUOTES for w in before) and any(w.rstrip(".,;:!?")[-1:] in tuple(QUOTES) for w in after)
    return QUOTED if marked or any(plain_word(w) in REPORTING for w in before[:-1]) else 1.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) and ``toxic_terms``, the words found; 0 and none for null and empty texts."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    held: dict[str, object] = {}

    def score(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        if not held:
            held.update(automaton=LexiconAutomaton(shared.value), known={})
        automaton, known, prior = held["automaton"], held["known"], shared.value.prior
        scores, terms = [], []
        for text in batch.column(text_col).to_pylist():
            words = (text or "").lower().split()
            if len(known) > KNOWN:
                known.clear()
            for w in set(words).difference(known):
                known[w] = automaton.weight(plain_word(w))
            found: dict[str, float] = {}
            for at, weight in enumerate(map(known.__getitem__, words)):
                if weight:
                    word = plain_word(words[at])
                    found[word] = max(found.get(word, 0.0), weight * context_factor(words, at))
            scores.append(1 / (1 + math.exp(-prior - sum(found.values()))) if found else 0.0)
            terms.append(list(found))
        return {"toxicity": pa.array(scores, pa.float64()), "toxic_terms": pa.array(terms, pa.list_(pa.string()))}

    fields = [T.StructField("toxicity", T.DoubleType()), T.StructField("toxic_terms", T.ArrayType(T.StringType()))]
    # Each word is a Python object here, so little text is read at a time.
    return with_arrow_columns(docs, text_col, fields, score, SLICE_BYTES // 8)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, id_col: str = "doc_id") -> DataFrame:
    """(text, toxic) of about ``rows`` labelled documents at most, chosen by a hash of the id."""
    labels = labels.where(f"{id_col} IS NOT NULL AND toxic IS NOT NULL").groupBy(id_col).agg(F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(labels.count(), 1))
    chosen = labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select(id_col, "text").join(F.broadcast(chosen), id_col).select("text", "toxic")
