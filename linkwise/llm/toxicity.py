"""Toxicity of texts, from abusive terms and their misspellings in context.

Abusive terms and stems are learnt from labelled documents and form a trie. Levenshtein automata of
all terms run over that trie at once; their joint states become one transition table, which reads
every word of every text in a few array steps. Each hit is judged with the words around it: between
quotation marks or shortly after words like "said" it counts as quoted. A logistic model weighs the
counts. Training texts stay in Spark: only counts of terms and of hits reach the driver.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkwise.llm.samples import fold, low_hash
from linkwise.llm.words import LOWER, chunks, text_bytes
from linkwise.session import materialize

#: Labelled documents of each class that training reads.
SAMPLE = 3000
#: A term needs so many different words before it in toxic texts (copies of one text show the same), and it must be
#: so many times as frequent there as in clean texts, in all places or in those outside quotations: clean texts quote
#: insults. Kinds of hits need a lift too.
MIN_PLACES = 6
MIN_LIFT = 50
MIN_KIND_LIFT = 15
STEMS = range(4, 11)
#: Shorter terms must match exactly; those shorter than any stem only as a whole word.
FUZZY_LENGTH = 5
#: Bytes on either side of a hit that tell quotation from abuse.
CONTEXT = 60
MARKS = re.compile("\"|“|”|„|«|»".encode())
#: The nearest mark before a quoted word stands after a space, the nearest one behind it before a space or a sign.
OPENED = re.compile(rb"(?:^|[\s(\[:-])(?:%b)(?:(?!%b).)*$" % (MARKS.pattern, MARKS.pattern), re.DOTALL)
CLOSED = re.compile(rb"(?:(?!%b).)*(?:%b)(?:$|[\s.,;:!?)\]-])" % (MARKS.pattern, MARKS.pattern), re.DOTALL)
#: Up to four words of the same sentence may follow a verb; "word" and "term" stand right before what they name.
REPORTING = re.compile(rb"\b(?:said|says|called|quot\w+|wrote|dit|sagte|dijo)\b(?:[^\w\x80-\xff.!?;]+[\w\x80-\xff]+){0,4}[^\w\x80-\xff.!?;]*$"
                       rb"|\b(?:word|term)s?[^\w.,!?;]*$")

LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
#: What a word's end can say: nothing, then a whole term or a stem, each exact or with one edit. The last three are a
#: whole term or a stem whose first letter is edited, and a whole term shorter than any stem. Ordinary words often look
#: like these, so they need hits in so many toxic texts to be trusted.
KINDS = 8
DOUBTFUL = 5
MIN_SUPPORT = 3


def words_of(text: str) -> list[tuple[str, bool]]:
    """Words, and whether each stands free or is quoted."""
    data = LOWER[np.frombuffer(text.encode(), np.uint8)].tobytes()
    return [(m[0].decode(), not in_quotes(data[max(0, m.start() - CONTEXT):m.start()], data[m.end():m.end() + CONTEXT]))
            for m in re.finditer(rb"[0-9a-z\x80-\xff]+", data)]


def stems_of(word: str) -> list[str]:
    """Beginnings of a word; a short word is its own."""
    return [word[:n] for n in STEMS if n <= len(word)] or [word]


def learn_terms(texts: DataFrame) -> list[str]:
    """Stems and words that occur almost only in toxic ``texts`` (n, toxic, text); a longer one only if no stem of it does."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n, toxic, text in zip(*(batch[c].to_pylist() for c in ("n", "toxic", "text")), strict=True):
                words, found = words_of(text), {}
                for (before, _), (word, free) in zip([("", True), *words], words, strict=False):
                    for s in stems_of(word):
                        key = s, before if toxic else str(n)
                        found[key] = found.get(key, False) or free
                yield pa.RecordBatch.from_pydict({
                    "toxic": pa.array([toxic] * len(found), pa.bool_()), "stem": pa.array([s for s, _ in found], pa.string()),
                    "place": pa.array([x for _, x in found], pa.string()), "free": pa.array(found.values(), pa.bool_())})

    sizes = {r[0]: r[1] for r in texts.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return []
    # A place is the word before in toxic texts, and the text in clean ones.
    found = texts.mapInArrow(places, "toxic boolean, stem string, place string, free boolean")
    found = found.groupBy("stem", "toxic", "place").agg(F.max("free").alias("free"))
    found = found.groupBy("stem").agg(*(F.count_if(c).alias(name) for name, c in {
        "bad": F.col("toxic"), "free_bad": F.expr("toxic AND free"), "good": F.expr("NOT toxic"), "free_good": F.expr("NOT toxic AND free")}.items()))
    lifted = lambda n, m: F.col(n) / sizes[True] >= MIN_LIFT * (F.col(m) + 0.5) / sizes[False]
    found = found.where((F.col("bad") >= MIN_PLACES) & (lifted("bad", "good") | lifted("free_bad", "free_good")))
    return choose_terms({r[0]: r[1] for r in found.select("stem", "bad").collect()})


def choose_terms(sure: dict[str, int]) -> list[str]:
    """Of stems and their numbers of places, those that say most about what a term is."""
    short = {s for s in sure if len(s) < STEMS.start}
    longer_by_one: dict[str, list[str]] = {}
    for s in sure:
        longer_by_one.setdefault(s[:-1], []).append(s)
    terms: set[str] = set()
    for s in sure.keys() - short:
        if not any(s[:n] in sure for n in range(STEMS.start, len(s))):
            # The longest stem found in nearly all the same places says more than a shorter one.
            while longer := [x for x in longer_by_one.get(s, ()) if sure[x] >= 0.9 * sure[s]]:
                s = min(longer)
            terms.add(s)
    return sorted(terms | short, key=lambda s: (-sure[s], s))


class TermAutomaton:
    """Reads words byte by byte: ``table[state, letter[byte]]`` is the next state, ``kind[state]`` what a word ending there is.

    Bytes that no term holds share a column of the table, so it stays small however many terms there are.
    """

    def __init__(self, terms: list[str]):
        trie: list[dict[int, int]] = [{}]
        whole: dict[int, int] = {}
        for term in terms:
            node = 0
            for byte in term.encode():
                node = trie[node].setdefault(byte, len(trie))
                if node == len(trie):
                    trie.append({})
            whole[node] = len(term)
        longest = self.longest_below(trie, whole)
        letters = sorted({b for node in trie for b in node})
        self.letter = np.zeros(256, np.uint8)
        self.letter[letters] = np.arange(1, len(letters) + 1)
        # A state: places in the trie, each with 0 for no edit so far, 1 for one, 2 for one of the first letter, and the
        # best stem found on the way, 3 for none.
        start = self.grown({(0, 0)}, trie, longest)
        states, rows, kinds = {(start, 3): 0}, [], []
        todo = [(start, 3)]
        for places, best in todo:
            ends = [e for node, e in places if whole.get(node, 0) >= (FUZZY_LENGTH if e else STEMS.start)]
            short = any(e == 0 and 0 < whole.get(node, 0) < STEMS.start for node, e in places)
            best = min([best, *ends])
            end = min([3, *ends])
            kinds.append(1 + end if end < 2 else 3 + best if best < 2 else 5 if end == 2 else 6 if best == 2 else 7 if short else 0)
            row = []
            for byte in [None, *letters]:
                after = self.grown({(n, x) for node, e in places for n, x in self.steps(trie[node], node, e, byte)}, trie, longest)
                key = after, best
                if key not in states:
                    states[key] = len(todo)
                    todo.append(key)
                row.append(states[key])
            rows.append(row)
        self.table, self.kind = np.array(rows, np.int32), np.array(kinds, np.uint8)

    @staticmethod
    def longest_below(trie: list[dict[int, int]], whole: dict[int, int]) -> list[int]:
        longest = [whole.get(i, 0) for i in range(len(trie))]
        for i in reversed(range(len(trie))):
            longest[i] = max([longest[i], *(longest[n] for n in trie[i].values())])
        return longest

    @staticmethod
    def steps(children: dict[int, int], node: int, edits: int, byte: int | None) -> Iterator[tuple[int, int]]:
        """Read one byte: as it stands, in place of another, or as one too many."""
        if byte in children:
            yield children[byte], edits
        if edits == 0:
            edit = 1 if node else 2
            yield from ((n, edit) for n in children.values())
            yield node, edit

    @staticmethod
    def grown(places: set[tuple[int, int]], trie: list[dict[int, int]], longest: list[int]) -> frozenset:
        """Also skip one letter of a term; places that a cheaper one covers or that can't match go."""
        places = places | {(n, 1 if node else 2) for node, e in places if e == 0 for n in trie[node].values()}
        return frozenset((n, e) for n, e in places if e == 0 or longest[n] >= FUZZY_LENGTH and not any((n, x) in places for x in range(e)))

    def read(self, buf: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Kind of every word."""
        out = np.zeros(len(start), np.uint8)
        live, state, at = np.arange(len(start)), np.zeros(len(start), np.int32), start
        dead = self.dead()
        while len(live):
            state = self.table[state, self.letter[buf[at]]]
            at = at + 1
            over = at == end[live]
            out[live[over]] = self.kind[state[over]]
            go = ~over & ~dead[state]
            live, state, at = live[go], state[go], at[go]
        return out

    def dead(self) -> np.ndarray:
        """States from which nothing is ever found."""
        own = np.arange(len(self.table))[:, None]
        return (self.table == own).all(axis=1) & (self.kind == 0)


def hits(texts: list[bytes], automaton: TermAutomaton) -> np.ndarray:
    """For every text, how many hits of each kind stand free, and how many are quoted."""
    buf = LOWER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    edge = np.flatnonzero(np.diff(LETTERS[buf], prepend=False))
    start, end = edge[::2], edge[1::2]
    kind = automaton.read(buf, start, end)
    hit = np.flatnonzero(kind)
    doc = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start[hit], "right")
    data = buf.tobytes()
    quoted = [in_quotes(data[max(0, a - CONTEXT):a], data[b:b + CONTEXT]) for a, b in zip(start[hit].tolist(), end[hit].tolist(), strict=True)]
    cell = (doc * 2 + np.array(quoted, np.int64)) * KINDS + kind[hit]
    return np.bincount(cell, minlength=len(texts) * 2 * KINDS).reshape(len(texts), 2, KINDS)


def in_quotes(before: bytes, after: bytes) -> bool:
    before, after = before.rpartition(b"\n")[2], after.partition(b"\n")[0]
    return bool(OPENED.search(before) and CLOSED.match(after)) or bool(REPORTING.search(before))


class ToxicityModel:
    """Terms, their automaton, the kinds of hits that can be trusted, and a logistic model of free and quoted hits."""

    def __init__(self, terms: list[str]):
        self.terms = terms
        self.automaton = TermAutomaton(terms)
        self.trusted = np.ones(KINDS)
        self.weights = np.array([-3.0, 4.0, 0.0])

    def fit(self, toxic: np.ndarray, clean: np.ndarray) -> None:
        """Learn which kinds of hits to trust, and their weights, from the hits that :meth:`count` finds in labelled texts."""
        counts = toxic, clean
        # Of all hits, and of the free ones alone.
        bad, good = ((np.stack([c.sum(axis=1), c[:, 0]], axis=1) > 0).sum(axis=0) for c in counts)
        lifted = (bad + 0.1) / (len(counts[0]) + 1) >= MIN_KIND_LIFT * (good + 0.1) / (len(counts[1]) + 1)
        # Misspellings are rarer than the terms themselves, so a kind that training never met is trusted, unless doubtful.
        self.trusted = np.where(np.arange(KINDS) < DOUBTFUL, lifted | (good == 0), lifted & (bad >= MIN_SUPPORT)).any(axis=0).astype(float)
        y = np.repeat([1.0, 0.0], [len(c) for c in counts])
        x = np.column_stack([np.ones(len(y)), self.features(np.concatenate(counts))])
        prior, ridge = self.weights, np.diag([0.01, 0.1, 0.1])
        for _ in range(100):  # damped Newton steps, held near the values above where labels say little
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = x.T @ (y - p) - ridge @ (self.weights - prior)
            self.weights = self.weights + 0.5 * np.linalg.solve((x.T * np.maximum(p * (1 - p), 0.01)) @ x + ridge, slope)

    def count(self, texts: list[bytes]) -> np.ndarray:
        return np.concatenate([np.zeros((0, 2, KINDS), np.int64), *(hits(texts[a:b], self.automaton) for a, b in chunks(texts))])

    def features(self, counts: np.ndarray) -> np.ndarray:
        found = counts @ self.trusted
        return (found > 0) + 0.1 * np.log1p(found)  # one hit is enough; more make it surer

    def score(self, texts: list[bytes]) -> np.ndarray:
        z = self.weights[0] + self.features(self.count(texts)) @ self.weights[1:]
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   sample: int = SAMPLE) -> ToxicityModel:
    """A model of at most ``sample`` documents of each class, chosen by a hash of their ids.

    Null ids and labels don't count. Of rows with the same id, the one with the smallest text counts.
    """
    rows = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("__id"), F.col(label_col).alias("__label")).distinct()
    order = Window.partitionBy("__label").orderBy(F.xxhash64("__id"), "__id")
    chosen = rows.where(low_hash(rows, "__label", F.xxhash64("__id"), sample)).withColumn("__n", F.row_number().over(order)).where(F.col("__n") <= sample)  # two classes: at most 2 x sample rows
    found = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id"))
    found = found.groupBy(F.col("__n").alias("n"), (F.col("__label") == 1).alias("toxic")).agg(F.min(F.coalesce(text_col, F.lit(""))).alias("text"))
    found = materialize(found, "toxicity-sample")
    # Terms come from one half of the toxic texts and weights from the other, so that chance terms earn no weight.
    model = ToxicityModel(learn_terms(found.where("NOT toxic OR n % 2 = 1")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = model.count(text_bytes(batch["text"])).reshape(-1, 2 * KINDS)
            yield pa.RecordBatch.from_arrays([batch["n"], batch["toxic"], pa.array(counts.tolist(), pa.list_(pa.int64()))], ["n", "toxic", "hits"])

    # At most `sample` short rows: half of each class.
    counted = sorted(map(tuple, found.where("n % 2 = 0").mapInArrow(count, "n int, toxic boolean, hits array<long>").collect()))
    model.fit(*(np.array([h for _, toxic, h in counted if toxic == kind], np.int64).reshape(-1, 2, KINDS) for kind in (True, False)))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``score`` from 0 to 1 (higher is more toxic).

    A null or empty text gets the score of a text without any hit. Rows don't affect each other; a column named
    ``score`` is replaced.
    """
    rest = [c for c in docs.columns if c not in (text_col, "score")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_bytes(batch[text_col])
            scores = model.score(texts)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in rest), pa.array(scores)], [*rest, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*rest).schema)
    return docs.mapInArrow(judge, f"{fields}, score double")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document. Fold 0 of 5 is held out of training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    model = train_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    scored = score_toxicity(docs.withColumn("held_out", fold("doc_id", 5) == 0), model)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
