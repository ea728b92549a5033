"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over all words of the examples. A word's IDF is multiplied by how
surely its share of toxic examples differs from that of others, so that words which say nothing about toxicity
weigh little, but none is left out. Exact cosine neighbours come from an inverted index in blocks: each word
keeps its largest weight per block of examples, which bounds the cosine of every example there, so blocks that
can't hold a nearer neighbour are skipped. The few words that many examples share bound nothing; they are
summed for all examples at once. Votes weigh by cosine and by how many labelled rows an example
stands for, so scores are shares of toxic text, not of the sample."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXAMPLES = 1_000  # labelled rows of each class that the index holds at most
NEIGHBOURS = 15
BLOCK = 32  # examples per block
FREQUENT = 1 / 8  # share of the examples beyond which a word is held as a row of a dense table
FIRST_BLOCKS = 16  # blocks that a search reads at first; each further step reads four times as many
PRIOR_WEIGHT = 0.05  # votes for the overall share of toxic rows
EVIDENCE = 3
#: Turns the ASCII characters that no word has into blanks.
MARKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str) -> list[str]:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return text.lower().encode().translate(MARKS).decode().split()


def spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all ranges one after the other, and the length of each range."""
    lengths = ends - starts
    before = np.cumsum(lengths) - lengths
    return np.arange(int(lengths.sum())) + np.repeat(starts - before, lengths), lengths


class Index:
    """Unit vectors of the examples (doc_id, toxic, word counts) as an inverted index in blocks. ``stands_for``
    is the number of labelled rows per example of each class, ``prior`` the score of texts without known words."""

    def __init__(self, examples: list[tuple[int, int, dict[str, int]]], stands_for: dict[int, float], prior: float):
        self.prior = prior
        examples = sorted((e for e in examples if e[2]), key=lambda e: e[0])
        self.term = {w: i for i, w in enumerate(sorted({w for _, _, counts in examples for w in counts}))}
        if not examples:
            return
        toxic = np.array([e[1] for e in examples], bool)
        terms = [np.array([self.term[w] for w in counts], np.int64) for _, _, counts in examples]
        self.weight = self.word_weights(terms, toxic)
        vectors = [self.unit(t, np.fromiter(e[2].values(), float)) for t, e in zip(terms, examples)]
        # neighbours in the list share their heaviest word, so that blocks differ
        order = sorted(range(len(examples)), key=lambda i: (int(vectors[i][0][vectors[i][1].argmax()]), i))
        self.ids = np.array([examples[i][0] for i in order], np.int64)
        self.toxic = toxic[order]
        self.votes = np.where(self.toxic, stands_for[1], stands_for[0])
        self.votes = self.votes / self.votes.mean()
        self.blocks = -(-len(order) // BLOCK)
        term = np.concatenate([vectors[i][0] for i in order])
        row = np.repeat(np.arange(len(order)), [len(vectors[i][0]) for i in order])
        value = np.concatenate([vectors[i][1] for i in order])
        frequent = np.bincount(term) > FREQUENT * len(order)
        self.table_row = np.where(frequent, np.cumsum(frequent) - 1, -1)  # of each word, -1 for those in the blocks
        self.table = np.zeros((int(frequent.sum()), self.blocks * BLOCK))
        dense = frequent[term]
        self.table[self.table_row[term[dense]], row[dense]] = value[dense]
        term, row, value = term[~dense], row[~dense], value[~dense]
        by_term = np.lexsort((row, term))
        term, self.rows, self.values = term[by_term], row[by_term], value[by_term]
        # an entry is a word's postings in one block
        place = term * self.blocks + self.rows // BLOCK
        first = np.flatnonzero(np.diff(place, prepend=-1))
        self.postings = np.append(first, len(place))
        self.entry_block = place[first] % self.blocks
        self.entry_most = np.maximum.reduceat(self.values, first) if len(first) else np.zeros(0)
        self.entries = np.searchsorted(place[first] // self.blocks, np.arange(len(self.term) + 1))

    def word_weights(self, terms: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
        """IDF times the distance, in standard errors, between a word's count in toxic examples and the count
        to expect. Near copies mostly share the two smallest hashes of their words; they count once."""
        hashes = np.array([zlib.crc32(w.encode()) for w in self.term], np.int64)
        apart = {(bool(y), *np.sort(hashes[t])[:2].tolist()): i for i, (t, y) in reversed(list(enumerate(zip(terms, toxic))))}
        counted = sorted(apart.values())
        count = lambda rows: np.bincount(np.concatenate([np.zeros(0, np.int64), *(terms[i] for i in rows)]), minlength=len(self.term))
        found, bad = count(counted), count([i for i in counted if toxic[i]])
        share = toxic[counted].mean()
        surety = np.abs(bad - found * share) / np.sqrt(found * share * (1 - share) + 1)
        return np.log((len(counted) + 1) / np.maximum(found, 1)) * (surety + 0.01)

    def unit(self, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words in order and their weights in a vector of length 1."""
        order = np.argsort(terms)
        values = (1 + np.log(counts[order])) * self.weight[terms[order]]
        return terms[order], values / np.sqrt(values @ values)

    def nearest(self, terms: np.ndarray, values: np.ndarray, k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the ``k`` examples with the largest positive cosines, and these; ties to the smaller row."""
        at = self.table_row[terms]
        dense, query = at >= 0, np.zeros(len(self.table))
        query[at[dense]] = values[dense]
        base = query @ self.table
        terms, values = terms[~dense], values[~dense]
        entries, lengths = spans(self.entries[terms], self.entries[terms + 1])
        factors, block = np.repeat(values, lengths), self.entry_block[entries]
        bounds = base.reshape(-1, BLOCK).max(1) + np.bincount(block, factors * self.entry_most[entries], self.blocks)
        order = np.argsort(-bounds, kind="stable")
        rows, cosines, at, step = np.zeros(0, np.int64), np.zeros(0), 0, FIRST_BLOCKS
        while at < self.blocks:
            least = cosines[-1] - 1e-9 if len(rows) == k else 0.0
            now = order[at:at + step]
            now = now[bounds[now] > least]
            if not len(now):
                break
            chosen = np.zeros(self.blocks, bool)
            chosen[now] = True
            here = chosen[block]
            postings, lengths = spans(self.postings[entries[here]], self.postings[entries[here] + 1])
            scores = np.where(np.repeat(chosen, BLOCK), base, 0) + np.bincount(
                self.rows[postings], np.repeat(factors[here], lengths) * self.values[postings], len(base))
            hit = np.flatnonzero(scores)
            rows, cosines = np.concatenate([rows, hit]), np.concatenate([cosines, scores[hit]])
            best = np.lexsort((rows, -cosines))[:k]
            rows, cosines = rows[best], cosines[best]
            at, step = at + step, 4 * step
        return rows, cosines

    def score(self, text: str) -> tuple[float, list[dict]]:
        """The share of toxic votes among the nearest examples, and the first of these."""
        counts = Counter(words(text))
        terms = np.fromiter((self.term.get(w, -1) for w in counts), np.int64, len(counts))
        known = terms >= 0
        if not known.any():
            return self.prior, []
        rows, cosines = self.nearest(*self.unit(terms[known], np.fromiter(counts.values(), float, len(counts))[known]))
        votes = cosines * self.votes[rows]
        score = (float(votes @ self.toxic[rows]) + PRIOR_WEIGHT * self.prior) / (float(votes.sum()) + PRIOR_WEIGHT)
        return score, [{"doc_id": int(self.ids[r]), "toxic": bool(self.toxic[r]), "cosine": float(c)} for r, c in zip(rows[:EVIDENCE], cosines)]


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Index:
    """An index of at most ``examples`` labelled documents of each class, those with the smallest hashes of
    doc_id (a whole number). ``labels`` has doc_id and toxic (1 or 0; others are left out; 1 wins where a document
    has both). Of rows with the same doc_id, the one with the smallest text counts.

    Without labelled texts of both classes every score is the share of toxic labels, or 0."""
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    prior = total.get(1, 0) / max(1, sum(total.values()))
    order = F.xxhash64("doc_id")
    chosen = known.filter("toxic = 1").orderBy(order, "doc_id").limit(examples).unionByName(
        known.filter("toxic = 0").orderBy(order, "doc_id").limit(examples))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(words(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").cast(pa.int64()), batch.column("toxic").cast(pa.int32()),
                pa.array([list(c) for c in counts], pa.list_(pa.string())), pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))],
                names=["doc_id", "toxic", "words", "counts"])

    # at most 2 * examples rows are broadcast and returned
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = texts.mapInArrow(count, "doc_id long, toxic int, words array<string>, counts array<int>").filter(F.size("words") > 0).collect()
    size = Counter(r["toxic"] for r in rows)
    if len(size) < 2:
        return Index([], {}, prior)
    return Index([(r["doc_id"], r["toxic"], dict(zip(r["words"], r["counts"]))) for r in rows], {c: total[c] / size[c] for c in size}, prior)


def score(docs: DataFrame, index: Index, text: str = "text") -> DataFrame:
    """``docs`` with score (0 to 1) and evidence (the nearest examples: doc_id, toxic, cosine) in place of the
    text. Only the text decides; null, empty and unknown texts get the overall share of toxic labels."""
    kept = [f for f in docs.schema.fields if f.name not in (text, "score", "evidence")]
    names = [f.name for f in kept]
    evidence = T.ArrayType(T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("toxic", T.BooleanType()), T.StructField("cosine", T.DoubleType())]))
    shared = docs.sparkSession.sparkContext.broadcast(index)  # bounded by EXAMPLES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("toxic", pa.bool_()), ("cosine", pa.float64())]))
        for batch in batches:
            results = [shared.value.score(t or "") for t in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array([r[0] for r in results], pa.float64()),
                                              pa.array([r[1] for r in results], kind)], names=[*names, "score", "evidence"])

    return docs.select(*names, text).mapInArrow(run, T.StructType([*kept, T.StructField("score", T.DoubleType()), T.StructField("evidence", evidence)]))
