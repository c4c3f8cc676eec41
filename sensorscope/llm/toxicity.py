"""Tag toxic words with a linear-chain conditional random field and score documents by them.

Labels mark whole documents, so the words to learn from are found first: a word or word stem is
toxic where toxic documents use it in several different contexts and clean ones do not.  The field then learns
from these tokens how words, their stems and endings, and the tags of neighbours speak for a tag.
A document's score is the highest marginal probability of the toxic tag among its words.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorscope.llm.texts import documents, map_texts, shared
from sensorscope.sources.tables import read_table

#: Labelled documents of each class used for learning at most, whatever the table's size.
LABELLED_SAMPLE = 1_000
PREDICTED_FROM = 0.3
SPAN_FROM = 0.5
HELD_OUT_OF, HELD_OUT = 4, 2

WEIGHTS, ALWAYS = 2**18, 0
STEM_BYTES = (4, 5, 6)
MIN_CONTEXTS, MIN_ODDS = 4, 20.0
STEPS, RATE, SHRINK = 40, 1.0, 1e-2
#: Before anything is learnt a word is hardly ever toxic.
PRIOR = -5.0
SETTLED = 1e-4
REMEMBERED_WORDS = 1_000_000
WORD = re.compile(r"[^\x20\x09-\x0D]+")
PUNCTUATION = b".,;:!?\"'()[]*_-"


def words_of(text: str) -> list[bytes]:
    return [w.strip(PUNCTUATION) for w in text.lower().encode("utf-8", "surrogatepass").split()]


def _stems(word: bytes) -> list[bytes]:
    return [word, *(word[:n] + b"~" for n in STEM_BYTES if len(word) > n)]


def _features(word: bytes) -> list[int]:
    """The word, its stems and its ending, hashed; short words repeat the whole word for missing stems."""
    stems = _stems(word)
    parts = [*stems, *[word] * (1 + len(STEM_BYTES) - len(stems)), b"~" + word[-4:]]
    return [ALWAYS, *(1 + zlib.crc32(p) % (WEIGHTS - 1) for p in parts)]


def _messages(emission: np.ndarray, first: np.ndarray, link: np.ndarray, start: float) -> np.ndarray:
    """Log odds of the toxic tag after each token, given the tokens up to it.

    ``first`` marks the tokens that begin a document and ``link[i, j]`` scores tag j after tag i.
    Every token is updated at once until nothing changes.  What lies far back fades quickly, and
    after as many rounds as the longest text has tokens the result is exact.
    """
    (stay_clean, turn_toxic), (turn_clean, stay_toxic) = np.exp(link)
    odds = emission + start
    while True:
        # in place, as the arrays are as long as all texts together
        before = np.roll(odds, 1)
        np.exp(np.clip(before, -50, 50, out=before), out=before)
        new = stay_toxic * before
        new += turn_toxic
        before *= turn_clean
        before += stay_clean
        new /= before
        np.log(new, out=new)
        new[first] = start
        new += emission
        odds -= new
        if not len(new) or np.abs(odds, out=odds).max() < SETTLED:
            return new
        odds = new


@dataclass
class TagField:
    """Weights of hashed word features, and scores of tag pairs and of a toxic first word."""

    weights: np.ndarray = field(default_factory=lambda: np.where(np.arange(WEIGHTS) == ALWAYS, PRIOR, 0.0))
    link: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    start: float = 0.0

    def marginals(self, emission: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of the toxic tag for every token, with the forward and backward log odds."""
        forward = _messages(emission, first, self.link, self.start)
        last = np.roll(first, -1)
        # the same recursion from the end; a last token has nothing after it
        backward = _messages(emission[::-1], last[::-1], self.link.T, 0.0)[::-1] - emission
        return 1 / (1 + np.exp(-np.clip(forward + backward, -60, 60))), forward, backward

    def learn(self, features: np.ndarray, tokens: np.ndarray, first: np.ndarray, tags: np.ndarray) -> None:
        """Raise the likelihood of ``tags``; token t has the features of row ``tokens[t]``."""
        follows, squares, squares_link = ~first, np.full(WEIGHTS, 1e-8), np.full((2, 2), 1e-8)
        seen = np.zeros((2, 2))
        np.add.at(seen, (tags[:-1][follows[1:]], tags[1:][follows[1:]]), 1)
        for _ in range(STEPS):
            emission = self.weights[features].sum(1)[tokens]
            p, forward, backward = self.marginals(emission, first)
            missing = np.bincount(tokens, tags - p, len(features))
            slope = np.bincount(features.ravel(), np.repeat(missing, features.shape[1]), WEIGHTS) - SHRINK * self.weights * (np.arange(WEIGHTS) != ALWAYS)
            before, after = forward[:-1][follows[1:]], (emission + backward)[1:][follows[1:]]
            joint = np.empty((4, len(before)))
            for k, row in enumerate(joint):
                row[:] = self.link[k // 2, k % 2]
                row += before if k // 2 else 0
                row += after if k % 2 else 0
            joint -= joint.max(0)
            np.exp(joint, out=joint)
            joint /= joint.sum(0)
            expected = joint.sum(1).reshape(2, 2)
            squares += slope**2
            squares_link += (seen - expected) ** 2
            self.weights += RATE * slope / np.sqrt(squares)
            self.link += RATE * (seen - expected) / np.sqrt(squares_link)


def toxic_tokens(texts: list[list[bytes]], toxic: list[bool]) -> set[bytes]:
    """Words and stems that toxic texts use in several contexts and clean texts hardly ever.

    Uses count once per pair of neighbours, so that copies of one text prove nothing.
    """
    share = sum(map(len, (w for w, t in zip(texts, toxic) if not t))) / max(1, sum(map(len, (w for w, t in zip(texts, toxic) if t))))
    uses = _contexts([w for w, t in zip(texts, toxic) if t])
    marks = {stem: len(found) * share for stem, found in uses.items() if len(found) >= MIN_CONTEXTS and len(found) * share > MIN_ODDS / 2}
    del uses
    # a stem goes as soon as clean texts use it too often, so few contexts of theirs are ever held
    _contexts([w for w, t in zip(texts, toxic) if not t], marks)
    return set(marks)


def _contexts(texts: list[list[bytes]], marks: dict[bytes, float] | None = None) -> dict[bytes, set[int]]:
    """The different pairs of neighbours of every stem; of ``marks`` alone where given, which loses those used too often."""
    found: dict[bytes, set[int]] = defaultdict(set)
    for words in texts:
        for before, word, after in zip([b"", *words], words, [*words[1:], b""]):
            if word:
                context = hash((before, after))
                for stem in _stems(word):
                    if marks is None:
                        found[stem].add(context)
                    elif stem in marks:
                        found[stem].add(context)
                        if marks[stem] <= MIN_ODDS * (len(found[stem]) + 0.5):
                            del marks[stem], found[stem]
    return found


def fit(texts: list[str], toxic: list[bool]) -> TagField:
    """A field learnt from labelled texts; without toxic ones it tags nothing."""
    seen: dict[bytes, bytes] = {}  # one object for all uses of a word
    model, split = TagField(), [[seen.setdefault(w, w) for w in words_of(t)] for t in texts]
    split, toxic = [w for w in split if w], [t for w, t in zip(split, toxic) if w]
    if not any(toxic):
        model.weights[ALWAYS] = -20.0
        return model
    marks = toxic_tokens(split, toxic)
    index: dict[bytes, int] = {}
    tokens = np.fromiter((index.setdefault(w, len(index)) for words in split for w in words), np.int64)
    marked = np.array([any(s in marks for s in _stems(w)) for w in index])
    lengths = np.array(list(map(len, split)))
    first = np.zeros(len(tokens), bool)
    first[np.cumsum(lengths) - lengths] = True
    features = np.fromiter(chain.from_iterable(map(_features, index)), np.int64).reshape(len(index), -1)
    model.learn(features, tokens, first, (marked[tokens] & np.repeat(toxic, lengths)).astype(int))
    return model


class WordScores(dict):
    """What each word by itself says for the toxic tag, worked out on first sight."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def __missing__(self, word: bytes) -> float:
        self[word] = found = float(self.weights[_features(word)].sum())
        return found


def score_texts(model: TagField, scores: WordScores, texts: list[str]) -> tuple[list[float], list[list[dict]]]:
    """Score and toxic spans of each text."""
    if len(scores) > REMEMBERED_WORDS:
        scores.clear()
    split = [words_of(t) for t in texts]
    lengths = np.array(list(map(len, split)), int)
    ends = np.cumsum(lengths)
    first = np.zeros(ends[-1] if len(ends) else 0, bool)
    first[(ends - lengths)[lengths > 0]] = True
    emission = np.fromiter(map(scores.__getitem__, chain.from_iterable(split)), float, len(first))
    p = model.marginals(emission, first)[0]
    totals, spans = [], []
    for text, end, n in zip(texts, ends, lengths):
        own = p[end - n: end]
        totals.append(float(own.max()) if n else 0.0)
        found: list[dict] = []
        if totals[-1] >= SPAN_FROM:
            for k, m in enumerate(WORD.finditer(text)):
                if own[k] >= SPAN_FROM:
                    found.append({"start": m.start(), "end": m.end(), "probability": float(own[k])})
        spans.append(found)
    return totals, spans


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE, keep_text: bool = False) -> DataFrame:
    """Add ``score`` (0 to 1) and ``spans``, the toxic words with their offsets in code points.

    ``labels`` has ``doc_id`` and ``toxic``; up to ``sample`` documents of each class, picked by a hash
    of their id, are learnt from.  Texts are scored one by one by their words alone, so repeated rows get
    equal scores; null and empty texts score 0, and an empty table stays empty.
    """
    labels = labels.select("doc_id", "toxic")
    # ids are picked before any text is read, so what moves does not grow with the corpus
    picked = [labels.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for t in (1, 0)]
    known = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    rows = [(r["text"] or "", r["toxic"] == 1) for r in known.orderBy(F.xxhash64("doc_id")).collect()]
    model = fit([t for t, _ in rows], [y for _, y in rows])
    tagger = shared(docs.sparkSession, model)
    memory: dict[str, WordScores] = {}

    def compute(texts: list) -> list:
        field_ = tagger()
        scores = memory.setdefault("words", WordScores(field_.weights))
        return list(score_texts(field_, scores, [t or "" for t in texts]))

    fields = "score double, spans array<struct<start:bigint,end:bigint,probability:double>>"
    return map_texts(docs, compute, fields, keep_text=keep_text)


def is_held_out(doc_id: str = "doc_id", of: int = HELD_OUT_OF, part: int = HELD_OUT) -> Column:
    return F.crc32(F.col(doc_id).cast("string")) % of == part


def toxicity_of_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity scores of all documents, learnt without the quarter of labels that is held out."""
    labels = read_table(spark, source_dir, "labels").where(~is_held_out())
    scored = score_toxicity(documents(read_table(spark, source_dir, "documents")), labels)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score",
        (F.col("score") >= PREDICTED_FROM).cast("int").alias("predicted"), "spans",
    )
