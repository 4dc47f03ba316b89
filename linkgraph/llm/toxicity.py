"""Toxicity of documents: disguised words are restored first, then the restored text is scored.

A writer who wants to slip past a filter writes ``1d10t``, ``i d i o t`` or ``idiooot``. Each such place is read as a lattice of the letters that
may have been meant, and the cheapest way through it, under a model of which letters follow each other in the corpus, is the word.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.sinks.shared import saved

#: Letters that a digit or sign may stand for; ``*`` may stand for any.
LOOKS_LIKE = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e", "*": "abcdefghijklmnopqrstuvwxyz",
}
#: What it costs, as a negative logarithm, that a writer put a sign for a letter, any letter's ``*``, or a letter once more.
SIGN, STAR, AGAIN = 0.7, 3.3, 0.5
#: The model's symbols: 0 between words, 1 to 26 for ASCII letters, with or without accents, 27 for all others.
SYMBOLS = 28

_SIGNS = re.escape("".join(LOOKS_LIKE))
_PART = re.compile(rf"[^\W_]|[{_SIGNS}]")
#: Where a word looks disguised: signs between or before letters, or a letter three times in a row.
_DISGUISED = re.compile(rf"[^\W\d_][{_SIGNS}]+(?=[^\W_])|(?<![\w{_SIGNS}])[{_SIGNS}]+(?=[^\W\d_])|([^\W\d_])\1\1")
#: Four or more single characters with gaps of the same kind between them.
_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:( |\.|-|_|\*)[^\W_])(?:\1[^\W_]){2,}(?![^\W_])")

#: Labelled documents that the classifier is fitted on at most. They are chosen by a hash of their id.
TRAINING_ROWS = 20_000
FEATURES = 1 << 18
#: Keeps the weights of rare words small.
REGULARISATION = 2e-4
#: Word beginnings of so many bytes count as well, for words that share a stem.
STEMS = (4, 5)
#: Turns every ASCII character that isn't a letter into a space.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@lru_cache(1)
def letter_symbols() -> np.ndarray:
    """The symbol of each code point below 0x3000."""
    table = np.zeros(0x3000, np.uint8)
    for code in range(0x3000):
        if chr(code).isalpha():
            base = unicodedata.normalize("NFKD", chr(code).lower())[0]
            table[code] = ord(base) - 96 if "a" <= base <= "z" else SYMBOLS - 1
    return table


def symbols_of(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return np.where(codes < 0x3000, letter_symbols()[np.minimum(codes, 0x2FFF)], SYMBOLS - 1).astype(np.int64)


def letter_costs(texts: DataFrame) -> np.ndarray:
    """Cost of each symbol after the two before it, as a negative logarithm, from the counts of all letters of ``text``."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for frame in frames:
            for text in frame["text"]:
                if text:
                    s = np.concatenate([[0], symbols_of(text), [0]])
                    s = s[np.append(True, (s[1:] > 0) | (s[:-1] > 0))]  # one gap between words
                    total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        some = np.flatnonzero(total)
        yield pd.DataFrame({"three": some, "n": total[some]})

    counts = np.zeros(SYMBOLS**3)
    # At most SYMBOLS ** 3 rows, whatever the corpus.
    for three, n in texts.select("text").mapInPandas(count, "three int, n long").groupBy("three").agg(F.sum("n")).collect():
        counts[three] = n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = counts.sum(axis=0) + 0.1
    backed = pairs / pairs.sum(axis=1, keepdims=True)
    return -np.log((counts + 5 * backed) / (counts.sum(axis=2, keepdims=True) + 5))


class Restorer:
    """Puts letters back where a text has signs, gaps or repetitions for them."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs.tolist()
        self.known: dict[str, str] = {}

    def options(self, char: str, before: str) -> list[tuple[str, float]]:
        """What a character may have been meant as, with its cost; '' for nothing."""
        if char in LOOKS_LIKE:
            found = [(letter, STAR if char == "*" else SIGN) for letter in LOOKS_LIKE[char]]
        else:
            found = [(char, 0.0)] if char.isalnum() else [("", 0.0), (" ", SIGN)]
        return found + [("", AGAIN)] * (char == before)

    def decoded(self, word: str) -> str:
        """The cheapest way through the letters that ``word`` may stand for."""
        # By the last two symbols: cost, and the letters so far as a chain.
        ways: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        before = ""
        for char in word:
            new: dict[tuple[int, int], tuple[float, tuple]] = {}
            options = [(letter, cost, int(symbols_of(letter)[0]) if letter else -1) for letter, cost in self.options(char, before)]
            for (a, b), (so_far, letters) in ways.items():
                for letter, cost, symbol in options:
                    if symbol < 0:
                        state, total, chain = (a, b), so_far + cost, letters
                    else:
                        state, total, chain = (b, symbol), so_far + cost + self.costs[a][b][symbol], (letters, letter)
                    if state not in new or total < new[state][0]:
                        new[state] = (total, chain)
            ways, before = new, char
        _, chain = min(((cost + self.costs[a][b][0], letters) for (a, b), (cost, letters) in ways.items()), key=lambda way: way[0])
        out = []
        while chain:
            chain, letter = chain
            out.append(letter)
        return "".join(reversed(out))

    def word(self, word: str) -> str:
        if word not in self.known:
            if len(self.known) >= 50_000:
                self.known.clear()
            self.known[word] = self.decoded(word)
        return self.known[word]

    def text(self, text: str) -> str:
        """``text`` in lower case, with its disguised words restored."""
        text = _SPACED.sub(lambda m: self.word(m[0]), text.lower())
        out, done = [], 0
        for found in _DISGUISED.finditer(text):
            if found.start() < done:
                continue
            start, end = found.start(), found.end()
            while start > done and _PART.match(text[start - 1]):
                start -= 1
            while end < len(text) and _PART.match(text[end]):
                end += 1
            last = end
            while not text[last - 1].isalnum():  # signs at the end are only signs
                last -= 1
            out += [text[done:start], self.word(text[start:last])]
            done = last
        return "".join([*out, text[done:]])


def restore(docs: DataFrame, costs: np.ndarray) -> DataFrame:
    """The columns of ``docs`` and ``restored``: ``text`` in lower case with disguised words put right; '' for a null text."""

    @F.pandas_udf("string")
    def restored(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(costs)
        for texts in frames:
            yield pd.Series([restorer.text(text) if text else "" for text in texts], dtype=object)

    return docs.withColumn("restored", restored("text"))


def hashed_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) for each distinct word and word beginning of each text, in ascending order."""
    own = [set(text.encode().translate(LETTERS).split()) for text in texts]
    words, owner = list(chain.from_iterable(own)), np.repeat(np.arange(len(own)), list(map(len, own)))
    if not words:
        return owner, owner
    sizes, found = np.array(list(map(len, words))), []
    for n in (0, *STEMS):
        on = sizes > n
        part = np.array([word[: n or None] for word in compress(words, on)], dtype=object)
        hashed = pd.util.hash_array(part, categorize=False) >> np.uint64(n)  # other features for beginnings
        found.append(owner[on] * FEATURES + (hashed % np.uint64(FEATURES)).astype(np.int64))
    return np.divmod(np.unique(np.concatenate(found)), FEATURES)


def with_features(docs: DataFrame, costs: np.ndarray) -> DataFrame:
    """The columns of ``docs`` and features, a sparse vector that marks what ``hashed_words`` finds in the restored ``text``."""

    @F.pandas_udf("array<int>")
    def found(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(costs)
        for texts in frames:
            yield pd.Series([hashed_words([restorer.text(text or "")])[1] for text in texts], dtype=object)

    vector = F.udf(lambda places: SparseVector(FEATURES, places, [1.0] * len(places)), VectorUDT())
    return docs.withColumn("features", vector(found("text")))


def scores(docs: DataFrame, costs: np.ndarray, weights: np.ndarray, intercept: float) -> DataFrame:
    """(doc_id, score) of the restored ``text`` by a logistic regression with these weights."""

    @F.pandas_udf("double")
    def score(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        restorer = Restorer(costs)
        for texts in frames:
            out = []
            for begin in range(0, len(texts), 200):
                restored = [restorer.text(text or "") for text in texts[begin : begin + 200]]
                text, feature = hashed_words(restored)
                out.append(np.bincount(text, weights[feature], len(restored)) + intercept)
            yield pd.Series(1 / (1 + np.exp(-np.concatenate([np.empty(0), *out]))))

    return docs.select("doc_id", score("text").alias("score"))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) for every row of ``docs``: how likely it is toxic, from 0 to 1, and whether it is (1 or 0).

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; others are ignored) for some of them. The letter model is
    counted on all texts. The classifier, a logistic regression on the words of the restored text, is fitted on the labelled documents,
    TRAINING_ROWS at most. Only the text counts for a score: rows with equal texts have equal scores, and null
    counts as empty. If an id has several labels, the highest counts. Without labels of both kinds, each score is the share of toxic ones.
    """
    docs = docs.select("doc_id", "text")
    costs = letter_costs(docs)
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").cast("double").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    training = saved(with_features(docs.join(F.broadcast(chosen), "doc_id"), costs).select("features", "toxic"))
    count = dict(training.groupBy("toxic").count().collect())
    if len(count) < 2:
        share = F.lit(float(bool(count.get(1.0))))
        scored = docs.select("doc_id", share.alias("score"))
    else:
        model = LogisticRegression(labelCol="toxic", regParam=REGULARISATION, standardization=False, maxIter=60).fit(training)
        scored = scores(docs, costs, model.coefficients.toArray(), model.intercept)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned from four fifths of the labels; ``held_out`` marks documents of the other fifth."""
    held_out = lambda: F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    found = toxicity(spark.read.parquet(f"{data_dir}/documents.parquet"), labels)
    return found.select("doc_id", held_out().alias("held_out"), "score", "predicted")
