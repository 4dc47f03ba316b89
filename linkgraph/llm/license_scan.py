"""Search for short licence notices that tolerates small edits."""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Phrases that count wherever their words stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices, with their labels. The word in capitals tells a licence from others, so it must stand in the text as it is.
NOTICES = {
    "licensed under the APACHE license": "apache",
    "under the MIT license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "under the BSD license": "bsd",
    "MOZILLA public license": "mpl",
    "under the MPL license": "mpl",
    "ECLIPSE public license": "epl",
    "creative commons ATTRIBUTION": "cc-by",
    "creative commons attribution SHAREALIKE": "cc-by-sa",
    "creative commons attribution NONCOMMERCIAL": "cc-by-nc",
    "creative commons attribution noncommercial SHAREALIKE": "cc-by-nc-sa",
    "creative commons attribution NODERIVATIVES": "cc-by-nd",
    "dedicated to the public DOMAIN": "public-domain",
}
#: One edit is allowed for so many characters of a phrase.
CHARACTERS_PER_EDIT = 10
MAX_EDITS = 3

#: Lower-cases ASCII and turns every other ASCII character than letters and digits into a space.
FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()


@dataclass
class Phrase:
    """A phrase cut into one piece more than it may have edits: at least one piece is then untouched.

    Words in capitals must not be edited.
    """

    text: str
    label: str
    base: bool
    edits: int = 0
    pieces: list[tuple[int, bytes]] = field(default_factory=list)

    def __post_init__(self) -> None:
        self.fixed = [f" {word} ".lower().encode() for word in self.text.split() if word.isupper()]
        self.text = self.text.lower()
        self.data = f" {self.text} ".encode()
        self.edits = min(MAX_EDITS, len(self.text) // CHARACTERS_PER_EDIT)
        cuts = [len(self.data) * i // (self.edits + 1) for i in range(self.edits + 2)]
        self.pieces = [(a, self.data[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.near = regex.compile(b"(?b)(?:%s){e<=%d}" % (regex.escape(self.data, literal_spaces=True), self.edits))

    def places(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """(start, end, edits) of each place in ``data``, which has one space around every word."""
        exact, rough = set(), set()
        for offset, piece in self.pieces:
            at = data.find(piece)
            while at >= 0:
                start = at - offset
                if start >= 0 and data.startswith(self.data, start):
                    exact.add(start)
                elif self.edits:
                    rough.add(max(0, start))
                at = data.find(piece, at + 1)
        yield from ((start, start + len(self.data), 0) for start in exact)
        done = sorted(exact)
        seen = set()
        for start in sorted(rough):
            found = self.near.search(data, max(0, start - self.edits), start + len(self.data) + self.edits)
            if found and not all(word in data[found.start() : found.end()] for word in self.fixed):
                continue
            if found and found.start() not in seen and not any(abs(found.start() - x) < len(self.data) for x in near_values(done, found.start())):
                seen.add(found.start())
                yield found.start(), found.end(), sum(found.fuzzy_counts)


def near_values(values: list[int], x: int) -> list[int]:
    """The values on either side of x in a sorted list."""
    at = bisect(values, x)
    return values[max(0, at - 1) : at + 1]


def longest(found: list[tuple]) -> list[tuple]:
    """What is found of a text, without notices that overlap a longer phrase's; those of PHRASES stay. Each is (label, base, start, end, edits, size)."""
    kept: list[tuple] = []
    ends: list[tuple[int, int]] = []  # of longer notices, in order of place; they don't overlap
    for notice in sorted(found, key=lambda f: (-f[5], f[4], f[2], f[0])):
        _, base, start, end, *_ = notice
        at = bisect(ends, (start, end))
        free = all(b <= start or a >= end - 1 for a, b in ends[max(0, at - 1) : at + 1])
        if free:
            ends.insert(at, (start, end - 1))
        if free or base:
            kept.append(notice)
    return kept


def find_notices(docs: DataFrame, notices: dict[str, str] = NOTICES) -> DataFrame:
    """The columns of ``docs``, n_words and ``notices``: array of (label, base, word, last, edits, size), ordered by word.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII; ASCII is lower-cased. ``word`` and ``last`` are
    the numbers of the first and the last word of a notice as it stands in the text, ``size`` is the length of its phrase, ``base`` marks the PHRASES found without an edit. A null text counts as empty. The new columns
    replace those of the same name. Repeated rows are scanned like any other.

    ``notices`` maps phrases to labels; see NOTICES. Where several overlap, the longest phrase counts.
    """
    phrases = [Phrase(t, label, True) for t, label in PHRASES.items()] + [Phrase(t, label, False) for t, label in notices.items()]

    @F.pandas_udf("n_words long, notices array<struct<label string, base boolean, word long, last long, edits int, size int>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            words = (text or "").encode().translate(FOLD).split()
            data = b" " + b" ".join(words) + b" "
            found = [
                (p.label, p.base and not edits, data.rfind(b" ", 0, start + 1), start + len(data[start:end].rstrip()), edits, len(p.text))
                for p in phrases
                for start, end, edits in p.places(data)
            ]
            rows, word, at = [], 0, 0
            for label, base, start, end, edits, size in sorted(longest(found), key=lambda f: (f[2], f[0])):
                word, at = word + data.count(b" ", at, start), start
                rows.append({"label": label, "base": base, "word": word, "last": word + data.count(b" ", start + 1, end), "edits": edits, "size": size})
            out.append((len(words), rows))
        return pd.DataFrame(out, columns=["n_words", "notices"])

    return docs.withColumn("_scan", scan("text")).withColumns({"n_words": F.col("_scan.n_words"), "notices": F.col("_scan.notices")}).drop("_scan")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many licence phrases it has and where, the labels of all notices, and how sure the best one is."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = lambda rows: F.array_join(F.array_sort(F.array_distinct(F.transform(rows, lambda r: r["label"]))), ",")
    base = F.filter("notices", lambda r: r["base"])
    words = F.transform(F.col("base"), lambda r: r["word"])
    return find_notices(docs).withColumn("base", base).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        labels(F.col("base")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda r: 1 - r["edits"] / r["size"])), F.lit(0.0)).alias("score"),
    )
