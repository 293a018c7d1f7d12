"""License scans: a positional index of rare licence words, checked by mandatory phrases.

Licence notices are short and sit inside long files, often re-wrapped or with words changed.  The
index holds, for each notice template, its words that are rarest in the scanned corpus, with their
positions.  Words of a file that agree on where a template would begin point at a notice; the
template's mandatory phrase must stand there too.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup_pulse.llm.texts import plain_words, text_bytes

#: Label, notice text and the phrase that must stand in it.
TEMPLATES = (
    ("mit", "Released under the MIT License", "mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "free of charge"),
    ("apache", "Licensed under the Apache License, Version 2.0", "apache license"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public license"),
    ("gpl", "under the terms of the GNU General Public License as published by the Free Software Foundation", "gnu general public license"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "lesser general public license"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation", "affero general public license"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "source and binary forms"),
    ("mpl", "subject to the terms of the Mozilla Public License", "mozilla public license"),
    ("cc-by", "Licensed under CC BY 4.0", "cc by 4 0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc"),
    ("cc0", "dedicated to the public domain under CC0 1.0 Universal", "cc0 1 0"),
)
#: Rare words of a template in the index.
ANCHORS = 5
#: Words of a text whose votes are held at once.
STRETCH = 1 << 14
#: Words by which a notice may be shifted against its template.
SLACK = 2
_FOUND = "n_words long, places array<struct<word:long,label:string>>, notices array<struct<word:long,label:string,score:double>>"


class LicenseIndex:
    """Postings of each template's rarest words: word to (template, position)."""

    def __init__(self, templates: Sequence[tuple[str, str, str]], rarity: Mapping[bytes, float], phrases: Mapping[str, str]) -> None:
        self.labels = [label for label, _, _ in templates]
        self.words = [plain_words(text.encode()) for _, text, _ in templates]
        self.keys = [b" %b " % b" ".join(plain_words(key.encode())) for _, _, key in templates]
        self.rarity = dict(rarity)
        self.phrases = [(b" %b " % b" ".join(plain_words(phrase.encode())), label) for phrase, label in phrases.items()]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for template, words in enumerate(self.words):
            rarest = sorted(set(words), key=lambda w: (-self.rarity.get(w, 0.0), w))[:ANCHORS]
            for position, word in enumerate(words):
                if word in rarest:
                    self.postings[word].append((template, position))
        self.postings = dict(self.postings)

    def scan(self, text: bytes) -> dict:
        """All places of the fixed phrases, and the notices found through the index with their scores."""
        words = plain_words(text)
        joined = b" " + b" ".join(words) + b" "
        places = [{"word": at, "label": label} for phrase, label in self.phrases for at in _word_places(joined, phrase)]
        return {"n_words": len(words), "places": places, "notices": self._notices(words, joined)}

    def _votes(self, words: list[bytes], first: int, last: int) -> dict[tuple[int, int], set[bytes]]:
        """The rare words between two places that agree on where a template would begin."""
        votes: dict[tuple[int, int], set[bytes]] = defaultdict(set)
        for at in range(first, min(last, len(words))):
            for template, position in self.postings.get(words[at], ()):
                for shift in range(-SLACK, SLACK + 1):
                    votes[template, at - position + shift].add(words[at])
        return votes

    def _notices(self, words: list[bytes], joined: bytes) -> list[dict]:
        keys = {key: list(_word_places(joined, key)) for key in set(self.keys)}
        best: dict[str, tuple[float, int]] = {}
        reach = max(map(len, self.words), default=0) + 2 * SLACK
        for part in range(0, len(words), STRETCH):
            for (template, start), seen in self._votes(words, part, part + STRETCH + reach).items():
                length, key = len(self.words[template]), self.keys[template]
                if 2 * len(seen) <= min(ANCHORS, length):
                    continue
                low, high = max(0, start - SLACK), start + length + SLACK
                at = bisect_left(keys[key], low)
                if at < len(keys[key]) and keys[key][at] + key.count(b" ") - 1 <= high:
                    wanted = Counter(self.words[template])
                    weigh = lambda counts: sum(n * self.rarity.get(w, 0.0) for w, n in counts.items())
                    score = weigh(wanted & Counter(words[low:high])) / (weigh(wanted) or 1.0)
                    label = self.labels[template]
                    best[label] = max(best.get(label, (0.0, 0)), (score, -max(0, start)))
        return [{"word": -start, "label": label, "score": min(1.0, score)} for label, (score, start) in sorted(best.items())]


def _word_places(text: bytes, phrase: bytes) -> Iterator[int]:
    """The numbers of the words at which ``phrase`` stands; both have a space around each word."""
    at, counted, word = text.find(phrase), 0, 0
    while at >= 0:
        word, counted = word + text.count(b" ", counted, at), at
        yield word
        at = text.find(phrase, at + 1)


def word_rarity(documents: DataFrame, vocabulary: set[bytes]) -> dict[bytes, float]:
    """Inverse document frequency of each vocabulary word over all texts; the result has one entry per word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, holding = 0, Counter()
        for batch in batches:
            for text in text_bytes(batch["text"]):
                texts += 1
                holding.update(vocabulary.intersection(plain_words(text)))
        yield pa.RecordBatch.from_pydict({"word": [b"", *holding], "texts": pa.array([texts, *holding.values()], pa.int64())})

    counted = documents.select("text").mapInArrow(count, "word binary, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    texts = {bytes(r["word"]): r["texts"] for r in counted.collect()}
    total = texts.pop(b"", 0)
    return {word: math.log((1 + total) / (1 + texts.get(word, 0))) + 1e-9 for word in vocabulary}


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str], templates: Sequence[tuple[str, str, str]] = TEMPLATES) -> DataFrame:
    """``documents`` with the licences that their whole ``text`` names.

    ``phrases`` maps fixed phrases to labels.  Adds ``n_words``; ``places``, every place where a
    fixed phrase stands, as word number and label; and ``notices``, the best place of each label that
    the index finds, with the share of the template's rarity that it matches.  Null and empty texts
    have neither.  Columns of these names are replaced.
    """
    vocabulary = {word for _, text, _ in templates for word in plain_words(text.encode())}
    index = LicenseIndex(templates, word_rarity(documents, vocabulary), phrases)

    @F.arrow_udf(_FOUND)
    def scan(text: pa.Array) -> pa.Array:
        place = [("word", pa.int64()), ("label", pa.string())]
        kind = pa.struct([("n_words", pa.int64()), ("places", pa.list_(pa.struct(place))), ("notices", pa.list_(pa.struct([*place, ("score", pa.float64())])))])
        return pa.array([index.scan(t) for t in text_bytes(text)], kind)

    found = documents.withColumn("__found", scan("text"))
    return found.withColumns({n: F.col("__found").getField(n) for n in ("n_words", "places", "notices")}).drop("__found")
