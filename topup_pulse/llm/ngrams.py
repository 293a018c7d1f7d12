"""Hashed character n-grams of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Lengths of the character n-grams.
ORDERS = (3, 4, 5)
#: An n-gram is one of ``2 ** BITS`` features.
BITS = 20

#: Characters that are hashed at once.
PIECE = 1 << 18

_STEP = np.uint32(2654435761)
_MIX = np.uint32(2246822519)


def code_points(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased characters of all texts in one array, and where each text ends in it."""
    lowered = [t.decode("utf-8", "replace").lower() for t in texts]
    ends = np.cumsum([len(t) for t in lowered], dtype=np.int64)
    return np.frombuffer("".join(lowered).encode("utf-32-le"), np.uint32), ends


def hashed_ngrams(points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each order, the feature of the n-gram that starts at each character."""
    rolling = points
    for order in range(2, max(ORDERS) + 1):
        if len(points) < order:
            return
        rolling = rolling[:-1] * _STEP + points[order - 1 :]
        if order in ORDERS:
            mixed = (rolling ^ (rolling >> np.uint32(15))) * (_MIX + np.uint32(2 * order))
            yield order, mixed >> np.uint32(32 - BITS)


def count_texts_with(texts: list[bytes], labels: np.ndarray) -> np.ndarray:
    """For label 0 and label 1, the number of texts that hold each feature."""
    counts = np.zeros((2, 1 << BITS), np.int32)
    mark = np.empty(1 << BITS, np.int32)
    for text, label in zip(texts, labels):
        points, _ = code_points([text])
        found = [features for _, features in hashed_ngrams(points)]
        if found:
            features = np.concatenate(found)
            order = np.arange(len(features), dtype=np.int32)
            mark[features] = order
            counts[label, features[mark[features] == order]] += 1
    return counts


class Presence:
    """Finds the distinct chosen features of one text after another; long texts are read in pieces."""

    def __init__(self, position: np.ndarray, features: int):
        """``position`` maps every feature to its place among the ``features`` chosen ones, or to -1."""
        self._position = position
        self._seen = np.zeros(features, bool)
        self._last = np.empty(features, np.int32)

    def of(self, text: bytes) -> np.ndarray:
        """The places of the features that ``text`` holds, each once, in no order."""
        characters = text.decode("utf-8", "replace")
        found = [np.empty(0, np.int32)]
        for start in range(0, len(characters), PIECE):
            piece = characters[start : start + PIECE + max(ORDERS) - 1].lower()
            for _, features in hashed_ngrams(np.frombuffer(piece.encode("utf-32-le"), np.uint32)):
                place = self._position[features]
                place = place[place >= 0]
                place = place[~self._seen[place]]
                order = np.arange(len(place), dtype=np.int32)
                self._last[place] = order
                found.append(place[self._last[place] == order])
                self._seen[found[-1]] = True
        places = np.concatenate(found)
        self._seen[places] = False
        return places
