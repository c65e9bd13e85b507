"""A toxicity classifier that is indifferent to which group a text mentions.

The classifier is a logistic regression over the words of a text and their first
letters.  In training, every labelled sentence that names a group is paired with
copies in which other groups stand in its place, and any change of the score
between them is penalised.  So group names gain no weight of their own, and neutral
mentions are not mistaken for attacks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estrela.llm.memory import release
from estrela.llm.words import split_words, text_slices

#: Names of groups that may stand in for each other.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("female", "male"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "natives"),
)
#: Everything in ASCII but letters and digits separates words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
#: First letters of a word, in bytes, that count besides the word itself.
PREFIXES = (3, 4, 5, 6)
#: Labelled documents of each class that the classifier is fitted on, at most.
SAMPLE_PER_CLASS = 3_000
#: Standard errors by which a feature's shares in both classes must differ.
LEAST_DIFFERENCE = 4.0
FILTER_BITS = 20


@dataclass
class Classifier:
    """``features`` are sorted hashes; a text's score is the logistic of its features' weights."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of every text: parallel arrays of text number and feature hash.

    With ``wanted`` (sorted hashes) only those are returned, as their numbers.
    """
    words = split_words(texts, SEPARATORS)
    owner = np.repeat(np.arange(len(texts)), words.counts())
    if wanted is not None:
        possible = np.zeros(1 << FILTER_BITS, dtype=bool)
        possible[wanted >> np.uint64(64 - FILTER_BITS)] = True
    owners, features = [], []
    for size in (0, *PREFIXES):
        hashes, which = words.prefixes(size) if size else (words.hashes, slice(None))
        texts_of = owner[which]
        if wanted is not None:
            maybe = possible[hashes >> np.uint64(64 - FILTER_BITS)]
            hashes, texts_of = hashes[maybe], texts_of[maybe]
            place = np.minimum(np.searchsorted(wanted, hashes), max(len(wanted) - 1, 0))
            found = wanted[place] == hashes if len(wanted) else np.zeros(len(hashes), dtype=bool)
            hashes, texts_of = place[found].astype(np.uint64), texts_of[found]
        owners.append(texts_of)
        features.append(hashes)
    owner, feature = np.concatenate(owners), np.concatenate(features)
    order = np.lexsort((feature, owner))
    owner, feature = owner[order], feature[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (feature[1:] != feature[:-1])
    return owner[new], feature[new]


def swapped_sentences(text: str, terms: tuple[tuple[str, ...], ...]) -> list[tuple[str, str]]:
    """Sentences of ``text`` that name a group, each with copies that name the others."""
    groups = {term: group for group in terms for term in group}
    names = re.compile(r"\b(" + "|".join(map(re.escape, groups)) + r")\b", re.IGNORECASE)
    pairs = []
    for sentence in re.split(r"(?<=[.!?])\s+", text):
        found = {m.lower() for m in names.findall(sentence)}
        for turn in range(1, max((len(groups[t]) for t in found), default=1)):

            def other(match: re.Match) -> str:
                group = groups[match[0].lower()]
                return group[(group.index(match[0].lower()) + turn) % len(group)]

            pairs.append((sentence, names.sub(other, sentence)))
    return pairs


def _feature_counts(texts: pa.Array, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All features, and how many texts and how many toxic texts have each."""
    names, counts = np.zeros(0, np.uint64), np.zeros((2, 0))
    for row, some in text_slices(texts):
        owner, feature = text_features(some)
        more, place = np.unique(feature, return_inverse=True)
        uses = np.stack([np.bincount(place), np.bincount(place, weights=toxic[row + owner])])
        names, place = np.unique(np.concatenate((names, more)), return_inverse=True)
        both = np.concatenate((counts, uses), axis=1)
        counts = np.stack([np.bincount(place, weights=line, minlength=len(names)) for line in both])
    return names, *counts


def fit(
    texts: pa.Array,
    toxic: np.ndarray,
    toxic_share: float,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    indifference: float = 10.0,
    shrink: float = 0.0001,
    steps: int = 400,
) -> Classifier:
    """Fit by gradient descent on the log-loss, plus ``indifference`` times the squared score changes.

    ``toxic_share`` is the share of toxic texts where the classifier is used; the
    sample may be balanced differently.
    """
    positives, n = toxic.sum(), len(toxic)
    if positives == 0 or positives == n:
        share = np.clip(toxic_share, 1e-3, 1 - 1e-3)
        return Classifier(np.zeros(0, np.uint64), np.zeros(0), float(np.log(share / (1 - share))))
    names, present, in_toxic = _feature_counts(texts, toxic)
    share = (in_toxic + 0.5) / (positives + 1) - (present - in_toxic + 0.5) / (n - positives + 1)
    overall = (present + 1) / (n + 2)
    error = np.sqrt(overall * (1 - overall) * (1 / positives + 1 / (n - positives)))
    pairs = [p for text in texts.to_pylist() for p in swapped_sentences(text or "", terms)]
    chosen = names[np.abs(share) > LEAST_DIFFERENCE * error]

    before_text, before = text_features(pa.array([a for a, _ in pairs], pa.string()), chosen)
    after_text, after = text_features(pa.array([b for _, b in pairs], pa.string()), chosen)
    parts = [(row, *text_features(some, chosen)) for row, some in text_slices(texts)]
    owner = np.concatenate([row + of for row, of, _ in parts])
    column = np.concatenate([found for _, _, found in parts]).astype(int)

    # Adam; both classes weigh the same, and the bias is set to the wanted share afterwards.
    weight = np.where(toxic, 0.5 / positives, 0.5 / (n - positives))
    values, mean, spread = (np.zeros(len(chosen) + 1) for _ in range(3))
    for step in range(1, steps + 1):
        score = np.bincount(owner, weights=values[column], minlength=n) + values[-1]
        miss = weight * (1 / (1 + np.exp(-score)) - toxic)
        slope = np.append(np.bincount(column, weights=miss[owner], minlength=len(chosen)), miss.sum())
        slope[:-1] += shrink * values[:-1]
        if pairs:
            change = np.bincount(after_text, weights=values[after.astype(int)], minlength=len(pairs))
            change -= np.bincount(before_text, weights=values[before.astype(int)], minlength=len(pairs))
            change *= 2 * indifference / len(pairs)
            slope[:-1] += np.bincount(after.astype(int), weights=change[after_text], minlength=len(chosen))
            slope[:-1] -= np.bincount(before.astype(int), weights=change[before_text], minlength=len(chosen))
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        values -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    toxic_share = np.clip(toxic_share, 1e-3, 1 - 1e-3)
    return Classifier(chosen, values[:-1], float(values[-1] + np.log(toxic_share / (1 - toxic_share))))


def train(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS, **settings) -> Classifier:
    """Fit on ``docs (doc_id, text)`` and ``labels (doc_id, toxic)``.

    Of each class, at most ``sample_per_class`` labelled documents are used, those
    first in a hash order of doc_id; rows without label or doc_id are not used.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").select("doc_id", "toxic").distinct()
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    order = F.xxhash64("doc_id")
    sample = known.where("toxic = 1").orderBy(order, "doc_id").limit(sample_per_class)
    sample = sample.union(known.where("toxic = 0").orderBy(order, "doc_id").limit(sample_per_class))
    table = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic").toArrow()
    toxic = table["toxic"].to_numpy().astype(float)
    share = counts.get(1, 0) / max(sum(counts.values()), 1)
    return fit(pa.chunked_array(table["text"]).combine_chunks(), toxic, share, **settings)


def toxicity(text: Column, classifier: Classifier) -> Column:
    """The probability that a text is toxic, from its whole text; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        out = []
        for _, some in text_slices(texts):
            owner, feature = text_features(some, classifier.features)
            weights = classifier.weights[feature.astype(int)]
            total = classifier.bias + np.bincount(owner, weights=weights, minlength=len(some))
            out.append(1 / (1 + np.exp(-np.clip(total, -500, 500))))
        release()
        return pa.array(np.concatenate(out) if out else np.zeros(0))

    return score(text)
