"""Toxicity scores from a string-kernel support vector machine over short windows of text.

Two windows are compared by the letter triples they share in order, gaps allowed and
discounted, so an insult with a letter put in or left out is still close to the plain one.
Triples cross spaces: words count together, and an insult with its letters spaced out is the
plain one.  Landmark windows span the kernel's feature space (Nystroem's method), in which a
linear support vector machine separates windows by the labels of their documents.  As only
some windows of a toxic document are toxic, its worst one stands for it, chosen anew with
each solution.  A score is then a sum over triples of one number each: texts of any length
are scored in one pass, without comparing them with the landmarks again.

A document is as toxic as its most toxic window.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.common import slices, text_column

SPACE, DROPPED = 254, 255
GAP = 0.8
# Letters of the windows that start at each word.
WINDOWS = (6, 12)
LOWEST = -2.0
SPANS = [(1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4)]


@lru_cache(maxsize=1)
def letter_codes() -> np.ndarray:
    """A code of 0 to 63 for each letter and digit; white space ends words, the rest is left out.

    a to z have codes of their own; other characters share the 38 that are left.
    """
    codes = np.full(0x110000, DROPPED, np.uint8)
    for point in range(0x110000):
        character = chr(point)
        if character.isalnum():
            codes[point] = point - 97 if 97 <= point <= 122 else 26 + point * 2654435761 % 4294967296 % 38
        elif character.isspace():
            codes[point] = SPACE
    return codes


@dataclass
class Words:
    """The words of some texts: their letters in a row, where each starts, and its text."""

    letters: np.ndarray
    starts: np.ndarray
    texts: np.ndarray

    def spelled(self) -> list[bytes]:
        raw, ends = self.letters.tobytes(), np.append(self.starts[1:], len(self.letters))
        return [raw[a:b] for a, b in zip(self.starts.tolist(), ends.tolist())]


def words_of(texts: list[str]) -> Words:
    lowered = [t.lower() for t in texts]
    codes = letter_codes()[np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "replace"), np.uint32)]
    ends = np.cumsum([len(t) + 1 for t in lowered])
    kept = np.flatnonzero(codes != DROPPED)
    codes = codes[kept]
    space = codes == SPACE
    word = np.cumsum(space)[~space]
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    return Words(codes[~space], starts, np.searchsorted(ends, kept[~space][starts], "right"))


def from_spelled(words: list[bytes]) -> Words:
    sizes = np.array([len(w) for w in words], np.int64)
    return Words(np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes, np.arange(len(words)))


def triples(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip letters: which triple starts at each letter, whether its word reaches that far, its weight."""
    sizes = np.diff(words.starts, append=len(words.letters)).astype(np.int32)
    left = np.repeat((words.starts + sizes).astype(np.int32), sizes) - np.arange(len(words.letters), dtype=np.int32)
    letters = words.letters.astype(np.int32)
    count = len(letters)
    for last in (2, 3, 4):
        ends = (letters[:max(0, count - last)] << 12) + letters[last:]
        inside = left[:max(0, count - last)] > last
        for middle, span in SPANS:
            if span == last:
                yield ends + (letters[middle:count - last + middle] << 6), inside, GAP ** (last - 2)


def norms(sizes: np.ndarray) -> np.ndarray:
    """What a word's kernel values are divided by, from its length: the norm if no triple repeats."""
    total = sum(np.maximum(0, sizes - last) * GAP ** (2 * (last - 2)) for _, last in SPANS)
    return np.sqrt(np.maximum(total, 1))


def worst_windows(words: Words, weights: np.ndarray, count: int) -> tuple[np.ndarray, list[bytes]]:
    """For each of ``count`` texts its highest score of a window, and that window.

    A window's score is the sum of ``weights`` over its triples, by its norm.
    """
    worst, found = np.full(count, LOWEST), [b""] * count
    if not len(words.starts):
        return worst, found
    size = len(words.letters)
    new = np.flatnonzero(np.diff(words.texts, prepend=-1))
    left = np.repeat(np.append(words.starts[new[1:]], size), np.diff(new, append=len(words.starts))) - words.starts
    sums = {}
    for which, _, weight in triples(words):
        each = sums.setdefault(weight, np.zeros(size + 1))
        each[1:len(which) + 1] += weights[which] * np.float32(weight)
    for each in sums.values():
        np.cumsum(each, out=each)
    best, length = np.full(len(words.starts), LOWEST), np.zeros(len(words.starts), np.int64)
    for window in WINDOWS:
        letters = np.minimum(left, window)
        score = sum(each[words.starts + np.maximum(letters - last, 0)] - each[words.starts]
                    for last, each in zip((2, 3, 4), sums.values())) / norms(letters)
        better = (letters >= 3) & (score > best)
        best[better], length[better] = score[better], letters[better]
    order = np.lexsort([-best, words.texts])
    firsts = order[new]
    for text, i in zip(words.texts[new].tolist(), firsts.tolist()):
        start = words.starts[i]
        worst[text], found[text] = best[i], words.letters[start:start + length[i]].tobytes()
    return worst, found


def kernel(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel values of each word with each landmark."""
    known = np.unique(owned_triples(landmarks)[0])

    def features(some: list[bytes]) -> np.ndarray:
        which, owner, weight = owned_triples(some)
        at = np.minimum(np.searchsorted(known, which), len(known) - 1)
        shared = known[at] == which
        return np.bincount(owner[shared] * len(known) + at[shared], weight[shared],
                           len(some) * len(known)).reshape(len(some), -1).astype(np.float32)

    marks = features(landmarks)
    return np.concatenate([features(words[i:i + 1000]) @ marks.T for i in range(0, len(words), 1000)]).astype(np.float64)


def owned_triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All triples of the words, the word each is of, and its weight by the word's norm."""
    sizes = np.array([len(w) for w in words])
    owner = np.repeat(np.arange(len(words)), sizes)
    scale = 1 / norms(sizes)
    parts = [(which[inside], owner[:len(which)][inside], weight * scale[owner[:len(which)][inside]])
             for which, inside, weight in triples(from_spelled(words))]
    return tuple(np.concatenate(x) for x in zip(*parts))


def triple_weights(landmarks: list[bytes], factors: np.ndarray) -> np.ndarray:
    """The weight of each triple when landmark i counts ``factors[i]`` times."""
    which, owner, weight = owned_triples(landmarks)
    return np.bincount(which, weight * factors[owner], minlength=1 << 18).astype(np.float32)


def separate(features: np.ndarray, labels: np.ndarray, cost: float = 10.0, steps: int = 200) -> np.ndarray:
    """Weights, the last of them constant, of a linear support vector machine (squared hinge loss).

    Both classes count the same.  Accelerated gradient descent.
    """
    x = np.hstack([features, np.ones((len(features), 1))])
    each = np.where(labels > 0, 0.5 / max(1, (labels > 0).sum()), 0.5 / max(1, (labels < 0).sum())) * cost
    step = 1 / (1e-3 + 2 * np.linalg.norm(x * np.sqrt(each)[:, None], 2) ** 2)
    weights = before = np.zeros(x.shape[1])
    for i in range(steps):
        ahead = weights + i / (i + 3) * (weights - before)
        slack = np.maximum(0, 1 - labels * (x @ ahead))
        before, weights = weights, ahead - step * (1e-3 * ahead - 2 * x.T @ (each * slack * labels))
    return weights


@dataclass
class ToxicityModel:
    weights: np.ndarray
    slope: float
    shift: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """0 to 1 for each text; one without three letters gets the lowest score of all."""
        worst = worst_windows(words_of(texts), self.weights, len(texts))[0]
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.shift, -30, 30)))


def first_weights(texts: list[Words], toxic: np.ndarray) -> np.ndarray:
    """How much more often each triple is in toxic texts than chance explains, in standard deviations."""
    seen = np.zeros((2, 1 << 18), np.float32)
    for words, label in zip(texts, toxic):
        for which, _, weight in triples(words):
            if weight == 1:
                seen[int(label), np.unique(which)] += 1
    expected = seen.sum(axis=0) * toxic.mean()
    return (seen[1] - expected) / np.sqrt(expected + 1)


def unlike(texts: list[set[bytes]], hashes: int = 8) -> np.ndarray:
    """Which texts share less than about half of their words with every earlier one.

    Copies would make all their words look telling.  The least of the words' hashes agrees
    for two texts as often as they share words.
    """
    factors = np.random.default_rng(3).integers(1, 1 << 62, hashes, dtype=np.uint64) * 2 + 1
    least = np.zeros((len(texts), hashes), np.uint64)
    for i, words in enumerate(texts):
        if words:
            codes = np.array([crc32(w) for w in words], np.uint64)
            least[i] = (codes[:, None] * factors).min(axis=0)
    return np.array([not ((least[:i] == least[i]).sum(axis=1) >= hashes // 2).any() for i in range(len(texts))], bool)


def train(texts: list[str], labels: np.ndarray, landmarks: int = 120, seed: int = 7) -> ToxicityModel:
    """A model from texts and their labels (1: toxic).  With one kind of label only, scores are constant."""
    random = np.random.default_rng(seed)
    each = [words_of([text]) for text in texts]
    single = np.flatnonzero(unlike([{w for w in words.spelled() if len(w) >= 3} for words in each]))
    some, toxic = [each[i] for i in single], labels[single] == 1
    if toxic.all() or not toxic.any():
        rate = (toxic.sum() + 1) / (len(texts) + 2)
        return ToxicityModel(np.zeros(1 << 18, np.float32), 0.0, float(np.log(rate / (1 - rate))))

    def worst(weights: np.ndarray, among: list[Words]) -> tuple[np.ndarray, list[bytes]]:
        scored = [worst_windows(words, weights, 1) for words in among]
        return np.array([score[0] for score, _ in scored]), [window[0] for _, window in scored]

    clean = [words for words, label in zip(some, toxic) if not label and len(words.starts)]
    usual = set()
    for i in random.integers(0, max(1, len(clean)), 3000 if clean else 0):
        start = clean[i].starts[random.integers(len(clean[i].starts))]
        usual.add(clean[i].letters[start:start + WINDOWS[random.integers(len(WINDOWS))]].tobytes())
    weights = first_weights(some, toxic)
    for _ in range(6):
        windows = worst(weights, some)[1]
        positive = [w for w, label in zip(windows, toxic) if label and w]
        usual.update(w for w, label in zip(windows, toxic) if not label and w)  # clean windows that look most toxic
        negative = sorted(usual)
        marks = [w for w, _ in Counter(positive).most_common(landmarks * 3 // 4)]
        marks += [negative[i] for i in random.permutation(len(negative))[:landmarks // 4]]
        among = kernel(marks, marks)
        values, vectors = np.linalg.eigh((among + among.T) / 2)
        kept = values > 1e-4 * values.max()
        whiten = vectors[:, kept] / np.sqrt(values[kept])
        sample = positive + negative
        solved = separate(kernel(sample, marks) @ whiten, np.where(np.arange(len(sample)) < len(positive), 1.0, -1.0))
        weights = triple_weights(marks, whiten @ solved[:-1])
    model = ToxicityModel(weights, 1.0, 0.0)
    model.slope, model.shift = calibrated(worst(weights, each)[0], labels == 1)
    return model


def calibrated(worst: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from worst window to label (Newton's method, slightly damped)."""
    x = np.stack([worst, np.ones_like(worst)], axis=1)
    goal = np.where(toxic, (toxic.sum() + 1) / (toxic.sum() + 2), 1 / ((~toxic).sum() + 2))
    each = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum())) * len(toxic)  # both classes count the same
    found = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ found, -30, 30)))
        slope = x.T @ (each * (p - goal)) + 1e-2 * found
        found = found - np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2), slope)
    return float(found[0]), float(found[1])


def train_on(docs: DataFrame, labels: DataFrame, per_label: int = 2000, max_chars: int = 20_000,
             key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on at most ``per_label`` documents of each label, chosen by a hash of their key.

    Longer texts than ``max_chars`` are not used, so what reaches the driver is bounded.
    """
    ids = labels.filter(labels[key].isNotNull()).select(labels[key].alias("id"), labels[label].alias("toxic"))
    some = None
    for value in (0, 1):
        part = ids.filter(F.col("toxic") == value).orderBy(F.xxhash64("id"), "id").limit(per_label)
        some = part if some is None else some.unionByName(part)
    texts = docs.select(docs[key].alias("id"), text_column(docs, text).alias("text")).filter(F.length("text") <= max_chars)
    rows = texts.join(F.broadcast(some), "id").orderBy("id", "toxic", F.xxhash64("text")).toPandas()
    return train(rows["text"].tolist(), rows["toxic"].to_numpy())


def score(docs: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """key and score of each whole text; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(shared.value.scores(part.column("text").to_pylist()), pa.float64())],
                    ["key", "score"])

    rows = docs.select(docs[key].alias("key"), text_column(docs, text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(each, f"key {kind}, score double").withColumnRenamed("key", key)
