"""A document classifier for quality and toxicity, trained on weak labels.

Several simple labellers vote on every document. Expectation-maximisation estimates how reliable
each is from how the votes go together, without any truth to compare with. The resulting labels
train a linear scorer over hashed words, which also judges texts on which no labeller is sure.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm import wordhash as wh
from panelspark.sources.tables import reliable_checkpoint

#: Insults, in two lists that serve as two labellers.
INSULTS = ("idiot", "moron", "loser", "clown", "scum")
SCORN = ("trash", "worthless", "pathetic", "stupid", "disgusting")
SYMBOLS = np.isin(np.arange(256), list(b"#$%&*|<>{}[]=+~^\\/@_!"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
LETTER = ~wh.PUNCTUATION & ~np.isin(np.arange(256), np.arange(48, 58))
#: Lower-case letters, capitals, digits and white space each count as one kind of character.
KIND = np.array([97 if LETTER[i] and not UPPER[i] else 65 if UPPER[i] else 48 if 48 <= i < 58 else 32 if wh.BLANKS[i] else i for i in range(256)])
WORDS, ENDINGS = 1 << 18, 1 << 12
FEATURES = WORDS + ENDINGS + 1
ABSTAIN = -1
#: What each labeller votes on; the last of either kind are people's labels, where there are any.
HEURISTICS = ("prose", "symbols", "capitals", "vocabulary", "repeats", "insults", "scorn")


def _hashes(words: Iterable[str]) -> np.ndarray:
    (_, _, data, limits), *_ = wh.text_blocks(pa.array([" ".join(words)]))
    return wh.Words(data, limits, wh.PUNCTUATION, wh.FOLDED).hashes


def _sum(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[first])


def _vote(share: np.ndarray, good: float, bad: float) -> np.ndarray:
    """0 on the good side of ``good``, 1 on the bad side of ``bad`` and no vote between them."""
    worse = share >= bad if bad > good else share <= bad
    better = share <= good if bad > good else share >= good
    return np.where(worse, 1, np.where(better, 0, ABSTAIN))


def heuristic_votes(data: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The vote of each labeller (columns) on each text of a block (rows)."""
    words, plain = wh.Words(data, limits, values=wh.FOLDED), wh.Words(data, limits, wh.PUNCTUATION, wh.FOLDED)
    count, size = np.maximum(np.diff(words.first), 1), np.maximum(np.diff(limits), 1)
    marks, capitals = (np.concatenate([[0], np.cumsum(x[data])]) for x in (~LETTER, UPPER))
    odd = (marks[words.ends - 1] > marks[words.starts]) | (capitals[words.ends] > capitals[np.minimum(words.starts + 1, words.ends)])
    again = np.zeros(len(words.hashes), bool)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    rows = words.rows()
    distinct = np.unique(wh.join(words.hashes, rows.astype(np.uint64)), return_index=True)[1]
    votes = [
        _vote(_sum(odd, words.first) / count, 0.05, 0.2),
        _vote(_sum(SYMBOLS[data], limits) / size, 0.005, 0.03),
        _vote(_sum(UPPER[data], limits) / np.maximum(_sum(LETTER[data], limits), 1), 0.06, 0.15),
        _vote(np.bincount(rows[distinct], minlength=len(count)) / count, 0.6, 0.4),
        _vote(_sum(again, words.first) / count, 0.02, 0.1),
    ]
    for listed in (INSULTS, SCORN):
        votes.append(np.where(_sum(np.isin(plain.hashes, _hashes(listed)), plain.first) > 0, 1, ABSTAIN))
    return np.stack(votes, axis=1)


def features(data: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, number and value of every feature of a block of texts.

    Words count once, hashed to ``WORDS`` numbers, and for less in texts of many words. The kinds of the last three characters of words,
    and words that repeat the one before, count by their share of the text.
    """
    words, plain = wh.Words(data, limits, values=wh.FOLDED), wh.Words(data, limits, wh.PUNCTUATION, wh.FOLDED)
    held = np.unique(plain.rows() * WORDS + (plain.hashes % np.uint64(WORDS)).astype(np.int64))
    kinds, rows = np.concatenate([[32, 32], KIND[data]]), words.rows()
    ends = (kinds[words.ends + 1] * 961 + kinds[words.ends] * 31 + kinds[words.ends - 1]) % ENDINGS
    again = np.flatnonzero(words.hashes[1:] == words.hashes[:-1]) + 1
    key, times = np.unique(np.concatenate([rows * (ENDINGS + 1) + ends, rows[again] * (ENDINGS + 1) + ENDINGS]), return_counts=True)
    row, kind = np.divmod(key, ENDINGS + 1)
    share = 5.0 * times / np.diff(words.first)[row]
    owner = held // WORDS
    presence = 10 / np.sqrt(np.maximum(np.bincount(owner), 25))[owner]
    return np.concatenate([owner, row]), np.concatenate([held % WORDS, WORDS + kind]), np.concatenate([presence, share])


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of the bad class for each pattern of ``votes``, seen ``counts`` times.

    Expectation-maximisation for two classes, in which each labeller votes by odds of its own. It
    starts from the share of bad votes. The last labeller stands for people: where it votes, the
    class is as good as known, which also anchors the odds of the others.
    """
    given = votes != ABSTAIN
    bad = np.where(given.any(axis=1), ((votes == 1) & given).sum(axis=1) / np.maximum(given.sum(axis=1), 1), 0.1)
    bad = np.where(bad >= 0.3, 0.9, 0.05)
    for _ in range(rounds):
        score = np.log(((bad * counts).sum() + 1) / (((1 - bad) * counts).sum() + 1)) * np.ones(len(votes))
        for k in range(votes.shape[1]):
            for vote in (ABSTAIN, 0, 1):
                here = votes[:, k] == vote
                odds = [((p * counts)[here].sum() + 0.5) / ((p * counts).sum() + 1.5) for p in (bad, 1 - bad)]
                score[here] += np.log(odds[0] / odds[1])
        bad = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
        bad = np.where(votes[:, -1] == ABSTAIN, bad, np.where(votes[:, -1] == 1, 0.98, 0.02))
    return bad


def train_scorer(rows: np.ndarray, numbers: np.ndarray, values: np.ndarray, labels: np.ndarray, rounds: int = 150, decay: float = 0.3) -> np.ndarray:
    """Weights of a logistic regression on soft labels; the last one is the constant.

    Features are scaled by their log odds between the classes, so that telling words get their
    weight from few texts.
    """
    seen = np.bincount(numbers, minlength=FEATURES)
    keep = seen[numbers] >= 3
    rows, numbers, values = rows[keep], numbers[keep], values[keep]
    odds = [np.log((np.bincount(numbers, values * part[rows], FEATURES) + 1) / (part.sum() + 1)) for part in (labels, 1 - labels)]
    scale = odds[0] - odds[1]
    values = values * scale[numbers]
    weights, past = np.zeros(FEATURES + 1), np.full(FEATURES + 1, 1e-6)
    for _ in range(rounds):
        score = np.bincount(rows, weights[numbers] * values, len(labels)) + weights[-1]
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels
        slope = np.append(np.bincount(numbers, error[rows] * values, FEATURES), error.sum()) + decay * np.append(weights[:-1], 0)
        past += slope**2
        weights -= 0.3 * slope / np.sqrt(past)
    return weights * np.append(scale, 1)


class QualityModel:
    """Weights for bad quality and for toxicity."""

    def __init__(self, quality: np.ndarray, toxicity: np.ndarray):
        self.weights = np.stack([quality, toxicity]).astype(np.float32)

    def score(self, text: Column) -> Column:
        """``quality`` and ``toxicity`` of a text, both from 0 to 1."""
        weights = self.weights

        def run(column: pa.Array) -> pa.Array:
            out = []
            for row, end, data, limits in wh.text_blocks(column):
                rows, numbers, values = features(data, limits)
                out.append([np.bincount(rows, w[numbers] * values, end - row) + w[-1] for w in weights])
            bad, toxic = 1 / (1 + np.exp(-np.clip(np.concatenate(out, axis=1), -30, 30))) if out else np.zeros((2, 0))
            return pa.StructArray.from_arrays([pa.array(1 - bad), pa.array(toxic)], ["quality", "toxicity"])

        return F.arrow_udf(run, "quality double, toxicity double")(text)


def _votes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, limits in wh.text_blocks(batch.column(1)):
            votes = pa.array(list(heuristic_votes(data, limits)), pa.list_(pa.int64()))
            yield pa.record_batch([batch.column(0).slice(row, end - row), votes], names=["doc_id", "votes"])


def _features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, limits in wh.text_blocks(batch.column(1)):
            rows, numbers, values = features(data, limits)
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(1, end - row))
            lists = [pa.array(np.split(x[order], cuts), pa.list_(t)) for x, t in ((numbers, pa.int32()), (values, pa.float32()))]
            yield pa.record_batch([batch.column(0).slice(row, end - row), *lists], names=["doc_id", "numbers", "shares"])


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> QualityModel:
    """Train the classifier on ``docs`` and people's ``labels`` (``doc_id``, ``quality`` 1 or 0 and
    ``toxic`` 1 or 0), which may cover any part of the documents, or none.

    The labellers' reliability is estimated over all documents. The scorer is trained on at most
    ``sample`` of them, drawn by a hash of their id, labelled ones first.
    """
    docs = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    people = labels.groupBy("doc_id").agg((1 - F.min("quality")).alias("poor"), F.max("toxic").alias("toxic"))
    given = [F.coalesce(F.col(c).cast("long"), F.lit(ABSTAIN)) for c in ("poor", "toxic")]
    votes = docs.mapInArrow(_votes, "doc_id long, votes array<long>").join(people, "doc_id", "left")
    votes = reliable_checkpoint(votes.select("doc_id", F.concat("votes", F.array(*given)).alias("votes")))
    patterns = votes.groupBy("votes").count().collect()  # three votes for each labeller, so few patterns
    if not patterns:
        return QualityModel(np.zeros(FEATURES + 1), np.zeros(FEATURES + 1))
    seen, counts = np.array([p.votes for p in patterns]), np.array([p["count"] for p in patterns])
    classes = [estimate_labels(seen[:, columns], counts) for columns in ([0, 1, 2, 3, 4, 7], [5, 6, 8])]
    labelled = {tuple(p.votes): pair for p, pair in zip(patterns, zip(*classes, strict=True), strict=True)}
    drawn = votes.orderBy((F.get("votes", F.lit(7)) == ABSTAIN), F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.join(F.broadcast(drawn), "doc_id").select("doc_id", "text").mapInArrow(_features, "doc_id long, numbers array<int>, shares array<float>")
    table = rows.join(drawn, "doc_id").select("numbers", "shares", "votes").toArrow()
    row = np.repeat(np.arange(len(table)), table["numbers"].combine_chunks().value_lengths().to_numpy())
    numbers, shares = (table[c].combine_chunks().flatten().to_numpy() for c in ("numbers", "shares"))
    targets = np.array([labelled[tuple(v)] for v in table["votes"].to_pylist()])
    return QualityModel(*(train_scorer(row, numbers, shares, targets[:, k]) for k in (0, 1)))


def assess_documents(docs: DataFrame, labels: DataFrame, sample: int = 10_000) -> DataFrame:
    """Score documents and say which to keep.

    Returns all columns of ``docs`` with ``quality`` and ``toxicity`` from 0 to 1 and ``keep``, true
    for good texts that are not toxic; columns of these names are replaced. A null text counts as
    empty and is judged by the model's constant, as is every text without words. Null ids take no
    part in training. Repeated rows are judged alike.
    """
    model = fit_quality(docs, labels, sample)
    names = [F.col(c) for c in docs.columns if c not in ("quality", "toxicity", "keep")]
    scored = docs.select(*names, model.score(F.col("text")).alias("quality"))
    keep = (F.col("quality.quality") >= 0.5) & (F.col("quality.toxicity") < 0.5)
    return scored.select(*names, F.col("quality.quality").alias("quality"), F.col("quality.toxicity").alias("toxicity"), keep.alias("keep"))
