"""Toxic spans and document scores from a linear-chain conditional random field.

Each word of a text is clean or toxic. A word's evidence is the sum of learned
weights of the word and its first letters (so unseen endings of a known stem
count); the chain adds how often toxic words follow one another. The forward
and backward passes give every word's probability of being toxic in its
context. Words above one half are the offending spans, and the document's score
combines the strongest word, the expected number of toxic words and the length.

The field is fitted on words labelled through their documents: in a toxic
document, a word counts as toxic if its own or its stem's occurrences lie
almost only in toxic documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from tokodata.llm.batches import append_columns, read_table
from tokodata.llm.text import LOWER, NOT_LETTERS, characters_before, gram_hashes, split_words, text_slices

SAMPLE_DOCS = 4000  # most documents that the field is fitted on
FEATURE_BITS = 18
TRAINING_BLOCK = 256  # words; longer training texts are fitted in blocks of this length
BLOCK = 512  # words of a text that are worked out one after another
PREFIXES = (4, 5, 6)
SCORED = StructType(
    [
        StructField("score", DoubleType()),
        StructField("toxic_spans", ArrayType(ArrayType(IntegerType()))),
    ]
)


@dataclass
class ToxicityModel:
    """Weights by hashed feature, the chain's factors (clean-toxic, toxic-clean, toxic-toxic), and the score's weights."""

    weights: np.ndarray
    chain: np.ndarray
    score: np.ndarray


def _features(words) -> np.ndarray:
    """Rows: the features' numbers of each word."""
    hashes = [words.hashes, *(words.prefix_hashes(n) + np.uint64(n) for n in PREFIXES)]
    return np.stack([(h >> np.uint64(64 - FEATURE_BITS)).astype(np.int32) for h in hashes])


def _reaching(odds: np.ndarray, first: np.ndarray, start: float, gain: float, loss: float, stay: float) -> np.ndarray:
    """The ratio of toxic to clean that the words before each word hand on to it, for all documents side by side.

    A word with the ratio r and its own odds o hands on (gain + r o stay) / (1 + r o loss).
    Such steps multiply like 2 x 2 matrices, so long documents are cut into
    blocks: their products are worked out side by side, carried from block to
    block, and then every block is walked through from its own start.
    """
    counts = np.diff(first)
    blocks = -(-counts // BLOCK)
    begin = np.repeat(first[:-1], blocks) + BLOCK * (np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks))
    length = np.minimum(BLOCK, np.repeat(first[1:], blocks) - begin)
    ratio = np.full(len(begin), float(start))

    whole = np.flatnonzero(begin + length < np.repeat(first[1:], blocks))  # blocks with another one behind
    a, b, c, d = np.ones(len(whole)), np.zeros(len(whole)), np.zeros(len(whole)), np.ones(len(whole))
    for t in range(BLOCK if len(whole) else 0):
        o = odds[begin[whole] + t]
        a, b, c, d = o * stay * a + gain * c, o * stay * b + gain * d, o * loss * a + c, o * loss * b + d
        size = a + b + c + d
        a, b, c, d = a / size, b / size, c / size, d / size
    place = (begin[whole] - np.repeat(first[:-1], blocks)[whole]) // BLOCK
    by_place = np.argsort(place, kind="stable")
    for now in np.split(by_place, np.cumsum(np.bincount(place))[:-1]) if len(whole) else ():
        r = ratio[whole[now]]
        ratio[whole[now] + 1] = (a[now] * r + b[now]) / (c[now] * r + d[now])

    order = np.argsort(-length, kind="stable")
    begin, length, ratio = begin[order], length[order], ratio[order]
    longest = int(length[0]) if len(length) else 0
    alive = len(length) - np.searchsorted(length[::-1], np.arange(longest), side="right")
    reaching = np.empty(len(odds))
    for t in range(longest):
        at, r = begin[: alive[t]] + t, ratio[: alive[t]]
        reaching[at] = r
        here = r * odds[at]
        ratio[: alive[t]] = (gain + here * stay) / (1 + here * loss)
    return reaching


def marginals(odds: np.ndarray, first: np.ndarray, chain: np.ndarray) -> np.ndarray:
    """Each word's probability of being toxic, by the forward and backward passes.

    odds: the factor by which a word's own evidence favours toxic; first: each
    document's first word, and the total.
    """
    enter, leave, stay = chain
    forward = _reaching(odds, first, enter, enter, leave, stay)
    backward = _reaching(odds[::-1], first[-1] - first[::-1], 1.0, leave, enter, stay)[::-1]
    both = forward * odds * backward
    return both / (1 + both)


def _per_document(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per document: a constant, the strongest word's log odds, the toxic words expected, and the length."""
    out = np.zeros((len(first) - 1, 4))
    out[:, 0] = 1
    full = np.flatnonzero(np.diff(first))
    strongest = np.zeros(len(out))
    if len(full):
        strongest[full] = np.maximum.reduceat(p, first[full])
        out[full, 2] = np.log1p(np.add.reduceat(np.where(p >= 0.5, p, 0), first[full]))
    strongest = np.clip(strongest, 1e-4, 1 - 1e-4)
    out[:, 1] = np.log(strongest / (1 - strongest))
    out[:, 3] = np.log1p(np.diff(first)) / 10
    return out


def _tag_words(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Label the words of toxic documents that, by themselves or by their stem, occur almost only there."""
    size = 1 << FEATURE_BITS
    tagged = np.zeros(features.shape[1], dtype=bool)
    share = max(toxic.mean(), 1e-9) / max(1 - toxic.mean(), 1e-9)
    for row in features:
        pairs = np.unique(row.astype(np.int64) * len(toxic) + doc)
        feature, in_toxic = pairs // len(toxic), toxic[pairs % len(toxic)]
        bad = np.bincount(feature, in_toxic, size)
        good = np.bincount(feature, ~in_toxic, size) * share
        tagged |= ((bad >= 5) & (bad >= 20 * good))[row]
    return tagged & toxic[doc]


def _without_copies(texts: pa.Array) -> np.ndarray:
    """Rows whose text isn't a near copy of an earlier one: a copied toxic text would make all its words look toxic."""
    seen: set[int] = set()
    kept = []
    for row, _, data, offsets in text_slices(texts):
        words = split_words(LOWER[data], offsets, NOT_LETTERS)
        runs = gram_hashes(words.hashes, 5)
        for k, (a, b) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
            marks = {int(runs[a : b - 4].min()), int(runs[a : b - 4].max())} if b - a >= 5 else set()
            if not marks & seen:
                kept.append(row + k)
            seen |= marks
    return np.array(kept, dtype=np.int64)


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 40) -> ToxicityModel:
    """Fit the field by its conditional likelihood, then the document score, on texts labelled toxic or not."""
    features, counts = [], [np.zeros(1, dtype=np.int64)]
    for _, _, data, offsets in text_slices(texts):
        words = split_words(LOWER[data], offsets, NOT_LETTERS)
        features.append(_features(words))
        counts.append(words.counts())
    features = np.concatenate([np.zeros((1 + len(PREFIXES), 0), dtype=np.int32), *features], axis=1)
    first = np.cumsum(np.concatenate(counts))
    doc = np.repeat(np.arange(len(toxic)), np.diff(first))
    tags = _tag_words(features, doc, toxic)
    blocks = np.unique(np.concatenate([first, *(np.arange(a, b, TRAINING_BLOCK) for a, b in zip(first, first[1:]))]))
    size = 1 << FEATURE_BITS
    weights, bias, squares = np.zeros(size), -4.0, np.full(size, 1e-6)
    inner = np.ones(len(tags), dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    follows = np.flatnonzero(inner)
    before, now = tags[follows - 1], tags[follows]
    # transitions: their observed odds, relative to each word's own evidence
    rate = (tags.sum() + 0.5) / (len(tags) + 1)
    stay = ((before & now).sum() + 0.5) / (before.sum() + 1)
    chain = np.array([1.0, 1.0, max(1.0, min(50.0, (stay / (1 - stay)) / (rate / (1 - rate))))])
    for _ in range(rounds):
        odds = np.exp(np.clip(weights[features].sum(axis=0) + bias, -30, 30))
        wrong = tags - marginals(odds, blocks, chain)
        step = -1e-3 * weights
        for row in features:
            step += np.bincount(row, wrong, size)
        squares += step * step
        weights += 0.5 * step / np.sqrt(squares)
        bias += 0.5 * float(np.clip(wrong.sum() / max(tags.sum(), 1), -1, 1))
    odds = np.exp(np.clip(weights[features].sum(axis=0) + bias, -30, 30))
    x = _per_document(marginals(odds, first, chain), first)
    score = np.zeros(4)
    for _ in range(30):  # Newton's method for a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ score, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(4)
        score += np.linalg.solve(hessian, x.T @ (toxic - p) - 0.1 * score)
    return ToxicityModel(np.append(weights, bias), chain, score)


def score_texts(texts: pa.Array, model: ToxicityModel) -> list[pa.Array]:
    """Scores and toxic spans (start and end character) of a column of texts."""
    odds, counts, places = [np.zeros(0)], [np.zeros(1, dtype=np.int64)], []
    for row, _, data, offsets in text_slices(texts):
        words = split_words(LOWER[data], offsets, NOT_LETTERS)
        own = model.weights[_features(words)].sum(axis=0) + model.weights[-1]
        odds.append(np.exp(np.clip(own, -30, 30)))
        counts.append(words.counts())
        likely = np.flatnonzero(own > -8)  # only these can reach one half, even within a toxic span
        chars, doc = characters_before(data), words.doc_of_word()[likely]
        base = chars[offsets[doc]]
        places.append((likely, row + doc, chars[words.starts[likely]] - base, chars[words.ends[likely]] - base))
    first = np.cumsum(np.concatenate(counts))
    p = marginals(np.concatenate(odds), first, model.chain)
    score = 1 / (1 + np.exp(-np.clip(_per_document(p, first) @ model.score, -30, 30)))
    spans: list[list[list[int]]] = [[] for _ in range(len(texts))]
    done = 0
    for (word, doc, start, end), n in zip(places, (len(x) for x in odds[1:]), strict=True):
        for k in np.flatnonzero(p[done + word] >= 0.5):
            spans[doc[k]].append([int(start[k]), int(end[k])])
        done += n
    return [pa.array(score), pa.array(spans, pa.list_(pa.list_(pa.int32())))]


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add `score` (0 to 1) and `toxic_spans` ([start, end] characters) to each row.

    Null and empty texts get the score of a text without words and no spans.
    """
    return append_columns(df, text, SCORED, lambda texts: score_texts(texts, model))


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """One document in five, by its id's checksum, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Fit the model on at most `sample_docs` labelled documents, chosen by hash among those not held out.

    Rows with a null label, id or text are left out. Without any labelled
    document, nothing speaks against a text: every score is the same, below one
    half, and no word is toxic.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out())
    known = known.select("doc_id", (F.col("toxic") == 1).alias("is_toxic"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_docs))
    rows = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id").select("doc_id", "text", "is_toxic").toArrow()
    rows = rows.sort_by("doc_id").combine_chunks()
    if rows.num_rows:
        rows = rows.take(pa.array(_without_copies(rows["text"].chunk(0)))).combine_chunks()
    if not rows.num_rows:
        return ToxicityModel(np.append(np.zeros(1 << FEATURE_BITS), -4.0), np.ones(3), np.array([-4.0, 0, 0, 0]))
    return fit(rows["text"].chunk(0), rows["is_toxic"].to_numpy().astype(bool))


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = train_toxicity(docs, read_table(spark, folder, "labels"))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_spans",
    )
