"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents carry labels, so tokens are labelled from them: a word
form that occurs far more often in toxic documents marks its tokens toxic.  A
two-state chain (clean, toxic) is fitted to those token labels; its
forward-backward marginals give the spans, and their sums over a document give
the score, calibrated on the documents' own labels.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm import text_arrays
from barworks.llm.near_duplicates import drop_near_duplicates
from barworks.session import staged

#: At most about this many labelled documents are learned from, drawn by a hash
#: of their ids; with fewer, all are.
TRAINING_DOCUMENTS = 30_000
#: At most about this many token chains are sent to the fit.
TRAINING_CHAINS = 6_000
CHAIN = 64
BUCKETS = 1 << 20
#: Byte lengths of the word beginnings that are looked up; 0 is the whole word.
FORMS = (0, 4, 6)
#: A form is evidence from this log-odds on.  UNSEEN_CLEAN clean documents are
#: taken to hold every form, so a rare form needs more toxic ones to stand out.
EVIDENCE = 3.5
UNSEEN_CLEAN = 3
#: Least share of a form's places in toxic documents that have neighbours of their
#: own.  Words of a copied document return among the same neighbours.
OWN_CONTEXTS = 0.25
LIMIT = 30.0


class Chains(NamedTuple):
    """Tokens of several texts in chains of at most CHAIN tokens, one per row."""

    doc: np.ndarray       # text number of each chain
    inside: np.ndarray    # (chains, CHAIN) whether there is a token
    token: np.ndarray     # (chains, CHAIN) its number among all tokens


class Model(NamedTuple):
    weights: np.ndarray      # per form, then a constant
    moves: np.ndarray        # log-weights: clean to toxic, toxic to clean, toxic to toxic
    document: np.ndarray     # constant, log1p(expected toxic tokens), largest marginal


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, text number and the form buckets of each token (letters and digits)."""
    data, offsets = text_arrays.text_bytes(column)
    small = text_arrays.lower_ascii(data)
    inside = ((small >= 97) & (small <= 122)) | ((small >= 48) & (small <= 57)) | (small >= 128)
    start, end, doc = text_arrays.word_spans(data, offsets, inside)
    if not len(start):
        return start, end, doc, np.empty((0, len(FORMS)), np.int64)
    sums = text_arrays.prefix_hashes(small)
    forms = [text_arrays.mix(text_arrays.span_hashes(sums, start, np.minimum(end, start + size) if size else end)
                             + np.uint64(size)) >> np.uint64(44) for size in FORMS]
    return start, end, doc, np.stack(forms, axis=1).astype(np.int64)


def _chains(doc: np.ndarray) -> Chains:
    n = len(doc)
    first = np.flatnonzero(np.r_[True, doc[1:] != doc[:-1]])
    place = np.arange(n) - np.repeat(first, np.diff(np.r_[first, n]))
    heads = np.flatnonzero(place % CHAIN == 0)
    token = heads[:, None] + np.arange(CHAIN)
    inside = token < np.r_[heads[1:], n][:, None]
    return Chains(doc[heads], inside, np.minimum(token, n - 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Labelled documents per form, by label."""
    counts = np.zeros((2, BUCKETS), np.int32)
    for batch in batches:
        for part in text_arrays.slices(batch):
            _, _, doc, forms = _tokens(part.column("text"))
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(np.int64)
            pairs = np.unique(np.repeat(doc, len(FORMS)) * BUCKETS + forms.ravel())
            np.add.at(counts, (toxic[pairs // BUCKETS], pairs % BUCKETS), 1)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays(
        [pa.array(seen.astype(np.int32)), pa.array(counts[1][seen]), pa.array(counts[0][seen])],
        names=["form", "toxic", "clean"])


def _contexts(batches: Iterator[pa.RecordBatch], evidence: np.ndarray) -> Iterator[pa.RecordBatch]:
    """(form, hash of the neighbouring words) of each evident form."""
    for batch in batches:
        for part in text_arrays.slices(batch):
            _, _, _, forms = _tokens(part.column("text"))
            if not len(forms):
                continue
            word = np.r_[0, forms[:, 0], 0]
            around = np.repeat(word[:-2] * BUCKETS + word[2:], len(FORMS))
            flat = forms.ravel()
            clear = evidence[flat] > 0
            yield pa.RecordBatch.from_arrays([pa.array(flat[clear].astype(np.int32)), pa.array(around[clear])],
                                             names=["form", "context"])


def _evidence(sample: DataFrame) -> np.ndarray:
    """Log-odds per form bucket, 0 where there is no clear evidence."""
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    odds = F.log((F.col("t") + 0.5) / (totals.get(1, 0) + 1)) - F.log(
        (F.col("c") + UNSEEN_CLEAN) / (totals.get(0, 0) + UNSEEN_CLEAN))
    found = (sample.select("text", "toxic").mapInArrow(_count, "form int, toxic int, clean int")
             .groupBy("form").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
             .select("form", odds.alias("odds"))
             .where(F.col("odds") >= EVIDENCE).toArrow())
    table = np.zeros(BUCKETS, np.float32)
    table[found.column("form").to_numpy()] = np.minimum(found.column("odds").to_numpy(), 8.0)
    copied = (sample.where("toxic = 1").select("text")
              .mapInArrow(functools.partial(_contexts, evidence=table), "form int, context long")
              .groupBy("form", "context").count().groupBy("form")
              .agg((F.count("*") / F.sum("count")).alias("own")).where(F.col("own") < OWN_CONTEXTS).toArrow())
    table[copied.column("form").to_numpy()] = 0
    return table


def _training_chains(batches: Iterator[pa.RecordBatch], evidence: np.ndarray,
                     share: float) -> Iterator[pa.RecordBatch]:
    """A share of the chains: evidence per form and the token labels."""
    draw = np.random.default_rng(5)
    for batch in batches:
        for part in text_arrays.slices(batch):
            _, _, doc, forms = _tokens(part.column("text"))
            if not len(doc):
                continue
            toxic = part.column("toxic").to_numpy(zero_copy_only=False).astype(bool)
            chains = _chains(doc)
            features = evidence[forms]
            labels = (features[:, 0] > 0) | ((features > 0).sum(axis=1) > 1)
            labels &= toxic[doc]
            holds = (labels[chains.token] & chains.inside).any(axis=1)
            picked = draw.random(len(holds)) < np.where(holds, 1.0, 0.1) * share
            rows = np.concatenate([features[chains.token], labels[chains.token][:, :, None],
                                   chains.inside[:, :, None]], axis=2)[picked].astype("<f4")
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], names=["chain"])


def _odds(weight: np.ndarray, inside: np.ndarray, moves: np.ndarray, before: np.ndarray | float = 1.0,
          after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Odds of toxic against clean per token, from the tokens up to it and from those
    after it, which is all that two states need.  ``before`` and ``after`` are what
    the tokens around a chain add to the odds of its first and last place."""
    enter, leave, stay = moves
    n, length = weight.shape
    ahead, behind = np.ones((n, length)), np.empty((n, length))
    behind[:, 0] = weight[:, 0] * before
    ahead[:, -1] = after
    for t in range(1, length):
        odds = behind[:, t - 1]
        behind[:, t] = weight[:, t] * (enter + odds * stay) / (1 + odds * leave)
    for t in range(length - 2, -1, -1):
        odds = np.where(inside[:, t + 1], weight[:, t + 1] * ahead[:, t + 1], np.nan)
        ahead[:, t] = np.where(inside[:, t + 1], (leave + odds * stay) / (1 + odds * enter), 1.0)
    return behind, ahead


def text_marginals(emission: np.ndarray, chains: Chains, moves: np.ndarray) -> np.ndarray:
    """Probability of the toxic state per token, given the whole text.

    Chains of one text pass on their odds to the next and the previous one, and those
    that get other odds than before are worked out again, until none does."""
    weight = np.exp(np.clip(emission, -LIMIT, LIMIT))
    enter, leave, stay = moves = np.exp(np.clip(moves, -LIMIT, LIMIT))
    joined = chains.doc[1:] == chains.doc[:-1]
    before, after = np.ones(len(weight)), np.ones(len(weight))
    behind, ahead = _odds(weight, chains.inside, moves)
    while True:
        last, first = behind[:-1, -1], weight[1:, 0] * ahead[1:, 0]
        passed = np.r_[1.0, np.where(joined, (enter + last * stay) / (1 + last * leave), 1.0)]
        returned = np.r_[np.where(joined, (leave + first * stay) / (1 + first * enter), 1.0), 1.0]
        new = np.flatnonzero(~(np.isclose(passed, before, 1e-9, 0) & np.isclose(returned, after, 1e-9, 0)))
        if not len(new):
            break
        before[new], after[new] = passed[new], returned[new]
        behind[new], ahead[new] = _odds(weight[new], chains.inside[new], moves, before[new], after[new])
    toxic = behind * ahead
    return np.where(chains.inside, toxic / (1 + toxic), 0)


def marginals(emission: np.ndarray, inside: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of the toxic state per token, and of each move (clean-toxic,
    toxic-clean, toxic-toxic) into a token, by the forward-backward recursion."""
    weight = np.exp(np.clip(emission, -LIMIT, LIMIT))
    enter, leave, stay = moves = np.exp(np.clip(moves, -LIMIT, LIMIT))
    behind, ahead = _odds(weight, inside, moves)
    toxic = behind * ahead
    toxic /= 1 + toxic
    before, after = behind[:, :-1], weight[:, 1:] * ahead[:, 1:]
    pairs = np.stack([enter * after, leave * before, stay * before * after])
    pairs /= 1 + pairs.sum(axis=0)
    return np.where(inside, toxic, 0), np.where(inside[:, 1:], pairs, 0)


def fit_chain(features: np.ndarray, labels: np.ndarray, inside: np.ndarray,
              rounds: int = 150, rate: float = 0.15) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights (per feature, then a constant) and moves, by
    gradient steps scaled to each parameter's recent size (Adam), with a small
    pull towards 0."""
    features = np.concatenate([features, np.ones((*features.shape[:2], 1))], axis=2) * inside[:, :, None]
    labels = labels * inside
    before, after = labels[:, :-1], labels[:, 1:]
    seen = np.array([((1 - before) * after * inside[:, 1:]).sum(), (before * (1 - after) * inside[:, 1:]).sum(),
                     (before * after).sum()])
    values = np.zeros(features.shape[2] + 3)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, rounds + 1):
        toxic, pairs = marginals(features @ values[:-3], inside, values[-3:])
        slope = np.r_[np.tensordot(labels - toxic, features, 2), seen - pairs.sum(axis=(1, 2))] / len(features)
        slope -= 1e-3 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return values[:-3], values[-3:]


def _tagged(column: pa.Array, evidence: np.ndarray, model: Model) -> tuple[np.ndarray, list[list[dict]]]:
    """Document features (constant, log1p of expected toxic tokens, largest
    marginal) and toxic spans in code points."""
    start, end, doc, forms = _tokens(column)
    summary = np.zeros((len(column), 3))
    summary[:, 0] = 1
    spans: list[list[dict]] = [[] for _ in range(len(column))]
    if not len(doc):
        return summary, spans
    chains = _chains(doc)
    emission = evidence[forms] @ model.weights[:-1] + model.weights[-1]
    toxic = text_marginals(emission[chains.token], chains, model.moves)
    summary[:, 1] = np.log1p(np.bincount(chains.doc, toxic.sum(axis=1), minlength=len(column)))
    np.maximum.at(summary[:, 2], chains.doc, toxic.max(axis=1))
    tokens = np.sort(chains.token[(toxic > 0.5) & chains.inside])
    if len(tokens):
        data, offsets = text_arrays.text_bytes(column)
        points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        last = -2
        for token in tokens.tolist():
            own = spans[doc[token]]
            at = points[offsets[doc[token]]]
            if token == last + 1 and own:
                own[-1]["end"] = int(points[end[token]] - at)
            else:
                own.append({"start": int(points[start[token]] - at), "end": int(points[end[token]] - at)})
            last = token
    return summary, spans


def _summaries(batches: Iterator[pa.RecordBatch], evidence: np.ndarray, model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_arrays.slices(batch):
            summary, _ = _tagged(part.column("text"), evidence, model)
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array(summary[:, 1]), pa.array(summary[:, 2])],
                names=["toxic", "expected", "largest"])


def _calibrate(features: np.ndarray, toxic: np.ndarray, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    weights = np.zeros(features.shape[1])
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(features @ weights, -LIMIT, LIMIT)))
        curve = (features * (guess * (1 - guess))[:, None]).T @ features + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, features.T @ (toxic - guess) - 0.1 * weights)
    return weights


def learn_toxicity(labelled: DataFrame) -> tuple[np.ndarray, Model]:
    """Fits the tagger on the distinct texts of ``labelled`` (text, toxic 0 or 1).  Of
    near copies of one toxic text only one is learned from: its words would
    otherwise count as often as those of all other toxic texts together."""
    texts = staged(labelled.select(F.monotonically_increasing_id().alias("doc_id"), "text",
                                   F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["text"]), "toxicity-texts")
    toxic = drop_near_duplicates(texts.where("toxic = 1"))
    sample = staged(toxic.unionByName(texts.where("toxic = 0")).select("text", "toxic"), "toxicity-sample")
    evidence = _evidence(sample)
    tokens = sample.agg(F.sum(F.length("text"))).first()[0] or 0
    share = min(1.0, TRAINING_CHAINS / max(1.0, tokens / (6 * CHAIN) * 0.2))
    found = sample.mapInArrow(functools.partial(_training_chains, evidence=evidence, share=share),
                              "chain binary").toArrow().column("chain").to_pylist()
    width = len(FORMS) + 2
    rows = np.frombuffer(b"".join(found), "<f4").reshape(-1, CHAIN, width).astype(np.float64)
    weights, moves = fit_chain(rows[:, :, :-2], rows[:, :, -2], rows[:, :, -1] > 0) if len(rows) else (
        np.zeros(len(FORMS) + 1), np.zeros(3))
    model = Model(weights, moves, np.zeros(3))
    totals = sample.mapInArrow(functools.partial(_summaries, evidence=evidence, model=model),
                               "toxic int, expected double, largest double").toArrow()
    features = np.stack([np.ones(totals.num_rows), totals.column("expected").to_numpy(),
                         totals.column("largest").to_numpy()], axis=1)
    return evidence, model._replace(document=_calibrate(features, totals.column("toxic").to_numpy()))


def _score(batches: Iterator[pa.RecordBatch], evidence: np.ndarray, model: Model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_arrays.slices(batch):
            summary, spans = _tagged(part.column("text"), evidence, model)
            score = 1 / (1 + np.exp(-np.clip(summary @ model.document, -LIMIT, LIMIT)))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(score),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                names=["doc_id", "score", "spans"])


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of at most about ``TRAINING_DOCUMENTS`` rows of ``labels`` (doc_id, toxic)."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Scores every whole text; returns (doc_id, score, spans).

    ``score`` lies between 0 and 1; ``spans`` are the toxic passages as code
    point offsets.  ``labelled`` holds texts with ``toxic`` 0 or 1, of a size
    that one model needs (see ``labelled_sample``).  A null or empty text has no
    span and the score of a text without toxic tokens.  Without labelled rows
    every score is 0.5.  Rows are judged one by one.
    """
    evidence, model = learn_toxicity(labelled)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        functools.partial(_score, evidence=evidence, model=model),
        "doc_id long, score double, spans array<struct<start: int, end: int>>")
