"""Log-likelihood of whole documents under a gated recurrent language model.

The output is factored: the network first predicts a class, then the word within it. Frequent words
have classes whose members it predicts as well; other words fall into classes by their ending, where
corpus counts share out the probability. Training runs in rounds: several tasks continue from the
same weights, each on its own part of the text, and their weights are averaged. Each round goes on
with text that no earlier one has seen, so all text is read once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import filled, hash_and_sort_words, slices, texts
from ledgerlens.llm.storage import stored

HIDDEN = 32
#: Classes of frequent words, words in each, and classes of other words.
HEAD, MEMBERS, TAIL = 32, 64, 32
#: Words that make up one in so many tokens, or more, are sent to every task: at most this number.
KNOWN_SHARE = 1_000_000
#: Word counts per hash range, tokens scored together, tokens in a window of back-propagation.
RANGE_WORDS, CHUNK_TOKENS, WINDOW = 500_000, 2_000_000, 12
#: Tokens that one trainer learns from, and tokens dealt to a trainer at once; a larger corpus has more trainers.
TRAINER_TOKENS, PIECE_TOKENS = 1_000_000, 20_000
#: Weights that one task adds up; with more trainers, their sums are added up in turn, until one is left for the driver.
ADDED = 64
ROUNDS, STREAMS, RATE = 3, 256, 0.03
#: Stands for the end of a document.
END = np.uint64(1)

KEEP = np.uint64((1 << 59) - 1)


def tokens_of(values: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of several texts with an end after each, and each text's token count.

    A token is a 64-bit hash whose upper five bits are the sort of the word.
    """
    words, counts, sorts = hash_and_sort_words(values)
    coded = (sorts << np.uint64(59)) | (words & KEEP)
    return np.insert(coded, np.cumsum(counts), END), counts + 1


def count_tokens(source: DataFrame, n_ranges: int) -> DataFrame:
    """How often each token of ``text`` occurs: one row per hash range, ``part``, ``tokens`` (sorted) and ``counts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            parts = [np.unique(tokens_of(texts(some))[0], return_counts=True) for some in slices([batch], "text")]
            yield _dealt(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]), n_ranges)

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        tokens, back = np.unique(np.concatenate([np.frombuffer(t, np.uint64) for t in rows["tokens"]]), return_inverse=True)
        counts = np.bincount(back, np.concatenate([np.frombuffer(c, np.int64) for c in rows["counts"]]), len(tokens)).astype(np.int64)
        return pd.DataFrame({"part": rows["part"].iloc[:1], "tokens": [tokens.tobytes()], "counts": [counts.tobytes()]})

    schema = "part int, tokens binary, counts binary"
    return source.select("text").mapInArrow(count, schema).groupBy("part").applyInPandas(add, schema)


def _part(tokens: np.ndarray, n_ranges: int) -> np.ndarray:
    return ((tokens & KEEP) % np.uint64(n_ranges)).astype(np.uint32)


def _dealt(tokens: np.ndarray, counts: np.ndarray, n_ranges: int) -> pa.RecordBatch:
    part = _part(tokens, n_ranges)
    by = np.argsort(part, kind="stable")
    used, cut = filled(part[by])
    columns = [pa.array([v[a:b].tobytes() for a, b in cut], pa.binary()) for v in (tokens[by], counts[by].astype(np.int64))]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *columns], ["part", "tokens", "counts"])


class Vocabulary:
    """Frequent tokens with their counts, and which class and place each token has."""

    def __init__(self, tokens: np.ndarray, counts: np.ndarray, tail_tokens: np.ndarray, tail_words: np.ndarray):
        order = np.argsort(-counts, kind="stable")[: HEAD * MEMBERS]
        by = np.argsort(tokens)
        self.tokens, self.counts = tokens[by], counts[by]
        self.place = np.full(len(tokens), -1)
        self.place[order] = np.arange(len(order))
        self.place = self.place[by]
        self.head_counts = np.zeros(HEAD * MEMBERS)
        self.head_counts[: len(order)] = counts[order]
        head_sorts = (tokens[order] >> np.uint64(59)).astype(np.int64)
        self.tail_tokens = tail_tokens - np.bincount(head_sorts, counts[order], TAIL)
        self.tail_words = tail_words - np.bincount(head_sorts, minlength=TAIL)

    def look_up(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The network's symbol of each token, and its count, which is -1 where only the count table knows it."""
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[at] == tokens
        symbol = np.where(known & (self.place[at] >= 0), self.place[at], HEAD * MEMBERS + (tokens >> np.uint64(59)).astype(np.int64))
        return symbol, np.where(known, self.counts[at], -1)


# --- network -----------------------------------------------------------------------------------


def new_weights(vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Small random weights; the biases start with the frequencies of classes and words."""
    rng = np.random.default_rng(0)
    heads = vocabulary.head_counts.reshape(MEMBERS, HEAD).T
    mass = np.concatenate([heads.sum(axis=1), np.maximum(vocabulary.tail_tokens, 0)]) + 0.5
    normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
    return {
        "input": normal(HEAD * MEMBERS + TAIL, 3 * HIDDEN), "state": normal(HIDDEN, 3 * HIDDEN), "class": normal(HIDDEN, HEAD + TAIL),
        "class_bias": np.log(mass / mass.sum()).astype(np.float32), "word": normal(HEAD, HIDDEN, MEMBERS),
        "word_bias": np.where(heads > 0, np.log(np.maximum(heads, 1) / np.maximum(heads.sum(axis=1, keepdims=True), 1)), -30).astype(np.float32)}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _step(w: dict, a: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
    """The state after ``h`` and the gates that led to it; ``a`` are the input weights of the symbols read."""
    u = h @ w["state"]
    gates = _sigmoid(a[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
    z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
    n = np.tanh(a[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
    return n + z * (h - n), z, r, n, u[:, 2 * HIDDEN :]


def _softmax(x: np.ndarray, target: np.ndarray, errors: bool) -> np.ndarray:
    """Log-probability of the ``target`` in each column of ``x``, which becomes the gradient if ``errors`` are wanted."""
    x -= x.max(axis=0)
    at = target, np.arange(len(target))
    score = x[at]
    np.exp(x, out=x)
    total = x.sum(axis=0)
    if errors:
        x *= 1 / total
        x[at] -= 1
    return score - np.log(total)


def _outputs(w: dict, h: np.ndarray, symbols: np.ndarray, grads: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of the class and, for frequent words, of the word; with ``grads``, also the gradient for ``h``.

    Tokens are columns here, as sums over the few classes are then sums of long rows.
    """
    learning = grads is not None
    head = symbols < HEAD * MEMBERS
    classes = np.where(head, symbols % HEAD, symbols - HEAD * MEMBERS + HEAD)
    x = w["class"].T @ h.T
    x += w["class_bias"][:, None]
    score = _softmax(x, classes, learning)
    dh = None
    if learning:
        grads["class"][:], grads["class_bias"][:] = (x @ h).T, x.sum(axis=1)
        dh = x.T @ w["class"].T
    by = np.argsort(np.where(head, classes, HEAD).astype(np.int8), kind="stable")[: np.count_nonzero(head)]
    edges = np.searchsorted(classes[by], np.arange(HEAD + 1))
    used = [(c, slice(a, b)) for c, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
    ours = h[by]
    x = np.repeat(w["word_bias"].T, np.diff(edges), axis=1)
    for c, mine in used:
        x[:, mine] += w["word"][c].T @ ours[mine].T
    score[by] += _softmax(x, symbols[by] // HEAD, learning)
    if learning:
        grads["word"][:], grads["word_bias"][:] = 0, 0
        more = np.empty_like(ours)
        for c, mine in used:
            errors = x[:, mine]
            np.matmul(ours[mine].T, errors.T, out=grads["word"][c])
            np.matmul(errors.T, w["word"][c].T, out=more[mine])
        if used:
            grads["word_bias"][[c for c, _ in used]] = np.add.reduceat(x, [mine.start for _, mine in used], axis=1).T
        dh[by] += more
    return score, dh


def _views(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    parts = np.split(flat, np.cumsum([value.size for value in like.values()])[:-1])
    return {name: part.reshape(value.shape) for (name, value), part in zip(like.items(), parts)}


def train(w: dict[str, np.ndarray], symbols: np.ndarray) -> dict[str, np.ndarray]:
    """One pass over ``symbols`` by truncated back-propagation; parallel streams keep their state between windows."""
    steps = len(symbols) // STREAMS
    streams = np.ascontiguousarray(symbols[: steps * STREAMS].reshape(STREAMS, steps).T)
    weights = np.concatenate([value.reshape(-1) for value in w.values()])
    grad, mean, square, change = (np.zeros_like(weights) for _ in range(4))
    w, grads = _views(weights, w), _views(grad, w)
    h, columns = np.zeros((STREAMS, HIDDEN), np.float32), np.arange(3 * HIDDEN)
    for turn, start in enumerate(range(0, steps - WINDOW, WINDOW), start=1):
        before, after = streams[start : start + WINDOW].reshape(-1), streams[start + 1 : start + WINDOW + 1].reshape(-1)
        states, kept = [h], []
        for a in w["input"][before].reshape(WINDOW, STREAMS, 3 * HIDDEN):
            h, *parts = _step(w, a, h)
            states.append(h)
            kept.append(parts)
        old, (z, r, n, un) = np.stack(states[:-1]), map(np.stack, zip(*kept))
        _, dout = _outputs(w, np.concatenate(states[1:]), after, grads)
        dout = dout.reshape(WINDOW, STREAMS, HIDDEN)
        # what a change of the new state means for both gates and for the candidate
        to_n = (1 - z) * (1 - n * n)
        slopes = np.concatenate([(old - n) * z * (1 - z), to_n * un * r * (1 - r), to_n * r], axis=2).reshape(WINDOW, STREAMS, 3, HIDDEN)
        changes = np.empty((WINDOW, STREAMS, HIDDEN), np.float32)
        du = np.empty_like(slopes)
        back, dh = np.ascontiguousarray(w["state"].T), np.zeros_like(h)
        for t in range(WINDOW - 1, -1, -1):
            dh = np.add(dh, dout[t], out=changes[t])
            np.multiply(slopes[t], dh[:, None], out=du[t])
            dh = dh * z[t] + du[t].reshape(STREAMS, -1) @ back
        du = du.reshape(-1, 3 * HIDDEN)
        grads["state"][:] = old.reshape(-1, HIDDEN).T @ du
        du[:, 2 * HIDDEN :] = (changes * to_n).reshape(-1, HIDDEN)  # the input reaches the candidate past the gate
        grads["input"][:] = 0
        np.add.at(grads["input"].reshape(-1), (before[:, None] * (3 * HIDDEN) + columns).reshape(-1), du.reshape(-1))
        grad /= STREAMS
        # Adam, with all weights in one array
        mean += np.multiply(np.subtract(grad, mean, out=change), 0.1, out=change)
        np.multiply(grad, grad, out=grad)
        square += np.multiply(np.subtract(grad, square, out=change), 0.01, out=change)
        np.sqrt(np.multiply(square, 1 / (1 - 0.99**turn), out=change), out=change)
        change += 1e-6
        weights -= np.multiply(np.divide(mean, change, out=change), RATE / (1 - 0.9**turn), out=change)
    return w


def log_likelihoods(w: dict[str, np.ndarray], symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Log-probability of each document's symbols; all documents advance together, window by window."""
    order = np.argsort(-sizes, kind="stable")
    starts, left = (np.cumsum(sizes) - sizes)[order], sizes[order]
    total = np.zeros(len(sizes))
    h = np.zeros((len(sizes), HIDDEN), np.float32)
    before = np.zeros(len(sizes), np.int64)  # a document begins as if after an end, the most frequent symbol or not
    longest = int(sizes.max()) if len(sizes) else 0
    at = 0
    while at < longest:
        states, targets, owners = [], [], []
        while at < longest and sum(map(len, targets)) < 30_000:
            n = int(np.searchsorted(-left, -at, side="left"))  # documents with more than ``at`` tokens
            h = _step(w, w["input"][before[:n]], h[:n])[0]
            before = symbols[starts[:n] + at]
            states.append(h)
            targets.append(before)
            owners.append(np.arange(n))
            at += 1
        score = _outputs(w, np.concatenate(states), np.concatenate(targets))[0]
        total += np.bincount(np.concatenate(owners), score, len(sizes))
    found = np.empty(len(sizes))
    found[order] = total
    return found


# --- documents -----------------------------------------------------------------------------------


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", folds: int = 7, held_out: int = 2) -> DataFrame:
    """Token counts and log10 probabilities of every row of ``docs``, whose keys are integers.

    Returns ``key``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (single
    tokens with add-one smoothing) and ``score`` (the network). Rows whose crc32 of the key, as
    text, leaves ``held_out`` when divided by ``folds`` are scored but teach nothing; a missing key
    is never held out. Null and empty texts consist of the end token. Rows that repeat a key are
    scored one by one; further columns are left out.
    """
    spark = docs.sparkSession
    fold = F.coalesce(F.crc32(F.col(f"`{key}`").cast("string")) % folds == held_out, F.lit(False))
    source = docs.select(F.col(f"`{key}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").alias("text"), fold.alias("held_out"))
    learned = source.where(~F.col("held_out"))
    size = learned.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_ranges = int(size) // (40 * RANGE_WORDS) + 4
    table = stored(count_tokens(learned, n_ranges), "token-counts")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Tokens and different words of each sort."""
        for batch in batches:
            for tokens, counts in zip(batch.column("tokens").to_pylist(), batch.column("counts").to_pylist()):
                sorts = (np.frombuffer(tokens, np.uint64) >> np.uint64(59)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(TAIL)), pa.array(np.bincount(sorts, np.frombuffer(counts, np.int64), TAIL).astype(np.int64)), pa.array(np.bincount(sorts, minlength=TAIL))], ["sort", "n", "words"])

    per_sort = table.mapInArrow(sums, "sort bigint, n bigint, words bigint").groupBy("sort").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).orderBy("sort").toPandas()
    tail_tokens, tail_words = (per_sort[c].to_numpy(np.int64) if len(per_sort) else np.zeros(TAIL, np.int64) for c in ("n", "words"))
    train_tokens, different = int(tail_tokens.sum()), int(tail_words.sum())

    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, counts in zip(batch.column("tokens").to_pylist(), batch.column("counts").to_pylist()):
                n = np.frombuffer(counts, np.int64)
                often = n >= train_tokens / KNOWN_SHARE
                yield pa.RecordBatch.from_arrays([pa.array([np.frombuffer(v, np.int64)[often].tobytes()], pa.binary()) for v in (tokens, counts)], ["tokens", "counts"])

    # 16 bytes for each of at most KNOWN_SHARE tokens; as rows they would take a hundred times that in the driver
    known = table.mapInArrow(frequent, "tokens binary, counts binary").toArrow()
    tokens, counts = (np.frombuffer(b"".join(known.column(c).to_pylist()), np.int64) for c in ("tokens", "counts"))
    by = np.lexsort((tokens, counts))
    vocabulary = Vocabulary(
        np.append(tokens[by], -1).view(np.uint64), np.append(counts[by], 0), tail_tokens, tail_words)
    shared = spark.sparkContext.broadcast(vocabulary)
    weights = _fit(stored(training_text(learned, shared, train_tokens), "training-text"), new_weights(vocabulary))
    network = spark.sparkContext.broadcast(weights)
    tail_log = np.log10(np.maximum(vocabulary.tail_tokens + vocabulary.tail_words, 0) + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for keys, held, tokens, sizes in _token_chunks(batches):
            symbols, counts = shared.value.look_up(tokens)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            add = lambda values: np.bincount(owner, values, len(sizes))
            logs = np.log10(np.maximum(counts, 0) + 1.0)
            tail = symbols >= HEAD * MEMBERS
            own = log_likelihoods(network.value, symbols, sizes) / np.log(10) + add(np.where(tail, logs - tail_log[np.maximum(symbols - HEAD * MEMBERS, 0)], 0))
            rare = np.flatnonzero(counts < 0)
            part = _part(tokens[rare], n_ranges)
            by = np.argsort(part, kind="stable")
            used, cut = filled(part[by], always=0)
            rest = [None] * (len(used) - 1)
            info = np.stack([own, add(logs), add(counts > 0), sizes.astype(np.float64)]).tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(used, pa.int32()), pa.array([number] * len(used), pa.int64()),
                *(pa.array([v[a:b].tobytes() for a, b in cut], pa.binary()) for v in (tokens[rare][by], owner[rare][by].astype(np.int32))),
                pa.array([info, *rest], pa.binary()), pa.array([keys, *rest], pa.list_(pa.int64())), pa.array([held, *rest], pa.list_(pa.bool_()))],
                ["part", "chunk", "tokens", "owner", "info", "keys", "held"])
            number += 1

    scored = stored(source.mapInArrow(score, "part int, chunk bigint, tokens binary, owner binary, info binary, keys array<bigint>, held array<boolean>"), "token-scores")

    def look_up(rows: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        """For rare tokens, what their counts add to each document."""
        words = np.concatenate([np.frombuffer(t, np.uint64) for t in counts["tokens"]] or [np.zeros(0, np.uint64)])
        n = np.append(np.concatenate([np.frombuffer(t, np.int64) for t in counts["counts"]] or [np.zeros(0, np.int64)]), 0)
        found = []
        for tokens, owner in zip(rows["tokens"], rows["owner"]):
            tokens, owner = np.frombuffer(tokens, np.uint64), np.frombuffer(owner, np.int32)
            at = np.searchsorted(words, tokens)
            c = np.where(np.append(words, 0)[at] == tokens, n[at], 0)
            docs_here, back = np.unique(owner, return_inverse=True)
            found.append(np.stack([docs_here, np.bincount(back, np.log10(c + 1.0), len(docs_here)), np.bincount(back, c > 0, len(docs_here))]).tobytes())
        return pd.DataFrame({"chunk": rows["chunk"], "found": found})

    def gather(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        own, logs, n_known, sizes = np.frombuffer(rows["info"].iloc[0], np.float64).reshape(4, -1).copy()
        for values in found["found"]:
            owner, more, known_here = np.frombuffer(values, np.float64).reshape(3, -1)
            owner = owner.astype(np.int64)
            own[owner] += more
            logs[owner] += more
            n_known[owner] += known_here
        return pd.DataFrame({
            "doc_id": pd.array(rows["keys"].iloc[0], "Int64") if not isinstance(rows["keys"].iloc[0], np.ndarray) else pd.array([None if k is None or k != k else int(k) for k in rows["keys"].iloc[0]], "Int64"),
            "held_out": list(rows["held"].iloc[0]), "n_tokens": sizes.astype(np.int64), "n_known": n_known.astype(np.int64),
            "train_tokens": train_tokens, "base_score": logs - sizes * np.log10(train_tokens + different + 1), "score": own})

    found = scored.select("part", "chunk", "tokens", "owner").groupBy("part").cogroup(table.groupBy("part")).applyInPandas(look_up, "chunk bigint, found binary")
    main = scored.where(F.col("info").isNotNull()).select("chunk", "info", "keys", "held")
    result = main.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInPandas(
        gather, "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
    return result.withColumnRenamed("doc_id", key)


def _token_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list, np.ndarray, np.ndarray]]:
    keys, held, tokens, sizes, n = [], [], [], [], 0
    for batch in slices(batches, "text"):
        found, counts = tokens_of(texts(batch))
        keys += batch.column("doc_id").to_pylist()
        held += batch.column("held_out").to_pylist()
        tokens.append(found)
        sizes.append(counts)
        n += len(found)
        if n >= CHUNK_TOKENS:
            yield keys, held, np.concatenate(tokens), np.concatenate(sizes)
            keys, held, tokens, sizes, n = [], [], [], [], 0
    if keys:
        yield keys, held, np.concatenate(tokens), np.concatenate(sizes)


def training_text(learned: DataFrame, vocabulary, n_tokens: int) -> DataFrame:
    """The symbols of all documents, dealt evenly to all rounds and as many trainers as ``n_tokens`` need: ``round``, ``trainer`` and ``symbols``."""
    trainers = -(-n_tokens // TRAINER_TOKENS) or 1

    def symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = int(TaskContext.get().partitionId() * 0.618034 % 1 * trainers * ROUNDS)  # tasks begin with different trainers
        for _, _, tokens, _ in _token_chunks(batches):
            values = vocabulary.value.look_up(tokens)[0].astype(np.int16)
            pieces = [values[i : i + PIECE_TOKENS].tobytes() for i in range(0, len(values), PIECE_TOKENS)]
            to = (turn + np.arange(len(pieces))) % (trainers * ROUNDS)
            yield pa.RecordBatch.from_arrays([pa.array(to % ROUNDS, pa.int32()), pa.array(to // ROUNDS, pa.int32()), pa.array(pieces, pa.binary())], ["round", "trainer", "symbols"])
            turn += len(pieces)

    return learned.mapInArrow(symbols, "round int, trainer int, symbols binary")


def _fit(text: DataFrame, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Average weights after ``ROUNDS`` rounds, in each of which the trainers read their share of ``text``."""
    trainers = (text.agg(F.max("trainer")).first()[0] or 0) + 1
    for number in range(ROUNDS):
        learn = _trainer(text.sparkSession.sparkContext.broadcast(weights))
        trained = text.where(F.col("round") == number).groupBy("trainer").applyInPandas(learn, "total binary, n int")
        sums = trainers
        while sums > 1:
            sums = -(-sums // ADDED)
            trained = trained.repartition(sums).mapInArrow(_add_weights, "total binary, n int")
        found = trained.collect()  # one row
        if found:
            mean = sum(np.frombuffer(row["total"]) for row in found) / sum(row["n"] for row in found)
            weights = _views(mean.astype(np.float32), weights)
    return weights


def _trainer(start):
    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        new = train(start.value, np.concatenate([np.frombuffer(s, np.int16) for s in rows["symbols"]]).astype(np.int64))
        return pd.DataFrame({"total": [np.concatenate([value.reshape(-1) for value in new.values()]).astype(np.float64).tobytes()], "n": [1]})

    return learn


def _add_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, n = np.zeros(1), 0
    for batch in batches:
        for value, trainers in zip(batch.column("total"), batch.column("n").to_pylist()):
            total, n = total + np.frombuffer(value.as_buffer()), n + trainers
    if n:
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([n], pa.int32())], ["total", "n"])
