"""Score documents with a gated recurrent language model trained on the corpus.

The model reads a document word by word and keeps its state to the end, so a
score is the log-likelihood of the complete text.  The output softmax is
factored: first the word's class, then the word within its class.  Frequent
words are told apart by the network; all others fall into tail classes by
their ending, within which their corpus counts decide.

Word counts cover all training documents, and so does training: in each round
every partition trains on its share of that round's documents by truncated
backpropagation, and the changes of all partitions are averaged.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamwright.llm.groups import store
from streamwright.session import new_work_dir

END = b"\n"  # no word holds one
STATE = 24
MODEL_WORDS = 2048  # words the network tells apart
CLASS_WORDS = 64
TAIL_CLASSES = 32
LISTED_WORDS = 200_000  # most frequent words, whose counts each task holds; other counts are joined
LONGEST_LISTED = 256
ROUNDS = 3
WINDOW = 16  # steps of truncated backpropagation
LANES = 512  # documents read side by side
RATE = 0.01
UPDATE_TOKENS = 1024
CHUNK = 16_384


def tail_class(word: bytes) -> int:
    return crc32(word[-2:]) % TAIL_CLASSES


def lanes(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of texts, longest first: their places, all ids in one array, and each text's start."""
    lengths = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-lengths, kind="stable")
    for at in range(0, len(order), LANES):
        some = order[at:at + LANES]
        yield some, np.concatenate([texts[i] for i in some]), np.r_[0, np.cumsum(lengths[some])]


class Model:
    """Weights of the network, as views of one flat array."""

    def __init__(self, counts: np.ndarray, tail: np.ndarray, weights: np.ndarray | None = None):
        """``counts``: of the words told apart, most frequent first; ``tail``: tokens per tail class."""
        self.words = len(counts)
        self.heads = -(-self.words // CLASS_WORDS)
        classes = self.heads + TAIL_CLASSES
        shapes = {"read": (self.words + TAIL_CLASSES + 1, 3 * STATE), "turn": (STATE, 3 * STATE), "to_class": (STATE, classes),
                  "class_bias": (classes,), "to_word": (self.heads, STATE, CLASS_WORDS), "word_bias": (self.heads, CLASS_WORDS)}
        sizes = np.cumsum([0] + [int(np.prod(s)) for s in shapes.values()])
        self.flat = np.zeros(sizes[-1], np.float32) if weights is None else weights.copy()
        self.part = {k: self.flat[a:b].reshape(s) for (k, s), a, b in zip(shapes.items(), sizes, sizes[1:])}
        self.shapes, self.sizes = shapes, sizes
        if weights is None:
            random = np.random.default_rng(11)
            for name in ("read", "turn", "to_class"):
                self.part[name][:] = random.normal(size=shapes[name]) * 0.3
            self.part["to_class"] *= 0.1
            padded = np.zeros(self.heads * CLASS_WORDS)
            padded[:self.words] = counts
            by_class = np.r_[padded.reshape(-1, CLASS_WORDS).sum(axis=1), tail + 1.0]
            self.part["class_bias"][:] = np.log(by_class / by_class.sum())
            self.part["word_bias"][:] = np.where(padded > 0, np.log(np.maximum(padded, 1)), -1e9).reshape(-1, CLASS_WORDS)

    def step(self, before: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        seen, own = self.part["read"][before], state @ self.part["turn"]
        gates = np.tanh((seen[:, :2 * STATE] + own[:, :2 * STATE]) * np.float32(0.5))
        gates *= np.float32(0.5)
        gates += np.float32(0.5)
        keep, use = gates[:, :STATE], gates[:, STATE:]
        fresh = np.tanh(seen[:, 2 * STATE:] + use * own[:, 2 * STATE:])
        return fresh + keep * (state - fresh), keep, use, fresh, own[:, 2 * STATE:]

    def output(self, states: np.ndarray, targets: np.ndarray, change: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Log-probability of each target, and with ``change`` also the gradients (added there, and of the states)."""
        part, rows = self.part, np.arange(len(targets))
        head = targets < self.words
        kind = np.where(head, targets // CLASS_WORDS, targets - self.words + self.heads)
        score, share = _log_softmax(states @ part["to_class"] + part["class_bias"], kind, change is not None)
        back = None
        if change is not None:
            share[rows, kind] -= 1
            change["to_class"] += states.T @ share
            change["class_bias"] += share.sum(axis=0)
            back = share @ part["to_class"].T
        order = np.flatnonzero(head)
        order = order[np.argsort(kind[order], kind="stable")]
        cuts = np.searchsorted(kind[order], np.arange(self.heads + 1))
        for c in np.flatnonzero(np.diff(cuts)):
            at = order[cuts[c]:cuts[c + 1]]
            word = targets[at] % CLASS_WORDS
            inner, share = _log_softmax(states[at] @ part["to_word"][c] + part["word_bias"][c], word, change is not None)
            score[at] += inner
            if change is not None:
                share[np.arange(len(at)), word] -= 1
                change["to_word"][c] += states[at].T @ share
                change["word_bias"][c] += share.sum(axis=0)
                back[at] += share @ part["to_word"][c].T
        return score, back

    def windows(self, ids: np.ndarray, starts: np.ndarray) -> Iterator[tuple]:
        """Run one group of lanes window by window; the state is carried from each to the next."""
        lengths = np.diff(starts)
        state = np.zeros((len(lengths), STATE), np.float32)
        for begin in range(0, int(lengths[0]), WINDOW):
            steps, states, places = [], [], []
            for t in range(begin, min(begin + WINDOW, int(lengths[0]))):
                live = int(np.searchsorted(-lengths, -t, side="left"))
                place = starts[:live] + t
                before = ids[place - 1] if t else np.full(live, self.words + TAIL_CLASSES)
                new, *gates = self.step(before, state[:live])
                steps.append((before, state[:live], *gates))
                states.append(new)
                places.append(place)
                state = new
            yield steps, states, places

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each text's classes and told-apart words."""
        total = np.zeros(len(texts))
        for some, ids, starts in lanes(texts):
            own = np.zeros(len(ids))
            for _, states, places in self.windows(ids, starts):
                place = np.concatenate(places)
                own[place] = self.output(np.concatenate(states), ids[place])[0]
            total[some] = np.add.reduceat(own, starts[:-1])
        return total

    def train(self, texts: list[np.ndarray], memory: list) -> None:
        """One pass of truncated backpropagation with Adam, whose moments ``memory`` keeps.

        Windows in which few texts still run are gathered into one update.
        """
        flat, seen = np.zeros_like(self.flat), 0
        change = {k: flat[a:b].reshape(s) for (k, s), a, b in zip(self.shapes.items(), self.sizes, self.sizes[1:])}
        for _, ids, starts in lanes(texts):
            for steps, states, places in self.windows(ids, starts):
                targets = ids[np.concatenate(places)]
                _, back = self.output(np.concatenate(states), targets, change)
                self._back(steps, np.split(back, np.cumsum([len(s) for s in states])[:-1]), change)
                seen += len(targets)
                if seen >= UPDATE_TOKENS:
                    self._update(flat, seen, memory)
                    seen = 0
        if seen:
            self._update(flat, seen, memory)

    def _update(self, flat: np.ndarray, seen: int, memory: list) -> None:
        flat /= seen
        memory[0] += 1
        pace = RATE * min(1.0, seen / UPDATE_TOKENS) / (1 - 0.9 ** memory[0])
        _adam(self.flat, flat, memory[1], memory[2], pace, 1 / (1 - 0.99 ** memory[0]))
        flat[:] = 0

    def _back(self, steps: list[tuple], backs: list[np.ndarray], change: dict) -> None:
        turn, later = self.part["turn"], np.zeros((0, STATE), np.float32)
        reads, grads = [], []
        for (before, state, keep, use, fresh, own), back in zip(reversed(steps), reversed(backs)):
            back = back.copy()
            back[:len(later)] += later
            inner = back * (1 - keep) * (1 - fresh * fresh)
            at_keep = back * (state - fresh) * keep * (1 - keep)
            at_use = inner * own * use * (1 - use)
            grad = np.concatenate([at_keep, at_use, inner * use], axis=1)
            later = back * keep + grad @ turn.T
            change["turn"] += state.T @ grad
            reads.append(before)
            grads.append(np.concatenate([at_keep, at_use, inner], axis=1))
        before, grad = np.concatenate(reads), np.concatenate(grads)
        order = np.argsort(before, kind="stable")
        first = np.flatnonzero(np.r_[True, np.diff(before[order]) != 0])
        change["read"][before[order][first]] += np.add.reduceat(grad[order], first, axis=0)


def _adam(weights: np.ndarray, change: np.ndarray, mean: np.ndarray, square: np.ndarray, pace: float, scale: float) -> None:
    """One update in place; only weights that have ever had a gradient move."""
    mean *= 0.9
    square *= 0.99
    change *= 0.1
    mean += change
    change *= change  # a hundredth of the squared gradient
    square += change
    np.multiply(square, scale, out=change)
    np.sqrt(change, out=change)
    change += 1e-6
    np.divide(mean, change, out=change)
    change *= pace
    weights -= change


def _log_softmax(logits: np.ndarray, chosen: np.ndarray, shares: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probabilities of ``chosen``, and if asked for, all probabilities."""
    logits -= logits.max(axis=1, keepdims=True)
    picked = logits[np.arange(len(chosen)), chosen]
    share = np.exp(logits, out=logits)
    total = share.sum(axis=1, keepdims=True)
    picked = picked - np.log(total[:, 0])
    if not shares:
        return picked, None
    share /= total
    return picked, share


class Words:
    """The most frequent words with their counts; numbered on first use in each process."""

    def __init__(self, words: list[bytes], counts: np.ndarray, told: int):
        self.words, self.counts, self.told, self.numbers = words, counts, told, None

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Model ids of a text's tokens, their listed places (-1: none), and the tokens not listed."""
        if self.numbers is None:
            self.numbers = {w: i for i, w in enumerate(self.words)}
            self.ids = np.array([i if i < self.told else self.told + tail_class(w) for i, w in enumerate(self.words)] + [0], np.int64)
        tokens = text.lower().split() + [END]
        get = self.numbers.get
        place = np.array([get(w, -1) for w in tokens], np.int64)
        ids, other = self.ids[place], np.flatnonzero(place < 0)
        rare = [tokens[i] for i in other.tolist()]
        ids[other] = [self.told + tail_class(w) for w in rare]
        return ids, place, rare


def held_out_by_id(doc_id: Column) -> Column:
    """One document in seven, by the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2, F.lit(False))


def count_words(texts: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all ``texts``, end marks included."""

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for part in parts:
            for text in part.column(0):
                seen.update(text.as_py().lower().split())
                seen[END] += 1
                if len(seen) > 500_000:
                    yield _counted(seen)
                    seen = Counter()
        yield _counted(seen)

    return texts.mapInArrow(count, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _counted(seen: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "count"])


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The ``most`` most frequent words, ties by word.

    A sort with a limit brings that many rows of every partition into one
    task.  So the rarer words are left out first, by the number of words in
    each eighth of a doubling of the count.
    """
    level = F.floor(8 * F.log2("count"))
    least, words = 0, 0
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("words")).collect(), reverse=True):
        least, words = r.level, words + r.words
        if words >= most:
            break
    return counts.where(level >= least).orderBy(F.desc("count"), "word").limit(most)


def train(texts: DataFrame, words: Words, model: Model, counts: np.ndarray, tail: np.ndarray) -> Model:
    """Train on all ``texts`` (``text``, ``round``), a share of them in each round."""
    spark = texts.sparkSession
    listed = spark.sparkContext.broadcast(words)  # at most LISTED_WORDS words
    for number in range(ROUNDS):
        start = model.flat

        def learn(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, tokens = Model(counts, tail, start), 0
            memory = [0, np.zeros_like(start), np.zeros_like(start)]
            for part in parts:
                read = [listed.value.read(t.as_py())[0] for t in part.column(0)]
                tokens += sum(map(len, read))
                own.train(read, memory)
            if tokens:
                moved = (own.flat - start).astype(np.float16)
                yield _chunks([(i, moved[i:i + CHUNK].tobytes(), tokens) for i in range(0, len(moved), CHUNK)])

        def average(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, list] = {}
            for part in parts:
                for at, moved, tokens in zip(*(c.to_pylist() for c in part.columns)):
                    held = total.setdefault(at, [0.0, 0])
                    held[0] = held[0] + np.frombuffer(moved, np.float16).astype(np.float64) * tokens
                    held[1] += tokens
            yield _chunks([(at, (held[0] / held[1]).astype(np.float32).tobytes(), held[1]) for at, held in total.items()])

        schema = "at long, moved binary, tokens long"
        moved = texts.where(F.col("round") == number).select("text").mapInArrow(learn, schema).repartition("at").mapInArrow(average, schema)
        trained = start.copy()
        for r in moved.collect():  # one model, whatever the size of the corpus
            trained[r["at"]:r["at"] + CHUNK] += np.frombuffer(r["moved"], np.float32)
        model = Model(counts, tail, trained)
    return model


def _chunks(rows: list[tuple]) -> pa.RecordBatch:
    at, moved, tokens = zip(*rows) if rows else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(list(at), pa.int64()), pa.array(list(moved), pa.binary()), pa.array(list(tokens), pa.int64())],
                                      ["at", "moved", "tokens"])


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out=held_out_by_id) -> DataFrame:
    """Score every whole text; learn from those that ``held_out`` (of the id) does not name.

    Tokens are the words, A-Z in lower case, and one end.  Returns per row:
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 by add-one word
    frequencies) and ``score`` (the model's log10 probability of the text).  A
    null text is empty, a null id is not held out, and ids may repeat.  With
    nothing to learn from, all tokens are unseen.  Other columns are not read.
    """
    folder = new_work_dir(docs.sparkSession, "language-model")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"),
                        held_out(F.col(id_col)).alias("held_out"))
    learned = texts.where(~F.col("held_out"))
    counts = store(count_words(learned.select("text")), f"{folder}/counts")
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    top = most_frequent(counts.where(F.octet_length("word") <= LONGEST_LISTED), LISTED_WORDS).toArrow()
    listed, count = top.column("word").to_pylist(), top.column("count").to_numpy()
    told = min(MODEL_WORDS, len(listed))

    # Per tail class: tokens, and their add-one total with one place for unseen words.
    kind = F.crc32(F.substring("word", -2, 2)) % TAIL_CLASSES
    tail, room = np.zeros(TAIL_CLASSES), np.ones(TAIL_CLASSES)
    for r in counts.groupBy(kind.alias("kind")).agg(F.sum("count").alias("n"), F.count(F.lit(1)).alias("words")).collect():
        tail[r.kind], room[r.kind] = r.n, r.n + r.words + 1
    for word, n in zip(listed[:told], count[:told].tolist()):
        tail[tail_class(word)] -= n
        room[tail_class(word)] -= n + 1

    words = Words(listed, count, told)
    rounds = learned.select("text", F.pmod(F.xxhash64("text"), F.lit(ROUNDS)).alias("round"))
    told_counts = count[:told].astype(np.float64)
    model = train(rounds, words, Model(told_counts, tail), told_counts, tail) if listed else Model(told_counts, tail)
    weights, shared = model.flat, docs.sparkSession.sparkContext.broadcast(words)
    base_room = float(totals.tokens + totals.words + 1)

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        known, own = shared.value, Model(told_counts, tail, weights)
        log_count, log_room = np.log10(np.r_[known.counts + 1.0, 1.0]), np.log10(room)
        for part in parts:
            read = [known.read(t.as_py()) for t in part.column(1)]
            model_score = own.score([ids for ids, _, _ in read]) / np.log(10)
            out = []
            for i, (ids, place, rare) in enumerate(read):
                in_tail = ids >= told
                by_count = log_count[place]
                out.append((row + i, len(ids), int((place >= 0).sum()), float(by_count.sum() - len(ids) * np.log10(base_room)),
                            float(model_score[i] + by_count[in_tail].sum() - log_room[ids[in_tail] - told].sum()), list(Counter(rare).items())))
            row += len(out)
            columns = zip(*out) if out else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.map_(pa.binary(), pa.int64())]
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                                             ["doc_id", "held_out", "row", "n_tokens", "n_known", "base_score", "score", "rare"])

    kind_of_id = texts.schema["doc_id"].dataType.simpleString()
    scored = store(texts.select("doc_id", "text", "held_out").mapInArrow(
        score, f"doc_id {kind_of_id}, held_out boolean, row long, n_tokens long, n_known long, base_score double, score double, rare map<binary,bigint>"),
        f"{folder}/scored")
    more = (scored.select("row", F.explode("rare").alias("word", "n")).join(counts, "word")
            .groupBy("row").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.log10(F.col("count") + 1.0)).alias("more")))
    extra = F.coalesce("more", F.lit(0.0))
    return (scored.drop("rare").join(more, "row", "left")
            .select("doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("n", F.lit(0))).alias("n_known"),
                    F.lit(totals.tokens).cast("long").alias("train_tokens"), (F.col("base_score") + extra).alias("base_score"),
                    (F.col("score") + extra).alias("score")))
