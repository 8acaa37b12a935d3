"""Log-likelihood of whole documents under a gated recurrent language model.

The output softmax is factored by word class, and both factors depend on
everything read so far:

    P(word | before) = P(class | state) * P(word | class, state)

The network tells the most frequent words apart (a fixed number of them), each
with input and output vectors of its own. It knows all others by their ending, a
number for their last two bytes, and among the words of one ending the corpus
counts decide:

    P(word | ending) = (count + 1) / (tokens + words of that ending + 1)

The last 1 is the share of all words that an ending has not shown yet. Classes
are cut by frequency and hold equally many words or endings.

Counts cover all training documents. They stay a distributed table: the most
frequent words (a fixed number) travel to the executors, the rest are joined.
The network is trained where the documents are, by truncated backpropagation, in
a few rounds after which the tasks' weights are averaged. Scoring carries the
state through whole documents.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.graph import saved
from keyflow.llm.text import read_table, whole_text

#: Tokens at the end of a text. No word contains a line feed.
END = "\n"
#: Words whose counts every executor holds.
FREQUENT = 20_000
#: Words that the network tells apart. It knows all others by an ending only: a number for their last two bytes.
VOCABULARY = 960
ENDINGS = 128
#: What the network reads and predicts, cut into classes of equal size: words by frequency, then endings.
NUMBERS = VOCABULARY + ENDINGS
CLASS = 34
CLASSES = NUMBERS // CLASS
HIDDEN = 24
#: Tokens between two updates, through which errors are carried back.
STEPS = 16
LANES = 384
#: Short streams are read in fewer lanes, to give about this many updates.
UPDATES = 100
#: Parts of the training documents, each read once. The tasks' weights are averaged after each part.
ROUNDS = 4
#: States whose odds are computed together when texts are scored.
BLOCK = 8192


def shapes() -> dict[str, tuple[int, ...]]:
    return {
        "read": (NUMBERS, 2 * HIDDEN),
        "turn": (HIDDEN, 2 * HIDDEN),
        "write": (HIDDEN, CLASSES),
        "bias": (CLASSES,),
        "word_write": (CLASSES, HIDDEN, CLASS),
        "word_bias": (CLASSES, CLASS),
    }


def softmax(odds: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The natural log-probability of each row's wanted column, and the rows' totals. ``odds`` become shares of them."""
    odds -= odds.max()
    picked = odds[np.arange(len(wanted)), wanted]
    total = np.exp(odds, out=odds) @ np.ones(odds.shape[1], np.float32)
    return picked - np.log(total), total


class Network:
    """A recurrent layer whose gate decides how much of the state each token renews."""

    def __init__(self, weights: np.ndarray | None = None):
        if weights is None:
            rng = np.random.default_rng(7)
            weights = np.concatenate([rng.normal(0, 0.1 * ("bias" not in k), math.prod(s)) for k, s in shapes().items()])
        self.flat = np.array(weights, np.float32)
        self.parts = self.views(self.flat)

    @staticmethod
    def views(flat: np.ndarray) -> dict[str, np.ndarray]:
        ends = np.cumsum([math.prod(s) for s in shapes().values()])
        return {k: flat[e - math.prod(s) : e].reshape(s) for (k, s), e in zip(shapes().items(), ends)}

    def renew(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        drive = self.parts["read"][token] + state @ self.parts["turn"]
        gate = 1 / (1 + np.exp(-drive[:, :HIDDEN]))
        fresh = np.tanh(drive[:, HIDDEN:])
        return state + gate * (fresh - state), gate, fresh

    def log_odds(self, states: np.ndarray, wanted: np.ndarray, slope: dict[str, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """The natural log-probability of each wanted number after its state.

        With ``slope``, sets in it the gradient of the mean loss by the output
        weights, and returns second the gradient by the states."""
        order = np.argsort(wanted, kind="stable")
        states, classes, members = states[order], wanted[order] // CLASS, wanted[order] % CLASS
        back = None if slope is None else np.zeros_like(states)

        def layer(at: slice, chosen: np.ndarray, write: str, bias: str, n: int | slice) -> np.ndarray:
            own, weights = states[at], self.parts[write][n]
            odds = own @ weights
            odds += self.parts[bias][n]
            logs, total = softmax(odds, chosen)
            if slope is not None:
                odds *= (1 / (total * len(wanted)))[:, None]
                odds[np.arange(len(chosen)), chosen] -= 1 / len(wanted)
                slope[write][n] = own.T @ odds
                slope[bias][n] = odds.sum(axis=0)
                back[at] += odds @ weights.T
            return logs

        logs = layer(slice(None), classes, "write", "bias", slice(None))
        ends = np.searchsorted(classes, np.arange(CLASSES + 1))
        for n in np.flatnonzero(np.diff(ends)):
            at = slice(ends[n], ends[n + 1])
            logs[at] += layer(at, members[at], "word_write", "word_bias", n)
        places = np.empty_like(order)
        places[order] = np.arange(len(order))
        return logs[places], None if back is None else back[places]

    def train(self, stream: np.ndarray, end: int, rate: float = 0.01) -> None:
        """One pass over a stream of tokens, cut into lanes that are read side by side.

        Lanes are equally long and together cover the stream; neighbours may share a few tokens."""
        lanes = min(LANES, len(stream) // (UPDATES * STEPS) + 1)
        length = -(-(len(stream) - 1) // lanes)
        lane = np.linspace(0, len(stream) - 1 - length, lanes).astype(np.int64)
        state = np.zeros((lanes, HIDDEN), np.float32)
        first, second = np.zeros_like(self.flat), np.zeros_like(self.flat)
        for update, start in enumerate(range(0, length, STEPS), 1):
            trace = []
            for t in range(start, min(start + STEPS, length)):
                token = stream[lane + t]
                before = state * (token != end)[:, None]  # every document begins with an empty state
                state, gate, fresh = self.renew(before, token)
                trace.append((token, before, gate, fresh, state))
            states = np.concatenate([x[4] for x in trace])
            wanted = np.concatenate([stream[lane + start + i + 1] for i in range(len(trace))])
            slope = np.zeros_like(self.flat)
            parts = self.views(slope)
            back = self.log_odds(states, wanted, parts)[1].reshape(len(trace), lanes, HIDDEN)
            carried = np.zeros_like(state)
            drives = np.empty((len(trace), lanes, 2 * HIDDEN), np.float32)
            for i in reversed(range(len(trace))):
                token, before, gate, fresh, _ = trace[i]
                carried = carried + back[i]
                drive = drives[i] = np.hstack([carried * (fresh - before) * gate * (1 - gate), carried * gate * (1 - fresh**2)])
                parts["turn"] += before.T @ drive
                carried = (carried * (1 - gate) + drive @ self.parts["turn"].T) * (token != end)[:, None]
            read = np.concatenate([x[0] for x in trace])
            order = np.argsort(read, kind="stable")
            found, starts = np.unique(read[order], return_index=True)
            parts["read"][found] = np.add.reduceat(drives.reshape(len(read), -1)[order], starts)
            first += 0.1 * (slope - first)
            slope *= slope
            second += 0.01 * (slope - second)
            self.flat -= rate / (1 - 0.9**update) * first / (np.sqrt(second / (1 - 0.99**update)) + 1e-8)

    def score(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """The natural log-probability of each text's tokens. Texts are read side by side, longest first, to their ends."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order])
        total = np.zeros(len(texts))
        state, token = np.zeros((len(texts), HIDDEN), np.float32), np.full(len(texts), end)
        starts = np.append(0, np.cumsum(sizes))[:-1]
        stream = np.concatenate([texts[i] for i in order]) if texts else np.zeros(0, np.int64)
        steps, block, waiting = int(sizes.max(initial=0)), [], 0
        for t in range(steps):
            live = int(np.searchsorted(-sizes, -t))  # texts longer than t
            state, _, _ = self.renew(state[:live] * (token[:live] != end)[:, None], token[:live])
            token = stream[starts[:live] + t]
            block.append((state, token))
            waiting += live
            if waiting >= BLOCK or t == steps - 1:
                logs, _ = self.log_odds(*(np.concatenate(x) for x in zip(*block)))
                for part in np.split(logs, np.cumsum([len(x) for _, x in block])[:-1]):
                    total[: len(part)] += part
                block, waiting = [], 0
        out = np.empty(len(texts))
        out[order] = total
        return out


def ending(word: str) -> int:
    return zlib.crc32(word.encode()[-2:]) % ENDINGS


class Vocabulary:
    """Numbers of words as the network reads them, and the counts of the frequent ones. The end of a text comes first."""

    def __init__(self, frequent: list[tuple[str, int]]):
        self.counts = dict(frequent)
        self.own = {w: i for i, (w, _) in enumerate(frequent[:VOCABULARY])}
        self.end = self.own.get(END, 0)

    def numbers(self, words: list[str]) -> np.ndarray:
        own = self.own.get
        return np.fromiter((VOCABULARY + ending(w) if (n := own(w)) is None else n for w in words), np.int64, len(words))


def tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct tokens of a batch of texts, each token's place among them in the order of the texts, and each text's number of tokens."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = lists.flatten()
    filled = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0  # white space at an edge leaves an empty word
    sizes = np.diff(np.append(0, np.cumsum(filled))[lists.offsets.to_numpy() - lists.offsets[0].as_py()])
    coded = words.filter(pa.array(filled)).dictionary_encode()
    ends = np.cumsum(sizes)
    return pa.concat_arrays([coded.dictionary, pa.array([END])]), np.insert(coded.indices.to_numpy(), ends, len(coded.dictionary)), sizes + 1


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Token counts of each batch of texts, ends included."""
    for batch in batches:
        words, places, _ = tokens(batch["text"])
        yield pa.record_batch({"word": words, "count": pa.array(np.bincount(places, minlength=len(words)).astype(np.int64))})


def first_network(words: Vocabulary, tokens: np.ndarray) -> Network:
    """A network that gives each number about its share of the corpus. ``tokens`` counts words outside the vocabulary by ending."""
    network, counts = Network(), np.full(VOCABULARY, 1e-13)
    counts[: len(words.own)] = [words.counts[w] for w in words.own]
    counts = np.append(counts, tokens + 1).reshape(CLASSES, CLASS)
    network.parts["word_bias"][:] = np.log(counts)
    network.parts["bias"][:] = np.log(counts.sum(axis=1))
    return network


def train_network(texts: DataFrame, words: Vocabulary, network: Network) -> Network:
    """The network after one pass over all texts.

    The texts are dealt by their hash to a few rounds. In each, every task trains
    a copy of the network on its texts of the round, and the copies are averaged,
    weighted by tokens, so that all tasks go on from what all have learnt."""

    def average(a: tuple[np.ndarray | None, int], b: tuple[np.ndarray | None, int]) -> tuple[np.ndarray | None, int]:
        if not a[1] or not b[1]:
            return a if a[1] else b
        return a[0] + (b[0] - a[0]) * np.float32(b[1] / (a[1] + b[1])), a[1] + b[1]

    for number in range(ROUNDS):
        begin = network.flat

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, seen = Network(begin), 0
            for batch in batches:
                found, places, _ = tokens(batch["text"])
                if len(places):
                    network.train(np.append(words.end, words.numbers(found.to_pylist())[places]), words.end)
                    seen += len(places)
            if seen:
                yield pa.record_batch({"weights": pa.array([network.flat.tobytes()], pa.binary()), "seen": pa.array([seen], pa.int64())})

        part = texts.filter(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == number)
        trained = part.mapInArrow(train, "weights binary, seen long").rdd.map(lambda r: (np.frombuffer(r.weights, np.float32), r.seen))
        weights, seen = trained.treeAggregate((None, 0), average, average, depth=3)
        network = Network(weights) if seen else network
    return network


def most_frequent(counts: DataFrame, number: int) -> list[tuple[str, int]]:
    """At most ``number`` words and their counts, the end of a text first, then by falling count.

    The counts of counts, in steps of about a tenth, tell below which count no
    word belongs to them, so few rows are sorted and few reach the driver."""
    size = F.floor(F.log("count") * 10)
    steps = counts.groupBy(size.alias("size")).agg(F.count(F.lit(1)).alias("words")).collect()
    least, held = 0, 0
    for step in sorted(steps, key=lambda r: -r["size"]):
        held += step.words
        least = step["size"]
        if held > number:
            break
    first = F.col("word") == END
    top = counts.filter((size >= least) | first).orderBy(~first, F.desc("count"), "word").limit(number)
    return [(r.word, r["count"]) for r in top.collect()]


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    and ``score``, the log10 probability of the text under the model.

    Tokens are the words of a text, lower-cased and split at ASCII white space,
    and its end; a null text has only the end. Documents with ``crc32(id) mod 7``
    of 2 are held out of training, and so are those without an id. ``base_score``
    is the text's log10 probability under add-one word counts. Repeated rows train
    and are scored as often as they occur; an empty table gives an empty result."""
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string")) % 7 == 2, F.lit(True))
    rows = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), whole_text(text_col).alias("text"))
    training = rows.filter("not held_out")
    counts = saved(training.select("text").mapInArrow(count_words, "word string, count long").groupBy("word").agg(F.sum("count").alias("count")))
    words = Vocabulary(most_frequent(counts, FREQUENT))

    by_ending = (F.crc32(F.substring(F.col("word").cast("binary"), -2, 2)) % ENDINGS).cast("int").alias("ending")
    sums = counts.groupBy(by_ending).agg(F.sum("count").alias("tokens"), F.count(F.lit(1)).alias("words")).collect()
    all_tokens, all_words = sum(r.tokens for r in sums), sum(r.words for r in sums)
    # Tokens and words of each ending, without the vocabulary.
    others = np.zeros((ENDINGS, 2), np.int64)
    for r in sums:
        others[r.ending] = r.tokens, r.words
    for word in words.own:
        others[ending(word)] -= words.counts[word], 1
    # What the network's probability of a number holds beside count + 1 of the word.
    spread = np.zeros(NUMBERS)
    spread[: len(words.own)] = [math.log10(words.counts[w] + 1) for w in words.own]
    spread[VOCABULARY:] = np.log10(others.sum(axis=1) + 1)
    network = train_network(training.select("text"), words, first_network(words, others[:, 0]))
    shared = docs.sparkSession.sparkContext.broadcast((words, network.flat, spread))

    @F.arrow_udf("struct<n_tokens: long, n_known: long, logs: double, network: double, rare: array<string>>")
    def read(texts: pa.Array) -> pa.Array:
        words, weights, spread = shared.value
        found, places, sizes = tokens(texts)
        starts = np.cumsum(sizes) - sizes
        distinct = found.to_pylist()
        counts = np.fromiter((words.counts.get(w, 0) for w in distinct), np.float64, len(distinct))[places]
        numbers = words.numbers(distinct)[places]
        total = lambda values: np.add.reduceat(values, starts) if len(starts) else values
        rare = counts == 0
        n_rare = total(rare.astype(np.int64))
        scores = Network(weights).score(np.split(numbers, starts[1:]) if len(starts) else [], words.end) / math.log(10)
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n_rare)), pa.int32()), found.take(pa.array(places[rare])))
        columns = [*map(pa.array, (sizes, sizes - n_rare, total(np.log10(counts + 1)), scores - total(spread[numbers]))), lists]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "n_known", "logs", "network", "rare"])

    # The first element of each row carries its sums, the others its rare words.
    part = "struct<word: string, n_tokens: bigint, n_known: bigint, logs: double, network: double>"
    sums_part = F.struct(F.lit(None).cast("string"), "r.n_tokens", "r.n_known", "r.logs", "r.network").cast(part)
    rare_part = F.transform("r.rare", lambda w: F.struct(w, F.lit(0), F.lit(0), F.lit(0.0), F.lit(0.0)).cast(part))
    parts = (
        rows.select(F.monotonically_increasing_id().alias("row"), "id", "held_out", read("text").alias("r"))
        .select("row", "id", "held_out", F.inline(F.concat(F.array(sums_part), rare_part)))
        .join(counts, "word", "left")
    )
    log_count = F.coalesce(F.log10(F.col("count") + 1), F.lit(0.0))
    scored = parts.groupBy("row", "id", "held_out").agg(
        F.sum("n_tokens").alias("n_tokens"),
        (F.sum("n_known") + F.count("count")).alias("n_known"),
        (F.sum("logs") + F.sum(log_count)).alias("logs"),
        F.sum("network").alias("network"),
    )
    return scored.select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * math.log10(all_tokens + all_words + 1)).alias("base_score"),
        (F.col("logs") + F.col("network")).alias("score"),
    )


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Log-likelihood of every document of the folder."""
    return score_documents(read_table(spark, tables, "documents"))
