"""A toxicity classifier: a convolutional network over hashed words, trained on labelled texts.

Each word, lower-cased and without marks, picks rows of an embedding table by the hashes of
the word and of its first letters, so that inflected forms share what is learned.  Filters of one, two and three words run over the text, the highest response of each filter
anywhere in the text is kept, and a linear layer turns these into a score.

The network learns from every labelled text.  The texts are dealt into parts of a bounded size;
in each round every task trains the same network on its part, and the results are averaged.

The limit between clean and toxic is calibrated for each language on all labelled texts that the
network was not trained on.  The language is guessed from the text's own function words, and
the score is shifted so that the limit is 0.5 in every language.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from copy import deepcopy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import find_words, hash_spans, mix, text_blocks, text_bytes
from marquee.session import checkpoint_root

SLOTS = 1 << 16
#: Bytes of a word that are hashed: all, or so many from its start.
PREFIXES = (1 << 30, 7, 5)
WIDTHS = (1, 2, 3)
_DIMENSIONS = 8
_FILTERS = 8
_RARE = 4
#: A word's share of toxic texts is drawn towards the usual share as if by so many more texts.
_DOUBT = 10
_BLOCK_BYTES = 1 << 19
#: Limits are told apart by so many steps for each unit of the log-odds, up to the greatest value.
_STEPS = 1024
_GREATEST = 60

#: Frequent function words that tell languages apart.
FUNCTION_WORDS = {
    "en": "the of and to is that with was for it",
    "de": "der die das und ist nicht von ein zu mit",
    "fr": "le les des et est une du que dans qui",
    "es": "el los las y es una por con para como",
}

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[65:91] = _LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LetterWords:
    """Runs of letters, A to Z lower-cased: hashes, embedding slots, and where those of each text start."""

    hashes: np.ndarray
    slots: np.ndarray
    first: np.ndarray


def letter_words(texts: pa.Array) -> LetterWords:
    data, offsets = text_bytes(texts)
    plain = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(_LETTERS[data])])
    words = find_words(plain)
    parts = [words.hashes, *(hash_spans(words.data, words.starts, np.minimum(words.ends, words.starts + size)) for size in PREFIXES[1:])]
    slots = [mix(part, np.full(len(part), k, np.uint64)) % np.uint64(SLOTS) for k, part in enumerate(parts)]
    return LetterWords(words.hashes, np.stack(slots, axis=1).astype(np.uint16), words.first)


def _function_words() -> tuple[np.ndarray, np.ndarray]:
    hashes = [letter_words(pa.array([words])).hashes for words in FUNCTION_WORDS.values()]
    found, language = np.concatenate(hashes), np.repeat(np.arange(len(hashes)), [len(x) for x in hashes])
    order = np.argsort(found)
    return found[order], language[order]


def guess_languages(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The language whose function words each text has most of; ``len(FUNCTION_WORDS)`` if it has none."""
    known, language = _function_words()
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    hits = np.flatnonzero(known[place] == hashes)
    text = np.searchsorted(first, hits, "right") - 1
    size = len(FUNCTION_WORDS)
    counts = np.bincount(text * size + language[place[hits]], minlength=(len(first) - 1) * size).reshape(-1, size)
    return np.where(counts.any(axis=1), counts.argmax(axis=1), size)


def _sigmoid(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


@dataclass
class ToxicityModel:
    """Embeddings, filters, linear layer, and the limit of every language as a log-odds value."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]
    output: np.ndarray
    limits: np.ndarray = field(default_factory=lambda: np.zeros(len(FUNCTION_WORDS) + 1))

    def responses(self, slots: np.ndarray, first: np.ndarray, places: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of every filter in each text, at least 0, and with ``places`` the word at which it starts."""
        owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
        vectors = sum(self.embeddings[slots[:, k]] for k in range(len(PREFIXES)))
        best = np.zeros((len(first) - 1, len(WIDTHS) * _FILTERS), np.float32)
        where = np.zeros(best.shape, np.int64)
        for k, width in enumerate(WIDTHS):
            count = max(0, len(slots) - width + 1)
            whole = np.flatnonzero(owner[:count] == owner[len(slots) - count:])
            if len(whole):
                found = sum(vectors[at:at + count] @ self.filters[width][at] for at in range(width))[whole]
                texts, starts = np.unique(owner[whole], return_index=True)
                columns = slice(k * _FILTERS, (k + 1) * _FILTERS)
                if not places:
                    best[texts, columns] = np.maximum(np.maximum.reduceat(found, starts), 0)
                    continue
                # The bits of a float that is not negative sort like the float: the word's place goes below them.
                ranked = np.maximum(found, 0).view(np.int32).astype(np.int64) << 32 | whole[:, None]
                top = np.maximum.reduceat(ranked, starts)
                best[texts, columns] = (top >> 32).astype(np.int32).view(np.float32)
                where[texts, columns] = top & 0xFFFFFFFF
        return best, where

    def log_odds(self, slots: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.responses(slots, first, places=False)[0] @ self.output[:-1] + self.output[-1]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is toxic, from 0 to 1; 0.5 is the limit of the text's language."""
        words = letter_words(texts)
        limits = self.limits[guess_languages(words.hashes, words.first)]
        return _sigmoid(self.log_odds(words.slots, words.first) - limits)

    def score(self, text: Column) -> Column:
        """A column with the score of every text; null and empty texts get that of a text without words."""
        sent = self

        @F.arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_pydict({"text": texts})
            return pa.array(np.concatenate([np.zeros(0)] + [sent.scores(b.column("text")) for b in text_blocks(batch, size=_BLOCK_BYTES)]))

        return toxicity(text)


@dataclass
class Examples:
    """Labelled texts: the embedding slots of each one's words, its label and its language."""

    slots: list[np.ndarray]
    toxic: np.ndarray
    languages: np.ndarray

    def of(self, texts: np.ndarray) -> Examples:
        return Examples([self.slots[i] for i in texts], self.toxic[texts], self.languages[texts])

    def words(self) -> tuple[np.ndarray, np.ndarray]:
        """The slots of all words and where those of each text start."""
        return np.concatenate([np.zeros((0, len(PREFIXES)), np.uint16), *self.slots]), np.cumsum([0] + [len(x) for x in self.slots])


def _split(rows: pa.Table) -> tuple[Examples, Examples]:
    """The texts to learn from, and a fifth of either class that is kept back to judge the network by."""
    slots = [np.frombuffer(packed, np.uint16).reshape(-1, len(PREFIXES)) for packed in rows["slots"].to_pylist()]
    texts = Examples(slots, np.asarray(rows["toxic"], np.float32), np.asarray(rows["language"], np.int64))
    order = np.argsort(texts.toxic + np.random.default_rng(3).random(len(slots)) / 2)
    return texts.of(np.delete(order, np.s_[::5])), texts.of(order[::5])


def _sums_by_core(parts: DataFrame, visit: Callable[[Examples, Examples], np.ndarray]) -> RDD:
    """The numbers that ``visit`` makes of each part's texts to learn from and to judge by, in a partition for each core.

    Each core adds up its parts before anything is shuffled, so what is sent does not grow with the texts.
    """
    def visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [batch for batch in batches if len(batch)]:
            yield pa.RecordBatch.from_pydict({"sums": pa.array([visit(*_split(pa.Table.from_batches(rows))).astype(np.float32).tobytes()], pa.binary())})

    cores = parts.sparkSession.sparkContext.defaultParallelism
    return parts.mapInArrow(visited, "sums binary").rdd.coalesce(cores).map(lambda row: np.frombuffer(row.sums, np.float32))


def _summed(parts: DataFrame, visit: Callable[[Examples, Examples], np.ndarray]) -> np.ndarray:
    """The sum of the numbers of all parts."""
    return _sums_by_core(parts, visit).treeReduce(np.add)


def _word_counts(learned: Examples, _: Examples) -> np.ndarray:
    """How many texts, and how many toxic ones, have each slot; then the number of texts and of toxic ones."""
    seen, hits = np.zeros(SLOTS), np.zeros(SLOTS)
    for words, label in zip(learned.slots, learned.toxic):
        present = np.unique(words)
        seen[present] += 1
        hits[present] += label
    return np.concatenate([seen, hits, [len(learned.toxic), learned.toxic.sum()]])


def _start(seen: np.ndarray, hits: np.ndarray, usual: float) -> ToxicityModel:
    """A network whose first dimension says how much more often toxic texts have a word.

    Rare words stay at zero.  The last dimension is the same for every word and gives filters their constant.
    """
    rng = np.random.default_rng(7)
    embeddings = rng.normal(0, 0.05, (SLOTS, _DIMENSIONS)).astype(np.float32)
    embeddings[:, 0] = np.log((hits + _DOUBT * usual) / ((seen + _DOUBT) * usual)) / len(PREFIXES)
    embeddings[seen < _RARE] = 0
    embeddings[:, -1] = 1 / len(PREFIXES)
    filters = {width: rng.normal(0, 0.1, (width, _DIMENSIONS, _FILTERS)).astype(np.float32) for width in WIDTHS}
    for weights in filters.values():
        weights[:, 0] += 1
        weights[:, -1] = -1 / len(weights)
    output = np.append(np.full(len(WIDTHS) * _FILTERS, 0.1), np.log(usual / (1 - usual))).astype(np.float32)
    return ToxicityModel(embeddings, filters, output)


def _slopes(model: ToxicityModel, words: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> list[np.ndarray]:
    """How the mean loss changes with each weight; only the words with the highest responses matter."""
    best, where = model.responses(words, first)
    error = ((_sigmoid(best @ model.output[:-1] + model.output[-1]) - toxic) / len(toxic)).astype(np.float32)
    embeddings, output = np.zeros_like(model.embeddings), np.append(error @ best, error.sum())
    back, filters = error[:, None] * model.output[:-1] * (best > 0), []
    for k, width in enumerate(WIDTHS):
        text, column = np.nonzero(back[:, k * _FILTERS:(k + 1) * _FILTERS])
        share, start = back[text, k * _FILTERS + column][:, None], where[text, k * _FILTERS + column]
        filters.append(np.zeros_like(model.filters[width]))
        for offset in range(width):
            for slot in words[start + offset].T:
                np.add.at(filters[-1][offset].T, column, share * model.embeddings[slot])
                np.add.at(embeddings, slot, share * model.filters[width][offset][:, column].T)
    embeddings[:, -1] = 0
    return [embeddings, *filters, output]


def _loss(values: np.ndarray, toxic: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, np.where(toxic > 0, -values, values))))


@dataclass
class _Training:
    """A network in training by Adam: its weights, the means of their slopes and of the squares, and the steps made.

    ``used`` are the slots of words that are not rare; only their weights change.
    """

    model: ToxicityModel
    means: list[np.ndarray]
    squares: list[np.ndarray]
    used: np.ndarray
    step: float = 0

    def weights(self) -> list[np.ndarray]:
        return [self.model.embeddings, *self.model.filters.values(), self.model.output]

    def packed(self) -> np.ndarray:
        """All numbers that training changes."""
        parts = [(x[self.used] if len(x) == SLOTS else x).ravel() for x in (*self.weights(), *self.means, *self.squares)]
        return np.concatenate([*parts, [self.step]])

    def unpacked(self, numbers: np.ndarray) -> _Training:
        """A training of the same shape with other numbers."""
        new, at = deepcopy(self), 0
        for array in (*new.weights(), *new.means, *new.squares):
            rows = self.used if len(array) == SLOTS else slice(None)
            size = array[rows].size
            array[rows] = numbers[at:at + size].reshape(array[rows].shape)
            at += size
        new.step = float(numbers[-1])
        return new

    def learn(self, texts: Examples, order: np.ndarray, batch: int = 32, rate: float = 0.01) -> None:
        """Go once through the texts in the given order."""
        used = np.zeros(SLOTS, bool)
        used[self.used] = True
        for at in range(0, len(order), batch):
            chosen = texts.of(order[at:at + batch])
            slopes = _slopes(self.model, *chosen.words(), chosen.toxic)
            self.step += 1
            for k, (weight, slope, mean, square) in enumerate(zip(self.weights(), slopes, self.means, self.squares)):
                rows, pace = (np.flatnonzero(slope.any(axis=1) & used), rate / 10) if k == 0 else (slice(None), rate)
                mean[rows] += 0.1 * (slope[rows] - mean[rows])
                square[rows] += 0.001 * (slope[rows] ** 2 - square[rows])
                weight[rows] -= pace * (mean[rows] / (1 - 0.9 ** self.step)) / (np.sqrt(square[rows] / (1 - 0.999 ** self.step)) + 1e-6)


def fit(parts: DataFrame, rounds: int = 12, patience: int = 2) -> ToxicityModel | None:
    """Train the network on all parts at once; None unless there are texts of both classes to learn from.

    Each round starts every part from the same weights and averages what the parts make of them,
    by their numbers of texts.  Keeps the weights that judge the texts kept back best, and ends
    when more than ``patience`` rounds in a row have not improved on them.
    """
    found = _summed(parts, _word_counts)
    counts, (texts, toxic) = found[:-2], found[-2:].tolist()
    if not 0 < toxic < texts:
        return None
    model = _start(*np.split(counts, 2), toxic / texts)
    now = _Training(model, *([np.zeros_like(x) for x in (model.embeddings, *model.filters.values(), model.output)] for _ in range(2)),
                    np.flatnonzero(model.embeddings[:, :-1].any(axis=1)))
    best, least, reached = model, np.inf, 0
    for number in range(rounds + 1):
        def visit(learned: Examples, judged: Examples, begun: _Training = now, number: int = number) -> np.ndarray:
            loss = _loss(begun.model.log_odds(*judged.words()), judged.toxic)
            if number < rounds:
                begun = deepcopy(begun)
                begun.learn(learned, np.random.default_rng((7, number)).permutation(len(learned.slots)))
            return np.append(begun.packed() * (len(learned.slots) / texts), loss)

        found = _summed(parts, visit)
        if found[-1] < least:
            best, least, reached = now.model, found[-1], number
        elif number > reached + patience:
            break
        now = now.unpacked(found[:-1])
    return best


def best_limit(values: np.ndarray, toxic: np.ndarray, texts: np.ndarray | None = None) -> float:
    """The log-odds value that separates the classes with the best F1, halfway between two texts.

    ``texts`` says how many texts each value stands for; one by default.
    """
    order = np.argsort(-values, kind="stable")
    texts = np.ones(len(values)) if texts is None else texts[order]
    values, hits = values[order], np.cumsum(toxic[order] * texts)
    quality = 2 * hits / (np.cumsum(texts) + max(hits[-1], 1))
    quality[:-1][values[1:] == values[:-1]] = 0
    at = int(np.argmax(quality))
    return float(values[at] + values[at + 1]) / 2 if at + 1 < len(values) else float(values[at]) - 1


def calibrate(values: np.ndarray, toxic: np.ndarray, languages: np.ndarray, texts: np.ndarray | None = None, enough: int = 20) -> np.ndarray:
    """Each language's limit; languages with fewer than ``enough`` texts of a class share the common one."""
    texts = np.ones(len(values)) if texts is None else texts

    def separable(chosen: np.ndarray) -> bool:
        return min((texts * toxic)[chosen].sum(), (texts * (1 - toxic))[chosen].sum()) >= enough

    both = 0 < toxic.sum() < len(toxic)
    limits = np.full(len(FUNCTION_WORDS) + 1, best_limit(values, toxic, texts) if both else 0.0)
    for language in range(len(limits)):
        chosen = languages == language
        if separable(chosen):
            limits[language] = best_limit(values[chosen], toxic[chosen], texts[chosen])
    return limits


def _judged(parts: DataFrame, model: ToxicityModel) -> tuple[np.ndarray, ...]:
    """Log-odds, label, language and number of the texts kept back; a bounded number of steps tells values apart."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if rows := [batch for batch in batches if len(batch)]:
            texts = _split(pa.Table.from_batches(rows))[1]
            steps = np.round(np.clip(model.log_odds(*texts.words()), -_GREATEST, _GREATEST) * _STEPS).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"step": steps, "toxic": texts.toxic.astype(np.int64), "language": texts.languages})

    counts = parts.mapInArrow(judge, "step long, toxic long, language long").groupBy("step", "toxic", "language").count().toArrow()
    step, *others = (np.asarray(counts[name], np.float64) for name in ("step", "toxic", "language", "count"))
    return step / _STEPS, *others


def _training_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch, size=_BLOCK_BYTES):
            words = letter_words(block.column("text"))
            yield pa.RecordBatch.from_pydict({
                "toxic": block.column("toxic"), "language": pa.array(guess_languages(words.hashes, words.first), pa.int64()),
                "slots": pa.array([words.slots[a:b].tobytes() for a, b in zip(words.first, words.first[1:])], pa.binary())})


def train(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", part: int = 4000) -> ToxicityModel:
    """Fit the network on all labelled texts, about ``part`` of them in each task.

    An id labelled more than once counts as toxic if any label says so; null labels count for
    nothing.  A fifth of the texts is kept back to calibrate the limits.  Without labels of both
    classes every text scores below 0.5.
    """
    labelled = (labels.where(F.col(f"`{label_column}`").isNotNull()).groupBy(F.col(f"`{id_column}`").alias("id"))
                .agg(F.max(F.col(f"`{label_column}`").cast("int")).alias("toxic")))
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"))
    checkpoint_root(documents.sparkSession)
    # The parts are of about equal size, and stored so that every round sees the same ones.
    number = -(-labelled.count() // part) or 1
    parts = (texts.repartition(number, "id").join(labelled.repartition(number, "id").hint("shuffle_hash"), "id")
             .select(F.xxhash64("id").alias("code"), "text", "toxic").sortWithinPartitions("code", "text").select("text", "toxic")
             .mapInArrow(_training_words, "toxic int, language long, slots binary").checkpoint())
    model = None if parts.isEmpty() else fit(parts)
    if model is None:
        return ToxicityModel(np.zeros((SLOTS, _DIMENSIONS), np.float32), {w: np.zeros((w, _DIMENSIONS, _FILTERS), np.float32) for w in WIDTHS},
                             np.append(np.zeros(len(WIDTHS) * _FILTERS), -1.0).astype(np.float32))
    values, toxic, languages, count = _judged(parts, model)
    model.limits = calibrate(values, toxic, languages, count)
    return model


def score_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> DataFrame:
    """Return each row's id, its ``score`` from 0 to 1 and whether it is ``toxic``: 0.5 or more.

    Null and empty texts score like a text without words.  Repeated rows get equal scores, null
    ids are kept, and other columns are ignored.
    """
    model = train(documents, labels, id_column, text_column, label_column)
    return (documents.select(F.col(f"`{id_column}`"), model.score(F.col(f"`{text_column}`")).alias("score"))
            .withColumn("toxic", F.col("score") >= 0.5))
