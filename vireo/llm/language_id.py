"""Name the language of texts with a recurrent network over their bytes.

Two gated recurrent layers read a text, one forwards and one backwards. Every
byte gets a probability for each language from the states that meet there; a
document gets their mean. The network is trained here, by backpropagation
through time in numpy, on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vireo.llm.segments import unused_name
from vireo.llm.textscan import slices
from vireo.sources import table_path

#: Training documents for each language, and characters taken from anywhere in each.
SAMPLE_DOCUMENTS = 300
SAMPLE_CHARS = 1000

#: Units of each layer, and bytes that are read in one go.
UNITS = 8
STRETCH = 128

UNKNOWN = "und"


def _step(inputs: np.ndarray, state: np.ndarray, weights: np.ndarray):
    """One step of a layer; the first axis of ``inputs`` and ``weights`` is update, reset, candidate.

    Returns the two gates, the candidate, its recurrent part and the new
    state. Gates open in proportion to their input between shut and open,
    which costs a fraction of the usual curve.
    """
    past = np.matmul(state, weights)
    gates = inputs[:2] + past[:2]
    gates *= np.float32(0.25)
    gates += np.float32(0.5)
    np.clip(gates, 0, 1, out=gates)
    candidate = gates[1] * past[2]
    candidate += inputs[2]
    np.tanh(candidate, out=candidate)
    new = state - candidate
    new *= gates[0]
    new += candidate
    return gates, candidate, past[2], new


@dataclass
class ByteTagger:
    """Weights: ``inputs`` (3, 2, 256, units) and ``states`` (3, 2, units, units) by gate and direction, ``out`` (2, units, languages), ``bias``."""

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator, units: int = UNITS) -> "ByteTagger":
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        n = len(languages)
        return cls(languages, draw(3, 2, 256, units), draw(3, 2, units, units), draw(2, units, n), np.zeros(n, np.float32))

    def gradients(self, data: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean loss over every byte of ``data`` (texts, bytes), and its gradient for each weight array."""
        texts, length = data.shape
        read = np.stack((data, data[:, ::-1]))
        both = np.arange(2)[:, None]
        states = np.zeros((length + 1, 2, texts, self.states.shape[-1]), dtype=np.float32)
        steps = []
        for t in range(length):
            *step, states[t + 1] = _step(self.inputs[:, both, read[:, :, t]], states[t], self.states)
            steps.append(step)
        forward, backward = states[1:, 0], states[:0:-1, 1]
        scores = forward @ self.out[0] + backward @ self.out[1] + self.bias
        scores = np.exp(scores - scores.max(-1, keepdims=True))
        scores /= scores.sum(-1, keepdims=True)
        loss = -np.log(scores[:, np.arange(texts), labels] + 1e-9).mean()
        scores[:, np.arange(texts), labels] -= 1
        scores /= texts * length
        out = np.stack([np.tensordot(s, scores, ((0, 1), (0, 1))) for s in (forward, backward)])
        arriving = np.stack((scores @ self.out[0].T, (scores @ self.out[1].T)[::-1]), axis=1)
        inputs, weights = np.zeros_like(self.inputs), np.zeros_like(self.states)
        back = np.zeros_like(states[0])
        for t in range(length - 1, -1, -1):
            gates, candidate, recurrent = steps[t]
            back = back + arriving[t]
            into = back * (1 - gates[0]) * (1 - candidate**2)
            change = np.stack((back * (states[t] - candidate), into * recurrent, into))
            change[:2] *= np.float32(0.25) * ((gates > 0) & (gates < 1))
            for side in range(2):
                seen = np.zeros((256, texts), dtype=np.float32)
                seen[read[side, :, t], np.arange(texts)] = 1
                inputs[:, side] += seen @ change[:, side]
            change[2] *= gates[1]
            weights += states[t].transpose(0, 2, 1) @ change
            back = back * gates[0] + (change @ self.states.transpose(0, 1, 3, 2)).sum(0)
        return float(loss), [inputs, weights, out, scores.sum((0, 1))]

    def train(self, texts: list[bytes], labels: np.ndarray, rng: np.random.Generator, steps: int = 160, batch: int = 192, length: int = 40) -> None:
        """Adam over stretches drawn evenly from the languages."""
        weights = [self.inputs, self.states, self.out, self.bias]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        by_language = [np.flatnonzero(labels == i) for i in range(len(self.languages))]
        for step in range(1, steps + 1):
            chosen = [rng.choice(by_language[i % len(by_language)]) for i in range(batch)]
            data = np.zeros((batch, length), dtype=np.uint8)
            for row, i in enumerate(chosen):
                at = rng.integers(0, max(1, len(texts[i]) - length + 1))
                data[row] = np.resize(np.frombuffer(texts[i][at : at + length], dtype=np.uint8), length)
            _, gradients = self.gradients(data, labels[chosen])
            rate = 0.02 * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, g, m, s in zip(weights, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= (rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def probabilities(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The mean over the bytes of each row, for each language; zero for an empty row."""
        lengths = np.diff(offsets)
        count = -(-lengths // STRETCH)
        owner = np.repeat(np.arange(len(lengths)), count)
        starts = offsets[owner] + (np.arange(len(owner)) - (np.cumsum(count) - count)[owner]) * STRETCH
        sizes = np.minimum(offsets[owner + 1] - starts, STRETCH)
        at = np.minimum(starts[:, None] + np.arange(STRETCH), max(0, len(data) - 1))
        if not len(owner):
            return np.zeros((len(lengths), len(self.languages)))
        read = np.ascontiguousarray(data[at].T)
        inside = (np.arange(STRETCH)[:, None] < sizes).astype(np.float32)
        scores = np.zeros((STRETCH, len(owner), len(self.languages)), dtype=np.float32)
        inputs = np.empty((3, len(owner), self.states.shape[-1]), dtype=np.float32)
        for side, order in enumerate((range(STRETCH), range(STRETCH - 1, -1, -1))):
            state = np.zeros_like(inputs[0])
            for t in order:
                for gate in range(3):
                    np.take(self.inputs[gate, side], read[t], axis=0, out=inputs[gate], mode="clip")
                state = _step(inputs, state, self.states[:, side])[-1]
                if side:
                    # Reading backwards begins at the end of the text.
                    state *= inside[t][:, None]
                scores[t] += state @ self.out[side]
        scores = np.exp(scores + self.bias)
        scores *= (inside / scores.sum(-1))[..., None]
        total = np.zeros((len(lengths), len(self.languages)))
        np.add.at(total, owner, scores.sum(0))
        return total / np.maximum(lengths, 1)[:, None]


def held_out() -> Column:
    """Documents that are never learned from: a quarter, by a checksum of ``doc_id``."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def learn_languages(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS, seed: int = 7) -> ByteTagger:
    """Train on up to ``sample`` documents of each language that are labelled and not held out."""
    size = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    order = F.xxhash64("text", "doc_id")
    labelled = (
        docs.where(~held_out() & F.col("lang").isNotNull() & (F.length("text") > 0))
        .select("lang", order.alias("place"), F.substr("text", 1 + F.pmod(order, size).cast("int"), F.lit(SAMPLE_CHARS)).alias("part"))
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place")))
        .where(F.col("n") <= sample)
        .toPandas()
        .sort_values(["lang", "n"])
    )
    rng = np.random.default_rng(seed)
    languages = sorted(labelled["lang"].unique())
    tagger = ByteTagger.new(languages, rng)
    if len(languages) > 1:
        labels = labelled["lang"].map({l: i for i, l in enumerate(languages)}).to_numpy()
        tagger.train([t.encode() for t in labelled["part"]], labels, rng)
    return tagger


def has_letter() -> Column:
    """Whether ``text`` has any letter; false for null."""
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, tagger: ByteTagger) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``docs``, from the whole ``text`` alone.

    A null text, one without any letter, and every text where no language was
    learned are ``und`` with score 0. Rows that are repeated are named one by
    one. Other columns pass through; ``docs`` may not have the two new ones.
    """
    model = docs.sparkSession.sparkContext.broadcast(tagger)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array([*model.value.languages, UNKNOWN])
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                part = batch.slice(row, len(offsets) - 1)
                known = part.column(part.num_columns - 1).to_numpy(zero_copy_only=False) & bool(model.value.languages)
                share = np.zeros((len(part), len(names)))
                share[:, :-1] = model.value.probabilities(data, offsets)
                best = np.where(known, share.argmax(axis=1), len(names) - 1)
                score = np.clip(share[np.arange(len(part)), best], 0, 1)
                columns = [part.column(i) for i in range(part.num_columns - 1)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, names.take(pa.array(best)), pa.array(score)], [*part.schema.names[:-1], "lang_pred", "score"]
                )

    schema = docs.schema.add("lang_pred", "string").add("score", "double")
    return docs.withColumn(unused_name(docs, "has_letter"), has_letter()).mapInArrow(predict, schema)


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of each of the ``documents``, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
