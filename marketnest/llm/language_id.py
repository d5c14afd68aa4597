"""Language of a text from its bytes, by a bidirectional gated recurrent network.

A text is read in windows of 128 bytes, each from both ends at once. The network gives every
byte a probability for each language, and a text gets the mean over all its bytes. It is
trained here, by backpropagation through time, on windows of a bounded sample of labelled
texts; every text is then read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketnest.llm.gru import Adam, Gru
from marketnest.llm.texts import documents, slices

WINDOW = 128
UNITS = 8
# Labelled texts that training reads for each language, about, and windows of each text.
SAMPLE_TEXTS = 400
SAMPLE_WINDOWS = 12
UPDATES = 300
LANES = 2048
UNKNOWN = "und"


def softmax(x: np.ndarray) -> np.ndarray:
    """Over the first axis."""
    x = np.exp(x - x.max(0))
    return x / x.sum(0)


class LanguageTagger:
    def __init__(self, languages: list[str], seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.ways = [Gru(256, UNITS, rng), Gru(256, UNITS, rng)]
        self.out = rng.normal(0, 0.3, (len(languages), 2 * UNITS)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 5) -> None:
        """``windows``: (n, WINDOW) bytes; languages are drawn equally often."""
        rng = np.random.default_rng(seed)
        own = [np.flatnonzero(labels == k) for k in range(len(self.languages))]
        arrays = [*(a for way in self.ways for a in (way.inputs, way.recurrent)), self.out, self.bias]
        adam = Adam(arrays, 0.02)
        for update in range(UPDATES):
            label = rng.integers(0, len(own), 128)
            symbols = windows[[rng.choice(own[k]) for k in label]].T
            start = np.zeros((UNITS, len(label)), np.float32)
            runs = [way.forward(seen, start) for way, seen in zip(self.ways, (symbols, symbols[::-1]))]
            both = np.concatenate([runs[0][0], runs[1][0][::-1]], 1)  # (steps, 2 * units, lanes)
            flat = both.transpose(1, 0, 2).reshape(2 * UNITS, -1)
            slope = softmax(self.out @ flat + self.bias)
            slope[np.tile(label, WINDOW), np.arange(slope.shape[1])] -= 1
            slope /= slope.shape[1]
            back = (self.out.T @ slope).reshape(2 * UNITS, WINDOW, -1).transpose(1, 0, 2)
            slopes = [*self.ways[0].backward(symbols, runs[0][1], back[:, :UNITS]),
                      *self.ways[1].backward(symbols[::-1], runs[1][1], back[::-1, UNITS:]),
                      slope @ flat.T, slope.sum(1, keepdims=True)]
            adam.update(slopes, 1 - 0.9 * update / UPDATES)

    def tag(self, symbols: np.ndarray) -> np.ndarray:
        """Probabilities (languages, WINDOW, lanes) for every byte of windows (WINDOW, lanes)."""
        lanes = symbols.shape[1]
        both = np.empty((2 * UNITS, WINDOW, lanes), np.float32)
        for k, way in enumerate(self.ways):
            state, table = np.zeros((UNITS, lanes), np.float32), np.ascontiguousarray(way.inputs.T)
            for t in range(WINDOW)[:: -1 if k else 1]:
                state = way.step(table.take(symbols[t], 1, mode="clip"), state)
                both[k * UNITS: (k + 1) * UNITS, t] = state
        out = self.out @ both.reshape(2 * UNITS, -1)
        out += self.bias
        np.exp(out, out=out)
        out /= out.sum(0)
        return out.reshape(-1, WINDOW, lanes)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probabilities (texts, languages) over all bytes of each text; 0 for an empty text."""
        sizes = np.diff(offsets)
        counts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(sizes)), counts)
        place = np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]
        starts, used = offsets[owner] + place * WINDOW, np.minimum(sizes[owner] - place * WINDOW, WINDOW)
        data = np.append(data, np.zeros(WINDOW, np.uint8))
        sums = np.zeros((len(sizes), len(self.languages)))
        steps = np.arange(WINDOW)[:, None]
        for first in range(0, len(owner), LANES):
            part = slice(first, first + LANES)
            real = steps < used[part]
            symbols = np.where(real, data[starts[part] + steps], 0).astype(np.int64)
            np.add.at(sums, owner[part], (self.tag(symbols) * real).sum(1).T)
        return sums / np.maximum(sizes, 1)[:, None]


def training_windows(labelled: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, windows and their labels from a hash-chosen sample of (doc_id, text, lang)."""
    # One share for each language, so that texts are chosen where they are read.
    sizes = [x for r in labelled.groupBy("lang").count().collect() for x in (F.lit(r["lang"]), F.lit(SAMPLE_TEXTS * (1 << 30) // r["count"]))]
    share = F.element_at(F.create_map(*sizes), F.col("lang")) if sizes else F.lit(0)
    chosen = (labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share)
              .select("lang", F.col("text").cast("string"), F.xxhash64("doc_id", F.lit(1)).alias("seed")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, windows = [], []
            for lang, text, seed in zip(*(batch.column(c).to_pylist() for c in ("lang", "text", "seed"))):
                raw = text.encode("utf-8", "surrogatepass")
                rng = np.random.default_rng(abs(seed))
                starts = rng.permutation(max(1, -(-len(raw) // WINDOW)))[:SAMPLE_WINDOWS] * WINDOW
                windows += [raw[a: a + WINDOW].ljust(WINDOW, b"\0") for a in starts.tolist()]
                langs += [lang] * len(starts)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(windows, pa.binary())], ["lang", "window"])

    rows = sorted((r.lang, bytes(r.window)) for r in chosen.mapInArrow(cut, "lang string, window binary").collect())
    languages = sorted({lang for lang, _ in rows})
    code = {lang: k for k, lang in enumerate(languages)}
    windows = np.frombuffer(b"".join(w for _, w in rows), np.uint8).reshape(-1, WINDOW)
    return languages, windows, np.array([code[lang] for lang, _ in rows])


def train_tagger(labelled: DataFrame) -> LanguageTagger:
    """A tagger for the non-null languages of (doc_id, text, lang)."""
    languages, windows, labels = training_windows(labelled.where("lang IS NOT NULL AND text <> ''"))
    tagger = LanguageTagger(languages)
    if len(languages) > 1:
        tagger.train(windows, labels)
    return tagger


def _known_letters() -> Column:
    return F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False)).alias("letters")


def _predicted(batch: pa.RecordBatch, tagger: LanguageTagger) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, end row, language codes (-1: unknown) and scores for slices of a batch with text and letters."""
    for first, end, data, offsets in slices(batch.column("text")):
        letters = batch.column("letters").slice(first, end - first).to_numpy(zero_copy_only=False)
        if not tagger.languages:
            yield first, end, np.full(end - first, -1), np.zeros(end - first)
            continue
        scores = tagger.scores(data, offsets)
        yield first, end, np.where(letters, scores.argmax(1), -1), np.clip(np.where(letters, scores.max(1), 0), 0, 1)


def predict_languages(docs: DataFrame, tagger: LanguageTagger) -> DataFrame:
    """doc_id, lang_pred and score (mean probability of that language) for each row.

    A null text or one without a letter is ``und`` with score 0, as is every text if the
    tagger knows no language. Columns besides doc_id and text are ignored.
    """
    names = [*tagger.languages, UNKNOWN]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, codes, scores in _predicted(batch, tagger):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array([names[k] for k in codes], pa.string()), pa.array(scores)],
                    ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _known_letters()).mapInArrow(
        convert, "doc_id long, lang_pred string, score double")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def keep_known_languages(docs: DataFrame, tagger: LanguageTagger, least_score: float = 0.5) -> DataFrame:
    """The rows whose language the tagger recognises, columns unchanged; texts without letters go."""
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, codes, scores in _predicted(batch, tagger):
                rows = batch.select(["row"]).slice(first, end - first)
                yield rows.filter(pa.array((codes >= 0) & (scores >= least_score)))

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("string"), _known_letters())
    return rows.mapInArrow(convert, rows.select("row").schema).select("row.*")


def language_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of all documents; every fifth is held out from training."""
    docs = documents(spark, source_dir)
    tagger = train_tagger(docs.where(~held_out(5, 0)))
    return predict_languages(docs, tagger).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
