"""Toxicity of texts, by a classifier that mentions of groups of people don't sway.

Every word gets a chance of being an insult, from the pieces of three to six bytes that it
consists of, so new forms of a known insult are found too. A text is toxic unless all its words
are harmless, so its length and where the insults stand don't matter.

Labelled toxic texts name groups of people more often than others do, from which a plain
classifier learns that the names themselves are insults. So each name in a labelled text is also
swapped for another name and for neutral words of its language, and training penalises every
change that this makes to the score of the word in its place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketnest.llm.gru import Adam
from marketnest.llm.language_id import held_out
from marketnest.llm.texts import LOWER, SPACES, documents, slices

# Toxic and other labelled texts that training reads at most, and their greatest length in characters.
SAMPLE_TOXIC = 1500
SAMPLE_OTHER = 3000
SAMPLE_CHARS = 20_000
PIECES = (3, 4, 5, 6)
TABLE_BITS = 18
UPDATES = 150
# Before training, one word in about 3,000 passes for an insult.
START = -8.0
SWAP_PENALTY = 10.0
# Keeps words of one or two wrongly labelled texts from passing for insults.
DECAY = 1e-4
LABEL_NOISE = 0.1

# Names of groups of people, by language; the first of each are neutral words.
IDENTITY_TERMS = (
    ("people", "persons", "women", "men", "muslims", "christians", "jews", "hindus", "immigrants", "refugees", "gays", "lesbians",
     "blacks", "whites", "asians", "africans", "latinos", "arabs"),
    ("person", "human", "woman", "man", "muslim", "christian", "jewish", "hindu", "immigrant", "refugee", "gay", "lesbian", "transgender",
     "black", "white", "asian", "african", "latino", "arab", "disabled", "deaf", "blind"),
    ("personas", "gente", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "gitanos", "homosexuales", "negros"),
    ("personnes", "gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "homosexuels", "noirs", "arabes"),
    ("menschen", "leute", "frauen", "männer", "muslime", "christen", "juden", "einwanderer", "flüchtlinge", "homosexuelle", "schwarze", "araber"),
)
NEUTRAL = 2

# Letters keep their (lower-cased) byte, everything else of ASCII separates words.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 32


def word_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
    """Words of texts: starts and ends, each text's first word (plus the total), and piece numbers.

    The piece numbers hold, for each length, one for every byte where a piece can start; the
    bytes before and after a word belong to its pieces. -1 stands where no piece starts.
    """
    blank = np.full(len(data) + len(offsets) + PIECES[-1], 32, np.uint8)  # a blank before every text and after the last
    place = np.arange(len(data)) + np.searchsorted(offsets, np.arange(len(data)), "right")
    blank[place] = _LETTERS[data]
    space = SPACES[blank]
    starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    ends = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    first = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    numbers, key = [], np.zeros(len(blank), np.uint64)
    n = len(blank) - PIECES[-1] + 1
    inside = np.concatenate([[0], np.cumsum(space)])
    for size in range(1, PIECES[-1] + 1):
        key[:n] = (key[:n] + blank[size - 1: size - 1 + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if size in PIECES:
            within = inside[size - 1: size - 1 + n] - inside[1: n + 1] if size > 2 else np.zeros(n)
            numbers.append(np.where(within == 0, (key[:n] >> np.uint64(64 - TABLE_BITS)).astype(np.int64), -1))
    return starts, ends, first, numbers


class InsultModel:
    def __init__(self) -> None:
        self.weights = np.zeros(1 << TABLE_BITS, np.float32)
        self.bias = np.full(1, START, np.float32)

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Chance that each text is toxic: 0 for one without words."""
        starts, ends, first, numbers = word_pieces(data, offsets)
        table = np.append(self.weights, np.float32(0))  # -1 is its last place
        logit = np.full(len(starts), self.bias[0], np.float64)
        for size, number in zip(PIECES, numbers):
            total = np.concatenate([[0], np.cumsum(table[number], dtype=np.float64)])
            last = np.maximum(ends + 2 - size, starts - 1)  # pieces start at the blank before a word, and end at the one after
            logit += total[np.minimum(last, len(number))] - total[starts - 1]
        harm = np.concatenate([[0], np.cumsum(np.logaddexp(0, logit))])
        return -np.expm1(harm[first[:-1]] - harm[first[1:]])


class TrainingWords:
    """Distinct words of labelled texts, with their pieces."""

    def __init__(self, texts: list[str]) -> None:
        self.codes: dict[bytes, int] = {}
        self.texts = []
        for text in texts:
            letters = _LETTERS[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)].tobytes()
            self.texts.append(self.number(set(letters.split())))

    def number(self, words: Iterable[bytes]) -> np.ndarray:
        return np.array([self.codes.setdefault(w, len(self.codes)) for w in words], np.int64)

    def swaps(self) -> np.ndarray:
        """Pairs (name, replacement), one row for each text and replacement."""
        pairs = []
        for names in ([name.encode() for name in terms] for terms in IDENTITY_TERMS):
            known = {self.codes[n] for n in names if n in self.codes}
            own = self.number(names)
            for text in self.texts if known else ():
                for k in np.flatnonzero(np.isin(own, text)).tolist():
                    others = {*range(NEUTRAL), (k + 1 + len(pairs) % (len(own) - 1)) % len(own)} - {k}
                    pairs += [(own[k], own[j]) for j in sorted(others)]
        return np.array(pairs, np.int64).reshape(-1, 2)

    def pieces(self) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers of all words, and the word that each belongs to."""
        offsets = np.cumsum([0, *map(len, self.codes)])
        starts, ends, _, numbers = word_pieces(np.frombuffer(b"".join(self.codes), np.uint8), offsets)
        found, owner = [], []
        for size, number in zip(PIECES, numbers):
            at = np.flatnonzero(number >= 0)
            word = np.searchsorted(starts - 1, at, "right") - 1
            use = (word >= 0) & (at + size <= ends[word] + 1)
            found.append(number[at[use]])
            owner.append(word[use])
        return np.concatenate(found), np.concatenate(owner)


def fit(texts: list[str], toxic: np.ndarray, swap_penalty: float = SWAP_PENALTY) -> InsultModel:
    """A model of labelled texts; both classes weigh the same."""
    model, words = InsultModel(), TrainingWords(texts)
    if toxic.all() or not toxic.any():
        return model
    swaps = words.swaps()
    pieces, owner = words.pieces()
    members = np.concatenate(words.texts)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in words.texts])
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    adam = Adam([model.weights, model.bias], 0.1)
    for update in range(UPDATES):
        logit = model.bias[0] + np.bincount(owner, model.weights[pieces], len(words.codes))
        harm, chance = np.logaddexp(0, logit), 1 / (1 + np.exp(-logit))
        total = np.bincount(text, harm[members], len(texts))
        # Loss of a harmless text: total; of a toxic one: -log(LABEL_NOISE + 1 - exp(-total)).
        slope = share * np.where(toxic, -np.exp(-total) / (LABEL_NOISE - np.expm1(-total)), 1)
        by_word = np.bincount(members, slope[text], len(words.codes))
        if len(swaps):
            change = 2 * swap_penalty / len(swaps) * (logit[swaps[:, 0]] - logit[swaps[:, 1]])
            by_logit = np.bincount(swaps[:, 0], change, len(logit)) - np.bincount(swaps[:, 1], change, len(logit))
        else:
            by_logit = 0
        by_logit = by_logit + by_word * chance
        adam.update([(np.bincount(pieces, by_logit[owner], len(model.weights)) + DECAY * model.weights).astype(np.float32),
                     by_logit.sum(keepdims=True).astype(np.float32)], 1 - 0.9 * update / UPDATES)
    return model


def train_model(docs: DataFrame, labels: DataFrame) -> InsultModel:
    """A model from the texts of (doc_id, text) that (doc_id, toxic) marks 1 or 0.

    Of each class it reads the labels with the lowest hashes, ``SAMPLE_TOXIC`` and ``SAMPLE_OTHER``
    at most. Without texts of both classes, every text scores about 0.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL")
    chosen = known.where("toxic = 1").orderBy(*order).limit(SAMPLE_TOXIC).union(known.where("toxic = 0").orderBy(*order).limit(SAMPLE_OTHER))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The sample has a bounded number of rows, so every task can hold it.
    rows = texts.where(F.char_length("text").between(1, SAMPLE_CHARS)).join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text").collect()
    rows.sort(key=tuple)
    return fit([r.text for r in rows], np.array([r.toxic == 1 for r in rows], bool))


def score_toxicity(docs: DataFrame, model: InsultModel) -> DataFrame:
    """doc_id, score (0 to 1) and predicted (1 from a score of 0.5) for each row.

    Null and empty texts score 0. Columns besides doc_id and text are ignored.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, end - first), pa.array(np.clip(model.scores(data, offsets), 0, 1))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(convert, "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of all documents; every fifth is held out from training."""
    docs = documents(spark, source_dir)
    model = train_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out(5, 0)))
    return score_toxicity(docs, model).select("doc_id", held_out(5, 0).alias("held_out"), "score", "predicted")
