"""Language identification by character language models.

Each language gets an interpolated Kneser-Ney model over the letters of words,
each word with the spaces around it.  A text gets the language whose model needs the fewest bits per letter.  A text
that even the best model finds much harder than it found unseen texts of its
language is rejected as being in no known language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flyby.llm.hash_arrays import find, hash_of
from flyby.llm.storage import stored
from flyby.llm.words import letter_words

UNKNOWN = "und"
MAX_REMEMBERED = 300_000
# Of the sampled texts, every fifth is kept from the counts and sets the
# rejection limits and the scale of the scores.
CALIBRATION_FOLDS = 5


def words_of(text: str | None) -> list[str]:
    """The lower-cased words of a text; none if no letter is among them, only other numerals."""
    words = letter_words(text)
    return words if any(c.isalpha() for word in words for c in word) else []


def padded(word: str, order: int) -> str:
    """A word with a space after it and enough before it for the first letter's n-gram."""
    return f"{' ' * (order - 1)}{word} "


@dataclass
class LanguageModel:
    """Sorted hash arrays per order, with a column of log-probabilities per language.

    ``grams[k]``: hashes and log P(letter | k letters before) for the n-grams
    of k + 1 letters that any language has; ``backoffs[k]``: hashes and log
    weights of the shorter context for contexts of k letters.
    """

    languages: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    backoffs: list[tuple[np.ndarray, np.ndarray]]
    unseen: np.ndarray
    limits: np.ndarray = field(default_factory=lambda: np.empty((0, 3)))
    scale: float = 1.0

    def score_words(self, words: list[str]) -> np.ndarray:
        """A row per word: its log-probability in each language, with the space after it."""
        top = len(self.grams)
        codes = np.frombuffer("".join(padded(w, top) for w in words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        starts = np.cumsum(lengths) - lengths
        ends = np.arange(lengths.sum()) + np.repeat(np.arange(1, len(words) + 1) * (top - 1), lengths)
        scores = np.zeros((len(ends), len(self.languages)))
        pending = np.arange(len(ends))
        for k in reversed(range(top)):
            at, known = find(self.grams[k][0], hash_of(*(codes[ends[pending] - i] for i in range(k, -1, -1))))
            scores[pending[known]] += self.grams[k][1][at[known]]
            pending = pending[~known]
            if k:
                at, known = find(self.backoffs[k][0], hash_of(*(codes[ends[pending] - i] for i in range(k, 0, -1))))
                scores[pending[known]] += self.backoffs[k][1][at[known]]
        scores[pending] += self.unseen
        return np.add.reduceat(scores, starts)

    def limit(self, language: int, n: int) -> float:
        """Most bits per letter that ``n`` letters of a language may need."""
        if not len(self.limits):
            return np.inf
        mean, spread, noise = self.limits[language]
        return mean + 6 * np.sqrt(spread ** 2 + noise ** 2 / n) + 1.0


class Identifier:
    """Applies a model to texts and remembers the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.slots: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)))

    def log_likelihood(self, words: list[str]) -> np.ndarray:
        """Log-probability of the words in each language."""
        new = list(set(words).difference(self.slots))
        if len(self.slots) + len(new) > MAX_REMEMBERED:
            self.slots, new = {}, list(set(words))
        if new:
            first = len(self.slots)
            self.slots.update(zip(new, range(first, first + len(new))))
            if len(self.slots) > len(self.scores):
                self.scores = np.concatenate([self.scores, np.empty((2 * len(self.slots), self.scores.shape[1]))])
            self.scores[first:first + len(new)] = self.model.score_words(new)
        return self.scores[np.fromiter(map(self.slots.__getitem__, words), np.int64, len(words))].sum(axis=0)

    def identify(self, text: str | None) -> dict:
        model, words = self.model, words_of(text)
        if not words or not model.languages:
            return {"language": UNKNOWN, "confidence": 0.0, "bits_per_letter": None, "accepted": False}
        total, n = self.log_likelihood(words), sum(map(len, words)) + len(words)
        best = int(total.argmax())
        bits = -total[best] / n / np.log(2)
        return {"language": model.languages[best],
                "confidence": float(1 / np.exp(np.clip((total - total[best]) * model.scale, -700, 0)).sum()),
                "bits_per_letter": float(bits), "accepted": bool(bits <= model.limit(best, n))}


def gram_counts(docs: DataFrame, order: int) -> pd.DataFrame:
    """``lang, gram, n``: n-grams of ``order`` letters, counted by Spark.

    Words are padded in front, so every letter ends one n-gram.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter[str]] = defaultdict(Counter)
            for lang, text in zip(*batch.columns):
                words[lang.as_py()].update(words_of(text.as_py()))
            for lang, counts in words.items():
                grams: Counter[str] = Counter()
                for word, n in counts.items():
                    line = padded(word, order)
                    for i in range(len(word) + 1):
                        grams[line[i:i + order]] += n
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": [*grams], "n": [*grams.values()]})

    return (docs.select("lang", "text").mapInArrow(counted, "lang string, gram string, n bigint")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def kneser_ney(counts: pd.DataFrame, order: int) -> LanguageModel:
    """Interpolated Kneser-Ney models from the counts of the longest n-grams.

    Shorter n-grams count how many different letters come before them.  The
    discount of each language and order is n1 / (n1 + 2 n2), from the numbers
    of n-grams counted once and twice.
    """
    languages = sorted(counts.lang.unique())
    levels = [counts.assign(lang=counts.lang.map({x: i for i, x in enumerate(languages)}))]
    for _ in range(order - 1):
        last = levels[-1]
        levels.append(last.assign(gram=last.gram.str[1:]).groupby(["lang", "gram"], as_index=False).n.count())
    levels.reverse()
    letters = levels[0].gram.nunique() + 1
    width = len(languages)
    unseen = np.full(width, 1 / letters)
    grams, backoffs, lower = [], [], None
    for k, level in enumerate(levels):
        once, twice = (level[level.n == i].groupby("lang").n.count().reindex(range(width), fill_value=0)
                       for i in (1, 2))
        discount = ((once + 0.5) / (once + 2 * twice + 1)).to_numpy()
        level = level.assign(context=level.gram.str[:-1])
        sums = level.groupby(["lang", "context"], as_index=False).agg(total=("n", "sum"), kinds=("n", "size"))
        sums["backoff"] = discount[sums.lang] * sums.kinds / sums.total
        back = sums.pivot(index="context", columns="lang", values="backoff").reindex(columns=range(width)).fillna(1.0)
        level = level.merge(sums, on=["lang", "context"])
        level["p"] = (level.n - discount[level.lang]).clip(lower=0) / level.total
        seen = level.pivot(index="gram", columns="lang", values="p").reindex(columns=range(width)).fillna(0.0)
        shorter = lower.loc[seen.index.str[1:]].to_numpy() if k else unseen
        p = seen.to_numpy() + back.loc[seen.index.str[:-1]].to_numpy() * shorter
        lower = pd.DataFrame(p, index=seen.index)
        if not k:
            unseen = unseen * back.loc[""].to_numpy()
        for table, values, out in ((seen.index, p, grams), (back.index, back.to_numpy(), backoffs)):
            codes = np.frombuffer("".join(table).encode("utf-32-le"), np.uint32).reshape(len(table), -1)
            keys = hash_of(*codes.T)
            rank = np.argsort(keys)
            out.append((keys[rank], np.log(values[rank]).astype(np.float32)))
    return LanguageModel(languages, grams, backoffs, np.log(unseen))


def calibrate(model: LanguageModel, texts: DataFrame) -> LanguageModel:
    """Set the rejection limits and the scale of the scores from unseen texts."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<double>")
    def scored(batch: pa.Array) -> pa.Array:
        identifier, rows = Identifier(shared.value), []
        for text in batch:
            words = words_of(text.as_py())
            rows.append([*identifier.log_likelihood(words), float(sum(map(len, words)) + len(words))])
        return pa.array(rows, pa.list_(pa.float64()))

    rows = texts.select("lang", scored("text").alias("s")).where(F.element_at("s", -1) > 0).toPandas()
    rows = rows[rows.lang.isin(model.languages)]
    limits = np.tile([3.0, 0.5, 3.0], (len(model.languages), 1))
    if len(rows):
        scores = np.stack(rows.s)
        total, n = scores[:, :-1], scores[:, -1]
        truth = rows.lang.map(model.languages.index).to_numpy()
        bits = -total[np.arange(len(rows)), truth] / n / np.log(2)
        for i in range(len(model.languages)):
            own, length = bits[truth == i], n[truth == i]
            if len(own):
                mean = np.average(own, weights=length)
                long = length >= np.median(length)
                limits[i] = mean, max(own[long].std(), 0.02), max(((own - mean) * np.sqrt(length)).std(), 1.0)
        gap = total - total.max(axis=1, keepdims=True)

        def loss(scale: float) -> float:
            odds = np.clip(gap * scale, -700, 0)
            return (np.log(np.exp(odds).sum(axis=1)) - odds[np.arange(len(rows)), truth]).mean()

        model.scale = min((2.0 ** -i for i in range(12)), key=loss)
    model.limits = limits
    return model


def fit_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  order: int = 4, docs_per_language: int = 4_000) -> LanguageModel:
    """Fit and calibrate a model per language to labelled texts.

    The fit uses up to ``docs_per_language`` whole texts of each language,
    taken by a hash of their id; four fifths are counted, the rest calibrate.
    Rows without a language are ignored, as are texts without letters.
    Without any labelled text the model knows no language.
    """
    ids = (docs.where(F.col(lang_col).isNotNull())
           .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.xxhash64(id_col).alias("place")))
    # Only ids with a low hash can be chosen.  The bound lets through half as many again as needed,
    # far beyond the error of the estimate, so that ranking never gathers a whole language.
    # The sizes are stored for Spark to see how few they are: it then joins without dealing ids by language.
    sizes = stored(ids.groupBy("lang").agg(F.greatest(F.approx_count_distinct("id"), F.lit(1)).alias("n")), "language-sizes")
    low = F.col("place") / F.lit(2.0 ** 64) + 0.5 < 1.5 * (docs_per_language + 100) / F.col("n")
    candidates = ids.join(sizes, "lang").where(low).select("id", "lang", "place").distinct()
    per_language = F.row_number().over(Window.partitionBy("lang").orderBy("place", "id"))
    chosen = stored(candidates.withColumn("rank", per_language).where(F.col("rank") <= docs_per_language)
                    .select("id", "lang", "rank"), "language-sample")
    texts = stored(docs.select(F.col(id_col).alias("i"), F.col(text_col).alias("text"), F.col(lang_col).alias("l"))
                   .join(chosen, (F.col("i") == F.col("id")) & (F.col("l") == F.col("lang")))
                   .select("lang", "text", "rank"), "language-texts")
    held = F.col("rank") % CALIBRATION_FOLDS == 0
    counts = gram_counts(texts.where(~held), order)
    if counts.empty:
        return LanguageModel([], [], [], np.empty(0))
    return calibrate(kneser_ney(counts, order), texts.where(held))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``identified``, replacing one of that name.

    * ``language``: the language with the lowest cross-entropy, ``und`` for a
      text that is NULL or has no letter (and if the model knows no language);
    * ``confidence``: its calibrated probability among the known languages;
    * ``bits_per_letter``: its cross-entropy, NULL for ``und``;
    * ``accepted``: whether that is plausible for the language; false for ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = "struct<language:string, confidence:double, bits_per_letter:double, accepted:boolean>"

    @F.arrow_udf(fields)
    def identified(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        identifier = Identifier(shared.value)
        kind = pa.struct([("language", pa.string()), ("confidence", pa.float64()),
                          ("bits_per_letter", pa.float64()), ("accepted", pa.bool_())])
        for texts in batches:
            yield pa.array([identifier.identify(t.as_py()) for t in texts], kind)

    return docs.withColumn("identified", identified.asNondeterministic()(text_col))
