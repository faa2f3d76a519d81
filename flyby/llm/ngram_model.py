"""Scoring texts with an interpolated modified Kneser-Ney n-gram model.

Spark counts the model over all training texts and writes it to the shared
folder as sorted hash arrays, which the scoring workers map into memory.  It
grows with the corpus; only totals pass through the driver.

Words are runs of anything but ASCII white space with A-Z lower-cased, and
every text ends with one end token, which counts as a token.

P(w | context) = (a - D(a)) / A + g * P(w | shorter context), where a is the
n-gram's count, A the sum of the counts after that context, D one of three
discounts (for counts of 1, 2 and more) and g the share that the discounts
freed.  Below the highest order, a is the number of different words that come
before the n-gram.  The empty context falls back on an equal share for each
known word and one for all unknown words.

N-grams are dealt to shards by their context, so the task that merges a shard
has all words after a context and sums them up at once.  Contexts of common
words alone have too many: their n-grams are dealt singly, and the sums of
each task are merged in the next step.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flyby.config import new_work_dir
from flyby.llm.hash_arrays import CountArrays, HashArrays, by_shard, hash_of, shard_of, write_counts, write_shard
from flyby.llm.storage import stored

END = b"\n"  # no word can be this
END_BETWEEN_SPACES = b" " + END + b" "
IS_SPACE = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
LETTERS_AT_ONCE = 6_000_000
# Bytes of training text per shard of a table; one task merges a shard.
SHARD_BYTES = 8 << 20
# Columns in one row of parts.
MAX_KEYS = 1 << 17
# A word that occurs more often is common.
COMMON = 1 << 20

# Part of a table on its way to the task that merges its shard: a compressed
# integer matrix of ``size`` columns, or ``totals`` for the whole model.
PARTS = "table string, shard int, size int, body binary, totals array<bigint>"
PARTS_SCHEMA = pa.schema([("table", pa.string()), ("shard", pa.int32()), ("size", pa.int32()), ("body", pa.binary()),
                          ("totals", pa.list_(pa.int64()))])


def tokens_of(texts: list[str]) -> tuple[pa.BinaryArray, np.ndarray]:
    """The tokens of texts, one after the other, and each text's number of tokens."""
    parts = [text.encode().lower() + END_BETWEEN_SPACES for text in texts]
    data = np.frombuffer(b"".join(parts), np.uint8)
    inside = ~IS_SPACE[data]
    ends = np.cumsum([len(part) for part in parts]) - 2
    inside[ends] = True
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, stops = edges[::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    tokens = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return tokens, np.diff(np.searchsorted(starts, ends), prepend=-1)


def token_groups(texts: Iterable[pa.Scalar]) -> Iterator[tuple[pa.BinaryArray, np.ndarray]]:
    """Tokens of consecutive texts, about ``LETTERS_AT_ONCE`` together, and each text's number of tokens."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py() or "")
        size += len(group[-1])
        if size >= LETTERS_AT_ONCE:
            yield tokens_of(group)
            group, size = [], 0
    if group:
        yield tokens_of(group)


def summed(hashes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes in order, the sums of ``n`` (a column per hash), and a place where each stands."""
    rank = np.argsort(hashes)
    ordered = hashes[rank]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(hashes) else rank
    return ordered[starts], np.add.reduceat(np.take(n, rank, axis=-1), starts, axis=-1) if len(hashes) else n, rank[starts]


def packed(matrix: np.ndarray) -> bytes:
    """A compressed matrix of integers.

    The first row should ascend and is kept as differences.  Bytes of equal
    weight stand together, so the many zeros cost next to nothing.
    """
    matrix = np.concatenate([np.diff(matrix[:1], prepend=0), matrix[1:]])
    return pa.compress(np.stack([(matrix >> 8 * i).astype(np.uint8) for i in range(8)]).tobytes(), "zstd", asbytes=True)


def unpacked(body: bytes, size: int, height: int) -> np.ndarray:
    """The matrix of ``height`` rows and ``size`` columns that ``packed`` got."""
    data = pa.decompress(body, size * height * 8, "zstd", asbytes=True)
    matrix = np.zeros((height, size), np.int64)
    for i, part in enumerate(np.frombuffer(data, np.uint8).reshape(8, height, size)):
        matrix |= part.astype(np.int64) << 8 * i
    matrix[0] = np.cumsum(matrix[0])
    return matrix


def sharded(table: str, matrix: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Rows for each shard with the columns of ``matrix`` that belong there, ordered by their first two values."""
    pieces = []
    for shard, places in by_shard(shards):
        own = np.take(matrix, places, axis=1)
        rank = np.argsort((own[0] << 32) + own[1]) if len(own) > 2 else np.argsort(own[0])
        pieces += [(shard, np.take(own, rank[at:at + MAX_KEYS], axis=1)) for at in range(0, len(rank), MAX_KEYS)]
    return pa.RecordBatch.from_pylist(
        [{"table": table, "shard": shard, "size": own.shape[1], "body": packed(own)} for shard, own in pieces], PARTS_SCHEMA)


def gathered(rows: pa.Table, table: str, height: int) -> np.ndarray:
    """The matrix of all parts of a table in one shard."""
    rows = rows.filter(pc.equal(rows["table"], table))
    parts = [unpacked(body.as_py(), size.as_py(), height) for body, size in zip(rows["body"], rows["size"])]
    return np.concatenate([np.empty((height, 0), np.int64), *parts], axis=1)


@dataclass(frozen=True)
class NgramModel:
    """Where a model's tables are, and its totals.

    ``discounts`` has a row per order from 1 on, for counts of 0, 1, 2 and
    more.  ``unigram`` holds the sum of the counts after the empty context and
    the share that goes to unseen words.
    """

    folder: str
    n_shards: int
    train_tokens: int
    common: int = COMMON
    discounts: tuple[tuple[float, ...], ...] = ()
    unigram: tuple[float, float] = (1.0, 1.0)


class Vocabulary:
    """Numbers and counts of words.

    A training word's number is twice its place in the table of words, plus one
    if it is common.  The places after the last stand for the begin of a text,
    which is common, and for unknown words, which are not.
    """

    def __init__(self, model: NgramModel):
        self.table = HashArrays(model.folder, "words", model.n_shards, np.int64)
        self.common, self.n_words = model.common, len(self.table)
        self.begin, self.unknown = 2 * self.n_words + 1, 2 * self.n_words + 2

    def look_up(self, words: pa.BinaryArray) -> np.ndarray:
        """The number and the training count of each word, as two rows."""
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False)
        place, count = self.table.look_up(np.fromiter(map(xxhash.xxh64_intdigest, distinct), np.uint64, len(distinct)))
        number = np.where(place < 0, self.unknown, 2 * place + (count > self.common))
        return np.take(np.stack([number, count]), coded.indices.to_numpy(), axis=1)


def windows(numbers: np.ndarray, lengths: np.ndarray, begin: int, order: int) -> np.ndarray:
    """For each token the ``order`` word numbers that end with it, as columns; texts are padded with ``begin``."""
    pad = order - 1
    at = np.arange(len(numbers)) + pad * np.repeat(np.arange(1, len(lengths) + 1), lengths)
    padded = np.full(len(numbers) + pad * len(lengths), begin, np.int64)
    padded[at] = numbers
    return np.stack([padded[at - pad + i] for i in range(order)])


def count_words(texts: DataFrame, folder: str, n_shards: int) -> int:
    """Write the table of training words; return the number of training tokens."""
    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, _ in token_groups(batch.column(0)):
                words, counts = tokens.value_counts().flatten()
                hashes = np.fromiter(map(xxhash.xxh64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64, len(words))
                yield sharded("words", np.stack([hashes.view(np.int64), counts.to_numpy()]), shard_of(hashes, n_shards))

    def write(rows: pa.Table) -> pa.Table:
        keys, n = gathered(rows, "words", 2)
        hashes, n, _ = summed(keys.view(np.uint64), n[None])
        write_shard(folder, "words", rows["shard"][0].as_py(), hashes, n[0])
        return pa.table({"tokens": [int(n.sum())]})

    written = stored(texts.mapInArrow(parts, PARTS).groupBy("shard").applyInArrow(write, "tokens bigint"), "word-totals")
    return written.agg(F.sum("tokens")).first()[0] or 0


def shards_of(words: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each n-gram: its context's, or one of its own where all words of the context are common."""
    context = words[:-1]
    dealt = np.where((context & 1).all(axis=0), hash_of(*words), hash_of(*context))
    return shard_of(hash_of(dealt), n_shards)


def kinds_of(counts: np.ndarray) -> np.ndarray:
    """A column per count: the count, and whether it is 1, 2 or more."""
    return np.stack([counts, counts == 1, counts == 2, counts > 2]).astype(np.int64)


def merge_grams(parts: DataFrame, folder: str, order: int, n_shards: int) -> DataFrame:
    """Write the tables of one order; return parts of those that follow from it.

    ``grams`` has the count of each n-gram, ``contexts`` the sums of the counts
    after a context and how many are 1, 2 and more.  A context that occurs once
    is not stored: being an n-gram of the next lower order tells that much.

    The parts are the n-grams of the next lower order (each n-gram counts once
    for its last words), sums after common contexts, and ``totals``: how many n-grams
    have counts 1 to 4, and the sums after the empty context.
    """
    def merge(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        shard = rows["shard"][0].as_py()
        yield from rows.filter(pc.is_valid(rows["totals"])).to_batches()
        above = gathered(rows, "common", order + 4)
        if above.size:
            hashes, sums, _ = summed(hash_of(*above[:-4]), above[-4:])
            write_counts(folder, f"common{order + 1}", shard, hashes, sums)
        grams = gathered(rows, "grams", order + 1)
        if not grams.size:
            return
        hashes, n, at = summed(hash_of(*grams[:-1]), grams[-1:])
        words, counts = np.take(grams[:-1], at, axis=1), n[0]
        write_counts(folder, f"grams{order}", shard, hashes, n)
        totals = [int((counts == i).sum()) for i in range(1, 5)] + kinds_of(counts).sum(axis=1).tolist()
        yield pa.RecordBatch.from_pylist([{"table": f"totals{order}", "shard": shard, "totals": totals}], PARTS_SCHEMA)
        if order == 1:
            return
        _, n, at = summed(hash_of(*words[1:]), np.ones((1, len(counts)), np.int64))
        tails = np.take(words[1:], at, axis=1)
        yield sharded("grams", np.concatenate([tails, n]), shards_of(tails, n_shards))
        hashes, sums, at = summed(hash_of(*words[:-1]), kinds_of(counts))
        contexts = np.take(words[:-1], at, axis=1)
        common = (contexts & 1).all(axis=0)
        stays = ~common & (sums[0] > 1)
        write_counts(folder, f"contexts{order}", shard, hashes[stays], sums[:, stays])
        yield sharded("common", np.concatenate([contexts, sums])[:, common], shard_of(hash_of(hashes[common]), n_shards))

    def merged(rows: pa.Table) -> pa.Table:
        return pa.concat_tables([PARTS_SCHEMA.empty_table(), *(pa.Table.from_batches([b]).cast(PARTS_SCHEMA) for b in merge(rows))])

    return parts.groupBy("shard").applyInArrow(merged, PARTS)


def discounts_of(sizes: list[int]) -> tuple[float, ...]:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and more.

    Where a corpus is too small to tell, half of the count is taken off.
    """
    once, twice = sizes[:2]
    y = once / (once + 2 * twice) if once and twice else 0.0
    found = [i - (i + 1) * y * sizes[i] / sizes[i - 1] if y and sizes[i - 1] else 0.5 * i for i in (1, 2, 3)]
    return (0.0, *(min(max(d, 0.1 * i), 0.95 * i) for i, d in enumerate(found, 1)))


def fit_ngrams(docs: DataFrame, text_col: str = "text", order: int = 3, common: int = COMMON) -> NgramModel:
    """Count a model of ``order`` words (2 or more) over the texts of ``docs``.

    NULL and empty texts count as texts of one end token.  Without any row,
    every word is unknown to the model.  ``common`` changes how the work is
    dealt, not the model.
    """
    folder = new_work_dir(docs.sparkSession, "ngram-model")
    texts = docs.select(F.col(text_col).alias("text"))
    n_shards = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD_BYTES + 1
    model = NgramModel(folder, n_shards, count_words(texts, folder, n_shards), common)

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(model)
        for batch in batches:
            for tokens, lengths in token_groups(batch.column(0)):
                words = windows(vocabulary.look_up(tokens)[0], lengths, vocabulary.begin, order)
                _, n, at = summed(hash_of(*words), np.ones((1, len(tokens)), np.int64))
                words = np.take(words, at, axis=1)
                yield sharded("grams", np.concatenate([words, n]), shards_of(words, n_shards))

    parts = texts.mapInArrow(grams, PARTS)
    for k in range(order, 0, -1):
        parts = merge_grams(parts, folder, k, n_shards)
    sums = {row[0]: row[1:] for row in stored(parts, "model-totals").groupBy("table")
            .agg(*(F.sum(F.col("totals")[i]) for i in range(8))).collect()}
    totals = [sums.get(f"totals{k}", [0] * 8) for k in range(1, order + 1)]
    discounts = tuple(discounts_of(row[:4]) for row in totals)
    total, *kinds = totals[0][4:]
    freed = float(np.dot(discounts[0][1:], kinds) / total) if total else 1.0
    return replace(model, discounts=discounts, unigram=(float(total or 1), freed))


def distinct_columns(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct numbers of a single row, and where each stands among them."""
    coded = pa.array(words[0]).dictionary_encode()
    return coded.dictionary.to_numpy()[None], coded.indices.to_numpy()


class Scorer:
    """A model's tables, mapped into a worker's memory."""

    def __init__(self, model: NgramModel):
        self.model, self.vocabulary = model, Vocabulary(model)
        orders = range(1, len(model.discounts) + 1)
        self.grams = [CountArrays(model.folder, f"grams{k}", 1) for k in orders]
        self.contexts = [CountArrays(model.folder, f"contexts{k}", 4) for k in orders]
        self.common = [CountArrays(model.folder, f"common{k}", 4) for k in orders]

    def counts(self, words: np.ndarray) -> np.ndarray:
        """The count of each n-gram, a column of word numbers."""
        if len(words) == 1:
            words, at = distinct_columns(words)
        found = self.grams[len(words) - 1].look_up(hash_of(*words), shards_of(words, self.model.n_shards))[0]
        return found if len(words) > 1 else found[at]

    def sums_after(self, context: np.ndarray, count: np.ndarray) -> np.ndarray:
        """The sum of the counts after each context, and how many are 1, 2 and more.

        ``count`` is that of one n-gram with this context.
        """
        sums = self.stored_sums(context)
        once = (sums[0] == 0) & ~(context & 1).all(axis=0)
        unsure = np.flatnonzero(once & (count == 0))
        once[unsure] = self.counts(context[:, unsure]) > 0
        sums[:2, once] = 1
        return sums

    def stored_sums(self, context: np.ndarray) -> np.ndarray:
        """The same as far as the tables of contexts tell; 0 for other contexts."""
        if len(context) == 1:
            context, at = distinct_columns(context)
        hashes, common = hash_of(*context), (context & 1).all(axis=0)
        shards = shard_of(hash_of(hashes), self.model.n_shards)
        sums = np.empty((4, len(hashes)), np.int64)
        for tables, own in ((self.common, np.flatnonzero(common)), (self.contexts, np.flatnonzero(~common))):
            sums[:, own] = tables[len(context)].look_up(hashes[own], shards[own])
        return sums if len(context) > 1 else np.take(sums, at, axis=1)

    def probabilities(self, words: np.ndarray) -> np.ndarray:
        """P(last word | the others) for each column of word numbers; no text goes on after its end token."""
        p = np.full(words.shape[1], 1 / (self.vocabulary.n_words + 1))
        for k, discounts in enumerate(map(np.array, self.model.discounts), 1):
            count = self.counts(words[-k:])
            if k == 1:
                total, freed = self.model.unigram
            else:
                total, *kinds = self.sums_after(words[-k:-1], count)
                freed = discounts[1:] @ kinds / np.maximum(total, 1)
            kept = count - discounts[np.minimum(count, 3)]
            p = np.where(total > 0, kept / np.maximum(total, 1) + freed * p, p)
        return p

    def score(self, texts: Iterable[pa.Scalar]) -> Iterator[np.ndarray]:
        """Columns per text: tokens, known tokens, log10 P of the model and of smoothed word frequencies."""
        all_tokens, n_words = self.model.train_tokens, self.vocabulary.n_words
        for tokens, lengths in token_groups(texts):
            numbers, counts = self.vocabulary.look_up(tokens)
            p = self.probabilities(windows(numbers, lengths, self.vocabulary.begin, len(self.grams)))
            frequency = np.log10((counts + 1) / (all_tokens + n_words + 1))
            starts = np.cumsum([0, *lengths[:-1]])
            yield np.stack([lengths, *(np.add.reduceat(x, starts) for x in (
                (counts > 0).astype(np.int64), np.log10(p), frequency))])


def score_texts(docs: DataFrame, model: NgramModel, text_col: str = "text") -> DataFrame:
    """``docs`` with a struct column ``scored``, replacing one of that name.

    * ``n_tokens``, ``n_known``: all tokens of the text, and those that occur in the training texts;
    * ``log10_probability``: of the whole text; ``perplexity``: per token;
    * ``frequency_log10``: what word frequencies alone give, with one added to
      every count, to compare with.

    NULL and empty texts have one token, the end.
    """
    @F.arrow_udf("struct<n_tokens:bigint, n_known:bigint, log10_probability:double, perplexity:double, "
                 "frequency_log10:double>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for texts in batches:
            columns = [*scorer.score(texts)]
            n, known, score, frequency = np.concatenate(columns, axis=1) if columns else np.empty((4, 0))
            yield pa.StructArray.from_arrays(
                [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(score),
                 pa.array(10 ** (-score / n)), pa.array(frequency)],
                names=["n_tokens", "n_known", "log10_probability", "perplexity", "frequency_log10"])

    return docs.withColumn("scored", scored.asNondeterministic()(text_col))
