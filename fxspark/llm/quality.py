"""Selection of good documents by importance resampling with hashed n-gram models."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxspark.llm.storage import stored
from fxspark.llm.words import (
    ALPHANUMERIC_LOWER,
    SPACED,
    Words,
    distinct_shingles,
    mix,
    sorted_distinct,
    split_words,
    text_slices,
    window_codes,
)

#: Hash buckets of the n-gram models: so many that different n-grams hardly ever share one.
BUCKETS = 1 << 50
#: Labelled documents, and as many others, in which telling n-grams are looked for, at most.
SAMPLE_DOCUMENTS = 20_000
#: An n-gram is telling if its count differs by this many standard errors from what chance suggests.
LEAST_Z = 4.0
#: Rejected examples must also hold it this many times as often as good ones.
LEAST_LIFT = 10.0
#: Words of a text that its evidence is scaled to, if it has more.
PASSAGE_WORDS = 100
#: Good examples that an n-gram none of them holds counts as.
UNSEEN = 0.1
#: Scale of the Gumbel noise against log weights: small, so that clear cases are never left to chance.
TEMPERATURE = 0.1


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target to raw text for each n-gram bucket that tells them apart."""

    bucket: np.ndarray
    log_ratio: np.ndarray


@dataclass(frozen=True)
class _NGrams:
    """Buckets of the n-grams of a slice of texts, at every place where one stands.

    The n-grams are words, word pairs, the last two bytes of a word with its
    marks, and how large a share of the words repeat the one before.
    """

    words: Words
    marked: Words
    word: np.ndarray
    pair: np.ndarray
    pair_at: np.ndarray
    ending: np.ndarray
    share: np.ndarray


def _bucket(code: np.ndarray) -> np.ndarray:
    return (code & np.uint64(BUCKETS - 1)).astype(np.int64)


def _ngrams(data: np.ndarray, offsets: np.ndarray) -> _NGrams:
    words, marked = split_words(data, offsets, ALPHANUMERIC_LOWER), split_words(data, offsets, SPACED)
    text, marked_text = words.text, marked.text
    pair_at = np.flatnonzero(text[1:] == text[:-1])
    ending = data[marked.end - 1].astype(np.uint64) * np.uint64(256) + data[np.maximum(marked.end - 2, marked.start)]
    again = (marked.code[1:] == marked.code[:-1]) & (marked_text[1:] == marked_text[:-1])
    share = np.bincount(marked_text[1:][again], minlength=len(offsets) - 1) * 10 // np.maximum(marked.count, 1)
    return _NGrams(
        words,
        marked,
        _bucket(words.code),
        _bucket(window_codes(words.code, 2)[pair_at]),
        pair_at,
        _bucket(mix(ending + np.uint64(1))),
        _bucket(mix(share.astype(np.uint64) + np.uint64(1 << 20))),
    )


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram buckets of each text and the text's number, sorted by text."""
    found = _ngrams(data, offsets)
    text = found.words.text
    owner = np.concatenate((text, text[found.pair_at], found.marked.text, np.arange(len(offsets) - 1)))
    key = sorted_distinct(owner * BUCKETS + np.concatenate((found.word, found.pair, found.ending, found.share)))
    return key % BUCKETS, key // BUCKETS


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text, the last column, by a code that most near-copies share."""
    for batch in batches:
        families = [np.zeros(0, np.uint64)]
        for row, end, data, offsets in text_slices(batch.column(batch.num_columns - 1)):
            code, first = distinct_shingles(split_words(data, offsets, SPACED), 3)
            family = np.zeros(end - row, np.uint64)
            full = np.flatnonzero(np.diff(first))
            if len(full):
                family[full] = np.minimum.reduceat(code, first[full])
            families.append(family)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(np.concatenate(families).view(np.int64))], [*batch.schema.names[:-1], "family"]
        )


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text, one in a row."""
    for batch in batches:
        for row, _, data, offsets in text_slices(batch.column(1)):
            bucket, owner = _features(data, offsets)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner + row)), pa.array(bucket)], ["good", "bucket"])


def _count(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Documents of the partition that hold each wanted bucket; the last entry counts all."""
    total = np.zeros(len(wanted) + 1, np.int64)
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(0)):
            bucket, _ = _features(data, offsets)
            at = np.searchsorted(wanted, bucket)
            same = wanted.take(at, mode="clip") == bucket
            total += np.bincount(at[same], minlength=len(total))
            total[-1] += end - row
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "n"])


def fit_importance(documents: DataFrame, labels: DataFrame) -> ImportanceModel:
    """Fit the models of target and raw text.

    The target is the text of documents labelled good (``quality`` 1 and
    ``toxic`` 0); the raw model counts all documents. An n-gram is used if good
    examples hold it clearly more or less often than a sample of all documents,
    which also shows kinds of text that no label covers, or if labelled rejects
    hold it clearly more often than good examples. Near-copies count once in
    the samples, so rare words and copied texts do not count against a document.
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    labelled = (
        labels.where("doc_id IS NOT NULL AND quality IS NOT NULL AND toxic IS NOT NULL")
        .select("doc_id", F.expr("quality = 1 AND toxic = 0").alias("good"))
        .orderBy(*order, "good")
        .limit(SAMPLE_DOCUMENTS)
    )
    others = documents.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(*order).limit(SAMPLE_DOCUMENTS)
    sample = labelled.unionByName(others.join(labelled, "doc_id", "left_anti"), allowMissingColumns=True)
    texts = documents.select("doc_id", "text")
    kind = dict(texts.dtypes)["doc_id"]
    examples = stored(
        texts.join(F.broadcast(sample), "doc_id")
        .select("doc_id", "good", "text")
        .mapInArrow(_families, f"doc_id {kind}, good boolean, family bigint")
        .groupBy("family", "good")
        .agg(F.min("doc_id").alias("doc_id")),
        "examples",
    )
    goods, rejects, total = examples.agg(F.count_if("good"), F.count_if(~F.col("good")), F.count("*")).first()
    if not goods:
        return ImportanceModel(np.zeros(0, np.int64), np.zeros(0))
    share = goods / total
    usual = F.col("in_all") * share
    beyond_raw = F.abs(F.col("in_good") - usual) / F.sqrt(usual * (1 - share) + 0.5) > LEAST_Z
    expected = F.col("in_good") * (rejects / goods)
    beyond_good = ((F.col("in_rejects") - expected) / F.sqrt(expected + 1) > LEAST_Z) & (
        F.col("in_rejects") + 0.5 > LEAST_LIFT * (expected + 0.5 * rejects / goods)
    )
    telling = (
        texts.join(F.broadcast(examples.select("doc_id", "good")), "doc_id")
        .select("good", "text")
        .mapInArrow(_examples, "good boolean, bucket bigint")
        .groupBy("bucket")
        .agg(
            F.count_if("good").alias("in_good"),
            F.count_if(~F.col("good")).alias("in_rejects"),
            F.count("*").alias("in_all"),
        )
        .where(beyond_raw | beyond_good)
        .select("bucket", "in_good", (F.col("in_good") > usual).alias("favoured"))
        .orderBy("bucket")
        .toPandas()
    )
    wanted = telling["bucket"].to_numpy(np.int64)
    if not len(wanted):
        return ImportanceModel(wanted, np.zeros(0))
    counts = (
        documents.select("text")
        .mapInArrow(lambda batches: _count(batches, wanted), "entry bigint, n bigint")
        .groupBy("entry")
        .agg(F.sum("n").alias("n"))
        .orderBy("entry")
        .toPandas()["n"]
        .to_numpy(np.float64)
    )
    raw = counts[:-1] / max(counts[-1], 1) if len(counts) else np.zeros(len(wanted))
    target = (telling["in_good"].to_numpy(np.float64) + UNSEEN) / goods
    ratio = np.log(target / (raw + UNSEEN / goods))
    # A text with very many copies moves the raw counts, but not the side that an n-gram speaks for.
    favoured = telling["favoured"].to_numpy(bool)
    return ImportanceModel(wanted, np.where(favoured, np.maximum(ratio, 0), np.minimum(ratio, 0)))


def _heaviest_word(text: np.ndarray, word: np.ndarray, ratio: np.ndarray, texts: int) -> np.ndarray:
    """Evidence against each text that hangs on one word alone, however often it stands there."""
    against = np.flatnonzero(ratio < 0)
    against = against[np.lexsort((word[against], text[against]))]
    text, word = text[against], word[against]
    heaviest = np.zeros(texts)
    if len(against):
        first = np.flatnonzero(np.append(True, (word[1:] != word[:-1]) | (text[1:] != text[:-1])))
        np.minimum.at(heaviest, text[first], np.add.reduceat(ratio[against], first))
    return heaviest


def _log_weights(data: np.ndarray, offsets: np.ndarray, model: ImportanceModel) -> np.ndarray:
    """Log importance of each text, or of ``PASSAGE_WORDS`` average words of a longer one."""

    def ratio(bucket: np.ndarray) -> np.ndarray:
        at = np.searchsorted(model.bucket, bucket)
        return np.where(model.bucket.take(at, mode="clip") == bucket, model.log_ratio.take(at, mode="clip"), 0)

    texts = len(offsets) - 1
    if not len(model.bucket):
        return np.zeros(texts)
    found = _ngrams(data, offsets)
    word, pair, at = ratio(found.word), ratio(found.pair), found.pair_at
    # A pair says little that its more telling word does not, so both count as evidence of that word.
    of_pair = np.where(word[at + 1] < word[at], found.word[at + 1], found.word[at]) if len(at) else found.pair
    text = np.concatenate((found.words.text, found.words.text[at]))
    value = np.concatenate((word, pair))
    heaviest = _heaviest_word(text, np.concatenate((found.word, of_pair)), value, texts)
    evidence = np.bincount(text, value, texts) + np.bincount(found.marked.text, ratio(found.ending), texts) - heaviest
    return evidence * PASSAGE_WORDS / np.maximum(found.marked.count, PASSAGE_WORDS) + ratio(found.share)


def _weigh(batches: Iterator[pa.RecordBatch], model: ImportanceModel, text: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        weights = [_log_weights(data, offsets, model) for _, _, data, offsets in text_slices(batch.column(text))]
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.concatenate([*weights, np.zeros(0)]))], [*batch.schema.names, "log_weight"]
        )


def _kth_largest(values: DataFrame, k: int) -> float:
    """The ``k``-th largest of column ``value``, by ever finer histograms; minus infinity if there are fewer."""
    low, high, total = values.agg(F.min("value"), F.max("value"), F.count("value")).first()
    if k >= total:
        return -math.inf
    while low < high:
        width = (high - low) / 1000
        inside = values.where(F.col("value").between(low, high))
        place = F.least(F.floor((F.col("value") - low) / width), F.lit(999)) if width else F.lit(0)
        bins = inside.groupBy(place.alias("bin")).agg(
            F.count("*").alias("n"), F.min("value").alias("low"), F.max("value").alias("high")
        )
        for row in bins.orderBy(F.desc("bin")).collect():
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


def select_documents(documents: DataFrame, labels: DataFrame, least_weight: float = 0.08, seed: int = 0) -> DataFrame:
    """Keep the documents that resemble those labelled good.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` needs ``doc_id``,
    ``quality`` and ``toxic``. A document's importance is the ratio of its
    probability as target text to that as raw text, under hashed n-gram models,
    for ``PASSAGE_WORDS`` words of it, so that length alone does not count. No
    single word decides: the evidence of the one that speaks most against a
    text is left out.
    As many documents are drawn as have an importance of ``least_weight`` or
    more, without replacement and in proportion to a power of their importance:
    the highest sums of log weight over ``TEMPERATURE`` and Gumbel noise. The
    noise depends on the id and ``seed`` only, so a rerun draws the same ones.

    Returns the kept rows with all their columns and ``log_weight`` (an input
    column of that name is replaced). A null or empty text has no n-grams to
    count against it. Rows with equal id and text are kept or dropped together.
    Without documents labelled good every document is kept.
    """
    model = fit_importance(documents, labels)
    documents = documents.drop("log_weight")
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in documents.dtypes)
    text = documents.columns.index("text")
    weighed = documents.mapInArrow(lambda batches: _weigh(batches, model, text), f"{kinds}, log_weight double")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = F.col("log_weight") / TEMPERATURE - F.log(-F.log(uniform))
    values = stored(weighed.select("log_weight", drawn.alias("value")), "weights")
    wanted = values.where(F.col("log_weight") >= math.log(least_weight)).count()
    return weighed.where(drawn >= _kth_largest(values, wanted)) if wanted else weighed.limit(0)
