"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all labelled documents and derives the continuation counts,
discounts and weights. The size-bounded model is then stored in arrays sorted by n-gram hash, and
each text is assigned the language with the lowest per-character cross-entropy. A 10% holdout of the
labelled documents is used to calibrate each language's cross-entropy rejection threshold.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallytree.errors import InputError
from tallytree.llm import arrays, corpus
from tallytree.llm.steps import materialize
from tallytree.sources.scratch import scratch_scope

UNDETERMINED = "und"
ORDER = 4
# Maximum number of n-grams across all languages. Each takes at most 24 bytes.
MAX_GRAMS = 1_000_000
# Fraction of a language's own holdout texts that the calibrated threshold rejects.
REJECTION_RATE = 0.01

_HOLDOUT_MODULUS = 10
# Minimum number of holdout texts required to calibrate a rejection threshold.
_MIN_CALIBRATION_SAMPLES = 20
# Unigrams back off to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 1 << 16

_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "held_back": pa.bool_(),
        "gram": pa.string(),
        "count": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "best_language": pa.string(),
        "cross_entropy": pa.float64(),
        "confidence": pa.float64(),
        "rejected": pa.bool_(),
    }
)


class NgramTable(NamedTuple):
    """Lookup table from n-gram hash to value, stored as parallel arrays sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up ``hashes`` by binary search, returning ``default`` for missing entries."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


class CharacterModel(NamedTuple):
    """``P(c | context) = weight(context + c) + backoff(context) * P(c | shorter context)``."""

    weights: NgramTable
    backoffs: NgramTable


@dataclass(frozen=True)
class LanguageModels:
    """Per-language character models and their cross-entropy rejection thresholds."""

    order: int
    models: dict[str, CharacterModel]
    ceilings: dict[str, float]

    def probabilities(self, ngrams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, per language, the probability of each row's last code point given its prefix."""
        levels = [
            [
                np.unique(_hash_ngrams(part), return_inverse=True)
                for part in (suffix, suffix[:, :-1])
            ]
            for suffix in (ngrams[:, -length:] for length in range(1, self.order + 1))
        ]
        for model in self.models.values():
            probability = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
            for (ngram_hashes, ngram_idx), (context_hashes, context_idx) in levels:
                probability *= model.backoffs.get(context_hashes, 1)[context_idx]
                probability += model.weights.get(ngram_hashes, 0)[ngram_idx]
            yield probability


def train_language_models(
    labelled_df: DataFrame,
    order: int = ORDER,
    max_grams: int = MAX_GRAMS,
    rejection_rate: float = REJECTION_RATE,
) -> LanguageModels:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Models are pruned only if the total number of n-grams exceeds ``max_grams``. Each language then
    keeps its most frequent n-grams within an equal quota, and the pruned probability mass goes to
    lower-order n-grams. Quota unused by a small language is redistributed to the larger ones.
    Duplicate rows are counted each time. If no row is usable, the result contains no models.
    """
    if order < 1:
        raise InputError("the order of a character model must be at least 1")
    is_holdout = F.pmod(F.xxhash64(corpus.text()), F.lit(_HOLDOUT_MODULUS)) == 0
    samples_df = labelled_df.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), is_holdout.alias("held_back"), "text"
    )
    with scratch_scope(labelled_df.sparkSession):
        counts_df = materialize(
            samples_df.withColumn("text", corpus.text_bytes())
            .mapInArrow(
                partial(_count_ngram_batches, order), from_arrow_schema(_COUNTS_SCHEMA)
            )
            .groupBy("lang", "held_back", "gram")
            .agg(F.sum("count").alias("count"))
        )
        calibration_models = _fit_models(
            counts_df.where("NOT held_back"), order, max_grams
        )
        final_models = _fit_models(counts_df, order, max_grams)
    holdout_stats = (
        identify_language(samples_df.where("held_back"), calibration_models)
        .where("best_language = lang")
        .groupBy("lang")
        .agg(
            F.percentile_approx("cross_entropy", 1 - rejection_rate),
            F.count("cross_entropy"),
        )
        .collect()
    )
    thresholds = {
        lang: value
        for lang, value, count in holdout_stats
        if count >= _MIN_CALIBRATION_SAMPLES
    }
    return replace(final_models, ceilings=thresholds)


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the predicted language of each full text, using only its lower-cased letters.

    ``best_language``  the language with the lowest cross-entropy; ties are broken by name
    ``cross_entropy``  the cross-entropy under that language, in bits per character
    ``confidence``     its normalized likelihood, from 0 to 1, penalized above the threshold
    ``rejected``       whether the cross-entropy exceeds that language's calibrated threshold
    ``language``       the best language, or ``und`` if rejected

    A text that is null or has no letters is rejected as ``und``, with confidence 0 and a null
    cross-entropy, as is every text if there are no models. Rows are classified independently, so
    ids, duplicate rows and other columns have no effect. Empty input gives an empty result.
    """
    classify = partial(_classify_batch, models)
    classified_df = corpus.with_arrow_columns(
        docs, corpus.text_bytes(), lambda: classify, _RESULT_SCHEMA
    )
    language = F.when(F.col("rejected"), UNDETERMINED).otherwise(F.col("best_language"))
    return classified_df.withColumn("language", language)


def _fit_models(counts_df: DataFrame, order: int, max_grams: int) -> LanguageModels:
    """Compute n-gram weights on the cluster and collect at most ``max_grams`` to the driver."""
    weights_df = materialize(
        _with_kneser_ney_weights(_compute_adjusted_counts(counts_df, order))
    )
    pruned_df = _prune_ngrams(weights_df, max_grams)
    table = pruned_df.select("lang", "gram", "weight").toArrow().sort_by("gram")
    languages = sorted(table["lang"].unique().to_pylist())
    models = {
        lang: _build_character_model(table.filter(pc.field("lang") == lang))
        for lang in languages
    }
    return LanguageModels(order, models, {})


def _prune_ngrams(weights_df: DataFrame, max_grams: int) -> DataFrame:
    """Keep all n-grams if they fit, else exactly ``max_grams``: most frequent, then shortest."""
    sizes = dict(weights_df.groupBy("lang").count().collect())
    if sum(sizes.values()) <= max_grams:
        return weights_df
    quotas_df = weights_df.sparkSession.createDataFrame(
        _allocate_ngram_quotas(sizes, max_grams), "lang string, room long"
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("seen"))
    num_more_frequent = F.sum("count").over(frequency_window) - F.col("count")
    remaining_quota_df = (
        weights_df.groupBy("lang", "seen")
        .count()
        .join(quotas_df, "lang")
        .select("lang", "seen", (F.col("room") - num_more_frequent).alias("free"))
        .where("free > 0")
    )
    tiebreak_window = Window.partitionBy("lang", "seen").orderBy(
        F.length("gram"), F.xxhash64("gram"), "gram"
    )
    ranked_df = weights_df.join(remaining_quota_df, ["lang", "seen"]).withColumn(
        "place", F.row_number().over(tiebreak_window)
    )
    return ranked_df.where("place <= free")


def _allocate_ngram_quotas(
    sizes: dict[str, int], max_grams: int
) -> list[tuple[str, int]]:
    """Split ``max_grams`` equally across languages, redistributing any unused quota."""
    quotas, remaining = [], max_grams
    for lang in sorted(sizes, key=lambda name: (sizes[name], name)):
        quota = min(sizes[lang], remaining // (len(sizes) - len(quotas)))
        quotas.append((lang, quota))
        remaining -= quota
    return quotas


def _compute_adjusted_counts(counts_df: DataFrame, order: int) -> DataFrame:
    """Return n-grams of every order with their frequency (``seen``) and Kneser-Ney ``count``.

    ``count`` is the raw frequency at the highest order. At lower orders it is the continuation
    count: the number of distinct preceding characters.
    """
    highest_order_df = counts_df.groupBy("lang", "gram").agg(
        F.sum("count").alias("seen")
    )
    level_df = highest_order_df.withColumn("count", F.col("seen"))
    all_levels_df = level_df
    for _ in range(order - 1):
        level_df = level_df.groupBy(
            "lang", F.substring("gram", 2, order).alias("gram")
        ).agg(F.sum("seen").alias("seen"), F.count("*").alias("count"))
        all_levels_df = all_levels_df.unionByName(level_df)
    return all_levels_df


def _with_kneser_ney_weights(ngrams_df: DataFrame) -> DataFrame:
    """Add ``weight``, each n-gram's discounted count divided by its context's total count."""
    ngrams_df = ngrams_df.withColumns(
        {"length": F.length("gram"), "context": F.left("gram", F.length("gram") - 1)}
    )
    # Standard discount estimate from n-grams with counts 1 and 2, smoothed to lie between 0 and 1.
    n1 = F.count_if(F.col("count") == 1) + 1
    n2 = F.count_if(F.col("count") == 2) + 1
    discounts_df = ngrams_df.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount")
    )
    context_total = F.sum("count").over(Window.partitionBy("lang", "context"))
    weight = (F.col("count") - F.col("discount")) / context_total
    joined_df = ngrams_df.join(discounts_df, ["lang", "length"])
    return joined_df.select("lang", "gram", "seen", weight.alias("weight"))


def _build_character_model(table: pa.Table) -> CharacterModel:
    """Build one language's model. A context's backoff weight is its remaining probability mass."""
    lengths = pc.utf8_length(table["gram"]).to_numpy()
    ngram_hashes, context_hashes = np.zeros((2, len(table)), np.uint64)
    for length in np.unique(lengths):
        mask = lengths == length
        ngrams = _code_points("".join(table["gram"].filter(mask).to_pylist())).reshape(
            -1, length
        )
        ngram_hashes[mask], context_hashes[mask] = _hash_ngrams(ngrams), _hash_ngrams(
            ngrams[:, :-1]
        )
    weights = table["weight"].to_numpy()
    sort_idx = np.argsort(ngram_hashes)
    context_hashes, context_idx = np.unique(context_hashes, return_inverse=True)
    backoffs = np.maximum(1 - np.bincount(context_idx, weights), 1e-15)
    return CharacterModel(
        NgramTable(ngram_hashes[sort_idx], weights[sort_idx].astype(np.float32)),
        NgramTable(context_hashes, backoffs.astype(np.float32)),
    )


class _Ngrams(NamedTuple):
    """Distinct n-grams as rows of code points, and the index of the one ending at each position."""

    distinct: np.ndarray
    index: np.ndarray
    bounds: np.ndarray


def _extract_ngrams(texts: pa.Array, order: int) -> _Ngrams:
    """Normalize texts to lower-case words, each followed by one space, and extract n-grams."""
    decoded = [text.decode(errors="replace") + " " for text in texts.to_pylist()]
    code_points = _code_points("".join(decoded)).astype(np.intp)
    starts = arrays.lengths_to_offsets(list(map(len, decoded)))[:-1]
    char_map = np.full(code_points.max() + 1, 0x20, np.uint32)
    is_letter = np.zeros(code_points.max() + 1, bool)
    for code_point in np.flatnonzero(np.bincount(code_points)):
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            char_map[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )
    has_letter = np.logical_or.reduceat(is_letter[code_points], starts)
    code_points = char_map[code_points]
    keep_mask = code_points != 0x20
    keep_mask[1:] |= code_points[:-1] != 0x20
    keep_mask &= np.repeat(has_letter, list(map(len, decoded)))
    bounds = arrays.lengths_to_offsets(
        np.add.reduceat(keep_mask, starts, dtype=np.int64)
    )

    # Left-pad each text with spaces so its first n-grams do not overlap the previous text.
    padded = np.insert(code_points[keep_mask], np.repeat(bounds, order), 0x20)
    windows = sliding_window_view(padded, order)
    first_window = bounds[:-1] + order * np.arange(len(decoded)) + 1
    positions, _ = arrays.expand_ranges(first_window, np.diff(bounds))
    encoded = pa.array(_hash_ngrams(windows)[positions]).dictionary_encode()
    index = encoded.indices.to_numpy().astype(np.intp)
    distinct_positions = np.empty(len(encoded.dictionary), np.intp)
    distinct_positions[index] = positions
    return _Ngrams(windows[distinct_positions], index, bounds)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points."""
    hashes = np.ones(len(ngrams), np.uint64)
    for code_points in ngrams.T:
        hashes += code_points
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _count_ngram_batches(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts of the highest-order n-grams per batch, language and holdout flag."""
    for batch in batches:
        groups = (
            pa.table(batch)
            .group_by(["lang", "held_back"], use_threads=False)
            .aggregate([])
        )
        for lang, is_holdout in zip(*groups.columns):
            mask = pc.and_(
                pc.equal(batch["lang"], lang), pc.equal(batch["held_back"], is_holdout)
            )
            texts = batch["text"].filter(mask)
            partial_counts = [
                _count_ngrams(chunk, order) for chunk in arrays.slices(texts)
            ]
            by_ngram = pa.concat_tables(partial_counts).group_by(
                "gram", use_threads=False
            )
            totals = by_ngram.aggregate([("count", "sum")])
            key_columns = [
                pa.repeat(value, len(totals)) for value in (lang, is_holdout)
            ]
            yield from pa.table(
                [*key_columns, *totals.columns], schema=_COUNTS_SCHEMA
            ).to_batches()


def _count_ngrams(texts: pa.Array, order: int) -> pa.Table:
    ngrams = _extract_ngrams(texts, order)
    strings = pa.array(
        np.ascontiguousarray(ngrams.distinct).view(f"<U{order}").ravel(), pa.string()
    )
    return pa.table({"gram": strings, "count": np.bincount(ngrams.index)})


def _classify_batch(models: LanguageModels, texts: pa.Array) -> pa.RecordBatch:
    ngrams = _extract_ngrams(texts, models.order)
    lengths = np.diff(ngrams.bounds)
    scorable = (lengths > 0) & bool(models.models)
    language = np.full(len(texts), UNDETERMINED, object)
    min_entropy = np.zeros(len(texts))
    confidence = np.zeros(len(texts))
    rejected = ~scorable
    if scorable.any():
        starts, lengths = ngrams.bounds[:-1][scorable], lengths[scorable]
        entropy = np.array(
            [
                np.add.reduceat((-np.log2(probability))[ngrams.index], starts) / lengths
                for probability in models.probabilities(ngrams.distinct)
            ]
        )
        best_idx, min_entropy[scorable] = entropy.argmin(axis=0), entropy.min(axis=0)
        thresholds = np.array(
            [models.ceilings.get(lang, np.inf) for lang in models.models]
        )
        excess = np.maximum(min_entropy[scorable] - thresholds[best_idx], 0)
        # Adjacent n-grams overlap, so only one in ``order`` counts as independent evidence.
        likelihoods = np.exp2(
            (min_entropy[scorable] - entropy) * lengths / models.order
        )
        confidence[scorable] = np.exp2(-excess) / likelihoods.sum(axis=0)
        language[scorable], rejected[scorable] = (
            np.array(list(models.models), object)[best_idx],
            excess > 0,
        )
    columns = [language, pa.array(min_entropy, mask=~scorable), confidence, rejected]
    return pa.record_batch(columns, schema=_RESULT_SCHEMA)
