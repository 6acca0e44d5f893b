"""Toxicity scoring that is robust to leetspeak, spaced-out letters and elongated words.

Obfuscation is modelled as a noisy channel. The candidate decodings of each character form a lattice,
and Viterbi decoding selects the most likely path under the channel model and a character language
model of the corpus. Spans that look obfuscated are excluded when fitting the language model, so it
doesn't learn them as words. The deobfuscated text is then scored by the density of its *cues*: words
and word prefixes that are much more frequent in texts labelled toxic.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.batches import (
    HASH_FACTOR,
    character_class,
    code_points,
    normalized_code_points,
    ngram_buckets,
    split_words,
    iter_text_slices,
)
from gatelag.llm.supervision import Calibration, fit_calibration, sample_labelled
from gatelag.workspace import checkpoint

# Letters that each digit or symbol can represent, and separators that can be inserted between letters.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "g",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{"!": "i", "$": "s", "+": "t", "@": "a", "|": "il"},
}
SEPARATORS = " *-._"
# Channel costs, as negative log probabilities. Leaving a character unchanged has zero cost.
SUBSTITUTION_COST = 1.5
SEPARATOR_COST = 0.7
ELONGATION_COST = 0.7
DOUBLING_COST = 4.0
MAX_GAP_SEPARATORS = 3
# Decode a doubled letter or a space between words only if removing it raises the local n-gram count by this factor.
MIN_GAIN = 8.0
# Longer spans are decoded in chunks of this length and are not cached.
MAX_SPAN = 64

MODEL_ORDER = 5
MODEL_BITS = 21
# Interpolation weight given to the next lower n-gram order.
BACKOFF = 0.1
CACHE_ENTRIES = 200_000

MAX_DOCS_PER_CLASS = 20_000
MAX_BYTES_PER_CLASS = 96 << 20
N_FOLDS = 4
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
# Minimum toxic-to-clean frequency ratio for a cue, after lowering its toxic count by STANDARD_ERRORS standard errors.
MIN_LIFT = 10.0
STANDARD_ERRORS = 1.5
# Smoothing term added to the word count, so one cue in a very short text doesn't produce a high density.
PRIOR_WORDS = 50
TOXICITY_THRESHOLD = 0.7
FEATURES = ["density", "amount"]
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """Broadcast corpus n-gram counts, a (`cue`, `weight`) table, and the probability calibration."""

    ngram_counts: Broadcast
    cues: pa.Table
    calibration: Calibration


def _mask_to_spans(mask: np.ndarray) -> np.ndarray:
    """Return the [start, end) offsets of each run of True values. The mask must start and end with False."""
    return (np.flatnonzero(np.diff(mask)) + 1).reshape(-1, 2)


def _spans_to_mask(spans: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any span. Intended for a small number of spans."""
    starts = spans[:, 0]
    sizes = spans[:, 1] - spans[:, 0]
    mask = np.zeros(length, bool)
    mask[
        np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    ] = True
    return mask


def find_obfuscated_spans(
    points: np.ndarray, starts: np.ndarray, ngram_counts: np.ndarray | None = None
) -> np.ndarray:
    """Return the [start, end) offsets of likely obfuscated spans, given `code_points` output for lower-cased texts.

    A span is flagged if it has a homoglyph next to a letter, the same letter three times in a row, a punctuation
    separator inside a word, or three spaced-out characters. Doubled letters and single spaces are usually legitimate,
    so they are flagged only if `ngram_counts` is provided and shows that the text is much more likely without them.
    """
    is_letter = character_class(np.char.isalpha)[points]
    ascii_points = np.minimum(points, 127).astype(np.uint8)
    is_homoglyph, is_separator, is_punct = (
        np.isin(np.arange(128), list(map(ord, characters)))[ascii_points]
        for characters in (HOMOGLYPHS, SEPARATORS, SEPARATORS.strip())
    )
    is_separator[starts] = is_separator[starts - 1] = False
    in_word = is_letter | is_homoglyph
    after_letter = np.roll(is_letter, 1)
    before_letter = np.roll(is_letter, -1)
    is_doubled = is_letter & (points == np.roll(points, 1))
    is_leet = is_homoglyph & (before_letter | after_letter & (points != ord("!")))
    is_flagged = is_leet | is_doubled & np.roll(is_doubled, 1)

    # A gap is a short run of separators that can be included in a span.
    is_isolated = in_word & ~np.roll(in_word, 1) & ~np.roll(in_word, -1)
    separator_runs = _mask_to_spans(is_separator)
    left = separator_runs[:, 0] - 1
    right = separator_runs[:, 1]
    is_gap = (right - left <= MAX_GAP_SEPARATORS + 1) & in_word[left] & in_word[right]
    is_spaced_out = is_gap & is_isolated[left] & is_isolated[right]
    is_intraword = (
        is_gap
        & is_punct[left + 1]
        & is_punct[right - 1]
        & (is_letter[left] | is_letter[right])
    )
    is_flagged[
        left[1:][is_spaced_out[1:] & is_spaced_out[:-1] & (left[1:] == right[:-1])]
    ] = True
    is_flagged[left[is_intraword]] = True
    in_span = in_word | _spans_to_mask(
        separator_runs[is_spaced_out | is_intraword], len(points)
    )

    if ngram_counts is not None:
        positions = np.flatnonzero(
            is_doubled | is_separator & after_letter & before_letter
        )
        context = {
            offset: points.take(positions + offset, mode="clip")
            for offset in range(-3, 4)
        }

        def get_counts(*offsets: int) -> np.ndarray:
            hashes = np.zeros(len(positions), np.uint64)
            for offset in offsets:
                hashes = (hashes + context[offset]) * np.uint64(HASH_FACTOR)
            return ngram_counts[(hashes >> (64 - MODEL_BITS)).view(np.int64)]

        n_edited = np.minimum(get_counts(-3, -2, -1, 1, 2), get_counts(-2, -1, 1, 2, 3))
        n_original = np.minimum(
            get_counts(-3, -2, -1, 0, 1), get_counts(-1, 0, 1, 2, 3)
        )
        flagged = positions[
            n_edited
            > MIN_GAIN
            * np.maximum(np.minimum(n_original, get_counts(-2, -1, 0, 1, 2)), 1)
        ]
        is_flagged[flagged] = in_span[flagged] = True

    spans = _mask_to_spans(in_span)
    return spans[
        np.unique(
            np.searchsorted(spans[:, 0], np.flatnonzero(is_flagged), side="right") - 1
        )
    ]


def fit_character_model(docs: DataFrame) -> Broadcast:
    """Count the lower-cased character n-grams of all texts in a fixed-size hash table, and broadcast it.

    N-grams that end inside or just after a likely obfuscated span are excluded.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << MODEL_BITS, np.int64)
        for _, texts in iter_text_slices(batches, SLICE_BYTES // 16):
            points, starts = code_points(pc.utf8_lower(texts))
            excluded_spans = np.minimum(
                find_obfuscated_spans(points, starts) + [0, MODEL_ORDER - 1],
                len(points),
            )
            is_included = ~_spans_to_mask(excluded_spans, len(points))
            for buckets in ngram_buckets(points, starts, MODEL_ORDER, MODEL_BITS):
                np.add.at(totals, buckets[is_included], 1)
        nonzero_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": totals[nonzero_buckets]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_ngrams, "bucket long, count long"
    )
    bucket_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(1 << MODEL_BITS, np.float32)
    counts[bucket_counts["bucket"].to_numpy()] = bucket_counts["count"].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(counts)


def build_lattice(span: str) -> Iterator[list[tuple[str, float]]]:
    """Yield the (decoded character, channel cost) candidates for each character. An empty string is a deletion."""
    for i, char in enumerate(span):
        candidates = [
            (char, 0.0),
            *[(letter, SUBSTITUTION_COST) for letter in HOMOGLYPHS.get(char, "")],
        ]
        if char in SEPARATORS:
            candidates += [
                ("", SEPARATOR_COST),
                *[(" ", SEPARATOR_COST)] * (char != " "),
            ]
        elif i and char == span[i - 1]:
            candidates.append(
                (
                    "",
                    (
                        ELONGATION_COST
                        if char * 3 in span[max(i - 2, 0) : i + 2]
                        else DOUBLING_COST
                    ),
                )
            )
        yield candidates


class Decoder:
    """Viterbi decoder over the character language model, with LRU caches for n-gram scores and decoded spans."""

    def __init__(self, ngram_counts: np.ndarray):
        self.ngram_counts = ngram_counts
        self._n_characters = float(ngram_counts.sum(dtype=np.float64)) / MODEL_ORDER
        self.surprise: Callable[[str], float] = lru_cache(CACHE_ENTRIES)(self._surprise)
        self._decode_cached: Callable[[str], str] = lru_cache(CACHE_ENTRIES)(
            self._decode
        )

    def decode(self, span: str) -> str:
        """Return the most likely decoding of a span. Long spans are decoded in chunks to bound memory use."""
        if len(span) <= MAX_SPAN:
            return self._decode_cached(span)
        return "".join(
            self._decode(span[start : start + MAX_SPAN])
            for start in range(0, len(span), MAX_SPAN)
        )

    def _count(self, ngram: str) -> float:
        hash_value = 0
        for char in ngram:
            hash_value = (hash_value + ord(char)) * HASH_FACTOR % (1 << 64)
        return self.ngram_counts.item(hash_value >> (64 - MODEL_BITS))

    def _surprise(self, ngram: str) -> float:
        """Return the negative log probability of the last character given its context, interpolated over all orders."""
        probability = (self._count(ngram[-1]) + 1) / (self._n_characters + 256)
        for start in reversed(range(len(ngram) - 1)):
            if not (context_count := self._count(ngram[start:-1])):
                break
            probability = (1 - BACKOFF) * min(
                self._count(ngram[start:]) / context_count, 1
            ) + BACKOFF * probability
        return -math.log(probability)

    def _decode(self, span: str) -> str:
        # Each state is the last MODEL_ORDER - 1 decoded characters and stores its lowest-cost path as a linked list.
        states = {" ": (0.0, None)}
        for candidates in build_lattice(span):
            next_states = {}
            for context, (cost, path) in states.items():
                for char, channel_cost in candidates:
                    total_cost = (
                        cost
                        + channel_cost
                        + (self.surprise(context + char) if char else 0.0)
                    )
                    state = (context + char)[1 - MODEL_ORDER :]
                    if state not in next_states or total_cost < next_states[state][0]:
                        next_states[state] = (total_cost, (char, path))
            states = next_states
        _, path = states[
            min(
                states,
                key=lambda context: states[context][0] + self.surprise(context + " "),
            )
        ]
        reversed_chars = []
        while path:
            char, path = path
            reversed_chars.append(char)
        return "".join(reversed(reversed_chars))


def deobfuscate_texts(texts: pa.Array, decoder: Decoder) -> pa.Array:
    """Lower-case the texts and decode each likely obfuscated span, leaving the rest unchanged."""
    texts = pc.utf8_lower(texts)
    points, starts = code_points(texts)
    spans = find_obfuscated_spans(points, starts, decoder.ngram_counts)

    decoded_texts = []
    for text, start, text_spans in zip(
        texts.to_pylist(),
        starts,
        np.split(spans, np.searchsorted(spans[:, 0], starts[1:])),
    ):
        parts, prev_end = [], 0
        for span_start, span_end in (text_spans - start - 1).tolist():
            parts += [
                text[prev_end:span_start],
                decoder.decode(text[span_start:span_end]),
            ]
            prev_end = span_end
        decoded_texts.append("".join([*parts, text[prev_end:]]))
    return pa.array(decoded_texts, pa.string())


def normalize_words(texts: pa.Array) -> pa.Array:
    """Normalize each text to alphabetic words separated by single spaces, collapsing consecutive repeated letters.

    The character model treats a frequent doubled-letter spelling as a valid word, but it should match the same cue.
    """
    points, starts = normalized_code_points(texts)
    keep_mask = (points != np.roll(points, 1)) | (points == ord(" "))
    points, starts = points[keep_mask], np.searchsorted(
        np.flatnonzero(keep_mask), starts
    )
    joined = points.astype("<u4").tobytes().decode("utf-32-le")
    return pa.array(
        [
            joined[start + 1 : end - 1]
            for start, end in zip(starts, [*starts[1:], len(joined)])
        ]
    )


def deobfuscate(docs: DataFrame, ngram_counts: Broadcast) -> DataFrame:
    """Return each row's `doc_id` and deobfuscated, lower-cased text as `restored`. Null text becomes empty."""

    def deobfuscate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(ngram_counts.value)
        for batch, texts in iter_text_slices(batches, SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "restored": deobfuscate_texts(texts, decoder),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        deobfuscate_batches, "doc_id long, restored string"
    )


def find_cues(sample: DataFrame) -> pa.Table:
    """Return each `cue` in a sample of normalized texts, with its overall `weight` and out-of-fold weights.

    Whole-word cues have a trailing space to distinguish them from prefixes of longer words.
    """
    word = F.concat("word", F.lit(" "))
    candidate_cues = F.array_distinct(
        F.array(word, *[F.substring(word, 1, length) for length in PREFIX_LENGTHS])
    )
    count_columns = {
        (label, fold): f"n_{label}_{fold}"
        for label in (0, 1)
        for fold in range(N_FOLDS)
    }
    count_exprs = [
        F.count_if((F.col("label") == label) & (F.col("fold") == fold)).alias(name)
        for (label, fold), name in count_columns.items()
    ]
    word_counts = checkpoint(
        sample.filter(F.col("text") != "")
        .select(
            "label",
            "fold",
            F.explode(F.array_distinct(F.split("text", " "))).alias("word"),
        )
        .groupBy("word")
        .agg(*count_exprs)
    )
    sum_exprs = [F.sum(name).alias(name) for name in count_columns.values()]
    totals = word_counts.agg(*sum_exprs).fillna(0).first()

    def compute_weight(held_out_fold: int | None) -> Column:
        columns_by_label = [
            [
                count_columns[label, fold]
                for fold in range(N_FOLDS)
                if fold != held_out_fold
            ]
            for label in (0, 1)
        ]
        clean_count, toxic_count = (
            sum(map(F.col, columns)) for columns in columns_by_label
        )
        clean_total, toxic_total = (
            sum(totals[name] for name in columns) + 1 for columns in columns_by_label
        )
        lift = (
            (toxic_count - STANDARD_ERRORS * F.sqrt(toxic_count))
            / (clean_count + 0.5)
            * (clean_total / toxic_total)
        )
        return F.least(F.log(F.greatest(lift / MIN_LIFT, F.lit(1.0))), F.lit(1.0))

    weights = {
        "weight": compute_weight(None),
        **{f"weight_{fold}": compute_weight(fold) for fold in range(N_FOLDS)},
    }
    return (
        word_counts.withColumn("cue", F.explode(candidate_cues))
        .groupBy("cue")
        .agg(*sum_exprs)
        .withColumns(weights)
        .filter(F.greatest(*weights) > 0)
        .select("cue", *weights)
        .toArrow()
    )


def compute_cue_features(
    texts: pa.Array, cues: pa.ChunkedArray, weights: pa.ChunkedArray
) -> np.ndarray:
    """Compute the cue `density` and `amount` of each normalized text, using each word's highest-weighted cue."""
    words = split_words(texts)
    padded_words = pc.binary_join_element_wise(words.distinct, "", " ")
    forms = pa.chunked_array(
        [
            padded_words,
            *[pc.utf8_slice_codeunits(padded_words, 0, n) for n in PREFIX_LENGTHS],
        ]
    )
    cue_indices = (
        pc.index_in(forms, value_set=cues.combine_chunks()).fill_null(-1).to_numpy()
    )
    word_weights = (
        np.append(weights.to_numpy(), 0.0)[cue_indices]
        .reshape(forms.num_chunks, -1)
        .max(axis=0)
    )

    # Scale term frequency sublinearly, so a repeated word contributes less than a new one.
    matches = np.flatnonzero(word_weights[words.codes])
    (text_ids, codes), counts = np.unique(
        [words.owners()[matches], words.codes[matches]], axis=1, return_counts=True
    )
    cue_scores = np.bincount(text_ids, word_weights[codes] * counts**0.75, len(texts))
    return np.column_stack(
        [
            np.sqrt(cue_scores / (np.diff(words.bounds) + PRIOR_WORDS)),
            np.log1p(cue_scores),
        ]
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_DOCS_PER_CLASS,
    max_bytes: int = MAX_BYTES_PER_CLASS,
) -> ToxicityModel:
    """Fit the character model on all texts and learn cues from `labels`, which has a 0/1 `toxic` per `doc_id`.

    Cues and calibration are fitted on a sample capped at roughly `max_docs` texts and `max_bytes` per class.
    """
    ngram_counts = fit_character_model(docs)

    def preprocess_sample(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(ngram_counts.value)
        for batch, texts in iter_text_slices(batches, SLICE_BYTES):
            yield batch.set_column(
                0, "text", normalize_words(deobfuscate_texts(texts, decoder))
            )

    sample = sample_labelled(
        docs,
        labels.select("doc_id", F.col("toxic").alias("label")),
        max_docs,
        max_bytes,
        N_FOLDS,
    )
    sample = checkpoint(
        sample.mapInArrow(
            preprocess_sample, "text string, label int, fold int, weight double"
        )
    )
    cues = find_cues(sample)

    def compute_oof_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, _ in iter_text_slices(batches, N_FOLDS * SLICE_BYTES):
            for fold in range(N_FOLDS):
                fold_batch = batch.filter(batch["fold"].to_numpy() == fold)
                features = compute_cue_features(
                    fold_batch["text"], cues["cue"], cues[f"weight_{fold}"]
                )
                yield pa.record_batch(
                    [fold_batch["label"], fold_batch["weight"], *features.T],
                    ["label", "weight", *FEATURES],
                )

    oof_features = sample.mapInArrow(
        compute_oof_features, "label int, weight double, density double, amount double"
    )
    final_cues = cues.select(["cue", "weight"]).filter(pc.field("weight") > 0)
    return ToxicityModel(
        ngram_counts, final_cues, fit_calibration(oof_features, FEATURES)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and `score`, the probability that its full deobfuscated text is toxic.

    Null or empty text scores the same as text without cues, and a model fitted without labels returns
    0.5. Null ids and duplicate rows are scored normally, only the `text` column affects the score,
    and empty input produces empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(model.ngram_counts.value)
        for batch, texts in iter_text_slices(batches, SLICE_BYTES):
            features = compute_cue_features(
                normalize_words(deobfuscate_texts(texts, decoder)),
                model.cues["cue"],
                model.cues["weight"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.calibration.probability(features),
                }
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score_batches, "doc_id long, score double"
    )


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score every document's toxicity, training on two thirds of the labels; `held_out` marks the rest."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    labels = spark.read.parquet(f"{input_dir}/labels.parquet")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_toxicity_model(docs, labels.filter(~is_held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
