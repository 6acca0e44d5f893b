"""Line deduplication using an exact set-similarity join, implemented with built-in Spark functions.

Each line is treated as a set of words, and is removed if its Jaccard similarity with any earlier
line in the corpus is at least the threshold. The join follows PPJoin (Xiao et al., 2008):

1. Deduplicate identical sets, keeping the first line, and order words by how many sets contain them.
2. Apply the prefix filter: two sets can match only if they share one of their rarest words.
3. Apply the length and bitmap filters inside the join, which prunes nearly all candidate pairs.
4. Re-read the lines that still have a candidate, and verify the pairs that pass the positional filter.

The filters have no false negatives. Words are compared by 64-bit hashes, and whole sets by 128-bit hashes.
"""

import math
from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.workspace import broadcast_if_small, checkpoint

THRESHOLD = 0.8
# Words are counted per hash slot. Collisions overestimate a word's frequency, which only affects performance.
SLOT_BITS = 18
# A counting task emits a row per slot however small its input, so coalesce this many partitions per task.
PARTITIONS_PER_COUNT = 2
# Lines with this many words saturate a 64-bit bitmap. They get a second bitmap and must share two prefix words.
LONG_LINE_WORDS = 80
DOCUMENT_KEY = ["text_hash", "id", "has_id"]
SET_KEY = ["set_id", "set_check"]
SET_SUMMARY = ["set_id", "size", "bitmap", "half_bitmap"]
# Join keys with more entries are salted into tiles. Skew is detected by sampling, which only affects the plan.
ENTRIES_PER_TILE = 4096
SAMPLE_ONE_IN = 64
# Each verification pass grows the pool of sets that unmatched lines are compared against by this factor.
PARTNER_GROWTH = 32
# The ASCII whitespace that separates words within a line.
BLANKS = " \t\x0b\f\r"
# Floating-point tolerance, so pairs whose similarity is exactly the threshold are not dropped.
SLACK = 1e-9

# Spark config overrides for the similarity join. They do not affect results.
JOB_SETTINGS = {
    # Delete each action's shuffle files when it ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Size the hash aggregate's fast hash map to fit all slots.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": str(SLOT_BITS + 1),
}


def _with_isolated_session(df: DataFrame) -> DataFrame:
    """Return `df` in a new session with the caller's config plus `JOB_SETTINGS`, so other jobs are unaffected."""
    spark = df.sparkSession
    isolated_session = df.sparkSession.newSession()
    view = f"lines_{uuid4().hex}"
    for name, value in (
        spark.conf.getAll | JOB_SETTINGS
    ).items() - isolated_session.conf.getAll.items():
        isolated_session.conf.set(name, value)
    df.createGlobalTempView(view)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view)


def _normalize_whitespace(text: Column) -> Column:
    """Replace each character in `BLANKS` with a space, since splitting on a space needs no regex."""
    has_other_whitespace = reduce(or_, [text.contains(char) for char in BLANKS[1:]])
    return F.when(
        has_other_whitespace, F.regexp_replace(text, f"[{BLANKS[1:]}]", " ")
    ).otherwise(text)


def _bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with only bit `number % 64` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number)


def with_word_sets(lines: DataFrame) -> DataFrame:
    """Replace each space-separated `line` with its distinct word hashes (`words`) and an order-independent `SET_KEY`.

    Set equality uses both key columns. The filters need only `set_id`.
    """
    hashes = F.transform(F.split("line", " "), lambda word: F.xxhash64(word))
    words = F.array_remove(F.array_distinct(hashes), F.xxhash64(F.lit("")))
    return (
        lines.withColumn("words", F.sort_array(words))
        .withColumns({name: F.xxhash64(F.lit(name), "words") for name in SET_KEY})
        .drop("line")
    )


def compute_rarity_masks(sets: DataFrame) -> DataFrame:
    """Return a single row with an array of masks, one per slot. A word's slot is the top bits of its hash.

    XORing a hash with its mask replaces the top byte with the slot's log-scaled frequency across all sets.
    """
    spark = sets.sparkSession
    n_tasks = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // PARTITIONS_PER_COUNT
    )
    counts = (
        sets.coalesce(max(n_tasks, spark.sparkContext.defaultParallelism))
        .select(F.explode("words").alias("word"))
        .groupBy(F.shiftrightunsigned("word", 64 - SLOT_BITS).alias("slot"))
        .count()
    )
    log_frequency = F.floor(2 * F.log2(F.coalesce("count", F.lit(1))))
    mask = log_frequency.bitwiseXOR(F.shiftright("slot", SLOT_BITS - 8))
    slot_masks = F.sort_array(F.collect_list(F.shiftleft("slot", 8) + mask))
    slots = spark.range(1 << SLOT_BITS).toDF("slot")
    return slots.join(counts, "slot", "left").agg(
        F.transform(slot_masks, lambda entry: F.shiftleft(entry, 56))
    )


def summarise_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Replace each set's `words` with the filter inputs: its `size`, bitmaps and a `prefix` of its rarest words."""

    def to_sort_key(word: Column) -> Column:
        # Masks are never null. The coalesce makes them non-nullable so Spark can sort the words as primitives.
        return word.bitwiseXOR(
            F.coalesce(
                F.col("masks")[F.shiftrightunsigned(word, 64 - SLOT_BITS)], F.lit(0)
            )
        )

    def get_bit_index(word: Column) -> Column:
        return word.bitwiseAND(F.lit(63).cast("long")).cast("int")

    def toggle_bit(bitmap: Column, word: Column) -> Column:
        return bitmap.bitwiseXOR(_bit_mask(get_bit_index(word)))

    def toggle_bit_if_negative(bitmap: Column, word: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function(
                "shiftleft", F.shiftrightunsigned(word, 63), get_bit_index(word)
            )
        )

    size = F.size("words")
    empty_bitmap = F.lit(0).cast("long")
    half_bitmap = F.when(
        size >= LONG_LINE_WORDS,
        F.aggregate("words", empty_bitmap, toggle_bit_if_negative),
    )
    prefix_length = (
        size - F.ceil(threshold * size - SLACK).cast("int") + _min_prefix_overlap(size)
    )
    # A scalar subquery ships the mask table to each task once, so lookups are local.
    return sets.withColumn("masks", compute_rarity_masks(sets).scalar()).select(
        "place",
        *SET_KEY,
        size.alias("size"),
        F.aggregate("words", empty_bitmap, toggle_bit).alias("bitmap"),
        half_bitmap.alias("half_bitmap"),
        F.slice(
            F.sort_array(F.transform("words", to_sort_key)), 1, prefix_length
        ).alias("prefix"),
    )


def _min_prefix_overlap(size: Column) -> Column:
    """Return how many words two prefixes must share. Extending a prefix by one word guarantees one more shared word."""
    return F.when(size >= LONG_LINE_WORDS, 2).otherwise(1)


def _is_candidate_pair(threshold: float) -> Column:
    """Build the join condition: entries `a` and `b` share a word, and their sets pass the length and bitmap filters."""
    a_size, b_size = F.col("a.size"), F.col("b.size")
    length_filter = (
        F.least(a_size, b_size) >= threshold * F.greatest(a_size, b_size) - SLACK
    )

    # Each differing bit implies a word that is in only one of the sets (Sandes et al., 2020).
    max_distance = (a_size + b_size) * ((1 - threshold) / (1 + threshold)) + SLACK
    bitmap_diff = F.col("a.bitmap").bitwiseXOR(F.col("b.bitmap"))
    half_diff = F.coalesce(
        F.col("a.half_bitmap").bitwiseXOR(F.col("b.half_bitmap")), F.lit(0)
    )
    bitmap_filter = F.bit_count(bitmap_diff) <= max_distance
    half_bitmap_filter = (
        F.bit_count(half_diff) + F.bit_count(bitmap_diff.bitwiseXOR(half_diff))
        <= max_distance
    )

    is_other_set = F.col("a.set_id") != F.col("b.set_id")
    return (
        (F.col("a.word") == F.col("b.word"))
        & bitmap_filter
        & half_bitmap_filter
        & length_filter
        & is_other_set
    )


def find_crowded_keys(sample: DataFrame) -> DataFrame | None:
    """Estimate skewed join keys (`word`) and their salt counts (`n_tiles`) from a sample; None if there is no skew.

    `n_tiles` is capped at the number of shuffle partitions, since more would add no parallelism.
    """
    n_partitions = int(sample.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = F.least(
        F.ceil(F.count("*") * (SAMPLE_ONE_IN / ENTRIES_PER_TILE)), F.lit(n_partitions)
    ).cast("int")
    skewed_keys = broadcast_if_small(
        sample.groupBy("word")
        .agg(n_salts.alias("n_tiles"))
        .filter(F.col("n_tiles") > 1)
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def salted_semi_join(
    left: DataFrame, right: DataFrame, skewed_keys: DataFrame | None, condition: Column
):
    """Semi-join `left` to `right`. For skewed keys, each left row gets one salt and right rows get every salt."""
    if skewed_keys is None:
        return left.alias("a").join(right.alias("b"), condition, "left_semi")
    n_salts = F.coalesce("n_tiles", F.lit(1))
    left = left.join(skewed_keys, "word", "left").withColumn(
        "tile", F.pmod(F.hash("set_id"), n_salts)
    )
    right = right.join(skewed_keys, "word", "left").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    is_same_salt = F.col("a.tile") == F.col("b.tile")
    matched = left.alias("a").join(
        right.alias("b"), condition & is_same_salt, "left_semi"
    )
    return matched.select(*SET_SUMMARY, "word")


def find_candidate_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Return the `set_id` of every set with a prefix entry that may match an entry of another set.

    A semi-join stops at an entry's first candidate, so large near-duplicate clusters are never expanded into pairs.
    """
    # A pair's required overlap lies in a narrow range known from either entry. Its log2 bucket (`octave`) is part of
    # the join key, so lines of very different length are never compared. A short key sorts faster and loses no matches.
    size, octave = F.col("size"), F.col("octave")
    octaves = F.sequence(
        F.floor(F.log2(threshold * size - SLACK)), F.floor(F.log2(size + SLACK))
    )

    def get_prefix_length(overlap: Column) -> Column:
        """Return the prefix length needed to find any set that shares `overlap` words with this one."""
        return size - F.ceil(overlap - SLACK).cast("int") + _min_prefix_overlap(size)

    def explode_prefix(words: Column, df: DataFrame = sets) -> DataFrame:
        return (
            # A set too small to stay similar after adding one word can only match itself.
            df.filter(size >= threshold * (size + 1) - SLACK)
            .withColumn("octave", F.explode(octaves))
            .withColumn("word", F.explode(words))
            .select(
                *SET_SUMMARY,
                F.shiftrightunsigned(F.hash("word", "octave"), 1).alias("word"),
            )
        )

    # The smaller set of a matching pair shares a word from the head of its prefix, so no tail-to-tail join is
    # needed. This avoids comparing the many lines of one template, whose common words sort into the tail.
    overlap_as_smaller = size * (2 * threshold / (1 + threshold))
    n_head = F.when(
        2 ** (octave + 1) >= overlap_as_smaller - SLACK,
        get_prefix_length(overlap_as_smaller),
    ).otherwise(0)
    octave_prefix = F.slice("prefix", 1, get_prefix_length(2**octave))
    head_entries = explode_prefix(F.slice(octave_prefix, 1, n_head))
    condition = _is_candidate_pair(threshold)
    sampled = sets.filter(F.pmod("set_id", F.lit(SAMPLE_ONE_IN)) == 0)
    skewed_keys = find_crowded_keys(
        explode_prefix(F.slice(octave_prefix, 1, n_head), sampled)
    )
    # Both uses of the tail candidates reuse this aggregate's shuffle, so their join runs once.
    tail_candidates = (
        salted_semi_join(
            explode_prefix(F.slice(octave_prefix, n_head + 1, size)),
            head_entries,
            skewed_keys,
            condition,
        )
        .groupBy(SET_SUMMARY)
        .agg(F.collect_list("word").alias("words"))
        .select(*SET_SUMMARY, F.explode("words").alias("word"))
    )
    head_to_head = salted_semi_join(head_entries, head_entries, skewed_keys, condition)
    head_to_tail = salted_semi_join(
        head_entries, tail_candidates.hint("shuffle_hash"), skewed_keys, condition
    )
    return (
        head_to_head.unionByName(head_to_tail)
        .unionByName(tail_candidates)
        .select("set_id")
        .distinct()
    )


def find_later_matches(
    sets: DataFrame, word_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the `place` of each summarised set similar to an earlier one, verified using `words` in `word_sets`.

    One match is enough to mark a duplicate, so lines are compared against growing batches of sets until
    all are covered, and matched lines skip later passes. In a cluster of a million near-duplicates, each is
    compared with only a few dozen others, while a line with no match is compared with every candidate.
    """

    def explode_prefix(df: DataFrame) -> DataFrame:
        prefix = F.col("prefix")
        position = F.col("position")
        return (
            df.select(
                *SET_SUMMARY,
                "set_check",
                "place",
                "prefix",
                F.posexplode("prefix").alias("position", "word"),
            )
            .withColumn(
                "words_before",
                F.when(
                    position >= 2,
                    F.xxhash64(prefix[position - 1], prefix[position - 2]),
                ),
            )
            .drop("prefix")
        )

    max_entries_per_word = (
        explode_prefix(sets).groupBy("word").count().agg(F.max("count")).first()[0] or 1
    )
    n_passes = max(1, math.ceil(math.log(max_entries_per_word, PARTNER_GROWTH)))

    a_size, b_size = F.col("a.size"), F.col("b.size")
    min_size = F.least(a_size, b_size)
    n_remaining = F.least(a_size - F.col("a.position"), b_size - F.col("b.position"))
    max_overlap = n_remaining + _min_prefix_overlap(min_size) - 1
    position_filter = (
        max_overlap >= (a_size + b_size) * (threshold / (1 + threshold)) - SLACK
    )
    # If two sets also share the two preceding words, they already have enough prefix matches to be verified.
    is_needed = F.coalesce(
        F.col("a.words_before") != F.col("b.words_before"), F.lit(True)
    )
    is_candidate = (
        _is_candidate_pair(threshold)
        & position_filter
        & is_needed
        & (F.col("b.place") < F.col("a.place"))
    )
    overlap = F.size(F.array_intersect("words", "other_words"))
    total_size = F.size("words") + F.size("other_words")
    bucket = F.pmod("set_id", F.lit(PARTNER_GROWTH ** (n_passes - 1)))

    unmatched = sets
    for bucket_limit in (PARTNER_GROWTH**i for i in range(n_passes)):
        is_in_batch = (bucket >= bucket_limit // PARTNER_GROWTH) & (
            bucket < bucket_limit
        )
        batch_word_sets = (
            word_sets.filter(is_in_batch)
            .select("set_id", "words")
            .toDF("other_id", "other_words")
        )
        newly_matched = (
            explode_prefix(unmatched)
            .alias("a")
            .join(explode_prefix(sets.filter(is_in_batch)).alias("b"), is_candidate)
            .groupBy(
                "a.set_id",
                "a.set_check",
                F.col("b.set_id").alias("other_id"),
                min_size.alias("smaller"),
            )
            .count()
            .filter(F.col("count") >= _min_prefix_overlap(F.col("smaller")))
            .join(batch_word_sets, "other_id")
            .join(word_sets, SET_KEY)
            .filter(overlap >= total_size * (threshold / (1 + threshold)) - SLACK)
            .select(SET_KEY)
            .distinct()
        )
        unmatched = checkpoint(unmatched.join(newly_matched, SET_KEY, "left_anti"))
    return sets.join(unmatched, SET_KEY, "left_anti").select("place")


def remove_repeated_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Remove lines from each `text` that are duplicates or near-duplicates of an earlier line.

    Returns all rows and columns of `docs`, and sets `n_removed_lines`. Lines are ordered by `doc_id`
    (nulls first), then by line number. The earlier line may be in the same document, and may itself be
    removed. Blank lines are always kept, and a null text stays null. Rows with the same id and text are
    treated as one document and get the same result; other rows that share an id are ordered by text hash.
    """
    if not 0.1 <= threshold <= 1:
        raise ValueError("The threshold must be from 0.1 to 1.")
    doc_key = {
        "has_id": F.isnotnull("doc_id"),
        "id": F.coalesce("doc_id", F.lit(0)),
        "text_hash": F.xxhash64("text"),
    }
    texts = _with_isolated_session(docs.select("doc_id", "text").withColumns(doc_key))
    line_position = F.struct(*doc_key, "line_no").alias("place")
    normalized_lines = F.transform(F.split("text", "\n"), _normalize_whitespace)

    lines = (
        texts.select(*doc_key, F.posexplode(normalized_lines).alias("line_no", "line"))
        .filter(F.trim("line") != "")
        .select(line_position, "line")
    )
    # The word count and the summaries both reuse this aggregate's shuffle, so the texts are tokenized once.
    first_occurrences = (
        with_word_sets(lines)
        .groupBy(SET_KEY)
        .agg(F.min(F.struct("place", "words")).alias("first"))
        .select(*SET_KEY, "first.*")
    )
    distinct_sets = checkpoint(summarise_sets(first_occurrences, threshold))

    # Storing every set's words would take as much space as the corpus, so re-read only the candidate lines.
    candidate_ids = checkpoint(find_candidate_sets(distinct_sets, threshold)).hint(
        "shuffle_hash"
    )
    candidates = checkpoint(
        distinct_sets.join(candidate_ids, "set_id", "left_semi").hint("rebalance")
    )
    candidate_lines = (
        candidates.select("place.*")
        .groupBy(DOCUMENT_KEY)
        .agg(F.collect_list("line_no").alias("line_nos"))
        .hint("shuffle_hash")
        .join(texts, DOCUMENT_KEY)
        .select("line_nos", F.split("text", "\n").alias("lines"))
        .select(
            F.explode(
                F.transform("line_nos", lambda line_no: F.col("lines")[line_no])
            ).alias("line")
        )
        .select(_normalize_whitespace(F.col("line")).alias("line"))
        .distinct()
    )
    near_duplicates = find_later_matches(
        candidates, checkpoint(with_word_sets(candidate_lines)), threshold
    )

    # Build a bitmap of lines to keep, in 64-bit chunks. Near-duplicates appear twice, so XOR clears their bits.
    keep_bitmaps = (
        distinct_sets.select("place.*")
        .unionByName(near_duplicates.select("place.*"))
        .groupBy(*DOCUMENT_KEY, F.shiftright("line_no", 6).alias("part"))
        .agg(F.bit_xor(_bit_mask(F.col("line_no"))).alias("bits"))
        .groupBy(DOCUMENT_KEY)
        .agg(F.map_from_entries(F.collect_list(F.struct("part", "bits"))).alias("kept"))
    )

    def should_keep_line(line: Column, line_no: Column) -> Column:
        bits = F.try_element_at("kept", F.shiftright(line_no, 6))
        return (bits.bitwiseAND(_bit_mask(line_no)) != 0) | (
            F.ltrim(line, F.lit(BLANKS)) == ""
        )

    cleaned_row = F.col("row").withField("text", F.array_join("staying", "\n"))
    n_removed = F.coalesce(F.array_size("lines") - F.array_size("staying"), F.lit(0))
    return (
        docs.select("doc_id", "text", F.struct("*").alias("row"))
        .withColumns(doc_key)
        # Use a shuffle hash join to avoid sorting the texts.
        .join(keep_bitmaps.hint("shuffle_hash"), DOCUMENT_KEY, "left")
        .withColumn("lines", F.split("row.text", "\n"))
        .withColumn("staying", F.filter("lines", should_keep_line))
        .select(cleaned_row.withField("n_removed_lines", n_removed).alias("row"))
        .select("row.*")
    )


def deduplicated_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every document's text with duplicates and near-duplicates of earlier lines removed."""
    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    return remove_repeated_lines(docs.select("doc_id", "text"))
