"""Quality filters based on text statistics and distribution divergence, in pure Spark SQL.

Base rules reject very short or repetitive texts. The rest are compared with per-language references:
one histogram of character classes, and one of the language's most common words versus all others.
A text passes if both Jensen-Shannon distances are small for some language. If its own language is
too rare to have common words, only character classes are checked. Each row is evaluated
independently, against the references of the largest languages and of its own language.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    log2,
    map_from_arrays,
    median,
    nullif,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from retailmart.llm.bloom import split_by_keys
from retailmart.llm.columns import (
    WHITE_SPACE,
    let,
    clean_text,
    with_struct_fields,
    split_on_whitespace,
)
from retailmart.operators.frames import union_all
from retailmart.operators.joins import lookup_join
from retailmart.session import apply_defaults
from retailmart.storage.scratch import materialize, temporary_copy

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
# Lowercase and caseless letters, uppercase letters, digits, and prose punctuation. All other
# non-whitespace characters fall into one additional class.
CHARACTER_CLASSES = (
    r"\p{Ll}\p{Lo}\p{Lm}\p{M}",
    r"\p{L}",
    r"\p{N}",
    r""".,;:'"()?!¿¡\p{Pd}\p{Pi}\p{Pf}""",
)
# Total weight of a document. Its words get integer weights, so sums are order-independent.
DOCUMENT_WEIGHT = 1 << 26
# Minimum documents for the median to resist one junk document, which would otherwise match itself.
MEDIAN_DOCUMENTS = 3
UNDETERMINED = "und"
# Approximate sample size for choosing the candidate words to count individually, candidates per
# requested common word, a cap on their broadcast, and hash buckets for the remaining words.
# These affect performance only, not results.
SAMPLE_DOCUMENTS = 5000
CANDIDATES_PER_COMMON_WORD = 40
MAX_LIKELY_WORDS = 200_000
WORD_POOLS = 4096

# The last of ``shares`` covers all other words. ``shares`` and ``words`` are null for rare languages.
_REFERENCE_SCHEMA = "struct<lang string, classes array<double>, words array<string>, shares array<double>>"


@dataclass(frozen=True)
class QualityThresholds:
    """Rule thresholds. For n characters or words, the limit is ``sqrt(distance ** 2 + slack / n)``.

    The slack allows for sampling noise, which inflates the divergence of short texts.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    class_distance: float = 0.2
    class_slack: float = 30.0
    word_distance: float = 0.26
    word_slack: float = 4.0


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of a language's character classes and common words."""

    lang: str
    classes: tuple[float, ...]
    words: dict[str, float]


@dataclass(frozen=True, eq=False)
class LanguageReferences(Sequence[LanguageReference]):
    """A sequence of references for the ``largest`` languages, plus a DataFrame of all ``others``.

    ``others`` has ``lang`` and ``reference`` columns, and is None if there are no other languages.
    """

    largest: Sequence[LanguageReference]
    others: DataFrame | None = None

    def __getitem__(self, index: int) -> LanguageReference:
        return self.largest[index]

    def __len__(self) -> int:
        return len(self.largest)


def fit_references(
    docs: DataFrame,
    common_words: int = 24,
    min_documents: int = 10,
    max_languages: int = 200,
    thresholds: QualityThresholds = QualityThresholds(),
) -> LanguageReferences:
    """Fit a reference per ``lang`` from all documents with at least ``thresholds.min_words`` words.

    The fit tolerates junk: class frequencies are medians, common words must be alphabetic, and each
    group of exact and near duplicates counts as one document. A null language is treated as "und".
    A language needs ``min_documents`` such groups to get common words; any but "und" gets class
    frequencies with three. References for the ``max_languages`` largest languages with common words
    are collected to the driver, and the rest are materialized.
    """
    spark = apply_defaults(docs.sparkSession)
    cleaned = docs.select(
        _language_or_default(col("lang")).alias("lang"),
        clean_text("text").alias("text"),
    )
    key = struct("lang", xxhash64("text").alias("hash"))
    texts = with_struct_fields(cleaned, struct(key.alias("key")))

    # An exact median keeps a count per distinct value, so round the frequencies to three decimals.
    class_freqs = transform(
        _normalize_counts(_class_counts(col("words"))), lambda x: F.round(x, 3)
    )
    profiles = _with_words(texts, thresholds).select(
        "key",
        "lang",
        _minhash_group_key(col("words")).alias("family"),
        class_freqs.alias("shares"),
    )
    medians = [median(col("shares")[i]) for i in range(len(CHARACTER_CLASSES) + 1)]
    has_words = col("documents") >= min_documents
    has_classes = (col("documents") >= MEDIAN_DOCUMENTS) & (col("lang") != UNDETERMINED)
    total = coalesce(nullif(_array_sum(col("classes")), lit(0.0)), lit(1.0))
    reference = struct(
        "lang",
        transform("classes", lambda freq: freq / col("total")).alias("classes"),
        *(when(has_words, col(name)).alias(name) for name in ("words", "shares")),
    )
    with (
        temporary_copy(spark, profiles) as profiles,
        _with_group_sizes(texts, profiles) as texts,
        _most_common_words(
            texts,
            _sample_candidate_words(cleaned, profiles.count(), common_words),
            common_words,
            thresholds,
        ) as top_words,
    ):
        deduplicated = profiles.groupBy("lang", "family").agg(
            F.min("shares").alias("shares")
        )
        languages = (
            deduplicated.groupBy("lang")
            .agg(count("*").alias("documents"), array(*medians).alias("classes"))
            .filter(has_words | has_classes)
            .withColumn("total", total)
            .join(top_words, "lang", "left")
            .select("lang", "documents", reference.alias("reference"))
        )
        with temporary_copy(spark, languages) as languages:
            return _build_references(languages, max_languages)


def apply_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add counts, distances and ``kept`` for each full ``text``, overwriting same-named columns.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words`` (words in 8-grams repeated within the text).
    ``base_failed`` flags texts that are too short, including null and empty ones, or too repetitive.
    ``reference`` is the best-matching language, with its ``class_distance`` and ``word_distance``;
    ties are broken by name. These three are null if the text has no words or there are no
    references, in which case only the base rules apply. Rows are evaluated independently.

    Each text is compared with the largest languages and its own ``lang``. If that language has no
    common words, ``word_distance`` is null and only character classes are checked. A text whose
    ``lang`` is missing, null or "und" must always pass both distance checks.
    """
    has_lang_column = "lang" in map(str.lower, docs.columns)
    lang = _language_or_default(col("lang") if has_lang_column else lit(None))
    check_words = lang.isin(
        [UNDETERMINED, *(reference.lang for reference in references)]
    )
    temp_col, own_ref = f"own_{uuid.uuid4().hex}", lit(None).cast(_REFERENCE_SCHEMA)
    if isinstance(references, LanguageReferences) and references.others is not None:
        nested_df = docs.select(struct("*").alias("row"), lang.alias("lang"))
        nested_df = lookup_join(nested_df, references.others, "lang", "left")
        docs, own_ref = nested_df.select(
            "row.*", col("reference").alias(temp_col)
        ), col(temp_col)
        check_words |= own_ref.words.isNotNull()

    def evaluate(text: Column, words: Column) -> Column:
        counts = struct(
            F.size(words).cast("long").alias("n_words"),
            _class_counts(words).alias("classes"),
            _count_repeated_words(words).cast("long").alias("n_repeat_words"),
        )
        return let(
            counts,
            lambda c: let(
                find_match(words, c.classes), lambda m: build_result(text, c, m)
            ),
        )

    def find_match(words: Column, classes: Column) -> Column:
        nearest = _nearest_reference(
            words, classes, references, own_ref, check_words, thresholds
        )
        return when(F.size(words) > 0, nearest)

    def build_result(text: Column, counts: Column, nearest: Column) -> Column:
        is_repetitive = (
            100 * counts.n_repeat_words > thresholds.max_repeat_percent * counts.n_words
        )
        base_failed = (counts.n_words < thresholds.min_words) | is_repetitive
        return struct(
            counts.n_words.alias("n_words"),
            _array_sum(counts.classes).cast("long").alias("word_chars"),
            _count_characters(text, SYMBOLS).cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            counts.n_repeat_words.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & coalesce(~nearest.too_far, lit(True))).alias("kept"),
            *(
                nearest[name].alias(name)
                for name in ("reference", "class_distance", "word_distance")
            ),
        )

    fields = let(
        clean_text("text"),
        lambda text: let(split_on_whitespace(text), lambda w: evaluate(text, w)),
    )
    return with_struct_fields(docs, fields).drop(temp_col)


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two probability arrays."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    divergence = (
        _array_sum(zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p)))
        / 2
    )
    return sqrt(greatest(divergence, lit(0.0)))


def _language_or_default(label: Column) -> Column:
    return coalesce(label.cast("string"), lit(UNDETERMINED))


def _minhash_group_key(words: Column) -> Column:
    """Combine two word-bigram MinHashes into a key shared by exact and most near duplicates."""
    return let(_pair_hashes(words, 1), lambda h: xxhash64(array_min(h), array_max(h)))


def _pair_hashes(items: Column, distance: int) -> Column:
    shifted = F.slice(items, distance + 1, F.size(items))
    return zip_with(items, shifted, lambda left, right: xxhash64(left, right))


@contextmanager
def _with_group_sizes(texts: DataFrame, profiles: DataFrame) -> Iterator[DataFrame]:
    """Add ``members``, the size of each text's duplicate group, looked up by key in ``profiles``.

    Almost all texts without duplicates bypass the shuffle.
    """
    group_cols = ["lang", "family"]
    sizes = (
        profiles.groupBy(group_cols)
        .agg(count("*").alias("members"))
        .filter("members > 1")
    )
    duplicates = (
        lookup_join(profiles, sizes, group_cols).select("key", "members").distinct()
    )
    with temporary_copy(texts.sparkSession, duplicates) as duplicates:
        candidates, unmatched = split_by_keys(texts, duplicates)
        yield union_all(
            [lookup_join(candidates, duplicates, "key", "left"), unmatched]
        ).fillna(1, "members")


def _with_words(texts: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Add a ``words`` column and filter out texts below the minimum word count."""
    texts = with_struct_fields(
        texts, struct(split_on_whitespace(col("text")).alias("words"))
    )
    return texts.filter(F.size("words") >= max(thresholds.min_words, 1))


def _sample_candidate_words(texts: DataFrame, documents: int, top_k: int) -> DataFrame:
    """Sample the texts to find candidates for each language's most common words."""
    sample = texts.sample(min(SAMPLE_DOCUMENTS / max(documents, 1), 1.0), seed=0)
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    return (
        sample.select("lang", explode(split_on_whitespace(col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= CANDIDATES_PER_COMMON_WORD * top_k)
        .orderBy("rank", "lang")
        .limit(MAX_LIKELY_WORDS)
        .select("word")
        .distinct()
    )


@contextmanager
def _most_common_words(
    texts: DataFrame, candidates: DataFrame, top_k: int, thresholds: QualityThresholds
) -> Iterator[DataFrame]:
    """Yield each language's top ``words`` and their mean per-document ``shares``, plus the remainder.

    Only ``candidates`` are aggregated individually; other words are hashed into buckets, so task
    state does not grow with the vocabulary. A bucket's weight is an upper bound for each word in it,
    so the result is exact if every bucket weighs less than the k-th word. Languages that fail this
    check are recounted without bucketing.
    """
    spark = texts.sparkSession
    candidates = broadcast(candidates.withColumn("is_likely", lit(True)))
    is_tracked = isnotnull("is_likely") | (col("word") == "")
    word = when(is_tracked, col("word")).alias("word")
    bucket = when(~is_tracked, pmod(F.hash("word"), lit(WORD_POOLS))).alias("pool")
    weight = F.sum("weight").alias("weight")
    weights = _weighted_words(texts, thresholds).join(candidates, "word", "left")
    with temporary_copy(
        spark, weights.groupBy("lang", word, bucket).agg(weight)
    ) as weights:
        top_words = _top_words_by_weight(weights, top_k)
        bucket_max = (
            weights.filter("pool IS NOT NULL")
            .groupBy("lang")
            .agg(F.max("weight").alias("most"))
        )
        cutoff = zeroifnull(get("ranked", top_k).weight)
        to_recount = (
            bucket_max.join(top_words, "lang", "left")
            .filter(col("most") >= cutoff)
            .select("lang")
        )
        with temporary_copy(spark, to_recount) as to_recount:
            if not to_recount.isEmpty():
                occurrences = _weighted_words(
                    lookup_join(texts, to_recount, "lang", "left_semi"), thresholds
                )
                recounted = _top_words_by_weight(
                    occurrences.groupBy("lang", "word").agg(weight), top_k
                )
                top_words = top_words.join(to_recount, "lang", "left_anti").unionByName(
                    recounted
                )
            total = col("ranked")[0].weight
            common = F.slice("ranked", 2, top_k)
            freqs = transform(common.weight, lambda word_weight: word_weight / total)
            freqs = array_append(freqs, greatest(1.0 - _array_sum(freqs), lit(0.0)))
            yield top_words.select(
                "lang", common.word.alias("words"), freqs.alias("shares")
            )


def _weighted_words(texts: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Explode texts into one row per ``word`` occurrence, with its ``lang`` and ``weight``."""
    weight = F.round(DOCUMENT_WEIGHT / F.size("words") / col("members"))
    # An empty-string sentinel carries the full document weight, so it ranks first and gives the total.
    multiplier = when(col("word") == "", col("n_words")).otherwise(1)
    return (
        _with_words(texts, thresholds)
        .withColumns({"weight": weight.cast("long"), "n_words": F.size("words")})
        .withColumn("word", explode(array_append("words", "")))
        .select("lang", "word", (col("weight") * multiplier).alias("weight"))
    )


def _top_words_by_weight(weights: DataFrame, top_k: int) -> DataFrame:
    """Return each language's empty-string sentinel and ``top_k`` alphabetic words as ``ranked``."""
    # Depending on the aggregated weight prevents pushdown, which would run the regex per occurrence.
    is_alphabetic = when(col("weight") > 0, col("word")).rlike(r"^[\p{L}\p{M}]*\z")
    rank_window = Window.partitionBy("lang").orderBy(desc("weight"), "word")
    return (
        weights.filter(is_alphabetic)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_k + 1)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("rank", "word", "weight"))).alias("ranked"))
    )


def _build_references(languages: DataFrame, max_languages: int) -> LanguageReferences:
    by_size = languages.filter("reference.words IS NOT NULL").orderBy(
        desc("documents"), "lang"
    )
    largest = [
        LanguageReference(lang, tuple(classes), dict(zip(words, freqs)))
        for lang, classes, words, freqs in by_size.limit(max_languages)
        .select("reference.*")
        .collect()
    ]
    others = languages.filter(
        ~col("lang").isin([reference.lang for reference in largest])
    )
    return LanguageReferences(
        largest, None if others.isEmpty() else materialize(others.drop("documents"))
    )


def _nearest_reference(
    words: Column,
    classes: Column,
    references: Sequence[LanguageReference],
    own_ref: Column,
    check_words: Column,
    thresholds: QualityThresholds,
) -> Column:
    """Return the nearest reference by word distance, preferring those within both thresholds.

    ``own_ref`` is an extra reference, or null. If ``check_words`` is false, only classes are compared.
    """
    candidates = array(*map(_reference_literal, references)).cast(
        f"array<{_REFERENCE_SCHEMA}>"
    )
    candidates = when(own_ref.isNull(), candidates).otherwise(
        array_append(candidates, own_ref)
    )
    vocabulary = sorted({word for reference in references for word in reference.words})
    class_limit = sqrt(
        thresholds.class_distance**2 + thresholds.class_slack / _array_sum(classes)
    )
    word_limit = sqrt(
        thresholds.word_distance**2 + thresholds.word_slack / F.size(words)
    )

    def get_distances(reference: Column, counts: Column) -> Column:
        common = transform(reference.words, lambda word: coalesce(counts[word], lit(0)))
        histogram = let(
            common, lambda c: array_append(c, F.size(words) - _array_sum(c).cast("int"))
        )
        return array(
            jensen_shannon_distance(_normalize_counts(classes), reference.classes),
            when(
                check_words,
                jensen_shannon_distance(_normalize_counts(histogram), reference.shares),
            ),
        )

    def build_match(reference: Column, distances: Column) -> Column:
        return struct(
            (
                (distances[0] > class_limit)
                | (check_words & (distances[1] > word_limit))
            ).alias("too_far"),
            distances[1].alias("word_distance"),
            distances[0].alias("class_distance"),
            reference.lang.alias("reference"),
        )

    def score_candidates(counts: Column) -> Column:
        return transform(
            candidates,
            lambda r: let(get_distances(r, counts), lambda d: build_match(r, d)),
        )

    def is_common(word: Column) -> Column:
        return word.isin(vocabulary) | array_contains(own_ref.words, word)

    return array_min(let(_value_counts(F.filter(words, is_common)), score_candidates))


def _reference_literal(reference: LanguageReference) -> Column:
    freqs = [*reference.words.values(), max(1.0 - sum(reference.words.values()), 0.0)]
    values = reference.lang, list(reference.classes), list(reference.words), freqs
    return struct(*map(lit, values))


def _value_counts(items: Column) -> Column:
    """Return a map from each distinct item to its count."""

    def count_runs(ordered: Column) -> Column:
        run_ends = transform(
            ordered, lambda x, i: when(~x.eqNullSafe(get(ordered, i + 1)), i)
        )
        counts = let(array_compact(run_ends), lambda ends: _steps(ends, before=-1))
        return map_from_arrays(array_distinct(ordered), counts)

    return let(sort_array(items), count_runs)


def _class_counts(words: Column) -> Column:
    """Count characters per class, assigning each character to the first class it matches."""

    def count_classes(chars: Column, size: Column, classes: Sequence[str]) -> Column:
        if not classes:
            return array(size)
        return let(
            regexp_replace(chars, f"[{classes[0]}]+", ""),
            lambda rest: concat(
                array(size - length(rest)),
                count_classes(rest, length(rest), classes[1:]),
            ),
        )

    def count_joined(joined: Column) -> Column:
        # Unicode classes are slow to match, so strip the common ASCII lowercase letters first.
        return count_classes(
            regexp_replace(joined, "[a-z]+", ""), length(joined), CHARACTER_CLASSES
        )

    return let(array_join(words, ""), count_joined)


def _count_characters(text: Column, characters: str) -> Column:
    """Count occurrences of the given ASCII characters in the text."""
    stripped = reduce(lambda acc, char: replace(acc, lit(char)), characters, text)
    return octet_length(text) - octet_length(stripped)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    return let(lines, lambda arr: F.size(arr) - F.size(array_distinct(arr)))


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. A hash check lets most texts skip sorting their n-grams."""
    starts = sequence(lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def find_repeated_starts(ordered: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry.words.isin(
                get(ordered, i - 1).words, get(ordered, i + 1).words
            )

        return sort_array(F.filter(ordered, is_duplicate).start)

    def count_covered_words(repeated_starts: Column) -> Column:
        gaps = _steps(repeated_starts, before=-REPEAT_WINDOW)
        return _array_sum(transform(gaps, lambda gap: least(gap, lit(REPEAT_WINDOW))))

    # Hash 2-, 4- and 8-grams, each from its two halves. Trailing n-grams run past the end of the text.
    hashes = words
    for level in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = let(hashes, partial(_pair_hashes, distance=1 << level))
    ngrams = transform(
        starts,
        lambda i: struct(concat_ws(" ", get_ngram(i)).alias("words"), i.alias("start")),
    )
    return (
        when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(array_distinct(hashes)) == F.size(words), 0)
        .otherwise(
            let(let(sort_array(ngrams), find_repeated_starts), count_covered_words)
        )
    )


def _steps(values: Column, before: int) -> Column:
    """Return consecutive differences, using ``before`` as the value preceding the first element."""
    return transform(values, lambda x, i: x - coalesce(get(values, i - 1), lit(before)))


def _normalize_counts(counts: Column) -> Column:
    return let(
        counts,
        lambda c: let(_array_sum(c), lambda total: transform(c, lambda n: n / total)),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)
