import math
import unicodedata
from collections import Counter

import pytest

from retailmart.llm import quality_rules, queries, stages
from retailmart.llm.quality_rules import apply_rules, fit_references
from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    junk,
    get_query_plan,
    prose,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import values
from tests.support.shuffles import measure_shuffle_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.fixture(scope="module")
def references(spark):
    langs = [*LANGUAGES] * 24
    texts = [
        (junk if n % 7 == 0 else prose)(n, 150, lang) for n, lang in enumerate(langs)
    ]
    docs = make_documents(spark, [*texts, junk(0), None], langs=[*langs, "rare", None])
    return fit_references(
        with_conflicting_columns(docs, "words", "weight", "shares"), common_words=7
    )


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def jensen_shannon_distance(counts, reference_probs):
    total = sum(counts)
    pairs = [
        (count / total, prob)
        for count, prob in zip(counts, reference_probs, strict=True)
    ]
    return math.sqrt(
        sum(x * math.log2(2 * x / (p + q)) for p, q in pairs for x in (p, q) if x) / 2
    )


def character_class(character):
    category = unicodedata.category(character)
    class_matches = (
        category == "Ll",
        category == "Lu",
        category == "Nd",
        character in ".,!",
        True,
    )
    return class_matches.index(True)


def test_base_counts_match_brute_force_on_edge_cases(spark, references, capsys):
    phrase = prose(1, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(junk, range(4)),
        *(" ".join("a" * size) for size in (7, 8, 9)),
        "a b\n\n \na b\na b \n \na b\r\n<a b>\na b",
        *(f"{phrase} {prose(2, gap_size)}\n{phrase}" for gap_size in (69, 70)),
        f"{phrase} {prose(3, 30_000)} {phrase}",
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "kept", "n_words")

    result_df = apply_rules(docs, references)

    assert values(result_df, "doc_id", *BASE_COLUMNS) == [
        (n, *expected_base_counts(t)) for n, t in enumerate(texts)
    ]
    plan = get_query_plan(result_df.filter("kept"), capsys)
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_references_contain_function_words_despite_junk(references):
    words_by_lang = {reference.lang: set(reference.words) for reference in references}

    assert words_by_lang == {
        lang: set(common_words.split()) for lang, (common_words, _) in LANGUAGES.items()
    }
    assert all(reference.classes[-1] == 0 for reference in references)


def test_rules_accept_prose_across_lengths_and_languages_and_reject_junk(
    spark, references
):
    clean_texts = [
        prose(500, size, lang) for size in (20, 40, 900) for lang in LANGUAGES
    ]
    no_function_words = " ".join(
        word for word in prose(9, 900).split() if len(word) > 4
    )
    texts = [*clean_texts, *(junk(n, 400) for n in range(4)), no_function_words]

    rows = collect_sorted(apply_rules(make_documents(spark, texts), references))

    assert [row.kept for row in rows] == [True] * 9 + [False] * 5
    assert [row.reference for row in rows[6:9]] == [*LANGUAGES]
    for text, row in zip(texts, rows):
        (reference,) = (r for r in references if r.lang == row.reference)
        class_counts = Counter(map(character_class, "".join(split_words(text))))
        word_counts = [split_words(text).count(word) for word in reference.words]
        reference_probs = [*reference.words.values(), 1 - sum(reference.words.values())]
        class_distance = jensen_shannon_distance(
            [class_counts[n] for n in range(5)], reference.classes
        )
        word_distance = jensen_shannon_distance(
            [*word_counts, row.n_words - sum(word_counts)], reference_probs
        )
        assert (row.class_distance, row.word_distance) == pytest.approx(
            (class_distance, word_distance)
        )


def test_heavily_duplicated_documents_do_not_bias_references(spark):
    clean_texts = [prose(n, 400) for n in range(40)]
    near_duplicates = [f"{junk(0, 300)} {n}" for n in range(100)]
    docs = make_documents(
        spark, [*clean_texts, *["spam " * 50] * 100, *near_duplicates]
    )

    result_df = apply_rules(docs, fit_references(docs))

    assert values(result_df.filter("kept"), "doc_id") == list(range(40))


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_each_duplicate_group_is_weighted_as_one_document_at_scale(
    spark, configure, broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    duplicate_groups = (
        [("thrice", 3)] * 10_000 + [("twice", 2)] * 1500 + [("once", 1)] * 1000
    )
    # Synthetic texts: one alphabetic word and 19 numbers unique to the duplicate group.
    texts = [
        " ".join([word, *(str(19 * n + i) for i in range(19))])
        for n, (word, group_size) in enumerate(duplicate_groups)
        for _ in range(group_size)
    ]

    (reference,) = fit_references(make_documents(spark, texts))

    expected_frequencies = {"thrice": 0.8 / 20, "twice": 0.12 / 20, "once": 0.08 / 20}
    assert reference.words == pytest.approx(expected_frequencies)


def test_rare_words_are_not_shuffled_individually(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "SAMPLE_DOCUMENTS", 10)
    monkeypatch.setattr(quality_rules, "WORD_POOLS", 64)
    # Synthetic texts: two common words and 100 numbers unique to each text.
    numbers = (" ".join(map(str, range(100 * n, 100 * n + 100))) for n in range(200))
    docs = make_documents(
        spark, ["the " * 60 + "of " * 40 + rare_words for rare_words in numbers]
    )
    fitted_references = []

    shuffled_rows = measure_shuffle_rows(
        spark, lambda: fitted_references.extend(fit_references(docs, common_words=2))
    )

    assert shuffled_rows < 200 * 100 / 3
    assert fitted_references[0].words == pytest.approx(
        {"the": 0.3, "of": 0.2}, rel=1e-5
    )


@pytest.mark.parametrize("likely_words", [0, 40])
def test_finds_common_words_missing_from_sample(spark, monkeypatch, likely_words):
    langs = [*LANGUAGES] * 12
    docs = make_documents(
        spark, [prose(n, 200, lang) for n, lang in enumerate(langs)], langs=langs
    )
    expected = list(fit_references(docs))

    monkeypatch.setattr(quality_rules, "MAX_LIKELY_WORDS", likely_words)

    assert list(fit_references(docs)) == expected


def test_joined_and_collected_references_give_same_results(spark):
    langs = [*LANGUAGES] * 13
    texts = [prose(n, 400, lang) for n, lang in enumerate(langs)]
    # Deliberately corrupt the last text of each language by removing its function words.
    texts[-3:] = [
        " ".join(word for word in text.split() if len(word) > 4) for text in texts[-3:]
    ]
    docs = with_conflicting_columns(
        make_documents(spark, texts, langs=langs), "reference"
    )

    joined_df = apply_rules(docs, fit_references(docs, max_languages=1))

    expected_df = apply_rules(docs, fit_references(docs))
    rows = collect_sorted(joined_df)
    assert joined_df.columns == expected_df.columns
    assert [row.kept for row in rows] == [True] * 36 + [False] * 3
    for row, expected in zip(rows[:36], collect_sorted(expected_df)):
        assert row.asDict() == pytest.approx(expected.asDict())


def test_rare_languages_fall_back_to_base_rules_and_character_classes(spark, tmp_path):
    clean_samples = [("aa", prose(n, 400)) for n in range(12)]
    clean_samples += [("bb", prose(n, 400, "bb")) for n in range(5)] + [
        ("cc", prose(0, 400, "cc"))
    ]
    # A synthetic language written in uppercase.
    clean_samples += [("dd", prose(n, 400, "cc").upper()) for n in range(3)]
    junk_samples = [("bb", junk(n, 400, "bb")) for n in (0, 1, 3)] + [
        ("ee", junk(0, 400))
    ]
    langs, texts = zip(*clean_samples, *junk_samples)
    docs = make_documents(spark, texts, langs=langs)
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    rows = collect_sorted(queries.quality_rule_results(spark, str(tmp_path)))
    filtered_df = stages.filter_by_rules(spark, docs, str(tmp_path))

    assert [row.kept for row in rows] == [True] * len(clean_samples) + [False] * len(
        junk_samples
    )
    assert [row.word_distance is None for row in rows] == [
        lang != "aa" for lang in langs
    ]
    assert values(filtered_df, "doc_id") == list(range(len(clean_samples)))


def test_only_base_rules_apply_without_references(spark):
    empty_df = make_documents(spark, [])

    result_df = apply_rules(
        make_documents(spark, [junk(0), junk(3)]), fit_references(empty_df)
    )

    assert values(result_df, "doc_id", "kept", "reference") == [
        (0, True, None),
        (1, False, None),
    ]
    assert apply_rules(empty_df, []).collect() == []
