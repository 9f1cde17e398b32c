import pytest

from retailmart.llm.language_id import LanguageModel
from retailmart.llm.sampling import bounded_sample
from tests.llm.support import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support.compare import values


@pytest.fixture(scope="module")
def model(spark):
    langs = [*LANGUAGES] * 20
    texts = [prose(n, lang=lang) for n, lang in enumerate(langs)]
    docs_df = make_documents(
        spark, [*texts, prose(0), None, "123"], langs=[*langs, None, "xx", "xx"]
    )
    return LanguageModel.fit(
        with_conflicting_columns(docs_df.union(docs_df), "stratum", "count")
    )


def test_predicts_language_of_unseen_short_texts_regardless_of_label(spark, model):
    langs = [*LANGUAGES] * 30
    texts = [prose(1000 + n, 6, lang) for n, lang in enumerate(langs)]

    rows = collect_sorted(
        model.predict(make_documents(spark, texts, langs=["aa"] * len(texts)))
    )

    assert model.languages == [*LANGUAGES]
    assert [row.lang_pred for row in rows] == langs
    assert all(0.5 < row.score <= 1 for row in rows)


def test_code_switched_text_is_segmented_at_language_boundaries(spark, model):
    text = f"{prose(1, 20, 'bb')} -- {prose(2, 60, 'cc')} {prose(3, 20, 'aa')}"

    (row,) = model.predict(make_documents(spark, [text])).collect()

    assert list(map(tuple, row.spans)) == [
        ("bb", 0, 20),
        ("cc", 21, 81),
        ("aa", 81, 101),
    ]
    assert (row.lang_pred, row.score) == ("cc", pytest.approx(0.6, abs=0.02))


def test_ambiguous_word_is_labelled_from_context(spark, model):
    texts = [f"{prose(4, 5, lang)} in {prose(5, 5, lang)}" for lang in ("aa", "bb")]

    rows = collect_sorted(model.predict(make_documents(spark, texts)))

    assert [list(map(tuple, row.spans)) for row in rows] == [
        [("aa", 0, 11)],
        [("bb", 0, 11)],
    ]


def test_predict_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    long_text = f"{prose(6, 20_000, 'aa')} {prose(7, 30_000, 'bb')}"
    docs_df = with_conflicting_columns(
        make_documents(spark, [*EDGE_CASE_TEXTS, long_text]), "score", "LANG_PRED"
    )

    rows = collect_sorted(model.predict(docs_df))

    assert [row.doc_id for row in rows if row.lang_pred == "und"] == [0, 1, 2, 5]
    assert all(
        (row.score > 0) == bool(row.spans) == (row.lang_pred != "und") for row in rows
    )
    assert (rows[-1].lang_pred, rows[-1].score) == ("bb", pytest.approx(0.6, abs=0.01))


def test_fit_samples_beyond_the_prefix_of_texts_without_spaces(spark):
    def make_unspaced_text(seed, num_words, lang):
        return prose(seed, num_words, lang).replace(" ", "")

    langs = [*LANGUAGES] * 20
    # Synthetic texts whose first 1,100 characters carry no language signal.
    texts = [
        "0" * 1100 + make_unspaced_text(n, 1000, lang) for n, lang in enumerate(langs)
    ]

    model = LanguageModel.fit(make_documents(spark, texts, langs=langs))

    held_out_df = make_documents(
        spark, [make_unspaced_text(100, 150, lang) for lang in LANGUAGES]
    )
    assert [row.lang_pred for row in collect_sorted(model.predict(held_out_df))] == [
        *LANGUAGES
    ]


def test_training_passages_use_the_full_character_limit(spark, monkeypatch):
    monkeypatch.setattr(
        LanguageModel, "_fit_passages", lambda table: table["text"].to_pylist()
    )
    texts = ["short", prose(1, 500, "cc").replace(" ", "")]
    docs_df = make_documents(spark, texts, langs=["aa", "cc"])

    full_text, excerpt = LanguageModel.fit(docs_df, characters_per_document=50)

    assert (full_text, len(excerpt)) == ("short", 50)
    assert texts[1].index(excerpt) > 0


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_model = LanguageModel.fit(make_documents(spark, []))

    assert values(
        empty_model.predict(make_documents(spark, [prose(0), None])), "lang_pred"
    ) == ["und", "und"]
    assert model.predict(make_documents(spark, [])).collect() == []


def test_sample_is_bounded_favours_rare_languages_and_ignores_partitioning(spark):
    docs_df = make_documents(
        spark, ["x"] * 1000, langs=["aa"] * 990 + ["bb"] * 4 + [None] * 6
    )

    sample = values(bounded_sample(docs_df, "doc_id", 20, per="lang"), "lang", "doc_id")

    assert [lang for lang, _ in sample] == ["aa"] * 16 + ["bb"] * 4
    resampled_df = bounded_sample(
        docs_df.union(docs_df).repartition(7), "doc_id", 20, per="lang"
    )
    assert values(resampled_df, "lang", "doc_id") == sample
