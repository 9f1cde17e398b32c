"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon membership per language.
Learned transitions penalize language switches, so short or ambiguous words take the language of
their neighbours. Forward-backward computes each word's marginal probability for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
)

from retailmart.llm import arrays
from retailmart.llm.columns import let, clean_text, split_on_whitespace
from retailmart.llm.crf import LinearChainCRF, SequenceBatch, Features
from retailmart.llm.sampling import bounded_sample
from retailmart.llm.tasks import with_computed_columns

UNDETERMINED = "und"
NUM_FEATURES = 1 << 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
# Minimum occurrences of a word in a language for it to be added to that language's lexicon.
LEXICON_COUNT = 3
# Training sequences are built from shuffled runs of words so that they include language switches.
MEAN_RUN_WORDS = 24
SEQUENCE_WORDS = 96
# Limits the length of a training passage in scripts that are written without spaces.
CHARACTERS_PER_WORD = 16

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang string, start long, end long>>"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """CRF language identifier. ``lexicon`` entries pair a ``word`` hash with a ``language`` index."""

    languages: list[str]
    lexicon: np.ndarray
    chain: LinearChainCRF

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 1600,
        words_per_document: int = 64,
        characters_per_document: int | None = None,
    ) -> LanguageModel:
        """Train on documents that have a ``doc_id``, ``text`` and ``lang``.

        Samples at most ``max_documents``, split evenly across languages, and takes a passage of at
        most ``words_per_document`` words from a pseudorandom offset in each. Passages longer than
        ``characters_per_document``, as in scripts without spaces, are cropped to that length, also
        at a pseudorandom offset. The character limit defaults to 16 times ``words_per_document``.
        """
        if characters_per_document is None:
            characters_per_document = words_per_document * CHARACTERS_PER_WORD
        labelled = docs.select("doc_id", col("lang").cast("string"), "text")
        sample = bounded_sample(labelled, "doc_id", max_documents, per="lang")

        def crop_words(words: Column) -> Column:
            num_offsets = greatest(F.size(words) - words_per_document + 1, lit(1))
            return F.slice(
                words, pmod(F.hash(words), num_offsets) + 1, words_per_document
            )

        def crop_characters(text: Column) -> Column:
            num_offsets = greatest(length(text) - characters_per_document + 1, lit(1))
            return substring(
                text, pmod(F.hash(text), num_offsets) + 1, characters_per_document
            )

        text = let(
            array_join(let(split_on_whitespace(clean_text("text")), crop_words), " "),
            crop_characters,
        )
        passages = sample.select("lang", text.alias("text")).toArrow()
        passages = passages.filter(pc.match_substring_regex(passages["text"], r"\pL"))
        return cls._fit_passages(
            passages.sort_by([("lang", "ascending"), ("text", "ascending")])
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans``, using the full ``text`` as the only input.

        ``lang_pred`` is the language with the highest expected word count, with ties broken by
        language order, and ``score`` is its expected fraction of the words. ``spans`` lists the
        single-language runs by word position (``end`` is exclusive). Text that is null or has no
        letters gets "und", a score of 0 and no spans. A model trained on no data always predicts
        "und". Rows are processed independently, and existing output columns are replaced.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        return with_computed_columns(
            docs,
            clean_text("text"),
            lambda texts: broadcast_model.value._predict(texts),
            PREDICTION_SCHEMA,
        )

    @classmethod
    def _fit_passages(cls, passages: pa.Table) -> LanguageModel:
        lang_codes, passage_labels = arrays.distinct(passages["lang"].combine_chunks())
        languages = lang_codes.to_pylist() or [UNDETERMINED]
        words = _TokenizedTexts.of(passages["text"].combine_chunks())
        labels = np.repeat(passage_labels, words.counts)

        entries = np.rec.fromarrays(
            [words.hashes()[words.kinds], labels], names="word,language"
        )
        entries, entry_counts = np.unique(entries, return_counts=True)
        lexicon = np.asarray(entries[entry_counts >= LEXICON_COUNT])

        rng = np.random.default_rng(0)
        run_ids = np.cumsum(rng.random(len(labels)) < 1 / MEAN_RUN_WORDS)
        permutation = np.argsort(arrays.splitmix64(run_ids), kind="stable")
        crf = LinearChainCRF.fit(
            features=tuple(map(np.concatenate, zip(*words.features(lexicon)))),
            kinds=words.kinds[permutation],
            labels=labels[permutation],
            lengths=np.bincount(np.arange(len(labels)) // SEQUENCE_WORDS),
            shape=(len(languages), NUM_FEATURES),
            iterations=25,
            rate=0.1,
            penalty=1.0,
        )
        return cls(languages, lexicon, crf)

    def _predict(self, texts: pa.Array) -> list:
        words = _TokenizedTexts.of(texts)
        scores = self.chain.scores(words.features(self.lexicon), len(words.spellings))
        marginals = self.chain.marginals(
            scores[words.kinds], SequenceBatch(words.counts)
        )
        lang_fractions = (
            arrays.segment_sums(marginals, words.counts)
            / np.maximum(words.counts, 1)[:, None]
        )
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        doc_labels = np.where(
            words.counts > 0, lang_fractions.argmax(axis=1), len(self.languages)
        )

        word_labels = marginals.argmax(axis=1)
        doc_indices = arrays.segment_ids(words.counts)
        boundaries = np.flatnonzero(
            np.diff(doc_indices * len(lang_codes) + word_labels, prepend=-1, append=-1)
        )
        first, last = boundaries[:-1], boundaries[1:] - 1
        spans = pa.StructArray.from_arrays(
            [
                lang_codes.take(word_labels[first]),
                words.positions[first],
                words.positions[last] + 1,
            ],
            ["lang", "start", "end"],
        )
        return [
            lang_codes.take(doc_labels),
            lang_fractions.max(axis=1).round(9),
            arrays.to_lists(
                spans, np.bincount(doc_indices[first], minlength=len(texts))
            ),
        ]


@dataclass(frozen=True)
class _TokenizedTexts:
    """Dictionary-encoded words from a batch of texts, lowercased and stripped of non-letters.

    Words without letters are dropped. Word i is ``spellings[kinds[i]]``, and ``positions[i]`` is
    its position in the source text, counting dropped words.
    """

    spellings: pa.Array
    kinds: np.ndarray
    positions: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _TokenizedTexts:
        words, counts = arrays.split_words(texts)
        raw_words, raw_word_ids = arrays.distinct(words)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(raw_words), r"^\PL+|[^\pL\pM]+", ""
        )
        has_letter = arrays.byte_lengths(normalized) > 0
        vocabulary, word_ids = arrays.distinct(normalized.filter(has_letter))
        valid_mask = has_letter[raw_word_ids]
        return cls(
            vocabulary,
            word_ids[np.cumsum(has_letter)[raw_word_ids[valid_mask]] - 1],
            arrays.segment_positions(counts)[valid_mask],
            arrays.segment_sums(valid_mask, counts, np.int64),
        )

    def hashes(self) -> np.ndarray:
        return arrays.segment_hashes(*arrays.to_bytes(self.spellings))

    def features(self, lexicon: np.ndarray) -> Iterator[Features]:
        """Yield hashed features for the distinct words, one feature type at a time."""
        data, _ = arrays.to_bytes(self.spellings)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(self.spellings).to_numpy()
        word_ids = arrays.segment_ids(lengths)
        offsets = arrays.segment_offsets(lengths)

        ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, MAX_AFFIX_LENGTH + 1):
            ngram_hashes = arrays.splitmix64(
                ngram_hashes[:-1] + code_points[size - 1 :]
            )
            if size <= MAX_NGRAM_LENGTH:
                valid_starts = np.flatnonzero(
                    word_ids[: len(ngram_hashes)] == word_ids[size - 1 :]
                )
                yield word_ids[valid_starts], _feature_ids(ngram_hashes[valid_starts])
            # Use different hash bits so that prefixes and suffixes get their own feature IDs.
            eligible_ids = np.flatnonzero(lengths >= size)
            yield eligible_ids, _feature_ids(ngram_hashes[offsets[eligible_ids]] >> 20)
            yield eligible_ids, _feature_ids(
                ngram_hashes[offsets[eligible_ids + 1] - size] >> 40
            )

        hashes = self.hashes()
        first_match = np.searchsorted(lexicon["word"], hashes)
        match_counts = np.searchsorted(lexicon["word"], hashes, "right") - first_match
        entry_indices = np.repeat(first_match, match_counts) + arrays.segment_positions(
            match_counts
        )
        yield arrays.segment_ids(match_counts), _feature_ids(
            arrays.splitmix64(~lexicon["language"][entry_indices])
        )


def _feature_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes & (NUM_FEATURES - 1)).view(np.int64)
