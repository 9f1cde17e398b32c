"""Helpers for building small test corpora. All texts and languages are synthetic."""

import random
import re

from retailmart.operators.frames import create_local_frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Maps each language to its function words and the syllables used to generate its other words.
LANGUAGES = {
    "aa": ("the of and to in is it", "th er on an ing st ly ed wh ou"),
    "bb": ("der die und zu in ist mit", "sch ung ei ch keit ä ber tz pf en"),
    "cc": ("и в не на что он как", "ко ст ен ов ра ли по ть ж ы"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "two words",
    "12 34 -- !!",
    "\x00\x1c\x85\xa0  one\u3000word",
    "\U0001f600 é ÉÀ İ ß 漢字",
    "y" * 5000,
]


def prose(seed, words=120, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    function_words, syllables = (part.split() for part in LANGUAGES[lang])

    def generate_word():
        if rng.random() < 0.35:
            return rng.choice(function_words)
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    sentence_lengths = [min(10, words - start) for start in range(0, words, 10)]
    return " ".join(
        " ".join(generate_word() for _ in range(length)).capitalize() + "."
        for length in sentence_lengths
    )


def junk(seed, words=120, lang="aa"):
    """Generate low-quality text by corrupting prose in one of four ways, selected by ``seed``."""
    clean_words = prose(f"junk{seed}", words, lang).split()
    return [
        " ".join(word + "#$%&"[len(word) % 4] * 3 for word in clean_words),
        " ".join(word.upper() + "!!" for word in clean_words),
        " | ".join(word for word in clean_words if len(word) > 4),
        " ".join(word for word in clean_words[:4] for _ in range(words // 4)),
    ][seed % 4]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, texts, ids=None, langs=None):
    ids = range(len(texts)) if ids is None else ids
    documents = zip(ids, texts, langs or [None] * len(texts), strict=True)
    rows = [
        (doc_id, text, lang, None, len(text) if text else None)
        for doc_id, text, lang in documents
    ]
    return create_local_frame(spark, DOCUMENTS_SCHEMA, rows)


def collect_sorted(df, key="doc_id"):
    return sorted(df.collect(), key=lambda row: row[key])


def with_conflicting_columns(df, *names):
    """Add dummy columns with the given names, plus a few prone to collisions or quoting errors."""
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in (*names, "row", "key", "a.b"))
    )


def reference_connected_components(num_nodes, is_linked):
    """Return the minimum node ID in each node's connected component; ``is_linked`` defines edges."""
    component_ids = [None] * num_nodes
    for start in range(num_nodes):
        stack = [start] if component_ids[start] is None else []
        while stack:
            node = stack.pop()
            if component_ids[node] is None:
                component_ids[node] = start
                stack += [other for other in range(num_nodes) if is_linked(node, other)]
    return component_ids


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out
