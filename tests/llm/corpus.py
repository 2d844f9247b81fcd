"""Synthetic text, edge-case rows and brute-force helpers for the text processing tests."""

import random
import re

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Syllables of two synthetic languages.
SYLLABLES = {
    "north": "sk vor grum dal fjø heim ulf stra".split(),
    "south": "la mi cio ña pe rro zu ito".split(),
}

# Covers null, empty, whitespace-only, non-alphabetic, single-word and non-ASCII text, a null ID,
# a duplicate ID with different texts, and an exact duplicate row.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "12 345 !?"),
    (9005, "word"),
    (9006, "naïve 😀 \x00 再送\u00a0x\u2003y İ"),
    (None, "this row has lost its id on the way"),
    (9007, "one id with a first text of its own"),
    (9007, "and another that shares nothing but the id"),
    (9008, "a row that was loaded twice by mistake"),
    (9008, "a row that was loaded twice by mistake"),
]


def generate_text(seed, num_words, language="north"):
    """Generate random text in one of the synthetic languages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(text, seed, num_edits):
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, rows, *extra_columns):
    """Build a multi-partition documents DataFrame, with extra columns to test name collisions."""
    extra_exprs = (f"'mine' AS `{name}`" for name in extra_columns)
    return (
        table(spark, rows, DOCUMENTS_SCHEMA)
        .repartition(3)
        .selectExpr("*", *extra_exprs)
    )


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_component_ids(ids, is_linked):
    """Return the minimum ID in each row's connected component by checking all pairs."""
    components = [{row} for row in range(len(ids))]
    for a in range(len(ids)):
        for b in range(a):
            if components[a] is not components[b] and is_linked(a, b):
                merged = components[a] | components[b]
                for row in merged:
                    components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
