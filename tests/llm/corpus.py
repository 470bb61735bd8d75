"""Small synthetic corpora for the tests."""

import random

SCHEMA = "doc_id bigint, text string"

# Names that the operators use for their internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "variant",
    "key",
    "count",
    "bucket",
    "verdict",
    "identity",
    "spans",
    "site",
    "start",
    "other",
)


def generate_text(seed, num_words, vocab_size=5000):
    """Generate text from synthetic words. Texts with different seeds share almost no word bigrams."""
    rng = random.Random(seed)
    return " ".join(_word(rng.randrange(vocab_size)) for _ in range(num_words))


def _word(seed):
    rng = random.Random(seed)
    return "".join(
        rng.choice("bdgklmnprstvz") + rng.choice("aeiouü")
        for _ in range(rng.randint(2, 4))
    )


def replace_random_words(text, seed, num_edits):
    """Return the text with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = _word(rng.randrange(10**6, 10**9))
    return " ".join(words)


def make_edge_case_rows():
    """Return null, empty, blank, short, non-BMP and very long texts, duplicate texts, rows and IDs, and a null ID."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "a"),
        (5, "😀 Ünï  cödé 漢字 \x00 it's  <|endoftext|> 12.5 "),
        (6, generate_text("long", 40_000)),
        (7, generate_text("twin", 60)),
        (8, generate_text("twin", 60)),
        (9, generate_text("again", 30)),
        (9, generate_text("again", 30)),
        (10, generate_text("one", 30)),
        (10, generate_text("another", 30)),
        (None, generate_text("nameless", 30)),
        (-(2**62), "123 !!!"),
    ]


def make_corpus_df(spark, rows, schema=SCHEMA):
    """Create a DataFrame from rows, adding columns whose names conflict with the operators' internal columns."""
    full_schema = ", ".join(
        [schema, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return spark.createDataFrame(
        [(*row, *CONFLICTING_COLUMNS) for row in rows], full_schema
    ).coalesce(2)
