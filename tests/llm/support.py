"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    row row_key text_key set_id size shingles words seed at version spans ids piece start length lot
    x cohort kept distance n_words node host path rule component leaf n count
""".split()


def generate_text(n_words, seed, vocab_size=5000):
    """Generate random alphabetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    numbers = (str(rng.randrange(vocab_size)) for _ in range(n_words))
    return " ".join(
        n.translate(str.maketrans("0123456789", "aeioutnrsl")) for n in numbers
    )


def apply_random_edits(text, n_edits, seed):
    """Return the text with ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_words = [f"w{rng.randrange(10**6)}"]
        words[pos : pos + 1] = rng.choice(
            [new_words, new_words + words[pos : pos + 1], []]
        )
    return " ".join(words)


def make_edge_case_rows():
    """Return ``(doc_id, text)`` rows with nulls, blanks, very long text, duplicate rows and IDs."""
    base_text = generate_text(80, "usual")
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, base_text),
        (5, base_text),
        (6, base_text.upper()),
        (7, generate_text(60, "first")),
        (7, generate_text(60, "second")),
        (None, base_text),
        (None, None),
        (-8, "Ünï\u00a0cödé 😀  \u2003 it's <|endoftext|>\n\n \x00 end "),
        (9, generate_text(60_000, "long")),
    ]


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame of ``(doc_id, text[, lang, source])`` rows plus conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return add_conflicting_columns(
        spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(num_partitions)
    )


def add_conflicting_columns(df):
    extra_columns = (
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    )
    return df.selectExpr("*", *extra_columns)


def read_sample_rows(directory, name, *columns):
    table = pq.read_table(f"{directory}/{name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def write_table(directory, name, schema, rows):
    fields = [field.split() for field in schema.split(",")]
    arrow_schema = pa.schema(
        (column, {"long": "int64"}.get(dtype, dtype)) for column, dtype in fields
    )
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    pq.write_table(table, f"{directory}/{name}.parquet")


def collect_row_counts(df, *columns):
    """Collect the given columns (all by default) into a Counter of row tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))
