"""Small test corpora. All texts are synthetic."""

import random
import re

from farelake.sources.inline import create_inline_table
from farelake.sources.tables import get_table_path
from tests.support import SampleData

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "a",
    "...",
    "\0",
    "É😀 中文 e\N{COMBINING ACUTE ACCENT}",
    "x" * 3000,
]

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "label weight count term terms set root node home spans score verdict strength row hash rate "
    "lot copies block bucket text_key stratum words level kept a.b"
).split()


def words(count, seed, vocabulary=5000):
    """Generate a list of ``count`` synthetic words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def generate_text(word_count, seed):
    """Generate a text of ``word_count`` synthetic words."""
    return " ".join(words(word_count, seed))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (id, text) rows or texts indexed from 0, adding conflicting columns."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    df = create_inline_table(spark, rows, "doc_id long, text string").coalesce(
        num_partitions
    )
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows(first_id=1000):
    """Return one row per edge-case text, followed by two identical rows and a row with a null ID."""
    duplicate_row = (first_id - 1, generate_text(60, "twice"))
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_text(60, "no id")),
    ]


def make_labels(spark, rows, label_type="int"):
    return create_inline_table(spark, rows, f"doc_id long, label {label_type}")


def open_corpus_database(data_dir):
    """Open a data directory and register its corpus tables as DuckDB views."""
    data = SampleData(data_dir)
    for name in ("documents", "labels"):
        data.database.read_parquet(get_table_path(data.folder, name)).create_view(name)
    return data
