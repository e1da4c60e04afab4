"""Small test corpora. All text is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Output and temporary column names used by the operators, plus one name that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    key row id copy rank count hash size score fingerprint component_id sketch secrets grade toxic
    n_tokens keep_id kept shard slot length piece offset bucket target threshold epochs source_key
    repeat lot weight _block _place odd.name
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic words with a long-tailed frequency distribution, deterministic per seed."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "vo"]
    ranks = (int(rng.paretovariate(0.35)) % 8**4 for _ in range(n_words))
    return " ".join(
        "".join(syllables[int(digit)] for digit in f"{rank:o}") for rank in ranks
    )


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\n\v\f\r ", None),
    (4, "One", "books"),
    (
        5,
        "İstanbul ÄRGER ſ\u00a0no-break\x1cseparator \U0001f600 e\u0301 \x00",
        "\uffff",
    ),
    (6, generate_text(1, 30_000), "books"),
    (7, "x" * 20_000, "\U0001f600"),
    (8, generate_text(2, 60), "web"),
    (8, generate_text(2, 60), "web"),
    (8, generate_text(3, 60), "web"),
    (9, generate_text(2, 60), ""),
    (None, generate_text(4, 40), "web"),
    (None, generate_text(4, 40), "web"),
    (None, None, None),
    (-(2**63), "  two  words\n\n", "web"),
    (2**63 - 1, "<|endoftext|> it's \n done ", "books"),
]


def make_documents(spark, rows) -> DataFrame:
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def make_documents_from_texts(spark, texts) -> DataFrame:
    return make_documents(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def add_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add a column of an unorderable type (map) for each name in ``CONFLICTING_COLUMN_NAMES``."""
    return docs_df.select(
        "*",
        *(F.create_map(F.lit(1), F.lit(2)).alias(n) for n in CONFLICTING_COLUMN_NAMES),
    )


def read_sample_rows(sample_dir: str) -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
