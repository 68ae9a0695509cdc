"""Helpers for building small test corpora. All texts here are synthetic."""

import random
import re
from collections.abc import Sequence
from functools import cache
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.tokens import END_OF_DOCUMENT, TOKEN_DTYPE, tokenizer_file

Row = tuple[int | None, str | None]

# Names that the operators use for their output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted spans label place count fingerprint component_id root salt identity row token text_hash votes "
    "kept n_words start part pieces sequence_id matches item_id lang_pred stretches inputs sums"
).split()


def generate_text(seed: int, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate ``num_words`` random words, some of which occur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(num_words)
    )


EDGE_CASE_ROWS: list[Row] = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "one"),
    (9005, "ÉCOLE Straße İstanbul 東京\u00a0🙂 e\u0301 \ufeff\x00\x1c end"),
    (9006, "12 34 !!! ###"),
    (9007, generate_text(-1, 60_000)),
    (9008, "x" * 50_000),
    (9009, generate_text(-9009, 40)),
    (9009, generate_text(-9009, 40)),
    (9010, generate_text(-9010, 30)),
    (9010, generate_text(-9011, 30)),
    (None, generate_text(-9012, 30)),
    (-(2**62), generate_text(-9013, 30)),
]


def documents(
    spark: SparkSession, rows: Sequence[Row], **extra_columns: Sequence
) -> DataFrame:
    """Build a three-partition DataFrame from ``rows``, adding ``extra_columns`` and ``CONFLICTING_COLUMN_NAMES``."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    docs = spark.createDataFrame(
        pa.table({"doc_id": ids, "text": texts, **extra_columns})
    ).repartition(3)
    return docs.withColumns({name: F.lit("other") for name in CONFLICTING_COLUMN_NAMES})


def read_rows(corpus_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{corpus_dir}/{name}.parquet").to_pylist()


def read_texts(corpus_dir: str) -> list[Row]:
    return [(row["doc_id"], row["text"]) for row in read_rows(corpus_dir)]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return tokenize(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def sorted_rows(rows) -> list:
    return sorted(map(tuple, rows), key=repr)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return [
        *tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        END_OF_DOCUMENT,
    ]


def token_ids_to_bytes(token_ids: Sequence[int]) -> bytes:
    return np.array(token_ids, TOKEN_DTYPE).tobytes()
