"""Small test corpora. All texts, addresses and numbers here are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventmart.sources.frames import create_local_dataframe

_CLASHING_NAMES = (
    "row kept score spans n_words fingerprint document length findings host".split()
)
_SYLLABLES = "ba de fi go hu ka le mo nu pa ri so tu ve wi zo".split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate sentences of random pseudo-words, with a few sentences per line."""
    rng = random.Random(seed)
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1], k=n_words)
    text = "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + sep
        for sep in separators
    )
    return text.rstrip(" ,.\n") + "."


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Append `mark` to the words at the given positions and normalize whitespace."""
    return " ".join(
        word + mark * (i in positions) for i, word in enumerate(text.split())
    )


BENCHMARK_ITEM = generate_text(30, seed=900)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\n",
    "?!...",
    "one",
    "Ünïcödé İstanbul \u212a ΟΔΟΣ. e\u0301 \u00a0 \u2003 漢字。😀 \x00 it's  <|endoftext|> \n",
    "x" * 30_000,
    "again " * 3000,
    generate_text(25_000, seed=901),
    f"{generate_text(40, seed=902)} Ñ {BENCHMARK_ITEM.upper()} mail ann.lee@example.org\nCC BY-NC, cc by nc.",
)
# The edge-case texts, plus rows with null IDs, one ID with two texts, and an exact duplicate row.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS, 10_000),
    (None, generate_text(60, seed=903)),
    (None, None),
    (-7, generate_text(60, seed=904)),
    (-7, generate_text(60, seed=905)),
    *[(20_000, generate_text(60, seed=906) + " Released under the MIT License.")] * 2,
)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return create_local_dataframe(spark, rows, StructType.fromDDL(schema))


def make_documents_df(spark: SparkSession, texts) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def read_dataset_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def write_with_edge_case_rows(source_dir: str, output_dir: Path) -> None:
    """Copy the text datasets, adding edge-case rows and columns that collide with output names."""
    extra_rows = {
        "documents": [
            {"doc_id": doc_id, "text": text} for doc_id, text in EDGE_CASE_ROWS
        ],
        "labels": [{"doc_id": 10_000, "quality": 0}] * 2
        + [{"doc_id": -7}, {"quality": 1}],
        "benchmark": [{"item_id": 900, "text": BENCHMARK_ITEM}] * 2
        + [{"item_id": 901}, {"text": "One"}],
        "pages": [{"page_id": 900}, {"url": ""}]
        + [{"page_id": 901, "url": "x://NET/"}] * 2,
    }
    for name, rows in extra_rows.items():
        arrow_table = pq.read_table(f"{source_dir}/{name}.parquet")
        arrow_table = pa.concat_tables(
            [arrow_table, pa.Table.from_pylist(rows, arrow_table.schema)]
        )
        for column in _CLASHING_NAMES:
            arrow_table = arrow_table.append_column(
                column, pa.repeat("theirs", len(arrow_table))
            )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet", row_group_size=100)


def write_empty_datasets(source_dir: str, output_dir: Path) -> None:
    for name in ("documents", "labels", "benchmark", "pages"):
        pq.write_table(
            pq.read_table(f"{source_dir}/{name}.parquet")[:0],
            output_dir / f"{name}.parquet",
        )
