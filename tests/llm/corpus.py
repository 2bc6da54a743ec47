"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = "ka lo mi ten ur ös ña ber sto wi da ple".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 3, 2, 1], k=n_words - 1)
    return "".join(
        word + sep for word, sep in zip(words, [*separators, "."])
    ).capitalize()


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "tie tie tie tie tie tie tie",
    "ÄÖ İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x 漢字、かな 😀😀 \x00 end",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}line\x1cunit\x85next  \N{EM SPACE} wide",
    "It's 1,000.5% o'clock!'s we'll''ve  \n\n  <|endoftext|>x <|endoftext|><|endoftext|>\n",
    "same line\nsame line\r\nsame line\n \n \nlast #*$%&|<>",
    "x" * 3000 + " " * 3000 + "y",
    generate_text(0, 30_000),
)

# Covers null, negative, extreme and duplicate IDs, as well as duplicate rows.
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS, -3),
    (None, "a text without an id"),
    (None, None),
    (2**63 - 1, "the greatest id"),
    *[(100, generate_text(1))] * 2,
    (100, generate_text(2)),
)

# Distinct texts with null IDs that collide under Spark's 32-bit hash.
COLLIDING_ROWS = ((None, "old red fox shy hid."), (None, "old big red fox bee."))


def documents_table(rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table of documents from ``(doc_id, text[, source])`` rows."""
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": source[0] if source else None,
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT)


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_columns: str = ""
) -> DataFrame:
    """Build a documents DataFrame, adding dummy ``extra_columns`` to test name collisions."""
    df = spark.createDataFrame(documents_table(rows)).coalesce(2)
    return df.withColumns({name: lit("clash") for name in extra_columns.split()})


def write_corpus(folder: Path, **tables: pa.Table) -> str:
    """Write each table to ``folder`` as Parquet and return the folder path."""
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples, without using Spark."""
    table = pq.read_table(
        Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
