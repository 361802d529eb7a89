"""Helpers that generate texts and small corpus tables for tests. All data is synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardscope.llm.tables import BROADCAST_ROWS_SETTING
from tests.support import create_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
NO_BROADCAST_CONF = {
    BROADCAST_ROWS_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Names that operators use for internal or output columns.
_CONFLICTING_COLUMNS = "id doc row key size score label value count words rank shard kinds kept copies node a.b".split()
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def words(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = _SYLLABLES
) -> str:
    tokens = words(seed, num_words, syllables)
    return " ".join(
        " ".join(tokens[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def replace_words(text: str, seed: int, changes: int) -> str:
    """Return the text with `changes` randomly chosen words replaced by random tokens."""
    tokens, rng = text.split(" "), random.Random(seed)
    for position in rng.sample(range(len(tokens)), changes):
        tokens[position] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with IDs starting at 0 and extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string", enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("extra").alias(name)
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))


def write_corpus(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are empty, and missing trailing values are null."""
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
