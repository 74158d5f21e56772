"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EMBEDDINGS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
PAGES_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})

SYLLABLES = {
    "north": "kra vik sto skog fjel hund bjør nor".split(),
    "south": "ma lu pe ña sol rio que bella".split(),
    "east": "жи во ра ст ко ли мир да".split(),
}

# Texts that tokenizers and word splitters tend to get wrong.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a",
    "  two  spaces \n\n and\ttabs\r\n",
    "It's 3.14, isn't it?... They'll say so.\nÉté\n été\u00a0 x\u2003 y\u0085 z",
    "ΟΔΟΣ ΣΑΣ. İstanbul e\u0301 \u0301",
    "漢字とかな 🙂🙂 \x00\x1f end",
    "before <|endoftext|> after,<|startoftext|>.\n<s>",
    "aaa aaaa aaaaa " + " " * 40 + "=" * 37,
]


def generate_text(rng: Random, num_words: int, language: str = "south") -> str:
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_arrow_table(schema: pa.Schema, rows) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_df(spark, schema: pa.Schema, rows, clashing: str = ""):
    """Build a DataFrame of up to three partitions, adding a string column per ``clashing`` name."""
    table = make_arrow_table(schema, rows)
    for name in clashing.split():
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).coalesce(3)


def write(data_dir, table_name: str, schema: pa.Schema, rows) -> str:
    pq.write_table(make_arrow_table(schema, rows), data_dir / f"{table_name}.parquet")
    return str(data_dir)


def to_row_multiset(df, *columns: str) -> Counter:
    """Collect a DataFrame and count the occurrences of each row."""
    return Counter(map(tuple, df.select(*columns or df.columns).collect()))


def reference_connected_components(ids, edges) -> list:
    """Return the minimum non-null ID in each row's component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
