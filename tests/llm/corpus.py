"""Helpers for building small test tables. All texts, pages and vectors are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
# Column names used by the operators, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    """_ __ block bucket cell component_id content count epoch group id index kept key
    lang_pred lines n_tokens node payload rank root score size start target token_ids vector
    version weight""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 678, 90!",
    "It's  WE'LL they'Re don't 's ''s",
    "a.b,c;d:e!f?g... (h) --i-- 3.14",
    "tabs\t\tand  spaces   \n\n\n  then\r\nlines \n",
    "café café ́alone İstanbul ΟΔΟΣ Straße ǅ",
    "no  break\u0085\n next   em　 \nwide   ogham  \x1c \x1f  end",
    "日本語のテキスト。中文 한국어 العربية 🙂👩‍👩‍👧 ½ Ⅻ ²",
    "<|endoftext|> mid<|startoftext|>dle <|ENDOFTEXT|>. <|endoftext|>  x <|end",
    "\x00 nul\x00\x00 \x7f�﻿",
    "aaaaaaa aaaaaaaa !!!!!!!!! ababababab " + "z" * 3000,
]
SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ra".split(),
    "bb": "sch ung ber ver ach eit zu lö".split(),
    "cc": "eau oi que elle ré ment aux çon".split(),
}


def words(rng: random.Random, n_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(words(rng, n_words, lang))


def write_table(data_dir: Path, name: str, rows: list[tuple], files: int = 3) -> str:
    """Write rows as Parquet, filling omitted columns with nulls and adding conflicting columns."""
    schema = SCHEMAS[name]
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True)
    for file_index in range(files):
        file_rows = [dict(zip(schema.names, row)) for row in rows[file_index::files]]
        table = pa.Table.from_pylist(file_rows, schema)
        for column in CONFLICTING_COLUMNS:
            table = table.append_column(
                column, pa.array(["extra"] * len(file_rows), pa.string())
            )
        pq.write_table(table, table_dir / f"part-{file_index}.parquet")
    return str(data_dir)


def read_sample_rows(data_dir: str, name: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=SCHEMAS[name].names)
    return [tuple(row.values()) for row in table.to_pylist()]


def components(n_nodes: int, edges: list[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node, computed by merging sets."""
    groups = [{node} for node in range(n_nodes)]
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            for node in merged:
                groups[node] = merged
    return groups
