"""Small synthetic test corpora built from random syllables, including low-quality and toxic documents."""

import random
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"
SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
SYLLABLES = "an ber co da el fi gor hu in ké lo mi nu or pa ré su ti ül ve".split()
INSULTS = ["dimwit", "numbskull", "oaf", "windbag"]


def make_text(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", ",", "."]) for word in random_words
    )


def replace_words(text: str, replacements: dict[int, str]) -> str:
    return " ".join(
        replacements.get(index, word) for index, word in enumerate(text.split(" "))
    )


def make_toxic_text(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return replace_words(
        make_text(seed, words),
        {index: rng.choice(INSULTS) for index in rng.sample(range(words), 3)},
    )


def make_junk_text(seed: int) -> str:
    words = make_text(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:3] * 30)][
        seed % 3
    ]


def make_labelled_corpus(num_docs: int = 400) -> dict[str, list[tuple]]:
    """Build a labelled corpus with one toxic and one low-quality document in every seven."""
    texts = [
        {0: make_toxic_text, 1: make_junk_text}.get(doc_id % 7, make_text)(doc_id)
        for doc_id in range(num_docs)
    ]
    return {
        "documents": [
            (doc_id, text, "xx", f"s{doc_id % 3}", len(text))
            for doc_id, text in enumerate(texts)
        ],
        "labels": [
            (doc_id, int(doc_id % 7 != 1), int(doc_id % 7 == 0))
            for doc_id in range(num_docs)
        ],
    }


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every table as Parquet. Missing tables are written empty, and rows may omit trailing columns."""
    output_dir.mkdir(exist_ok=True)
    for table, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(table, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{table}.parquet"
        )
    return str(output_dir)
