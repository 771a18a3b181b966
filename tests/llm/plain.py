"""Plain Python versions of what the corpus tools count, for comparison."""

from __future__ import annotations

import re
from zlib import crc32

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string(), "source": pa.string(),
            "n_chars": pa.int64()}
LABEL = {"doc_id": pa.int64(), "quality": pa.int64(), "toxic": pa.int64()}
PAGE = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


def read(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def words(text: str | None, *, lower: bool = False) -> list[str]:
    text = text or ""
    return WORD.findall(text.translate(LOWER) if lower else text)


def remainder(doc_id: int | None, n: int) -> int:
    return crc32(str(doc_id).encode() if doc_id is not None else b"") % n


def ordered(rows: list) -> list[tuple]:
    """Rows in one order, whatever nulls they hold."""
    return sorted(map(tuple, rows), key=repr)
