"""Folders of small tables: stored documents and pages with odd rows added, and empty tables."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import scale_dir
from tests.llm.plain import DOCUMENT, LABEL, PAGE

LONG = " ".join(f"w{i * i % 30011}" for i in range(60_000))
TEXT = "The quick brown fox jumps over the lazy dog while seven wizards box quietly in June"

# All texts here are made up for the tests.
ODD_TEXTS = [
    (900_001, None), (900_002, ""), (900_003, " \t\n\x0b\x0c\r "), (900_004, TEXT), (900_004, TEXT),
    (None, TEXT), (900_005, TEXT.upper()), (900_006, TEXT.replace(" ", "\n")), (900_007, f"{TEXT}  "),
    (900_008, "one two three"), (900_009, "One  two three"), (900_010, LONG),
    (900_011, LONG.replace(" w4 ", " changed ", 1)), (900_012, "12345 67 ½ ² !?"),
    (900_013, "a b   c\u0085d é́ 漢字 🙂"), (900_014, "<|endoftext|> is plain text here"),
    (900_015, "same line\nsame line\n \n \nother line\nsame line"), (900_016, "x" * 300_000),
    (900_017, " ".join(["spam and eggs"] * 400)), (None, None), (None, "a text without an id"),
]


def _table(rows: list[dict], kinds: dict, clashes: list[str]) -> pa.Table:
    """``rows`` with extra columns whose names the operators also use inside."""
    schema = pa.schema([*kinds.items(), *((name, pa.string()) for name in clashes)])
    return pa.Table.from_pylist([row | {name: "extra" for name in clashes} for row in rows], schema)


def _write(folder: str, documents: list[dict], labels: list[dict], pages: list[dict]) -> str:
    os.makedirs(folder)
    clashes = ["size", "key", "bin", "score", "doc", "plain", "node", "entry", "number", "lang_pred",
               "train", "held_out", "row_id", "target", "shard", "slot", "place", "group"]
    pq.write_table(_table(documents, DOCUMENT, clashes), f"{folder}/documents.parquet")
    pq.write_table(_table(labels, LABEL, ["text", "score", "anomaly"]), f"{folder}/labels.parquet")
    pq.write_table(_table(pages, PAGE, ["page", "uri", "sha1", "kept", "digest", "http"]),
                   f"{folder}/pages.parquet")
    return folder


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    stored = {name: pq.read_table(f"{scale_dir('sf0.001')}/{name}.parquet").to_pylist()
              for name in ("documents", "labels", "pages")}
    odd = [{"doc_id": i, "text": text, "lang": None, "source": None if (i or 0) % 2 else "odd",
            "n_chars": len(text or "")} for i, text in ODD_TEXTS]
    labels = [{"doc_id": None, "quality": 1, "toxic": 1}, {"doc_id": 900_004, "quality": None, "toxic": None}]
    html = ["", None, "<p>é</p>\r\n\r\nWARC/1.1\r\n", "<p>é</p>\r\n\r\nWARC/1.1\r\n", "y" * 2_000_000, ""]
    pages = [{"page_id": 800_000 + i, "url": None if i % 2 else f"http://made.up/a b\r\n{i}", "html": x}
             for i, x in enumerate(html)]
    return _write(str(tmp_path_factory.mktemp("corpus") / "tables"), stored["documents"] + odd,
                  stored["labels"] + labels, stored["pages"] + pages)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return _write(str(tmp_path_factory.mktemp("empty") / "tables"), [], [], [])
