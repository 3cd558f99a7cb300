"""Helpers shared by the operators that scan whole texts inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

#: Texts are worked on in runs of about this many characters, so that a task's
#: memory does not depend on how many rows or how long texts Spark hands over.
CHUNK_CHARS = 2_000_000


def ascii_lower(text: str) -> str:
    """Lower-case A-Z only; every other character keeps its place and value."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def chunks(pdf: pd.DataFrame, text_col: str = "text", limit: int = CHUNK_CHARS) -> Iterator[tuple[pd.DataFrame, list]]:
    """Split a batch into runs of rows with at most ``limit`` characters (a
    longer text is a run of its own); yields the rows and their texts, None kept."""
    texts = [t if isinstance(t, str) else None for t in pdf[text_col]]
    start = total = 0
    for i, text in enumerate(texts):
        size = len(text) if text else 0
        if i > start and total + size > limit:
            yield pdf.iloc[start:i], texts[start:i]
            start, total = i, 0
        total += size
    if start < len(texts):
        yield pdf.iloc[start:], texts[start:]


def utf8_bytes(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the n + 1 offsets between them."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    offsets = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(b) for b in encoded], out=offsets[1:])
    return np.frombuffer(b"".join(encoded), np.uint8), offsets


def in_fold(key: str, folds: int, fold: int) -> Column:
    """True for rows whose crc32 of the key's text leaves ``fold``; false for null keys."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def unused_name(name: str, taken: list[str]) -> str:
    """``name``, with underscores before it as long as a column is called so in any case."""
    names = {t.lower() for t in taken}
    while name.lower() in names:
        name = "_" + name
    return name
