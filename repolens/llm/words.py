"""Words of whole texts: the tokens all text operators share.

A word is a longest run of characters other than the space and the ASCII controls tab to
carriage return. Splitting UTF-8 bytes gives exactly these words, because all separators are
ASCII and no byte of a longer character equals one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
#: Bytes whose n-grams are held at once; bounds the memory a very long text takes.
BLOCK = 1 << 20
#: Texts of a column that are Python strings at once; bounds the memory of a task.
TEXTS = 500


def text_blocks(column: pa.Array) -> Iterator[list[str | None]]:
    """The texts of an Arrow column, block by block."""
    for start in range(0, len(column), TEXTS):
        yield column.slice(start, TEXTS).to_pylist()


def with_memory_freed(rows: Iterator) -> Iterator:
    """``rows``; after the last one, memory that they no longer use goes back to the system.

    Python workers are used again by later stages, and several of them would each keep it.
    """
    yield from rows
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):  # Arrow's own memory, and that of all other libraries.
        pool.release_unused()


def lower_words(text: str | None) -> list[bytes]:
    """UTF-8 words with A-Z lower-cased (other letters keep their case); none for null."""
    return (text or "").encode("utf-8", "replace").lower().split()


def trigram_buckets(text: str | None, bits: int) -> Iterator[np.ndarray]:
    """Buckets (0 to ``2 ** bits - 1``) of all byte trigrams of a text with a space at either end.

    They come in blocks of bounded size. Null and empty texts have none.
    """
    data = np.frombuffer(f" {text} ".encode("utf-8", "replace") if text else b"", np.uint8)
    for start in range(0, len(data) - 2, BLOCK):
        part = data[start : start + BLOCK + 2].astype(np.uint32)
        code = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        yield (code * np.uint32(2654435761)) >> np.uint32(32 - bits)


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """Put each row of ``docs`` in a struct ``row`` beside a number ``key`` that is its own.

    The number follows the input's partitions, which can differ when a table is read again:
    checkpoint the result if it is used more than once.
    Packing the row keeps its columns apart from those an operator adds, whatever their names.
    """
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row")).withColumn(
        key, F.monotonically_increasing_id()
    )
