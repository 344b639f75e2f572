"""Quality rules: compression bands next to plain counts of words, symbols and repeats.

Repetitive text compresses far better than prose of its length and random characters far
worse. Each text is compressed whole and in fixed chunks with zstandard, shorter texts in smaller
chunks; ratios outside the band of its length reject it. The last chunk ends with the text, so
every byte is judged. A long text with one bad passage is judged by how much of it
lies in bad chunks, so padding cannot hide junk and one odd table does not cost a book.

Null and empty texts have no words and fail the word minimum. Repeated rows are judged
alike, each on its own; columns beyond the two named ones are never read.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.rows import annotate
from spokewise.llm.words import SPACES, Words, hash_words, parts, text_bytes, windows

#: (bytes from, lowest ratio, highest ratio): short texts barely compress, as each must
#: spell its alphabet out, and prose of any length stays well under the upper limits.
BANDS = ((0, 0.0, 3.0), (256, 1.1, 3.0), (1024, 1.3, 4.0), (4096, 1.4, 5.0), (32768, 1.5, 6.0))
#: A text is cut into the largest chunks that it fills.
CHUNK_BYTES = (4096, 1024, 256)
#: A text goes when more than this share of its chunks lies outside their band.
BAD_CHUNK_SHARE = 0.3
LEVEL = 3

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

RULE_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, ratio double, bad_chunk_share double"
)


def _ratio(compressor: zstandard.ZstdCompressor, data: bytes) -> float:
    return len(data) / len(compressor.compress(data)) if data else 0.0


def in_band(size: int, ratio: float) -> bool:
    """Whether a text or chunk of so many bytes may have this compression ratio."""
    low, high = next((lo, hi) for start, lo, hi in reversed(BANDS) if size >= start)
    return low <= ratio <= high


def judge_compression(compressor: zstandard.ZstdCompressor, data: bytes) -> tuple[float, float]:
    """Ratio of the whole text and the share of its chunks outside their band."""
    size = next((size for size in CHUNK_BYTES if len(data) >= size), None)
    if size is None:
        return _ratio(compressor, data), 0.0
    starts = [*range(0, len(data) - size, size), len(data) - size]
    bad = sum(not in_band(size, _ratio(compressor, data[i : i + size])) for i in starts)
    return _ratio(compressor, data), bad / len(starts)


def repeated_words(words: Words) -> np.ndarray:
    """Per text, the words that lie in a 3-word window found twice or more in that text."""
    keys, owners = windows(words, 3)
    inside = np.flatnonzero(owners >= 0)
    order = inside[np.lexsort((keys[inside], owners[inside]))]
    same = (keys[order][1:] == keys[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    twice = np.zeros(len(order), dtype=bool)
    twice[1:] |= same
    twice[:-1] |= same
    covered = np.zeros(len(words.hashes), dtype=bool)
    for k in range(3):
        covered[order[twice] + k] = True
    return np.diff(np.append(0, np.cumsum(covered))[words.offsets])


def _duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def _measure() -> Callable[[pa.Array], list[pa.Array]]:
    compressor = zstandard.ZstdCompressor(level=LEVEL)

    def judge(text: str, block: np.ndarray, n_words: int, n_repeats: int) -> tuple:
        ratio, bad = judge_compression(compressor, block.tobytes())
        failed = n_words < MIN_WORDS or 100 * n_repeats > MAX_REPEAT_PERCENT * n_words
        kept = not failed and in_band(len(block), ratio) and bad <= BAD_CHUNK_SHARE
        word_chars = int(np.count_nonzero(((block & 0xC0) != 0x80) & ~SPACES[block]))
        symbols = int(np.count_nonzero(SYMBOLS[block]))
        return n_words, word_chars, symbols, _duplicate_lines(text), n_repeats, failed, kept, ratio, bad

    def measure(texts: pa.Array) -> list[pa.Array]:
        data, offsets = text_bytes(texts)
        rows = []
        for first, end in parts(offsets):
            words = hash_words(texts[first:end])
            counts, repeats = words.counts.tolist(), repeated_words(words).tolist()
            rows += [
                judge(texts[i].as_py() or "", data[offsets[i] : offsets[i + 1]], counts[i - first], repeats[i - first])
                for i in range(first, end)
            ]
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2
        columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
        return [pa.array(column, type=kind) for column, kind in zip(columns, kinds, strict=True)]

    return measure


def judge_quality(docs: DataFrame, text: str = "text", keep: str = "*") -> DataFrame:
    """Rows as the struct `row`, with their counts, compression figures and whether to keep them."""
    return annotate(docs, _measure, RULE_SCHEMA, text, keep)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality rules over every document."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), keep="doc_id")
    return judged.select("row.doc_id", *judged.columns[1:])
