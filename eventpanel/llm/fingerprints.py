"""Document fingerprints based on content-defined chunking, and containment similarity between them.

A rolling gear hash is computed over the bytes, and a chunk ends where the hash's leading bits are zero. The boundary
condition is stricter below the target chunk size and looser above it, which narrows the size distribution (Xia et al.,
2016). Boundaries depend only on nearby bytes, so an insertion changes only the chunks around it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike
from eventpanel.llm.texts import text_udf, to_utf8

HASH_BITS = 16
GEAR_TABLE = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) % (1 << HASH_BITS) for byte in range(256)],
    np.uint16,
)
# Each fingerprint entry is 64 bits: the chunk's digest in the high bits and its length in these low bits.
LENGTH_MASK = (1 << 12) - 1


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk sizes in bytes. The boundary test is ``normalisation`` bits stricter below ``normal``, and looser above."""

    smallest: int = 8
    normal: int = 32
    largest: int = 256
    normalisation: int = 1

    def __post_init__(self) -> None:
        if not 1 <= self.smallest <= self.normal <= self.largest <= LENGTH_MASK:
            raise ValueError(f"chunk sizes must ascend from 1 to at most {LENGTH_MASK}")


def chunk_fingerprint(
    text: ColumnLike = "text", chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Return a text's fingerprint: the digest and length of each distinct chunk as 16 hex digits, sorted ascending.

    Identical texts have identical fingerprints. A null or empty text yields the empty string.
    """
    return text_udf(partial(_compute_fingerprints, chunking), "string")(to_utf8(text))


def containment(part: ColumnLike, whole: ColumnLike) -> Column:
    """Return the length-weighted fraction of chunks in the fingerprint ``part`` that also appear in ``whole``.

    The result is 1 if both fingerprints are empty, 0 if only one is, and null if either is null.
    """

    @F.arrow_udf("double")
    def containment_udf(parts: pa.Array, wholes: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_containment(left.as_py(), right.as_py())
                for left, right in zip(parts, wholes)
            ],
            pa.float64(),
        )

    return containment_udf(part, whole)


def split_chunks(
    text: bytes, chunking: ChunkingConfig = ChunkingConfig()
) -> Iterator[bytes]:
    """Yield the chunks of a text in order. Only the last chunk may be shorter than the minimum size."""
    hashes = _gear_hashes(text)
    threshold = (1 << HASH_BITS) // chunking.normal
    strict_boundaries = (hashes < threshold >> chunking.normalisation).tobytes()
    loose_boundaries = (hashes < threshold << chunking.normalisation).tobytes()
    start = 0
    while start < len(text):
        end = (
            strict_boundaries.find(
                1, start + chunking.smallest - 1, start + chunking.normal - 1
            )
            + 1
            or loose_boundaries.find(
                1, start + chunking.normal - 1, start + chunking.largest
            )
            + 1
            or start + chunking.largest
        )
        yield text[start:end]
        start = end


def _gear_hashes(text: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + GEAR_TABLE[byte]`` at every position, vectorised by doubling the window."""
    hashes = GEAR_TABLE.take(np.frombuffer(text, np.uint8))
    window = 1
    while window < HASH_BITS:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    return hashes


def _compute_fingerprints(chunking: ChunkingConfig, texts: list[bytes]) -> pa.Array:
    def compute_fingerprint(text: bytes) -> str:
        entries = {
            xxhash.xxh64_intdigest(chunk) & ~LENGTH_MASK | len(chunk)
            for chunk in split_chunks(text, chunking)
        }
        return np.sort(np.fromiter(entries, np.uint64)).astype(">u8").tobytes().hex()

    return pa.array(map(compute_fingerprint, texts), pa.string())


def _compute_containment(part: str | None, whole: str | None) -> float | None:
    if part is None or whole is None:
        return None
    if not part or not whole:
        return float(part == whole)
    part_entries, whole_entries = (
        np.frombuffer(bytes.fromhex(fingerprint), ">u8").astype(np.uint64)
        for fingerprint in (part, whole)
    )
    lengths = part_entries & LENGTH_MASK
    return (
        lengths[
            whole_entries[np.searchsorted(whole_entries[:-1], part_entries)]
            == part_entries
        ].sum()
        / lengths.sum()
    )
