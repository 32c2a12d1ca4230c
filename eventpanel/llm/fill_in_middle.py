"""Fill-in-the-middle (FIM) transformation for training left-to-right models on infilling (Bavarian et al., 2022).

Each text is split into a prefix, a middle and a suffix, and the middle is moved to the end. The transformation is
vectorized over blocks of texts: all bytes of a part shift by the same amount, so only the shift deltas at the split
points are needed. Their cumulative sum determines each byte's output position. A single scatter then builds all
outputs, and a single gather inverts it. No shuffle is required.
"""

from dataclasses import astuple, dataclass
from functools import partial
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventpanel.functions.columns import ColumnLike, as_column
from eventpanel.llm.arrays import binary_array, lengths_to_offsets
from eventpanel.llm.texts import text_udf, to_utf8

FIM_FORMATS = ("plain", "psm", "spm")
PLAIN, PSM, SPM = range(3)
PREFIX, MIDDLE, SUFFIX = range(3)
# Output order of the parts for each FIM format.
PART_ORDERS = np.array(
    [[PREFIX, MIDDLE, SUFFIX], [PREFIX, SUFFIX, MIDDLE], [SUFFIX, PREFIX, MIDDLE]]
)

# Every byte of a block needs an index, and this size keeps those indices in the CPU cache.
BLOCK_BYTES = 1 << 19

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_RESULT_TYPE = "struct<n_units: long, form: string, prefix_chars: long, middle_chars: long, output: string>"


@dataclass(frozen=True)
class Sentinels:
    """The tokens that precede each part. None may contain or overlap another, so outputs parse unambiguously."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        proper_suffixes = tuple(
            token[start:] for token in tokens for start in range(1, len(token))
        )
        if any(
            token in other or token.startswith(proper_suffixes)
            for token, other in permutations(tokens, 2)
        ):
            raise ValueError(f"sentinels must not hold or overlap each other: {tokens}")

    @property
    def encoded(self) -> list[np.ndarray]:
        """The UTF-8 bytes of each part's sentinel."""
        return [np.frombuffer(token.encode(), np.uint8) for token in astuple(self)]


def fill_in_middle(
    docs: DataFrame,
    seed: int,
    percent: int = 50,
    suffix_first_percent: int = 80,
    sentinels: Sentinels = Sentinels(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply FIM to ``percent`` of the documents, using the suffix-first format for ``suffix_first_percent`` of those.

    Texts are split at two random boundaries between *units*: a word with its leading whitespace, or the trailing
    whitespace. All randomness comes from the SHA-256 of ``seed:doc_id``, so results are independent of other rows and
    of partitioning.

    Returns ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. The format 'psm' is
    prefix, suffix, middle and 'spm' is suffix, prefix, middle, with each part preceded by its sentinel. A 'plain'
    output is the unchanged text, with null lengths. A text that is null, empty or contains a sentinel is always plain.
    If the split points coincide, the middle is empty. Rows with the same id get the same random draws, and a null id
    is hashed as an empty string.
    """
    if not (0 <= percent <= 100 and 0 <= suffix_first_percent <= 100):
        raise ValueError("percentages must lie from 0 to 100")
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    kernel = partial(
        _apply_fim,
        percent=percent,
        suffix_first_percent=suffix_first_percent,
        sentinels=sentinels,
    )
    result = text_udf(kernel, _RESULT_TYPE, block_bytes)(to_utf8(), F.unhex(digest))
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def restore_text(
    output: ColumnLike = "output",
    form: ColumnLike = "form",
    sentinels: Sentinels = Sentinels(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Invert :func:`fill_in_middle`, recovering the exact original text from ``output`` and ``form`` alone.

    Returns null if the format is unknown, or if a FIM output does not contain each sentinel exactly once and in order.
    """
    return text_udf(partial(_invert_fim, sentinels=sentinels), "string", block_bytes)(
        to_utf8(output), as_column(form)
    )


def _apply_fim(
    texts: list[bytes],
    digests: pa.Array,
    percent: int,
    suffix_first_percent: int,
    sentinels: Sentinels,
) -> pa.StructArray:
    data, offsets = _concat_texts(texts)
    draws = (
        np.frombuffer(b"".join(digests.to_pylist()), ">u4")
        .reshape(len(texts), -1)
        .astype(np.int64)
    )
    formats = np.where(draws[:, 3] % 100 < suffix_first_percent, SPM, PSM)
    formats[(draws[:, 2] % 100 >= percent) | (np.diff(offsets) == 0)] = PLAIN
    for sentinel in sentinels.encoded:
        formats[_find_sentinel_positions(data, offsets, sentinel)[0]] = PLAIN

    boundaries = _find_unit_boundaries(data, offsets)
    unit_offsets = np.searchsorted(boundaries, offsets)
    n_units = np.diff(unit_offsets)
    split_points = boundaries[
        unit_offsets[:-1, None] + np.sort(draws[:, :2] % (n_units[:, None] + 1))
    ]
    part_bounds = np.column_stack([offsets[:-1], split_points, offsets[1:]])
    lengths = np.diff(part_bounds)

    part_starts, output_offsets = _compute_output_layout(lengths, formats, sentinels)
    output = np.empty(output_offsets[-1], np.uint8)
    output[_compute_output_positions(lengths, part_starts)] = data
    for part, sentinel in enumerate(sentinels.encoded):
        output[
            part_starts[formats != PLAIN, part, None] + np.arange(-len(sentinel), 0)
        ] = sentinel

    char_counts = lengths - np.diff(
        np.searchsorted(np.flatnonzero(data >> 6 == 0b10), part_bounds)
    )
    fields = {
        "n_units": n_units,
        "form": pa.array(FIM_FORMATS).take(formats),
        "prefix_chars": pa.array(char_counts[:, PREFIX], mask=formats == PLAIN),
        "middle_chars": pa.array(char_counts[:, MIDDLE], mask=formats == PLAIN),
        "output": binary_array(output_offsets, output).cast(pa.string()),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _invert_fim(
    outputs: list[bytes], form_names: pa.Array, sentinels: Sentinels
) -> pa.StringArray:
    data, offsets = _concat_texts(outputs)
    format_indices = pc.index_in(form_names, value_set=pa.array(FIM_FORMATS))
    formats = format_indices.fill_null(PLAIN).to_numpy()
    sentinel_positions = np.zeros((len(outputs), 3), np.int64)
    is_valid_fim = formats != PLAIN
    for part, sentinel in enumerate(sentinels.encoded):
        rows, positions = _find_sentinel_positions(data, offsets, sentinel)
        sentinel_positions[rows, part] = positions
        is_valid_fim &= np.bincount(rows, minlength=len(outputs)) == 1

    # Each part extends from its sentinel to the next one; the last extends to the end of the output.
    part_bounds = np.column_stack(
        [
            np.take_along_axis(sentinel_positions, PART_ORDERS[formats], axis=1),
            offsets[1:],
        ]
    )
    lengths = _to_part_order(np.diff(part_bounds), formats) - list(
        map(len, sentinels.encoded)
    )
    is_valid_fim &= (part_bounds[:, 0] == offsets[:-1]) & (lengths >= 0).all(axis=1)
    lengths[~is_valid_fim] = np.outer(np.diff(offsets)[~is_valid_fim], [1, 0, 0])

    part_starts, _ = _compute_output_layout(
        lengths, np.where(is_valid_fim, formats, PLAIN), sentinels
    )
    texts = binary_array(
        lengths_to_offsets(lengths.sum(axis=1)),
        data[_compute_output_positions(lengths, part_starts)],
    ).cast(pa.string())
    return pc.if_else(
        pc.and_(format_indices.is_valid(), is_valid_fim | (formats == PLAIN)),
        texts,
        None,
    )


def _concat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        list(map(len, texts))
    )


def _find_unit_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where whitespace follows a word, or where a text starts or ends."""
    is_space = _IS_SPACE[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _find_sentinel_positions(
    data: np.ndarray, offsets: np.ndarray, sentinel: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and byte offset of every occurrence of ``sentinel`` that lies within a single text."""
    positions = np.flatnonzero(data == sentinel[0])
    rows = np.searchsorted(offsets, positions, side="right") - 1
    is_match = positions + len(sentinel) <= offsets[rows + 1]
    for i, byte in enumerate(sentinel):
        is_match &= data.take(positions + i, mode="clip") == byte
    return rows[is_match], positions[is_match]


def _to_part_order(in_output_order: np.ndarray, formats: np.ndarray) -> np.ndarray:
    return np.take_along_axis(in_output_order, np.argsort(PART_ORDERS)[formats], axis=1)


def _compute_output_layout(
    lengths: np.ndarray, formats: np.ndarray, sentinels: Sentinels
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each text's parts in the concatenated output buffer, and the offsets of the outputs."""
    lengths_with_sentinels = lengths + np.outer(
        formats != PLAIN, list(map(len, sentinels.encoded))
    )
    ends = np.cumsum(
        np.take_along_axis(lengths_with_sentinels, PART_ORDERS[formats], axis=1)
    ).reshape(-1, 3)
    return _to_part_order(ends, formats) - lengths, np.concatenate([[0], ends[:, -1]])


def _compute_output_positions(
    lengths: np.ndarray, part_starts: np.ndarray
) -> np.ndarray:
    """Map each byte of the concatenated texts to its position in the concatenated output buffer."""
    input_offsets = lengths_to_offsets(lengths.ravel())
    shift_deltas = np.zeros(input_offsets[-1] + 1, np.int32)
    np.add.at(
        shift_deltas,
        input_offsets[:-1],
        np.diff(part_starts.ravel() - input_offsets[:-1], prepend=0),
    )
    shifts = np.cumsum(shift_deltas, out=shift_deltas)[:-1]
    return np.add(shifts, np.arange(len(shifts), dtype=np.int32), out=shifts)
