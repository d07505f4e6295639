"""Compact encodings for shuffled data: Golomb-coded fingerprints, counts and bitmaps.

The gaps between sorted uniform hashes are geometrically distributed, which suits Golomb coding.
The divisor is a power of 256, and the unary quotients are stored separately from the remainders.
This lets a task encode all its messages at once with vectorised operations, however many there are.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from parcelclock.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    run_offsets,
    run_sums,
    starts_of,
    count_sorted_values,
)

RUN_TYPE = "struct<width: tinyint, quotients: binary, remainders: binary>"
COUNTS_TYPE = "struct<widths: binary, digits: binary>"
BITMAP_TYPE = "array<tinyint>"

_MAX_BITS = 62


@dataclass(frozen=True)
class FingerprintSpace:
    """The space of ``bits``-bit fingerprints, range-partitioned evenly over ``owners`` reducers."""

    bits: int
    owners: int

    @classmethod
    def holding(
        cls, num_items: int, spare_bits: int, owners: int
    ) -> "FingerprintSpace":
        """Size a space for ``num_items`` items, of which about one in ``2 ** spare_bits`` collides."""
        return cls(min(max(num_items, 1).bit_length() + spare_bits, _MAX_BITS), owners)

    def fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate 64-bit hashes to their leading ``bits`` bits."""
        return (hashes.view(np.uint64) >> np.uint64(64 - self.bits)).view(np.int64)

    def encode(
        self, sorted_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.StructArray]:
        """Encode sorted fingerprints as one run per owner. Return the owners, sizes and runs."""
        range_size = -(-(1 << self.bits) // self.owners)
        owners, sizes = count_sorted_values(sorted_values // range_size)
        gaps = np.diff(sorted_values, prepend=0)
        gaps[starts_of(sizes)] = sorted_values[starts_of(sizes)] - owners * range_size
        mean_gap = int(gaps.sum()) / max(len(gaps), 1)
        width = min(range(8), key=lambda width: 8 * width + mean_gap / 256**width)
        remainders = _to_le_bytes(gaps)[:, :width].ravel()
        fields = {
            "width": np.full(len(sizes), width, np.int8),
            "quotients": _encode_unary(gaps >> 8 * width, sizes),
            "remainders": to_binary_array(remainders, sizes * width).cast(pa.binary()),
        }
        return owners, sizes, pa.record_batch(fields).to_struct_array()


def decode_runs(runs: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode one owner's runs into fingerprints, relative to its range start, and run sizes."""
    quotients, sizes = _decode_unary(runs.field("quotients"))
    widths = np.repeat(runs.field("width").to_numpy(), sizes)
    gaps = quotients << 8 * widths | _decode_le_bytes(runs.field("remainders"), widths)
    # Prefix sums may overflow across runs, but their differences within a run are still correct.
    prefix_sums = run_offsets(gaps)
    return prefix_sums[1:] - np.repeat(prefix_sums[starts_of(sizes)], sizes), sizes


def encode_counts(counts: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
    """Encode runs of counts as variable-length integers. Zero takes a single bit."""
    widths = np.searchsorted(256 ** np.arange(8), counts, side="right")
    digits = to_binary_array(
        _to_le_bytes(counts)[_byte_mask(widths)], run_sums(widths, sizes)
    )
    fields = {
        "widths": _encode_unary(widths, sizes),
        "digits": digits.cast(pa.binary()),
    }
    return pa.record_batch(fields).to_struct_array()


def decode_counts(encoded: pa.StructArray) -> np.ndarray:
    """Decode the counts of all runs into one flat array."""
    widths, _ = _decode_unary(encoded.field("widths"))
    return _decode_le_bytes(encoded.field("digits"), widths)


def encode_bitmaps(flags: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Pack each run of booleans into bytes, least significant bit first."""
    data, lengths = _pack_bits(np.flatnonzero(flags), run_sums(flags, sizes), sizes)
    return to_list_array(data.view(np.int8), lengths)


def _pack_bits(
    set_bits: np.ndarray, set_bits_per_run: np.ndarray, bits_per_run: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the bit positions ``set_bits`` into byte-aligned runs. Return the bytes and run lengths."""
    lengths = (bits_per_run + 7) // 8
    bits = np.zeros(8 * lengths.sum(), bool)
    bits[
        set_bits + np.repeat(starts_of(8 * lengths - bits_per_run), set_bits_per_run)
    ] = True
    return np.packbits(bits, bitorder="little"), lengths


def _encode_unary(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    bit_offsets = run_offsets(values + 1)
    packed = _pack_bits(
        bit_offsets[1:] - 1, sizes, np.diff(bit_offsets[run_offsets(sizes)])
    )
    return to_binary_array(*packed).cast(pa.binary())


def _decode_unary(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, lengths = flatten_bytes(encoded)
    set_bits = np.flatnonzero(np.unpackbits(data, bitorder="little").view(bool))
    run_starts = 8 * starts_of(lengths)
    first_indices = np.searchsorted(set_bits, run_starts)
    values = np.diff(set_bits, prepend=-1) - 1
    values[first_indices] = set_bits[first_indices] - run_starts
    return values, np.diff(first_indices, append=len(set_bits))


def _to_le_bytes(values: np.ndarray) -> np.ndarray:
    return values.astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)


def _byte_mask(widths: np.ndarray) -> np.ndarray:
    return np.tri(9, 8, -1, bool).take(widths, axis=0)


def _decode_le_bytes(encoded: pa.Array, widths: np.ndarray) -> np.ndarray:
    values = np.zeros(len(widths), "<i8")
    _to_le_bytes(values)[_byte_mask(widths)] = flatten_bytes(encoded)[0]
    return values
