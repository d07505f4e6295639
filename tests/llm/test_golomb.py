"""Round-trip and size tests for the encodings exchanged between tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from parcelclock.llm.golomb import (
    FingerprintSpace,
    decode_counts,
    decode_runs,
    encode_bitmaps,
    encode_counts,
)


def runs_strategy(elements):
    return st.lists(st.lists(elements, min_size=1, max_size=20), min_size=1, max_size=6)


def flatten_runs(runs):
    return np.concatenate(runs), np.array([len(run) for run in runs])


@settings(deadline=None)
@given(runs_strategy(st.integers(0, 2**64 - 1)), st.integers(1, 62), st.integers(1, 9))
def test_each_owner_decodes_runs_from_all_senders(hashes_by_sender, bits, num_owners):
    space = FingerprintSpace(bits, num_owners)
    range_size = -(-(2**bits) // num_owners)
    sent = [
        np.sort(space.fingerprints(np.array(hashes, np.uint64)))
        for hashes in hashes_by_sender
    ]
    owner_ids, _, runs = zip(*map(space.encode, sent), strict=True)
    owner_ids = np.concatenate(owner_ids)
    runs = pa.concat_arrays(runs)
    sent = np.concatenate(sent)
    for owner in set(owner_ids):
        received, _ = decode_runs(runs.filter(owner_ids == owner))
        assert 0 <= owner < num_owners
        assert list(received + owner * range_size) == list(
            sent[sent // range_size == owner]
        )


@settings(deadline=None)
@given(
    runs_strategy(st.sampled_from([0, 1, 255, 256, 2**56]) | st.integers(0, 2**63 - 1))
)
def test_counts_round_trip(runs):
    counts, sizes = flatten_runs(runs)
    assert list(decode_counts(encode_counts(counts, sizes))) == list(counts)


@settings(deadline=None)
@given(runs_strategy(st.booleans()))
def test_bitmaps_are_lsb_first(runs):
    for run, bitmap in zip(
        runs, encode_bitmaps(*flatten_runs(runs)).to_pylist(), strict=True
    ):
        assert [bool(bitmap[i // 8] >> i % 8 & 1) for i in range(len(run))] == run


def test_encoded_bits_per_fingerprint_are_close_to_spare_bits():
    hashes = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    space = FingerprintSpace.holding(len(hashes), spare_bits=16, owners=10)
    *_, runs = space.encode(np.sort(space.fingerprints(hashes)))
    assert 8 * runs.nbytes / len(hashes) < 16 + 3
