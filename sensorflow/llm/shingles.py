"""Word shingle sets of texts and their SuperMinHash signatures, computed in numpy.

Words are runs of anything but ASCII white space, with A-Z in lower case.
"""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
MULTIPLIER = 0x9E3779B97F4A7C15


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str, size: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct `size`-word shingles of a text.

    A text with fewer words has its whole word sequence as its one shingle; a text
    without words has none.
    """
    words = text.encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - size + 1
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(MULTIPLIER) + hashes[i : i + count]
    return np.unique(mix(total))


def digest(shingles: np.ndarray) -> bytes:
    """A 128-bit name of a shingle set; equal sets have equal names."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def super_minhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of `slots` values for each non-empty set.

    Every element visits all slots in an order of its own; its value in the slot it
    visits at step j is j plus a random fraction, and a slot keeps its least value. As
    later steps only bring larger values, a set is done after the first step at which all
    its slots are filled, which is the second or third for all but short texts. The visits
    of an element go round the slots with a random start and stride. With a prime number
    of slots, that makes the places of any two slots as independent as a random
    permutation does, and so gives the same variance.
    """
    signature = np.full((len(sets), slots), np.iinfo(np.uint32).max, np.uint32)
    flat = signature.reshape(-1)
    lengths = np.array([len(s) for s in sets], np.int64)
    owner = np.repeat(np.arange(len(sets)), lengths)
    element = np.concatenate([np.empty(0, np.uint64), *sets])
    order = mix(element ^ np.uint64(MULTIPLIER))
    slot = (order % np.uint64(slots)).astype(np.int64)
    stride = ((order >> np.uint64(32)) % np.uint64(slots - 1)).astype(np.int64) + 1
    for step in range(slots):
        fraction = mix(element + np.uint64((step + 1) * MULTIPLIER % 2**64)) >> np.uint64(39)
        value = fraction.astype(np.uint32) | np.uint32(step << 25)
        np.minimum.at(flat, owner * slots + slot, value)
        open_sets = signature.max(axis=1) == np.iinfo(np.uint32).max
        left = open_sets[owner]
        if not left.any():
            break
        owner, element, slot, stride = owner[left], element[left], slot[left], stride[left]
        slot = (slot + stride) % slots
    return signature


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit hash for each band of `rows` successive slots; slots left over are not used."""
    bands = signature.shape[1] // rows
    parts = signature[:, : bands * rows].reshape(len(signature), bands, rows).astype(np.uint64)
    total = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2]).copy()
    for i in range(rows):
        total = mix(total * np.uint64(MULTIPLIER) + parts[:, :, i])
    return total.view(np.int64)
