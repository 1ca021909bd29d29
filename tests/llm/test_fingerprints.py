"""Tests for MinHash fingerprints, checked against exact Jaccard similarities."""

import numpy as np
import pytest

from adtally.llm.arrays import splitmix64
from adtally.llm.fingerprints import MinHash, as_hex, densify
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    mutate_text,
    prose,
    reference_shingles,
    with_conflicting_columns,
)

EMPTY_HASH = np.iinfo(np.uint64).max


def compute_similarities(spark, pairs, scheme=MinHash()):
    df = spark.createDataFrame(pairs, "a string, b string")
    similarity = scheme.likeness(scheme.fingerprint("a"), scheme.fingerprint("b"))
    return np.array([row[0] for row in df.select(similarity).collect()])


@pytest.mark.parametrize(
    "scheme", [MinHash(), MinHash(bins=1024, bits=1), MinHash(256, 16)]
)
@pytest.mark.parametrize("words", [24, 1200])
def test_similarity_estimate_is_unbiased_for_short_and_long_texts(spark, scheme, words):
    pairs = [
        (prose(words, n), mutate_text(prose(words, n), words // 24, n))
        for n in range(150)
    ]
    shingle_sets = [(reference_shingles(a), reference_shingles(b)) for a, b in pairs]
    errors = compute_similarities(spark, pairs, scheme) - [
        len(a & b) / len(a | b) for a, b in shingle_sets
    ]
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        compute_similarities(spark, [(f"a{n}", f"b{n}") for n in range(200)]).max()
        < 0.1
    )


def test_long_text_is_not_truncated(spark):
    prefix = prose(100_000, 0)
    (similarity,) = compute_similarities(
        spark, [(f"{prefix} {prose(50_000, 1)}", f"{prefix} {prose(50_000, 2)}")]
    )
    assert similarity == pytest.approx(0.5, abs=0.1)


def test_densification_uses_first_occupied_bin_in_probe_sequence():
    rng = np.random.default_rng(0)
    min_hashes = rng.integers(1 << 62, size=(30, 32)).astype(np.uint64)
    min_hashes[rng.random(min_hashes.shape) < 0.9] = EMPTY_HASH
    for row, dense_row in zip(min_hashes, densify(min_hashes), strict=True):
        for bin_index in range(32):
            probed = [
                row[bin_index],
                *row[splitmix64(bin_index << 32 | np.arange(2000)) % 32],
            ]
            assert dense_row[bin_index] == next(
                (value for value in probed if value != EMPTY_HASH), EMPTY_HASH
            )


def test_fingerprints_are_deterministic_and_treat_null_as_empty(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "fingerprint"
    ).repartition(3)
    actual = sorted(
        docs.select("doc_id", as_hex(MinHash().fingerprint("text"))).collect()
    )
    fingerprints = [row[1] for row in actual]
    assert fingerprints[:6] == fingerprints[6:] and {
        len(fingerprint) for fingerprint in fingerprints
    } == {256}
    assert len(set(fingerprints[:3])) == 1 and len(set(fingerprints)) == 4
    assert compute_similarities(spark, [(None, ""), ("A b", "a  B")]).tolist() == [1, 1]
    assert documents(spark, []).select(MinHash().fingerprint("text")).collect() == []


def test_rejects_fingerprint_size_that_is_not_word_aligned():
    with pytest.raises(ValueError):
        MinHash(bins=10, bits=4)
