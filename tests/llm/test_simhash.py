import random

import pytest
import xxhash

from pagemill.llm import simhash
from pagemill.llm.components import connected_components
from pagemill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from tests.llm.corpora import index_by_doc_id, make_edge_case_corpus, generate_text


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, tuple]:
    assignments = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in assignments else [root_id]
        while stack:
            fingerprint = fingerprints[stack.pop()]
            for doc_id, candidate in fingerprints.items():
                if (
                    doc_id not in assignments
                    and (fingerprint ^ candidate).bit_count() <= max_distance
                ):
                    assignments[doc_id] = (doc_id, to_signed_int64(candidate), root_id)
                    stack.append(doc_id)
    return assignments


def make_clustered_fingerprints(n_points: int) -> dict[int, int]:
    """Generate near-duplicate chains, a dense cluster, and fingerprints with equal popcounts."""
    rng = random.Random(5)

    def flip_random_bits(bits: int, n: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n))

    points = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(points) < n_points:
        points.append(flip_random_bits(rng.choice(points), rng.randint(0, 5)))
        points.append(flip_random_bits(points[2], rng.randint(0, 3)))
        points.append(
            0x5555555555555555 ^ sum(3 << 2 * i for i in rng.sample(range(32), 2))
        )
    return dict(zip(rng.sample(range(10**6), len(points)), points))


def test_fingerprints_and_groups_match_brute_force(untidy):
    original = generate_text(random.Random(2), 900).split()
    edited_rows = [
        (n, " ".join(original[:n] + ["EDIT"] + original[n + 1 :]))
        for n in range(0, 900, 60)
    ]
    rows = make_edge_case_corpus(4000) + edited_rows
    expected = reference_groups(
        {doc_id: reference_simhash(text) for doc_id, text in rows}, 3
    )
    assert len({group for _, _, group in expected.values()}) < len(rows) - 10
    assert index_by_doc_id(find_near_duplicates(untidy(rows))) == expected


@pytest.mark.parametrize(
    ("distance", "segment_bits", "cell_points", "max_grids"),
    [(3, 2, 512, 1024), (3, 2, 8, 64), (3, 8, 40, 16), (0, 4, 8, 1024), (5, 1, 30, 36)],
)
def test_groups_all_fingerprints_within_hamming_distance(
    frame, many_partitions, monkeypatch, distance, segment_bits, cell_points, max_grids
):
    monkeypatch.setattr(simhash, "MAX_GRIDS", max_grids)
    points = make_clustered_fingerprints(450)
    df = frame(
        "doc_id long, fingerprint long",
        [(n, to_signed_int64(bits)) for n, bits in points.items()],
    )
    groups_df = group_fingerprints(df, distance, segment_bits, cell_points)
    assert index_by_doc_id(groups_df) == reference_groups(points, distance)


def test_connected_components_labels_chain_and_star_by_min_node(frame):
    chain = random.Random(0).sample(range(100, 200), 100)
    edges = [sorted(pair, reverse=True) for pair in zip(chain, chain[1:])]
    edges += [(99, leaf) for leaf in range(50)]
    actual = dict(connected_components(frame("high long, low long", edges)).collect())
    assert actual == dict.fromkeys(range(101, 200), 100) | dict.fromkeys(
        [*range(1, 50), 99], 0
    )


def test_drop_near_duplicates_keeps_min_doc_id_and_preserves_columns(untidy, documents):
    rows = [
        (4, "a b c d"),
        (2, "A  B c\nd"),
        (3, None),
        (5, " "),
        (9, "something else entirely"),
    ]
    assert index_by_doc_id(drop_near_duplicates(untidy(rows))) == index_by_doc_id(
        documents(rows[1:3] + rows[4:])
    )


def test_empty_input(documents):
    assert find_near_duplicates(documents([])).collect() == []
