import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException

from pagemill.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpora import make_edge_case_corpus

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_pieces(doc_id, token_ids, capacity=2048):
    end_offsets = range(
        (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
    )
    for piece_index, end in enumerate(end_offsets):
        start = max(0, end - capacity)
        yield doc_id, piece_index, start, end - start, np.array(
            token_ids[start:end], "<u4"
        ).tobytes()


def collect_validated_sequences(packed_df, capacity=2048) -> dict:
    """Group pieces by sequence, asserting they are contiguous from offset 0 and within capacity."""
    sequences = defaultdict(list)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def reference_best_fit_bin_count(lengths, capacity=2048) -> int:
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=None,
        )
        if best_fit is not None:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append(
            (capacity if best_fit is None else best_fit) - length
        )
    return len(remaining_capacities)


def test_packs_every_token_exactly_once(documents, encode):
    boundary_rows = [(n, "a" + " a" * (n - 2)) for n in (2047, 2048, 2049, 4096)]
    rows = [*make_edge_case_corpus(), *boundary_rows, boundary_rows[2], (None, "no id")]
    packed_df = pack_pieces(split_into_pieces(documents(rows)), lot_items=16, fan_in=2)
    sequences = collect_validated_sequences(packed_df)
    assert Counter(
        row[:5] for pieces in sequences.values() for row in pieces
    ) == Counter(
        piece
        for doc_id, text in rows
        for piece in reference_pieces(doc_id, [*encode(text), 0])
    )
    for sequence in assemble_sequences(packed_df).collect():
        pieces = sequences.pop(sequence.sequence_id)
        assert sequence.ids == b"".join(piece.ids for piece in pieces)
        assert sequence.doc_ids == [piece.doc_id for piece in pieces]
    assert not sequences


def test_tree_packing_is_within_one_percent_of_single_task_best_fit(frame):
    rng = random.Random(0)
    lengths = [min(2048, math.ceil(rng.lognormvariate(6, 1))) for _ in range(3000)]
    pieces_df = frame(
        PIECES_SCHEMA, [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    )
    assert len(
        collect_validated_sequences(pack_pieces(pieces_df))
    ) == reference_best_fit_bin_count(lengths)
    tree_sequences = collect_validated_sequences(
        pack_pieces(pieces_df, lot_items=200, fan_in=3)
    )
    assert sum(map(len, tree_sequences.values())) == 3000
    assert len(tree_sequences) <= 1.01 * reference_best_fit_bin_count(lengths)


def test_merges_underfull_bins_across_tasks(frame):
    pieces_df = frame(PIECES_SCHEMA, [(doc_id, 0, 10) for doc_id in range(200)])
    assert (
        len(collect_validated_sequences(pack_pieces(pieces_df, lot_items=20, fan_in=2)))
        == 1
    )


def test_unmergeable_bins_stay_distributed_across_tasks(frame):
    pieces_df = frame(PIECES_SCHEMA, [(doc_id, 0, 1100) for doc_id in range(200)])
    sequences = collect_validated_sequences(pack_pieces(pieces_df, lot_items=20))
    assert len(sequences) == 200
    assert max(Counter(sequence_id >> 32 for sequence_id in sequences).values()) < 40


def test_rejects_piece_exceeding_capacity(frame):
    with pytest.raises(PySparkException, match="1 to 8 tokens"):
        pack_pieces(frame(PIECES_SCHEMA, [(1, 0, 9)]), capacity=8)


def test_empty_input(documents):
    assert pack_pieces(split_into_pieces(documents([]))).collect() == []
