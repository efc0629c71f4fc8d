import itertools
import math
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagemill.llm.mixing import (
    allocate_capped_targets,
    golden_ratio_stride,
    mix_sources,
    resample_documents,
)
from tests.llm.corpora import index_by_doc_id, make_edge_case_corpus, words_of

SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def reference_targets(total, weights, caps):
    capped = set()
    while True:
        remaining = total - sum(caps[i] for i in capped)
        uncapped_weight = sum(w for i, w in enumerate(weights) if i not in capped)
        targets = [
            caps[i] if i in capped else remaining * w / uncapped_weight
            for i, w in enumerate(weights)
        ]
        over_cap = {i for i, target in enumerate(targets) if target > caps[i]}
        if not over_cap:
            return targets
        capped |= over_cap


def make_corpus():
    rng = random.Random(0)
    sources = rng.choices(["web", "Books", "é", None], [12, 3, 4, 2], k=400)
    rows = [
        (doc_id, "w " * rng.randrange(200), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (doc_id, text, "web") for doc_id, text in make_edge_case_corpus(5000)
    ]
    return [
        *rows,
        *edge_case_rows,
        (500, "just four words here", "rare"),
        (501, None, "blank"),
    ]


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(1, 3), st.integers(0, 50)), min_size=1, max_size=8)
)
def test_redistributes_excess_from_capped_sources_by_weight(sources):
    weights, sizes = zip(*sources)
    total = Fraction(sum(sizes))
    caps = [3 * size for size in sizes]
    assert allocate_capped_targets(total, weights, caps) == reference_targets(
        total, weights, caps
    )


@pytest.mark.parametrize("n_slots", [1, 2, 6, 1000, 30030, 2**40])
def test_stride_is_coprime_with_slot_count(n_slots):
    assert math.gcd(golden_ratio_stride(n_slots), n_slots) == 1


def test_samples_target_word_count_per_source(untidy, many_partitions):
    rows = make_corpus()
    allocations = index_by_doc_id(
        mix_sources(untidy(rows, SOURCE_DOCS_SCHEMA), (1, 2, 3)).taken()
    )
    assert {doc_id: row.size for doc_id, row in allocations.items()} == {
        doc_id: len(words_of(text)) for doc_id, text, _ in rows
    }
    sources = ["Books", "blank", "rare", "web", "é", None]
    groups = [
        [row for row in allocations.values() if row.source == source]
        for source in sources
    ]
    sizes = [sum(row.size for row in group) for group in groups]
    targets = reference_targets(
        sum(sizes), [1, 2, 3, 1, 2, 3], [3 * size for size in sizes]
    )
    for group, size, target in zip(groups, sizes, targets):
        assert all(
            (row.source_size, row.target) == (size, pytest.approx(target))
            for row in group
        )
        assert sum(row.taken for row in group) == round(target)
        epochs = [row.taken / row.size for row in group if row.size]
        assert all(
            math.floor(target / size) <= n <= math.ceil(target / size) <= 3
            for n in epochs
        )
        assert sum(not n.is_integer() for n in epochs) <= 1


def test_schedule_is_deterministic_and_every_prefix_follows_weights(documents):
    rows = make_corpus()
    weights = {"web": 5, "é": 2, None: 1}
    schedules = [
        sorted(
            mix_sources(
                documents(rows, SOURCE_DOCS_SCHEMA, partitions), weights, 0.5, 3, 32
            ).schedule.collect()
        )
        for partitions in (1, 5)
    ]
    assert schedules[0] == schedules[1]
    source_by_id = {doc_id: source for doc_id, _, source in rows}
    blocks = defaultdict(list)
    for segment in schedules[0]:
        assert segment.offset == sum(
            previous.n_words for previous in blocks[segment.slot]
        )
        blocks[segment.slot].append(segment)
    assert list(blocks) == list(range(len(blocks)))
    assert (
        sum(
            sum(segment.n_words for segment in segments) != 32
            for segments in blocks.values()
        )
        <= 3
    )
    source_order = [
        source
        for segments in blocks.values()
        for source in {source_by_id[s.doc_id] for s in segments}
    ]
    assert len(source_order) == len(blocks) and set(source_order) == set(weights)
    for source, weight in weights.items():
        cumulative_counts = itertools.accumulate(
            name == source for name in source_order
        )
        assert (
            max(
                abs(count - n * weight / 8)
                for n, count in enumerate(cumulative_counts, start=1)
            )
            < 4
        )


def test_resampling_repeats_whole_rows(untidy, documents):
    rows = [(doc_id, "a b", "big") for doc_id in range(9)] + [
        (9, "c d", "small"),
        (10, None, "small"),
    ]
    resampled_rows = resample_documents(
        untidy(rows, SOURCE_DOCS_SCHEMA), (1, 1)
    ).collect()
    assert Counter(row.source for row in resampled_rows) == {"big": 7, "small": 3}
    assert set(resampled_rows) <= set(documents(rows, SOURCE_DOCS_SCHEMA).collect())


def test_empty_input_and_null_text(documents):
    assert mix_sources(documents([], SOURCE_DOCS_SCHEMA), (1,)).taken().collect() == []
    result_df = mix_sources(
        documents([(1, None, None)], SOURCE_DOCS_SCHEMA), (1,)
    ).taken()
    assert result_df.collect() == [(1, None, 0, 0, 0.0, 0)]
