import os
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from sensorscope.llm import packing, vector_packing
from sensorscope.llm.texts import documents


def laid_out(places, histogram):
    """Every document of a plan by itself: its sequence, offset and length."""
    for length, rows in places.items():
        ends = [*rows[1:, 0].tolist(), histogram[length]]
        for (first, each, sequence, offset), end in zip(rows.tolist(), ends):
            for k in range(end - first):
                yield sequence + k // each, offset + k % each * length, length


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30), min_size=1, max_size=15), st.sampled_from(vector_packing.MEASURES),
       st.integers(1, 9), st.integers(1600, 4000))
def test_plan_keeps_to_every_capacity_without_gaps(histogram, measure, most, cost):
    places, sequences = vector_packing.plan_sequences(histogram, 64, most, cost, measure)
    taken = {}
    for sequence, offset, length in laid_out(places, histogram):
        taken.setdefault(sequence, []).append((offset, length))
    assert Counter(n for parts in taken.values() for _, n in parts) == Counter(histogram)
    assert sorted(taken) == list(range(sequences))
    for parts in taken.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64 and len(parts) <= most and sum(n * n for _, n in parts) <= cost


def test_best_fit_takes_the_fullest_sequence():
    # 40 + 20 + 4 and 30 + 30 + 4 fill two sequences of 64
    assert vector_packing.plan_sequences({40: 1, 30: 2, 20: 1, 4: 2}, 64)[1] == 2


def test_pieces_too_long_for_the_cost_are_refused():
    assert vector_packing.longest_piece(64, 1000) == 31
    with pytest.raises(ValueError, match="fits no sequence"):
        vector_packing.plan_sequences({32: 1}, 64, max_cost=1000)


def test_documents_stay_whole_and_keep_their_place(make, odd_texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, packing.WORD_TOKENIZER)
    texts = [*odd_texts, *odd_texts[:9]]
    pieces = packing.tokenize_pieces(documents(make(texts)), path, capacity=128, end_id=0)
    rows = vector_packing.pack_whole(pieces.union(pieces.where("doc_id = 3")), 128, max_documents=4).collect()
    assert len(rows) == pieces.count() + 1
    taken = {}
    for r in rows:
        assert r["length"] == min(128, r["doc_tokens"] - r["start"])
        taken.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in taken.values():
        starts = sorted(parts)
        assert [s for s, _ in starts] == [sum(n for _, n in starts[:k]) for k in range(len(starts))]
        assert sum(n for _, n in parts) <= 128 and len(parts) <= 4
    assert vector_packing.pack_whole(pieces.where("doc_id < 0"), 128).count() == 0
