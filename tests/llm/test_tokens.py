import os
import zlib
from array import array

from hypothesis import given
from hypothesis import strategies as st

from sensorscope.llm import byte_bpe, packing
from sensorscope.llm.texts import documents


def test_pieces_hold_every_id_once_and_fill_windows(make, odd_texts, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, packing.WORD_TOKENIZER)
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_pieces(packing.tokenize_pieces(documents(make(odd_texts)), path, capacity=256), capacity=256).collect()
    for k, text in enumerate(odd_texts, 1):
        ids = array("I", tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT])
        own = sorted((r for r in rows if r["doc_id"] == k), key=lambda r: r["start"])
        assert b"".join(r["token_ids"] for r in own) == ids.tobytes()
        assert [r["start"] for r in own] == list(range(0, len(ids), 256)) and {r["doc_tokens"] for r in own} == {len(ids)}
    windows = {}
    for r in rows:
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(windows) <= -(-sum(r["length"] for r in rows) // 256) + 1


def test_packing_keeps_repeated_rows_and_takes_empty_tables(make, tokenizer_dir):
    path = os.path.join(tokenizer_dir, packing.WORD_TOKENIZER)
    twice = documents(make(["one two"])).union(documents(make(["one two"])))
    rows = packing.pack_pieces(packing.tokenize_pieces(twice, path)).collect()
    assert len({(r["sequence_id"], r["offset"]) for r in rows}) == 2
    assert packing.pack_pieces(packing.tokenize_pieces(documents(make([])), path)).count() == 0


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 50), min_size=1, max_size=20))
def test_plan_uses_every_piece_and_no_window_overflows(histogram):
    left = dict(histogram)
    for window, times in packing.plan_windows(histogram, capacity=64):
        assert times > 0 and sum(x * n for x, n in window.items()) <= 64
        for length, n in window.items():
            left[length] -= n * times
    assert not any(left.values())


def test_fill_finds_the_best_sum():
    from itertools import product

    available = {7: 2, 11: 1, 13: 3}
    for room in range(60):
        best = max(s for a, b, c in product(range(3), range(2), range(4)) if (s := 7 * a + 11 * b + 13 * c) <= room)
        assert sum(x * n for x, n in packing._fill(room, available).items()) == best


def test_byte_bpe_equals_whole_text_encoding_whatever_the_chunks(make, odd_texts, tokenizer_dir):
    ranks = os.path.join(tokenizer_dir, byte_bpe.RANKS)
    encoding = byte_bpe._encoding(ranks, byte_bpe.PATTERN)
    expected = {k: array("I", encoding.encode_ordinary(t or "")).tobytes() for k, t in enumerate(odd_texts, 1)}
    for chunk, overlap in ((65_536, 2_048), (60, 12)):
        coded = byte_bpe.encode_texts(documents(make(odd_texts)), ranks, chunk_chars=chunk, overlap_chars=overlap)
        rows = byte_bpe.decode_texts(coded, ranks).collect()
        assert {r["doc_id"]: bytes(r["token_ids"]) for r in rows} == expected
        assert all(bytes(r["decoded"]) == (odd_texts[r["doc_id"] - 1] or "").encode() for r in rows)
    assert byte_bpe.encode_texts(documents(make([])), ranks).count() == 0


def test_word_ids_equal_the_tokenizers_checksum(tokenizer_dir):
    path = os.path.join(tokenizer_dir, packing.WORD_TOKENIZER)
    words = packing.WordIds(path)
    for text in ("ΟΔΟΣ ΟΔΟΣ", "á éÅ", "<|endoftext|> x", "1234 5,6", "​zero​ width"):
        ids = array("I", words.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        assert zlib.crc32(words.encode(text)) == zlib.crc32(ids), text
