"""Packing: whole documents, full coverage, no overlap, few sequences."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from paddock.llm.packing import pack_documents, plan_sequences
from paddock.llm.tokens import TextEncoder, read_vocabulary


def places(counts, capacity):
    taken = defaultdict(list)
    for length, rank, number, first, offset in plan_sequences(counts, capacity):
        for i in range(number):
            taken[first + i].append((offset, length))
    return taken


def test_plan_places_each_piece_once_without_gaps():
    rng = random.Random(3)
    for capacity in (1, 2, 7, 100):
        for _ in range(60):
            counts = Counter(rng.randint(1, capacity) for _ in range(rng.randint(0, 80)))
            taken = places(counts, capacity)
            assert Counter(n for s in taken.values() for _, n in s) == counts
            for items in taken.values():
                end = 0
                for offset, length in sorted(items):
                    assert offset == end
                    end += length
                assert end <= capacity


def test_plan_comes_close_to_the_least_number_of_sequences():
    rng = random.Random(5)
    counts = Counter(min(4096, int(rng.lognormvariate(6.5, 1))) or 1 for _ in range(20_000))
    least = -(-sum(n * c for n, c in counts.items()) // 4096)
    assert len(places(counts, 4096)) <= 1.01 * least


def test_large_items_pair_up():
    assert len(places(Counter({60: 3, 40: 3, 34: 2}), 100)) == 4


def test_ids_equal_those_of_whole_texts():
    texts = ["", " ", "It's a TEST, isn't it?! 42 x²", "Haß\tÜber\x85naïve ªº", "ΟΔΟΣ Σ", "İstanbul J̌ é",
             "a<|endoftext|>b", "..,;x--'s'S 'LL", "\x1c\x00a\x1fb", "日本語 text", "word " * 5000, "ŉ ſtart ŀ"]
    vocabulary = read_vocabulary()
    plain = Tokenizer.from_str(vocabulary)
    assert TextEncoder(vocabulary).encode(texts) == [
        np.array(plain.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]


def test_pack_documents(spark):
    rows = [(1, "one two three", "x"), (1, "one two three", "x"), (None, None, None), (2, "", "y"),
            (3, "many words here " * 40, None)]
    out = pack_documents(spark.createDataFrame(rows, "doc_id int, text string, sequence_id string"), 16).collect()
    plain = Tokenizer.from_str(read_vocabulary())
    got = Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in out)
    want = Counter()
    for doc_id, text, _ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 16)):
            own = ids[start:start + 16]
            want[doc_id, piece, start, len(own), zlib.crc32(own.tobytes())] += 1
    assert got == want
    taken = defaultdict(list)
    for r in out:
        taken[r.sequence_id].append((r.offset, r.length))
    for items in taken.values():
        assert [o for o, _ in sorted(items)] == [sum(n for _, n in sorted(items)[:k]) for k in range(len(items))]
        assert sum(n for _, n in items) <= 16
    assert pack_documents(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_encoder_forgets_rare_words():
    encoder = TextEncoder(read_vocabulary())
    made_up = [" ".join(f"the w{k}x" for k in range(at, at + 500)) for at in range(0, 300_000, 500)]
    first = encoder.encode(made_up[:1])
    for at in range(0, len(made_up), 100):
        encoder.encode(made_up[at:at + 100])
    assert len(encoder.ids) < 260_000
    assert "the" in encoder.ids and encoder.encode(made_up[:1]) == first


def test_encoder_remembers_words_without_their_punctuation():
    encoder = TextEncoder(read_vocabulary())
    text = "cat, (cat) cat! Cat."
    assert encoder.encode([text, "", text]) == encoder.whole([text, "", text])
    assert {w for w in encoder.ids if "cat" in w} == {"cat"}


def test_encoder_splits_and_lowers_like_the_tokenizer():
    encoder = TextEncoder(read_vocabulary())
    texts = [f"{c}Ab{c}{c}C1 {c} d{c}" for c in map(chr, range(0x250))] + [" ", "\n"]
    assert encoder.encode(texts) == encoder.whole(texts)
