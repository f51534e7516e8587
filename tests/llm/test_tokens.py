"""Packing and record files, against the tokenizer itself. All texts are made up for the test."""

import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from smogflow.llm.crc32c import crc32c
from smogflow.llm.packing import closest_fill, pack
from smogflow.llm.records import frame, read_index, read_records, unframe, write_records
from smogflow.session import fresh_dir

ODD_TEXTS = [
    (1, "Don't STOP, it's 12.5% of İstanbul é ΣΑΣ \x1c \x85 a,b. <|endoftext|>ab ... <|ENDOFTEXT|> X<|EndOfText|>Y Z<|startoftext|>"), (2, None), (3, ""), (4, " \n\t "),
    (5, "The river, the River.\n" * 900), (6, "same text"), (7, "same text"), (-8, "x" * 5000), (9, "naïve café, déjà-vu!"),
]


@pytest.fixture(scope="module")
def encoded(tokenizers):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/word_bpe_49k.json")
    return lambda text, end: tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


def as_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def test_closest_fill_is_the_best_choice():
    rng = random.Random(3)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        capacity = rng.randint(1, 60)
        sums = (sum(a * n for a, n in zip(counts, ns)) for ns in itertools.product(*(range(n + 1) for n in counts.values())))
        taken = closest_fill(counts, capacity)
        assert sum(a * n for a, n in taken.items()) == max(x for x in sums if x <= capacity)
        assert all(n <= counts[a] for a, n in taken.items())


def test_every_token_is_packed_once_without_gaps(spark, tokenizers, encoded):
    docs = spark.createDataFrame([(*r, "x") for r in ODD_TEXTS], "doc_id long, text string, ids string")
    rows = pack(docs, f"{tokenizers}/word_bpe_49k.json", capacity=64).collect()
    for doc_id, text in ODD_TEXTS:
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        ids = [i for r in own for i in as_ids(r.ids)]
        assert ids == encoded(text, 2) and all(r.doc_tokens == len(ids) for r in own)
        assert [r.start for r in own] == [0, *itertools.accumulate(r.length for r in own)][:-1]
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n == 64 or n & (n - 1) == 0 for n in sequences.values())
    assert pack(docs.limit(0), f"{tokenizers}/word_bpe_49k.json").count() == 0


def test_record_files_round_trip_in_order(spark, tokenizers, encoded):
    folder = fresh_dir(spark, "test-records")
    write_records(spark.createDataFrame(ODD_TEXTS, "doc_id long, text string"), folder, f"{tokenizers}/word_bpe_49k.json")
    index = read_index(spark, folder)
    rows = {r.doc_id: r for r in read_records(index.orderBy("n_tokens"), folder).collect()}
    start = 0
    for doc_id, text in sorted(ODD_TEXTS):
        ids = encoded(text, 1)
        assert as_ids(rows[doc_id].ids) == ids and rows[doc_id].start == start and rows[doc_id].n_tokens == len(ids)
        start += len(ids)


def test_damaged_record_is_refused():
    record = bytearray(frame(b"some token ids"))
    assert unframe(bytes(record)) == b"some token ids"
    record[14] ^= 1
    with pytest.raises(ValueError):
        unframe(bytes(record))


def test_crc32c_known_values():
    assert crc32c(b"123456789") == 0xE3069283 and crc32c(bytes(32)) == 0x8A9136AA and crc32c(b"") == 0
    assert crc32c(b"a" * 5000) != crc32c(b"a" * 5001)
    assert zlib.crc32(b"123456789") != crc32c(b"123456789")
