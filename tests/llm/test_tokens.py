"""Token files and packing against encoding each text at once."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from patronage.llm import packing, token_files, tokens
from patronage.llm.packing import pack_documents, plan_sequences
from patronage.llm.token_files import pack, read_token_files, unpack, write_token_files
from patronage.llm.tokens import Encoder, read_definition

TEXTS = [
    None, "", " ", "the", "The cat, the  dog   and \n the\tbird.", "x" * 5000, "a <|endoftext|> b", "Ünïcödé Straße ñandú",
    "don't DON'T it's", "日本語 テキスト", "é İstanbul", "1,234.5 *** ok", "line.\nNext line", "a\x1cb \x0b c", "word " * 9000,
]
FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected(name, text):
    ids = Tokenizer.from_file(tokenizer(name)).encode(text or "", add_special_tokens=False).ids + [2]
    return np.array(ids, "<u4")


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_whole_text_encoding(name):
    encoder = Encoder(read_definition(tokenizer(name)))
    for text in TEXTS:
        assert encoder.encode(text or "") + b"\2\0\0\0" == expected(name, text).tobytes(), text


@pytest.mark.parametrize("shared", [1, 100, 16 << 20])
@pytest.mark.parametrize("name", FILES)
def test_texts_encoded_together_equal_whole_text_encoding(name, shared, monkeypatch):
    monkeypatch.setattr(tokens, "SHARED_BYTES", shared)
    encoder = Encoder(read_definition(tokenizer(name)))
    # Made up: special tokens in either case, accents apart from their letters, punctuation in odd places.
    odd = ["<|ENDOFTEXT|> A<|endoftext|>B", "T\u0308 e\u0301. W\u030a", "a.'s b.'S (c)'t d\u2026. E.\u2026", "\n\n A.\r\nB\u00a0c ", "ΑΣ. ΣΑΣ"]
    for texts in (TEXTS + odd, odd[::-1] + TEXTS[::-1], ["", None], [" "], []):
        found = list(encoder.encode_all(pa.array(texts, pa.string())))
        assert [f + b"\2\0\0\0" for f in found] == [expected(name, t).tobytes() for t in texts]


def test_each_distinct_word_is_merged_once(monkeypatch):
    encoder, merged = Encoder(read_definition(tokenizer(FILES[1]))), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda word: merged.append(word) or learn(word))
    list(encoder.encode_all(pa.array(["Cat, dog.\nCat", "cat dog\n\nDOG,", "dog. cat"])))
    assert sorted(merged) == ["", ",", ".", "cat", "dog"]


@pytest.mark.parametrize("name", FILES)
def test_only_repeated_words_stay_in_memory(name):
    encoder = Encoder(read_definition(tokenizer(name)))
    # Made up: every word but "the" occurs once.
    letters = "abcdefghij"
    rare = ["".join(letters[int(d)] for d in str(i)) for i in range(10_000, 30_000)]
    text = "the " + " the ".join(rare)
    assert [f + b"\2\0\0\0" for f in encoder.encode_all(pa.array([text]))] == [expected(name, text).tobytes()]
    assert len(encoder._known) < 10


@pytest.mark.parametrize("width", [1, 7, 8, 13, 16, 17, 32])
def test_packed_ids_are_read_from_any_position(width):
    ids = np.random.default_rng(1).integers(0, 1 << width, 1003, dtype=np.uint64).astype(np.uint32)
    data = pack(ids, width)
    assert len(data) == -(-len(ids) * width // 8)
    for start, end in ((0, 1003), (0, 0), (5, 6), (8, 17), (995, 1003)):
        assert unpack(data, width, start, end).tolist() == ids[start:end].tolist()


def rows(spark):
    found = [(i * 3 % 16, t, i) for i, t in enumerate(TEXTS)] + [(None, "no key", 0), (3, "again", 0), (3, "again", 0)]
    return found, spark.createDataFrame(found, "doc_id long, text string, start int").repartition(4)


def test_files_give_back_all_ids_in_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 2000)
    found, docs = rows(spark)
    write_token_files(docs, str(tmp_path / "ids"), tokenizer(FILES[0]), 2)
    read = read_token_files(spark, str(tmp_path / "ids")).orderBy("start").collect()
    start, keys = 0, []
    digests = {(k, len(e), zlib.crc32(e.tobytes())) for k, t, _ in found for e in [expected(FILES[0], t)]}
    for r in read:
        assert r["start"] == start and (r["doc_id"], r["n_tokens"], r["ids_crc32"]) in digests
        start += r["n_tokens"]
        keys.append(-1 if r["doc_id"] is None else r["doc_id"])
    assert keys == sorted(keys) and len(keys) == len(found)
    write_token_files(docs.limit(0), str(tmp_path / "none"), tokenizer(FILES[0]), 2)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("window", [64, 4096])
def test_every_id_lies_in_one_piece(spark, window):
    found, docs = rows(spark)
    pieces = pack_documents(docs, tokenizer(FILES[1]), 2, window).collect()
    texts = {k: expected(FILES[1], t) for k, t, _ in found if k != 3}
    covered, sequences = dict.fromkeys(texts, 0), {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
        if p["doc_id"] in texts:
            ids = texts[p["doc_id"]]
            assert p["start"] == covered[p["doc_id"]] and p["doc_tokens"] == len(ids)
            assert p["ids"] == ids[p["start"] : p["start"] + p["length"]].tobytes()
            covered[p["doc_id"]] += p["length"]
    assert covered == {k: len(v) for k, v in texts.items()}
    ends = []
    for spans in sequences.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at and length > 0
            at += length
        ends.append(at)
    assert max(ends) <= window and sum(e < window for e in ends) <= 1
    assert pack_documents(docs.limit(0), tokenizer(FILES[1]), 2).count() == 0


def test_most_pieces_stay_whole():
    lengths = np.random.default_rng(2).lognormal(6, 1, 40_000).astype(int) + 1
    counts = np.bincount(lengths[lengths < 4096], minlength=4097)
    plan, sequences = plan_sequences(counts)
    loose = plan[plan["times"] == 0]
    whole = counts.copy()
    whole[loose["length"]] = loose["rank"]
    assert (whole * np.arange(4097)).sum() == 4096 * sequences
    assert whole.sum() > 0.8 * counts.sum()


def test_least_squares_finds_the_repeats():
    counts = np.array([0, 6, 0, 0, 0, 0, 3, 0, 0])  # three times: 1 + 1 + 6
    assert packing.repeat_counts(np.array([[1, 2, 6]]), counts).round(3).tolist() == [3]
