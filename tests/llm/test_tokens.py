"""Token ids against the tokenizer libraries themselves, and files read back."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from murmur.llm import sentence_pieces, token_lists
from murmur.llm.piece_cache import ColumnPieceCache, PieceCache
from tests.llm.conftest import odd_rows


def test_token_lists_round_trip(spark, odd_docs, tokenizer_dir, tmp_path):
    file = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    plain = Tokenizer.from_file(file)
    token_lists.write_token_lists(odd_docs, str(tmp_path / "lists"), file)
    stored = token_lists.read_token_lists(spark, str(tmp_path / "lists"))
    want = sorted((-1 if i is None else i, [*plain.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, *_ in odd_rows())
    assert sorted((-1 if r.id is None else r.id, r.tokens) for r in stored.collect()) == want
    got = sorted(token_lists.token_list_digest(spark, str(tmp_path / "lists")).collect(), key=lambda r: r.start)
    assert [-1 if r.id is None else r.id for r in got] == [w[0] for w in want]
    assert [r.start for r in got] == [0, *np.cumsum([r.n_tokens for r in got])[:-1]]
    sums = {(i, zlib.crc32(np.array(ids, dtype="<u4").tobytes())) for i, ids in want}
    assert {(-1 if r.id is None else r.id, r.ids_crc32) for r in got} == sums


def test_sentence_pieces_match_the_library(odd_docs, tokenizer_dir):
    file = os.path.join(tokenizer_dir, "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    rows = sentence_pieces.decode_pieces(sentence_pieces.encode_pieces(odd_docs, file), file).collect()
    assert len(rows) == len(odd_rows())
    for row in rows:
        assert row.token_ids == library.encode(row.text or "")
        assert row.decoded == (row.text or "").replace("▁", " ")


def test_ids_that_no_text_gives_decode_as_the_library_does(tokenizer_dir):
    with open(os.path.join(tokenizer_dir, "piece_bpe_32k.model"), "rb") as file:
        decoder = sentence_pieces.piece_decoder(file.read())
    byte = decoder.tokenizer.token_to_id("<0xE2>")
    word, size = decoder.tokenizer.encode("word", add_special_tokens=False).ids, len(decoder.parts)
    for lists in ([[byte], [*word, byte, *word], [], word], [[size + 5, *word], word]):
        bounds = np.cumsum([0, *map(len, lists)])
        got = decoder.decode(np.array([i for ids in lists for i in ids], dtype=np.int64), bounds)
        assert got == [decoder.tokenizer.decode(ids, skip_special_tokens=False) for ids in lists]


def test_special_tokens_in_a_text(tokenizer_dir):
    plain = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    cache = PieceCache(plain, "Ġ", first_is_marked=False)
    texts = ["a few <|endoftext|> words", "<|endoftext|>", "<|endoftext|> first", "in<|endoftext|>side a word", "a few words", ""]
    assert cache.encode(texts) == [np.array(plain.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
    assert plain.token_to_id("<|endoftext|>") in np.frombuffer(cache.encode(texts[:1])[0], dtype="<u4")


def test_last_stage_of_the_pipeline_decodes(spark, tokenizer_dir, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", tokenizer_dir)
    rows = [(1, "two  words", "x"), (2, None, "x"), (3, "a mark \u2581 that becomes a space", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert found.columns == [*docs.columns, "token_ids_1", "round_trip"]
    assert {r.doc_id: r.round_trip for r in found.collect()} == {1: True, 2: True, 3: False}


def test_a_full_word_cache_starts_anew(tokenizer_dir):
    plain = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    cache = PieceCache(plain, "Ġ", first_is_marked=False, room=850)
    for texts in (["a few words", "two  spaces"], ["a few other words here", "few\n lines"], ["words of a few"]):
        want = [np.array(plain.encode(t, add_special_tokens=False).ids, dtype="<u4").tobytes() for t in texts]
        assert cache.encode(texts) == want


def test_common_words_are_encoded_once(tokenizer_dir):
    plain = Tokenizer.from_file(os.path.join(tokenizer_dir, "byte_bpe_50k.json"))
    cache, learnt = ColumnPieceCache(plain, "Ġ", room=2000), []
    encode_alone = cache._encode_alone
    cache._encode_alone = lambda pieces: learnt.extend(pieces) or encode_alone(pieces)
    odd = ["", None, " ", "a  b\n c", "x \n", "\n y", "in<|endoftext|>side a word", "Ġ a Ġb", "é ü 漢字 ☃ it's"]
    for k in range(40):
        texts = [f"the common words {' '.join(f'rare{k}x{i}' for i in range(20))} of a text", *odd]
        ids, bounds = cache.encode_column(pa.array(texts))
        want = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == want
    assert len(cache.pieces) < 200 and learnt.count("common") == 1 and learnt.count("rare0x0") == 1
