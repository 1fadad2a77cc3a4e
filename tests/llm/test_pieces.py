from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from sketchgrid.llm.pieces import decode_ids, encode_texts

DOCS = "doc_id long, text string, ids int"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def test_ids_and_texts_are_those_of_the_library(rows, library):
    draw = random.Random(3)
    signs = [*"abcdeABCDE .,;\n\t019▁'\"-éÉß", *"нмап", "中", "文", "👍", "́", "\x00", "   ", " the ", "<s>", "<0x41>", "\U0010ffff"]
    texts = [None, "", " ", "a" * 20_000, " " * 5_000]
    texts += ["".join(draw.choice(signs) for _ in range(draw.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(map(chr, range(a, a + 64))) for a in range(0, 0xD800, 64)]
    docs = rows(DOCS, *[(i, t, 0) for i, t in enumerate(texts)])
    got = {r["doc_id"]: r for r in decode_ids(encode_texts(docs, MODEL), MODEL).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert got[i]["ids"] == ids and got[i]["text"] == library.decode(ids)


def test_any_ids_decode_as_in_the_library(rows, library):
    draw = random.Random(4)
    pick = lambda: draw.choice([draw.randrange(32_000), draw.randrange(260), 259, 28705])
    ids = [[pick() for _ in range(draw.randint(0, 8))] for _ in range(5000)]
    got = decode_ids(rows("doc_id long, ids array<int>, text string", *[(i, x, "old") for i, x in enumerate(ids)], (-1, None, None)), MODEL)
    texts = {r["doc_id"]: r["text"] for r in got.collect()}
    assert texts.pop(-1) == ""
    assert texts == {i: library.decode(x) for i, x in enumerate(ids)}


def test_repeated_rows_missing_ids_and_no_rows(rows):
    docs = rows(DOCS, (None, "a b", 1), (5, "a b", 1), (5, "a b", 1))
    assert [r["doc_id"] for r in encode_texts(docs, MODEL).collect()].count(5) == 2
    assert decode_ids(encode_texts(rows(DOCS), MODEL), MODEL).collect() == []


def test_models_of_another_kind_are_refused(rows, tmp_path):
    with open(MODEL, "rb") as f:
        spec = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    other = tmp_path / "other.model"
    other.write_bytes(spec.SerializeToString())
    with pytest.raises(Exception, match="only plain BPE models"):
        encode_texts(rows(DOCS, (1, "a", 0)), str(other)).collect()
