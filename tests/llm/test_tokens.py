from __future__ import annotations

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from sketchgrid.llm import tokens

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
DOCS = "doc_id long, text string, start string, n_tokens int"
# Made-up texts with odd characters, marks and spaces.
TEXTS = ["Plain words, and more.", "", None, "it's DON'T we'll '' 's", "ÀÉ ñandú—x… über-cool!!", "<|endoftext|> a<|startoftext|>b.", "a b\tc\x1cd\r\n e f",
         "12,345.67 ½ Ⅷ ４ x²", "é ́a ΑΣ ΑΣ. ΌΣΟΣ", "漢字かな交じり文。 한국어", "ªº µm ßÿ ÀÁÂÃÄÅÆÇÈÉÊË ÌÍÎÏÐÑÒÓÔÕÖ ØÙÚÛÜÝÞ Ÿ İI", "(((a))) $5.00 \"q\" &amp;", " .,;. a.,b ", "word " * 30_000]


def expected(text: str | None) -> list[int]:
    return [*Tokenizer.from_file(FILE).encode(text or "", add_special_tokens=False).ids, 1]


def test_round_trip_matches_the_tokenizer(spark, rows, scratch):
    docs = rows(DOCS, *[(100 - i, t, None, None) for i, t in enumerate(TEXTS)]).repartition(4)
    tokens.write_tokens(docs, FILE, scratch, shard_tokens=50)
    start = 0
    got = {r["doc_id"]: r for r in tokens.read_documents(spark, scratch).collect()}
    assert len(got) == len(TEXTS)
    for i, text in sorted((100 - i, t) for i, t in enumerate(TEXTS)):
        ids = np.array(expected(text), dtype="<u4")
        assert (got[i]["start"], got[i]["n_tokens"], got[i]["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes())), text
        start += len(ids)
    manifest = tokens.read_manifest(spark, scratch)
    assert manifest.count() > 3
    shard = manifest.where("first_id <= 97 and 97 <= last_id").first().asDict()
    found, missing = tokens.token_ids(scratch, shard, [97, 12345])
    assert found.tolist() == expected(TEXTS[3]) and missing is None


def test_marks_after_every_character():
    encoder, tokenizer = tokens.WordEncoder(FILE), Tokenizer.from_file(FILE)
    letters = [c for c in map(chr, range(0x30000)) if not "\ud800" <= c <= "\udfff"]
    for start in range(0, len(letters), 4096):
        texts = [f"a{c}{tokens.MARKS[ord(c) % len(tokens.MARKS)]}" for c in letters[start:start + 4096]]
        for text, want in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
            assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == want.ids, ascii(text)


def test_forgetting_pieces_changes_nothing():
    encoder = tokens.WordEncoder(FILE, most_pieces=3)
    for text in TEXTS[:-1] * 2:
        assert np.frombuffer(encoder.encode(text or ""), encoder.dtype).tolist() == expected(text)[:-1]


def test_repeated_rows_missing_ids_and_no_rows(spark, rows, scratch):
    docs = rows(DOCS, (3, "b c", None, 0), (3, "b c", None, 0), (None, "a", None, 0), (None, "a", None, 0), (2, "d", None, 0))
    tokens.write_tokens(docs, FILE, scratch)
    got = tokens.read_documents(spark, scratch).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in got] == [(None, 0, 2), (None, 2, 2), (2, 4, 2), (3, 6, 3), (3, 9, 3)]
    tokens.write_tokens(rows(DOCS), FILE, f"{scratch}/none")
    assert tokens.read_documents(spark, f"{scratch}/none").collect() == []


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(-2**62, 2**62, 20_000))
    mph = tokens.PerfectHash.build(keys)
    assert sorted(mph.slots(keys).tolist()) == list(range(len(keys)))
