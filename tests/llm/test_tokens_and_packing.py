import random
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import documents, sentence
from tickerhouse.llm.packing import best_fit, pack, sequences
from tickerhouse.llm.token_files import TEXTS_AT_ONCE, ids_crc32, read_token_files, write_token_files
from tickerhouse.llm.tokens import text_encoder, tokenizer_path
from tickerhouse.llm.common import shared_path

ODD = " \n\t\r\x0b\x1c\x85　aB9'sé̈́ÀΣ.,-|<>#中‍\0"
ROWS = [
    (7, None), (3, ""), (5, sentence(1, 9000)), (4, sentence(2, 700)), (4, sentence(3, 20)), (None, "no id"),
    (9, sentence(4, 200_000)), (8, "<|endoftext|>"), *((100 + i, sentence(i, 30 * i)) for i in range(60)),
]


def plain_encoder(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_remembered_pieces_give_the_same_ids():
    rng = random.Random(3)
    texts = ["a <|endoftext|> b", "a  <|endoftext|>\n c<|endoftext|>d", "<pad> <unk> </s>"]
    texts += ["".join(rng.choice(ODD) for _ in range(rng.randint(0, 60))) for _ in range(3000)] + [t for _, t in ROWS]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        with open(tokenizer_path(name), encoding="utf-8") as file:
            encode = text_encoder(file.read())
        plain = plain_encoder(name)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts)] == [plain(t) for t in texts]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encode(texts[::-1])] == [plain(t) for t in texts[::-1]]
        assert list(encode([])) == []


def test_best_fit_takes_the_tightest_bin():
    rng = np.random.default_rng(2)
    lengths = np.sort(rng.integers(1, 101, 2000))[::-1]
    room = []
    for length, number, place in zip(lengths, *best_fit(lengths, 100)):
        fitting = [r for r in room if r >= length]
        if number == len(room):
            assert not fitting
            room.append(100)
        else:
            assert room[number] == min(fitting)
        assert place == 100 - room[number]
        room[number] -= length


def test_pack_places_every_piece_once(spark):
    plain = plain_encoder("word_bpe_49k.json")
    packed = pack(documents(spark, ROWS), tokenizer_path("word_bpe_49k.json"), 1, keep_ids=True).cache()
    got = sorted((r.doc_id or -1, r.piece, r.start, r.length, r.ids_crc32) for r in packed.collect())
    expected = []
    for doc_id, text in ROWS:
        ids = plain(text) + [1]
        parts = [ids[i : i + 4096] for i in range(0, len(ids), 4096)]
        expected += [(doc_id or -1, i, 4096 * i, len(p), crc(p)) for i, p in enumerate(parts)]
    assert got == sorted(expected)
    total = sum(row[3] for row in expected)
    whole = {r.sequence_id: r.ids for r in sequences(packed).collect()}
    assert len(whole) <= total / 4096 + 2 and sum(map(len, whole.values())) == total
    for r in packed.collect():
        assert whole[r.sequence_id][r.offset : r.offset + r.length] == r.ids
    assert pack(documents(spark, []), tokenizer_path("word_bpe_49k.json"), 1).count() == 0


def test_token_files_hold_all_documents_in_order(spark):
    plain = plain_encoder("byte_bpe_50k.json")
    path = shared_path(spark, "test-token-files")
    write_token_files(documents(spark, ROWS).repartition(5), path, tokenizer_path("byte_bpe_50k.json"), 2)
    rows = read_token_files(spark, path).withColumn("crc", ids_crc32(F.col("ids"))).orderBy("start").collect()
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows])[:-1].tolist()
    expected = sorted((str(i), len(plain(t)) + 1, crc(plain(t) + [2])) for i, t in ROWS)
    assert sorted((str(r.doc_id), r.n_tokens, r.crc) for r in rows) == expected
    one = read_token_files(spark, path, F.col("doc_id") == 5)
    assert one.collect() == [r[:4] for r in rows if r.doc_id == 5]
    plan = one._jdf.queryExecution().toString()
    assert "PushedFilters" in plan and "EqualTo(doc_id,5)" in plan


def test_token_files_count_on_over_many_texts(spark):
    # More texts in one file than a task encodes at once.
    n = 2 * TEXTS_AT_ONCE + 500
    path = shared_path(spark, "token-files")
    docs = documents(spark, [(i, "light " * (i % 3)) for i in range(n)])
    write_token_files(docs, path, tokenizer_path("byte_bpe_50k.json"), 2)
    rows = read_token_files(spark, path).orderBy("doc_id").collect()
    ends = np.cumsum([row.n_tokens for row in rows]).tolist()
    assert [row.doc_id for row in rows] == list(range(n)) and [row.start for row in rows] == [0, *ends[:-1]]
    assert all(len(row.ids) == row.n_tokens and row.ids[-1] == 2 for row in rows)


def test_no_documents_give_no_ids(spark):
    path = shared_path(spark, "test-token-files")
    write_token_files(documents(spark, []), path, tokenizer_path("byte_bpe_50k.json"), 2)
    assert read_token_files(spark, path).count() == 0
