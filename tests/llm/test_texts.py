"""Operators on single texts, against the tokenizer library, brute force and planted cases. All texts are made up."""

import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tariffline.llm import decontaminate, language, token_files, toxicity
from tariffline.llm.blocks import TextBlock
from tariffline.llm.encoding import TextEncoder, default_tokenizer, tokenizer_json
from tariffline.llm.packing import pack_documents, pack_lengths
from tariffline.llm.token_counts import count_tokens
from tariffline.session import new_run_dir

ODD_TEXTS = ["", None, " ", "a  b", "a\n b\n\nc   d ", "é à, ê »,  à!!", "x  y 　 z", "<|endoftext|> a <|endoftext|>b",
             "it's  they're 've ’s, don't", "a\tb \tc", " lead", "trail ", "日本 語", "¿qué? ¡no! « a »", "y" * 140_000 + " z",
             "word <|endoftext|>. <|ENDOFTEXT|>", "a.\nB\n\nC.\n d", "a**b *** x", "\x00 a\x00b"]

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(3, "a  b", "x"), (None, "no id", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    definition = tokenizer_json(default_tokenizer(name))
    ids, offsets = TextEncoder(definition).encode(TextBlock(pa.array(ODD_TEXTS)))
    expected = Tokenizer.from_str(definition).encode_batch([t or "" for t in ODD_TEXTS], add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [e.ids for e in expected]


def test_regular_long_pieces_keep_their_own_ids():
    # a sequence of a and b and its complement, which polynomial hashes of 64 bits can't tell apart
    signs = [bin(i).count("1") % 2 for i in range(4096)]
    texts = ["".join("ab"[s ^ k] for s in signs[:n]) for n in (1024, 2048, 4096) for k in (0, 1)]
    from tokenizers import Tokenizer

    definition = tokenizer_json(default_tokenizer("word_bpe_49k.json"))
    ids, offsets = TextEncoder(definition).encode(TextBlock(pa.array(texts)))
    expected = Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])] == [e.ids for e in expected]


def test_counts_cover_every_row(docs):
    found = count_tokens(docs, tokenizer_json(default_tokenizer("byte_bpe_50k.json"))).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    assert {(r.n_bytes, r.n_tokens) for r in found if r.doc_id == 1} == {(0, 0)}
    assert count_tokens(docs.limit(0), tokenizer_json(default_tokenizer("byte_bpe_50k.json"))).count() == 0


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    definition, path = tokenizer_json(default_tokenizer("word_bpe_49k.json")), new_run_dir(spark, "test")
    token_files.write_token_files(docs, definition, path, end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    encode = lambda t: [*Tokenizer.from_str(definition).encode(t or "", add_special_tokens=False).ids, 2]
    assert [r.doc_id for r in rows] == [None, 0, 1, 2, 3, 3, *range(4, len(ODD_TEXTS))]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert all(r.ids == encode(ODD_TEXTS[r.doc_id]) for r in rows if r.doc_id is not None)
    one = token_files.with_checksums(token_files.read_token_files(spark, path, F.col("doc_id") == 7)).first()
    assert one.ids_crc32 == zlib.crc32(np.array(encode(ODD_TEXTS[7]), "<u4").tobytes())


def test_packed_pieces_hold_each_token_once(docs):
    pieces = pack_documents(docs, tokenizer_json(default_tokenizer("word_bpe_49k.json")), 1, 64).collect()
    assert all(p.offset + p.length <= 64 for p in pieces)
    long = sorted((p.start, p.length) for p in pieces if p.doc_id == 14)
    assert [s for s, _ in long] == list(range(0, sum(n for _, n in long), 64))
    filled = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length


def test_packing_leaves_little_room():
    lengths = np.random.default_rng(1).integers(1, 2048, 5000)
    sequence, _ = pack_lengths(lengths, 2048)
    assert np.bincount(sequence, lengths).max() <= 2048
    assert lengths.sum() / (2048 * (sequence.max() + 1)) > 0.97


def test_languages_are_told_apart(spark):
    words = {"aa": "lorem dolor amet sit", "bb": "zug wagen strecke bahn"}
    texts = [(i, " ".join(np.random.default_rng(i).permutation(w.split() * 3)), lang) for lang, w in words.items() for i in range(30)]
    docs = spark.createDataFrame([*texts, (90, None, "aa"), (91, "12 34", "bb"), (92, "Wagen", None), (93, "", None)],
                                 "doc_id long, text string, lang string")
    model = language.train(docs, F.col("doc_id") < 20)
    found = {(r.doc_id, r.lang): (r.lang_pred, r.score) for r in language.identify(docs, model).collect()}
    assert all(pred == lang for (i, lang), (pred, _) in found.items() if i < 30)
    assert [found[k] for k in ((90, "aa"), (91, "bb"), (93, None))] == [("und", 0.0)] * 3
    assert found[92, None][0] == "bb"
    assert np.allclose(np.exp2(-model.bits).sum(axis=1), 1, atol=1e-3)
    assert language.identify(docs, language.train(docs, F.lit(False))).where("lang_pred <> 'und'").count() == 0


def test_toxic_words_are_learned(spark):
    r = np.random.default_rng(5)
    plain = lambda: " ".join(f"w{x}" for x in r.integers(0, 300, 40))
    rows = [(i, plain() + (" Vileword, " if i % 4 == 0 else " ") + plain(), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.where("doc_id < 200").select("doc_id", "toxic"), docs)
    found = {x.doc_id: x.toxicity for x in toxicity.score_toxicity(docs, model).collect()}
    assert all((found[i] >= 0.7) == bool(t) for i, _, t in rows[200:])
    assert found[900] == found[901] < 0.5
    untrained = toxicity.train(docs.limit(0).select("doc_id", "toxic"), docs)
    assert toxicity.score_toxicity(docs, untrained).where("toxicity > 0.01").count() == 0


def test_benchmark_matches_equal_brute_force(spark):
    r = np.random.default_rng(7)
    words = lambda n: " ".join(f"v{x}" for x in r.integers(0, 12, n))
    items = [(i, words(int(r.integers(1, 9)))) for i in range(12)] + [(50, None), (51, "!!")]
    texts = [(i, words(60).upper()) for i in range(40)] + [(98, None), (99, "")]
    found = decontaminate.find_matches(spark.createDataFrame(texts, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string"), width=4)
    found = {x.doc_id: x for x in found.withColumn("hit", decontaminate.matched_words()).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for i, text in texts:
        doc, hit, ids = split(text), set(), set()
        for item, t in items:
            w = split(t)
            for s in range(max(1, len(w) - 3) if w else 0):
                window = w[s:s + 4]
                for at in range(len(doc) - len(window) + 1):
                    if doc[at:at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        ids.add(item)
        assert (found[i].n_words, found[i].hit, {m.item_id for m in found[i].matches}) == (len(doc), len(hit), ids)


def test_repeated_words_are_one_match():
    tests = decontaminate.test_suffixes(pa.array(["again " * 400, "so it goes"]), 10)
    block = TextBlock(pa.array(["again " * 20_000, "And so it goes. So it goes", "again"]))
    found = decontaminate.matches_in(block, tests, 10)
    assert sorted(zip(*(x.tolist() for x in found[:5]))) == [(0, 0, 0, 0, 20_000), (1, 1, 0, 1, 3), (1, 1, 0, 4, 3)]
