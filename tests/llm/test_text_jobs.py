"""Jobs on training text against plain Python or the libraries themselves.  All texts are made up."""

import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from flowtally.llm import (chat, components, encoding, grammar, language, line_runs, near_copies, neighbours, packing,
                           quality, sentence_pieces, token_counts)

BYTE_BPE = encoding.tokenizer_path("byte_bpe_50k.json")
WORD_BPE = encoding.tokenizer_path("word_bpe_49k.json")
PIECES = encoding.tokenizer_path("piece_bpe_32k.model")
ODD = ["", " ", "\n", "a  b", "x \n y", "Ünï ▁code\r\n", "<|endoftext|>!", "tab\tand\x1cmore", "it's we'll", "中文 text", "İstanbul ΑΣ ª ǅ हिन्दी", "word " * 3000]
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def documents(spark, texts, extra=False):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.withColumn("ids", F.lit("x")).withColumn("measures", F.lit(1)) if extra else df


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_prefix_counts_equal_the_library(spark):
    texts = [None, *ODD]
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    rows = token_counts.prefix_token_counts(documents(spark, texts, extra=True), BYTE_BPE).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.n_bytes == len(text.encode()) and row.prefix_chars[-1] == len(text)
        for chars, tokens in list(zip(row.prefix_chars, row.prefix_tokens))[:40] + [(len(text), row.prefix_tokens[-1])]:
            if text[chars:chars + 1].strip() == "" or chars == len(text):
                assert tokens == len(tokenizer.encode(text[:chars], add_special_tokens=False).ids)


def test_prefixes_end_with_any_token(spark):
    # Made up: texts without white space, one with characters of several tokens each.
    texts = ["".join(RANDOM.choices("abcdefgh0123456789+/", k=3000)), "数据处理🙂𓀀" * 300, "a   b\n\n   don't,stop"]
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    table = token_counts.prefix_token_counts(documents(spark, texts), BYTE_BPE).withColumn("fits", token_counts.chars_within(500))
    for row in table.collect():
        text = texts[row.doc_id]
        whole = tokenizer.encode(text, add_special_tokens=False)
        ends = {end for (_, end), (start, _) in zip(whole.offsets, [*whole.offsets[1:], (len(text), 0)]) if start >= end}
        assert set(row.prefix_chars) == ends | {0} and row.prefix_chars[-1] == len(text)
        for chars, tokens in list(zip(row.prefix_chars, row.prefix_tokens))[::7]:
            assert tokens == len(tokenizer.encode(text[:chars], add_special_tokens=False).ids)
        assert 0 < row.fits and 495 < len(tokenizer.encode(text[:row.fits], add_special_tokens=False).ids) <= 500 or row.fits == len(text)


def test_packing_places_every_id_once(spark):
    texts = [None, *ODD, *(prose(n, n) for n in range(10, 900, 40))]
    tokenizer = Tokenizer.from_file(BYTE_BPE)
    pieces = sorted(packing.pack_documents(documents(spark, texts, extra=True), BYTE_BPE).collect(), key=lambda r: (r.doc_id, r.start))
    for i, text in enumerate(texts):
        ids = b"".join(r.ids for r in pieces if r.doc_id == i)
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    filled = {}
    for row in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= packing.CAPACITY


def test_stored_ids_come_back(spark, tmp_path):
    texts = [None, *ODD, *["the same few words again and again " * 50] * 5]
    tokenizer, start = Tokenizer.from_file(WORD_BPE), 0
    grammar.write_token_ids(documents(spark, texts, extra=True), f"{tmp_path}/ids", WORD_BPE)
    for row in grammar.read_token_ids(spark, f"{tmp_path}/ids").orderBy("doc_id").collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids + [1]
        assert (row.start, zlib.crc32(row.ids)) == (start, crc(ids))
        start += len(ids)


def test_mixed_pieces_are_told_apart():
    tokenizer = Tokenizer.from_file(WORD_BPE)
    words = [token.removesuffix("</w>") for token in tokenizer.get_vocab() if token.endswith("</w>")]
    for texts in (["x-1, ª <|endoftext|>! don't", "", "\u0301a 12.5% (so) it's"], [" ".join(f"{w}, {w}" for w in words)], ODD):
        ids, edges = encoding.load_encoder.__wrapped__(WORD_BPE).encode(pa.array(texts))
        for text, start, stop in zip(texts, edges, edges[1:]):
            assert ids[start:stop].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_known_pieces_take_little_memory():
    words, per_slice = 100_000, 10_000

    def encode(pieces):
        return np.array([int(p) for p in pieces if p], np.uint32), np.array([len(p) > 0 for p in pieces], int)

    encoder = encoding.PieceEncoder(encode, encoding.split_on_white_space, str.split)
    tracemalloc.start()
    before = pa.total_allocated_bytes()
    for start in [*range(0, words, per_slice), 0]:
        numbers = list(range(start, start + per_slice))
        ids, edges = encoder.encode(pa.array([" ".join(map(str, numbers)), "", "7 7\x1c8"]))
        assert ids.tolist() == [*numbers, 7, 7, 8] and edges.tolist() == [0, per_slice, per_slice, per_slice + 3]
    del numbers, ids, edges
    held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert held < 80 * words


def test_grammar_reads_any_stretch():
    ids = np.array([1, 2, 3, 1, 2, 3, 3, 3, 3] * 200, np.uint32)
    symbols, rules, lengths = grammar.compress(ids, 10)
    assert len(symbols) < len(ids) / 4
    for start, stop in ((0, None), (5, 6), (7, 900), (1799, 5000), (4, 4)):
        assert grammar.expand(symbols, rules, lengths, 10, start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_leaves_no_frequent_pair():
    noise = np.random.default_rng(2).integers(100, 50_000, (20, 3000), np.uint32)
    ids = np.concatenate([np.tile(np.arange(64, dtype=np.uint32), (20, 1)), noise], axis=1).ravel()
    symbols, rules, lengths = grammar.compress(ids, 50_000)
    assert (grammar.expand(symbols, rules, lengths, 50_000) == ids).all()
    pairs, counts = np.unique(np.stack([symbols[:-1], symbols[1:]]), axis=1, return_counts=True)
    assert counts[pairs[0] != pairs[1]].max() < grammar.LEAST_COUNT


def test_sentence_pieces_equal_the_library(spark):
    texts = [None, *ODD]
    reference = SentencePieceProcessor(model_file=PIECES)
    decoded = sentence_pieces.decode_ids(sentence_pieces.encode_texts(documents(spark, texts), PIECES), PIECES)
    for row in decoded.collect():
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == reference.encode(text)
        assert row.decoded == text.replace("▁", " ")
        assert row.round_trip == ("▁" not in text)


def test_quality_measures_and_verdict(spark):
    shout = " ".join(w.upper() + "!!" for w in prose(60, 1).split())
    texts = [prose(80, 2), None, "", "few words", prose(12, 3) + " " + prose(12, 3), shout, "a\nb\na\n\nb\n" + prose(80, 4), prose(80, 5).replace(" ", "$$$ ")]
    rows = {r.doc_id: r for r in quality.judge_quality(documents(spark, texts, extra=True)).collect()}
    assert [rows[i].kept for i in range(len(texts))] == [True, False, False, False, False, False, True, False]
    assert rows[4].measures.n_repeat_words == 24 and rows[6].measures.n_dup_lines == 2
    assert rows[7].measures.n_symbols == 3 * 79
    assert quality.judge_quality(documents(spark, texts).limit(0)).count() == 0


def test_languages_are_told_apart(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = language.train(docs.where(~language.held_out()))
    judged = docs.where(language.held_out()).select("lang", language.language_of(spark, model).alias("found"))
    right, rows = judged.agg(F.count_if(F.col("lang") == F.col("found.lang")), F.count("*")).first()
    assert right / rows > 0.9
    odd = documents(spark, [None, "", "12 34 !?"]).select(language.language_of(spark, model).alias("found"))
    assert {r.found.lang for r in odd.collect()} == {"und"}


def test_texts_without_labels_are_kept(spark):
    docs = documents(spark, ["some words", "中文", None, "", "12 34 !?"]).withColumn("lang", F.lit(None).cast("string"))
    assert {r.doc_id for r in language.keep_known_languages(spark, docs).collect()} == {0, 1}


def test_later_passages_are_removed(spark):
    passage, short = prose(30, 6) + "\n\n" + prose(30, 7), "All rights reserved."
    texts = [f"{short}\n{passage}\nend", f"start\n{passage}\n{short}", None, "", passage + "\n" + passage, short]
    rows = {r.doc_id: r.text for r in line_runs.remove_repeated_runs(documents(spark, texts, extra=True)).collect()}
    assert rows == {0: texts[0], 1: f"start\n\n{short}", 2: None, 3: "", 4: "\n", 5: short}
    unique = documents(spark, [prose(60, 8), prose(60, 9)])
    assert line_runs.remove_repeated_runs(unique).where("removed_lines > 0").count() == 0


def shingles(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_near_copies_equal_brute_force(spark):
    base, texts = prose(200, 10).split(), [None, "", "two words", "Two  WORDS", "two"]
    for seed in range(40):  # copies that resemble their original more than each other
        words, pick = list(base), random.Random(seed)
        for _ in range(seed % 8):
            words[pick.randrange(len(words))] = f"new{seed}"
        texts.append(" ".join(words))
    texts += [prose(100, s) for s in range(50, 60)]
    sets, label = [shingles(t, 3) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
        if all(label[label[i]] == label[i] for i in range(len(texts))):
            break
    rows = near_copies.near_copy_groups(documents(spark, texts, extra=True), 3, 85).orderBy("doc_id").collect()
    assert [r.component_id for r in rows] == label
    assert [r.n_shingles for r in rows] == [len(s) for s in sets]


def test_near_copies_are_found_among_texts_from_one_template(spark):
    template, texts = prose(1000, 20).split(), []
    for pair in range(400):  # any two texts share 79% of their shingles, the two of a pair 87%
        own = [f"p{pair}w{i}" for i in range(133)]
        for copy in "ab":
            texts.append(" ".join(template + own[:54] + [f"{w}{copy}" for w in own[54:]]))
    sets = [shingles(t, 3) for t in texts[:3]]
    alike = [100 * len(sets[0] & s) / len(sets[0] | s) for s in sets[1:]]
    assert alike[0] > 85 > 80 > alike[1]
    rows = near_copies.near_copy_groups(documents(spark, texts), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in range(len(texts))}


def test_long_texts_just_below_the_limit_are_not_linked(spark):
    words = [f"w{i}" for i in range(266_667)]
    for shared, linked in [(133_333, 0), (133_334, 1)]:  # of 200,000 words each; the limit is two thirds of them
        texts = [" ".join(words[:200_000]), " ".join(words[200_000 - shared:400_000 - shared])]
        sets = near_copies.sketch(documents(spark, texts), 1).select("doc_id", "shingles")
        pair = spark.createDataFrame([(0, 1)], "a long, b long")
        assert near_copies.confirmed_links(pair, sets, 50).count() == linked


def test_components_of_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30] + [(5, 5)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 if i <= 30 else 31 for i in range(61)}


def test_sampled_vectors_bound_the_results():
    rng = np.random.default_rng(4)
    vectors, ids = np.floor(1024 * rng.uniform(-0.1, 0.1, (3000, 64))).astype("<i2"), np.arange(3000)
    floor = neighbours.scores_to_reach(ids[:600], vectors[:600], ids[::2], vectors[::2], 10)
    scores = vectors[:600].astype(int) @ vectors.T.astype(int)
    scores[ids[:600], ids[:600]] = neighbours.LEAST
    assert (floor == np.sort(scores[:, ::2], axis=1)[:, -10]).all()
    # Few vectors are left to be ranked, and no result is lost.
    assert 10 <= (scores >= floor[:, None]).sum(axis=1).min() and (scores >= floor[:, None]).mean() < 0.01


@pytest.mark.parametrize("sampled,block", [(neighbours.SAMPLE_ROWS, neighbours.BLOCK_ROWS), (16, 8)])
def test_neighbours_equal_brute_force(spark, monkeypatch, sampled, block):
    monkeypatch.setattr(neighbours, "SAMPLE_ROWS", sampled)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(150)] + [(i, [0.5] * 6) for i in range(150, 190)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (204, [1.0])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect()
    ids = np.array([i for i, _ in rows] + [204])
    data = np.floor(1024 * np.array([v for _, v in rows] + [[1.0, 0, 0, 0, 0, 0]])).astype(int)
    want = []
    for query in ids[ids % 20 == 0]:
        scores = data @ data[ids == query][0]
        order = [j for j in np.lexsort((ids, -scores)) if ids[j] != query][:5]
        want += [(query, n + 1, ids[j], scores[j]) for n, j in enumerate(order)]
    assert [tuple(r) for r in found] == want


def test_large_components_and_repeated_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [3000000.0, 0.0]), (2, [4000000.0, 0.0]), (2, [4000000.0, 0.0]), (0, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") == 0, 3).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 2, 4194304000000), (0, 2, 1, 3145728000000)]
    for size in (1e300, 1e13):
        huge = spark.createDataFrame([(0, [size]), (1, [size])], "vec_id long, embedding array<double>")
        with pytest.raises(Exception, match="too large|64 bits"):
            neighbours.nearest(huge, F.col("vec_id") == 0).collect()


def test_rows_with_the_same_id_and_text_lose_their_passages(spark):
    passage = "\n".join(prose(10, i) for i in range(8))
    df = spark.createDataFrame([(5, passage), (5, passage), (7, f"{passage}\nend"), (1, passage)], "doc_id long, text string")
    found = sorted((r.doc_id, r.text) for r in line_runs.remove_repeated_runs(df).collect())
    assert found == [(1, passage), (5, ""), (5, ""), (7, "end")]


@pytest.mark.parametrize("text", ["<|im_end|>", r"<\|x <\\|y", "plain \\ n", "a\n<|im_start|>b", ""])
def test_escapes_are_reversible(text):
    assert chat.unescape(chat.escape(text)) == text and "<|" not in chat.escape(text)
    assert chat.unescape_role(chat.escape_role(text)) == text and "\n" not in chat.escape_role(text)


def test_windows_hold_every_target_once(spark):
    turns = [(1, 0, "system", "be brief")] + [(1, i, ("user", "assistant")[i % 2], prose(60, i)) for i in range(1, 40)]
    turns += [(2, 0, "assistant", None), (3, None, None, "x")]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(df, BYTE_BPE).orderBy("conv_id", "window").collect()
    targets = [chat.unescape(w.text[s.start:s.end]) for w in windows if w.conv_id == 1 for s in w.loss]
    assert targets == [t for _, _, role, t in turns[:40] if role == "assistant"]
    assert all(w.n_tokens <= chat.WINDOW_TOKENS and "be brief" in w.text for w in windows if w.conv_id == 1)
    assert chat.conversation_digests(chat.format_conversations(df, BYTE_BPE)).count() == 3
