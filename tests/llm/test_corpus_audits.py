"""Phrases, secrets and differences between sources, against plain Python.  All texts are made up."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtally.llm import collocations, divergence, secrets, sieve
from flowtally.llm.collocations import filter_rows, packed, read_filter, restore, scramble

PICK = random.Random(11)
WORDS = ["the", "The", "of", "new", "york", "City", "café", "Éa", "x1", "中文", "a-b", "\x1cq", "straße"]
MARKS = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", " ; "]
LOWER = {c: c + 32 for c in range(65, 91)}


def text(n):
    return "".join(PICK.choice([*WORDS, "new york city"]) + PICK.choice(MARKS) for _ in range(n))


def corpus(spark):
    """Two languages and one without a name; one source, and one text, make up a third of all rows."""
    rows = [(text(PICK.randrange(60)), PICK.choice(["en", "de", None]), PICK.choice(["s1", "s2", "s3", None, ""])) for _ in range(90)]
    rows += [(rows[0][0], "en", PICK.choice(["s1", "s2"])) for _ in range(60)] + [(None, "fr", "s1"), ("", "fr", "s2"), ("12 !", "", "s9")]
    df = spark.createDataFrame(rows, "text string, lang string, source string")
    return rows, df.select("*", *(F.lit(7).alias(c) for c in ("term", "count", "n", "key", "ids", "slot", "docs", "phrase", "copies")))


def test_source_audit_equals_brute_force(spark):
    rows, df = corpus(spark)
    counts, found_in, sources, want = (collections.defaultdict(kind) for kind in (collections.Counter, collections.Counter, set, list))
    for body, lang, source in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (body or "").translate(LOWER))
        counts[lang or "", source or ""].update(terms)
        found_in[lang or ""].update(set(terms))
        sources[lang or ""].add(source or "")
    for lang, names in sources.items():
        kept = [t for t, n in found_in[lang].items() if n >= 5]

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        by_source = {s: shares(counts[lang, s]) for s in names}
        whole = shares(sum((counts[lang, s] for s in names), collections.Counter()))
        for source, own in by_source.items():
            pairs = [(sum(abs(own[t] - other[t]) for t in kept), s) for s, other in by_source.items() if s != source]
            typical = [(own[t] - whole[t], t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, values, most in (("pair", pairs, None), ("term", typical, 4)):
                ranked = sorted(values, key=lambda x: (-x[0], x[1].encode()))[:most]
                want[lang, source, part] = [(item, value, i + 1) for i, (value, item) in enumerate(ranked)]
    found = collections.defaultdict(list)
    for r in divergence.audit_sources(df, 5, 4).orderBy("rank").collect():
        found[r.lang, r.source, r.part].append((r.item, r.value, r["rank"]))
    assert found == {k: v for k, v in want.items() if v} and len(found) > 10
    assert divergence.audit_sources(df.limit(0)).count() == 0


@pytest.mark.parametrize("at_once", [collocations.WORDS_AT_ONCE, 4])
def test_collocations_equal_brute_force(spark, monkeypatch, at_once):
    monkeypatch.setattr(collocations.number_words, "__defaults__", (at_once,))
    rows, df = corpus(spark)
    counts, want = collections.defaultdict(collections.Counter), set()
    for body, lang, _ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (body or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 6):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        n = sum(c for phrase, c in count.items() if len(phrase) == 1)
        often = {p: a for p, a in count.items() if a >= 12 and len(p) > 1}
        within = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and often[p[i:j]] <= a}
        scored = []
        for p, a in often.items():
            if p not in within:
                score, k = min((1000 * a * n // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        want |= {(lang, i + 1, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:9])}
    assert {tuple(r) for r in collocations.mine_collocations(df, 12, top=9).collect()} == want
    assert max(len(row[2].split()) for row in want) == 5
    assert collocations.mine_collocations(df.limit(0)).count() == 0


@pytest.mark.parametrize("n", [2, 3, 4, 5])
@pytest.mark.parametrize("range_bits", [0, 3, 9])
def test_filters_give_back_every_phrase(n, range_bits):
    ids = np.random.default_rng(n).integers(1, 1 << 32, 500, np.uint32)
    values, counts = collocations.add_up(scramble(packed(np.tile(ids, 2), n)), np.arange(1, 1002 - n))
    parts = [read_filter(row, range_bits) for row in filter_rows(values, counts, range_bits).to_pylist()]
    assert (np.concatenate([c for _, c in parts]) == counts).all()
    back = restore([np.concatenate(v) for v in zip(*(v for v, _ in parts))])
    assert {tuple(map(int, p)) for p in zip(*back)} == {tuple(map(int, p)) for p in zip(*packed(np.tile(ids, 2), n))}


def test_a_sieve_lets_all_members_through(spark):
    members = np.random.default_rng(1).integers(0, 1 << sieve.SIEVE_BITS, 3000)
    bits = sieve.sieve_of(spark.createDataFrame([(int(m),) for m in members], "slot long"))
    assert sieve.passes(bits, members).all() and sieve.passes(bits, np.arange(1 << sieve.SIEVE_BITS)).sum() == len(set(members.tolist()))


def spans(spark, texts):
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kind int")
    rows = df.select("doc_id", secrets.secret_spans().alias("found")).collect()
    return {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end], s.partner) for s in r.found] for r in rows}, df


def test_strong_secrets_equal_brute_force(spark):
    # Made up: none of these is a real credential.
    parts = ["é ", "password: ", "API-KEY=", 'api_key" : "', "Token =", "ſecret: ", "AKIA", "ABCDEFGH1234", "deadbeef" * 4, "0f", "a1B2c3D4", "=", "x", "\n", "中"]
    texts = ["".join(PICK.choices(parts, k=30)) for _ in range(300)] + [None, "", "token=" + "f" * 40, "password='1234567'"]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found, df = spans(spark, texts)
    total = 0
    for i, body in enumerate(texts):
        want = [(m.start(), 0, m[0]) for m in assign.finditer(body or "") if len(m[2]) >= 8]
        want += [(m.start(), 1, m[0]) for m in re.finditer("AKIA[A-Z0-9]+", body or "") if len(m[0]) >= 16]
        want += [(m.start(), 2, m[0]) for m in re.finditer("[0-9a-f]+", body or "") if len(m[0]) >= 32]
        strong = [(kind, value) for kind, value, _ in found[i] if kind in secrets.STRONG]
        assert strong == [(("assign", "access", "hex")[kind], value) for _, kind, value in sorted(want)]
        total += len(want)
    assert total > 300
    listed = secrets.span_list(secrets.secret_spans())
    assert hashlib.sha256(df.where("doc_id = 302").select(listed).first()[0].encode()).hexdigest() == hashlib.sha256(b"assign:0:46,hex:6:46").hexdigest()


def test_weak_parts_need_a_complement_in_scope(spark):
    far = " word" * 60
    texts = ["user: anna, pwd: x9?z", "pwd: hunter2 on ftp://files.example.com", "user: anna", "pwd: hunter2", f"user: anna{far} pwd: hunter2",
             "see https://example.com or host: db1.local", f"pwd: hunter2{far} pwd: other22 user=bob", "login=anna token=abcdefgh1234"]
    found, df = spans(spark, texts)
    assert found == {0: [], 1: [("key", "pwd: hunter2", 16), ("endpoint", "ftp://files.example.com", 0)], 2: [], 3: [], 4: [], 5: [],
                     6: [("key", "pwd: other22", 326), ("login", "user=bob", 313)], 7: [("login", "login=anna", 11), ("assign", "token=abcdefgh1234", 0)]}
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(df).collect()}
    assert masked == dict(enumerate(texts)) | {1: "<secret> on <secret>", 6: f"pwd: hunter2{far} <secret> <secret>", 7: "<secret> <secret>"}
    nested = spark.createDataFrame([(f"é token={'f' * 40} end",), (None,)], "text string")
    assert [r.text for r in secrets.mask_secrets(nested).collect()] == ["é <secret> end", None]
