"""Vector codes, phrase counts and phrase fingerprints against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlake.llm import collocations, phrase_fingerprint, queries, vector_codes
from trendlake.llm.queries import stored
from trendlake.session import new_run_dir


def store(df):
    return stored(df, "compression-test")


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks by trying every entry for every part."""
    width = len(next(iter(vectors.values()))) // parts
    cut = {i: [[math.floor(4096 * x) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = {}
            for v in cut.values():
                own.setdefault(nearest(v[p], book)[1], []).append(v[p])
            for i, near in own.items():
                book[i] = [sum(column) // len(near) for column in zip(*near)]
    found = {i: [nearest(v[p], books[p]) for p in range(parts)] for i, v in cut.items()}
    return {i: ("".join(f"{entry:02x}" for _, entry in f), sum(error for error, _ in f)) for i, f in found.items()}, books


def test_vector_codes_equal_brute_force(spark):
    rng = random.Random(3)
    sound = {i: [rng.choice([-0.5, 0.25, 0.0, rng.gauss(0, 0.2)]) for _ in range(32)] for i in range(5, 400)}
    sound |= {400 + i: sound[7] for i in range(90)}
    odd = [(0, None), (1, [math.nan] * 32), (2, [None] * 32), (3, [math.inf] * 32)]
    rows = [(i, v, i % 3 or None) for i, v in [*sound.items(), *((i, v) for i, v in odd)]]
    folder = new_run_dir(spark, "vectors-test")
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").write.parquet(f"{folder}/embeddings.parquet")
    expected, books = plain_codes(sound)
    found = {r.vec_id: r for r in queries.coded_vectors(spark, folder).collect()}
    assert {i: (r.code, r.error) for i, r in found.items()} == expected
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert {r.codebooks_sha256 for r in found.values()} == {digest}
    by_label = Counter()
    for i, (_, error) in expected.items():
        by_label[i % 3] += error
    assert all(r.label_error == by_label[i % 3] for i, r in found.items())


def test_codes_of_few_short_huge_and_no_vectors(spark):
    rows = [(1, [1.0, 2.0, 3.0], "a"), (1, [1.0, 2.0, 3.0], "b"), (None, [1e30, -1e30], "c"), (4, [], "d")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, Code string")
    books = vector_codes.fit_codebooks(table, store, parts=2, entries=3)
    assert books.shape == (2, 3, 2)
    coded = vector_codes.encode_vectors(table, books)
    assert coded.columns == ["vec_id", "embedding", "code", "error"] and coded.count() == 4
    exact = vector_codes.decode_vectors(coded.where("error = 0 AND vec_id = 1"), books).first()
    assert np.allclose(exact.decoded, [1, 2, 3, 0], atol=1 / 4096)
    empty = table.limit(0)
    assert vector_codes.encode_vectors(empty, vector_codes.fit_codebooks(empty, store)).count() == 0


def plain_collocations(docs, top):
    """Every phrase of every text counted one by one, then scored and ranked."""
    counts = {}
    for lang, text in docs:
        n = counts.setdefault(lang, Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\t]+", piece)
            n[()] += len(words)
            n.update(tuple(words[i : i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    rows = []
    for lang, n in counts.items():
        found = []
        for phrase, a in n.items():
            if len(phrase) < 2 or a < 10:
                continue
            longer = [m for other, m in n.items() if len(other) == 3 and len(phrase) == 2 and phrase in (other[:2], other[1:]) and m >= 10]
            if any(100 * m >= 50 * a for m in longer):
                continue
            score, k = min((1_000_000 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), n[phrase[:k]], n[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, n[()], -score))
    return sorted(rows, key=str)


@pytest.mark.parametrize("partition_bytes", [5000, 16 << 20])
def test_collocations_equal_brute_force(spark, monkeypatch, partition_bytes):
    monkeypatch.setattr(collocations, "_PARTITION_BYTES", partition_bytes)
    rng = random.Random(5)
    words = ["a", "B", "c", "É", "é", "d e", "f", "the", "Zoo", " ", "x" * 50]
    ends = [" ", " ", " ", " ", "  ", "\t", ". ", "\n", "!?", ",", "\x0b"]
    docs = [(rng.choice(["en", "en", "de", None]), "".join(rng.choice(words[: rng.randrange(3, 12)]) + rng.choice(ends) for _ in range(rng.randrange(60)))) for _ in range(400)]
    docs += [("en", None), ("en", ""), ("fr", " \n "), ("en", "the end " * 3000), ("de", "one two")] + [("de", "same words again")] * 40
    table = spark.createDataFrame([(*d, "x") for d in docs], "lang string, text string, phrase string").repartition(4)
    found = collocations.collocations(table, store, top=30)
    assert found.columns == ["group", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted((tuple(r) for r in found.collect()), key=str) == plain_collocations(docs, 30)
    assert collocations.collocations(table.limit(0), store).count() == 0


def test_bursting_containers_lose_no_window(monkeypatch):
    monkeypatch.setattr(collocations, "_BURST", 8)
    rng = np.random.default_rng(1)
    trie, expected = collocations.PhraseTrie(3), Counter()
    for _ in range(20):
        windows = (rng.integers(1, 40, (rng.integers(200), 3)) // rng.integers(1, 9, 3) + [1, 0, 0]).astype(">u4")
        trie.add(windows)
        expected.update(map(tuple, windows.tolist()))
    ids, counts = trie.windows()
    assert isinstance(trie.root, dict) and trie.size == len(expected)
    assert dict(zip(map(tuple, ids.tolist()), counts.tolist())) == expected


def test_collocation_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a, left, right = 3_000_000_019, 5_000_000_029, 4_000_000_007
    rows = [("en", "", 0, 10**12), ("en", "x", 1, left), ("en", "y", 1, right), ("en", "x y", 2, a)]
    counted = spark.createDataFrame(rows, "group string, phrase string, words int, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counted)
    (row,) = collocations.collocations(counted, store).collect()
    assert (row.score, row.a, row.l, row.r, row.n) == (1_000_000 * a * a // (left * right), a, left, right, 10**12)


def plain_phrases(text):
    known, start = [], 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in known:
            known.append(text[start:end])
            start = end
    return known


def test_phrases_are_the_shortest_new_pieces():
    assert phrase_fingerprint.dictionary_phrases("abababa") == ["a", "b", "ab", "aba"]
    rng, maker = random.Random(8), phrase_fingerprint.Fingerprinter()
    text = ""
    for _ in range(500):
        text = text[: rng.randrange(len(text) + 1)] + "".join(rng.choices("aaab ", k=rng.randrange(60)))
        assert phrase_fingerprint.dictionary_phrases(text) == plain_phrases(text)
        assert maker.fingerprint(text) == phrase_fingerprint.Fingerprinter().fingerprint(text)


def test_likeness_estimates_common_phrases(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 9))) for _ in range(300)]
    whole = [" ".join(rng.choices(words, k=rng.randrange(5, 900))) for _ in range(60)]
    pairs = [(t, t[: len(t) * i % (len(t) + 1)] + rng.choice(whole)) for i, t in enumerate(whole)]
    pairs += [(None, ""), (None, "text"), ("same", "same"), ("é", "e")]
    table = spark.createDataFrame([(i, *p, "old") for i, p in enumerate(pairs)], "id long, one string, other string, PRINT string")
    prints = phrase_fingerprint.add_fingerprints(table, {"one": "print", "other": "second"})
    assert prints.columns == ["id", "one", "other", "print", "second"]
    rows = {r.id: r for r in phrase_fingerprint.add_likeness(prints, {"near": ("print", "second")}).collect()}
    for i, sides in enumerate(pairs):
        one, other = (set(plain_phrases(s or "")) for s in sides)
        exact = len(one & other) / len(one | other) if one | other else 1
        # Few phrases fit whole into a fingerprint.
        assert abs(rows[i].near - exact) <= (0.2 if len(one | other) > phrase_fingerprint.HASHES else 1e-9)
    assert phrase_fingerprint.add_fingerprints(table.where(F.lit(False)), {"one": "p"}).count() == 0
