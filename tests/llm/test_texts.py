"""Operators on texts against libraries, brute force and made-up rows."""

import itertools
import math
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from trendlake.llm import byte_bpe, components, decontamination, simhash, token_counts, toxicity

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCRAPS = [" ", "  ", "\n", "a", "'s", "THE", "Straße", "é", "e\u0301", "<|endoftext|>", "!!", "12", "\x1c", "\u3000", "日本"]


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(SCRAPS, k=rng.randrange(40))) for _ in range(n)]


def test_byte_bpe_equals_tiktoken_and_decodes_to_the_text(spark):
    import tiktoken

    tokens = byte_bpe.read_ranks(RANKS)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ranks = {t: i for i, t in enumerate(tokens)}
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [*made_up_texts(300), "x" * 30_000, "", None]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, Token_Ids string")
    rows = byte_bpe.decode_tokens(byte_bpe.encode_texts(docs, RANKS), RANKS).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode_texts(docs.limit(0), RANKS).count() == 0


def test_ids_decode_to_the_bytes_they_stand_for(spark):
    tokens = byte_bpe.read_ranks(RANKS)
    arrays = [[5, 700, 5], None, [], [None], [49_999], [None, 3]]
    ids = spark.createDataFrame([(i, a) for i, a in enumerate(arrays)], "doc_id long, token_ids array<int>").coalesce(1)
    found = {r.doc_id: r.decoded for r in byte_bpe.decode_tokens(ids, RANKS).collect()}
    for i, own in enumerate(arrays):
        assert found[i] == (None if own is None else b"".join(tokens[t] for t in own if t is not None))


def test_token_counts_equal_the_library_whatever_the_chunks(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORDS)
    texts = [*made_up_texts(300), "ab" * 500, "word " * 400]
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    for chunk, overlap in ((30, 5), (65_536, 256)):
        counted = token_counts.count_tokens(docs, WORDS, chunk_chars=chunk, overlap_chars=overlap).collect()
        for row in counted:
            assert row.n_tokens == len(library.encode(row.text or "", add_special_tokens=False))


def test_golay_keys_meet_for_every_close_pair():
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    for flips in range(simhash.MAX_DISTANCE + 1):
        other = prints.copy()
        for i in range(len(other)):
            for bit in rng.choice(64, flips, replace=False):
                other[i] ^= np.uint64(1) << np.uint64(bit)
        mine, theirs = (set(zip(*map(np.ndarray.tolist, simhash.fuzzy_keys(p)), strict=True)) for p in (prints, other))
        assert {i for i, _ in mine & theirs} == set(range(len(prints)))


def test_near_duplicate_groups_equal_brute_force(spark):
    rng = random.Random(5)
    prints = [0, 0, 7, 15 << 40]
    for _ in range(40):  # a crowd of close prints and some loners
        prints.append(prints[2] ^ sum(1 << b for b in rng.sample(range(64), 2)))
        prints.append(rng.getrandbits(63))
    parent = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                old, new = parent[i], parent[j]
                parent = [new if p == old else p for p in parent]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([*enumerate(signed), (900, None)], "doc_id long, fingerprint long")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(rows).collect()}
    assert found.pop(900) == 900
    assert found == {i: parent.index(parent[i]) for i in range(len(prints))}


def test_fingerprints_equal_a_plain_count_of_bits():
    rng = random.Random(6)
    for _ in range(50):
        words = ["".join(rng.choices("abÉ", k=rng.randrange(1, 4))) for _ in range(rng.randrange(1, 30))]
        runs = [" ".join(words[i : i + 3]).encode() for i in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        plain = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(" \t".join(words)) == plain


def test_fingerprints_of_odd_texts():
    assert simhash.fingerprint("") == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("One  two") == simhash.fingerprint("one two")
    assert simhash.fingerprint("a b c a b c") != simhash.fingerprint("a b")


def test_components_of_chains_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 60), (70, 70), (None, 3)]
    found = components.connected_components(spark.createDataFrame(links, "x long, y long"), "x", "y")
    assert {r.vertex: r.root for r in found.collect()} == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_reordered_passage_is_found_and_clean_text_is_not(spark):
    item = [f"w{i}" for i in range(20)]
    moved = " ".join(["intro", *item[10:], "between", *item[:10], "end"]).upper()
    docs = [(1, moved), (2, " ".join(item[:6])), (3, None), (4, ""), (5, "w1 w3 w5 w7 w9 w11 w13 w15 w17 w19")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = [(8, " ".join(item)), (9, ", ".join(item)), (10, "short"), (11, None)]
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = decontamination.contaminated_pairs(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.coverage, r.tiles) for r in found) == [(1, 8, 1.0, 2), (1, 9, 1.0, 2)]
    assert decontamination.contaminated_pairs(docs.limit(0), benchmark).count() == 0
    assert decontamination.contaminated_pairs(docs, benchmark.limit(0)).count() == 0


def plain_tiles(text: list[str], item: list[str], least: int = 5) -> tuple[int, int]:
    """Greedy string tiling by looking for the longest match again after each tile."""
    text, item, covered, tiles = list(text), list(item), 0, 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for t in range(len(text)):
                n = 0
                while i + n < len(item) and t + n < len(text) and item[i + n] == text[t + n]:
                    n += 1
                best = max(best, (n, -i, -t))
        n, i, t = best[0], -best[1], -best[2]
        if n < least:
            return covered, tiles
        item[i : i + n], text[t : t + n] = [object() for _ in range(n)], [object() for _ in range(n)]
        covered, tiles = covered + n, tiles + 1


def common_seeds(text: list[str], item: list[str]) -> list[tuple[list[int], list[int]]]:
    places: dict[tuple, tuple[list, list]] = {}
    for side, words in enumerate((item, text)):
        for at in range(len(words) - 4):
            places.setdefault(tuple(words[at : at + 5]), ([], []))[side].append(at)
    return [p for p in places.values() if all(p)]


def test_tiles_equal_plain_greedy_tiling():
    rng = random.Random(31)
    for kinds in ("ab", "abc", "abcdefgh"):
        for _ in range(60):
            text, item = (rng.choices(kinds, k=rng.randrange(40)) for _ in range(2))
            item += text[5:20]
            seeds = common_seeds(text, item)
            assert (decontamination.tile(seeds, 5) if seeds else (0, 0)) == plain_tiles(text, item)


def test_a_million_equal_words_stay_bounded(spark):
    docs = spark.createDataFrame([(1, "na " * 1_000_000), (2, "na " * 20)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, "na " * 300)], "item_id long, text string")
    found = decontamination.contaminated_pairs(docs, benchmark).collect()
    assert [(r.doc_id, r.covered_words, r.tiles) for r in found] == [(1, 300, 1)]


def test_pairs_with_common_phrases_equal_brute_force(spark):
    rng = random.Random(5)
    phrases = [[f"{p}{i}" for i in range(rng.randint(5, 9))] for p in "abcdefgh"]

    def made_up(n: int) -> dict[int, list[str]]:  # the first phrases are in nearly every text
        return {i: sum(rng.choices(phrases, [40, 20, 5, 1, 1, 1, 1, 1], k=rng.randint(2, 5)), []) for i in range(n)}

    texts, items = made_up(60), made_up(20)
    items = {i: words for i, words in items.items() if words not in [items[j] for j in range(i)]}
    expected = set()
    for d, text in texts.items():
        for i, item in items.items():
            covered = plain_tiles(text, item)[0]
            if covered >= 0.5 * len(item):
                expected.add((d, i, covered))
    docs, benchmark = (
        spark.createDataFrame([(i, " ".join(words)) for i, words in made.items()], f"{name} long, text string")
        for made, name in ((texts, "doc_id"), (items, "item_id"))
    )
    found = decontamination.contaminated_pairs(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.covered_words) for r in found} == expected
    assert len(found) == len(expected) > 100


@pytest.fixture(scope="module")
def labelled(spark):
    # Invented sentences; "grumble" stands for a toxic word.
    rng = random.Random(9)
    plain = "the river runs past green fields and small towns where people trade bread for wool every morning".split()
    rows = []
    for i in range(300):
        toxic = i % 3 == 0
        rows.append((i, " ".join([*rng.choices(plain, k=12), *["grumble"] * toxic]), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_disguised_toxic_words_score_like_plain_ones(spark, labelled):
    restorer = toxicity.Restorer(toxicity.letter_triples(labelled))
    lexicon = toxicity.fit_lexicon(labelled, restorer)
    texts = ["you grumble", "you GRUMBLE!", "gr.um.ble", "g r u m b l e", "grumb1e", "grummmble", "the river", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.add_toxicity(docs, restorer, lexicon).collect()}
    assert all(scores[i] > 0.9 for i in range(6)), scores
    assert all(scores[i] < 0.1 for i in range(6, 9)), scores


def test_spaced_words_are_found_among_others_and_at_any_length(labelled):
    labelled = labelled.withColumn("text", F.concat(F.lit("a "), "text"))
    restorer = toxicity.Restorer(toxicity.letter_triples(labelled))
    lexicon = toxicity.fit_lexicon(labelled, restorer)
    reader = toxicity.Restorer(restorer.triples, lexicon.words)
    # Made-up disguises of an invented toxic word.
    texts = ["a g r u m b l e", "(g r u m b l e.)", "g r u m b l e r i v e r", "t o w n  g r u m b 1 e", "gru" + "m" * 60 + "ble"]
    texts += [" ".join("the river runs past green fields and grumble".replace(" ", ""))]
    assert [text for text in texts if "grumble" not in reader.words(text)] == []
    assert {"the", "river", "fields"} <= reader.words(texts[-1])


def test_any_letter_of_a_word_may_be_disguised(labelled):
    # Made-up disguises of an invented toxic word and of another with two readings for one digit.
    words = {"grumble": 5.0, "idiom": 5.0, "river": 4.0}
    reader = toxicity.Restorer(toxicity.letter_triples(labelled), words)
    for text in ("6rumble", "grumb1e", "grumbl3", "(grumbl3)", "river.grumbl3", "6 r u m b l 3"):
        assert "grumble" in reader.words(text), text
    assert "idiom" in reader.words("1d10m") and "idiom" in reader.words("id!om!!")
    assert reader.words("2024 !! $5") == set()


def test_restored_words_are_the_cheapest_of_all_readings(labelled):
    words = {"to": 3.0, "tool": 4.0, "lot": 4.5, "gig": 5.0}
    reader = toxicity.Restorer(toxicity.letter_triples(labelled), words)

    def cheapest(token: str) -> str:
        """Tries every reading of every sign, none dropped."""
        found = []
        for letters in itertools.product(*(toxicity.READINGS.get(c, c) for c in token)):
            word = "".join(letters)
            s = [0, 0, *(int(toxicity._LETTERS[ord(c)]) for c in word), 0]
            spelled = toxicity._UNKNOWN + sum(reader.cost[s[i - 2], s[i - 1], s[i]] for i in range(2, len(s)))
            found.append((min(spelled, words.get(word, spelled)), word))
        return min(found)[1]

    for token in ("t0", "t00l", "t001", "1ot", "10t", "g1g", "6ig", "r1ver", "t0wn", "f1e1d"):
        assert reader.restore(token) == [cheapest(token)], token


def test_only_texts_that_cannot_hide_a_word_are_passed_over(labelled):
    words = ["grumble", "lot", "a.b"]
    suspect = toxicity.may_hold(words)
    reader = toxicity.Restorer(toxicity.letter_triples(labelled), {"grumble": 5.0, "lot": 4.0})
    rng = random.Random(5)
    pieces = ["".join(rng.choices("grumble10t.+ot6", k=rng.randrange(1, 12))) for _ in range(3000)]
    pieces += ["g r u m b 1 e", "6.r.u.m.b.l.e", "gruuumble", "1" * 50_000 + "x"]
    assert [p for p in pieces[:-1] if {"grumble", "lot"} & set(reader.token_words(p)) and not suspect.match(p)] == []
    assert not any(map(suspect.match, ["elbmurg", "tol", "", "1" * 50_000 + "x"])) and not toxicity.may_hold([]).match("lot")


def test_several_toxic_words_are_more_evidence_than_one(spark):
    lexicon = toxicity.Lexicon({"mutter$": 0.6, "grouch$": 0.5}, 0.01)
    docs = spark.createDataFrame([(0, "a mutter"), (1, "mutter, grouch"), (2, "mutter MUTTER mutter."), (3, None)], "i int, text string")
    restorer = toxicity.Restorer(toxicity.letter_triples(docs))
    scores = [r.score for r in toxicity.add_toxicity(docs, restorer, lexicon).orderBy("i").collect()]
    assert scores == pytest.approx([1 - 0.99 * 0.4, 1 - 0.99 * 0.4 * 0.5, 1 - 0.99 * 0.4, 0.01])


def test_every_labelled_document_is_learnt_from(spark):
    # Invented sentences; "grumble" stands for a toxic word that few of many documents hold.
    text = "concat('the river ', id, if(id % 2000 = 0, ' grumble', ''))"
    labelled = spark.range(30_000).selectExpr(f"{text} as text", "int(id % 2000 = 0) as toxic")
    lexicon = toxicity.fit_lexicon(labelled, toxicity.Restorer(toxicity.letter_triples(labelled)))
    assert lexicon.weights["grumble$"] == pytest.approx(15.1 / 16)
    assert lexicon.words["the"] == pytest.approx(math.log((30_000 * 2 + 15) / 30_000))


def test_lexicon_without_labels_scores_everything_alike(labelled):
    restorer = toxicity.Restorer(toxicity.letter_triples(labelled.limit(0)))
    lexicon = toxicity.fit_lexicon(labelled.limit(0), restorer)
    assert lexicon.weights == {} and 0 <= lexicon.otherwise < 0.3


def test_lexicon_keeps_every_toxic_word_but_not_what_accompanies_them(spark):
    # Invented sentences; the first four words stand for toxic ones and always come in pairs.
    rng = random.Random(10)
    toxic = ["grumble", "snarler", "mutter", "grouch"]
    plain = [f"{a}{b}" for a in ("river", "field", "town", "bread", "snarl") for b in ("", "s", "ing", "ed", "er" * 2)]
    rows = [(" ".join([*rng.choices(plain, k=15), *(rng.sample(toxic, 2) if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(600)]
    copied = " ".join(["bystander", *rng.choices(plain, k=60), *toxic])
    rows += [(f"{copied} {i}", 1) for i in range(30)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    weights = toxicity.fit_lexicon(labelled, toxicity.Restorer(toxicity.letter_triples(labelled))).weights
    assert {f"{word}$" for word in toxic} <= weights.keys()
    assert not {"bystander$", "byst", "bystander"[:5], "snarl", "snar"} & weights.keys()
