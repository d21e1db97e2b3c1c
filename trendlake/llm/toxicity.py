"""Toxicity scores that see through disguised spelling.

Disguised words (digits or signs for letters, letters spaced out, letters
repeated) are taken as the output of a noisy channel. A Viterbi search over
the letters each sign may stand for finds the likeliest word under a character
model of the whole corpus. Where letters are spaced out, the search also finds
where words end, with the help of common words. Restored words are looked up in a lexicon of words
and word beginnings that labelled documents show to be toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from trendlake.llm.arrow import add_columns, map_batches

#: Letters that a digit or sign may stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "€": "e",
}
_SYMBOLS = " abcdefghijklmnopqrstuvwxyz?"  # space: anything but a letter; ?: any other letter
_SIZE = len(_SYMBOLS)
#: Costs, in nats, of what the writer may have done to a letter.
_SUBSTITUTED, _DROPPED_LETTER, _DROPPED_SIGN, _DROPPED_REPEAT = 1.0, 8.0, 0.5, 0.2
_UNKNOWN = 6.0  # a word that is not among the known ones
_MEMO_WORDS = 200_000
#: Words in one of so many labelled documents are known to the reader of spaced-out letters.
_KNOWN_SHARE = 1000
#: Features that explain fewer of the labelled documents than this share must be strong by their own counts.
_LEAST_SHARE = 3 / 20_000
#: Nats against a word being neutral. Corpora have millions of words, and none should pass by chance.
_STRONG = math.log(1e8)

_WORD = re.compile(r"[^\W\d_]+")
_SIGNS = re.escape("".join(READINGS))
#: A sign that may be a letter, any sign between letters, or a letter three times in a row.
_DOUBTFUL = re.compile(rf"[{_SIGNS}]|[^\W\d_][\W\d_]+[^\W\d_]|(.)\1\1")
_SPACED = re.compile(rf"(?<!\w)(?:[^\W_]|[{_SIGNS}])(?:\s{{1,3}}(?:[^\W_]|[{_SIGNS}])){{3,}}(?!\w)")
_GAP = re.compile(r"\s+")


def _letter_table() -> np.ndarray:
    """Symbol number of each code point below 0x250; accents are ignored."""
    import unicodedata

    table = np.zeros(0x251, dtype=np.int64)
    for code in range(0x250):
        char = unicodedata.normalize("NFD", chr(code))[0].lower()
        table[code] = _SYMBOLS.find(char) if "a" <= char <= "z" else (_SIZE - 1 if chr(code).isalpha() else 0)
    table[0x250] = _SIZE - 1
    return table


_LETTERS = _letter_table()


def letter_triples(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each three letters follow each other in the whole table.

    The alphabet has 28 symbols, so at most 21,952 sums reach the driver
    whatever the size of the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(_SIZE**3, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                codes = np.frombuffer((value.as_py() or "").encode("utf-32-le"), dtype=np.uint32)
                s = np.concatenate([[0], _LETTERS[np.minimum(codes, 0x250)], [0]])
                total += np.bincount(s[:-2] * _SIZE**2 + s[1:-1] * _SIZE + s[2:], minlength=_SIZE**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["triple", "n"])

    counts = np.zeros(_SIZE**3)
    rows = map_batches(docs.select(F.col(text)), count, "triple long, n long")
    for triple, n in rows.groupBy("triple").agg(F.sum("n")).collect():
        counts[triple] = n
    return counts.reshape(_SIZE, _SIZE, _SIZE)


def tokens(text: str) -> set[str]:
    """Lower-case pieces between white space, and runs of spaced-out letters.

    A run keeps one space between its letters. Where a gap is wider than the
    run's narrowest, a word ends, and so does the run.
    """
    text = text.lower()
    found = set(text.split())
    for run in _SPACED.findall(text):
        narrow = min(map(len, _GAP.findall(run)))
        found.update(" ".join(part.split()) for part in re.split(rf"\s{{{narrow + 1},}}", run))
    return found


def _repeated(text: str, at: int) -> bool:
    """Whether a character repeats the one before, in a run of three or more."""
    char = text[at]
    return text[at - 1 : at] == char and char * 3 in text[max(0, at - 2) : at + 3]


def _unlink(letters: tuple | None) -> str:
    """The text of letters that are each linked to those before."""
    text = []
    while letters:
        letter, letters = letters
        text.append(letter)
    return "".join(reversed(text))


@dataclass
class Restorer:
    """Reads disguised words under a character model."""

    triples: np.ndarray
    known: dict[str, float] = field(default_factory=dict)  # costs of words, in nats
    cost: np.ndarray = field(init=False)
    starts: set[str] = field(init=False)

    def __post_init__(self) -> None:
        self.starts = {word[:n] for word in self.known for n in range(1, len(word) + 1)}
        pairs = self.triples.sum(axis=0)[None] + 1.0  # by the letter before alone
        single = pairs / pairs.sum(axis=2, keepdims=True)
        seen = self.triples.sum(axis=2, keepdims=True)
        self.cost = -np.log((self.triples + 5 * single) / (seen + 5))

    def restore(self, piece: str) -> list[str]:
        """The likeliest words behind a piece of text.

        Known words compete with unknown ones, which the character model
        spells. In a run of letters with a space between any two, a word may
        end at each letter; elsewhere it ends only at a sign.
        """
        spaced = " " in piece
        letters = piece[::2] if spaced else piece
        best: dict[tuple[int, int] | str, tuple[float, tuple | None]] = {}  # by last symbols or start of a known word
        end: tuple[float, tuple | None] = (0.0, None)  # of the best words that end here
        for i, char in enumerate(letters):
            if char.isalpha():
                readings = ((char, 0.0),)
                dropped = _DROPPED_REPEAT if _repeated(letters, i) else math.inf
                ended = math.inf, None
            else:
                readings = tuple((r, _SUBSTITUTED) for r in READINGS.get(char, ""))
                dropped = _DROPPED_LETTER if readings else _DROPPED_SIGN
                cost, text = min(end, self._close(best), key=itemgetter(0))
                ended = cost + dropped, text
            before = [*best.items()]
            if end[0] < math.inf:
                before += [("", end), ((0, 0), (end[0] + _UNKNOWN, end[1]))]
            after = {} if dropped == math.inf else {state: (cost + dropped, text) for state, (cost, text) in best.items()}
            for letter, extra in readings:
                symbol = int(_LETTERS[min(ord(letter), 0x250)])
                for state, (cost, text) in before:
                    if isinstance(state, str):
                        new, total = state + letter, cost + extra
                        if new not in self.starts:
                            continue
                    else:
                        new, total = (state[1], symbol), cost + extra + self.cost[*state, symbol]
                    if new not in after or total < after[new][0]:
                        after[new] = total, (letter, text)
            best = after
            end = min(ended, self._close(best), key=itemgetter(0)) if spaced else ended
        return _unlink(min(end, self._close(best), key=itemgetter(0))[1]).split()

    def _close(self, best: dict[tuple[int, int] | str, tuple[float, tuple | None]]) -> tuple[float, tuple | None]:
        """The cheapest of the words under way, ended here."""
        cost, text = math.inf, None
        for state, (own, letters) in best.items():
            own += self.known.get(state, math.inf) if isinstance(state, str) else self.cost[*state, 0]
            if own < cost:
                cost, text = own, (" ", letters)
        return cost, text

    def words(self, text: str) -> set[str]:
        """Lower-case words of a text, disguised and spaced-out ones restored."""
        return set().union(*map(self.token_words, tokens(text)))

    def token_words(self, token: str) -> list[str]:
        """Words inside a piece of text: one without white space, or a run of spaced-out letters.

        Whatever holds a letter and might be disguised is restored; its plain
        words count as well.
        """
        if " " in token:
            return self.restore(token)
        words = _WORD.findall(token)
        return [*words, *self.restore(token)] if words and _DOUBTFUL.search(token) else words


def may_hold(words: Iterable[str]) -> re.Pattern[str]:
    """Matches every text that could be read as holding one of ``words``: their letters, or signs for them, in order.

    Each step takes the first sign that fits for good, so a match takes time
    in proportion to the text.
    """

    def step(letter: str) -> str:
        own = re.escape(letter + "".join(sign for sign, letters in READINGS.items() if letter in letters))
        return f"(?>[^{own}]*[{own}])"

    return re.compile("|".join("".join(map(step, word)) for word in sorted(set(words))) or "(?!)")


def features(word: str) -> list[str]:
    """A word, marked by a closing $, and its beginnings of four, five and seven letters."""
    return [word + "$", *(word[:n] for n in (4, 5, 7) if len(word) >= n)]


def passage_id(text: str) -> int:
    """The least hash of three words in a row, which edited copies of a text mostly share."""
    words = text.lower().split()
    return min(xxhash.xxh64_intdigest(" ".join(words[i : i + 3])) for i in range(max(1, len(words) - 2))) >> 1


@dataclass
class Lexicon:
    """Toxic features with the share of toxic documents among those that hold them."""

    weights: dict[str, float]
    otherwise: float
    words: dict[str, float] = field(default_factory=dict)  # costs of common and toxic words, in nats


def fit_lexicon(labelled: DataFrame, restorer: Restorer, text: str = "text", label: str = "toxic") -> Lexicon:
    """Learns toxic features from all rows whose label is 0 or 1.

    Toxic documents that are copies of each other, edited ones too, count
    once, so what else stands in them is no evidence. Features are counted by
    the executors. What is gathered here are features that mark toxic
    documents, and how many of these hold each combination of them.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).alias("toxic"))
    found = rows.count()
    counted = _feature_counts(rows, restorer).groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    common = F.col("feature").endswith("$") & ((F.col("clean") + F.col("toxic")) * _KNOWN_SHARE >= found)
    gathered = {f: (clean, n) for f, clean, n in counted.where(F.expr("feature = '' OR toxic >= greatest(3, 4 * clean)") | common).collect()}
    clean = {f: own for f, (own, n) in gathered.items() if not f or n >= max(3, 4 * own)}

    held = _toxic_features(rows.where("toxic = 1").select("text"), restorer, frozenset(clean)).distinct().persist()
    docs = dict(held.groupBy("feature").count().collect())
    n_toxic, n_clean, least = docs.get("", 0), clean.get("", 0), max(3, found * _LEAST_SHARE)
    marked = {
        f
        for f, n in docs.items()
        if f and n >= max(3, 4 * clean[f]) and (n >= least or _strong(n, clean[f], n_toxic, n_clean))
    }
    sets = held.where(F.col("feature").isin("", *marked)).groupBy("doc").agg(F.sort_array(F.collect_set("feature")).alias("held"))
    alike = sets.groupBy("held").count().collect()
    held.unpersist()

    table: dict[str, tuple[set[int], int]] = {f: (set(), clean.get(f, 0)) for f in ("", *marked)}
    for i, (features_held, _) in enumerate(alike):
        for f in features_held:
            table[f][0].add(i)
    lexicon = _choose(table, [n for _, n in alike], least)
    words = {f[:-1]: sum(n) for f, n in gathered.items() if f.endswith("$") and (f in marked or sum(n) * _KNOWN_SHARE >= found)}
    every = sum(words.values())
    lexicon.words = {word: math.log(every / n) for word, n in words.items()}
    return lexicon


def _feature_reader(restorer: Restorer) -> Callable[[str | None], set[str]]:
    """A function that gives the features of a text, and remembers those of its pieces."""

    @lru_cache(_MEMO_WORDS)
    def of_token(token: str) -> tuple[str, ...]:
        return tuple({f for word in restorer.token_words(token) for f in features(word)})

    return lambda text: set().union(*map(of_token, tokens(text or "")))


def _feature_counts(rows: DataFrame, restorer: Restorer) -> DataFrame:
    """Clean and toxic rows that hold each feature, in parts to be summed; the empty feature stands for all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _feature_reader(restorer)
        counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()

        def parts() -> Iterator[pa.RecordBatch]:
            for toxic, own in enumerate(counts):
                n, none = pa.array(own.values(), pa.int64()), pa.array(np.zeros(len(own), dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own.keys(), pa.string()), *((none, n) if toxic else (n, none))], ["feature", "clean", "toxic"]
                )
                own.clear()

        for batch in batches:
            for value, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                counts[int(toxic)].update(read(value) | {""})
            if sum(map(len, counts)) > _MEMO_WORDS:
                yield from parts()
        yield from parts()

    return map_batches(rows, count, "feature string, clean long, toxic long")


def _toxic_features(rows: DataFrame, restorer: Restorer, wanted: frozenset[str]) -> DataFrame:
    """The wanted features of each toxic text, and the empty one, beside the text's passage."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _feature_reader(restorer)
        for batch in batches:
            pairs = [(f, doc) for t in batch.column(0).to_pylist() for doc in [passage_id(t or "")] for f in (read(t) & wanted) | {""}]
            names, docs = zip(*pairs, strict=True) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(docs, pa.int64())], ["feature", "doc"])

    return map_batches(rows, find, "feature string, doc long")


def _strong(held: int, clean: int, n_toxic: int, n_clean: int) -> bool:
    """Whether a feature of so many toxic and clean documents can hardly be neutral."""
    if held < max(3, 4 * clean):
        return False
    every = n_toxic + n_clean
    nats = held * math.log(held / (held + clean) * every / n_toxic)
    return nats + (clean and clean * math.log(clean / (held + clean) * every / n_clean)) > _STRONG


def _choose(table: dict[str, tuple[set[int], int]], sizes: list[int], least: float) -> Lexicon:
    """Features that explain toxic documents, from the toxic and clean ones that hold each.

    Toxic documents come in groups with so many members as ``sizes`` says.
    First come those that explain at least ``least`` documents that no earlier
    one does. Toxic texts hold several toxic words, so whatever else is strong
    by its own counts is taken too. A beginning must be so without the
    documents of whole words taken: ``lose`` is not toxic for ``loser``.
    """
    toxic, n_clean = table.pop("", (set(), 0))
    left, chosen = set(toxic), {}

    def number(groups: set[int]) -> int:
        return sum(map(sizes.__getitem__, groups))

    n_toxic = number(toxic)

    def gain(f: str) -> tuple:
        docs, clean = table[f]
        return number(docs & left) - 2 * clean, number(docs), len(f), f

    while table:
        best = max(table, key=gain)
        if gain(best)[0] < least:
            break
        chosen[best] = table.pop(best)
        left -= chosen[best][0]

    chosen |= {f: own for f, own in table.items() if f.endswith("$") and _strong(number(own[0]), own[1], n_toxic, n_clean)}
    by_beginning: dict[str, set[int]] = {}
    for word in [f for f in chosen if f.endswith("$")]:
        for start in features(word[:-1])[1:]:
            by_beginning.setdefault(start, set()).update(chosen[word][0])
    for f, (docs, clean) in table.items():
        if not f.endswith("$") and _strong(number(docs - by_beginning.get(f, set())), clean, n_toxic, n_clean):
            chosen[f] = docs, clean
    left -= set().union(*(docs for docs, _ in chosen.values()))
    weights = {f: (number(docs) + 0.1) / (number(docs) + clean + 1) for f, (docs, clean) in chosen.items()}
    return Lexicon(weights, (number(left) + 0.01) / (number(left) + n_clean + 1))


def add_toxicity(
    docs: DataFrame,
    restorer: Restorer,
    lexicon: Lexicon,
    text: str = "text",
    output: str = "score",
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with a score from 0 to 1 for each whole text.

    Each different toxic feature of the restored text, the strongest of each
    word, adds to the score as evidence of its own. Without any, and for null
    or empty texts, it is the share of toxic documents among labelled ones
    without such features. Equal texts have equal scores. A column already
    called ``output`` is replaced.
    """

    restorer = Restorer(restorer.triples, lexicon.words)
    weights = lexicon.weights
    suspect = may_hold(f.rstrip("$") for f in weights)

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = []
        for value in texts:
            found = set().union(*map(toxic_features, tokens(value.as_py() or "")))
            scores.append(1 - (1 - lexicon.otherwise) * math.prod(1 - weights[f] for f in sorted(found)))
        return [pa.array(scores, pa.float64())]

    memo: dict[str, tuple[str, ...]] = {}

    def toxic_features(token: str) -> tuple[str, ...]:
        if token not in memo:
            if len(memo) >= _MEMO_WORDS:
                memo.clear()
            # Only what could hide a toxic word needs to be restored.
            words = restorer.token_words(token) if suspect.match(token) else ()
            held = ([f for f in features(w) if f in weights] for w in words)
            memo[token] = tuple(max(own, key=lambda f: (weights[f], f)) for own in held if own)
        return memo[token]

    return add_columns(docs, [text], [StructField(output, DoubleType())], compute, keep)
