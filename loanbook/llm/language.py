"""Language identification by unigram pieces, summed over all segmentations.

Each language gives every piece of a fixed public vocabulary a probability. A
word's likelihood is the sum, over all ways of cutting it into pieces, of the
product of their probabilities, which a forward pass finds without listing
them. Training raises the likelihood of sample words by expected piece counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.llm.batches import add_text_columns
from loanbook.llm.stored import stored

WORD_START = "▁"  # marks pieces that begin a word
WORDS = regex.compile(r"\p{L}{1,32}")  # longer runs of letters are read in parts
BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN_LETTER = 1e-7


def vocabulary_pieces(model_file: str) -> list[str]:
    """Lower-case pieces of letters in a sentencepiece vocabulary, with their word-start marks."""
    from sentencepiece import SentencePieceProcessor

    vocabulary = SentencePieceProcessor(model_file=model_file)
    pieces = {vocabulary.id_to_piece(i).lower() for i in range(vocabulary.get_piece_size())}
    return sorted(p for p in pieces if p.removeprefix(WORD_START).isalpha())


def codes(strings: Iterable[str]) -> np.ndarray:
    """Code points of strings of one length, a row each."""
    joined = "".join(strings)
    return np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)


class Pieces:
    """Finds pieces by the hash of their characters. Place ``len(self)`` stands for any other string."""

    def __init__(self, pieces: list[str]):
        hashes = np.array([self.prefixes(codes([p]).reshape(1, -1))[-1][0] for p in pieces], np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.longest = max(map(len, pieces))
        self.size = len(pieces)

    @staticmethod
    def prefixes(letters: np.ndarray) -> list[np.ndarray]:
        """Hash of each row's first 0, 1, 2 ... characters."""
        found = [np.zeros(len(letters), np.uint64)]
        for column in letters.T:
            found.append(found[-1] * BASE + column + np.uint64(1))
        return found

    def lattice(self, letters: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Place of each row's substring, by its start and end."""
        prefixes, found = self.prefixes(letters), {}
        power = [np.uint64(1)]
        for _ in range(self.longest):
            power.append(np.uint64(int(power[-1]) * int(BASE) % 2**64))
        for end in range(1, letters.shape[1] + 1):
            for start in range(max(0, end - self.longest), end):
                wanted = prefixes[end] - prefixes[start] * power[end - start]
                at = np.minimum(np.searchsorted(self.hashes, wanted), self.size - 1)
                found[start, end] = np.where(self.hashes[at] == wanted, self.order[at], self.size)
        return found


def forward(lattice: dict, chances: np.ndarray, length: int, rows: int) -> list[np.ndarray]:
    """Per position, each row's summed probability of all segmentations up to it, by language.

    ``chances`` has a row per piece and one more, zero, for strings that are no piece.
    """
    sums = [np.ones((rows, chances.shape[1]))]
    for end in range(1, length + 1):
        total = np.zeros((rows, chances.shape[1]))
        for start in range(end):
            if (start, end) in lattice:
                chance = chances[lattice[start, end]]
                total += sums[start] * (np.maximum(chance, UNKNOWN_LETTER) if end == start + 1 else chance)
        sums.append(total)
    return sums


def by_length(words: Iterable[str]) -> dict[int, list[str]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    return groups


@dataclass(frozen=True)
class LanguageModel:
    """Languages in order, the pieces, and each piece's probability by language."""

    languages: list[str]
    pieces: Pieces
    chances: np.ndarray

    def word_scores(self, words: Iterable[str]) -> dict[str, np.ndarray]:
        """Log likelihood of each word by language."""
        scores = {}
        for length, group in by_length(words).items():
            letters = codes(WORD_START + w for w in group).reshape(len(group), length + 1)
            sums = forward(self.pieces.lattice(letters), self.chances, length + 1, len(group))
            scores.update(zip(group, np.log(sums[-1]), strict=True))
        return scores

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """Likeliest language of each text and its posterior probability; ``und`` and 0 without a letter."""
        words = [WORDS.findall((t or "").lower()) for t in texts]
        place = {w: i for i, w in enumerate(set().union(*words))}
        scores = self.word_scores(place)
        table = np.array([scores[w] for w in place]).reshape(len(place), len(self.languages))
        names, chances = [], []
        for found in words:
            if not found or not self.languages:
                names.append("und")
                chances.append(0.0)
                continue
            total = table[np.fromiter(map(place.__getitem__, found), np.int64, len(found))].sum(0)
            best = int(total.argmax())
            names.append(self.languages[best])
            chances.append(float(1 / np.exp(total - total[best]).sum()))
        return names, chances


def fit_pieces(pieces: Pieces, words: Counter, rounds: int = 4) -> np.ndarray:
    """Piece probabilities of one language from its word counts, by expectation maximisation."""
    chances = np.append(np.full(pieces.size, 1 / pieces.size), 0.0)[:, None]
    groups = []
    for length, group in by_length(words).items():
        letters = codes(WORD_START + w for w in group).reshape(len(group), length + 1)
        groups.append((length + 1, pieces.lattice(letters), np.array([words[w] for w in group], float)))
    for _ in range(rounds):
        expected = np.zeros(pieces.size + 1)
        for length, lattice, counts in groups:
            ahead = forward(lattice, chances, length, len(counts))
            behind = [np.zeros_like(ahead[0]) for _ in range(length)] + [np.ones_like(ahead[0])]
            for (start, end), at in sorted(lattice.items(), key=lambda x: -x[0][1]):
                chance = chances[at]
                chance = np.maximum(chance, UNKNOWN_LETTER) if end == start + 1 else chance
                share = (ahead[start] * chance * behind[end] / ahead[-1])[:, 0]
                expected += np.bincount(at, share * counts, pieces.size + 1)
                behind[start] += chance * behind[end]
        expected = expected[:-1] + 0.01
        chances = np.append(expected / expected.sum(), 0.0)[:, None]
    return chances[:, 0]


def train_languages(labelled: DataFrame, pieces: list[str], texts_per_language: int = 400) -> LanguageModel:
    """A model from rows of ``text`` and ``lang``.

    About ``texts_per_language`` different texts of each language are learnt
    from, chosen by a hash of the text; copies count once, rows with a null in
    either column are left out. Without any row every text is ``und``.
    """
    usable = labelled.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    different = usable.select("lang", F.xxhash64("text").alias("text")).distinct()
    sizes = {r["lang"]: r["count"] for r in different.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    index = Pieces(pieces)
    if not languages:
        return LanguageModel([], index, np.zeros((index.size + 1, 0)))
    limit = F.create_map(*[F.lit(x) for lang in languages for x in (lang, int(1e6 * min(1, texts_per_language / sizes[lang])))])
    sample = stored(usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < limit[F.col("lang")]).distinct(), "language-sample")
    letters = F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{1,32})"), F.lit(1))
    counts = sample.select("lang", F.explode(letters).alias("word")).groupBy("lang", "word").count().collect()  # of the sample
    words: dict[str, Counter] = {lang: Counter() for lang in languages}
    for row in counts:
        words[row["lang"]][row["word"]] = row["count"]
    return LanguageModel(languages, index, np.stack([fit_pieces(index, words[lang]) for lang in languages], 1))


def predict_languages(docs: DataFrame, model: LanguageModel, keep=("doc_id",), text_col: str = "text",
                      names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``keep`` columns, the language and its ``score`` under ``names``, of every whole text; equally likely languages: the first by name."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # pieces times languages
    fields = list(zip(names, (T.StringType(), T.DoubleType()), strict=True))
    return add_text_columns(docs, fields, lambda texts: shared.value.predict(texts), keep, text_col, slice_rows=2048)
