"""Language identification by unigram pieces, summed over all ways to split a word.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's likelihood is the sum over all its segmentations into pieces of the product
of their probabilities, worked out by a forward pass over its characters.  A text's
is the product over its words, and Bayes' rule makes that a probability for each
language.

Words, not texts, go through the forward pass: each task keeps the likelihoods of
the words it has met.
"""

from __future__ import annotations

import os
import re
import sys
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.storage import table
from smogflow.llm.words import kept

UNKNOWN = "und"
TRAINING_TEXTS = 2000  # for each language, about; the model is fitted on a sample of this size
_BLOCK = 8  # characters after which products are scaled back, so that they don't underflow
_START = "▁"
_SMOOTHING = 0.1
_KEPT_WORDS = 600_000
_LETTER = re.compile(r"[^\W\d_]")  # and number signs, such as ½
_MARKS = b".,;:!?\"()[]|"
_BLANKS = bytes.maketrans(_MARKS, b" " * len(_MARKS))


def _words(text: str) -> list[str]:
    # As bytes, since replacing characters is much slower in a string.
    return text.lower().encode().translate(_BLANKS).decode().split()


def _has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _LETTER.finditer(text))


class _Vocabulary(NamedTuple):
    """The public pieces that can stand in a word, with their ids, and those of the 256 bytes."""

    model: sentencepiece.SentencePieceProcessor
    pieces: dict[str, int]
    bytes: list[int]


def _vocabulary(path: str) -> _Vocabulary:
    def read() -> _Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i): i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))}
        return _Vocabulary(model, {p: i for p, i in pieces.items() if _START not in p[1:]}, [model.piece_to_id(f"<0x{i:02X}>") for i in range(256)])

    return kept(("pieces", path), read)


class _Tree(NamedTuple):
    """The pieces as a letter tree.  Node 0 is none; the others are the beginnings of pieces."""

    first: np.ndarray  # node of each code point as the first letter
    column: np.ndarray  # column of each code point in ``step``
    step: np.ndarray  # node reached from a node by a further letter
    piece: np.ndarray  # piece that ends at each node, or -1
    longest: int
    bytes: list[int]


def _tree(path: str) -> _Tree:
    return kept(("letter tree", path), lambda: _grown(_vocabulary(path)))


def _grown(vocabulary: _Vocabulary) -> _Tree:
    pieces = vocabulary.pieces
    nodes = {start: i for i, start in enumerate(sorted({p[:end] for p in pieces for end in range(1, len(p) + 1)}), 1)}
    columns = {letter: i for i, letter in enumerate(sorted({x for p in pieces for x in p[1:]}), 1)}
    first, column = (np.zeros(sys.maxunicode + 1, np.int32) for _ in range(2))
    for letter, i in columns.items():
        column[ord(letter)] = i
    step = np.zeros((len(nodes) + 1, len(columns) + 1), np.int32)
    piece = np.full(len(nodes) + 1, -1)
    for start, i in nodes.items():
        piece[i] = pieces.get(start, -1)
        if len(start) == 1:
            first[ord(start)] = i
        else:
            step[nodes[start[:-1]], columns[start[-1]]] = i
    return _Tree(first, column, step, piece, max(map(len, pieces)), vocabulary.bytes)


class _Numbers(dict):
    """A number for each word, in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class LanguageModel:
    """Piece probabilities of each language: a row of ``probabilities`` for each piece.

    A character without a piece of its own is spelled by the pieces of its bytes.
    """

    def __init__(self, languages: list[str], probabilities: np.ndarray, vocabulary: str) -> None:
        self.languages, self.probabilities, self.vocabulary = languages, probabilities, vocabulary
        self.kept = _Numbers()
        self.table = np.zeros((0, len(languages)))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"kept": _Numbers(), "table": self.table[:0]}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-likelihood of each word in each language, over all its segmentations."""
        tree, texts = _tree(self.vocabulary), [_START + word for word in words]
        out = np.zeros((len(words), len(self.languages)))

        def width(k: int) -> int:  # few words are long, so those of similar length go together
            return len(texts[k]) if len(texts[k]) <= 32 else 1 << (len(texts[k]) - 1).bit_length()

        for size, same in groupby(sorted(range(len(texts)), key=width), key=width):
            owners = list(same)
            out[owners] = self._forward([texts[k] for k in owners], size, tree)
        return out

    def _spelled(self, letters: np.ndarray, tree: _Tree) -> np.ndarray:
        codes = (chr(x).encode("utf-8", "surrogatepass") for x in letters)
        return np.array([self.probabilities[[tree.bytes[b] for b in code]].prod(axis=0) for code in codes])

    def _forward(self, texts: list[str], size: int, tree: _Tree) -> np.ndarray:
        """Log-likelihoods of texts of up to ``size`` characters."""
        letters = np.ascontiguousarray(np.array(texts, f"U{size}").view(np.uint32).reshape(-1, size).T)
        columns, first = tree.column.take(letters), tree.first.take(letters)
        single, chances = tree.piece.take(first), self.probabilities
        missing = single < 0
        if missing.any():
            new, at = np.unique(letters[missing], return_inverse=True)
            single[missing] = len(chances) + at
            chances = np.concatenate((chances, self._spelled(new, tree)))
        ends = np.fromiter(map(len, texts), np.int64, len(texts))
        out, scale = (np.zeros((len(texts), len(self.languages))) for _ in range(2))
        forward = np.zeros((min(size, _BLOCK + tree.longest) + 1, *out.shape))  # from the block's start on
        forward[0] = 1
        for base in range(0, size, _BLOCK):
            for start in range(min(_BLOCK, size - base)):
                forward[start + 1] += forward[start] * chances.take(single[base + start], axis=0)
                alive = np.flatnonzero(first[base + start])  # the words where a longer piece may begin here
                node = first[base + start].take(alive)
                for stop in range(start + 2, size - base + 1):
                    node = tree.step[node, columns[base + stop - 1].take(alive)]
                    on = np.flatnonzero(node)
                    if not len(on):
                        break
                    alive, node = alive.take(on), node.take(on)
                    piece = tree.piece.take(node)
                    whole = np.flatnonzero(piece >= 0)
                    rows = alive.take(whole)
                    forward[stop, rows] += forward[start].take(rows, axis=0) * chances.take(piece.take(whole), axis=0)
            done = np.flatnonzero((ends > base) & (ends <= base + _BLOCK))
            out[done] = scale[done] + np.log(forward[ends[done] - base, done])
            if base + _BLOCK < size:
                rest = forward[_BLOCK:] / forward[_BLOCK]
                scale += np.log(forward[_BLOCK])
                forward[: len(rest)], forward[len(rest) :] = rest, 0
        return out

    def numbers(self, words: list[str]) -> np.ndarray:
        """The row of each word in the table of scores, which may still lack new ones."""
        return np.fromiter(map(self.kept.__getitem__, words), np.int64, len(words))

    def learn(self) -> None:
        """Score the words that are new since the last call."""
        new = list(islice(reversed(self.kept), len(self.kept) - len(self.table)))[::-1]
        if new:
            self.table = np.concatenate((self.table, self.word_scores(new)))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and its probability for each text; ``und`` and 0 for null or a text without letters."""
        if len(self.kept) > _KEPT_WORDS:  # the store starts anew
            self.kept, self.table = _Numbers(), self.table[:0]
        found = [self.numbers(_words(t)) if t and _has_letter(t) else None for t in texts]
        self.learn()
        out = []
        for words in found:
            if words is None:
                out.append((UNKNOWN, 0.0))
                continue
            scores = self.table.take(words, axis=0).sum(axis=0)
            chances = np.exp(scores - scores.max())
            best = int(chances.argmax())
            out.append((self.languages[best], float(chances[best] / chances.sum())))
        return out


def train(labelled: DataFrame, vocabulary: str, sample: int = TRAINING_TEXTS) -> LanguageModel:
    """Fit piece probabilities on ``doc_id, text, lang``; rows without text or lang are left out.

    About ``sample`` texts of each language are used, chosen by a hash, or all if there
    are fewer.  Without any labelled text the model knows no language.  The table of
    languages, one row each, is sent to every task.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("texts"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = labelled.join(F.broadcast(sizes), "lang").where(share < sample / F.col("texts")).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _vocabulary(vocabulary).model
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found.setdefault(lang, Counter()).update(model.encode(" ".join(_words(text))))
        rows = [(lang, piece, n) for lang, pieces in found.items() for piece, n in pieces.items()]
        columns = list(zip(*rows)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, (pa.string(), pa.int32(), pa.int64()))], names=["lang", "piece", "n"])

    # At most one row for each piece of the vocabulary and language reaches the driver.
    counts = chosen.mapInArrow(count, "lang string, piece int, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    model, pieces, spelled = _vocabulary(vocabulary)
    usable = sorted({*pieces.values(), *spelled})
    table_ = np.zeros((model.vocab_size(), len(languages)))
    table_[usable] = _SMOOTHING
    inside = counts[counts["piece"].isin(usable)]
    np.add.at(table_, (inside["piece"].to_numpy(), inside["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int)), inside["n"].to_numpy())
    table_ /= table_.sum(axis=0)
    return LanguageModel(languages, table_, vocabulary)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, from the whole ``text`` alone; other columns stay."""
    fields = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]
    schema = docs.select(*[f"`{f.name}`" for f in fields]).schema.add("lang_pred", "string").add("score", "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for part in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                found = own.predict(part["text"].to_pylist()) if own.languages else [(UNKNOWN, 0.0)] * part.num_rows
                langs, scores = zip(*found)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=[*part.schema.names, "lang_pred", "score"])

    return docs.select(*[f"`{f.name}`" for f in fields]).mapInArrow(run, schema)


def held_out(key: str | Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a row is kept from training: one fold of ``folds``, by the checksum of its key as text."""
    column = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(column.cast("string").cast("binary")), F.lit(folds)) == fold


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_languages(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out ones."""
    docs = table(spark, base, "documents")
    model = train(docs.where(~held_out("doc_id")), vocabulary or default_vocabulary())
    rows = identify(docs.select("doc_id", "text"), model)
    return rows.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
