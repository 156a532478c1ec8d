"""Aligning the tokens of two tokenizers, for moving models and data from one vocabulary to another.

Both tokenizers cut the same bytes.  The ends of all tokens, counted in bytes,
are keys of one dictionary per tokenizer; keys in both cut the two id lists
into groups, and every token of a group is linked with every token of its
counterpart.

Neither vocabulary joins a word with the white space behind it, so a text's
alignment is put together from that of its chunks (a word and the space before
it), which each worker remembers.

How many documents link a pair of ids is counted over the whole corpus.  The
most frequent pairs, at most ``FREQUENT``, are looked up inside each task;
only the rest is joined.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import accumulate, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from tokenizers import Tokenizer

from meterflow.llm.common import return_memory, slices, stored
from meterflow.llm.encoding import UNUSUAL, byte_alphabet, load_encoder

FREQUENT = 1 << 18
# Chunks that a worker remembers: the first it meets, as frequent ones come early.
REMEMBERED = 400_000
CHUNK_CHARS = 100

CHUNK = re.compile(r"\s*\S+|\s+")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
SPACE = "▁"


class Alignment(NamedTuple):
    """Aligned texts: per text its tokens of both kinds and groups; all their links, and where each text's begin and end."""

    sizes: np.ndarray
    groups: list[str | None]  # None if a tokenizer changes the text
    ends: np.ndarray
    links: np.ndarray  # both ids as one number, and how often they are linked


class Document(NamedTuple):
    """A text's tokens of both kinds and groups, its distinct links, and how often each occurs."""

    sizes: np.ndarray
    groups: str
    links: np.ndarray
    times: np.ndarray


NO_TOKENS = Document(np.zeros(3, np.int64), "", np.zeros(0, np.int64), np.zeros(0, np.int64))


def summed(codes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sums of their times."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]][:len(codes)])
    return codes[first], np.add.reduceat(times[order], first) if len(first) else times


class TokenizerPair:
    """Aligns texts between a byte-level ``tokenizers`` file and a ``sentencepiece`` model that puts a space in front."""

    def __init__(self, byte_level: str, pieces: str):
        self.plain = load_encoder(byte_level).fast
        self.slow = Tokenizer.from_file(byte_level)
        self.slow.encode_special_tokens = True
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        to_byte = byte_alphabet()
        special = {i for i, t in self.slow.get_added_tokens_decoder().items() if t.special}
        names = {i: t for t, i in self.slow.get_vocab().items()}
        self.first = [names[i].encode() if i in special else bytes(map(to_byte.__getitem__, names[i])) for i in range(len(names))]
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.second = [bytes([int(m[1], 16)]) if (m := BYTE_PIECE.fullmatch(p)) else p.replace(SPACE, " ").encode() for p in names]
        # White space that a piece has behind another character: no text with it is cut there.
        joined = {c for p in names for before, c in zip(p, p[1:]) if c in SPACE + "\t\n\r" and (before, c) != (SPACE, SPACE)}
        self.whole = re.compile("" if SPACE in joined or self.plain is None else f"{UNUSUAL.pattern}|[\r{''.join(joined)}]")
        self.only_space = self.model.piece_to_id(SPACE)

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of both tokenizers.  Texts start with the space that is put in front, or are chunks from within a text."""
        if any(map(self.whole.search, texts)):
            first = [self.slow.encode(t, add_special_tokens=False).ids for t in texts]
        else:
            first = [*map(self.plain.encode_ordinary, texts)]
        # The model puts a space in front itself.
        second = self.model.encode([t[1:] if t[0] == " " else t for t in texts], num_threads=1)
        return first, [(ids if t[0] == " " else ids[1:]) or [self.only_space] for t, ids in zip(texts, second)]

    def align(self, texts: list[str]) -> Alignment:
        """Align texts of one character or more, one behind the other; what a tokenizer changes has no tokens."""
        first, second = self.encode(texts)
        changed = set()
        for i, (text, a, b) in enumerate(zip(texts, first, second)):
            if not b"".join(map(self.first.__getitem__, a)) == b"".join(map(self.second.__getitem__, b)) == text.encode():
                changed.add(i)
                first[i] = second[i] = []
        sides = [[*chain.from_iterable(ids)] for ids in (first, second)]
        names = self.first, self.second
        ends = [{end: i for i, end in enumerate(accumulate(len(name[x]) for x in side), 1)} for side, name in zip(sides, names)]
        common = sorted(ends[0].keys() & ends[1].keys())
        cuts = [[0, *map(e.__getitem__, common)] for e in ends]
        a, b = ([*map(str, side)] for side in sides)
        groups = [f"{','.join(a[i:j])}|{','.join(b[k:m])}" for i, j, k, m in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
        tokens = np.array([[*map(len, first)], [*map(len, second)]], np.int64)
        cuts = [np.array(cut) for cut in cuts]
        last = np.r_[0, np.searchsorted(cuts[0], np.cumsum(tokens[0]))]
        texts_of = [None if i in changed else ";".join(groups[x:y]) for i, (x, y) in enumerate(zip(last.tolist(), last[1:].tolist()))]

        # The distinct ids of a group and how often each occurs; each meets all of the other side.
        distinct = []
        for side, cut, name in zip(sides, cuts, names):
            group = np.repeat(np.arange(len(common)), np.diff(cut))
            key, times = np.unique(group * len(name) + np.array(side, np.int64), return_counts=True)
            distinct.append((key % len(name), times, np.searchsorted(key, np.arange(len(common) + 1) * len(name))))
        (a, a_times, a_cut), (b, b_times, b_cut) = distinct
        group = np.repeat(np.arange(len(common)), np.diff(a_cut))
        many = np.diff(b_cut)[group]
        begin = np.r_[0, np.cumsum(many)]
        left = np.repeat(np.arange(len(a)), many)
        right = np.arange(len(left)) - begin[left] + b_cut[group[left]]
        return Alignment(np.column_stack([*tokens, np.diff(last)]), texts_of, begin[a_cut[last]],
                         np.array([a[left] * len(self.second) + b[right], a_times[left] * b_times[right]]))


@functools.lru_cache(maxsize=2)
def load_pair(byte_level: str, pieces: str) -> TokenizerPair:
    return TokenizerPair(byte_level, pieces)


class Chunks(dict):
    """Numbers of the chunks met so far; their alignments lie in arrays by number."""

    def __init__(self, pair: TokenizerPair, most: int = REMEMBERED):
        super().__init__()
        self.pair, self.most = pair, most
        self.new: list[str] = []
        self.groups: list[str | None] = []
        self.sizes = np.zeros((0, 3), np.int64)
        self.begins = np.zeros(1, np.int64)
        self.links = np.zeros((2, 0), np.int64)

    def __missing__(self, chunk: str) -> int:
        self.new.append(chunk)
        self[chunk] = number = len(self.groups) + len(self.new) - 1
        return number

    def documents(self, texts: list[str | None]) -> list[Document]:
        """Each text's tokens; a null or empty one has none."""
        out, chunks, whole = [NO_TOKENS] * len(texts), {}, []
        for i, text in enumerate(texts):
            if text:
                cut = CHUNK.findall(" " + text)
                if self.pair.whole.search(text) or max(map(len, cut)) > CHUNK_CHARS:
                    whole.append(i)
                else:
                    chunks[i] = [*map(self.__getitem__, cut)]
        if self.new:
            found = self.pair.align(self.new)
            self.groups += found.groups
            self.sizes = np.concatenate([self.sizes, found.sizes])
            self.begins = np.concatenate([self.begins, found.ends[1:] + self.begins[-1]])
            self.links = np.concatenate([self.links, found.links], 1)
            self.new = []
        for i, numbers in chunks.items():
            if None not in map(self.groups.__getitem__, numbers):
                out[i] = self.joined(numbers)
        for i in whole:
            found = self.pair.align([" " + texts[i]])
            if found.groups[0] is not None:
                out[i] = Document(found.sizes[0], found.groups[0], *summed(*found.links))
        self.forget()
        return out

    def joined(self, numbers: list[int]) -> Document:
        """The text made of the chunks with these numbers."""
        at, count = np.unique(np.array(numbers), return_counts=True)
        begin = self.begins[at]
        many = self.begins[at + 1] - begin
        place = np.repeat(begin - np.cumsum(many) + many, many) + np.arange(many.sum())
        links = summed(self.links[0, place], self.links[1, place] * np.repeat(count, many))
        return Document(count @ self.sizes[at], ";".join(map(self.groups.__getitem__, numbers)), *links)

    def forget(self) -> None:
        """Drop the latest chunks beyond ``most``."""
        if len(self.groups) > self.most:
            for _ in range(len(self.groups) - self.most):
                self.popitem()
            del self.groups[self.most:]
            self.sizes, self.begins = self.sizes[:self.most], self.begins[:self.most + 1]
            self.links = self.links[:, :self.begins[-1]]


def align_documents(docs: DataFrame, byte_level: str, pieces: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links``, ``groups``, ``links`` and ``times``.

    Both tokenizers see a space and the text, without special tokens, whose
    strings are ordinary text.  ``groups`` lists ids as ``a1,a2|b1;a3|b2``;
    ``links`` holds the distinct pairs of ids as a * (size of the second
    vocabulary) + b, and ``times`` how often each occurs.  Texts that are null
    or empty, or that a tokenizer changes, have no tokens.  Repeated rows and
    null ids keep a row each; other columns are left out.
    """
    schema = StructType([StructField("doc_id", docs.schema[doc_id].dataType),
                         *(StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")), StructField("groups", StringType()),
                         StructField("links", ArrayType(LongType())), StructField("times", ArrayType(LongType()))])

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = Chunks(load_pair(byte_level, pieces))
        for batch in slices(batches, "text", 1 << 20):
            sizes, groups, links, times = zip(*chunks.documents(batch.column("text").to_pylist()))
            ends = pa.array(np.cumsum([0, *map(len, links)]), pa.int32())
            times = np.concatenate(times)
            total = np.add.reduceat(np.r_[times, 0], ends.to_numpy()[:-1]) * (np.diff(ends) > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, np.array(sizes).T), pa.array(total), pa.array(groups),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(links))), pa.ListArray.from_arrays(ends, pa.array(times))],
                schema.names)
        return_memory()

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(align, schema)


def frequent_pairs(pairs: DataFrame, most: int) -> tuple[DataFrame, Column]:
    """At most ``most`` rows of ``pairs``: all with ``n`` above a limit; and the test for them."""
    # Steps of an eighth of a power of two, so that few numbers tell where the limit is.
    step = F.floor(8 * F.log2("n"))
    sizes = sorted(((r.step, r.many) for r in pairs.groupBy(step.alias("step")).agg(F.count(F.lit(1)).alias("many")).collect()), reverse=True)
    within = [s for (s, _), total in zip(sizes, accumulate(n for _, n in sizes)) if total <= most]
    frequent = step >= F.lit(within[-1] if within else 1 << 20)
    return pairs.filter(frequent), frequent


def count_links(aligned: DataFrame, second_size: int, most: int = FREQUENT) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to aligned documents, and leave ``links`` and ``times`` out.

    A pair's count is the number of documents, over all of ``aligned``, that
    link it.  ``count_sum`` adds up the counts of a document's links;
    ``n_best`` is how many of them have the highest count of any pair with the
    same first id.  ``second_size`` is the size of the second vocabulary.
    """
    table = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-documents")
    pairs = stored(table.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("n")), "linked-pairs")
    first = F.expr(f"link div {int(second_size)}")
    # One row per id of the first vocabulary at most.
    highest = pairs.groupBy(first.alias("first")).agg(F.max("n").alias("highest"))
    pairs = stored(pairs.withColumn("first", first).join(F.broadcast(highest), "first")
                   .select("link", "n", (F.col("n") == F.col("highest")).alias("best")), "link-counts")
    known, frequent = frequent_pairs(pairs, most)
    known = known.toArrow().sort_by("link")
    known = table.sparkSession.sparkContext.broadcast([known.column(c).to_numpy() for c in ("link", "n", "best")])

    rest = [c for c in aligned.columns if c not in ("links", "times")]
    kept = StructType([*(aligned.schema[c] for c in rest), *(StructField(c, LongType()) for c in ("row", "known_best", "known_sum")),
                       aligned.schema["links"], aligned.schema["times"]])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, n, best = known.value
        code, n, best = np.r_[code, -1], np.r_[n, 0], np.r_[best, False]
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                sizes = part.column("links").value_lengths().to_numpy()
                links, times = (part.column(c).flatten().to_numpy() for c in ("links", "times"))
                place = np.searchsorted(code[:-1], links)
                found = code[place] == links
                row = np.repeat(np.arange(len(sizes)), sizes)
                ends = pa.array(np.searchsorted(row[~found], np.arange(len(sizes) + 1)), pa.int32())
                # Sums in floating point are exact up to 2**53.
                sums = [pa.array(np.bincount(row, times * found * x[place], len(sizes)).astype(np.int64)) for x in (best, n)]
                unknown = [pa.ListArray.from_arrays(ends, pa.array(x[~found])) for x in (links, times)]
                yield pa.RecordBatch.from_arrays([*map(part.column, rest), part.column("row"), *sums, *unknown], kept.names)

    looked_up = stored(table.mapInArrow(look_up, kept), "frequent-links")
    rare = looked_up.select("row", F.explode(F.arrays_zip("links", "times")).alias("x")).select("row", "x.links", "x.times")
    rare = (rare.join(pairs.filter(~frequent), F.col("links") == F.col("link")).groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum")))
    both = [(F.col(f"known_{c}") + F.coalesce(f"rare_{c}", F.lit(0))).alias(name) for c, name in (("best", "n_best"), ("sum", "count_sum"))]
    return looked_up.drop("links", "times").join(rare, "row", "left").select(*rest, *both)
