"""Byte-pair encoding of whole texts, and its decoding.

Two vocabularies are supported, both read from the JSON files of the ``tokenizers`` library:

* ``WordEncoder``: BPE with word ends (lower-cased, white space dropped). Each word is encoded by
  backtracking: an Aho-Corasick automaton finds every token that occurs in the word, the longest
  token at each position is tried first, and a table of compatible neighbours decides whether it
  may follow the token before it. A sequence whose neighbours are all compatible is the one that
  the merge rules produce, so the result is exact, in time linear in the word.
* ``ByteEncoder``: byte-level BPE that keeps white space.

Both keep a bounded table of the units (runs between blanks) already encoded by this worker; a batch
of texts is then assembled from that table with array operations.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WORD_END = "</w>"
END = "\0"  # stands for the word end inside the automaton; byte-level characters never include it
UNIT_LIMIT = 300_000  # units that a worker remembers before it starts afresh
PAIR_LIMIT = 500_000
SLICE = 1_000_000  # characters that are encoded at a time
DECODED = 200_000  # ids that are decoded at a time
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``. A vocabulary has
    a fixed size (a megabyte or two), so it travels to the executors with the code."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies: printable
    Latin-1 bytes stand for themselves, the others follow from U+0100 in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = (b for b in range(256) if b not in set(plain))
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class Units(dict):
    """Position of each unit's ids in one growing array; ``encode`` fills it on a miss."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self.encode, self.ids, self.starts = encode, array("i"), array("q", [0])

    def __missing__(self, unit: str) -> int:
        self.ids.extend(self.encode(unit))
        self.starts.append(len(self.ids))
        k = self[unit] = len(self)
        return k

    def assemble(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``units`` in order, and how many each unit has."""
        at = np.fromiter(map(self.__getitem__, units), np.int64, len(units))
        starts = np.frombuffer(self.starts, np.int64)[at]
        sizes = np.frombuffer(self.starts, np.int64)[at + 1] - starts
        ids = np.frombuffer(self.ids, np.int32)[spans(starts, sizes)]
        if len(self) > UNIT_LIMIT:
            self.clear()
            self.ids, self.starts = array("i"), array("q", [0])
        return ids, sizes


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] .. starts[i] + sizes[i] - 1`` of all i, one after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


class Encoder:
    """Encodes any number of texts, a slice at a time."""

    def encode_slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and the number of ids of each text."""
        done, start, size = [(np.zeros(0, np.int32), np.zeros(0, np.int64))], 0, 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size > SLICE or i == len(texts):
                done.append(self.encode_slice(texts[start:i]))
                start, size = i, 0
        ids, sizes = zip(*done)
        return np.concatenate(ids), np.concatenate(sizes)


class WordEncoder(Encoder):
    """Encoder of a BPE vocabulary with word ends."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocab = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.pattern = regex.compile(next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.characters = byte_characters()
        self.words: dict[str, list[int]] = {}
        inner = {k[:-len(WORD_END)] + END if k.endswith(WORD_END) else k: v for k, v in vocab.items()}
        self.text = {v: k for k, v in inner.items()}
        self.size = {v: len(k) for k, v in inner.items()}
        self.id = inner
        self.rank = {}
        for r, pair in enumerate(spec["model"]["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            b = b[:-len(WORD_END)] + END if b.endswith(WORD_END) else b
            self.rank[a, b] = r
        self.automaton = ahocorasick.Automaton()
        for k, v in inner.items():
            if k not in self.special:
                self.automaton.add_word(k, v)
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.units = Units(self.encode_unit)

    def merge(self, word: str) -> list[int]:
        """Ids of ``word`` (which may end in ``END``) by applying the merge rules one by one; used for
        the short strings of the compatibility table."""
        parts = list(word)
        if parts[-1] == END and len(parts) > 1:
            parts[-2:] = [parts[-2] + END]
        while len(parts) > 1:
            best = min(zip(parts, parts[1:]), key=lambda p: self.rank.get(p, 1 << 60))
            if best not in self.rank:
                break
            out, i = [], 0
            while i < len(parts):
                if i + 1 < len(parts) and (parts[i], parts[i + 1]) == best:
                    out.append(parts[i] + parts[i + 1])
                    i += 2
                else:
                    out.append(parts[i])
                    i += 1
            parts = out
        return [self.id[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merge rules leave ``left`` and ``right`` as they are when they stand side by
        side; ``left`` -1 stands for the start of the word."""
        key = (left, right)
        if key not in self.pairs:
            if len(self.pairs) > PAIR_LIMIT:
                self.pairs.clear()
            if left < 0:
                self.pairs[key] = self.merge(self.text[right]) == [right]
            else:
                self.pairs[key] = self.merge(self.text[left] + self.text[right]) == [left, right]
        return self.pairs[key]

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of byte-level characters."""
        word += END
        n = len(word)
        found: list[list[int]] = [[] for _ in range(n)]
        for end, token in self.automaton.iter(word):
            if end != n - 2:  # the last character and the word end belong together
                found[end + 1 - self.size[token]].append(token)  # from the shortest up
        left = [len(x) for x in found]  # how many tokens are still to be tried at each place
        dead = bytearray(n + 1)  # places from which the rest of the word can't be encoded
        out: list[int] = []
        at, before, pairs, size = 0, -1, self.pairs, self.size
        while at < n:
            if left[at]:
                left[at] -= 1
                token = found[at][left[at]]
                to = at + size[token]
                fits = pairs.get((before, token))
                if (self.compatible(before, token) if fits is None else fits) and not dead[to]:
                    out.append(token)
                    at, before = to, token
                    if at < n:
                        left[at] = len(found[at])
            else:
                dead[at] = 1
                at -= size[out.pop()]
                before = out[-1] if out else -1
        return out

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a lower-cased run; special tokens are not looked for."""
        ids: list[int] = []
        for word in self.pattern.findall(unit):
            if word not in self.words:
                if len(self.words) > UNIT_LIMIT:
                    self.words.clear()
                self.words[word] = self.encode_word(
                    word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.characters))
            ids += self.words[word]
        return ids

    def normalized(self, text: str) -> str:
        if not text.isascii():
            # lower-casing goes character by character: no rule for a final sigma
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return text.lower()

    def encode_slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        units: list[str] = []
        counts = np.empty(len(texts), np.int64)
        marks: list[tuple[int, int]] = []
        for i, text in enumerate(texts):
            before, start = len(units), 0
            if "<" in text or len(self.special) > 2:
                for m in self.special_pattern.finditer(text):
                    units += self.runs(text[start:m.start()])
                    marks.append((len(units), self.special[m[0]]))
                    units.append("")
                    start = m.end()
            units += self.runs(text[start:] if start else text)
            counts[i] = len(units) - before
        ids, sizes = self.units.assemble(units)
        if marks:
            at = np.concatenate([[0], np.cumsum(sizes)])[[k for k, _ in marks]]
            ids = np.insert(ids, at, [v for _, v in marks])
            sizes[[k for k, _ in marks]] = 1
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        return ids, np.diff(ends)

    def runs(self, text: str) -> list[str]:
        text = self.normalized(text)
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # blanks to str.split, symbols to the vocabulary
            return regex.split(r"\s+", text)
        return text.split()


class Decoder:
    """Token strings in one array of bytes, with the place where each starts."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        names = {v: k for k, v in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        parts = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.data = np.frombuffer(b"".join(parts), np.uint8)
        self.starts = np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def decode_batch(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Each text's token strings joined by one blank."""
        ends = np.cumsum(sizes)
        cuts, row = [pa.array([], pa.string())], 0
        while row < len(sizes):
            begin = ends[row] - sizes[row]
            stop = max(row + 1, int(np.searchsorted(ends, begin + DECODED, side="right")))
            cuts.append(self.decode_slice(ids[begin:ends[stop - 1]], sizes[row:stop]))
            row = stop
        return pa.concat_arrays(cuts)

    def decode_slice(self, ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
        starts = self.starts[ids]
        widths = self.starts[ids + 1] - starts
        ends = np.concatenate([[0], np.cumsum(widths)])
        row_ends = ends[np.cumsum(sizes)]
        row_starts = np.concatenate([[0], row_ends[:-1]])
        keep = np.ones(int(ends[-1]), bool)
        keep[row_ends[row_ends > row_starts] - 1] = False  # no blank after the last token
        data = self.data[spans(starts, widths)][keep]
        offsets = np.concatenate([[0], np.cumsum(np.maximum(row_ends - row_starts - 1, 0))])
        return pa.LargeStringArray.from_buffers(
            len(sizes), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))).cast(pa.string())


class ByteEncoder(Encoder):
    """Encoder of a byte-level BPE vocabulary that keeps white space."""

    #: White space other than the blank and the line end.
    rare = [c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"]

    def __init__(self, definition: str):
        spec = json.loads(definition)
        back = {c: b for b, c in byte_characters().items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(back[c] for c in k): v for k, v in spec["model"]["vocab"].items() if k not in self.special}
        self.encode = tiktoken.Encoding(
            "vocabulary", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.units = Units(self.encode_unit)

    def encode_unit(self, unit: str) -> list[int]:
        """Ids of a run; a mark after a letter is a token of its own, so "word," uses those of "word"."""
        if len(unit) > 2 and unit[-1] in ".,;:!?" and unit[-2].isalpha():
            units = self.units
            k = units[unit[:-1]]
            return [*units.ids[units.starts[k]:units.starts[k + 1]], *self.encode(unit[-1])]
        return self.encode(unit)

    def encode_slice(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        units: list[str] = []
        counts = np.empty(len(texts), np.int64)
        whole: dict[int, list[int]] = {}
        for i, text in enumerate(texts):
            if self.special_pattern.search(text):
                whole[i] = self.encode_special(text)
                counts[i] = 0
            elif not self.even(text):
                whole[i] = self.encode(text)
                counts[i] = 0
            else:
                runs = self.runs(text)
                units += runs
                counts[i] = len(runs)
        ids, sizes = self.units.assemble(units)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
        sizes = np.diff(ends)
        if whole:
            rows = list(whole)
            added = np.array([len(whole[i]) for i in rows])
            ids = np.insert(ids, np.repeat(ends[rows], added), np.concatenate([np.array(whole[i], np.int32) for i in rows]))
            sizes[rows] = added
        return ids, sizes

    def even(self, text: str) -> bool:
        """Whether each white space character is a blank or line end between two others."""
        return not (text[:1] == " " or text[-1:] == " " or any(x in text for x in ("  ", " \n", "\n ", "\n\n", "\0"))
                    or any(c in text for c in (self.rare[:8] if text.isascii() else self.rare)))

    @staticmethod
    def runs(text: str) -> list[str]:
        """An even ``text`` cut before blanks and around line ends, where no token crosses."""
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")

    def encode_special(self, text: str) -> list[int]:
        ids, start = [], 0
        for m in self.special_pattern.finditer(text):
            ids += [*self.encode(text[start:m.start()]), self.special[m[0]]]
            start = m.end()
        return ids + self.encode(text[start:])


_loaded: dict[tuple[type, int], object] = {}


def encoder(kind: type, definition: str):
    """The worker's encoder or decoder for ``definition``, built once."""
    key = (kind, hash(definition))
    if key not in _loaded:
        _loaded[key] = kind(definition)
    return _loaded[key]


def encode(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of the whole ``text`` in place of the text.

    A null text counts as empty and has no ids. ``ids`` replaces a column of that name; other columns
    stay. ``definition`` is the JSON text of a vocabulary with word ends."""
    kept = [f for f in docs.schema.fields if f.name not in (text, ids)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(WordEncoder, definition)
        for batch in batches:
            flat, sizes = words.encode_batch([t or "" for t in batch.column(text).to_pylist()])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), column], [*names, ids])

    return docs.select(*names, text).mapInArrow(run, T.StructType([*kept, T.StructField(ids, T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, definition: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``encoded`` with the decoded ``text`` added: the token strings joined by one blank. Null or empty
    ids give an empty text."""
    kept = [f for f in encoded.schema.fields if f.name != text]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(Decoder, definition)
        for batch in batches:
            column = batch.column(ids)
            sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            out = words.decode_batch(column.flatten().to_numpy(zero_copy_only=False), sizes)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), out], [*names, text])

    return encoded.select(*names).mapInArrow(run, T.StructType([*kept, T.StructField(text, T.StringType())]))
