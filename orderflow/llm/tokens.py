"""Token ids and token counts of a word-based BPE vocabulary, for whole corpora.

The vocabulary file (JSON, with merges in rank order) is read once by the caller; tasks
get its contents, not a path.  A text is cut into pre-tokens, and those that a task has
not met yet are merged together: the symbols of all of them lie in one array, and every
round applies each pre-token's lowest-ranked pair.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from orderflow.llm.tables import with_columns_added
from orderflow.llm.words import Words, slices, word_hashes

#: Distinct pre-tokens that a task remembers, about; beyond it, it starts anew.
REMEMBERED = 1 << 20

#: How the vocabulary cuts a text before merging.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_WHITE, _LETTER, _ALONE, _OTHER, _NEW = range(5)
_FIRST_SPECIAL = 0xD800
_NO_RANK = np.iinfo(np.int64).max


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if printable, else one from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def _char_classes() -> np.ndarray:
    """For each code point: white space, letter, or other; numbers and special tokens stand alone.

    New ones are no characters yet for Python; the vocabulary's own library may know them.
    """
    kinds = np.full(0x110000, _OTHER, dtype=np.uint8)
    for point in range(0x110000):
        category = unicodedata.category(chr(point))
        if category[0] in "LN":
            kinds[point] = _LETTER if category[0] == "L" else _ALONE
        elif category == "Cn":
            kinds[point] = _NEW
    kinds[[*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = _WHITE
    kinds[_FIRST_SPECIAL : _FIRST_SPECIAL + 0x400] = _ALONE
    return kinds


def pre_tokens(texts: list[str], kinds: np.ndarray) -> Words:
    """Cut lower-case texts by the rule ``PRE_TOKENS``; ``kinds`` classes all code points."""
    text = "\n".join(texts) + "\n\n\n"
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    ascii_only = len(data) == len(text)
    points = data if ascii_only else np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    kind = kinds[points]
    change = np.append(True, (kind[1:] != kind[:-1]) | (kind[1:] == _ALONE))
    starts = change & (kind != _WHITE)
    ends = np.append(change[1:], True) & (kind != _WHITE)  # at the last character
    mark = np.flatnonzero(starts & ends & (points == ord("'")))  # an apostrophe takes a short ending after it along
    one, two = points[mark + 1], points[mark + 2]
    single = np.isin(one, [ord(x) for x in "stmd"])
    double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    for at, size in ((mark[single], 1), (mark[double], 2)):
        starts[at + 1] = ends[at] = False
        ends[at + size] = True
        starts[at + size + 1] |= kind[at + size + 1] == _LETTER
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    edges = np.cumsum([0, *[len(text) + 1 for text in texts]])
    first = np.searchsorted(starts, edges)
    if not ascii_only:  # from characters to bytes
        place = np.append(0, np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)))
        starts, ends = place[starts], place[ends]
    return Words(data, starts, ends, first)


def merge(ids: np.ndarray, lengths: np.ndarray, pairs: np.ndarray, ranks: np.ndarray, merged: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to many symbol sequences at once.

    ``ids`` holds the sequences one after another, ``lengths`` (1 at least) their sizes.
    ``pairs`` lists the mergeable pairs (left id times 2**32 plus right id) in ascending
    order, with their rank and the id they merge to.
    """
    owner = np.repeat(np.arange(len(lengths)), lengths)
    done_ids, done_owner = [], []
    while len(ids):
        keys = (ids[:-1] << 32) + ids[1:]
        at = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
        rank = np.append(np.where((pairs[at] == keys) & (owner[1:] == owner[:-1]), ranks[at], _NO_RANK), _NO_RANK)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        lowest = np.minimum.reduceat(rank, starts)
        lowest = np.repeat(lowest, np.diff(np.append(starts, len(ids))))
        over = lowest == _NO_RANK
        done_ids.append(ids[over])
        done_owner.append(owner[over])
        hit = (rank == lowest) & ~over
        where = np.arange(len(ids))
        run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), where, 0))
        hit &= (where - run) % 2 == 0  # of overlapping pairs, as in "aaa", the left one merges
        into = np.flatnonzero(hit)
        ids = ids.copy()
        ids[into] = merged[at[into]]
        left = ~over
        left[into + 1] = False
        ids, owner = ids[left], owner[left]
    if not done_ids:
        return ids, lengths
    ids, owner = np.concatenate(done_ids), np.concatenate(done_owner)
    return ids[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(lengths))


class Encoder:
    """Encodes texts with a vocabulary given as the text of its JSON file.

    Begin and end tokens are not added.  Special tokens written out inside a text count as such.
    """

    def __init__(self, vocabulary: str):
        config = json.loads(vocabulary)
        if config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] != PRE_TOKENS:
            raise ValueError("the vocabulary cuts texts by another rule than this encoder")
        ids, suffix, merges = (config["model"][key] for key in ("vocab", "end_of_word_suffix", "merges"))
        self._kinds = _char_classes()
        self._vocabulary = zlib.compress(vocabulary.encode())
        letters = _byte_letters()
        self._inner = np.array([ids[x] for x in letters])
        self._last = np.array([ids[x + suffix] for x in letters])
        pairs = np.array([(ids[a] << 32) + ids[b] for a, b in merges])
        order = np.argsort(pairs)
        self._pairs, self._ranks = pairs[order], order
        self._merged = np.array([ids[a + b] for a, b in merges])[order]
        self._marks = {x["content"]: chr(_FIRST_SPECIAL + at) for at, x in enumerate(config["added_tokens"])}
        self._special = {self._marks[x["content"]].encode("utf-8", "surrogatepass"): x["id"] for x in config["added_tokens"]}
        self._library = None
        self._forget()

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_library": None, "_hash": None, "_code": None, "_pool": None, "_ends": None}  # each task learns anew

    def _recent(self, texts: list[str | None]) -> dict[int, np.ndarray]:
        """The ids of texts with characters newer than Python's tables, by index, as the vocabulary's library gives them."""
        other = [at for at, text in enumerate(texts) if text and not text.isascii()]
        points = np.frombuffer("".join(texts[at] for at in other).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        new = np.flatnonzero(self._kinds[points] == _NEW)
        if not len(new):
            return {}
        if self._library is None:
            from tokenizers import Tokenizer

            self._library = Tokenizer.from_str(zlib.decompress(self._vocabulary).decode())
            self._library.no_truncation()
            self._library.no_padding()
        ends = np.cumsum([len(texts[at]) for at in other])
        found = [other[at] for at in np.unique(np.searchsorted(ends, new, side="right"))]
        return {at: np.array(self._library.encode(texts[at], add_special_tokens=False).ids, dtype=np.uint32) for at in found}

    def _forget(self) -> None:
        self._hash = np.zeros(REMEMBERED, dtype=np.uint64)
        self._code = np.zeros(REMEMBERED, dtype=np.int64)
        self._pool = np.zeros(0, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)

    def _plain(self, text: str | None) -> str:
        """The text in composed, lower-case form, each special token as one surrogate (which no text holds)."""
        text = text or ""
        if "<" in text:
            for special, mark in self._marks.items():
                text = text.replace(special, mark)
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() would pick the final form at word ends
        return text.lower()

    def _learn(self, words: list[bytes]) -> np.ndarray:
        """Encode pre-tokens together, keep their ids and return the code of each."""
        plain = [word for word in words if word not in self._special]
        special = [word for word in words if word in self._special]
        lengths = np.fromiter(map(len, plain), np.int64, len(plain))
        flat = np.frombuffer(b"".join(plain), dtype=np.uint8)
        ids = self._inner[flat]
        ends = np.cumsum(lengths) - 1
        ids[ends] = self._last[flat[ends]]
        ids, size = merge(ids, lengths, self._pairs, self._ranks, self._merged)
        code = dict(zip(plain + special, range(len(self._ends) - 1, len(self._ends) - 1 + len(words)), strict=True))
        ids = np.append(ids, [self._special[word] for word in special])
        size = np.append(size, np.ones(len(special), dtype=np.int64))
        self._pool = np.append(self._pool, ids.astype(np.uint32))
        self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(size))
        return np.array([code[word] for word in words])

    def _coded(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The code of every pre-token of all texts, and the index of each text's first one."""
        if self._hash is None or len(self._ends) > REMEMBERED:
            self._forget()
        words = pre_tokens([self._plain(text) for text in texts], self._kinds)
        hashes = word_hashes(words)
        slot = (hashes % np.uint64(REMEMBERED)).astype(np.int64)
        codes = self._code[slot]
        new = np.flatnonzero(self._hash[slot] != hashes)
        if len(new):
            _, first, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            data = words.data.tobytes()
            learnt = self._learn([data[a:b] for a, b in zip(words.starts[first], words.ends[first], strict=True)])
            codes[new] = learnt[which]
            self._hash[slot[first]], self._code[slot[first]] = hashes[first], learnt
        return codes, words.first

    def counts(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of each text; null has none."""
        codes, first = self._coded(texts)
        counts = np.diff(np.append(0, np.cumsum(np.diff(self._ends)[codes]))[first])
        for at, ids in self._recent(texts).items():
            counts[at] = len(ids)
        return counts

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of each text, as unsigned 32-bit integers."""
        codes, first = self._coded(texts)
        size = np.diff(self._ends)[codes]
        total = np.append(0, np.cumsum(size))
        ids = self._pool[np.repeat(self._ends[codes] - total[:-1], size) + np.arange(total[-1])]
        recent = self._recent(texts)
        return [recent.get(at, ids[a:b]) for at, (a, b) in enumerate(zip(total[first[:-1]], total[first[1:]], strict=True))]


def read_vocabulary(path: str) -> Encoder:
    """An encoder for the vocabulary file at ``path``, which only the caller needs to see."""
    with open(path, encoding="utf-8") as file:
        return Encoder(file.read())


def count_tokens(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of each whole text; null counts as empty.

    Input columns of these names are replaced, repeated rows stay.
    """
    added = [StructField("n_bytes", LongType(), False), StructField("n_tokens", LongType(), False)]
    rest, schema = with_columns_added(docs, added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts = part.column("text")
                size = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([*part.columns, size, pa.array(encoder.counts(texts.to_pylist()))], schema.names)

    return rest.mapInArrow(run, StructType(schema.fields))
