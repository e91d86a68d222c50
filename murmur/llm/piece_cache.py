"""Token ids of whole texts from a tokenizer that sees each distinct word once.

Tokenizers that start a new token at every space between words encode a text as
the concatenation of its space-separated pieces.  Real text repeats its words,
so a worker keeps the ids of the pieces it has seen and sends only new ones to
the library, in batches that the library's threads share.  Whole columns look
each distinct piece up once, without a Python object for every word.  Texts in
which a space touches other white space, or with special tokens, are encoded
whole.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

PIECES_PER_TEXT = 512


def _size(piece: str) -> int:
    """Bytes that a cached piece takes with its ids and its place in the dictionary, about."""
    return 200 + 3 * len(piece)


class PieceCache:
    """Encodes texts with ``tokenizer``; ids are little-endian unsigned 32-bit integers.

    ``marker`` is the character that stands for a space at the start of a
    token.  ``first_is_marked`` says whether the tokenizer puts one before the
    first word too.  The pieces kept take about ``room`` bytes at most; the cache
    then starts anew."""

    def __init__(self, tokenizer: Tokenizer, marker: str, first_is_marked: bool, room: int = 80 << 20) -> None:
        self.tokenizer, self.marker, self.first_is_marked, self.room = tokenizer, marker, first_is_marked, room
        self.held = 0
        vocabulary = tokenizer.get_vocab()
        # Texts that the tokenizer takes for special tokens, unless it is told to read them as any other.
        added = [] if tokenizer.encode_special_tokens else [t.content for t in tokenizer.get_added_tokens_decoder().values() if t.content]
        self.added = added
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.starts = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.starts[[i for token, i in vocabulary.items() if token.startswith(marker)]] = True
        self.ids: dict[str, bytes | None] = {}
        self.heads: dict[str, bytes] = {}

    def _whole(self, texts: Sequence[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(list(texts), add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in found]

    def _stands_alone(self, piece: str) -> bool:
        """Whether the text around a piece cannot change how it is encoded."""
        return bool(piece) and not (
            piece[0].isspace() or piece[-1].isspace() or self.marker in piece or unicodedata.combining(piece[0])
        )

    def _encode_alone(self, pieces: list[str]) -> Iterator[tuple[list[str], np.ndarray, np.ndarray]]:
        """Groups of pieces that stand alone, with their ids in a row and where each piece's begin."""
        groups = [pieces[i : i + PIECES_PER_TEXT] for i in range(0, len(pieces), PIECES_PER_TEXT)]
        lead = "" if self.first_is_marked else " "
        joined = self.tokenizer.encode_batch_fast([lead + " ".join(g) for g in groups], add_special_tokens=False)
        for group, encoded in zip(groups, joined, strict=True):
            ids = np.array(encoded.ids, dtype="<u4")
            cuts = np.flatnonzero(self.starts[ids])
            if len(cuts) != len(group):
                raise ValueError("the tokenizer does not start a token at every word")
            yield group, ids, cuts

    def _learn(self, pieces: set[str]) -> None:
        size = sum(map(_size, pieces))
        if self.held + size > self.room:
            self.ids.clear()
            self.held = 0
        self.held += size
        alone = [p for p in pieces if self._stands_alone(p)]
        self.ids.update(dict.fromkeys(pieces))
        for group, ids, cuts in self._encode_alone(alone):
            data, ends = ids.tobytes(), [*(4 * cuts[1:]).tolist(), 4 * len(ids)]
            begin = 0
            for piece, end in zip(group, ends, strict=True):
                self.ids[piece] = data[begin:end]
                begin = end

    def _learn_heads(self, heads: Sequence[str]) -> None:
        if len(self.heads) > self.room // 2000:
            self.heads.clear()
        if fresh := [h for h in set(heads).difference(self.heads)]:
            self.heads.update(zip(fresh, self._whole(fresh), strict=True))

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text."""
        special = [self.special.search(text) is not None for text in texts]
        split = [[""] if apart else text.split(" ") for text, apart in zip(texts, special, strict=True)]
        heads = [""] * len(texts) if self.first_is_marked else [pieces.pop(0) for pieces in split]
        found = [list(map(self.ids.get, pieces)) for pieces in split]
        gaps = [[i for i, ids in enumerate(parts) if ids is None] for parts in found]
        new = {pieces[i] for pieces, missing in zip(split, gaps, strict=True) for i in missing}.difference(self.ids)
        if new:
            self._learn(new)
        self._learn_heads(heads)
        out: list[bytes | None] = []
        for apart, head, pieces, parts, missing in zip(special, heads, split, found, gaps, strict=True):
            for i in missing:
                parts[i] = self.ids.get(pieces[i])
            whole = apart or any(parts[i] is None for i in missing) or (head and head[-1].isspace())
            out.append(None if whole else self.heads[head] + b"".join(parts))
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._whole([texts[i] for i in rest]), strict=True):
            out[i] = ids
        return out


def _strings(column: pa.Array) -> list[str]:
    return column.to_numpy(zero_copy_only=False).tolist()


class ColumnPieceCache(PieceCache):
    """Encodes Arrow columns of texts, for tokenizers that do not mark the first word.

    Pieces and their ids are Arrow columns too, of about ``room`` bytes at most;
    beyond that, those that were not met for longest are dropped."""

    def __init__(self, tokenizer: Tokenizer, marker: str, room: int = 32 << 20) -> None:
        super().__init__(tokenizer, marker, first_is_marked=False)
        self.column_room, self.turn = room, 0
        self.pieces, self.lists = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))
        self.met = np.zeros(0, dtype=np.int64)

    def _lists_of(self, pieces: pa.Array) -> pa.Array:
        """The ids of distinct pieces; null for those that the text around them can change."""
        self.turn += 1
        if self.pieces.nbytes + self.lists.nbytes > self.column_room:
            recent = self.met > np.median(self.met)
            self.pieces, self.lists = (column.filter(pa.array(recent)) for column in (self.pieces, self.lists))
            self.met = self.met[recent]
        places = pc.index_in(pieces, value_set=self.pieces)
        unknown = places.is_null().to_numpy(zero_copy_only=False)
        places = places.fill_null(0).to_numpy().copy()
        places[unknown] = len(self.pieces) + np.arange(np.count_nonzero(unknown))
        if unknown.any():
            new = pieces.filter(pa.array(unknown))
            words = _strings(new)
            alone = np.array([self._stands_alone(word) for word in words])
            found = [(ids, np.diff(cuts, append=len(ids))) for _, ids, cuts in self._encode_alone(_strings(new.filter(pa.array(alone))))]
            sizes = np.zeros(len(words), dtype=np.int64)
            sizes[alone] = np.concatenate([sizes[:0], *(n for _, n in found)])
            ids = np.concatenate([np.zeros(0, dtype="<u4"), *(ids for ids, _ in found)]).view("<i4")
            bounds = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
            self.pieces = pa.concat_arrays([self.pieces, new])
            self.lists = pa.concat_arrays([self.lists, pa.ListArray.from_arrays(bounds, pa.array(ids), mask=pa.array(~alone))])
            self.met = np.append(self.met, np.zeros(len(words), dtype=np.int64))
        self.met[places] = self.turn
        return self.lists.take(pa.array(places))

    def encode_column(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the offsets at which each text's begin and the last end.  Null is empty."""
        texts = texts.cast(pa.string()).fill_null("")
        whole = np.zeros(len(texts), dtype=bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        offsets = split.offsets.to_numpy()
        first, coded = offsets[:-1], split.values.dictionary_encode()
        codes = coded.indices.to_numpy().copy()
        heads = _strings(coded.dictionary.take(pa.array(codes[first])))
        parts = self._lists_of(coded.dictionary)
        bound = parts.is_null().to_numpy(zero_copy_only=False)[codes]
        bound[first] = [head[-1:].isspace() for head in heads]
        whole |= np.logical_or.reduceat(bound, first)
        # Each text is its begin and the parts of its other pieces; a whole text is all begin, and the rest is empty.
        self._learn_heads([head for head, apart in zip(heads, whole, strict=True) if not apart])
        rest = iter(self._whole(_strings(texts.filter(pa.array(whole)))))
        begins = [b"", *(next(rest) if apart else self.heads[head] for head, apart in zip(heads, whole, strict=True))]
        codes[np.repeat(whole, np.diff(offsets))] = len(parts)
        codes[first] = len(parts) + 1 + np.arange(len(texts))
        bounds = pa.array(np.cumsum([0, *(len(ids) // 4 for ids in begins)]), pa.int32())
        parts = pa.concat_arrays([parts, pa.ListArray.from_arrays(bounds, pa.array(np.frombuffer(b"".join(begins), dtype="<i4")))])
        lists = parts.take(pa.array(codes))
        return lists.flatten().to_numpy(), lists.offsets.to_numpy()[offsets]
