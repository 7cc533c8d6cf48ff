"""Byte-level BPE that keeps, for every prefix of a piece, the last token of its encoding.

The encoding of a prefix is unique, so its last token is all that has to be
stored: the rest is the encoding of the shorter prefix before that token. A
new byte needs only the tokens that end there, each checked against the last
token of the prefix that it leaves. Appending is therefore exact without
starting anew, and after an edit only the pieces around it are encoded again.
"""

from __future__ import annotations

import base64
import os
from itertools import accumulate

import regex
from pyspark.sql import DataFrame, SparkSession

from tribo.llm.texts import map_texts
from tribo.sources.tables import load

# Splits a text into the pieces that are encoded separately.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Pieces, and pairs of tokens, that a worker remembers; beyond that it starts afresh, so memory stays bounded.
REMEMBERED = 400_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixEncoder:
    """Encodes through the last token of each prefix, and decodes."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self.split = ranks, regex.compile(split)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=0)
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self.pieces: dict[str, bytes] = {}

    def _merged(self, data: bytes) -> list[bytes]:
        """Merge neighbours, lowest rank first; only ever used on one or two tokens."""
        parts, none = [data[i : i + 1] for i in range(len(data))], 1 << 32
        ranks = [self.ranks.get(data[i : i + 2], none) for i in range(len(data) - 1)]
        while ranks and (lowest := min(ranks)) < none:
            i = ranks.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            for j in range(max(0, i - 1), min(i + 1, len(ranks))):
                ranks[j] = self.ranks.get(parts[j] + parts[j + 1], none)
        return parts

    def _follows(self, last: bytes, token: bytes) -> bool:
        """Whether an encoding can have ``token`` right after ``last`` (empty: at its start)."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[last, token] = follows = self._merged(last + token) == [t for t in (last, token) if t]
        return follows

    def last_tokens(self, piece: bytes, known: list[bytes] | None = None) -> list[bytes]:
        """The last token of each prefix of ``piece``; ``known`` holds those of its first prefixes."""
        last, ranks, pairs = known or [b""], self.ranks, self.pairs
        for end in range(len(last), len(piece) + 1):
            for start in range(max(0, end - self.longest), end):
                token = piece[start:end]
                if token in ranks:
                    follows = pairs.get((last[start], token))
                    if self._follows(last[start], token) if follows is None else follows:
                        last.append(token)
                        break
            else:
                raise ValueError(f"no token for byte {piece[end - 1]}")
        return last

    def ids(self, piece: bytes, last: list[bytes] | None = None) -> bytes:
        """Ids of one piece as little-endian unsigned 32-bit integers; a piece in the vocabulary stays whole."""
        if piece in self.ranks:
            return self.ranks[piece].to_bytes(4, "little")
        last, end, out = last or self.last_tokens(piece), len(piece), []
        while end:
            out.append(self.ranks[last[end]].to_bytes(4, "little"))
            end -= len(last[end])
        return b"".join(reversed(out))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        out = []
        for piece in self.split.findall(text):
            ids = self.pieces.get(piece)
            if ids is None:
                ids = self.ids(piece.encode())
                if len(self.pieces) >= REMEMBERED:
                    self.pieces.clear()
                if len(piece) < 64:
                    self.pieces[piece] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


class EditableText:
    """An encoded text that stays encoded while it is changed."""

    def __init__(self, encoder: PrefixEncoder, text: str = ""):
        self.encoder, self.pieces, self.last = encoder, [], []
        self.replace(0, 0, text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    @property
    def ids(self) -> bytes:
        return b"".join(self.encoder.ids(p.encode(), last) for p, last in zip(self.pieces, self.last))

    def append(self, text: str) -> None:
        end = sum(map(len, self.pieces))
        self.replace(end, end, text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in the place of the characters from ``start`` to ``end``.

        How a piece ends depends on at most two characters after it, so all pieces but the last before the
        edit stay. Splitting goes on from there until it meets an old boundary after the edit; a new piece
        that begins like the old one at its place takes over the prefixes that both share.
        """
        text = self.text
        ends = list(accumulate(map(len, self.pieces)))
        kept = max(0, sum(e < start for e in ends) - 1)
        at = ends[kept - 1] if kept else 0
        rest = {e + len(new) - (end - start): i + 1 for i, e in enumerate(ends) if e >= end}
        text = text[:start] + new + text[end:]
        pieces, last, follow = [], [], len(self.pieces)
        for match in self.encoder.split.finditer(text, at):
            data, place = match.group().encode(), kept + len(pieces)
            shared = os.path.commonprefix([data, self.pieces[place].encode()]) if place < len(self.pieces) else b""
            pieces.append(match.group())
            last.append(self.encoder.last_tokens(data, self.last[place][: len(shared) + 1] if shared else None))
            if match.end() >= start + len(new) and match.end() in rest:
                follow = rest[match.end()]
                break
        self.pieces[kept:follow], self.last[kept:follow] = pieces, last


def encode_documents(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode the text of every document: doc_id, n_tokens, ids, decoded (both binary).

    ``ids`` holds little-endian unsigned 32-bit integers. A null text counts as
    empty and gives no tokens. Repeated rows give repeated rows, a null doc_id
    stays null, and other columns are ignored.
    """
    # As large as the vocabulary, whatever the corpus. A worker keeps the encoder, and what it remembers, between tasks.
    shared = docs.sparkSession.sparkContext.broadcast(PrefixEncoder(ranks))

    def encode(text: str) -> tuple[int, bytes, bytes]:
        ids = shared.value.encode(text)
        return len(ids) // 4, ids, shared.value.decode(ids)

    return map_texts(docs, {"n_tokens": "long", "ids": "binary", "decoded": "binary"}, encode)


def token_digests(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the bytes decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return encode_documents(load(spark, root, "documents"), ranks).selectExpr(
        "doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256"
    )
