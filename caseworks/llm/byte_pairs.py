"""Byte-level BPE encoding by dynamic programming over prefixes.

Of all token sequences that spell a byte string, byte-pair merging gives just
one, and a sequence is that one if each pair of neighbours is what merging
makes of the pair's bytes. So every prefix has one last token, found from the
last tokens of shorter prefixes. Keeping them makes an append exact without
starting again, and an edit costs only what follows it until old and new agree.
"""

from __future__ import annotations

import base64
import functools
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame

from caseworks.llm.columns import append_columns

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PAIRS_KEPT = 400_000
_PIECES_KEPT = 400_000


class BytePairs:
    """Encodes and decodes byte strings by a table of token bytes to ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self._longest = max(map(len, ranks), default=0)
        self._stable: dict[tuple[bytes, bytes], bool] = {}
        self._made_of: dict[bytes, tuple[bytes, ...]] = {}

    def last_tokens(self, data: bytes, known: list[bytes] | None = None) -> list[bytes]:
        """The last token of each prefix of ``data``. ``known`` holds those of
        the prefixes that an earlier call has seen, for an append."""
        last = list(known or [])
        self._grow(last, data, len(data))
        return last

    def after_edit(self, old: bytes, last: list[bytes], start: int, stop: int, new: bytes) -> list[bytes]:
        """The last tokens once ``old[start:stop]`` is replaced by ``new``,
        given those of ``old``. Stops when as many prefixes as the longest
        token has bytes end as before: later ones depend on nothing else."""
        data = old[:start] + new + old[stop:]
        shift = len(data) - len(old)
        out, same = last[:start], 0
        while len(out) < len(data) and same < self._longest:
            self._grow(out, data, len(out) + 1)
            same = same + 1 if len(out) > start + len(new) and out[-1] == last[len(out) - shift - 1] else 0
        return out + last[len(out) - shift :]

    def _grow(self, last: list[bytes], data: bytes, size: int) -> None:
        """Appends last tokens until there are those of ``size`` prefixes."""
        ranks, stable, longest = self.ranks, self._stable, self._longest
        for end in range(len(last) + 1, size + 1):
            for start in range(end - longest if end > longest else 0, end):
                token = data[start:end]
                if token in ranks:
                    pair = (last[start - 1] if start else b"", token)
                    if stable[pair] if pair in stable else self._is_stable(pair):
                        last.append(token)
                        break
            else:
                raise ValueError(f"the vocabulary has no token for byte {data[end - 1]}")

    def tokens(self, last: list[bytes]) -> list[int]:
        """The ids of the whole string, read back from its last tokens."""
        ids, end = [], len(last)
        while end:
            ids.append(self.ranks[last[end - 1]])
            end -= len(last[end - 1])
        return ids[::-1]

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece of split text; a piece in the table is one token."""
        rank = self.ranks.get(piece)
        return [rank] if rank is not None else self.tokens(self.last_tokens(piece))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def _is_stable(self, pair: tuple[bytes, bytes]) -> bool:
        """Whether merging the bytes of two neighbours gives the two again."""
        if len(self._stable) >= _PAIRS_KEPT:
            self._stable.clear()
        found = self._stable[pair] = not self._would_join(*pair)
        return found

    def _would_join(self, left: bytes, right: bytes) -> bool:
        """Whether a merge across the border comes before those that make the
        two tokens. Undoes their merges from the last to the first and looks at
        what met at the border before each. Of equal merges, the left comes first."""
        ranks, halves = self.ranks, self._halves
        if not halves(right) or left and not halves(left):
            return True  # merging never makes this token
        before = len(ranks) * 2
        while left:
            if ranks.get(left + right, before) < before:
                return True
            undo_left = len(left) > 1 and (len(right) == 1 or ranks[left] > ranks[right])
            if undo_left:
                before, left = ranks[left], halves(left)[1]
            elif len(right) > 1:
                before, right = ranks[right] + 1, halves(right)[0]
            else:
                break
        return False

    def _halves(self, token: bytes) -> tuple[bytes, ...]:
        """The two tokens whose merge makes ``token``; none if merging its bytes
        doesn't lead to it. A single byte is its own half."""
        found = self._made_of.get(token)
        if found is None:
            parts = self._merge(token, self.ranks[token])
            found = self._made_of[token] = tuple(parts) if len(parts) == min(2, len(token)) else ()
        return found

    def _merge(self, data: bytes, before: int) -> list[bytes]:
        """Merges bytes as long as there is a merge of a rank below ``before``."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, before) for a, b in zip(parts, parts[1:])]
            best = min(ranked)
            if best >= before:
                break
            at = ranked.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts


@functools.lru_cache(maxsize=1)
def _text_encoder(definition: bytes, pattern: str) -> tuple[BytePairs, Callable[[str], bytes]]:
    import regex

    pairs = BytePairs({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, definition.splitlines())})
    split = regex.compile(pattern).findall

    class Pieces(dict):
        def __missing__(self, piece: str) -> bytes:
            found = self[piece] = b"".join([i.to_bytes(4, "little") for i in pairs.encode_piece(piece.encode())])
            return found

    known = Pieces()

    def encode(text: str) -> bytes:
        while len(known) > _PIECES_KEPT:
            known.popitem()  # the newest: frequent pieces were met early
        return b"".join(map(known.__getitem__, split(text)))

    return pairs, encode


def encode_documents(
    docs: DataFrame, definition: bytes, pattern: str = SPLIT_PATTERN, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key`` and ``ids`` (little-endian unsigned 32-bit integers) of every row.

    ``definition`` is the content of a rank file: base64 token and rank on each
    line. Texts are split by ``pattern`` first. Null and empty texts have no
    ids. Repeated rows stay repeated.
    """

    def encoder():
        _, encode = _text_encoder(definition, pattern)
        return lambda rows: [(encode((row or b"").decode()),) for row in rows]

    return append_columns(docs.select(key, text), text, "ids binary", encoder).drop(text)


def round_trips(
    docs: DataFrame, definition: bytes, pattern: str = SPLIT_PATTERN, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encodes every text, decodes the ids and returns digests of both:
    ``key``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""

    def digests():
        import numpy as np

        pairs, encode = _text_encoder(definition, pattern)

        def of(row: bytes | None) -> tuple[int, str, str]:
            ids = encode((row or b"").decode())
            decoded = pairs.decode(np.frombuffer(ids, "<u4").tolist())
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()

        return lambda rows: list(map(of, rows))

    schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return append_columns(docs.select(key, text), text, schema, digests).drop(text)
