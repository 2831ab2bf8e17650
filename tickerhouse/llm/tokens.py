"""Token ids of whole texts by a public tokenizer file, with words remembered between texts.

Both supported splitters cut a text at white space before they look for
tokens, so the ids of a text are those of its pieces in order. A piece is
encoded once by the tokenizers library and then looked up. Texts are cut and put
together many at a time in Arrow, so Python handles only each batch's different pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word with the one space before it, or white space up to the last before a word.
_PIECES = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_CUT = re.compile(rf"(?<=[^{_SPACE}])(?= [^{_SPACE}])")
# Texts that need the full pattern above: other white space than single spaces and line ends, or the mark used for cutting.
_UNUSUAL = (
    r"[ \n][ \n]|[\x00\t\x0b-\x0d\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
_BLOCK = 1 << 20
# Characters encoded together, and new pieces given to the tokenizers library at once.
_TOGETHER = 1 << 20
_NEW_AT_ONCE = 20_000
# Pieces remembered by a Python worker. Rarer ones that come later are encoded each time.
REMEMBERED = 800_000

Encoder = Callable[[list[str | None]], Iterator[bytes]]
_encoders: dict[str, Encoder] = {}


def _blocks(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        cut = _CUT.search(text, start + _BLOCK) if len(text) - start > _BLOCK else None
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def _usual_pieces(blocks: pa.Array) -> pa.Array:
    """The pieces of each block with only single spaces and line ends between words. Some pieces are empty."""
    marked = pc.replace_substring(pc.replace_substring(blocks, "\n", "\0\n\0"), " ", "\0 ")
    return pc.split_pattern(marked, "\0")


def _unusual_pieces(blocks: pa.Array) -> pa.Array:
    return pa.array([_PIECES.findall(block) for block in blocks.to_pylist()], pa.list_(pa.large_string()))


def text_encoder(tokenizer_json: str) -> Encoder:
    """A function from texts to the ids of each, as little-endian unsigned 32-bit numbers.

    The ids are those that the tokenizers library gives for the whole text without adding special tokens. A text that
    spells one of the tokenizer's own added tokens is encoded whole, as such a token also
    changes how the text around it is cut. Null is an empty text. One encoder per tokenizer serves all tasks of a worker.
    """
    if tokenizer_json in _encoders:
        return _encoders[tokenizer_json]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    has_added = re.compile("|".join(map(re.escape, added)) or "(?!)").search
    known: dict[str, bytes] = {"": b""}

    line_end = tokenizer.encode("\n", add_special_tokens=False).ids

    def learn(new: list[str]) -> dict[str, bytes]:
        # Where a line end is a token of its own, it parts the pieces of one text, which is encoded faster.
        if len(line_end) == 1 and not any("\n" in piece or piece[-1].isspace() for piece in new):
            ids = np.array(tokenizer.encode_batch_fast(["\n".join(new)], add_special_tokens=False)[0].ids, "<u4")
            cuts = np.flatnonzero(ids == line_end[0])
            if len(cuts) == len(new) - 1:
                data, cuts = ids.tobytes(), (4 * cuts).tolist()
                starts = [0, *(cut + 4 for cut in cuts)]
                return {piece: data[start:end] for piece, start, end in zip(new, starts, [*cuts, len(data)])}
        encoded = tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        counts = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(new))
        ends = (4 * np.cumsum(counts)).tolist()
        return {piece: ids[start:end] for piece, start, end in zip(new, [0, *ends], ends)}

    def ids_of_lists(lists: pa.Array) -> list[bytes]:
        coded = lists.flatten().dictionary_encode()
        pieces = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(known.get, pieces))
        missing = [piece for piece, ids in zip(pieces, found) if ids is None]
        if missing:
            new = {}
            for at in range(0, len(missing), _NEW_AT_ONCE):
                new |= learn(missing[at : at + _NEW_AT_ONCE])
            found = [new[piece] if ids is None else ids for piece, ids in zip(pieces, found)]
            if len(known) < REMEMBERED:
                known.update(new)
        ends = np.cumsum([0, *map(len, found)]) // 4
        by_piece = pa.LargeListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), "<i4")))
        taken = by_piece.take(coded.indices)
        ids, cuts = taken.flatten().to_numpy(), taken.offsets.to_numpy()[lists.offsets.to_numpy()]
        return [ids[start:end].tobytes() for start, end in zip(cuts, cuts[1:])]

    def encode_together(blocks: list[str]) -> list[bytes]:
        array = pa.array(blocks, pa.large_string())
        unusual = pc.match_substring_regex(array, _UNUSUAL)
        usual_ids = iter(ids_of_lists(_usual_pieces(array.filter(pc.invert(unusual)))))
        unusual_ids = iter(ids_of_lists(_unusual_pieces(array.filter(unusual))))
        return [next(unusual_ids if odd else usual_ids) for odd in unusual.to_pylist()]

    def encode_texts(texts: list[str], blocks: list[list[str]]) -> Iterator[bytes]:
        ids = iter(encode_together([block for parts in blocks for block in parts]))
        for text, parts in zip(texts, blocks):
            if text and has_added(text):
                yield np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
            else:
                yield b"".join(next(ids) for _ in parts)

    def encode(texts: list[str | None]) -> Iterator[bytes]:
        held, blocks, size = [], [], 0
        for text in texts:
            held.append(text)
            blocks.append([] if text and has_added(text) else list(_blocks(text or "")))
            size += len(text or "")
            if size >= _TOGETHER:
                yield from encode_texts(held, blocks)
                held, blocks, size = [], [], 0
        yield from encode_texts(held, blocks)

    _encoders[tokenizer_json] = encode
    return encode


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
