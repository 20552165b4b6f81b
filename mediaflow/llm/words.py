"""Tokenise a corpus word by word: each distinct word is encoded once per worker.

The split pattern of byte-level BPE always starts a token at a space that a character other than
white space follows, and never looks further back. So a text may be cut there, the pieces
encoded on their own, and their ids put together again.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CUT = re.compile(r" (?=\S)")
GLUED = re.compile(r" (?:\s|\Z)")  # a space that starts no token


class WordCache:
    """Ids of whole texts, as little-endian 32-bit integers, from an encoder of distinct words.

    ``remembered`` bounds the distinct words kept in memory (about 200 bytes each), ``group`` the
    characters of text whose new words are encoded together.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], remembered: int = 1_000_000, group: int = 2_000_000):
        self.encode, self.remembered, self.group = encode, remembered, group
        self.known: dict[str | tuple[str], bytes] = {}  # by word without its space; (word,) at a text's start

    def ids(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        found, group, size = [], [], 0
        for text in texts:
            group.append(text or "")
            size += len(group[-1])
            if size > self.group:
                found += self._look_up(group)
                group, size = [], 0
        return found + self._look_up(group)

    def _look_up(self, texts: list[str]) -> list[bytes]:
        """Arrow splits the texts and numbers their distinct words, so each is looked up once."""
        if not texts:
            return []
        glued = [GLUED.search(text) is not None for text in texts]
        order = sorted(range(len(texts)), key=glued.__getitem__)  # Arrow splits at every space, so not the glued ones
        pairs = [texts[i].partition(" ")[::2] for i in order if not glued[i]]
        cut = [CUT.split(texts[i]) for i in order if glued[i]]
        heads = [(head,) for head, *_ in [*pairs, *cut]]
        words = pa.concat_arrays([
            pc.split_pattern(pa.array([rest or None for _, rest in pairs], pa.string()), " "),
            pa.array([rest for _, *rest in cut], pa.list_(pa.string())),
        ])
        counts = pc.list_value_length(words).fill_null(0).to_numpy()
        distinct = words.flatten().dictionary_encode()
        names = [*distinct.dictionary.to_numpy(zero_copy_only=False).tolist(), *heads]
        starts = np.cumsum(counts) - counts
        places = np.insert(distinct.indices.to_numpy(), starts, np.arange(len(names) - len(heads), len(names)))
        found: list[bytes] = [b""] * len(texts)
        for i, ids in zip(order, _joined(self._known_ids(names), places, counts + 1), strict=True):
            found[i] = ids
        return found

    def _known_ids(self, words: list[str | tuple[str]]) -> list[bytes]:
        known = self.known
        if len(known) > self.remembered:
            known.clear()
        new = list(dict.fromkeys(word for word in words if word not in known))
        encoded = self.encode([word[0] if isinstance(word, tuple) else f" {word}" for word in new])
        known.update(zip(new, encoded, strict=True))
        return [known[word] for word in words]


def _joined(ids: list[bytes], places: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """Ids of texts of ``counts`` words each; ``places`` says where in ``ids`` those of each word are."""
    sizes = np.array([len(one) // 4 for one in ids])
    starts, lengths = (np.cumsum(sizes) - sizes)[places], sizes[places]
    ends = np.cumsum(lengths)
    values = np.frombuffer(b"".join(ids), "<u4")
    data = values[np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()
    cuts = [0, *(4 * ends[np.cumsum(counts) - 1]).tolist()]
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def id_lists(ids: list[bytes]) -> pa.ListArray:
    """An Arrow list array over 32-bit ids, without a Python object for each."""
    ends = [0]
    for one in ids:
        ends.append(ends[-1] + len(one) // 4)
    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(ids))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
