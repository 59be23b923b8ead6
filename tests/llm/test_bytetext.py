import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from corpusflow.llm import bytetext

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbB éÉ\n\t漢.", max_size=40)), max_size=8)


@settings(max_examples=60, deadline=None)
@given(TEXTS)
def test_words_and_shingles_agree_with_splitting_each_text(texts):
    batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])
    found, names = [], {}
    for _, data, offsets in bytetext.pieces(batch, "text"):
        hashes, at = bytetext.words(data, offsets)
        found += [hashes[a:b] for a, b in zip(at[:-1], at[1:], strict=True)]
    assert len(found) == len(texts)
    for text, own in zip(texts, found, strict=True):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lower)
        assert len(own) == len(words)
        for word, code in zip(words, own.tolist(), strict=True):
            assert names.setdefault(word, code) == code
        runs = {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()
        assert len(bytetext.shingles(own, 3)) == len(runs)
    assert len(set(names.values())) == len(names)


def test_long_texts_are_pieces_of_their_own(monkeypatch):
    monkeypatch.setattr(bytetext, "PIECE_BYTES", 10)
    batch = pa.RecordBatch.from_arrays([pa.array(["ab", "x" * 35 + " y", "", None, "cd"])], ["text"])
    sizes = [(rows.num_rows, len(data)) for rows, data, _ in bytetext.pieces(batch.slice(1), "text")]
    assert sum(n for n, _ in sizes) == 4 and sum(b for _, b in sizes) == 39
    data = np.frombuffer(b"x" * 35 + b" y x", np.uint8)
    hashes, _ = bytetext.words(data, np.array([0, len(data)]))
    assert len(hashes) == 3 and len(set(hashes.tolist())) == 3
