import re

import pyarrow as pa

from carewright.llm import text


def words(value):
    return re.findall(r"[^\x20\x09-\x0D]+", value or "")


def test_words_match_the_pattern(monkeypatch):
    monkeypatch.setattr(text, "BLOCK", 40)
    rows = [None, "", "  ", "a", "The the\tTHE", "é\x00x   b", "ab", "long " * 50 + "tail", "x" * 200, "y" * 90 + " z", "a b"]
    rows = rows + rows[::-1]
    seen, names = {}, {}
    for first, offsets, hashes in text.document_words(pa.array(rows)):
        for k in range(len(offsets) - 1):
            seen[first + k] = hashes[offsets[k] : offsets[k + 1]].tolist()
    assert sorted(seen) == list(range(len(rows)))
    for i, row in enumerate(rows):
        expected = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(row)]
        assert len(seen[i]) == len(expected)
        for h, w in zip(seen[i], expected):
            assert names.setdefault(h, w) == w
    assert len(set(names.values())) == len(names)


def test_sliced_columns():
    column = pa.array(["one two", "three", "four five six"]).slice(1)
    got = [(i, o.tolist(), len(h)) for i, o, h in text.document_words(column)]
    assert got == [(0, [0, 1, 4], 4)]
