"""Word splitting and hashing agree with a plain regular expression."""

import pyarrow as pa

from roadflow.llm.text import run_hashes, sized, split_words
from tests.llm.texts import odd_texts, words


def test_words_and_hashes():
    texts = [t for _, t in odd_texts()]
    found = split_words(pa.array(texts, pa.string()))
    assert found.counts.tolist() == [len(words(t)) for t in texts]
    spelled = [w for t in texts for w in words(t)]
    assert [found.data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)] == spelled
    hashes = found.hashes().tolist()
    assert len(set(zip(hashes, spelled))) == len(set(hashes)) == len(set(spelled))
    runs = run_hashes(found.hashes(), 3).tolist()
    plain = [tuple(spelled[i:i + 3]) for i in range(len(spelled) - 2)]
    assert len(set(zip(runs, plain))) == len(set(runs)) == len(set(plain))


def test_sliced_and_empty_arrays():
    texts = pa.array(["skipped", None, "a b", "", "c"]).slice(1)
    assert split_words(texts).counts.tolist() == [0, 2, 0, 1]
    assert split_words(pa.array([], pa.string())).counts.tolist() == []
    batch = pa.RecordBatch.from_arrays([pa.array(["abc", "d" * 50, None, "e"])], names=["text"])
    assert [b.num_rows for b in sized(iter([batch]), "text", 10)] == [1, 1, 2]
