import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.words import count_words, build_shingle_sets, iter_text_slices
from tests.llm.corpus import build_shingle_set, split_words

WORDS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "é",
        "É",
        "a\0",
        " ",
        "eightish",
        "eightish1",
        "eightish2",
        "long" * 9,
    ]
)
TEXTS = st.none() | st.lists(
    st.tuples(WORDS, st.sampled_from([" ", "\t\r\n", "\v", ""]))
).map(lambda parts: "".join(word + separator for word, separator in parts))


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6), st.integers(1, 5))
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed_sets = build_shingle_sets(pa.array(["cut off", *texts])[1:], width)
    reference_sets = [build_shingle_set(text, width) for text in texts]
    for i, left in enumerate(reference_sets):
        assert len(hashed_sets[i]) == len(left)
        assert [
            len(np.intersect1d(hashed_sets[i], hashed_sets[j]))
            for j in range(len(texts))
        ] == [len(left & right) for right in reference_sets]


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=6))
def test_count_words_splits_on_ascii_whitespace(texts):
    assert count_words(pa.array(texts, pa.string())).tolist() == [
        len(split_words(text)) for text in texts
    ]


def test_slices_cover_all_texts_without_splitting_any():
    texts = pa.array(["ab", None, "x" * 50, "", "cd", "ef", "ghij"])
    assert [
        (text_slice.start, text_slice.stop) for text_slice in iter_text_slices(texts, 8)
    ] == [(0, 2), (2, 3), (3, 6), (6, 7)]
