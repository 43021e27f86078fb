"""Word hashes and sparse features depend only on their own text, not on the rest of the batch."""

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from casemill.llm.language import character_features
from casemill.llm.quality import word_features
from casemill.llm.words import Words

text_batches = st.lists(
    st.text("aAbé日1 .\n\x00\U0001f600", max_size=12), min_size=1, max_size=6
)


@given(text_batches)
@settings(deadline=None, database=None)
def test_tokenization_matches_regex(texts):
    words = Words.of(texts)
    matches = [
        (n, match)
        for n, text in enumerate(texts)
        for match in regex.finditer(r"[\p{L}\p{N}]+", text)
    ]
    assert list(zip(words.text_of, words.starts, words.ends)) == [
        (n, *match.span()) for n, match in matches
    ]
    assert list(words.hashes) == [
        Words.of([match[0].lower()]).hashes[0] for _, match in matches
    ]
    assert len(set(words.hashes)) == len({match[0].lower() for _, match in matches})


def test_ngrams_respect_text_boundaries_and_word_order():
    positions, hashes = Words.of(["a b c", "", "c b", "a"]).grams([0, 1])
    assert list(positions) == [0, 1, 3] and len(set(hashes)) == 3


@pytest.mark.parametrize("features", [word_features, character_features])
@given(texts=text_batches)
@settings(deadline=None, database=None)
def test_features_are_independent_of_other_texts_in_batch(features, texts):
    for text, (slots, values) in zip(texts, features(texts, 12), strict=True):
        unbatched = features([text], 12)
        assert np.array_equal(slots, unbatched.slots) and np.array_equal(
            values, unbatched.values
        )
