"""Keyed samples, splits and the vocabulary do not depend on partitioning."""

from __future__ import annotations

import pytest

from revlens.operators.sampling import sample_rows, split_column
from revlens.operators.text_features import fit_vocabulary, tokenize
from revlens.plans.inputs import cleaned_reviews
from tests.conftest import data_dir


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_sample_split_and_vocabulary_ignore_layout(spark, parts):
    base = cleaned_reviews(spark, data_dir("sf0.01"))
    shuffled = base.repartition(parts)
    assert sorted(r.review_id for r in sample_rows(shuffled).collect()) == sorted(
        r.review_id for r in sample_rows(base).collect()
    )
    split = sorted((r.review_id, r.part) for r in split_column(shuffled).select("review_id", "part").collect())
    assert split == sorted((r.review_id, r.part) for r in split_column(base).select("review_id", "part").collect())
    vocab = [tuple(r) for r in fit_vocabulary(tokenize(shuffled)).orderBy("term_index").collect()]
    assert vocab == [tuple(r) for r in fit_vocabulary(tokenize(base)).orderBy("term_index").collect()]


def test_sample_is_split_too(spark):
    base = cleaned_reviews(spark, data_dir("sf0.1"))
    parts = {r.part for r in split_column(sample_rows(base)).select("part").distinct().collect()}
    assert parts == {"train", "test"}
