"""Near duplicates and benchmark passages against plain Python."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ludex.llm import decontamination, near_duplicates
from ludex.llm.components import connected_components
from tests.llm.brute import contamination, near_groups
from tests.llm.conftest import WORDS


def groups(df):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in df.collect()}


def test_groups_equal_all_pairs(documents, odd_texts):
    rng = np.random.RandomState(1)
    texts = list(odd_texts)
    for i in range(60):  # copies of one text with more and more words changed
        words = WORDS[100:250]
        for at in rng.choice(len(words), i // 5, replace=False):
            words[at] = f"edit{i}{at}"
        texts.append((100 + i, " ".join(words)))
    expected = {i: (n, c, i == c) for i, (n, c) in near_groups(texts).items()}
    assert groups(near_duplicates.near_duplicates(documents(texts))) == expected


def test_no_documents(documents):
    assert near_duplicates.near_duplicates(documents([])).collect() == []


def test_registers_estimate_similarity():
    rng = np.random.RandomState(3)
    for size in (1, 5, 40, 3000):
        both = rng.randint(0, 2 ** 62, size * 4).astype(np.uint64)
        a, b = near_duplicates.registers(both[:size * 3]), near_duplicates.registers(both[size:])
        assert abs(near_duplicates.similarity((a == b).mean()) - 0.5) < 0.13


def test_last_pass_joins_nothing_by_estimate():
    # the second looks alike enough to join both others, which may also link with each other
    sketches = np.zeros((3, near_duplicates.REGISTERS), np.uint8)
    sketches[1:, -70:] = 1
    sketches[2, -140:-70] = 2
    pairs = near_duplicates._block_pairs(sketches, np.full(3, 100), np.arange(3), 0.75, None)
    assert {tuple(sorted(p)) for p in pairs.tolist()} == {(0, 1), (0, 2), (1, 2)}
    # a link confirmed before needs no second look
    pairs = near_duplicates._block_pairs(sketches, np.full(3, 100), np.array([0, 0, 2]), 0.75, None)
    assert {tuple(sorted(p)) for p in pairs.tolist()} == {(0, 2), (1, 2)}


def test_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90)], "a long, b long")
    assert {r.doc_id: r.component_id for r in connected_components(edges).collect()} == {
        **{i: 0 for i in range(41)}, 90: 90, 91: 90}


@settings(deadline=None, max_examples=60)
@given(st.lists(st.integers(2, 5), max_size=80), st.lists(st.lists(st.integers(2, 5), min_size=3, max_size=3), min_size=1))
def test_index_finds_every_phrase(text, phrases):
    text = np.array([*text, 1])
    index = decontamination.FMIndex(text, 5)
    for phrase, low, high in zip(phrases, *index.find(np.array(phrases))):
        found = sorted(index.locate(np.arange(low, max(low, high))))
        assert found == [i for i in range(len(text)) if list(text[i:i + 3]) == phrase]


def test_passages_equal_plain_search(spark, documents, odd_texts):
    items = [(1, " ".join(WORDS[30:55])), (2, "Two words"), (3, None), (4, ""), (5, " ".join(WORDS[40:60])), (6, "words")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = contamination([t for _, t in odd_texts], [x for x in items if x[1]])
    docs = documents(odd_texts)
    got = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in decontamination.contamination_report(docs, benchmark).collect()}
    assert got == {i: (n, hit, len(found)) for (i, _), (n, hit, found) in zip(odd_texts, expected)}
    # the same items in blocks of one
    one_by_one = decontamination.find_contamination(docs, benchmark, block_chars=1)
    assert {r.doc_id: len(set(r[decontamination.ITEMS])) for r in one_by_one.collect()} == {i: x[2] for i, x in got.items()}
    clean = decontamination.remove_contamination(docs, benchmark)
    assert clean.columns == docs.columns
    texts = {r.doc_id: r.text for r in clean.collect()}
    assert texts[10] == dict(odd_texts)[10] and WORDS[45] not in texts[1].split() and texts[4] is None
