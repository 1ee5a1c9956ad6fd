"""Word-piece counts, against a tokenizer that builds the pieces."""

import random

from tokenizers import Tokenizer, models, pre_tokenizers

from sensorlake.llm.token_counts import BLANK, LongestMatch, count_tokens

PIECES = ["a", "ab", "abc", "##b", "##c", "##cd", "##cda", "##d", "##da", "##abcd", "##e", "é", "##é", "un", "##aff", "##able", "!", "##!"]


def oracle():
    vocabulary = {p: i for i, p in enumerate(["[UNK]", *PIECES])}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**9))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    return tokenizer


def test_matches_greedy_pieces(spark):
    rng = random.Random(6)
    texts = [None, "", "  ", "unaffable unaffablex", "a!b !!", "abcd" * 200] + ["".join(rng.choice("abcde é!") for _ in range(80)) for _ in range(300)]
    rows = [(i // 2, t, 0) for i, t in enumerate(texts)] + [(None, "abc", 0)]
    got = count_tokens(spark.createDataFrame(rows, "doc_id long, text string, n_tokens int"), PIECES).collect()
    tokenizer = oracle()
    encoded = [tokenizer.encode(t or "") for _, t, _ in rows]
    want = [(r[0], len(e.ids), e.ids.count(0)) for r, e in zip(rows, encoded, strict=True)]
    assert sorted(((r.doc_id, r.n_tokens, r.n_unknown) for r in got), key=str) == sorted(want, key=str)


def test_word_must_be_spelled_whole():
    match = LongestMatch(["a", "##b"])
    assert [match[w] for w in ("a", "ab", "abb", "b", "ac", "")] == [1, 2, 3, 0, 0, 0]


def test_pieces_of_number_signs_can_begin_words():
    match = LongestMatch(["#", "##", "###", "a", " #", " b"], BLANK)
    assert [match[w] for w in ("#", "##", "###", "####", "a##", "ab", "##b")] == [1, 1, 1, 2, 3, 2, 2]


def test_empty_table(spark):
    assert count_tokens(spark.createDataFrame([], "doc_id long, text string"), PIECES).count() == 0
