from collections import Counter

from streamlens.operators import words

# Made-up text lines for the test: doubled, outer and tab spacing, case, non-ASCII, empty.
LINES = ["The the  THE", " café\tdata ", "", "the", "a b c d e f g h i j k l m n o p q r s t u v"]


def _brute_counts(lines):
    return Counter(tok for line in lines for tok in line.split(" "))


def test_tokenize_counts_every_space(spark):
    df = spark.createDataFrame([(line, i) for i, line in enumerate(LINES)], "value string, batch_no int")
    toks = words.tokenize(df).collect()
    assert len(toks) == sum(line.count(" ") + 1 for line in LINES)
    assert {t.batch_no for t in toks if t.word == "café\tdata"} == {1}


def test_word_count_matches_brute_force(spark):
    df = spark.createDataFrame([(line,) for line in LINES * 3], "value string")
    got = {r.word: r["count"] for r in words.word_count(df).collect()}
    assert got == dict(_brute_counts(LINES * 3))


def test_top_words_keeps_ties_and_ranks(spark):
    lines = ["a a a b b b c c d"] + [f"w{i}" for i in range(30)]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    rows = [(r.word, r["count"], r.rank) for r in words.top_words(df, 3).collect()]
    assert rows[:3] == [("a", 3, 1), ("b", 3, 1), ("c", 2, 3)]
    assert len(rows) == 3
    rows = [(r.word, r["count"], r.rank) for r in words.top_words(df, 4).collect()]
    assert len(rows) == 34 and rows[3] == ("d", 1, 4)


def test_top_words_drops_empty_tokens(spark):
    df = spark.createDataFrame([("  x  ",), ("",)], "value string")
    assert [r.word for r in words.top_words(df, 20).collect()] == ["x"]
