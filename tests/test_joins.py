from streamlens.operators import joins as j
from streamlens.plans import physical_plan, uses

NAMES = [(1, "ann"), (2, "bob"), (3, "cy"), (4, "dee")]
# Visits with an unmatched key, a NULL key and a repeated key.
VISITS = [(1, 10), (2, 27), (2, 3), (5, 7), (None, 9)]


def _sides(spark):
    return (spark.createDataFrame(NAMES, "user_id bigint, name string"),
            spark.createDataFrame(VISITS, "user_id bigint, visits int"))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_keyed_joins(spark):
    names, visits = _sides(spark)
    assert len(j.keyed_join(names, visits, "user_id", "inner").collect()) == 3
    left = _rows(j.keyed_join(names, visits, "user_id", "left"))
    assert (3, "cy", None) in left and len(left) == 5
    right = _rows(j.keyed_join(names, visits, "user_id", "right"))
    assert (None, None, 9) in right and (5, None, 7) in right and len(right) == 5
    full = _rows(j.keyed_join(names, visits, "user_id", "full"))
    assert len(full) == 7 and (None, None, 9) in full and (4, "dee", None) in full


def test_lookup(spark):
    names, visits = _sides(spark)
    assert [tuple(r) for r in j.lookup_by_name(names, visits, "bob").collect()] in (
        [(2, "bob", 27), (2, "bob", 3)], [(2, "bob", 3), (2, "bob", 27)])


def test_enrich_broadcasts_bounded_dimension(spark):
    facts = spark.range(1000).selectExpr("id", "concat('/e', id % 3) AS endpoint")
    dim = spark.createDataFrame([("/e0", "s0"), ("/e1", "s1")], "endpoint string, service string")
    out = j.enrich_with_dimension(facts, dim, "endpoint")
    plan = physical_plan(out)
    assert uses(plan, "BroadcastHashJoin")
    assert out.count() == 667


def test_sort_merge_join_plan(spark):
    a = spark.range(100).selectExpr("id AS uid", "id * 2 AS x")
    b = spark.range(50).selectExpr("id AS uid", "cast(id AS string) AS login")
    out = j.sort_merge_join(a, b, "uid", ("login",))
    plan = physical_plan(out)
    assert uses(plan, "SortMergeJoin") and not uses(plan, "BroadcastHashJoin")
    assert out.columns == ["uid", "x", "login"] and out.count() == 50


def test_authors_with_books_prefixes_names(spark):
    authors = spark.createDataFrame([(1, "a1", 10), (2, "a2", 10), (3, "a3", None), (4, "a4", 99)],
                                    "id bigint, name string, book_id bigint")
    books = spark.createDataFrame([(10, "b10", 1999), (11, "b11", None)],
                                  "id bigint, name string, year bigint")
    out = j.authors_with_books(authors, books)
    assert out.columns == ["author_id", "author_name", "book_id", "book_name", "year"]
    assert sorted(r.author_id for r in out.collect()) == [1, 2]


def test_salted_join_equals_plain_join_and_spreads_hot_key(spark):
    # Made-up orders: key 1 holds half of all rows.
    big = spark.range(2000).selectExpr("id AS tid", "CASE WHEN id % 2 = 0 THEN 1 ELSE id % 50 END AS uid")
    small = spark.range(40).selectExpr("id AS uid", "concat('u', id) AS login")
    assert [tuple(r) for r in j.hot_keys(big, "uid", 125).collect()] == [(1, 9)]
    salted = j.salted_join(big, small, "uid", "tid", rows_per_task=125)
    plan = physical_plan(salted)
    assert uses(plan, "SortMergeJoin") and "_salt" in plan
    assert uses(plan, "BroadcastHashJoin")  # the list of hot keys
    plain = big.join(small, "uid").select("tid", "uid", "login")
    assert sorted(map(tuple, salted.collect())) == sorted(map(tuple, plain.collect()))
