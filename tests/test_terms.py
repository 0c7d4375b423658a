"""Tokenizer cases: splitting, edge stripping, case and Unicode handling."""

import pytest

from termflow.operators.terms import terms_of


def terms(spark, text):
    df = spark.createDataFrame([(1, text)], "seq long, text string")
    return [r.term for r in terms_of(df).orderBy("pos").collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("foo bar\tbaz  qux", ["foo", "bar", "baz", "qux"]),
        ("-foo b-ar baz_", ["foo", "b-ar", "baz"]),
        ("foo . bar", ["foo", "bar"]),
        ("", []),
        ("  ... ", []),
        ("Über café naïve ÉÉ straße", ["ber", "caf", "naïve", "straße"]),
        ("It's 3.14, (U.S.A.)", ["it's", "3.14", "u.s.a"]),
        ("a\u000bb", ["a", "b"]),
        ("a b", ["a b"]),
        ("a\r\nb\fc", ["a", "b", "c"]),
        ("İx", ["i̇x"]),
        ("FOO foo Foo", ["foo", "foo", "foo"]),
    ],
)
def test_terms(spark, text, expected):
    assert terms(spark, text) == expected


def test_positions_count_only_terms(spark):
    df = spark.createDataFrame([(7, "... a -- b")], "seq long, text string")
    assert [(r.pos, r.term) for r in terms_of(df).orderBy("pos").collect()] == [(0, "a"), (1, "b")]


def test_terms_obey_their_laws(spark, data_dir):
    from pyspark.sql import functions as F

    from termflow.sources.tables import read_table

    texts = read_table(spark, f"{data_dir}/odd", "text_records").filter(F.col("text").isNotNull())
    out = terms_of(texts)
    bad = out.filter(
        (F.col("term") == "") | F.col("term").rlike("[A-Z \\t\\n\\x0B\\f\\r]") | ~F.col("term").rlike("^[a-z0-9](.*[a-z0-9])?$")
    )
    assert bad.count() == 0
