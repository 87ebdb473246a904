from pyspark.sql import functions as F

from postlake.functions import convert as C
from postlake.functions import json as J


def one(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_to_id_accepts_only_plain_digits(spark):
    vals = ["9" * 20, "9" * 21, "1.5", "1e3", " 12", "-3", "", "007", None]
    got = one(spark, vals, C.to_id)
    assert str(got[0]) == "9" * 20
    assert got[1:7] == [None] * 6
    assert str(got[7]) == "7"
    assert got[8] is None


def test_to_flag_bit_semantics(spark):
    vals = ["true", "FALSE", "0", "2", "yes", "-0", "1.5", "", None]
    assert one(spark, vals, C.to_flag) == [True, False, False, True, None, False, None, None, None]
    assert one(spark, vals, C.flag_ok) == [True, True, True, True, False, True, False, False, True]


def test_to_count_int_range(spark):
    vals = ["12", "-5", "2147483647", "2147483648", "3000000000", "1.0", "1e3", "abc", None]
    assert one(spark, vals, C.to_count) == [12, -5, 2147483647, None, None, None, None, None, None]


def test_parse_created_at_only_utc_suffix(spark):
    vals = ["2016-03-01 10:00:00+0000", "2016-03-01 10:00:00+0200", "2016-03-01 10:00:00",
            "2016-02-30 10:00:00+0000", "Tue Mar 01 10:00:00 +0000 2016", None]
    got = one(spark, vals, C.parse_created_at)
    assert str(got[0]) == "2016-03-01 10:00:00"
    assert got[1:] == [None] * 5


def test_fold_tag_lower_and_right_trim(spark):
    assert one(spark, ["AAPL  ", "  aapl", "Brk.A"], C.fold_tag) == ["aapl", "  aapl", "brk.a"]


def test_cursor_max_id(spark):
    vals = ["CUR-1-22", "CUR-1-22-x", "CUR-5", "CUR-1-2x", None]
    got = one(spark, vals, C.cursor_max_id)
    assert [None if g is None else int(g) for g in got] == [22, 22, None, None, None]


def test_json_scalar_and_fragment(spark):
    docs = ['{"a": 12, "b": "12", "c": {"x": 1}, "d": [1], "e": null, "f": true}', "{bad"]
    df = spark.createDataFrame([(d,) for d in docs], "p string").select(
        "p",
        J.parse_payload("p").alias("v"))
    rows = df.select(*[J.json_scalar("v", f"$.{k}", "p").alias(k) for k in "abcdefg"]).collect()
    assert list(rows[0]) == ["12", "12", None, None, None, "true", None]
    assert list(rows[1]) == [None] * 7
    frag = df.select(J.json_fragment("v", "$.c").alias("c"), J.json_fragment("v", "$.a").alias("a"),
                     J.json_fragment("v", "$.d").alias("d")).collect()
    assert frag[0]["c"] == '{"x":1}' and frag[0]["a"] is None and frag[0]["d"] == "[1]"


def test_duplicate_keys_do_not_parse(spark):
    df = spark.createDataFrame([('{"a": 1, "a": 2}',), ('{"u": {"b": 1, "b": 1}}',)], "p string")
    assert [r[0] for r in df.select(J.parse_payload("p").isNull()).collect()] == [True, True]


def test_line_ends_and_letters_outside_ascii(spark):
    assert one(spark, ["123\n"], C.to_id) == [None]
    assert one(spark, ["3\n"], C.to_count) == [None]
    assert one(spark, ["1\n"], C.to_flag) == [None]
    assert one(spark, ["2016-03-01 10:00:00+0000\n"], C.parse_created_at) == [None]
    folded = one(spark, ["ΟΔΟΣ", "οδοσ", "İx", "ix "], C.fold_tag)
    assert folded[0] == folded[1] and folded[2] == folded[3]


def test_only_one_complete_object_parses(spark):
    texts = ['{"a":1}', ' {"a":1}\n', '{"a":1} more', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1},"end"',
             '{"a":1},"end"]', '{"a":1},"end"] more', '{"a":1,"a":2}', '{bad', '', None]
    assert one(spark, texts, lambda c: J.is_object(J.parse_payload(c))) == [True, True] + [False] * 11


def test_scalars_keep_fractions_of_zeros(spark):
    texts = ['{"a":1.0}', '{"a":0.0}', '{"a":2.5}', '{"a":1}', '{"a":"1.0"}']
    raw = one(spark, texts, lambda c: J.json_scalar(J.parse_payload(c), "$.a", c))
    assert raw == ["1.0", "0.0", "2.5", "1", "1.0"]
    assert one(spark, raw, C.to_flag) == [None, None, None, True, None]


def test_numbers_are_taken_as_written(spark):
    texts = ['{"a":7}', '{"a":7.0}', '{"a":7e0}', '{"a":"7"}', '{"a":683072231455375360}', '{"a":12345678901234567890}', '{"a":{}}']
    got = one(spark, texts, lambda c: C.to_id(J.exact_text(J.parse_payload(c), "$.a")).cast("string"))
    assert got == ["7", None, None, "7", "683072231455375360", "12345678901234567890", None]
