"""A string parses only if the entire string is valid JSON. The malformed inputs here are synthetic."""

from pyspark.sql.functions import col

from assaylake.functions.json_text import parse_value
from tests.comparison import collect_sorted_values
from tests.frames import create_df


def test_parse_value_rejects_json_injection_and_trailing_content(spark):
    valid_json = ['{"a":1}', ' {"a":1,"b":["]"],"c":"],\\"x\\":["} ']
    suffixes = [
        '],"x":[1',
        '],"x":[',
        '],"values":[{"a":2}',
        '],"closed":true} x',
        "]}}",
        ']},"other":{"x":[',
        ",",
        " x",
    ]
    malformed_json = (valid_json[0] + suffix for suffix in suffixes)
    df = create_df(
        spark,
        {"text": "string"},
        [{"text": text} for text in (*valid_json, *malformed_json)],
    )
    assert collect_sorted_values(
        df.filter(parse_value(col("text"), "struct<a:int>").isNotNull()), "text"
    ) == sorted(valid_json)
