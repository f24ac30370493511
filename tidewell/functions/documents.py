"""Strict parsing of JSON objects."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.arrays import let

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "problem",
}


def parse_json_object(text: Column | str, schema: str) -> Column:
    """Parse ``text`` as exactly one JSON object matching ``schema``, returning null for any other input.

    On its own, ``from_json`` ignores anything after the first value. Wrapping the input in an envelope exposes
    trailing content as a syntax error, a second value or a missing end marker.
    """
    envelope = F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    parsed = F.from_json(
        envelope,
        f"values array<{schema}>, closed boolean, problem string",
        STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda x: F.when(
            x.closed & x.problem.isNull() & (F.size(x["values"]) == 1), x["values"][0]
        ),
    )
