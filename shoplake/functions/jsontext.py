"""Strict JSON text checks: built-in expressions first, Python only for the rare rest.

Quarantining bad records needs an exact answer to "is this text exactly one JSON
value?" (RFC 8259, plus the bare ``NaN`` / ``Infinity`` tokens producers emit, with
surrounding white space allowed). Spark's own parsers each miss one side: they
accept trailing text after a value (``{"a": 1} x``), and the variant parser
rejects ``NaN`` and duplicate keys.

The fast path stays in the JVM. A text is one valid value when ``try_parse_json``
accepts it and two wrappings of it parse as exactly one element: ``[text]`` as an
array of length 1 and ``{"k": text}`` as an object with one key. Trailing content
cannot pass both, because after the value the next character would have to close
the array and the object at once. Only texts that fail the fast path - non-finite
number tokens, duplicate keys, or genuinely invalid text, all rare - go to an
Arrow-batched pandas UDF around :func:`read_json`, which decides them exactly and
has no limit on the length of numbers or the depth of containers.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

JSON_CHECK_TYPE = StructType(
    [
        StructField("kind", StringType(), True),
        StructField("text", StringType(), True),
        StructField("types", StringType(), True),
    ]
)

# One token: a string, a scalar of another kind, or punctuation.
_TOKEN = re.compile(
    r'[ \t\n\r]*(?:("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*")'
    r"|(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|-?Infinity|NaN)|(true|false)|(null)|([\[\]{},:]))"
)
_SCALARS = (None, "string", "number", "boolean", "null")


def read_json(text: str) -> tuple[str, dict[str, str], dict[str, str]] | None:
    """The JSON type of the one value in ``text``, with an object's field types and the number texts of its fields.

    None when the text is anything but one value. Numbers may have any length and
    containers any depth: nothing is converted and the open containers are a list.
    """
    kind, types, numbers = None, {}, {}
    open_: list[str] = []
    field, at, want = None, 0, "value"
    while want != "end":
        token = _TOKEN.match(text, at)
        if token is None:
            return None
        at, group = token.end(), token.lastindex
        mark = token[5]
        if want in ("value", "value or ]") and (group < 5 or mark in "[{"):
            found = _SCALARS[group] if group < 5 else "array" if mark == "[" else "object"
            if not open_:
                kind = found
            elif len(open_) == 1 and kind == "object":
                types[field] = found
                numbers.pop(field, None)
                if found == "number":
                    numbers[field] = token[2]
            if group == 5:
                open_.append(mark)
                want = "value or ]" if mark == "[" else "name or }"
                continue
        elif want in ("name", "name or }") and group == 1:
            field = json.loads(token[1]) if len(open_) == 1 else None
            want = "colon"
            continue
        elif want == "colon" and mark == ":":
            want = "value"
            continue
        elif want == "more" and mark == ",":
            want = "value" if open_[-1] == "[" else "name"
            continue
        elif (want in ("more", "value or ]") and mark == "]" and open_[-1] == "[") or (
            want in ("more", "name or }") and mark == "}" and open_[-1] == "{"
        ):
            open_.pop()
        else:
            return None
        want = "more" if open_ else "end"
    return (kind, types, numbers) if not text[at:].strip(" \t\n\r") else None


def _check_one(text: str | None) -> tuple[str | None, str | None, str | None]:
    if text is None:
        return (None, None, None)
    found = read_json(text)
    if found is None:
        return ("invalid", None, None)
    # White space inside strings is escaped, so a line break can only stand between tokens.
    line = text.replace("\r", " ").replace("\n", " ")
    if found[0] == "object":
        return ("object", line, json.dumps(found[1], separators=(",", ":")))
    return ("value", line, None)


def _check_batch(texts: pd.Series) -> pd.DataFrame:
    rows = [_check_one(t) for t in texts]
    return pd.DataFrame(rows, columns=["kind", "text", "types"])


# Marked non-deterministic only so that the optimizer evaluates it once, where it is
# placed, instead of copying it into filters pushed below its projection.
_json_check_udf = F.pandas_udf(_check_batch, JSON_CHECK_TYPE).asNondeterministic()


_FIELD_TYPE_NAMES = [
    ("STRING", "string"),
    ("BOOLEAN", "boolean"),
    ("VOID", "null"),
    ("OBJECT", "object"),
    ("ARRAY", "array"),
]


def _variant_types(variant: Column, fields: list[str]) -> Column:
    """Map from those of ``fields`` that an object has to their JSON type names.

    Every field is taken out of the variant once; its type is then told from a short text.
    """
    names = F.array(*map(F.lit, fields))
    schemas = F.array(*(F.schema_of_variant(F.try_variant_get(variant, f"$.{f}", "variant")) for f in fields))

    def entry(schema: Column, place: Column) -> Column:
        kind = F.when(schema.isNull(), F.lit(None).cast("string"))
        for prefix, name in _FIELD_TYPE_NAMES:
            kind = kind.when(schema.startswith(prefix), F.lit(name))
        return F.struct(F.get(names, place).alias("k"), kind.otherwise(F.lit("number")).alias("t"))

    return F.map_from_entries(F.filter(F.transform(schemas, entry), lambda e: e["t"].isNotNull()))


def with_json_check(df: DataFrame, text: str, out: str, fields: list[str] | None = None) -> DataFrame:
    """Add column ``out``: struct ``(kind, text, types)`` checking the JSON text in ``text``.

    ``kind`` is ``object``, ``value`` (any other JSON value) or ``invalid``, null for
    null input. ``text`` is the value on one line. ``types`` is a JSON map from
    top-level fields to their JSON type (``string``, ``number``, ``boolean``,
    ``null``, ``object``, ``array``); on the built-in path it covers ``fields``
    (default: the event fields).

    The parsed value and the fast-path verdict are separate projections, so each
    text is parsed once however many fields are inspected.
    """
    from shoplake.schema import EVENT_FIELDS

    fields = fields or EVENT_FIELDS
    src = F.col(text)
    staged = df.withColumn("_json_v", F.try_parse_json(src))
    in_array = F.json_array_length(F.concat(F.lit("["), src, F.lit("]"))) == 1
    in_object = F.size(F.json_object_keys(F.concat(F.lit('{"k":'), src, F.lit("}")))) == 1
    staged = staged.withColumn(
        "_json_fast", F.col("_json_v").isNotNull() & F.coalesce(in_array & in_object, F.lit(False))
    )
    staged = staged.withColumn("_json_slow", _json_check_udf(F.when(~F.col("_json_fast"), src)))
    variant = F.col("_json_v")
    fast = F.col("_json_fast")
    slow = F.col("_json_slow")
    is_object = F.schema_of_variant(variant).startswith("OBJECT")
    types = F.to_json(_variant_types(variant, fields))
    checked = F.struct(
        F.when(fast, F.when(is_object, F.lit("object")).otherwise(F.lit("value")))
        .otherwise(slow["kind"])
        .alias("kind"),
        F.when(fast, F.regexp_replace(src, "[\\r\\n]", " ")).otherwise(slow["text"]).alias("text"),
        F.when(fast, F.when(is_object, types)).otherwise(slow["types"]).alias("types"),
    )
    return staged.withColumn(out, checked).drop("_json_v", "_json_fast", "_json_slow")


@F.pandas_udf(MapType(StringType(), StringType()))
def number_texts(texts: pd.Series) -> pd.Series:
    """The numbers among a JSON object's fields, spelled as in the text (null for null input)."""
    return texts.map(lambda text: None if text is None else (read_json(text) or (None, {}, {}))[2])


def field_types(check: Column) -> Column:
    """The ``types`` map of a :func:`with_json_check` result as ``map<string,string>``."""
    return F.from_json(check["types"], "map<string,string>")
