"""Validation of scoring request bodies.

A body is parsed once; each of the 19 request fields is then typed by the JSON
kind it was sent as, with Spark expressions only:

* integer fields (SeniorCitizen, tenure): a JSON integer, a number with a
  zero fraction, true/false (1/0), or text of an optional sign and digits
  with optional surrounding white space;
* number fields (MonthlyCharges, TotalCharges): any JSON number, true/false,
  or text holding a finite decimal number with optional surrounding space;
* text fields: a JSON string, kept exactly.

A field that is missing, null or of another kind fails. Ranges and levels are
not checked. A repeated field has its last value. A body that is null or not a JSON object fails as ``body``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise.functions.cleaning import INTEGER_TEXT, parse_decimal, strip_space
from churnwise.sources.tables import FEATURE_FIELDS

_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Strict JSON only; a repeated field takes its last value.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _get(v: Column, dtype: str) -> Column:
    return F.call_function("try_variant_get", v, F.lit("$"), F.lit(dtype))


def _is_fraction(kind: Column) -> Column:
    return kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")


def _parse_int(node: Column, kind: Column) -> Column:
    as_double = _get(node, "double")
    whole_number = (as_double == F.floor(as_double)) & (as_double >= _INT_MIN) & (as_double <= _INT_MAX)
    text = strip_space(_get(node, "string"))
    return (F.when(kind.isin(*_INTEGER_KINDS), _get(node, "int"))
            .when(_is_fraction(kind) & whole_number, as_double.cast("int"))
            .when(kind == "BOOLEAN", _get(node, "boolean").cast("int"))
            .when((kind == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("int")))


def _parse_number(node: Column, kind: Column) -> Column:
    as_double = _get(node, "double")
    finite = F.abs(as_double) < F.lit(float("inf"))
    return (F.when((kind.isin(*_INTEGER_KINDS) | _is_fraction(kind)) & finite, as_double)
            .when(kind == "BOOLEAN", _get(node, "boolean").cast("int").cast("double"))
            .when(kind == "STRING", parse_decimal(_get(node, "string"))))


def _parse_text(node: Column, kind: Column) -> Column:
    return F.when(kind == "STRING", _get(node, "string"))


def parsed_fields(body: Column) -> Column:
    """The 19 fields of a request body as JSON values; null if the body is not one JSON object and nothing else.

    Spark's parser stops at the end of the first value. So the body is parsed as the first element of a list
    whose second one has to be found as well. It holds the body's hash, which no body can hold itself.
    """
    fields = ", ".join(f"{name}: VARIANT" for name, _ in FEATURE_FIELDS)
    text = F.concat(F.lit("["), body, F.lit(',{"_end":"'), F.md5(body), F.lit('"}]'))
    listed = F.from_json(text, f"ARRAY<STRUCT<{fields}, _end: STRING>>", _STRICT)
    whole = (F.size(listed) == 2) & (listed[1]["_end"] == F.md5(body))
    return F.when(body.rlike(r"^[ \t\r\n]*\{") & whole, listed[0])


def validate_records(df: DataFrame, body: str = "body", keep: tuple[str, ...] = (), sent: tuple[str, ...] = ()) -> DataFrame:
    """Add ``valid``, ``errors`` (failing field names, ascending) and the 19
    typed fields (null unless the record is valid) to ``keep`` columns.

    ``sent`` names fields to return also as ``sent_<name>``: typed, whatever the
    other fields are.
    """
    kinds = {T.IntegerType: _parse_int, T.DoubleType: _parse_number, T.StringType: _parse_text}
    parsed = df.select(*keep, parsed_fields(F.col(body)).alias("_sent"))
    typed = F.struct(*[
        kinds[type(dtype)](F.col(f"_sent.{name}"), F.call_function("schema_of_variant", F.col(f"_sent.{name}"))).alias(name)
        for name, dtype in FEATURE_FIELDS])
    # Spark does not move a later filter on ``valid`` below a random value. It would parse each body again for every field there.
    readable = F.col("_sent").isNotNull() & (F.rand(0) >= 0)
    staged = parsed.select(*keep, F.when(readable, typed).alias("_typed"))
    failing = F.array_sort(F.array_compact(F.array(
        *[F.when(F.col(f"_typed.{name}").isNull(), F.lit(name)) for name, _ in FEATURE_FIELDS])))
    checked = staged.select(*keep, "_typed", F.when(F.col("_typed").isNull(), F.array(F.lit("body"))).otherwise(failing).alias("errors"))
    valid = F.size("errors") == 0
    return checked.select(*keep, *[F.col(f"_typed.{name}").alias(f"sent_{name}") for name in sent], valid.alias("valid"), "errors",
                          *[F.when(valid, F.col(f"_typed.{name}")).cast(dtype).alias(name) for name, dtype in FEATURE_FIELDS])


def split_valid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, rejected rows with their errors) of a validated frame."""
    return df.where(F.col("valid")), df.where(~F.col("valid"))
