"""Strict JSON parsing with Spark's VARIANT type."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.binding import let

# JSON type names, keyed by the first three letters of the Spark type of a parsed value.
_JSON_TYPES = {"STR": "string", "BOO": "boolean", "OBJ": "object", "ARR": "array"}
_NUMBER_TYPES = {"BIG": "integer", "DEC": "fraction", "DOU": "fraction"}


def parse_json_object(text: Column | str) -> Column:
    """Parse the text into a map from key to VARIANT. Return null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect that, the text is wrapped in
    an array with its own hash as a sentinel: the hash is the second element only after a single, complete value.
    """
    sentinel = F.xxhash64(text)

    def extract_object(pair: Column) -> Column:
        is_single_value = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(
            is_single_value, F.try_variant_get(pair, "$[0]", "map<string,variant>")
        )

    return let(
        F.try_parse_json(
            F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
        ),
        extract_object,
    )


def get_json_values(json_map: Column, keys: Sequence[str]) -> Column:
    """Return the values of `keys` in a `parse_json_object` result as an array, with nulls for missing keys."""
    return let(
        json_map,
        lambda obj: F.when(
            obj.isNotNull(), F.transform(F.lit(list(keys)), lambda key: obj[key])
        ),
    )


def json_type(value: Column, split_numbers: bool = False) -> Column:
    """Return the JSON type of a VARIANT: string, number, boolean, null, object or array. SQL NULL also gives "null".

    With `split_numbers`, a number written as a 64-bit integer gives "integer" and any other number "fraction".
    """
    number_types = (
        _NUMBER_TYPES if split_numbers else dict.fromkeys(_NUMBER_TYPES, "number")
    )
    type_names = F.str_to_map(
        F.lit(",".join(map(":".join, (_JSON_TYPES | number_types).items())))
    )
    return F.coalesce(
        type_names[F.substring(F.schema_of_variant(value), 1, 3)], F.lit("null")
    )
