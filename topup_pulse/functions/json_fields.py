"""Parsing of the JSON log text into the six fields the jobs read.

Every field is read as text: a JSON string gives its content, a JSON number gives its
digits (or text denoting the same number), a missing field or JSON null gives NULL.
Typed reading happens later with ``try_cast``-style expressions, because a typed JSON
schema turns a fee written as a string into NULL.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from topup_pulse.config import LOG_FIELDS

# Closes the array that a text is parsed in, so that nothing may follow the text's object.  Its value is
# drawn anew by each process, so no sender can write a text that ends the array itself.
END_FIELD = "_end"
_END_VALUE = uuid.uuid4().hex
_END = f'{{"{END_FIELD}":"{_END_VALUE}"}}'

LOG_SCHEMA = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in (*LOG_FIELDS, END_FIELD)]))

# The producer sometimes writes field names without quotes.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowUnquotedFieldNames": "true", "allowSingleQuotes": "false"}


def parse_log_json(value: Column) -> Column:
    """The log text read as the first of two array elements; see :func:`is_log_object`.

    Spark's parser stops after the first object of a text and ignores what follows it.
    Inside an array, trailing text or a second object breaks the array or adds an element.
    """
    return F.from_json(F.concat(F.lit("["), value, F.lit(f",{_END}]")), LOG_SCHEMA, JSON_OPTIONS)


def is_log_object(parsed: Column) -> Column:
    """True when the text behind :func:`parse_log_json` is one JSON object and nothing else."""
    ended = (F.size(parsed) == 2) & parsed[0].isNotNull() & (parsed[1][END_FIELD] == F.lit(_END_VALUE))
    return F.coalesce(ended, F.lit(False))
