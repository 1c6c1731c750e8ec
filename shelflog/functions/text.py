"""Text normalization for name matching."""

import sys
import unicodedata

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    trim,
    xxhash64,
)

from shelflog.functions.keys import null_to_empty

_WHITE_SPACE = r"[ \t\n\r]+"

# Pickle by value so executors can run the Unicode UDF without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def word_set(text: Column | str) -> Column:
    """Return the sorted, distinct, lowercased words in a string, or an empty array for null."""
    words = array_remove(split(lower(null_to_empty(text)), _WHITE_SPACE), "")
    return sort_array(array_distinct(words))


def fingerprint(*values: Column) -> Column:
    """Compute a 128-bit hash to use as a compact join key for long values."""
    hashes = [xxhash64(lit(seed), *values).alias(f"half_{seed}") for seed in (1, 2)]
    return struct(*hashes)


def normal_form(text: Column | str) -> Column:
    """Normalize text to Unicode NFC, lowercase it, and collapse and trim whitespace."""

    # Spark has no built-in Unicode normalization.
    @arrow_udf("string")
    def to_nfc_lowercase(texts: pa.Array) -> pa.Array:
        normalized = [
            text and unicodedata.normalize("NFC", text).lower()
            for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.utf8())

    return trim(regexp_replace(to_nfc_lowercase(text), _WHITE_SPACE, " "))
