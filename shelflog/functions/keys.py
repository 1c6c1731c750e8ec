"""Column expressions for entity keys.

Keys are matched exactly and are not escaped. Null components are treated as empty strings.
"""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, instr, lit, md5, substring


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def composite_key(first: Column | str, second: Column | str) -> Column:
    """Build a key of the form ``first:second``."""
    return concat(null_to_empty(first), lit(":"), null_to_empty(second))


def name_uuid(text: Column | str) -> Column:
    """Return the version 3 UUID (RFC 4122) of a string's UTF-8 bytes, with no namespace.

    Project this as a separate column: inside a conditional expression, Spark recomputes the hash
    for each substring.
    """
    # Slicing binary takes constant time, whereas each string slice scans from the start.
    digest = md5(text).cast("binary")
    dash, version = lit(b"-"), lit(b"3")
    digit_pos = instr(lit("0123456789abcdef"), substring(digest, 17, 1).cast("string"))
    variant = substring(lit(b"89ab" * 4), digit_pos, 1)
    groups = [
        [substring(digest, 1, 8)],
        [dash, substring(digest, 9, 4)],
        [dash, version, substring(digest, 14, 3)],
        [dash, variant, substring(digest, 18, 3)],
        [dash, substring(digest, 21, 12)],
    ]
    return concat(*chain.from_iterable(groups)).cast("string")


def product_id_for(name: Column | str, brand_name: Column | str) -> Column:
    """Return the deterministic id assigned to a new product with this name and brand."""
    return name_uuid(composite_key(name, brand_name))


def derive_product_id(product: str = "payload") -> Column:
    """Derive the id that the given product struct would be assigned on creation."""
    return product_id_for(f"{product}.name", f"{product}.brand.name")


def brand_key(brand: str) -> Column:
    """Return the key for a brand struct column: its ``name`` field."""
    return null_to_empty(f"{brand}.name")


def category_key(category: str) -> Column:
    """Return the key for a category struct column: ``name:parent``."""
    return composite_key(f"{category}.name", f"{category}.parent")


def product_key(product: str) -> Column:
    """Return the key for a product struct column: its ``id`` field."""
    return null_to_empty(f"{product}.id")


def reference_keys(product: str = "payload") -> dict[str, Column]:
    """Return the foreign keys ``brand_key`` and ``category_key`` from a product's nested structs."""
    return {
        "brand_key": brand_key(f"{product}.brand"),
        "category_key": category_key(f"{product}.category"),
    }
