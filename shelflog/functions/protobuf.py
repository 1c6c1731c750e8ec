"""Encode and decode record values: a schema registry header followed by a proto3 message.

Encoding uses built-in Spark expressions. Decoding must validate arbitrary bytes, so it uses
the Protobuf library inside an Arrow UDF.

A *full* payload (``full=True``) preserves everything needed to re-encode the message: a missing
brand or category stays null, ``unknown`` holds the raw bytes of fields not in the schema, and
``unknown_status`` holds any unrecognized status number.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import compress
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, expr, isnotnull, lit, when
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from shelflog.functions import wire_schema
from shelflog.functions.wire_schema import MESSAGES, STANDARD_SCHEMA, WireSchema
from shelflog.model import Entity, struct_of

try:
    from google.protobuf import descriptor_pb2, message_factory
    from google.protobuf.message import DecodeError
    from google.protobuf.unknown_fields import UnknownFieldSet
except ImportError:
    descriptor_pb2 = message_factory = DecodeError = UnknownFieldSet = None

_MAGIC_BYTE = b"\x00"
_SCHEMA_ID_BYTES = 4
_FIRST_MESSAGE_INDEX = b"\x00"
_VARINT, _LENGTH_DELIMITED = 0, 2
_MAX_VARINT_BYTES = 10

# Pickle by value so executors can run the decoder without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(wire_schema)


def full_payload_schema(payload_schema: StructType) -> StructType:
    """Recursively add the ``unknown`` and ``unknown_status`` fields to a payload schema."""
    fields = {
        f.name: (
            full_payload_schema(f.dataType)
            if isinstance(f.dataType, StructType)
            else f.dataType
        )
        for f in payload_schema
    }
    return struct_of(**fields, unknown=BinaryType(), unknown_status=LongType())


def encode_value(
    entity: Entity, schema: WireSchema = STANDARD_SCHEMA, full: bool = False
) -> Column:
    """Encode the ``payload`` column as a record value. A null payload encodes to null."""
    schema_id = schema.schema_ids[entity.name].to_bytes(_SCHEMA_ID_BYTES)
    header = lit(_MAGIC_BYTE + schema_id + _FIRST_MESSAGE_INDEX)
    message = _message_sql(entity.name, "payload", schema, full)
    return when(isnotnull("payload"), concat(header, expr(message)))


def decode_value(
    message_type: Column,
    value: Column | str,
    entities: Iterable[Entity],
    schema: WireSchema = STANDARD_SCHEMA,
    full: bool = False,
) -> Column:
    """Decode record values, where ``message_type`` holds each row's entity name.

    Returns a struct with either a ``fault`` (``bad_header`` or ``bad_message``) or the payload in
    a field named after its entity. Values for entities not in ``entities`` are only validated. A
    null type or value produces neither a fault nor a payload.
    """
    payload_schemas = {
        e.name: full_payload_schema(e.payload) if full else e.payload for e in entities
    }

    @arrow_udf(struct_of(fault=StringType(), **payload_schemas))
    def decode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        classes = message_classes(schema)
        statuses = {number: name for name, number in schema.statuses.items()}

        def build_payload_column(name: str, results: list) -> pa.Array:
            type_mask = np.array(
                [type(result) is classes[name] for result in results], dtype=bool
            )
            structs = _messages_to_structs(
                name, list(compress(results, type_mask)), statuses, full
            )
            return _scatter_with_nulls(structs, type_mask)

        for message_types, values in batches:
            results = list(
                map(
                    _parse_message,
                    map(classes.get, _to_object_array(message_types)),
                    _to_object_array(values),
                )
            )
            faults = pa.array(
                [r if type(r) is str else None for r in results], pa.utf8()
            )
            columns = [build_payload_column(name, results) for name in payload_schemas]
            yield pa.StructArray.from_arrays(
                [faults, *columns], ["fault", *payload_schemas]
            )

    return decode(message_type, value)


def message_classes(schema: WireSchema = STANDARD_SCHEMA) -> dict[str, type]:
    """Build the Protobuf message classes for a wire schema."""
    if message_factory is None:
        raise ImportError(
            "decoding records needs the protobuf package, on executors too"
        )
    types = descriptor_pb2.FieldDescriptorProto
    file_proto = descriptor_pb2.FileDescriptorProto(
        name="catalog.proto", syntax="proto3"
    )
    status_enum = file_proto.enum_type.add(name="status")
    for number, name in (
        {0: "UNSET"} | {n: name for name, n in schema.statuses.items()}
    ).items():
        status_enum.value.add(name=name, number=number)
    for message_name, fields in MESSAGES.items():
        message = file_proto.message_type.add(name=message_name)
        field_numbers = schema.fields[message_name]
        for name, field_type in fields.items():
            field = message.field.add(
                name=name, number=field_numbers[name], label=types.LABEL_OPTIONAL
            )
            if field_type == "string":
                field.type = types.TYPE_STRING
            elif field_type == "optional int64":
                field.type, field.proto3_optional = types.TYPE_INT64, True
                field.oneof_index = len(message.oneof_decl)
                message.oneof_decl.add(name=f"_{name}")
            else:
                field.type = (
                    types.TYPE_ENUM if field_type == "status" else types.TYPE_MESSAGE
                )
                field.type_name = f".{field_type}"
    return message_factory.GetMessages([file_proto])


def _to_object_array(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False)


def _parse_message(message_class: type | None, value: bytes | None):
    """Parse a record value into a message, or return a fault code if it is malformed."""
    if message_class is None or value is None:
        return None
    offset = _find_message_offset(value)
    if offset is None:
        return "bad_header"
    try:
        return message_class.FromString(value[offset:])
    except DecodeError:
        return "bad_message"


def _find_message_offset(value: bytes) -> int | None:
    """Return the offset just past the header, or None if the header is invalid.

    The header ends with a count-prefixed list of message indexes, encoded as zigzag varints.
    """
    offset = len(_MAGIC_BYTE) + _SCHEMA_ID_BYTES
    if not value.startswith(_MAGIC_BYTE):
        return None
    if value.startswith(_FIRST_MESSAGE_INDEX, offset):
        return offset + len(_FIRST_MESSAGE_INDEX)
    try:
        zigzag_count, offset = _read_varint(value, offset)
        num_indexes, is_negative = divmod(zigzag_count, 2)
        if is_negative or num_indexes > len(value) - offset:
            return None
        for _ in range(num_indexes):
            _, offset = _read_varint(value, offset)
    except ValueError:
        return None
    return offset


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    number = 0
    for i, byte in enumerate(data[offset : offset + _MAX_VARINT_BYTES]):
        number |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return number, offset + i + 1
    raise ValueError("a varint is cut off or too long")


def _scatter_with_nulls(values: pa.Array, is_present: np.ndarray) -> pa.Array:
    """Scatter values to the positions where ``is_present`` is true, with nulls elsewhere."""
    return values.take(pa.array(is_present.cumsum() - 1, mask=~is_present))


def _messages_to_structs(
    message_type: str, messages: list, statuses: dict, full: bool
) -> pa.Array:
    """Convert messages to Arrow structs column-wise, several times faster than row-wise."""

    def build_column(name: str, field_type: str) -> pa.Array:
        values = list(map(attrgetter(name), messages))
        if field_type == "string":
            return pa.array(values, pa.utf8())
        if field_type == "status":
            return pa.array(map(statuses.get, values), pa.utf8())
        if field_type in MESSAGES and not full:
            return _messages_to_structs(field_type, values, statuses, full)
        is_present = np.array(
            [message.HasField(name) for message in messages], dtype=bool
        )
        if field_type == "optional int64":
            return pa.array(values, pa.int64(), mask=~is_present)
        present_values = list(compress(values, is_present))
        return _scatter_with_nulls(
            _messages_to_structs(field_type, present_values, statuses, full), is_present
        )

    columns = {
        name: build_column(name, field_type)
        for name, field_type in MESSAGES[message_type].items()
    }
    if full:
        unknown_statuses = [
            None if m.status in statuses else m.status or None for m in messages
        ]
        columns["unknown"] = pa.array(map(_strip_known_fields, messages), pa.binary())
        columns["unknown_status"] = pa.array(unknown_statuses, pa.int64())
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _strip_known_fields(message) -> bytes:
    """Return the raw bytes of a message's unknown fields. May clear its known fields in place."""
    if not len(UnknownFieldSet(message)):
        return b""
    for field in message.DESCRIPTOR.fields:
        message.ClearField(field.name)
    return message.SerializeToString()


def _message_sql(
    message_type: str, struct_col: str, schema: WireSchema, full: bool
) -> str:
    """Build SQL that serializes a struct. Unset fields and implicit proto3 defaults are omitted."""
    field_numbers = schema.fields[message_type]

    def encode_field(name: str) -> str:
        field_type = MESSAGES[message_type][name]
        value = f"{struct_col}.{name}"

        def encode_tag(wire_type: int) -> str:
            return _varint_hex(field_numbers[name] << 3 | wire_type)

        def encode_delimited(body: str) -> str:
            length = _varint_sql(f"length({body})", 31)
            return f"concat(X'{encode_tag(_LENGTH_DELIMITED)}', {length}, {body})"

        def encode_varint(number: str) -> str:
            encoded = f"concat(X'{encode_tag(_VARINT)}', {_varint_sql(number, 64)})"
            return f"if({number} IS NOT NULL, {encoded}, X'')"

        if field_type == "status":
            cases = [
                f"WHEN '{status}' THEN X'{encode_tag(_VARINT)}{_varint_hex(number)}'"
                for status, number in schema.statuses.items()
                if number
            ]
            otherwise = encode_varint(f"{struct_col}.unknown_status") if full else "X''"
            return f"CASE {value} {' '.join(cases)} ELSE {otherwise} END"
        if field_type == "string":
            return f"if({value} <> '', {encode_delimited(f'binary({value})')}, X'')"
        if field_type == "optional int64":
            return encode_varint(value)
        # Bind the nested message to a lambda variable so it is not recomputed for each reference.
        nested = _message_sql(field_type, value, schema, full)
        encoded = f"transform(array({nested}), body -> {encode_delimited('body')})[0]"
        return f"if({value} IS NOT NULL, {encoded}, X'')"

    unknown = [f"coalesce({struct_col}.unknown, X'')"] if full else []
    return f"concat({', '.join([*map(encode_field, sorted(field_numbers, key=field_numbers.get)), *unknown])})"


def _varint_hex(number: int) -> str:
    high_bits, low_bits = divmod(number % 2**64, 128)
    return (
        f"{low_bits | 128:02x}{_varint_hex(high_bits)}"
        if high_bits
        else f"{low_bits:02x}"
    )


def _varint_sql(number: str, bits: int, shift: int = 0) -> str:
    """Build SQL for the shortest base-128 varint encoding of an integer of the given bit width."""
    shifted = f"shiftrightunsigned({number}, {shift})"
    last_byte = f"unhex(hex({shifted}))"
    if shift + 7 >= bits:
        return last_byte
    multi_byte = f"concat(unhex(hex({shifted} & 127 | 128)), {_varint_sql(number, bits, shift + 7)})"
    return (
        f"if(shiftrightunsigned({number}, {shift + 7}) = 0, {last_byte}, {multi_byte})"
    )
