"""Field numbers, status enum values and schema ids used by the wire format."""

from dataclasses import dataclass
from typing import Self

from shelflog.model import CREATED, ENTITIES, PENDING, REJECTED, UPDATED

# Field names and types for each message.
MESSAGES = {
    "brand": {"name": "string", "picture": "string", "status": "status"},
    "category": {"name": "string", "parent": "string", "status": "status"},
    "product": {
        "id": "string",
        "name": "string",
        "brand": "brand",
        "category": "category",
        "status": "status",
        "price_cents": "optional int64",
        "description": "string",
    },
}
# The standard status enum. Zero means unset.
STATUSES = {1: PENDING, 2: CREATED, 3: UPDATED, 4: REJECTED}


@dataclass(frozen=True)
class WireSchema:
    """Per-message field numbers (``fields``), enum values (``statuses``) and ``schema_ids``.

    All are keyed by name. A status may be numbered 0, making it the default for an absent status.
    """

    fields: dict[str, dict[str, int]]
    statuses: dict[str, int]
    schema_ids: dict[str, int]

    def __post_init__(self):
        field_specs = [
            (self.fields.get(name, {}), fields) for name, fields in MESSAGES.items()
        ]
        for numbers, names in [*field_specs, (self.statuses, STATUSES.values())]:
            if numbers.keys() != set(names) or len(set(numbers.values())) < len(
                numbers
            ):
                raise ValueError(
                    f"{', '.join(names)} each need a number of their own: {numbers}"
                )
        if self.schema_ids.keys() != MESSAGES.keys():
            raise ValueError(f"{', '.join(MESSAGES)} each need a schema id")

    @classmethod
    def from_descriptor_set(cls, content: bytes, schema_ids: dict[str, int]) -> Self:
        """Build a wire schema from the output of ``protoc --descriptor_set_out``.

        Messages, fields and statuses are matched by name. Any others are treated as unknown.
        """
        from google.protobuf.descriptor_pb2 import FileDescriptorSet

        files = FileDescriptorSet.FromString(content).file
        messages = {
            message.name.lower(): message for f in files for message in f.message_type
        }
        messages = {
            name: message for name, message in messages.items() if name in MESSAGES
        }
        fields = {
            name: {f.name: f.number for f in message.field if f.name in MESSAGES[name]}
            for name, message in messages.items()
        }
        enums = [
            enum for scope in (*files, *messages.values()) for enum in scope.enum_type
        ]
        values = {
            (v.name, v.number)
            for e in enums
            for v in e.value
            if v.name in STATUSES.values()
        }
        if len(dict(values)) < len(values):
            raise ValueError("all messages must number their statuses alike")
        return cls(fields, dict(values), schema_ids)


STANDARD_SCHEMA = WireSchema(
    fields={
        message: {name: number for number, name in enumerate(fields, start=1)}
        for message, fields in MESSAGES.items()
    },
    statuses={name: number for number, name in STATUSES.items()},
    schema_ids={entity.name: entity.schema_id for entity in ENTITIES},
)

# Field numbers are rotated so each message's last field is number 1. Status numbers are reversed.
ROTATED_SCHEMA = WireSchema(
    fields={
        message: {name: number % len(numbers) + 1 for name, number in numbers.items()}
        for message, numbers in STANDARD_SCHEMA.fields.items()
    },
    statuses={PENDING: 4, CREATED: 3, UPDATED: 2, REJECTED: 1},
    schema_ids={"brand": 41, "category": 42, "product": 43},
)
