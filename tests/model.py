"""Reference model that applies commands sequentially, used to verify the set-based service."""

from shelflog.functions.wire_schema import STATUSES
from shelflog.model import (
    CREATED,
    ENTITIES,
    PENDING,
    PRODUCT,
    REFERENCES,
    UPDATED,
    Entity,
)
from tests.builders import (
    MESSAGE_CLASSES,
    RandomTableGenerator,
    product_id,
    get_record_key,
)

RowsByEntity = dict[Entity, list[dict]]


def get_entity_logs(tables: dict[str, list[dict]], log_type: str) -> RowsByEntity:
    return {entity: tables[f"{entity}_{log_type}"] for entity in ENTITIES}


class CatalogModel:
    """In-memory state of the live entities, optionally initialized from stored changelogs."""

    def __init__(self, changelogs: RowsByEntity | None = None):
        self.live: dict[Entity, dict[str, dict]] = {entity: {} for entity in ENTITIES}
        for entity, rows in (changelogs or {}).items():
            for change in sorted(rows, key=lambda change: change["seq"]):
                self._store(entity, change["record_key"], change["payload"])

    def apply(
        self, commands: RowsByEntity, external_changes: RowsByEntity | None = None
    ) -> RowsByEntity:
        """Apply commands and other writers' changes by ``seq``; return what the commands emit."""
        events = [
            (entity, row, False) for entity in ENTITIES for row in commands[entity]
        ]
        events += [
            (e, row, True)
            for e, rows in (external_changes or {}).items()
            for row in rows
        ]
        changes = {entity: [] for entity in ENTITIES}
        for entity, row, is_external in sorted(
            events, key=lambda event: event[1]["seq"]
        ):
            if is_external:
                self._store(entity, row["record_key"], row["payload"])
                continue
            for key, payload in list(self._effects(entity, row)):
                self._store(entity, key, payload)
                changes[entity].append(row | {"record_key": key, "payload": payload})
        return changes

    def _effects(self, entity: Entity, command: dict):
        payload = command["payload"]
        if payload is None:
            if command["record_key"] is not None:
                yield command["record_key"], None
        elif entity is PRODUCT:
            yield from self._product_effects(payload)
        else:
            key = get_record_key(entity, payload)
            effective_payload = self.live[entity].get(key, payload)
            if effective_payload["status"] == PENDING:
                yield key, effective_payload | {"status": CREATED}

    def _product_effects(self, payload: dict):
        references = {
            e.name: self.live[e].get(get_record_key(e, payload[e.name]))
            for e in REFERENCES
        }
        if payload["status"] != PENDING or None in references.values():
            return
        supplied_id = payload["id"] or ""
        derived_id = product_id(payload["name"], references["brand"]["name"])
        if supplied_id in self.live[PRODUCT]:
            yield supplied_id, payload | references | {"status": UPDATED}
        if derived_id not in self.live[PRODUCT]:
            yield derived_id, payload | references | {
                "id": derived_id,
                "status": CREATED,
            }

    def _store(self, entity: Entity, key: str, payload: dict | None) -> None:
        if payload is None:
            self.live[entity].pop(key, None)
        else:
            self.live[entity][key] = payload


def decode_commands(records: list[dict]) -> RowsByEntity:
    """Decode valid `RandomTableGenerator` records into commands; ``seq`` preserves offset order."""
    deduplicated = {
        (r["topic"], r["partition_no"], r["log_offset"]): r for r in records
    }
    commands = {entity: [] for entity in ENTITIES}
    max_ts_by_partition = {}
    for (topic, partition, offset), record in sorted(deduplicated.items()):
        max_ts = max(
            record["ts"], max_ts_by_partition.get((topic, partition), record["ts"])
        )
        max_ts_by_partition[topic, partition] = max_ts
        for rank, entity in enumerate(ENTITIES):
            if (
                topic == entity.command_topic
                and offset < RandomTableGenerator.DAMAGED_OFFSET
            ):
                seq = max_ts, rank, partition, offset
                commands[entity].append(
                    record | decode_record(entity, record) | {"seq": seq}
                )
    return commands


def decode_record(entity: Entity, record: dict) -> dict:
    """Decode the ``record_key`` and ``payload`` of a record with the standard six-byte header."""

    def message_to_dict(message) -> dict:
        values = {
            field.name: getattr(message, field.name)
            for field in message.DESCRIPTOR.fields
        }
        values["status"] = STATUSES.get(message.status)
        if "price_cents" in values:
            values |= {e.name: message_to_dict(values[e.name]) for e in REFERENCES}
            values |= {} if message.HasField("price_cents") else {"price_cents": None}
        return values

    key = record["key_bytes"]
    value = record["value_bytes"]
    return {
        "record_key": None if key is None else key.decode(),
        "payload": value
        and message_to_dict(MESSAGE_CLASSES[entity.name].FromString(value[6:])),
    }


def flatten_row(row: dict, columns: list[str]) -> dict:
    """Flatten the row's payload and select ``columns``, using null for any that are missing."""
    values = row | (row["payload"] or {})
    for entity in REFERENCES:
        values |= {
            f"{entity}_{name}": v for name, v in (values.get(entity.name) or {}).items()
        }
    return {column: values.get(column) for column in columns}
