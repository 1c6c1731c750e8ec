"""Streaming jobs match their reference SQL across batch boundaries, restarts and replayed batches."""

import json
import time
from pathlib import Path

import pytest

from shelflog import BRAND, ENTITIES
from shelflog.plans.service import catalog_replay
from shelflog.sources.output import OutputFolder
from shelflog.sources.state import DailyLog
from tests.builders import brand, create_log_df, row
from tests.support import collect_tuples

COMMAND_LOGS = [f"{entity}_commands" for entity in ENTITIES]
CHANGELOGS = [f"{entity}_changelog" for entity in ENTITIES]


def in_order_batch_id(seq: int) -> int:
    return (seq > 200) + (seq > 600)


def out_of_order_batch_id(seq: int) -> int:
    return seq % 3


def fail_after_writing(monkeypatch, handler_cls: type) -> None:
    original_handle = handler_cls.handle

    def handle_then_fail(self, df, batch):
        original_handle(self, df, batch)
        raise RuntimeError("lost before saving progress")

    monkeypatch.setattr(handler_cls, "handle", handle_then_fail)


def test_daily_log_writes_rows_once_and_prunes_reads_by_day(spark, output):
    daily_dfs = [
        create_log_df(spark, BRAND, [row(day, minute=1440 * day)]) for day in range(4)
    ]
    log = DailyLog(OutputFolder(spark, output), "seen", BRAND.log_schema)
    for batch_id, df in enumerate(daily_dfs):
        log.append(df, batch_id)
    assert len(list(Path(output).rglob("*.parquet"))) == 4
    assert len(log.around(daily_dfs[2], before=4).inputFiles()) == 1
    assert collect_tuples(log.around(daily_dfs[2], before=3, margin_us=1), "seq") == [
        (1,),
        (2,),
    ]
