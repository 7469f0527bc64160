"""Stored tables: warehouse appends and pruned reads, retention rewrites, the
event store's idempotent loads and in-place token cleanup."""

import datetime as dt
import os

import pytest

from pitchside.plans.delivery import apply_token_cleanup, valid_devices
from pitchside.plans.serving import events_in_range
from pitchside.sources.published import replace
from pitchside.sources.tables import Tables


def _name(scratch_dir, table):
    return f"{table}_{os.path.basename(scratch_dir).replace('-', '_')}"


def test_token_cleanup_changes_the_table_once(spark, tiny_dir, scratch_dir):
    t, name = Tables(spark, tiny_dir), _name(scratch_dir, "devices")
    replace(spark, name, t.devices, scratch_dir)
    wanted = valid_devices(t.devices, t.delivery_attempts).count()
    assert apply_token_cleanup(spark, name, t.delivery_attempts, scratch_dir) == t.devices.count() - wanted > 0
    versions = os.listdir(scratch_dir)
    assert apply_token_cleanup(spark, name, t.delivery_attempts, scratch_dir) == 0
    assert spark.table(name).count() == wanted and os.listdir(scratch_dir) == versions
