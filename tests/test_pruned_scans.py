"""Jobs read only the columns and event types they need."""

import re

from pitchside.plans.enrichment import match_ledger


def _scan(df, capsys):
    df.explain("formatted")
    plan = capsys.readouterr().out
    return re.search(r"ReadSchema: (.*)", plan)[1], re.findall(r"PushedFilters: (.*)", plan)


def test_ledger_reads_few_columns(spark, tiny_dir, capsys):
    schema, _ = _scan(match_ledger(spark, tiny_dir), capsys)
    assert "metadata" not in schema and "competition" not in schema and "source" not in schema
