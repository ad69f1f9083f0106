"""Tests for the physical plans of the corpus jobs."""

import pytest

from footfall.llm import jobs


def test_license_scan_prunes_columns_and_avoids_shuffle(spark, shop_dir, capsys):
    jobs.document_licenses(spark, shop_dir).explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan
    assert "Exchange" not in plan and "Python" not in plan
