"""Every report with a reference SQL file returns what DuckDB returns for it."""

from __future__ import annotations

from pathlib import Path

import pytest

import ledgerline
from ledgerline.plans import (conform, dashboard, operations, products, quality, retention,
                              revenue, rfm)
from ledgerline.sources import shop_files
from ledgerline.streaming import ingest, views

from conftest import as_bag, duck

MODULES = [revenue, products, retention, rfm, dashboard, quality, conform, operations, shop_files,
           ingest, views]
SQL_FILES = sorted(Path(ledgerline.__file__).parent.glob("*/sql/*.sql"))


def query_named(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_matches_reference_sql(spark, data_dir, dataset, sql_file):
    folder = data_dir / dataset
    if not folder.exists():
        pytest.skip(f"no {dataset} tables")
    result = query_named(sql_file.stem)(spark, str(folder))
    expected = duck(folder).execute(sql_file.read_text())
    assert result.columns == [d[0] for d in expected.description]
    assert as_bag(result.collect()) == as_bag(expected.fetchall())
