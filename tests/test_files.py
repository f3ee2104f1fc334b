"""Delimited-file readers: raw TSV logs of both layouts, event and label CSV."""

import csv
import json

import pytest

from sessionlens.plans import raw_ingest
from sessionlens.sources.tables import  read_raw_logs


def _write_tsv(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", newline="") as f:
        w = csv.writer(f, delimiter="\t", quotechar='"', lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)


def test_imported_files_equal_the_converted_table(spark, sf001, tmp_path):
    lines = read_raw_logs(spark, sf001).toPandas().astype(object).sort_values("seq")
    for i, (path, rows) in enumerate(lines.groupby("file_path")):
        filled = [c for c in ("event_data", "session_id", "timestamp", "client_time", "event_data_complex", "app_version") if rows[c].notna().any()]
        names = filled[i % 3:] + filled[: i % 3]
        _write_tsv(tmp_path / path, names, rows[names].where(rows[names].notna(), None).itertuples(index=False))
    out = str(tmp_path / "out")
    found = raw_ingest.import_raw_files(spark, f"{tmp_path}/raw/*/*.tsv", sf001, out)
    want, outcomes, quarantined, _ = raw_ingest.converted(spark, sf001)
    want = want.select(found.columns)
    assert found.count() == want.count() > 0 and found.exceptAll(want).isEmpty()
    assert spark.read.parquet(f"{out}/compacted/labels").count() == outcomes.count()
    assert spark.read.parquet(f"{out}/quarantine").count() == quarantined.count()
