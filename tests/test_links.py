"""Orphaned rows end up in the quarantine, one by one."""

import json

from orderlens.plans.links import table_link_audit_job


def test_quarantine_holds_every_orphan(spark, data_root, tmp_path):
    report = table_link_audit_job(spark, f"{data_root}/sf0.01", str(tmp_path)).collect()
    rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    assert rows
    for r in report:
        own = [q for q in rows if q.link == r.link]
        assert len(own) == r.orphan_rows and len({q.value for q in own}) == r.orphan_keys
        assert all(json.loads(q.row)[r.link.split(".")[1]] == q.value for q in own)
