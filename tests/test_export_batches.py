"""Test that the export stream's work per micro-batch scales with batch size, not catalog size."""

from dataclasses import replace

from matledger.jobs import exports, loads
from matledger.sources.export_files import unpack_exports
from matledger.streaming import ingest
from matledger.streaming.arrivals import Inbox
from tests import small
from tests.building import make_dataframe
from tests.comparing import rows_of


def test_batch_joins_only_referenced_classes(
    spark, catalogs, warehouse, tmp_path, monkeypatch
):
    joined_class_ids = []
    original_load_faults = exports.load_faults
    original_normalize_log = loads.normalize_log

    def spy_load_faults(log_df, catalogs, **options):
        joined_class_ids.append(rows_of(catalogs["class_catalog"], "id"))
        return original_load_faults(log_df, catalogs, **options)

    def spy_normalize_log(log_df, classes_df, **options):
        joined_class_ids.append(rows_of(classes_df, "id"))
        return original_normalize_log(log_df, classes_df, **options)

    monkeypatch.setattr(exports, "load_faults", spy_load_faults)
    monkeypatch.setattr(loads, "normalize_log", spy_normalize_log)
    class_rows = small.CATALOGS["class_catalog"]
    classes_df = make_dataframe(
        spark, "class_catalog", [*class_rows, class_rows[0] | {"id": 4}]
    )
    landing_zone = Inbox(spark, str(tmp_path / "inbox"), files_per_batch=1)
    export = small.make_export(1, ["2023-01-01,Morning"])
    unpack_exports(
        make_dataframe(spark, "sheet_exports", [export]), landing_zone.folder
    )

    snapshot = ingest.export_refresh(
        landing_zone, catalogs | {"class_catalog": classes_df}
    ).catch_up(warehouse)
    assert joined_class_ids == [[(1,), (4,)], [(1,), (4,)]]
    assert rows_of(snapshot["class_attendance"], "class_id") == [(1,), (4,)]
    assert snapshot.num_rows("class_catalog") == 4


def test_mounted_landing_zone_lists_files_without_spark_job(
    spark, catalogs, warehouse, tmp_path
):
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    thresholds = []
    landing_zone = Inbox(
        spark,
        small.make_inbox_with_invalid_files(spark, tmp_path / "inbox"),
        files_per_batch=1000,
    )
    job = ingest.export_refresh(landing_zone, catalogs)
    replace(
        job, apply=lambda *_: thresholds.append(int(spark.conf.get(conf_key)))
    ).catch_up(warehouse)
    assert min(thresholds) >= landing_zone.files_per_batch
    assert spark.conf.get(conf_key, None) is None
