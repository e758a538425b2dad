"""CSV files ingested as they land, on made-up files."""

from __future__ import annotations

from labelsieve.streaming import label_streams


def test_a_manifest_row_logged_twice_ingests_its_file_once(spark, tmp_path):
    landing, manifest = tmp_path / "landing", str(tmp_path / "manifest")
    landing.mkdir()
    schema = "file_name string, file_id long, header string"

    def log(*rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(manifest)

    def drain():
        query = label_streams.start_csv_file_ingest(
            spark, str(landing), spark.readStream.schema(schema).parquet(manifest), str(tmp_path / "out"), str(tmp_path / "progress"))
        query.awaitTermination()
        return sorted((r.file_id, r.ImageID, r.Confidence) for r in spark.read.parquet(str(tmp_path / "out")).collect())

    (landing / "a.csv").write_text("Confidence,ImageID\n1,x\n0,\n")
    log(("a.csv", 1, "Confidence,ImageID"), ("a.csv", 1, "Confidence,ImageID"))
    assert drain() == [(1, "x", "1")]
    log(("a.csv", 1, "Confidence,ImageID"), ("b.csv", 2, "ImageID"))
    (landing / "b.csv").write_text("ImageID\ny\n")
    assert drain() == [(1, "x", "1"), (2, "y", None)]


def test_state_of_names_stays_small_under_a_session_with_many_shuffle_partitions(spark, tmp_path):
    landing, manifest = tmp_path / "landing", str(tmp_path / "manifest")
    landing.mkdir()
    (landing / "a.csv").write_text("ImageID\nx\n")
    schema = "file_name string, file_id long, header string"
    spark.createDataFrame([("a.csv", 1, "ImageID")], schema).write.parquet(manifest)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = label_streams.start_csv_file_ingest(
            spark, str(landing), spark.readStream.schema(schema).parquet(manifest), str(tmp_path / "out"), str(tmp_path / "progress"))
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert states and all(state["numShufflePartitions"] <= label_streams.NAME_STATE_PARTITIONS for state in states)
    assert [r.ImageID for r in spark.read.parquet(str(tmp_path / "out")).collect()] == ["x"]
