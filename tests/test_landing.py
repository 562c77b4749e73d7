"""Tests that landing saved files reproduces the source tables exactly."""

from itertools import groupby

from fluvane.session import configured
from fluvane.sources import landing
from fluvane.sources.tables import read_table
from tests.support import at, read_table_rows, values


def save(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else content.encode())


def test_feed_line_order_is_preserved_across_input_partitions(
    spark, medium_dir, tmp_path
):
    lines = sorted(
        read_table_rows(medium_dir, "wastewater_feed"), key=lambda line: line["line_id"]
    )
    for (fetched_at, file_name), file_lines in groupby(
        lines, lambda line: (line["fetched_at"], line["file_name"])
    ):
        save(
            tmp_path / f"{fetched_at:%Y%m%dT%H%M%S}" / file_name,
            "".join(row["line"] + "\r\n" for row in file_lines),
        )
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, small_partition_conf):
        feed_df = landing.read_files(spark, "wastewater_feed", str(tmp_path))
    assert values(feed_df) == values(read_table(spark, medium_dir, "wastewater_feed"))


def test_page_network_timestamp_and_status_are_parsed_from_path(spark, tmp_path):
    network = "Réseau A+B & Co (100%)"
    # The second page is intentionally invalid UTF-8.
    save(tmp_path / network / "20251102T013000_200.html", "<p>été\n</p>")
    save(tmp_path / network / "20251102T043000_503.html", b"caf\xe9")
    pages_df = landing.read_files(spark, "wait_pages", str(tmp_path)).drop("url")
    assert values(pages_df) == [
        (1, network, at("2025-11-02 01:30"), 200, "<p>été\n</p>"),
        (2, network, at("2025-11-02 04:30"), 503, "caf�"),
    ]


def test_each_response_is_ingested_once_and_retry_gets_higher_id(spark, tmp_path):
    root = tmp_path / "fetched"
    data_dir = str(tmp_path / "data")
    for timestamp, body in (("20251228T000000", "first"), ("20251228T000500", "retry")):
        save(root / "outbreaks" / "r-1" / f"{timestamp}_100.json", body)
        for _ in range(2):
            landing.ingest_new_files(spark, "catalogue_pages", str(root), data_dir)
    assert values(read_table(spark, data_dir, "catalogue_pages")) == [
        (1, "outbreaks", "r-1", 100, at("2025-12-28 00:00"), "first"),
        (2, "outbreaks", "r-1", 100, at("2025-12-28 00:05"), "retry"),
    ]
