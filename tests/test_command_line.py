"""Tests for running jobs from the command line."""

import pytest

from tests.builders import item, order, make_org_unit
from tests.support import rows
from trayline.__main__ import build_parser, main


def test_job_runs_with_typed_options(spark, make_feeds, tmp_path):
    lines = [item("1", "itm-1"), item("2", "itm-2"), item("3", "itm-2")]
    feeds = make_feeds(
        order_docs=[order("a", orderitems=lines)], org_feed=[make_org_unit()]
    )
    output_path = str(tmp_path / "result")
    main(
        [
            "location_preferences",
            "--source-dir",
            feeds.folder,
            "--top",
            "1",
            "--output",
            output_path,
        ]
    )
    assert rows(spark.read.parquet(output_path), "daypart", "productid") == [
        ("All Day", "itm-2"),
        ("Lunch", "itm-2"),
    ]


def test_parser_accepts_list_values_and_enforces_required_options():
    parser = build_parser()
    options = parser.parse_args(
        [
            "ingest_orders",
            "--landing-dir",
            "in",
            "--hours",
            "2026/03/16/01",
            "2026/03/16/02",
        ]
    )
    assert options.hours == ["2026/03/16/01", "2026/03/16/02"]
    with pytest.raises(SystemExit):
        parser.parse_args(["load_orders", "--source-dir", "in"])
