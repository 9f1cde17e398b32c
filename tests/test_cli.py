"""End-to-end tests of the warehouse CLI on small synthetic deliveries."""

from pathlib import Path

import pyarrow.parquet as pq

from retailmart import tables
from retailmart.cli import main
from retailmart.sources.feeds import FEEDS
from tests.support.compare import values
from tests.support.deliveries import write_files
from tests.support.rows import (
    make_customer,
    day,
    item,
    order,
    payment,
    make_product,
    make_review,
    seller,
)


def test_loads_feed_with_custom_dialect(warehouse, tmp_path, capsys):
    input_dir = write_files(tmp_path / "inbox", {"1.txt": 's1;007;"A; B";AA\r\n'})
    dialect_args = [
        "--no-header",
        "--separator",
        ";",
        "--line-ending",
        "crlf",
        "--quoted",
    ]

    assert main(["load", warehouse.root, "sellers", input_dir, *dialect_args]) == 0
    assert main(["watch", warehouse.root, "sellers", input_dir, *dialect_args]) == 0
    assert main(["tables", warehouse.root]) == 0

    assert values(warehouse.read(FEEDS["sellers"].staging), "seller_city") == [
        "A; B",
        "A; B",
    ]
    assert "staging.sellers  version 2" in capsys.readouterr().out


def test_rejected_or_missing_data_returns_exit_code_one(warehouse, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {"1.csv": "header\nbad\n"})

    assert (
        main(
            [
                "load",
                warehouse.root,
                "sellers",
                input_dir,
                "--strict",
                "--max-rejects",
                "0",
            ]
        )
        == 1
    )
    assert main(["build", warehouse.root, str(tmp_path / "mistyped")]) == 1
    assert main(["compact", warehouse.root, "base.nothing"]) == 1
    assert not Path(warehouse.root, "staging").exists()
