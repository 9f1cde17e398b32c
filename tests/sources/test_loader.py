"""Test the loader with synthetic files, many of them deliberately malformed."""

import random
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest

from retailmart.sources.feeds import FEEDS, REVIEWS, Dialect
from retailmart.sources.loader import LoadError, Loader
from retailmart.storage.versions import Batch
from tests.support import rows
from tests.support.compare import assert_same_rows, values
from tests.support.deliveries import format_as_csv, write_delivery, write_files
from tests.support.plain_loader import load_file

PAYMENTS = FEEDS["order_payments"]
AUDIT_COLUMNS = ("file_name", "status", "loaded_rows", "rejected_rows")

GOOD_PAYMENT = "o1,1,card,1,5\n"


def make_payments_csv(bad_line_count):
    return "header\n" + GOOD_PAYMENT + "bad\n" * bad_line_count


@pytest.fixture
def loader(warehouse):
    return Loader(warehouse)


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def staged(loader, feed):
    return values(loader.warehouse.read(feed.staging), *feed.table.columns)


def test_each_line_is_accepted_or_rejected_with_first_error(loader, inbox):
    reason_by_line = {
        "first,1,looks like data,1,1": None,
        '"o2", 2 , NULL ,,1.005': None,
        "": None,
        " ": "field_count",
        'o3,1,"card, gift",1,1': "field_count",
        f"o4,x,{'t' * 51},1,1": "too_long",
        "o5,1,card,4.5,1": "bad_value",
        "o6,1,card,1,1\r": "bad_value",
    }

    loader.load(PAYMENTS, write_files(inbox, {"a b+é%.csv": "\n".join(reason_by_line)}))

    assert staged(loader, PAYMENTS) == [('"o2"', 2, " NULL ", None, Decimal("1.01"))]
    expected_rejects = [
        (line, reason) for line, reason in reason_by_line.items() if reason
    ]
    assert values(loader.rejected_lines(), "line", "reason") == expected_rejects
    assert values(loader.file_audit(), *AUDIT_COLUMNS) == [
        ("a b+é%.csv", "loaded", 1, 5)
    ]


def test_error_limit_applies_per_file(loader, inbox, caplog):
    files = {
        "at.csv": make_payments_csv(100),
        "header.csv": "header\n",
        "over.csv": make_payments_csv(101),
    }

    loader.load(PAYMENTS, write_files(inbox, files))

    assert values(loader.file_audit(), *AUDIT_COLUMNS) == [
        ("at.csv", "loaded", 1, 100),
        ("header.csv", "loaded", 0, 0),
        ("over.csv", "failed", 0, 101),
    ]
    assert values(loader.warehouse.read(PAYMENTS.staging), "file_name") == ["at.csv"]
    partition_folders = Path(loader.warehouse.root).glob(
        "rejects/order_payments/data/*/source=*"
    )
    assert sorted(folder.name for folder in partition_folders) == [
        "source=at.csv",
        "source=over.csv",
    ]
    assert f"staging.order_payments: file:{inbox}/over.csv is failed" in caplog.text


def test_loads_custom_dialect(loader, inbox):
    feed = replace(FEEDS["sellers"], dialect=Dialect(False, "|", "\r\n"))

    loader.load(
        feed,
        write_files(inbox, {"1.txt": 's1|007|"A, B"|AA\r\n\r\ns2||two\nlines|B\r\n'}),
    )

    assert staged(loader, feed) == [
        ("s1", "007", '"A, B"', "AA"),
        ("s2", None, "two\nlines", "B"),
    ]


def test_reviews_preserve_quoted_text_and_cast_invalid_values_to_null(loader, inbox):
    long_text = 'ab"\n' * 20_000
    content = (
        'id,"two\r\nlines"\r\n'
        'r1,o1,"5",\x00\x01,"Said ""ok"",\r\n\r\nthen\x00 \U0001f600",2024-01-06,soon\r\n'
        f'r2,o1,five,"","{long_text.replace(chr(34), 2 * chr(34))}",,\r\n'
    )

    loader.load(REVIEWS, write_files(inbox, {"1.csv": content}))

    assert staged(loader, REVIEWS) == [
        (
            "r1",
            "o1",
            5,
            "",
            'Said "ok",\n\nthen \U0001f600',
            datetime(2024, 1, 6),
            None,
        ),
        ("r2", "o1", None, None, long_text, None, None),
    ]


@pytest.mark.parametrize("text", ['"never closed', 'in"side"', '"early"close'])
def test_keys_are_rescued_from_file_with_malformed_quotes(loader, inbox, text):
    content = (
        f"header\r\nr1,o1, 4 ,,{text}\r\nmore, of the, text,2024-01-06,\r\nr2,o2,\r\n"
    )

    loader.load(REVIEWS, write_files(inbox, {"1.csv": content}))

    assert staged(loader, REVIEWS) == [
        ("r1", "o1", 4, *[None] * 4),
        ("r2", "o2", *[None] * 5),
    ]
    assert values(loader.file_audit(), *AUDIT_COLUMNS) == [("1.csv", "keys_only", 2, 1)]
    assert loader.staged_from(REVIEWS, "loaded").isEmpty()


def make_random_csv(rng, feed):
    field_values = [
        "",
        "",
        "1",
        "1",
        " 2 ",
        "3.456",
        "2024-01-06",
        "\x00",
        "\\",
        "\U0001f600" * 128,
    ]
    field_values += [
        '""',
        '"a,b"',
        '"a""b"',
        '"1\r\n2"',
        '"\r\n\r\n"',
        '"""\r\n"""',
        "a\nb",
    ]
    if rng.random() < 0.3:
        field_values.append(rng.choice(['"', 'a"b', '"a"b']))
    field_counts = [len(feed.table.fields)] * 6 + [0, 1, 9]
    records = (
        ",".join(
            rng.choice(field_values[: rng.choice([5, 5, 99])])
            for _ in range(rng.choice(field_counts))
        )
        for _ in range(rng.randrange(1, 30))
    )
    return feed.dialect.line_ending.join(records) + rng.choice(
        ["x", feed.dialect.line_ending]
    )


@pytest.mark.parametrize(
    "block_size", ["128m", "600"], ids=["whole files", "split files"]
)
@pytest.mark.parametrize("feed", [PAYMENTS, REVIEWS], ids=["plain", "quoted"])
def test_loader_matches_python_reference_on_random_files(
    loader, inbox, configure, feed, block_size
):
    configure({"spark.sql.files.maxPartitionBytes": block_size})
    rng, feed = random.Random(11), replace(feed, max_rejects=9)
    files = {f"{index}.csv": make_random_csv(rng, feed) for index in range(30)}
    files["hopeless.csv"] = f"a;b{feed.dialect.line_ending}" * 20
    expected = {name: load_file(content, feed) for name, content in files.items()}

    loader.load(feed, write_files(inbox, files))

    expected_audit = [
        (name, result.status, len(result.rows), len(result.rejects))
        for name, result in expected.items()
    ]
    assert len({status for _, status, *_ in expected_audit}) == (
        3 if feed.rescued_columns else 2
    )
    assert_same_rows(loader.file_audit().select(*AUDIT_COLUMNS), expected_audit)
    assert_same_rows(
        staged(loader, feed),
        [row for result in expected.values() for row in result.rows],
    )
    expected_rejects = [
        reject for result in expected.values() for reject in result.rejects
    ]
    assert_same_rows(loader.rejected_lines().select("line", "reason"), expected_rejects)


def test_load_in_order_stops_at_first_feed_with_failed_file(loader, inbox):
    write_delivery(
        inbox,
        orders=[rows.order()],
        products=[rows.make_product()],
        sellers=[rows.seller()],
    )
    write_files(inbox, {f"products/{name}.csv": "bad\n" * 102 for name in ("b", "Z")})

    results = loader.load_in_order(str(inbox)).orderBy("load_position").collect()

    assert [tuple(row) for row in results[:4]] == [
        ("orders", 1, "loaded", 1, None),
        ("customers", 2, "loaded", 0, None),
        ("products", 3, "failed", 0, "Z.csv"),
        ("sellers", 4, "skipped", 0, None),
    ]
    assert [row.status for row in results[4:]] == ["skipped"] * 3
    assert loader.rejected_lines().count() == 202


def test_failed_batch_can_be_retried_idempotently(warehouse, inbox):
    loader = Loader(warehouse, Batch("monday"), append=True, strict=True)
    with pytest.raises(LoadError, match="staging.order_payments.*1.csv"):
        loader.load(PAYMENTS, write_files(inbox, {"1.csv": make_payments_csv(101)}))
    assert not warehouse.exists(PAYMENTS.staging)

    for _ in range(2):
        loader.load(PAYMENTS, write_files(inbox, {"1.csv": make_payments_csv(0)}))
    replace(loader, batch=Batch("tuesday")).load(PAYMENTS, str(inbox))

    assert (loader.staged_batch(PAYMENTS).count(), len(staged(loader, PAYMENTS))) == (
        1,
        2,
    )
    assert values(loader.file_audit(), "status") == ["failed", "loaded", "loaded"]


def test_dry_run_and_missing_input_leave_staging_unchanged(loader, inbox):
    write_files(
        inbox,
        {"order_payments/1.csv": format_as_csv("order_payments", [rows.payment()])},
    )

    loader.inspect(str(inbox), [PAYMENTS])
    with pytest.raises(FileNotFoundError):
        loader.load_all(str(inbox / "mistyped"))

    assert values(loader.file_audit(), "loaded_rows") == [1]
    assert not loader.warehouse.exists(PAYMENTS.staging)


def test_files_with_unusual_names_are_loaded_and_audited(loader, inbox):
    names = [
        "_late.csv",
        ".hidden",
        "_held/1.csv",
        "12:30.csv",
        "[a]*{b}.csv",
        "ж" * 120 + ".csv",
    ]
    write_files(
        inbox,
        {"empty.csv": "", "_SUCCESS": "", **dict.fromkeys(names, make_payments_csv(1))},
    )

    for paths in ([inbox], [inbox / name for name in ("empty.csv", *names)]):
        loader.load(PAYMENTS, *map(str, paths))

        expected = [
            ("empty.csv", "loaded", 0, 0),
            *((name, "loaded", 1, 1) for name in names),
        ]
        assert_same_rows(loader.file_audit().select(*AUDIT_COLUMNS), expected)
        assert values(loader.rejected_lines(), "file_name") == sorted(names)


def test_files_with_same_name_are_distinguished_by_subfolder(loader, inbox):
    valid_csv = format_as_csv("order_reviews", [rows.make_review("r1")])

    loader.load(
        REVIEWS,
        write_files(inbox, {"d1/r.csv": valid_csv, "d2/r.csv": 'h\r\nr2,o2,4,"\r\n'}),
    )

    for status, expected in (
        ("loaded", ("d1/r.csv", "r1")),
        ("keys_only", ("d2/r.csv", "r2")),
    ):
        assert values(
            loader.staged_from(REVIEWS, status), "file_name", "review_id"
        ) == [expected]


def test_byte_order_mark_is_preserved_in_headerless_file(loader, inbox):
    feed = replace(FEEDS["sellers"], dialect=Dialect(header=False))
    ids_by_file = {
        "a é.txt": ["\ufeffs1", "s2"],
        "_b.txt": ["\ufeffs3"],
        "c.txt": ["s4", "\ufeffs5"],
    }
    files = {
        name: "".join(f"{seller_id},1,A,AA\n" for seller_id in ids)
        for name, ids in ids_by_file.items()
    }

    loader.load(feed, write_files(inbox, files))

    assert [row[0] for row in staged(loader, feed)] == sorted(
        sum(ids_by_file.values(), [])
    )


def test_flat_folder_requires_file_mapping_and_never_truncates_staging(
    loader, inbox, caplog
):
    write_files(
        inbox, {"paid.csv": make_payments_csv(0), "other.csv": make_payments_csv(0)}
    )
    loader.load_all({"order_payments": str(inbox / "paid.csv")})

    with pytest.raises(FileNotFoundError, match="no subfolder"):
        loader.load_all(str(inbox))
    with pytest.raises(FileNotFoundError, match="staging.orders: missing .*gone.csv"):
        loader.load_all({"order_payments": [], "orders": [str(inbox / "gone.csv")]})
    with pytest.raises(ValueError, match="payments"):
        loader.load_all({"payments": str(inbox / "paid.csv")})

    assert values(loader.warehouse.read(PAYMENTS.staging), "file_name") == ["paid.csv"]
    assert "other.csv belongs to no feed" in caplog.text
