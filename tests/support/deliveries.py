"""Helpers for writing synthetic CSV deliveries."""

from retailmart.sources.feeds import FEEDS


def write_files(directory, contents_by_name):
    """Write each file without newline translation and return the directory path."""
    for name, content in contents_by_name.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(content.encode())
    return str(directory)


def format_as_csv(feed_name, rows):
    """Format rows as CSV for the given feed. Values must not require quoting."""
    feed = FEEDS[feed_name]
    records = [feed.table.columns, *(row.values() for row in rows)]
    lines = (
        ",".join("" if value is None else str(value) for value in record)
        for record in records
    )
    return "".join(line + feed.dialect.line_ending for line in lines)


def write_delivery(directory, **rows_by_feed):
    """Write one CSV file per feed and return the directory path."""
    return write_files(
        directory,
        {
            f"{name}/1.csv": format_as_csv(name, rows)
            for name, rows in rows_by_feed.items()
        },
    )
