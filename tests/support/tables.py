"""Helpers to build, load and compare small test tables without Spark."""

from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from storesift.sources.schemas import TABLE_SCHEMAS

STORE = "https://store.shop.example"
HUB_URL = "https://hub.example"


class Record(dict):
    """A row dict that supports attribute access to its columns."""

    __getattr__ = dict.__getitem__


def make_timestamp(minutes):
    """Return a timestamp offset from shortly before New Year UTC, to expose time zone bugs."""
    return datetime(2024, 12, 31, 22, 0, tzinfo=UTC) + timedelta(minutes=minutes)


def run(run_id, job="games", **columns):
    return Record(run_id=run_id, job=job, started_at=make_timestamp(run_id)) | columns


def make_capture(capture_id, kind, url, body=None, **columns):
    defaults = dict(run_id=1, fetched_at=make_timestamp(capture_id), status=200)
    return (
        dict(capture_id=capture_id, kind=kind, url=url, body=body) | defaults | columns
    )


def make_request(request_id, kind, url, **columns):
    defaults = dict(run_id=1, queued_at=make_timestamp(request_id))
    return dict(request_id=request_id, kind=kind, url=url) | defaults | columns


def make_game(item_id, app_id, **columns):
    return (
        dict(
            item_id=item_id,
            run_id=1,
            scraped_at=make_timestamp(0),
            app_id=app_id,
            tags=[],
        )
        | columns
    )


def make_review(item_id, app_id, miniprofile, title="Recommended", **columns):
    defaults = dict(run_id=1, scraped_at=make_timestamp(0))
    key = dict(item_id=item_id, app_id=app_id, miniprofile=miniprofile)
    return key | dict(title=title) | defaults | columns


def write_tables(data_dir, **tables):
    """Append one Parquet file to each given table, and create any other missing tables as empty."""
    for name, schema in TABLE_SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        file_count = len(list(table_dir.iterdir()))
        if name in tables or not file_count:
            table = pa.Table.from_pylist(
                list(tables.get(name, [])), to_arrow_schema(schema)
            )
            pq.write_table(table, table_dir / f"part-{file_count:03d}.parquet")
    return str(data_dir)


@cache
def load(data_dir, name):
    """Return a table's rows, deduplicated on its first column."""
    rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    return list(
        {row[TABLE_SCHEMAS[name].names[0]]: Record(row) for row in rows}.values()
    )


def group_rows(rows, key):
    """Group rows by key, preserving input order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def collect_records(df):
    """Collect a DataFrame as Records with timezone-aware timestamps."""
    return [Record(row) for row in df.toArrow().to_pylist()]


def assert_rows(df, expected):
    """Assert that a DataFrame matches the expected tuples in any order, including duplicates."""
    actual_counts = Counter(
        _normalise_for_comparison(list(row.values())) for row in collect_records(df)
    )
    expected_counts = Counter(map(_normalise_for_comparison, expected))
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}\n"
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _normalise_for_comparison(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalise_for_comparison, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
