"""Helpers for building small test tables and comparing results.

Row builders default to values that pass every rule, so tests only override the relevant fields.
"""

import json
import math
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tempoboard.operators.skew import MIN_SLICE_ROWS_CONF
from tempoboard.rules import VARIANTS
from tempoboard.sources import FolderTables
from tempoboard.sources.schemas import SOURCE_TABLES

T = 1706659200
HOUR, DAY, WEEK = 3600, 86400, 604800
AUTOPILOT_IDS = 6148914691236517204

# Force small tables through the large-data code paths: shuffle joins and skewed-group splitting.
LARGE_DATA_CONF = {
    MIN_SLICE_ROWS_CONF: "8",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
}
_JSON_COLUMNS = ("cache_value", "payload")


def user(id, **fields):
    return {
        "id": id,
        "username": f"player{id}",
        "country": "DE",
        "privileges": 3,
        "whitelist": 3,
        "donor_expire": 0,
        "can_custom_badge": 0,
        "frozen": 0,
        "ban_datetime": 0,
        "register_datetime": T - 400 * DAY,
        "latest_activity": T,
    } | fields


def rating(user_id, pp=100, **fields):
    return {
        "user_id": user_id,
        "mode": 0,
        "pp": pp,
        "latest_pp_awarded": T,
        "playtime": 0,
    } | fields


def make_rating_change(change_seq, user_id, pp=100, **fields):
    return {"change_seq": change_seq, "changed_at": T + change_seq} | rating(
        user_id, pp, **fields
    )


def play(id, userid=1, on=1, **fields):
    return {
        "id": id,
        "userid": userid,
        "beatmap_md5": f"map{on}",
        "play_mode": 0,
        "completed": 3,
        "pp": 100.0,
        "time": T - HOUR,
        "mods": 0,
        "accuracy": 95.0,
    } | fields


def beatmap(id, **fields):
    identifiers = {"beatmap_md5": f"map{id}", "song_name": f"song{id}"}
    return {"beatmap_id": id, "beatmapset_id": id, "ranked": 2} | identifiers | fields


def make_first_place(scoreid, userid=1, on=1, **fields):
    key_fields = {"beatmap_md5": f"map{on}", "rx": 0, "mode": 0}
    return {"scoreid": scoreid, "userid": userid} | key_fields | fields


def make_badge(user_id, badge):
    return {"user_id": user_id, "badge": badge}


def make_log_entry(id, userid=1, **fields):
    return {
        "id": id,
        "userid": userid,
        "text": "noted",
        "datetime": T,
        "through": "panel",
    } | fields


def entry(user_id, country=None, pp=1, mode=0):
    """Build a country leaderboard row, or a global one if no country is given."""
    scope = "global" if country is None else "country"
    return {
        "mode": mode,
        "scope": scope,
        "country": country or "",
        "user_id": user_id,
        "pp": pp,
    }


def make_auto_increment_row(table_name, auto_increment, table_schema="game"):
    return {
        "table_schema": table_schema,
        "table_name": table_name,
        "auto_increment": auto_increment,
    }


def write_parquet_file(path, spec, rows):
    schema = [
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, spec.ddl.split(", "))
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), pa.schema(schema)), path)


def write_tables(folder, **rows):
    """Write every source table. Omitted tables are empty, except for a valid default catalog."""
    rows.setdefault(
        "table_sequences",
        [make_auto_increment_row(v.table, v.id_offset + 100) for v in VARIANTS],
    )
    for spec in SOURCE_TABLES:
        write_parquet_file(
            f"{folder}/{spec.name}.parquet", spec, rows.pop(spec.name, [])
        )
    assert not rows, f"No such tables: {list(rows)}"
    return str(folder)


@contextmanager
def settings(spark, values):
    """Override Spark session config values, restoring the originals on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_cached_ids(spark):
    """Return the IDs of all persisted RDDs."""
    return set(spark.sparkContext._jsc.getPersistentRDDs())


def measure_shuffle_bytes(spark, action):
    """Run ``action`` and return the size in bytes of the shuffle files it leaves on local disk."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def with_read_counter(df):
    """Return an equivalent DataFrame and an accumulator counting rows read across all scans."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


class ScanCountingTables(FolderTables):
    """A ``FolderTables`` source that counts how many times one table is scanned."""

    def __init__(self, spark, folder, table):
        super().__init__(spark, folder)
        df = super().read(table)
        self._table, self._size = table, df.count()
        self._rows, self._read = with_read_counter(df)

    def read(self, spec):
        return self._rows if spec == self._table else super().read(spec)

    @property
    def scans(self):
        return self._read.value / self._size


def _sort_rows(rows):
    """Sort rows with nulls first, comparing floats last since they may differ by rounding."""

    def sort_key(row):
        exact_keys = [(v is not None, 0 if isinstance(v, float) else v) for v in row]
        return exact_keys, [v for v in row if isinstance(v, float)]

    return sorted(rows, key=sort_key)


def rows_of(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows(
        tuple(row) for row in df.select(*(columns or df.columns)).collect()
    )


def collect_sorted_values(df, column):
    """Collect one column as a sorted list of values."""
    return [value for (value,) in rows_of(df, column)]


def run_duckdb_query(folder, sql):
    """Run SQL in DuckDB against the source tables in ``folder`` and return an Arrow table."""
    connection = duckdb.connect()
    for spec in SOURCE_TABLES:
        connection.execute(
            f"CREATE VIEW {spec.name} AS FROM '{folder}/{spec.name}.parquet'"
        )
    return connection.sql(sql).to_arrow_table()


def query_rows(folder, sql):
    """Return the result of ``run_duckdb_query`` as a sorted list of tuples."""
    return _to_sorted_tuples(run_duckdb_query(folder, sql))


def _to_sorted_tuples(table):
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def _values_match(column, one, other):
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    if column in _JSON_COLUMNS and one != other and one.startswith(("[", "{")):
        return json.loads(one, object_pairs_hook=list) == json.loads(
            other, object_pairs_hook=list
        )
    return one == other


def assert_matches_sql(df, folder, sql):
    """Assert that column names, types and rows match the SQL result, comparing JSON after parsing."""
    actual = df.toArrow()
    expected = run_duckdb_query(folder, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual.column_names, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"
