"""The full refresh: landed dumps in, six published tables out.

1. Choose one dump file per table (a packed and an unpacked copy of the same
   dump are never both read) and check each header has the columns the
   staleness jobs read; any failure stops the job before anything is written.
2. Parse every insert line once, then decode the four base tables and the
   quarantined lines from that parse into a fresh snapshot folder.
3. Derive both staleness tables from the written base tables.
4. Publish all tables together.  Until then the previously published tables
   stay readable; a re-run or a restart writes a new snapshot, never
   appending to an old one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from ..schema import MOST_OUTDATED_TABLE, OUTDATED_SCHEMA
from ..session import new_run_id, reliable_checkpoint
from ..sources.dumps import (
    DUMP_SCHEMAS,
    check_headers,
    choose_dump_files,
    decode_parsed,
    decode_table,
    parse_with_counts,
    quarantine_parsed,
)
from ..sources.tables import WIKI_TABLES, WikiTables
from .derive import stage_outdated_tables
from .store import TableStore

QUARANTINE_TABLE = "dump_quarantine"


def decode_base_tables(lines: DataFrame) -> dict[str, DataFrame]:
    """The four typed base tables decoded from dump lines, after checking every header."""
    chosen = choose_dump_files(lines)
    for table in WIKI_TABLES:
        check_headers(table, chosen.get(table))
    return {
        table: reduce(DataFrame.unionByName, [decode_table(lines, table, dump) for dump in chosen[table]])
        for table in WIKI_TABLES
    }


def full_refresh(lines: DataFrame, store: TableStore, k: int = 10, run_id: str | None = None) -> DataFrame:
    """Load dumps into base tables, rebuild the staleness tables, publish all; return the flagship rows.

    Insert lines are parsed once and the parsed lines are checkpointed; the
    quarantine and all four typed tables are derived from that copy.
    """
    spark = lines.sparkSession
    run_id = run_id or new_run_id()
    chosen = choose_dump_files(lines)
    for table in WIKI_TABLES:
        check_headers(table, chosen.get(table))
    parsed = reliable_checkpoint(parse_with_counts(lines))
    paths = {
        table: store.stage(
            run_id, table, reduce(DataFrame.unionByName, [decode_parsed(parsed, table, dump) for dump in chosen[table]])
        )
        for table in WIKI_TABLES
    }
    paths[QUARANTINE_TABLE] = store.stage(run_id, QUARANTINE_TABLE, quarantine_parsed(parsed))
    written = WikiTables(
        *(spark.read.schema(DUMP_SCHEMAS[name]).parquet(paths[name]) for name in WIKI_TABLES)
    )
    paths.update(stage_outdated_tables(written, store, run_id, k))
    store.publish(run_id, paths)
    return spark.read.schema(OUTDATED_SCHEMA).parquet(paths[MOST_OUTDATED_TABLE])
