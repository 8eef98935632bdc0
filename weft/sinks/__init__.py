"""Writers and table management: delimited text, partitioned and clustered
Parquet, bucketed tables, tuned ORC, keyed upserts, compaction, appends and catalogue names."""

from weft.sinks.tables import (
    ORC_TUNING,
    append_rows,
    compact_files,
    overwrite_partitions,
    register_table,
    sql_over,
    write_bucketed,
    write_cassandra,
    write_clustered,
    write_delimited,
    write_orc,
)

__all__ = [
    "ORC_TUNING", "append_rows", "compact_files", "overwrite_partitions",
    "register_table", "sql_over", "write_bucketed", "write_cassandra", "write_clustered",
    "write_delimited", "write_orc",
]
